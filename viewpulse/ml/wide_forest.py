"""A random forest for text columns with very many different values.

Each whole value of a text column is a feature of its own: a row has it or not. MLlib's
forest keeps a number for every row and feature, so its memory grows with their product.
A split on one value needs only two numbers per node, though: how many of the value's rows
are in the node, and how many of those have label 1. Here a grouping by column and value
counts them, once for each depth of the trees, and the best split of every node is an
aggregate over the groups. All training rows and all their values take part.

A number column is split below one of up to ``THRESHOLDS`` of its quantiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.operators.ranking import rank_in_groups

THRESHOLDS = 256


class WideForestModel(Model, MLWritable, MLReadable):
    """``trees`` are nested dicts. A node has the ``rows`` drawn into it and the
    ``positives`` among them; an inner node also its ``split``, ``gain``, ``left`` and
    ``right``. ``levels`` are the (column, value) pairs of the training rows."""

    def __init__(self, trees: list[dict], levels: DataFrame):
        super().__init__()
        self.trees = trees
        self.levels = levels

    def _transform(self, dataset: DataFrame) -> DataFrame:
        positive = sum((chance(tree) for tree in self.trees), F.lit(0.0)) / len(self.trees)
        scored = dataset.withColumn("probability", array_to_vector(F.array(1 - positive, positive)))
        return scored.withColumn("prediction", F.when(positive > 0.5, 1.0).otherwise(0.0))

    @property
    def split_importances(self) -> dict[tuple[str, str | None], float]:
        """What each split feature adds, as (column, value) or (number column, None): its
        gains by the rows they concern, every tree counting alike. The sum is 1."""
        found: dict[tuple[str, str | None], float] = {}
        for tree in self.trees:
            gains = [((n["split"]["column"], n["split"].get("value")), n["gain"] * n["rows"]) for n in inner_nodes(tree)]
            for feature, gain in gains:
                found[feature] = found.get(feature, 0.0) + gain / sum(g for _, g in gains)
        total = sum(found.values())
        return {feature: gain / total for feature, gain in found.items()}

    def write(self) -> MLWriter:
        return WideForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return WideForestReader()


class WideForestWriter(MLWriter):
    def __init__(self, model: WideForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, {"trees": self.model.trees})
        self.model.levels.write.parquet(f"{path}/levels")


class WideForestReader(MLReader):
    def load(self, path: str) -> WideForestModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = WideForestModel(metadata["trees"], self.sparkSession.read.parquet(f"{path}/levels"))
        return model._resetUid(metadata["uid"])


def inner_nodes(node: dict) -> Iterator[dict]:
    if "split" in node:
        yield node
        yield from inner_nodes(node["left"])
        yield from inner_nodes(node["right"])


def goes_left(split: dict) -> Column:
    column = F.col(split["column"])
    return column.eqNullSafe(F.lit(split["value"])) if "value" in split else column < split["below"]


def chance(node: dict) -> Column:
    """The share of label 1 in the leaf that a row comes to."""
    if "split" in node:
        return F.when(goes_left(node["split"]), chance(node["left"])).otherwise(chance(node["right"]))
    return F.lit(node["positives"] / max(1, node["rows"]))


def times_drawn(keys: Sequence[str], seed: int, tree: int) -> Column:
    """How often a tree's sample has a row: Poisson with mean 1, drawn by the row's keys, so
    that neither partitions nor order matter."""
    draw = f"pmod(xxhash64({seed}, {tree}, {', '.join(keys)}), {1 << 32})"
    at_most = [sum(math.exp(-1) / math.factorial(i) for i in range(n + 1)) for n in range(12)]
    return F.expr(" + ".join(f"int({draw} >= {int(p * (1 << 32))})" for p in at_most))


def thresholds(rows: DataFrame, numbers: Sequence[str], count: int) -> dict[str, list[float]]:
    """Up to ``THRESHOLDS`` exact quantiles of every number column."""
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("number")) for c in numbers]))
    ranked = rank_in_groups(rows.select(pairs), ["column"], [F.col("number").asc()], "place", "bigint")
    chosen = ranked.where((F.col("place") - 1) % math.ceil(count / THRESHOLDS) == 0)
    found: dict[str, list[float]] = {c: [] for c in numbers}
    for r in chosen.select("column", "number").distinct().orderBy("column", "number").collect():
        found[r.column].append(r.number)
    return found


@dataclass
class OpenNode:
    """A node that may still be split, and which rows of which tree's sample it has."""

    node: dict
    tree: int
    inside: Column


def counted(rows: DataFrame, values: dict[str, Column], nodes: list[OpenNode]) -> DataFrame:
    """Per column and value, for the i-th node: ``rows_i`` and ``positives_i``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), v.alias("value")) for c, v in values.items()])
    drawn = [F.when(n.inside, F.col(f"drawn_{n.tree}")).otherwise(0).alias(f"n_{i}") for i, n in enumerate(nodes)]
    sums = [F.expr(s) for i in range(len(nodes)) for s in (f"sum(n_{i}) AS rows_{i}", f"sum(if(label = 1, n_{i}, 0)) AS positives_{i}")]
    return rows.select("label", *drawn, F.inline(pairs)).where(F.col("value").isNotNull()).groupBy("column", "value").agg(*sums)


def gain_sql(node: dict, rows: str, positives: str) -> str:
    """By how much the Gini impurity of a node falls if these of its rows go left."""
    others = f"({node['rows']} - {rows})"
    apart = f"({positives} / greatest({rows}, 1) - ({node['positives']} - {positives}) / greatest({others}, 1))"
    return f"2D * ({rows} / {node['rows']}) * ({others} / {node['rows']}) * {apart} * {apart}"


def best_splits(candidates: DataFrame, nodes: list[OpenNode]) -> list:
    """For every node the candidate with the greatest gain, ties by column and value."""
    best = []
    for i, n in enumerate(nodes):
        rows, positives = f"rows_{i}", f"positives_{i}"
        split = f"struct(-({gain_sql(n.node, rows, positives)}) AS loss, `column`, value, {rows} AS rows, {positives} AS positives)"
        best.append(F.expr(f"min({split}) FILTER (WHERE {rows} > 0 AND {rows} < {n.node['rows']}) AS best_{i}"))
    return list(candidates.agg(*best).first())


def fit(
    train: DataFrame, numbers: Sequence[str], texts: Sequence[str], keys: Sequence[str], num_trees: int, max_depth: int, seed: int
) -> WideForestModel:
    """A forest that predicts ``label`` (0 or 1) from the ``numbers`` and the whole values of
    the ``texts``; every split chooses among all of them. ``keys`` tell rows apart."""
    draws = [times_drawn(keys, seed, t).alias(f"drawn_{t}") for t in range(num_trees)]
    rows = train.select("label", *numbers, *texts, *draws).persist()
    sums = [s for t in range(num_trees) for s in (f"sum(drawn_{t})", f"sum(if(label = 1, drawn_{t}, 0))")]
    count, *totals = rows.selectExpr("count(*)", *sums).first()
    trees = [{"rows": r or 0, "positives": p or 0} for r, p in zip(totals[::2], totals[1::2])]

    below = thresholds(rows, numbers, max(1, count))
    parts = [f"{c}_part" for c in numbers]
    borders = [[-math.inf, *below[c], math.inf] for c in numbers]
    parted = Bucketizer(splitsArray=borders, inputCols=list(numbers), outputCols=parts).transform(rows) if count else rows

    nodes = [OpenNode(tree, t, F.lit(True)) for t, tree in enumerate(trees)]
    for _ in range(max_depth):
        nodes = [n for n in nodes if 0 < n.node["positives"] < n.node["rows"]]
        if not nodes:
            break
        by_part = counted(parted, {c: F.col(p).cast("int").cast("string") for c, p in zip(numbers, parts)}, nodes)
        up_to = [f"sum({c}) OVER (PARTITION BY `column` ORDER BY int(value)) AS {c}" for c in by_part.columns[2:]]
        by_value = counted(rows, {c: F.col(c) for c in texts}, nodes)
        children = []
        for n, best in zip(nodes, best_splits(by_part.selectExpr("`column`", "value", *up_to).union(by_value), nodes)):
            if best is None or best.loss >= 0:
                continue
            split = {"column": best.column, "value": best.value}
            if best.column in below:
                split = {"column": best.column, "below": below[best.column][int(best.value)]}
            left = {"rows": best.rows, "positives": best.positives}
            right = {k: n.node[k] - left[k] for k in left}
            n.node.update(split=split, gain=-best.loss, left=left, right=right)
            children += [OpenNode(left, n.tree, n.inside & goes_left(split)), OpenNode(right, n.tree, n.inside & ~goes_left(split))]
        nodes = children
    rows.unpersist()
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in texts]))
    return WideForestModel(trees, train.select(pairs).where(F.col("value").isNotNull()).distinct())
