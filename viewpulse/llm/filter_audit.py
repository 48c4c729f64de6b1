"""Shows how quality filters interact: what each one removes in every order of applying them.

Documents are counted by the set of filters they fail. With five filters that is 32 cells
for each part of the corpus, whatever its size, and every order can be told from them.
A walk through all subsets of filters in Gray-code order switches one filter at a time.
Each cell counts how many active filters it fails; those at zero survive. What a filter
removes at some step is the difference of two subsets' survivors.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.words import encoded, pieces
from viewpulse.session import run_folder

FILTERS = "ABCDE"
CAPITALS = bytes(range(65, 91))
CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8 bytes that don't start a code point
SYMBOLS = re.compile(rb"[#$%&*|]")
COPY = 1 << FILTERS.index("E")
NO_ID = -(1 << 63)  # stands for a null id, which so comes before all others
COUNTS = ["docs", "good", "toxic"]
STEP = "filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"


def failed(text: bytes) -> int:
    """The filters that a text fails on its own, as bits: A for fewer than 200 words, B for
    less than half of its words distinct, C for more than 3 % capitals, D for symbols."""
    words = text.split()
    points = len(text.translate(None, CONTINUATION))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    few, repetitive = len(words) < 200, 100 * len(set(words)) < 50 * len(words)
    return few | repetitive << 1 | (100 * capitals > 3 * points) << 2 | bool(SYMBOLS.search(text)) << 3


def failures(docs: DataFrame) -> DataFrame:
    """``id``, ``lang``, the ``failed`` filters A to D and a ``digest`` of every text."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            texts = encoded(piece["text"])
            masks = pa.array([failed(t) for t in texts], pa.int32())
            digests = pa.array([hashlib.blake2b(t, digest_size=16).digest() for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([piece["id"], piece["part"], masks, digests], ["id", "part", "failed", "digest"])

    part = F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part")
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), part, "text")
    return rows.mapInArrow(judge, "id bigint, part string, failed int, digest binary")


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents, good ones and toxic ones of each ``part`` fail exactly the
    filters in ``failed``.

    Filter E is failed by a text that a document with a smaller id has too. The smallest id
    of each text is found by a sum of its own; joined by text and id together, it doesn't
    bring a large group of copies to one task.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "filter_failures")
    failures(docs).write.parquet(folder)
    judged = spark.read.parquet(folder)
    first = judged.groupBy("digest").agg(F.min("id").alias("id")).withColumn("copy", F.lit(0))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    rows = judged.join(first, ["digest", "id"], "left").join(known, "id", "left")
    every = F.col("failed").bitwiseOR(F.coalesce("copy", F.lit(COPY)))
    return rows.groupBy("part", every.alias("failed")).agg(
        F.count("*").alias("docs"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic"))
    )


def survivors(cells: np.ndarray, filters: int) -> np.ndarray:
    """What is left of each count under every subset of filters.

    ``cells`` has a row of counts for each set of failed filters, as bits.
    """
    fails = (np.arange(1 << filters)[:, None] >> np.arange(filters)) & 1
    active_failures, running = np.zeros(1 << filters, np.int64), cells.sum(axis=0)
    left, subset = np.zeros_like(cells), 0
    left[0] = running
    for step in range(1, 1 << filters):
        switched = (step & -step).bit_length() - 1
        subset ^= 1 << switched
        hit = fails[:, switched] == 1
        if subset >> switched & 1:
            running = running - cells[hit & (active_failures == 0)].sum(axis=0)
            active_failures[hit] += 1
        else:
            active_failures[hit] -= 1
            running = running + cells[hit & (active_failures == 0)].sum(axis=0)
        left[subset] = running
    return left


def order_steps(cells: np.ndarray, names: str = FILTERS) -> pd.DataFrame:
    """One row for every order of the filters and step in it; counts are those of
    documents, good and toxic ones in ``cells``."""
    left = survivors(cells, len(names))
    sets = np.arange(len(cells))
    failing = [int(cells[sets >> f & 1 == 1, 0].sum()) for f in range(len(names))]
    rows, total = [], dict.fromkeys(names, 0)
    for order in permutations(names):
        before = 0
        for step, name in enumerate(order, 1):
            f = names.index(name)
            lost = (left[before] - left[before | 1 << f]).tolist()
            before |= 1 << f
            total[name] += lost[0]
            rows.append(("".join(order), step, int(left[before, 0]), lost[0], failing[f] - lost[0], int(cells[1 << f, 0]), *lost[1:]))
    steps = pd.DataFrame(rows, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"])
    steps["shapley"] = [total[order[step - 1]] for order, step in zip(steps["filter_order"], steps["step"], strict=True)]
    return steps


def audit(cells: DataFrame) -> DataFrame:
    """``order_steps`` of every part. Cells that are missing count as zero."""

    def walk(key: tuple[str], group: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((1 << len(FILTERS), len(COUNTS)), np.int64)
        counts[group["failed"].to_numpy()] = group[COUNTS].to_numpy()
        steps = order_steps(counts)
        steps.insert(0, "part", key[0])
        return steps

    return cells.groupBy("part").applyInPandas(walk, f"part string, {STEP}")


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of five filters removes, for all 120 orders and every language.

    Per ``part`` (a language, empty for null), ``filter_order`` and ``step``: documents
    ``kept`` and ``removed``; ``redundant`` ones, which fail this filter but had gone
    before; ``unique_fails``, which fail no other; good and toxic documents lost here; and
    ``shapley``, what the filter removes in all orders together.

    A null text is empty. A null id comes before all others; rows that repeat an id aren't
    copies of each other. Documents without a label are neither good nor toxic, and a
    document with several labels is what any of them says. An empty table gives no rows.
    """
    return audit(failure_cells(docs, labels))


def document_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``filter_interactions`` of the whole documents table."""
    return filter_interactions(*(spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels")))
