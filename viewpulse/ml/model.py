"""The top-video classifier: an MLlib pipeline of one-hot encoders and a random forest.

Features are the like, dislike, favorite and comment counts (views are left out:
the label is derived from them) plus one indicator per whole value of title,
description, channel title, category and publish time seen in the training rows.
Null or unseen values encode as all zeros. The split is a seeded hash of the
video id, so it does not depend on partitioning.

Encoders and forest are fitted on all training rows, dealt and sorted by their content, so
that the same rows always give the same forest. MLlib's forest holds a number for every row
and feature, and its encoders hold the vocabularies on the driver. Where that would be more
than ``max_cells`` numbers, ``wide_forest`` grows the forest from counts per value instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.functions.columns import utc_plain_text
from viewpulse.ml import wide_forest
from viewpulse.operators import metrics as M
from viewpulse.operators.ranking import top_k_per_group

NUMERIC_FEATURES = ["likeCount", "dislikeCount", "favoriteCount", "commentCount"]
FIT_PARTITIONS = 16
LEVEL_COLUMNS = ["title", "description", "channelTitle", "category", "publishedAt"]


@dataclass
class ForestSettings:
    num_trees: int = 10
    max_depth: int = 2
    seed: int = 0
    # Every tree may split on every feature; with thousands of sparse indicators a
    # square-root subset rarely offers the counters to a depth-2 tree.
    feature_subset: str = "all"
    split_seed: int = 1
    test_share: float = 0.25
    # Fit on about so many training rows only; all by default.
    max_fit_rows: int | None = None
    # Rows times features that MLlib's forest may hold, four bytes each.
    max_cells: int = 50_000_000


# Level values carry this prefix inside the pipeline: MLlib attribute names may not
# be empty, and a description can be empty text. A shared prefix keeps the order.
LEVEL_PREFIX = "="


def _level(value) -> F.Column:
    return F.concat(F.lit(LEVEL_PREFIX), value)


def feature_columns() -> list[F.Column]:
    """What the pipeline reads: the counters as doubles and the text levels."""
    return [
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES],
        *[_level(F.col(c)).alias(f"{c}_level") for c in LEVEL_COLUMNS if c != "publishedAt"],
        _level(utc_plain_text(F.col("publishedAt"))).alias("publishedAt_level"),
    ]


def model_frame(typed_labelled: DataFrame, split_col) -> DataFrame:
    """Typed, labelled rows prepared for the pipeline: text levels, numeric
    features, a double label and the split side."""
    return typed_labelled.select(
        "row_no",
        "videoId",
        *feature_columns(),
        F.col("top_view").cast("double").alias("label"),
        split_col.alias("split"),
    )


def chosen_rows(train: DataFrame, max_rows: int | None, seed: int) -> DataFrame:
    """All training rows, or about ``max_rows`` of them by a seeded hash of the row."""
    if max_rows is None:
        return train
    share = (max_rows << 32) // max(1, train.count())
    return train.where(F.pmod(F.xxhash64(F.lit(seed), "videoId", "row_no"), F.lit(1 << 32)) < share)


def fitting_rows(train: DataFrame, max_rows: int | None, seed: int) -> DataFrame:
    """The chosen training rows as MLlib's forest gets them.

    It draws its samples by partition and position, so each row gets a place that depends
    on its content only.
    """
    chosen = chosen_rows(train, max_rows, seed)
    return chosen.repartition(FIT_PARTITIONS, "videoId").sortWithinPartitions(*chosen.columns)


def build_pipeline(settings: ForestSettings, encoded: Sequence[str] = tuple(LEVEL_COLUMNS)) -> Pipeline:
    """``encoded`` are the text columns that have values to encode; there must be one."""
    level_cols = [f"{c}_level" for c in encoded]
    index_cols = [f"{c}_idx" for c in encoded]
    onehot_cols = [f"{c}_vec" for c in encoded]
    indexer = StringIndexer(
        inputCols=level_cols, outputCols=index_cols, stringOrderType="alphabetAsc", handleInvalid="keep"
    )
    # The unknown slot that "keep" adds is the last one, which dropLast removes:
    # nulls and unseen values become all-zero vectors.
    encoder = OneHotEncoder(inputCols=index_cols, outputCols=onehot_cols, dropLast=True)
    assembler = VectorAssembler(inputCols=NUMERIC_FEATURES + onehot_cols, outputCol="features")
    forest = RandomForestClassifier(
        labelCol="label",
        featuresCol="features",
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        seed=settings.seed,
        featureSubsetStrategy=settings.feature_subset,
    )
    return Pipeline(stages=[indexer, encoder, assembler, forest])


def feature_names(model: PipelineModel) -> list[str]:
    """Names in vector order: the four counters, then '<column>_dum_<value>' for
    each column's levels in index order (the unknown slot is dropped)."""
    indexer = model.stages[0]
    names = list(NUMERIC_FEATURES)
    for c, labels in zip(indexer.getInputCols(), indexer.labelsArray):
        names.extend(f"{c.removesuffix('_level')}_dum_{v[len(LEVEL_PREFIX):]}" for v in labels)
    return names


@dataclass
class TrainedModel:
    model: PipelineModel
    frame: DataFrame
    predictions: DataFrame


def fit(frame: DataFrame, settings: ForestSettings) -> PipelineModel:
    """Encoders and forest, fitted on the training rows of ``frame``."""
    train = frame.where(F.col("split") == "train")
    texts = [f"{c}_level" for c in LEVEL_COLUMNS]
    chosen = chosen_rows(train, settings.max_fit_rows, settings.split_seed)
    count, *levels = chosen.agg(F.count("*"), *[F.approx_count_distinct(c) for c in texts]).first()
    if count * (len(NUMERIC_FEATURES) + sum(levels)) > settings.max_cells:
        forest = wide_forest.fit(
            chosen, NUMERIC_FEATURES, texts, ["videoId", "row_no"], settings.num_trees, settings.max_depth, settings.seed
        )
        return PipelineModel([forest])
    rows = fitting_rows(train, settings.max_fit_rows, settings.split_seed).persist()
    model = build_pipeline(settings, [c for c, n in zip(LEVEL_COLUMNS, levels) if n]).fit(rows)
    rows.unpersist()
    return model


def train(frame: DataFrame, settings: ForestSettings) -> TrainedModel:
    """Fit and predict, without saving the model."""
    model = fit(frame, settings)
    return TrainedModel(model, frame, model.transform(frame))


def importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """(feature, importance) for every feature, names attached before any sort."""
    forest = model.stages[-1]
    if isinstance(forest, wide_forest.WideForestModel):
        return wide_importances(spark, forest)
    values = forest.featureImportances.toArray().tolist()
    names = feature_names(model)
    if len(values) < len(names):
        values = values + [0.0] * (len(names) - len(values))
    rows = list(zip(names, [float(v) for v in values]))
    return spark.createDataFrame(rows, "feature string, importance double")


def wide_importances(spark: SparkSession, forest: wide_forest.WideForestModel) -> DataFrame:
    """The same for a forest whose vocabularies are a table."""
    used = forest.split_importances
    counters = [(c, used.get((c, None), 0.0)) for c in NUMERIC_FEATURES]
    split = [(c, v, i) for (c, v), i in used.items() if v is not None]
    split = spark.createDataFrame(split, "column string, value string, importance double")
    name = F.concat(F.regexp_replace("column", "_level$", "_dum_"), F.expr(f"substring(value, {len(LEVEL_PREFIX) + 1})"))
    levels = forest.levels.join(F.broadcast(split), ["column", "value"], "left")
    levels = levels.select(name.alias("feature"), F.coalesce("importance", F.lit(0.0)).alias("importance"))
    return spark.createDataFrame(counters, "feature string, importance double").unionByName(levels)


def top_features(imp: DataFrame, k: int = 20) -> DataFrame:
    ranked = top_k_per_group(
        imp.withColumn("_g", F.lit(1)), ["_g"], [F.col("importance").desc(), F.col("feature").asc()], k, "rank"
    )
    return ranked.select("rank", "feature", "importance", (F.col("importance") * 100).alias("importance_pct"))


def scored(predictions: DataFrame, keys: Sequence[str] = ("row_no", "videoId")) -> DataFrame:
    """The ``keys``, the probability of label 1 and the prediction. A model that never
    saw label 1 gives it no probability."""
    p1 = F.coalesce(F.get(vector_to_array(F.col("probability")), F.lit(1)), F.lit(0.0))
    return predictions.select(
        *keys,
        p1.alias("probability"),
        F.when(p1 > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


def evaluation(predictions: DataFrame) -> dict[str, DataFrame]:
    test = predictions.where(F.col("split") == "test")
    return {
        "accuracy": M.accuracy_by_split(predictions),
        "micro": M.micro_scores(test),
        "weighted": M.weighted_scores(test),
    }
