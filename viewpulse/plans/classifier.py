"""Jobs that train, save, apply and explain the top-video classifier."""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.functions.columns import COUNTERS
from viewpulse.ml import model as Mdl
from viewpulse.operators import cleaning as C
from viewpulse.operators.joins import label_membership, video_stats
from viewpulse.plans.ingest import deduplicated_videos, reduced_statistics
from viewpulse.plans.modeling import labelled, split_side
from viewpulse.plans.reports import most_viewed
from viewpulse.schemas import SCHEMAS
from viewpulse.session import checkpoint_root, run_folder
from viewpulse.sources import sinks
from viewpulse.sources.tables import read_table


def read_model_export(spark: SparkSession, path: str) -> DataFrame:
    """The raw model export (headed CSV) with every column read as text, so dirty
    counters are checked before any cast."""
    return sinks.read_csv_text(spark, path, SCHEMAS["model_rows"].replace(" BIGINT", " STRING").replace(
        "row_no STRING", "row_no BIGINT"))


def frame_of(raw_rows: DataFrame, top: DataFrame, settings: Mdl.ForestSettings) -> DataFrame:
    """Clean, typed and labelled rows prepared for the pipeline."""
    rows = labelled(C.typed(C.clean_rows(raw_rows)), top)
    return Mdl.model_frame(rows, split_side(settings.split_seed, settings.test_share))


def training_frame(spark: SparkSession, tables: str, settings: Mdl.ForestSettings) -> DataFrame:
    return frame_of(read_table(spark, tables, "model_rows"), read_table(spark, tables, "top_videos"), settings)


def model_key(frame: DataFrame, settings: Mdl.ForestSettings) -> str:
    """A name that the same rows and settings always give, and others don't."""
    sums = [F.sum(F.xxhash64(F.lit(seed), *frame.columns).cast("decimal(38,0)")) for seed in (1, 2)]
    content = frame.agg(F.count("*"), *sums).first()
    return hashlib.sha256(repr((tuple(map(str, content)), settings)).encode()).hexdigest()[:32]


def saved_model(spark: SparkSession, frame: DataFrame, settings: Mdl.ForestSettings) -> PipelineModel:
    """The model of these rows and settings from the shared folder. The first job that
    wants it fits and saves it; it appears there whole."""
    path = f"{checkpoint_root(spark)}/top_video_models/{model_key(frame, settings)}"
    if not sinks.path_exists(spark, path):
        fitted = run_folder(spark, "top_video_model")
        Mdl.fit(frame, settings).write().save(fitted)
        try:
            sinks.rename(spark, fitted, path)
        except FileExistsError:  # another job has just saved the same model
            sinks.delete(spark, fitted)
    return PipelineModel.load(path)


def trained(spark: SparkSession, frame: DataFrame, settings: Mdl.ForestSettings) -> Mdl.TrainedModel:
    model = saved_model(spark, frame, settings)
    return Mdl.TrainedModel(model, frame, model.transform(frame))


def fit_top_video_model(
    spark: SparkSession, tables: str, settings: Mdl.ForestSettings | None = None
) -> Mdl.TrainedModel:
    settings = settings or Mdl.ForestSettings()
    return trained(spark, training_frame(spark, tables, settings), settings)


def fit_from_export(
    spark: SparkSession, export_csv: str, top: DataFrame, settings: Mdl.ForestSettings | None = None
) -> Mdl.TrainedModel:
    """Train from the CSV export, read as text columns."""
    settings = settings or Mdl.ForestSettings()
    return trained(spark, frame_of(read_model_export(spark, export_csv), top, settings), settings)


def run_top_video_model(
    spark: SparkSession, tables: str, out_dir: str, settings: Mdl.ForestSettings | None = None
) -> dict:
    """Train, save the model (with its vocabularies) and write the reports:
    predictions, accuracy, micro and weighted scores and the 20 top features."""
    result = fit_top_video_model(spark, tables, settings)
    result.model.write().overwrite().save(f"{out_dir}/model")
    preds = result.predictions.select("row_no", "split", "label", "prediction")
    preds.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    reports = Mdl.evaluation(result.predictions)
    reports["top_features"] = Mdl.top_features(Mdl.importances(spark, result.model))
    for name, df in reports.items():
        sinks.write_single_csv(df, f"{out_dir}/{name}", mode="overwrite")
    return {name: df.collect() for name, df in reports.items()}


def top_video_model(spark: SparkSession, tables: str) -> DataFrame:
    """Train and evaluate the forest; one row per clean row with its split, label
    and prediction. The fitted model is saved for all jobs that use it."""
    return fit_top_video_model(spark, tables).predictions.select("row_no", "split", "label", "prediction")


def score_videos(spark: SparkSession, tables: str, model_path: str | None = None) -> DataFrame:
    """Apply a saved model to every clean row: probability of label 1 and prediction.

    Without ``model_path`` it is the model that ``top_video_model`` saves for these tables."""
    settings = Mdl.ForestSettings()
    frame = training_frame(spark, tables, settings)
    model = PipelineModel.load(model_path) if model_path else saved_model(spark, frame, settings)
    return Mdl.scored(model.transform(frame))


def feature_importances(spark: SparkSession, tables: str) -> DataFrame:
    """Importance of every feature of the trained forest, by feature name."""
    return Mdl.importances(spark, fit_top_video_model(spark, tables).model)


def top_features(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The k most important features, ties by name."""
    return Mdl.top_features(feature_importances(spark, tables), k)


def model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy per split and micro / weighted scores of the trained forest, as rows
    of (measure, value)."""
    ev = Mdl.evaluation(fit_top_video_model(spark, tables).predictions)
    acc = ev["accuracy"].select(
        F.concat(F.lit("accuracy_pct_"), "split").alias("measure"), F.col("accuracy_pct").alias("value")
    )
    parts = [acc]
    for kind in ("micro", "weighted"):
        for m in ("precision", "recall", "f1"):
            parts.append(ev[kind].select(F.lit(f"{kind}_{m}").alias("measure"), F.col(m).alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Training on the current crawl ------------------------------------------------------


def crawl_training_rows(videos: DataFrame, statistics: DataFrame, top: DataFrame) -> DataFrame:
    """One row per video and keyword with the video's highest counters, if none of the five
    is null, and whether it is on the ``top`` list."""
    rows = deduplicated_videos(videos).join(reduced_statistics(statistics), "videoId").dropna(subset=COUNTERS)
    return label_membership(rows, top, "videoId", "top_view")


def crawl_frame(training_rows: DataFrame, settings: Mdl.ForestSettings) -> DataFrame:
    """Training rows as the pipeline reads them, with their keyword."""
    rows = training_rows.withColumn("row_no", F.xxhash64("category"))
    return rows.select(
        "row_no",
        "videoId",
        "category",
        *Mdl.feature_columns(),
        F.col("top_view").cast("double").alias("label"),
        split_side(settings.split_seed, settings.test_share).alias("split"),
    )


def retrain_from_crawl(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Train the top-video forest on the current crawl tables and predict every row.

    The top list is made anew: the ten most viewed videos of each category. ``out_dir``
    gets that list, the training table as CSV, the fitted model with its
    vocabularies, accuracy in percent for training and test rows, and the 20 most
    important features.
    """
    out_dir = out_dir or run_folder(spark, "retrain_from_crawl")
    settings = Mdl.ForestSettings()
    videos, statistics = read_table(spark, tables, "videos"), read_table(spark, tables, "video_statistics")
    most_viewed(video_stats(videos, statistics)).write.parquet(f"{out_dir}/top_list")
    top = spark.read.parquet(f"{out_dir}/top_list")
    crawl_training_rows(videos, statistics, top).write.parquet(f"{out_dir}/training_rows")
    training_rows = spark.read.parquet(f"{out_dir}/training_rows")
    sinks.write_csv(training_rows, f"{out_dir}/training_table")
    result = trained(spark, crawl_frame(training_rows, settings), settings)
    result.model.write().save(f"{out_dir}/model")
    sinks.write_single_csv(Mdl.evaluation(result.predictions)["accuracy"], f"{out_dir}/accuracy")
    sinks.write_single_csv(Mdl.top_features(Mdl.importances(spark, result.model)), f"{out_dir}/top_features")
    return result.predictions.select("videoId", "category", "split", "label", "prediction")
