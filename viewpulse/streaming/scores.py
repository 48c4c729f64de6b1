"""Scores videos while their messages arrive, with the saved top-video model."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewpulse.functions.columns import COUNTERS
from viewpulse.ml import model as Mdl
from viewpulse.operators import messages as Ms
from viewpulse.operators.latest import latest_per_key
from viewpulse.plans.classifier import saved_model, training_frame
from viewpulse.schemas import SCHEMAS, VIDEO_COLUMNS
from viewpulse.session import run_folder
from viewpulse.streaming.common import run_available, stream_table
from viewpulse.streaming.keyed import KeyedTable

PLACE = ["ts", "partition_no", "msg_offset"]
PLACE_DDL = "ts TIMESTAMP, partition_no INT, msg_offset BIGINT"


class ScoreTables:
    """The newest video message of every video and category, the newest counters of every
    video, and the scores made from both."""

    def __init__(self, work: str):
        pair = ["videoId", "category"]
        counters = ", ".join(f"{c} BIGINT" for c in COUNTERS)
        self.videos = KeyedTable(f"{work}/videos", f"{SCHEMAS['videos']}, {PLACE_DDL}", pair, PLACE)
        self.statistics = KeyedTable(f"{work}/statistics", f"videoId STRING, {counters}, {PLACE_DDL}", ["videoId"], PLACE)
        self.scores = KeyedTable(f"{work}/scores", "videoId STRING, category STRING, ts TIMESTAMP, probability DOUBLE, prediction DOUBLE", pair)
        self.checkpoint = f"{work}/checkpoint"


def scoring(spark: SparkSession, kept: ScoreTables, model: PipelineModel) -> Callable[[DataFrame, int], None]:
    """The work of one batch: keep the newest messages, then score the videos they concern.

    Older messages never replace newer ones, so the order of arrival doesn't matter, and a
    batch that is run again changes nothing.
    """

    def score(batch: DataFrame, batch_id: int) -> None:
        records = Ms.message_records(Ms.with_parsed(batch)).where(F.col("reason").isNull()).persist()
        videos = records.where(F.col("topic") == Ms.VIDEO_TOPIC)
        statistics = records.where(F.col("topic") == Ms.STATISTICS_TOPIC)
        kept.videos.write(latest_per_key(videos, kept.videos.keys, PLACE, [*(c for c in VIDEO_COLUMNS if c not in kept.videos.keys), *PLACE]), batch_id)
        kept.statistics.write(latest_per_key(statistics, ["videoId"], PLACE, [*COUNTERS, *PLACE]), batch_id)
        changed = records.select("videoId").distinct()
        own = kept.videos.read(spark, before=batch_id + 1).drop(*PLACE).join(changed, "videoId", "left_semi")
        rows = own.join(kept.statistics.read(spark, before=batch_id + 1), "videoId")
        rows = rows.select("videoId", "category", "ts", *Mdl.feature_columns())
        kept.scores.write(Mdl.scored(model.transform(rows), ["videoId", "category", "ts"]), batch_id)
        records.unpersist()

    return score


def start_scoring(
    spark: SparkSession, tables: str, work_dir: str, model: PipelineModel, every: str = "10 seconds"
) -> StreamingQuery:
    """Score arriving messages until the returned query is stopped. Started again with the
    same ``work_dir``, it goes on where it was."""
    kept = ScoreTables(work_dir)
    writer = stream_table(spark, tables, "topic_messages").writeStream.foreachBatch(scoring(spark, kept, model))
    return writer.option("checkpointLocation", kept.checkpoint).trigger(processingTime=every).start()


def stream_score_videos(
    spark: SparkSession, tables: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Which videos will be top videos, by the messages that have arrived so far.

    One row per video and category with the time of its newest counters, the probability
    and the prediction. The model is the one that ``top_video_model`` saves for the model
    tables; it isn't fitted again. ``start_scoring`` does the same without an end.
    """
    settings = Mdl.ForestSettings()
    model = saved_model(spark, training_frame(spark, tables, settings), settings)
    kept = ScoreTables(work_dir or run_folder(spark, "stream_score_videos"))
    messages = stream_table(spark, tables, "topic_messages", max_files_per_trigger)
    run_available(messages.writeStream.foreachBatch(scoring(spark, kept, model)), kept.checkpoint)
    return kept.scores.read(spark)
