"""Structured Streaming jobs over stored tables and the topic message stream.

Each job takes a ``work_dir`` holding its checkpoint and output tables; rerunning
with the same folder resumes from the checkpoint without losing or repeating
rows. Without one, a new folder under ``spark.checkpoint.dir`` is used and the
stream is run until it has caught up, and the job returns its final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewpulse.functions.columns import COUNTERS
from viewpulse.functions.sql import naive_utc
from viewpulse.operators import messages as Ms
from viewpulse.operators import tags as T
from viewpulse.operators.responses import detail_summary, video_hits
from viewpulse.plans.ingest import NORMALIZE_VIDEOS_SQL, videos_from_search
from viewpulse.plans.messages import STATISTICS_MESSAGE_ROWS_SQL, VIDEO_MESSAGE_ROWS_SQL
from viewpulse.plans.reports import LEADERBOARD_COLUMNS, most_viewed
from viewpulse.plans.tags import HOT_TAGS_SQL
from viewpulse.schemas import SCHEMAS, VIDEO_COLUMNS
from viewpulse.session import run_folder
from viewpulse.sources import sinks
from viewpulse.streaming.common import read_batches, run_available, stream_table, write_batch
from viewpulse.streaming.keyed import KeyedTable, ReplacedTable

VIDEO_DDL = SCHEMAS["videos"]
STATS_DDL = "videoId STRING, " + ", ".join(f"{c} BIGINT" for c in COUNTERS)
MESSAGE_ORDER = ["ts", "partition_no", "msg_offset"]


def _work(spark: SparkSession, job: str, work_dir: str | None) -> str:
    return work_dir or run_folder(spark, job)


# Hot tags --------------------------------------------------------------------


def stream_hot_tags(
    spark: SparkSession, tables: str, k: int = 25, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running top-k tags per category over arriving tag records.

    Token counts are a streaming aggregation (state in the checkpoint); each batch
    emits only the counts it changed. Counts never decrease, so the new board of a
    category is the top k of its old board plus the changed tokens - each batch
    touches O(k x categories + changes) rows, never the whole count table.
    """
    work = _work(spark, "stream_hot_tags", work_dir)
    board = ReplacedTable(f"{work}/board", "category STRING, tag STRING, count BIGINT")
    counts = T.count_tokens(T.token_rows(stream_table(spark, tables, "video_tags", max_files_per_trigger)))

    def update_board(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        kept = board.read(spark, before=batch_id).join(changed.select("category", "tag"), ["category", "tag"], "left_anti")
        board.write(T.most_frequent(kept.unionByName(changed.select("category", "tag", "count")), k), batch_id)
        changed.unpersist()

    run_available(counts.writeStream.outputMode("update").foreachBatch(update_board), f"{work}/checkpoint")
    return board.read(spark).select("category", F.col("count").alias("Count"), F.col("tag").alias("TopTags"))


# Message windows ----------------------------------------------------------------

DAY_US = 86_400_000_000
LATE_US = 48 * 3_600_000_000
WINDOW_ORIGIN_US = (6 * 60 + 30) * 60_000_000  # windows start at 06:30 UTC


OFFSETS = 100_000  # messages of a topic partition that one task puts in order
DISORDER = 10_000_000  # how many offsets after its place a message can still arrive
PLACE = ["topic", "partition_no"]


def _window_counts(messages: DataFrame, newest: DataFrame) -> DataFrame:
    """On-time and late messages per topic and day window.

    A message is late when it is more than 48 hours older than the newest one with a
    smaller offset in its topic partition. Offsets are cut into ranges: only the
    newest time of each is carried on to the next ones, so a busy partition is spread
    over many tasks. ``newest`` has the newest time of each partition so far.
    """
    ranged = messages.withColumn("range", F.floor(F.col("msg_offset") / F.lit(OFFSETS)))
    earlier = Window.partitionBy(*PLACE).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy(*PLACE, "range").agg(F.max("ts_us").alias("top")).join(newest, PLACE, "left")
    ranges = ranges.select(*PLACE, "range", F.greatest(F.max("top").over(earlier), "newest_us").alias("before_range"))
    own = Window.partitionBy(*PLACE, "range").orderBy("msg_offset").rangeBetween(Window.unboundedPreceding, -1)
    before = F.greatest(F.max("ts_us").over(own), "before_range")
    placed = ranged.join(ranges, [*PLACE, "range"], "left").select(
        "topic",
        (F.col("ts_us") - F.pmod(F.col("ts_us") - F.lit(WINDOW_ORIGIN_US), F.lit(DAY_US))).alias("window_us"),
        F.coalesce(F.col("ts_us") < before - F.lit(LATE_US), F.lit(False)).alias("is_late"),
    )
    return placed.groupBy("topic", "window_us").agg(
        F.count_if(~F.col("is_late")).alias("on_time"), F.count_if("is_late").alias("late")
    )


def _settled_offsets(messages: DataFrame, settled: DataFrame) -> DataFrame:
    """Per topic partition ``settled_to``: all messages up to this offset have arrived.

    ``settled`` has the offsets reached before. Gaps are looked for in ranges of offsets,
    so a busy partition is spread over many tasks. Offsets that are ``DISORDER`` behind
    the newest aren't waited for.
    """
    reached = F.coalesce("settled_to", F.lit(-1)).alias("done")
    offsets = messages.select(*PLACE, "msg_offset").distinct().join(settled, PLACE, "left").select(*PLACE, "msg_offset", reached)
    offsets = offsets.where("msg_offset > done").withColumn("range", F.floor(F.col("msg_offset") / F.lit(OFFSETS)))
    in_range = Window.partitionBy(*PLACE, "range").orderBy("msg_offset")
    begin = F.greatest(F.col("done") + 1, F.col("range") * OFFSETS)
    gapless = F.col("msg_offset") == begin + F.row_number().over(in_range) - 1
    ranges = offsets.withColumn("gapless", gapless).groupBy(*PLACE, "done", "range").agg(
        F.max(F.when(F.col("gapless"), F.col("msg_offset"))).alias("last"), F.max("msg_offset").alias("top")
    )
    by_range = Window.partitionBy(*PLACE).orderBy("range")
    whole = F.coalesce(F.col("last") == (F.col("range") + 1) * OFFSETS - 1, F.lit(False))
    earlier = F.coalesce(F.min(whole).over(by_range.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    next_one = F.col("range") == F.floor((F.col("done") + 1) / F.lit(OFFSETS)) + F.row_number().over(by_range) - 1
    last = ranges.withColumn("in_line", earlier & next_one).groupBy(*PLACE, "done").agg(
        F.max(F.when(F.col("in_line"), F.col("last"))).alias("last"), F.max("top").alias("top")
    )
    return last.select(*PLACE, F.greatest("done", "last", F.col("top") - DISORDER).alias("settled_to"))


class WindowTables:
    """What the window counts keep: sums of settled messages, how far each topic partition
    is settled and its newest time there, and the messages beyond."""

    def __init__(self, work: str):
        self.counts = ReplacedTable(f"{work}/counts", "topic STRING, window_us BIGINT, on_time BIGINT, late BIGINT")
        self.settled = ReplacedTable(f"{work}/settled", "topic STRING, partition_no INT, settled_to BIGINT, newest_us BIGINT")
        self.waiting = ReplacedTable(f"{work}/waiting", "topic STRING, partition_no INT, msg_offset BIGINT, ts_us BIGINT")


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("topic", "window_us").agg(F.sum("on_time").alias("on_time"), F.sum("late").alias("late"))


def stream_window_counts(
    spark: SparkSession, tables: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Messages per topic and one-day event-time window, late ones counted apart.

    Whether a message is late depends on all smaller offsets, which may arrive after it.
    So a message waits until those are there; then it is added to its window's sum, and
    only the newest time of its topic partition is kept. The result counts waiting
    messages by what is known. It doesn't depend on the order in which files arrive, if
    none comes ``DISORDER`` offsets late.
    """
    work = _work(spark, "stream_window_counts", work_dir)
    kept = WindowTables(work)
    msgs = stream_table(spark, tables, "topic_messages", max_files_per_trigger).select(
        *PLACE, "msg_offset", F.unix_micros("ts").alias("ts_us")
    )

    def count(batch: DataFrame, batch_id: int) -> None:
        rows = kept.waiting.read(spark, before=batch_id).unionByName(batch).persist()
        before = kept.settled.read(spark, before=batch_id)
        reached = _settled_offsets(rows, before).persist()
        placed = rows.join(reached, PLACE, "left").withColumn("is_done", F.coalesce(F.col("msg_offset") <= F.col("settled_to"), F.lit(True)))
        done = placed.where("is_done").select(*PLACE, "msg_offset", "ts_us")
        newest = before.select(*PLACE, "newest_us")
        kept.counts.write(_summed(kept.counts.read(spark, before=batch_id).unionByName(_window_counts(done, newest))), batch_id)
        times = before.unionByName(reached.withColumn("newest_us", F.lit(None).cast("bigint"))).unionByName(
            done.select(*PLACE, F.lit(None).cast("bigint").alias("settled_to"), F.col("ts_us").alias("newest_us"))
        )
        sums = times.groupBy(*PLACE).agg(F.max("settled_to").alias("settled_to"), F.max("newest_us").alias("newest_us"))
        kept.settled.write(sums, batch_id)
        kept.waiting.write(placed.where("NOT is_done").select(*PLACE, "msg_offset", "ts_us"), batch_id)
        rows.unpersist()
        reached.unpersist()

    run_available(msgs.writeStream.foreachBatch(count), f"{work}/checkpoint")
    waiting = _window_counts(kept.waiting.read(spark), kept.settled.read(spark).select(*PLACE, "newest_us"))
    return _summed(kept.counts.read(spark).unionByName(waiting)).select(
        "topic",
        F.timestamp_micros("window_us").alias("window_start"),
        F.timestamp_micros(F.col("window_us") + DAY_US).alias("window_end"),
        "on_time",
        "late",
    )


# Category counts ---------------------------------------------------------------


def stream_category_counts(
    spark: SparkSession, tables: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Distinct videos and messages per category from the video message stream.

    A streaming aggregation keeps the running message count per (category,
    videoId); each batch updates the pairs it changed in a keyed table, so a restart
    neither loses nor double counts."""
    work = _work(spark, "stream_category_counts", work_dir)
    table = KeyedTable(f"{work}/pairs", "category STRING, videoId STRING, messages BIGINT", ["category", "videoId"])
    videos = Ms.video_records(Ms.with_parsed(stream_table(spark, tables, "topic_messages", max_files_per_trigger)))
    pairs = videos.groupBy("category", "videoId").agg(F.count(F.lit(1)).alias("messages"))
    run_available(
        pairs.writeStream.outputMode("update").foreachBatch(table.write),
        f"{work}/checkpoint",
    )
    return table.read(spark).groupBy("category").agg(
        F.count(F.lit(1)).alias("videos"), F.sum("messages").cast("bigint").alias("messages")
    )


# Loading messages into tables -----------------------------------------------------


class MessageTables:
    """The folders a message-loading job writes: videos and statistics (one row per
    distinct message text), the quarantine of refused messages, the per-video state
    and the most-viewed board."""

    def __init__(self, work: str):
        self.work = work
        self.videos = f"{work}/videos"
        self.statistics = f"{work}/statistics"
        self.quarantine = f"{work}/quarantine"
        self.state = KeyedTable(f"{work}/video_state", STATE_DDL, ["videoId"])
        self.board = ReplacedTable(f"{work}/top_viewed", BOARD_DDL)
        self.checkpoint = f"{work}/checkpoint"


QUARANTINE_DDL = "topic STRING, partition_no INT, msg_offset BIGINT, reason STRING"
BOARD_DDL = "videoId STRING, category STRING, viewCount BIGINT, likeCount BIGINT"
_LATEST_FIELDS = ["ts", "partition_no", "msg_offset", *COUNTERS]
STATE_DDL = (
    "videoId STRING, rows ARRAY<STRUCT<category: STRING, text_hash: STRING>>, "
    "latest STRUCT<ts: TIMESTAMP, partition_no: INT, msg_offset: BIGINT, "
    + ", ".join(f"{c}: BIGINT" for c in COUNTERS)
    + ">"
)


def loaded_videos(spark: SparkSession, out: MessageTables) -> DataFrame:
    return read_batches(spark, out.videos, VIDEO_DDL).select(*VIDEO_COLUMNS)


def loaded_statistics(spark: SparkSession, out: MessageTables) -> DataFrame:
    return read_batches(spark, out.statistics, STATS_DDL).select("videoId", *COUNTERS)


def quarantined(spark: SparkSession, out: MessageTables) -> DataFrame:
    return read_batches(spark, out.quarantine, QUARANTINE_DDL)


def newest_statistics(spark: SparkSession, out: MessageTables) -> DataFrame:
    """The keyed statistics table: per videoId the newest statistics message (time,
    partition, offset); a late message never replaces a newer one."""
    state = out.state.read(spark).where(F.col("latest").isNotNull())
    return state.select("videoId", *[F.col(f"latest.{c}").alias(c) for c in ["ts", *COUNTERS]])


def _joined_rows(state: DataFrame) -> DataFrame:
    """Joined (video row, newest statistics) rows of videos in ``state``: one per
    distinct video message text, as the loaded tables would join."""
    with_stats = state.where(F.col("latest").isNotNull())
    return with_stats.select("videoId", F.explode("rows").alias("r"), "latest").select(
        "videoId", F.col("r.category").alias("category"), "latest.viewCount", "latest.likeCount"
    )


def _rank_key(prefix: str = "") -> F.Column:
    """The part of the board order a video's counters decide (views, then likes,
    nulls lowest), comparable as a struct."""
    v, lk = F.col(f"{prefix}viewCount"), F.col(f"{prefix}likeCount")
    return F.struct(v.isNotNull().alias("v_set"), v.alias("v"), lk.isNotNull().alias("l_set"), lk.alias("l"))


def _refresh_board(
    spark: SparkSession, out: MessageTables, changed: DataFrame, batch_id: int, k: int = 10
) -> None:
    """Update the board from the videos whose state changed in this batch.

    Rows of unchanged videos keep their order; a changed video whose counters did
    not fall can only move up. So the new board is the top k of the old board
    without the changed videos plus all joined rows of the changed videos - except
    in a category where a board member's counters fell, which is recomputed from
    the whole state.
    """
    prev = out.board.read(spark, before=batch_id)
    ids = changed.select("videoId")
    candidates = _joined_rows(changed)
    kept = prev.join(ids, "videoId", "left_anti")
    old = prev.join(ids, "videoId", "left_semi").select("videoId", "category", _rank_key().alias("old_key"))
    new = candidates.select("videoId", "category", _rank_key().alias("new_key")).distinct()
    same_row = (F.col("o.videoId") == F.col("n.videoId")) & F.col("o.category").eqNullSafe(F.col("n.category"))
    fell = (
        old.alias("o").join(new.alias("n"), same_row, "left")
        .where(F.col("new_key").isNull() | (F.col("new_key") < F.col("old_key")))
        .select(F.col("o.category").alias("fallen"))
        .distinct()
        .persist()
    )
    in_fallen = F.col("category").eqNullSafe(F.col("fallen"))
    merged = kept.unionByName(candidates)
    if fell.isEmpty():
        board = most_viewed(merged, k)
    else:
        full = _joined_rows(out.state.read(spark, before=batch_id + 1))
        recomputed = most_viewed(full.join(fell, in_fallen, "left_semi"), k)
        board = most_viewed(merged.join(fell, in_fallen, "left_anti"), k).unionByName(recomputed)
    out.board.write(board.select("videoId", "category", "viewCount", "likeCount"), batch_id)
    fell.unpersist()


def load_messages(
    spark: SparkSession,
    tables: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    leaderboard: bool = False,
) -> MessageTables:
    """Load the topic stream into the tables and the per-video state, with one query
    for each over the same source."""
    out = MessageTables(_work(spark, "load_messages", work_dir))
    load_tables(spark, tables, out, max_files_per_trigger)
    load_state(spark, tables, out, max_files_per_trigger, leaderboard)
    return out


def load_tables(
    spark: SparkSession, tables: str, out: MessageTables, max_files_per_trigger: int | None = None
) -> None:
    """Append new messages to the video and statistics tables and the quarantine.

    It keeps accepted messages whose (topic, text) it has not seen and refused
    messages whose (topic, partition, offset) it has not seen - Spark's streaming
    deduplication holds those keys in the state store, so a batch costs lookups for
    its own rows.
    """
    parsed = Ms.with_parsed(stream_table(spark, tables, "topic_messages", max_files_per_trigger))
    accepted = F.col("reason").isNull()
    position = F.concat_ws(
        "/", F.col("topic"), F.col("partition_no").cast("string"), F.col("msg_offset").cast("string")
    )
    # The state keeps a SHA-256 of each accepted text rather than the text itself.
    text_key = F.concat_ws("|", F.lit("text"), F.col("topic"), F.sha2(F.col("value"), 256))
    keyed = parsed.withColumn("_dedup", F.when(accepted, text_key).otherwise(position))
    records = Ms.message_records(keyed).dropDuplicates(["_dedup"])

    def write_tables(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ok = batch.where(F.col("reason").isNull())
        write_batch(ok.where(F.col("topic") == Ms.VIDEO_TOPIC).select(*VIDEO_COLUMNS), out.videos, batch_id)
        stats = ok.where(F.col("topic") == Ms.STATISTICS_TOPIC).select("videoId", *COUNTERS)
        write_batch(stats, out.statistics, batch_id)
        refused = batch.where(F.col("reason").isNotNull()).select("topic", "partition_no", "msg_offset", "reason")
        write_batch(refused, out.quarantine, batch_id)
        batch.unpersist()

    run_available(records.writeStream.foreachBatch(write_tables), f"{out.checkpoint}/tables")


def load_state(
    spark: SparkSession,
    tables: str,
    out: MessageTables,
    max_files_per_trigger: int | None = None,
    leaderboard: bool = False,
) -> None:
    """Keep per video, in a streaming aggregation, the distinct video rows and the
    newest statistics message (redelivered copies included, as a copy can be the
    newest); each batch writes the state of the videos it changed and, with
    ``leaderboard``, updates the most-viewed board from them."""
    parsed = Ms.with_parsed(stream_table(spark, tables, "topic_messages", max_files_per_trigger))
    flat = Ms.message_records(parsed).where(F.col("reason").isNull())
    is_video = F.col("topic") == Ms.VIDEO_TOPIC
    row = F.when(is_video, F.struct(F.col("category"), F.sha2(F.col("value"), 256).alias("text_hash")))
    stats = F.when(~is_video, F.struct(*[F.col(c) for c in _LATEST_FIELDS]))
    state = flat.groupBy("videoId").agg(F.collect_set(row).alias("rows"), F.max(stats).alias("latest"))

    def write_state(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        out.state.write(changed, batch_id)
        if leaderboard:
            _refresh_board(spark, out, changed, batch_id)
        changed.unpersist()

    run_available(state.writeStream.outputMode("update").foreachBatch(write_state), f"{out.checkpoint}/state")


def load_video_messages(spark: SparkSession, tables: str) -> DataFrame:
    """The video table loaded from the topic stream, free of redelivered copies."""
    out = MessageTables(_work(spark, "load_messages", None))
    load_tables(spark, tables, out)
    return loaded_videos(spark, out)


def load_statistics_messages(spark: SparkSession, tables: str) -> DataFrame:
    """The statistics table loaded from the topic stream, one row per message text."""
    out = MessageTables(_work(spark, "load_messages", None))
    load_tables(spark, tables, out)
    return loaded_statistics(spark, out)


def stream_latest_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Newest counters per video, upserted batch by batch from the message stream."""
    out = MessageTables(_work(spark, "load_messages", None))
    load_state(spark, tables, out)
    return newest_statistics(spark, out)


def stream_top_viewed(spark: SparkSession, tables: str) -> DataFrame:
    """The per-category most viewed board, updated after every message batch."""
    out = MessageTables(_work(spark, "load_messages", None))
    load_state(spark, tables, out, leaderboard=True)
    return out.board.read(spark).select(*LEADERBOARD_COLUMNS)


# Response ingestion ----------------------------------------------------------------


class IngestTables:
    """What an ingest job writes: the video table (file sink) and the keyed tables of
    statistics and tag rows."""

    def __init__(self, work: str):
        self.work = work
        self.videos = f"{work}/videos"
        self.statistics = KeyedTable(f"{work}/statistics", _STATS_ROW_DDL, ["videoId"])
        self.tags = KeyedTable(f"{work}/tags", _TAGS_ROW_DDL, ["videoId"])
        self.checkpoint = f"{work}/checkpoint"


_STATS_ROW_DDL = "videoId STRING, present BOOLEAN, " + ", ".join(f"{c} BIGINT" for c in COUNTERS)
_TAGS_ROW_DDL = "videoId STRING, present BOOLEAN, categories ARRAY<STRING>, tags ARRAY<STRING>"


def _video_state(search: DataFrame, details: DataFrame) -> DataFrame:
    """Per video: whether any search found it, the keywords that found it and its
    newest detail call (fetch time, response id, then the summary)."""
    summary = detail_summary(details)
    detail = F.struct(
        "fetched_at", "response_id", "items_null", "items_empty", "tags", *[F.col(c) for c in COUNTERS]
    )
    d = summary.select(
        "videoId", F.lit(False).alias("is_hit"), F.lit(None).cast("string").alias("category"), detail.alias("detail")
    )
    detail_type = d.schema["detail"].dataType.simpleString()
    h = video_hits(search).select(
        F.col("item.id.videoId").alias("videoId"),
        F.lit(True).alias("is_hit"),
        "category",
        F.lit(None).cast(detail_type).alias("detail"),
    )
    return h.unionByName(d).groupBy("videoId").agg(
        F.max("is_hit").alias("has_hit"),
        F.collect_set("category").alias("categories"),
        F.max("detail").alias("latest"),
    )


def _state_changes(changed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Statistics and tag rows (or tombstones) for the videos whose state changed."""
    complete = F.col("has_hit") & F.col("latest").isNotNull()
    for c in COUNTERS:
        complete = complete & F.col(f"latest.{c}").isNotNull()
    complete = F.coalesce(complete, F.lit(False))
    stats = changed.select("videoId", complete.alias("present"), *[F.col(f"latest.{c}").alias(c) for c in COUNTERS])
    tagged = complete & F.col("latest.tags").isNotNull()
    tags = changed.select("videoId", tagged.alias("present"), "categories", F.col("latest.tags").alias("tags"))
    return stats, tags


def ingest_responses_stream(
    spark: SparkSession, tables: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Split arriving search and detail responses into the video, statistics and tag
    tables.

    Video hits are appended by a file sink (exactly once through its commit log).
    A streaming aggregation keeps, per video, whether a search found it, the
    keywords that did and its newest detail call; each batch writes statistics and
    tag rows - or tombstones - for just the videos whose state changed. A later
    detail fetch therefore replaces a video's statistics and tags whatever the
    arrival order, and a batch costs work for its own rows only."""
    out = IngestTables(_work(spark, "ingest_responses_stream", work_dir))
    search = stream_table(spark, tables, "search_responses", max_files_per_trigger)
    details = stream_table(spark, tables, "detail_responses", max_files_per_trigger)

    video_sink = videos_from_search(search).writeStream.format("parquet").option("path", out.videos)
    run_available(video_sink, f"{out.checkpoint}/videos")

    def write_changes(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        stats, tags = _state_changes(changed)
        out.statistics.write(stats, batch_id)
        out.tags.write(tags, batch_id)
        changed.unpersist()

    state = _video_state(search, details)
    run_available(state.writeStream.outputMode("update").foreachBatch(write_changes), f"{out.checkpoint}/state")
    return ingested_tables(spark, out.work)["videos"]


def ingested_tables(spark: SparkSession, work_dir: str) -> dict[str, DataFrame]:
    """The three tables an ingest job has written to ``work_dir``: each video's
    newest statistics or tag row wins, and tombstones remove it."""
    out = IngestTables(work_dir)
    if sinks.path_exists(spark, out.videos):
        videos = spark.read.schema(VIDEO_DDL).parquet(out.videos).select(*VIDEO_COLUMNS)
    else:
        videos = spark.createDataFrame([], VIDEO_DDL)
    stats, tags = out.statistics.read(spark), out.tags.read(spark)
    return {
        "videos": videos,
        "statistics": stats.where("present").select("videoId", *COUNTERS),
        "video_tags": tags.where("present").select("videoId", F.explode("categories").alias("category"), "tags"),
    }


# SQL stating the final results, for DuckDB over views named after the tables: a
# stream's final table equals the batch job over the whole input.
STREAM_HOT_TAGS_SQL = HOT_TAGS_SQL
INGEST_RESPONSES_STREAM_SQL = NORMALIZE_VIDEOS_SQL

_VIDEO_COLS_SQL = "videoId, publishedAt, channelId, title, description, url, channelTitle, category"
_COUNTER_COLS_SQL = "viewCount, likeCount, dislikeCount, favoriteCount, commentCount"

_LOAD_VIDEO_MESSAGES_SQL_BODY = f"""
SELECT DISTINCT ON (value) {_VIDEO_COLS_SQL} FROM ({VIDEO_MESSAGE_ROWS_SQL})
"""

LOAD_STATISTICS_MESSAGES_SQL = f"""
SELECT DISTINCT ON (value) videoId, {_COUNTER_COLS_SQL} FROM ({STATISTICS_MESSAGE_ROWS_SQL})
"""

_STREAM_LATEST_STATISTICS_SQL_BODY = f"""
SELECT videoId, ts, {_COUNTER_COLS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY videoId ORDER BY ts DESC, partition_no DESC, msg_offset DESC) AS rn
  FROM ({STATISTICS_MESSAGE_ROWS_SQL})) WHERE rn = 1
"""

STREAM_CATEGORY_COUNTS_SQL = f"""
SELECT category, count(DISTINCT videoId) AS videos, count(*) AS messages
FROM ({VIDEO_MESSAGE_ROWS_SQL}) GROUP BY category
"""

STREAM_TOP_VIEWED_SQL = f"""
WITH v AS ({_LOAD_VIDEO_MESSAGES_SQL_BODY}), s AS ({_STREAM_LATEST_STATISTICS_SQL_BODY}),
j AS (SELECT v.videoId, v.category, s.viewCount, s.likeCount FROM v JOIN s ON v.videoId = s.videoId),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY viewCount DESC NULLS LAST,
        videoId ASC, likeCount DESC NULLS LAST) AS rn FROM j)
SELECT videoId, category, viewCount, likeCount FROM r WHERE rn <= 10
"""

# Late: more than 48 hours before the newest time of any earlier offset of its
# topic partition. Windows are days starting at 06:30 UTC (23,400 s after midnight).
STREAM_WINDOW_COUNTS_SQL = """
WITH m AS (
  SELECT topic, epoch_us(ts) AS t,
         max(epoch_us(ts)) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM topic_messages),
w AS (
  SELECT topic, coalesce(t < newest_before - 172800000000, false) AS late,
         CAST(floor((t - 23400000000) / 86400000000.0) AS BIGINT) * 86400000000 + 23400000000 AS ws
  FROM m)
SELECT topic, make_timestamp(ws) AS window_start, make_timestamp(ws + 86400000000) AS window_end,
       count(*) FILTER (WHERE NOT late) AS on_time, count(*) FILTER (WHERE late) AS late
FROM w GROUP BY topic, ws
"""

LOAD_VIDEO_MESSAGES_SQL = naive_utc(_LOAD_VIDEO_MESSAGES_SQL_BODY, ['publishedAt'])

STREAM_LATEST_STATISTICS_SQL = naive_utc(_STREAM_LATEST_STATISTICS_SQL_BODY, ['ts'])
