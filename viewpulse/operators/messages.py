"""Topic messages: validating, parsing and serialising video and statistics records.

A message value must be exactly one complete JSON object. Video messages need a
string ``videoId``; statistics messages also need all five counters, each a JSON
string of digits or a JSON integer (no sign, spaces or fraction) within 64 bits.
All parsing is Spark's own (``try_parse_json`` and variant access), so it stays
on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.columns import (
    COUNTERS,
    json_fields,
    json_object,
    parse_rfc3339,
    utc_rfc3339_text,
    variant_counter,
    variant_string,
    variant_text,
    with_computed_once,
)
from viewpulse.schemas import VIDEO_COLUMNS
from viewpulse.session import accept_repeated_json_keys

VIDEO_TOPIC = "videos_topic"
STATISTICS_TOPIC = "statistics_topic"


MESSAGE_FIELDS = VIDEO_COLUMNS + COUNTERS


def with_parsed(messages: DataFrame) -> DataFrame:
    """Messages with ``f`` (the object's members as variants, read in one pass),
    ``vid`` (a string videoId or null), the five counters ``_<name>`` and
    ``reason``, why a loader refuses the message (null when accepted)."""
    accept_repeated_json_keys(messages.sparkSession)
    obj = json_object(F.col("value"))
    parsed = with_computed_once(messages, {"is_object": obj.isNotNull(), "f": json_fields(obj, MESSAGE_FIELDS)})
    fields = {"vid": variant_string(F.col("f.videoId"))}
    fields.update({f"_{c}": variant_counter(F.col(f"f.{c}")) for c in COUNTERS})
    parsed = with_computed_once(parsed, fields)
    return with_computed_once(parsed, {"reason": refusal_reason()})


def refusal_reason() -> Column:
    """Why a parsed message is refused, or null when a loader accepts it."""
    counters_ok = F.lit(True)
    for c in COUNTERS:
        counters_ok = counters_ok & F.col(f"_{c}").isNotNull()
    known = F.col("topic").isin(VIDEO_TOPIC, STATISTICS_TOPIC)
    return (
        F.when(~F.col("is_object"), F.lit("malformed"))
        .when(F.col("vid").isNull(), F.lit("no_id"))
        .when((F.col("topic") == STATISTICS_TOPIC) & ~counters_ok, F.lit("incomplete"))
        .when(~known | F.col("topic").isNull(), F.lit("unknown_topic"))
    )


def video_records(parsed: DataFrame) -> DataFrame:
    """The eight video fields of accepted video messages (one row per message)."""
    ok = parsed.where((F.col("topic") == VIDEO_TOPIC) & F.col("reason").isNull())
    fields = [F.col("vid").alias("videoId")]
    for c in VIDEO_COLUMNS[1:]:
        text = variant_text(F.col(f"f.{c}"))
        fields.append((parse_rfc3339(text) if c == "publishedAt" else text).alias(c))
    return ok.select(*fields, "value", "ts", "partition_no", "msg_offset")


def statistics_records(parsed: DataFrame) -> DataFrame:
    """videoId and the five counters of accepted statistics messages."""
    ok = parsed.where((F.col("topic") == STATISTICS_TOPIC) & F.col("reason").isNull())
    return ok.select(
        F.col("vid").alias("videoId"),
        *[F.col(f"_{c}").alias(c) for c in COUNTERS],
        "value",
        "ts",
        "partition_no",
        "msg_offset",
    )


def message_records(parsed: DataFrame) -> DataFrame:
    """Parsed messages as flat records: topic, text, position, ``reason`` (null when
    accepted), the eight video fields and the five counters (fields that do not
    belong to the topic, or to a refused message, are null). Extra columns of the
    input are kept."""
    ok = F.col("reason").isNull()
    is_video = ok & (F.col("topic") == VIDEO_TOPIC)
    is_stats = ok & (F.col("topic") == STATISTICS_TOPIC)
    fields = [F.when(ok, F.col("vid")).alias("videoId")]
    for c in VIDEO_COLUMNS[1:]:
        text = variant_text(F.col(f"f.{c}"))
        fields.append(F.when(is_video, parse_rfc3339(text) if c == "publishedAt" else text).alias(c))
    counters = [F.when(is_stats, F.col(f"_{c}")).alias(c) for c in COUNTERS]
    extra = [c for c in parsed.columns if c.startswith("_") and c not in {f"_{n}" for n in COUNTERS}]
    return parsed.select("topic", "value", "ts", "partition_no", "msg_offset", "reason", *fields, *counters, *extra)


def refused(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("topic", "partition_no", "msg_offset", "reason")


def distinct_values(records: DataFrame, cols: list[str]) -> DataFrame:
    """One row per distinct message text: redelivered copies collapse."""
    return records.dropDuplicates(["value"]).select(*cols)


def video_messages(videos: DataFrame) -> DataFrame:
    """(topic, value) per video row: a JSON object with the eight fields, nulls as
    JSON null and the publish time as RFC 3339 UTC text."""
    record = F.struct(
        *[(utc_rfc3339_text(F.col(c)) if c == "publishedAt" else F.col(c)).alias(c) for c in VIDEO_COLUMNS]
    )
    return videos.select(
        F.lit(VIDEO_TOPIC).alias("topic"), F.to_json(record, {"ignoreNullFields": "false"}).alias("value")
    )


def statistics_messages(statistics: DataFrame) -> DataFrame:
    """(topic, value) per complete counter snapshot, counters as decimal strings."""
    complete = statistics
    for c in COUNTERS:
        complete = complete.where(F.col(c).isNotNull())
    record = F.struct(*[F.col(c).cast("string").alias(c) for c in COUNTERS], F.col("videoId"))
    return complete.select(F.lit(STATISTICS_TOPIC).alias("topic"), F.to_json(record).alias("value"))
