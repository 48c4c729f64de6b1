"""Publishing records as topic messages and checking stored messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewpulse.operators import messages as Ms
from viewpulse.sources.tables import read_table


def publish_video_messages(spark: SparkSession, tables: str) -> DataFrame:
    """One unkeyed JSON message per video row for the video topic."""
    return Ms.video_messages(read_table(spark, tables, "videos"))


def publish_statistics_messages(spark: SparkSession, tables: str) -> DataFrame:
    """One unkeyed JSON message per complete counter snapshot for the statistics topic."""
    return Ms.statistics_messages(read_table(spark, tables, "video_statistics"))


def write_messages(messages: DataFrame, folder: str) -> None:
    """Append (topic, value) rows to a message folder, one sub-folder per topic; a
    broker sink takes the same two columns (``format('kafka')``)."""
    messages.write.mode("append").partitionBy("topic").json(folder)


def publish_to_broker(messages: DataFrame, servers: str) -> None:
    """Send (topic, value) rows to a Kafka-compatible broker (needs the connector)."""
    messages.write.format("kafka").option("kafka.bootstrap.servers", servers).save()


def quarantine_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored topic message the loaders refuse, with the reason."""
    messages = read_table(spark, tables, "topic_messages")
    return Ms.refused(Ms.with_parsed(messages))


# SQL stating what the message jobs return, for DuckDB over views named after the
# tables. A value must be one complete JSON object; a counter is a JSON string of
# digits or a non-negative JSON integer within 64 bits.
_COUNTERS = ["viewCount", "likeCount", "dislikeCount", "favoriteCount", "commentCount"]


def _counter_ok_sql(c: str) -> str:
    path = f"'$.{c}'"
    return (
        f"((json_type(value, {path}) = 'VARCHAR' AND regexp_matches(json_extract_string(value, {path}), '^[0-9]+$')"
        f" AND TRY_CAST(json_extract_string(value, {path}) AS BIGINT) IS NOT NULL)"
        f" OR (json_type(value, {path}) IN ('BIGINT', 'UBIGINT')"
        f" AND TRY_CAST(json_extract_string(value, {path}) AS BIGINT) >= 0))"
    )


_OBJECTS_SQL = """
  SELECT * FROM topic_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
"""

_CHECKED_SQL = f"""
  SELECT *, json_type(value, '$.videoId') = 'VARCHAR' AS has_id,
         {" AND ".join(_counter_ok_sql(c) for c in _COUNTERS)} AS counters_ok
  FROM ({_OBJECTS_SQL})
"""

QUARANTINE_MESSAGES_SQL = f"""
SELECT topic, partition_no, msg_offset, 'malformed' AS reason FROM topic_messages
WHERE NOT coalesce(json_valid(value), false) OR json_type(value) <> 'OBJECT'
UNION ALL
SELECT topic, partition_no, msg_offset,
  CASE WHEN NOT coalesce(has_id, false) THEN 'no_id'
       WHEN topic = 'statistics_topic' AND NOT coalesce(counters_ok, false) THEN 'incomplete'
       WHEN topic IS NULL OR topic NOT IN ('videos_topic', 'statistics_topic') THEN 'unknown_topic' END
FROM ({_CHECKED_SQL})
WHERE NOT coalesce(has_id, false)
   OR (topic = 'statistics_topic' AND NOT coalesce(counters_ok, false))
   OR topic IS NULL OR topic NOT IN ('videos_topic', 'statistics_topic')
"""

# RFC 3339 text: date, 'T', time with optional fraction, then Z or an offset.
_RFC3339_RE = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$'"

VIDEO_MESSAGE_ROWS_SQL = f"""
  SELECT json_extract_string(value, '$.videoId') AS videoId,
         CASE WHEN regexp_matches(json_extract_string(value, '$.publishedAt'), {_RFC3339_RE})
              THEN TRY_CAST(json_extract_string(value, '$.publishedAt') AS TIMESTAMPTZ) END AS publishedAt,
         json_extract_string(value, '$.channelId') AS channelId,
         json_extract_string(value, '$.title') AS title,
         json_extract_string(value, '$.description') AS description,
         json_extract_string(value, '$.url') AS url,
         json_extract_string(value, '$.channelTitle') AS channelTitle,
         json_extract_string(value, '$.category') AS category,
         value, ts, partition_no, msg_offset
  FROM ({_CHECKED_SQL}) WHERE topic = 'videos_topic' AND has_id
"""

STATISTICS_MESSAGE_ROWS_SQL = f"""
  SELECT json_extract_string(value, '$.videoId') AS videoId,
         {", ".join(f"CAST(json_extract_string(value, '$.{c}') AS BIGINT) AS {c}" for c in _COUNTERS)},
         value, ts, partition_no, msg_offset
  FROM ({_CHECKED_SQL}) WHERE topic = 'statistics_topic' AND has_id AND counters_ok
"""
