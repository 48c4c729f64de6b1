"""Model input jobs: cleaning, typing, labelling, splitting and exporting the rows
the top-video classifier trains on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.functions.columns import md5_unit_interval, parse_utc_time, utc_plain_text
from viewpulse.functions.sql import naive_utc
from viewpulse.operators import cleaning as C
from viewpulse.operators.joins import label_membership
from viewpulse.operators.ranking import rank_in_groups, top_k_per_group
from viewpulse.sources import sinks
from viewpulse.sources.tables import read_table

# Columns whose whole values become one-hot indicators, in feature order.
LEVEL_COLUMNS = ["title", "description", "channelTitle", "category", "publishedAt"]


def _rows(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "model_rows")


def _top(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "top_videos")


def labelled(clean: DataFrame, top: DataFrame) -> DataFrame:
    return label_membership(clean, top, "videoId", "top_view")


def split_side(seed: int = 1, test_share: float = 0.25) -> F.Column:
    """'test' or 'train' from a seeded hash of videoId: equal ids share a side,
    whatever the partitioning or row order."""
    return F.when(md5_unit_interval(F.col("videoId"), seed) < test_share, F.lit("test")).otherwise(F.lit("train"))


def clean_counters_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Export rows dropped because a counter is not an integer, with the first bad column."""
    return C.split_clean(_rows(spark, tables))[1]


def coerce_model_types(spark: SparkSession, tables: str) -> DataFrame:
    """Clean export rows with typed columns."""
    return C.typed(C.clean_rows(_rows(spark, tables)))


def capped_model_rows(spark: SparkSession, tables: str, n: int = 30000) -> DataFrame:
    """The first n export rows in file order, then only the clean ones."""
    first = C.first_rows(_rows(spark, tables), n)
    return C.clean_rows(first).select("row_no", "videoId")


def model_row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Total, rejected, kept and positive rows of the export, and distinct top ids,
    in one aggregation over the labelled rows and the list."""
    top = _top(spark, tables)
    rows = labelled(_rows(spark, tables).withColumn("_clean", C.clean_condition()), top)
    both = rows.select("_clean", "top_view", F.lit(None).cast("string").alias("_top_id")).unionByName(
        top.select(F.lit(None).cast("boolean").alias("_clean"), F.lit(None).cast("boolean").alias("top_view"),
                   F.col("videoId").alias("_top_id"))
    )
    return both.agg(
        F.count("_clean").alias("total"),
        F.count_if(~F.col("_clean")).alias("rejected"),
        F.count_if(F.col("_clean")).alias("kept"),
        F.count_if(F.col("_clean") & F.col("top_view")).alias("positives"),
        F.count_distinct("_top_id").alias("distinct_top_ids"),
    )


def find_video_id(spark: SparkSession, tables: str, text: str = "-_") -> DataFrame:
    """Export rows whose videoId contains ``text`` (plain substring, case-sensitive)."""
    rows = _rows(spark, tables)
    return rows.where(F.col("videoId").contains(F.lit(text))).select("row_no", "videoId", "category")


def label_top_videos(spark: SparkSession, tables: str) -> DataFrame:
    """Every clean row labelled by whether its video is on the top list."""
    clean = C.clean_rows(_rows(spark, tables)).select("row_no", "videoId", "category")
    return labelled(clean, _top(spark, tables))


def top_list_members(spark: SparkSession, tables: str) -> DataFrame:
    """Clean rows whose video is on the top list (never repeated by list repeats)."""
    clean = C.clean_rows(_rows(spark, tables)).select("row_no", "videoId", "category")
    ids = _top(spark, tables).select("videoId").where(F.col("videoId").isNotNull())
    return clean.join(ids, "videoId", "left_semi").select("row_no", "videoId", "category")


def positive_videos(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct top-labelled videos of the clean rows, with their row counts."""
    members = top_list_members(spark, tables)
    return members.groupBy("videoId").agg(F.count(F.lit(1)).alias("rows"))


def model_table(spark: SparkSession, tables: str) -> DataFrame:
    """Clean, typed and labelled export rows."""
    return labelled(C.typed(C.clean_rows(_rows(spark, tables))), _top(spark, tables))


def export_model_table(spark: SparkSession, tables: str) -> DataFrame:
    """The clean, typed and labelled model table (see ``write_model_table``)."""
    return model_table(spark, tables).select(*C.TYPED_COLUMNS, "top_view")


# Null is written as \N so that it stays distinct from empty text, which is
# written as "" (the same convention as Hive and MySQL exports).
_NULL_MARK = {"nullValue": "\\N"}
_EMPTY_READ = {"emptyValue": ""}


def write_model_table(table: DataFrame, path: str) -> None:
    """Write the model table as headed CSV with its ``row_no`` index column; text
    with commas, quotes and newlines is quoted so it reads back unchanged."""
    table.write.mode("errorifexists").options(**sinks.CSV_WRITE_OPTIONS, **_NULL_MARK).csv(path)


def read_model_table(spark: SparkSession, path: str) -> DataFrame:
    schema = (
        "row_no BIGINT, videoId STRING, publishedAt TIMESTAMP, channelId STRING, title STRING, "
        "description STRING, channelTitle STRING, category STRING, viewCount DOUBLE, likeCount DOUBLE, "
        "dislikeCount DOUBLE, favoriteCount DOUBLE, commentCount DOUBLE, top_view BOOLEAN"
    )
    return spark.read.options(**sinks.CSV_READ_OPTIONS, **_NULL_MARK, **_EMPTY_READ).schema(schema).csv(path)


def level_values(clean: DataFrame) -> DataFrame:
    """(column, value) for every non-null value of the one-hot columns; the publish
    time is the UTC text 'yyyy-MM-dd HH:mm:ss' of the parsed timestamp."""
    parts = []
    for c in LEVEL_COLUMNS:
        value = utc_plain_text(parse_utc_time(F.col(c))) if c == "publishedAt" else F.col(c)
        parts.append(clean.select(F.lit(c).alias("column"), value.alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("value").isNotNull())


def feature_levels(spark: SparkSession, tables: str) -> DataFrame:
    """The one-hot vocabulary: each column's distinct values numbered in code-point
    order, with the feature name '<column>_dum_<value>'.

    Numbering is a ranking per column; a column with millions of levels is ranked
    with a global sort, never in one task.
    """
    values = level_values(C.clean_rows(_rows(spark, tables))).distinct()
    ranked = rank_in_groups(values, ["column"], [F.col("value").asc()], "level_index")
    return ranked.select(
        "column",
        "value",
        (F.col("level_index") - 1).cast("int").alias("level_index"),
        F.concat(F.col("column"), F.lit("_dum_"), F.col("value")).alias("feature"),
    )


def feature_level_cap(spark: SparkSession, tables: str, n: int = 1000) -> DataFrame:
    """The n most frequent raw values of each one-hot column, ties by value."""
    clean = C.clean_rows(_rows(spark, tables))
    parts = [clean.select(F.lit(c).alias("column"), F.col(c).alias("value")) for c in LEVEL_COLUMNS]
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    counts = values.where(F.col("value").isNotNull()).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return top_k_per_group(counts, ["column"], [F.col("rows").desc(), F.col("value").asc()], n)


def train_test_split(spark: SparkSession, tables: str, seed: int = 1) -> DataFrame:
    """Each clean row's side, about 75 train to 25 test, from a seeded id hash."""
    clean = C.clean_rows(_rows(spark, tables))
    return clean.select("row_no", "videoId", split_side(seed).alias("split"))


# SQL stating what each job returns, for DuckDB over views named after the tables. ------------------------

_CLEAN_SQL = " AND ".join(
    f"regexp_matches(trim({c}), '^[+-]?[0-9]+$') AND TRY_CAST(trim({c}) AS BIGINT) IS NOT NULL"
    for c in ["viewCount", "likeCount", "dislikeCount", "favoriteCount", "commentCount"]
)

CLEAN_ROWS_SQL = f"SELECT * FROM model_rows WHERE coalesce({_CLEAN_SQL}, false)"

LABEL_TOP_VIDEOS_SQL = f"""
SELECT r.row_no, r.videoId, r.category,
       r.videoId IN (SELECT videoId FROM top_videos WHERE videoId IS NOT NULL) AS top_view
FROM ({CLEAN_ROWS_SQL}) r
"""

TOP_LIST_MEMBERS_SQL = f"""
SELECT r.row_no, r.videoId, r.category FROM ({CLEAN_ROWS_SQL}) r
WHERE r.videoId IN (SELECT videoId FROM top_videos)
"""

POSITIVE_VIDEOS_SQL = f"""
SELECT videoId, count(*) AS rows FROM ({TOP_LIST_MEMBERS_SQL}) GROUP BY videoId
"""

MODEL_ROW_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM model_rows) AS total,
       (SELECT count(*) FROM model_rows) - (SELECT count(*) FROM ({CLEAN_ROWS_SQL})) AS rejected,
       (SELECT count(*) FROM ({CLEAN_ROWS_SQL})) AS kept,
       (SELECT count(*) FROM ({TOP_LIST_MEMBERS_SQL})) AS positives,
       (SELECT count(DISTINCT videoId) FROM top_videos) AS distinct_top_ids
"""

FIND_VIDEO_ID_SQL = "SELECT row_no, videoId, category FROM model_rows WHERE contains(videoId, '-_')"

CAPPED_MODEL_ROWS_SQL = f"""
SELECT row_no, videoId FROM (SELECT * FROM model_rows ORDER BY row_no LIMIT 30000)
WHERE coalesce({_CLEAN_SQL}, false)
"""


_COUNTER_NAMES = ["viewCount", "likeCount", "dislikeCount", "favoriteCount", "commentCount"]


def _is_clean_sql(c: str) -> str:
    return f"coalesce(regexp_matches(trim({c}), '^[+-]?[0-9]+$') AND TRY_CAST(trim({c}) AS BIGINT) IS NOT NULL, false)"


CLEAN_COUNTERS_REJECTS_SQL = f"""
WITH f AS (SELECT row_no, videoId,
  CASE {" ".join(f"WHEN NOT {_is_clean_sql(c)} THEN '{c}'" for c in _COUNTER_NAMES)} END AS bad_column,
  {", ".join(_COUNTER_NAMES)} FROM model_rows)
SELECT row_no, videoId, bad_column,
  CASE bad_column {" ".join(f"WHEN '{c}' THEN {c}" for c in _COUNTER_NAMES)} END AS bad_value
FROM f WHERE bad_column IS NOT NULL
"""

FEATURE_LEVEL_CAP_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_ROWS_SQL})),
v AS (SELECT 'title' AS "column", title AS value FROM c UNION ALL
      SELECT 'description', description FROM c UNION ALL
      SELECT 'channelTitle', channelTitle FROM c UNION ALL
      SELECT 'category', category FROM c UNION ALL
      SELECT 'publishedAt', publishedAt FROM c),
n AS (SELECT "column", value, count(*) AS rows FROM v WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT "column", value, rows FROM (
  SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY rows DESC, value ASC) AS rn FROM n)
WHERE rn <= 1000
"""

_PLAIN_TIME_RE = "'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'"
_RFC3339_RE = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$'"
_TYPED_SQL = f"""
  SELECT row_no, videoId,
         CASE WHEN regexp_matches(publishedAt, {_PLAIN_TIME_RE}) THEN TRY_CAST(publishedAt || 'Z' AS TIMESTAMPTZ)
              WHEN regexp_matches(publishedAt, {_RFC3339_RE}) THEN TRY_CAST(publishedAt AS TIMESTAMPTZ) END
           AS publishedAt,
         channelId, title, description, channelTitle, category,
         CAST(CAST(trim(viewCount) AS BIGINT) AS DOUBLE) AS viewCount,
         CAST(CAST(trim(likeCount) AS BIGINT) AS DOUBLE) AS likeCount,
         CAST(CAST(trim(dislikeCount) AS BIGINT) AS DOUBLE) AS dislikeCount,
         CAST(CAST(trim(favoriteCount) AS BIGINT) AS DOUBLE) AS favoriteCount,
         CAST(CAST(trim(commentCount) AS BIGINT) AS DOUBLE) AS commentCount
  FROM ({CLEAN_ROWS_SQL})
"""

COERCE_MODEL_TYPES_SQL = naive_utc(_TYPED_SQL, ['publishedAt'])

_EXPORT_MODEL_TABLE_SQL_BODY = f"""
SELECT t.*, t.videoId IN (SELECT videoId FROM top_videos WHERE videoId IS NOT NULL) AS top_view
FROM ({_TYPED_SQL}) t
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT row_no, videoId,
       CASE WHEN CAST(('0x' || substr(md5('1:' || videoId), 1, 8)) AS BIGINT) / 4294967296.0 < 0.25
            THEN 'test' ELSE 'train' END AS split
FROM ({CLEAN_ROWS_SQL})
"""

FEATURE_LEVELS_SQL = f"""
WITH t AS ({_TYPED_SQL}),
v AS (SELECT DISTINCT * FROM (
      SELECT 'title' AS "column", title AS value FROM t UNION ALL
      SELECT 'description', description FROM t UNION ALL
      SELECT 'channelTitle', channelTitle FROM t UNION ALL
      SELECT 'category', category FROM t UNION ALL
      SELECT 'publishedAt', strftime(publishedAt AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') FROM t)
      WHERE value IS NOT NULL)
SELECT "column", value,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY value) - 1 AS INTEGER) AS level_index,
       "column" || '_dum_' || value AS feature
FROM v
"""

EXPORT_MODEL_TABLE_SQL = naive_utc(_EXPORT_MODEL_TABLE_SQL_BODY, ['publishedAt'])
