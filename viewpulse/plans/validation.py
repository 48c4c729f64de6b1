"""Checks of the stored crawl tables before reports run on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.session import run_folder
from viewpulse.sources.tables import conform, table_path

# Each table with the one that should know its videos.
PARTNERS = {"videos": "video_statistics", "video_statistics": "videos", "video_tags": "videos"}
PROBLEMS = ["repeated", "incomplete", "unmatched"]


def repeated_rows(rows: DataFrame) -> DataFrame:
    """Rows that occur more than once, with how often they do beyond the first (``times``).

    Only hashes are counted for all rows; whole rows are compared where a hash repeats.
    Nulls equal nulls, and lists compare in order.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(*rows.columns))
    again = hashed.groupBy("_hash").agg(F.count("*").alias("_n")).where("_n > 1")
    suspects = hashed.join(again, "_hash", "left_semi")
    return suspects.groupBy(*rows.columns).agg((F.count("*") - 1).alias("times")).where("times > 0")


def incomplete_rows(rows: DataFrame) -> DataFrame:
    """Rows with a null column. Empty texts and lists aren't null."""
    return rows.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in rows.columns])).withColumn("times", F.lit(1))


def unmatched_rows(rows: DataFrame, partner: DataFrame) -> DataFrame:
    """Rows whose videoId is in no row of ``partner``; a null one is in none."""
    return rows.join(partner.select("videoId").distinct(), "videoId", "left_anti").select(*rows.columns).withColumn("times", F.lit(1))


def rows_with_problems(rows: DataFrame, partner: DataFrame) -> DataFrame:
    """All rows of a table that have a problem, once for each, with its name."""
    found = dict(zip(PROBLEMS, (repeated_rows(rows), incomplete_rows(rows), unmatched_rows(rows, partner)), strict=True))
    named = [df.withColumn("problem", F.lit(name)).withColumn("times", F.col("times").cast("bigint")) for name, df in found.items()]
    return reduce(DataFrame.unionByName, named)


def validate_tables(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Count the rows of each crawl table that are repeated, incomplete or without a
    partner in the other table.

    A table with a missing, extra or differently typed column is refused. The rows found
    are written to ``quarantine``, a folder for each table, with the problem's name and
    how many rows it stands for.
    """
    quarantine = quarantine or run_folder(spark, "validate_tables")
    stored = {name: conform(spark.read.parquet(table_path(tables, name)), name) for name in PARTNERS}
    counts = []
    for name, partner in PARTNERS.items():
        rows_with_problems(stored[name], stored[partner]).write.mode("errorifexists").parquet(f"{quarantine}/{name}")
        found = spark.read.parquet(f"{quarantine}/{name}").groupBy("problem").agg(F.sum("times").alias("rows"))
        rows = {r.problem: r["rows"] for r in found.collect()}
        total = stored[name].count()
        counts += [(name, problem, rows.get(problem, 0), total) for problem in PROBLEMS]
    return spark.createDataFrame(counts, "table string, problem string, rows bigint, total bigint")


# SQL stating what the job returns, for DuckDB over views named after the tables.
VALIDATE_TABLES_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS "table", problem, rows, (SELECT count(*) FROM {name}) AS total FROM (
  SELECT 'repeated' AS problem, (SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS rows
  UNION ALL SELECT 'incomplete', count(*) FROM {name} t WHERE {" OR ".join(f"{c} IS NULL" for c in columns)}
  UNION ALL SELECT 'unmatched', count(*) FROM {name} t WHERE NOT EXISTS (SELECT 1 FROM {PARTNERS[name]} p WHERE p.videoId = t.videoId))
"""
    for name, columns in {
        "videos": ["videoId", "publishedAt", "channelId", "title", "description", "url", "channelTitle", "category"],
        "video_statistics": ["videoId", "viewCount", "likeCount", "dislikeCount", "favoriteCount", "commentCount"],
        "video_tags": ["videoId", "category", "tags"],
    }.items()
)
