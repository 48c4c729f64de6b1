"""Snapshotting the operational tables into columnar storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewpulse.session import run_folder
from viewpulse.sources import sinks
from viewpulse.sources.tables import conform, null_key_rows, read_jdbc_table, read_table

IMPORTED = ["videos", "video_statistics"]


def snapshot_table(spark: SparkSession, source: DataFrame, name: str, dest_root: str) -> int:
    """Validate ``source`` against the declared schema of ``name`` and write it as
    the next version under ``dest_root/name``; readers switch to the new version
    only once it has committed. Returns the version number."""
    source = conform(source, name)
    if not null_key_rows(source, name).isEmpty():
        raise ValueError(f"{name}: rows with a null key")
    table_root = f"{dest_root.rstrip('/')}/{name}"
    version = sinks.next_version(spark, table_root)
    sinks.write_version(source, table_root, version)
    return version


def import_from_database(
    spark: SparkSession, url: str, dest_root: str, bounds: dict[str, tuple[str, int, int, int]]
) -> None:
    """Read each table over JDBC in parallel ranges - ``bounds[name]`` is
    (numeric column, lower, upper, partitions) - and snapshot it."""
    for name in IMPORTED:
        column, lower, upper, parts = bounds[name]
        source = read_jdbc_table(spark, url, name, column, lower, upper, parts)
        snapshot_table(spark, source, name, dest_root)


def import_database_tables(spark: SparkSession, tables: str, dest_root: str | None = None) -> DataFrame:
    """Snapshot the video and counter tables (here read from stored copies of the
    database tables) and return the row count of each snapshot."""
    dest_root = dest_root or run_folder(spark, "import_database_tables")
    counts = []
    for name in IMPORTED:
        version = snapshot_table(spark, read_table(spark, tables, name), name, dest_root)
        counts.append((name, sinks.read_version(spark, f"{dest_root}/{name}", version).count()))
    return spark.createDataFrame(counts, "table string, rows bigint")


# SQL stating what the job returns, for DuckDB over views named after the tables.
IMPORT_DATABASE_TABLES_SQL = """
SELECT 'videos' AS "table", count(*) AS rows FROM videos
UNION ALL SELECT 'video_statistics', count(*) FROM video_statistics
"""
