"""Cleaning the raw model export: integer checks, typing and labels.

A row is clean when each of its five counter texts, trimmed, is an optional sign
and decimal digits within the signed 64-bit range. ``12.0``, ``n/a``, empty text
and null are not integers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.columns import COUNTERS, int64_text, parse_utc_time

TEXT_COLUMNS = ["videoId", "channelId", "title", "description", "channelTitle", "category"]

TYPED_COLUMNS = [
    "row_no",
    "videoId",
    "publishedAt",
    "channelId",
    "title",
    "description",
    "channelTitle",
    "category",
    *COUNTERS,
]


def clean_condition() -> Column:
    cond = F.lit(True)
    for c in COUNTERS:
        cond = cond & int64_text(c, trim=True).isNotNull()
    return cond


def first_bad_counter() -> Column:
    """Name of the first counter (in report order) that is not an integer."""
    out = None
    for c in COUNTERS:
        bad = int64_text(c, trim=True).isNull()
        out = F.when(bad, F.lit(c)) if out is None else out.when(bad, F.lit(c))
    return out


def split_clean(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, rejected rows with ``bad_column`` and ``bad_value``); together
    they partition the input."""
    flagged = rows.withColumn("_bad", first_bad_counter())
    kept = flagged.where(F.col("_bad").isNull()).drop("_bad")
    bad_value = F.coalesce(*[F.when(F.col("_bad") == c, F.col(c)) for c in COUNTERS])
    rejected = flagged.where(F.col("_bad").isNotNull()).select(
        "row_no", "videoId", F.col("_bad").alias("bad_column"), bad_value.alias("bad_value")
    )
    return kept, rejected


def clean_rows(rows: DataFrame) -> DataFrame:
    return rows.where(clean_condition())


def typed(clean: DataFrame) -> DataFrame:
    """Clean rows with a UTC timestamp publish time and counters as doubles."""
    return clean.select(
        "row_no",
        "videoId",
        parse_utc_time("publishedAt").alias("publishedAt"),
        "channelId",
        "title",
        "description",
        "channelTitle",
        "category",
        *[int64_text(c, trim=True).cast("double").alias(c) for c in COUNTERS],
    )


def first_rows(rows: DataFrame, n: int, order_col: str = "row_no") -> DataFrame:
    """The n rows smallest in ``order_col``; the cap is the feature, so it is a
    bounded per-task top-n merged once (at most n rows leave each task)."""
    return rows.orderBy(F.col(order_col).asc()).limit(n)
