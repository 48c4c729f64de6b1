"""The joined view of video records and counter snapshots, and joins on uneven keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.columns import COUNTERS


def video_stats(videos: DataFrame, statistics: DataFrame) -> DataFrame:
    """Every pair of a video row and a statistics row with the same ``videoId``.

    Plain inner-join semantics: unmatched rows drop, repeats on either side
    multiply. Only the columns the reports read are kept, so both scans prune.
    Adaptive execution splits a skewed ``videoId`` partition at run time.
    """
    v = videos.select("videoId", "category")
    s = statistics.select("videoId", *COUNTERS)
    return v.join(s, "videoId", "inner").select("videoId", "category", *COUNTERS)


def per_video_statistics(statistics: DataFrame) -> DataFrame:
    """Per videoId: snapshot rows, and count and exact sum of non-null views and likes."""
    return statistics.groupBy("videoId").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count("viewCount").alias("view_n"),
        F.sum(F.col("viewCount").cast("decimal(38,0)")).alias("view_sum"),
        F.count("likeCount").alias("like_n"),
        F.sum(F.col("likeCount").cast("decimal(38,0)")).alias("like_sum"),
        F.max("viewCount").alias("max_views"),
    )


def label_membership(
    rows: DataFrame, listed: DataFrame, key: str = "videoId", flag: str = "top_view"
) -> DataFrame:
    """Add a boolean ``flag``: whether ``key`` equals some key of ``listed``.

    The list is reduced to distinct keys first, so repeated list entries never
    repeat rows; adaptive execution broadcasts it when it is small at run time.
    """
    members = listed.select(F.col(key).alias("_member")).where(F.col("_member").isNotNull()).distinct()
    members = members.withColumn("_hit", F.lit(True))
    joined = rows.join(members, rows[key] == members["_member"], "left")
    return joined.withColumn(flag, F.coalesce(F.col("_hit"), F.lit(False))).drop("_member", "_hit")


BROADCAST_KEYS = 10_000


def join_by_frequency(rows: DataFrame, table: DataFrame, key: str, frequency: str, most: int = BROADCAST_KEYS) -> DataFrame:
    """``rows`` with the columns of ``table``, which has one row for each ``key`` and in
    ``frequency`` how many rows have it.

    A key that more than one row in ``most`` has is one of at most ``most`` such keys.
    Their part of the table is broadcast, so their rows stay where they are; only rows of
    the other keys are shuffled, and none of those fills a task.
    """
    total = rows.count()
    frequent = F.col(frequency) * most > total
    often, seldom = table.where(frequent), table.where(~frequent)
    there = rows.join(F.broadcast(often), key)
    others = rows.join(F.broadcast(often.select(key)), key, "left_anti").join(seldom, key)
    return there.unionByName(others)
