"""Category reports over the joined view of videos and counter snapshots.

Every report reads the same joined rows: each pair of a video row and a statistics
row with equal ``videoId`` (repeats multiply). Leaderboards cut per category with a
partial per-task limit, totals use the first k rows of the view leaderboard, and
averages aggregate per video before the join so a heavily repeated id costs one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.functions.columns import COUNTERS
from viewpulse.operators.joins import per_video_statistics, video_stats
from viewpulse.operators.ranking import rank_in_groups, top_k_per_group
from viewpulse.session import run_folder
from viewpulse.sources import sinks
from viewpulse.sources.tables import read_table

LEADERBOARD_COLUMNS = ["videoId", "category", "viewCount", "likeCount"]


def by_views() -> list[Column]:
    """Leaderboard order by views: most views first, then videoId, then most likes."""
    return [F.col("viewCount").desc_nulls_last(), F.col("videoId").asc(), F.col("likeCount").desc_nulls_last()]


def by_likes() -> list[Column]:
    """Leaderboard order by likes: most likes first, then videoId, then most views."""
    return [F.col("likeCount").desc_nulls_last(), F.col("videoId").asc(), F.col("viewCount").desc_nulls_last()]


def by_metric(metric: str) -> list[Column]:
    if metric not in COUNTERS:
        raise ValueError(f"unknown counter {metric!r}")
    return [F.col(metric).desc_nulls_last(), F.col("videoId").asc(), F.col("viewCount").desc_nulls_last()]


def _joined(spark: SparkSession, tables: str) -> DataFrame:
    return video_stats(read_table(spark, tables, "videos"), read_table(spark, tables, "video_statistics"))


# DataFrame-level reports -------------------------------------------------------


def most_viewed(joined: DataFrame, k: int = 10) -> DataFrame:
    return top_k_per_group(joined, ["category"], by_views(), k).select(*LEADERBOARD_COLUMNS)


def most_liked(joined: DataFrame, k: int = 10) -> DataFrame:
    return top_k_per_group(joined, ["category"], by_likes(), k).select(*LEADERBOARD_COLUMNS)


def top_totals(joined: DataFrame, k: int = 100) -> DataFrame:
    """Per category, the four counter sums of its first k rows by views."""
    top = top_k_per_group(joined, ["category"], by_views(), k)
    return top.groupBy("category").agg(
        F.sum("viewCount").alias("sumViewCount"),
        F.sum("likeCount").alias("sumLikeCount"),
        F.sum("dislikeCount").alias("sumDislikeCount"),
        F.sum("favoriteCount").alias("sumFavoriteCount"),
    )


def view_totals(joined: DataFrame, k: int = 100) -> DataFrame:
    """Categories by the view sum of their first k rows, highest first."""
    totals = top_totals(joined, k).select("category", "sumViewCount")
    return totals.orderBy(F.col("sumViewCount").desc(), F.col("category").asc())


def _half_up_2(total: str, n: str) -> Column:
    """``total / n`` rounded half away from zero to two places, in exact integer
    arithmetic: floor((200 * |total| + n) / (2 * n)) / 100 with the sign of total."""
    hundredths = F.expr(
        f"(abs(CAST({total} AS DECIMAL(38,0))) * 200 + {n}) div (CAST({n} AS DECIMAL(38,0)) * 2)"
    )
    return F.when(F.col(n) > 0, F.signum(total) * hundredths / F.lit(100.0))


def averages(videos: DataFrame, statistics: DataFrame) -> DataFrame:
    """Mean views and likes per category over all joined rows, rounded half up to
    two places, sorted by both means descending then category.

    Statistics are first reduced to one row per videoId (count and exact sum of
    non-null values); joining video rows to that multiplies exactly as the full
    join would, without materialising repeated pairs.
    """
    per_video = per_video_statistics(statistics)
    joined = videos.select("videoId", "category").join(per_video, "videoId", "inner")
    sums = joined.groupBy("category").agg(
        F.sum("view_sum").alias("view_sum"),
        F.sum("view_n").alias("view_n"),
        F.sum("like_sum").alias("like_sum"),
        F.sum("like_n").alias("like_n"),
    )
    out = sums.select(
        "category",
        _half_up_2("view_sum", "view_n").alias("avgView"),
        _half_up_2("like_sum", "like_n").alias("avgLike"),
    )
    return out.orderBy(F.col("avgView").desc_nulls_last(), F.col("avgLike").desc_nulls_last(), "category")


# Jobs over a folder of tables ---------------------------------------------------


def video_stats_join(spark: SparkSession, tables: str) -> DataFrame:
    """The joined view every category report reads."""
    return _joined(spark, tables)


def top_viewed(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Most viewed videos: the k joined rows with the most views in each category."""
    return most_viewed(_joined(spark, tables), k)


def top_liked(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Most liked videos: the k joined rows with the most likes in each category."""
    return most_liked(_joined(spark, tables), k)


def top_view_totals(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """Categories ranked by the summed views of their k most viewed joined rows."""
    return view_totals(_joined(spark, tables), k)


def trend_summary(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """Views, likes, dislikes and favorites summed over each category's top k by views."""
    return top_totals(_joined(spark, tables), k)


def category_averages(spark: SparkSession, tables: str) -> DataFrame:
    """Mean views and likes per category over all joined rows."""
    return averages(read_table(spark, tables, "videos"), read_table(spark, tables, "video_statistics"))


def rank_by_views(spark: SparkSession, tables: str) -> DataFrame:
    """Every joined row numbered within its category by views, with no cut."""
    rows = _joined(spark, tables).select(*LEADERBOARD_COLUMNS)
    ranked = rank_in_groups(rows, ["category"], by_views(), "rank")
    return ranked.select("category", "rank", "videoId", "viewCount", "likeCount")


def rank_by_likes(spark: SparkSession, tables: str) -> DataFrame:
    """Every joined row numbered within its category by likes, with no cut."""
    rows = _joined(spark, tables).select(*LEADERBOARD_COLUMNS)
    ranked = rank_in_groups(rows, ["category"], by_likes(), "rank")
    return ranked.select("category", "rank", "videoId", "viewCount", "likeCount")


def top_k_by_metric(spark: SparkSession, tables: str, metric: str = "commentCount", k: int = 1000) -> DataFrame:
    """The k joined rows per category with the highest value of one counter."""
    top = top_k_per_group(_joined(spark, tables), ["category"], by_metric(metric), k, rank_col="rank")
    return top.select("category", "rank", "videoId", F.col(metric).alias("metric_value"))


def leaderboard_overlap(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Rows on both the views and the likes top-k list of their category."""
    joined = _joined(spark, tables)
    cols = ["category", "videoId", "viewCount", "likeCount"]
    return most_viewed(joined, k).select(*cols).intersect(most_liked(joined, k).select(*cols))


def top_channels(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The k channels per category with the most views summed over the joined rows
    (ties by channelId), with their number of distinct videos.

    Views are first summed per (category, channel) - a partial aggregate - so only
    one row per channel and category reaches the per-category cut."""
    videos = read_table(spark, tables, "videos").select("videoId", "category", "channelId")
    stats = read_table(spark, tables, "video_statistics").select("videoId", "viewCount")
    per_channel = videos.join(stats, "videoId").groupBy("category", "channelId").agg(
        F.count_distinct("videoId").alias("videos"), F.sum("viewCount").alias("sumViewCount")
    )
    order = [F.col("sumViewCount").desc_nulls_last(), F.col("channelId").asc()]
    return top_k_per_group(per_channel, ["category"], order, k, rank_col="rank").select(
        "category", "rank", "channelId", "videos", "sumViewCount"
    )


def approx_view_percentiles(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of views per category.

    ``percentile_approx`` keeps a bounded sketch per category and merges sketches
    across tasks, so no category is ever sorted whole; its rank error is at most
    n / ``accuracy``.
    """
    joined = _joined(spark, tables)
    agg = joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("viewCount", [0.5, 0.9, 0.99], accuracy).alias("_p"),
    )
    return agg.select(
        "category",
        "rows",
        F.col("_p")[0].cast("bigint").alias("p50"),
        F.col("_p")[1].cast("bigint").alias("p90"),
        F.col("_p")[2].cast("bigint").alias("p99"),
    )


def join_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per category: video rows, how many find counters, and the inner-join size."""
    videos = read_table(spark, tables, "videos").select("videoId", "category")
    snaps = read_table(spark, tables, "video_statistics").groupBy("videoId").agg(
        F.count(F.lit(1)).alias("snapshots")
    )
    joined = videos.join(snaps, "videoId", "left")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("video_rows"),
        F.count("snapshots").alias("matched"),
        F.count_if(F.col("snapshots").isNull()).alias("unmatched"),
        F.coalesce(F.sum("snapshots"), F.lit(0)).cast("bigint").alias("joined_rows"),
    )


def orphan_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Counter snapshots whose videoId has no video record."""
    videos = read_table(spark, tables, "videos").select("videoId")
    snaps = read_table(spark, tables, "video_statistics").groupBy("videoId").agg(
        F.count(F.lit(1)).alias("snapshots"), F.max("viewCount").alias("max_views")
    )
    return snaps.join(videos, "videoId", "left_anti")


def category_reports(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Entry job: join once, write the five category reports, return their sizes.

    The joined view is written once to a run folder under ``spark.checkpoint.dir``
    and every report reads it back, so the join runs once; it is removed afterwards.
    The reports are written into a staging folder and moved into ``out_dir`` together,
    so a failed write leaves no partial output.
    """
    work = run_folder(spark, "category_reports")
    out_dir = out_dir or f"{work}/reports"
    joined_path = f"{work}/joined"
    try:
        _joined(spark, tables).write.parquet(joined_path)
        write_reports(spark, spark.read.parquet(joined_path), out_dir)
    finally:
        sinks.delete(spark, joined_path)
    counts = [(name, sinks.read_csv_text(spark, f"{out_dir}/{name}").count()) for name in REPORTS]
    return spark.createDataFrame(counts, "report string, row_count bigint")


REPORTS = ["top_viewed", "top_liked", "top_view_totals", "trend_summary", "category_averages"]


def write_reports(spark: SparkSession, joined: DataFrame, out_dir: str) -> None:
    """Write the five category reports of a joined view, all or none."""
    reports = {
        "top_viewed": (most_viewed(joined, 10), ["category", "videoId"]),
        "top_liked": (most_liked(joined, 10), ["category", "videoId"]),
        "top_view_totals": (view_totals(joined, 100), [F.col("sumViewCount").desc(), "category"]),
        "trend_summary": (top_totals(joined, 100), ["category"]),
        "category_averages": (
            averages_from_joined(joined),
            [F.col("avgView").desc_nulls_last(), F.col("avgLike").desc_nulls_last(), "category"],
        ),
    }
    sinks.write_together(spark, reports, out_dir)


def averages_from_joined(joined: DataFrame) -> DataFrame:
    """``averages`` over an already joined view."""
    sums = joined.groupBy("category").agg(
        F.sum(F.col("viewCount").cast("decimal(38,0)")).alias("view_sum"),
        F.count("viewCount").alias("view_n"),
        F.sum(F.col("likeCount").cast("decimal(38,0)")).alias("like_sum"),
        F.count("likeCount").alias("like_n"),
    )
    return sums.select(
        "category",
        _half_up_2("view_sum", "view_n").alias("avgView"),
        _half_up_2("like_sum", "like_n").alias("avgLike"),
    ).orderBy(F.col("avgView").desc_nulls_last(), F.col("avgLike").desc_nulls_last(), "category")


# SQL stating what each report returns, for DuckDB over views named after the tables. ------

_JOINED_SQL = """
  SELECT v.videoId, v.category, s.viewCount, s.likeCount, s.dislikeCount,
         s.favoriteCount, s.commentCount
  FROM videos v JOIN video_statistics s ON v.videoId = s.videoId
"""

VIDEO_STATS_JOIN_SQL = _JOINED_SQL

TOP_VIEWED_SQL = f"""
WITH j AS ({_JOINED_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY viewCount DESC NULLS LAST,
        videoId ASC, likeCount DESC NULLS LAST) AS rn FROM j)
SELECT videoId, category, viewCount, likeCount FROM r WHERE rn <= 10
"""

TOP_LIKED_SQL = f"""
WITH j AS ({_JOINED_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY likeCount DESC NULLS LAST,
        videoId ASC, viewCount DESC NULLS LAST) AS rn FROM j)
SELECT videoId, category, viewCount, likeCount FROM r WHERE rn <= 10
"""

TREND_SUMMARY_SQL = f"""
WITH j AS ({_JOINED_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY viewCount DESC NULLS LAST,
        videoId ASC, likeCount DESC NULLS LAST) AS rn FROM j)
SELECT category, CAST(sum(viewCount) AS BIGINT) AS sumViewCount,
       CAST(sum(likeCount) AS BIGINT) AS sumLikeCount,
       CAST(sum(dislikeCount) AS BIGINT) AS sumDislikeCount,
       CAST(sum(favoriteCount) AS BIGINT) AS sumFavoriteCount
FROM r WHERE rn <= 100 GROUP BY category
"""

TOP_VIEW_TOTALS_SQL = f"""
WITH j AS ({_JOINED_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY viewCount DESC NULLS LAST,
        videoId ASC, likeCount DESC NULLS LAST) AS rn FROM j)
SELECT category, CAST(sum(viewCount) AS BIGINT) AS sumViewCount
FROM r WHERE rn <= 100 GROUP BY category ORDER BY sumViewCount DESC, category
"""

# Rounding half up is done in integers: floor((200 * total + n) / (2 * n)) / 100.
CATEGORY_AVERAGES_SQL = f"""
WITH j AS ({_JOINED_SQL}),
a AS (SELECT category,
        CAST(sum(viewCount) AS HUGEINT) AS vs, count(viewCount) AS vn,
        CAST(sum(likeCount) AS HUGEINT) AS ls, count(likeCount) AS ln
      FROM j GROUP BY category)
SELECT category,
  CASE WHEN vn > 0 THEN CAST((200 * vs + vn) // (2 * vn) AS DOUBLE) / 100 END AS avgView,
  CASE WHEN ln > 0 THEN CAST((200 * ls + ln) // (2 * ln) AS DOUBLE) / 100 END AS avgLike
FROM a ORDER BY avgView DESC NULLS LAST, avgLike DESC NULLS LAST, category
"""

RANK_BY_VIEWS_SQL = f"""
WITH j AS ({_JOINED_SQL})
SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY viewCount DESC NULLS LAST,
        videoId ASC, likeCount DESC NULLS LAST) AS INTEGER) AS rank,
       videoId, viewCount, likeCount
FROM j
"""

RANK_BY_LIKES_SQL = f"""
WITH j AS ({_JOINED_SQL})
SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY likeCount DESC NULLS LAST,
        videoId ASC, viewCount DESC NULLS LAST) AS INTEGER) AS rank,
       videoId, viewCount, likeCount
FROM j
"""

TOP_K_BY_COMMENTS_SQL = f"""
WITH j AS ({_JOINED_SQL}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY commentCount DESC NULLS LAST,
        videoId ASC, viewCount DESC NULLS LAST) AS INTEGER) AS rank FROM j)
SELECT category, rank, videoId, commentCount AS metric_value FROM r WHERE rank <= 1000
"""

LEADERBOARD_OVERLAP_SQL = f"""
WITH j AS ({_JOINED_SQL}),
v AS (SELECT category, videoId, viewCount, likeCount FROM (
        SELECT *, row_number() OVER (PARTITION BY category ORDER BY viewCount DESC NULLS LAST,
          videoId ASC, likeCount DESC NULLS LAST) AS rn FROM j) WHERE rn <= 10),
l AS (SELECT category, videoId, viewCount, likeCount FROM (
        SELECT *, row_number() OVER (PARTITION BY category ORDER BY likeCount DESC NULLS LAST,
          videoId ASC, viewCount DESC NULLS LAST) AS rn FROM j) WHERE rn <= 10)
SELECT * FROM v INTERSECT SELECT * FROM l
"""

JOIN_COVERAGE_SQL = """
WITH s AS (SELECT videoId, count(*) AS snapshots FROM video_statistics GROUP BY videoId)
SELECT v.category, count(*) AS video_rows, count(s.snapshots) AS matched,
       count(*) - count(s.snapshots) AS unmatched,
       CAST(coalesce(sum(s.snapshots), 0) AS BIGINT) AS joined_rows
FROM videos v LEFT JOIN s ON v.videoId = s.videoId GROUP BY v.category
"""

ORPHAN_STATISTICS_SQL = """
SELECT videoId, count(*) AS snapshots, max(viewCount) AS max_views
FROM video_statistics s
WHERE NOT EXISTS (SELECT 1 FROM videos v WHERE v.videoId = s.videoId)
GROUP BY videoId
"""

CATEGORY_REPORTS_SQL = f"""
SELECT 'top_viewed' AS report, count(*) AS row_count FROM ({TOP_VIEWED_SQL})
UNION ALL SELECT 'top_liked', count(*) FROM ({TOP_LIKED_SQL})
UNION ALL SELECT 'top_view_totals', count(*) FROM ({TOP_VIEW_TOTALS_SQL})
UNION ALL SELECT 'trend_summary', count(*) FROM ({TREND_SUMMARY_SQL})
UNION ALL SELECT 'category_averages', count(*) FROM ({CATEGORY_AVERAGES_SQL})
"""

TOP_CHANNELS_SQL = """
WITH c AS (
  SELECT v.category, v.channelId, count(DISTINCT v.videoId) AS videos,
         CAST(sum(s.viewCount) AS BIGINT) AS sumViewCount
  FROM videos v JOIN video_statistics s ON v.videoId = s.videoId
  GROUP BY v.category, v.channelId),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY sumViewCount DESC NULLS LAST,
        channelId ASC) AS INTEGER) AS rank FROM c)
SELECT category, rank, channelId, videos, sumViewCount FROM r WHERE rank <= 10
"""
