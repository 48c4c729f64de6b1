"""What is rising, and where: boards made from the history of detail fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewpulse.operators.latest import call_order
from viewpulse.operators.ranking import top_k_per_group
from viewpulse.operators.windows import DAY_MICROS
from viewpulse.plans.ingest import complete_fetches
from viewpulse.sources.tables import read_table

DAY_START_MICROS = (6 * 60 + 30) * 60_000_000  # days begin at 06:30 UTC


def daily_views(detail_responses: DataFrame) -> DataFrame:
    """Per video and day (its number, counted in days from 1970) the views of the day's
    last complete fetch. A video that is polled all the time leaves one row for each day
    and task before anything is shuffled."""
    day = F.floor((F.unix_micros("fetched_at") - DAY_START_MICROS) / F.lit(DAY_MICROS))
    fetches = complete_fetches(detail_responses).where("videoId IS NOT NULL AND fetched_at IS NOT NULL")
    fetches = fetches.select("videoId", day.alias("day"), "viewCount", call_order().alias("call"))
    return fetches.groupBy("videoId", "day").agg(F.max_by("viewCount", "call").alias("viewCount"))


def views_per_day(daily: DataFrame) -> DataFrame:
    """``daily`` with the views gained for each day since the video's last observed day;
    its first day drops. Falling counters give negative gains."""
    days = Window.partitionBy("videoId").orderBy("day")
    views = F.col("viewCount").cast("decimal(20,0)")  # a difference of two can need more than 64 bits
    gained = (views - F.lag(views).over(days)).cast("double") / (F.col("day") - F.lag("day").over(days))
    return daily.withColumn("views_per_day", gained).where("views_per_day IS NOT NULL")


def trending(detail_responses: DataFrame, videos: DataFrame, k: int = 10) -> DataFrame:
    """Per day and category the ``k`` videos with the greatest gain of views per day."""
    categories = videos.select("videoId", "category").where("category IS NOT NULL").distinct()
    rows = views_per_day(daily_views(detail_responses)).join(categories, "videoId")
    top = top_k_per_group(rows, ["day", "category"], [F.desc("views_per_day"), F.asc("videoId")], k, "rank")
    start = F.timestamp_micros(F.col("day") * DAY_MICROS + DAY_START_MICROS).alias("day_start")
    return top.select(start, "category", "rank", "videoId", "viewCount", "views_per_day")


def daily_trending(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Trending board: for every day and category, the k videos that gained the most views
    per day since they were last observed."""
    return trending(read_table(spark, tables, "detail_responses"), read_table(spark, tables, "videos"), k)


def regional_views(detail_responses: DataFrame, detail_regions: DataFrame) -> DataFrame:
    """Per region and video the views of the newest complete fetch made from the region.
    Fetches of an unknown region are left out."""
    regions = detail_regions.where("region IS NOT NULL").select("response_id", "region")
    fetches = complete_fetches(detail_responses).where("videoId IS NOT NULL")
    fetches = fetches.select("response_id", "videoId", "viewCount", call_order().alias("call"))
    return fetches.join(regions, "response_id").groupBy("region", "videoId").agg(F.max_by("viewCount", "call").alias("viewCount"))


def boards_by_region(detail_responses: DataFrame, detail_regions: DataFrame, videos: DataFrame, k: int = 10) -> DataFrame:
    """Per region and category the ``k`` most viewed videos, and in how many regions each
    of them is on the category's board."""
    categories = videos.select("videoId", "category").where("category IS NOT NULL").distinct()
    rows = regional_views(detail_responses, detail_regions).join(categories, "videoId")
    top = top_k_per_group(rows, ["region", "category"], [F.desc("viewCount"), F.asc("videoId")], k, "rank")
    regions = F.count("*").over(Window.partitionBy("category", "videoId")).alias("regions")
    return top.select("region", "category", "rank", "videoId", "viewCount", regions)


def region_leaderboards(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Regional boards: for every region and category, the k most viewed videos as last
    fetched from there, with the number of regions that share each of them."""
    names = ["detail_responses", "detail_regions", "videos"]
    return boards_by_region(*[read_table(spark, tables, name) for name in names], k)


# SQL stating what the jobs return, for DuckDB over views named after the tables.
_COUNTS_SQL = " AND ".join(
    f"regexp_full_match(items[1].statistics.{c}, '[+-]?[0-9]+') AND TRY_CAST(items[1].statistics.{c} AS BIGINT) IS NOT NULL"
    for c in ("viewCount", "likeCount", "dislikeCount", "favoriteCount", "commentCount")
)
DAILY_TRENDING_SQL = f"""
WITH f AS (
  SELECT videoId, fetched_at, response_id, CAST(items[1].statistics.viewCount AS BIGINT) AS views,
         CAST(floor((epoch_us(fetched_at) - {DAY_START_MICROS}) / {DAY_MICROS}.0) AS BIGINT) AS day
  FROM detail_responses WHERE len(items) > 0 AND {_COUNTS_SQL}),
d AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY videoId, day ORDER BY fetched_at DESC, response_id DESC) AS rn FROM f) WHERE rn = 1),
g AS (SELECT *, CAST(views - lag(views) OVER w AS DOUBLE) / (day - lag(day) OVER w) AS gained
      FROM d WINDOW w AS (PARTITION BY videoId ORDER BY day)),
c AS (SELECT DISTINCT videoId, category FROM videos WHERE category IS NOT NULL),
r AS (SELECT g.*, category, row_number() OVER (PARTITION BY day, category ORDER BY gained DESC, videoId) AS rank
      FROM g JOIN c USING (videoId) WHERE gained IS NOT NULL)
SELECT make_timestamp(day * {DAY_MICROS} + {DAY_START_MICROS}) AS day_start, category, rank, videoId,
       views AS viewCount, gained AS views_per_day
FROM r WHERE rank <= 10
"""

REGION_LEADERBOARDS_SQL = f"""
WITH f AS (
  SELECT region, videoId, CAST(items[1].statistics.viewCount AS BIGINT) AS views,
         row_number() OVER (PARTITION BY region, videoId ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM detail_responses JOIN detail_regions USING (response_id)
  WHERE region IS NOT NULL AND len(items) > 0 AND {_COUNTS_SQL}),
c AS (SELECT DISTINCT videoId, category FROM videos WHERE category IS NOT NULL),
r AS (SELECT region, category, videoId, views,
             row_number() OVER (PARTITION BY region, category ORDER BY views DESC, videoId) AS rank
      FROM f JOIN c USING (videoId) WHERE rn = 1)
SELECT region, category, rank, videoId, views AS viewCount,
       count(*) OVER (PARTITION BY category, videoId) AS regions
FROM r WHERE rank <= 10
"""
