"""Normalising stored search and detail responses into video, statistics and tag
tables, and keeping those tables current.

A video's statistics and tags come from its newest detail call only (greatest
fetch time, then greatest response id), all or nothing: if that call has no items
or any counter is missing or not an integer, the video gets no statistics and no
tags, and earlier calls are never used instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.functions.columns import COUNTERS
from viewpulse.functions.sql import naive_utc
from viewpulse.operators.latest import call_order, latest_per_key, upsert
from viewpulse.operators.responses import (
    category_titles,
    complete_statistics,
    detail_items as flatten_details,
    detail_summary,
    hit_video_record,
    latest_details,
    search_hits as flatten_search,
    statistics_problem,
    video_hits,
)
from viewpulse.schemas import VIDEO_COLUMNS
from viewpulse.sources import sinks
from viewpulse.sources.tables import read_table


def _search(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "search_responses")


def _details(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "detail_responses")


# DataFrame-level steps ----------------------------------------------------------


def videos_from_search(search_responses: DataFrame) -> DataFrame:
    """One video record per video hit; retried calls repeat their hits."""
    return hit_video_record(video_hits(search_responses))


def hit_video_ids(search_responses: DataFrame) -> DataFrame:
    return video_hits(search_responses).select(F.col("item.id.videoId").alias("videoId")).distinct()


def statistics_of_hits(search_responses: DataFrame, detail_responses: DataFrame) -> DataFrame:
    """Per distinct hit video: its newest detail call, or nulls when never fetched
    (``fetched`` tells the two apart)."""
    latest = latest_details(detail_responses).withColumn("fetched", F.lit(True))
    return hit_video_ids(search_responses).join(latest, "videoId", "left")


def normalized_statistics(search_responses: DataFrame, detail_responses: DataFrame) -> DataFrame:
    newest = _newest_numbers(detail_summary(detail_responses), COUNTERS).where(complete_statistics())
    return hit_video_ids(search_responses).join(newest, "videoId").select("videoId", *COUNTERS)


def _newest_numbers(summary: DataFrame, columns: list[str]) -> DataFrame:
    """Number or time ``columns`` of each video's newest call."""
    calls = summary.select("videoId", *columns, call_order().alias("call"))
    return calls.groupBy("videoId").agg(*[F.max_by(c, "call").alias(c) for c in columns])


def complete_rows(hit_details: DataFrame) -> DataFrame:
    """The statistics table from the rows of ``statistics_of_hits``."""
    return hit_details.where(complete_statistics()).select("videoId", *COUNTERS)


def rejected_rows(hit_details: DataFrame) -> DataFrame:
    """Why hit videos have no complete statistics, from the rows of ``statistics_of_hits``."""
    reason = F.when(F.col("fetched").isNull(), F.lit("no_detail")).otherwise(statistics_problem())
    return hit_details.select("videoId", reason.alias("reason")).where(F.col("reason").isNotNull())


def rejected(search_responses: DataFrame, detail_responses: DataFrame) -> DataFrame:
    return rejected_rows(statistics_of_hits(search_responses, detail_responses))


def tag_rows(search_responses: DataFrame, details: DataFrame) -> DataFrame:
    """Tags of (video, keyword) hits whose newest details are complete."""
    pairs = video_hits(search_responses).select(F.col("item.id.videoId").alias("videoId"), "category").distinct()
    usable = details.where(complete_statistics() & F.col("tags").isNotNull()).select("videoId", "tags")
    return pairs.join(usable, "videoId", "inner").select("videoId", "category", "tags")


def normalized_tags(search_responses: DataFrame, detail_responses: DataFrame) -> DataFrame:
    return tag_rows(search_responses, latest_details(detail_responses))


def complete_fetches(detail_responses: DataFrame) -> DataFrame:
    """Detail calls whose first item has five integer counters."""
    return detail_summary(detail_responses).where(complete_statistics())


def newest_complete_statistics(detail_responses: DataFrame) -> DataFrame:
    return _newest_numbers(complete_fetches(detail_responses), ["fetched_at", *COUNTERS])


def deduplicated_videos(videos: DataFrame) -> DataFrame:
    """One record per (videoId, category): most non-null title/description/channel
    title, then greatest title, description, channelTitle, publishedAt, channelId,
    url (null lowest). Deterministic and idempotent."""
    filled = (
        F.col("title").isNotNull().cast("int")
        + F.col("description").isNotNull().cast("int")
        + F.col("channelTitle").isNotNull().cast("int")
    )
    order = [filled, "title", "description", "channelTitle", "publishedAt", "channelId", "url"]
    values = [c for c in VIDEO_COLUMNS if c not in ("videoId", "category")]
    picked = latest_per_key(videos, ["videoId", "category"], order, values)
    return picked.select(*VIDEO_COLUMNS)


# Jobs over a folder of tables ---------------------------------------------------


def category_list(spark: SparkSession, tables: str) -> DataFrame:
    """Category keywords to crawl: distinct titles of all category-list responses."""
    return category_titles(read_table(spark, tables, "category_responses"))


def search_hits(spark: SparkSession, tables: str) -> DataFrame:
    """One row per element of every stored search result list, with its position."""
    return flatten_search(_search(spark, tables))


def detail_items(spark: SparkSession, tables: str) -> DataFrame:
    """One row per element of every stored detail result list."""
    return flatten_details(_details(spark, tables))


def enrich_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Each video hit with its newest detail call, or nulls when never fetched."""
    hits = video_hits(_search(spark, tables)).select(F.col("category"), F.col("item.id.videoId").alias("videoId"))
    summary = detail_summary(_details(spark, tables))
    latest = latest_per_key(summary, ["videoId"], ["fetched_at", "response_id"], ["response_id", "fetched_at", "item_count"])
    joined = hits.join(latest, "videoId", "left")
    return joined.select(
        "category",
        "videoId",
        F.col("response_id").alias("detail_response_id"),
        "fetched_at",
        "item_count",
    )


def normalize_videos(spark: SparkSession, tables: str) -> DataFrame:
    """The video table built from stored search responses."""
    return videos_from_search(_search(spark, tables))


def normalize_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """The statistics table: complete counters of each hit video's newest detail call."""
    return normalized_statistics(_search(spark, tables), _details(spark, tables))


def rejected_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Hit videos without complete statistics, with the reason."""
    return rejected(_search(spark, tables), _details(spark, tables))


def normalize_tags(spark: SparkSession, tables: str) -> DataFrame:
    """Tag records of (video, keyword) hits whose newest detail call is complete."""
    return normalized_tags(_search(spark, tables), _details(spark, tables))


def normalize_responses(spark: SparkSession, tables: str, out_dir: str) -> None:
    """Write the three normalised tables and the rejected statistics."""
    search, details = _search(spark, tables), _details(spark, tables)
    videos_from_search(search).write.mode("errorifexists").parquet(f"{out_dir}/videos")
    normalized_statistics(search, details).write.mode("errorifexists").parquet(f"{out_dir}/statistics")
    rejected(search, details).write.mode("errorifexists").parquet(f"{out_dir}/rejected_statistics")
    sinks.write_json_lines(normalized_tags(search, details), f"{out_dir}/video_tags")


def latest_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Current counters per video from its newest complete detail call."""
    return newest_complete_statistics(_details(spark, tables))


def views_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Views gained by each video between its first and last complete detail call."""
    fetches = complete_fetches(_details(spark, tables)).select(
        "videoId", "fetched_at", "viewCount", call_order().alias("call")
    )
    out = fetches.where("videoId IS NOT NULL").groupBy("videoId").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min_by("fetched_at", "call").alias("first_fetched"),
        F.max_by("fetched_at", "call").alias("last_fetched"),
        F.min_by("viewCount", "call").alias("first_views"),
        F.max_by("viewCount", "call").alias("last_views"),
    )
    return out.withColumn("growth", F.col("last_views") - F.col("first_views"))


def category_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Per category: videos with a complete detail fetch, how many were fetched more
    than once, and their total and mean view growth between first and last fetch.

    A video counts once per category however many video rows it has."""
    growth = views_growth(spark, tables)
    pairs = read_table(spark, tables, "videos").select("videoId", "category").distinct()
    joined = pairs.join(growth, "videoId", "inner")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("videos"),
        F.count_if(F.col("fetches") >= 2).alias("refetched"),
        F.sum("growth").alias("total_growth"),
        F.avg("growth").alias("mean_growth"),
    )


def dedup_videos(spark: SparkSession, tables: str) -> DataFrame:
    """One video record per video and keyword, chosen deterministically."""
    return deduplicated_videos(read_table(spark, tables, "videos"))


def reduced_statistics(statistics: DataFrame) -> DataFrame:
    """One snapshot per videoId: most views, then most likes, dislikes, comments,
    favorites (nulls lowest)."""
    order = ["viewCount", "likeCount", "dislikeCount", "commentCount", "favoriteCount"]
    return latest_per_key(statistics, ["videoId"], order, COUNTERS)


def merged_statistics(statistics: DataFrame, detail_responses: DataFrame) -> DataFrame:
    base = reduced_statistics(statistics).withColumn("source", F.lit("table"))
    updates = newest_complete_statistics(detail_responses).select("videoId", *COUNTERS).withColumn(
        "source", F.lit("fetch")
    )
    return upsert(base, updates, ["videoId"])


def statistics_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """The statistics table with the newest complete detail fetches merged in."""
    return merged_statistics(read_table(spark, tables, "video_statistics"), _details(spark, tables))


def merged_videos(videos: DataFrame, search_responses: DataFrame) -> DataFrame:
    """Deduplicated videos with search hits merged in: per (videoId, category) the
    hit of the newest call (greatest fetch time, response id, then position)
    replaces or adds the record."""
    base = deduplicated_videos(videos).withColumn("source", F.lit("table"))
    order = ["fetched_at", "response_id", "position"]
    records = hit_video_record(video_hits(search_responses), keep=order)
    values = [c for c in VIDEO_COLUMNS if c not in ("videoId", "category")]
    newest = latest_per_key(records, ["videoId", "category"], order, values)
    return upsert(base, newest.select(*VIDEO_COLUMNS).withColumn("source", F.lit("search")), ["videoId", "category"])


def video_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """The deduplicated video table with the newest search hits merged in."""
    return merged_videos(read_table(spark, tables, "videos"), _search(spark, tables))


def merge_into_versioned(spark: SparkSession, merged: DataFrame, table_root: str) -> int:
    """Write a merged table as the next version of ``table_root``; readers switch
    to it only once the write has committed. Returns the version number."""
    version = sinks.next_version(spark, table_root)
    sinks.write_version(merged, table_root, version)
    return version


# SQL stating what each job returns, for DuckDB over views named after the tables. ------------------------

CATEGORY_LIST_SQL = """
SELECT DISTINCT it.snippet.title AS category
FROM (SELECT unnest(items) AS it FROM category_responses WHERE items IS NOT NULL)
WHERE it.snippet.title IS NOT NULL
"""

SEARCH_HITS_SQL = """
SELECT response_id, CAST(pos AS INTEGER) AS position, category, it.id.kind AS kind,
       it.id.videoId AS videoId, it.snippet.publishedAt AS publishedAt,
       it.snippet.title AS title, it.snippet.channelId AS channelId
FROM (SELECT response_id, category, unnest(items) AS it,
             unnest(range(1, len(items) + 1)) AS pos
      FROM search_responses WHERE items IS NOT NULL AND len(items) > 0)
"""

_DETAIL_ITEMS_SQL_BODY = """
SELECT response_id, CAST(pos AS INTEGER) AS position, videoId, fetched_at, it.id AS item_id,
       it.snippet.tags AS tags, it.statistics.viewCount AS viewCount,
       it.statistics.likeCount AS likeCount, it.statistics.dislikeCount AS dislikeCount,
       it.statistics.favoriteCount AS favoriteCount, it.statistics.commentCount AS commentCount
FROM (SELECT response_id, videoId, fetched_at, unnest(items) AS it,
             unnest(range(1, len(items) + 1)) AS pos
      FROM detail_responses WHERE items IS NOT NULL AND len(items) > 0)
"""

_LATEST_DETAIL_SQL = """
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY videoId ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM detail_responses) WHERE rn = 1
"""

_INT = "'^[+-]?[0-9]+$'"

_COMPLETE_SQL = " AND ".join(
    f"regexp_matches(items[1].statistics.{c}, {_INT}) AND TRY_CAST(items[1].statistics.{c} AS BIGINT) IS NOT NULL"
    for c in COUNTERS
)

_HITS_SQL = """
  SELECT category, it.id.videoId AS videoId
  FROM (SELECT category, unnest(items) AS it FROM search_responses WHERE items IS NOT NULL)
  WHERE it.id.kind = 'video' AND it.id.videoId IS NOT NULL
"""

_ENRICH_HITS_SQL_BODY = f"""
WITH h AS ({_HITS_SQL}), l AS ({_LATEST_DETAIL_SQL})
SELECT h.category, h.videoId, l.response_id AS detail_response_id, l.fetched_at,
       CAST(len(l.items) AS INTEGER) AS item_count
FROM h LEFT JOIN l ON h.videoId = l.videoId
"""

NORMALIZE_STATISTICS_SQL = f"""
WITH h AS (SELECT DISTINCT videoId FROM ({_HITS_SQL})), l AS ({_LATEST_DETAIL_SQL})
SELECT h.videoId, {", ".join(f"CAST(l.items[1].statistics.{c} AS BIGINT) AS {c}" for c in COUNTERS)}
FROM h JOIN l ON h.videoId = l.videoId
WHERE l.items IS NOT NULL AND len(l.items) > 0 AND {_COMPLETE_SQL.replace("items[1]", "l.items[1]")}
"""

NORMALIZE_TAGS_SQL = f"""
WITH h AS (SELECT DISTINCT videoId, category FROM ({_HITS_SQL})), l AS ({_LATEST_DETAIL_SQL})
SELECT h.videoId, h.category, l.items[1].snippet.tags AS tags
FROM h JOIN l ON h.videoId = l.videoId
WHERE l.items IS NOT NULL AND len(l.items) > 0 AND {_COMPLETE_SQL.replace("items[1]", "l.items[1]")}
  AND l.items[1].snippet.tags IS NOT NULL
"""

_LATEST_STATISTICS_SQL_BODY = f"""
SELECT videoId, fetched_at, {", ".join(f"CAST(items[1].statistics.{c} AS BIGINT) AS {c}" for c in COUNTERS)}
FROM (SELECT *, row_number() OVER (PARTITION BY videoId ORDER BY fetched_at DESC, response_id DESC) AS rn
      FROM detail_responses
      WHERE items IS NOT NULL AND len(items) > 0 AND {_COMPLETE_SQL})
WHERE rn = 1
"""

_VIEWS_GROWTH_SQL_BODY = f"""
WITH c AS (SELECT videoId, fetched_at, response_id, CAST(items[1].statistics.viewCount AS BIGINT) AS v
           FROM detail_responses WHERE items IS NOT NULL AND len(items) > 0 AND {_COMPLETE_SQL})
SELECT videoId, count(*) AS fetches, min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched,
       arg_min(v, (fetched_at, response_id)) AS first_views, arg_max(v, (fetched_at, response_id)) AS last_views,
       arg_max(v, (fetched_at, response_id)) - arg_min(v, (fetched_at, response_id)) AS growth
FROM c GROUP BY videoId
"""

CATEGORY_GROWTH_SQL = f"""
WITH g AS ({_VIEWS_GROWTH_SQL_BODY}),
p AS (SELECT DISTINCT videoId, category FROM videos)
SELECT p.category, count(*) AS videos, count(*) FILTER (WHERE g.fetches >= 2) AS refetched,
       CAST(sum(g.growth) AS BIGINT) AS total_growth, avg(g.growth) AS mean_growth
FROM p JOIN g ON p.videoId = g.videoId GROUP BY p.category
"""

# RFC 3339 text: date, 'T', time with optional fraction, then Z or an offset.
_RFC3339_RE = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$'"

_NORMALIZE_VIDEOS_SQL_BODY = f"""
SELECT it.id.videoId AS videoId,
       CASE WHEN regexp_matches(it.snippet.publishedAt, {_RFC3339_RE})
            THEN TRY_CAST(it.snippet.publishedAt AS TIMESTAMPTZ) END AS publishedAt,
       it.snippet.channelId AS channelId, it.snippet.title AS title,
       it.snippet.description AS description, it.snippet.thumbnails."default".url AS url,
       it.snippet.channelTitle AS channelTitle, category
FROM (SELECT category, unnest(items) AS it FROM search_responses WHERE items IS NOT NULL)
WHERE it.id.kind = 'video' AND it.id.videoId IS NOT NULL
"""

REJECTED_STATISTICS_SQL = f"""
WITH h AS (SELECT DISTINCT videoId FROM ({_HITS_SQL})), l AS ({_LATEST_DETAIL_SQL})
SELECT h.videoId,
  CASE WHEN l.videoId IS NULL THEN 'no_detail'
       WHEN l.items IS NULL THEN 'null_items'
       WHEN len(l.items) = 0 THEN 'empty_items'
       WHEN {" OR ".join(f"l.items[1].statistics.{c} IS NULL" for c in COUNTERS)} THEN 'missing_counter'
       WHEN NOT ({_COMPLETE_SQL.replace("items[1]", "l.items[1]")}) THEN 'bad_counter'
  END AS reason
FROM h LEFT JOIN l ON h.videoId = l.videoId
WHERE l.videoId IS NULL OR l.items IS NULL OR len(l.items) = 0
   OR NOT coalesce({_COMPLETE_SQL.replace("items[1]", "l.items[1]")}, false)
"""

_DEDUP_VIDEOS_SQL_BODY = """
SELECT videoId, publishedAt, channelId, title, description, url, channelTitle, category FROM (
  SELECT *, row_number() OVER (PARTITION BY videoId, category ORDER BY
      (title IS NOT NULL)::INT + (description IS NOT NULL)::INT + (channelTitle IS NOT NULL)::INT DESC,
      title DESC NULLS LAST, description DESC NULLS LAST, channelTitle DESC NULLS LAST,
      publishedAt DESC NULLS LAST, channelId DESC NULLS LAST, url DESC NULLS LAST) AS rn
  FROM videos) WHERE rn = 1
"""

STATISTICS_UPSERT_SQL = f"""
WITH base AS (SELECT videoId, viewCount, likeCount, dislikeCount, favoriteCount, commentCount FROM (
    SELECT *, row_number() OVER (PARTITION BY videoId ORDER BY viewCount DESC NULLS LAST,
        likeCount DESC NULLS LAST, dislikeCount DESC NULLS LAST, commentCount DESC NULLS LAST,
        favoriteCount DESC NULLS LAST) AS rn FROM video_statistics) WHERE rn = 1),
upd AS (SELECT videoId, viewCount, likeCount, dislikeCount, favoriteCount, commentCount FROM ({_LATEST_STATISTICS_SQL_BODY}))
SELECT *, 'fetch' AS source FROM upd
UNION ALL
SELECT *, 'table' AS source FROM base WHERE videoId NOT IN (SELECT videoId FROM upd)
"""

_VIDEO_UPSERT_SQL_BODY = f"""
WITH base AS ({_DEDUP_VIDEOS_SQL_BODY}),
hits AS (
  SELECT it.id.videoId AS videoId,
         CASE WHEN regexp_matches(it.snippet.publishedAt, {_RFC3339_RE})
              THEN TRY_CAST(it.snippet.publishedAt AS TIMESTAMPTZ) END AS publishedAt,
         it.snippet.channelId AS channelId, it.snippet.title AS title,
         it.snippet.description AS description, it.snippet.thumbnails."default".url AS url,
         it.snippet.channelTitle AS channelTitle, category, fetched_at, response_id, pos
  FROM (SELECT category, fetched_at, response_id, unnest(items) AS it,
               unnest(range(1, len(items) + 1)) AS pos
        FROM search_responses WHERE items IS NOT NULL AND len(items) > 0)
  WHERE it.id.kind = 'video' AND it.id.videoId IS NOT NULL),
upd AS (SELECT videoId, publishedAt, channelId, title, description, url, channelTitle, category FROM (
  SELECT *, row_number() OVER (PARTITION BY videoId, category
      ORDER BY fetched_at DESC, response_id DESC, pos DESC) AS rn FROM hits) WHERE rn = 1)
SELECT *, 'search' AS source FROM upd
UNION ALL
SELECT b.*, 'table' AS source FROM base b
WHERE NOT EXISTS (SELECT 1 FROM upd u WHERE u.videoId = b.videoId AND u.category = b.category)
"""

DETAIL_ITEMS_SQL = naive_utc(_DETAIL_ITEMS_SQL_BODY, ['fetched_at'])

ENRICH_HITS_SQL = naive_utc(_ENRICH_HITS_SQL_BODY, ['fetched_at'])

LATEST_STATISTICS_SQL = naive_utc(_LATEST_STATISTICS_SQL_BODY, ['fetched_at'])

VIEWS_GROWTH_SQL = naive_utc(_VIEWS_GROWTH_SQL_BODY, ['first_fetched', 'last_fetched'])

NORMALIZE_VIDEOS_SQL = naive_utc(_NORMALIZE_VIDEOS_SQL_BODY, ['publishedAt'])

DEDUP_VIDEOS_SQL = naive_utc(_DEDUP_VIDEOS_SQL_BODY, ['publishedAt'])

VIDEO_UPSERT_SQL = naive_utc(_VIDEO_UPSERT_SQL_BODY, ['publishedAt'])
