"""Flattening stored API responses into rows.

Each stored call is one row with a nested ``items`` array; ``posexplode`` turns it
into one row per element inside the scan's task, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.columns import COUNTERS, int64_text, parse_rfc3339
from viewpulse.operators.latest import latest_per_key


def category_titles(category_responses: DataFrame) -> DataFrame:
    """Distinct non-null titles of all category-list responses, as ``category``."""
    items = category_responses.select(F.explode("items").alias("item"))
    return (
        items.select(F.col("item.snippet.title").alias("category"))
        .where(F.col("category").isNotNull())
        .distinct()
    )


def search_items(search_responses: DataFrame) -> DataFrame:
    """One row per element of every non-null search ``items`` list, with its 1-based
    position, the call's keyword, fetch time and id."""
    return search_responses.select(
        "response_id",
        "category",
        "fetched_at",
        F.posexplode("items").alias("pos", "item"),
    ).select(
        "response_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "category",
        "fetched_at",
        "item",
    )


def search_hits(search_responses: DataFrame) -> DataFrame:
    """The flat view of every search element, all kinds included."""
    return search_items(search_responses).select(
        "response_id",
        "position",
        "category",
        F.col("item.id.kind").alias("kind"),
        F.col("item.id.videoId").alias("videoId"),
        F.col("item.snippet.publishedAt").alias("publishedAt"),
        F.col("item.snippet.title").alias("title"),
        F.col("item.snippet.channelId").alias("channelId"),
    )


def video_hits(search_responses: DataFrame) -> DataFrame:
    """Search elements that are videos with an id; retried calls repeat theirs."""
    items = search_items(search_responses)
    return items.where((F.col("item.id.kind") == "video") & F.col("item.id.videoId").isNotNull())


def hit_video_record(hits: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The eight video fields of a hit (the publish time parsed as UTC), plus the
    ``keep`` columns of the hit."""
    return hits.select(
        F.col("item.id.videoId").alias("videoId"),
        parse_rfc3339(F.col("item.snippet.publishedAt")).alias("publishedAt"),
        F.col("item.snippet.channelId").alias("channelId"),
        F.col("item.snippet.title").alias("title"),
        F.col("item.snippet.description").alias("description"),
        F.col("item.snippet.thumbnails.default.url").alias("url"),
        F.col("item.snippet.channelTitle").alias("channelTitle"),
        F.col("category"),
        *(keep or []),
    )


def detail_items(detail_responses: DataFrame) -> DataFrame:
    """One row per element of every non-null detail ``items`` list."""
    return detail_responses.select(
        "response_id",
        "videoId",
        "fetched_at",
        F.posexplode("items").alias("pos", "item"),
    ).select(
        "response_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "videoId",
        "fetched_at",
        F.col("item.id").alias("item_id"),
        F.col("item.snippet.tags").alias("tags"),
        *[F.col(f"item.statistics.{c}").alias(c) for c in COUNTERS],
    )


def first_item(items: str | Column = "items") -> Column:
    col = F.col(items) if isinstance(items, str) else items
    return F.try_element_at(col, F.lit(1))


def detail_summary(detail_responses: DataFrame) -> DataFrame:
    """Per stored detail call: its ids, whether ``items`` is null or empty, the first
    item's tags and its counters both as text and as 64-bit integers."""
    first = first_item("items")
    cols = [
        "response_id",
        "videoId",
        "fetched_at",
        F.col("items").isNull().alias("items_null"),
        (F.size("items") == 0).alias("items_empty"),
        F.when(F.col("items").isNotNull(), F.size("items")).cast("int").alias("item_count"),
        first["snippet"]["tags"].alias("tags"),
    ]
    cols += [first["statistics"][c].alias(f"{c}_text") for c in COUNTERS]
    cols += [int64_text(first["statistics"][c]).alias(c) for c in COUNTERS]
    return detail_responses.select(*cols)


def complete_statistics() -> Column:
    """True when all five counters of the first item are 64-bit integers."""
    cond = F.lit(True)
    for c in COUNTERS:
        cond = cond & F.col(c).isNotNull()
    return cond


def statistics_problem() -> Column:
    """Why a detail call gives no complete statistics, or null when it does:
    ``null_items``, ``empty_items``, ``missing_counter`` or ``bad_counter``."""
    missing = F.lit(False)
    bad = F.lit(False)
    for c in COUNTERS:
        missing = missing | F.col(f"{c}_text").isNull()
        bad = bad | F.col(c).isNull()
    return (
        F.when(F.col("items_null"), F.lit("null_items"))
        .when(F.col("items_empty"), F.lit("empty_items"))
        .when(missing, F.lit("missing_counter"))
        .when(bad, F.lit("bad_counter"))
    )


SUMMARY_VALUES = (
    ["response_id", "fetched_at", "items_null", "items_empty", "item_count", "tags"]
    + [f"{c}_text" for c in COUNTERS]
    + COUNTERS
)


def latest_details(detail_responses: DataFrame) -> DataFrame:
    """Each requested video's newest detail call (greatest fetch time, then greatest
    response id), summarised by ``detail_summary``."""
    summary = detail_summary(detail_responses)
    return latest_per_key(summary, ["videoId"], ["fetched_at", "response_id"], SUMMARY_VALUES)
