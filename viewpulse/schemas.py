"""Declared schemas of the stored tables, as Spark DDL.

Tables are read with these schemas rather than inferred ones, so a type drift in a
file fails the read instead of silently changing a report.
"""

from __future__ import annotations

VIDEO_COLUMNS = [
    "videoId",
    "publishedAt",
    "channelId",
    "title",
    "description",
    "url",
    "channelTitle",
    "category",
]

SCHEMAS: dict[str, str] = {
    "category_responses": (
        "response_id BIGINT, region STRING, fetched_at TIMESTAMP, "
        "items ARRAY<STRUCT<id: STRING, snippet: STRUCT<title: STRING, assignable: BOOLEAN>>>"
    ),
    "search_responses": (
        "response_id BIGINT, category STRING, published_after TIMESTAMP, "
        "published_before TIMESTAMP, fetched_at TIMESTAMP, "
        "items ARRAY<STRUCT<id: STRUCT<kind: STRING, videoId: STRING>, "
        "snippet: STRUCT<publishedAt: STRING, channelId: STRING, title: STRING, "
        "description: STRING, channelTitle: STRING, tags: ARRAY<STRING>, "
        "thumbnails: STRUCT<default: STRUCT<url: STRING>>>>>"
    ),
    "detail_responses": (
        "response_id BIGINT, videoId STRING, fetched_at TIMESTAMP, "
        "items ARRAY<STRUCT<id: STRING, snippet: STRUCT<title: STRING, tags: ARRAY<STRING>>, "
        "statistics: STRUCT<viewCount: STRING, likeCount: STRING, dislikeCount: STRING, "
        "favoriteCount: STRING, commentCount: STRING>>>"
    ),
    "detail_regions": "response_id BIGINT, region STRING",
    "topic_messages": (
        "topic STRING, partition_no INT, msg_offset BIGINT, ts TIMESTAMP, value STRING"
    ),
    "videos": (
        "videoId STRING, publishedAt TIMESTAMP, channelId STRING, title STRING, "
        "description STRING, url STRING, channelTitle STRING, category STRING"
    ),
    "video_statistics": (
        "videoId STRING, viewCount BIGINT, likeCount BIGINT, dislikeCount BIGINT, "
        "favoriteCount BIGINT, commentCount BIGINT"
    ),
    "video_tags": "videoId STRING, category STRING, tags ARRAY<STRING>",
    "tag_lines": "line_id BIGINT, source_file STRING, line STRING",
    "model_rows": (
        "row_no BIGINT, videoId STRING, publishedAt STRING, channelId STRING, title STRING, "
        "description STRING, channelTitle STRING, category STRING, viewCount STRING, "
        "likeCount STRING, dislikeCount STRING, favoriteCount STRING, commentCount STRING"
    ),
    "top_videos": "videoId STRING, category STRING",
    "backfill_ids": "videoId STRING, category STRING",
}

# Columns that must never be null; loaders check these.
REQUIRED: dict[str, list[str]] = {
    "videos": ["videoId"],
    "video_statistics": ["videoId"],
    "video_tags": ["videoId"],
}
