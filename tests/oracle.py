"""Comparison of a Spark result with DuckDB SQL stating the result over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "category_responses", "search_responses", "detail_responses",
    "detail_regions", "topic_messages",
    "videos", "video_statistics", "video_tags", "tag_lines", "model_rows",
    "top_videos", "backfill_ids",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as dt
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm_value(v.tolist())
    if isinstance(v, bool):
        return v
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm_value(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm_value(x) for x in r) for r in con.execute(sql).fetchall()]


def sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False) -> None:
    got = rows_of_spark(spark_df)
    want = rows_of_sql(con, sql)
    if not ordered:
        got = sorted(got, key=sort_key)
        want = sorted(want, key=sort_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i} differs:\n spark {g}\n sql   {w}"
