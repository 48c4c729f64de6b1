"""Jobs that run on a whole crawl: trending, validation, publishing and retraining."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from viewpulse.functions.columns import COUNTERS
from viewpulse.plans import classifier, trends, validation
from viewpulse.schemas import SCHEMAS
from viewpulse.sources import sinks
from viewpulse.sources.tables import read_table


def detail_calls(spark, calls: list[tuple]):
    """Made-up detail calls: response id, video, fetch time and views."""
    rows = [(i, video, at, *([views] if views is None else [str(views)])) for i, video, at, views in calls]
    frame = spark.createDataFrame(rows, "response_id bigint, videoId string, at string, views string")
    counts = F.struct(F.col("views").alias("viewCount"), *[F.lit("1").alias(c) for c in COUNTERS[1:]])
    snippet = F.lit(None).cast("struct<title: string, tags: array<string>>")
    item = F.struct(F.col("videoId").alias("id"), snippet.alias("snippet"), counts.alias("statistics"))
    return frame.select("response_id", "videoId", F.col("at").cast("timestamp").alias("fetched_at"), F.array(item).alias("items"))


def test_gains_over_skipped_days_and_falling_counters(spark):
    calls = [
        (1, "a", "2024-01-01 07:00:00", 100),
        (2, "a", "2024-01-02 06:29:59", 160),  # still the first day
        (3, "a", "2024-01-04 08:00:00", 400),
        (4, "a", "2024-01-04 08:00:00", 460),  # the same time, a later call
        (5, "a", "2024-01-05 08:00:00", 450),
        (6, "a", "2024-01-06 08:00:00", None),
        (7, "b", "2024-01-04 08:00:00", 7),
        (8, "c", "2024-01-04 08:00:00", -(2**63)),
        (9, "c", "2024-01-05 08:00:00", 2**63 - 1),
    ]
    videos = spark.createDataFrame([("a", "K"), ("a", "K"), ("a", "L"), ("b", "K"), ("c", "K")], "videoId string, category string")
    found = {(r.day_start.day, r.category, r["rank"], r.videoId): r.views_per_day for r in trends.trending(detail_calls(spark, calls), videos).collect()}
    assert found == {
        (4, "K", 1, "a"): 100.0, (4, "L", 1, "a"): 100.0,
        (5, "K", 1, "c"): float(2**64), (5, "K", 2, "a"): -10.0, (5, "L", 1, "a"): -10.0,
    }


def test_rows_with_problems_are_set_apart(spark, sf0001, scratch_dir):
    counts = validation.validate_tables(spark, sf0001, f"{scratch_dir}/q").collect()
    assert len(counts) == 9
    for r in counts:
        rows = spark.read.parquet(f"{scratch_dir}/q/{r.table}").where(F.col("problem") == r.problem)
        assert (rows.agg(F.sum("times")).first()[0] or 0) == r["rows"] <= r.total


def test_equal_rows_and_nulls(spark):
    rows = [("a", None, ["x", None]), ("a", None, ["x", None]), ("a", "x", None), (None, "a", ["x"]), ("b", "", []), ("b", "", [])] + [("c", "c", ["t"])] * 500
    table = spark.createDataFrame(rows, SCHEMAS["video_tags"])
    partner = spark.createDataFrame([("c",), (None,)], "videoId string")
    found = validation.rows_with_problems(table, partner).groupBy("problem").agg(F.sum("times").alias("n")).collect()
    assert {r.problem: r.n for r in found} == {"repeated": 1 + 1 + 499, "incomplete": 4, "unmatched": 6}


@pytest.mark.parametrize("change", [lambda t: t.drop("tags"), lambda t: t.withColumn("more", F.lit(1)), lambda t: t.withColumn("category", F.lit(1))])
def test_tables_of_another_shape_are_refused(spark, sf0001, scratch_dir, change):
    for name in ("videos", "video_statistics"):
        read_table(spark, sf0001, name).write.parquet(f"{scratch_dir}/{name}.parquet")
    change(read_table(spark, sf0001, "video_tags")).write.parquet(f"{scratch_dir}/video_tags.parquet")
    with pytest.raises(ValueError, match="video_tags"):
        validation.validate_tables(spark, scratch_dir)


def likes_decide(spark, folder: str) -> None:
    """Made-up crawl tables: in each of 12 categories ten videos have more views and likes
    than all others."""
    draw, videos, statistics = random.Random(5), [], []
    for i in range(1500):
        top = i < 120
        video = f"v{i}"
        videos.append((video, None, "c", f"title {i}", None, "u", "channel", f"K{i % 12}"))
        statistics.append((video, *([10**6 + i, 10**5 + i] if top else [draw.randint(0, 999), draw.randint(0, 999)]), 1, 0, draw.randint(0, 99)))
    statistics += [("v200", 5, None, 1, 0, 1), ("v1400", 10**4, None, 1, 0, 1)]  # the highest snapshot of v1400 isn't complete
    for name, rows in (("videos", videos), ("video_statistics", statistics)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


def test_retraining_learns_which_videos_are_on_top(spark, scratch_dir):
    likes_decide(spark, scratch_dir)
    out = f"{scratch_dir}/out"
    rows = classifier.retrain_from_crawl(spark, scratch_dir, out).collect()
    assert len(rows) == 1499 and sum(r.label for r in rows) == 120
    test = [r for r in rows if r.split == "test"]
    assert sum(r.label == r.prediction for r in test) >= 0.95 * len(test)
    assert spark.read.parquet(f"{out}/top_list").count() == 120
    table = sinks.read_csv_text(spark, f"{out}/training_table")
    assert table.count() == 1499 and "top_view" in table.columns
    first = sinks.read_csv_text(spark, f"{out}/top_features").where("rank = 1").first()
    assert first.feature == "likeCount"
    assert {r.split for r in sinks.read_csv_text(spark, f"{out}/accuracy").collect()} == {"train", "test"}
