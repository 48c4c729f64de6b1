"""Related tags against a count of all pairs, with tags that stand on every video."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from viewpulse.operators import related_tags
from viewpulse.operators.joins import join_by_frequency


def plain_related(rows, k):
    videos = defaultdict(set)
    for video, _, tags in rows:
        for tag in tags or []:
            if video is not None and tag is not None:
                videos[video].update(tag.split(","))
    own, together = Counter(), Counter()
    for tags in videos.values():
        own.update(tags)
        together.update((a, b) for a in tags for b in tags if a != b)
    partners = defaultdict(list)
    for (a, b), n in together.items():
        partners[a].append((-n, b))
    return {(a, i, b, -n, own[a]) for a, found in partners.items() for i, (n, b) in enumerate(sorted(found)[:k], 1)}


def tagged_videos(seed: int):
    """Made-up videos: one tag is on all of them, two on many, and most tags on one or two."""
    draw = random.Random(seed)
    rows = []
    for video in range(400):
        tags = ["all", *(f"t{int(draw.paretovariate(0.6))}" for _ in range(draw.randint(0, 15))), f"own{video}"]
        tags += [t for t in ("half", "some, with comma") if draw.random() < 0.5]
        rows.append((f"v{video}", draw.choice(["Music", "Film", None]), draw.sample(tags, len(tags))))
    rows += [rows[0], ("v1", "News", ["half", None, ""]), ("v2", "News", None), ("v3", "News", []), (None, "News", ["all", "lost"])]
    return [*rows, ("alone", "News", ["only"]), ("wide", "News", [f"w{i}" for i in range(300)])]


@pytest.mark.parametrize("k", [1, 3, 10])
def test_partners_equal_a_count_of_all_pairs(spark, k):
    rows = tagged_videos(k)
    table = spark.createDataFrame(rows, "videoId string, category string, tags array<string>").repartition(5)
    found = [tuple(r) for r in related_tags.related(table, k).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_related(rows, k)


def test_rare_partners_of_a_frequent_tag_are_not_counted(spark):
    rows = [(f"v{i}", "all", 1000) for i in range(1000)] + [(f"v{i}", f"p{i % 4}", 250) for i in range(1000)]
    tokens = spark.createDataFrame(rows, "videoId string, tag string, videos bigint")
    assert {tuple(r) for r in related_tags.partner_bounds(tokens, 3).collect()} == {("all", 250)}


def test_a_pair_counts_for_both_tags(spark):
    rows = [(f"v{i}", tag, n) for i in range(10) for tag, n in (("all", 10), (f"m{i // 2}", 9), ("late", 8))]
    tokens = spark.createDataFrame(rows, "videoId string, tag string, videos bigint")
    bounds = {tuple(r) for r in related_tags.partner_bounds(tokens, 1).collect()}
    assert bounds == {("all", 10), ("late", 10), *((f"m{i}", 2) for i in range(5))}


def test_tokens_of_a_video_stay_together(spark):
    rows = [*tagged_videos(1), *tagged_videos(1)]
    table = spark.createDataFrame(rows, "videoId string, category string, tags array<string>").repartition(5)
    tokens = related_tags.video_tokens(table)
    places = tokens.select("videoId", F.spark_partition_id().alias("task")).groupBy("videoId").agg(F.count_distinct("task").alias("tasks"))
    assert places.agg(F.max("tasks")).first()[0] == 1
    assert tokens.count() == tokens.distinct().count()


def test_join_by_frequency_keeps_every_row(spark):
    rows = spark.range(1000).select(F.when(F.col("id") < 700, 0).otherwise(F.col("id") % 50).alias("key"), "id")
    table = rows.groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("last"))
    expected = rows.join(table, "key")
    for most in (1, 10, 10_000):
        found = join_by_frequency(rows, table, "key", "n", most).select(*expected.columns)
        assert found.exceptAll(expected).isEmpty() and found.count() == 1000
