"""Hand-written rows for the rules the jobs must keep: ties, cut-offs, joins,
rounding, tag tokens, dirty counters, labels, caps, splits and metrics."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from viewpulse.functions.columns import int64_text, like_to_regex, matches_like, parse_rfc3339, tag_tokens
from viewpulse.ml.model import scored
from viewpulse.operators import cleaning as C
from viewpulse.operators import metrics as M
from viewpulse.operators.joins import video_stats
from viewpulse.operators.ranking import rank_in_groups, top_k_per_group
from viewpulse.plans import ingest, modeling, reports
from viewpulse.schemas import SCHEMAS

STATS = SCHEMAS["video_statistics"]
VIDEOS = SCHEMAS["videos"]


def videos_df(spark, rows):
    """rows: (videoId, category)."""
    full = [(v, None, "UCx", "t", "d", "u", "c", cat) for v, cat in rows]
    return spark.createDataFrame(full, VIDEOS)


def stats_df(spark, rows):
    """rows: (videoId, viewCount, likeCount)."""
    return spark.createDataFrame([(v, views, likes, 0, 0, 0) for v, views, likes in rows], STATS)


def test_ties_break_by_video_id_and_nulls_sort_last(spark):
    joined = video_stats(
        videos_df(spark, [("a", "X"), ("b", "X"), ("c", "X"), ("d", "X")]),
        stats_df(spark, [("a", 5, 1), ("b", 5, 1), ("c", 9, 1), ("d", None, 1)]),
    )
    got = [r.videoId for r in reports.most_viewed(joined, 2).collect()]
    assert sorted(got) == ["a", "c"]


def test_short_group_keeps_all_rows(spark):
    joined = video_stats(
        videos_df(spark, [("a", "X"), ("b", "X"), ("c", "X")]),
        stats_df(spark, [("a", 1, 1), ("b", 2, 1), ("c", 3, 1)]),
    )
    assert reports.most_viewed(joined, 10).count() == 3


def test_totals_take_the_first_hundred_and_average_takes_all(spark):
    ids = [f"v{i:03d}" for i in range(1, 102)]
    videos = videos_df(spark, [(v, "X") for v in ids])
    stats = stats_df(spark, [(v, i, i) for i, v in enumerate(ids, start=1)])
    totals = reports.top_totals(video_stats(videos, stats), 100).collect()[0]
    assert totals.sumViewCount == sum(range(2, 102)) == 5150
    avg = reports.averages(videos, stats).collect()[0]
    assert avg.avgView == 51.0


def test_join_drops_unmatched_and_multiplies_repeats(spark):
    joined = video_stats(
        videos_df(spark, [("a", "X"), ("b", "X")]),
        stats_df(spark, [("b", 1, 1), ("b", 2, 2)]),
    )
    assert sorted(r.videoId for r in joined.collect()) == ["b", "b"]


def test_average_rounds_half_up(spark):
    ids = [f"v{i}" for i in range(201)]
    videos = videos_df(spark, [(v, "X") for v in ids])
    views = [1] * 199 + [2, None]
    stats = stats_df(spark, [(v, n, 1) for v, n in zip(ids, views)])
    assert reports.averages(videos, stats).collect()[0].avgView == 1.01


def tag_rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["video_tags"])


@pytest.mark.parametrize(
    "text,ok",
    [("12", True), (" 12 ", True), ("-3", True), ("+4", True), ("12.0", False), ("abc", False),
     ("", False), (None, False), ("9223372036854775808", False), ("\t12", True), ("12\n", True), ("1 2", False)],
)
def test_counter_text_rule(spark, text, ok):
    df = spark.createDataFrame([(text,)], "t string")
    assert (df.select(int64_text("t", trim=True).alias("v")).collect()[0].v is not None) == ok


def model_rows(spark, rows):
    """rows: (row_no, videoId, viewCount text)."""
    full = [(n, v, "2023-01-01 00:00:00", "UC", "t", "d", "c", "cat", vc, "1", "0", "0", "1") for n, v, vc in rows]
    return spark.createDataFrame(full, SCHEMAS["model_rows"])


def test_row_cap_applies_before_cleaning(spark):
    rows = model_rows(spark, [(1, "a", "1"), (2, "b", "n/a"), (3, "c", "3"), (4, "d", "4"), (5, "e", "5")])
    capped = C.clean_rows(C.first_rows(rows, 3))
    assert sorted(r.row_no for r in capped.collect()) == [1, 3]


def test_rejects_name_first_bad_column_and_partition_input(spark):
    rows = model_rows(spark, [(1, "a", "1"), (2, "b", "12.0"), (3, "c", None)])
    kept, rejected = C.split_clean(rows)
    assert kept.count() + rejected.count() == 3
    assert {(r.row_no, r.bad_column, r.bad_value) for r in rejected.collect()} == {
        (2, "viewCount", "12.0"),
        (3, "viewCount", None),
    }


def test_labels_use_whole_ids_and_never_add_rows(spark):
    rows = model_rows(spark, [(1, "abcdefghijk", "1"), (2, "abcdefghij", "1"), (3, "zzz", "1")])
    # made-up top list: one id repeated, one cut to ten characters
    top = spark.createDataFrame([("abcdefghijk", "X"), ("abcdefghijk", "X"), ("abcdefghi", "X")], "videoId string, category string")
    got = {r.row_no: r.top_view for r in modeling.labelled(rows, top).collect()}
    assert got == {1: True, 2: False, 3: False}


def test_split_does_not_depend_on_partitioning(spark):
    df = spark.range(2000).select(F.concat(F.lit("id"), F.col("id").cast("string")).alias("videoId"))
    one = {r.videoId: r.split for r in df.coalesce(1).select("videoId", modeling.split_side().alias("split")).collect()}
    seven = {r.videoId: r.split for r in df.repartition(7).select("videoId", modeling.split_side().alias("split")).collect()}
    assert one == seven
    share = sum(1 for s in one.values() if s == "test") / len(one)
    assert 0.22 < share < 0.28


def test_weighted_and_micro_scores_example(spark):
    rows = [(1.0, 1.0)] + [(1.0, 0.0)] + [(0.0, 1.0)] * 2 + [(0.0, 0.0)] * 6
    df = spark.createDataFrame(rows, "label double, prediction double")
    w = M.weighted_scores(df).collect()[0]
    assert w.recall == pytest.approx(0.7)
    assert w.precision == pytest.approx(79 / 105)
    assert w.f1 == pytest.approx(0.72)
    m = M.micro_scores(df).collect()[0]
    assert m.precision == m.recall == m.f1 == pytest.approx(0.7)


def test_like_pattern_has_no_escape_and_matches_whole_text(spark):
    assert like_to_regex("%&%") == "(?s)\\A.*\\Q&\\E.*\\z"
    df = spark.createDataFrame([("A & B",), ("A_B",), ("AxB",), ("a & b",), ("A\\B",)], "category string")
    assert sorted(r.category for r in df.where(matches_like("category", "A%B")).collect()) == sorted(["A & B", "AxB", "A_B", "A\\B"])
    assert sorted(r.category for r in df.where(matches_like("category", "A_B")).collect()) == sorted(["AxB", "A_B", "A\\B"])


def test_rank_in_groups_matches_brute_force(spark):
    # a skewed group, a null group and ties
    rows = [("big", i % 37, f"v{i % 50:02d}") for i in range(600)] + [("small", 3, "a"), ("small", 3, "a"), (None, 1, "z")]
    df = spark.createDataFrame(rows, "g string, x int, id string").repartition(5)
    ranked = rank_in_groups(df, ["g"], [F.col("x").desc(), F.col("id").asc()], "rank")
    got = sorted((r.g or "", r.rank, r.x, r.id) for r in ranked.collect())
    want = []
    for g in {r[0] for r in rows}:
        grp = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[1], r[2]))
        want += [(g or "", i + 1, r[1], r[2]) for i, r in enumerate(grp)]
    assert got == sorted(want)


def test_integers_end_with_the_text(spark):
    df = spark.createDataFrame([("12\n",), ("12",)], "t string")
    assert [r.v for r in df.select(int64_text("t").alias("v")).collect()] == [None, 12]


def test_null_tags_leave_the_others(spark):
    df = spark.createDataFrame([(["a", None, "b,c"],), ([None],), (None,)], "tags array<string>")
    assert [r.t for r in df.select(tag_tokens("tags").alias("t")).collect()] == [["a", "b", "c"], [], None]


def test_times_are_cut_to_microseconds(spark):
    df = spark.createDataFrame([("2023-03-03T06:30:00.123456789Z",), ("2023-03-03T06:30:00.123456Z",)], "t string")
    first, second = (r.v for r in df.select(parse_rfc3339("t").alias("v")).collect())
    assert first == second and first is not None


def test_like_reaches_the_last_line_break(spark):
    df = spark.createDataFrame([("ab\n",), ("ab",)], "t string")
    assert [r.v for r in df.select(matches_like("t", "a_").alias("v")).collect()] == [False, True]


def test_scores_of_a_model_without_positives(spark):
    rows = [(1, "v", Vectors.dense([1.0])), (2, "w", Vectors.dense([0.2, 0.8]))]
    df = spark.createDataFrame(rows, ["row_no", "videoId", "probability"])
    assert [(r.probability, r.prediction) for r in scored(df).collect()] == [(0.0, 0.0), (0.8, 1.0)]


@pytest.mark.parametrize("k", [10, 5000])
def test_every_k_is_cut_before_the_shuffle(spark, k):
    df = spark.range(100_000).selectExpr("id % 3 AS g", "id AS x")
    plan = top_k_per_group(df, ["g"], [F.col("x").desc()], k)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") == 2


def test_large_k_keeps_that_many_rows(spark):
    rows = [("g", i) for i in range(1500)]
    df = spark.createDataFrame(rows, "g string, x int").repartition(4)
    top = top_k_per_group(df, ["g"], [F.col("x").desc()], 1200, "rank")
    assert top.count() == 1200
    assert top.agg(F.min("x")).collect()[0][0] == 300


def test_newer_empty_detail_never_reuses_older_statistics(spark):
    search = spark.createDataFrame(
        [(1, "K", None, None, None, [(("video", "v1"), ("2023-01-01T00:00:00Z", "UC", "t", "d", "c", None, (("u",),)))])],
        SCHEMAS["search_responses"],
    )
    details = spark.createDataFrame(
        [(10, "v1", None, [("v1", ("t", ["x"]), ("5", "1", "0", "0", "1"))]), (11, "v1", None, [])],
        SCHEMAS["detail_responses"],
    ).withColumn("fetched_at", F.when(F.col("response_id") == 10, F.lit("2023-01-01")).otherwise(F.lit("2023-02-01")).cast("timestamp"))
    assert ingest.normalized_statistics(search, details).count() == 0
    assert ingest.normalized_tags(search, details).count() == 0
    assert [r.reason for r in ingest.rejected(search, details).collect()] == ["empty_items"]


def test_tables_can_be_queried_with_sql(spark, sf001):
    from viewpulse.sources.tables import register_views

    register_views(spark, sf001, ["videos", "video_statistics"])
    sql = spark.sql(
        "SELECT v.category, count(*) AS n FROM videos v JOIN video_statistics s ON v.videoId = s.videoId "
        "GROUP BY v.category"
    )
    joined = reports.video_stats_join(spark, sf001).groupBy("category").count()
    assert sorted(map(tuple, sql.collect())) == sorted(map(tuple, joined.collect()))
