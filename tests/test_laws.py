"""Laws that tie the jobs together, checked on the stored sample tables."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oracle import rows_of_spark, sort_key
from viewpulse.functions.json_split import split_objects
from viewpulse.operators import cleaning as C
from viewpulse.plans import ingest, modeling, reports
from viewpulse.sources.tables import read_table


def same_rows(a, b) -> None:
    assert sorted(rows_of_spark(a), key=sort_key) == sorted(rows_of_spark(b), key=sort_key)


def test_ranks_cut_at_ten_give_the_leaderboards(spark, sf001):
    cols = ["videoId", "category", "viewCount", "likeCount"]
    same_rows(reports.rank_by_views(spark, sf001).where("rank <= 10").select(*cols), reports.top_viewed(spark, sf001))
    same_rows(reports.rank_by_likes(spark, sf001).where("rank <= 10").select(*cols), reports.top_liked(spark, sf001))
    ranks = reports.rank_by_views(spark, sf001).groupBy("category").agg(
        F.min("rank").alias("lo"), F.max("rank").alias("hi"), F.count(F.lit(1)).alias("n")
    )
    assert ranks.where("lo != 1 OR hi != n").count() == 0


def test_totals_agree_and_metric_board_matches(spark, sf001):
    totals = reports.top_view_totals(spark, sf001).select("category", "sumViewCount")
    same_rows(totals, reports.trend_summary(spark, sf001).select("category", "sumViewCount"))
    by_views = reports.top_k_by_metric(spark, sf001, "viewCount", 10).select("videoId")
    same_rows(by_views, reports.top_viewed(spark, sf001).select("videoId"))


def test_reranking_both_boards_reproduces_the_views_board(spark, sf001):
    from collections import Counter

    views = Counter(map(tuple, reports.top_viewed(spark, sf001).collect()))
    likes = Counter(map(tuple, reports.top_liked(spark, sf001).collect()))
    union = views | likes  # multiset union: each row as often as in either list
    rows = [r for r, n in union.items() for _ in range(n)]
    df = spark.createDataFrame(rows, "videoId string, category string, viewCount bigint, likeCount bigint")
    assert Counter(map(tuple, reports.most_viewed(df, 10).collect())) == views


def test_dedup_is_idempotent_and_coverage_adds_up(spark, sf001):
    once = ingest.dedup_videos(spark, sf001)
    same_rows(ingest.deduplicated_videos(once), once)
    cov = reports.join_coverage(spark, sf001)
    assert cov.where("matched + unmatched != video_rows").count() == 0
    assert cov.agg(F.sum("joined_rows")).collect()[0][0] == reports.video_stats_join(spark, sf001).count()


def test_clean_and_rejected_rows_partition_the_export(spark, sf001):
    rows = read_table(spark, sf001, "model_rows")
    kept, rejected = C.split_clean(rows)
    assert kept.count() + rejected.count() == rows.count()
    assert kept.join(rejected, "row_no").count() == 0
    labelled = modeling.label_top_videos(spark, sf001)
    assert labelled.count() == kept.count()


def test_statistics_and_rejects_cover_every_hit_once(spark, sf001):
    stats = ingest.normalize_statistics(spark, sf001).select("videoId")
    rejected = ingest.rejected_statistics(spark, sf001).select("videoId")
    hits = ingest.hit_video_ids(read_table(spark, sf001, "search_responses"))
    both = stats.unionByName(rejected)
    assert both.count() == both.distinct().count() == hits.count()


# made-up tag objects with braces, quotes and backslashes inside their strings
_text = st.text(alphabet=st.sampled_from(list('ab{}[]":,\\ ')), max_size=6)
_obj = st.fixed_dictionaries({"videoId": _text, "tags": st.lists(_text, max_size=3)})


@settings(max_examples=40, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_obj, min_size=1, max_size=5), st.booleans())
def test_split_objects_finds_each_object(objs, cut):
    line = "".join(json.dumps(o, separators=(",", ":")) for o in objs)
    if cut:
        line = line[:-1]
    pieces = split_objects(line)
    whole = objs[:-1] if cut else objs
    assert [json.loads(p) for p in pieces[: len(whole)]] == whole
    if cut:
        assert len(pieces) == len(objs)
