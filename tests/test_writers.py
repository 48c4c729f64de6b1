"""Jobs that write their outputs: JSON Lines tag folders, normalised tables,
versioned in-place merges and the model run from its CSV export."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from oracle import rows_of_spark, sort_key
from viewpulse.plans import classifier, ingest
from viewpulse.sources import sinks
from viewpulse.sources.tables import read_table


def same_rows(a, b) -> None:
    assert sorted(rows_of_spark(a), key=sort_key) == sorted(rows_of_spark(b), key=sort_key)


def test_in_place_merges_are_idempotent(spark, sf001, scratch_dir):
    root = os.path.join(scratch_dir, "statistics")
    merged = ingest.statistics_upsert(spark, sf001)
    v0 = ingest.merge_into_versioned(spark, merged, root)
    v1 = ingest.merge_into_versioned(spark, ingest.statistics_upsert(spark, sf001), root)
    assert (v0, v1) == (0, 1)
    same_rows(sinks.read_version(spark, root, 0), sinks.read_version(spark, root))
    table = sinks.read_version(spark, root)
    assert table.count() == table.select("videoId").distinct().count()
    fetched = ingest.latest_statistics(spark, sf001)
    same_rows(table.where(F.col("source") == "fetch").drop("source"), fetched.drop("fetched_at"))


def test_video_upsert_keeps_one_record_per_key(spark, sf001):
    merged = ingest.video_upsert(spark, sf001)
    assert merged.count() == merged.select("videoId", "category").distinct().count()
    hits = ingest.normalize_videos(spark, sf001).select("videoId", "category").distinct()
    searched = merged.where(F.col("source") == "search").select("videoId", "category")
    same_rows(searched, hits)
    again = ingest.merged_videos(merged.drop("source"), read_table(spark, sf001, "search_responses"))
    same_rows(again.drop("source"), merged.drop("source"))


def test_model_run_from_the_csv_export(spark, sf001, scratch_dir):
    export = os.path.join(scratch_dir, "export.csv")
    # the raw export keeps dirty counters as text
    read_table(spark, sf001, "model_rows").toPandas().to_csv(export, index=False)
    raw = classifier.read_model_export(spark, export)
    assert dict(raw.dtypes)["viewCount"] == "string"
    trained = classifier.fit_from_export(spark, export, read_table(spark, sf001, "top_videos"))
    direct = classifier.fit_top_video_model(spark, sf001)
    a = {r.row_no: r.prediction for r in trained.predictions.collect()}
    b = {r.row_no: r.prediction for r in direct.predictions.collect()}
    assert a.keys() == b.keys()


def test_model_run_writes_model_and_reports(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "model_run")
    results = classifier.run_top_video_model(spark, sf001, out)
    assert set(results) == {"accuracy", "micro", "weighted", "top_features"}
    assert os.path.isdir(f"{out}/model/stages")
    assert len(results["top_features"]) == 20


def test_messages_are_written_per_topic(spark, sf001, scratch_dir):
    from viewpulse.plans import messages

    out = os.path.join(scratch_dir, "messages")
    messages.write_messages(messages.publish_video_messages(spark, sf001), out)
    messages.write_messages(messages.publish_statistics_messages(spark, sf001), out)
    back = spark.read.json(out)
    counts = {r.topic: r["count"] for r in back.groupBy("topic").count().collect()}
    assert counts == {
        "videos_topic": read_table(spark, sf001, "videos").count(),
        "statistics_topic": read_table(spark, sf001, "video_statistics").dropna().count(),
    }
