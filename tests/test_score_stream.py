"""Scores made while messages arrive: equal to the batch scores, whatever the order."""

from __future__ import annotations

import json
import os
import random
import tempfile

from pyspark.sql import functions as F

from viewpulse.ml import model as Mdl
from viewpulse.plans import classifier
from viewpulse.schemas import SCHEMAS
from viewpulse.streaming import scores

COUNTERS = ["viewCount", "likeCount", "dislikeCount", "favoriteCount", "commentCount"]


def message_files(spark, tables: str, messages: list[tuple], parts: int) -> list[str]:
    """Made-up messages in a shuffled order, as files outside the table."""
    draw = random.Random(3)
    messages = draw.sample(messages, len(messages))
    folder = tempfile.mkdtemp(prefix="viewpulse-messages-")
    ddl = SCHEMAS["topic_messages"].replace("ts TIMESTAMP", "ts STRING")
    frame = spark.createDataFrame(messages, ddl).withColumn("ts", F.col("ts").cast("timestamp"))
    frame.repartition(parts).write.parquet(f"{folder}/all")
    os.makedirs(f"{tables}/topic_messages.parquet")
    return [f"{folder}/all/{f}" for f in os.listdir(f"{folder}/all") if f.endswith(".parquet")]


def copy(source: str, target: str) -> None:
    with open(source, "rb") as read, open(target, "wb") as write:
        write.write(read.read())


def test_stream_gives_the_batch_scores(spark, sf001, monkeypatch):
    settings = Mdl.ForestSettings()
    frame = classifier.training_frame(spark, sf001, settings)
    model = classifier.saved_model(spark, frame, settings)
    monkeypatch.setattr(Mdl, "fit", None)  # from here on the saved model has to do
    expected = {r.row_no: r.probability for r in classifier.score_videos(spark, sf001).collect()}
    clean = classifier.C.typed(classifier.C.clean_rows(classifier.read_table(spark, sf001, "model_rows")))
    rows = clean.where("row_no % 9 = 0").orderBy("row_no").dropDuplicates(["videoId"]).collect()
    assert len(rows) > 20

    messages, want = [], {}
    for n, r in enumerate(rows):
        video = {c: r[c] for c in ("videoId", "channelId", "title", "description", "channelTitle", "category")}
        video["publishedAt"] = r.publishedAt and r.publishedAt.strftime("%Y-%m-%dT%H:%M:%SZ")
        counters = {c: str(int(r[c])) for c in COUNTERS}
        if any(int(r[c]) < 0 for c in COUNTERS):
            continue  # messages hold no negative counters
        old = {**video, "title": "an earlier title"}
        messages += [("videos_topic", 0, 2 * n, "2024-01-01 00:00:00", json.dumps(old)), ("videos_topic", 0, 2 * n + 1, "2024-01-02 00:00:00", json.dumps(video))]
        messages += [("statistics_topic", 1, 2 * n, "2024-01-03 00:00:00", json.dumps({**dict.fromkeys(COUNTERS, "1"), "videoId": r.videoId}))]
        messages += [("statistics_topic", 1, 2 * n + 1, "2024-01-04 00:00:00", json.dumps({**counters, "videoId": r.videoId}))]
        want[r.videoId, r.category] = expected[r.row_no]
    messages += [("videos_topic", 0, 9000, "2024-01-01 00:00:00", json.dumps({"videoId": "uncounted"})), ("videos_topic", 0, 9001, "2024-01-01 00:00:00", "{")]

    tables, work = tempfile.mkdtemp(prefix="viewpulse-scores-"), tempfile.mkdtemp(prefix="viewpulse-work-")
    files = message_files(spark, tables, messages, 3)
    for i, file in enumerate(files):
        copy(file, f"{tables}/topic_messages.parquet/part-{i}.parquet")
        query = scores.start_scoring(spark, tables, work, model, every="0 seconds")
        query.processAllAvailable()
        query.stop()
    found = scores.ScoreTables(work).scores.read(spark).collect()
    assert {(r.videoId, r.category): r.probability for r in found} == want
    assert all(r.prediction == float(r.probability > 0.5) and r.ts.day == 4 for r in found)


def test_forest_does_not_depend_on_partitions(spark, sf001):
    settings = Mdl.ForestSettings()
    frame = classifier.training_frame(spark, sf001, settings)
    trees = {Mdl.fit(frame.repartition(n, F.rand(n)), settings).stages[-1].toDebugString.split("\n", 1)[1] for n in (2, 11)}
    assert len(trees) == 1
