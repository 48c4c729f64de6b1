"""Streaming jobs: after a stop and a restart on the same folder the final tables
equal the batch results over the whole input (or a brute-force computation)."""

from __future__ import annotations

import json
import os
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from oracle import rows_of_spark, sort_key
from viewpulse.operators import messages as Ms
from viewpulse.operators.latest import latest_per_key
from viewpulse.plans import ingest, reports
from viewpulse.schemas import SCHEMAS
from viewpulse.sources.tables import read_table
from viewpulse.streaming import jobs as S

COUNTERS = ["viewCount", "likeCount", "dislikeCount", "favoriteCount", "commentCount"]


def same_rows(a, b) -> None:
    assert sorted(rows_of_spark(a), key=sort_key) == sorted(rows_of_spark(b), key=sort_key)


def split_table(spark, src_tables: str, name: str, parts: int, order_col: str | None = None) -> tuple[str, list[str]]:
    """Copy a table into ``parts`` files (ordered by ``order_col`` when given) and
    return a tables folder holding only the first file plus the other file paths."""
    pdf = read_table(spark, src_tables, name).toPandas()
    if order_col:
        pdf = pdf.sort_values(order_col, kind="stable")
    chunks = np.array_split(np.arange(len(pdf)), parts)
    staging = tempfile.mkdtemp(prefix="viewpulse-stream-src-")
    tables = tempfile.mkdtemp(prefix="viewpulse-stream-tables-")
    os.makedirs(os.path.join(tables, f"{name}.parquet"))
    files = []
    for i, idx in enumerate(chunks):
        part = spark.createDataFrame(pdf.iloc[idx].reset_index(drop=True), SCHEMAS[name]) if len(idx) else None
        path = os.path.join(staging, f"part{i}")
        part.coalesce(1).write.parquet(path)
        f = [p for p in os.listdir(path) if p.endswith(".parquet")][0]
        files.append(os.path.join(path, f))
    return tables, files


def add_file(tables: str, name: str, src: str, i: int) -> None:
    dest = os.path.join(tables, f"{name}.parquet", f"part-{i:03d}.parquet")
    with open(src, "rb") as fin, open(dest, "wb") as fout:
        fout.write(fin.read())


def brute_force_windows(pdf: pd.DataFrame) -> set:
    out: dict = {}
    for (topic, _), grp in pdf.groupby(["topic", "partition_no"]):
        grp = grp.sort_values("msg_offset")
        newest = None
        for ts in grp["ts"]:
            late = newest is not None and ts < newest - pd.Timedelta(hours=48)
            newest = ts if newest is None else max(newest, ts)
            start = (ts - pd.Timedelta(hours=6, minutes=30)).floor("D") + pd.Timedelta(hours=6, minutes=30)
            key = (topic, start.to_pydatetime().replace(tzinfo=None))
            on, lt = out.get(key, (0, 0))
            out[key] = (on + (not late), lt + late)
    return {(k[0], k[1], v[0], v[1]) for k, v in out.items()}


def test_window_counts_stream_matches_brute_force_after_restart(spark, sf001, monkeypatch):
    monkeypatch.setattr(S, "OFFSETS", 7)  # many ranges of offsets in the few messages
    tables, files = split_table(spark, sf001, "topic_messages", 2, "msg_offset")
    work = tempfile.mkdtemp(prefix="viewpulse-work-")
    add_file(tables, "topic_messages", files[0], 0)
    S.stream_window_counts(spark, tables, work_dir=work)
    add_file(tables, "topic_messages", files[1], 1)
    got = S.stream_window_counts(spark, tables, work_dir=work)
    pdf = read_table(spark, sf001, "topic_messages").toPandas()
    pdf["ts"] = pd.to_datetime(pdf["ts"]).dt.tz_localize(None) if pdf["ts"].dt.tz is not None else pdf["ts"]
    want = brute_force_windows(pdf)
    assert {(r.topic, r.window_start, r.on_time, r.late) for r in got.collect()} == want
    for r in got.collect():
        assert (r.window_end - r.window_start).total_seconds() == 86400


def test_window_counts_do_not_depend_on_arrival(spark, sf001, monkeypatch):
    monkeypatch.setattr(S, "OFFSETS", 50)
    tables, files = split_table(spark, sf001, "topic_messages", 5, "msg_offset")
    work = tempfile.mkdtemp(prefix="viewpulse-work-")
    waiting = []
    for i in (3, 0, 4, 2, 1):
        add_file(tables, "topic_messages", files[i], i)
        got = S.stream_window_counts(spark, tables, work_dir=work)
        waiting.append(S.WindowTables(work).waiting.read(spark).count())
    pdf = read_table(spark, sf001, "topic_messages").toPandas()
    pdf["ts"] = pd.to_datetime(pdf["ts"]).dt.tz_localize(None) if pdf["ts"].dt.tz is not None else pdf["ts"]
    assert {(r.topic, r.window_start, r.on_time, r.late) for r in got.collect()} == brute_force_windows(pdf)
    assert waiting[0] > 0 and waiting[-1] == 0


def test_message_loaders_survive_restart(spark, sf001):
    tables, files = split_table(spark, sf001, "topic_messages", 3, "msg_offset")
    work = tempfile.mkdtemp(prefix="viewpulse-work-")
    add_file(tables, "topic_messages", files[0], 0)
    S.load_messages(spark, tables, work_dir=work, max_files_per_trigger=1, leaderboard=True)
    add_file(tables, "topic_messages", files[1], 1)
    add_file(tables, "topic_messages", files[2], 2)
    out = S.load_messages(spark, tables, work_dir=work, max_files_per_trigger=1, leaderboard=True)

    parsed = Ms.with_parsed(read_table(spark, sf001, "topic_messages"))
    videos = Ms.distinct_values(Ms.video_records(parsed), list(S.VIDEO_COLUMNS))
    same_rows(S.loaded_videos(spark, out), videos)
    stats = Ms.statistics_records(parsed)
    same_rows(S.loaded_statistics(spark, out), Ms.distinct_values(stats, ["videoId", *COUNTERS]))
    newest = latest_per_key(stats, ["videoId"], ["ts", "partition_no", "msg_offset"], ["ts", *COUNTERS])
    same_rows(S.newest_statistics(spark, out), newest)
    board = out.board.read(spark)
    joined = videos.select("videoId", "category").join(newest.drop("ts"), "videoId")
    same_rows(board, reports.most_viewed(joined, 10))
    same_rows(S.quarantined(spark, out), Ms.refused(parsed))


def _stats_message(video: str, views: int) -> str:
    counters = {"viewCount": str(views), "likeCount": "1", "dislikeCount": "0", "favoriteCount": "0", "commentCount": "0"}
    return json.dumps({"videoId": video, **counters})


def test_board_recomputes_a_category_when_counters_fall(spark, scratch_dir):
    # made-up messages: eleven videos with 10..20 views; later the leader drops to 1,
    # so the video with 10 views, left off the first board, must come back
    ids = [f"v{i:02d}" for i in range(11)]
    first = [("videos_topic", 0, i, "2024-01-01 00:00:00", json.dumps({"videoId": v, "category": "K"})) for i, v in enumerate(ids)]
    first += [("statistics_topic", 1, i, "2024-01-01 00:00:01", _stats_message(v, 10 + i)) for i, v in enumerate(ids)]
    second = [("statistics_topic", 1, 11, "2024-01-02 00:00:00", _stats_message("v10", 1))]
    tables = tempfile.mkdtemp(prefix="viewpulse-board-")
    os.makedirs(os.path.join(tables, "topic_messages.parquet"))
    ddl = SCHEMAS["topic_messages"].replace("ts TIMESTAMP", "ts STRING")
    for i, chunk in enumerate([first, second]):
        df = spark.createDataFrame(chunk, ddl).withColumn("ts", F.col("ts").cast("timestamp"))
        df.coalesce(1).write.parquet(os.path.join(scratch_dir, f"p{i}"))
        src = [f for f in os.listdir(os.path.join(scratch_dir, f"p{i}")) if f.endswith(".parquet")][0]
        add_file(tables, "topic_messages", os.path.join(scratch_dir, f"p{i}", src), i)
    work = tempfile.mkdtemp(prefix="viewpulse-work-")
    out = S.load_messages(spark, tables, work_dir=work, max_files_per_trigger=1, leaderboard=True)
    first_board = {r.videoId for r in out.board.read(spark, before=1).collect()}
    assert "v00" not in first_board and "v10" in first_board
    board = {(r.videoId, r.viewCount) for r in out.board.read(spark).collect()}
    assert board == {(v, 10 + i) for i, v in enumerate(ids[:10])}


def test_board_of_videos_without_a_category(spark, scratch_dir):
    # made-up videos: the leader of twelve falls to one view in the second batch
    ids = [f"v{i:02d}" for i in range(12)]
    out = S.MessageTables(scratch_dir)
    state = lambda changed: spark.createDataFrame(
        [(v, [(None, v)], (None, 0, 0, n, 1, 0, 0, 0)) for v, n in changed], S.STATE_DDL
    )
    for batch, changed in enumerate([[(v, 10 + i) for i, v in enumerate(ids)], [("v11", 1)]]):
        out.state.write(state(changed), batch)
        S._refresh_board(spark, out, state(changed), batch)
    assert {(r.videoId, r.viewCount) for r in out.board.read(spark).collect()} == {(v, 10 + i) for i, v in enumerate(ids) if 1 <= i <= 10}


def test_repeated_json_keys_in_a_session_without_settings(spark):
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    rows = [("videos_topic", 0, 0, '{"videoId": "a", "title": "x", "title": "y"}')]
    messages = spark.createDataFrame(rows, "topic string, partition_no int, msg_offset bigint, value string").withColumn("ts", F.current_timestamp())
    assert [(r.videoId, r.title) for r in Ms.video_records(Ms.with_parsed(messages)).collect()] == [("a", "y")]


def test_category_counts_stream(spark, sf001):
    got = S.stream_category_counts(spark, sf001)
    videos = Ms.video_records(Ms.with_parsed(read_table(spark, sf001, "topic_messages")))
    want = videos.groupBy("category").agg(
        F.count_distinct("videoId").alias("videos"), F.count(F.lit(1)).alias("messages")
    )
    same_rows(got, want)


def test_ingest_stream_equals_batch_normalisation(spark, sf001):
    search_tables, search_files = split_table(spark, sf001, "search_responses", 2)
    detail_tables, detail_files = split_table(spark, sf001, "detail_responses", 2)
    tables = search_tables
    os.makedirs(os.path.join(tables, "detail_responses.parquet"))
    work = tempfile.mkdtemp(prefix="viewpulse-work-")
    # details arrive before the searches that found them
    add_file(tables, "detail_responses", detail_files[1], 0)
    add_file(tables, "search_responses", search_files[0], 0)
    S.ingest_responses_stream(spark, tables, work_dir=work, max_files_per_trigger=1)
    add_file(tables, "detail_responses", detail_files[0], 1)
    add_file(tables, "search_responses", search_files[1], 1)
    videos = S.ingest_responses_stream(spark, tables, work_dir=work, max_files_per_trigger=1)
    out = S.ingested_tables(spark, work)
    same_rows(videos, ingest.normalize_videos(spark, sf001))
    same_rows(out["statistics"], ingest.normalize_statistics(spark, sf001))
    same_rows(out["video_tags"], ingest.normalize_tags(spark, sf001))
    del detail_tables
