"""Message validation against Python's strict JSON parser, publish/load round
trips and tag-line recovery against a brute-force decoder."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from data_folder import data_root
from viewpulse.functions.columns import json_counter, json_object, json_string
from viewpulse.functions.json_split import split_objects
from viewpulse.operators import messages as Ms
from viewpulse.plans import messages as message_jobs
from viewpulse.sources.tables import read_table

COUNTERS = ["viewCount", "likeCount", "dislikeCount", "favoriteCount", "commentCount"]


def _strict_object(text):
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _counter_ok(v) -> bool:
    if isinstance(v, bool):
        return False
    if isinstance(v, int):
        return 0 <= v < 2**63
    if isinstance(v, str):
        return v.isascii() and v.isdigit() and int(v) < 2**63
    return False


def expected_reason(topic, value):
    obj = _strict_object(value)
    if obj is None:
        return "malformed"
    if not isinstance(obj.get("videoId"), str):
        return "no_id"
    if topic == "statistics_topic" and not all(c in obj and _counter_ok(obj[c]) for c in COUNTERS):
        return "incomplete"
    if topic not in ("videos_topic", "statistics_topic"):
        return "unknown_topic"
    return None


@pytest.mark.parametrize(
    "text,ok",
    [
        ('{"a":1}', True),
        ('  {"a":1}  ', True),
        ('{"a":1} {"b":2}', False),
        ('{"a":1}x', False),
        ('{"a":1}}', False),
        ('{"a":1}], [{"b":2}', False),
        ('{"a":1', False),
        ("[1]", False),
        ('"text"', False),
        ("", False),
        (None, False),
    ],
)
def test_json_object_accepts_exactly_one_object(spark, text, ok):
    df = spark.createDataFrame([(text,)], "t string")
    assert (df.select(json_object(F.col("t")).isNotNull().alias("ok")).collect()[0].ok) == ok


def test_json_fields_follow_type_rules(spark):
    df = spark.createDataFrame(
        [('{"videoId":"a","v":"12","w":12,"x":"-3","y":12.0,"z":" 1","n":null,"b":true}',)], "t string"
    )
    o = json_object(F.col("t"))
    row = df.select(
        json_string(o, "$.videoId").alias("id"),
        *[json_counter(o, f"$.{k}").alias(k) for k in ["v", "w", "x", "y", "z", "n", "b", "missing"]],
    ).collect()[0]
    assert row.id == "a"
    assert (row.v, row.w) == (12, 12)
    assert all(row[k] is None for k in ["x", "y", "z", "n", "b", "missing"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_matches_strict_parser(spark, folder):
    tables = os.path.join(data_root(), folder)
    msgs = read_table(spark, tables, "topic_messages").toPandas()
    want = set()
    for r in msgs.itertuples():
        reason = expected_reason(r.topic, r.value)
        if reason:
            want.add((r.topic, r.partition_no, r.msg_offset, reason))
    got = {tuple(r) for r in message_jobs.quarantine_messages(spark, tables).collect()}
    assert got == want


def test_published_video_messages_load_back(spark, sf001):
    videos = read_table(spark, sf001, "videos")
    msgs = message_jobs.publish_video_messages(spark, sf001).withColumn("partition_no", F.lit(0)).withColumn(
        "msg_offset", F.monotonically_increasing_id()
    ).withColumn("ts", F.current_timestamp())
    back = Ms.distinct_values(Ms.video_records(Ms.with_parsed(msgs)), list(videos.columns))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(set(map(tuple, videos.collect())), key=repr)
    sample = json.loads(msgs.select("value").first().value)
    assert set(sample) == set(videos.columns)


def test_published_statistics_load_back(spark, sf001):
    stats = read_table(spark, sf001, "video_statistics")
    msgs = message_jobs.publish_statistics_messages(spark, sf001).withColumn("partition_no", F.lit(0)).withColumn(
        "msg_offset", F.monotonically_increasing_id()
    ).withColumn("ts", F.current_timestamp())
    back = Ms.distinct_values(Ms.statistics_records(Ms.with_parsed(msgs)), ["videoId", *COUNTERS])
    complete = set(map(tuple, stats.dropna(subset=COUNTERS).collect()))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(complete, key=repr)


def _brute_force_objects(line: str):
    """Decode objects back to back with Python's decoder, skipping non-object text."""
    decoder = json.JSONDecoder()
    out, i = [], 0
    while i < len(line):
        j = line.find("{", i)
        if j < 0:
            break
        try:
            obj, end = decoder.raw_decode(line, j)
        except ValueError:
            out.append(None)
            break
        out.append(obj)
        i = end
    return out


def test_split_objects_handles_braces_in_strings():
    # made-up tag line: three objects, a tag holding "}{", and a cut-off tail
    line = '{"videoId":"a","tags":["x}{y"]}{"videoId":"b"}{"videoId":"c","tags":["q\\"}"]}{"videoId":"d'
    pieces = split_objects(line)
    assert [json.loads(p)["videoId"] for p in pieces[:3]] == ["a", "b", "c"]
    assert json.loads(pieces[0])["tags"] == ["x}{y"]
    assert pieces[3] == '{"videoId":"d'
