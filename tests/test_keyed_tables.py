"""Tables kept up to date by batches: reads, replays, merges and clean-up."""

from __future__ import annotations

import os
import random

from viewpulse.streaming import keyed
from viewpulse.streaming.keyed import KeyedTable, ReplacedTable


def folders(root: str) -> set[str]:
    return {name for _, names, _ in os.walk(root) for name in names if name.startswith("v=")}


def test_newest_rows_survive_merges_and_replays(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(keyed, "MERGE_EVERY", 4)
    by_time = KeyedTable(f"{scratch_dir}/time", "k STRING, at INT, v INT", ["k"], ["at"])
    by_batch = KeyedTable(f"{scratch_dir}/batch", "k STRING, at INT, v INT", ["k"])
    draw, newest, last = random.Random(1), {}, {}
    for batch in range(14):
        rows = [(k, draw.randint(0, 50), batch) for k in draw.sample(["a", "b", "c", "d", None], 2)]
        frame = spark.createDataFrame(rows, "k string, at int, v int")
        for _ in range(2 if batch in (3, 4, 9) else 1):  # batches at and after a merge run twice
            by_time.write(frame, batch)
            by_batch.write(frame, batch)
        for k, at, v in rows:
            newest[k] = max((at, v), newest.get(k, (-1, -1)))
            last[k] = (at, v)
        if batch == 6:  # another run goes on with the same folders
            by_time = KeyedTable(f"{scratch_dir}/time", "k STRING, at INT, v INT", ["k"], ["at"])
        if batch in (2, 3, 9, 13):
            assert {r.k: (r.at, r.v) for r in by_time.read(spark).collect()} == newest
            assert {r.k: (r.at, r.v) for r in by_batch.read(spark).collect()} == last
    assert len(os.listdir(f"{scratch_dir}/batch/changes")) <= 8
    assert len(os.listdir(f"{scratch_dir}/batch/merged")) <= 2


def test_state_before_a_batch(spark, scratch_dir):
    table = KeyedTable(scratch_dir, "k INT, v INT", ["k"])
    assert table.read(spark).count() == 0
    for batch in range(3):
        table.write(spark.createDataFrame([(1, batch)], "k int, v int"), batch)
    assert [table.read(spark, before=n).first().v for n in (1, 2, 3)] == [0, 1, 2]


def test_replaced_table_keeps_two_versions(spark, scratch_dir):
    table = ReplacedTable(scratch_dir, "v INT")
    assert table.read(spark).count() == 0
    for batch in (0, 1, 2, 2, 3):
        table.write(spark.createDataFrame([(batch,)], "v int"), batch)
    assert (table.read(spark).first().v, table.read(spark, before=3).first().v) == (3, 2)
    assert len(folders(scratch_dir)) == 2
