"""Runs of repeated words against a search of all periods and starts."""

from __future__ import annotations

import random

from viewpulse.llm import periodic_runs


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = q
        while i < len(words):
            start = i - q
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            size = i - start
            shorter = any(words[start : i - p] == words[start + p : i] for p in range(1, q))
            if size >= max(6, 4 * q) and not shorter:
                found.append((start, size, q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping_words(draw: random.Random) -> list[str]:
    """Made-up words of a small vocabulary, with up to two loops."""
    words = draw.choices("abcdefgh"[: draw.choice([1, 2, 3, 8])], k=draw.randint(0, 80))
    for _ in range(draw.randint(0, 2)):
        start, period, times = draw.randint(0, 60), draw.randint(1, 12), draw.randint(2, 9)
        for i in range(start + period, min(len(words), start + period * times)):
            words[i] = words[i - period]
    return words


def test_all_runs_are_found():
    draw, n = random.Random(2), 0
    for _ in range(2000):
        words = looping_words(draw)
        expected = plain_runs(words)
        assert periodic_runs.runs([ord(w) for w in words]) == expected
        n += len(expected)
    assert n > 1000


def test_documents_with_runs(spark, docs, texts):
    draw = random.Random(3)
    rows = [(i, " \n".join(looping_words(draw))) for i in range(200)]
    own = spark.createDataFrame(rows, "doc_id bigint, text string").unionByName(docs.select("doc_id", "text")).repartition(4)
    expected = []
    for doc_id, text in [*rows, *texts]:
        words = (text or "").encode().split()
        found = plain_runs(words) if len(words) < 1000 else []  # the long made-up texts have random words
        gone = {i for start, size, q in found for i in range(start + q, start + size)}
        expected.append((doc_id, found, b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    found = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs.collapse_runs(own).collect()]
    key = lambda r: (str(r[0]), r[2])
    assert sorted(found, key=key) == sorted(expected, key=key)


def test_summary(spark):
    text = "x " + "a b " * 4 + "c " * 8  # the loops of two and of one word are equally long
    docs = spark.createDataFrame([(1, text), (2, "a b c"), (3, None)], "doc_id bigint, text string")
    rows = {r.doc_id: r for r in periodic_runs.run_summary(docs).collect()}
    assert rows[1][1:6] == (2, 1, 8, 2, 4000)
    assert rows[2][1:6] == rows[3][1:6] == (0, None, None, None, None)
    assert rows[2].runs_sha256 == rows[3].collapsed_sha256
    assert periodic_runs.run_summary(docs.limit(0)).count() == 0
