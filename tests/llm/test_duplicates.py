"""Deduplication against plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard

from viewpulse.llm import jaccard_join, substring_dedup, suffix_dedup, superkmers
from viewpulse.llm.components import components
from viewpulse.session import ensure_checkpoint_dir
from viewpulse.sources.sinks import child_dirs

NO_ID = -(1 << 63)


def test_words_of_earlier_documents_are_removed(docs, texts):
    first: dict[tuple, int] = {}
    split = [(NO_ID if i is None else i, (t or "").split()) for i, t in texts]
    for i, words in split:
        for k in range(len(words) - 12):
            window = tuple(words[k : k + 13])
            first[window] = min(i, first.get(window, i))
    expected = []
    for (i, words), (doc_id, _) in zip(split, texts, strict=True):
        gone = [False] * len(words)
        for k in range(len(words) - 12):
            if first[tuple(words[k : k + 13])] < i:
                gone[k : k + 13] = [True] * 13
        kept = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        expected.append((doc_id, len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
    found = [tuple(r) for r in substring_dedup.remove_repeats(docs).collect()]
    assert Counter(found) == Counter(expected)


def test_texts_are_cut_and_other_columns_stay(docs):
    kept = Counter()
    for row in substring_dedup.remove_repeats(docs).where("n_removed > 0 AND kept != ''").collect():
        kept[row.doc_id, row.kept] += 1
    lost = {r.doc_id for r in substring_dedup.remove_repeats(docs).where("n_removed > 0").collect()}
    same = Counter((r.doc_id, r.text) for r in docs.collect() if r.doc_id not in lost)
    found = substring_dedup.cut_repeats(docs)
    assert found.schema == docs.schema
    rows = found.collect()
    assert Counter((r.doc_id, r.text) for r in rows) == kept + same
    assert {(r.score, r.component_id, r.n, r.word) for r in rows} == {(None, None, 7, "x")}
    assert 7 in lost and 7 not in {r.doc_id for r in rows}


def test_repeated_strings_are_removed(docs, texts):
    data = [(i, (t or "").encode()) for i, t in texts]
    count = Counter(b[k : k + 200] for _, b in data for k in range(len(b) - 199))
    expected = []
    for i, b in data:
        gone = bytearray(len(b))
        for k in range(len(b) - 199):
            if count[b[k : k + 200]] > 1:
                gone[k : k + 200] = b"\1" * 200
        spans = sum(g and not before for g, before in zip(gone, b"\0" + gone, strict=False))
        kept = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        expected.append((i, len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    found = [tuple(r)[:5] for r in suffix_dedup.remove_repeats(docs).collect()]
    assert Counter(found) == Counter(expected)


def test_suffix_ranks_are_places_in_sorted_order():
    draw = np.random.default_rng(5)
    for n, length, letters in ((40, 7, 1), (300, 2, 2), (300, 3, 4), (1000, 200, 2)):
        data = draw.integers(0, letters, n).astype(np.uint8)
        suffixes = [data[i : i + length].tobytes() for i in range(n)]
        ordered = sorted(suffixes)
        assert suffix_dedup.suffix_ranks(data, length).tolist() == [ordered.index(s) for s in suffixes]


def test_windows_across_shards_are_found(monkeypatch):
    draw = np.random.default_rng(1)
    shared = draw.integers(0, 4, 260, np.uint8).tobytes()
    strings = [draw.integers(0, 4, 100, np.uint8).tobytes() + shared[: 200 + i] for i in range(60)]
    strings += [draw.integers(0, 4, 400, np.uint8).tobytes()]
    weight = np.ones(len(strings), int)
    whole = suffix_dedup._repeats(strings, weight)
    monkeypatch.setattr(suffix_dedup, "SHARD", 2000)
    assert (suffix_dedup._repeats(strings, weight) == whole).all()
    assert whole.any() and not whole.all()


def test_long_runs_of_one_byte(spark, monkeypatch):
    """A long run travels as a few strings, and also repeats itself if no other text has it."""
    monkeypatch.setattr(suffix_dedup, "LONGEST", 1000)
    other = "".join(random.Random(4).choices("bcdefgh", k=900))
    texts = ["x" + "a" * 5000 + other, "ab" * 150, "c" * 200, "d" * 201, other[:500]]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    count = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    for row in suffix_dedup.remove_repeats(docs).collect():
        text = texts[row.doc_id]
        gone = {j for i in range(len(text) - 199) if count[text[i : i + 200]] > 1 for j in range(i, i + 200)}
        assert row.kept.decode() == "".join(c for i, c in enumerate(text) if i not in gone)
    piece = pa.RecordBatch.from_pydict({"text": ["a" * 300_000], "id": [1], "mark": [2]})
    sent = suffix_dedup._ship(piece, np.zeros(0, np.uint64), 1)["strings"].dropna()
    assert sum(len(zstandard.decompress(s)) for s in sent) < 10_000


def test_equal_strings_are_compared_once(monkeypatch):
    """Strings of documents sent apart: copies need no suffix array, a changed copy does."""
    text = random.Random(3).randbytes(3000).hex()
    documents = [text, text, text[:2000] + "-" + text[2000:], text[::-1]]
    sent = []
    for i, t in enumerate(documents):
        piece = pa.RecordBatch.from_pydict({"id": [i], "mark": [0], "text": [t]})
        sent.append(suffix_dedup._ship(piece, np.zeros(0, np.uint64), 1))
    compared, search = [], suffix_dedup._repeats
    monkeypatch.setattr(suffix_dedup, "_repeats", lambda strings, weight: compared.extend(strings) or search(strings, weight))
    found = suffix_dedup._settle(pd.concat(sent, ignore_index=True))
    assert len(compared) == len(set(compared)) and sum(map(len, compared)) < len(text)
    removed = {i: superkmers.removed_flags([r for j, r in zip(found["id"], found["runs"], strict=True) if j == i], len(t), 200) for i, t in enumerate(documents)}
    assert [int(removed[i].sum()) for i in range(4)] == [len(text), len(text), len(text), 0]


def test_minimisers_past_the_largest_position(monkeypatch):
    monkeypatch.setattr(superkmers, "PLACE", np.uint64(255))
    parts = np.random.default_rng(2).integers(0, 1 << 63, 700, np.uint64)
    parts = np.concatenate([parts, parts])
    found = superkmers.minimisers(parts, 10, np.zeros(0, np.uint64))
    assert len(found) == len(parts) - 9
    assert ((found >= np.arange(len(found))) & (found < np.arange(len(found)) + 10)).all()
    assert (found[700:] == found[:691] + 700).all()


def similar_by_hand(texts, words, percent):
    sets = {}
    for i, t in texts:
        w = (t or "").lower().split()
        own = frozenset(tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))) if w else frozenset()
        sets.setdefault(i, []).append(own)
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if any(x and y and 100 * len(x & y) >= percent * len(x | y) for x in sets[a] for y in sets[b]):
                    group[a] = group[b] = min(group[a], group[b], key=lambda i: NO_ID if i is None else i)
        if all(group[group[i]] == group[i] for i in group):
            break
    return group, sets


def test_similar_documents_are_grouped(docs, texts):
    for words, percent in ((4, 85), (5, 80)):
        group, sets = similar_by_hand(texts, words, percent)
        found = jaccard_join.similar_groups(docs, words, percent).collect()
        assert len(found) == len(texts)
        assert {r.doc_id: r.component_id for r in found} == group
        assert Counter((r.doc_id, r.n_shingles) for r in found) == Counter((i, len(s)) for i in sets for s in sets[i])


def test_grouping_leaves_no_texts_behind(docs):
    """The table of all texts goes once the groups are known."""
    folder = f"{ensure_checkpoint_dir(docs.sparkSession)}/similar_groups"
    before = child_dirs(docs.sparkSession, folder)
    groups = jaccard_join.similar_groups(docs)
    assert child_dirs(docs.sparkSession, folder) == before
    assert groups.count() == docs.count()


def test_pairs_across_groups_are_planned_in_steps(spark):
    """Tables that several joins share are computed once, not planned again for each."""
    row = "id bigint, n bigint, short array<bigint>, leader bigint"
    documents = spark.createDataFrame([(i, 10, [0] * 8, i) for i in range(4)], row)
    shared = spark.createDataFrame([(i, 7, 0) for i in range(3)], "id bigint, shingle bigint, least bigint")
    grouped = spark.createDataFrame([(0, 0), (1, 0)], "node bigint, component bigint")
    ensure_checkpoint_dir(spark)
    pairs = jaccard_join.across_groups(documents, shared, grouped, 80)
    assert pairs._jdf.queryExecution().optimizedPlan().toString().count("Join ") <= 4
    assert {tuple(sorted(p)) for p in pairs.collect()} == {(0, 2), (1, 2)}


def test_components_of_a_chain(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 95)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "x bigint, y bigint")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {90: 90, 95: 90, 100: 90}


def test_no_documents(docs):
    none = docs.where("false")
    assert substring_dedup.remove_repeats(none).count() == 0
    assert suffix_dedup.remove_repeats(none).count() == 0
    assert jaccard_join.similar_groups(none).count() == 0


def test_sketches_never_differ_in_more_bits_than_sets(spark):
    draw = np.random.default_rng(3)
    pairs = []
    for size, other in ((0, 0), (1, 3), (400, 500), (510, 514), (1000, 1030), (5000, 5000), (600, 3000)):
        pool = draw.integers(0, 1 << 63, size + other, np.uint64)
        for shared in (0, min(size, other) // 2, min(size, other)):
            a, b = pool[:size], pool[size - shared : size - shared + other]
            apart = size + other - 2 * shared
            pairs.append((jaccard_join.sketch(a).tolist(), jaccard_join.sketch(b).tolist(), apart))
    frame = spark.createDataFrame(pairs, "a array<bigint>, b array<bigint>, apart int")
    found = frame.select(jaccard_join._differences(frame["a"], frame["b"]).alias("bits"), "apart").collect()
    assert all(r.bits <= r.apart for r in found)
    assert max(r.bits for r in found) > 2000
