"""The audit of filters and the mix of sources against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from viewpulse.llm import filter_audit, source_mixing

NO_ID = -(1 << 63)
LABELS = "doc_id bigint, quality int, toxic int, text string"


def test_every_order_of_filters(spark):
    draw = random.Random(4)
    word = lambda: draw.choice(["Ab", "cd", "EF", "g$", "hij", "kl", "é"])
    texts = [None, "", "A", *(" ".join(f"{word()}{draw.randint(0, n)}" for _ in range(n)) for n in [3, 150, 199, 200, 201, 300, 300] * 4)]
    rows = [(draw.randint(0, 90), draw.choice(texts), draw.choice(["en", "de", None, ""]), 1, "x") for _ in range(250)]
    rows += [(None, texts[5], "en", 1, "x"), (91, texts[6], "fr", 1, "x"), (91, texts[6], "de", 1, "x")]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1]), "y") for i in range(0, 90, 2)] + [(None, 1, 1, "y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, good int, failed string")
    found = filter_audit.filter_interactions(docs, spark.createDataFrame(labels, LABELS)).collect()

    label = {i: (q == 1, t == 1) for i, q, t, _ in labels if i is not None}
    least = {}
    for doc_id, text, *_ in rows:
        key = NO_ID if doc_id is None else doc_id
        least[text or ""] = min(key, least.get(text or "", key))
    parts = defaultdict(list)
    for doc_id, text, lang, *_ in rows:
        text = text or ""
        words = text.split()
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": least[text] < (NO_ID if doc_id is None else doc_id),
        }
        parts[lang or ""].append(({f for f in fails if fails[f]}, *label.get(doc_id, (False, False))))
    expected, shapley = {}, Counter()
    for part, members in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, f in enumerate(order, 1):
                lost = [m for m in left if f in m[0]]
                left = [m for m in left if f not in m[0]]
                failing = sum(f in m[0] for m in members)
                shapley[part, f] += len(lost)
                unique = sum(m[0] == {f} for m in members)
                expected[part, order, step] = (len(left), len(lost), failing - len(lost), unique, sum(m[1] for m in lost), sum(m[2] for m in lost))
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}
    assert len(found) == len(parts) * 600
    assert filter_audit.filter_interactions(docs.limit(0), spark.createDataFrame(labels, LABELS)).count() == 0


def plain_targets(sizes: list[int], weights: list[int], limit: int) -> list[float]:
    fixed: dict[int, int] = {}
    while True:
        rest = sum(sizes) - sum(fixed.values())
        open_weights = sum(w for i, w in enumerate(weights) if i not in fixed) or 1
        above = [i for i, w in enumerate(weights) if i not in fixed and limit * sizes[i] * open_weights < w * rest]
        if not above:
            return [fixed.get(i, w * rest / open_weights) for i, w in enumerate(weights)]
        fixed |= {i: limit * sizes[i] for i in above}


def mixture(spark, seed: int):
    """Made-up documents of eight sources, one large, one tiny and one without words."""
    draw = random.Random(seed)
    rows = [(i, " ".join(["w"] * int(draw.paretovariate(1.2) * 5)), draw.choice(["a", "a", "a", "b", "c", "é", "￿", "𐀀", None]), 1) for i in range(3000)]
    rows += [(5000, "one two", "tiny", 1), (5001, None, "none", 1), (None, " ", "none", 1), (5002, "x y", "b", 1), (5002, "x y", "b", 1)]
    return rows, spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int")


@pytest.mark.parametrize("limit", [1, 3])
def test_sources_reach_their_targets(spark, limit):
    rows, docs = mixture(spark, 6)
    placed = source_mixing.copies(docs, limit=limit).collect()
    words = Counter()
    for _, text, source, _ in rows:
        words[source] += len((text or "").split())
    names = sorted(words, key=lambda s: (s is None, (s or "").encode()))
    targets = dict(zip(names, plain_targets([words[s] for s in names], [i % 3 + 1 for i in range(len(names))], limit), strict=True))
    assert len(placed) == len(rows)
    source_of = {i: s for i, _, s, _ in rows}
    taken, longest = Counter(), Counter()
    for r in placed:
        source = source_of[r.doc_id]
        assert (r.source_size, r.target) == (words[source], pytest.approx(targets[source]))
        assert 0 <= r.copies <= limit
        taken[source] += r.copies * r["size"]
        longest[source] = max(longest[source], r["size"])
    for source in names:
        assert abs(taken[source] - targets[source]) <= longest[source]
    again = source_mixing.copies(docs.repartition(7, F.rand(1)), limit=limit).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, placed))


def test_documents_are_repeated(spark):
    _, docs = mixture(spark, 8)
    often = {r.doc_id: r.copies for r in source_mixing.copies(docs.where("doc_id != 5002")).collect()}
    mixed = source_mixing.mixed_documents(docs.where("doc_id != 5002"))
    assert mixed.schema == docs.schema
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({i: n for i, n in often.items() if n})
    assert source_mixing.copies(docs.limit(0)).count() == 0
    assert source_mixing.copies(docs.where("source = 'none'")).agg(F.sum("copies")).first()[0] == 0
