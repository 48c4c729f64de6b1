"""Each stage of the corpus pipeline against plain Python, on the smallest tables."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import corpus_pipeline
from tokenizers import Tokenizer

from viewpulse.llm import toxicity

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return [w for w in SPACE.split(text or "") if w]


def rows(docs) -> dict[int, tuple]:
    return {r.doc_id: tuple(r) for r in docs.collect()}


def least_similar_ids(texts: dict[int, str]) -> set[int]:
    """The smallest id of every group linked by a similarity of 0.8 or more."""
    sets = {}
    for i, text in texts.items():
        own = [w.translate({c: c + 32 for c in range(65, 91)}) for w in words(text)]
        sets[i] = {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    leader = {i: i for i in texts}

    def find(i: int) -> int:
        while leader[i] != i:
            i = leader[i]
        return i

    ids = sorted(texts)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                leader[high] = low
    return {i for i in ids if find(i) == i}


def without_earlier_passages(texts: dict[int, str]) -> dict[int, str]:
    """Texts without the words of 13-word passages that a smaller id has; those of which
    nothing is left are missing."""
    first: dict[tuple, int] = {}
    for i, text in texts.items():
        own = words(text)
        for k in range(len(own) - 12):
            window = tuple(own[k : k + 13])
            first[window] = min(i, first.get(window, i))
    left = {}
    for i, text in texts.items():
        own = words(text)
        gone = set()
        for k in range(len(own) - 12):
            if first[tuple(own[k : k + 13])] < i:
                gone.update(range(k, k + 13))
        kept = " ".join(w for n, w in enumerate(own) if n not in gone) if gone else text
        if kept or not gone:
            left[i] = kept
    return left


def test_every_stage(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    before = rows(docs)
    text = docs.columns.index("text")
    texts = lambda table: {i: r[text] for i, r in table.items()}
    stages = dict(corpus_pipeline.STAGES)
    assert list(stages) == ["toxicity", "near duplicates", "repeated passages", "decontamination", "packing"]

    labels = spark.read.parquet(f"{sf0001}/labels.parquet")
    toxic = {r.doc_id for r in toxicity.score(docs, labels).where("predicted = 1").collect()}
    assert rows(stages["toxicity"](spark, docs, sf0001)) == {i: r for i, r in before.items() if i not in toxic}

    kept = least_similar_ids(texts(before))
    assert rows(stages["near duplicates"](spark, docs, sf0001)) == {i: r for i, r in before.items() if i in kept}
    assert len(kept) < len(before)

    assert texts(rows(stages["repeated passages"](spark, docs, sf0001))) == without_earlier_passages(texts(before))

    plain = lambda t: " ".join(re.sub(r"^[^\w]+|[^\w]+$", "", w, flags=re.ASCII) if w.isascii() else w for w in words((t or "").lower()))
    items = [plain(r.text) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()]
    clean = rows(stages["decontamination"](spark, docs, sf0001))
    holding = {i for i, t in texts(before).items() if any(item and item in plain(t) for item in items)}
    assert holding and not holding & clean.keys()
    assert all(clean[i] == before[i] for i in clean)


def test_the_whole_run(spark, sf0001):
    found = corpus_pipeline.run(spark, sf0001).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    stored = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    sequences, length = defaultdict(list), defaultdict(int)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
        length[r.doc_id] += r.length
    for parts in sequences.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at <= 2048
    assert 0 < len(length) < len(stored)
    most = {i: len(tokenizer.encode(stored[i], add_special_tokens=False).ids) + 1 for i in length}
    assert all(length[i] <= most[i] for i in length)
    assert sum(length[i] == most[i] for i in length) > len(length) / 2  # texts without repeats stay whole
