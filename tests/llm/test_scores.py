"""Fingerprints, scores, passages, tokens and page texts."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import weakref
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from viewpulse.llm import class_model, decontamination, html_text, jaccard_join, packing, simhash, token_counts, toxicity, worker_memory
from viewpulse.llm.words import split_words


def test_edited_forms_and_equal_fingerprints(docs, texts):
    found = simhash.edited_fingerprints(docs).collect()
    ordered = sorted(((-1 if i is None else i, t or "") for i, t in texts))
    follow = ordered[1:] + ordered[:1]
    edited = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for (_, a), (_, b) in zip(ordered, follow, strict=True)]
    assert Counter(r.edited_sha256 for r in found) == Counter(hashlib.sha256(e.encode()).hexdigest() for e in edited)
    prints = {r.doc_id: r.fingerprint for r in found}
    assert prints[1] == prints[7] and prints[2] == prints[3] and prints[1] != prints[5]
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found)
    assert simhash.edited_fingerprints(docs.where("false")).count() == 0


def test_one_far_id_leaves_the_parts_small(spark):
    ids = spark.range(20_000).union(spark.createDataFrame([(10**15,), (-(10**14),)], "id bigint"))
    found = simhash.with_following(ids.select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text")))
    assert found.groupBy("part").count().agg(F.max("count")).first()[0] < 3 * simhash.DOCS_PER_GROUP
    wrong = found.where("next_text != CASE doc_id WHEN 1000000000000000 THEN '-100000000000000' WHEN -100000000000000 THEN '0' WHEN 19999 THEN '1000000000000000' ELSE string(doc_id + 1) END")
    assert found.count() == 20_002 and wrong.count() == 0


def test_votes_are_added_in_compiled_code(spark, docs):
    prints = simhash.fingerprints(docs, ["doc_id"])
    found = sorted(prints.collect(), key=str)
    plan = prints._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"\*\(\d+\) HashAggregate\(keys=\[doc_id#\d+L?\], functions=\[partial_count", plan)
    # null and repeated ids, and null, empty and blank texts give what they give without it
    spark.conf.set("spark.sql.codegen.wholeStage", "false")
    try:
        assert sorted(simhash.fingerprints(docs, ["doc_id"]).collect(), key=str) == found
    finally:
        spark.conf.unset("spark.sql.codegen.wholeStage")


def test_all_fingerprints_within_the_radius(spark):
    draw = random.Random(3)
    base = [draw.getrandbits(256) for _ in range(5)]
    prints = [b ^ sum(1 << i for i in draw.sample(range(256), n)) for b in base for n in (0, 2, 5, 9)] + base[:1]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    rows = [(i, [signed(p >> 64 * k & (1 << 64) - 1) for k in range(4)]) for i, p in enumerate(prints)]
    members, links = simhash.within_radius(spark.createDataFrame(rows, "doc_id bigint, fingerprint array<bigint>"), 7)
    kinds = {p: prints.index(p) for p in prints}
    assert {r.doc_id: r.class_id for r in members.collect()} == {i: kinds[p] for i, p in enumerate(prints)}
    expected = {(kinds[a], kinds[b]) for a in kinds for b in kinds if kinds[a] < kinds[b] and (a ^ b).bit_count() <= 7}
    assert {(r.a, r.b) for r in links.collect()} == expected


def test_words_count_once_for_each_successor(spark):
    # made-up texts: copies, a repeated pair, short words, and none at all
    texts = [(1, "Bad word, bad WORD to bad"), (1, "bad word"), (0, "bad word"), (0, "to be"), (0, "éé2 be"), (0, ""), (0, " ,. "), (1, None)]
    counts = toxicity.word_counts(spark.createDataFrame(texts, "toxic int, text string"))
    assert {tuple(r) for r in counts.collect()} == {("bad", 2, 1), ("word", 3, 1), ("éé2", 0, 1)}


def test_terms_with_one_error_match():
    root = toxicity.build_trie([("grobnik", False, 2.0), ("zla", False, 1.0), ("murk", True, 3.0)])
    for word in ("grobnik", "grobnk", "gr0bnik", "grobnikk", "xgrobnik"):
        assert toxicity.look_up(root, word) == 2.0
    assert toxicity.look_up(root, "murkish") == 3.0 and toxicity.look_up(root, "zla") == 1.0
    assert not any(toxicity.look_up(root, word) for word in ("grbnk", "zle", "mur", "", "other"))
    assert toxicity.look_up(root, "grobnk", frozenset(["grobnk"])) == 0


def test_toxicity_of_documents_not_learned_from(spark):
    """The insult is invented for the test."""
    draw = random.Random(2)
    plain = lambda: [f"{a}{b}" for a, b in zip(draw.choices("bcdfg", k=30), draw.choices(["ana", "elo", "iri"], k=30), strict=True)]
    rows = []
    for i in range(400):
        words = plain()
        for _ in range(3 * (i % 4 == 0)):
            words[draw.randrange(30)] = "grobnik"
        rows.append((i, " ".join(words), i % 4 == 0, "extra"))
    docs = spark.createDataFrame([*rows, (None, None, None, None), (900, "", None, None)], "doc_id bigint, text string, toxic boolean, predicted string")
    labels = spark.createDataFrame([(i, int(t)) for i, _, t, _ in rows] + [(None, 1), (5, None)], "doc_id bigint, toxic int")
    found = {r.doc_id: r for r in toxicity.score(docs, labels).collect()}
    assert len(found) == 402 and found[None].predicted == 0 and found[900].predicted == 0
    assert all(found[i].predicted == t and found[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, _, t, _ in rows)
    assert {r.score for r in toxicity.score(docs, labels.where("false")).collect()} == {0.0}


@pytest.mark.parametrize("common", [100_000, 3])
def test_word_scores_and_held_out_gain(spark, texts, monkeypatch, common):
    """Only A to Z are taken as lower case. Words are known by being common, or looked up."""
    monkeypatch.setattr(class_model, "NEIGHBOURS", common)
    monkeypatch.setattr(class_model, "TABLE_PART", 10)
    texts = [*texts, (93, "W1 w1 THE The the"), (94, "the É é W2")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(3)
    found = class_model.score(docs).collect()
    split = [(i, [w.decode() for w in (t or "").encode().lower().split()] + [" end"]) for i, t in texts]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    count = Counter(w for i, words in split if not held(i) for w in words)
    total, kinds = count.total(), len(count)
    expected = sorted(sum(math.log10((count[w] + 1) / (total + kinds + 1)) for w in words) for _, words in split)
    assert np.allclose(sorted(r.base_score for r in found), expected)
    assert sorted(r.n_known for r in found) == sorted(sum(w in count for w in words) for _, words in split)
    assert {r.train_tokens for r in found} == {total} and all(r.score < 0 for r in found)
    assert class_model.score(docs.where("false")).count() == 0


def test_every_word_has_a_class(spark, monkeypatch):
    """Texts in which words of two kinds take turns; most words are rarer than those counted as neighbours."""
    monkeypatch.setattr(class_model, "CORE", 20)
    monkeypatch.setattr(class_model, "NEIGHBOURS", 100)
    draw = random.Random(6)
    kinds = [[f"{kind}{i}" for i in range(400)] for kind in "ab"]
    often = [1 / (i + 1) for i in range(400)]
    rows = [(" ".join(draw.choices(kinds[i % 2], often)[0] for i in range(40)),) for _ in range(600)]
    docs = spark.createDataFrame(rows, "text string")
    counts = class_model.word_counts(docs)
    found = {r["word"]: r["class"] for r in class_model.learn_classes(docs, counts, 4).collect()}
    assert found.keys() == {r["word"] for r in counts.collect()} and len(found) > 700
    names = sorted({w for (text,) in rows for w in text.split()})
    hashes = split_words([" ".join(names).encode()]).hash.view(np.int64).tolist()
    own = Counter((found[h], name[0]) for h, name in zip(hashes, names, strict=True))
    assert sum(max(own[c, "a"], own[c, "b"]) for c in range(4)) > 0.95 * len(names)


def test_benchmark_passages(spark, docs):
    """The benchmark items are made up for the test."""
    draw = random.Random(8)
    items = [" ".join(f"q{draw.randrange(900)}" for _ in range(n)) for n in (16, 30, 55, 3)]
    clean = " ".join(f"q{draw.randrange(900)}" for _ in range(300))
    words = items[2].split()
    near = " ".join([*words[:-2], "other", "words"])
    cases = [(1, f"{clean}\n{items[0].upper()}, {clean}"), (2, f"{clean} {near} {clean}"), (3, items[3]), (4, clean), (5, f"{items[1]} x {items[1]}"), (6, None)]
    cases += [(7, " ".join(words[1:])), (8, " ".join(words[:44])), (9, " ".join(words[:45]))]
    found = decontamination.contaminated(
        spark.createDataFrame(cases, "doc_id bigint, text string"),
        spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id bigint, text string"),
    ).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word) for r in found) == [(1, 0, 300), (2, 2, 300), (3, 3, 0), (5, 1, 0), (5, 1, 31), (7, 2, 0), (9, 2, 0)]
    assert {r.doc_id: r.n_words for r in found if r.item_id == 2} == {2: 55, 7: 54, 9: 45}
    assert decontamination.contaminated(docs, spark.createDataFrame([], "item_id bigint, text string")).count() == 0


def test_passages_at_the_least_similarity():
    """Items of which the last words are replaced, as many as the similarity allows."""
    words = lambda n: [f"q{draw.randrange(10**6)}" for _ in range(n)]
    draw = random.Random(4)
    texts = [words(n) for n in (22, 58, 103, 301) for _ in range(300)]
    changed = [" ".join([*words(3), *t[: -((len(t) - 4) // 9)], *words(60)]).encode() for t in texts]
    items = decontamination.prepare(list(range(len(texts))), [" ".join(t).encode() for t in texts])
    found = decontamination.matches(changed, items)
    assert [m[:3] for m in found] == [(i, i, 3) for i in range(len(texts))]
    assert all(0.8 <= m[4] < 0.9 for m in found)


def test_an_item_that_repeats_in_one_text():
    item = " ".join(f"w{i}" for i in range(55)).encode()
    items = decontamination.prepare([1], [item])
    found = decontamination.matches([b" ".join([item] * 60)], items)
    assert [m[2] for m in sorted(found)] == [55 * i for i in range(60)]


def test_packing_keeps_every_token(spark, texts):
    """The control characters are put into the texts for the test."""
    texts = [*texts, (95, "a \x1c b\x1dc \x1e\x1f d"), (96, "\x1f"), (97, "a\x85b\xa0c\u2003d\u2028e\u3000f \x01 g")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(3)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    ids = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for _, t in texts]
    expected = Counter(
        (i, n, s, len(part := own[s : s + 2048]), zlib.crc32(part.tobytes()))
        for (i, _), own in zip(texts, ids, strict=True)
        for n, s in enumerate(range(0, len(own), 2048))
    )
    found = packing.pack_documents(docs, path).toPandas()
    kept = [(None if np.isnan(r.doc_id) else int(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in found.itertuples()]
    assert Counter(kept) == expected
    for _, own in found.sort_values("offset").groupby("sequence_id"):
        assert own["length"].sum() <= 2048 and (own["length"].cumsum() - own["length"] == own["offset"]).all()
    assert found["sequence_id"].nunique() <= sum(map(len, ids)) // 2048 + 2
    assert packing.pack_documents(docs.where("false"), path).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_words_are_tokenized_in_short_texts(vocabulary, monkeypatch):
    sizes, encode = [], packing.WordIds.encode
    monkeypatch.setattr(packing.WordIds, "encode", lambda self, words: sizes.append(len(words)) or encode(self, words))
    words = packing.WordIds(vocabulary)
    text = " ".join(f"Word{i}," for i in range(2000))
    assert words.ids([text])[0].tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids
    assert sum(sizes) == 2000 and max(sizes) <= 500


def test_a_worker_keeps_the_tables_of_one_job_only(vocabulary):
    words = weakref.ref(packing.word_ids(vocabulary))
    assert packing.word_ids(vocabulary) is words()
    lexicon = weakref.ref(toxicity.lexicon_of([("grobnik", False, 2.0)], frozenset()))
    assert words() is None and toxicity.lexicon_of([("grobnik", False, 2.0)], frozenset()) is lexicon()
    packing.word_ids(vocabulary)
    assert lexicon() is None


def test_local_search_empties_bins():
    sizes = np.array([6, 6, 5, 5, 4, 4])
    bins = packing.improve([[0, 4], [1, 5], [2], [3]], sizes, 10)
    assert len(bins) == 3 and sorted(i for b in bins for i in b) == list(range(6))
    assert all(sizes[b].sum() <= 10 for b in bins)


def test_local_search_considers_every_bin():
    sizes = np.random.default_rng(3).integers(500, 1000, 3000)
    bins = packing.improve(packing.best_fit(sizes, 2048), sizes, 2048)
    assert sorted(i for b in bins for i in b) == list(range(3000))
    assert max(sizes[b].sum() for b in bins) <= 2048
    assert len(bins) <= 1172  # trying every exchange one by one ends with as many


def test_token_counts_equal_a_unigram_tokenizer(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = token_counts.load_pieces(path)
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary.items()], unk_id=0, byte_fallback=False))
    words = ["international", "unbelievable", "w17", "a", "Zuverlässigkeit", "desgraciadamente", "international's"]
    counted = token_counts.count_tokens(words, vocabulary)
    assert counted == {w: len(tokenizer.encode("▁" + w).ids) for w in words}
    found = token_counts.token_counts(docs, path).collect()
    assert Counter((r.doc_id, r.n_words) for r in found) == Counter((i, len((t or "").split())) for i, t in texts)


def test_main_text_of_a_page(spark):
    """The page is made up for the test."""
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><a href='/'>Home</a></nav><div class='cookie-notice'>We use "
        "cookies</div><article><h1>Big &amp; small</h1><p>First  <b>pa</b>ragraph,\n long enough to be read.<p>End.</p><form>Name</form>"
        "<div id='comments'><p>Nice post by a reader</p></div></article><aside>More</aside><footer>&copy; us</footer></body></html>"
    )
    rows = [(1, "u", page), (1, "u", page), (2, None, None), (None, "v", ""), (3, "w", "<nav>Home</nav>")]
    found = html_text.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    text = "Big & small First paragraph, long enough to be read. End."
    assert [r.text for r in found] == [text, text, "", "", ""] and found[0].n_chars == len(text)


def test_pages_with_unusual_markup():
    text = "A long enough paragraph that tells what the page is about, with several words. " * 3
    article = f"<article><h1>Title</h1><p>{text}</p></article>"
    expected = f"Title {text.strip()}"
    for layout in ("layout with-sidebar", "no-sidebar", "nav-open"):
        comments = "<div class='comments'><article><p>A reader's answer to this.</p></article></div>"
        page = f"<body><nav>Home</nav><div class='{layout}'>{article}{comments}</div></body>"
        assert html_text.main_text(page) == expected
    for odd in ("<![foo[", "<![ x]>", "<![CDATA[ x ]]>", "<!x [ ]>", "<![if IE]>", "<!", "<![endif]-->"):
        assert "Title" in html_text.main_text(f"{article}{odd}")
        html_text.main_text(f"{odd}{article}")


def test_a_worker_can_free_its_tables(vocabulary):
    words = weakref.ref(packing.word_ids(vocabulary))
    worker_memory.forget()
    assert words() is None


def test_long_texts_reach_python_in_small_batches(spark):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key, None)
    spark.conf.unset(key)
    docs = spark.range(0, 120, 1, 1).selectExpr("id AS doc_id", "repeat(concat('word', id, ' '), 20000) AS text")
    sizes = lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.nbytes])], ["size"]) for b in batches)
    try:
        jaccard_join.similar_groups(docs)
        assert max(r["size"] for r in docs.mapInArrow(sizes, "size bigint").collect()) < 6 << 20
        spark.conf.set(key, "1m")
        toxicity.score(docs, spark.createDataFrame([(1, 1), (2, 0)], "doc_id bigint, toxic int"))
        assert spark.conf.get(key).startswith("1")
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def test_words_that_differ_in_case_and_marks_are_tokenized_once(vocabulary, monkeypatch):
    sizes, encode = [], packing.WordIds.encode
    monkeypatch.setattr(packing.WordIds, "encode", lambda self, words: sizes.append(len(words)) or encode(self, words))
    words, text = packing.WordIds(vocabulary), "Grobnik grobnik, (GROBNIK) grobnik. grobnik"
    assert words.ids([text])[0].tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids
    assert sum(sizes) == len({"grobnik", ",", "(", ")", "."})


def test_ids_are_those_of_the_whole_text(vocabulary):
    # made up for the test: contractions, marks and letters of other scripts, and the tokenizer's own tokens inside words
    parts = ["don't 's .'s 'really'", "“it’s” é. É, İx ΣΑΣ a\u0301. x\u00a0y ½² a1b2", "a<|endoftext|>b", "A<|ENDOFTEXT|>B", "\x01 a\x01b \x1c", ""]
    words = packing.WordIds(vocabulary)
    for text, ids in zip(parts, words.ids(parts), strict=True):
        assert ids.tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids
