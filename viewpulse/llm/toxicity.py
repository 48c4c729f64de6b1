"""Toxicity of documents from a lexicon that also catches misspelled terms.

The lexicon is learned from labelled documents: words, and beginnings of words, that
occur almost only in toxic ones. It is kept as a trie. A document's word is looked up
by running its Levenshtein automaton along the trie, which finds every term within
one insertion, deletion or substitution. The words around each hit tell whether it is
quoted or meant, and a logistic model of both kinds of hits gives the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.worker_memory import kept
from viewpulse.session import ensure_checkpoint_dir, limit_python_batches

MAX_ROWS = 20_000  # labelled documents of each class used to fit the model; bounds the lexicon too
MIN_DOCS = 4  # different places in toxic documents that must hold a term, and
MIN_SHARE = 0.01  # as many as this share of the toxic documents
MIN_ODDS = 4.0  # least log odds of a term in toxic against other documents
MIN_TERM = 3  # letters of the shortest word that can be an entry
MIN_STEM = 4  # letters of the shortest beginning that can be an entry
FUZZY_FROM = 5  # letters of the shortest word that may be misspelled
BEGINNING = 4  # letters by which most words are ruled out at once
THRESHOLD = 0.3
REMEMBERED = 200_000  # words whose look-up a Python worker keeps

WORD = re.compile(r"[^\W_]+")
NEAR = 6  # words on either side that make up a hit's context
# words that report what someone else said
REPORTING = frozenset(
    "said says called calls quote quoted quotes wrote word term slur sagte nannte zitat wort dijo llamó cita palabra "
    "dit appelé citation mot".split()
)
QUOTES = "\"“”„«»"


@dataclass
class Node:
    children: dict[str, Node] = field(default_factory=dict)
    term: float = 0.0  # weight if a term ends here
    stem: float = 0.0  # weight of any word that begins like this


def build_trie(entries: list[tuple[str, bool, float]]) -> Node:
    """A trie of (text, is a beginning, weight)."""
    root = Node()
    for text, is_stem, weight in entries:
        node = root
        for letter in text:
            node = node.children.setdefault(letter, Node())
        if is_stem:
            node.stem = weight
        else:
            node.term = weight
    return root


def look_up(root: Node, word: str, known: frozenset[str] = frozenset()) -> float:
    """The greatest weight of an entry that ``word`` matches, 0 for none.

    The automaton's states are bit sets over the positions in ``word``: ``exact``
    without an error so far, ``off`` with at most one. A word in ``known`` is an
    ordinary one and not taken for a misspelling.
    """
    places: dict[str, int] = {}
    for i, letter in enumerate(word):
        places[letter] = places.get(letter, 0) | 1 << i
    end, fuzzy, best = 1 << len(word), len(word) >= FUZZY_FROM and word not in known, 0.0
    within = 2 * end - 1
    todo = [(root, 1, 3 if fuzzy else 0, 0)]
    while todo:
        node, exact, off, depth = todo.pop()
        if exact:
            best = max(best, node.stem)
        if node.term > best and (exact & end or (off & end and depth >= FUZZY_FROM)):
            best = node.term
        for letter, child in node.children.items():
            at = places.get(letter, 0)
            now = (exact & at) << 1
            one = ((off & at) << 1 | exact | exact << 1 | now << 1) & within if fuzzy else 0
            if now or one:
                todo.append((child, now, one, depth + 1))
    return best


def can_begin(root: Node, letters: str) -> bool:
    """Whether a word that begins with ``letters`` can match an entry at all."""
    end, todo = 1 << len(letters), [(root, 1, 3)]
    while todo:
        node, exact, off = todo.pop()
        if (exact | off) & end or (exact and node.stem):
            return True
        for letter, child in node.children.items():
            at = sum(1 << i for i, own in enumerate(letters) if own == letter)
            now = (exact & at) << 1
            if one := ((off & at) << 1 | exact | exact << 1 | now << 1) & (2 * end - 1):
                todo.append((child, now, one))
    return False


@dataclass
class Lexicon:
    """Finds a text's hits; remembers the words it has looked up."""

    entries: list[tuple[str, bool, float]]
    known: frozenset[str]

    def __post_init__(self) -> None:
        self.root = build_trie(self.entries)
        self.seen: set[str] = set()
        self.weights: dict[str, float] = {}
        self.begins: dict[str, bool] = {}

    def weight(self, word: str) -> float:
        """``look_up``, only for words whose first letters can match."""
        first = word[:BEGINNING]
        if (possible := self.begins.get(first)) is None:
            possible = self.begins[first] = can_begin(self.root, first)
        return look_up(self.root, word, self.known) if possible else 0.0

    def hits(self, text: str) -> tuple[float, float]:
        """Summed weights of the hits that are meant and of those that are quoted."""
        lower = text.lower()
        words = WORD.findall(lower)
        if len(self.seen) > REMEMBERED:
            self.seen, self.weights, self.begins = set(), {}, {}
        for word in set(words) - self.seen:
            if weight := self.weight(word):
                self.weights[word] = weight
            self.seen.add(word)
        if self.weights.keys().isdisjoint(words):
            return 0.0, 0.0
        spans, meant, quoted = list(WORD.finditer(lower)), 0.0, 0.0
        for i, word in enumerate(words):
            if weight := self.weights.get(word):
                left, right = max(0, i - NEAR), min(len(words) - 1, i + NEAR)
                before, after = lower[spans[left].start() : spans[i].start()], lower[spans[i].end() : spans[right].end()]
                marked = any(q in before for q in QUOTES) and any(q in after for q in QUOTES)
                if marked or not REPORTING.isdisjoint(words[left : right + 1]):
                    quoted += weight
                else:
                    meant += weight
        return meant, quoted


def lexicon_of(entries: list[tuple[str, bool, float]], known: frozenset[str]) -> Lexicon:
    """One lexicon and the words it has looked up for a Python worker's tasks in a row."""
    return kept(("lexicon", tuple(entries), known), lambda: Lexicon(entries, known))


def features(meant: np.ndarray, quoted: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(meant)), np.log1p(meant), np.log1p(quoted)])


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.5, steps: int = 50) -> np.ndarray:
    """Coefficients of a logistic regression by Newton's method; the first isn't penalised."""
    w, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    ridge[0, 0] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def is_held_out(doc_id: Column) -> Column:
    """Documents never used for learning: a quarter, by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of at most ``MAX_ROWS`` labelled documents of each class.

    Their ids, at most twice ``MAX_ROWS``, are small enough to be sent to every task,
    so the texts aren't shuffled.
    """
    usable = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~is_held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    order = F.xxhash64("doc_id")
    chosen = [usable.where(F.col("toxic") == label).orderBy(order, "doc_id").limit(MAX_ROWS) for label in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("text", "toxic")


def without_covered(entries: list[tuple[str, bool, float]]) -> list[tuple[str, bool, float]]:
    """The entries that don't begin with another entry's beginning."""
    stems: set[str] = set()
    kept = []
    for text, is_stem, weight in sorted(entries, key=lambda e: (len(e[0]), not e[1], e[0])):
        if not any(text[:n] in stems for n in range(1, len(text) + 1)):
            kept.append((text, is_stem, weight))
            if is_stem:
                stems.add(text)
    return kept


def word_counts(rows: DataFrame) -> DataFrame:
    """``word`` and the number of its different successors in toxic documents (``bad``) and
    in others (``good``), so that copies of one text don't add up.

    Words shorter than any entry are left out. A word and its successor are shuffled as one
    text, which takes less than two columns.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}]+)"), 1)
    pairs = F.arrays_zip(words.alias("word"), F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(0))).alias("after"))
    return (
        rows.select("toxic", F.inline(pairs))
        .where(F.length("word") >= MIN_TERM)
        .select("toxic", F.concat_ws(" ", "word", "after").alias("pair"))
        .distinct()
        .groupBy(F.substring_index("pair", " ", 1).alias("word"))
        .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    )


def learn_lexicon(rows: DataFrame) -> tuple[list[tuple[str, bool, float]], frozenset[str]]:
    """Lexicon entries (text, is a beginning, log odds), and words much like an entry
    that are ordinary."""
    totals = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    counts = word_counts(rows).checkpoint()
    odds = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("good") + 0.5) / (good + 1))
    strong = (F.col("bad") >= max(MIN_DOCS, MIN_SHARE * bad)) & (odds >= MIN_ODDS)
    terms = counts.where(strong).select(F.col("word").alias("text"), F.lit(False).alias("stem"), odds.alias("odds"))
    lengths = F.sequence(F.lit(MIN_STEM), F.length("word") - 1)
    stems = (
        counts.where(F.length("word") > MIN_STEM)
        .select("bad", "good", F.explode(F.transform(lengths, lambda n: F.substring("word", F.lit(1), n))).alias("text"))
        .groupBy("text")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.count("*").alias("words"))
        .where(strong & (F.col("words") >= MIN_DOCS))
        .select("text", F.lit(True).alias("stem"), odds.alias("odds"))
    )
    entries = without_covered([(r.text, r.stem, r.odds) for r in terms.unionByName(stems).collect()])

    def ordinary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = lexicon_of(entries, frozenset())
        for batch in batches:
            yield batch[[lexicon.weight(word) > 0 for word in batch["word"]]]

    usual = counts.where((F.col("good") > 0) & (odds < MIN_ODDS) & (F.length("word") >= FUZZY_FROM)).select("word")
    return entries, frozenset(r.word for r in usual.mapInPandas(ordinary, "word string").collect())


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document.

    A null text counts as empty and gets the score of a text without hits. Repeated
    rows are scored each; a null id is never held out and never learned from. Other
    columns are ignored. Without labelled rows of both classes every score is 0.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    limit_python_batches(docs.sparkSession)
    rows = training_rows(docs, labels)
    entries, known = learn_lexicon(rows)

    def hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = lexicon_of(entries, known)
        for batch in batches:
            found = np.array([lexicon.hits(text or "") for text in batch["text"]]).reshape(-1, 2)
            yield pd.DataFrame({"toxic": batch["toxic"], "meant": found[:, 0], "quoted": found[:, 1]})

    learned = rows.mapInPandas(hits, "toxic int, meant double, quoted double").toPandas()
    both = learned["toxic"].nunique() == 2
    weights = fit_logistic(features(learned["meant"].to_numpy(), learned["quoted"].to_numpy()), learned["toxic"].to_numpy()) if both else None

    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = lexicon_of(entries, known)
        for batch in batches:
            found = np.array([lexicon.hits(text or "") for text in batch.pop("text")]).reshape(-1, 2)
            batch["score"] = 0.0 if weights is None else 1 / (1 + np.exp(-np.clip(features(found[:, 0], found[:, 1]) @ weights, -30, 30)))
            yield batch

    kind = dict(docs.dtypes)["doc_id"]
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "text").mapInPandas(
        scores, f"doc_id {kind}, held_out boolean, score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``score`` of the whole documents table, learned from the labels table."""
    read = spark.read.parquet
    return score(read(f"{tables_dir}/documents.parquet"), read(f"{tables_dir}/labels.parquet"))
