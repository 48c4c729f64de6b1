"""Scores texts with a class-based n-gram language model.

Every word of the training texts has a class, and neighbouring classes tell as much as
possible about each other. Exchange clustering finds the classes of the most frequent
words. All words are then dealt to tasks, where each takes the class that suits its
neighbours best, and are dealt again with the new classes. A word's probability is that
of its class after the two classes before it, times that of the word within its class.
Class transitions are smoothed by those with a shorter history.

Words are told apart by 64-bit hashes. The number of classes is the cube root of the
number of words, so the table of three successive classes grows as the vocabulary does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm import superkmers
from viewpulse.llm.words import Words, encoded, pieces, split_words
from viewpulse.session import ensure_checkpoint_dir

CORE = 2_000  # most frequent words, whose exchange begins the clustering
NEIGHBOURS = 100_000  # most frequent words, whose classes tell about the words beside them
ROUNDS = 4  # exchange passes over the core words
DEALS = 2  # times that every word takes a class
SMOOTHING = 20.0  # weight of the shorter history, in tokens
TOGETHER = 4096  # words that take a class together
TABLE_PART = 20_000  # words of the word table that are looked up together
GROUP = 8 << 20  # bytes of text whose words are counted together before they are shuffled


def is_held_out(doc_id: Column) -> Column:
    """Documents that nothing is learned from: a seventh, by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def _plogp(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(pairs: np.ndarray, classes: int, rounds: int = ROUNDS) -> np.ndarray:
    """A class for each word, from the counts of word pairs, by moving one word at a time
    to the class where the likelihood of the class pairs is greatest."""
    n = len(pairs)
    own = np.arange(n) % classes
    member = np.eye(classes)[own]
    after, before = pairs @ member, pairs.T @ member  # each word's neighbours by class
    between = member.T @ after
    for _ in range(rounds):
        moved = 0
        for w in range(n):
            old, right, left, self_pair = own[w], after[w].copy(), before[w].copy(), pairs[w, w]
            right[old] -= self_pair
            left[old] -= self_pair
            between[old] -= right
            between[:, old] -= left
            between[old, old] -= self_pair
            diagonal = np.diag(between)
            gain = (_plogp(between + right) - _plogp(between)).sum(1) + (_plogp(between + left[:, None]) - _plogp(between)).sum(0)
            gain += _plogp(diagonal + right + left + self_pair) + _plogp(diagonal)
            gain -= _plogp(diagonal + right) + _plogp(diagonal + left)
            out, into = between.sum(1), between.sum(0)
            gain -= _plogp(out + right.sum() + self_pair) - _plogp(out) + _plogp(into + left.sum() + self_pair) - _plogp(into)
            best = int(np.argmax(gain))
            between[best] += right
            between[:, best] += left
            between[best, best] += self_pair
            if best != old:
                own[w], moved = best, moved + 1
                after[:, old] -= pairs[:, w]
                after[:, best] += pairs[:, w]
                before[:, old] -= pairs[w]
                before[:, best] += pairs[w]
        if not moved:
            break
    return own


def _words(piece: pa.RecordBatch) -> Words:
    """The words of all texts, with A to Z in lower case."""
    return split_words(encoded(piece["text"]), lower=True)


def _grouped(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple[np.ndarray, np.ndarray, list[pa.Array]]]:
    """For about ``GROUP`` bytes of text at a time: the hashes of all words, each text's
    first word (and one more entry for the end), and the texts' ``columns``."""
    held, size = [], 0

    def joined() -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
        hashes, firsts, values = zip(*held, strict=True)
        begin = np.cumsum([0, *map(len, hashes)])
        first = np.concatenate([*[f[:-1] + b for f, b in zip(firsts, begin[:-1], strict=True)], begin[-1:]])
        return np.concatenate(hashes), first, [pa.concat_arrays(c) for c in zip(*values, strict=True)]

    for piece in pieces(batches):
        words = _words(piece)
        # copies, as a part of a batch would keep all of its texts
        held.append((words.hash, words.first, [piece[c].take(pa.array(range(piece.num_rows))) for c in columns]))
        size += len(words.data)
        if size >= GROUP:
            yield joined()
            held, size = [], 0
    if held:
        yield joined()


def _as_bytes(numbers: np.ndarray) -> bytes:
    """Compressed 32-bit numbers, the lowest byte of all of them first."""
    return zstandard.compress(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _as_numbers(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T).view("<i4")[:, 0]


def _looked_up(hashes: np.ndarray, known: np.ndarray, values: np.ndarray, other: int) -> np.ndarray:
    """The value of each hash by the sorted ``known`` ones."""
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, values[at], other)


def in_a_row(codes: np.ndarray, first: np.ndarray, classes: int) -> np.ndarray:
    """The classes of all texts, each text after two starts and before its end.

    After the classes of words come the numbers for a word without one, for an end and
    for a start.
    """
    texts = np.arange(len(first) - 1)
    row = np.full(len(codes) + 3 * len(texts), classes + 2)
    row[np.arange(len(codes)) + 3 * np.repeat(texts, np.diff(first)) + 2] = codes
    row[first[1:] + 3 * texts + 2] = classes + 1
    return row


def histories(row: np.ndarray, classes: int) -> np.ndarray:
    """For every token and end, one number for its class and the two before."""
    width = classes + 3
    return ((row[:-2] * width + row[1:-1]) * width + row[2:])[row[2:] != classes + 2]


def _summed(docs: DataFrame, keys_of) -> tuple[np.ndarray, np.ndarray]:
    """The keys in the arrays that ``keys_of`` makes of batches, and how often each occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys in keys_of(batches):
            yield pa.RecordBatch.from_arrays([*map(pa.array, np.unique(keys, return_counts=True))], ["key", "n"])

    found = docs.mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    return found["key"].to_numpy(), found["n"].to_numpy()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (its hash) and ``n`` over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words, n = np.unique(_words(piece).hash, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def core_classes(training: DataFrame, core: np.ndarray, classes: int) -> np.ndarray:
    """The class of each of the sorted ``core`` words by exchange."""
    size = len(core)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for piece in pieces(batches):
            words = _words(piece)
            codes, text = _looked_up(words.hash, core, np.arange(size), -1), words.text_of()
            yield (codes[:-1] * size + codes[1:])[(codes[:-1] >= 0) & (codes[1:] >= 0) & (text[:-1] == text[1:])]

    keys, n = _summed(training.select("text"), neighbours)  # at most CORE * CORE
    pairs = np.zeros((size, size))
    pairs[keys // size, keys % size] = n
    return exchange(pairs, classes)


def deal(training: DataFrame, known: np.ndarray, class_of: np.ndarray, classes: int, buckets: int) -> DataFrame:
    """``word`` and ``class`` of every word: the class that suits its neighbours best.

    ``known`` are sorted words that have a class already. Other neighbours count too, as
    words without a class, so every word has neighbours.
    """
    width = classes + 3

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for piece in pieces(batches):
            words = _words(piece)
            row = in_a_row(_looked_up(words.hash, known, class_of, classes), words.first, classes)
            yield (row[:-1] * width + row[1:])[row[1:] != classes + 2]

    keys, n = _summed(training.select("text"), pairs)
    between = np.full(width * width, 0.5)
    between[keys] += n
    between = between.reshape(width, width)
    after, before = between[:classes], between[:, :classes]
    fit = np.concatenate([np.log(after / after.sum(1, keepdims=True)).T, np.log(before / before.sum(0))])

    def ship(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, first, _ in _grouped(batches):
            if not len(hashes):
                continue
            row = in_a_row(_looked_up(hashes, known, class_of, classes), first, classes)
            at = np.flatnonzero(row <= classes)
            kinds, own = np.unique(hashes, return_inverse=True)
            bucket = (kinds % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            own = place[own] * 2 * width
            keys, n = np.unique(np.concatenate([own + row[at + 1], own + width + row[at - 1]]), return_counts=True)
            kinds, bucket = kinds[order].view(np.int64), bucket[order]
            cuts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]]))
            ends = np.searchsorted(keys, cuts * 2 * width)
            rows = [
                (int(bucket[a]), superkmers.packed(kinds[a:b]), superkmers.packed(np.diff(keys[c:d], prepend=a * 2 * width), n[c:d]))
                for a, b, c, d in zip(cuts[:-1].tolist(), cuts[1:].tolist(), ends[:-1].tolist(), ends[1:].tolist(), strict=True)
            ]
            numbers, names, near = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(names, pa.binary()), pa.array(near, pa.binary())], ["bucket", "words", "near"])

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        names = [superkmers.unpacked(w, 1)[:, 0] for w in group["words"]]
        near = [superkmers.unpacked(k, 2) for k in group["near"]]
        kinds, place = np.unique(np.concatenate(names), return_inverse=True)
        begin = np.cumsum([0, *map(len, names)])
        keys = np.concatenate([np.cumsum(k[:, 0]) + b * 2 * width for k, b in zip(near, begin[:-1].tolist(), strict=True)])
        keys, n = place[keys // (2 * width)] * 2 * width + keys % (2 * width), np.concatenate([k[:, 1] for k in near])
        order = np.argsort(keys)
        keys, n, best = keys[order], n[order], []
        for at in range(0, len(kinds), TOGETHER):
            size = min(TOGETHER, len(kinds) - at)
            low, high = np.searchsorted(keys, [at * 2 * width, (at + size) * 2 * width])
            counts = np.bincount(keys[low:high] - at * 2 * width, n[low:high], size * 2 * width)
            best.append(np.argmax(counts.reshape(size, 2 * width) @ fit, axis=1))
        return pd.DataFrame({"word": kinds, "class": np.concatenate(best)})

    sent = training.select("text").mapInArrow(ship, "bucket bigint, words binary, near binary")
    return sent.groupBy("bucket").applyInPandas(choose, "word bigint, class bigint")


def frequent(table: DataFrame, n: int, *columns: str) -> list[np.ndarray]:
    """The ``n`` most frequent words, sorted by hash, and their ``columns``."""
    top = table.orderBy(F.desc("n"), "word").limit(n).select("word", *columns).toArrow()
    found = [top[c].to_numpy() for c in top.column_names]
    words = found[0].view(np.uint64)
    order = np.argsort(words)
    return [words[order], *[f[order] for f in found[1:]]]


def learn_classes(training: DataFrame, counts: DataFrame, classes: int) -> DataFrame:
    """``counts`` with the ``class`` of every word."""
    (known,) = frequent(counts, CORE)
    if not len(known):
        return counts.withColumn("class", F.lit(0).cast("long"))
    class_of, buckets = core_classes(training, known, classes), superkmers.bucket_count(training)
    for _ in range(DEALS):
        table = counts.join(deal(training, known, class_of, classes, buckets), "word").checkpoint()
        known, class_of = frequent(table, NEIGHBOURS, "class")
    return table


def transitions(keys: np.ndarray, n: np.ndarray, classes: int, unseen: float) -> np.ndarray:
    """Log10 probability of a class after two others, by the numbers of ``histories``.
    A word not seen in training has the probability ``unseen`` everywhere."""
    width = classes + 3
    counts = np.zeros(width**3)
    counts[keys] = n
    three = counts.reshape(width, width, width)
    three[:, :, classes] = 0
    two, one = three.sum(0), three.sum((0, 1))
    p = (one + 1.0) * ((np.arange(width) != classes) & (np.arange(width) != classes + 2))
    p = p / p.sum()
    p = (two + SMOOTHING * p) / (two.sum(1, keepdims=True) + SMOOTHING)
    p = (three + SMOOTHING * p) / (three.sum(2, keepdims=True) + SMOOTHING) * (1 - unseen)
    p[:, :, classes] = unseen
    return np.log10(np.maximum(p, 1e-300)).ravel()


def with_word_table(docs: DataFrame, table: DataFrame, known: np.ndarray, buckets: int) -> DataFrame:
    """Groups of ``docs`` with what ``table`` has on their rarer words.

    Returns the lists ``doc_id`` and ``held_out``, ``first`` (each text's first word) and
    ``own`` (a number for every word). The sorted ``known`` words have their place there
    as number. The other words of a group are numbered after them. They meet the table in
    ``buckets``, and come back as the lists ``begin`` (a first number) and ``found`` (the
    packed count and class of the words from that number on; a count of 0 if not found).
    """
    kind = dict(docs.dtypes)["doc_id"]
    whole = {"doc_id": f"array<{kind}>", "held_out": "array<boolean>", "first": "binary", "own": "binary"}
    names = ["bucket", "piece", "begin", "found", *whole]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for hashes, first, about in _grouped(batches, "doc_id", "held_out"):
            kinds, own = np.unique(hashes, return_inverse=True)
            place = _looked_up(kinds, known, np.arange(len(known)), -1) if len(known) else np.full(len(kinds), -1)
            rare = np.flatnonzero(place < 0)
            bucket = kinds[rare].view(np.int64) % buckets
            order = np.argsort(bucket, kind="stable")
            rare, bucket = rare[order], bucket[order]
            place[rare] = len(known) + np.arange(len(rare))
            data = [*map(_as_list, about), pa.array([superkmers.packed(first)]), pa.array([_as_bytes(place[own])])]
            yield pa.RecordBatch.from_arrays([pa.array([number % buckets]), pa.array([number]), pa.array([-1]), pa.nulls(1, pa.binary()), *data], names)
            cuts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]]))[: len(rare) + 1]
            words = pa.array([kinds[rare[a:b]].tobytes() for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)], pa.binary())
            asked = [pa.array(bucket[cuts[:-1]]), pa.array(np.full(len(words), number)), pa.array(cuts[:-1] + len(known)), words]
            yield pa.RecordBatch.from_arrays([*asked, *[pa.nulls(len(words), column.type) for column in data]], names)
            number += 1

    def answer(asked: pa.Table, part: pa.Table) -> pa.Table:
        words = part["word"].to_numpy().view(np.uint64)
        order = np.argsort(words)
        words, values = words[order], [part[c].to_numpy()[order] for c in ("n", "class")]
        found = []
        for data in asked["found"].to_pylist():
            hashes = np.frombuffer(data or b"", np.uint64)
            about = [_looked_up(hashes, words, v, 0) if len(words) else np.zeros(len(hashes), np.int64) for v in values]
            found.append(None if data is None else superkmers.packed(*about))
        return asked.set_column(asked.column_names.index("found"), "found", pa.array(found, pa.binary())).drop_columns("bucket")

    fields = ", ".join(f"{name} {of}" for name, of in {"piece": "bigint", "begin": "bigint", "found": "binary", **whole}.items())
    parts = table.select(F.pmod("word", F.lit(buckets)).cast("bigint").alias("bucket"), "word", "n", "class").groupBy("bucket")
    answered = docs.mapInArrow(cut, f"bucket bigint, {fields}").groupBy("bucket").cogroup(parts).applyInArrow(answer, fields)
    words = F.collect_list(F.when(F.col("found").isNotNull(), F.struct("begin", "found"))).alias("words")
    grouped = answered.groupBy("piece").agg(*[F.first(c, ignorenulls=True).alias(c) for c in whole], words)
    return grouped.select(*whole, "words.begin", "words.found")


def _as_list(values: pa.Array | np.ndarray) -> pa.Array:
    """One row that holds all values."""
    values = pa.array(values) if isinstance(values, np.ndarray) else values
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def score(docs: DataFrame) -> DataFrame:
    """Log10 probability of every whole text by the model and by single words.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` and ``score``. Words are compared with A to Z in lower case. A text's
    end counts as a token; a null text is just its end. Repeated rows are learned from
    and scored each; a null id is never held out. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "text")
    training = docs.where(~F.col("held_out"))
    counts, ends = word_counts(training).checkpoint(), training.count()
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, kinds = total + ends, kinds + (ends > 0)
    classes = max(2, round(kinds ** (1 / 3)))
    table = learn_classes(training, counts, classes)
    in_class = np.ones(classes + 1)
    for row in table.groupBy("class").agg(F.sum("n").alias("n")).collect():
        in_class[row["class"]] = row["n"]
    everything = total + kinds + 1
    common, *about_common = frequent(table, NEIGHBOURS, "n", "class")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                first = superkmers.unpacked(batch["first"][i].as_py(), 1)[:, 0]
                own = _as_numbers(batch["own"][i].as_py())
                size = max(len(common), own.max(initial=-1) + 1)
                n, class_of = np.zeros(size), np.full(size, classes, np.int64)
                n[: len(common)], class_of[: len(common)] = about_common
                for begin, data in zip(batch["begin"][i].as_py(), batch["found"][i].as_py(), strict=True):
                    found = superkmers.unpacked(data, 2)
                    n[begin : begin + len(found)], class_of[begin : begin + len(found)] = found.T
                class_of[n == 0] = classes
                texts = len(first) - 1
                text = np.repeat(np.arange(texts), np.diff(first))
                within = np.log10(np.where(n > 0, n, 1) / np.where(n > 0, in_class[class_of], 1))
                sums = [np.bincount(text, values[own], texts) for values in (n > 0, np.log10((n + 1) / everything), within)]
                known, base = sums[0].astype(np.int64) + (ends > 0), sums[1] + np.log10((ends + 1) / everything)
                lists = [batch["doc_id"][i].values, batch["held_out"][i].values, np.diff(first) + 1, known, base, sums[2]]
                row = superkmers.packed(in_a_row(class_of[own], first, classes))
                yield pa.RecordBatch.from_arrays([*map(_as_list, lists), pa.array([row])], [*names, "row"])

    kind = dict(docs.dtypes)["doc_id"]
    types = {"doc_id": kind, "held_out": "boolean", "n_tokens": "bigint", "n_known": "bigint", "base_score": "double", "score": "double"}
    names = list(types)
    fields = ", ".join(f"{name} array<{of}>" for name, of in types.items())
    coded = with_word_table(docs, table, common, kinds // TABLE_PART + 1).mapInArrow(measure, f"{fields}, row binary").checkpoint()

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for held_out, n, row in zip(batch["held_out"], batch["n_tokens"], batch["row"], strict=True):
                used = ~np.repeat(held_out.values.to_numpy(zero_copy_only=False), n.values.to_numpy())
                yield histories(superkmers.unpacked(row.as_py(), 1)[:, 0], classes)[used]

    model = transitions(*_summed(coded, learned), classes, 1 / everything)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                columns = [batch[name][i].values for name in names]
                n = columns[2].to_numpy()
                steps = model[histories(superkmers.unpacked(batch["row"][i].as_py(), 1)[:, 0], classes)]
                columns[-1] = pa.array(columns[-1].to_numpy() + np.bincount(np.repeat(np.arange(len(n)), n), steps, len(n)))
                yield pa.RecordBatch.from_arrays(columns, names)

    result = coded.mapInArrow(finish, ", ".join(f"{name} {of}" for name, of in types.items()))
    return result.select(*names[:4], F.lit(int(total)).cast("bigint").alias("train_tokens"), *names[4:])


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``score`` of the whole documents table."""
    return score(spark.read.parquet(f"{tables_dir}/documents.parquet"))
