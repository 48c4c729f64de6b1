"""Finds passages of evaluation benchmarks inside documents.

A window as long as an item, or a whole text that is shorter, is compared with it by
shingles of five words. The places of an item's shingles in a text tell how many of them
a window shares at most, which leaves out only windows that can't be similar. The
weighted Jaccard similarity of the shingles then decides.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.words import encoded, pieces, sequences, split_words

SHINGLE = 5
SIMILARITY = 0.8
ITEM_BYTES = 32 << 20  # benchmark text sent to the tasks at once


class Items(NamedTuple):
    ids: list
    length: np.ndarray  # words
    shingles: list[np.ndarray]  # sorted, with repeats
    known: np.ndarray  # every shingle of every item, sorted
    item: np.ndarray  # the item of each known shingle
    offset: np.ndarray  # its place in the item


def prepare(ids: list, texts: list[bytes]) -> Items:
    """Items with words; those shorter than a shingle are compared as a whole."""
    words = split_words(texts, lower=True, trim=True)
    kept, length, shingles, parts = [], [], [], []
    for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
        if b > a:
            own = sequences(words.hash[a:b], min(SHINGLE, b - a))
            parts.append((own, np.full(len(own), len(kept)), np.arange(len(own))))
            kept.append(ids[i])
            length.append(b - a)
            shingles.append(np.sort(own))
    if not kept:
        return Items([], np.zeros(0, int), [], np.zeros(0, np.uint64), *[np.zeros(0, int)] * 2)
    known, item, offset = map(np.concatenate, zip(*parts, strict=True))
    order = np.argsort(known)
    return Items(kept, np.array(length), shingles, known[order], item[order], offset[order])


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sorted lists of shingles; a shingle weighs
    as often as it occurs."""
    both = np.concatenate([a, b])
    both.sort()
    cuts = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]]))
    kinds = both[cuts]
    in_a = np.searchsorted(a, kinds, "right") - np.searchsorted(a, kinds)
    in_b = np.searchsorted(b, kinds, "right") - np.searchsorted(b, kinds)
    return float(np.minimum(in_a, in_b).sum() / np.maximum(in_a, in_b).sum())


def matches(texts: list[bytes], items: Items) -> list[tuple[int, int, int, int, float]]:
    """(text, item, first word, words, similarity) of each passage that matches an item.

    A window that starts or ends with other words is no more similar than one moved
    until it starts with a shingle of the item or reaches the end of the text.
    """
    words = split_words(texts, lower=True, trim=True)
    text_of, total, found = words.text_of(), len(words.hash), []
    for size in np.unique(np.minimum(items.length, SHINGLE)).tolist():
        hashes = sequences(words.hash, size)
        low = np.searchsorted(items.known, hashes)
        seen = np.flatnonzero(items.known[np.minimum(low, len(items.known) - 1)] == hashes)
        high = np.searchsorted(items.known, hashes[seen], "right")
        count = high - low[seen]
        known = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low[seen], count)
        place, item = np.repeat(seen, count), items.item[known]
        begin, end = words.first[text_of[place]], words.first[text_of[place] + 1]
        used = (np.minimum(items.length[item], SHINGLE) == size) & (place + size <= end)
        place, item, begin, end, offset = place[used], item[used], begin[used], end[used], items.offset[known[used]]
        shared = np.unique(item * total + place)  # where each item's shingles are
        length = np.minimum(items.length[item], end - begin)
        starts = [np.clip(at, begin, end - length) for at in (place, place - offset)]
        windows = np.unique(np.column_stack([np.tile(item, 2), np.concatenate(starts), np.tile(length, 2)]), axis=0)
        item, start, length = windows.T
        own, theirs = length - size + 1, items.length[item] - size + 1
        most = np.searchsorted(shared, item * total + start + own) - np.searchsorted(shared, item * total + start)
        for i, at, n in windows[most / (own + theirs - most) >= SIMILARITY].tolist():
            if (alike_by := similarity(np.sort(hashes[at : at + n - size + 1]), items.shingles[i])) >= SIMILARITY:
                text = int(text_of[at])
                found.append((text, i, at - int(words.first[text]), n, alike_by))
    kept: list[tuple[int, int, int, int, float]] = []
    taken: dict[tuple[int, int], list[int]] = {}  # sorted starts; an item's matches in one text are equally long
    for match in sorted(found, key=lambda m: (m[0], m[1], -m[4], m[2])):
        text, item, start, length, _ = match
        starts = taken.setdefault((text, item), [])
        at = bisect_left(starts, start)
        if all(abs(other - start) >= length for other in starts[max(0, at - 1) : at + 1]):
            starts.insert(at, start)
            kept.append(match)
    return kept


def _search(docs: DataFrame, items: Items, item_type: str) -> DataFrame:
    kind = dict(docs.dtypes)["doc_id"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            ids = piece["doc_id"].to_pylist()
            found = [
                (ids[text], items.ids[item], start, length, alike)
                for text, item, start, length, alike in matches(encoded(piece["text"]), items)
            ]
            if found:
                frame = pd.DataFrame(found, columns=["doc_id", "item_id", "first_word", "n_words", "similarity"])
                yield pa.RecordBatch.from_pandas(frame, schema=schema, preserve_index=False)

    fields = f"doc_id {kind}, item_id {item_type}, first_word bigint, n_words bigint, similarity double"
    empty = docs.sparkSession.createDataFrame([], fields)
    schema = empty.limit(0).toArrow().schema
    return docs.select("doc_id", "text").mapInArrow(search, fields) if items.ids else empty


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``first_word``, ``n_words`` and ``similarity`` of every
    passage that matches a benchmark item.

    Case and punctuation at the ends of words don't count. A document shorter than an
    item is compared as a whole. Overlapping matches of one
    item give the most similar one. Null and empty texts match nothing, repeated rows
    give repeated matches, and other columns are ignored. The items are sent to the
    tasks; a benchmark with more than ``ITEM_BYTES`` of text goes in several parts.
    """
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = size // ITEM_BYTES + 1
    kind = dict(items.dtypes)["item_id"]
    found = []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        found.append(_search(docs, prepare([r.item_id for r in rows], [r.text.encode() for r in rows]), kind))
    return reduce(DataFrame.unionByName, found)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``contaminated`` over the whole documents and benchmark tables."""
    read = spark.read.parquet
    return contaminated(read(f"{tables_dir}/documents.parquet"), read(f"{tables_dir}/benchmark.parquet"))
