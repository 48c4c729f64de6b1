"""Packs tokenized documents into as few training sequences as possible.

Texts are tokenized where they are read; only the pieces' lengths are shuffled, to
groups of a bounded size that are packed on their own. A group starts from a best-fit
packing. A local search then empties its least filled sequences: it moves a document
to another sequence, or exchanges one for one or two for one, whenever this makes the
sum of squared fills grow, so that space gathers in few sequences until they are empty.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.words import pieces, split_words
from viewpulse.llm.worker_memory import kept

CAPACITY = 2048
GROUP = 20_000  # pieces packed together, on average
END = 0  # the id after every document
REMEMBERED = 1_000_000  # words whose ids a Python worker keeps, some 30 MB
TOGETHER = 300  # words tokenized as one text
MARK = "\x01"  # a control character with one token of its own
LETTERS = re.compile("[a-zA-Z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+")  # Latin ones, but \u0130 gets a dot apart
# steps of a tokenizer that ignores case and takes runs of letters and of marks apart
CASELESS = {
    "type": "Sequence",
    "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}],
}
RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
APART = {
    "type": "Sequence",
    "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": RUNS}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ],
}


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Longest first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    rooms: list[tuple[int, int]] = []  # (room, bin), sorted
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        at = bisect_left(rooms, (size, -1))
        if at < len(rooms):
            room, b = rooms.pop(at)
            bins[b].append(i)
        else:
            room, b = capacity, len(bins)
            bins.append([i])
        if room > size:
            insort(rooms, (room - size, b))
    return bins


class Takers:
    """Bins that can take more, found by a size that they hold and their free room.

    Size 0 stands for taking something without giving anything back.
    """

    def __init__(self, capacity: int) -> None:
        self.holding: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # (room, bin), sorted
        self.reach = np.full(capacity + 1, -1)  # the most that can be exchanged for each size

    def change(self, b: int, room: int, held: set[int], enter: bool) -> None:
        """Let a bin in or take it out."""
        for size in (0, *held):
            known = self.holding[size]
            if enter:
                insort(known, (room, b))
            else:
                del known[bisect_left(known, (room, b))]
            self.reach[size] = size + known[-1][0] if known else -1

    def best(self, sums: np.ndarray) -> tuple[int, int]:
        """Which of the sorted ``sums`` to exchange for which size, to gain most; (0, 0) for none."""
        at = np.searchsorted(sums, self.reach, "right") - 1
        gain = np.where(at >= 0, sums[at], 0) - np.arange(len(self.reach))
        size = int(np.argmax(gain))
        return (int(sums[at[size]]), size) if gain[size] > 0 else (0, 0)

    def fullest(self, size: int, gain: int) -> int:
        """The fullest bin that holds ``size`` and has room for ``gain``."""
        known = self.holding[size]
        return known[bisect_left(known, (gain, -1))][1]


def improve(bins: list[list[int]], sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Empty underfull bins by moves and exchanges that increase the squared fill.

    The emptiest bin gives first, and only fuller ones take; they gain what it loses, so
    every step increases the sum of squares, and the search ends. All exchanges of one or
    two documents for one or none are considered, in passes over the bins until none is
    possible, or there are as few bins as their contents can fill.
    """
    size, least = sizes.tolist(), -(-int(sizes.sum()) // capacity)
    changed = True
    while changed and len(bins) > least:
        changed = _give(bins, size, capacity, len(bins) - least)
        bins = [b for b in bins if b]
    return bins


def _give(bins: list[list[int]], size: list[int], capacity: int, spare: int) -> bool:
    """Let each bin give what it can, until ``spare`` of them are empty."""
    fill = [sum(size[i] for i in b) for b in bins]
    takers, changed = Takers(capacity), False
    held = lambda b: {size[i] for i in bins[b]}
    for b, full in enumerate(fill):
        takers.change(b, capacity - full, held(b), enter=True)
    for giver in sorted(range(len(bins)), key=lambda b: fill[b]):
        takers.change(giver, capacity - fill[giver], held(giver), enter=False)
        while bins[giver]:
            of_sum = {size[i] + size[k]: (i, k) for i, k in combinations(bins[giver], 2)} | {size[i]: (i,) for i in bins[giver]}
            given, back = takers.best(np.array(sorted(of_sum)))
            if not given:
                break
            taker = takers.fullest(back, given - back)
            takers.change(taker, capacity - fill[taker], held(taker), enter=False)
            returned = [next(j for j in bins[taker] if size[j] == back)] if back else []
            bins[taker] = [j for j in bins[taker] if j not in returned] + list(of_sum[given])
            bins[giver] = [i for i in bins[giver] if i not in of_sum[given]] + returned
            fill[taker] += given - back
            fill[giver] -= given - back
            takers.change(taker, capacity - fill[taker], held(taker), enter=True)
            changed = True
        spare -= not bins[giver]
        if spare <= 0:
            break
    return changed


def pack(sizes: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every size."""
    full = sizes == capacity
    part = np.flatnonzero(~full)
    bins = improve(best_fit(sizes[part], capacity), sizes[part], capacity)
    bin_of, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for b, members in enumerate(bins):
        at = 0
        for i in part[members].tolist():
            bin_of[i], offset[i] = b, at
            at += int(sizes[i])
    bin_of[full] = len(bins) + np.arange(full.sum())
    return bin_of, offset


class Known(NamedTuple):
    """Words that have been tokenized, in arrays: some 30 bytes for each."""

    hash: np.ndarray  # sorted
    start: np.ndarray  # place of a word's first id in ``ids``
    count: np.ndarray
    ids: np.ndarray

    def has(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hash):
            return np.zeros(len(hashes), bool)
        return self.hash[np.minimum(np.searchsorted(self.hash, hashes), len(self.hash) - 1)] == hashes

    def plus(self, hashes: np.ndarray, ids: list[bytes]) -> Known:
        count = np.fromiter(map(len, ids), np.int32, len(ids)) // 4
        start = (len(self.ids) + np.cumsum(count) - count).astype(np.uint32)
        joined = np.concatenate([self.hash, hashes])
        order = np.argsort(joined, kind="stable")
        both = np.concatenate([self.start, start])[order], np.concatenate([self.count, count])[order]
        return Known(joined[order], *both, np.concatenate([self.ids, np.frombuffer(b"".join(ids), "<u4")]))


class WordIds:
    """Token ids of whole texts. A word between white space is tokenized once and its
    ids are kept by its hash, which is exact for a tokenizer that never joins or looks
    across white space. One that ignores case and parts letters from marks, as
    ``CASELESS`` and ``APART`` do, gets words in lower case and without the marks around
    them, which are far fewer."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer, steps = Tokenizer.from_str(definition), json.loads(definition)
        self.apart = steps["normalizer"] == CASELESS and steps["pre_tokenizer"] == APART
        self.added = [t["content"].encode().lower() for t in steps["added_tokens"]]
        self.known = Known(np.zeros(0, np.uint64), np.zeros(0, np.uint32), np.zeros(0, np.int32), np.zeros(0, "<u4"))
        self.mark = self._joined([MARK])
        tokens, suffix = self.tokenizer.get_vocab(), steps["model"].get("end_of_word_suffix")
        self.apart = self.apart and bool(suffix)
        self.last = np.zeros(max(tokens.values()) + 1, bool)  # tokens that end a run
        self.last[[i for token, i in tokens.items() if suffix and token.endswith(suffix)]] = True

    def encode(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Ids of each word, tokenized as one text. Words of letters only are one run each, of
        which the last token says that it ends there; others get marks between them."""
        alone = [w for w in words if MARK in w]
        yield from ((w, self._joined([w]).tobytes()) for w in alone)
        runs = [w for w in words if self.apart and LETTERS.fullmatch(w)]
        ids = self._joined(runs)
        yield from zip(runs, self._cut(ids, np.flatnonzero(self.last[ids]) + 1, 0), strict=True)
        others = [w for w in words if MARK not in w and not (self.apart and LETTERS.fullmatch(w))]
        ids = self._joined([part for w in others for part in (w, MARK)])
        yield from zip(others, self._cut(ids, np.flatnonzero(ids == self.mark[0]) + 1, 1), strict=True)

    def _joined(self, words: list[str]) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")

    def _cut(self, ids: np.ndarray, ends: np.ndarray, without: int) -> Iterator[bytes]:
        """The bytes up to each end, ``without`` so many last ids."""
        data = ids.tobytes()
        return (data[4 * a : 4 * (b - without)] for a, b in pairwise([0, *ends.tolist()]))

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        words = split_words([t.encode() for t in texts], lower=self.apart, apart=self.apart)
        hashes, first, kind = np.unique(words.hash, return_index=True, return_inverse=True)
        new = np.flatnonzero(~self.known.has(hashes))
        data, known = words.data.tobytes(), self.known
        if len(new):
            at = first[new]
            spelled = [data[a:b].decode() for a, b in zip(words.start[at].tolist(), words.end[at].tolist(), strict=True)]
            found: dict[str, bytes] = {}
            for start in range(0, len(spelled), TOGETHER):
                found.update(self.encode(spelled[start : start + TOGETHER]))
            known = known.plus(hashes[new], [found[word] for word in spelled])
            if len(known.hash) <= REMEMBERED:
                self.known = known
        place = np.searchsorted(known.hash, hashes)
        count = known.count[place][kind]
        ends = np.concatenate([[0], np.cumsum(count)])
        ids = known.ids[np.repeat(known.start[place][kind] - ends[:-1], count) + np.arange(ends[-1])]
        split = [ids[a:b] for a, b in pairwise(ends[words.first].tolist())]
        if self.apart and any(token in data for token in self.added):  # they are found before case and marks count
            for i, text in enumerate(texts):
                if any(token in text.encode().lower() for token in self.added):
                    split[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return split


def word_ids(definition: str) -> WordIds:
    """One tokenizer and its known words for a Python worker's tasks in a row."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return kept(("word ids", definition), lambda: WordIds(definition))


def tokenized(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """One row for each piece of a document: ``doc_id``, ``piece``, ``start``,
    ``length`` and ``ids_crc32``."""
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()
    kind = dict(docs.dtypes)["doc_id"]
    fields = f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(definition)
        for batch in pieces(batches):
            rows = []
            for doc, ids in enumerate(words.ids([t or "" for t in batch["text"].to_pylist()])):
                ids = np.append(ids, np.uint32(END)).astype("<u4")
                for n, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((doc, n, start, len(part), zlib.crc32(part.tobytes())))
            doc, n, start, length, crc = map(np.array, zip(*rows, strict=True))
            columns = [batch["doc_id"].take(pa.array(doc)), *map(pa.array, (n.astype(np.int32), start, length, crc.astype(np.int64)))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, fields)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Where every token of every document goes.

    Returns per piece ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``. Only a document longer than ``capacity`` is cut.
    ``vocabulary`` is the path of a tokenizers file, readable by the driver only. A
    null or empty text is a document of just the end id. Repeated rows are packed
    each; other columns are ignored.
    """
    parts = tokenized(docs, vocabulary, capacity)
    groups = docs.count() // GROUP + 1
    kind = dict(docs.dtypes)["doc_id"]
    fields = (
        f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    )

    def fill(key: tuple[int], group: pd.DataFrame) -> pd.DataFrame:
        bin_of, offset = pack(group["length"].to_numpy(), capacity)
        group["sequence_id"] = (int(key[0]) << 32) + bin_of
        group["offset"] = offset
        return group.drop(columns="part")

    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    return parts.withColumn("part", group).groupBy("part").applyInPandas(fill, fields)


def packed_sequences(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """``pack_documents`` over the whole documents table."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), vocabulary)
