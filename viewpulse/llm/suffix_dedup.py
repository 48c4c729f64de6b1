"""Removes long byte strings that occur more than once in a corpus.

Strings that share a minimiser meet in one bucket, which is cut into shards. Each shard
gets a suffix array by prefix doubling that sorts only what is still tied, and stops at
the length of a window: suffixes still tied then have a common prefix of that length.
Shards that hold parts of one large group are merged by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm import superkmers
from viewpulse.llm.words import BASE, BLOCK, INVERSE, digit_sums, encoded, mix, pieces, powers

WINDOW = 200
PART = 32  # bytes of a minimiser
SPAN = WINDOW - PART + 1
PIECE = 2 << 20  # bytes of text handled together
SHARD = 1 << 20  # bytes of a suffix array, which the last string may exceed
LONGEST = 1 << 16  # windows of one string
FIRST = 5  # bytes that the first sort compares: with their number and a position they fill 64 bits
RANK = np.uint64(21)  # bits of a rank or position in a shard


def prints(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive bytes."""
    count = max(0, len(data) - length + 1)
    found = np.empty(count, np.uint64)
    block = min(BLOCK, count)
    up, down = powers(block + length - 1, BASE), powers(block, INVERSE)
    for at in range(0, count, BLOCK):
        sums = digit_sums(data[at : at + block + length - 1], up)
        n = len(sums) - length
        found[at : at + n] = (sums[length:] - sums[:n]) * down[:n]
    return mix(found)


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """The place of every suffix when sorted by its first ``length`` bytes; tied ones
    have the place of the first."""
    n = len(data)
    first = depth = min(FIRST, length)
    padded, place = np.append(data, np.zeros(depth, np.uint8)).astype(np.uint64), np.arange(n, dtype=np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(depth):
        key = key << np.uint64(8) | padded[i : i + n]
    # a suffix that ends earlier comes before one that goes on with zeros
    key = (key << np.uint64(3) | np.minimum(np.uint64(n) - place, np.uint64(depth))) << RANK | place
    rank = np.zeros(n, np.uint64)
    while True:
        key.sort()
        at, tied = (key & np.uint64((1 << 21) - 1)).astype(np.int64), key >> RANK
        place = np.arange(len(key))
        new = np.concatenate([[True], tied[1:] != tied[:-1]])
        begin = np.maximum.accumulate(np.where(new, place, 0))
        if depth == first:
            rank[at] = begin
        else:
            old = tied >> RANK  # a group's rank is its first place, from which its parts count on
            group = np.maximum.accumulate(np.where(np.concatenate([[True], old[1:] != old[:-1]]), place, 0))
            rank[at] = old + (begin - group).astype(np.uint64)
        last = np.append(new[1:], True)
        at = at[~(new & last)]
        if depth == length or not len(at):
            return rank.astype(np.int64)
        step = min(depth, length - depth)
        follow = np.where(at + step < n, rank[np.minimum(at + step, n - 1)] + np.uint64(1), np.uint64(0))
        key = (rank[at] << RANK | follow) << RANK | at.astype(np.uint64)
        depth += step


def repeated(strings: list[bytes], weight: np.ndarray, length: int = WINDOW) -> np.ndarray:
    """For every window of every string, whether its bytes occur again in ``strings``.
    A window counts ``weight`` times, by its string."""
    size = np.array([len(s) for s in strings])
    begin, count = np.cumsum(size) - size, size - length + 1
    at = np.repeat(begin - (np.cumsum(count) - count), count) + np.arange(count.sum())
    data = np.frombuffer(b"".join(strings), np.uint8)
    rank = suffix_ranks(data, length)[at]
    return np.bincount(rank, np.repeat(weight, count))[rank] > 1


def merged(shards: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """For the window hashes of each shard, which also occur in another one."""
    ordered = [np.sort(hashes) for hashes, _ in shards]
    found = []
    for i, (hashes, known) in enumerate(shards):
        known = known.copy()
        for j, other in enumerate(ordered):
            if i != j and len(other):
                known |= other[np.minimum(np.searchsorted(other, hashes), len(other) - 1)] == hashes
        found.append(known)
    return found


def _minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for piece in pieces(batches, limit=PIECE):
        parts = prints(np.frombuffer(b"".join(encoded(piece["text"])), np.uint8), PART)
        if len(parts) >= SPAN:
            at = superkmers.minimisers(parts, SPAN, np.zeros(0, np.uint64))
            yield parts[at[np.concatenate([[True], at[1:] != at[:-1]])]]


def in_strings(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of windows, cut so that none has more than ``LONGEST``."""
    count = -(-(end - start) // LONGEST)
    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    start = np.repeat(start, count) + within * LONGEST
    return start, np.minimum(start + LONGEST, np.repeat(end, count))


def _ship(piece: pa.RecordBatch, frequent: np.ndarray, buckets: int) -> pd.DataFrame:
    """A piece's strings by bucket. A string goes on while its windows' minimisers are
    equal, so a long run of one byte is one string and not one for each byte. Strings that repeat within the piece are sent once,
    and their windows reported as found."""
    texts, ids, marks = encoded(piece["text"]), piece["id"].to_numpy(), piece["mark"].to_numpy()
    data, size = b"".join(texts), np.array([len(t) for t in texts])
    parts = prints(np.frombuffer(data, np.uint8), PART)
    if len(parts) < SPAN:
        return pd.DataFrame({"bucket": [], "about": [], "strings": []})
    begin = np.cumsum(size) - size
    text = np.repeat(np.arange(len(texts)), size)
    place = superkmers.minimisers(parts, SPAN, frequent)
    shared = parts[place]
    start, end = in_strings(*superkmers.runs(text[: len(shared)] == text[WINDOW - 1 :], shared))
    strings = [data[a:b] for a, b in zip(start.tolist(), (end + WINDOW - 1).tolist(), strict=True)]
    seen: dict[bytes, int] = {}
    first = np.array([seen.setdefault(s, i) for i, s in enumerate(strings)], np.int64)
    often = np.bincount(first, minlength=len(first)) > 1
    doc = text[start]
    alone = place[start] == place[end - 1]  # windows around one place differ from each other
    about = np.column_stack([ids[doc], marks[doc], start - begin[doc], end - start, shared[start].view(np.int64), often, alone])
    rows, again = [], often[first] if len(first) else often
    if again.any():
        rows.append((int(parts[0] % np.uint64(buckets)), superkmers.packed(*about[again].T), None))
    sent = np.flatnonzero(first == np.arange(len(first)))
    bucket = (about[sent, 4].view(np.uint64) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    sent, bucket = sent[order], bucket[order]
    cut = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]])) if len(bucket) else np.zeros(1, int)
    for a, b in zip(cut[:-1].tolist(), cut[1:].tolist(), strict=True):
        some = sent[a:b]
        rows.append((int(bucket[a]), superkmers.packed(*about[some].T), zstandard.compress(b"".join([strings[i] for i in some]), 1)))
    return pd.DataFrame(rows, columns=["bucket", "about", "strings"])


def _settle(group: pd.DataFrame) -> pd.DataFrame:
    sent = group["strings"].notna()
    found = [superkmers.unpacked(a, 7)[:, :4] for a in group["about"][~sent]]
    abouts = [superkmers.unpacked(a, 7) for a in group["about"][sent]]
    if abouts:
        about = np.concatenate(abouts)
        source = np.repeat(np.arange(len(abouts)), [len(a) for a in abouts])
        end = np.concatenate([np.cumsum(a[:, 3] + WINDOW - 1) for a in abouts])
        order = np.argsort(about[:, 4], kind="stable")
        part = about[order, 4]
        new = np.concatenate([[True], part[1:] != part[:-1]])
        needed = ~(new & np.append(new[1:], True) & (about[order, 6] == 1))
        order, new = order[needed], new[needed]
        wanted, data = set(source[order].tolist()), {}
        for i, packed in enumerate(group["strings"][sent]):
            if i in wanted:
                data[i] = zstandard.decompress(packed)
        length = about[order, 3] + WINDOW - 1
        strings = [data[s][e - n : e] for s, e, n in zip(source[order].tolist(), end[order].tolist(), length.tolist(), strict=True)]
        first, weight = _copies(strings, about[order, 5] + 1)
        copied = about[order[(weight[first] > 1) & (about[order, 5] == 0)]]
        found.append(copied[:, :4])
        kept = _undecided(first, weight, np.cumsum(new), about[order, 6] == 1)
        order, weight, part = order[kept], weight[kept], about[order[kept], 4]
        new = np.concatenate([[True], part[1:] != part[:-1]])[: len(part)]
        for members in _groups(new, length[kept]):
            own = about[order[members]]
            again = _repeats([strings[i] for i in kept[members]], weight[members])
            item = np.repeat(np.arange(len(own)), own[:, 3])
            offset = np.arange(len(item)) - np.repeat(np.cumsum(own[:, 3]) - own[:, 3], own[:, 3])
            start, stop = superkmers.runs(again & (weight[members][item] == 1), item)
            found.append(np.column_stack([own[item[start], :2], own[item[start], 2] + offset[start], stop - start]))
    return superkmers.by_document(*np.concatenate([np.zeros((0, 4), np.int64), *found]).T)


def _copies(strings: list[bytes], weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every string the first one equal to it, and for that one the weight of all."""
    seen: dict[bytes, int] = {}
    first = np.array([seen.setdefault(s, i) for i, s in enumerate(strings)], np.int64)
    return first, np.bincount(first, weight, len(strings)).astype(np.int64)


def _undecided(first: np.ndarray, weight: np.ndarray, group: np.ndarray, alone: np.ndarray) -> np.ndarray:
    """The different strings that have to be compared, by the results of ``_copies``.

    All windows of a string with copies are repeats. So a minimiser's ``group`` matters only
    if another string in it may share windows with one of these, or with itself."""
    distinct = np.flatnonzero(first == np.arange(len(first)))
    group = group[distinct]
    members, single = np.bincount(group), np.bincount(group, weight[distinct] == 1)
    return distinct[(single[group] > 0) & ((members[group] > 1) | ~alone[distinct])]


def _groups(new: np.ndarray, length: np.ndarray) -> Iterator[np.ndarray]:
    """Strings in order, cut where a minimiser begins once a shard is full."""
    begin, used = 0, np.concatenate([[0], np.cumsum(length)])
    for at in np.append(np.flatnonzero(new)[1:], len(new)).tolist() if len(new) else ():
        if used[at] - used[begin] >= SHARD // 2 or at == len(new):
            yield np.arange(begin, at)
            begin = at


def _repeats(strings: list[bytes], weight: np.ndarray) -> np.ndarray:
    """``repeated``, in shards that are merged if the strings exceed one."""
    used = np.cumsum([len(s) for s in strings])
    if used[-1] <= SHARD:
        return repeated(strings, weight)
    cuts = [0, *(np.flatnonzero(np.diff(used // SHARD)) + 1).tolist(), len(strings)]
    shards = []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        hashes = np.concatenate([prints(np.frombuffer(s, np.uint8), WINDOW) for s in strings[a:b]])
        shards.append((hashes, repeated(strings[a:b], weight[a:b])))
    return np.concatenate(merged(shards))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept``.

    A byte is removed if 200 consecutive bytes of its document that hold it also occur
    anywhere else, in the same document or another. ``kept`` are the other bytes.
    ``n_spans`` counts the gaps. A null text counts as empty. Rows that are equal in id
    and text are repeats of each other. Other columns are ignored.
    """
    docs = superkmers.keyed(docs)
    buckets, frequent = superkmers.bucket_count(docs), superkmers.frequent_parts(docs, _minimisers)

    def ship(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("bucket", pa.int64()), ("about", pa.binary()), ("strings", pa.binary())])
        for piece in pieces(batches, limit=PIECE):
            yield pa.RecordBatch.from_pandas(_ship(piece, frequent, buckets), schema, preserve_index=False)

    found = (
        docs.mapInArrow(ship, "bucket bigint, about binary, strings binary")
        .groupBy("bucket")
        .applyInPandas(_settle, "id bigint, mark bigint, runs binary")
    )

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for packed, removed in zip(batch["packed"], batch["removed"], strict=True):
                data = np.frombuffer(zstandard.decompress(packed), np.uint8)
                gone = superkmers.removed_flags(removed, len(data), WINDOW)
                kept, spans = data[~gone].tobytes(), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
                rows.append((len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
            out.insert(0, "id", batch["id"].to_numpy())
            yield out

    fields = "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    result = superkmers.with_removals(docs, found).select("id", "packed", "removed").mapInPandas(keep, fields)
    return result.select(F.when(F.col("id") != F.lit(superkmers.NO_ID), F.col("id")).alias("doc_id"), *result.columns[1:])


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``remove_repeats`` over the whole documents table, without the kept bytes."""
    return remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("kept")
