"""Removes passages that an earlier document already has.

A passage is any 13 consecutive words. Windows travel as super-k-mers to the bucket of
their minimiser, where sorting finds each window's first document. A task first settles
the windows that repeat within its own text, so a passage shared by many documents is
sent once for each task.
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
from viewpulse.llm.words import encoded, pieces, sequences, split_words

WINDOW = 13
PART = 4  # words of a minimiser
SPAN = WINDOW - PART + 1


def later_copies(windows: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which windows also occur with a smaller id."""
    if not len(windows):
        return np.zeros(0, bool)
    order = np.argsort(windows)
    ordered = windows[order]
    begin = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    first = np.minimum.reduceat(ids[order], begin)
    later = np.empty(len(windows), bool)
    later[order] = ids[order] > np.repeat(first, np.diff(np.append(begin, len(windows))))
    return later


def _minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for piece in pieces(batches):
        parts = sequences(split_words(encoded(piece["text"])).hash, PART)
        if len(parts) >= SPAN:
            at = superkmers.minimisers(parts, SPAN, np.zeros(0, np.uint64))
            yield parts[at[np.concatenate([[True], at[1:] != at[:-1]])]]


def _ship(piece: pa.RecordBatch, frequent: np.ndarray, buckets: int) -> pd.DataFrame:
    """A piece's super-k-mers by bucket, and the windows already found to be copies."""
    texts = encoded(piece["text"])
    words, ids, marks = split_words(texts), piece["id"].to_numpy(), piece["mark"].to_numpy()
    text, windows = words.text_of(), sequences(words.hash, WINDOW)
    if not len(windows):
        return pd.DataFrame({"bucket": [], "about": [], "words": []})
    whole = text[: len(windows)] == text[WINDOW - 1 :]
    at = np.flatnonzero(whole)
    known = np.zeros(len(windows), bool)
    known[at] = later_copies(windows[at], ids[text[at]])
    parts = sequences(words.hash, PART)
    place = superkmers.minimisers(parts, SPAN, frequent)
    rows = []
    start, end = superkmers.runs(known, text[: len(windows)])
    if len(start):
        doc = text[start]
        about = superkmers.packed(ids[doc], marks[doc], start - words.first[doc], end - start)
        rows.append((int(windows[0] % np.uint64(buckets)), about, None))
    start, end = superkmers.runs(whole & ~known, place)
    bucket = (parts[place[start]] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    start, end, bucket = start[order], end[order], bucket[order]
    doc, data = text[start], words.data.tobytes()
    strings = [data[a:b] for a, b in zip(words.start[start].tolist(), words.end[end + WINDOW - 2].tolist(), strict=True)]
    about = np.column_stack([ids[doc], marks[doc], start - words.first[doc], end - start])
    cut = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]])) if len(bucket) else np.zeros(1, int)
    for a, b in zip(cut[:-1].tolist(), cut[1:].tolist(), strict=True):
        rows.append((int(bucket[a]), superkmers.packed(*about[a:b].T), zstandard.compress(b"\n".join(strings[a:b]), 1)))
    return pd.DataFrame(rows, columns=["bucket", "about", "words"])


def _settle(group: pd.DataFrame) -> pd.DataFrame:
    """Runs of windows in one bucket that an earlier document has."""
    sent = group["words"].notna()
    known = [superkmers.unpacked(a, 4) for a in group["about"][~sent]]
    found = []
    if sent.any():
        about = np.concatenate([superkmers.unpacked(a, 4) for a in group["about"][sent]])
        hashes = split_words([zstandard.decompress(w) for w in group["words"][sent]]).hash
        first = np.cumsum(about[:, 3] + WINDOW - 1) - about[:, 3] - WINDOW + 1
        item = np.repeat(np.arange(len(about)), about[:, 3])
        offset = np.arange(len(item)) - np.repeat(np.cumsum(about[:, 3]) - about[:, 3], about[:, 3])
        later = later_copies(sequences(hashes, WINDOW)[first[item] + offset], about[item, 0])
        start, end = superkmers.runs(later, item)
        found = [np.column_stack([about[item[start], 0], about[item[start], 1], about[item[start], 2] + offset[start], end - start])]
    return superkmers.by_document(*np.concatenate([*known, *found]).T)


def find_repeats(docs: DataFrame) -> DataFrame:
    """Runs of windows that an earlier document has, as ``id``, ``mark`` and ``runs``.

    ``docs`` has the columns of ``superkmers.keyed``.
    """
    buckets, frequent = superkmers.bucket_count(docs), superkmers.frequent_parts(docs, _minimisers)

    def ship(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("bucket", pa.int64()), ("about", pa.binary()), ("words", pa.binary())])
        for piece in pieces(batches):
            yield pa.RecordBatch.from_pandas(_ship(piece, frequent, buckets), schema, preserve_index=False)

    return (
        docs.mapInArrow(ship, "bucket bigint, about binary, words binary")
        .groupBy("bucket")
        .applyInPandas(_settle, "id bigint, mark bigint, runs binary")
    )


def without_runs(text: bytes, removed: list[bytes] | None) -> tuple[int, int, bytes]:
    """How many words a text has and loses, and the others, joined by one space."""
    words = text.split()
    gone = superkmers.removed_flags(removed, len(words), WINDOW)
    kept = [w for w, g in zip(words, gone.tolist(), strict=True) if not g] if gone.any() else words
    return len(words), int(gone.sum()), b" ".join(kept)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept`` of every document.

    A word is removed if 13 consecutive words around it also start in a document with a
    smaller id. ``kept`` holds the other words, joined by one space. A null id comes
    before all others; rows with equal ids don't remove words from each other. A null
    text counts as empty, and other columns are ignored.
    """
    docs = superkmers.keyed(docs)

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for data, removed in zip(batch["packed"], batch["removed"], strict=True):
                n_words, n_removed, kept = without_runs(zstandard.decompress(data), removed)
                rows.append((n_words, n_removed, hashlib.sha256(kept).hexdigest(), kept.decode()))
            out = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256", "kept"])
            out.insert(0, "id", batch["id"].to_numpy())
            yield out

    fields = "id bigint, n_words bigint, n_removed bigint, kept_sha256 string, kept string"
    result = superkmers.with_removals(docs, find_repeats(docs)).select("id", "packed", "removed").mapInPandas(keep, fields)
    return result.select(F.when(F.col("id") != F.lit(superkmers.NO_ID), F.col("id")).alias("doc_id"), "n_words", "n_removed", "kept_sha256", "kept")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the words that ``remove_repeats`` keeps as the text of every document
    that loses some. Other texts and all other columns stay as they are; a document of
    which nothing is left goes.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, removed: pd.Series) -> pd.Series:
        both = zip(texts, removed, strict=True)
        return pd.Series([None if r is None else without_runs(t.encode(), r)[2].decode() for t, r in both], dtype=object)

    found = superkmers.merged(find_repeats(superkmers.keyed(docs)))
    rows = docs.select(F.struct(*docs.columns).alias("row"), *superkmers.keys()).join(found, ["id", "mark"], "left")
    rows = rows.select("row", cut("row.text", "removed").alias("kept")).where("kept IS NULL OR kept != ''")
    return rows.select(*[F.coalesce("kept", "row.text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``remove_repeats`` over the whole documents table, without the kept texts."""
    return remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("kept")
