"""Super-k-mers: consecutive windows that share a minimiser, cut from long sequences.

The minimiser of a window is its part with the smallest hash. Equal windows have equal
minimisers, so windows can be compared bucket by bucket, and neighbours that share one
travel together as one string. Parts that are frequent in the corpus come last in the
order, so that no bucket gathers a large share of it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.llm import worker_memory

PLACE = np.uint64((1 << 24) - 1)  # bits that hold a position, so that the leftmost of equal parts wins
FREQUENT = 10_000  # most parts that are put last
SHARE = 20_000  # a part is frequent from this fraction of a task's minimisers on
BUCKET_BYTES = 2 << 20  # text for each bucket
NO_ID = -(1 << 63)  # stands for a null id, which so comes before all others


def minimisers(parts: np.ndarray, span: int, frequent: np.ndarray) -> np.ndarray:
    """The position of the smallest of every ``span`` consecutive parts.

    Parts are handled in blocks that overlap, so that a position in a block fits ``PLACE``.
    """
    size = int(PLACE) + 1
    starts = range(0, max(1, len(parts) - span + 1), size - span + 1)
    return np.concatenate([_block_minimisers(parts[at : at + size], span, frequent) + at for at in starts])


def _block_minimisers(parts: np.ndarray, span: int, frequent: np.ndarray) -> np.ndarray:
    late = np.zeros(len(parts), bool)
    if len(frequent):
        late = frequent[np.minimum(np.searchsorted(frequent, parts), len(frequent) - 1)] == parts
    key = (parts >> np.uint64(1)) | (late.astype(np.uint64) << np.uint64(63))
    key = (key & ~PLACE) | np.arange(len(parts), dtype=np.uint64)
    done = 1
    while done < span:
        step = min(done, span - done)
        key = np.minimum(key[: len(key) - step], key[step:])
        done += step
    return (key & PLACE).astype(np.int64)


def runs(flags: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the longest runs of set flags with one label."""
    edge = np.concatenate([[True], (flags[1:] != flags[:-1]) | (label[1:] != label[:-1]), [True]])
    at = np.flatnonzero(edge)
    start, end = at[:-1], at[1:]
    return start[flags[start]], end[flags[start]]


def keyed(docs: DataFrame) -> DataFrame:
    """The text, null as empty, and the ``keys`` of every document."""
    return docs.select(*keys(), F.coalesce("text", F.lit("")).alias("text"))


def keys() -> list[Column]:
    """``id`` and ``mark`` (a hash of the text) tell documents apart, also repeated ids."""
    text = F.coalesce("text", F.lit(""))
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64(text).alias("mark")]


def frequent_parts(
    docs: DataFrame,
    parts_of: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    most: int = FREQUENT,
    least: int | None = None,
) -> np.ndarray:
    """Sorted hashes of the most frequent parts of the corpus, at most ``most``.

    A part that is frequent in the corpus is so in some piece of text. Each task reports
    those that a piece has ``least`` times, or else at most ``SHARE`` for each piece, and
    the greatest sums are kept.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_memory.forget()
        for found in parts_of(batches):
            found = np.sort(found)
            at = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])) if len(found) else found.astype(int)
            n = np.diff(np.append(at, len(found)))
            often = n >= (least or max(8, len(found) // SHARE))
            yield pa.RecordBatch.from_arrays([pa.array(found[at][often].view(np.int64)), pa.array(n[often])], ["part", "n"])

    counted = docs.select("text").mapInArrow(count, "part bigint, n bigint").groupBy("part").agg(F.sum("n").alias("n"))
    rows = counted.orderBy(F.desc("n"), "part").limit(most).toArrow()
    return np.sort(rows["part"].to_numpy().view(np.uint64))


def packed(*arrays: np.ndarray) -> bytes:
    return zstandard.compress(np.column_stack(arrays).astype(np.int64).tobytes(), 1)


def unpacked(data: bytes, width: int) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.int64).reshape(-1, width)


def bucket_count(docs: DataFrame) -> int:
    """Buckets of a bounded size for all text."""
    return (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES + 1


def with_removals(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Documents (``id``, ``packed``: their compressed text) with ``removed``, the packed
    (start, length) runs found in them, null for none.

    The text is compressed before it is shuffled.
    """

    def squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            texts = [press.compress(t) for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["mark"], pa.array(texts, pa.binary())], ["id", "mark", "packed"])

    return docs.mapInArrow(squeeze, "id bigint, mark bigint, packed binary").join(merged(found), ["id", "mark"], "left")


def merged(found: DataFrame) -> DataFrame:
    """All runs found in a document, as one list ``removed``."""
    return found.groupBy("id", "mark").agg(F.collect_list("runs").alias("removed"))


def removed_flags(lists: list[bytes] | None, size: int, window: int) -> np.ndarray:
    """Which units are covered by a window that starts in one of the runs."""
    change = np.zeros(size + 1, np.int64)
    for data in lists if lists is not None else ():
        start, length = np.frombuffer(data, np.int64).reshape(-1, 2).T
        np.add.at(change, start, 1)
        np.add.at(change, start + length + window - 1, -1)
    return np.cumsum(change[:-1]) > 0


def by_document(ids: np.ndarray, marks: np.ndarray, start: np.ndarray, length: np.ndarray) -> pd.DataFrame:
    """One row for each document with its (start, length) runs as bytes."""
    order = np.lexsort([start, marks, ids])
    ids, marks, pairs = ids[order], marks[order], np.column_stack([start, length]).astype(np.int64)[order]
    cut = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (marks[1:] != marks[:-1])])) if len(ids) else ids
    ends = np.append(cut[1:], len(ids))
    return pd.DataFrame(
        {"id": ids[cut], "mark": marks[cut], "runs": [pairs[a:b].tobytes() for a, b in zip(cut.tolist(), ends.tolist(), strict=False)]}
    )
