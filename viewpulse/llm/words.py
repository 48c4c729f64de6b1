"""Words of whole texts as numpy arrays, hashed in bulk inside Spark tasks.

A word is a longest run of bytes other than space and the control characters 9 to
13. Word hashes are 64-bit; a sequence of words is compared by a 64-bit hash of its
word hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK = 2 << 20  # bytes of text handled together; one longer text is handled alone
BLOCK = 1 << 18  # bytes hashed together, so that 64-bit copies of the text stay small
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_MARK = np.zeros(256, bool)
_IS_MARK[[i for i in range(33, 127) if not chr(i).isalnum()]] = True
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(65, 91), *range(97, 123)]] = True


class Words(NamedTuple):
    data: np.ndarray  # the texts' bytes, each text followed by one space
    start: np.ndarray  # first byte of every word
    end: np.ndarray  # the byte after every word
    first: np.ndarray  # each text's first word; one more entry for the end
    hash: np.ndarray

    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = CHUNK) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a piece holds at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = size[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(size, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def encoded(column: pa.Array) -> list[bytes]:
    """UTF-8 of every text; a null text is empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits (in place)."""
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@lru_cache(maxsize=2)
def powers(n: int, base: int) -> np.ndarray:
    """The first ``n`` powers of ``base``; shared, so not to be changed."""
    p = np.full(n, base, np.uint64)
    p[:1] = 1
    return np.multiply.accumulate(p)


def split_words(texts: list[bytes], lower: bool = False, trim: bool = False, apart: bool = False) -> Words:
    """The words of ``texts``; ``lower`` takes A to Z as lower case, ``trim`` takes
    ASCII punctuation off the ends of words and drops words of nothing else. ``apart``
    cuts words between ASCII letters and punctuation, but not after an apostrophe."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    if lower:
        data = _LOWER[data]
    space = _IS_SPACE[data]
    edge = np.flatnonzero(np.diff(space, prepend=True))
    start, end = edge[::2], edge[1::2]
    if apart:
        letter, mark = _IS_LETTER[data], _IS_MARK[data]
        cut = np.flatnonzero((letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:] & (data[:-1] != ord("'")))) + 1
        start, end = np.sort(np.concatenate([start, cut])), np.sort(np.concatenate([end, cut]))
    if trim:
        lead, trail = ((start < end) & _IS_MARK[data[start]]), ((start < end) & _IS_MARK[data[end - 1]])
        while lead.any() or trail.any():
            start, end = start + lead, end - trail
            end = np.maximum(start, end)
            lead, trail = ((start < end) & _IS_MARK[data[start]]), ((start < end) & _IS_MARK[data[end - 1]])
        start, end = start[start < end], end[start < end]
    after = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts)))
    first = np.concatenate([[0], np.searchsorted(start, after)]).astype(np.int64)
    return Words(data, start, end, first, _hashes(data, start, end))


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of every word: its bytes as digits, counted from the word's own first byte."""
    found, at = np.empty(len(start), np.uint64), 0
    up, down = powers(BLOCK, BASE), powers(BLOCK, INVERSE)
    while at < len(start):
        begin = start[at]
        stop = max(at + 1, int(np.searchsorted(end, begin + BLOCK, "right")))
        size = int(end[stop - 1] - begin)
        if size > len(up):  # a single word
            up, down = powers(size, BASE), powers(size, INVERSE)
        sums = digit_sums(data[begin : begin + size], up)
        low, high = start[at:stop] - begin, end[at:stop] - begin
        found[at:stop] = (sums[high] - sums[low]) * down[low]
        at = stop
    return mix(found)


def digit_sums(data: np.ndarray, up: np.ndarray) -> np.ndarray:
    """Running sums of the bytes as digits, from 0 on."""
    digits = data.astype(np.uint64)
    digits += np.uint64(1)
    digits *= up[: len(data)]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(digits, out=sums[1:])
    return sums


def sequences(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive words; the last ``n - 1`` have none."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out *= np.uint64(BASE)
        out += hashes[i : i + count]
    return mix(out)


def shingle_sets(words: Words, n: int) -> list[np.ndarray]:
    """Each text's sorted distinct hashes of ``n`` consecutive words. A text with
    fewer words has one for its whole sequence; one without words has none."""
    hashes, first, sets = sequences(words.hash, n), words.first, []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a > n:
            own = np.sort(hashes[a : b - n + 1])
            own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        else:
            own = sequences(words.hash[a:b], b - a) if b > a else np.zeros(0, np.uint64)
        sets.append(own)
    return sets
