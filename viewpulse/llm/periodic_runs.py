"""Finds stretches of words that repeat back to back, and keeps one period of each.

A run is a stretch of words with a smallest period: words that far apart are equal, and
neither neighbour continues it. Runs of ``EXPONENT`` periods or more, and of ``SHORTEST``
words or more, come from menus, refrains and loops of generated text.

A suffix automaton of the words has every prefix of the text as a path from a state to
the root. Going through the words in order, each path is recoloured with the end of its
prefix, as a link-cut tree does on access. A path segment of an earlier colour says where
its words ended last: if that is no further back than the segment is long, a square ends
here. Squares of one distance at consecutive words are a run. The segments lie as stacks
on heavy paths, since the tree doesn't change once the words are known.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.words import Words, encoded, pieces, sequences, split_words

EXPONENT = 4
SHORTEST = 6
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def likely_stretches(words: Words) -> list[tuple[int, int]]:
    """Disjoint stretches of words, each in one text, that hold every run whole.

    In a run of period ``q``, three words that start ``q`` or more after its start also
    started at most ``q`` before. There are ``3 * q - 2`` such places in a row, or three
    if ``q`` is one. So only places stay whose distance to the last equal three words is
    at most a third of the stretch that they are in, which is looked at again as
    stretches get shorter.
    """
    text = words.text_of()
    keys = sequences(words.hash, 3)
    keys += text[: len(keys)].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keys, kind="stable")
    again = keys[order[1:]] == keys[order[:-1]]
    at, before = order[1:][again], order[:-1][again]
    inside = (text[at] == text[at + 2]) & (text[at] == text[before])
    at, before = at[inside], before[inside]
    order = np.argsort(at)
    at, distance = at[order], (at - before)[order]
    while True:
        first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        length = np.diff(np.append(first, len(at)))
        reach = (length + 2) // (EXPONENT - 1)
        near = (distance <= np.repeat(reach, length)) & np.repeat(length >= SHORTEST - 3, length)
        if near.all():
            break
        at, distance = at[near], distance[near]
    start = np.maximum(at[first] - reach, words.first[text[at[first]]])
    stretches: list[tuple[int, int]] = []
    for a, b in zip(start.tolist(), (at[first] + length + 2).tolist(), strict=True):
        while stretches and a < stretches[-1][1]:
            other = stretches.pop()
            a, b = min(a, other[0]), max(b, other[1])
        stretches.append((a, b))
    return stretches


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Longest length and suffix link of every state, and the state of every prefix."""
    length, link, follow, prefix = [0], [-1], [{}], []
    last = 0
    for word in words:
        new = len(length)
        length.append(length[last] + 1)
        link.append(0)
        follow.append({})
        state = last
        while state >= 0 and word not in follow[state]:
            follow[state][word] = new
            state = link[state]
        if state >= 0:
            known = follow[state][word]
            if length[known] > length[state] + 1:
                split = len(length)
                length.append(length[state] + 1)
                link.append(link[known])
                follow.append(follow[known].copy())
                link[known] = split
                while state >= 0 and follow[state].get(word) == known:
                    follow[state][word] = split
                    state = link[state]
                known = split
            link[new] = known
        prefix.append(new)
        last = new
    return length, link, prefix


def heavy_heads(length: list[int], link: list[int]) -> list[int]:
    """The top state of the heavy path that each state of the link tree is on."""
    downward = sorted(range(1, len(length)), key=length.__getitem__)
    size, heavy = [1] * len(length), [0] * len(length)
    for state in reversed(downward):
        parent = link[state]
        size[parent] += size[state]
        if not heavy[parent] or size[state] > size[heavy[parent]]:
            heavy[parent] = state
    head = list(range(len(length)))
    for state in downward:
        if link[state] and heavy[link[state]] == state:
            head[state] = head[link[state]]
    return head


def squares(words: list[int]) -> Iterator[tuple[int, int]]:
    """The last word and the half length of every square whose half isn't itself a power."""
    length, link, prefix = suffix_automaton(words)
    head = heavy_heads(length, link)
    segments: list[list[tuple[int, int]]] = [[] for _ in length]  # (longest suffix, its last end), longest first
    for end, state in enumerate(prefix):
        while state > 0:
            top = head[state]
            path, longest = segments[top], length[state]
            while path:
                reach, before = path[-1]
                if end - before <= min(reach, longest):
                    yield end, end - before
                if reach > longest:
                    break
                path.pop()
            path.append((longest, end))
            state = link[top]


def runs(words: list[int]) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs, ordered by start, then period."""
    found, open_runs = [], {}  # period: its squares' first and last end

    def close(period: int) -> None:
        first, last = open_runs[period]
        size = last - first + 2 * period
        if size >= max(SHORTEST, EXPONENT * period):
            found.append((first - 2 * period + 1, size, period))

    for end, period in squares(words):
        first, last = open_runs.get(period, (end, end))
        if end - last > 1:
            close(period)
            first = end
        open_runs[period] = (first, end)
    for period in open_runs:
        close(period)
    return sorted(found, key=lambda r: (r[0], r[2]))


def runs_of_texts(texts: list[bytes]) -> dict[int, list[tuple[int, int, int]]]:
    """The runs of every text that has some."""
    words = split_words(texts)
    found: dict[int, list[tuple[int, int, int]]] = {}
    for a, b in likely_stretches(words):
        text = int(np.searchsorted(words.first, a, "right")) - 1
        shift = a - int(words.first[text])
        for start, size, period in runs(words.hash[a:b].tolist()):
            found.setdefault(text, []).append((start + shift, size, period))
    return found


def without_repeats(text: bytes, own: list[tuple[int, int, int]]) -> bytes:
    """The words that aren't in a run after its first period, joined by one space."""
    words = text.split()
    if own:
        change = np.zeros(len(words) + 1, np.int64)
        for start, size, period in own:
            change[start + period] += 1
            change[start + size] -= 1
        words = [w for w, gone in zip(words, np.cumsum(change).tolist(), strict=False) if not gone]
    return b" ".join(words)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every document.

    ``runs`` lists the start (a word's number, from 0), length and period of each run,
    by start and period. ``collapsed`` is the text without the words that a run repeats,
    joined by one space. A null or empty text has no runs and an empty ``collapsed``;
    repeated rows and null ids are handled as any other, and other columns are ignored.
    Texts don't leave the task that reads them.
    """
    kind = dict(docs.dtypes)["doc_id"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            texts = encoded(piece["text"])
            found = runs_of_texts(texts)
            rows = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in found.get(i, ())] for i in range(len(texts))]
            kept = [without_repeats(t, found.get(i, [])) for i, t in enumerate(texts)]
            columns = [piece["doc_id"], pa.array(rows, pa.list_(RUN)), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    run = "struct<start: bigint, length: bigint, period: bigint>"
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, runs array<{run}>, collapsed string")


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest run (ties: the first, then the
    smallest period) with its exponent in thousandths, and hashes of all runs and of the
    collapsed text. A document without runs has nulls for the longest one."""
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    order = lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))
    longest = F.array_max(F.transform("runs", order))
    rows = collapse_runs(docs).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        longest.alias("longest"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    return rows.select(
        "doc_id",
        "n_runs",
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
