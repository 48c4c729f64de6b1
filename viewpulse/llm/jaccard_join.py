"""Groups of documents linked by the Jaccard similarity of their word shingles.

Two sets that are similar enough share one of their first shingles in a common order,
their prefixes. Shingles that are frequent in the corpus come last, so that a passage which
many documents share doesn't make them candidates. Documents with equal sets are one from the start, and those with the
same size and prefix stand in the index once. Candidates are each entry with the least
one that shares a shingle. What those links connect is one group from then on, and only
entries of different groups are compared further, then expanded into their members.
Sizes and a lower bound of the difference of two sets filter the pairs before their
texts decide.
"""

from __future__ import annotations

import hashlib
import operator
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm import superkmers
from viewpulse.llm.components import components
from viewpulse.llm.words import encoded, pieces, shingle_sets, split_words
from viewpulse.session import ensure_checkpoint_dir, limit_python_batches, run_folder
from viewpulse.sources import sinks

WORDS = 4
PERCENT = 85
FREQUENT = 200_000  # most shingles that are put last
REPEATED = 3  # documents among those counted together that make a shingle frequent
COUNTED = 1_000_000  # shingles counted together
PARTS = 16  # tasks that share the copies of one text
SKETCH = 512  # bits of the difference sketch, more for documents with more shingles
SCHEMA = pa.schema(
    [
        ("id", pa.int64()),
        ("n", pa.int64()),
        ("content", pa.binary()),
        ("sketch", pa.list_(pa.int64())),
        ("short", pa.list_(pa.int64())),
        ("first", pa.list_(pa.int64())),
        ("packed", pa.binary()),
    ]
)


def first_shingles(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """The shingles of which a similar set must hold one: the least ones, frequent ones last."""
    count = len(shingles) - -(-percent * len(shingles) // 100) + 1 if len(shingles) else 0
    if len(frequent) and count:
        late = frequent[np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)] == shingles
        shingles = np.concatenate([shingles[~late], shingles[late]])
    return shingles[:count]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Parities of the numbers of shingles in as many classes, rounded up to a power of
    two, as there are shingles. Two sketches of one length differ in at most as many bits
    as their sets do in shingles."""
    bits = max(SKETCH, 1 << (len(shingles) - 1).bit_length())
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def shortened(bits: np.ndarray) -> np.ndarray:
    """A sketch folded to ``SKETCH`` bits; two of them differ in no more bits than before."""
    return np.bitwise_xor.reduce(bits.reshape(-1, SKETCH // 64))


def _shingles(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[np.ndarray]:
    """The shingles of all documents, ``COUNTED`` or a few more at a time."""
    found, n = [], 0
    for piece in pieces(batches):
        found.append(np.concatenate(shingle_sets(split_words(encoded(piece["text"]), lower=True), words)))
        n += len(found[-1])
        if n >= COUNTED:
            yield np.concatenate(found)
            found, n = [], 0
    if found:
        yield np.concatenate(found)


def described(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Size, content hash, sketch, first shingles and compressed text of every document."""
    frequent = superkmers.frequent_parts(docs, lambda batches: _shingles(batches, words), FREQUENT, REPEATED)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=1)
        for piece in pieces(batches):
            texts = encoded(piece["text"])
            sets = shingle_sets(split_words(texts, lower=True), words)
            sketches = [sketch(s) for s in sets]
            columns = [
                piece["id"],
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array(sketches, pa.list_(pa.int64())),
                pa.array(map(shortened, sketches), pa.list_(pa.int64())),
                pa.array([first_shingles(s, frequent, percent).view(np.int64) for s in sets], pa.list_(pa.int64())),
                pa.array([press.compress(t) for t in texts], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=SCHEMA)

    fields = "id bigint, n bigint, content binary, sketch array<bigint>, short array<bigint>, first array<bigint>, packed binary"
    return docs.select("id", "text").mapInArrow(describe, fields)


def _similar_sizes(a: Column, b: Column, percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _differences(a: Column, b: Column) -> Column:
    """In how many bits two sketches differ. One of twice the other's length is folded;
    still longer ones aren't compared and give 0."""
    xor = lambda x, y: x.bitwiseXOR(y)
    length = F.least(F.size(a), F.size(b))
    folded = lambda s: F.zip_with(F.slice(s, 1, length), F.slice(s, length + 1, length), xor)
    a, b, longest = *(F.when(F.size(s) == length, s).otherwise(folded(s)) for s in (a, b)), F.greatest(F.size(a), F.size(b))
    count = F.aggregate(F.zip_with(a, b, xor), F.lit(0), lambda total, x: total + F.bit_count(x))
    return F.when(longest <= 2 * length, count).otherwise(0)


def _may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether sizes and short sketches of two rows leave it open that their sets are similar."""
    differ = [F.bit_count(F.get(F.col(f"{a}.short"), i).bitwiseXOR(F.get(F.col(f"{b}.short"), i))) for i in range(SKETCH // 64)]
    n = F.col(f"{a}.n"), F.col(f"{b}.n")
    return _similar_sizes(*n, percent) & (reduce(operator.add, differ) * (100 + percent) <= (n[0] + n[1]) * (100 - percent))


def verified(pairs: DataFrame, table: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar enough.

    Pairs that sizes and sketches leave are written first, so that Spark knows how many
    there are when it joins them with the texts; only texts of such pairs are shuffled.
    """
    outline = lambda s: table.select(F.col("id").alias(s), F.col("n").alias(f"n{s}"), F.col("sketch").alias(f"sketch{s}"))
    # sets with x shingles in common differ in na + nb - 2x; similar ones have x >= p (na + nb) / (100 + p)
    possible = _differences(F.col("sketcha"), F.col("sketchb")) * (100 + percent) <= (F.col("na") + F.col("nb")) * (100 - percent)
    likely = pairs.join(outline("a"), "a").join(outline("b"), "b").where(_similar_sizes(F.col("na"), F.col("nb"), percent)).where(possible)
    folder = run_folder(table.sparkSession, "similar_pairs")
    likely.select("a", "b").write.parquet(folder)
    likely = table.sparkSession.read.parquet(folder)
    used = table.join(likely.select(F.explode(F.array("a", "b")).alias("id")), "id", "left_semi")
    texts = lambda s: used.select(F.col("id").alias(s), F.col("packed").alias(f"packed{s}"))

    def decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sets: dict[int, np.ndarray] = {}
        for batch in batches:
            keep = []
            for a, b, one, two in zip(batch["a"], batch["b"], batch["packeda"], batch["packedb"], strict=True):
                if len(sets) > 1000:
                    sets = {}
                for node, data in ((a, one), (b, two)):
                    if node not in sets:
                        sets[node] = shingle_sets(split_words([zstandard.decompress(data)], lower=True), words)[0]
                both = np.sort(np.concatenate([sets[a], sets[b]]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.loc[keep, ["a", "b"]]

    return likely.join(texts("a"), "a").join(texts("b"), "b").mapInPandas(decide, "a bigint, b bigint")


def across_groups(docs: DataFrame, shared: DataFrame, grouped: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents in different groups that share a first shingle.

    Documents of one group with the same size and first shingles, hence the same
    ``leader``, and the same short sketch are one cell. ``shared`` has the shingles that a
    leader has in common with another one. Cells are compared by size and sketch where
    they meet; only those that may be similar leave as pairs and expand into their members.
    What several joins use is checkpointed: planned as one query, they take hundreds of
    megabytes in Spark's driver, however small the tables are.
    """
    same = ["leader", "group", "short"]
    placed = docs.join(grouped, docs["id"] == grouped["node"], "left").withColumn("group", F.coalesce("component", "id"))
    placed = placed.select("id", "n", *same).checkpoint()
    cells = placed.groupBy(*same).agg(F.min("id").alias("cell"), F.first("n").alias("n")).checkpoint()
    index = cells.join(shared.select(F.col("id").alias("leader"), "shingle"), "leader")
    mixed = index.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    open_index = index.join(mixed.select("shingle"), "shingle")
    apart = (F.col("a.group") < F.col("b.group")) & _may_be_similar("a", "b", percent)
    ends = [F.col("a.cell").alias("cell_a"), F.col("b.cell").alias("cell_b")]
    a, b = open_index.alias("a"), open_index.alias("b")
    pairs = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & apart).select(*ends)
    a, b = cells.alias("a"), cells.alias("b")
    pairs = pairs.unionByName(a.join(b, (F.col("a.leader") == F.col("b.leader")) & apart).select(*ends)).distinct().checkpoint()
    members = placed.join(cells.select(*same, "cell"), same).select("cell", "id")
    for side in "ab":
        pairs = pairs.join(members.select(F.col("cell").alias(f"cell_{side}"), F.col("id").alias(side)), f"cell_{side}")
    return pairs.select("a", "b")


def similar_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked if the shingles they share are at least ``percent`` of those
    they have together. ``component_id`` is the smallest id that links lead to. Case
    of A to Z doesn't count. A document with fewer words than a shingle has its whole
    sequence as one; one without words, or a null text, is linked with nothing. Rows
    with equal ids are compared by their own texts; a null id comes before all others. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    limit_python_batches(spark)
    folder = run_folder(spark, "similar_groups")
    described(superkmers.keyed(docs), words, percent).write.parquet(folder)
    table = spark.read.parquet(folder).withColumn("prefix", F.xxhash64("n", "first"))
    contents = table.where("n > 0").groupBy("content").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    alone = table.join(contents.select("content", F.col("node").alias("id")), ["content", "id"], "left_semi")
    same = alone.groupBy("prefix").agg(F.min("id").alias("leader"))
    members = alone.select("id", "n", "short", "prefix").join(same, "prefix")
    index = table.join(same.select(F.col("leader").alias("id")), "id", "left_semi").select("id", F.explode("first").alias("shingle"))
    least = index.groupBy("shingle").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    shared = index.join(least, "shingle").select("id", "shingle", "least").checkpoint()
    stars = shared.select(F.col("least").alias("a"), F.col("id").alias("b"))
    inside = members.select(F.col("leader").alias("a"), F.col("id").alias("b"))
    near = verified(stars.unionByName(inside).where("a != b").distinct(), table, words, percent)
    grouped = components(near)
    links = verified(across_groups(members.select("id", "n", "short", "leader"), shared, grouped, percent), table, words, percent)
    links = links.unionByName(grouped.select(F.col("node").alias("a"), F.col("component").alias("b")))
    final = components(links)
    copied = contents.where("copies > 1").select("content", "node", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    placed = table.select("id", "n", "content", F.pmod(F.hash("id"), F.lit(PARTS)).alias("part"))
    nodes = placed.join(copied, ["content", "part"], "left").withColumn("node", F.coalesce("node", "id"))
    result = nodes.join(final, "node", "left").select("id", "n", F.coalesce("component", "node").alias("component")).checkpoint()
    sinks.delete(spark, folder)
    return result.select(_id("id").alias("doc_id"), F.col("n").alias("n_shingles"), _id("component").alias("component_id"))


def _id(column: str) -> Column:
    return F.when(F.col(column) != F.lit(superkmers.NO_ID), F.col(column))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``similar_groups`` of the whole documents table."""
    return similar_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
