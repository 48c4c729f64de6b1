"""SimHash fingerprints of documents, in DataFrame functions only.

A term is a word with its successor, and weighs as much as it occurs. Every
occurrence votes on each of the fingerprint's bits with the sign of its hash bit;
the majority sets the bit. The share of equal bits of two fingerprints falls from 1
for equal texts to about one half for texts without common terms.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewpulse.session import compile_wide_stages, ensure_checkpoint_dir

WORDS = 4  # 64-bit words of a fingerprint
SPACES = "[\\x20\\x09-\\x0D]+"
LANES = (1 << 32) | 1  # the lowest bit of two 32-bit vote counters
COLUMNS = 64 * WORDS  # room for 32 columns of counters a word, and for the keys
DOCS_PER_GROUP = 1024


def _terms(text: Column) -> Column:
    words = F.split(text, SPACES)
    return F.arrays_zip(words.alias("word"), F.slice(words, F.lit(2), F.size(words)).alias("after"))


def _majority(lanes: list[Column], votes: Column) -> Column:
    """The 64 bits whose counters hold more than half of the votes, as a long."""
    bits = []
    for i, lane in enumerate(lanes):
        for shift, count in ((i, lane.bitwiseAND(F.lit(0xFFFFFFFF))), (i + 32, F.shiftrightunsigned(lane, 32))):
            bits.append(F.when(count * 2 > votes, F.shiftleft(F.lit(1).cast("long"), shift)).otherwise(F.lit(0).cast("long")))
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint`` (an array of four longs) of every row's whole text.

    ``keys`` must identify a row. A null text counts as empty; every empty text has
    the same fingerprint. Votes are added up inside the task that reads a text, so
    only the counters of each row are shuffled.
    """
    compile_wide_stages(texts.sparkSession, COLUMNS)
    hashed = texts.select(*keys, F.explode(_terms(F.coalesce(F.col(text), F.lit("")))).alias("term")).select(
        *keys, *[F.xxhash64("term.*", F.lit(k)).alias(f"h{k}") for k in range(WORDS)]
    )
    sums = [
        F.sum(F.shiftrightunsigned(f"h{k}", i).bitwiseAND(F.lit(LANES))).alias(f"s{k}_{i}")
        for k in range(WORDS)
        for i in range(32)
    ]
    votes = hashed.groupBy(*keys).agg(F.count("*").alias("votes"), *sums)
    words = [_majority([F.col(f"s{k}_{i}") for i in range(32)], F.col("votes")) for k in range(WORDS)]
    return votes.select(*keys, F.array(*words).alias("fingerprint"))


def distance(a: Column, b: Column) -> Column:
    """Number of differing bits of two fingerprints."""
    return reduce(add, [F.bit_count(a[k].bitwiseXOR(b[k])) for k in range(WORDS)])


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints, 0 to 1."""
    return 1 - distance(a, b) / F.lit(64.0 * WORDS)


def as_text(fingerprint: Column) -> Column:
    """64 hexadecimal digits."""
    return F.concat(*[F.lpad(F.lower(F.hex(fingerprint[k])), 16, "0") for k in range(WORDS)])


def within_radius(prints: DataFrame, radius: int, key: str = "doc_id", free: int = 2) -> tuple[DataFrame, DataFrame]:
    """All pairs of different fingerprints that differ in at most ``radius`` bits.

    Returns ``classes`` (``key``, ``class_id``: the smallest key with the same
    fingerprint) and ``links`` (``a`` < ``b``, ``distance``) between classes. The
    bits are cut into ``radius + free`` blocks. Two fingerprints within the radius
    agree on at least ``free`` whole blocks, so one table for each choice of
    ``free`` blocks, keyed by their bits, finds every pair. Rows without a
    fingerprint are in no class.
    """
    classes = prints.where(F.col("fingerprint").isNotNull()).groupBy("fingerprint").agg(F.min(key).alias("class_id"))
    bits = F.concat(*[F.lpad(F.conv(F.hex(F.col("fingerprint")[k]), 16, 2), 64, "0") for k in range(WORDS)])
    total, n = 64 * WORDS, radius + free
    edges = [total * i // n for i in range(n + 1)]
    blocks = [F.substring("bits", edges[i] + 1, edges[i + 1] - edges[i]) for i in range(n)]
    tables = [F.xxhash64(F.lit(t), *[blocks[i] for i in chosen]) for t, chosen in enumerate(combinations(range(n), free))]
    placed = classes.withColumn("bits", bits).select("class_id", "fingerprint", F.explode(F.array(*tables)).alias("block"))
    a, b = placed.alias("a"), placed.alias("b")
    apart = distance(F.col("a.fingerprint"), F.col("b.fingerprint"))
    links = (
        a.join(b, (F.col("a.block") == F.col("b.block")) & (F.col("a.class_id") < F.col("b.class_id")) & (apart <= radius))
        .select(F.col("a.class_id").alias("a"), F.col("b.class_id").alias("b"), apart.alias("distance"))
        .distinct()
    )
    members = prints.join(classes, "fingerprint").select(key, "class_id")
    return members, links


def with_following(docs: DataFrame) -> DataFrame:
    """Each document with the text of the next one in ascending ``doc_id``; the
    last is followed by the first.

    Returns ``part``, ``place`` (together they identify a row), ``next_part``,
    ``next_place``, ``doc_id``, ``text`` and ``next_text``. Documents are dealt to
    parts of about a thousand neighbours where ids lie closest, and fewer elsewhere; only the last document of a part looks
    for its successor in another part. A null id comes before all others, equal ids
    are ordered by text, and a null text counts as empty.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cuts, count = docs.agg(F.percentile_approx("doc_id", [i / 100 for i in range(101)]), F.count("doc_id")).first()
    gaps = [b - a for a, b in zip(cuts or [], (cuts or [])[1:], strict=False) if b > a]
    width = max(1, min(gaps, default=0) * 100 * DOCS_PER_GROUP // max(count, 1))
    parted = docs.withColumn("part", F.coalesce(F.floor(F.col("doc_id").cast("double") / width), F.lit(-(1 << 62))))
    order = Window.partitionBy("part").orderBy("doc_id", "text")
    placed = parted.select(
        "*", F.row_number().over(order).alias("place"), F.lead("text").over(order).alias("next_text")
    )
    heads = placed.where("place = 1").select("part", F.col("text").alias("head_text"))
    parts = parted.groupBy("part").agg(F.count("*").alias("size"))
    everything = Window.orderBy("part")
    following = parts.select(
        "part",
        F.coalesce(F.lead("part").over(everything), F.min("part").over(Window.partitionBy())).alias("next_part"),
    )
    inner = placed.where("next_text IS NOT NULL").withColumns({"next_part": F.col("part"), "next_place": F.col("place") + 1})
    ends = (
        placed.where("next_text IS NULL")
        .drop("next_text")
        .join(following, "part")
        .join(heads.withColumnRenamed("part", "next_part"), "next_part")
        .withColumnRenamed("head_text", "next_text")
        .withColumn("next_place", F.lit(1))
    )
    return inner.unionByName(ends)


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited form of it, with their likeness.

    In the edited form the last half of the characters is replaced by as many first
    characters of the next document. ``near_edited`` is the likeness to the edited
    form, ``near_next`` that to the next document. One row per row of ``docs``;
    other columns than ``doc_id`` and ``text`` are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    half = F.floor(F.length("text") / 2).cast("int")
    pairs = with_following(docs).withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    )
    about = F.struct(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "next_part", "next_place"
    )
    both = pairs.select(
        "part",
        "place",
        F.inline(
            F.array(
                F.struct(F.lit(False).alias("is_edited"), F.col("text").alias("content"), about.alias("about")),
                F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("content"), about.alias("about")),
            )
        ),
    )
    keys = ["part", "place", "about", "is_edited"]
    prints = (
        fingerprints(both, keys, "content")
        .groupBy("part", "place")
        .agg(
            F.first("about").alias("about"),
            F.max(F.when(~F.col("is_edited"), F.col("fingerprint"))).alias("own"),
            F.max(F.when(F.col("is_edited"), F.col("fingerprint"))).alias("edited"),
        )
        .select("part", "place", "about.*", "own", "edited")
        .checkpoint()
    )
    following = prints.select(F.col("part").alias("next_part"), F.col("place").alias("next_place"), F.col("own").alias("next"))
    return prints.join(following, ["next_part", "next_place"]).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``edited_fingerprints`` of the whole documents table."""
    return edited_fingerprints(spark.read.parquet(f"{tables_dir}/documents.parquet"))
