"""Mixes the sources of a corpus to target weights by systematic sampling.

A source's target is a share of all words; divided by the words it has, it is the number
of copies that each of its documents should have on average. These expected copies are
added up along the documents of a source, from a random start, and a document is taken
once for each whole number that the sum passes. Documents are lined up by their size, so
that those taken have the sizes of all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.operators.ranking import rank_in_groups

LIMIT = 3  # most copies of a document
WEIGHTS = 3  # sources weigh 1 to this number, in turn
SEED = 11


def with_targets(sources: DataFrame, limit: int = LIMIT) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``) with the words to take from each.

    All words are shared out by weight. A source whose share is above ``limit`` times its
    size stays at that, and what it can't take goes to the others by weight, until none is
    above. Each step sums the sources up in Spark; only three numbers come back.
    """
    exact = lambda column: F.col(column).cast("decimal(19,0)")
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    total, rest, weights = total or 0, total or 0, weights or 1
    while True:
        above = exact("source_size") * (limit * weights) < exact("weight") * rest
        capped = sources.agg(F.sum(F.when(above, F.col("source_size") * limit)), F.sum(F.when(~above, F.col("weight")))).first()
        left = total - (capped[0] or 0), capped[1] or 1
        if left == (rest, weights):
            break
        rest, weights = left
    share = F.col("weight") * F.lit(rest / weights)
    return sources.withColumn("target", F.when(above, (F.col("source_size") * limit).cast("double")).otherwise(share))


def weighted_sources(sized: DataFrame, weights: int = WEIGHTS) -> DataFrame:
    """Every source with its words and a weight: 1 to ``weights`` in turn, in the order of
    their names' code points, null last."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = rank_in_groups(sizes, [], [F.col("source").asc_nulls_last()], rank_type="bigint")
    return ranked.select("source", "source_size", ((F.col("rank") - 1) % weights + 1).alias("weight"))


def copies(docs: DataFrame, limit: int = LIMIT, weights: int = WEIGHTS, seed: int = SEED) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``size`` (words of the text; null: 0), ``source_size``, ``target``
    (the words its source should give) and ``copies``, at most ``limit``. The same
    documents, limit, weights and seed give the same result, however they are partitioned.
    A null source is one of its own. Other columns are ignored.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    placed = rank_in_groups(docs.select("doc_id", "source", size.alias("size")), ["source"], [F.col("size"), F.col("doc_id")], rank_type="bigint")
    sources = with_targets(weighted_sources(placed, weights), limit).withColumnRenamed("source", "name")
    start = F.pmod(F.xxhash64(F.lit(seed), "name"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = sources.select("name", "source_size", "target", start.alias("start"), rate.alias("rate"))
    passed = lambda place: F.floor(F.col("start") + F.col("rate") * place)
    taken = F.least(passed(F.col("rank")) - passed(F.col("rank") - 1), F.lit(limit))
    joined = placed.join(sources, F.col("source").eqNullSafe(F.col("name")))
    return joined.select("doc_id", "size", "source_size", "target", taken.alias("copies"))


def mixed_documents(docs: DataFrame, limit: int = LIMIT, weights: int = WEIGHTS, seed: int = SEED) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it. Rows that repeat an id go
    by the copies of one of them."""
    often = copies(docs, limit, weights, seed).groupBy("doc_id").agg(F.max("copies").cast("int").alias("_copies"))
    often = often.where("_copies > 0").withColumnRenamed("doc_id", "_id")
    rows = docs.join(often, docs["doc_id"].eqNullSafe(F.col("_id")))
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from each document of the whole documents table."""
    rows = copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
