"""Cleans a corpus and packs it for training, in five stages.

Each stage takes the documents that the one before has kept, and writes what it keeps
as Parquet. The last one returns where every token goes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm import decontamination, jaccard_join, packing, substring_dedup, toxicity
from viewpulse.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents not predicted to be toxic."""
    scores = toxicity.score(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _without(docs, scores.where("predicted = 1").select("doc_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group that shares four fifths of its
    sequences of five words."""
    groups = jaccard_join.similar_groups(docs, words=5, percent=80)
    return _without(docs, groups.where("doc_id != component_id").select("doc_id"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have; other texts stay as they
    are, and a document of which nothing is left goes."""
    kept = substring_dedup.cut_repeats(docs)
    return kept.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars")) if "n_chars" in docs.columns else kept


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    found = decontamination.contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, found.select("doc_id"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequence and offset of every piece of a document."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rejected ids; rows without an id stay."""
    return docs.join(rejected.distinct(), "doc_id", "left_anti").select(*docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
