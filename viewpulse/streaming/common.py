"""Stream sources, run helpers and batch-keyed output folders.

Every streaming job here writes through ``foreachBatch``. Output of micro-batch n
goes to a folder named after n and is written with overwrite, so when Spark
replays a batch after a failure it replaces exactly its own earlier output: the
sinks are idempotent and, with the query checkpoint, effectively exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from viewpulse.schemas import SCHEMAS
from viewpulse.sources import sinks
from viewpulse.sources.tables import table_path

_BATCH = "batch"


def _is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = sinks._fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_table(
    spark: SparkSession, tables: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stored table read as a file stream with its declared schema. A table
    stored as a folder is streamed file by file; a table stored as one file is
    picked out of its parent folder by name."""
    path = table_path(tables, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables)


def run_available(stream_writer, checkpoint: str) -> StreamingQuery:
    """Process everything available now in one or more batches, then stop; a rerun
    with the same checkpoint resumes where the last run stopped. A new query's state
    has as many partitions as the session's shuffles, and keeps that number."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{_BATCH}={batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows under its own folder, replacing a replay's."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The rows of all batch folders of ``root``; empty when none exist."""
    if not sinks.path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(root)
