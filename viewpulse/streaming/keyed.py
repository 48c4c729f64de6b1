"""Tables that micro-batches keep up to date.

``KeyedTable`` has one row for each key. A batch writes only the rows it changes; every
``MERGE_EVERY`` batches these are merged into the whole table, so a read costs about one
table however long a stream has run. ``ReplacedTable`` is a small table that every batch
writes anew.

A batch that is run again after a failure starts from what came before it and replaces its
own output. Files that a merge has made superfluous are removed one merge later, when no
batch can need them any more, and only if this run wrote them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewpulse.operators.latest import latest_per_key
from viewpulse.sources import sinks

MERGE_EVERY = 20
BATCH = "batch"


class KeyedTable:
    """Per key the row that is greatest in ``order``, and of equal ones that of the latest
    batch. Without an order, each batch's rows replace earlier ones."""

    def __init__(self, root: str, schema: str, keys: Sequence[str], order: Sequence[str] = ()):
        self.schema, self.keys, self.order = f"{schema}, {BATCH} BIGINT", list(keys), [*order, BATCH]
        self.changes, self.merged = f"{root}/changes", f"{root}/merged"
        self.current: list[str] = []  # folders of this run that reads still use
        self.outdated: list[str] = []

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store a batch's rows, at most one for each key."""
        spark = rows.sparkSession
        numbered = rows.withColumn(BATCH, F.lit(batch_id).cast("bigint")).select(*self._columns())
        self.current.append(sinks.write_version(numbered, self.changes, batch_id))
        base = sinks.latest_version(spark, self.merged, before=batch_id)
        if len(self._changes_after(spark, base, batch_id + 1)) < MERGE_EVERY:
            return
        whole = sinks.write_version(self._newest(spark, base, batch_id + 1), self.merged, batch_id)
        for path in self.outdated:
            sinks.delete(spark, path)
        self.outdated, self.current = self.current, [whole]

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The table, or what it was before a batch."""
        return self._newest(spark, sinks.latest_version(spark, self.merged, before), before).drop(BATCH)

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()

    def _changes_after(self, spark: SparkSession, base: int | None, before: int | None) -> list[str]:
        first = 0 if base is None else base + 1
        return sinks.committed_versions(spark, self.changes, first, before)

    def _newest(self, spark: SparkSession, base: int | None, before: int | None) -> DataFrame:
        changes = self._changes_after(spark, base, before)
        whole = [] if base is None else [sinks.version_path(self.merged, base)]
        if not whole and not changes:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(self.schema).parquet(*whole, *changes)
        if len(whole) + len(changes) == 1:
            return rows
        values = [c for c in self._columns() if c not in self.keys]
        return latest_per_key(rows, self.keys, self.order, values).select(*self._columns())


class ReplacedTable:
    """A small table of which every batch writes a new version."""

    def __init__(self, root: str, schema: str):
        self.root, self.schema = root, schema
        self.written: list[str] = []

    def write(self, rows: DataFrame, batch_id: int) -> None:
        path = sinks.write_version(rows, self.root, batch_id)
        self.written = [p for p in self.written if p != path] + [path]
        while len(self.written) > 2:
            sinks.delete(rows.sparkSession, self.written.pop(0))

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The newest version, or the newest that was written before a batch."""
        version = sinks.latest_version(spark, self.root, before)
        if version is None:
            return spark.createDataFrame([], self.schema)
        return sinks.read_version(spark, self.root, version, self.schema)
