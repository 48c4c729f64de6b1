"""Readers for the stored tables and the operational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewpulse.schemas import REQUIRED, SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored Parquet table under ``root`` with its declared schema.

    Declaring the schema skips inference and makes a mismatched file fail loudly;
    the scan still prunes columns and pushes filters down.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def register_views(spark: SparkSession, root: str, names: list[str] | None = None) -> list[str]:
    """Register stored tables as temporary views named after them, so they can be
    queried with ``spark.sql``; returns the names registered."""
    names = names or list(SCHEMAS)
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
    return names


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a database table in ``num_partitions`` parallel ranges of a numeric column.

    Each task issues its own range query, so the read scales with the executors
    instead of pulling the table through one connection.
    """
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )


def conform(df: DataFrame, name: str) -> DataFrame:
    """The columns of ``name`` in declared order; a missing or extra column or another
    type is refused."""
    declared = {f.name: f.dataType.simpleString() for f in StructType.fromDDL(SCHEMAS[name])}
    if sorted(df.dtypes) != sorted(declared.items()):
        wrong = sorted(set(df.dtypes) ^ set(declared.items()))
        raise ValueError(f"{name}: columns differ from the declared ones: {wrong}")
    return df.select(*declared)


def null_key_rows(df: DataFrame, name: str) -> DataFrame:
    """Rows that break the not-null rule of ``name``."""
    cols = REQUIRED.get(name, [])
    if not cols:
        return df.limit(0)
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.where(cond)
