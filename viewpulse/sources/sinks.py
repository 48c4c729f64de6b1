"""Writers: single-file CSV reports, per-category files, JSON Lines and versioned tables.

File-system calls go through the Hadoop ``FileSystem`` of the session, so the same
code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

# CSV options that keep text exactly: no trimming on write, quotes and embedded
# newlines escaped so the file reads back with ``multiLine``.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst`` in one file-system rename; fails if ``dst`` exists."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if fs.exists(d):
        raise FileExistsError(dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder that the same run has made."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def write_csv(df: DataFrame, path: str) -> None:
    """Write a result of any size as CSV parts, each with a header."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def write_single_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[str | Column] = (),
    mode: str = "errorifexists",
) -> None:
    """Write a small result as one CSV part with a header.

    The result is moved to one partition after it is computed, so the stages that
    build it keep their parallelism; by default the write fails if ``path`` exists.
    """
    out = df.repartition(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    out.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a headed UTF-8 CSV whose text may hold commas, quotes and newlines.

    Without a schema every column is read as text, so dirty values can be checked
    before any cast.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv_by_category(df: DataFrame, path: str, order_by: Sequence[str | Column]) -> None:
    """One CSV file per category under ``path/category=<name>``.

    Each category's rows are brought to one task and sorted there, so every folder
    holds one sorted file; names with `/`, `&` or spaces are escaped in the folder
    name and read back unchanged. Meant for small per-category results such as a
    top-k report: a category's whole input goes to one task.
    """
    (
        df.repartition("category")
        .sortWithinPartitions("category", *order_by)
        .write.mode("errorifexists")
        .partitionBy("category")
        .options(**CSV_WRITE_OPTIONS)
        .csv(path)
    )


def append_json_lines(df: DataFrame, path: str) -> None:
    """Append records as JSON Lines (one object per line) to a folder."""
    df.write.mode("append").option("ignoreNullFields", "false").json(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def write_together(spark: SparkSession, outputs: dict[str, tuple[DataFrame, Sequence]], path: str) -> None:
    """Write several single-file CSV reports so that either all appear or none.

    Reports are written into a staging folder beside ``path`` that is moved into
    place with one rename after the last write succeeds, and removed if one fails.
    """
    if path_exists(spark, path):
        raise FileExistsError(path)
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex}"
    try:
        for name, (frame, order_by) in outputs.items():
            write_single_csv(frame, f"{staging}/{name}", order_by)
        rename(spark, staging, path)
    except Exception:
        delete(spark, staging)
        raise


# Versioned tables --------------------------------------------------------------
#
# A table that is replaced in place is stored as numbered versions
# ``<root>/v=<number>``; readers take the newest version whose write committed
# (it has a ``_SUCCESS`` marker). Writing version n again overwrites only version
# n, so a replayed batch or rerun job replaces its own output and nothing else.

_VERSION_PREFIX = "v="


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_VERSION_PREFIX}{version:012d}"


def _numbers(spark: SparkSession, root: str) -> list[int]:
    names = [n for n in child_dirs(spark, root) if n.startswith(_VERSION_PREFIX)]
    return sorted(int(n[len(_VERSION_PREFIX):]) for n in names)


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The newest committed version; older ones aren't looked at."""
    wanted = (v for v in reversed(_numbers(spark, root)) if before is None or v < before)
    return next((v for v in wanted if path_exists(spark, f"{version_path(root, v)}/_SUCCESS")), None)


def committed_versions(spark: SparkSession, root: str, first: int, before: int | None = None) -> list[str]:
    """Paths of the committed versions from ``first`` on."""
    wanted = [v for v in _numbers(spark, root) if v >= first and (before is None or v < before)]
    return [path for path in (version_path(root, v) for v in wanted) if path_exists(spark, f"{path}/_SUCCESS")]


def write_version(df: DataFrame, root: str, version: int) -> str:
    path = version_path(root, version)
    df.write.mode("overwrite").parquet(path)
    return path


def read_version(spark: SparkSession, root: str, version: int | None = None, schema: str | None = None):
    """The given or newest committed version, or None when there is none."""
    if version is None:
        version = latest_version(spark, root)
    if version is None:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(version_path(root, version))


def next_version(spark: SparkSession, root: str) -> int:
    last = latest_version(spark, root)
    return 0 if last is None else last + 1
