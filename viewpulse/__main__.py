"""Run one job from the command line and write its result.

    spark-submit --py-files viewpulse.zip viewpulse/__main__.py top_viewed \\
        --tables s3://bucket/tables --out s3://bucket/out/top_viewed --format csv

``--list`` prints the job names. The result is written as Parquet (default), a
folder of headed CSV files, or JSON Lines; the write fails if ``--out`` exists.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from viewpulse.plans import (
    classifier,
    crawl,
    ingest,
    messages,
    modeling,
    publishing,
    reports,
    storage,
    tags,
    trends,
    validation,
)
from viewpulse.session import build_session
from viewpulse.sources import sinks
from viewpulse.streaming import jobs as streams
from viewpulse.streaming import scores

JOB_MODULES = [reports, tags, ingest, crawl, modeling, classifier, messages, storage, trends, validation, publishing, streams, scores]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function ``name(spark, tables)`` that returns a DataFrame,
    found in the job modules, by name."""
    import inspect

    found = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables"] and all(
                p.default is not inspect.Parameter.empty for p in inspect.signature(fn).parameters.values()
                if p.name not in ("spark", "tables")
            ):
                found[name] = fn
    return found


def write(df: DataFrame, out: str, fmt: str) -> None:
    if fmt == "csv":
        sinks.write_csv(df, out)
    elif fmt == "json":
        sinks.write_json_lines(df, out)
    else:
        df.write.mode("errorifexists").parquet(out)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="viewpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--format", choices=["parquet", "csv", "json"], default="parquet")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables or not args.out:
        parser.error("give a job name from --list, --tables and --out")
    spark = spark or build_session(f"viewpulse-{args.job}")
    write(available[args.job](spark, args.tables), args.out, args.format)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
