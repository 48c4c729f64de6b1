"""Session settings and the shared folder jobs write intermediate state to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job expects: adaptive execution (partition coalescing, skew-join
# splitting, runtime broadcast of small sides), leaderboards cut before the shuffle
# also for a large k, the last of repeated JSON keys, small batches of rows for Python
# (10,000 whole texts take memory in Spark and in Python several times), and UTC session time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000000",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "viewpulse", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def accept_repeated_json_keys(spark: SparkSession) -> None:
    """Let the last of repeated keys count in JSON that jobs parse from now on. By default
    Spark refuses such objects, though they are valid JSON."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def limit_python_batches(spark: SparkSession) -> None:
    """Let jobs from now on send rows to Python in batches of the recommended size, unless
    the session has a size of its own."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, RECOMMENDED_CONF[key])


def compile_wide_stages(spark: SparkSession, columns: int) -> None:
    """Let Spark compile stages of up to ``columns`` columns in jobs from now on. By default
    it does so up to 100, and updates every counter of a wider aggregate much more slowly."""
    key = "spark.sql.codegen.maxFields"
    if int(spark.conf.get(key)) < columns:
        spark.conf.set(key, str(columns))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the checkpoint folder
    already set on the context).

    Only a local-mode session without that setting gets a fresh temporary folder
    (and the setting), so tests and single-machine runs work; a cluster session
    must name a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="viewpulse-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared folder."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared root for one run of a job."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"
