"""Per-group ordering: top-k leaderboards and complete rankings.

Leaderboards keep ``row_number() <= k``; Catalyst then plans a partial
``WindowGroupLimit`` before the shuffle, so each map task sends at most k rows per
group and a huge group never reaches one task whole.

A complete ranking cannot be cut that way, and a window partitioned by the group
would sort a whole group (say a third of all rows) in one task. ``rank_in_groups``
instead sorts globally with range partitioning, which splits a big group across
many tasks, and numbers rows from per-partition counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.session import ensure_checkpoint_dir


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    k: int,
    rank_col: str | None = None,
) -> DataFrame:
    """The first ``k`` rows of each group in the given order (ties by position in
    ``order_cols``); with ``rank_col`` the 1-based position is kept as an int.

    Each task keeps its own first ``k`` rows of a group before the shuffle, for ``k`` up
    to ``spark.sql.optimizer.windowGroupLimitThreshold``."""
    if k < 1:
        raise ValueError("k must be positive")
    name = rank_col or "_rank"
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    out = df.withColumn(name, F.row_number().over(window)).where(F.col(name) <= k)
    return out if rank_col else out.drop(name)


def rank_in_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    rank_col: str = "rank",
    rank_type: str = "int",
) -> DataFrame:
    """Number every row 1..n within its group in the given order, without a cut.
    Groups of more than two billion rows need a ``bigint`` rank.

    1. Sort by (group, order) with range partitioning; sampled boundaries split a
       large group over many partitions.
    2. Tag each row with its partition and its position (consecutive within a
       partition) and checkpoint, so both later reads see the same numbering.
    3. Count rows per (partition, group) segment - at most partitions + groups
       rows - and sum the counts of earlier segments of the same group.
    4. rank = rows in earlier segments + position within the segment + 1.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = [F.col(g).asc_nulls_first() for g in group_cols]
    placed = (
        df.orderBy(*keys, *order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    segments = placed.groupBy("_part", *group_cols).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    segments = segments.select(
        F.col("_part").alias("_seg_part"),
        *[F.col(g).alias(f"_seg_{g}") for g in group_cols],
        "_first",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
    )
    cond = F.col("_part") == F.col("_seg_part")
    for g in group_cols:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_seg_{g}"))
    joined = placed.join(segments, cond, "inner")
    rank = (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast(rank_type)
    drop = ["_part", "_pos", "_seg_part", "_first", "_before"] + [f"_seg_{g}" for g in group_cols]
    return joined.withColumn(rank_col, rank).drop(*drop)
