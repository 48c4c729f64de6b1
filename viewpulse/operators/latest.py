"""Choosing one row per key by an ordering, as an aggregation.

``max(struct(order..., values...))`` is an ordinary aggregate, so Spark combines it
map-side before the shuffle: a key that holds a large share of the rows (a video
that is polled all the time) costs one partial row per task, not one big group.
Struct comparison treats null fields as lowest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """One row per key: the values of the row greatest in ``order_cols``."""
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    packed = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        *[F.col(v).alias(v) for v in value_cols],
    )
    chosen = df.groupBy(*key_cols).agg(F.max(packed).alias("_chosen"))
    return chosen.select(*key_cols, *[F.col("_chosen")[v].alias(v) for v in value_cols])


def call_order() -> Column:
    """One number that orders stored calls by fetch time, then by response id, nulls
    lowest. Spark keeps it and numbers chosen by it (``max_by``, ``min_by``) in a hash
    table, so the calls needn't be sorted."""
    time = F.coalesce(F.unix_micros("fetched_at"), F.lit(-(10**17))).cast("decimal(18,0)")
    return (time * F.lit(str(2**64)).cast("decimal(20,0)") + F.coalesce("response_id", F.lit(-(2**63)))).cast("decimal(38,0)")


def upsert(base: DataFrame, updates: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Rows of ``updates`` replace or add their key; other ``base`` rows stay.

    Both sides must have one row per key and the same columns. Keys compare
    null-safely.
    """
    update_keys = updates.select(*[F.col(k).alias(f"_u_{k}") for k in key_cols])
    cond = None
    for k in key_cols:
        c = F.col(k).eqNullSafe(F.col(f"_u_{k}"))
        cond = c if cond is None else cond & c
    kept = base.join(update_keys, cond, "left_anti")
    return updates.unionByName(kept)
