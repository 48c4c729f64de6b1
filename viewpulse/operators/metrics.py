"""Evaluation of binary predictions from aggregated counts.

Every score comes from one aggregation over (label, prediction) - a handful of
numbers per split - so scoring costs one pass however many rows are scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0."""
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))


def accuracy_by_split(predictions: DataFrame) -> DataFrame:
    """Per split with rows: rows and 100 x the share where prediction equals label."""
    return predictions.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.avg((F.col("label") == F.col("prediction")).cast("double")) * 100).alias("accuracy_pct"),
    )


def confusion(predictions: DataFrame) -> DataFrame:
    """One row: tp, fp, fn, tn for the positive class 1.0."""
    pos_l = F.col("label") == 1.0
    pos_p = F.col("prediction") == 1.0
    return predictions.agg(
        F.count_if(pos_l & pos_p).alias("tp"),
        F.count_if(~pos_l & pos_p).alias("fp"),
        F.count_if(pos_l & ~pos_p).alias("fn"),
        F.count_if(~pos_l & ~pos_p).alias("tn"),
    )


def micro_scores(predictions: DataFrame) -> DataFrame:
    """Micro-averaged precision, recall and F1 over both classes.

    Summed over the two classes, true positives are the correct rows and both
    false positives and false negatives are the wrong rows.
    """
    c = confusion(predictions)
    right = F.col("tp") + F.col("tn")
    wrong = F.col("fp") + F.col("fn")
    p = _ratio(right, right + wrong)
    return c.select(p.alias("precision"), p.alias("recall")).select(
        "precision", "recall", _f1(F.col("precision"), F.col("recall")).alias("f1")
    )


def weighted_scores(predictions: DataFrame) -> DataFrame:
    """Precision, recall and F1 of each class present in the labels, averaged with
    the class's number of label rows as weight (empty denominators give 0)."""
    c = confusion(predictions)
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    n = tp + fp + fn + tn
    # class 1: support tp + fn; class 0: support tn + fp (its "positives" are tn).
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    w1, w0 = (tp + fn).cast("double"), (tn + fp).cast("double")
    scored = c.select(
        _ratio(w1 * p1 + w0 * p0, n).alias("precision"),
        _ratio(w1 * r1 + w0 * r0, n).alias("recall"),
        _ratio(w1 * _f1(p1, r1) + w0 * _f1(p0, r0), n).alias("f1"),
    )
    return scored
