"""Exact ranking metrics (ROC, AUC, average precision) and classification counts.

Rows are reduced to positive and negative counts per distinct score, and
cumulative counts in falling score order come from the two-pass running sum,
so rows sharing a score move together and no task sorts a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.stats import global_running_sum


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cumulative_counts(df: DataFrame, label: str | Column, score: str | Column, by: Sequence[str] = ()) -> DataFrame:
    """Per group and distinct score: ``pos``, ``neg``, cumulative ``cpos``/``cneg`` over scores >= it, and totals."""
    counts = df.select(*by, _as_col(score).cast("double").alias("score"), _as_col(label).cast("int").alias("_y")).groupBy(
        *by, "score"
    ).agg(
        F.sum(F.when(F.col("_y") == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col("_y") == 1, 0).otherwise(1)).cast("long").alias("neg"),
    )
    return global_running_sum(counts, ["score"], ["pos", "neg"], ["cpos", "cneg"], descending=True, by=by, total_col=["P", "N"])


def _auc_term() -> Column:
    # Trapezoid between this threshold and the previous (higher) one; ties move together.
    prev_tp = F.col("cpos") - F.col("pos")
    return F.try_divide(F.col("neg").cast("double") * (F.col("cpos") + prev_tp), 2.0 * F.col("N") * F.col("P"))


def _ap_term() -> Column:
    return F.try_divide(F.col("pos").cast("double") * F.col("cpos"), F.col("P").cast("double") * (F.col("cpos") + F.col("cneg")))


def roc_curve(df: DataFrame, label: str | Column, score: str | Column) -> DataFrame:
    """One row per distinct score: threshold, tpr, fpr, and the trapezoid AUC on every row."""
    c = cumulative_counts(df, label, score)
    auc = c.agg(F.sum(_auc_term())).first()[0]
    return c.select(
        F.col("score").alias("threshold"),
        F.try_divide(F.col("cpos").cast("double"), F.col("P")).alias("tpr"),
        F.try_divide(F.col("cneg").cast("double"), F.col("N")).alias("fpr"),
        F.lit(auc).cast("double").alias("auc"),
    )


def auc_by(df: DataFrame, label: str | Column, score: str | Column, by: Sequence[str] = ()) -> DataFrame:
    """Area under the ROC curve per group (ties count half)."""
    c = cumulative_counts(df, label, score, by)
    return c.groupBy(*by).agg(F.sum(_auc_term()).alias("auc"))


def auc_value(df: DataFrame, label: str | Column, score: str | Column) -> float | None:
    row = auc_by(df, label, score).first()
    return None if row is None else row["auc"]


def average_precision_by(df: DataFrame, label: str | Column, score: str | Column, by: Sequence[str] = ()) -> DataFrame:
    """Step-wise area under the precision-recall curve per group."""
    c = cumulative_counts(df, label, score, by)
    return c.groupBy(*by).agg(F.sum(_ap_term()).alias("average_precision"))


def average_precision_value(df: DataFrame, label: str | Column, score: str | Column) -> float | None:
    row = average_precision_by(df, label, score).first()
    return None if row is None else row["average_precision"]


def accuracy(df: DataFrame, label: str, prediction: str) -> float | None:
    row = df.agg(F.avg((F.col(label).cast("double") == F.col(prediction).cast("double")).cast("double"))).first()
    return None if row is None else row[0]
