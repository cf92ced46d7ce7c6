"""Least-squares fits whose sums Spark gathers and whose small system the driver solves."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def least_squares(df: DataFrame, terms: Mapping[str, Column], target: Column) -> tuple[dict[str, float], float | None, int]:
    """Coefficients by term, R squared and row count of an unpenalized fit; ``terms`` holds the constant as ``intercept``.

    Only the products of terms leave the cluster. The target is centred first,
    which keeps the sums exact enough for R squared; R squared is None for a
    constant target. Of linearly dependent terms the shortest solution is taken.
    """
    mean = df.agg(F.avg(target)).first()[0]
    if mean is None:
        return dict.fromkeys(terms, 0.0), None, 0
    columns = [*terms.values(), target - F.lit(mean)]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    *sums, rows = df.agg(*[F.sum(columns[i] * columns[j]).alias(f"s{i}_{j}") for i, j in pairs], F.count(F.lit(1)).alias("n")).first()
    gram = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, sums):
        gram[i, j] = gram[j, i] = value
    inner, cross, total = gram[:-1, :-1], gram[:-1, -1], gram[-1, -1]
    fit = np.linalg.lstsq(inner, cross, rcond=1e-12)[0]
    error = total - 2 * fit @ cross + fit @ inner @ fit
    coefs = dict(zip(terms, fit.tolist()))
    coefs["intercept"] += mean
    return coefs, float(1 - error / total) if total > 0 else None, rows
