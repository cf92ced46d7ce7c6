"""Projection of tall tables onto the few directions that carry most of them."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def leading_directions(df: DataFrame, cols: Sequence[str], k: int) -> np.ndarray:
    """The ``k`` leading right singular vectors of the columns as they are, not centred, one per column of the result.

    They are eigenvectors of the columns' products, which one aggregate sums up,
    so only columns-squared numbers reach the driver. Rows with a NULL count as 0
    in the products it touches. The sign of a vector is free.
    """
    pairs = [(i, j) for i in range(len(cols)) for j in range(i + 1)]
    sums = df.agg(*[F.sum(F.col(cols[i]) * F.col(cols[j])).alias(f"p{i}_{j}") for i, j in pairs]).first()
    gram = np.zeros((len(cols), len(cols)))
    for i, j in pairs:
        gram[i, j] = gram[j, i] = sums[f"p{i}_{j}"] or 0.0
    return np.linalg.eigh(gram)[1][:, ::-1][:, :k]


def projected(cols: Sequence[str], directions: np.ndarray) -> Column:
    """Coordinates of a row on the directions, as an array."""
    dot = lambda weights: sum((F.col(c) * F.lit(float(w)) for c, w in zip(cols, weights)), F.lit(0.0))
    return F.array(*[dot(weights) for weights in directions.T])
