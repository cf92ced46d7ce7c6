"""Batch inference of dense networks and random-feature maps on array columns.

Weights are model-sized (layer widths, not rows) and ship with the task
closure; rows are scored a partition batch at a time with NumPy matrix
products over Arrow batches, so Python never loops over rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def mlp_layers(layer_sizes: Sequence[int], flat_weights: Sequence[float]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Splits a multilayer perceptron's flat weight vector into (matrix, bias) per layer.

    Each layer stores an (out x in) matrix column-major followed by its
    bias; the returned matrix is (in x out), so a layer is ``x @ W + b``.
    """
    w = np.asarray(flat_weights, dtype=np.float64)
    layers, offset = [], 0
    for n_in, n_out in zip(layer_sizes[:-1], layer_sizes[1:]):
        mat = w[offset : offset + n_in * n_out].reshape((n_in, n_out))
        offset += n_in * n_out
        bias = w[offset : offset + n_out]
        offset += n_out
        layers.append((mat, bias))
    if offset != len(w):
        raise ValueError(f"weights hold {len(w)} values, layers need {offset}")
    return layers


def _forward(x: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], hidden: str) -> np.ndarray:
    for i, (mat, bias) in enumerate(layers):
        x = x @ mat + bias
        if i < len(layers) - 1:
            x = 1.0 / (1.0 + np.exp(-x)) if hidden == "sigmoid" else np.maximum(x, 0.0)
    x = x - x.max(axis=1, keepdims=True)
    e = np.exp(x)
    return e / e.sum(axis=1, keepdims=True)


def score_dense(
    df: DataFrame,
    vec: str,
    layers: list[tuple[np.ndarray, np.ndarray]],
    top_k: int = 3,
    keep: Sequence[str] = (),
    hidden: str = "sigmoid",
) -> DataFrame:
    """Softmax class probabilities of a dense network and the ``top_k`` classes per row.

    Returns ``keep`` columns, ``probabilities`` (array<double>) and
    ``top_classes`` (array of struct<class int, probability double>, best
    first, ties to the smaller class). Rows with a NULL vector get NULLs.
    """
    keep = list(keep)
    schema = T.StructType(
        [df.schema[c] for c in keep]
        + [
            T.StructField("probabilities", T.ArrayType(T.DoubleType())),
            T.StructField(
                "top_classes",
                T.ArrayType(T.StructType([T.StructField("class", T.IntegerType()), T.StructField("probability", T.DoubleType())])),
            ),
        ]
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            present = pdf[vec].notna().to_numpy()
            probs_out: list = [None] * len(pdf)
            top_out: list = [None] * len(pdf)
            if present.any():
                x = np.stack([np.asarray(v, dtype=np.float64) for v in pdf[vec][present]])
                p = _forward(x, layers, hidden)
                order = np.lexsort((np.broadcast_to(np.arange(p.shape[1]), p.shape), -p), axis=1)[:, :top_k]
                for slot, row, idx in zip(np.flatnonzero(present), p, order):
                    probs_out[slot] = row.tolist()
                    top_out[slot] = [{"class": int(c), "probability": float(row[c])} for c in idx]
            out = pdf[keep].copy()
            out["probabilities"] = probs_out
            out["top_classes"] = top_out
            yield out

    return df.select(*keep, vec).mapInPandas(run, schema)


def random_fourier_features(vec: Column, dim: int, n_features: int, gamma: float, seed: int = 0) -> Column:
    """Random features ``sqrt(2/D) cos(x W + b)`` whose inner products approximate an RBF kernel.

    ``W`` is drawn from N(0, 2 gamma) and ``b`` from U(0, 2 pi) with a fixed
    seed, so every task and every rerun maps a vector the same way.
    """
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(dim, n_features))
    b = rng.uniform(0.0, 2.0 * np.pi, size=n_features)
    scale = np.sqrt(2.0 / n_features)

    @pandas_udf(T.ArrayType(T.DoubleType()))
    def rff(v: pd.Series) -> pd.Series:
        out = [None] * len(v)
        present = v.notna().to_numpy()
        if present.any():
            x = np.stack([np.asarray(a, dtype=np.float64) for a in v[present]])
            z = scale * np.cos(x @ w + b)
            for slot, row in zip(np.flatnonzero(present), z):
                out[slot] = row.tolist()
        return pd.Series(out)

    return rff(vec)
