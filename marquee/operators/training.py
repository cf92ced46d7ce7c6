"""Classifiers trained by gradient passes over packed vectors.

The rows stay where they are, packed into matrices and kept for all passes.
Each pass sends the weights out and brings back one gradient per partition;
neither grows with the number of rows. Wide features, such as those of a kernel
map, are computed where they are used and never stored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame

# Rows whose features a task holds at once.
ROWS_AT_ONCE = 2048
# Fewer rows are not worth a task of their own; more make a task too long.
LEAST_ROWS, MOST_ROWS = 5_000, 250_000

Gradient = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[float, np.ndarray]]


def spread(df: DataFrame, key: str) -> DataFrame:
    """``df`` dealt by ``key`` so that all cores have rows to train on, however few files it came from."""
    rows, cores = df.count(), df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(1, min(cores, rows // LEAST_ROWS), math.ceil(rows / MOST_ROWS)), key)


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = batch["vec"].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        y = batch["label"].to_numpy(zero_copy_only=False).astype(np.int64)
        if len(y):
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()), pa.array([y.tobytes()], pa.binary())], ["x", "y"])


def packed(df: DataFrame) -> DataFrame:
    """Matrices of ``vec`` with their ``label``, kept for many passes."""
    blocks = df.select("vec", "label").mapInArrow(_pack, "x binary, y binary").persist()
    blocks.count()
    return blocks


def total_gradient(blocks: DataFrame, gradient: Gradient, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """Loss and gradient summed over all rows, in the order of the partitions."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss, slope = 0.0, np.zeros(len(weights))
        for x, y in (pair for batch in batches for pair in zip(batch["x"].to_pylist(), batch["y"].to_pylist())):
            y = np.frombuffer(y, np.int64)
            x = np.frombuffer(x, np.float64).reshape(len(y), -1)
            for at in range(0, len(y), ROWS_AT_ONCE):
                more = gradient(x[at : at + ROWS_AT_ONCE], y[at : at + ROWS_AT_ONCE], weights)
                loss, slope = loss + more[0], slope + more[1]
        yield pa.RecordBatch.from_arrays([pa.array([float(loss)]), pa.array([slope.tobytes()], pa.binary())], ["loss", "slope"])

    parts = blocks.mapInArrow(run, "loss double, slope binary").collect()
    return sum(p.loss for p in parts), np.sum([np.frombuffer(p.slope) for p in parts], axis=0)


def minimise(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray, max_iter: int, tol: float = 1e-6) -> np.ndarray:
    """L-BFGS: the smallest loss from ``x`` on, with ten steps remembered."""
    value, slope = loss(x)
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(max_iter):
        way, used = slope.copy(), []
        for s, y in reversed(steps):
            used.append((s @ way) / (s @ y))
            way -= used[-1] * y
        way *= (steps[-1][0] @ steps[-1][1]) / (steps[-1][1] @ steps[-1][1]) if steps else 1 / max(1.0, float(np.linalg.norm(slope)))
        for (s, y), a in zip(steps, reversed(used)):
            way += (a - (y @ way) / (s @ y)) * s
        length = 1.0
        while (found := loss(x - length * way))[0] > value - 1e-4 * length * (slope @ way):
            length /= 2
            if length < 1e-9:
                return x
        s, y = -length * way, found[1] - slope
        if s @ y > 1e-12 * (y @ y):
            steps = [*steps, (s, y)][-10:]
        fallen, x = value - found[0], x + s
        value, slope = found
        if fallen <= tol * abs(value):
            break
    return x


class KernelMargins:
    """Margins of all labels, one against the rest, linear in random Fourier features of an RBF kernel."""

    def __init__(self, dim: int, n_features: int, gamma: float, seed: int, labels: list[int]):
        rng = np.random.default_rng(seed)
        self.w = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(dim, n_features)).astype(np.float32)
        self.b = rng.uniform(0.0, 2.0 * np.pi, size=n_features).astype(np.float32)
        self.labels, self.weights = np.array(labels), np.zeros((n_features + 1) * len(labels))

    def features(self, x: np.ndarray) -> np.ndarray:
        """Features of unit variance."""
        return np.float32(math.sqrt(2)) * np.cos(x.astype(np.float32) @ self.w + self.b)

    def gradient(self, x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Squared hinge loss."""
        z, w = self.features(x), weights.reshape(-1, len(self.labels))
        side = np.where(y[:, None] == self.labels, 1.0, -1.0)
        short = np.maximum(0.0, 1.0 - side * (z @ w[:-1].astype(np.float32) + w[-1]))
        back = -2.0 * side * short
        return float((short**2).sum()), np.vstack([z.T @ back.astype(np.float32), back.sum(0)]).astype(np.float64).ravel()

    def fit(self, train: DataFrame, max_iter: int, penalty: float) -> KernelMargins:
        blocks, rows = packed(train), max(1, train.count())
        free = np.ones_like(self.weights)
        free[-len(self.labels) :] = 0  # the intercepts

        def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
            value, slope = total_gradient(blocks, self.gradient, weights)
            return value / rows + penalty / 2 * float((free * weights**2).sum()), slope / rows + penalty * free * weights

        self.weights = minimise(loss, self.weights, max_iter)
        blocks.unpersist()
        return self

    def predict(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replaces ``vec`` by the label with the largest margin."""
        w = self.weights.reshape(-1, len(self.labels))
        for batch in batches:
            x = batch["vec"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            best = [(self.features(x[at : at + ROWS_AT_ONCE]) @ w[:-1] + w[-1]).argmax(1) for at in range(0, len(x), ROWS_AT_ONCE)]
            found = self.labels[np.concatenate([np.zeros(0, np.int64), *best])]
            names = [n for n in batch.schema.names if n != "vec"]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), pa.array(found, pa.int32())], [*names, "prediction"])
