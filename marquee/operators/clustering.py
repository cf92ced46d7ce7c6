"""Iterative clustering on DataFrames: Lloyd refinement and k-prototypes.

Each iteration is one distributed pass: rows are assigned to the nearest of a
handful of centres (literals in the plan), and the new centres are a grouped
aggregate of k rows. Only the k centres travel to the driver. The input is
checkpointed once so iterations never recompute its lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import ensure_checkpoint_dir


def stable_input(df: DataFrame) -> DataFrame:
    """Checkpoints ``df`` to the shared checkpoint folder, cutting its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def argmin_index(costs: Sequence[Column]) -> Column:
    """Index of the smallest cost; ties go to the smaller index."""
    return F.array_min(F.array(*[F.struct(c.alias("c"), F.lit(j).alias("j")) for j, c in enumerate(costs)]))["j"]


def squared_distance(cols: Sequence[str], centre: Sequence[float]) -> Column:
    out = None
    for c, v in zip(cols, centre):
        term = (F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v)))
        out = term if out is None else out + term
    return out


def _close(a: Sequence[float], b: Sequence[float], tol: float = 1e-12) -> bool:
    return all(abs(x - y) <= tol * max(1.0, abs(x), abs(y)) for x, y in zip(a, b))


def lloyd_refine(df: DataFrame, cols: Sequence[str], centres: list[list[float]]) -> tuple[DataFrame, list[list[float]]]:
    """Runs Lloyd steps from ``centres`` until the centres stop moving.

    Returns the rows with a ``cluster`` column (0-based, empty clusters
    dropped and renumbered) and the centres as the means of their members.
    """
    current = [list(c) for c in centres]
    while True:
        assigned = df.withColumn("cluster", argmin_index([squared_distance(cols, c) for c in current]))
        rows = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in cols]).orderBy("cluster").collect()
        means = [[r[c] for c in cols] for r in rows]
        done = len(means) == len(current) and all(_close(a, b) for a, b in zip(means, current))
        current = means
        if done:
            break
    assigned = df.withColumn("cluster", argmin_index([squared_distance(cols, c) for c in current]))
    rows = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in cols]).orderBy("cluster").collect()
    final = [[r[c] for c in cols] for r in rows]
    relabel = {r["cluster"]: i for i, r in enumerate(rows)}
    mapping = F.create_map(*[F.lit(x) for kv in relabel.items() for x in kv])
    return assigned.withColumn("cluster", mapping[F.col("cluster")].cast("int")), final


def k_prototypes(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    k: int,
    gamma: float = 0.5,
    id_col: str = "id",
) -> tuple[DataFrame, list[tuple[list[float], list[str]]]]:
    """K-prototypes: squared distance on numeric columns plus ``gamma`` per category mismatch.

    Starts from the k distinct profiles first in a hash order of ``id_col``,
    alternates assignment and update (means and modes, ties to the smallest
    value) until the prototypes repeat. Returns rows with ``cluster`` and the
    prototypes, renumbered over non-empty clusters.
    """
    starts = (
        df.select(*numeric, *categorical, F.xxhash64(id_col).alias("_h"))
        .groupBy(*numeric, *categorical)
        .agg(F.min("_h").alias("_h"))
        .orderBy("_h")
        .limit(k)
        .collect()
    )
    protos = [([float(r[c]) for c in numeric], [r[c] for c in categorical]) for r in starts]

    def cost(p):
        nums, cats = p
        c = squared_distance(numeric, nums)
        for col, v in zip(categorical, cats):
            c = c + F.when(F.col(col) == F.lit(v), F.lit(0.0)).otherwise(F.lit(gamma))
        return c

    def update(assigned: DataFrame):
        nums = {r["cluster"]: [r[c] for c in numeric] for r in assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in numeric]).collect()}
        modes = {}
        for col in categorical:
            counts = assigned.groupBy("cluster", col).agg(F.count(F.lit(1)).alias("_n"))
            best = counts.groupBy("cluster").agg(F.min_by(F.col(col), F.struct(-F.col("_n"), F.col(col))).alias("_m"))
            for r in best.collect():
                modes.setdefault(r["cluster"], {})[col] = r["_m"]
        return {j: (nums[j], [modes[j][c] for c in categorical]) for j in nums}

    while True:
        assigned = df.withColumn("cluster", argmin_index([cost(p) for p in protos]))
        new = update(assigned)
        ordered = [new[j] for j in sorted(new)]
        same = len(ordered) == len(protos) and all(
            _close(a[0], b[0]) and a[1] == b[1] for a, b in zip(ordered, protos)
        )
        protos = ordered
        if same:
            break
    assigned = df.withColumn("cluster", argmin_index([cost(p) for p in protos]))
    final = update(assigned)
    relabel = {j: i for i, j in enumerate(sorted(final))}
    mapping = F.create_map(*[F.lit(x) for kv in relabel.items() for x in kv])
    return assigned.withColumn("cluster", mapping[F.col("cluster")].cast("int")), [final[j] for j in sorted(final)]
