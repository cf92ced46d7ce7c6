"""Exact k-nearest-neighbour search over cells that can be skipped.

Reference rows are dealt to the nearest of a few pivots; the rows around one
pivot form a cell with a known radius. Each query first searches the cell of its
own nearest pivot. Its k-th distance there bounds the answer, and by the
triangle inequality every cell whose edge lies beyond that bound is skipped.
Cells are cut into blocks of bounded size, so a crowded cell is several tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.plans.common import write_and_reload
from marquee.session import work_path

# More pivots make cells smaller, but every row is compared with every pivot.
MOST_PIVOTS = 1024
# Distances held at once by a task.
AT_ONCE = 1 << 22
_FOUND = "qid long, rid long, distance double"


def _vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances, summed one dimension after another so equal pairs give equal figures everywhere."""
    total = np.zeros((len(a), len(b)))
    for x, y in zip(a.T, b.T):
        total += (x[:, None] - y[None, :]) ** 2
    return np.sqrt(total)


def _candidates(q: np.ndarray, r: np.ndarray, k: int, left_out: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (row of q, row of r) that may be among the k nearest, with their distances.

    A matrix product gives all squared distances up to rounding; only pairs
    within that rounding of the k-th smallest are measured exactly.
    """
    squares = (r**2).sum(1)
    own = (q**2).sum(1)
    rough = own[:, None] + squares - 2 * (q @ r.T)
    if left_out is not None:
        rough[left_out] = np.inf
    bound = np.partition(rough, min(k, len(r)) - 1, axis=1)[:, min(k, len(r)) - 1]
    row, col = np.nonzero(rough <= (bound + 1e-14 * (q.shape[1] + 8) * (own + squares.max()))[:, None])
    total = np.zeros(len(row))
    for x, y in zip(q.T, r.T):
        total += (x[row] - y[col]) ** 2
    if left_out is not None:
        total[left_out[row, col]] = np.inf
    return row, col, np.sqrt(total)


def _to_pivot(batches: Iterable[pa.RecordBatch], pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells, offsets = [np.zeros(0, np.int64)], [np.zeros(0)]
        for at in range(0, batch.num_rows, step := max(1, AT_ONCE // len(pivots))):
            d = _distances(_vectors(batch["vec"].slice(at, step)), pivots)
            cells.append(d.argmin(1))
            offsets.append(d.min(1))
        yield pa.RecordBatch.from_arrays([*batch.columns, np.concatenate(cells), np.concatenate(offsets)], [*batch.schema.names, "cell", "to_pivot"])


def _reachable(batches: Iterable[pa.RecordBatch], pivots: np.ndarray, radii: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(query, cell) for every cell but the query's own that may hold a row within the query's bound."""
    for batch in batches:
        for at in range(0, batch.num_rows, step := max(1, AT_ONCE // len(pivots))):
            some = batch.slice(at, step)
            d = _distances(_vectors(some["vec"]), pivots)
            bound = some["bound"].to_numpy(zero_copy_only=False)[:, None]
            # Rounding must not cut off a row that lies exactly on the bound.
            near = (d - radii) * (1 - 1e-9) - 1e-9 * (1 + d) <= bound
            near[np.arange(len(d)), some["cell"].to_numpy()] = False
            row, cell = np.nonzero(near & (radii >= 0))
            yield pa.RecordBatch.from_arrays([some["qid"].take(pa.array(row)), some["vec"].take(pa.array(row)), pa.array(cell)], ["qid", "vec", "cell"])


def _nearest(queries: pa.Table, rows: pa.Table, k: int, exclude_self: bool) -> pa.Table:
    """The k nearest rows of one block for each query of one block."""
    out = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
    if len(queries) and len(rows):
        q, r = _vectors(queries["vec"]), _vectors(rows["vec"])
        qids, rids = queries["qid"].to_numpy(), rows["rid"].to_numpy()
        by_id = np.argsort(rids)
        r, rids = r[by_id], rids[by_id]
        step = max(1, AT_ONCE // len(rids))
        for at in range(0, len(q), step):
            row, col, d = _candidates(q[at : at + step], r, k, qids[at : at + step, None] == rids if exclude_self else None)
            # Rows are in order of their ids, so ties go to the smaller id.
            order = np.lexsort((col, d, row))
            row, col, d = row[order], col[order], d[order]
            nearest = (np.arange(len(row)) - np.searchsorted(row, row) < k) & (d < np.inf)
            out[0].append(qids[at : at + step][row[nearest]])
            out[1].append(rids[col[nearest]])
            out[2].append(d[nearest])
    return pa.table([np.concatenate(c) for c in out], [c.split()[0] for c in _FOUND.split(", ")])


def _search(queries: DataFrame, rows: DataFrame, k: int, exclude_self: bool, block_rows: int) -> DataFrame:
    """Searches each query's ``cell``; both sides of a cell are cut into blocks of about ``block_rows``."""
    blocks = lambda df: {r.cell: math.ceil(r["count"] / block_rows) for r in df.groupBy("cell").count().collect()}
    of_queries, of_rows = blocks(queries), blocks(rows)
    shared = sorted(set(of_queries) & set(of_rows))
    if not shared:
        return queries.sparkSession.createDataFrame([], _FOUND)
    number = lambda counts: F.element_at(F.create_map(*[F.lit(x) for c in shared for x in (c, counts[c])]), F.col("cell"))
    every = lambda counts: F.explode(F.sequence(F.lit(0), number(counts) - 1))
    held = F.col("cell").isin(shared)
    q = queries.where(held).withColumns({"_q": F.pmod(F.xxhash64("qid"), number(of_queries)), "_r": every(of_rows)})
    r = rows.where(held).withColumns({"_r": F.pmod(F.xxhash64("rid"), number(of_rows)), "_q": every(of_queries)})
    keys = ["cell", "_q", "_r"]
    cells = q.select(*[F.col(c).cast("long") for c in keys], "qid", "vec").groupBy(*keys)
    return cells.cogroup(r.select(*[F.col(c).cast("long") for c in keys], "rid", "vec").groupBy(*keys)).applyInArrow(
        partial(_nearest, k=k, exclude_self=exclude_self), _FOUND
    )


def exact_knn(
    queries: DataFrame,
    reference: DataFrame,
    k: int,
    exclude_self: bool = False,
    block_rows: int = 4096,
) -> DataFrame:
    """The k nearest reference rows of every query row; ties go to the smaller reference id.

    ``queries`` has columns ``qid`` (bigint) and ``vec`` (array<double>);
    ``reference`` has ``rid`` and ``vec``; no vector is NULL or holds NULLs.
    Returns ``qid, rid, distance, rank``. ``exclude_self`` skips the reference
    row whose id equals the query id.
    """
    spark, folder = queries.sparkSession, work_path(queries.sparkSession, "neighbours", fresh=True)
    wide = F.col("vec").cast("array<double>").alias("vec")
    rows = write_and_reload(reference.select(F.col("rid").cast("long").alias("rid"), wide), f"{folder}/reference")
    size = rows.count()
    number = min(MOST_PIVOTS, math.ceil(size / block_rows))
    pivots = rows.orderBy(F.xxhash64("rid"), "rid").limit(number).collect()
    if not pivots:
        return spark.createDataFrame([], f"{_FOUND}, rank int")
    pivots = np.array([p.vec for p in pivots])
    deal = lambda df, key: df.mapInArrow(partial(_to_pivot, pivots=pivots), f"{key} long, vec array<double>, cell long, to_pivot double")
    rows = write_and_reload(deal(rows, "rid"), f"{folder}/cells")
    asked = write_and_reload(deal(queries.select(F.col("qid").cast("long").alias("qid"), wide), "qid"), f"{folder}/queries")
    found = write_and_reload(_search(asked, rows, k, exclude_self, block_rows), f"{folder}/own-cell")
    if number > 1:
        radii = np.full(number, -1.0)
        for r in rows.groupBy("cell").agg(F.max("to_pivot").alias("radius")).collect():
            radii[r.cell] = r.radius
        # The k-th distance so far; a query that found fewer rows may need any cell.
        place = F.row_number().over(Window.partitionBy("qid").orderBy("distance"))
        bounds = found.withColumn("place", place).where(F.col("place") == k).select("qid", F.col("distance").alias("bound"))
        bounded = asked.join(bounds, "qid", "left").select("qid", "vec", "cell", F.coalesce("bound", F.lit(math.inf)).alias("bound"))
        reach = partial(_reachable, pivots=pivots, radii=radii)
        further = write_and_reload(bounded.mapInArrow(reach, "qid long, vec array<double>, cell long"), f"{folder}/further")
        found = found.union(_search(further, rows, k, exclude_self, block_rows))
    place = F.row_number().over(Window.partitionBy("qid").orderBy("distance", "rid"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)
