"""Nearest neighbours by inner product: an exact block matrix join.

Queries and candidates are dealt into blocks, and every pair of blocks is one
tile. A tile multiplies the vectors rounded to 8-bit integers; the rounding
errors bound how far each product can be off. Only pairs that can still reach
a query's best ``k`` are computed again in double precision, and heaps keep the
best. The tiles' heaps are then merged per query.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.sources.tables import read_table

QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 8192
# Candidates multiplied at once inside a tile.
STRIP = 1024


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(-1, width) if len(values) else np.zeros((0, width))


def quantise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers of each row (held as floats, whose products are exact), its scale, and the length of its rounding error."""
    scale = np.abs(x).max(1, keepdims=True) / 127
    whole = np.rint(x / scale)
    return whole.astype(np.float32), scale[:, 0], np.linalg.norm(x - whole * scale, axis=1)


def tile_neighbours(q_ids: np.ndarray, q: np.ndarray, c_ids: np.ndarray, c: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """(query position, candidate id, score) of the ``k`` best candidates of each query in one tile."""
    q, c = q.astype(float), c.astype(float)
    q8, q_scale, q_off = quantise(q)
    q_long = np.linalg.norm(q, axis=1)
    heaps: list[list[tuple[float, int]]] = [[] for _ in q_ids]
    least = np.full(len(q), -np.inf)
    for at in range(0, len(c), STRIP):
        some, ids = c[at : at + STRIP], c_ids[at : at + STRIP]
        c8, c_scale, c_off = quantise(some)
        # Sums of up to 1,000 products of 8-bit numbers are exact in single precision; wider vectors go in parts.
        rough = sum((q8[:, d : d + 1000] @ c8[:, d : d + 1000].T).astype(float) for d in range(0, q.shape[1], 1000))
        rough *= q_scale[:, None] * c_scale[None, :]
        # |qc - q'c'| <= |q| |c - c'| + |q - q'| |c'|
        bound = q_long[:, None] * c_off[None, :] + q_off[:, None] * (np.linalg.norm(some, axis=1) + c_off)[None, :]
        bound += 1e-12 * q_long[:, None] * np.linalg.norm(some, axis=1)[None, :]
        same = q_ids[:, None] == ids[None, :]
        if len(ids) > k:
            low = np.where(same, -np.inf, rough - bound)
            least = np.maximum(least, np.partition(low, len(ids) - k, axis=1)[:, len(ids) - k])
        i, j = np.nonzero((rough + bound >= least[:, None]) & ~same)
        for a in range(0, len(i), 1 << 17):
            rows, cols = i[a : a + (1 << 17)], j[a : a + (1 << 17)]
            exact = np.einsum("ij,ij->i", q[rows], some[cols])
            order = np.lexsort((ids[cols], -exact, rows))
            rows, near, exact = rows[order], ids[cols][order], exact[order]
            starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
            for s, e in zip(starts, np.r_[starts[1:], len(rows)]):
                heap = heaps[rows[s]]
                for item in zip(exact[s : min(e, s + k)].tolist(), (-near[s : min(e, s + k)]).tolist()):
                    if len(heap) < k:
                        heapq.heappush(heap, item)
                    elif item > heap[0]:
                        heapq.heapreplace(heap, item)
                    else:
                        break
        least = np.maximum(least, [h[0][0] if len(h) == k else -np.inf for h in heaps])
    return [(i, -item, score) for i, heap in enumerate(heaps) for score, item in heap]


def _tile(left: pa.Table, right: pa.Table, k: int) -> pa.Table:
    found = []
    if left.num_rows and right.num_rows:
        width = left["width"][0].as_py()
        ids = left["id"].to_numpy()
        found = tile_neighbours(ids, _matrix(left["vector"], width), right["id"].to_numpy(), _matrix(right["vector"], width), k)
    rows = [x[0] for x in found]
    return pa.table({
        "query_id": pa.array(left["id"].to_numpy()[rows] if rows else [], pa.int64()), "query_row": pa.array(left["row"].to_numpy()[rows] if rows else [], pa.int64()),
        "vec_id": pa.array([x[1] for x in found], pa.int64()), "score": pa.array([x[2] for x in found], pa.float64()),
    })


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector, width) of rows with an id and a vector of finite numbers, not all 0."""
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    rows = rows.where("id IS NOT NULL AND vector IS NOT NULL").where(~bad & F.exists("vector", lambda x: x != 0))
    return rows.withColumn("width", F.size("vector"))


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` in double
    precision; equal scores go by the smaller id. A candidate with the query's own
    id is left out. Vectors that are NULL, all 0, or hold NULL or non-finite
    numbers take no part, nor do rows without an id; only vectors of one length
    are compared. Equal query rows count once.
    """
    left = usable_vectors(queries, id_col, vector_col).withColumn("row", F.xxhash64("vector")).dropDuplicates(["id", "row"])
    right = usable_vectors(candidates, id_col, vector_col)
    q_blocks, c_blocks = -(-left.count() // QUERY_BLOCK), -(-right.count() // CANDIDATE_BLOCK)
    left = left.withColumn("i", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(max(1, q_blocks)))).withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(max(1, c_blocks) - 1))))
    right = right.withColumn("j", F.pmod(F.xxhash64("id", F.lit(2)), F.lit(max(1, c_blocks)))).withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(max(1, q_blocks) - 1))))
    left, right = (x.withColumn("j", F.col("j").cast("long")).withColumn("i", F.col("i").cast("long")) for x in (left, right))
    tiles = left.groupBy("width", "i", "j").cogroup(right.groupBy("width", "i", "j"))
    near = tiles.applyInArrow(lambda a, b: _tile(a, b, k), "query_id long, query_row long, vec_id long, score double")
    best = Window.partitionBy("query_id", "query_row").orderBy(F.desc("score"), "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth id."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors)
