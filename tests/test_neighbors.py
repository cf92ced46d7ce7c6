"""Neighbour search against brute force, and the work that its bounds save."""

import numpy as np
import pytest

from marquee.operators import neighbors
from marquee.operators.neighbors import exact_knn


def brute(queries, rows, k, exclude_self):
    out = {}
    for q, x in queries:
        found = sorted((float(np.sqrt(((x - y) ** 2).sum())), r) for r, y in rows if not (exclude_self and r == q))[:k]
        out |= {(q, i + 1): (r, round(d, 9)) for i, (d, r) in enumerate(found)}
    return out


@pytest.mark.parametrize("exclude_self", [False, True])
def test_equals_brute_force_with_fewer_distances(spark, monkeypatch, exclude_self):
    rng = np.random.default_rng(5)
    # Twelve groups far apart, whole-numbered so that ties abound, and one vector repeated beyond a block.
    points = np.concatenate([rng.integers(-3, 4, (40, 3)) + 100 * c for c in rng.integers(-5, 6, (12, 3))] + [np.full((90, 3), 7)]).astype(float)
    rows = list(enumerate(points))
    queries = rows[::6] + [(9999, np.array([1e6, 0.0, 0.0]))]
    table = lambda pairs, key: spark.createDataFrame([(int(i), v.tolist()) for i, v in pairs], f"{key} long, vec array<double>")
    compared, search = [], neighbors._search

    def counting(q, r, *args):
        sizes = {x.cell: x["count"] for x in r.groupBy("cell").count().collect()}
        compared.append(sum(x["count"] * sizes.get(x.cell, 0) for x in q.groupBy("cell").count().collect()))
        return search(q, r, *args)

    monkeypatch.setattr(neighbors, "_search", counting)
    got = exact_knn(table(queries, "qid"), table(rows, "rid"), 7, exclude_self, block_rows=30).collect()
    assert {(r.qid, r["rank"]): (r.rid, round(r.distance, 9)) for r in got} == brute(queries, rows, 7, exclude_self)
    assert sum(compared) < len(queries) * len(rows) / 2


def test_few_rows_and_none(spark):
    q = spark.createDataFrame([(1, [0.0]), (2, [5.0])], "qid long, vec array<double>")
    r = spark.createDataFrame([(1, [0.0]), (7, [9.0])], "rid long, vec array<double>")
    assert sorted((x.qid, x.rid) for x in exact_knn(q, r, 5, exclude_self=True).collect()) == [(1, 7), (2, 1), (2, 7)]
    assert exact_knn(q, r.where("false"), 5).count() == 0
    assert exact_knn(q.where("false"), r, 5).count() == 0


def test_few_pairs_are_measured_exactly():
    rng = np.random.default_rng(2)
    q, r = rng.normal(50, 1, (40, 16)), rng.normal(50, 1, (900, 16))
    row, col, distance = neighbors._candidates(q, r, 5, None)
    every = neighbors._distances(q, r)
    assert (distance == every[row, col]).all()
    assert set(zip(*np.nonzero(every <= np.sort(every, 1)[:, 4:5]))) <= set(zip(row, col))
    assert len(row) < 40 * 10
