"""Nearest neighbours against brute force, ties and odd vectors included."""

import numpy as np

from marquee.llm.vector_join import nearest_neighbours, tile_neighbours


def test_equals_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 24)).astype(np.float32)
    vectors[50:90] = vectors[40]
    monkeypatch.setattr("marquee.llm.vector_join.QUERY_BLOCK", 7)
    monkeypatch.setattr("marquee.llm.vector_join.CANDIDATE_BLOCK", 60)
    rows = [(i, v.tolist(), "x", 1.0) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [float("inf")] * 24, [None] + [1.0] * 23, [9.0] * 5]
    rows += [(1000 + 10 * i, v, "x", 1.0) for i, v in enumerate(odd)] + [(None, [9.0] * 24, "x", 1.0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, width string, score double")
    got = nearest_neighbours(table.where("vec_id % 10 = 0"), table, k=20).collect()
    wide = vectors.astype(float)
    want = {}
    for q in range(0, 300, 10):
        score = wide @ wide[q]
        order = [int(i) for i in np.lexsort((np.arange(300), -np.round(score, 9))) if i != q][:20]
        want |= {(q, r + 1): (i, score[i]) for r, i in enumerate(order)}
    assert {(r.query_id, r.rank) for r in got} == set(want)
    for r in got:
        assert r.vec_id == want[r.query_id, r.rank][0] and abs(r.score - want[r.query_id, r.rank][1]) < 1e-12


def test_few_candidates_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest_neighbours(table.where("vec_id = 1"), table).collect()] == [(1, 1, 2, 5.0)]
    assert nearest_neighbours(table.limit(0), table).count() == 0
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_wide_vectors_stay_exact():
    rng = np.random.default_rng(0)
    c = rng.normal(size=(50, 2500))
    found = tile_neighbours(np.array([-1]), c[:1], np.arange(50), c, 3)
    assert sorted(i for _, i, _ in found) == sorted(np.argsort(-(c @ c[0]))[:3].tolist())
