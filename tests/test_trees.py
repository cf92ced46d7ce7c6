"""Trees grown side by side: forests whose large nodes are cut by all tasks, and boosted fits that share their passes."""

from functools import partial

import numpy as np
import pytest

from marquee.operators import trees
from marquee.operators.trees import BINS, Boosting, Forest, bin_edges, pack_fits, pack_rows, quantiles, score_fits


def rings(n):
    """Points whose label is the ring around the centre they lie in; every fifth is for testing."""
    x = np.random.default_rng(3).normal(size=(n, 4))
    label = np.digitize(np.hypot(x[:, 0], x[:, 1]), [0.8, 1.5])
    return [(v.tolist(), int(y), i % 5 == 0) for i, (v, y) in enumerate(zip(x, label))]


@pytest.mark.parametrize("largest", [50_000, 300])
def test_forest_learns_with_and_without_large_nodes(spark, monkeypatch, largest):
    monkeypatch.setattr(trees, "NODE_ROWS", largest)
    rows = spark.createDataFrame(rings(3000), "vec array<double>, label int, is_test boolean").repartition(3)
    edges = bin_edges(list(rows.agg(*quantiles("vec", 4, BINS - 1)).first()))
    blocks = rows.mapInArrow(partial(pack_rows, edges=edges), "block long, bins binary, y binary, test binary").persist()
    share = {}
    for n in (1, 30):
        forest = Forest(n, 4, 3, depth=30, seed=1)
        got = forest.fit_predict(blocks, 2400).collect()
        assert len(got) == 3000 and (len(forest.top[0][0]) > 1) == (largest == 300)
        for test in (False, True):
            hits = [r.label == r.prediction for r in got if r.is_test == test]
            share[n, test] = sum(hits) / len(hits)
    assert share[1, False] > 0.97 and share[1, True] > 0.85 and share[30, True] > 0.88


def test_boosted_fits_learn_from_their_own_rows_only(spark):
    x = np.random.default_rng(5).normal(size=(2000, 3))
    # The first fit sees rows whose label follows the first feature, the second fit those that follow the other way round.
    rows = [(v.tolist(), [i % 2 == 0, i % 2 == 1], float((v[0] > 0.3) == (i % 2 == 0)), 1.0) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "vec array<double>, used array<boolean>, label double, weight double").repartition(3)
    edges = np.stack([bin_edges(list(df.agg(*quantiles("vec", 3, BINS - 1)).first()))] * 2)
    blocks = df.mapInArrow(partial(pack_fits, edges=edges), "bins binary, used binary, y binary, w binary").persist()
    model = Boosting(2, 3, depth=3, iterations=10).fit(blocks)
    points = df.select("vec").mapInArrow(partial(score_fits, edges=edges, model=model), "p array<double>").collect()
    assert len(points) == 2000
    assert np.mean([(r.p[0] > 0.5) != (r.p[1] > 0.5) for r in points]) > 0.95
