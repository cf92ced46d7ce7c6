"""Kernel margins that are trained without storing the kernel's features."""

import numpy as np

from marquee.operators.training import KernelMargins, packed, spread


def rings(spark, rows):
    """Three rings around one another, which no straight line separates."""
    rng = np.random.default_rng(4)
    label, angle = rng.integers(0, 3, rows), rng.uniform(0, 2 * np.pi, rows)
    radius = label + 1 + rng.normal(0, 0.1, rows)
    data = [(i, 2 * int(c), [float(r * np.cos(a)), float(r * np.sin(a))]) for i, (c, r, a) in enumerate(zip(label, radius, angle))]
    return spark.createDataFrame(data, "image_id long, label int, vec array<double>")


def test_margins_separate_rings(spark):
    rows = rings(spark, 600)
    model = KernelMargins(2, 200, 1.0, 7, [0, 2, 4]).fit(rows, max_iter=30, penalty=1e-3)
    found = rows.mapInArrow(model.predict, "image_id long, label int, prediction int").collect()
    assert {r.prediction for r in found} == {0, 2, 4}
    assert np.mean([r.label == r.prediction for r in found]) > 0.95


def test_only_the_given_vectors_are_kept(spark):
    blocks = packed(rings(spark, 500))
    assert sum(len(r.x) for r in blocks.collect()) == 500 * 2 * 8
    blocks.unpersist()


def test_rows_of_one_file_are_dealt_to_several_tasks(spark):
    rows = spark.range(20_000).coalesce(1)
    assert spread(rows, "id").rdd.getNumPartitions() == min(4, spark.sparkContext.defaultParallelism)
