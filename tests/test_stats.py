"""Distributed statistics operators against plain NumPy and pandas results."""

import numpy as np
import pandas as pd
import pytest
from marquee.operators.stats import exact_percentiles, global_running_sum, keyed_running_sum, mahalanobis_outliers, pairwise_correlations
from pyspark.sql import functions as F


def test_global_running_sum_matches_cumsum_and_repeats(spark):
    rng = np.random.default_rng(3)
    # Made-up values, with repeated order keys, more rows than one range sample holds.
    pdf = pd.DataFrame({"k": rng.integers(0, 5000, 40000), "v": rng.integers(-3, 10, 40000)})
    df = spark.createDataFrame(pdf).repartition(7)
    out = global_running_sum(df, ["k"], "v", "cum", partitions=16)
    got = out.groupBy("k").agg({"cum": "max"}).toPandas().set_index("k")["max(cum)"].sort_index()
    want = pdf.groupby("k")["v"].sum().sort_index().cumsum()
    # Within equal keys the order is free, but the running sum after the last of them is fixed.
    first = out.toPandas()
    second = out.toPandas()
    assert sorted(first["cum"]) == sorted(second["cum"])
    by_key = first.groupby("k")["cum"].apply(lambda s: s.tolist())
    for k, sums in by_key.items():
        assert want[k] in sums
    assert len(got) == len(want)


def test_exact_percentiles_linear(spark):
    vals = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    row = exact_percentiles(df, "x", {"p25": 0.25, "p50": 0.5, "p90": 0.9}).first()
    clean = np.array([v for v in vals if v is not None])
    assert row["p25"] == pytest.approx(np.percentile(clean, 25))
    assert row["p50"] == pytest.approx(np.percentile(clean, 50))
    assert row["p90"] == pytest.approx(np.percentile(clean, 90))


def test_pairwise_correlations_null_and_constant(spark):
    # Made-up rows: b is constant where a is present, c has a NULL.
    df = spark.createDataFrame([(1.0, 2.0, 1.0), (2.0, 2.0, None), (3.0, 2.0, 5.0), (4.0, 2.0, 2.0)], "a double, b double, c double")
    out = {(r["col_a"], r["col_b"]): r for r in pairwise_correlations(df, ["c", "a", "b"]).collect()}
    assert out[("a", "b")]["correlation"] is None and out[("a", "b")]["n"] == 4
    assert out[("a", "c")]["n"] == 3
    assert out[("a", "c")]["correlation"] == pytest.approx(np.corrcoef([1, 3, 4], [1, 5, 2])[0, 1])


def test_keyed_running_sum_with_a_hot_key(spark):
    from pyspark.sql import functions as F

    from marquee.operators.stats import keyed_running_sum

    rng = np.random.default_rng(9)
    n = 30000
    # Made-up rows: key 7 holds a third of them; some values are NULL.
    keys = np.where(np.arange(n) % 3 == 0, 7, rng.integers(0, 400, n))
    t = rng.integers(0, 10_000, n)
    vals = rng.normal(size=n)
    vals[rng.random(n) < 0.05] = np.nan
    pdf = pd.DataFrame({"k": keys, "t": t, "id": np.arange(n), "v": vals})
    df = spark.createDataFrame(pdf).withColumn("v", F.when(~F.isnan("v"), F.col("v")))
    within = F.col("t") / F.lit(10_000.0)
    got = keyed_running_sum(df, "k", [F.col("t"), F.col("id")], "v", "cum", seq_out="seq", within=within, partitions=16).toPandas()
    want = pdf.sort_values(["k", "t", "id"]).copy()
    want["seq"] = want.groupby("k").cumcount() + 1
    # SQL's running SUM skips NULLs: a NULL row carries the total so far.
    want["cum"] = want.groupby("k")["v"].transform(lambda s: s.fillna(0.0).cumsum())
    seen = want.groupby("k")["v"].transform(lambda s: s.notna().cumsum())
    want.loc[seen == 0, "cum"] = np.nan
    merged = want.merge(got, on="id", suffixes=("_w", "_g"))
    assert len(merged) == n
    assert (merged["seq_w"] == merged["seq_g"]).all()
    both = merged["cum_w"].notna()
    assert (both == merged["cum_g"].notna()).all()
    assert np.allclose(merged.loc[both, "cum_w"], merged.loc[both, "cum_g"], rtol=1e-9, atol=1e-9)


def test_kolmogorov_tail_for_small_and_large_values():
    from marquee.operators.distributions import kolmogorov_sf

    want = {0.01: 1.0, 0.5: 0.9639452436648751, 1.0: 0.26999967167735456, 1.36: 0.04948587675537788}
    assert {x: kolmogorov_sf(x) for x in want} == pytest.approx(want, abs=1e-12)


def test_running_sums_of_an_empty_table(spark):
    none = spark.createDataFrame([], "k long, v long")
    assert keyed_running_sum(none, "k", [F.col("v")], "v", "s").count() == 0
    assert global_running_sum(none, ["v"], "v", "s").count() == 0


def test_running_sum_cuts_a_dominant_group(spark):
    rows = [("a", float(x), 1) for x in range(3000)] + [("b", 5.0, 2), ("b", 1e6, 3), (None, 7.0, 4), (None, None, 5)]
    df = spark.createDataFrame(rows, "g string, v double, n int").repartition(8)
    summed = global_running_sum(df, ["v"], "n", "upto", by=["g"], total_col="all")
    got = {(r.g, r.v): (r.upto, r["all"]) for r in summed.collect()}
    want = {("a", float(x)): (x + 1, 3000) for x in range(3000)}
    assert got == want | {("b", 5.0): (2, 5), ("b", 1e6): (5, 5), (None, None): (5, 9), (None, 7.0): (9, 9)}


def test_robust_centre_settles_on_rows_of_many_tasks(spark, monkeypatch):
    """Sums of several tasks differ in their last digits from step to step; the steps must end all the same."""
    scale = [F.exp(F.randn(seed=i) * 2 + 10) for i in range(3)]
    rows = spark.range(0, 60_000, 1, 8).select(scale[0].alias("a"), (scale[0] + scale[1]).alias("b"), scale[2].alias("c"))
    inverse, steps = np.linalg.pinv, []

    def counted(cov):
        steps.append(1)
        assert len(steps) < 20
        return inverse(cov)

    monkeypatch.setattr(np.linalg, "pinv", counted)
    out = mahalanobis_outliers(rows, ["a", "b", "c"])
    assert out.where("is_outlier").count() == 600
