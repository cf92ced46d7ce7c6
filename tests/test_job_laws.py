"""Laws of the insurance, payload, profile, publishing and regression jobs."""

import tempfile

import numpy as np
import pandas as pd
import pytest

from marquee.operators.regression import least_squares
from marquee.plans import common, customers, embeddings, insurance, sales_stats, warehouse, webhooks
from pyspark.sql import functions as F


def test_ticket_lines_carry_the_whole_premium(spark, sf001):
    got = insurance.prorate_insurance(spark, sf001).toPandas()
    part = got.prorated_insurance_etx
    is_ins = got.product_code == "INS_CANCEL"
    ticket = ~is_ins & got.t_operation_kind.isin(insurance.EVENT_KINDS)
    assert part.notna().all()
    assert (part[~ticket] == 0).all()
    premium = got[is_ins].assign(p=got.net_sold_tkt_amt_itx.abs() / 1.19).groupby(["file_number", "t_operation_type"]).p.max()
    spread = got[ticket].groupby(["file_number", "t_operation_type"]).prorated_insurance_etx.sum()
    both = pd.concat([premium, spread], axis=1, join="inner")
    assert len(both) > 100
    np.testing.assert_allclose(both.p, both.prorated_insurance_etx.abs(), rtol=1e-9)


def test_reversals_cancel_the_sale(spark, sf001):
    got = insurance.insurance_reversals(spark, sf001).toPandas()
    orders = got.loc[got.is_reversal, "file_number"].unique()
    assert len(orders)
    left = got[got.file_number.isin(orders)].groupby("file_number").prorated_insurance_etx.sum()
    assert left.abs().max() < 1e-6


@pytest.mark.parametrize(
    "text,valid",
    [('{"a": 1}', True), ('[{"a": 1}, {}]', True), ('{"a": 1} x', False), ('{"a": 1}] x', False), ('{"a": 1}, {"b": 2}', False), ('{"a": ', False), ("", False)],
)
def test_text_behind_a_json_value_makes_it_invalid(spark, text, valid):
    assert spark.createDataFrame([(text,)], "t string").select(webhooks.is_json(F.col("t"))).first()[0] is valid


def test_signs_of_zero_are_one_value(spark):
    rows = sales_stats.profile(spark.createDataFrame([(0.0,), (-0.0,), (1.0,), (None,)], "x double")).collect()
    assert [(r.distinct_values, r.nulls) for r in rows] == [(2, 1)]


def test_published_table_follows_the_latest_run(spark, sf001):
    first = warehouse.conform_sales(spark, sf001)
    current = common.published_name(sf001, "conformed_sales")
    files = set(spark.table(current).inputFiles())
    assert files == set(first.inputFiles())
    warehouse.conform_sales(spark, sf001)
    assert files.isdisjoint(spark.table(current).inputFiles())


def test_least_squares_finds_a_known_line(spark):
    df = spark.range(50).select(F.col("id").cast("double").alias("x"), (3.0 + 2.0 * F.col("id")).alias("y"))
    fit, r2, n = least_squares(df, {"intercept": F.lit(1.0), "x": F.col("x")}, F.col("y"))
    assert (fit["intercept"], fit["x"], r2, n) == (pytest.approx(3.0), pytest.approx(2.0), pytest.approx(1.0), 50)


def test_event_demand_matches_numpy(spark, sf001):
    feats = ["mean_price", "sessions", "mean_lead_days"]
    events = customers.event_features(spark, sf001).dropna().toPandas()
    x, y = events[feats].to_numpy(), events.paid_tickets.to_numpy()
    z = np.c_[np.ones(len(x)), (x - x.mean(0)) / x.std(0)]
    want = np.linalg.lstsq(z, y, rcond=None)[0]
    got = customers.event_demand_regression(spark, sf001).toPandas()
    straight = got[got.degree == 1].set_index("term")
    np.testing.assert_allclose(straight.coef[["intercept", *feats]], want, rtol=1e-6)
    assert straight.r2.iloc[0] == pytest.approx(1 - ((y - z @ want) ** 2).sum() / ((y - y.mean()) ** 2).sum())
    assert len(got) == 14 and got[got.degree == 2].r2.iloc[0] >= straight.r2.iloc[0]


def test_image_network_is_near_the_centroid_rule(spark, sf001):
    df = pd.read_parquet(f"{sf001}/image_features.parquet").dropna(subset=["label"])
    x, label, test = np.stack(df.features), df.label.to_numpy().astype(int), (df.image_id % 5 == 0).to_numpy()
    classes = np.unique(label[~test])
    centres = np.stack([x[~test & (label == c)].mean(0) for c in classes])
    nearest = classes[((x[test][:, None] - centres) ** 2).sum(-1).argmin(1)]
    got = {r["split"]: r for r in embeddings.embedding_mlp_classifier(spark, sf001).collect()}
    assert (got["test"]["rows"], got["train"]["rows"]) == (test.sum(), (~test).sum())
    assert got["test"]["accuracy"] >= 0.9 * (nearest == label[test]).mean()
