"""Event success, price tree and price history against NumPy, plain rules and SQL."""

import datetime as dt
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marquee.operators.relational import carry_forward
from marquee.plans import events, warehouse
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_event_success_equals_numpy(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    feats = ["min_price", "sessions", "mean_lead_days", "capacity"]
    card = warehouse.event_scorecard(spark, data_dir).toPandas().dropna(subset=["label", *feats]).sort_values("product_id")
    test = (card.product_id % 5 == 0).to_numpy()
    x = card[feats].to_numpy(float)
    low, high = x[~test].min(0), x[~test].max(0)
    x = (x - low) / np.where(high > low, high - low, 1)
    at = x @ np.linalg.svd(x[~test], full_matrices=False)[2][:2].T
    ids, labels = card.product_id.to_numpy(), card.label.to_numpy()
    want = {}
    for i in np.flatnonzero(test):
        d = np.sqrt(((at[~test] - at[i]) ** 2).sum(1))
        near = np.lexsort((ids[~test], np.round(d, 12)))[:3]
        votes = Counter(labels[~test][near])
        want[ids[i]] = (labels[i], min(votes, key=lambda v: (-votes[v], v)), ids[~test][near].tolist())
    got = events.event_success_prediction(spark, data_dir).collect()
    assert len(want) > 3 and {r.product_id: (r.label, r.prediction, r.neighbours) for r in got} == want


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_price_tree_beats_the_mean_of_the_seat_category(spark, data_root, folder):
    df = pd.read_parquet(f"{data_root}/{folder}/ticket_lines.parquet")
    df = df[(df.t_operation_type == "SALE") & df.t_operation_kind.isin(["SINGLE_ENTRY", "PRODUCT_COMPOSITION", "SIMPLE_PRODUCT"]) & (df.product_code != "INS_CANCEL") & (df.unit_amt_itx > 0)]
    seat, price, test = df.logical_seat_category.str.strip().str.upper().fillna("-"), df.unit_amt_itx, df.file_number % 5 == 0
    plain = seat[test].map(price[~test].groupby(seat[~test]).mean()).fillna(price[~test].mean())
    plain_r2 = 1 - ((price[test] - plain) ** 2).sum() / ((price[test] - price[test].mean()) ** 2).sum()
    got = {r.split: r for r in events.ticket_price_tree(spark, f"{data_root}/{folder}").collect()}
    assert {s: r["rows"] for s, r in got.items()} == {"train": (~test).sum(), "test": test.sum()}
    assert got["test"].r2 >= plain_r2
    for name, rows in (("train", ~test), ("test", test)):
        assert got[name].r2 == pytest.approx(1 - got[name].rmse ** 2 / price[rows].var(ddof=0), abs=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_history_matches_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(events.event_price_history(spark, data_dir), data_dir, events.EVENT_PRICE_HISTORY_SQL)


def test_values_are_carried_across_ranges(spark):
    # One long series, cut by several range bounds with long gaps over them, and two short ones.
    known = {(1, 0): 5.0, (1, 3): 6.0, (1, 700): 7.0, (2, 2): 8.0}
    rows = [(s, d, known.get((s, d))) for s, n in ((1, 1000), (2, 5), (3, 4)) for d in range(n)]
    df = spark.createDataFrame(rows, "series long, day int, price double").repartition(5)
    got = carry_forward(df, "series", F.col("day"), "price", F.col("day") / 1000, partitions=9).collect()
    want, last = {}, {}
    for s, d, p in rows:
        last[s] = p if p is not None else last.get(s)
        want[s, d] = last[s]
    assert len(got) == len(rows) and {(r.series, r.day): r.carried_value for r in got} == want
