"""Webhook parsing and the streaming tables: batch equivalence, redeliveries and restarts."""

import datetime as dt
import json
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marquee.plans import live_sales, webhooks
from marquee.plans.webhooks import json_leaves
from tests.compare import assert_same


def _order(oid, state, ref, amounts):
    ops = [{"operationType": "SALE", "productId": 1, "amount": a, "seats": []} for a in amounts]
    return {"orderDetailsData": {"orderId": oid, "orderState": state, "contactReference": ref, "operationDatas": ops}}


# Made-up webhook deliveries covering every payload shape the parser must handle.
PAYLOADS = {
    1: json.dumps(_order(10, " confirmed ", "CT-1", [5.0, None, 2.5])),
    2: json.dumps([{"eventType": "heartbeat"}, _order(11, "PENDING", "CT-2", [])]),
    3: '{"orderDetailsData": {"orderId": 12, "orderState": "x"',
    4: "",
    5: "null",
    6: "[]",
    7: "{}",
    8: json.dumps({"orderDetailsData": {"orderId": 13, "orderState": "PAID"}}),
    9: json.dumps([1, "a", _order(14, "cancelled", None, [1])]),
}


def _write(path: str, rows: list[tuple]) -> None:
    table = pa.table(
        {
            "webhook_id": pa.array([r[0] for r in rows], pa.int64()),
            "received_at": pa.array([r[1] for r in rows], pa.timestamp("us")),
            "trama": pa.array([r[2] for r in rows], pa.string()),
        }
    )
    pq.write_table(table, path)


def test_parse_order_shapes(spark):
    base = dt.datetime(2024, 1, 1)
    folder = tempfile.mkdtemp(prefix="webhooks-")
    rows = [(k, base, v) for k, v in PAYLOADS.items()] + [(1, base, PAYLOADS[1])]
    _write(f"{folder}/order_webhooks.parquet", rows)
    got = {r["webhook_id"]: r for r in webhooks.webhook_orders(spark, folder).collect()}
    assert len(got) == len(PAYLOADS)
    assert (got[1]["order_id"], got[1]["order_state"], got[1]["n_operations"], got[1]["total_amount"]) == (10, "CONFIRMED", 3, 7.5)
    assert (got[2]["order_id"], got[2]["n_operations"], got[2]["total_amount"]) == (11, 0, None)
    for k in (3, 4, 5, 6, 7):
        assert got[k]["order_id"] is None and got[k]["n_operations"] is None
    assert (got[8]["order_id"], got[8]["n_operations"]) == (13, 0)
    assert (got[9]["order_id"], got[9]["order_state"], got[9]["contact_reference"]) == (14, "CANCELLED", None)


def test_json_leaves():
    assert json_leaves('{"a": {"b": [1.50, true, null]}, "c": "x"}') == [("a_b_0", "1.50"), ("a_b_1", "true"), ("a_b_2", None), ("c", "x")]
    assert json_leaves("7") == [("", "7")]
    assert json_leaves("null") == [("", None)]
    assert json_leaves("[]") == [] and json_leaves("{}") == [] and json_leaves("{bad") == [] and json_leaves("NaN") == []


def test_flatten_leaf_count(spark, sf001):
    flat = webhooks.webhook_flatten(spark, sf001).groupBy("webhook_id").count().collect()
    counts = {r["webhook_id"]: r["count"] for r in flat}
    import pandas as pd

    raw = pd.read_parquet(f"{sf001}/order_webhooks.parquet").drop_duplicates("webhook_id")
    for wid, text in zip(raw["webhook_id"], raw["trama"]):
        assert counts.get(wid, 0) == len(json_leaves(text))


def test_order_state_stream_restart_and_late_delivery(spark):
    src = tempfile.mkdtemp(prefix="webhook-src-")
    run = tempfile.mkdtemp(prefix="webhook-run-")
    t = dt.datetime(2024, 3, 1, 12)
    _write(f"{src}/part-0.parquet", [(1, t, json.dumps(_order(7, "PENDING", "CT-a", [1]))), (2, t, PAYLOADS[5])])
    _write(f"{src}/part-1.parquet", [(3, t + dt.timedelta(hours=2), json.dumps(_order(7, "CONFIRMED", "CT-b", [1])))])
    first = {r["order_id"]: r for r in webhooks.run_order_state(spark, src, run, max_files_per_trigger=1).collect()}
    assert first[7]["order_state"] == "CONFIRMED" and first[7]["deliveries"] == 2
    # After a stop: a redelivery of webhook 3 and a late, older delivery arrive in a new file.
    _write(
        f"{src}/part-2.parquet",
        [
            (3, t + dt.timedelta(hours=2), json.dumps(_order(7, "CONFIRMED", "CT-b", [1]))),
            (4, t - dt.timedelta(days=3), json.dumps(_order(7, "CANCELLED", "CT-c", [1]))),
        ],
    )
    again = {r["order_id"]: r for r in webhooks.run_order_state(spark, src, run, max_files_per_trigger=1).collect()}
    row = again[7]
    assert (row["order_state"], row["contact_reference"], row["deliveries"]) == ("CONFIRMED", "CT-b", 3)
    assert row["first_seen"] == t - dt.timedelta(days=3) and row["last_seen"] == t + dt.timedelta(hours=2)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_live_event_sales_matches_batch(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(live_sales.live_event_sales_stream(spark, data_dir), data_dir, live_sales.LIVE_EVENT_SALES_SQL, rel=1e-7)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hourly_channel_sales_matches_batch(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(live_sales.hourly_channel_sales_stream(spark, data_dir), data_dir, live_sales.HOURLY_CHANNEL_SALES_SQL, rel=1e-7)


def test_session_totals_restart_does_not_double_count(spark, sf001):
    import pandas as pd

    lines = pd.read_parquet(f"{sf001}/ticket_lines.parquet")
    src = tempfile.mkdtemp(prefix="lines-src-")
    run = tempfile.mkdtemp(prefix="lines-run-")
    half = len(lines) // 2
    lines.iloc[:half].to_parquet(f"{src}/a.parquet", index=False)
    live_sales.run_session_totals(spark, src, run).collect()
    lines.iloc[half:].to_parquet(f"{src}/b.parquet", index=False)
    resumed = live_sales.run_session_totals(spark, src, run)
    assert_same(resumed, sf001, live_sales.LIVE_EVENT_SALES_SQL, rel=1e-7)
