"""Insurance proration rules and the seating-zone lookup on made-up sales lines and movements."""

import datetime as dt
import tempfile

import pandas as pd
import pytest

from marquee.plans import insurance, seating
from marquee.sources.schemas import TICKET_LINES

T0 = dt.datetime(2023, 5, 1, 10)


def _line(order, kind, op, code, revenue, ins_itx=0.0, ins_etx=0.0, perf=1.0, when=T0):
    row = {f.name: None for f in TICKET_LINES.fields}
    row.update(
        file_number=order, t_order_contact_id=1, t_product_id=100.0, t_performance_id=perf, product_code=code,
        t_operation_type=op, t_operation_kind=kind, reference_date=when, net_sold_t_qty=1, net_sold_c_qty=0,
        net_sold_tkt_amt_itx=revenue, insured_amt_itx=ins_itx, insured_amt_etx=ins_etx, charge_amt_itx=0.0, charge_amt_etx=0.0,
    )
    return row


def _folder(spark, rows) -> str:
    folder = tempfile.mkdtemp(prefix="lines-")
    names = TICKET_LINES.fieldNames()
    spark.createDataFrame([tuple(r[n] for n in names) for r in rows], TICKET_LINES).write.parquet(f"{folder}/ticket_lines.parquet")
    return folder


def test_insurance_spread_by_revenue(spark):
    # Made-up order 1: two insured tickets and an insurance line of 119 (100 net of tax).
    rows = [
        _line(1, "SIMPLE_PRODUCT", "SALE", "P1", 300.0, 10.0, 8.0),
        _line(1, "SIMPLE_PRODUCT", "SALE", "P1", 100.0, 10.0, 8.0),
        _line(1, "SIMPLE_PRODUCT", "SALE", "INS_CANCEL", 119.0),
        _line(1, "PRODUCT_COMPOSITION", "SALE", "P2", 50.0, 10.0, 8.0),
    ]
    got = insurance.prorate_insurance(spark, _folder(spark, rows)).orderBy("product_code", "net_sold_tkt_amt_itx").toPandas()
    ticket = got[got.product_code == "P1"].sort_values("net_sold_tkt_amt_itx")["prorated_insurance_etx"].tolist()
    assert ticket == pytest.approx([25.0, 75.0])
    assert got.loc[got.product_code == "P2", "prorated_insurance_etx"].iloc[0] == 0.0


def test_reversal_when_only_insurance_refunded(spark):
    later = T0 + dt.timedelta(days=3)
    rows = [
        _line(2, "SIMPLE_PRODUCT", "SALE", "P1", 200.0, 5.0, 4.0),
        _line(2, "SIMPLE_PRODUCT", "SALE", "INS_CANCEL", 119.0),
        _line(2, "SIMPLE_PRODUCT", "REFUND", "INS_CANCEL", -119.0, perf=None, when=later),
    ]
    out = insurance.insurance_reversals(spark, _folder(spark, rows)).toPandas()
    rev = out[out.is_reversal]
    assert len(rev) == 1
    r = rev.iloc[0]
    assert r["t_operation_type"] == "REFUND" and r["reference_date"] == later
    assert r["net_sold_tkt_amt_itx"] == 0 and r["net_sold_t_qty"] == 0
    sale = out[(~out.is_reversal) & (out.product_code == "P1")].iloc[0]
    assert r["prorated_insurance_etx"] == pytest.approx(-sale["prorated_insurance_etx"])


def test_zone_lookup_rules_and_reclassification(spark):
    # Made-up movements: one category whose areas disagree, one by keyword, one by default.
    rows = [
        ("ARENA X", "oriental", "PALCOS NORTE", T0),
        ("ARENA X", "ORIENTAL", "sin area", T0),
        ("ARENA X", "Suite A", None, T0),
        ("ARENA X", "NORTE", "Balcon 2", T0),
        ("ARENA X", "NORTE", "Balcon 2", T0),
        ("ARENA X", "ZONA A", "sin area", T0),
    ]
    folder = tempfile.mkdtemp(prefix="moves-")
    pd.DataFrame(rows, columns=["site", "logical_seat_category", "physical_area", "movement_time"]).to_parquet(
        f"{folder}/seat_movements.parquet", index=False
    )
    got = {(r["site"], r["seat_category"]): (r["zone"], r["reclassified"]) for r in seating.zone_lookup(spark, folder).collect()}
    assert got[("ARENA X", "ORIENTAL")] == ("STANDS", True)
    assert got[("ARENA X", "SUITE A")] == ("SUITES", False)
    assert got[("ARENA X", "NORTE")] == ("BALCONY", False)
    assert got[("ARENA X", "ZONA A")] == ("GENERAL", False)
