"""Comparing a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "ticket_lines", "event_capacity", "contacts", "payments", "card_gateway", "bank_gateway", "seat_movements",
    "order_webhooks", "money_transfers", "churn_accounts", "towns", "place_aliases", "customer", "orders",
    "lineitem", "part", "supplier", "nation", "region", "events", "embeddings",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def normalized(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)) or isinstance(b, float) and isinstance(a, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(df: DataFrame, data_dir: str, sql: str, digits: int = 6, rel: float = 1e-9) -> None:
    """Same columns (by name, in order) and the same multiset of rows; doubles equal within ``rel``.

    Rows are paired after sorting on values rounded to ``digits`` figures.
    """
    cols, expected = duckdb_rows(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got_rows = [tuple(_norm(v, 17) for v in r) for r in df.collect()]
    want_rows = [tuple(_norm(v, 17) for v in r) for r in expected]
    assert len(got_rows) == len(want_rows), (len(got_rows), len(want_rows))

    def key(r):
        return tuple((x is None, str(_norm(x, digits))) for x in r)

    got, want = sorted(got_rows, key=key), sorted(want_rows, key=key)
    mismatches = [(g, w) for g, w in zip(got, want) if not _close(g, w, rel)]
    assert not mismatches, mismatches[:5]
