"""Retail reports against their SQL statements, run by DuckDB over the same files."""

import pytest

from marquee.plans import retail
from tests.compare import assert_same

CASES = [
    (retail.revenue_by_region_nation, retail.REVENUE_BY_REGION_NATION_SQL),
    (retail.nth_highest_order_total, retail.NTH_HIGHEST_ORDER_TOTAL_SQL),
    (retail.top_brands_by_quantity, retail.TOP_BRANDS_BY_QUANTITY_SQL),
    (retail.parts_above_average_price, retail.PARTS_ABOVE_AVERAGE_PRICE_SQL),
    (retail.customer_orders_in_period, retail.CUSTOMER_ORDERS_IN_PERIOD_SQL),
    (retail.customer_running_totals, retail.CUSTOMER_RUNNING_TOTALS_SQL),
    (retail.orders_priority_pivot, retail.ORDERS_PRIORITY_PIVOT_SQL),
    (retail.lineitem_measures_long, retail.LINEITEM_MEASURES_LONG_SQL),
    (retail.orders_without_lines, retail.ORDERS_WITHOUT_LINES_SQL),
    (retail.customer_spend_view, retail.CUSTOMER_SPEND_VIEW_SQL),
    (retail.user_event_gaps, retail.USER_EVENT_GAPS_SQL),
    (retail.top_balances_per_nation, retail.TOP_BALANCES_PER_NATION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, query, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(query(spark, data_dir), data_dir, sql)


def test_spend_view_is_registered(spark, sf001):
    retail.customer_spend_view(spark, sf001, min_spend=1_000_000.0)
    n = spark.sql("SELECT COUNT(*) FROM customer_spend WHERE spend < 1000000").first()[0]
    assert n == 0
