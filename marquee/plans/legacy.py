"""Unifying a legacy ticketing feed with current sales.

The legacy feed uses its own column names, keeps cancelled and test rows,
and one of its years was reloaded upstream as a separate patch table. The
job keeps valid legacy rows, replaces the patched year by the patch, maps
columns to the current sales schema, and stacks the result on current
sales, with ``source`` telling the two apart. Legacy orders already present
in current sales are taken from current sales only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import upper_trim

# Legacy feed column -> current sales column.
LEGACY_COLUMNS = {
    "order_ref": "file_number",
    "customer_ref": "t_order_contact_id",
    "event_code": "t_product_id",
    "session_code": "t_performance_id",
    "event_name": "product",
    "item_code": "product_code",
    "operation": "t_operation_type",
    "line_kind": "t_operation_kind",
    "seat_zone": "logical_seat_category",
    "venue": "site",
    "channel_name": "sales_channel",
    "sold_at": "reference_date",
    "tickets": "net_sold_t_qty",
    "comps": "net_sold_c_qty",
    "gross_amount": "net_sold_tkt_amt_itx",
}
# Legacy statuses of rows that count as sales.
VALID_STATUSES = ("OK", "PAID")
# Legacy event names of test events.
TEST_MARKERS = ("PRUEBA", "TEST")


def valid_legacy(legacy: DataFrame) -> DataFrame:
    is_test = F.lit(False)
    for marker in TEST_MARKERS:
        is_test = is_test | upper_trim("event_name").contains(marker)
    return legacy.where(upper_trim("status").isin(*VALID_STATUSES) & ~F.coalesce(is_test, F.lit(False)))


def unify_legacy_sales(legacy: DataFrame, patch: DataFrame, current: DataFrame, patch_year: int) -> DataFrame:
    """Current sales plus valid, patched, mapped legacy rows; ``source`` is 'current' or 'legacy'."""
    year = F.year("sold_at")
    kept = valid_legacy(legacy).where(year.isNull() | (year != patch_year))
    patched = kept.unionByName(valid_legacy(patch).where(year == patch_year))
    mapped = patched.select(
        *[F.col(src).cast(current.schema[dst].dataType).alias(dst) for src, dst in LEGACY_COLUMNS.items()]
    )
    missing = [f for f in current.schema.fields if f.name not in mapped.columns]
    mapped = mapped.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing]).select(*current.columns)
    return current.withColumn("source", F.lit("current")).unionByName(mapped.withColumn("source", F.lit("legacy")))
