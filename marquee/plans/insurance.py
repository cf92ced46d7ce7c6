"""Cancellation insurance on sales lines: proration over ticket lines and refund reversals.

Insurance is sold per order, so its premium (net of tax) is spread over the
order's ticket lines by revenue:

* An order has one premium for its sales and, if the insurance was refunded,
  a negative one for its refunds. It is the insurance line's revenue without
  tax; a line loaded twice counts once. An insured order without an insurance
  line takes the insured amount that its lines state.
* The ticket lines of the same operation share the premium by revenue, or
  equally when they have none. Fees, package components and the insurance
  lines themselves take 0, and so do refunded tickets whose insurance was kept.

When only the insurance of an order was refunded, no refunded ticket line can
carry the negative premium. Reversal rows are added instead: copies of the
order's sold ticket lines with zero measures, the negated insurance, and the
refund's date and operation type.

Order figures are one grouped aggregate joined back on the order, not windows,
so a very large order is split across tasks by the skew handling of the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.common import INSURANCE_CODE, id_long, lines

# Tax factor included in the insurance line's revenue.
TAX_FACTOR = 1.19
# Line kinds that are sold as tickets and can be refunded or reversed.
EVENT_KINDS = ("SINGLE_ENTRY", "SIMPLE_PRODUCT", "COMPOSED_PRODUCT")
# Measures set to zero on reversal rows.
ZEROED_MEASURES = ("net_sold_t_qty", "net_sold_c_qty", "net_sold_tkt_amt_itx", "charge_amt_itx", "charge_amt_etx", "insured_amt_itx", "insured_amt_etx")


def _is_insurance() -> Column:
    return F.coalesce(F.col("product_code") == INSURANCE_CODE, F.lit(False))


def _is_ticket() -> Column:
    return ~_is_insurance() & F.coalesce(F.col("t_operation_kind").isin(*EVENT_KINDS), F.lit(False))


def _prorated(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Sale and refund lines with their share of the premium and their order's figures, and the line columns."""
    df = lines(spark, data_dir).where(F.col("t_operation_type").isin("SALE", "REFUND"))
    df = df.withColumn("product_id", id_long("t_product_id")).withColumn("performance_id", id_long("t_performance_id"))
    revenue = F.abs(F.coalesce("net_sold_tkt_amt_itx", F.lit(0.0)))
    figures = [F.max(F.when(F.col("insured_amt_etx") != 0, F.abs("insured_amt_etx"))).alias("_insured")]
    for op in ("SALE", "REFUND"):
        of = F.col("t_operation_type") == op
        figures += [
            (F.max(F.when(of & _is_insurance(), revenue)) / TAX_FACTOR).alias(f"_{op}_premium"),
            F.sum(F.when(of & _is_ticket(), revenue)).alias(f"_{op}_revenue"),
            F.count(F.when(of & _is_ticket(), 1)).alias(f"_{op}_tickets"),
        ]
    figures.append(F.max(F.when((F.col("t_operation_type") == "REFUND") & _is_insurance(), F.col("reference_date"))).alias("_refund_date"))
    joined = df.join(df.groupBy("file_number").agg(*figures), "file_number", "left")

    def share(op: str) -> Column:
        total = F.col(f"_{op}_revenue")
        return F.when(total > 0, revenue / total).otherwise(F.lit(1.0) / F.col(f"_{op}_tickets"))

    sold = F.coalesce("_SALE_premium", "_insured", F.lit(0.0)) * share("SALE")
    refunded = -F.coalesce("_REFUND_premium", F.lit(0.0)) * share("REFUND")
    part = F.when(_is_ticket(), F.when(F.col("t_operation_type") == "SALE", sold).otherwise(refunded)).otherwise(0.0)
    return joined.withColumn("prorated_insurance_etx", part), df.columns


def prorate_insurance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale and refund lines with ``prorated_insurance_etx``, the line's share of its order's insurance."""
    prorated, columns = _prorated(spark, data_dir)
    return prorated.select(*columns, "prorated_insurance_etx")


def insurance_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorated lines plus reversal rows for orders whose insurance alone was refunded (``is_reversal``)."""
    prorated, columns = _prorated(spark, data_dir)
    alone = F.col("_REFUND_premium").isNotNull() & (F.col("_REFUND_tickets") == 0)
    changed = {
        "reference_date": F.col("_refund_date"),
        "t_operation_type": F.lit("REFUND"),
        "prorated_insurance_etx": -F.col("prorated_insurance_etx"),
        **{c: F.lit(0).cast(prorated.schema[c].dataType) for c in ZEROED_MEASURES},
    }
    reversals = prorated.where(alone & _is_ticket() & (F.col("t_operation_type") == "SALE")).withColumns(changed)
    out = [*columns, "prorated_insurance_etx"]
    return prorated.select(*out, F.lit(False).alias("is_reversal")).unionByName(reversals.select(*out, F.lit(True).alias("is_reversal")))
