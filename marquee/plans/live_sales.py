"""Streaming sales totals: per event session, and per hour and sales channel.

Both read the sales lines as a stream with the declared schema and keep
running aggregates in Spark's state store (see ``marquee.streaming.upserts``
for how the keyed tables are written and read). No watermark is set: a line
counts wherever it belongs however late it arrives, so state grows with the
number of keys (sessions; hour, channel and order), not with the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from marquee.plans.common import channel, dataset_tag, id_long, is_ticket_scope
from marquee.session import work_path
from marquee.sources.tables import read_table_stream, table_path
from marquee.streaming.upserts import latest_rows, run_to_completion

SESSION_SCHEMA = StructType(
    [
        StructField("product_id", LongType()),
        StructField("performance_id", LongType()),
        StructField("paid_tickets", LongType()),
        StructField("revenue", DoubleType()),
        StructField("lines", LongType()),
        StructField("last_sale", TimestampNTZType()),
    ]
)
ORDER_HOUR_SCHEMA = StructType(
    [
        StructField("hour_start", TimestampNTZType()),
        StructField("channel", StringType()),
        StructField("file_number", LongType()),
        StructField("revenue", DoubleType()),
        StructField("paid_tickets", LongType()),
    ]
)


def sales_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ticket-scope sales lines under ``source`` as a stream."""
    return read_table_stream(spark, source, "ticket_lines", max_files_per_trigger).where(is_ticket_scope())


def session_totals_stream(lines: DataFrame) -> DataFrame:
    return lines.groupBy(id_long("t_product_id").alias("product_id"), id_long("t_performance_id").alias("performance_id")).agg(
        (F.sum("net_sold_t_qty") - F.sum("net_sold_c_qty")).cast("long").alias("paid_tickets"),
        F.sum("net_sold_tkt_amt_itx").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.max("reference_date").alias("last_sale"),
    )


def run_session_totals(spark: SparkSession, source: str, run_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    table_dir, checkpoint = f"{run_dir}/table", f"{run_dir}/checkpoint"
    run_to_completion(session_totals_stream(sales_line_stream(spark, source, max_files_per_trigger)), table_dir, checkpoint)
    return latest_rows(spark, table_dir, ["product_id", "performance_id"], SESSION_SCHEMA)


def live_event_sales_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Tickets, revenue, lines and last sale per event session after streaming all sales lines."""
    run_dir = run_dir or work_path(spark, f"streams/session_totals/{dataset_tag(data_dir)}", fresh=True)
    return run_session_totals(spark, table_path(data_dir, "ticket_lines"), run_dir)


def order_hour_stream(lines: DataFrame) -> DataFrame:
    """Revenue and paid tickets per (event-time hour, channel, order).

    Keeping the order in the key makes the distinct order count of an hour
    exact: the table read rolls orders up into (hour, channel).
    """
    return lines.groupBy(
        F.date_trunc("hour", F.col("reference_date")).cast("timestamp_ntz").alias("hour_start"),
        channel().alias("channel"),
        F.col("file_number"),
    ).agg(
        F.sum("net_sold_tkt_amt_itx").alias("revenue"),
        (F.sum("net_sold_t_qty") - F.sum("net_sold_c_qty")).cast("long").alias("paid_tickets"),
    )


def hourly_rollup(order_hours: DataFrame) -> DataFrame:
    return order_hours.groupBy("hour_start", "channel").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("paid_tickets").cast("long").alias("paid_tickets"),
        F.count(F.lit(1)).alias("orders"),
    )


def run_hourly_channel_sales(spark: SparkSession, source: str, run_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    table_dir, checkpoint = f"{run_dir}/table", f"{run_dir}/checkpoint"
    run_to_completion(order_hour_stream(sales_line_stream(spark, source, max_files_per_trigger)), table_dir, checkpoint)
    return hourly_rollup(latest_rows(spark, table_dir, ["hour_start", "channel", "file_number"], ORDER_HOUR_SCHEMA))


def hourly_channel_sales_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Revenue, paid tickets and distinct orders per event-time hour and channel after streaming all lines."""
    run_dir = run_dir or work_path(spark, f"streams/hourly_channel/{dataset_tag(data_dir)}", fresh=True)
    return run_hourly_channel_sales(spark, table_path(data_dir, "ticket_lines"), run_dir)


# Reference SQL: what the streams hold once every line has been read.
LIVE_EVENT_SALES_SQL = """
SELECT CAST(t_product_id AS BIGINT) AS product_id, CAST(t_performance_id AS BIGINT) AS performance_id,
       CAST(sum(net_sold_t_qty) - sum(net_sold_c_qty) AS BIGINT) AS paid_tickets, sum(net_sold_tkt_amt_itx) AS revenue,
       count(*) AS lines, max(reference_date) AS last_sale
FROM ticket_lines
WHERE t_operation_type IN ('SALE', 'REFUND') AND t_operation_kind IN ('SINGLE_ENTRY', 'PRODUCT_COMPOSITION', 'SIMPLE_PRODUCT')
  AND product_code <> 'INS_CANCEL'
GROUP BY 1, 2
"""

HOURLY_CHANNEL_SALES_SQL = """
SELECT date_trunc('hour', reference_date) AS hour_start, upper(trim(sales_channel)) AS channel,
       sum(net_sold_tkt_amt_itx) AS revenue, CAST(sum(net_sold_t_qty) - sum(net_sold_c_qty) AS BIGINT) AS paid_tickets,
       count(DISTINCT file_number) AS orders
FROM ticket_lines
WHERE t_operation_type IN ('SALE', 'REFUND') AND t_operation_kind IN ('SINGLE_ENTRY', 'PRODUCT_COMPOSITION', 'SIMPLE_PRODUCT')
  AND product_code <> 'INS_CANCEL'
GROUP BY 1, 2
"""
