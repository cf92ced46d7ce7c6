"""Sales warehouse jobs: conformed sales, capacity, occupancy, fees, scorecards, reconciliation.

Every job reads the raw tables of a data folder and returns a DataFrame.
Aggregations run on ids first and attach dimension attributes afterwards, so
the wide text columns never travel through a shuffle; the capacity dimension
is joined at unit grain after the line aggregate, never to every line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.text import collapse_blanks, upper_trim
from marquee.operators.relational import safe_ratio
from marquee.plans.common import (
    EVENT_FAMILIES,
    FEE_KINDS,
    NON_EVENT_WORDS,
    SALE_TYPES,
    channel,
    id_long,
    is_ticket_scope,
    latest_capacity_units,
    lines,
    paid_tickets,
    publish_table,
)
from marquee.sources.tables import read_table


def conformed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines with standardized text, warehouse keys and the unit's current capacity.

    One output row per input row; the capacity dimension is unique per unit, so
    the left join never changes the row count.
    """
    raw = lines(spark, data_dir)
    capacity = latest_capacity_units(read_table(spark, data_dir, "event_capacity"))
    product_id = id_long("t_product_id")
    performance_id = id_long("t_performance_id")
    key_evento = F.concat_ws("|", product_id.cast("string"), performance_id.cast("string"))
    seat = upper_trim("logical_seat_category")
    base = raw.select(
        "file_number",
        "t_order_contact_id",
        product_id.alias("product_id"),
        performance_id.alias("performance_id"),
        F.upper(collapse_blanks("product")).alias("product"),
        "product_code",
        "product_family",
        "topic",
        "t_operation_type",
        "t_operation_kind",
        seat.alias("seat_category"),
        channel().alias("sales_channel"),
        "reference_date",
        "product_date_time",
        (F.col("net_sold_t_qty") - F.col("net_sold_c_qty")).alias("paid_qty"),
        F.col("net_sold_c_qty").alias("comp_qty"),
        F.col("net_sold_tkt_amt_itx").alias("revenue"),
        key_evento.alias("key_evento"),
        F.when(seat.isNotNull(), F.concat_ws("|", key_evento, seat)).alias("key_aforo"),
        F.concat_ws("|", F.col("file_number").cast("string"), key_evento).alias("key_handling"),
    )
    return base.join(capacity, ["product_id", "performance_id", "seat_category"], "left").select(
        "file_number", "t_order_contact_id", "product_id", "performance_id", "product", "product_code",
        "product_family", "topic", "t_operation_type", "t_operation_kind", "seat_category", "sales_channel",
        "reference_date", "product_date_time", "paid_qty", "comp_qty", "revenue", "key_evento", "key_aforo",
        "key_handling", "capacity",
    )


def conform_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver job: builds the conformed sales table, writes it as Parquet and returns the written table."""
    return publish_table(conformed_sales(spark, data_dir), data_dir, "conformed_sales")


def latest_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current capacity per seating unit, carrying the last known value over blank revisions.

    Rows of a unit are ordered by revision time (ties: NULL capacity first,
    then smaller); the current value is the last row's capacity, or the last
    non-NULL one before it. Both are found by one aggregate per unit.
    """
    cap = read_table(spark, data_dir, "event_capacity")
    units = cap.select(
        id_long("t_product_id").alias("product_id"),
        id_long("t_performance_id").alias("performance_id"),
        upper_trim("logical_seat_category").alias("seat_category"),
        "capacity",
        "updated_at",
        F.col("capacity").isNotNull().alias("_known"),
    )
    order = F.struct("updated_at", "_known", "capacity")
    return units.groupBy("product_id", "performance_id", "seat_category").agg(
        F.max_by(F.col("capacity"), F.when(F.col("_known"), order)).alias("capacity"),
        F.count(F.lit(1)).cast("int").alias("revisions"),
        F.max("updated_at").alias("last_update"),
    )


def occupancy_table(conformed: DataFrame) -> DataFrame:
    """Paid and issued tickets over capacity per seating unit and per event session."""
    units = (
        conformed.where(F.col("seat_category").isNotNull())
        .groupBy("product_id", "performance_id", "seat_category")
        .agg(
            F.sum("paid_qty").cast("long").alias("paid"),
            F.sum("comp_qty").cast("long").alias("comp"),
            F.max("capacity").alias("capacity"),
        )
    )
    session = Window.partitionBy("product_id", "performance_id")
    event_cap = F.sum("capacity").over(session)
    event_paid = F.sum("paid").over(session)
    event_issued = F.sum(F.col("paid") + F.col("comp")).over(session)
    return units.select(
        "product_id",
        "performance_id",
        "seat_category",
        "capacity",
        "paid",
        "comp",
        safe_ratio(F.col("paid"), F.col("capacity")).alias("occ_paid"),
        safe_ratio(F.col("paid") + F.col("comp"), F.col("capacity")).alias("occ_issued"),
        event_cap.alias("event_capacity_total"),
        safe_ratio(event_paid, event_cap).alias("event_occ_paid"),
        safe_ratio(event_issued, event_cap).alias("event_occ_issued"),
        F.current_timestamp().alias("load_time"),
    )


def occupancy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job: raw lines to the conformed table (written), then the stamped occupancy table (written)."""
    conformed = conform_sales(spark, data_dir)
    return publish_table(occupancy_table(conformed), data_dir, "occupancy")


def event_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event session and seat category: ticket-scope tickets, revenue, fees, sale dates and occupancy."""
    raw = lines(spark, data_dir).where(is_ticket_scope() & F.col("logical_seat_category").isNotNull())
    agg = (
        raw.select(
            "product_code",
            id_long("t_product_id").alias("product_id"),
            id_long("t_performance_id").alias("performance_id"),
            upper_trim("logical_seat_category").alias("seat_category"),
            "net_sold_t_qty", "net_sold_c_qty", "net_sold_tkt_amt_itx", "charge_amt_itx", "reference_date",
        )
        .groupBy("product_code", "product_id", "performance_id", "seat_category")
        .agg(
            paid_tickets().alias("paid_tickets"),
            F.sum("net_sold_c_qty").cast("long").alias("comp_tickets"),
            F.sum("net_sold_tkt_amt_itx").alias("revenue"),
            F.sum("charge_amt_itx").alias("booking_fees"),
            F.min("reference_date").alias("first_sale"),
            F.max("reference_date").alias("last_sale"),
        )
    )
    capacity = latest_capacity_units(read_table(spark, data_dir, "event_capacity"))
    out = agg.join(capacity, ["product_id", "performance_id", "seat_category"], "left")
    return out.select(
        "product_code", "product_id", "performance_id", "seat_category", "paid_tickets", "comp_tickets",
        "revenue", "booking_fees", "first_sale", "last_sale", "capacity",
        safe_ratio(F.col("paid_tickets"), F.col("capacity")).alias("occ_paid"),
        safe_ratio(F.col("paid_tickets") + F.col("comp_tickets"), F.col("capacity")).alias("occ_issued"),
    )


def allocate_order_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's net service and delivery fee split equally over its distinct eligible sessions.

    One shuffle by order: the fee total and the set of eligible sessions are
    gathered in the same aggregate (an order's sessions are few), then the set
    is exploded to fee-unit grain. Shares sum back to the order's fee.
    """
    raw = lines(spark, data_dir)
    is_fee = F.col("t_operation_type").isin(*SALE_TYPES) & F.col("t_operation_kind").isin(*FEE_KINDS)
    name = F.upper(F.col("product"))
    eligible = F.col("product_family").isin(*EVENT_FAMILIES)
    for word in NON_EVENT_WORDS:
        eligible = eligible & ~F.coalesce(name.contains(word), F.lit(False))
    session = F.struct(id_long("t_product_id").alias("product_id"), id_long("t_performance_id").alias("performance_id"))
    per_order = raw.groupBy("file_number").agg(
        F.coalesce(F.sum(F.when(is_fee, F.col("net_sold_tkt_amt_itx"))), F.lit(0.0)).alias("fee"),
        F.collect_set(F.when(eligible, session)).alias("_sessions"),
    )
    exploded = per_order.where(F.size("_sessions") > 0).select(
        "file_number", "fee", F.size("_sessions").cast("int").alias("n_sessions"), F.explode("_sessions").alias("_s")
    )
    return exploded.select(
        "file_number",
        F.col("_s.product_id").alias("product_id"),
        F.col("_s.performance_id").alias("performance_id"),
        "n_sessions",
        "fee",
        (F.col("fee") / F.col("n_sessions")).alias("fee_share"),
    )


def event_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: price range, sessions, purchase lead time, paid tickets, capacity, sell-through and label."""
    raw = lines(spark, data_dir).where(is_ticket_scope())
    sale = F.col("t_operation_type") == "SALE"
    lead = F.timestamp_diff("MICROSECOND", F.col("reference_date"), F.col("product_date_time")) / 86_400e6
    per_event = raw.groupBy(id_long("t_product_id").alias("product_id")).agg(
        F.min(F.when(sale & (F.col("unit_amt_itx") > 0), F.col("unit_amt_itx"))).alias("min_price"),
        F.max(F.when(sale & (F.col("unit_amt_itx") > 0), F.col("unit_amt_itx"))).alias("max_price"),
        F.count_distinct("t_performance_id").cast("int").alias("sessions"),
        F.avg(F.when(sale & F.col("product_date_time").isNotNull(), lead)).alias("mean_lead_days"),
        paid_tickets().alias("paid_tickets"),
    )
    cap = (
        latest_capacity_units(read_table(spark, data_dir, "event_capacity"))
        .groupBy("product_id")
        .agg(F.sum("capacity").alias("capacity"))
    )
    out = per_event.join(cap, "product_id", "left")
    st = safe_ratio(F.col("paid_tickets"), F.col("capacity"))
    return out.select(
        "product_id", "min_price", "max_price", "sessions", "mean_lead_days", "paid_tickets", "capacity",
        st.alias("sell_through"),
        F.when(st.isNull(), F.lit(None).cast("string"))
        .when(st > 0.75, "success")
        .when(st >= 0.65, "break_even")
        .otherwise("failure")
        .alias("label"),
    )


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, sales-line total against recorded payments (exact repeats once), with a status."""
    sales = lines(spark, data_dir).groupBy("file_number").agg(F.sum("net_sold_tkt_amt_itx").alias("sales_amount"))
    pays = (
        read_table(spark, data_dir, "payments")
        .dropDuplicates()
        .groupBy("file_number")
        .agg(F.sum("payment_amt_itx").alias("paid_amount"))
    )
    both = sales.withColumn("_s", F.lit(True)).join(pays.withColumn("_p", F.lit(True)), "file_number", "full")
    s = F.coalesce(F.col("sales_amount"), F.lit(0.0))
    p = F.coalesce(F.col("paid_amount"), F.lit(0.0))
    diff = p - s
    return both.select(
        "file_number",
        s.alias("sales_amount"),
        p.alias("paid_amount"),
        diff.alias("difference"),
        F.when(F.col("_p").isNull(), "NO_PAYMENT")
        .when(F.col("_s").isNull(), "NO_SALE")
        .when(F.abs(diff) < 1, "MATCH")
        .when(diff > 0, "OVER")
        .otherwise("SHORT")
        .alias("status"),
    )


def monthly_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, sales beside recorded payments and the part of them that a payment gateway confirms.

    Repeated payment rows count once. A card payment is confirmed by an approved
    request with its reference, a bank transfer by a transfer with its id; the
    gateways' repeated records are reduced to references before the join, so a
    payment confirmed several times still counts once.
    """
    month = F.trunc("reference_date", "month").alias("month")
    sales = lines(spark, data_dir).groupBy(month).agg(F.sum("net_sold_tkt_amt_itx").alias("sales_amount"))
    approved = read_table(spark, data_dir, "card_gateway").where(F.col("overall_reason_code") == 100)
    references = approved.select(F.lit("CARD").alias("gateway"), F.col("merchant_reference_number").alias("identifier"))
    references = references.union(read_table(spark, data_dir, "bank_gateway").select(F.lit("BANK"), F.trim("comer_id")))
    gateway = F.when(F.col("payment_method").startswith("TARJETA"), "CARD").when(F.col("payment_method") == "PSE", "BANK")
    paid = read_table(spark, data_dir, "payments").dropDuplicates().withColumn("gateway", gateway)
    # Amounts per reference first: many payments without one would meet in a single task of the join.
    paid = paid.groupBy(month, "gateway", "identifier").agg(F.sum("payment_amt_itx").alias("amount"))
    checked = paid.join(references.distinct().withColumn("confirmed", F.lit(True)), ["gateway", "identifier"], "left")
    part = lambda condition, name: F.sum(F.when(condition, F.col("amount"))).alias(name)
    totals = checked.groupBy("month").agg(
        F.sum("amount").alias("paid_amount"), part(F.col("gateway").isNotNull(), "gateway_amount"), part(F.col("confirmed"), "confirmed_amount")
    )
    amounts = ["sales_amount", "paid_amount", "gateway_amount", "confirmed_amount"]
    both = sales.join(totals, "month", "full").fillna(0.0, amounts)
    return both.select(
        "month", *amounts, (F.col("paid_amount") - F.col("sales_amount")).alias("difference"), (F.col("gateway_amount") - F.col("confirmed_amount")).alias("unconfirmed_amount")
    )


MONTHLY_CONTROL_TOTALS_SQL = """
WITH sales AS (
  SELECT CAST(date_trunc('month', reference_date) AS DATE) AS month, sum(net_sold_tkt_amt_itx) AS sales_amount FROM ticket_lines GROUP BY 1
), paid AS (
  SELECT CAST(date_trunc('month', reference_date) AS DATE) AS month, payment_amt_itx AS amount,
         coalesce(payment_method LIKE 'TARJETA%', false) AS card, coalesce(payment_method = 'PSE', false) AS bank,
         coalesce(identifier IN (SELECT merchant_reference_number FROM card_gateway WHERE overall_reason_code = 100), false) AS in_card,
         coalesce(identifier IN (SELECT trim(comer_id) FROM bank_gateway), false) AS in_bank
  FROM (SELECT DISTINCT * FROM payments)
), totals AS (
  SELECT month, sum(amount) AS paid_amount, coalesce(sum(amount) FILTER (card OR bank), 0) AS gateway_amount,
         coalesce(sum(amount) FILTER ((card AND in_card) OR (bank AND in_bank)), 0) AS confirmed_amount
  FROM paid GROUP BY month
)
SELECT month, coalesce(sales_amount, 0) AS sales_amount, coalesce(paid_amount, 0) AS paid_amount,
       coalesce(gateway_amount, 0) AS gateway_amount, coalesce(confirmed_amount, 0) AS confirmed_amount,
       coalesce(paid_amount, 0) - coalesce(sales_amount, 0) AS difference,
       coalesce(gateway_amount, 0) - coalesce(confirmed_amount, 0) AS unconfirmed_amount
FROM sales FULL JOIN totals USING (month)
"""


def duplicate_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose lines contain exact repeated rows, with the number of groups and extra copies."""
    raw = lines(spark, data_dir)
    groups = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_order = groups.groupBy("file_number").agg(
        F.sum(F.when(F.col("_n") >= 2, 1).otherwise(0)).cast("int").alias("repeated_groups"),
        F.sum(F.col("_n") - 1).cast("int").alias("extra_rows"),
        F.sum("_n").cast("int").alias("lines"),
    )
    return per_order.where(F.col("repeated_groups") > 0)



# Reference SQL: rows equal in every column form a group (NULLs equal, as GROUP BY treats them).
DUPLICATE_LINE_AUDIT_SQL = """
WITH groups AS (SELECT file_number, count(*) AS n FROM ticket_lines GROUP BY file_number, t_order_contact_id, t_product_id, t_performance_id, product, product_code, product_family, topic, sub_topic, t_operation_type, t_operation_kind, logical_seat_category, site, town, sales_channel, reference_date, product_date_time, net_sold_t_qty, net_sold_c_qty, unit_amt_itx, net_sold_tkt_amt_itx, charge_amt_itx, charge_amt_etx, insured_amt_itx, insured_amt_etx),
orders AS (SELECT file_number, count(*) AS lines FROM ticket_lines GROUP BY file_number)
SELECT g.file_number, CAST(count(*) AS INTEGER) AS repeated_groups, CAST(sum(g.n - 1) AS INTEGER) AS extra_rows, CAST(o.lines AS INTEGER) AS lines
FROM groups g JOIN orders o ON o.file_number IS NOT DISTINCT FROM g.file_number
WHERE g.n >= 2 GROUP BY g.file_number, o.lines
"""

RECONCILE_PAYMENTS_SQL = """
WITH s AS (SELECT file_number, sum(net_sold_tkt_amt_itx) AS sales_amount FROM ticket_lines GROUP BY file_number),
p AS (SELECT file_number, sum(payment_amt_itx) AS paid_amount FROM (SELECT DISTINCT * FROM payments) GROUP BY file_number)
SELECT coalesce(s.file_number, p.file_number) AS file_number, coalesce(s.sales_amount, 0.0) AS sales_amount,
       coalesce(p.paid_amount, 0.0) AS paid_amount, coalesce(p.paid_amount, 0.0) - coalesce(s.sales_amount, 0.0) AS difference,
       CASE WHEN p.file_number IS NULL THEN 'NO_PAYMENT' WHEN s.file_number IS NULL THEN 'NO_SALE'
            WHEN abs(coalesce(p.paid_amount, 0.0) - coalesce(s.sales_amount, 0.0)) < 1 THEN 'MATCH'
            WHEN coalesce(p.paid_amount, 0.0) - coalesce(s.sales_amount, 0.0) > 0 THEN 'OVER' ELSE 'SHORT' END AS status
FROM s FULL OUTER JOIN p ON s.file_number = p.file_number
"""

EVENT_SCORECARD_SQL = """
WITH scoped AS (
  SELECT * FROM ticket_lines
  WHERE t_operation_type IN ('SALE', 'REFUND') AND t_operation_kind IN ('SINGLE_ENTRY', 'PRODUCT_COMPOSITION', 'SIMPLE_PRODUCT')
    AND product_code <> 'INS_CANCEL'),
e AS (
  SELECT CAST(t_product_id AS BIGINT) AS product_id,
         min(unit_amt_itx) FILTER (WHERE t_operation_type = 'SALE' AND unit_amt_itx > 0) AS min_price,
         max(unit_amt_itx) FILTER (WHERE t_operation_type = 'SALE' AND unit_amt_itx > 0) AS max_price,
         CAST(count(DISTINCT t_performance_id) AS INTEGER) AS sessions,
         avg((epoch_us(product_date_time) - epoch_us(reference_date)) / 86400e6)
           FILTER (WHERE t_operation_type = 'SALE' AND product_date_time IS NOT NULL) AS mean_lead_days,
         CAST(sum(net_sold_t_qty) - sum(net_sold_c_qty) AS BIGINT) AS paid_tickets
  FROM scoped GROUP BY 1),
u AS (
  SELECT CAST(t_product_id AS BIGINT) AS product_id, capacity,
         row_number() OVER (PARTITION BY CAST(t_product_id AS BIGINT), CAST(t_performance_id AS BIGINT), upper(trim(logical_seat_category))
                            ORDER BY updated_at DESC, capacity DESC NULLS LAST) AS rn
  FROM event_capacity),
c AS (SELECT product_id, CAST(sum(capacity) AS DOUBLE) AS capacity FROM u WHERE rn = 1 GROUP BY product_id)
SELECT e.product_id, e.min_price, e.max_price, e.sessions, e.mean_lead_days, e.paid_tickets, c.capacity,
       e.paid_tickets / nullif(c.capacity, 0) AS sell_through,
       CASE WHEN e.paid_tickets / nullif(c.capacity, 0) IS NULL THEN NULL
            WHEN e.paid_tickets / nullif(c.capacity, 0) > 0.75 THEN 'success'
            WHEN e.paid_tickets / nullif(c.capacity, 0) >= 0.65 THEN 'break_even' ELSE 'failure' END AS label
FROM e LEFT JOIN c ON c.product_id = e.product_id
"""

LATEST_CAPACITY_SQL = """
WITH u AS (
  SELECT CAST(t_product_id AS BIGINT) AS product_id, CAST(t_performance_id AS BIGINT) AS performance_id,
         upper(trim(logical_seat_category)) AS seat_category, capacity, updated_at
  FROM event_capacity),
a AS (SELECT product_id, performance_id, seat_category, CAST(count(*) AS INTEGER) AS revisions, max(updated_at) AS last_update
      FROM u GROUP BY 1, 2, 3),
c AS (SELECT product_id, performance_id, seat_category, capacity
      FROM (SELECT *, row_number() OVER (PARTITION BY product_id, performance_id, seat_category ORDER BY updated_at DESC, capacity DESC) AS rn
            FROM u WHERE capacity IS NOT NULL)
      WHERE rn = 1)
SELECT a.product_id, a.performance_id, a.seat_category, CAST(c.capacity AS DOUBLE) AS capacity, a.revisions, a.last_update
FROM a LEFT JOIN c USING (product_id, performance_id, seat_category)
"""
