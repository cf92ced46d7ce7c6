"""Relational reporting over the retail star schema (orders, lines, customers, parts, nations).

Each job is a declarative DataFrame plan; Catalyst pushes the filters and the
column selection into the Parquet scans and picks the join algorithms (the
nation and region dimensions are small enough to broadcast automatically).
The SQL constants state the same results in plain SQL over tables named as
the inputs, for checking with another engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.stats import keyed_running_sum
from marquee.plans.common import publish_table
from marquee.sources.tables import read_table


def revenue_by_region_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star join: net line revenue, distinct orders and joined lines per region and nation."""
    li = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_extendedprice", "l_discount")
    o = read_table(spark, data_dir, "orders").select("o_orderkey", "o_custkey")
    c = read_table(spark, data_dir, "customer").select("c_custkey", "c_nationkey")
    n = read_table(spark, data_dir, "nation").select("n_nationkey", "n_name", "n_regionkey")
    r = read_table(spark, data_dir, "region").select("r_regionkey", "r_name")
    joined = (
        li.join(o, li.l_orderkey == o.o_orderkey)
        .join(c, o.o_custkey == c.c_custkey)
        .join(n, c.c_nationkey == n.n_nationkey)
        .join(r, n.n_regionkey == r.r_regionkey)
    )
    return joined.groupBy("r_name", "n_name").agg(
        F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue"),
        F.count_distinct("l_orderkey").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
    )


REVENUE_BY_REGION_NATION_SQL = """
SELECT r.r_name, n.n_name,
       SUM(l.l_extendedprice * (1 - l.l_discount)) AS revenue,
       COUNT(DISTINCT l.l_orderkey) AS orders,
       COUNT(*) AS lines
FROM lineitem l
JOIN orders o ON l.l_orderkey = o.o_orderkey
JOIN customer c ON o.o_custkey = c.c_custkey
JOIN nation n ON c.c_nationkey = n.n_nationkey
JOIN region r ON n.n_regionkey = r.r_regionkey
GROUP BY r.r_name, n.n_name
"""


def nth_highest_order_total(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The n-th order by total price (descending, ties by key); equal totals keep separate places."""
    o = read_table(spark, data_dir, "orders").where(F.col("o_totalprice").isNotNull())
    return (
        o.select("o_orderkey", "o_totalprice")
        .orderBy(F.col("o_totalprice").desc(), F.col("o_orderkey").asc())
        .offset(n - 1)
        .limit(1)
    )


NTH_HIGHEST_ORDER_TOTAL_SQL = """
SELECT o_orderkey, o_totalprice FROM orders WHERE o_totalprice IS NOT NULL
ORDER BY o_totalprice DESC, o_orderkey ASC LIMIT 1 OFFSET 2
"""


def top_brands_by_quantity(spark: SparkSession, data_dir: str, min_count: int = 100, k: int = 5) -> DataFrame:
    """The k brands with the highest mean line quantity among brands with at least ``min_count`` lines."""
    li = read_table(spark, data_dir, "lineitem").select("l_partkey", "l_quantity")
    p = read_table(spark, data_dir, "part").select("p_partkey", "p_brand").where(F.col("p_brand").isNotNull())
    per_brand = (
        li.join(p, li.l_partkey == p.p_partkey)
        .groupBy("p_brand")
        .agg(F.count(F.lit(1)).alias("lines"), F.avg("l_quantity").alias("avg_quantity"))
        .where(F.col("lines") >= min_count)
    )
    top = per_brand.orderBy(F.col("avg_quantity").desc(), F.col("p_brand").asc()).limit(k)
    w = Window.orderBy(F.col("avg_quantity").desc(), F.col("p_brand").asc())
    return top.withColumn("rank", F.row_number().over(w))


TOP_BRANDS_BY_QUANTITY_SQL = """
SELECT p_brand, lines, avg_quantity,
       CAST(ROW_NUMBER() OVER (ORDER BY avg_quantity DESC, p_brand) AS INTEGER) AS rank
FROM (SELECT p.p_brand, COUNT(*) AS lines, AVG(l.l_quantity) AS avg_quantity
      FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey
      WHERE p.p_brand IS NOT NULL GROUP BY p.p_brand HAVING COUNT(*) >= 100)
ORDER BY avg_quantity DESC, p_brand LIMIT 5
"""


def parts_above_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts priced above the mean retail price of all parts (an uncorrelated scalar subquery)."""
    part = read_table(spark, data_dir, "part")
    return spark.sql(
        """
        SELECT p_partkey, p_name, p_retailprice, (SELECT AVG(p_retailprice) FROM {part}) AS avg_price
        FROM {part}
        WHERE p_retailprice > (SELECT AVG(p_retailprice) FROM {part})
        """,
        part=part,
    )


PARTS_ABOVE_AVERAGE_PRICE_SQL = """
SELECT p_partkey, p_name, p_retailprice, (SELECT AVG(p_retailprice) FROM part) AS avg_price
FROM part WHERE p_retailprice > (SELECT AVG(p_retailprice) FROM part)
"""


def customer_orders_in_period(
    spark: SparkSession, data_dir: str, start: str = "1996-01-01", end: str = "1997-01-01"
) -> DataFrame:
    """Every customer with its order count and value in ``[start, end)``; zero when inactive.

    The period sits in the join condition of a left join, so customers without
    orders in it survive; the date range is a plain range, pushed to the scan.
    """
    c = read_table(spark, data_dir, "customer").select("c_custkey")
    o = (
        read_table(spark, data_dir, "orders")
        .where((F.col("o_orderdate") >= F.lit(start).cast("timestamp_ntz")) & (F.col("o_orderdate") < F.lit(end).cast("timestamp_ntz")))
        .groupBy("o_custkey")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("o_totalprice").alias("total"))
    )
    out = c.join(o, c.c_custkey == o.o_custkey, "left")
    return out.select(
        "c_custkey",
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.col("total"), F.lit(0.0)).alias("total"),
    )


CUSTOMER_ORDERS_IN_PERIOD_SQL = """
SELECT c.c_custkey, COUNT(o.o_orderkey) AS orders, COALESCE(SUM(o.o_totalprice), 0) AS total
FROM customer c LEFT JOIN orders o
  ON o.o_custkey = c.c_custkey AND o.o_orderdate >= TIMESTAMP '1996-01-01' AND o.o_orderdate < TIMESTAMP '1997-01-01'
GROUP BY c.c_custkey
"""


def customer_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with its position and the customer's cumulative order value up to it.

    A keyed running sum over ranges of (customer, order date), so one very
    active customer is spread over several tasks instead of one window.
    """
    o = read_table(spark, data_dir, "orders").where(F.col("o_custkey").isNotNull())
    micros = F.unix_micros(F.col("o_orderdate").cast("timestamp"))
    span = o.agg(F.min(micros).alias("lo"), F.max(micros).alias("hi")).first()
    lo, hi = (span["lo"] or 0), (span["hi"] or 0)
    # Position of the order date inside the date range, NULL dates last.
    within = F.coalesce((micros - F.lit(lo)) / F.lit(float(hi - lo + 1)), F.lit(0.999))
    order = [F.col("o_orderdate").asc_nulls_last(), F.col("o_orderkey")]
    ranked = keyed_running_sum(o, "o_custkey", order, "o_totalprice", "running_total", seq_out="seq", within=within)
    return ranked.select("o_orderkey", "o_custkey", "o_orderdate", "seq", "running_total")


CUSTOMER_RUNNING_TOTALS_SQL = """
SELECT o_orderkey, o_custkey, o_orderdate,
       CAST(ROW_NUMBER() OVER w AS INTEGER) AS seq,
       SUM(o_totalprice) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM orders WHERE o_custkey IS NOT NULL
WINDOW w AS (PARTITION BY o_custkey ORDER BY o_orderdate ASC NULLS LAST, o_orderkey)
"""


def orders_priority_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order year, count and mean order value of each priority class 1..5, zero-filled counts."""
    o = read_table(spark, data_dir, "orders").where(F.col("o_orderdate").isNotNull())
    cls = F.split_part(F.col("o_orderpriority"), F.lit("-"), F.lit(1))
    classes = ["1", "2", "3", "4", "5"]
    keyed = o.select(F.year("o_orderdate").alias("year"), cls.alias("cls"), "o_totalprice").where(F.col("cls").isin(*classes))
    wide = keyed.groupBy("year").pivot("cls", classes).agg(
        F.count(F.lit(1)).alias("n"), F.avg("o_totalprice").alias("avg")
    )
    cols = [F.col("year")]
    for c in classes:
        cols.append(F.coalesce(F.col(f"{c}_n"), F.lit(0)).cast("long").alias(f"n_{c}"))
        cols.append(F.col(f"{c}_avg").alias(f"avg_{c}"))
    return wide.select(*cols)


ORDERS_PRIORITY_PIVOT_SQL = """
SELECT CAST(year(o_orderdate) AS INTEGER) AS year,
""" + ",\n".join(
    f"  COUNT(*) FILTER (WHERE split_part(o_orderpriority, '-', 1) = '{c}') AS n_{c},\n"
    f"  AVG(o_totalprice) FILTER (WHERE split_part(o_orderpriority, '-', 1) = '{c}') AS avg_{c}"
    for c in "12345"
) + """
FROM orders WHERE o_orderdate IS NOT NULL AND split_part(o_orderpriority, '-', 1) IN ('1','2','3','4','5')
GROUP BY 1
"""


def lineitem_measures_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line measures from wide to long, one row per line and measure, NULL values kept."""
    li = read_table(spark, data_dir, "lineitem")
    return li.unpivot(
        ["l_orderkey", "l_linenumber"],
        ["l_quantity", "l_extendedprice", "l_discount", "l_tax"],
        "measure",
        "value",
    )


LINEITEM_MEASURES_LONG_SQL = """
SELECT l_orderkey, l_linenumber, measure, value FROM (
  SELECT l_orderkey, l_linenumber, 'l_quantity' AS measure, l_quantity AS value FROM lineitem
  UNION ALL SELECT l_orderkey, l_linenumber, 'l_extendedprice', l_extendedprice FROM lineitem
  UNION ALL SELECT l_orderkey, l_linenumber, 'l_discount', l_discount FROM lineitem
  UNION ALL SELECT l_orderkey, l_linenumber, 'l_tax', l_tax FROM lineitem)
"""


def orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose key occurs in no line item (an anti join)."""
    o = read_table(spark, data_dir, "orders").select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice")
    li = read_table(spark, data_dir, "lineitem").select("l_orderkey")
    return o.join(li, o.o_orderkey == li.l_orderkey, "left_anti")


ORDERS_WITHOUT_LINES_SQL = """
SELECT o_orderkey, o_custkey, o_orderdate, o_totalprice FROM orders o
WHERE NOT EXISTS (SELECT 1 FROM lineitem l WHERE l.l_orderkey = o.o_orderkey)
"""


def customer_spend_view(
    spark: SparkSession, data_dir: str, min_spend: float = 300000.0, view_name: str = "customer_spend"
) -> DataFrame:
    """Customers whose total order value reaches ``min_spend``, registered as a named SQL view.

    The view text is parameterized with a named marker, so the threshold is
    bound as a value, never spliced into the SQL.
    """
    result = spark.sql(
        """
        SELECT c.c_custkey, c.c_name, n.n_name, s.orders, s.spend
        FROM {customer} c
        JOIN (SELECT o_custkey, COUNT(*) AS orders, SUM(o_totalprice) AS spend
              FROM {orders} GROUP BY o_custkey) s ON s.o_custkey = c.c_custkey
        LEFT JOIN {nation} n ON c.c_nationkey = n.n_nationkey
        WHERE s.spend >= :min_spend
        """,
        args={"min_spend": float(min_spend)},
        customer=read_table(spark, data_dir, "customer"),
        orders=read_table(spark, data_dir, "orders"),
        nation=read_table(spark, data_dir, "nation"),
    )
    result.createOrReplaceTempView(view_name)
    return spark.table(view_name)


CUSTOMER_SPEND_VIEW_SQL = """
SELECT c.c_custkey, c.c_name, n.n_name, s.orders, s.spend
FROM customer c
JOIN (SELECT o_custkey, COUNT(*) AS orders, SUM(o_totalprice) AS spend FROM orders GROUP BY o_custkey) s
  ON s.o_custkey = c.c_custkey
LEFT JOIN nation n ON c.c_nationkey = n.n_nationkey
WHERE s.spend >= 300000
"""


def user_event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: events, seconds from the first to the second event, and the mean gap between events.

    No window over a user's events: the mean of consecutive gaps is
    (last - first) / (events - 1), and the first gap is 0 when two events
    share the earliest time, else the next later time minus the earliest.
    Both come from grouped aggregates (partial aggregation before the
    shuffle) and one join back on the user, which AQE splits for a hot user.
    """
    ev = read_table(spark, data_dir, "events").where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select("user_id", "ts")
    ends = ev.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"), F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    second = (
        ev.join(ends.select("user_id", "_first"), "user_id")
        .groupBy("user_id")
        .agg(
            F.count(F.when(F.col("ts") == F.col("_first"), 1)).alias("_at_first"),
            F.min(F.when(F.col("ts") > F.col("_first"), F.col("ts"))).alias("_next"),
        )
    )
    span_us = F.timestamp_diff("MICROSECOND", F.col("_first"), F.col("_last"))
    first_gap_us = F.when(F.col("_at_first") >= 2, F.lit(0)).otherwise(F.timestamp_diff("MICROSECOND", F.col("_first"), F.col("_next")))
    return ends.join(second, "user_id").select(
        "user_id",
        "events",
        F.when(F.col("events") > 1, first_gap_us / 1e6).alias("first_gap"),
        F.when(F.col("events") > 1, span_us / (F.col("events") - 1) / 1e6).alias("mean_gap"),
    )


USER_EVENT_GAPS_SQL = """
SELECT user_id, COUNT(*) AS events,
       MAX(CASE WHEN pos = 1 THEN gap END) AS first_gap, AVG(gap) AS mean_gap
FROM (SELECT user_id, ROW_NUMBER() OVER w AS pos,
             (epoch_us(LEAD(ts) OVER w) - epoch_us(ts)) / 1e6 AS gap
      FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
      WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id))
GROUP BY user_id
"""


def top_balances_per_nation(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Customers holding the n highest distinct balances of their nation; ties kept (dense rank)."""
    c = read_table(spark, data_dir, "customer").where(F.col("c_acctbal").isNotNull())
    nat = read_table(spark, data_dir, "nation").select("n_nationkey", "n_name")
    joined = c.join(nat, c.c_nationkey == nat.n_nationkey)
    w = Window.partitionBy("n_nationkey").orderBy(F.col("c_acctbal").desc())
    ranked = joined.withColumn("rank", F.dense_rank().over(w))
    return ranked.where(F.col("rank") <= n).select("n_name", "c_custkey", "c_name", "c_acctbal", "rank")


TOP_BALANCES_PER_NATION_SQL = """
SELECT n_name, c_custkey, c_name, c_acctbal, rank FROM (
  SELECT n.n_name, c.c_custkey, c.c_name, c.c_acctbal,
         CAST(DENSE_RANK() OVER (PARTITION BY n.n_nationkey ORDER BY c.c_acctbal DESC) AS INTEGER) AS rank
  FROM customer c JOIN nation n ON c.c_nationkey = n.n_nationkey WHERE c.c_acctbal IS NOT NULL)
WHERE rank <= 3
"""


def clean_customer_accounts(
    spark: SparkSession, data_dir: str, yen_nation: str = "NATION_12", yen_per_dollar: float = 104.0, low: float = 0.0, high: float = 9000.0
) -> DataFrame:
    """Customer balances in dollars, gaps filled with the mean, held between ``low`` and ``high`` and rescaled to 0..1.

    A missing segment becomes the most frequent one (ties: smallest text).
    Flags tell which values were filled; a column without any value stays NULL.
    """
    yen = read_table(spark, data_dir, "nation").where(F.col("n_name") == yen_nation).select(F.col("n_nationkey").alias("_yen")).distinct()
    customer = read_table(spark, data_dir, "customer").select("c_custkey", "c_nationkey", "c_acctbal", "c_mktsegment")
    joined = customer.join(yen, F.col("c_nationkey") == F.col("_yen"), "left")
    usd = F.when(F.col("_yen").isNotNull(), F.col("c_acctbal") / yen_per_dollar).otherwise(F.col("c_acctbal"))
    rows = joined.select("c_custkey", "c_mktsegment", usd.alias("usd"))
    mean, least, most = rows.agg(F.avg("usd"), F.min("usd"), F.max("usd")).first()
    counts = rows.where(F.col("c_mktsegment").isNotNull()).groupBy("c_mktsegment").agg(F.count(F.lit(1)).alias("n"))
    usual = counts.agg(F.min_by("c_mktsegment", F.struct(-F.col("n"), F.col("c_mktsegment")))).first()[0]
    balance = F.lit(None).cast("double")
    scaled = balance
    if mean is not None:
        # The mean lies between the extremes, so filling gaps with it moves neither.
        bottom, top = (min(max(v, low), high) for v in (least, most))
        balance = F.greatest(F.lit(low), F.least(F.lit(high), F.coalesce("usd", F.lit(mean))))
        scaled = (balance - bottom) / (top - bottom) if top > bottom else F.lit(0.0)
    return rows.select(
        "c_custkey", balance.alias("balance_usd"), scaled.alias("balance_scaled"),
        F.coalesce("c_mktsegment", F.lit(usual).cast("string")).alias("segment"),
        F.col("usd").isNull().alias("balance_filled"), F.col("c_mktsegment").isNull().alias("segment_filled"),
    )


CLEAN_CUSTOMER_ACCOUNTS_SQL = """
WITH converted AS (
  SELECT c_custkey, c_mktsegment,
         CASE WHEN c_nationkey IN (SELECT n_nationkey FROM nation WHERE n_name = 'NATION_12') THEN c_acctbal / 104 ELSE c_acctbal END AS usd
  FROM customer
), kept AS (
  SELECT *, greatest(0, least(9000, coalesce(usd, (SELECT avg(usd) FROM converted))))::DOUBLE AS balance_usd FROM converted
), span AS (SELECT min(balance_usd) AS low, max(balance_usd) AS high FROM kept)
SELECT c_custkey, balance_usd, CASE WHEN high = low THEN 0 ELSE (balance_usd - low) / (high - low) END AS balance_scaled,
       coalesce(c_mktsegment, (SELECT c_mktsegment FROM customer WHERE c_mktsegment IS NOT NULL
                               GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS segment,
       usd IS NULL AS balance_filled, c_mktsegment IS NULL AS segment_filled
FROM kept, span
"""


def order_headers_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with plain dates, unknown amounts as NULL and the total of their lines, published in schema ``silver``.

    Lines are summed per order before the join, so an order stays one row. An
    order without lines, or whose lines all lack a price, has no total.
    """
    known = lambda c: F.when(~F.isnan(c), F.col(c))
    totals = read_table(spark, data_dir, "lineitem").groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(F.sum(known("l_extendedprice")).alias("lines_total"))
    headers = read_table(spark, data_dir, "orders").join(totals, "o_orderkey", "left").select(
        "o_orderkey", "o_custkey", "o_orderstatus", "o_orderpriority",
        F.to_date("o_orderdate").alias("order_date"), known("o_totalprice").alias("total_price"), "lines_total",
    )
    return publish_table(headers, data_dir, "order_headers", schema="silver")


ORDER_HEADERS_SILVER_SQL = """
SELECT o_orderkey, o_custkey, o_orderstatus, o_orderpriority, CAST(o_orderdate AS DATE) AS order_date,
       CASE WHEN NOT isnan(o_totalprice) THEN o_totalprice END AS total_price,
       (SELECT sum(l_extendedprice) FROM lineitem WHERE l_orderkey = o_orderkey AND NOT isnan(l_extendedprice)) AS lines_total
FROM orders
"""
