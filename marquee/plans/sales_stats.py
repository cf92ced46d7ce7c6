"""Descriptive statistics of the sales lines: value counts, Pareto shares, crosstabs,
revenue mix, histograms, outlier fences, box summaries, ECDFs and a column profile.

Percentiles are exact (linear interpolation at ``p * (n - 1)``) and computed
from per-value counts, so no task ever holds the raw values of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import letter_signature, upper_trim
from marquee.operators.relational import safe_ratio
from marquee.operators.stats import equal_width_bins, exact_percentiles, global_running_sum, value_ranks
from marquee.plans.common import channel, is_ticket_scope, lines, paid_tickets

NONE_LABEL = "(none)"
ALL_LABEL = "ALL"


def channel_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency and share of each cleaned sales channel value, NULL kept as its own value."""
    raw = lines(spark, data_dir)
    counts = raw.groupBy(upper_trim("sales_channel").alias("value")).agg(F.count(F.lit(1)).alias("lines"))
    total = F.sum("lines").over(Window.partitionBy(F.lit(1)))
    return counts.select("value", "lines", (F.col("lines") / total).alias("proportion"))


def product_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products by falling paid tickets with rank, share and cumulative share of all paid tickets."""
    per = lines(spark, data_dir).where(is_ticket_scope()).groupBy("product_code").agg(paid_tickets().alias("paid"))
    total = per.agg(F.sum("paid")).first()[0] or 0
    ordered = per.withColumn("_neg", -F.col("paid")).withColumn("_one", F.lit(1))
    ranked = global_running_sum(ordered, ["_neg", "product_code"], "_one", "rank")
    cum = global_running_sum(ranked, ["_neg", "product_code"], "paid", "_cum")
    return cum.select(
        "product_code",
        "paid",
        F.col("rank").cast("int").alias("rank"),
        safe_ratio(F.col("paid"), F.lit(total)).alias("share"),
        safe_ratio(F.col("_cum"), F.lit(total)).alias("cumulative_share"),
    )


def topic_channel_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders by topic and channel, with per-topic, per-channel and grand totals (a cube)."""
    scoped = lines(spark, data_dir).where(is_ticket_scope())
    keyed = scoped.select(
        F.coalesce(F.col("topic"), F.lit(NONE_LABEL)).alias("topic"),
        F.coalesce(channel(), F.lit(NONE_LABEL)).alias("channel"),
        "file_number",
    )
    cube = keyed.cube("topic", "channel").agg(
        F.count_distinct("file_number").alias("orders"),
        F.grouping("topic").alias("_gt"),
        F.grouping("channel").alias("_gc"),
    )
    return cube.select(
        F.when(F.col("_gt") == 1, F.lit(ALL_LABEL)).otherwise(F.col("topic")).alias("topic"),
        F.when(F.col("_gc") == 1, F.lit(ALL_LABEL)).otherwise(F.col("channel")).alias("channel"),
        "orders",
    )


def revenue_mix_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's share of revenue within its topic; NULL topic or channel is its own group."""
    per = (
        lines(spark, data_dir)
        .where(is_ticket_scope())
        .groupBy("topic", channel().alias("channel"))
        .agg(F.sum("net_sold_tkt_amt_itx").alias("revenue"))
    )
    topic_total = F.sum("revenue").over(Window.partitionBy("topic"))
    return per.select("topic", "channel", "revenue", safe_ratio(F.col("revenue"), topic_total).alias("share"))


def order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket-scope revenue per order."""
    return (
        lines(spark, data_dir)
        .where(is_ticket_scope())
        .groupBy("file_number")
        .agg(F.sum("net_sold_tkt_amt_itx").alias("revenue"))
    )


def histogram(values: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width, right-closed bins between min and max with counts and percentages; empty bins kept."""
    stats = values.agg(F.min(col).alias("lo"), F.max(col).alias("hi"), F.count(col).alias("n")).first()
    lo, hi, n = stats["lo"], stats["hi"], stats["n"]
    spark = values.sparkSession
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if n == 0:
        return spine.select("bin", F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
                            F.lit(0).cast("long").alias("orders"), F.lit(None).cast("double").alias("pct"))
    width = (hi - lo) / bins
    counts = values.where(F.col(col).isNotNull()).groupBy(equal_width_bins(F.col(col), lo, hi, bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    out = spine.join(counts, "bin", "left")
    return out.select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
        (F.lit(100.0) * F.coalesce(F.col("orders"), F.lit(0)) / F.lit(float(n))).alias("pct"),
    )


def order_revenue_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of order revenue (20 bins) with counts and percentages."""
    return histogram(order_revenue(spark, data_dir), "revenue", bins)


def order_revenue_iqr_outliers(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    """Orders whose revenue lies outside the 1.5 IQR fences, with the fences and the side."""
    rev = order_revenue(spark, data_dir)
    q = exact_percentiles(rev, "revenue", {"q1": 0.25, "q3": 0.75}).first()
    if q is None or q["q1"] is None:
        return rev.limit(0).select("file_number", "revenue", F.lit(0.0).alias("lower_fence"), F.lit(0.0).alias("upper_fence"), F.lit("").alias("side"))
    iqr = q["q3"] - q["q1"]
    low, high = q["q1"] - k * iqr, q["q3"] + k * iqr
    side = F.when(F.col("revenue") < low, "low").when(F.col("revenue") > high, "high")
    return rev.select(
        "file_number", "revenue", F.lit(low).alias("lower_fence"), F.lit(high).alias("upper_fence"), side.alias("side")
    ).where(F.col("side").isNotNull())


def sale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit prices of SALE ticket-scope lines with a positive price."""
    return lines(spark, data_dir).where(is_ticket_scope(sale_only=True) & (F.col("unit_amt_itx") > 0)).select(
        "topic", F.col("unit_amt_itx").alias("price")
    )


def price_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: quartiles, IQR, whiskers (most extreme values inside the fences) and outlier count."""
    prices = sale_prices(spark, data_dir)
    quart = exact_percentiles(prices, "price", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=["topic"])
    fences = quart.select(
        "topic", "n", "q1", "median", "q3", (F.col("q3") - F.col("q1")).alias("iqr"),
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    counts = prices.groupBy(F.col("topic").alias("_topic"), "price").agg(F.count(F.lit(1)).alias("_c"))
    joined = counts.join(fences, counts._topic.eqNullSafe(fences.topic))
    inside = (F.col("price") >= F.col("_lo")) & (F.col("price") <= F.col("_hi"))
    summary = joined.groupBy("topic", "n", "q1", "median", "q3", "iqr").agg(
        F.min(F.when(inside, F.col("price"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("price"))).alias("upper_whisker"),
        F.sum(F.when(~inside, F.col("_c")).otherwise(0)).cast("long").alias("outliers"),
    )
    return summary.select("topic", "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers")


def price_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empirical distribution of unit prices within each topic, one row per distinct price."""
    ranked = value_ranks(sale_prices(spark, data_dir), "price", by=["topic"])
    total = F.sum("_cnt").over(Window.partitionBy("topic"))
    return ranked.select("topic", "price", F.col("_cnt").alias("count"), (F.col("_hi") / total).alias("ecdf"))


_NUMERIC = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType, T.DecimalType)


def _value_text(field: T.StructField) -> Column:
    """A value as text; adding zero makes the two signs of zero one value."""
    value = F.col(field.name)
    return (value + F.lit(0.0) if isinstance(field.dataType, (T.DoubleType, T.FloatType)) else value).cast("string")


def profile(df: DataFrame) -> DataFrame:
    """Per column: type, rows, NULLs, NULL share, distinct values and, for numbers, summary statistics.

    Counts, means and deviations come from one wide aggregate; distinct values
    and exact quartiles come from one long table of (column, value) counts, so
    the table is scanned twice whatever its width.
    """
    fields = df.schema.fields
    numeric = [f.name for f in fields if isinstance(f.dataType, _NUMERIC)]
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f.name)).alias(f"n_{i}") for i, f in enumerate(fields)],
        *[F.avg(c).alias(f"mean_{c}") for c in numeric],
        *[F.stddev_samp(c).alias(f"sd_{c}") for c in numeric],
        *[F.min(c).cast("double").alias(f"min_{c}") for c in numeric],
        *[F.max(c).cast("double").alias(f"max_{c}") for c in numeric],
    ).first()
    rows = wide["_rows"]
    long = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        _value_text(f).alias("text"),
                        (F.col(f.name).cast("double") if f.name in numeric else F.lit(None).cast("double")).alias("num"),
                    )
                    for f in fields
                ]
            )
        ).alias("_v")
    ).select("_v.*")
    counts = long.where(F.col("text").isNotNull()).groupBy("column_name", "text", "num").agg(F.count(F.lit(1)).alias("_c"))
    distinct = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    quart = exact_percentiles(
        counts.where(F.col("num").isNotNull()), "num", {"q1": 0.25, "median": 0.5, "q3": 0.75},
        by=["column_name"], weight="_c",
    ).drop("n")
    spark = df.sparkSession
    meta = spark.createDataFrame(
        [
            (
                f.name, i, f.dataType.simpleString(), rows, rows - wide[f"n_{i}"],
                wide.asDict().get(f"mean_{f.name}") if f.name in numeric else None,
                wide.asDict().get(f"sd_{f.name}") if f.name in numeric else None,
                wide.asDict().get(f"min_{f.name}") if f.name in numeric else None,
                wide.asDict().get(f"max_{f.name}") if f.name in numeric else None,
            )
            for i, f in enumerate(fields)
        ],
        "column_name string, _pos int, data_type string, rows bigint, nulls bigint, mean double, stddev double, min double, max double",
    )
    out = meta.join(distinct, "column_name", "left").join(quart, "column_name", "left")
    return out.orderBy("_pos").select(
        "column_name", "data_type", "rows", "nulls",
        safe_ratio(F.col("nulls"), F.col("rows")).alias("null_share"),
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("long").alias("distinct_values"),
        "mean", "stddev", "min", "q1", "median", "q3", "max",
    )


def profile_ticket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every column of the raw sales lines."""
    return profile(lines(spark, data_dir))


def repair_product_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Makes product codes and names one-to-one.

    A code with several names takes the greatest; names still held by more
    than one code are dropped together with all their codes.
    """
    pairs = (
        lines(spark, data_dir)
        .where(F.col("product_code").isNotNull() & F.col("product").isNotNull())
        .select("product_code", "product")
        .distinct()
    )
    per_code = pairs.groupBy("product_code").agg(
        F.max("product").alias("product"), F.count(F.lit(1)).cast("int").alias("variants")
    )
    holders = F.count(F.lit(1)).over(Window.partitionBy("product"))
    return per_code.withColumn("_holders", holders).where(F.col("_holders") == 1).drop("_holders")


def product_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names that differ only in the order of their characters, in case or in blanks.

    Lines are counted per name and code first, so names are compared once each,
    however often they were sold.
    """
    named = lines(spark, data_dir).where(F.col("product").isNotNull()).groupBy("product", "product_code").agg(F.count(F.lit(1)).alias("lines"))
    clusters = named.groupBy(letter_signature("product").alias("signature")).agg(
        F.sort_array(F.collect_set("product")).alias("names"), F.sort_array(F.collect_set("product_code")).alias("product_codes"), F.sum("lines").alias("lines")
    )
    return clusters.where(F.size("names") > 1)


PRODUCT_NAME_CLUSTERS_SQL = """
SELECT array_to_string(list_sort(regexp_extract_all(upper(product), '[^\\s]')), '') AS signature,
       list_sort(list_distinct(list(product))) AS names, list_sort(list_distinct(list(product_code))) AS product_codes, count(*) AS lines
FROM ticket_lines WHERE product IS NOT NULL GROUP BY 1 HAVING count(DISTINCT product) > 1
"""


# Reference SQL of the jobs whose result SQL can state, over tables registered by name.
CHANNEL_VALUE_COUNTS_SQL = """
SELECT upper(trim(sales_channel)) AS value, count(*) AS lines, count(*)::DOUBLE / (SELECT count(*) FROM ticket_lines) AS proportion
FROM ticket_lines GROUP BY 1
"""

# Ticket scope in SQL: sale and refund lines of ticket kinds, cancellation insurance excluded.
_SCOPE_SQL = (
    "t_operation_type IN ('SALE', 'REFUND') AND t_operation_kind IN ('SINGLE_ENTRY', 'PRODUCT_COMPOSITION', 'SIMPLE_PRODUCT') "
    "AND product_code <> 'INS_CANCEL'"
)

PRODUCT_PARETO_SQL = f"""
WITH p AS (SELECT product_code, CAST(sum(net_sold_t_qty) - sum(net_sold_c_qty) AS BIGINT) AS paid
           FROM ticket_lines WHERE {_SCOPE_SQL} GROUP BY product_code),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY paid DESC, product_code ASC) AS INTEGER) AS rank,
             paid::DOUBLE / sum(paid) OVER () AS share FROM p)
SELECT product_code, paid, rank, share, sum(share) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM r
"""

TOPIC_CHANNEL_CROSSTAB_SQL = f"""
WITH t AS (SELECT coalesce(topic, '(none)') AS topic, coalesce(upper(trim(sales_channel)), '(none)') AS channel, file_number
           FROM ticket_lines WHERE {_SCOPE_SQL})
SELECT topic, channel, count(DISTINCT file_number) AS orders FROM t GROUP BY topic, channel
UNION ALL SELECT topic, 'ALL', count(DISTINCT file_number) FROM t GROUP BY topic
UNION ALL SELECT 'ALL', channel, count(DISTINCT file_number) FROM t GROUP BY channel
UNION ALL SELECT 'ALL', 'ALL', count(DISTINCT file_number) FROM t
"""

REVENUE_MIX_BY_CHANNEL_SQL = f"""
WITH g AS (SELECT topic, upper(trim(sales_channel)) AS channel, sum(net_sold_tkt_amt_itx) AS revenue
           FROM ticket_lines WHERE {_SCOPE_SQL} GROUP BY 1, 2)
SELECT topic, channel, revenue, revenue / nullif(sum(revenue) OVER (PARTITION BY topic), 0) AS share FROM g
"""

PRICE_BOX_SUMMARY_SQL = """
WITH v AS (SELECT topic, unit_amt_itx AS x FROM ticket_lines
           WHERE t_operation_type = 'SALE' AND t_operation_kind IN ('SINGLE_ENTRY', 'PRODUCT_COMPOSITION', 'SIMPLE_PRODUCT')
             AND product_code <> 'INS_CANCEL' AND unit_amt_itx > 0),
q AS (SELECT topic, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM v GROUP BY topic)
SELECT q.topic, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE v.x < q.q1 - 1.5 * (q.q3 - q.q1) OR v.x > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN v ON v.topic IS NOT DISTINCT FROM q.topic
GROUP BY q.topic, q.n, q.q1, q.median, q.q3
"""

ORDER_REVENUE_IQR_OUTLIERS_SQL = f"""
WITH o AS (SELECT file_number, sum(net_sold_tkt_amt_itx) AS revenue FROM ticket_lines WHERE {_SCOPE_SQL} GROUP BY file_number),
q AS (SELECT quantile_cont(revenue, 0.25) AS q1, quantile_cont(revenue, 0.75) AS q3 FROM o),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT o.file_number, o.revenue, f.lower_fence, f.upper_fence, CASE WHEN o.revenue < f.lower_fence THEN 'low' ELSE 'high' END AS side
FROM o, f WHERE o.revenue < f.lower_fence OR o.revenue > f.upper_fence
"""

ORDER_REVENUE_HISTOGRAM_SQL = f"""
WITH o AS (SELECT file_number, sum(net_sold_tkt_amt_itx) AS revenue FROM ticket_lines WHERE {_SCOPE_SQL} GROUP BY file_number),
b AS (SELECT min(revenue) AS lo, max(revenue) AS hi, count(*) AS n FROM o),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 21) t(i)),
assigned AS (
  SELECT CASE WHEN b.hi = b.lo THEN 1
              ELSE greatest(1, least(20, CAST(ceil((o.revenue - b.lo) / ((b.hi - b.lo) / 20)) AS INTEGER))) END AS bin
  FROM o, b)
SELECT bins.bin, b.lo + (bins.bin - 1) * ((b.hi - b.lo) / 20) AS lower, b.lo + bins.bin * ((b.hi - b.lo) / 20) AS upper,
       count(a.bin) AS orders, 100.0 * count(a.bin) / b.n AS pct
FROM bins CROSS JOIN b LEFT JOIN assigned a ON a.bin = bins.bin
GROUP BY bins.bin, b.lo, b.hi, b.n
"""
