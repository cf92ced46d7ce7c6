"""Customer analytics: RFM metrics, scores and segments, value tiers, baskets,
cross-sell rules, clustering and event similarity.

All per-customer measures come from one aggregate over ticket-scope lines;
score edges are exact percentiles computed without gathering raw values, and
only the handful of edges reach the driver as literals.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations_with_replacement

from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.clustering import k_prototypes, lloyd_refine, stable_input
from marquee.operators.neighbors import exact_knn
from marquee.operators.regression import least_squares
from marquee.operators.stats import exact_percentiles
from marquee.plans.common import id_long, is_ticket_scope, lines, paid_tickets

# Segments by how lately a customer bought (recency score) and how much they are worth
# (mean of the frequency and monetary scores): for each lowest recency score, the lowest
# worth of each segment, best first.
RFM_SEGMENTS = (
    (4, ((4.5, "champion"), (3.5, "regular"), (2.0, "growing"), (0.0, "newcomer"))),
    (3, ((3.5, "cooling regular"), (2.0, "occasional"), (0.0, "passing"))),
    (0, ((4.0, "lost champion"), (2.5, "lapsing"), (0.0, "lost"))),
)

# Value tiers by summed score of four metrics (each 1..5): lowest total of each tier.
VALUE_TIERS = (("very high", 17), ("high", 13), ("medium", 8))


def rfm_metrics_from(scoped: DataFrame) -> DataFrame:
    """Per contact: last purchase, recency in days to the table's latest date, quantity and amount."""
    buyers = scoped.where(F.col("t_order_contact_id").isNotNull())
    latest = buyers.agg(F.max(F.to_date("reference_date"))).first()[0]
    per = buyers.groupBy(F.col("t_order_contact_id").alias("contact_id")).agg(
        F.max("reference_date").alias("last_purchase"),
        F.sum("net_sold_t_qty").cast("long").alias("frequency"),
        F.sum("net_sold_tkt_amt_itx").alias("monetary"),
    )
    return per.select(
        "contact_id",
        "last_purchase",
        F.datediff(F.lit(latest), F.to_date("last_purchase")).cast("int").alias("recency"),
        "frequency",
        "monetary",
    )


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency (ticket quantity, not order count) and monetary value per contact."""
    return rfm_metrics_from(lines(spark, data_dir).where(is_ticket_scope()))


def quintile_edges(df: DataFrame, col: str) -> list[float]:
    """Four inner score edges of a column, robust to outliers.

    P20..P80 of the values inside the 1.5 IQR fences; if two coincide, of all
    values; if still two coincide, equal-width edges between min and max.
    """
    quart = exact_percentiles(df, col, {"q1": 0.25, "q3": 0.75}).first()
    if quart is None or quart["q1"] is None:
        return [0.0, 0.0, 0.0, 0.0]
    iqr = quart["q3"] - quart["q1"]
    low, high = quart["q1"] - 1.5 * iqr, quart["q3"] + 1.5 * iqr
    probs = {"p20": 0.2, "p40": 0.4, "p60": 0.6, "p80": 0.8}
    inliers = df.where((F.col(col) >= low) & (F.col(col) <= high))
    row = exact_percentiles(inliers, col, probs).first()
    edges = [row[k] for k in probs] if row is not None and row["p20"] is not None else None
    if edges is None or len(set(edges)) < 4:
        row = exact_percentiles(df, col, probs).first()
        edges = [row[k] for k in probs]
    if len(set(edges)) < 4:
        mm = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
        edges = [mm["lo"] + i * (mm["hi"] - mm["lo"]) / 5 for i in range(1, 5)]
    return [float(e) for e in edges]


def quintile_score(col: str | Column, edges: list[float], reverse: bool = False) -> Column:
    """1 + number of edges strictly below the value; ``reverse`` gives 6 - score."""
    c = F.col(col) if isinstance(col, str) else col
    score = F.lit(1)
    for e in edges:
        score = score + F.when(c > F.lit(e), 1).otherwise(0)
    return (F.lit(6) - score if reverse else score).cast("int")


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 and the three-digit RFM code per contact."""
    metrics = stable_input(rfm_metrics(spark, data_dir))
    # The three edge searches are independent jobs over the same checkpointed metrics.
    with ThreadPoolExecutor(max_workers=3) as pool:
        r_edges, f_edges, m_edges = pool.map(lambda c: quintile_edges(metrics, c), ["recency", "frequency", "monetary"])
    scored = metrics.select(
        "contact_id", "recency", "frequency", "monetary",
        quintile_score("recency", r_edges, reverse=True).alias("r_score"),
        quintile_score("frequency", f_edges).alias("f_score"),
        quintile_score("monetary", m_edges).alias("m_score"),
    )
    return scored.withColumn("rfm_code", (F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score")).cast("int"))


def segment_of(code: Column) -> Column:
    """Segment name of an RFM code."""
    recency, worth = F.floor(code / 100), (F.floor(code / 10) % 10 + code % 10) / 2
    name = F
    for least_recency, segments in RFM_SEGMENTS:
        for least_worth, segment in segments:
            name = name.when((recency >= least_recency) & (worth >= least_worth), F.lit(segment))
    return name


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and revenue per named RFM segment."""
    scores = rfm_scores(spark, data_dir)
    return scores.groupBy(segment_of(F.col("rfm_code")).alias("segment")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").alias("revenue"),
        F.avg("recency").alias("mean_recency"),
        F.avg("frequency").alias("mean_frequency"),
    )


def log_if_skewed(df: DataFrame, cols: list[str], limit: float = 2.0) -> DataFrame:
    """Replaces each column whose population skewness exceeds ``limit`` by its natural log.

    Values <= 0 become NULL in a transformed column. Adds ``<col>_logged`` flags.
    """
    skews = df.agg(*[F.skewness(c).alias(c) for c in cols]).first()
    out = df
    for c in cols:
        s = skews[c]
        logged = s is not None and not math.isnan(s) and s > limit
        if logged:
            out = out.withColumn(c, F.when(F.col(c) > 0, F.ln(F.col(c).cast("double"))))
        out = out.withColumn(f"{c}_logged", F.lit(logged))
    return out


def rfm_log_if_skewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM columns log-transformed where their population skewness exceeds two."""
    m = rfm_metrics(spark, data_dir).select(
        "contact_id",
        F.col("recency").cast("double").alias("recency"),
        F.col("frequency").cast("double").alias("frequency"),
        F.col("monetary").cast("double").alias("monetary"),
    )
    out = log_if_skewed(m, ["recency", "frequency", "monetary"])
    return out.select(
        "contact_id", "recency", "frequency", "monetary",
        F.col("recency_logged").alias("r_logged"),
        F.col("frequency_logged").alias("f_logged"),
        F.col("monetary_logged").alias("m_logged"),
    )


def value_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers scored on events, revenue, tickets and mean ticket price, summed into tiers.

    Customers with positive tickets and revenue are kept; each metric is log
    transformed when heavily skewed, scored 1..5 on robust quintile edges, and
    the total (4..20) is banded: 17+ very high, 13+ high, 8+ medium, else low.
    """
    scoped = lines(spark, data_dir).where(is_ticket_scope() & F.col("t_order_contact_id").isNotNull())
    per = scoped.groupBy(F.col("t_order_contact_id").alias("contact_id")).agg(
        F.count_distinct("t_product_id").cast("double").alias("events"),
        F.sum("net_sold_tkt_amt_itx").alias("revenue"),
        paid_tickets().cast("double").alias("tickets"),
    )
    active = per.where((F.col("tickets") > 0) & (F.col("revenue") > 0)).withColumn(
        "mean_price", F.col("revenue") / F.col("tickets")
    )
    metrics = ["events", "revenue", "tickets", "mean_price"]
    shaped = stable_input(log_if_skewed(active, metrics))
    cols = ["contact_id", *metrics]
    for m in metrics:
        cols.append(quintile_score(m, quintile_edges(shaped, m)).alias(f"{m}_score"))
    scored = shaped.select(*cols)
    total = sum((F.col(f"{m}_score") for m in metrics), F.lit(0))
    tier = F.when(total >= VALUE_TIERS[0][1], VALUE_TIERS[0][0])
    for name, low in VALUE_TIERS[1:]:
        tier = tier.when(total >= low, name)
    return scored.withColumn("total_score", total.cast("int")).withColumn("tier", tier.otherwise("low"))


def baskets_from(scoped: DataFrame) -> DataFrame:
    """Customer-day baskets of product codes with positive net quantity."""
    net = (
        scoped.where(F.col("t_order_contact_id").isNotNull())
        .groupBy(
            F.col("t_order_contact_id").alias("contact_id"),
            F.to_date("reference_date").alias("basket_date"),
            "product_code",
        )
        .agg(F.sum("net_sold_t_qty").alias("_qty"))
        .where(F.col("_qty") > 0)
    )
    return net.groupBy("contact_id", "basket_date").agg(
        F.array_sort(F.collect_set("product_code")).alias("items")
    ).withColumn("n_items", F.size("items").cast("int"))


def build_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-day baskets of products bought with positive net quantity."""
    return baskets_from(lines(spark, data_dir).where(is_ticket_scope()))


def frequent_itemsets_from(baskets: DataFrame, min_support: float = 0.01, max_len: int = 4) -> DataFrame:
    """Item sets of up to ``max_len`` items in at least ``min_support`` of the baskets (FP-growth)."""
    n = baskets.count()
    if n == 0:
        return baskets.sparkSession.createDataFrame([], "items array<string>, size int, count bigint, support double")
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=0.0).fit(baskets.select("items"))
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("count"))
    return sets.where(F.size("items") <= max_len).select(
        "items",
        F.size("items").cast("int").alias("size"),
        F.col("count").cast("long").alias("count"),
        (F.col("count") / F.lit(float(n))).alias("support"),
    )


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product sets bought together in at least 1% of customer-day baskets, up to four items."""
    return frequent_itemsets_from(stable_input(build_baskets(spark, data_dir)))


def rules_from(itemsets: DataFrame, min_confidence: float = 0.0) -> DataFrame:
    """Every antecedent/consequent split of each frequent set, with the usual rule measures.

    Splits are enumerated by bitmask inside each row; supports of both sides
    are looked up by joining on the sorted item arrays.
    """
    sets = itemsets.where(F.col("size") >= 2)
    masks = F.sequence(F.lit(1), F.pow(F.lit(2), F.col("size")).cast("int") - 2)
    split = sets.select(
        "items", "support", F.explode(masks).alias("_m")
    ).select(
        F.filter("items", lambda x, i: F.floor(F.col("_m") / F.pow(F.lit(2), i)) % 2 == 1).alias("antecedent"),
        F.filter("items", lambda x, i: F.floor(F.col("_m") / F.pow(F.lit(2), i)) % 2 == 0).alias("consequent"),
        "support",
    )
    sup = itemsets.select("items", "support")
    ante = sup.select(F.col("items").alias("antecedent"), F.col("support").alias("_sa"))
    cons = sup.select(F.col("items").alias("consequent"), F.col("support").alias("_sc"))
    joined = split.join(ante, "antecedent").join(cons, "consequent")
    conf = F.col("support") / F.col("_sa")
    out = joined.select(
        "antecedent",
        "consequent",
        "support",
        conf.alias("confidence"),
        (conf / F.col("_sc")).alias("lift"),
        (F.col("support") - F.col("_sa") * F.col("_sc")).alias("leverage"),
        F.when(conf < 1, (1 - F.col("_sc")) / (1 - conf)).alias("conviction"),
    )
    return out.where(F.col("confidence") >= min_confidence)


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-sell rules from the frequent product sets, with no confidence floor."""
    return rules_from(stable_input(frequent_itemsets(spark, data_dir)))


def event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: mean ticket price, paid tickets, sessions and mean purchase lead time (SALE lines)."""
    sale = lines(spark, data_dir).where(is_ticket_scope(sale_only=True))
    lead = F.timestamp_diff("SECOND", F.col("reference_date"), F.col("product_date_time")) / 86400.0
    return sale.groupBy(id_long("t_product_id").alias("product_id")).agg(
        F.avg(F.when(F.col("unit_amt_itx") > 0, F.col("unit_amt_itx"))).alias("mean_price"),
        paid_tickets().cast("double").alias("paid_tickets"),
        F.count_distinct("t_performance_id").cast("double").alias("sessions"),
        F.avg(F.when(F.col("product_date_time").isNotNull(), lead)).alias("mean_lead_days"),
    )


def zscore_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Population z-scores (a zero deviation gives 0); statistics are one small aggregate."""
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = df
    for c in cols:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        z = F.lit(0.0) if not s else (F.col(c) - F.lit(m)) / F.lit(s)
        out = out.withColumn(f"z_{c}", F.when(F.col(c).isNotNull(), z))
    return out


def similar_events(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every event, its k most similar other events on standardized features, as an edge list."""
    feats = ["mean_price", "paid_tickets", "sessions", "mean_lead_days"]
    ev = event_features(spark, data_dir).dropna(subset=feats)
    z = stable_input(zscore_columns(ev, feats))
    vec = F.array(*[F.col(f"z_{c}") for c in feats])
    q = z.select(F.col("product_id").alias("qid"), vec.alias("vec"))
    r = z.select(F.col("product_id").alias("rid"), vec.alias("vec"))
    nn = exact_knn(q, r, k, exclude_self=True)
    return nn.select(
        F.col("qid").alias("product_id"),
        F.col("rid").alias("neighbour_id"),
        "distance",
        F.col("rank").cast("int").alias("rank"),
    )


def event_demand_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fits of an event's paid tickets on its standardized price, sessions and lead time.

    One row per term of a straight fit (degree 1) and of one with squares and
    products (degree 2), each with the fit's R squared and number of events.
    """
    feats = ["mean_price", "sessions", "mean_lead_days"]
    events = event_features(spark, data_dir).dropna(subset=[*feats, "paid_tickets"])
    z = stable_input(zscore_columns(events, feats))
    straight = {"intercept": F.lit(1.0), **{f: F.col(f"z_{f}") for f in feats}}
    products = {(f"{a}^2" if a == b else f"{a}*{b}"): F.col(f"z_{a}") * F.col(f"z_{b}") for a, b in combinations_with_replacement(feats, 2)}
    rows = []
    for degree, terms in ((1, straight), (2, straight | products)):
        fit, r2, n = least_squares(z, terms, F.col("paid_tickets"))
        rows += [(degree, term, coef, r2, n) for term, coef in fit.items()]
    return spark.createDataFrame(rows, "degree int, term string, coef double, r2 double, events bigint")


def rfm_log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    m = rfm_metrics(spark, data_dir)
    return m.select(
        "contact_id",
        F.log1p(F.col("recency").cast("double")).alias("f_r"),
        F.log1p(F.greatest(F.col("frequency").cast("double"), F.lit(0.0))).alias("f_f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("f_m"),
    )


def customer_kmeans(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means (k = 4) of customers on log-scaled RFM features, with each customer's centre.

    MLlib's k-means|| gives the start; Lloyd steps then run to a fixed point,
    so every centre is the mean of its members and every member's centre is
    its nearest one.
    """
    cols = ["f_r", "f_f", "f_m"]
    feats = stable_input(rfm_log_features(spark, data_dir))
    vecs = VectorAssembler(inputCols=cols, outputCol="features").transform(feats)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.0).fit(vecs)
    start = [list(map(float, c)) for c in model.clusterCenters()]
    assigned, centres = lloyd_refine(feats, cols, start)
    centre_map = F.create_map(*[x for j, c in enumerate(centres) for x in (F.lit(j), F.array(*[F.lit(float(v)) for v in c]))])
    return assigned.select("contact_id", "cluster", centre_map[F.col("cluster")].alias("centre"))


def customer_bisecting_clusters(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Divisive clustering of customers into at most four groups; each centre is its members' mean."""
    cols = ["f_r", "f_f", "f_m"]
    feats = stable_input(rfm_log_features(spark, data_dir))
    vecs = VectorAssembler(inputCols=cols, outputCol="features").transform(feats)
    model = BisectingKMeans(k=k, seed=seed).fit(vecs)
    assigned = model.transform(vecs).select("contact_id", F.col("prediction").cast("int").alias("cluster"), *cols)
    centres = assigned.groupBy("cluster").agg(F.array(*[F.avg(c) for c in cols]).alias("centre"))
    return assigned.join(F.broadcast(centres), "cluster").select("contact_id", "cluster", "centre")


def mixed_type_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """K-prototypes of customers on z-scored spend and age plus gender and department."""
    from marquee.plans.contacts import contacts_dimension

    metrics = rfm_metrics(spark, data_dir).select("contact_id", "monetary")
    people = contacts_dimension(spark, data_dir).select(
        F.col("t_contact_id").alias("contact_id"), "age", "gender", "department"
    )
    joined = metrics.join(people, "contact_id", "left")
    mean_age = joined.agg(F.avg("age")).first()[0]
    filled = joined.select(
        "contact_id",
        "monetary",
        F.coalesce(F.col("age").cast("double"), F.lit(mean_age)).alias("age"),
        "gender",
        F.coalesce(F.col("department"), F.lit("NONE")).alias("department"),
    )
    z = zscore_columns(filled, ["monetary", "age"])
    data = stable_input(
        z.select(
            "contact_id",
            F.col("z_monetary").alias("monetary_z"),
            F.col("z_age").alias("age_z"),
            "gender",
            "department",
        )
    )
    assigned, protos = k_prototypes(data, ["monetary_z", "age_z"], ["gender", "department"], k, id_col="contact_id")
    rows = [(j, p[0][0], p[0][1], p[1][0], p[1][1]) for j, p in enumerate(protos)]
    proto_df = spark.createDataFrame(
        rows, "cluster int, proto_monetary_z double, proto_age_z double, proto_gender string, proto_department string"
    )
    return assigned.select("contact_id", "cluster").join(F.broadcast(proto_df), "cluster").select(
        "contact_id", "cluster", "proto_monetary_z", "proto_age_z", "proto_gender", "proto_department"
    )


# Reference SQL of the per-contact RFM metrics.
RFM_METRICS_SQL = """
WITH scoped AS (
  SELECT * FROM ticket_lines
  WHERE t_operation_type IN ('SALE', 'REFUND') AND t_operation_kind IN ('SINGLE_ENTRY', 'PRODUCT_COMPOSITION', 'SIMPLE_PRODUCT')
    AND product_code <> 'INS_CANCEL' AND t_order_contact_id IS NOT NULL)
SELECT t_order_contact_id AS contact_id, max(reference_date) AS last_purchase,
       CAST(date_diff('day', CAST(max(reference_date) AS DATE), (SELECT max(CAST(reference_date AS DATE)) FROM scoped)) AS INTEGER) AS recency,
       CAST(sum(net_sold_t_qty) AS BIGINT) AS frequency, sum(net_sold_tkt_amt_itx) AS monetary
FROM scoped GROUP BY 1
"""

BUILD_BASKETS_SQL = """
WITH q AS (
  SELECT t_order_contact_id AS contact_id, CAST(reference_date AS DATE) AS basket_date, product_code, sum(net_sold_t_qty) AS qty
  FROM ticket_lines
  WHERE t_operation_type IN ('SALE', 'REFUND') AND t_operation_kind IN ('SINGLE_ENTRY', 'PRODUCT_COMPOSITION', 'SIMPLE_PRODUCT')
    AND product_code <> 'INS_CANCEL' AND t_order_contact_id IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT contact_id, basket_date, list_sort(list(product_code)) AS items, CAST(count(*) AS INTEGER) AS n_items
FROM q WHERE qty > 0 GROUP BY 1, 2
"""
