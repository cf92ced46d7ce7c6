"""Event jobs: success from similar events, ticket prices from attributes, and daily price histories."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import upper_trim
from marquee.operators.neighbors import exact_knn
from marquee.operators.projection import leading_directions, projected
from marquee.operators.relational import carry_forward
from marquee.operators.stats import global_running_sum
from marquee.plans.common import id_long, is_ticket_scope, lines, write_and_reload
from marquee.plans.warehouse import event_scorecard
from marquee.session import work_path

SUCCESS_FEATURES = ("min_price", "sessions", "mean_lead_days", "capacity")
PRICE_ATTRIBUTES = ("topic", "sub_topic", "product_family", "site", "seat_category")


def event_success_prediction(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Label of every fifth event, foretold by the ``k`` most similar other events.

    Events are compared on the plane of the two leading singular vectors of the
    scaled features. Ties between labels go to the alphabetically first.
    """
    card = event_scorecard(spark, data_dir).dropna(subset=["label", *SUCCESS_FEATURES])
    card = write_and_reload(card.select("product_id", "label", *[F.col(c).cast("double").alias(c) for c in SUCCESS_FEATURES]), work_path(spark, "event-success", fresh=True))
    is_test = F.pmod("product_id", F.lit(5)) == 0
    span = card.where(~is_test).agg(*[f(c).alias(f"{f.__name__}_{c}") for c in SUCCESS_FEATURES for f in (F.min, F.max)]).first()

    def scaled(c: str) -> Column:
        low, high = span[f"min_{c}"], span[f"max_{c}"]
        return (F.col(c) - F.lit(low)) / F.lit(high - low) if low is not None and high > low else F.lit(0.0)

    events = card.select("product_id", "label", *[scaled(c).alias(c) for c in SUCCESS_FEATURES])
    plane = leading_directions(events.where(~is_test), SUCCESS_FEATURES, 2)
    placed = events.select("product_id", "label", projected(SUCCESS_FEATURES, plane).alias("vec"))
    test, train = placed.where(is_test), placed.where(~is_test)
    near = exact_knn(test.select(F.col("product_id").alias("qid"), "vec"), train.select(F.col("product_id").alias("rid"), "vec"), k)
    near = near.join(train.select(F.col("product_id").alias("rid"), F.col("label").alias("said")), "rid")
    votes = near.groupBy("qid", "said").agg(F.count(F.lit(1)).alias("votes"), F.collect_list(F.struct("rank", "rid")).alias("near"))
    chosen = votes.groupBy(F.col("qid").alias("product_id")).agg(
        F.min_by("said", F.struct(-F.col("votes"), "said")).alias("prediction"),
        F.sort_array(F.flatten(F.collect_list("near")))["rid"].alias("neighbours"),
    )
    return test.select("product_id", "label").join(chosen, "product_id", "left").select(
        "product_id", "label", "prediction", F.coalesce("neighbours", F.array().cast("array<long>")).alias("neighbours")
    )


def ticket_price_tree(spark: SparkSession, data_dir: str, depth: int = 10) -> DataFrame:
    """Fit and error of a regression tree for ticket prices, on its training orders and on the fifth held out.

    Lines with the same attributes are one weighted row with their mean price:
    the squared error of a split is the same, and the tree's work grows with the
    combinations sold, not with the lines. An attribute value enters as the mean
    price of its training lines, so attributes may have any number of values.
    """
    attributes = [upper_trim("logical_seat_category" if c == "seat_category" else c).alias(c) for c in PRICE_ATTRIBUTES]
    priced = lines(spark, data_dir).where(is_ticket_scope(sale_only=True) & (F.col("unit_amt_itx") > 0))
    split = F.when(F.pmod("file_number", F.lit(5)) == 0, "test").otherwise("train")
    price = F.col("unit_amt_itx")
    groups = priced.groupBy(split.alias("split"), *attributes).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(price).alias("mean"), F.var_pop(price).alias("variance"), F.min(price).alias("low"), F.max(price).alias("high")
    )
    folder = work_path(spark, "price-tree", fresh=True)
    groups = write_and_reload(groups, f"{folder}/groups")
    train = groups.where("split = 'train'")
    weighted = F.sum(F.col("rows") * F.col("mean")) / F.sum("rows")
    overall = train.agg(weighted).first()[0]
    if overall is None:
        return _tree_errors(groups.withColumn("prediction", F.lit(None).cast("double")))
    coded = groups
    for c in PRICE_ATTRIBUTES:
        of_value = train.groupBy(F.col(c).alias("_value")).agg(weighted.alias(f"{c}_price"))
        coded = coded.join(of_value, coded[c].eqNullSafe(of_value["_value"]), "left").drop("_value")
    coded = write_and_reload(coded.fillna(overall, [f"{c}_price" for c in PRICE_ATTRIBUTES]), f"{folder}/coded")
    rows = VectorAssembler(inputCols=[f"{c}_price" for c in PRICE_ATTRIBUTES], outputCol="features").transform(coded)
    tree = DecisionTreeRegressor(labelCol="mean", weightCol="rows", maxDepth=depth, maxBins=256, seed=1)
    return _tree_errors(tree.fit(rows.where("split = 'train'")).transform(rows))


def _tree_errors(groups: DataFrame) -> DataFrame:
    """Errors over all lines, from the count, mean and variance of each group of equal predictions."""
    whole = groups.groupBy("split").agg((F.sum(F.col("rows") * F.col("mean")) / F.sum("rows")).alias("centre"))
    around = lambda point: F.sum(F.col("rows") * (F.col("variance") + (F.col("mean") - F.col(point)) ** 2))
    errors = groups.join(whole, "split").groupBy("split").agg(
        F.sum("rows").alias("rows"), around("prediction").alias("error"), around("centre").alias("deviation"), (F.min("low") < F.max("high")).alias("varies")
    )
    return errors.select("split", "rows", F.sqrt(F.col("error") / F.col("rows")).alias("rmse"), F.when(F.col("varies"), 1 - F.col("error") / F.col("deviation")).alias("r2"))


def event_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ticket price per event, seat category and day, carried over days without sales."""
    sold = lines(spark, data_dir).where(is_ticket_scope(sale_only=True) & (F.col("unit_amt_itx") > 0) & F.col("logical_seat_category").isNotNull())
    keys = ["product_id", "seat_category"]
    daily = sold.groupBy(id_long("t_product_id").alias("product_id"), upper_trim("logical_seat_category").alias("seat_category"), F.to_date("reference_date").alias("day"))
    folder = work_path(spark, "price-history", fresh=True)
    daily = write_and_reload(daily.agg(F.avg("unit_amt_itx").alias("mean_price"), F.count(F.lit(1)).alias("lines")), f"{folder}/daily")
    series = daily.groupBy(*keys).agg(F.min("day").alias("first"), F.max("day").alias("last")).withColumn("one", F.lit(1))
    series = write_and_reload(global_running_sum(series, keys, "one", "series"), f"{folder}/series")
    days = series.select(*keys, "series", "first", "last", F.explode(F.sequence("first", "last")).alias("day")).join(daily, [*keys, "day"], "left")
    within = F.date_diff("day", "first") / (F.date_diff("last", "first") + 1)
    filled = carry_forward(days, "series", F.col("day"), "mean_price", within, out="price")
    return filled.select(*keys, "day", "price", F.coalesce("lines", F.lit(0)).alias("lines"), F.col("mean_price").isNull().alias("carried"))


EVENT_PRICE_HISTORY_SQL = """
WITH daily AS (
  SELECT CAST(t_product_id AS BIGINT) AS product_id, UPPER(TRIM(logical_seat_category)) AS seat_category,
         CAST(reference_date AS DATE) AS day, AVG(unit_amt_itx) AS price, COUNT(*) AS lines
  FROM ticket_lines
  WHERE t_operation_type = 'SALE' AND t_operation_kind IN ('SINGLE_ENTRY', 'PRODUCT_COMPOSITION', 'SIMPLE_PRODUCT')
    AND product_code <> 'INS_CANCEL' AND unit_amt_itx > 0 AND logical_seat_category IS NOT NULL
  GROUP BY ALL
), days AS (
  SELECT product_id, seat_category, CAST(UNNEST(GENERATE_SERIES(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM daily GROUP BY product_id, seat_category
)
SELECT product_id, seat_category, day,
       LAST_VALUE(price IGNORE NULLS) OVER (PARTITION BY product_id, seat_category ORDER BY day) AS price,
       COALESCE(lines, 0) AS lines, price IS NULL AS carried
FROM days LEFT JOIN daily USING (product_id, seat_category, day)
"""
