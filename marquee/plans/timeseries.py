"""Time series of the sales lines: calendars, daily and weekly series, streaks,
differences, backtests, decomposition, autocorrelation, unit-root tests,
supervised windows, splits and per-series forecasts.

Series are built by aggregating lines to (key, day) first and then adding the
missing days from a per-key date spine, so windows run over days, never over
raw lines; a hot event costs as many rows as it has days. Fitted models run
one series per task with ``applyInPandas`` (a series fits easily in one
worker once it is daily), so many series are fitted in one Spark job.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.dates import date_parts, week_end_sunday
from marquee.operators.relational import fill_days
from marquee.plans.common import channel, id_long, is_ticket_scope, lines, paid_tickets

HISTORY, HORIZON = 14, 7
FORECAST_DAYS = 14
MIN_SERIES_DAYS = 60
Z80 = 1.2815515655446004  # standard normal quantile at 0.9, for 80% two-sided intervals


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per day between the first and last sale date, with calendar attributes."""
    bounds = lines(spark, data_dir).agg(
        F.to_date(F.min("reference_date")).alias("lo"), F.to_date(F.max("reference_date")).alias("hi")
    )
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    parts = date_parts(F.col("date"))
    return days.select("date", *[c.cast("int").alias(n) if n not in ("month_name", "weekday_name") else c.alias(n) for n, c in parts.items()])


def event_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event and day, ticket-scope paid tickets and revenue, empty days filled with 0."""
    scoped = lines(spark, data_dir).where(is_ticket_scope())
    daily = scoped.groupBy(id_long("t_product_id").alias("product_id"), F.to_date("reference_date").alias("day")).agg(
        paid_tickets().alias("paid_tickets"), F.sum("net_sold_tkt_amt_itx").alias("revenue")
    )
    filled = fill_days(daily, ["product_id"], "day", ["paid_tickets", "revenue"])
    event_day = scoped.groupBy(id_long("t_product_id").alias("product_id")).agg(
        F.to_date(F.min("product_date_time")).alias("_event_day")
    )
    return filled.join(event_day, "product_id", "left")


def daily_event_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and cumulative paid tickets and revenue per event, by days since first sale and before the event."""
    d = event_daily(spark, data_dir)
    w = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.min("day").over(Window.partitionBy("product_id"))
    return d.select(
        "product_id",
        "day",
        F.col("paid_tickets").cast("long").alias("paid_tickets"),
        F.col("revenue").cast("double").alias("revenue"),
        F.sum("paid_tickets").over(w).cast("long").alias("cum_paid"),
        F.sum("revenue").over(w).alias("cum_revenue"),
        F.datediff("day", first).cast("int").alias("days_since_first_sale"),
        F.datediff("_event_day", "day").cast("int").alias("days_before_event"),
    )


def weekly_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive ticket sales per product and week ending Sunday."""
    sold = lines(spark, data_dir).where(is_ticket_scope(sale_only=True) & (F.col("net_sold_t_qty") > 0))
    return sold.groupBy("product_code", week_end_sunday("reference_date").alias("week_end")).agg(
        F.sum("net_sold_t_qty").cast("long").alias("quantity"), F.sum("net_sold_tkt_amt_itx").alias("revenue")
    )


def longest_weekly_streak(spark: SparkSession, data_dir: str, step_days: int = 7, min_periods: int = 20) -> DataFrame:
    """Per product: selling weeks, the longest run of consecutive weeks (in steps) and whether it is long enough."""
    weeks = weekly_product_sales(spark, data_dir).select("product_code", "week_end")
    w = Window.partitionBy("product_code").orderBy("week_end")
    gap = F.datediff("week_end", F.lag("week_end").over(w))
    islands = weeks.withColumn("_brk", F.when(gap == step_days, 0).otherwise(1)).withColumn(
        "_island", F.sum("_brk").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    runs = islands.groupBy("product_code", "_island").agg(F.count(F.lit(1)).alias("_len"))
    return runs.groupBy("product_code").agg(
        F.sum("_len").cast("int").alias("periods"), (F.max("_len") - 1).cast("int").alias("longest_streak")
    ).withColumn("long_series", F.col("periods") > min_periods)


def total_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total ticket-scope revenue per day, every day from the first to the last, 0 when none."""
    scoped = lines(spark, data_dir).where(is_ticket_scope())
    daily = scoped.groupBy(F.to_date("reference_date").alias("day")).agg(F.sum("net_sold_tkt_amt_itx").alias("revenue"))
    return fill_days(daily.withColumn("_k", F.lit(0)), ["_k"], "day", ["revenue"]).drop("_k")


def _single_series_window() -> Window:
    # The series has one row per calendar day, so its size is bounded by the date
    # span, not by the data volume; one ordered partition is the right plan.
    return Window.partitionBy(F.lit(0)).orderBy("day")


def daily_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-on-day change and percentage change of total ticket revenue."""
    d = total_daily_revenue(spark, data_dir)
    prev = F.lag("revenue").over(_single_series_window())
    return d.select(
        "day",
        F.col("revenue").cast("double").alias("revenue"),
        (F.col("revenue") - prev).alias("change"),
        F.try_divide(F.col("revenue") - prev, F.when(prev != 0, prev)).alias("pct_change"),
    )


def channel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned sales channel (NULL left out), daily ticket-scope revenue filled with 0."""
    scoped = lines(spark, data_dir).where(is_ticket_scope() & channel().isNotNull())
    daily = scoped.groupBy(channel().alias("channel"), F.to_date("reference_date").alias("day")).agg(
        F.sum("net_sold_tkt_amt_itx").alias("revenue")
    )
    return fill_days(daily, ["channel"], "day", ["revenue"]).withColumn("revenue", F.col("revenue").cast("double"))


def channel_naive_forecast(spark: SparkSession, data_dir: str, horizon: int = FORECAST_DAYS) -> DataFrame:
    """Per channel, the last observed day's revenue repeated for the next ``horizon`` days."""
    scoped = lines(spark, data_dir).where(is_ticket_scope() & F.col("sales_channel").isNotNull())
    daily = scoped.groupBy(channel().alias("channel"), F.to_date("reference_date").alias("day")).agg(
        F.sum("net_sold_tkt_amt_itx").alias("revenue")
    )
    last = daily.groupBy("channel").agg(F.max_by("revenue", "day").alias("last_value"), F.max("day").alias("last_day"))
    return last.select(
        "channel", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"), "last_day", "last_value"
    ).select("channel", F.col("h").cast("int").alias("h"), F.date_add("last_day", F.col("h")).alias("forecast_date"), F.col("last_value").alias("forecast"))


def topic_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, monthly ticket-scope revenue from its first to its last month, 0 when none."""
    scoped = lines(spark, data_dir).where(is_ticket_scope() & F.col("topic").isNotNull())
    monthly = scoped.groupBy("topic", F.trunc(F.to_date("reference_date"), "month").alias("month")).agg(
        F.sum("net_sold_tkt_amt_itx").alias("revenue")
    )
    bounds = monthly.groupBy("topic").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    spine = bounds.select("topic", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return spine.join(monthly, ["topic", "month"], "left").select(
        "topic", "month", F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue")
    )


def topic_rolling_backtest(spark: SparkSession, data_dir: str, window: int = 12) -> DataFrame:
    """Each month's revenue predicted by a line fitted to the previous ``window`` months of its topic."""
    m = topic_monthly(spark, data_dir)
    order = Window.partitionBy("topic").orderBy("month")
    indexed = m.withColumn("_t", (F.row_number().over(order) - 1).cast("double"))
    past = order.rowsBetween(-window, -1)
    fitted = indexed.select(
        "topic", "month", "revenue", "_t",
        F.regr_slope(F.col("revenue"), F.col("_t")).over(past).alias("_b"),
        F.regr_intercept(F.col("revenue"), F.col("_t")).over(past).alias("_a"),
        F.count(F.lit(1)).over(past).alias("_n"),
    ).where(F.col("_n") == window)
    predicted = F.col("_a") + F.col("_b") * F.col("_t")
    return fitted.select(
        "topic", "month", F.col("revenue").alias("actual"), predicted.alias("predicted"),
        (F.col("revenue") - predicted).alias("error"),
    )


def regression_metrics(df: DataFrame, actual: str, predicted: str, by: str, all_label: str = "ALL") -> DataFrame:
    """MSE, RMSE, MAE, MAPE (over non-zero actuals) and R squared per group and over all rows."""
    rows = df.select(F.explode(F.array(F.col(by), F.lit(all_label))).alias(by), actual, predicted)
    mean = F.avg(actual).over(Window.partitionBy(by))
    rows = rows.withColumn("_dev2", F.pow(F.col(actual) - mean, 2))
    err = F.col(actual) - F.col(predicted)
    agg = rows.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        (100 * F.avg(F.when(F.col(actual) != 0, F.abs(err / F.col(actual))))).alias("mape"),
        F.sum(err * err).alias("_sse"),
        F.sum("_dev2").alias("_sst"),
    )
    return agg.select(
        by, "n", "mse", F.sqrt("mse").alias("rmse"), "mae", "mape",
        F.when(F.col("_sst") != 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"),
    )


def backtest_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error metrics of the rolling monthly backtest per topic and overall."""
    return regression_metrics(topic_rolling_backtest(spark, data_dir), "actual", "predicted", "topic")


def daily_seasonal_decompose(spark: SparkSession, data_dir: str, period: int = 7) -> DataFrame:
    """Additive decomposition of total daily revenue: centred moving-average trend, phase means, residual."""
    d = total_daily_revenue(spark, data_dir)
    w = _single_series_window()
    half = period // 2
    centred = w.rowsBetween(-half, half)
    x = d.select(
        "day", F.col("revenue").cast("double").alias("revenue"),
        (F.row_number().over(w) - 1).alias("_t"),
        F.avg("revenue").over(centred).alias("_ma"),
        F.count(F.lit(1)).over(centred).alias("_n"),
    ).withColumn("trend", F.when(F.col("_n") == period, F.col("_ma")))
    x = x.withColumn("_phase", F.col("_t") % period)
    phase_mean = F.avg(F.col("revenue") - F.col("trend")).over(Window.partitionBy("_phase"))
    x = x.withColumn("_pm", phase_mean)
    means = x.groupBy("_phase").agg(F.first("_pm").alias("_pm"))
    overall = means.agg(F.avg("_pm")).first()[0]
    seasonal = F.col("_pm") - F.lit(overall)
    return x.select(
        "day", "revenue", "trend", seasonal.alias("seasonal"),
        F.when(F.col("trend").isNotNull(), F.col("revenue") - F.col("trend") - seasonal).alias("residual"),
    )


def durbin_levinson(acf: list[float]) -> list[float]:
    """Partial autocorrelations from autocorrelations ``acf[0] = rho(1), acf[1] = rho(2), ...``."""
    pacf: list[float] = []
    phi_prev: list[float] = []
    v = 1.0
    for k in range(1, len(acf) + 1):
        rho_k = acf[k - 1]
        if k == 1:
            phi_kk = rho_k
            phi = [phi_kk]
        else:
            num = rho_k - sum(phi_prev[j] * acf[k - 2 - j] for j in range(k - 1))
            den = 1.0 - sum(phi_prev[j] * acf[j] for j in range(k - 1))
            phi_kk = num / den if den != 0 else float("nan")
            phi = [phi_prev[j] - phi_kk * phi_prev[k - 2 - j] for j in range(k - 1)] + [phi_kk]
        pacf.append(phi_kk)
        phi_prev = phi
        v *= 1 - phi_kk * phi_kk
    return pacf


def daily_autocorrelation(spark: SparkSession, data_dir: str, max_lag: int = 30) -> DataFrame:
    """Autocorrelation (lag products joined on day offsets) and partial autocorrelation of daily revenue."""
    d = total_daily_revenue(spark, data_dir)
    idx = d.select((F.row_number().over(_single_series_window()) - 1).alias("t"), F.col("revenue").cast("double").alias("y"))
    stats = idx.agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("m")).first()
    n, m = stats["n"], stats["m"]
    centred = idx.select("t", (F.col("y") - F.lit(m)).alias("c"))
    denom = centred.agg(F.sum(F.col("c") * F.col("c"))).first()[0]
    lags = [k for k in range(1, max_lag + 1) if k < n]
    if not lags or not denom:
        return spark.createDataFrame([], "lag int, acf double, pacf double")
    shifted = centred.select(F.explode(F.array(*[F.lit(k) for k in lags])).alias("lag"), "t", F.col("c").alias("c0"))
    pairs = shifted.join(centred.withColumnRenamed("t", "t1").withColumnRenamed("c", "c1"), F.col("t1") == F.col("t") + F.col("lag"))
    acf_rows = pairs.groupBy("lag").agg((F.sum(F.col("c0") * F.col("c1")) / F.lit(denom)).alias("acf")).orderBy("lag").collect()
    acf = {r["lag"]: r["acf"] for r in acf_rows}
    seq = [acf.get(k, 0.0) for k in lags]
    pacf = durbin_levinson(seq)
    return spark.createDataFrame([(k, float(a), float(p)) for k, a, p in zip(lags, seq, pacf)], "lag int, acf double, pacf double")


def daily_stationarity_test(spark: SparkSession, data_dir: str, lags: int = 7) -> DataFrame:
    """Augmented Dickey-Fuller statistic (constant, ``lags`` lagged differences) of daily revenue.

    The normal equations are one aggregate of cross products; the residual
    variance comes from a second pass with the fitted coefficients.
    """
    d = total_daily_revenue(spark, data_dir)
    w = _single_series_window()
    scale = d.agg(F.stddev_pop("revenue")).first()[0] or 1.0
    y = d.select("day", (F.col("revenue") / F.lit(scale)).alias("y"))
    y = y.withColumn("dy", F.col("y") - F.lag("y").over(w)).withColumn("y1", F.lag("y").over(w))
    for i in range(1, lags + 1):
        y = y.withColumn(f"dy{i}", F.lag("dy", i).over(w))
    xs = ["_one", "y1"] + [f"dy{i}" for i in range(1, lags + 1)]
    rows = y.withColumn("_one", F.lit(1.0)).dropna(subset=["dy", *xs[1:]])
    k = len(xs)
    sums = rows.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.col(a) * F.col(b)).alias(f"xx_{i}_{j}") for i, a in enumerate(xs) for j, b in enumerate(xs) if j >= i],
        *[F.sum(F.col(a) * F.col("dy")).alias(f"xy_{i}") for i, a in enumerate(xs)],
    ).first()
    n = sums["n"]
    crit = (-3.43, -2.86, -2.57)
    if n is None or n <= k:
        return spark.createDataFrame([(None, int(n or 0), *crit, None)], "statistic double, observations int, crit_1 double, crit_5 double, crit_10 double, stationary_5 boolean")
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = sums[f"xx_{i}_{j}"]
    xty = np.array([sums[f"xy_{i}"] for i in range(k)])
    inv = np.linalg.pinv(xtx)
    beta = inv @ xty
    fitted = sum((F.lit(float(b)) * F.col(c) for b, c in zip(beta, xs)), F.lit(0.0))
    sse = rows.agg(F.sum(F.pow(F.col("dy") - fitted, 2))).first()[0]
    s2 = sse / (n - k)
    se = float(np.sqrt(s2 * inv[1, 1]))
    stat = float(beta[1] / se) if se > 0 else None
    return spark.createDataFrame(
        [(stat, int(n), *crit, (stat is not None and stat < crit[1]))],
        "statistic double, observations int, crit_1 double, crit_5 double, crit_10 double, stationary_5 boolean",
    )


def sliding_training_windows(spark: SparkSession, data_dir: str, history: int = HISTORY, horizon: int = HORIZON) -> DataFrame:
    """Per channel, the last ``history`` days of revenue as features and the next ``horizon`` as targets."""
    d = channel_daily(spark, data_dir)
    w = Window.partitionBy("channel").orderBy("day")
    out = d.select(
        "channel",
        F.col("day").alias("anchor"),
        F.collect_list("revenue").over(w.rowsBetween(-(history - 1), 0)).alias("features"),
        F.collect_list("revenue").over(w.rowsBetween(1, horizon)).alias("targets"),
    )
    return out.where((F.size("features") == history) & (F.size("targets") == horizon))


def chronological_split(spark: SparkSession, data_dir: str, fraction: float = 0.8, min_days: int = 30) -> DataFrame:
    """Per channel, the first 80% of days as 'train' and the rest as 'test'; short series skipped."""
    d = channel_daily(spark, data_dir)
    w = Window.partitionBy("channel").orderBy("day")
    n = F.count(F.lit(1)).over(Window.partitionBy("channel"))
    x = d.select("channel", "day", "revenue", F.row_number().over(w).alias("_pos"), n.alias("_n"))
    return x.where(F.col("_n") >= min_days).select(
        "channel", "day", "revenue",
        F.when(F.col("_pos") <= F.floor(F.lit(fraction) * F.col("_n")), "train").otherwise("test").alias("part"),
    )


def analog_event_alignment(spark: SparkSession, data_dir: str, target_id: int | None = None, max_days: int = 60) -> DataFrame:
    """Comparable events' daily paid tickets beside a target event, by days before the event (0..60)."""
    scoped = lines(spark, data_dir).where(is_ticket_scope())
    per_event = scoped.groupBy(id_long("t_product_id").alias("product_id")).agg(
        F.count(F.lit(1)).alias("_lines"), F.max("topic").alias("topic")
    )
    if target_id is None:
        target_id = per_event.orderBy(F.col("_lines").desc(), F.col("product_id")).first()["product_id"]
    target_topic = per_event.where(F.col("product_id") == target_id).select("topic").first()
    topic = target_topic["topic"] if target_topic else None
    daily = daily_event_sales(spark, data_dir).where(F.col("days_before_event").between(0, max_days))
    analogs = (
        scoped.where(F.col("topic") == F.lit(topic))
        .select(id_long("t_product_id").alias("analog_id"))
        .distinct()
        .where(F.col("analog_id") != F.lit(target_id))
    )
    dated = daily_event_sales(spark, data_dir).where(F.col("days_before_event").isNotNull()).select(
        F.col("product_id").alias("analog_id")
    ).distinct()
    analogs = analogs.join(dated, "analog_id") if topic is not None else analogs.limit(0)
    grid = analogs.select("analog_id", F.explode(F.sequence(F.lit(0), F.lit(max_days))).alias("days_before_event"))
    target = daily.where(F.col("product_id") == F.lit(target_id)).select("days_before_event", F.col("paid_tickets").alias("target_paid"))
    analog = daily.select(F.col("product_id").alias("analog_id"), "days_before_event", F.col("paid_tickets").alias("analog_paid"))
    out = grid.join(F.broadcast(target), "days_before_event", "left").join(analog, ["analog_id", "days_before_event"], "left")
    return out.select(
        F.lit(target_id).cast("long").alias("target_id"),
        "analog_id",
        F.col("days_before_event").cast("int").alias("days_before_event"),
        F.coalesce(F.col("target_paid"), F.lit(0)).cast("long").alias("target_paid"),
        F.coalesce(F.col("analog_paid"), F.lit(0)).cast("long").alias("analog_paid"),
    )


# ---------------------------------------------------------------- per-series fits


def _lstsq(x: np.ndarray, y: np.ndarray, ridge: float = 0.0) -> np.ndarray:
    if ridge > 0:
        p = x.shape[1]
        pen = np.sqrt(ridge) * np.eye(p)
        pen[0, 0] = 0.0
        x = np.vstack([x, pen])
        y = np.concatenate([y, np.zeros(p)])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    return beta


def _trend_seasonal_design(t: np.ndarray, dbe: np.ndarray, changepoints: np.ndarray, span: float) -> np.ndarray:
    cols = [np.ones_like(t), t / span]
    cols += [np.maximum(0.0, t - c) / span for c in changepoints]
    for k in (1, 2, 3):
        cols += [np.sin(2 * np.pi * k * t / 7.0), np.cos(2 * np.pi * k * t / 7.0)]
    cols += [dbe, 1.0 / (1.0 + np.abs(dbe))]
    return np.column_stack(cols)


def _forecast_event(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("day").reset_index(drop=True)
    n = len(pdf)
    fit, hold = pdf.iloc[: n - FORECAST_DAYS], pdf.iloc[n - FORECAST_DAYS :]
    t = np.arange(n, dtype=float)
    dbe_all = pdf["days_before_event"].fillna(0).to_numpy(dtype=float) / 30.0
    span = float(max(len(fit) - 1, 1))
    changepoints = np.linspace(0, len(fit) * 0.8, 8)[1:]
    x = _trend_seasonal_design(t, dbe_all, changepoints, span)
    y = fit["paid_tickets"].to_numpy(dtype=float)
    beta = _lstsq(x[: len(fit)], y, ridge=1.0)
    resid = y - x[: len(fit)] @ beta
    sigma = float(np.std(resid, ddof=min(len(beta), len(resid) - 1))) if len(resid) > 1 else 0.0
    pred = x[len(fit) :] @ beta
    width = Z80 * sigma
    return pd.DataFrame(
        {
            "product_id": hold["product_id"].to_numpy(),
            "day": hold["day"].to_numpy(),
            "actual": hold["paid_tickets"].to_numpy(dtype="int64"),
            "forecast": pred,
            "lower": pred - width,
            "upper": pred + width,
        }
    )


def event_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out 14-day forecast of daily paid tickets per event (trend, weekly terms, days-before regressor)."""
    d = daily_event_sales(spark, data_dir).select("product_id", "day", "paid_tickets", "days_before_event")
    n = F.count(F.lit(1)).over(Window.partitionBy("product_id"))
    eligible = d.withColumn("_n", n).where(F.col("_n") >= MIN_SERIES_DAYS).drop("_n")
    schema = "product_id bigint, day date, actual bigint, forecast double, lower double, upper double"
    return eligible.groupBy("product_id").applyInPandas(_forecast_event, schema)


def _ar_design(y: np.ndarray, lags: list[int]) -> tuple[np.ndarray, np.ndarray]:
    m = max(lags)
    rows = [np.concatenate([[1.0], [y[t - l] for l in lags]]) for t in range(m, len(y))]
    return np.array(rows), y[m:]


def _forecast_channel(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("day").reset_index(drop=True)
    y = pdf["revenue"].to_numpy(dtype=float)
    scale = float(np.std(y)) or 1.0
    ys = y / scale
    best = None
    for p in range(1, 8):
        lags = sorted(set(range(1, p + 1)) | {7})
        x, target = _ar_design(ys, lags)
        beta = _lstsq(x, target)
        resid = target - x @ beta
        nobs = len(target)
        sse = float(resid @ resid)
        aic = nobs * np.log(max(sse / nobs, 1e-300)) + 2 * x.shape[1]
        if best is None or aic < best[0]:
            best = (aic, p, lags, beta, float(np.sqrt(sse / max(nobs - x.shape[1], 1))))
    _, p, lags, beta, sigma = best
    hist = list(ys)
    preds = []
    for _ in range(FORECAST_DAYS):
        xrow = np.concatenate([[1.0], [hist[-l] for l in lags]])
        v = float(xrow @ beta)
        preds.append(v)
        hist.append(v)
    last_day = pdf["day"].iloc[-1]
    hs = np.arange(1, FORECAST_DAYS + 1)
    pred = np.array(preds) * scale
    width = Z80 * sigma * scale * np.sqrt(hs)
    return pd.DataFrame(
        {
            "channel": pdf["channel"].iloc[0],
            "h": hs.astype("int32"),
            "forecast_date": [last_day + pd.Timedelta(days=int(h)) for h in hs],
            "forecast": pred,
            "lower": pred - width,
            "upper": pred + width,
            "p": np.int32(p),
        }
    )


def channel_autoregressive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-day autoregressive revenue forecast per channel, order by AIC, with widening 80% intervals."""
    d = channel_daily(spark, data_dir)
    n = F.count(F.lit(1)).over(Window.partitionBy("channel"))
    eligible = d.withColumn("_n", n).where(F.col("_n") >= MIN_SERIES_DAYS).drop("_n")
    schema = "channel string, h int, forecast_date date, forecast double, lower double, upper double, p int"
    return eligible.groupBy("channel").applyInPandas(_forecast_channel, schema)


def _forecast_topic(pdf: pd.DataFrame) -> pd.DataFrame:
    lags = 7
    pdf = pdf.sort_values("day").reset_index(drop=True)
    y = pdf[["paid", "revenue"]].to_numpy(dtype=float)
    scale = y.std(axis=0)
    scale[scale == 0] = 1.0
    ys = y / scale
    rows = [np.concatenate([[1.0], ys[t - lags : t][::-1].ravel()]) for t in range(lags, len(ys))]
    x = np.array(rows)
    beta = np.linalg.lstsq(x, ys[lags:], rcond=None)[0]
    hist = list(ys)
    preds = []
    for _ in range(FORECAST_DAYS):
        xrow = np.concatenate([[1.0], np.array(hist[-lags:])[::-1].ravel()])
        v = xrow @ beta
        preds.append(v)
        hist.append(v)
    pred = np.array(preds) * scale
    last_day = pdf["day"].iloc[-1]
    hs = np.arange(1, FORECAST_DAYS + 1)
    return pd.DataFrame(
        {
            "topic": pdf["topic"].iloc[0],
            "h": hs.astype("int32"),
            "forecast_date": [last_day + pd.Timedelta(days=int(h)) for h in hs],
            "paid_forecast": pred[:, 0],
            "revenue_forecast": pred[:, 1],
        }
    )


def topic_vector_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint 7-lag autoregressive 14-day forecast of daily paid tickets and revenue per topic."""
    scoped = lines(spark, data_dir).where(is_ticket_scope() & F.col("topic").isNotNull())
    daily = scoped.groupBy("topic", F.to_date("reference_date").alias("day")).agg(
        paid_tickets().alias("paid"), F.sum("net_sold_tkt_amt_itx").alias("revenue")
    )
    filled = fill_days(daily, ["topic"], "day", ["paid", "revenue"])
    n = F.count(F.lit(1)).over(Window.partitionBy("topic"))
    eligible = filled.withColumn("_n", n).where(F.col("_n") >= MIN_SERIES_DAYS).drop("_n")
    schema = "topic string, h int, forecast_date date, paid_forecast double, revenue_forecast double"
    series = eligible.select("topic", "day", F.col("paid").cast("double"), F.col("revenue").cast("double"))
    return series.groupBy("topic").applyInPandas(_forecast_topic, schema)


# Reference SQL of the calendar dimension.
CALENDAR_DIMENSION_SQL = """
WITH bounds AS (SELECT min(CAST(reference_date AS DATE)) AS lo, max(CAST(reference_date AS DATE)) AS hi FROM ticket_lines),
days AS (SELECT CAST(d AS DATE) AS date FROM bounds, generate_series(lo, hi, INTERVAL 1 DAY) s(d))
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
       monthname(date) AS month_name, CAST(isodow(date) - 1 AS INTEGER) AS weekday, dayname(date) AS weekday_name,
       CAST(weekofyear(date) AS INTEGER) AS iso_week, CAST(quarter(date) AS INTEGER) AS quarter,
       CASE WHEN month(date) <= 6 THEN 1 ELSE 2 END AS half,
       CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS date_key
FROM days
"""

DAILY_REVENUE_CHANGE_SQL = """
WITH scoped AS (
  SELECT CAST(reference_date AS DATE) AS day, net_sold_tkt_amt_itx FROM ticket_lines
  WHERE t_operation_type IN ('SALE', 'REFUND') AND t_operation_kind IN ('SINGLE_ENTRY', 'PRODUCT_COMPOSITION', 'SIMPLE_PRODUCT')
    AND product_code <> 'INS_CANCEL' AND reference_date IS NOT NULL),
days AS (SELECT CAST(d AS DATE) AS day FROM (SELECT min(day) lo, max(day) hi FROM scoped), generate_series(lo, hi, INTERVAL 1 DAY) s(d)),
daily AS (SELECT d.day, coalesce(sum(s.net_sold_tkt_amt_itx), 0.0) AS revenue FROM days d LEFT JOIN scoped s USING (day) GROUP BY d.day)
SELECT day, revenue, revenue - lag(revenue) OVER (ORDER BY day) AS change,
       (revenue - lag(revenue) OVER (ORDER BY day)) / nullif(lag(revenue) OVER (ORDER BY day), 0) AS pct_change
FROM daily
"""

WEEKLY_PRODUCT_SALES_SQL = """
SELECT product_code, CAST(CAST(reference_date AS DATE) + CAST((7 - isodow(reference_date)) % 7 AS INTEGER) AS DATE) AS week_end,
       CAST(sum(net_sold_t_qty) AS BIGINT) AS quantity, sum(net_sold_tkt_amt_itx) AS revenue
FROM ticket_lines
WHERE t_operation_type = 'SALE' AND t_operation_kind IN ('SINGLE_ENTRY', 'PRODUCT_COMPOSITION', 'SIMPLE_PRODUCT')
  AND product_code <> 'INS_CANCEL' AND net_sold_t_qty > 0
GROUP BY 1, 2
"""

LONGEST_WEEKLY_STREAK_SQL = """
WITH w AS (
  SELECT DISTINCT product_code, CAST(CAST(reference_date AS DATE) + CAST((7 - isodow(reference_date)) % 7 AS INTEGER) AS DATE) AS week_end
  FROM ticket_lines
  WHERE t_operation_type = 'SALE' AND t_operation_kind IN ('SINGLE_ENTRY', 'PRODUCT_COMPOSITION', 'SIMPLE_PRODUCT')
    AND product_code <> 'INS_CANCEL' AND net_sold_t_qty > 0),
g AS (SELECT product_code, week_end,
             CASE WHEN date_diff('day', lag(week_end) OVER (PARTITION BY product_code ORDER BY week_end), week_end) = 7 THEN 0 ELSE 1 END AS brk
      FROM w),
r AS (SELECT product_code, sum(brk) OVER (PARTITION BY product_code ORDER BY week_end) AS run FROM g),
runs AS (SELECT product_code, run, count(*) AS len FROM r GROUP BY 1, 2)
SELECT product_code, CAST(sum(len) AS INTEGER) AS periods, CAST(max(len) - 1 AS INTEGER) AS longest_streak, sum(len) > 20 AS long_series
FROM runs GROUP BY product_code
"""
