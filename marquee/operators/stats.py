"""Distributed statistics: exact percentiles, prefix sums, moments and bins.

Exact percentiles never gather raw values in one task: values are first
counted per distinct value (partial aggregation map-side), ranks come from a
running count over the distinct values, and each requested position is picked
by a conditional aggregate. A global running sum uses two passes over
ranges of the order, so no single task sees the whole table.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The rank of an approximate percentile is off by at most one row in this many.
PERCENTILE_ACCURACY = 10_000


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _range_bounds(key: DataFrame, partitions: int) -> list[float]:
    """Distinct interior bounds, at least one, splitting the numeric column ``_bk`` into about ``partitions`` ranges."""
    if partitions <= 1:
        return [0.0]
    probs = [i / partitions for i in range(1, partitions)]
    qs = key.where(F.col("_bk").isNotNull() & ~F.isnan("_bk")).approxQuantile("_bk", probs, 1.0 / (10 * partitions))
    return sorted(set(q for q in qs if q is not None and math.isfinite(q))) or [0.0]


def global_running_sum(
    df: DataFrame,
    order_cols: Sequence[str],
    value_col: str | Sequence[str],
    out_col: str | Sequence[str],
    descending: bool = False,
    partitions: int | None = None,
    range_key: Column | None = None,
    by: Sequence[str] = (),
    total_col: str | Sequence[str] = (),
) -> DataFrame:
    """Adds running sums of ``value_col`` in a total order, across the whole table or each group ``by``.

    Two passes over ranges of the order: each range sums its rows in order,
    and is shifted by the totals of the ranges before it (one row per range,
    broadcast). Range bounds are quantiles of a numeric ``range_key`` that
    never decreases along the order (default: the first order column,
    negated when descending), computed once on the driver and applied by
    binary search, so every branch of the plan, every rerun and every task
    retry puts a row in the same range. Equal keys share a range.
    ``value_col`` and ``out_col`` may be lists to sum several columns at once;
    ``total_col`` names columns for their sums over the whole group. The ranges
    are those of all groups together, so a dominant group is cut as well.
    """
    values = [value_col] if isinstance(value_col, str) else list(value_col)
    outs = [out_col] if isinstance(out_col, str) else list(out_col)
    n = partitions or _partitions(df)
    keys = [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols]
    if range_key is None:
        first = F.col(order_cols[0]).cast("double")
        # Ascending puts NULL first and descending puts it last, as Spark's sort does.
        range_key = F.coalesce(-first, F.lit(math.inf)) if descending else F.coalesce(first, F.lit(-math.inf))
    keyed = df.withColumn("_bk", range_key.cast("double"))
    bounds = _range_bounds(keyed, n)
    splits = [-math.inf, *bounds, math.inf]
    ranged = Bucketizer(splits=splits, inputCol="_bk", outputCol="_rs_pid", handleInvalid="keep").transform(keyed).drop("_bk")
    within = Window.partitionBy(*by, "_rs_pid").orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *[F.sum(v).over(within).alias(f"_rs_local{i}") for i, v in enumerate(values)])
    sums = ranged.groupBy(*by, "_rs_pid").agg(*[F.sum(v).alias(f"_rs_total{i}") for i, v in enumerate(values)])
    before = Window.partitionBy(*by).orderBy("_rs_pid").rowsBetween(Window.unboundedPreceding, -1)
    totals = [total_col] if isinstance(total_col, str) else list(total_col)
    offsets = sums.select(
        F.col("_rs_pid").alias("_rs_at"), *[F.col(c).alias(f"_rs_by{i}") for i, c in enumerate(by)],
        *[F.coalesce(F.sum(f"_rs_total{i}").over(before), F.lit(0)).alias(f"_rs_offset{i}") for i in range(len(values))],
        *[F.sum(f"_rs_total{i}").over(Window.partitionBy(*by)).alias(name) for i, name in enumerate(totals)],
    )
    same = F.col("_rs_pid") == F.col("_rs_at")
    for i, c in enumerate(by):
        same = same & F.col(c).eqNullSafe(F.col(f"_rs_by{i}"))
    # One row per range, but with groups as many as they are.
    out = local.join(offsets if by else F.broadcast(offsets), same)
    sums_out = [(F.col(f"_rs_local{i}") + F.col(f"_rs_offset{i}")).alias(name) for i, name in enumerate(outs)]
    return out.select(*[c for c in df.columns if c not in outs], *sums_out, *totals)


def keyed_running_sum(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    value: str,
    sum_out: str,
    seq_out: str | None = None,
    within: Column | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Per-key running sum (NULLs skipped) and position in ``order``, without one task per key.

    ``key`` is an integral column; ``within`` is a number in [0, 1) that
    never decreases along ``order`` inside a key (default 0). Rows are cut
    into ranges of (key, within) at quantile bounds computed once on the
    driver, so a key holding a large share of the rows spans several ranges
    and tasks. Each range computes its running figures per key; only keys
    cut by a bound (at most one per bound) carry totals in from earlier
    ranges, through a table bounded by the number of ranges and broadcast.
    The sum is NULL until the key's first non-NULL value, as in SQL.
    """
    n = partitions or _partitions(df)
    frac = F.lit(0.0) if within is None else F.least(F.greatest(within.cast("double"), F.lit(0.0)), F.lit(0.999))
    # Half of the unit interval keeps key + fraction exactly below the next key in double precision.
    keyed = df.withColumn("_bk", F.col(key).cast("double") + F.lit(0.5) * frac)
    bounds = _range_bounds(keyed, n)
    cut_keys = sorted({int(math.floor(b)) for b in bounds})
    ranged = Bucketizer(splits=[-math.inf, *bounds, math.inf], inputCol="_bk", outputCol="_rk", handleInvalid="keep").transform(keyed)
    ranged = ranged.drop("_bk")
    within_range = Window.partitionBy("_rk", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select(
        "*",
        F.sum(value).over(within_range).alias("_ks_sum"),
        F.count(value).over(within_range).alias("_ks_cnt"),
        F.count(F.lit(1)).over(within_range).alias("_ks_pos"),
    )
    if cut_keys:
        totals = (
            ranged.where(F.col(key).isin(cut_keys))
            .groupBy("_rk", key)
            .agg(F.sum(value).alias("_t_sum"), F.count(value).alias("_t_cnt"), F.count(F.lit(1)).alias("_t_rows"))
        )
        earlier = Window.partitionBy(key).orderBy("_rk").rowsBetween(Window.unboundedPreceding, -1)
        carried = totals.select(
            "_rk", key,
            F.sum("_t_sum").over(earlier).alias("_o_sum"),
            F.sum("_t_cnt").over(earlier).alias("_o_cnt"),
            F.sum("_t_rows").over(earlier).alias("_o_rows"),
        ).where(F.col("_o_rows").isNotNull())
        local = local.join(F.broadcast(carried), ["_rk", key], "left")
    else:
        local = local.select("*", *[F.lit(None).cast("long").alias(c) for c in ("_o_sum", "_o_cnt", "_o_rows")])
    seen = F.col("_ks_cnt") + F.coalesce(F.col("_o_cnt"), F.lit(0))
    total = F.coalesce(F.col("_ks_sum"), F.lit(0)) + F.coalesce(F.col("_o_sum"), F.lit(0))
    out = local.withColumn(sum_out, F.when(seen > 0, total))
    if seq_out:
        out = out.withColumn(seq_out, (F.col("_ks_pos") + F.coalesce(F.col("_o_rows"), F.lit(0))).cast("int"))
    return out.drop("_rk", "_ks_sum", "_ks_cnt", "_ks_pos", "_o_sum", "_o_cnt", "_o_rows")


def _ranked_values(df: DataFrame, value: str, by: Sequence[str], weight: str | None) -> DataFrame:
    """Distinct values with their count and rank span, and ``n``, the size of their group."""
    size = F.sum(weight) if weight else F.count(F.lit(1))
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(size.alias("_cnt"))
    ranked = global_running_sum(counts, [value], "_cnt", "_hi", by=by, total_col="n")
    return ranked.withColumn("_lo", F.col("_hi") - F.col("_cnt"))


def value_ranks(df: DataFrame, value: str, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Distinct non-NULL values per group with ``_cnt`` and zero-based rank span ``[_lo, _hi)``.

    ``weight`` names a column of row multiplicities when ``df`` is already counted.
    """
    return _ranked_values(df, value, by, weight).drop("n")


def exact_percentiles(
    df: DataFrame, value: str, probs: Mapping[str, float], by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Per group, the percentile at position ``p * (n - 1)`` of the sorted values, linearly interpolated.

    Returns one row per group with ``n`` and one column per entry of ``probs``.
    ``weight`` names a multiplicity column when the rows are already value counts.
    """
    joined = _ranked_values(df, value, by, weight)
    aggs = []
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("n") - 1)
        r0 = F.floor(pos)
        r1 = F.least(r0 + 1, F.col("n") - 1)
        aggs.append(F.max(F.when((F.col("_lo") <= r0) & (r0 < F.col("_hi")), F.col(value))).alias(f"_{name}_v0"))
        aggs.append(F.max(F.when((F.col("_lo") <= r1) & (r1 < F.col("_hi")), F.col(value))).alias(f"_{name}_v1"))
        aggs.append(F.first(pos - r0).alias(f"_{name}_frac"))
    picked = joined.groupBy(*by, "n").agg(*aggs)
    out = [F.col(c) for c in by] + [F.col("n")]
    for name in probs:
        v0, v1, frac = F.col(f"_{name}_v0"), F.col(f"_{name}_v1"), F.col(f"_{name}_frac")
        out.append((v0.cast("double") + frac * (v1.cast("double") - v0.cast("double"))).alias(name))
    return picked.select(*out)


def scalar_row(df: DataFrame) -> dict:
    """Collects a one-row statistics frame as a dict (model-sized, never data-sized)."""
    row = df.first()
    return {} if row is None else row.asDict()


def population_skewness(c: str) -> Column:
    """Mean cubed deviation over the population variance to the power 1.5 (NULL for zero variance)."""
    return F.skewness(c)


def equal_width_bins(value: Column, low: Column | float, high: Column | float, bins: int) -> Column:
    """Right-closed bin index 1..bins between ``low`` and ``high``; the minimum falls in bin 1."""
    low = F.lit(low) if not isinstance(low, Column) else low
    high = F.lit(high) if not isinstance(high, Column) else high
    width = (high - low) / bins
    raw = F.ceil((value - low) / width).cast("int")
    return F.when(high == low, F.lit(1)).otherwise(F.greatest(F.lit(1), F.least(F.lit(bins), raw)))


def pairwise_correlations(df: DataFrame, cols: Sequence[str], group: Column | None = None) -> DataFrame:
    """Pearson correlation of every unordered column pair, per group, in long form.

    Columns are taken in alphabetical order, so ``col_a < col_b``. Each pair
    uses the rows where both values are present (``n``); the correlation is
    NULL with fewer than two such rows or a constant column among them. All
    pairs come from one aggregation; only its partial sums are shuffled.
    """
    names = sorted(cols)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1 :]]
    grouped = df.groupBy(group.alias("grp")) if group is not None else df.groupBy(F.lit("all").alias("grp"))
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs.append(F.count(F.when(both, 1)).alias(f"_n{i}"))
        x, y = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
        # Pearson from population moments; try_divide gives NULL for a constant column.
        aggs.append(F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias(f"_r{i}"))
    wide = grouped.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"_n{i}").alias("n"), F.col(f"_r{i}").alias("correlation"))
        for i, (a, b) in enumerate(pairs)
    ])
    long = wide.select("grp", F.inline(rows))
    return long.select(
        "grp", "col_a", "col_b", "n",
        F.when((F.col("n") >= 2) & ~F.isnan("correlation"), F.col("correlation")).alias("correlation"),
    )


def ks_two_sample(df: DataFrame, value: str, in_first: Column) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov statistic and counts over the rows of ``df``.

    ``in_first`` marks sample 1 (false: sample 0; NULL rows are dropped).
    Rows are counted per distinct value, the two empirical distribution
    functions come from global running sums over the distinct values, and the
    statistic is the largest absolute gap at any value. Returns one row with
    ``statistic, n1, n0`` (no row when either sample is empty).
    """
    counts = (
        df.where(F.col(value).isNotNull() & in_first.isNotNull())
        .groupBy(F.col(value).cast("double").alias("v"))
        .agg(
            F.count(F.when(in_first, 1)).alias("c1"),
            F.count(F.when(~in_first, 1)).alias("c0"),
        )
    )
    totals = counts.agg(F.sum("c1").alias("n1"), F.sum("c0").alias("n0")).first()
    n1, n0 = int(totals["n1"] or 0), int(totals["n0"] or 0)
    spark = df.sparkSession
    if n1 == 0 or n0 == 0:
        return spark.createDataFrame([], "statistic double, n1 bigint, n0 bigint")
    cum = global_running_sum(counts, ["v"], ["c1", "c0"], ["cum1", "cum0"])
    gap = F.abs(F.col("cum1") / F.lit(float(n1)) - F.col("cum0") / F.lit(float(n0)))
    return cum.agg(F.max(gap).alias("statistic")).select(
        "statistic", F.lit(n1).cast("long").alias("n1"), F.lit(n0).cast("long").alias("n0")
    )


def density_grid(df: DataFrame, x: Column, y: Column, bins: int = 40) -> DataFrame:
    """Two-dimensional bin counts and a Gaussian kernel density on a ``bins`` x ``bins`` grid.

    The grid spans the range of each axis. Bandwidths follow Scott's rule
    (deviation times n^(-1/6)). The density at each grid centre is the binned
    kernel estimate: every non-empty bin spreads its count over all grid
    centres, so the work is bounded by the grid, not by the rows, and the
    rows themselves are only counted per bin.
    Returns ``ix, iy, x_center, y_center, rows, density`` for every cell.
    """
    pts = df.select(x.cast("double").alias("x"), y.cast("double").alias("y")).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    s = pts.agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"),
        F.stddev_samp("x").alias("sx"), F.stddev_samp("y").alias("sy"),
    ).first()
    spark = df.sparkSession
    n = int(s["n"] or 0)
    schema = "ix int, iy int, x_center double, y_center double, rows bigint, density double"
    if n == 0:
        return spark.createDataFrame([], schema)
    wx = (s["x1"] - s["x0"]) / bins or 1.0
    wy = (s["y1"] - s["y0"]) / bins or 1.0
    factor = n ** (-1.0 / 6.0)
    hx = (s["sx"] or 0.0) * factor or wx
    hy = (s["sy"] or 0.0) * factor or wy

    def index(v: Column, lo: float, w: float) -> Column:
        return F.least(F.lit(bins - 1), F.greatest(F.lit(0), F.floor((v - F.lit(lo)) / F.lit(w)))).cast("int")

    counted = pts.groupBy(index(F.col("x"), s["x0"], wx).alias("bx"), index(F.col("y"), s["y0"], wy).alias("by")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    spread = counted.select(
        "bx", "by", "rows",
        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("ix"),
    ).select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("iy"))
    kernel = F.exp(
        -0.5 * (F.pow((F.col("ix") - F.col("bx")) * F.lit(wx / hx), 2) + F.pow((F.col("iy") - F.col("by")) * F.lit(wy / hy), 2))
    )
    norm = 1.0 / (2.0 * math.pi * hx * hy * n)
    density = spread.groupBy("ix", "iy").agg((F.sum(F.col("rows") * kernel) * F.lit(norm)).alias("density"))
    cells = spark.range(bins * bins).select((F.col("id") / bins).cast("int").alias("ix"), (F.col("id") % bins).cast("int").alias("iy"))
    return (
        cells.join(counted.withColumnRenamed("bx", "ix").withColumnRenamed("by", "iy"), ["ix", "iy"], "left")
        .join(density, ["ix", "iy"], "left")
        .select(
            "ix", "iy",
            (F.lit(s["x0"]) + (F.col("ix") + 0.5) * F.lit(wx)).alias("x_center"),
            (F.lit(s["y0"]) + (F.col("iy") + 0.5) * F.lit(wy)).alias("y_center"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.col("density"), F.lit(0.0)).alias("density"),
        )
    )


def top_share_flag(df: DataFrame, score: str, share: float, out: str = "is_outlier") -> DataFrame:
    """Flags exactly ``ceil(share * n)`` rows with the largest ``score`` (ties by row order in the sort).

    Positions come from a global running count over range-partitioned rows,
    so the cut is exact without any task holding the whole table.
    """
    n = df.count()
    k = int(math.ceil(share * n))
    ranked = global_running_sum(df.withColumn("_one", F.lit(1)), [score], "_one", "_pos", descending=True)
    return ranked.withColumn(out, F.col("_pos") <= k).drop("_one", "_pos")


def mahalanobis_outliers(df: DataFrame, cols: Sequence[str], share: float = 0.01, core: float = 0.75) -> DataFrame:
    """Squared Mahalanobis distance from a robust centre, flagging the ``share`` farthest rows.

    Start: coordinate-wise medians as centre and the covariance of all rows.
    Each step keeps the ``core`` share of rows closest to the current fit and
    refits mean and covariance on them (concentration steps), until the same rows
    are kept again. The cut between kept and other rows is an approximate
    percentile, so rows within its error do not count as changes; nor can the last
    digits of sums, which depend on the order of tasks, keep the steps going.
    Moments are one aggregate per step; the small inverse covariance is folded
    into a column expression, so distances stay inside generated code. Rows with
    a NULL in ``cols`` get a NULL distance and are not flagged.
    """
    d = len(cols)
    xs = [F.col(c).cast("double") for c in cols]
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()

    def moments(kept: Column, before: Column) -> tuple[np.ndarray, np.ndarray, int]:
        """Mean and covariance of the kept rows, and how many rows are kept now or were before, but not both."""
        aggs = [F.count(F.when(F.col("_kept"), 1)).alias("n"), F.count(F.when(F.col("_kept") != F.col("_before"), 1)).alias("changed")]
        aggs += [F.sum(x).alias(f"s{i}") for i, x in enumerate(xs)]
        aggs += [F.sum(xs[i] * xs[j]).alias(f"p{i}_{j}") for i in range(d) for j in range(i, d)]
        marked = rows.select(*cols, kept.alias("_kept"), before.alias("_before"))
        r = marked.select("_kept", "_before", *[F.when(F.col("_kept"), F.col(c)).alias(c) for c in cols]).agg(*aggs).first()
        n = r["n"] or 0
        mean = np.array([(r[f"s{i}"] or 0.0) / max(n, 1) for i in range(d)])
        cov = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                v = (r[f"p{i}_{j}"] or 0.0) / max(n, 1) - mean[i] * mean[j]
                cov[i, j] = cov[j, i] = v
        return mean, cov, r["changed"]

    def distance(mean: np.ndarray, cov: np.ndarray) -> Column:
        prec = np.linalg.pinv(cov)
        dev = [x - F.lit(float(mean[i])) for i, x in enumerate(xs)]
        expr = None
        for i in range(d):
            for j in range(d):
                term = dev[i] * dev[j] * F.lit(float(prec[i, j]))
                expr = term if expr is None else expr + term
        return F.when(complete, expr)

    rows = df.where(complete).select(*cols).persist()
    medians = rows.agg(F.count(F.lit(1)).alias("n"), *[F.percentile_approx(x, 0.5, PERCENTILE_ACCURACY).alias(f"m{i}") for i, x in enumerate(xs)]).first()
    kept = F.lit(True)
    _, cov, _ = moments(kept, kept)
    mean = np.array([float(medians[f"m{i}"] or 0.0) for i in range(d)])
    # Two cuts at the same distance may lie this many rows apart.
    within_error = 2 * medians["n"] // PERCENTILE_ACCURACY
    seen: set[bytes] = set()
    while (fit := np.round(np.r_[mean, cov.ravel()], 9).tobytes()) not in seen:
        seen.add(fit)
        dist = distance(mean, cov)
        cut = rows.select(dist.alias("_d2")).agg(F.percentile_approx("_d2", core, PERCENTILE_ACCURACY)).first()[0]
        if cut is None:
            break
        before, kept = kept, dist <= F.lit(float(cut))
        mean, cov, changed = moments(kept, before)
        if changed <= within_error:
            break
    rows.unpersist()
    scored = df.withColumn("mahalanobis_sq", distance(mean, cov))
    return top_share_flag(scored, "mahalanobis_sq", share)
