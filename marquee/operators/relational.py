"""Relational building blocks: latest row per key, dominant values, lookups, spines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.stats import global_running_sum, keyed_running_sum


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order`` (``ROW_NUMBER() = 1``).

    Written as a window rank filter, which Spark plans with a group limit
    before the shuffle, so a hot key sends few rows to its task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], values: Sequence[str]) -> DataFrame:
    """For each key, ``values`` taken from the row greatest in ``order`` (ties by the later order columns).

    Uses ``max_by`` over a struct, an aggregate with map-side partial merging,
    so one hot key costs one small buffer instead of a sorted partition.
    """
    ordering = F.struct(*order)
    payload = F.struct(*[F.col(v) for v in values])
    agg = df.groupBy(*keys).agg(F.max_by(payload, ordering).alias("_latest"))
    return agg.select(*keys, *[F.col("_latest")[v].alias(v) for v in values])


def dominant_value(df: DataFrame, keys: Sequence[str], value: str, weight: str, out: str = "dominant") -> DataFrame:
    """The value with the largest summed weight per key; ties go to the greatest value."""
    totals = df.groupBy(*keys, value).agg(F.sum(weight).alias("_w"))
    return totals.groupBy(*keys).agg(
        F.max_by(F.col(value), F.struct(F.col("_w"), F.col(value))).alias(out),
        F.max(F.col("_w")).alias(f"{out}_total"),
    )


def day_spine(bounds: DataFrame, keys: Sequence[str], first: str, last: str, day: str = "day") -> DataFrame:
    """One row per key and calendar day from ``first`` to ``last``, both included."""
    return bounds.select(*keys, F.explode(F.sequence(F.col(first), F.col(last))).alias(day))


def fill_days(daily: DataFrame, keys: Sequence[str], day: str, measures: Sequence[str]) -> DataFrame:
    """Adds the missing days between each key's first and last day, with measures 0."""
    bounds = daily.groupBy(*keys).agg(F.min(day).alias("_first"), F.max(day).alias("_last"))
    spine = day_spine(bounds, keys, "_first", "_last", day)
    filled = spine.join(daily, [*keys, day], "left")
    return filled.select(*keys, day, *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in measures])


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Sets unrelated tables next to each other, row for row; shorter ones end in NULLs. Column names must differ.

    Rows are numbered in the order of a hash of their values, over ranges of that
    order, and the tables meet on the numbers: no task sees a whole table.
    """
    sheet = None
    for df in frames:
        hashed = df.withColumns({"_one": F.lit(1), "_hash": F.xxhash64(*df.columns)})
        numbered = global_running_sum(hashed, ["_hash"], "_one", "_row").drop("_one", "_hash")
        sheet = numbered if sheet is None else sheet.join(numbered, "_row", "full")
    return sheet.drop("_row")


def split_side_by_side(sheet: DataFrame, lists: dict[str, tuple[str, str]]) -> dict[str, DataFrame]:
    """Cuts a sheet of lists side by side into one table of distinct (key, value) per list; rows without a key go."""
    return {
        name: sheet.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(value).alias("value")).distinct()
        for name, (key, value) in lists.items()
    }


def carry_forward(df: DataFrame, key: str, order: Column, value: str, within: Column, out: str = "carried_value", partitions: int | None = None) -> DataFrame:
    """Adds ``out``: the last known ``value`` of the same key up to and including each row, NULL before the first.

    ``key`` is an integral column and ``within`` a number in [0, 1) that never
    decreases along ``order`` inside a key. Rows are numbered by how many known
    values they follow, over ranges of the order, and fetch the value with their
    number; a long series spans several tasks and is carried across their bounds.
    """
    known = df.withColumn("_known", F.col(value).isNotNull().cast("long"))
    numbered = keyed_running_sum(known, key, [order], "_known", "_number", within=within, partitions=partitions)
    values = numbered.where("_known = 1").select(key, "_number", F.col(value).alias(out))
    return numbered.join(values, [key, "_number"], "left").drop("_known", "_number")


def dedupe_exact(df: DataFrame) -> DataFrame:
    """Exact repeated rows count once (NULLs compare equal)."""
    return df.dropDuplicates()


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double; NULL when the denominator is NULL or 0."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))


def update_from(target: DataFrame, source: DataFrame, keys: Sequence[str], assignments: dict[str, Column]) -> DataFrame:
    """``UPDATE target SET col = expr FROM source`` by key: matched rows take the new values, others keep theirs.

    ``source`` must hold one row per key (aggregate it first); ``assignments``
    are expressions over its columns. Columns not yet in ``target`` are added
    and stay NULL on unmatched rows.
    """
    staged = source.select(*keys, *[expr.alias(f"_new_{c}") for c, expr in assignments.items()]).withColumn("_matched", F.lit(True))
    joined = target.join(staged, list(keys), "left")
    out = joined
    for c in assignments:
        old = F.col(c) if c in target.columns else F.lit(None)
        out = out.withColumn(c, F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(old))
    return out.drop("_matched", *[f"_new_{c}" for c in assignments])


def sample_rows(df: DataFrame, key: str, fraction: float, seed: int = 0) -> DataFrame:
    """A reproducible sample: rows whose seeded key hash falls in the first ``fraction`` of the hash range."""
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1_000_000))
    return df.where(bucket < F.lit(int(round(fraction * 1_000_000))))


def audit_timestamp(df: DataFrame, column: str = "loaded_at", now: Column | None = None, shift_hours: int = 0) -> DataFrame:
    """Stamps every row with the load time (or the given ``now``), shifted by ``shift_hours`` to local time."""
    stamp = (now if now is not None else F.current_timestamp()) + F.make_interval(hours=F.lit(shift_hours))
    return df.withColumn(column, stamp)
