"""Array column helpers: chunks, element-wise arithmetic, masks, window maxima and peaks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def chunks(arr: Column, k: int) -> Column:
    """Consecutive chunks of ``k`` elements; the last one may be shorter."""
    starts = F.sequence(F.lit(0), F.greatest(F.ceil(F.size(arr) / F.lit(k)).cast("int") - 1, F.lit(0)))
    # An empty array yields one empty slice, which is dropped.
    return F.filter(F.transform(starts, lambda i: F.slice(arr, i * k + 1, k)), lambda c: F.size(c) > 0)


def add(a: Column, b: Column) -> Column:
    """Element-wise sum of two arrays (the shorter length)."""
    return F.zip_with(a, b, lambda x, y: x + y)


def scale(a: Column, factor: float) -> Column:
    return F.transform(a, lambda x: x * F.lit(factor))


def mask(a: Column, keep: Column) -> Column:
    """Elements of ``a`` where the boolean array ``keep`` is true."""
    return F.transform(F.filter(F.arrays_zip(a.alias("v"), keep.alias("k")), lambda e: e["k"]), lambda e: e["v"])


def mean(a: Column) -> Column:
    """Mean of the non-NULL elements (NULL for none)."""
    present = F.filter(a, lambda x: x.isNotNull())
    return F.when(F.size(present) > 0, F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x) / F.size(present))


def range_max(a: Column, start: int, length: int) -> Column:
    """Largest element of the 1-based slice ``[start, start + length)``."""
    return F.array_max(F.slice(a, start, length))


def first_peak(a: Column) -> Column:
    """1-based position of the first element larger than both neighbours (NULL when there is none)."""
    idx = F.sequence(F.lit(2), F.size(a) - 1)
    peaks = F.filter(
        F.when(F.size(a) >= 3, idx).otherwise(F.array().cast("array<int>")),
        lambda i: (F.element_at(a, i) > F.element_at(a, i - 1)) & (F.element_at(a, i) > F.element_at(a, i + 1)),
    )
    return F.try_element_at(peaks, F.lit(1))


def once(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result(value)`` with ``value`` computed a single time, however often ``result`` uses it."""
    return F.get(F.transform(F.array(value), result), F.lit(0))
