"""Words of whole Arrow text columns, hashed without a Python loop over words.

A word is a run of characters other than ASCII white space; A-Z count as a-z.
Texts are worked through in slices of bounded size, so memory does not depend
on how many or how long texts one Arrow batch holds (a single text longer than
the bound forms a slice of its own).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
# Some 50 MB when broadcast.
REMAINDERS = 1 << 21

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# One random odd 64-bit value per byte; the seed fixes them for every task and run.
_BYTE = np.random.default_rng(2024).integers(0, 2**64, 256, np.uint64) | np.uint64(1)
_BYTE[_SPACE] = 0
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(length, _BASE, np.uint64), np.full(length, _BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of a text column: index of the first text, UTF-8 bytes, and offsets of its texts in them."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and the offsets of each text's words among them."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    lower = _LOWER[data]
    word = ~_SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[first] = word[first]
    at = np.flatnonzero(begins)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    up, down = _powers(max(SLICE_BYTES, 1 << int(len(data) - 1).bit_length()))
    sums = np.add.reduceat(_BYTE[lower] * up[: len(data)], at)
    return mix(sums * down[at]), np.searchsorted(at, offsets).astype(np.int64)


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``size`` words; a shorter text is one run."""
    if len(words) < size:
        runs = np.zeros(0, np.uint64)
    else:
        runs = words[: len(words) - size + 1].copy()
        for k in range(1, size):
            runs = mix(runs * np.uint64(_BASE) + words[k : len(words) - size + 1 + k])
    out = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= size:
            out.append(np.unique(runs[a : b - size + 1]))
        elif b > a:
            whole = words[a : a + 1].copy()
            for k in range(1, b - a):
                whole = mix(whole * np.uint64(_BASE) + words[a + k : a + k + 1])
            out.append(mix(whole + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def likely_rows(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` whose 64-bit ``key`` is in ``keys``, and few others, without a shuffle of ``df``.

    Only remainders of the keys are compared; they are broadcast, and there are
    ``REMAINDERS`` of them at most, whatever the number of keys. An exact join is
    to follow; it then moves few rows besides those it keeps.
    """
    held = keys.select(F.pmod(key, F.lit(REMAINDERS)).alias("_remainder")).distinct()
    return df.withColumn("_remainder", F.pmod(key, F.lit(REMAINDERS))).join(F.broadcast(held), "_remainder", "left_semi").drop("_remainder")


def row_key() -> Column:
    """Names a document row by ``doc_id`` and ``text``; identical rows share it, rows that repeat only an id do not."""
    return F.xxhash64("doc_id", "text")
