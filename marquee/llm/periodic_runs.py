"""Stretches of a text that repeat with a short period, found by convolution.

A run is a stretch of words that repeats itself every ``period`` words, at least
four times. Search goes by dyadic scales: the words are cut into blocks, and each
block is held against the words that follow it. For all distances of a scale at
once, the squared differences between the block and the words at that distance
are summed by a number-theoretic transform; a sum of zero means that the block
occurs there again. Such a distance seeds a run, which is then extended to both
sides by comparing the words themselves, so a chance zero does no harm.

Transforms are exact: all values are whole numbers modulo a prime below 2**17,
and sums of their products stay below 2**53, where doubles hold every integer.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import mix, text_slices

# A run repeats its period so often, and has so many words at least.
REPEATS, LEAST_WORDS = 4, 6
# Fermat prime with a root of unity for every power of two up to 2**16.
PRIME, GENERATOR = 65537, 3
LONGEST_BLOCK = 1 << 15
# Transforms up to this length are one matrix product; longer ones are split.
DIRECT = 256
# Numbers worked on at once.
AT_ONCE = 1 << 20


def _reduced(x: np.ndarray) -> np.ndarray:
    x -= np.floor(x * (1.0 / PRIME)) * PRIME
    # The quotient is rounded, so the rest can be one prime off.
    x[x < 0] += PRIME
    x[x >= PRIME] -= PRIME
    return x


@lru_cache(maxsize=64)
def _powers(rows: int, columns: int, length: int, back: bool) -> np.ndarray:
    """Root of unity of order ``length`` to the power row times column."""
    root = pow(GENERATOR, (PRIME - 1) // length * (-1 if back else 1), PRIME)
    table = np.ones(length)
    for k in range(1, length):
        table[k] = table[k - 1] * root % PRIME
    return table[np.outer(np.arange(rows), np.arange(columns)) % length]


def transform(x: np.ndarray, back: bool = False) -> np.ndarray:
    """Number-theoretic transform of every row (``back``: with the inverse root, not yet divided by the length)."""
    count, length = x.shape
    if length <= DIRECT:
        return _reduced(x @ _powers(length, length, length, back))
    inner = length // DIRECT
    x = _reduced(_powers(DIRECT, DIRECT, DIRECT, back) @ x.reshape(count, DIRECT, inner))
    x = _reduced(x * _powers(DIRECT, inner, length, back)).reshape(count * DIRECT, inner)
    return transform(x, back).reshape(count, DIRECT, inner).transpose(0, 2, 1).reshape(count, length)


def block_repeats(values: np.ndarray, stride: int, block: int, first: int, distances: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Starts of blocks and distances, from ``first`` on, at which the block's squared differences sum to zero."""
    blocks, length = -(-len(values) // stride), 2 * block
    padded = np.concatenate([values, np.zeros(stride + first + length + 1)])
    squares = np.concatenate([[0], np.cumsum((padded * padded).astype(np.int64))])
    windows = np.lib.stride_tricks.sliding_window_view(padded, length)
    sums = np.lib.stride_tricks.sliding_window_view(squares[block:] - squares[:-block], distances)
    unit = pow(length, -1, PRIME) * 2 % PRIME
    step = max(1, AT_ONCE // length)
    for at in range(0, blocks, step):
        starts = np.arange(at, min(at + step, blocks)) * stride
        heads = windows[starts]
        own = (heads[:, :block] ** 2).sum(1).astype(np.int64)
        heads[:, block:] = 0
        product = transform(_reduced(transform(heads, back=True) * transform(windows[starts + first])), back=True)
        differences = own[:, None] + sums[starts + first] - unit * product[:, :distances].astype(np.int64)
        row, distance = np.nonzero(differences % PRIME == 0)
        yield starts[row], distance + first


def _equal_until(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common beginning of two arrays of one length."""
    at, step = 0, 64
    while at < len(a):
        differs = a[at : at + step] != b[at : at + step]
        if differs.any():
            return at + int(differs.argmax())
        at, step = at + step, step * 2
    return len(a)


def find_runs(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """Runs (start, length, period) of each sequence of word numbers, by start, then period."""
    order = sorted(range(len(texts)), key=lambda t: -len(texts[t]))
    sizes = np.array([len(texts[t]) for t in order], np.int64)
    ends = np.cumsum(sizes)
    begins = ends - sizes
    words = np.concatenate([texts[t] for t in order]) if order else np.zeros(0, np.int64)
    values = (mix(words.astype(np.uint64)) >> np.uint64(48)).astype(float)
    least: dict[tuple[int, int], int] = {}
    # Which known run covers a word; its repeats at multiples of the period are no news.
    cover = np.full(len(words), -1)
    known = np.zeros((0, 2), np.int64)
    stride = 2
    while True:
        # A run of these periods holds a whole block and its next occurrence, wherever it begins.
        low, high = -(-(2 * stride - 1) // (REPEATS - 1)), -(-(4 * stride - 1) // (REPEATS - 1))
        long_enough = int(ends[sizes >= max(LEAST_WORDS, REPEATS * low)].max(initial=0))
        if not long_enough:
            break
        block, seeds = min(stride, LONGEST_BLOCK), []
        for first in range(low, high, block):
            for start, distance in block_repeats(values[:long_enough], stride, block, first, min(block, high - first)):
                if len(known):
                    end, period = known[cover[np.minimum(start, long_enough - 1)]].T
                    new = (cover[start] < 0) | (distance % period != 0) | (start + block + distance > end)
                    start, distance = start[new], distance[new]
                inside = start + block + distance <= ends[np.searchsorted(ends, start, "right")]
                seeds.append(np.stack([distance[inside], start[inside]], 1))
        seeds = np.concatenate(seeds)
        seeds = seeds[np.lexsort((seeds[:, 1], seeds[:, 0]))]
        found, at = [], 0
        while at < len(seeds):
            distance, start = map(int, seeds[at])
            text = int(np.searchsorted(ends, start, "right"))
            begin, end = int(begins[text]), int(ends[text])
            after = start + _equal_until(words[start : end - distance], words[start + distance : end])
            before = start - _equal_until(words[begin:start][::-1], words[begin + distance : start + distance][::-1])
            # Later blocks of the same stretch tell nothing new.
            same, later = int(np.searchsorted(seeds[:, 0], distance, "right")), max(after, start + 1)
            at += int(np.searchsorted(seeds[at:same, 1], later))
            length = after + distance - before
            if length >= max(LEAST_WORDS, REPEATS * distance) and (before, length) not in least:
                least[before, length] = distance
                found.append((before, before + length, distance))
        for begin, end, period in found:
            cover[begin:end] = len(known)
            known = np.concatenate([known, [[end, period]]])
        stride *= 2
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (start, length), period in least.items():
        text = int(np.searchsorted(ends, start, "right"))
        runs[order[text]].append((start - int(begins[text]), length, period))
    return [sorted(r, key=lambda run: (run[0], run[2])) for r in runs]


def strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    """The run that repeats most often; ties go to the smaller start, then period."""
    return min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, of each run only the first period."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [w for w, dropped in zip(words, np.cumsum(change)) if not dropped]
    return b" ".join(words)


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_SCHEMA = "doc_id long, runs array<struct<start: long, length: long, period: long>>, strongest struct<start: long, length: long, period: long>, collapsed string"


def _search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    named = lambda run: run and dict(zip(("start", "length", "period"), run))
    for batch in batches:
        for at, data, offsets in text_slices(batch["text"]):
            whole, numbers = data.tobytes(), {}
            words = [whole[a:b].split() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            found = find_runs([np.array([numbers.setdefault(w, len(numbers)) for w in text], np.int64) for text in words])
            columns = [
                batch["doc_id"].slice(at, len(words)),
                pa.array([[named(run) for run in runs] for runs in found], pa.list_(_RUN)),
                pa.array([named(strongest(runs)) for runs in found], _RUN),
                pa.array([collapsed(*text).decode() for text in zip(words, found)], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "strongest", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of each whole text, the strongest of them, and the text with each run cut to its first period.

    Takes ``doc_id`` and ``text``; other columns are ignored. Words are parted by
    ASCII white space and numbered from 0. One row per input row, repeated rows
    included; a NULL or empty text has no runs and collapses to an empty text. A
    run has its smallest period, at least four times, and six words or more; no
    neighbouring word continues it. Memory grows with the longest single text.
    """
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(_search, _SCHEMA)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the strongest one, and SHA-256 digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = [F.col(f"strongest.{c}").alias(c) for c in ("start", "length", "period")]
    return periodic_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *best,
        F.expr("strongest.length * 1000 div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
