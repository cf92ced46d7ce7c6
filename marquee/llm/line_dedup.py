"""Removing lines that many documents share, such as menus, notices and licence headers.

The distinct lines that enough documents hold are put into an index: a minimal
perfect hash gives each of them a place of its own in compact arrays of
fingerprints, document counts and last holders. The index is cut into shards of
bounded size, and documents send the hashes of their lines to the shards and
look them up there; lines themselves are neither stored nor joined.

A line is known by 128 bits of hash: one half chooses its shard and place, the
other half is its fingerprint, which tells lines apart that the index lacks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.words import mix, row_key
from marquee.plans.common import write_and_reload
from marquee.session import work_path
from marquee.sources.tables import read_table

SPACE = " \t\n\v\f\r"
_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
# Lines in one shard of the index, and look-ups that one task gets at a time, on average.
LINES_PER_SHARD, LOOKUPS_PER_SLICE = 1 << 14, 1 << 15
# Bits per line in the first round of the perfect hash.
ROOM = 2


def line_key(line: str) -> str:
    """A line without white space around it, A-Z in lower case."""
    return line.strip(SPACE).translate(_LOWER)


@dataclass
class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys: n keys get the numbers 0 to n-1.

    In each round every key left picks a bit. Keys that share a bit go on to the
    next round; a key alone on its bit is placed, and its number is how many
    bits are set before it.
    """

    rounds: np.ndarray
    before: np.ndarray

    @staticmethod
    def _picked(keys: np.ndarray, number: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(number * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sizes of the rounds and their bits, one after another."""
        sizes, bits = [], []
        while len(keys):
            size = ROOM * len(keys)
            place = cls._picked(keys, len(sizes), size)
            alone = np.bincount(place, minlength=size) == 1
            sizes.append(size)
            bits.append(alone)
            keys = keys[~alone[place]]
        return np.array(sizes, np.int64), np.concatenate([*bits, np.zeros(0, bool)])

    @classmethod
    def load(cls, sizes: np.ndarray, bits: np.ndarray) -> PerfectHash:
        return cls(sizes, np.concatenate([[0], np.cumsum(bits)]))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key; a key that was not built in gets any number, or -1."""
        out, left, offset = np.full(len(keys), -1), np.arange(len(keys)), 0
        for number, size in enumerate(self.rounds.tolist()):
            place = offset + self._picked(keys[left], number, size)
            placed = self.before[place + 1] > self.before[place]
            out[left[placed]] = self.before[place[placed]]
            left, offset = left[~placed], offset + size
        return out


_KEPT = "doc_id long, text string, n_lines long, n_dropped long"
_LINES = "row long, doc_id long, place long, fingerprint long, at array<int>"


def _long_lines(batches: Iterable[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row, doc_id, text in zip(*(batch[c].to_pylist() for c in ("row", "doc_id", "text"))):
            places: dict[str, list[int]] = {}
            for at, line in enumerate((text or "").split("\n")):
                if len(line) >= min_chars and len(key := line_key(line)) >= min_chars:
                    places.setdefault(key, []).append(at)
            for key, at in places.items():
                digest = np.frombuffer(xxhash.xxh3_128_digest(key.encode()), np.int64)
                rows.append((row, doc_id, *digest.tolist(), at))
        kinds = [pa.int64()] * 4 + [pa.list_(pa.int32())]
        columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
        yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _LINES.split(", ")])


_SHARD = "shard long, sizes binary, bits binary, fingerprints binary, counts binary, holders binary"


def _build_shard(table: pa.Table) -> pa.Table:
    column = lambda name: table[name].to_numpy()
    keys = column("place").astype(np.int64).view(np.uint64)
    sizes, bits = PerfectHash.build(keys)
    number = PerfectHash.load(sizes, bits)(keys)
    arrays = [np.empty(len(keys), np.int64) for _ in range(3)]
    for array, name in zip(arrays, ("fingerprint", "n_docs", "holder")):
        array[number] = column(name)
    data = [sizes.tobytes(), np.packbits(bits).tobytes(), *[a.tobytes() for a in arrays]]
    return pa.table([table["shard"].slice(0, 1), *[pa.array([d], pa.binary()) for d in data]], [c.split()[0] for c in _SHARD.split(", ")])


def _look_up(lines: pa.Table, index: pa.Table, min_docs: int) -> pa.Table:
    """Places of the lines that the index counts often enough and whose last holder is another document."""
    if not len(lines) or not len(index):
        return lines.slice(0, 0).select(["row", "at"])
    sizes = np.frombuffer(index["sizes"][0].as_py(), np.int64)
    bits = np.unpackbits(np.frombuffer(index["bits"][0].as_py(), np.uint8), count=int(sizes.sum())).astype(bool)
    fingerprints, counts, holders = (np.frombuffer(index[c][0].as_py(), np.int64) for c in ("fingerprints", "counts", "holders"))
    number = PerfectHash.load(sizes, bits)(lines["place"].to_numpy().view(np.uint64))
    known = (number >= 0) & (fingerprints[number] == lines["fingerprint"].to_numpy())
    last = (lines["doc_id"].to_numpy() == holders[number]) if len(number) else known
    return lines.filter(pa.array(known & (counts[number] >= min_docs) & ~last)).select(["row", "at"])


def _without(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, sizes, losses = [], [], []
        for text, drop in zip(batch["text"].to_pylist(), batch["drop"].to_pylist()):
            lines = (text or "").split("\n")
            gone = {at for places in drop or () for at in places}
            texts.append("\n".join([line for at, line in enumerate(lines) if at not in gone]) if gone else text)
            sizes.append(len(lines))
            losses.append(len(gone))
        kept = {name: batch[name] for name in batch.schema.names if name not in ("text", "drop")}
        columns = kept | {"text": pa.array(texts, pa.string()), "n_lines": pa.array(sizes, pa.int64()), "n_dropped": pa.array(losses, pa.int64())}
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def line_index(lines: DataFrame, folder: str, min_docs: int) -> tuple[DataFrame, int]:
    """Index of the lines that at least ``min_docs`` documents hold, one row per shard, and the number of shards."""
    counted = lines.groupBy("place", "fingerprint").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("holder"))
    shared = write_and_reload(counted.where(F.col("n_docs") >= min_docs), f"{folder}/shared")
    shards = -(-shared.count() // LINES_PER_SHARD)
    dealt = shared.withColumn("shard", F.pmod("fingerprint", F.lit(max(shards, 1))))
    return write_and_reload(dealt.groupBy("shard").applyInArrow(_build_shard, _SHARD), f"{folder}/index"), shards


def without_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``doc_id`` and ``text`` without the lines that many documents share, with ``n_lines`` and ``n_dropped``.

    A line of at least ``min_chars`` characters that ``min_docs`` documents hold,
    white space around it and the case of A-Z aside, stays only in the document
    with the largest id. One row per input row; every row counts as a document,
    so repeated rows count each, and rows that share the largest id all keep the
    line. A NULL id is below all others. A NULL or
    empty text has one empty line. ``n_lines`` counts the lines before removal.
    """
    folder = work_path(docs.sparkSession, "line-dedup", fresh=True)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("row", row_key())
    lowest = F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc_id")
    lines = write_and_reload(rows.select("row", lowest, "text").mapInArrow(partial(_long_lines, min_chars=min_chars), _LINES), f"{folder}/lines")
    index, shards = line_index(lines, folder, min_docs)
    if not shards:
        return rows.withColumn("drop", F.lit(None).cast("array<array<int>>")).drop("row").mapInArrow(_without, _KEPT)
    # A line that most documents hold sends most look-ups to one shard, so busy shards are looked up in slices.
    dealt = lines.withColumn("shard", F.pmod("fingerprint", F.lit(shards)))
    slices = dealt.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / LOOKUPS_PER_SLICE).alias("slices"))
    slices = write_and_reload(slices, f"{folder}/slices")
    dealt = dealt.join(slices, "shard").withColumn("slice", F.pmod(F.xxhash64("row"), "slices")).drop("slices")
    numbers = slices.select("shard", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    copies = index.join(numbers, "shard")
    found = dealt.groupBy("shard", "slice").cogroup(copies.groupBy("shard", "slice")).applyInArrow(partial(_look_up, min_docs=min_docs), "row long, at array<int>")
    drop = found.groupBy("row").agg(F.collect_set("at").alias("drop"))
    return rows.join(drop.hint("merge"), "row", "left").drop("row").mapInArrow(_without, _KEPT)


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, how many of them others share, and the SHA-256 digest of the text that stays."""
    kept = without_shared_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
