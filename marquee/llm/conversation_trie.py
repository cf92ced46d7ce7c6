"""Prefix tree of conversations, some of which continue the beginning of another.

A conversation may be stored as a branch: the first turns of its base, then its
own turns. Every sequence of turns has a fingerprint, and fingerprints form a
monoid: that of two sequences in a row follows from theirs and the length of the
first. So the prefixes of a branch are fingerprinted from the products of its
base's head and its own later turns; its texts are never put together.

Equal prefixes meet by fingerprint. Each prefix keeps references to the stored
turns that end it; where different turns do, their texts are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark import TaskContext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.stats import keyed_running_sum
from marquee.plans.common import write_and_reload
from marquee.session import work_path

# Fingerprints are numbers modulo a Mersenne prime: the sum of the turns' digests, each times the base to its place.
PRIME = 2**127 - 1
BASE = int.from_bytes(hashlib.md5(b"conversation turns").digest(), "little") % PRIME
EMPTY = bytes(16)
# Ids per piece of the lists that are digested.
IDS_AT_ONCE_BITS = 12


@lru_cache(maxsize=1 << 16)
def _power(exponent: int) -> int:
    return pow(BASE, exponent, PRIME)


def _number(fingerprint: bytes) -> int:
    return int.from_bytes(fingerprint, "little")


def joined(first: int, length: int, second: int) -> int:
    """Fingerprint of a sequence of ``length`` turns followed by another."""
    return (first + _power(length) * second) % PRIME


def after(whole: int, head: int, length: int) -> int:
    """Fingerprint of what follows the first ``length`` turns of a sequence."""
    return (whole - head) * _power(-length) % PRIME


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}
    fields = [c.split() for c in schema.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


_SCANNED = "part int, conv_id long, place long, parent binary, node binary, ref long, n_chars long"


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places and fingerprints of prefixes, counted from the first turn of a conversation in this range of turns."""
    part, conversation, place, total = TaskContext.get().partitionId(), None, 0, 0
    for batch in batches:
        rows = []
        for conv_id, digest, ref, n_chars in zip(*(batch[c].to_pylist() for c in ("conv_id", "digest", "ref", "n_chars"))):
            if conv_id != conversation:
                conversation, place, total = conv_id, 0, 0
            parent, total = total, joined(total, place, _number(digest) % PRIME)
            place += 1
            rows.append((part, conv_id, place, parent.to_bytes(16, "little"), total.to_bytes(16, "little"), ref, n_chars))
        yield _batch(rows, _SCANNED)


def _shifted(batches: Iterable[pa.RecordBatch], before: dict[tuple[int, int], tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    """Adds the turns of earlier ranges to conversations that a range boundary cuts."""
    for batch in batches:
        rows = list(zip(*(batch[c].to_pylist() for c in batch.schema.names)))
        for at, (part, conv_id, place, parent, node, *rest) in enumerate(rows):
            if (part, conv_id) in before:
                n, head = before[part, conv_id]
                parent, node = (joined(head, n, _number(f)).to_bytes(16, "little") for f in (parent, node))
                rows[at] = (part, conv_id, place + n, parent, node, *rest)
        yield _batch(rows, _SCANNED)


def prefixes(turns: DataFrame, folder: str) -> DataFrame:
    """Every prefix of every stored conversation: its length ``place`` and fingerprint, and those of one turn less.

    Turns are sorted in ranges, so a conversation of any length is read by
    several tasks; only the products of those cut by a boundary, at most one per
    range, pass through the driver.
    """
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]
    ordered = turns.select("conv_id", "turn", "role", "digest", "ref", "n_chars").repartitionByRange(*order).sortWithinPartitions(*order)
    scanned = write_and_reload(ordered.mapInArrow(_scan, _SCANNED), f"{folder}/scanned")
    ends = scanned.groupBy("part").agg(F.min("conv_id").alias("first"), F.max("conv_id").alias("last"))
    bounds = scanned.join(F.broadcast(ends), "part").where("conv_id = first OR conv_id = last")
    pieces = bounds.groupBy("part", "conv_id").agg(F.max(F.struct("place", "node")).alias("piece")).orderBy("part", "conv_id").collect()
    before, open_id, n, total = {}, None, 0, 0
    for row in pieces:
        if row.conv_id == open_id:
            before[row.part, row.conv_id] = (n, total)
        else:
            open_id, n, total = row.conv_id, 0, 0
        n, total = n + row.piece.place, joined(total, n, _number(row.piece.node))
    if not before:
        return scanned.drop("part")
    return write_and_reload(scanned.mapInArrow(partial(_shifted, before=before), _SCANNED), f"{folder}/prefixes").drop("part")


_REBUILT = "conv_id long, depth long, parent binary, node binary, ref_conv long, ref long, n_chars long, ends long"


def _continue(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prefixes of branches that reach into their own turns, from the products of base head and own suffix."""
    names = ("conv_id", "place", "parent", "node", "ref", "n_chars", "head", "own_turns", "own_head", "base_turns", "base_head")
    for batch in batches:
        rows = []
        for conv_id, place, parent, node, ref, n_chars, head, own_turns, own_head, base_turns, base_head in zip(*(batch[c].to_pylist() for c in names)):
            if own_head != base_head or head != base_turns:
                own, base = _number(own_head), _number(base_head)
                parent, node = (joined(base, base_turns, after(_number(f), own, head)).to_bytes(16, "little") for f in (parent, node))
            rows.append((conv_id, base_turns + place - head, parent, node, conv_id, ref, n_chars, int(place == own_turns)))
        yield _batch(rows, _REBUILT)


def rebuilt_prefixes(stored: DataFrame, branches: DataFrame, folder: str) -> DataFrame:
    """Every prefix of every conversation after branches are continued from their bases, the empty one included."""
    sizes = stored.groupBy("conv_id").agg(F.max("place").alias("own_turns"))
    plan = sizes.join(branches.select("conv_id", "base_id", F.col("head").cast("long").alias("head")), "conv_id", "left")
    plan = plan.select("conv_id", "own_turns", F.coalesce("base_id", "conv_id").alias("base_id"), F.greatest(F.coalesce("head", F.lit(0)), F.lit(0)).alias("head"))
    of_base = sizes.select(F.col("conv_id").alias("base_id"), F.col("own_turns").alias("base_size"))
    plan = plan.join(of_base, "base_id", "left").withColumn("base_turns", F.least("head", F.coalesce("base_size", F.lit(0)))).drop("base_size")
    at = stored.select("conv_id", "place", "node")
    plan = plan.join(at.select(F.col("conv_id").alias("base_id"), F.col("place").alias("base_turns"), F.col("node").alias("base_head")), ["base_id", "base_turns"], "left")
    plan = plan.join(at.select("conv_id", F.col("place").alias("head"), F.col("node").alias("own_head")), ["conv_id", "head"], "left")
    plan = write_and_reload(plan.withColumns({c: F.coalesce(c, F.lit(EMPTY)) for c in ("base_head", "own_head")}), f"{folder}/plan")

    # A branch ends within its head, or before its first turn, if no turns of its own follow.
    short = F.col("own_turns") <= F.col("head")
    root = plan.select("conv_id", F.lit(0).cast("long"), F.lit(None).cast("binary"), F.lit(EMPTY), F.lit(None).cast("long"), F.lit(None).cast("long"), F.lit(0).cast("long"), (short & (F.col("base_turns") == 0)).cast("long"))
    heads = plan.where("base_turns > 0").select("conv_id", "base_id", "base_turns", short.alias("short"))
    of_base = stored.withColumnRenamed("conv_id", "base_id")
    heads = heads.join(of_base, "base_id").where("place <= base_turns")
    heads = heads.select("conv_id", "place", "parent", "node", "base_id", "ref", "n_chars", (F.col("short") & (F.col("place") == F.col("base_turns"))).cast("long"))
    own = stored.join(plan.drop("base_id"), "conv_id").where("place > head").mapInArrow(_continue, _REBUILT)
    return write_and_reload(own.union(heads).union(root), f"{folder}/rebuilt")


def _check_texts(rebuilt: DataFrame, nodes: DataFrame, turns: DataFrame) -> None:
    """Compares the texts of different stored turns that end one prefix."""
    several = nodes.where("first_ref <> last_ref").select("depth", "node")
    refs = rebuilt.join(several, ["depth", "node"]).select("depth", "node", F.col("ref_conv").alias("conv_id"), "ref").distinct()
    said = refs.join(turns.select("conv_id", "ref", F.struct("role", "text").alias("said")), ["conv_id", "ref"])
    differ = said.groupBy("depth", "node").agg(F.min("said").alias("least"), F.max("said").alias("most")).where("least <> most")
    if not differ.isEmpty():
        raise ValueError("different turns have one fingerprint")


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids at each node; their pieces come in order."""
    schema, open_node, sha = "depth long, node binary, ends_sha256 string", None, None
    for batch in batches:
        rows = []
        for depth, node, ids in zip(*(batch[c].to_pylist() for c in ("depth", "node", "ids"))):
            if (depth, node) == open_node:
                sha.update(b",")
            else:
                if open_node:
                    rows.append((*open_node, sha.hexdigest()))
                open_node, sha = (depth, node), hashlib.sha256()
            sha.update(ids.encode())
        yield _batch(rows, schema)
    if open_node:
        yield _batch([(*open_node, sha.hexdigest())], schema)


def ending_ids(rebuilt: DataFrame) -> DataFrame:
    """Digest of the ids of the conversations that end at each node, in ascending order and joined by commas."""
    piece = F.shiftright("conv_id", IDS_AT_ONCE_BITS).alias("piece")
    pieces = rebuilt.where("ends = 1").groupBy("depth", "node", piece).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    ordered = pieces.repartition("depth", "node").sortWithinPartitions("depth", "node", "piece")
    return ordered.mapInArrow(_digest, "depth long, node binary, ends_sha256 string")


def prefix_trie(conversations: DataFrame, branches: DataFrame) -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one on.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns go
    by number, NULL first, equal numbers by role, then by digest. A NULL role or
    text counts as empty; turns without ``conv_id`` belong to no conversation.
    ``branches`` has ``conv_id``, ``base_id`` and ``head``, once per conversation
    at most: the conversation's first ``head`` turns are replaced by as many of
    the base, or fewer if the base is shorter or absent. Without a row there a
    conversation stands as it is. Other columns are ignored.

    A node is named by ``conv_id``, the smallest of the ``n_convs`` conversations
    that begin with it, and ``depth``, its number of turns. ``n_children`` are
    the nodes one turn longer and ``n_leaves`` the nodes below it that have none.
    ``saved_tokens`` are the characters that storing each node's last turn once
    saves at and below it. ``ends_sha256`` digests the ids of the conversations
    that end here. An empty table gives no rows.
    """
    folder = work_path(conversations.sparkSession, "conversation-trie", fresh=True)
    said = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    turns = said.withColumns({"digest": F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))), "n_chars": F.char_length("text").cast("long")})
    turns = turns.withColumn("ref", F.xxhash64("conv_id", "turn", "digest"))
    rebuilt = rebuilt_prefixes(prefixes(turns, folder), branches, folder)

    nodes = rebuilt.groupBy("depth", "node").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.min("parent").alias("parent"),
        F.min("n_chars").alias("n_chars"), F.min("ref").alias("first_ref"), F.max("ref").alias("last_ref"),
    )
    nodes = write_and_reload(nodes, f"{folder}/nodes")
    _check_texts(rebuilt, nodes, turns)

    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    named = nodes.join(children, ["depth", "node"], "left").join(parents, ["depth", "parent"], "left").fillna(0, ["n_children"])
    named = write_and_reload(named.withColumn("saved", (F.col("n_convs") - 1) * F.col("n_chars")), f"{folder}/named")

    # Each node belongs to its smallest conversation. The nodes below one are those that its
    # conversations own, but for what the smallest of them owns further up.
    owned = named.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.max((F.col("n_children") == 0).cast("long")).alias("leaves"))
    below = rebuilt.select("conv_id", "depth", "node").join(owned, "conv_id").groupBy("depth", "node").agg(F.sum("saved").alias("all_saved"), F.sum("leaves").alias("n_leaves"))
    deepest = named.agg(F.max("depth")).first()[0] or 0
    above = keyed_running_sum(named, "conv_id", [F.col("depth")], "saved", "until", within=F.col("depth") / F.lit(deepest + 1.0))
    out = above.join(below, ["depth", "node"]).join(ending_ids(rebuilt), ["depth", "node"], "left")
    return out.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("all_saved") - F.col("until") + F.col("saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
