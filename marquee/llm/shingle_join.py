"""Exact similarity self-join of documents on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches
a threshold. The join runs in three steps:

1. *Routing.* A linked pair differs in at most K shingles, K following from
   the sizes, so among K + 1 groups of shingles one is equal in both. Each set
   is cut into such groups by hash, and sets sharing an equal group meet. Sets
   of one meeting chain form a block; no linked pair is ever split.
2. *Search.* Inside a block every set queries an inverted index by DivideSkip:
   its short lists are merged on a heap, its long lists are probed by binary
   search, and sets reaching the required overlap are linked. Sets that
   already hang together are not compared again, so a group of near copies
   gives links in proportion to its size.
3. *Components* of the links name the groups.

Equal sets count as one from the start. Blocks too large for one task are
first cut again with the rarest shingles of each set: any linked pair shares
one of them, and its sets hold about as many shingles in each of some hash
classes, which keeps texts apart that only share a passage. What is still too
large is searched in pairs of parts.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.words import hashed_words, mix, row_key, shingles, text_slices
from marquee.operators.components import connected_components
from marquee.plans.common import write_and_reload
from marquee.session import work_path
from marquee.sources.tables import read_table

# Sizes in one level differ by this factor at most.
LEVEL_RATIO = 1.5
# Signature bytes that travel; equal ones by chance only cost a comparison.
SIGNATURE_BYTES = 6
# Shingles of all texts for each group of signatures that one task compares.
SHINGLES_PER_PART = 1 << 24
# Counters of how many sets hold a shingle, and how many of them travel together.
COUNTERS, PIECE = 1 << 24, 1 << 14
# Hash classes by which sets are compared before their texts travel, and distances computed at once.
SHINGLE_CLASSES, AT_ONCE = 128, 1 << 16
# Sets searched together in one task.
BLOCK_SETS = 6000
# Short lists are merged on a heap up to so many ids; longer ones by a merge sort, which gives the same.
HEAP_IDS = 4096


def _levels(longest: int) -> np.ndarray:
    sizes = [1]
    while sizes[-1] <= longest:
        sizes.append(int(sizes[-1] * LEVEL_RATIO) + 1)
    return np.array([*sizes, int(sizes[-1] * LEVEL_RATIO) + 1])


def _max_difference(smaller: int, threshold: float) -> int:
    """Most shingles by which a set of ``smaller`` shingles and a linked set at least as large can differ."""
    return int(smaller * (1 + 1 / threshold) * (1 - threshold) / (1 + threshold) + 1e-9)


def set_signatures(items: np.ndarray, threshold: float) -> np.ndarray:
    """Signatures of one set such that sets linked at ``threshold`` have one in common, equal sets aside."""
    n = len(items)
    levels = _levels(n)
    own = int(np.searchsorted(levels, n, "right")) - 1
    found = []
    for level in range(own, -1, -1):
        top = int(levels[level + 1]) - 1
        if level < own and n * threshold > top + 1e-9:
            break
        differ = _max_difference(top, threshold)
        if not differ:
            continue
        groups = math.ceil((differ + 1) * (1 + 1.5 * math.exp(-levels[level] / (differ + 1)))) + 1
        of = (items >> np.uint64(20)) % np.uint64(groups)
        order = np.argsort(of, kind="stable")
        sorted_of = of[order]
        starts = np.flatnonzero(np.r_[True, sorted_of[1:] != sorted_of[:-1]])
        tags = sorted_of[starts] + np.uint64(level << 40)
        found.append(mix(np.add.reduceat(mix(items[order]), starts) + mix(tags)))
        if len(starts) <= differ:
            # Too few groups hold shingles: meet such sets on their smallest hashes as well.
            least = n - math.ceil(threshold * n - 1e-9) + 1
            found.append(mix(items[:least] + np.uint64((level + 1) << 20)))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def set_digest(items: np.ndarray) -> int:
    """Signed 64-bit name of a set."""
    return int(mix(np.array([items.sum() + np.uint64(len(items))], np.uint64)).view(np.int64)[0])


def _texts_to_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    for _, data, offsets in text_slices(column):
        yield from shingles(*hashed_words(data, offsets), size)


def _name_sets(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, names = [], []
        for items in _texts_to_sets(batch["text"], size):
            counts.append(len(items))
            names.append(set_digest(items) if len(items) else None)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row_key"], pa.array(counts, pa.int64()), pa.array(names, pa.int64())], ["doc_id", "row_key", "n_shingles", "set_id"])


def least_signature(items: np.ndarray, signatures: np.ndarray) -> np.ndarray:
    return signatures.min(keepdims=True) if len(signatures) else np.zeros(1, np.uint64)


def class_counts(items: np.ndarray, signatures: np.ndarray) -> np.ndarray:
    """Size of a set and, up to 255, its shingles in each hash class."""
    held = np.bincount((items >> np.uint64(9)).astype(np.int64) % SHINGLE_CLASSES, minlength=SHINGLE_CLASSES)
    return np.r_[np.array([len(items)], np.uint32).view(np.uint8), np.minimum(held, 255).astype(np.uint8)]


def _route(
    batches: Iterable[pa.RecordBatch], size: int, signatures_of: Callable[[np.ndarray], np.ndarray],
    about: Callable[[np.ndarray, np.ndarray], np.ndarray], parts: int,
) -> Iterator[pa.RecordBatch]:
    """Packed signatures by part, with what is told ``about`` each set; one row per part and slice keeps the shuffle close to the raw bytes."""
    for batch in batches:
        sets: dict[int, np.ndarray] = {}
        told = []
        for items in _texts_to_sets(batch["text"], size):
            if len(items) and (name := set_digest(items)) not in sets:
                sets[name] = signatures_of(items)
                told.append(about(items, sets[name]))
        names, told = np.fromiter(sets, np.int64, len(sets)), np.array(told)
        for at in range(0, len(names), 1 << 16):
            some = list(sets.values())[at : at + (1 << 16)]
            signatures = np.concatenate(some) if some else np.zeros(0, np.uint64)
            owner = np.repeat(np.arange(len(some), dtype=np.uint16), [len(s) for s in some])
            part = (signatures % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            rows = []
            for p in range(parts):
                mine = order[cuts[p] : cuts[p + 1]]
                if len(mine):
                    used, index = np.unique(owner[mine], return_inverse=True)
                    kept = signatures[mine].view(np.uint8).reshape(-1, 8)[:, 8 - SIGNATURE_BYTES :]
                    rows.append((p, names[at + used].tobytes(), told[at + used].tobytes(), index.astype(np.uint16).tobytes(), kept.tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 4))], ["part", "names", "about", "owners", "signatures"])


def _unpack(table: pa.Table, told: np.dtype) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of a part, the place of each one's set, and the sets' names and what is told about them."""
    signatures, owners, all_names, all_told, sets = [], [], [], [], 0
    for names, about, own, kept in zip(*(table[c].to_pylist() for c in ("names", "about", "owners", "signatures"))):
        wide = np.zeros((len(kept) // SIGNATURE_BYTES, 8), np.uint8)
        wide[:, 8 - SIGNATURE_BYTES :] = np.frombuffer(kept, np.uint8).reshape(-1, SIGNATURE_BYTES)
        signatures.append(wide.view(np.uint64).ravel())
        owners.append(np.frombuffer(own, np.uint16).astype(np.int64) + sets)
        all_names.append(np.frombuffer(names, np.int64))
        all_told.append(np.frombuffer(about, told))
        sets += len(all_names[-1])
    return np.concatenate(signatures), np.concatenate(owners), np.concatenate(all_names), np.concatenate(all_told)


def _meet(table: pa.Table) -> pa.Table:
    """Links that join the sets of a part which have a signature in common.

    Near copies share most signatures, in many parts. Sets with the same least
    signature are linked where that one is; elsewhere one of them stands for all.
    """
    signature, owner, names, least = _unpack(table, np.dtype(np.uint64))
    owner, least = names[owner], least[owner]
    here = least >> np.uint64(64 - 8 * SIGNATURE_BYTES) == signature >> np.uint64(64 - 8 * SIGNATURE_BYTES)
    alike = np.where(here, owner.view(np.uint64), least)
    order = np.lexsort((alike, here, signature))
    signature, owner, here, alike = signature[order], owner[order], here[order], alike[order]
    new = np.r_[True, signature[1:] != signature[:-1]]
    starts = np.flatnonzero(new)
    first = np.repeat(owner[starts], np.diff(np.r_[starts, len(owner)]))
    stands = new | np.r_[True, (alike[1:] != alike[:-1]) | (here[1:] != here[:-1])]
    apart = stands & (first != owner)
    links = np.unique(np.stack([first[apart], owner[apart]], 1), axis=0)
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of those links (a, b) that join what hangs apart, and the new ``root`` of every node."""
    up, used = root.tolist(), []
    open_ = np.flatnonzero(root[a] != root[b])
    for i, x, y in zip(open_.tolist(), a[open_].tolist(), b[open_].tolist()):
        while up[x] != x:
            up[x] = x = up[up[x]]
        while up[y] != y:
            up[y] = y = up[up[y]]
        if x != y:
            up[max(x, y)] = min(x, y)
            used.append(i)
    root = np.array(up, np.int64)
    while (root[root] != root).any():
        root = root[root]
    return np.array(used, np.int64), root


def _meet_alike(table: pa.Table, threshold: float) -> pa.Table:
    """Links that join the sets of a part which share a signature and may reach the threshold by their class counts.

    There are fewer links than sets: what hangs together already gets no more.

    Class counts differ by no more than the sets do. One set of each group of
    equal signatures is compared with the others at a time. Those closer to it
    than ``slack`` need no turn of their own, as all they may be linked with lies
    within the threshold and twice the slack of it.
    """
    signature, owner, names, told = _unpack(table, np.dtype([("size", np.uint32), ("held", np.uint8, SHINGLE_CLASSES)]))
    names, first, place = np.unique(names, return_index=True, return_inverse=True)
    sizes, held, owner = told["size"][first].astype(np.int64), told["held"][first].astype(np.int16), place[owner]
    order = np.lexsort((owner, signature))
    group, owner = signature[order], owner[order]
    links, root = [np.zeros(0, np.int64)], np.arange(len(names))
    while len(owner):
        new = np.r_[True, group[1:] != group[:-1]]
        starts = np.flatnonzero(new)
        pivot = np.repeat(owner[starts], np.diff(np.r_[starts, len(owner)]))[~new]
        group, owner = group[~new], owner[~new]
        pairs, at = np.unique(pivot * len(names) + owner, return_inverse=True)
        a, b = pairs // len(names), pairs % len(names)
        apart = np.concatenate([np.zeros(0, np.int64), *(np.abs(held[a[i : i + AT_ONCE]] - held[b[i : i + AT_ONCE]]).sum(1) for i in range(0, len(a), AT_ONCE))])
        slack = sizes[a] * (1 - threshold) / 8
        # A set within the slack of the pivot may have saturated counts, so its own size bounds what it links with.
        most = (1 - threshold) / (1 + threshold) * (np.maximum(sizes[a], sizes[b] / threshold) + sizes[b]) + slack
        near = pairs[apart <= most + 1e-9]
        used, root = _join(root, near // len(names), near % len(names))
        links.append(near[used])
        left = (apart > slack)[at]
        group, owner = group[left], owner[left]
        if len(owner):
            # Sets of one signature that all hang together have nothing left to join.
            starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            whole = np.minimum.reduceat(root[owner], starts) == np.maximum.reduceat(root[owner], starts)
            left = ~np.repeat(whole, np.diff(np.r_[starts, len(owner)]))
            group, owner = group[left], owner[left]
    links = np.concatenate(links)
    return pa.table({"a": names[links // len(names)], "b": names[links % len(names)]})


def divide_skip(ids: np.ndarray, lists: np.ndarray, need: int, mu: float = 0.01) -> tuple[np.ndarray, np.ndarray]:
    """Ids in at least ``need`` of some sorted lists, and the number of lists that hold them.

    ``lists`` names the list of each id; lists follow one another, each in order.
    The longest lists are set aside and only probed by binary search, for the ids
    that a merge of the others finds often enough.
    """
    none = np.zeros(0, np.int64)
    names, starts, sizes = np.unique(lists, return_index=True, return_counts=True)
    if len(names) < need:
        return none, none
    aside = min(need - 1, int(need / (mu * math.log2(sizes.max() + 1) + 1)))
    by_size = np.argsort(sizes, kind="stable")
    short, long = by_size[: len(names) - aside], by_size[len(names) - aside :]
    runs = [ids[starts[i] : starts[i] + sizes[i]] for i in short]
    if sizes[short].sum() <= HEAP_IDS:
        merged = np.array(list(heapq.merge(*(r.tolist() for r in runs))), np.int64)
    else:
        merged = np.sort(np.concatenate(runs), kind="stable")
    found, counts = np.unique(merged, return_counts=True)
    likely = counts >= need - aside
    found, counts = found[likely], counts[likely]
    if len(found) and len(long):
        span = int(ids.max()) + 1
        keys = lists * span + ids
        for part in np.array_split(np.sort(names[long]), -(-len(long) * len(found) // (1 << 20))):
            wanted = part[:, None] * span + found[None, :]
            counts = counts + (keys[np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)] == wanted).sum(0)
    enough = counts >= need
    return found[enough], counts[enough]


def linked_sets(sets: list[np.ndarray], threshold: float, part: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links (i, j) that join all sets hanging together at ``threshold``; pairs already joined get none.

    With ``part`` given, only sets of different parts are compared.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    items = np.concatenate([sets[i] for i in order])
    owner = np.repeat(np.arange(len(sets)), sizes)
    by = np.argsort(items, kind="stable")
    owner = owner[by]
    starts = np.flatnonzero(np.r_[True, items[by][1:] != items[by][:-1]])
    # Where each set stands in the list of each of its items: what comes before is smaller or as large.
    at = np.empty(len(items), np.int64)
    at[by] = np.arange(len(items))
    first = np.empty(len(items), np.int64)
    first[by] = np.repeat(starts, np.diff(np.r_[starts, len(items)]))
    del items, by
    group = np.arange(len(sets))
    side = None if part is None else part[order]
    begins = np.r_[0, np.cumsum(sizes)]
    links = []
    for q in range(len(sets)):
        n = int(sizes[q])
        need = max(1, math.ceil(threshold * n - 1e-9))
        start, before = first[begins[q] : begins[q + 1]], at[begins[q] : begins[q + 1]]
        lengths = before - start
        if (lengths > 0).sum() < need:
            continue
        lists = np.repeat(np.arange(n), lengths)
        ids = owner[np.arange(len(lists)) + np.repeat(start - np.cumsum(lengths) + lengths, lengths)]
        apart = (group != group[q]) & (sizes >= need)
        if side is not None:
            apart &= side != side[q]
        open_ = apart[ids]
        found, counts = divide_skip(ids[open_], lists[open_], need) if open_.any() else ((), ())
        for d, c in zip(found, counts):
            if group[d] != group[q] and c >= threshold * (n + sizes[d] - c) - 1e-9:
                links.append((int(order[q]), int(order[d])))
                group[group == group[d]] = group[q]
    return links


def _search(table: pa.Table, size: int, threshold: float) -> pa.Table:
    """Links between the sets of one block, or between two parts of a large one."""
    named = {}
    for items, part in zip((s for chunk in table["text"].chunks for s in _texts_to_sets(chunk, size)), table["part"].to_pylist()):
        named.setdefault(set_digest(items), (items, part))
    names = list(named)
    parts = np.array([p for _, p in named.values()])
    links = linked_sets([s for s, _ in named.values()], threshold, parts if len(set(parts.tolist())) > 1 else None)
    return pa.table({"a": pa.array([names[i] for i, _ in links], pa.int64()), "b": pa.array([names[j] for _, j in links], pa.int64())})


def _tally(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Counters that the sets of this task raise and by how much, in pieces: their data grow with the shingles, not with the table."""
    counts = np.zeros(COUNTERS, np.uint8)
    for batch in batches:
        for _, data, offsets in text_slices(batch["text"]):
            found = np.concatenate(shingles(*hashed_words(data, offsets), size))
            counter, held = np.unique(found % np.uint64(COUNTERS), return_counts=True)
            counts[counter] = np.minimum(counts[counter] + held, 255)
    raised = np.flatnonzero(counts)
    cuts = np.searchsorted(raised, np.arange(0, COUNTERS + 1, PIECE))
    rows = [(i, (raised[a:b] % PIECE).astype(np.uint16).tobytes(), counts[raised[a:b]].tobytes()) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], ["piece", "places", "counts"])


def _add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums the counters of pieces that follow one another; one piece is held at a time."""
    done = lambda: pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), pa.array([total.astype(np.uint8).tobytes()], pa.binary())], ["piece", "counts"])
    piece, total = None, None
    for batch in batches:
        for other, places, counts in zip(*(batch[c].to_pylist() for c in ("piece", "places", "counts"))):
            if other != piece:
                if piece is not None:
                    yield done()
                piece, total = other, np.zeros(PIECE, np.int64)
            at = np.frombuffer(places, np.uint16)
            total[at] = np.minimum(total[at] + np.frombuffer(counts, np.uint8), 255)
    if piece is not None:
        yield done()


def shingle_counts(sets: DataFrame, size: int) -> np.ndarray:
    """About how many sets hold a shingle, up to 255, by its hash modulo ``COUNTERS``. The table has one size for any input."""
    tallied = sets.select("text").mapInArrow(partial(_tally, size=size), "piece int, places binary, counts binary")
    counts = np.zeros((COUNTERS // PIECE, PIECE), np.uint8)
    for row in tallied.repartition("piece").sortWithinPartitions("piece").mapInArrow(_add_up, "piece int, counts binary").collect():
        counts[row.piece] = np.frombuffer(row.counts, np.uint8)
    return counts.ravel()


def rare_shingles(items: np.ndarray, threshold: float, counts: np.ndarray) -> np.ndarray:
    """So many of a set's rarest shingles that linked sets have one in common; those no other set holds are left out.

    Of n shingles, n - ceil(threshold * n) + 1 taken in one common order hold a
    shared one for every linked pair. Rare ones come first, so a passage that
    many otherwise different texts hold brings nobody together.
    """
    held = counts[items % np.uint64(COUNTERS)]
    first = np.lexsort((items, held))[: len(items) - math.ceil(threshold * len(items) - 1e-9) + 1]
    return items[first[held[first] > 1]]


def _met_sets(texts: DataFrame, size: int, signatures: Callable[[np.ndarray], np.ndarray], parts: int, about=least_signature, meet=_meet) -> DataFrame:
    """Blocks of sets that hang together by equal signatures."""
    route = partial(_route, size=size, signatures_of=signatures, about=about, parts=parts)
    routed = texts.select("text").mapInArrow(route, "part int, names binary, about binary, owners binary, signatures binary")
    return connected_components(routed.groupBy("part").applyInArrow(meet, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, block_sets: int = BLOCK_SETS) -> DataFrame:
    """Groups of documents joined by links of Jaccard similarity ``threshold`` or more over word shingles.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id``, ``row_key``, ``n_shingles`` (distinct shingles),
    ``group_id`` (NULL without words) and ``component_id``, the smallest
    ``doc_id`` of the group. A text with fewer words than a shingle
    counts as one shingle; a NULL text or one without words links with nothing
    and forms a group of its own. Repeated ids and NULL ids keep their rows; a
    group takes its name from the ids that are not NULL.
    """
    spark = docs.sparkSession
    run = work_path(spark, "shingle-join", fresh=True)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    names = partial(_name_sets, size=shingle_words)
    keyed = texts.select("doc_id", row_key().alias("row_key"), "text")
    named = write_and_reload(keyed.mapInArrow(names, "doc_id long, row_key long, n_shingles long, set_id long"), f"{run}/sets")
    shingled = named.agg(F.sum("n_shingles")).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), shingled // SHINGLES_PER_PART)
    blocks = _met_sets(texts, shingle_words, partial(set_signatures, threshold=threshold), parts)

    # One row stands for all equal sets; its text is fetched to rebuild the set.
    distinct = named.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("row_key").alias("row_key"))
    chosen = distinct.join(blocks.select(F.col("node").alias("set_id"), F.col("component").alias("block")), "set_id")
    met = keyed.join(chosen, "row_key").select("set_id", "block", "text")
    met = write_and_reload(met, f"{run}/met")
    sizes = met.groupBy("block").agg(F.count("*").alias("sets"))
    small = met.join(sizes.where(F.col("sets") <= block_sets).select("block"), "block").select("set_id", "block", "text", F.lit(1).alias("of"))
    large = met.join(sizes.where(F.col("sets") > block_sets).select("block"), "block").drop("block")
    if not large.isEmpty():
        rare = partial(rare_shingles, threshold=threshold, counts=shingle_counts(large, shingle_words))
        # Class counts travel to every part in which a set has shingles, so there are no more parts than the data need.
        few = max(spark.sparkContext.defaultParallelism, shingled // SHINGLES_PER_PART)
        alike = lambda table: _meet_alike(table, threshold)
        again = _met_sets(large, shingle_words, rare, few, class_counts, alike).select(F.col("node").alias("set_id"), F.col("component").alias("block"))
        sizes = again.groupBy("block").agg(F.ceil(F.count("*") / block_sets).cast("int").alias("of"))
        small = small.unionByName(large.join(again, "set_id").join(sizes, "block").select("set_id", "block", "text", "of"))
    part = F.pmod(F.col("set_id"), F.col("of")).cast("int")
    pairs = small.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("of") - 1)))
    pairs = pairs.select("block", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part", "text")
    groups = connected_components(pairs.groupBy("block", "i", "j").applyInArrow(lambda table: _search(table, shingle_words, threshold), "a long, b long"))

    classes = named.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    classes = classes.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    first = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = classes.join(first, "component").select("set_id", F.col("component").alias("group_id"), "component_id")
    # Rows without words join on a value of their own instead of one shared NULL.
    key = F.coalesce("set_id", F.xxhash64("doc_id"))
    joined = named.withColumn("key", key).join(labels.withColumnRenamed("set_id", "key"), "key", "left")
    label = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    group = F.when(F.col("set_id").isNotNull(), F.col("group_id"))
    return joined.select("doc_id", "row_key", "n_shingles", group.alias("group_id"), label.alias("component_id"))


def one_per_group(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document left of each near-duplicate group, the one with the smallest id.

    Documents without words stay; of identical rows one stays.
    """
    groups = near_duplicate_groups(docs, shingle_words, threshold)
    first = groups.where("group_id IS NOT NULL").groupBy("group_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("row"))
    kept = first.select(F.col("row.row_key").alias("_kept_key")).union(groups.where("group_id IS NULL").select("row_key"))
    keyed = docs.withColumn("_row_key", row_key()).join(kept, F.col("_row_key") == F.col("_kept_key"), "left_semi")
    return keyed.dropDuplicates(["_row_key"]).drop("_row_key")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, similarity 0.9 or more."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9).select("doc_id", "n_shingles", "component_id")
