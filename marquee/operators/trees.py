"""Decision trees over binned features, many of them grown side by side.

Features are cut into at most ``BINS`` bins at quantiles. A pass over all rows
sums up how the bins of each node divide the labels, for all trees at once, and
the best cut of every node follows from these sums. Nodes of a forest that hold
few enough rows are sent to one task each, which grows what lies below them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 32
# Training rows of a node from which on it is cut by all tasks together.
NODE_ROWS = 50_000
# Trees whose large nodes are cut in one pass, and sums a task holds at once for small ones.
TREES_AT_ONCE, SUMS_AT_ONCE = 20, 1 << 22


def bin_edges(values: list[list[float]]) -> np.ndarray:
    """Upper bounds of the bins of each feature, from its quantiles; the last bin has none."""
    edges = np.full((len(values), BINS - 1), np.inf)
    for edge, found in zip(edges, values):
        found = np.unique(np.array(found, float))[: BINS - 1]
        edge[: len(found)] = found
    return edges


def to_bins(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(e, v) for e, v in zip(edges, x.T)], 1).astype(np.uint8)


def quantiles(vec: str, dim: int, n: int) -> list:
    """``n`` inner quantiles of each place of an array column."""
    return [F.percentile_approx(F.get(vec, F.lit(i)), [(j + 1) / (n + 1) for j in range(n)], 2000).alias(f"q{i}") for i in range(dim)]


def best_cuts(weight: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature and last left bin of each node's best cut, and whether it is better than none.

    ``weight`` has a value for each node, feature and bin; ``sums`` one more axis,
    the label counts of a classifier or the weighted target of a regression.
    """
    left, below = sums.cumsum(2), weight.cumsum(2)
    whole, total = left[:, :, -1:], below[:, :, -1:]
    above = total - below
    both = (below > 1e-9) & (above > 1e-9)
    part = ((left**2).sum(3) / np.where(both, below, 1) + ((whole - left) ** 2).sum(3) / np.where(both, above, 1))
    gain = np.where(both, part - (whole**2).sum(3) / np.maximum(total, 1e-300), -np.inf).reshape(len(weight), -1)
    best = gain.argmax(1)
    return best // weight.shape[2], best % weight.shape[2], gain[np.arange(len(gain)), best] > 1e-9 * np.maximum(1.0, total[:, 0, 0])


# ------------------------------------------------------------------ boosting


class Boosting:
    """Boosted trees of one depth on the logistic loss, fitted to several sets of rows in the same passes."""

    def __init__(self, fits: int, dim: int, depth: int, iterations: int, step: float = 0.1):
        self.fits, self.dim, self.depth, self.iterations, self.step = fits, dim, depth, iterations, step
        self.feature = np.zeros((fits, iterations, 2**depth - 1), np.int64)
        self.cut = np.full((fits, iterations, 2**depth - 1), BINS)
        self.value = np.zeros((fits, iterations, 2**depth))

    def _node(self, x: np.ndarray, fit: int, tree: int, depth: int) -> np.ndarray:
        node, row = np.zeros(len(x), np.int64), np.arange(len(x))
        for _ in range(depth):
            node = 2 * node + 1 + (x[row, self.feature[fit, tree][node]] > self.cut[fit, tree][node])
        return node - (2**depth - 1)

    def margin(self, x: np.ndarray, fit: int, trees: int) -> np.ndarray:
        """Half the log odds after so many trees; the first one counts in full."""
        out = np.zeros(len(x))
        for t in range(trees):
            out += (self.step if t else 1.0) * self.value[fit, t][self._node(x, fit, t, self.depth)]
        return out

    def _sums(self, batches: Iterable[pa.RecordBatch], tree: int, level: int) -> Iterator[pa.RecordBatch]:
        cells = 2**level * self.dim * BINS
        sums = np.zeros((self.fits, 2, cells))
        for row in (r for b in batches for r in b.to_pylist()):
            bins, used, y, w = unpack(row, self.fits, self.dim)
            for j in range(self.fits):
                mine = np.flatnonzero(used[:, j])
                x, sign = bins[mine, j], y[mine]
                slope = 4 * sign / (1 + np.exp(2 * sign * self.margin(x, j, tree))) if tree else sign
                cell = ((self._node(x, j, tree, level)[:, None] * self.dim + np.arange(self.dim)) * BINS + x).ravel()
                sums[j, 0] += np.bincount(cell, np.repeat(w[mine], self.dim), cells)
                sums[j, 1] += np.bincount(cell, np.repeat(w[mine] * slope, self.dim), cells)
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], ["sums"])

    def fit(self, blocks: DataFrame) -> Boosting:
        for tree in range(self.iterations):
            for level in range(self.depth):
                found = blocks.mapInArrow(lambda b: self._sums(b, tree, level), "sums binary").collect()
                shape = (self.fits, 2, 2**level, self.dim, BINS)
                weight, target = np.sum([np.frombuffer(r.sums) for r in found], axis=0).reshape(shape).transpose(1, 0, 2, 3, 4).reshape(2, -1, self.dim, BINS)
                feature, cut, better = best_cuts(weight, target[..., None])
                cut = np.where(better, cut, BINS)
                at = slice(2**level - 1, 2 ** (level + 1) - 1)
                self.feature[:, tree, at], self.cut[:, tree, at] = feature.reshape(self.fits, -1), cut.reshape(self.fits, -1)
            node, left = np.arange(len(cut)), np.arange(BINS) <= cut[:, None]
            ends = [[(s[node, feature] * side).sum(1) for side in (left, ~left)] for s in (weight, target)]
            self.value[:, tree] = (np.array(ends[1]) / np.maximum(ends[0], 1e-300)).T.reshape(self.fits, -1)
        return self


def pack_fits(batches: Iterable[pa.RecordBatch], edges: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Bins of ``vec`` for each fit, with ``used`` (fits that learn from the row), ``label`` and ``weight``."""
    for b in batches:
        if b.num_rows:
            x = b["vec"].flatten().to_numpy(zero_copy_only=False).reshape(b.num_rows, -1)
            used = b["used"].flatten().to_numpy(zero_copy_only=False).astype(bool)
            bins = np.stack([to_bins(x, e) for e in edges], 1)
            cols = [bins, used, 2 * b["label"].to_numpy(zero_copy_only=False) - 1, b["weight"].to_numpy(zero_copy_only=False)]
            yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in cols], ["bins", "used", "y", "w"])


def score_fits(batches: Iterable[pa.RecordBatch], edges: np.ndarray, model: Boosting) -> Iterator[pa.RecordBatch]:
    """Replaces ``vec`` by ``p``, the probability of each row under every fit."""
    for b in batches:
        if b.num_rows:
            x = b["vec"].flatten().to_numpy(zero_copy_only=False).reshape(b.num_rows, -1)
            p = [1 / (1 + np.exp(-2 * model.margin(to_bins(x, e), j, model.iterations))) for j, e in enumerate(edges)]
            names = [n for n in b.schema.names if n != "vec"]
            yield pa.RecordBatch.from_arrays([*(b[n] for n in names), pa.array(np.stack(p, 1).tolist(), pa.list_(pa.float64()))], [*names, "p"])


def unpack(row: dict, fits: int, dim: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    return np.frombuffer(row["bins"], np.uint8).reshape(-1, fits, dim), np.frombuffer(row["used"], bool).reshape(-1, fits), np.frombuffer(row["y"]), np.frombuffer(row["w"])


# ------------------------------------------------------------------- forests


def grow(x: np.ndarray, y: np.ndarray, w: np.ndarray, classes: int, tried: int, depth: int, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
    """One tree: feature (-1 at a leaf), last left bin, left child (the right one follows it) and label shares of each node."""
    out, nodes, first = [], 1, 0
    at = np.zeros(len(x), np.int64)
    for level in range(depth + 1):
        held = np.bincount(at * classes + y, w, nodes * classes).reshape(nodes, classes)
        feature, cut, child = np.full(nodes, -1), np.zeros(nodes, np.int64), np.zeros(nodes, np.int64)
        open_ = np.flatnonzero((held > 0).sum(1) > 1) if level < depth else np.zeros(0, np.int64)
        order = np.argsort(at, kind="stable")
        x, y, w, at = x[order], y[order], w[order], at[order]
        step = max(1, SUMS_AT_ONCE // (tried * BINS * classes))
        for some in (open_[i : i + step] for i in range(0, len(open_), step)):
            place = np.full(nodes, -1)
            place[some] = np.arange(len(some))
            rows = slice(*np.searchsorted(at, [some[0], some[-1] + 1]))
            mine = np.flatnonzero(place[at[rows]] >= 0) + rows.start
            choice = np.argsort(rng.random((len(some), x.shape[1])), axis=1)[:, :tried]
            p = place[at[mine]]
            cell = ((p[:, None] * tried + np.arange(tried)) * BINS + x[mine[:, None], choice[p]]) * classes + y[mine][:, None]
            sums = np.bincount(cell.ravel(), np.repeat(w[mine], tried), len(some) * tried * BINS * classes).reshape(len(some), tried, BINS, classes)
            slot, last, better = best_cuts(sums.sum(3), sums)
            feature[some], cut[some] = np.where(better, choice[np.arange(len(some)), slot], -1), last
        split = np.flatnonzero(feature >= 0)
        child[split] = first + nodes + 2 * np.arange(len(split))
        out.append((feature, cut, child, held / np.maximum(held.sum(1, keepdims=True), 1e-300)))
        if not len(split):
            break
        left = feature[at] >= 0
        x, y, w, at = x[left], y[left], w[left], at[left]
        at = child[at] - first - nodes + (x[np.arange(len(x)), feature[at]] > cut[at])
        first, nodes = first + nodes, 2 * len(split)
    return tuple(np.concatenate(c) for c in zip(*out))


def descend(x: np.ndarray, feature: np.ndarray, cut: np.ndarray, child: np.ndarray) -> np.ndarray:
    """Node at which each row ends."""
    node, moving = np.zeros(len(x), np.int64), np.arange(len(x))
    while len(moving := moving[feature[node[moving]] >= 0]):
        n = node[moving]
        node[moving] = child[n] + (x[moving, feature[n]] > cut[n])
    return node


class Forest:
    """Votes of trees on all rows; each tree learns from its own draw, with replacement, of the training rows."""

    def __init__(self, trees: int, dim: int, classes: int, depth: int, seed: int):
        self.trees, self.dim, self.classes, self.depth, self.seed = trees, dim, classes, depth, seed
        self.tried = dim if trees == 1 else int(np.ceil(np.sqrt(dim)))
        # The large nodes at the top of each tree, and the depth of all others.
        self.top = [(np.array([-1]), np.array([0]), np.array([0])) for _ in range(trees)]
        self.levels = [np.array([0]) for _ in range(trees)]

    def _drawn(self, row: dict, tree: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x, y = np.frombuffer(row["bins"], np.uint8).reshape(-1, self.dim), np.frombuffer(row["y"], np.int64)
        learn = ~np.frombuffer(row["test"], bool)
        times = learn if self.trees == 1 else learn * np.random.default_rng([self.seed, row["block"], tree]).poisson(1.0, len(y))
        return x, y, times.astype(np.uint8)

    def _choice(self, tree: int, node: int) -> np.ndarray:
        return np.random.default_rng([self.seed, tree, node]).permutation(self.dim)[: self.tried]

    def _sums(self, batches: Iterable[pa.RecordBatch], nodes: list[tuple[int, int]]) -> Iterator[pa.RecordBatch]:
        cells = self.tried * BINS * self.classes
        sums = np.zeros((len(nodes), cells))
        for row in (r for b in batches for r in b.to_pylist()):
            for tree in {t for t, _ in nodes}:
                x, y, times = self._drawn(row, tree)
                ends = descend(x, *self.top[tree])
                for i, (t, node) in enumerate(nodes):
                    if t == tree:
                        mine = np.flatnonzero((ends == node) & (times > 0))
                        cell = (np.arange(self.tried) * BINS + x[mine][:, self._choice(t, node)]) * self.classes + y[mine][:, None]
                        sums[i] += np.bincount(cell.ravel(), np.repeat(times[mine], self.tried), cells)
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], ["sums"])

    def cut_large_nodes(self, blocks: DataFrame, rows: int) -> None:
        """Cuts nodes by passes over all rows until each holds at most ``NODE_ROWS``."""
        for start in range(0, self.trees if rows > NODE_ROWS else 0, TREES_AT_ONCE):
            large = [(t, 0) for t in range(start, min(self.trees, start + TREES_AT_ONCE))]
            while large:
                found = blocks.mapInArrow(lambda b: self._sums(b, large), "sums binary").collect()
                sums = np.sum([np.frombuffer(r.sums) for r in found], axis=0).reshape(len(large), self.tried, BINS, self.classes)
                more = []
                for (t, node), s, slot, last, better in zip(large, sums, *best_cuts(sums.sum(3), sums)):
                    level = self.levels[t][node]
                    if better and level < self.depth:
                        feature, cut, child = self.top[t]
                        feature[node], cut[node], child[node] = self._choice(t, node)[slot], last, len(feature)
                        self.top[t] = np.r_[feature, -1, -1], np.r_[cut, 0, 0], np.r_[child, 0, 0]
                        self.levels[t] = np.r_[self.levels[t], level + 1, level + 1]
                        held = s[slot, : last + 1].sum(), s[slot, last + 1 :].sum()
                        more += [(t, len(feature) + i) for i, n in enumerate(held) if n > NODE_ROWS]
                large = more

    def _send(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int32(), pa.int32(), pa.int64(), *[pa.binary()] * 4]
        for row in (r for b in batches for r in b.to_pylist()):
            for tree in range(self.trees):
                x, y, times = self._drawn(row, tree)
                ends = descend(x, *self.top[tree])
                rows = [(tree, n, row["block"], x[i].tobytes(), y[i].astype(np.int32).tobytes(), times[i].tobytes(), i.astype(np.uint32).tobytes()) for n in np.unique(ends).tolist() for i in [np.flatnonzero(ends == n)]]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["tree", "node", "block", "bins", "y", "times", "places"])

    def _vote(self, table: pa.Table) -> pa.Table:
        """Grows the tree below one node and gives the label shares of all rows that reach it."""
        table = table.sort_by("block")
        tree, node = table["tree"][0].as_py(), table["node"][0].as_py()
        x, y, times = (np.concatenate([np.frombuffer(v, k) for v in table[c].to_pylist()]) for c, k in (("bins", np.uint8), ("y", np.int32), ("times", np.uint8)))
        x, learn = x.reshape(len(y), -1), np.flatnonzero(times)
        depth = self.depth - int(self.levels[tree][node])
        *tree_, shares = grow(x[learn], y[learn].astype(np.int64), times[learn].astype(float), self.classes, self.tried, depth, np.random.default_rng([self.seed, tree, node]))
        shares = shares[descend(x, *tree_)].astype(np.float32)
        cuts = np.cumsum([len(p) // 4 for p in table["places"].to_pylist()])[:-1]
        votes = [s.tobytes() for s in np.split(shares, cuts)]
        return pa.table({"block": table["block"], "places": table["places"], "shares": pa.array(votes, pa.binary())})

    def _elect(self, block: pa.Table, votes: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        y = np.frombuffer(row["y"], np.int64)
        total = np.zeros((len(y), self.classes))
        for places, shares in zip(votes["places"].to_pylist(), votes["shares"].to_pylist()):
            total[np.frombuffer(places, np.uint32)] += np.frombuffer(shares, np.float32).reshape(-1, self.classes)
        return pa.table({"label": pa.array(y, pa.int32()), "is_test": np.frombuffer(row["test"], bool), "prediction": pa.array(total.argmax(1), pa.int32())})

    def fit_predict(self, blocks: DataFrame, rows: int) -> DataFrame:
        """``label``, ``is_test`` and ``prediction`` of every row; ``rows`` of them are for training."""
        self.cut_large_nodes(blocks, rows)
        sent = blocks.mapInArrow(self._send, "tree int, node int, block long, bins binary, y binary, times binary, places binary")
        # Growing takes far longer than the few bytes suggest, so all cores get some of the nodes.
        tasks = max(min(self.trees, 4 * blocks.sparkSession.sparkContext.defaultParallelism), self.trees * rows // (20 * NODE_ROWS))
        votes = sent.repartition(tasks, "tree", "node").groupBy("tree", "node").applyInArrow(lambda table: self._vote(table), "block long, places binary, shares binary")
        return blocks.groupBy("block").cogroup(votes.groupBy("block")).applyInArrow(lambda block, votes: self._elect(block, votes), "label int, is_test boolean, prediction int")


def pack_rows(batches: Iterable[pa.RecordBatch], edges: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Numbered blocks of the bins of ``vec``, with ``label`` and ``is_test``."""
    block = TaskContext.get().partitionId() << 32
    for b in batches:
        if b.num_rows:
            x = b["vec"].flatten().to_numpy(zero_copy_only=False).reshape(b.num_rows, -1)
            cols = [to_bins(x, edges), b["label"].to_numpy(zero_copy_only=False).astype(np.int64), b["is_test"].to_numpy(zero_copy_only=False).astype(bool)]
            yield pa.RecordBatch.from_arrays([pa.array([block]), *(pa.array([c.tobytes()], pa.binary()) for c in cols)], ["block", "bins", "y", "test"])
            block += 1
