"""Gradient-boosted trees for a 0/1 label, grown from histograms, many models in the same passes.

A pass over the rows sums gradients by node, feature and bin for every model that is growing a tree.  The sums
are dealt out by node, each node's best split is found where its sums meet, and the Spark driver receives these
splits only.  Folds, trials and rounds of a search therefore share their Spark jobs.  Gradients are rounded to whole multiples of ``1 / UNIT``, so the sums,
and with them the trees, don't depend on partitioning or order.

Trees grow best leaf first, up to the limits on leaves and depth.  The children of all leaves that could still
be split are weighed in the same pass, before it is known which of them come first.  Large nodes take a pass for each
level; the rows of a node with at most ``NODE_ROWS`` of them meet in one task, which grows all that may stand below it
(as in PLANET, Panda et al. 2009).  A training set with no more rows than that meets in one task only once, and all trees of
a model over it are grown there, while other tasks grow the other models.
"""

from __future__ import annotations

import heapq
import math
import pickle
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskroll.session import shared_dir, ship_package

BINS = 32
LEAST_ROWS = 20  # of a leaf
LEAST_HESSIAN = 1e-3
LEAST_GAIN = 1e-9
UNIT = 2.0 ** 20
NODE_ROWS = 200_000  # of a node that one task divides further
ROWS_PER_TASK = 5_000, 200_000  # at least, where cores are free, and at most
TREES_PER_CHECKPOINT = 25


@dataclass
class TreeParams:
    """Boosted-tree settings; ``max_depth`` -1 sets no limit on the depth."""

    n_estimators: int = 100
    learning_rate: float = 0.1
    num_leaves: int = 31
    max_depth: int = -1
    subsample: float = 1.0
    class_weight: str = "none"
    reg_alpha: float = 0.0
    reg_lambda: float = 0.0
    seed: int = 1


@dataclass
class Tree:
    """Nodes as arrays; a row goes left where its feature is at most the threshold.  Leaves have no children (-1)."""

    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    weight: float

    def depth(self) -> int:
        def d(i):
            return 0 if self.left[i] < 0 else 1 + max(d(self.left[i]), d(self.right[i]))
        return d(0)

    def leaf(self, X: np.ndarray) -> np.ndarray:
        node = np.zeros(len(X), dtype=np.int64)
        rows = np.arange(len(X))
        while (inner := self.left[node] >= 0).any():
            below = np.where(X[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
            node = np.where(inner, below, node)
        return node

    def predict(self, X: np.ndarray) -> np.ndarray:
        return self.value[self.leaf(X)]

    def expected(self) -> float:
        leaves = self.left < 0
        return float((self.value[leaves] * self.cover[leaves]).sum() / self.cover[0])


@dataclass
class Forest:
    """A fitted model: log-odds are ``base`` plus the weighted values of the trees."""

    base: float
    trees: list[Tree]

    def probability(self, X: np.ndarray) -> np.ndarray:
        margin = np.full(len(X), self.base)
        for t in self.trees:
            margin += t.weight * t.predict(X)
        return 1 / (1 + np.exp(-margin))


@dataclass
class _Block:
    """Some rows of one training set: bins (features x rows), labels, row hashes, and log-odds by model."""

    rows: int
    bins: np.ndarray
    y: np.ndarray
    hashes: np.ndarray
    margins: dict[int, np.ndarray]


@dataclass
class _Model:
    rows: int
    params: TreeParams
    base: float
    weights: tuple[float, float]  # of label 0 and 1


def _soft(params: TreeParams, g):
    return np.sign(g) * np.maximum(np.abs(g) - params.reg_alpha, 0)


def _leaf_value(params: TreeParams, g, h) -> float:
    return float(-_soft(params, g) / max(h + params.reg_lambda, LEAST_HESSIAN))


def _sums(bins: np.ndarray, g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Sums of gradients, hessians and rows by feature and bin."""
    out = np.empty((3, len(bins), BINS))
    for i, b in enumerate(bins):
        places = b.astype(np.intp)  # once for all three
        for k, v in enumerate((g, h, None)):
            out[k, i] = np.bincount(places, v, BINS)
    return out


def _best_split(params: TreeParams, sums: np.ndarray) -> list:
    """Gain, feature, bin and the sums of both sides of a node's best division, and what is known of its children
    (nothing yet), from the node's whole-number sums by feature and bin."""
    def score(g, h):
        return _soft(params, g) ** 2 / np.maximum(h + params.reg_lambda, LEAST_HESSIAN)

    below = np.cumsum(sums, axis=2) / np.array([UNIT, UNIT, 1.0])[:, None, None]
    (g, h, n), (gl, hl, nl) = below[..., -1:], below
    gain = score(gl, hl) + score(g - gl, h - hl) - score(g, h)
    fits = (np.minimum(nl, n - nl) >= LEAST_ROWS) & (np.minimum(hl, h - hl) >= LEAST_HESSIAN)
    gain = np.where(fits, gain, 0)
    f, b = divmod(int(gain.argmax()), below.shape[2])
    side = below[:, f, b]
    return [float(gain[f, b]), f, b, side, below[:, f, -1] - side, None]


def _grown_below(params: TreeParams, depth: int, bins: np.ndarray, g: np.ndarray, h: np.ndarray) -> list:
    """The best split of a node at ``depth``, holding those of its descendants, best first, as far as a tree could need them."""
    sums = _sums(bins, g, h)
    top = _best_split(params, sums)
    leaves, made = [(-top[0], 0, depth, top, np.arange(len(g)), sums)], 0
    while leaves and made < params.num_leaves - 1 - depth:
        gain, _, depth_here, split, rows, sums = heapq.heappop(leaves)
        if -gain <= LEAST_GAIN:
            break
        made += 1
        if 0 < params.max_depth <= depth_here + 1:
            continue
        left = bins[split[1]][rows] <= split[2]
        sides = [rows[left], rows[~left]]
        small = int(len(sides[1]) < len(sides[0]))
        of_small = _sums(bins[:, sides[small]], g[sides[small]], h[sides[small]])
        of_side = [sums - of_small, of_small] if small else [of_small, sums - of_small]
        split[5] = [_best_split(params, x) if len(r) >= 2 * LEAST_ROWS else [0.0] for r, x in zip(sides, of_side)]
        for k in (0, 1):
            heapq.heappush(leaves, (-split[5][k][0], 2 * made + k, depth_here + 1, split[5][k], sides[k], of_side[k]))
    return top


class _Growing:
    """A tree under growth, over bins; ``open`` are the nodes to be summed in the next pass.

    Nodes are divided ahead of time, so some aren't part of the finished tree; ``splits`` are those that are.
    """

    def __init__(self, params: TreeParams):
        self.params = params
        self.left, self.right, self.feature, self.bin, self.value, self.cover, self.depth = [-1], [-1], [0], [0.0], [0.0], [0.0], [0]
        self.best: dict[int, list] = {}  # what is known of each weighed node, as from _best_split
        self.open, self.splits = [0], []

    def tree(self) -> Tree:
        """All nodes so far, with bins for thresholds."""
        return Tree(*(np.array(a) for a in (self.left, self.right, self.feature, self.bin, self.value, self.cover)),
                    self.params.learning_rate)

    def opened(self, rows: float) -> _Open:
        """The open nodes; ``rows`` is the size of the root."""
        self.cover[0] = self.cover[0] or rows
        return _Open(self.tree(), {n: self.depth[n] for n in self.open}, {n: self.cover[n] <= NODE_ROWS for n in self.open})

    def finished(self) -> Tree:
        """The tree of the chosen splits alone."""
        chosen, order = set(self.splits), [0]
        for node in order:
            order += [self.left[node], self.right[node]] if node in chosen else []
        place = {node: i for i, node in enumerate(order)}
        left, right = (np.array([place[side[n]] if n in chosen else -1 for n in order]) for side in (self.left, self.right))
        feature, cut, value, cover = (np.array([column[n] for n in order]) for column in (self.feature, self.bin, self.value, self.cover))
        return Tree(left, right, np.where(left < 0, 0, feature), np.where(left < 0, 0.0, cut), value, cover, self.params.learning_rate)

    def split(self, found: dict[int, list]) -> None:
        """Take in the best division of each open node, and open what must be known next.

        A node without an entry has no rows.
        """
        for node in self.open:
            self.best[node] = found.get(node, [0.0])
        if self.open == [0] and 0 in found:
            g, h, n = found[0][3] + found[0][4]
            self.value[0], self.cover[0] = _leaf_value(self.params, g, h), float(n)
        self._choose()

    def _divide(self, node: int) -> None:
        _, f, b, *sides, below = self.best[node]
        self.feature[node], self.bin[node] = f, float(b)
        self.left[node], self.right[node] = len(self.left), len(self.left) + 1
        for k, (g, h, n) in enumerate(sides):
            child = len(self.left)
            for column, v in ((self.left, -1), (self.right, -1), (self.feature, 0), (self.bin, 0.0),
                              (self.value, _leaf_value(self.params, g, h)), (self.cover, float(n)), (self.depth, self.depth[node] + 1)):
                column.append(v)
            if n < 2 * LEAST_ROWS or 0 < self.params.max_depth <= self.depth[child]:
                self.best[child] = [0.0]
            elif below:
                self.best[child] = below[k]

    def _choose(self) -> None:
        """Split the best leaf again and again, as far as gains are known; beyond that, guess which nodes come next."""
        self.splits, waiting = [], []
        leaves = [(-self.best[0][0], 0)]
        while leaves and len(self.splits) < self.params.num_leaves - 1:
            gain, node = heapq.heappop(leaves)
            if -gain <= LEAST_GAIN:
                break
            self.splits.append(node)
            if self.left[node] < 0:
                self._divide(node)
            children = self.left[node], self.right[node]
            if all(c in self.best for c in children):
                for c in children:
                    heapq.heappush(leaves, (-self.best[c][0], c))
            else:
                waiting.append(node)
        full = len(self.splits) == self.params.num_leaves - 1
        if full and waiting and waiting[-1] == self.splits[-1]:
            waiting.pop()  # nothing comes after the last split
        self.open = [c for n in waiting for c in (self.left[n], self.right[n]) if c not in self.best]


def _drawn(hashes: np.ndarray, number: int, params: TreeParams) -> np.ndarray:
    """Which rows take part in a tree, by row hash, tree number and seed."""
    mixed = hashes ^ np.uint64((number * 1_000_003 + params.seed) * 0x9E3779B97F4A7C15 % 2 ** 64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return (mixed >> np.uint64(11)) < np.uint64(min(1.0, params.subsample) * 2 ** 53)


def _rows_of(tree: Tree, nodes, bins: np.ndarray, rows: np.ndarray) -> dict[int, np.ndarray]:
    """Which of ``rows`` reach each of ``nodes``."""
    wanted = set(nodes)
    for parent in range(len(tree.left) - 1, -1, -1):  # children stand after their parents
        if tree.left[parent] in wanted or tree.right[parent] in wanted:
            wanted.add(parent)
    reached = {0: rows}
    for node in sorted(wanted - set(nodes)):
        here = reached.pop(node)
        left = bins[tree.feature[node]][here] <= tree.threshold[node]
        reached[tree.left[node]], reached[tree.right[node]] = here[left], here[~left]
    return {node: reached[node] for node in nodes}


@dataclass
class _Open:
    """Nodes to be weighed in a pass: their depth, and whether one task takes all their rows."""

    tree: Tree
    depth: dict[int, int]
    whole: dict[int, bool]


def _weighed(blocks, models: dict[int, _Model], growing: dict[int, _Open], number: int, parts: int):
    """What a partition knows of each model's open nodes, dealt to ``parts``: sums, or the rows of small nodes.

    Gradients and hessians are whole numbers.
    """
    dealt = [[] for _ in range(parts)]
    for block in blocks:
        for m, opened in growing.items():
            model = models[m]
            if model.rows != block.rows:
                continue
            sampled = model.params.subsample < 1
            rows = np.flatnonzero(_drawn(block.hashes, number, model.params)) if sampled else np.arange(len(block.y))
            for node, at in _rows_of(opened.tree, opened.depth, block.bins, rows).items():
                y = block.y[at]
                p = 1 / (1 + np.exp(-block.margins[m][at]))
                w = np.where(y, model.weights[1], model.weights[0])
                known = block.bins[:, at], np.rint(w * (p - y) * UNIT), np.rint(w * p * (1 - p) * UNIT)
                if len(at):
                    dealt[(m + node) % parts].append((m, node, known if opened.whole[node] else _sums(*known)))
    yield from enumerate(dealt)


def _best_splits(dealt, models: dict[int, _Model], growing: dict[int, _Open]):
    """The best split of each node of which all is known here."""
    known: dict[tuple[int, int], list] = {}
    for _, some in dealt:
        for m, node, part in some:
            known.setdefault((m, node), []).append(part)
    for (m, node), some in known.items():
        params = models[m].params
        if growing[m].whole[node]:
            yield m, node, _grown_below(params, growing[m].depth[node], *(np.concatenate(x, axis=-1) for x in zip(*some)))
        else:
            yield m, node, _best_split(params, sum(some))


def _advanced(block: _Block, models: dict[int, _Model], trees: dict[int, Tree]) -> _Block:
    """The block with the finished trees added to its log-odds."""
    margins = {}
    for m in block.margins.keys() & trees.keys():
        tree, margins[m] = trees[m], block.margins[m].copy()
        for leaf, at in _rows_of(tree, np.flatnonzero(tree.left < 0), block.bins, np.arange(len(block.y))).items():
            margins[m][at] += tree.weight * tree.value[leaf]
    return _Block(block.rows, block.bins, block.y, block.hashes, margins)


def _blocks(rows: DataFrame, inputs, edges, models: dict[int, _Model]):
    def pack(batches):
        for pdf in batches:
            for s, part in pdf.groupby("_set"):
                X = part[inputs].to_numpy(dtype=float)
                bins = np.empty(X.shape[::-1], dtype=np.uint8)
                for j, e in enumerate(edges[s]):
                    bins[j] = np.searchsorted(e, X[:, j])
                margins = {m: np.full(len(part), model.base) for m, model in models.items() if model.rows == s}
                block = _Block(int(s), bins, part["_y"].to_numpy() == 1, part["_hash"].to_numpy().astype(np.uint64), margins)
                yield pd.DataFrame({"block": [pickle.dumps(block)]})

    keyed = rows.select("_set", "_y", F.xxhash64("_y", *inputs).alias("_hash"), *inputs)
    return keyed.mapInPandas(pack, "block binary").rdd.map(lambda r: pickle.loads(r.block))


def _joined(blocks):
    """One block for all rows of a training set in a partition."""
    of_set: dict[int, list[_Block]] = {}
    for block in blocks:
        of_set.setdefault(block.rows, []).append(block)
    for s, some in of_set.items():
        yield _Block(s, np.concatenate([b.bins for b in some], axis=1), *(
            np.concatenate([getattr(b, name) for b in some]) for name in ("y", "hashes")),
            {m: np.concatenate([b.margins[m] for b in some]) for m in some[0].margins})


def _with_bounds(tree: Tree, edges: list[np.ndarray]) -> Tree:
    """The tree with the inputs' own thresholds in place of bins."""
    cut = np.array([edges[f][int(b)] if l >= 0 else 0.0 for f, b, l in zip(tree.feature, tree.threshold, tree.left)])
    left, right, feature = (a.astype(int) for a in (tree.left, tree.right, tree.feature))
    return Tree(left, right, feature, cut, tree.value.astype(float), tree.cover.astype(float), tree.weight)


def _by_model(block: _Block) -> list[tuple[int, _Block]]:
    """The block once for each model that learns from it."""
    return [(m, _Block(block.rows, block.bins, block.y, block.hashes, {m: margins})) for m, margins in block.margins.items()]


def _whole_forests(dealt, models: dict[int, _Model], sizes: dict[int, float]):
    """All trees, over bins, of each model whose training set is here."""
    of_model: dict[int, list[_Block]] = {}
    for m, block in dealt:
        of_model.setdefault(m, []).append(block)
    while of_model:
        m, some = of_model.popitem()
        state = list(_joined(some))
        for number in range(models[m].params.n_estimators):
            growing = _Growing(models[m].params)
            while growing.open:
                nodes = {m: growing.opened(sizes[m])}
                (_, known), = _weighed(state, models, nodes, number, 1)
                growing.split({node: best for _, node, best in _best_splits([(0, known)], models, nodes)})
            tree = growing.finished()
            state = [_advanced(block, models, {m: tree}) for block in state]
            yield m, tree


def grow_forests(rows: DataFrame, inputs, edges: dict[int, list[np.ndarray]], plans) -> list[Forest]:
    """Fit one forest for each (training set, settings) of ``plans``.

    ``rows`` has the training set's number ``_set``, the label ``_y`` (0 or 1) and the finite columns
    ``inputs``; a row that belongs to several sets stands there once for each.  ``edges`` has, for each set
    and input, at most BINS - 1 ascending thresholds.  A set without rows raises ValueError.
    """
    spark = rows.sparkSession
    ship_package(spark)
    shared_dir(spark)
    inputs = list(inputs)
    counts = {r["_set"]: (r["neg"], r["pos"]) for r in rows.groupBy("_set").agg(
        F.count_if(F.col("_y") != 1).alias("neg"), F.count_if(F.col("_y") == 1).alias("pos")).collect()}
    models, sizes = {}, {}
    for m, (s, params) in enumerate(plans):
        neg, pos = counts.get(s, (0, 0))
        if neg + pos == 0:
            raise ValueError(f"training set {s} has no rows")
        balanced = params.class_weight == "balanced" and neg and pos
        weights = ((neg + pos) / (2 * neg), (neg + pos) / (2 * pos)) if balanced else (1.0, 1.0)
        base = 0.0 if balanced else math.log((pos + 0.5) / (neg + 0.5))
        models[m] = _Model(s, params, base, weights)
        sizes[m] = (neg + pos) * min(1.0, params.subsample)
    forests = [Forest(models[m].base, []) for m in models]
    cores = spark.sparkContext.defaultParallelism
    small = {m: model for m, model in models.items() if sum(counts[model.rows]) <= NODE_ROWS}
    if small:
        of_small = rows.where(F.col("_set").isin(sorted({model.rows for model in small.values()})))
        dealt = _blocks(of_small, inputs, edges, small).flatMap(_by_model).partitionBy(len(small), {m: i for i, m in enumerate(small)}.get)
        for m, tree in dealt.mapPartitions(partial(_whole_forests, models=small, sizes=sizes)).collect():
            forests[m].trees.append(_with_bounds(tree, edges[models[m].rows]))
        models = {m: model for m, model in models.items() if m not in small}
        if not models:
            return forests
        rows = rows.where(F.col("_set").isin(sorted({model.rows for model in models.values()})))
    total = sum(sum(counts[s]) for s in {model.rows for model in models.values()})
    least, most = ROWS_PER_TASK
    tasks = max(min(cores, math.ceil(total / least)), math.ceil(total / most))
    state = _blocks(rows, inputs, edges, models).coalesce(tasks).mapPartitions(_joined).persist(StorageLevel.MEMORY_AND_DISK)
    number, stale = 0, None
    while going := [m for m in models if number < models[m].params.n_estimators]:
        growing = {m: _Growing(models[m].params) for m in going}
        while nodes := {m: t.opened(sizes[m]) for m, t in growing.items() if t.open}:
            parts = min(cores, tasks, sum(len(opened.depth) for opened in nodes.values()))
            known = state.mapPartitions(partial(_weighed, models=models, growing=nodes, number=number, parts=parts))
            if tasks > 1:
                known = known.partitionBy(parts, int)
            found: dict[int, dict[int, list]] = {m: {} for m in nodes}
            for m, node, best in known.mapPartitions(partial(_best_splits, models=models, growing=nodes)).collect():
                found[m][node] = best
            if stale is not None:  # the pass has stored what came of it
                stale.unpersist()
                stale = None
            for m in nodes:
                growing[m].split(found[m])
        trees = {m: t.finished() for m, t in growing.items()}
        for m, t in trees.items():
            forests[m].trees.append(_with_bounds(t, edges[models[m].rows]))
        number += 1
        stale, state = state, state.map(partial(_advanced, models=models, trees=trees)).persist(StorageLevel.MEMORY_AND_DISK)
        if number % TREES_PER_CHECKPOINT == 0:
            state.checkpoint()
    for rdd in (stale, state):
        if rdd is not None:
            rdd.unpersist()
    return forests
