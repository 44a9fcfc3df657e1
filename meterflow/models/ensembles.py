"""Settings of all tree ensembles, and forests grown over the whole table.

Rows carry a ``block``: their place in time, from the leading rows to the test rows. A fit for block ``b``
learns from earlier blocks only, so one set of fits gives out-of-fold predictions and test predictions alike.

Forests grow their upper levels in passes over the data: tasks add up histograms of binned features, a small shuffle
sums them and picks the cuts, and only the cuts reach the driver. Once a node holds few enough rows, these are gathered
and one task grows the rest of that branch, which also predicts the rows that fall into it; so no forest is held whole.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from itertools import batched

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 200          # bins of a feature, by quantiles of the train rows
BRANCH_ROWS = 50_000  # a forest's branch with at most so many rows is finished by one task
CHUNKS_AT_ONCE = 50  # chunks that a task holds in memory
PACKED = "chunk long, row binary, block binary, label binary, bins binary"
TRIES = 24  # random cuts that a randomised tree chooses from at every node


@dataclass(frozen=True)
class Preset:
    """How an ensemble is grown. ``merge`` bins are taken as one; ``depth`` None means fully grown."""

    name: str
    trees: int
    depth: int | None = None
    rate: float = 1.0
    loss: str = "squared"        # squared, huber or adaptive (AdaBoost.R2)
    row_share: float = 1.0
    rows_kept: int = 1           # trees that share one sample of rows
    feature_share: float = 1.0   # 0: the square root of their number
    per_level: bool = False      # draw features for every level instead of every tree
    min_rows: int = 1
    penalty: float = 0.0         # absolute penalty on leaf values
    merge: int = 5
    bootstrap: bool = False
    random_cuts: bool = False
    seed: int = 42


PRESETS = {p.name: p for p in [
    Preset("boosted_robust", 3000, 4, 0.03, "huber", feature_share=0.0, per_level=True, min_rows=20, seed=42),
    Preset("boosted_shallow", 5000, 2, 0.005, row_share=0.75, rows_kept=5, feature_share=0.2, merge=1, seed=7),
    Preset("boosted_subsampled", 4060, 4, 0.01, row_share=0.7, feature_share=0.7, penalty=5e-5, seed=27),
    Preset("adaboost", 50, 3, loss="adaptive"),
    Preset("random_trees", 100, merge=1, random_cuts=True),
    Preset("bagged_trees", 10, bootstrap=True),
]}


def sized(names: list[str], trees: dict[str, int] | None = None) -> list[Preset]:
    """The named presets, with other numbers of trees where given.

    Short boosted ensembles learn faster than their preset's rate, or they would stay close to the mean label.
    """
    found = [replace(PRESETS[n], trees=(trees or {}).get(n, PRESETS[n].trees)) for n in names]
    return [replace(p, rate=max(p.rate, min(0.3, 3 / p.trees))) if p.loss != "adaptive" else p for p in found]


@dataclass
class Tree:
    """Nodes as arrays; an inner node's children are ``child`` (bin <= cut) and ``child + 1``."""

    feature: np.ndarray = field(default_factory=lambda: np.array([-1]))
    cut: np.ndarray = field(default_factory=lambda: np.array([0]))
    child: np.ndarray = field(default_factory=lambda: np.array([0]))
    value: np.ndarray = field(default_factory=lambda: np.array([0.0]))

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        node, rows = np.zeros(len(bins), dtype=np.int64), np.arange(len(bins))
        while True:
            inner = self.feature[node] >= 0
            if not inner.any():
                return node
            right = bins[rows, self.feature[node]] > self.cut[node]
            node = np.where(inner, self.child[node] + right, node)

    def split(self, node: int, feature: int, cut: int, values: tuple[float, float]) -> list[int]:
        first = len(self.feature)
        self.feature, self.cut = np.append(self.feature, [-1, -1]), np.append(self.cut, [0, 0])
        self.child, self.value = np.append(self.child, [0, 0]), np.append(self.value, values)
        self.feature[node], self.cut[node], self.child[node] = feature, cut, first
        return [first, first + 1]


@dataclass
class Fit:
    """One tree of a forest, learned from the blocks ``first <= block < before``."""

    preset: Preset
    before: int
    first: int
    number: int = 0
    tree: Tree = field(default_factory=Tree)
    open: list = field(default_factory=lambda: [0])   # nodes to split in the next pass


def bin_edges(table: DataFrame) -> np.ndarray:
    """Quantiles of every feature over the train rows: (features x BINS - 1) numbers."""
    shares = [i / BINS for i in range(1, BINS)]
    values = table.where(F.col("split") == "train").select(F.posexplode("x").alias("feature", "value"))
    found = values.groupBy("feature").agg(F.percentile_approx("value", shares, 2000).alias("edges")).orderBy("feature")
    return np.array([row["edges"] for row in found.collect()])


def binned(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.column_stack([np.searchsorted(e, x[:, i], side="left") for i, e in enumerate(edges)]).astype(np.uint8)


def packed(table: DataFrame, edges: np.ndarray) -> DataFrame:
    """Rows packed by Arrow batch, written once, so that every later pass sees the same chunks."""

    def pack(batches):
        part = TaskContext.get().partitionId() << 32
        for number, rows in enumerate(batches):
            if len(rows):
                yield pd.DataFrame({
                    "chunk": [part + number], "row": [rows["row"].to_numpy(np.int64).tobytes()],
                    "block": [rows["block"].to_numpy(np.int64).tobytes()],
                    "label": [rows["label_kw"].to_numpy(float).tobytes()],
                    "bins": [binned(np.vstack(rows["x"].to_numpy()), edges).tobytes()]})

    spread = table.select("row", "block", "label_kw", "x").repartition(_tasks(table), "row")
    return spread.mapInPandas(pack, PACKED).checkpoint()


def _tasks(table: DataFrame) -> int:
    """Tasks of a pass. Passes are many and short, so all cores should share each."""
    return table.sparkSession.sparkContext.defaultParallelism


def _unpacked(chunk):
    label = np.frombuffer(chunk.label)
    bins = np.frombuffer(chunk.bins, np.uint8).reshape(len(label), -1)
    return np.frombuffer(chunk.block, np.int64), label, bins


def _row_weights(fit: Fit, count: int, chunk: int) -> np.ndarray:
    """How often each of a chunk's rows is in the tree's sample."""
    if not fit.preset.bootstrap:
        return np.ones(count)
    return np.random.default_rng([fit.preset.seed, fit.number, chunk]).poisson(1.0, count).astype(float)


def histogram(bins, node, nodes, weight, target, merge) -> np.ndarray:
    """Sums of weight and weight x target by node, feature and bin."""
    features, width = bins.shape[1], BINS // merge
    cell = ((node[:, None] * features + np.arange(features)) * width + bins // np.uint8(merge)).ravel()
    size = nodes * features * width
    sums = [np.bincount(cell, np.repeat(v, features), size) for v in (weight, weight * target)]
    return np.stack(sums).reshape(2, nodes, features, width)


def best_cuts(sums: np.ndarray, preset: Preset, seed: list[int]):
    """Per node: feature (-1: none), cut, mean target of the node and of both sides, and weights of both sides."""
    weight, target = sums.cumsum(-1)
    all_weight, all_target = weight[:, :1, -1:], target[:, :1, -1:]
    right, right_target = all_weight - weight, all_target - target
    least = np.maximum(preset.min_rows - 0.5 if preset.loss != "adaptive" else 0.0, 1e-9 * all_weight)
    valid = (weight > least) & (right > least)
    if preset.random_cuts:  # one cut for each of TRIES features, drawn with replacement
        rng = np.random.default_rng(seed)
        draw = np.where(valid, rng.random(valid.shape), -1.0)
        valid &= draw == draw.max(-1, keepdims=True)
        drawn = np.zeros(valid.shape[:2], bool)
        drawn[np.arange(len(drawn))[:, None], rng.integers(valid.shape[1], size=(len(drawn), TRIES))] = True
        valid &= drawn[:, :, None] | ~(valid.any(-1) & drawn).any(-1)[:, None, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(valid, target**2 / weight + right_target**2 / right - all_target**2 / all_weight, -np.inf)
        flat = gain.reshape(len(gain), -1)
        best = flat.argmax(1)
        scale = np.maximum(np.abs(all_target[:, 0, 0]) ** 2 / all_weight[:, 0, 0], 1e-12)
        found = flat[np.arange(len(best)), best] > 1e-12 * scale
        feature, cut = np.divmod(best, gain.shape[2])
        at = (np.arange(len(best)), feature, cut)

        def mean(total, count):
            return np.nan_to_num(np.sign(total) * np.maximum(np.abs(total) - preset.penalty, 0) / count)

        values = [mean(all_target[:, 0, 0], all_weight[:, 0, 0]), mean(target[at], weight[at]),
                  mean(right_target[at], right[at])]
    return np.where(found, feature, -1), (cut + 1) * preset.merge - 1, *values, weight[at], right[at]


def _one_level(chunks: DataFrame, fits: list[Fit]) -> None:
    """One pass: the open nodes of every tree are split.

    A task holds the histograms of one tree at a time, and each node's are summed on their own.
    """

    def sums(batches):
        for some in batched((c for b in batches for c in b.itertuples()), CHUNKS_AT_ONCE):
            held = [(chunk.chunk, *_unpacked(chunk)) for chunk in some]
            for i, fit in enumerate(fits):
                if not fit.open:
                    continue
                place, total = np.full(len(fit.tree.feature), -1), None
                place[fit.open] = np.arange(len(fit.open))
                for number, block, label, bins in held:
                    use = np.flatnonzero((block >= fit.first) & (block < fit.before))
                    if not len(use):
                        continue
                    y, b, weight = label[use], bins[use], _row_weights(fit, len(use), number)
                    leaf = fit.tree.leaves(b)
                    kept = (place[leaf] >= 0) & (weight > 0)
                    part = histogram(b[kept], place[leaf[kept]], len(fit.open), weight[kept], y[kept], fit.preset.merge)
                    total = part if total is None else total + part
                if total is not None:
                    yield pd.DataFrame({"fit": i, "node": fit.open, "sums": [total[:, k].tobytes() for k in range(len(fit.open))]})

    def choose(key, rows):
        fit = fits[key[0]]
        total = sum(np.frombuffer(s) for s in rows["sums"]).reshape(2, 1, -1, BINS // fit.preset.merge)
        found = best_cuts(total, fit.preset, [fit.preset.seed, fit.number, int(key[1])])
        return pd.DataFrame({"fit": [key[0]], "node": [key[1]], "found": [[float(f[0]) for f in found]]})

    partial = chunks.mapInPandas(sums, "fit int, node int, sums binary").repartition(4 * _tasks(chunks), "fit", "node")
    found: dict[int, list] = {}
    for i, node, cut in partial.groupBy("fit", "node").applyInPandas(choose, "fit int, node int, found array<double>").collect():
        found.setdefault(i, []).append((node, *cut))
    for i, fit in enumerate(fits):
        _grow(fit, sorted(found.get(i, [])))


def _grow(fit: Fit, found: list[tuple]) -> None:
    """Split the nodes; only children with many rows stay open, as single tasks finish the others."""
    fit.open = []
    for node, feature, cut, value, low, high, left, right in found:
        if node == 0:
            fit.tree.value[0] = value
        if feature >= 0:
            children = fit.tree.split(node, int(feature), int(cut), (low, high))
            fit.open += [child for child, rows in zip(children, (left, right)) if rows > BRANCH_ROWS]


BRANCHES = "fit int, node int, feature binary, cut binary, child binary, value binary"


def fit_forests(chunks: DataFrame, presets: list[Preset], folds: list[tuple[int, int]]) -> tuple[list[Fit], DataFrame]:
    """Trees of every preset for every (first, before) range of blocks: their upper levels, and a table of the branches below."""
    fits = [Fit(p, before, first, number=n) for p in presets for first, before in folds for n in range(p.trees)]
    while any(f.open for f in fits):
        _one_level(chunks, fits)

    def deal(batches):
        for chunk in (c for b in batches for c in b.itertuples()):
            block, label, bins = _unpacked(chunk)
            for i, fit in enumerate(fits):
                known = np.flatnonzero((block >= fit.first) & (block < fit.before))
                weight = _row_weights(fit, len(known), chunk.chunk)
                known, weight = known[weight > 0], weight[weight > 0]
                leaf = fit.tree.leaves(bins[known])
                parts = [(n, leaf == n) for n in np.unique(leaf)]
                if parts:
                    yield pd.DataFrame([{"fit": i, "node": n, "weight": weight[at].tobytes(), "label": label[known[at]].tobytes(),
                                         "bins": bins[known[at]].tobytes()} for n, at in parts])

    def finish(key, parts):
        fit = fits[key[0]]
        weight, label = np.frombuffer(b"".join(parts["weight"])), np.frombuffer(b"".join(parts["label"]))
        bins = np.frombuffer(b"".join(parts["bins"]), np.uint8).reshape(len(label), -1)
        tree = grow_branch(bins, label, weight, fit.tree.value[key[1]], fit.preset, [fit.number, int(key[1])])
        return pd.DataFrame([{"fit": key[0], "node": key[1]} | {n: getattr(tree, n).tobytes() for n in TREE}])

    dealt = chunks.mapInPandas(deal, "fit int, node int, weight binary, label binary, bins binary")
    return fits, dealt.repartition(4 * _tasks(chunks), "fit", "node").groupBy("fit", "node").applyInPandas(finish, BRANCHES)


def forest_values(fits: list[Fit], branches: DataFrame, chunks: DataFrame, last: int | None = None) -> DataFrame:
    """Forest predictions (row, name, predicted_kw): of each row by the fits that end before its block, or of all by those before ``last``."""

    def route(batches):
        for chunk in (c for b in batches for c in b.itertuples()):
            block, _, bins = _unpacked(chunk)
            row = np.frombuffer(chunk.row, np.int64)
            for i, fit in enumerate(fits):
                wanted = np.arange(len(row)) if fit.before == last else np.flatnonzero(block == fit.before) if last is None else []
                leaf = fit.tree.leaves(bins[wanted]) if len(wanted) else np.zeros(0)
                parts = [(n, wanted[leaf == n]) for n in np.unique(leaf)]
                if parts:
                    yield pd.DataFrame([{"fit": i, "node": n, "row": row[at].tobytes(), "bins": bins[at].tobytes()} for n, at in parts])

    def follow(key, parts, branch):
        row, fit = np.frombuffer(b"".join(parts["row"]), np.int64), fits[key[0]]
        value = np.full(len(row), fit.tree.value[key[1]] if len(row) else 0.0)
        if len(branch) and len(row):
            tree = Tree(*[np.frombuffer(branch[n].iloc[0], kind) for n, kind in TREE.items()])
            value = tree.value[tree.leaves(np.frombuffer(b"".join(parts["bins"]), np.uint8).reshape(len(row), -1))]
        return pd.DataFrame({"row": row, "name": np.full(len(row), fit.preset.name, object), "value": value})

    routed = chunks.mapInPandas(route, "fit int, node int, row binary, bins binary")
    found = routed.groupBy("fit", "node").cogroup(branches.groupBy("fit", "node")).applyInPandas(follow, "row long, name string, value double")
    return found.groupBy("row", "name").agg(F.avg("value").alias("predicted_kw"))


TREE = {"feature": np.int64, "cut": np.int64, "child": np.int64, "value": np.float64}


def grow_branch(bins, label, weight, value, preset: Preset, seed: list[int]) -> Tree:
    """Grow a branch until its leaves are pure. All rows have a weight above 0."""
    rng = np.random.default_rng([preset.seed, *seed])
    feature, cut, child, values = (np.array([v]) for v in (-1, 0, 0, float(value)))
    rows, node, name, size = np.arange(len(label)), np.zeros(len(label), np.int64), np.zeros(1, np.int64), 1  # name: number of each open node
    while len(rows):
        # Go on with nodes whose rows differ in label, numbered anew.
        low, high = np.full(len(name), np.inf), np.full(len(name), -np.inf)
        np.minimum.at(low, node, label[rows])
        np.maximum.at(high, node, label[rows])
        mixed = low < high
        rows, node, name = rows[mixed[node]], (np.cumsum(mixed) - 1)[node[mixed[node]]], name[mixed]
        if not len(rows):
            break
        order = np.argsort(node, kind="stable")
        rows, node = rows[order], node[order]
        cuts = _drawn_cuts if preset.random_cuts else _exact_cuts
        found, at, final = cuts(bins[rows], node, label[rows], weight[rows], rng, preset)
        split = found >= 0
        first = size + 2 * (np.cumsum(split) - 1)
        feature[name[split]], cut[name[split]], child[name[split]] = found[split], at[split], first[split]
        size += 2 * split.sum()
        right = split[node] & (bins[rows, found[node]] > at[node])
        following = np.stack([np.where(split, first, name), first + 1], 1).ravel()
        node = 2 * node + right
        total = np.bincount(node, weight[rows], len(following))
        mean = np.bincount(node, weight[rows] * label[rows], len(following)) / np.maximum(total, 1e-300)
        grown = np.repeat(split, 2)
        feature, cut, child = (np.append(v, np.full(2 * split.sum(), new)) for v, new in ((feature, -1), (cut, 0), (child, 0)))
        values = np.append(values, mean[grown])
        keep = ~final[node // 2]
        rows, node, name = rows[keep], node[keep], following
    return Tree(feature, cut, child, values)


def _drawn_cuts(bins, node, label, weight, rng, preset):
    """The best of TRIES random cuts per node, each of a random feature between the lowest and highest bin of the node's learned rows."""
    learned = np.flatnonzero(weight > 0)
    at = node[learned]
    count = np.bincount(at, weight[learned])
    start = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    best, feature, cut = np.full(len(count), -np.inf), np.full(len(count), -1), np.zeros(len(count), dtype=np.int64)
    total = np.bincount(at, weight[learned] * label[learned])
    for _ in range(TRIES):
        f = rng.integers(bins.shape[1], size=len(count))
        value = bins[learned, f[at]].astype(np.int64)
        low, high = np.minimum.reduceat(value, start), np.maximum.reduceat(value, start)
        middle = low + (rng.random(len(count)) * (high - low)).astype(np.int64)
        left = weight[learned] * (value <= middle[at])
        n, s = np.bincount(at, left), np.bincount(at, left * label[learned])
        with np.errstate(invalid="ignore", divide="ignore"):
            gain = np.where(low != high, s**2 / n + (total - s) ** 2 / (count - n), -np.inf)
        better = gain > best
        best, feature, cut = np.where(better, gain, best), np.where(better, f, feature), np.where(better, middle, cut)
    # A node without a cut draws again, unless its rows are alike in every feature.
    first = bins[learned[start]]
    alike = np.ones(len(count), dtype=bool)
    np.logical_and.at(alike, at, (bins[learned] == first[at]).all(axis=1))
    return feature, cut, alike


def _exact_cuts(bins, node, label, weight, rng, preset, nodes_at_once: int = 256):
    """The best cut per node over all features and bins."""
    count = node.max() + 1
    feature, cut = np.full(count, -1), np.zeros(count, dtype=np.int64)
    for first in range(0, count, nodes_at_once):
        rows = slice(*np.searchsorted(node, [first, first + nodes_at_once]))
        some = min(nodes_at_once, count - first)
        sums = histogram(bins[rows], node[rows] - first, some, weight[rows], label[rows], preset.merge)
        found = best_cuts(sums, preset, [0])
        feature[first:first + some], cut[first:first + some] = found[0], found[1]
    return feature, cut, feature < 0
