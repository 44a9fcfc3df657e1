"""Boosted trees of full size, grown by single tasks on bounded shards of the rows.

Boosting takes its trees one after another, so passes over a distributed table would each add one level of one tree.
Instead, rows are dealt at random into shards of about SHARD_ROWS. One task grows a whole ensemble, thousands of trees,
on its shard, and predictions are averaged over the shards. All presets, folds and shards are fitted side by side. At most
MAX_SHARDS are used: beyond MAX_SHARDS * SHARD_ROWS rows the ensembles learn from a random sample of that size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from meterflow.models.ensembles import BINS, Preset, best_cuts, binned

SHARD_ROWS = 20_000
MAX_SHARDS = 8
TREES_AT_ONCE = 50
ROWS_AT_ONCE = 2000  # with so few rows and trees at a time, answers stay in the processor's cache


@dataclass
class Ensemble:
    """Trees as arrays (trees x nodes); node k's children are 2k + 1 (bin <= cut) and 2k + 2. ``feature`` -1: all go left."""

    preset: Preset
    before: int
    start: float
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    weight: np.ndarray

    def leaf_values(self, columns: np.ndarray, trees: slice) -> np.ndarray:
        """(trees x rows) values of the leaves that rows fall into; ``columns`` has a row for each feature.

        Every node's question is answered for all rows, as comparing whole columns of bytes is far quicker than
        looking up each row's own next node. The answers on a row's path are then picked level by level.
        """
        feature, cut = self.feature[trees], self.cut[trees]
        leaf, path = np.zeros((len(feature), columns.shape[1]), np.uint8), []
        for level in range(self.preset.depth):
            nodes = range(2**level - 1, 2 ** (level + 1) - 1)
            path.append(on_path([columns[feature[:, k]] > cut[:, k, None] for k in nodes], path))
            leaf = 2 * leaf + path[-1]
        values = self.value[trees, 2**self.preset.depth - 1 :]
        return values.ravel().take(leaf + np.arange(len(feature))[:, None] * values.shape[1])

    def predict(self, bins: np.ndarray) -> np.ndarray:
        return np.concatenate([self._predict(np.ascontiguousarray(bins[k : k + ROWS_AT_ONCE].T)) for k in range(0, len(bins), ROWS_AT_ONCE)])

    def _predict(self, columns: np.ndarray) -> np.ndarray:
        if self.preset.loss != "adaptive":
            blocks = range(0, len(self.feature), TREES_AT_ONCE)
            return self.start + sum(self.weight[k : k + TREES_AT_ONCE] @ self.leaf_values(columns, slice(k, k + TREES_AT_ONCE)) for k in blocks)
        values = self.leaf_values(columns, slice(None)).T  # AdaBoost: the weighted median of the trees
        order = values.argsort(axis=1)
        weights = self.weight[order].cumsum(axis=1)
        middle = (weights >= weights[:, -1:] / 2).argmax(axis=1)
        return np.take_along_axis(values, np.take_along_axis(order, middle[:, None], 1), 1)[:, 0]


def grow_ensemble(preset: Preset, before: int, shard: int, label: np.ndarray, bins: np.ndarray) -> Ensemble:
    """Grow all trees of a preset on one shard's rows."""
    p, count = preset, bins.shape[1]
    nodes, width = 2 ** (p.depth + 1) - 1, BINS // p.merge
    found = Ensemble(p, before, 0.0, np.full((p.trees, nodes), -1, np.int16), np.full((p.trees, nodes), 255, np.uint8),
                     np.zeros((p.trees, nodes), np.float32), np.zeros((p.trees, nodes), np.float32), np.full(p.trees, p.rate))
    adaptive = p.loss == "adaptive"
    found.start = 0.0 if adaptive else float(label.mean())
    state = np.ones(len(label)) if adaptive else np.full(len(label), found.start)  # weights or predictions so far
    columns = np.ascontiguousarray(bins.T)
    cells = columns // np.uint8(p.merge)
    drawn = None
    for tree in range(p.trees):
        if p.row_share < 1 and tree % p.rows_kept == 0:
            drawn = np.random.default_rng([p.seed, shard, tree]).random(len(label)) < p.row_share
            drawn = drawn if drawn.any() else None
        if adaptive:
            values = [state, label * state]
        else:
            target = label - state
            target = np.clip(target, -1.0, 1.0) if p.loss == "huber" else target
            packed, one, scale = packed_targets(target)
            values, target = ([packed], target) if drawn is None else ([packed * drawn], target * drawn)
        node, path, first, above = np.zeros(len(label), np.uint8), [], 0, None
        for level in range(p.depth):
            if level == 0 or p.per_level:
                features = drawn_features(p, [p.seed, shard, tree, level], count)
            if level == 0 or p.per_level or adaptive:
                sums = histograms(cells, features, values, node, 2**level, width)
            else:  # the smaller child of every node is added up; its sibling has the rest
                size = np.bincount(node, drawn, 2**level)
                small = np.arange(0, 2**level, 2) + (size[1::2] < size[::2])
                chosen = np.zeros(2**level, bool)
                chosen[small] = True
                rows = np.flatnonzero(chosen.take(node) if drawn is None else chosen.take(node) & drawn)
                part = histograms(cells, features, [values[0][rows]], node[rows] >> 1, 2 ** (level - 1), width, rows)
                sums = np.empty((1, 2**level, len(features), width))
                sums[:, small], sums[:, small ^ 1] = part, above - part
            above = sums
            if not adaptive:
                rows_in = np.rint(sums[0] / one)
                close = close_features(rows_in, (sums[0] - rows_in * one) / scale, p.min_rows, 1 / scale)
                sums = np.concatenate([rows_in[None, :, close], histograms(cells, features[close], [target], node, 2**level, width)])
            feature, cut, own, low, high, left, right = best_cuts(sums, p, [0])
            here, split = slice(first, first + 2**level), feature >= 0
            feature = feature if adaptive else np.where(split, close[feature], -1)
            found.feature[tree, here] = np.where(split, features[feature], -1)
            found.cut[tree, here] = np.where(split, cut, 255)
            found.gain[tree, here] = np.where(split, left * right / np.maximum(left + right, 1e-300) * (low - high) ** 2, 0.0)
            if level == 0:
                found.value[tree, 0] = own[0]
            own = found.value[tree, here].copy()
            first += 2**level
            found.value[tree, first : first + 2 ** (level + 1)] = np.stack([np.where(split, low, own), np.where(split, high, own)], 1).ravel()
            path.append(on_path([columns[f] > c for f, c in zip(found.feature[tree, here], found.cut[tree, here])], path))
            node = 2 * node + path[-1]
        value = found.value[tree, first:].take(node)
        if not adaptive:
            state += p.rate * value
            continue
        error = np.abs(value - label)
        worst = error.max()
        loss = state @ error / worst / state.sum() if worst else 0.0
        if not worst or loss >= 0.5:  # a perfect tree, or one no better than chance, is the last
            last = tree + 1 if not worst or tree == 0 else tree
            found.weight[tree] = 1.0 if not tree else found.weight[:tree].max()
            found.feature, found.cut, found.value, found.gain, found.weight = (
                v[:last] for v in (found.feature, found.cut, found.value, found.gain, found.weight))
            break
        found.weight[tree] = math.log((1 - loss) / max(loss, 1e-12))
        state *= np.exp(found.weight[tree] * (error / worst - 1))
    return found


def packed_targets(target: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Each row's target as a whole number, plus ``one`` for the row itself, and the numbers' ``scale``.

    A sum of them holds both the number of rows and their targets' sum, so one pass adds up both. Such sums are exact:
    they don't depend on the order of rows, and a node's sums less those of one child are those of the other. With 20,000
    rows a target is rounded to a four millionth of the largest, so the sums tell which features may have the best cut.
    """
    bits = len(target).bit_length()
    precision = 52 - 2 * bits
    scale = 2.0**precision / (np.abs(target).max() or 1.0)
    one = 2.0 ** (precision + bits + 1)
    return np.rint(target * scale) + one, one, scale


def close_features(weight: np.ndarray, target: np.ndarray, min_rows: int, step: float) -> np.ndarray:
    """Features that may hold a node's best cut if every target is rounded to ``step``, and the first, which nodes' totals are taken from."""
    weight, target = weight.cumsum(-1), target.cumsum(-1)
    all_weight, all_target = weight[:, :1, -1:], target[:, :1, -1:]
    right = all_weight - weight
    with np.errstate(divide="ignore", invalid="ignore"):
        whole = target**2 / weight + (all_target - target) ** 2 / right
        whole = np.where((weight >= min_rows) & (right >= min_rows), whole, -1.0).max(-1)
    best = whole.max(1, keepdims=True)
    margin = step * (30 * np.sqrt(np.maximum(best, 0)) + 100 * step) + 1e-9 * np.abs(best)  # rounding moves a sum by a few steps per root of its rows
    close = ((whole >= best - margin) & (best >= 0)).any(0)
    close[0] = True
    return np.flatnonzero(close)


def histograms(cells: np.ndarray, features: np.ndarray, values: list[np.ndarray], node: np.ndarray, nodes: int, width: int,
               rows: np.ndarray | None = None) -> np.ndarray:
    """Sums of each of ``values`` by node, feature and cell, over all rows or those numbered ``rows``.

    One feature is added up at a time, so that its rows stay in the processor's cache.
    """
    place, sums = node.astype(np.int64) * width, np.empty((len(values), nodes, len(features), width))
    at = np.empty_like(place)
    for k, f in enumerate(features):
        np.add(cells[f] if rows is None else cells[f].take(rows, mode="clip"), place, out=at)
        for total, value in zip(sums, values):
            total[:, k] = np.bincount(at, value, nodes * width).reshape(-1, width)
    return sums


def on_path(right: list[np.ndarray], path: list[np.ndarray]) -> np.ndarray:
    """The answers (1: right) of those nodes that rows reach, from the answers of a whole level and those on the path so far."""
    right = [r.view(np.uint8) for r in right]
    for taken in reversed(path):  # of two neighbours, the one on the row's side
        right = [low ^ ((low ^ high) & taken) for low, high in zip(right[::2], right[1::2])]
    return right[0]


def drawn_features(p: Preset, seed: list[int], count: int) -> np.ndarray:
    if p.feature_share >= 1:
        return np.arange(count)
    share = p.feature_share or count**-0.5
    return np.sort(np.random.default_rng(seed).choice(count, max(1, round(share * count)), replace=False))


def boost(table: DataFrame, edges: np.ndarray, presets: list[Preset], folds: list[tuple[int, int]]) -> list[Ensemble]:
    """Ensembles of every preset for every (first, before) range of blocks, one for each shard.

    ``table`` has row, block, label_kw and x. Ranges without rows have no ensemble.
    """
    dealt = max(1, math.ceil(table.count() / SHARD_ROWS))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row")
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "block": [rows["block"].to_numpy(np.int64).tobytes()],
                             "label": [rows["label_kw"].to_numpy(float).tobytes()], "bins": [binned(np.vstack(rows["x"].to_numpy()), edges).tobytes()]})

    def grow(batches):
        for task in (t for b in batches for t in b.itertuples()):
            preset, first, before = fits[task.fit]
            block, label = np.frombuffer(task.block, np.int64), np.frombuffer(task.label)
            known = (block >= first) & (block < before)
            if known.any():
                bins = np.frombuffer(task.bins, np.uint8).reshape(len(label), -1)
                grown = grow_ensemble(preset, before, task.shard, label[known], bins[known])
                yield pd.DataFrame([{"fit": task.fit, "start": grown.start} | {n: getattr(grown, n).tobytes() for n in ARRAYS}])

    fits = [(p, first, before) for p in presets for first, before in folds]
    rows = table.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(dealt)).cast("int")).where(F.col("shard") < MAX_SHARDS)
    packed = rows.select("shard", "row", "block", "label_kw", "x").groupBy("shard").applyInPandas(pack, "shard int, block binary, label binary, bins binary")
    tasks = packed.checkpoint().withColumn("fit", F.explode(F.array(*[F.lit(k) for k in range(len(fits))]))).orderBy(F.desc("fit"))
    grown = tasks.repartition(len(fits) * min(dealt, MAX_SHARDS)).mapInPandas(grow, "fit int, start double, " + ", ".join(f"{n} binary" for n in ARRAYS))
    # The trees are few: at most presets x folds x shards ensembles of a fixed number of nodes.
    return [unpacked(*fits[r["fit"]][::2], r.asDict()) for r in grown.collect()]


ARRAYS = {"feature": np.int16, "cut": np.uint8, "value": np.float32, "gain": np.float32, "weight": np.float64}


def unpacked(preset: Preset, before: int, row: dict) -> Ensemble:
    nodes = 2 ** (preset.depth + 1) - 1
    arrays = {n: np.frombuffer(row[n], kind) for n, kind in ARRAYS.items()}
    return Ensemble(preset, before, row["start"], **{n: a if n == "weight" else a.reshape(-1, nodes) for n, a in arrays.items()})


def boosted_values(fits: list[Ensemble], edges: np.ndarray, fold, x):
    """Column of each preset's prediction (map by name), from the fits that learned the blocks before ``fold``."""
    fits = [replace(fit, gain=fit.gain[:0]) for fit in fits]  # each Python worker holds them all

    @pandas_udf("map<string,double>")
    def values(fold: pd.Series, x: pd.Series) -> pd.Series:
        bins, at = binned(np.vstack(x.to_numpy()), edges), fold.to_numpy()
        shards: dict[tuple[int, str], list[Ensemble]] = {}
        for fit in fits:
            shards.setdefault((fit.before, fit.preset.name), []).append(fit)
        out = [{} for _ in at]
        for (before, name), some in shards.items():
            rows = np.flatnonzero(at == before)
            if len(rows):
                for i, value in zip(rows, np.mean([fit.predict(bins[rows]) for fit in some], axis=0)):
                    out[i][name] = float(value)
        return pd.Series(out)

    return values(fold, x)


def with_boosted_values(rows: DataFrame, fits: list[Ensemble], edges: np.ndarray, x, last: int | None = None) -> DataFrame:
    """Rows with ``boosted``: each preset's prediction, from the fits that end before the row's block, or of all rows by those before ``last``.

    Rows of different blocks are predicted by different tasks, so a Python worker holds the ensembles of one block only.
    """
    if last is not None:
        return rows.withColumn("boosted", boosted_values([f for f in fits if f.before == last], edges, F.lit(last), x))
    befores = sorted({f.before for f in fits})
    parts = [rows.where(F.col("block") == b).withColumn("boosted", boosted_values([f for f in fits if f.before == b], edges, F.col("block"), x)) for b in befores]
    others = rows.where(~F.col("block").isin(befores)).withColumn("boosted", F.create_map().cast("map<string,double>"))
    return reduce(DataFrame.unionByName, parts, others)


def importances(fits: list[Ensemble], width: int) -> np.ndarray:
    """Error removed by the splits on each feature, summed over trees and shards."""
    inner = [(f.feature[f.feature >= 0], f.gain[f.feature >= 0]) for f in fits]
    return sum((np.bincount(feature, gain, width) for feature, gain in inner), np.zeros(width))
