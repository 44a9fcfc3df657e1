"""Linear models from per-block Gram matrices: ridge, lasso, elastic net and random-feature kernel.

Objectives follow the usual textbook forms:

* ridge: ``||y - b - Xw||^2 + alpha*||w||^2``
* elastic net (lasso when ``r = 1``): ``||y - b - Xw||^2/(2n) + alpha*r*||w||_1 + alpha*(1-r)/2*||w||^2``

with a free intercept. The data pass is one ``mapInPandas`` that adds up ``Z'Z`` for ``Z = [1, X, y]``
per validation block; fold training sets are unions of blocks, so their Gram matrices are sums.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

LEADING = -1  # block of the leading train rows that no fold tests
TEST = -2     # block of the test rows

_GRAM = StructType([StructField("block", IntegerType()), StructField("cell", LongType()),
                    StructField("value", DoubleType())])


def _blocks(table: DataFrame) -> DataFrame:
    return table.withColumn(
        "block", F.when(F.col("split") == "test", F.lit(TEST)).otherwise(F.coalesce("test_fold", F.lit(LEADING)))
    )


def gram_by_block(table: DataFrame, transform=None, weigh=None) -> dict[int, np.ndarray]:
    """``Z'Z`` per block with ``Z = [1, f(x), y]``; partial sums per partition, summed by Spark.

    ``transform`` maps the (rows x 72) feature matrix to the model's design (default: identity). ``weigh`` maps
    design, labels and block to row weights and new labels (default: all 1, labels as they are).
    Only block x (d+2)^2 numbers leave the executors.
    """

    def partial(batches):
        acc: dict[int, np.ndarray] = {}
        for pdf in batches:
            for block, part in pdf.groupby("block"):
                x = np.vstack(part["x"].to_numpy()).astype(float)
                if transform is not None:
                    x = transform(x)
                y = part["label_kw"].to_numpy(dtype=float)
                weights, y = weigh(x, y, int(block)) if weigh is not None else (np.ones(len(y)), y)
                z = np.hstack([np.ones((x.shape[0], 1)), x, y[:, None]])
                g = z.T @ (z * weights[:, None])
                acc[int(block)] = acc.get(int(block), 0) + g
        for block, g in acc.items():
            flat = g.ravel()
            yield pd.DataFrame({"block": block, "cell": np.arange(flat.size), "value": flat})

    cells = _blocks(table).select("block", "x", "label_kw").mapInPandas(partial, _GRAM)
    summed = cells.groupBy("block", "cell").agg(F.sum("value").alias("value")).orderBy("block", "cell").toArrow()
    blocks, values = summed["block"].to_numpy(), summed["value"].to_numpy()
    grams = {int(b): values[blocks == b] for b in np.unique(blocks)}
    return {b: g.reshape(int(round(np.sqrt(g.size))), -1) for b, g in grams.items()}


@dataclass
class LinearFit:
    intercept: float
    weights: np.ndarray


def _moments(g: np.ndarray):
    n = g[0, 0]
    sx, sy = g[0, 1:-1], g[0, -1]
    xx, xy, yy = g[1:-1, 1:-1], g[1:-1, -1], g[-1, -1]
    mx, my = sx / n, sy / n
    cxx = xx - n * np.outer(mx, mx)
    cxy = xy - n * mx * my
    return n, mx, my, cxx, cxy, yy


def fit_ridge(g: np.ndarray, alpha: float) -> LinearFit:
    n, mx, my, cxx, cxy, _ = _moments(g)
    w = np.linalg.solve(cxx + alpha * np.eye(cxx.shape[0]), cxy)
    return LinearFit(float(my - mx @ w), w)


def fit_elastic_net(g: np.ndarray, alpha: float, l1_ratio: float, start: np.ndarray | None = None,
                    tol: float = 1e-9) -> LinearFit:
    """Exact minimum by feature-sign search (Lee et al., 2007) on the centred Gram matrix.

    With the signs of the non-zero weights fixed the problem is a linear system. Its solution is approached up
    to the best point where a sign changes; a zero weight joins when its gradient exceeds the penalty.
    """
    n, mx, my, cxx, cxy, _ = _moments(g)
    l1, l2 = n * alpha * l1_ratio, n * alpha * (1 - l1_ratio)
    scale = max(np.abs(cxy).max(), 1e-12)
    q = cxx + (l2 + 1e-10 * max(np.diag(cxx).max(), 1e-12)) * np.eye(len(cxy))
    w = np.zeros(len(cxy)) if start is None else start.copy()
    signs = np.sign(w)
    for _ in range(50 * len(w)):
        gradient = q @ w - cxy
        if np.all(np.abs(gradient + l1 * signs)[signs != 0] <= tol * scale):
            excess = np.where(signs == 0, np.abs(gradient) - l1, -np.inf)
            j = int(excess.argmax())
            if excess[j] <= tol * scale:
                break
            signs[j] = -np.sign(gradient[j])
        active = np.flatnonzero(signs)
        qa, ca, old = q[np.ix_(active, active)], cxy[active], w[active]
        new = np.linalg.solve(qa, ca - l1 * signs[active])
        crossing = np.flatnonzero(old * new < 0)
        share = np.append(old[crossing] / (old[crossing] - new[crossing]), 1.0)
        points = old + share[:, None] * (new - old)
        points[np.arange(len(crossing)), crossing] = 0.0
        cost = ((points @ qa) * points).sum(1) / 2 - points @ ca + l1 * np.abs(points).sum(1)
        w[active] = points[cost.argmin()]
        signs = np.sign(w)
    return LinearFit(float(my - mx @ w), w)


def sse(g: np.ndarray, fit: LinearFit) -> tuple[float, float]:
    """Sum of squared errors and row count of ``fit`` on the rows summarised by ``g``."""
    n = g[0, 0]
    sx, sy = g[0, 1:-1], g[0, -1]
    xx, xy, yy = g[1:-1, 1:-1], g[1:-1, -1], g[-1, -1]
    b, w = fit.intercept, fit.weights
    total = yy - 2 * b * sy - 2 * w @ xy + n * b * b + 2 * b * (w @ sx) + w @ xx @ w
    return float(total), float(n)


def fold_grams(grams: dict[int, np.ndarray], k: int = 10) -> list[tuple[np.ndarray, np.ndarray]]:
    """(train Gram, test Gram) of each expanding fold: fold j trains on the leading rows and blocks < j."""
    dim = next(iter(grams.values())).shape
    zero = np.zeros(dim)
    out = []
    train = grams.get(LEADING, zero).copy()
    for j in range(k):
        test = grams.get(j, zero)
        if test[0, 0] > 0 and train[0, 0] > 0:
            out.append((train.copy(), test))
        train = train + test
    return out


def all_train(grams: dict[int, np.ndarray]) -> np.ndarray:
    return sum(g for b, g in grams.items() if b != TEST)


def shuffled_fold_grams(grams: dict[int, np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """(train Gram, test Gram) of each block against all others; test rows take no part."""
    total = all_train(grams)
    return [(total - g, g) for b, g in sorted(grams.items()) if b != TEST and g[0, 0] < total[0, 0]]


def select_and_fit(grams: dict[int, np.ndarray], candidates: list, fit_fn, warm: bool = False, folds=None):
    """The candidate with the lowest mean squared error over the folds, refitted on all train rows.

    With ``warm`` each fold's fits start from its previous candidate's solution (a warm-started path).
    """
    folds = fold_grams(grams) if folds is None else folds
    best, best_mse = None, np.inf
    last = [None] * len(folds)
    for cand in candidates:
        errs = []
        for i, (train, test) in enumerate(folds):
            fit = fit_fn(train, cand, last[i]) if warm else fit_fn(train, cand)
            if warm:
                last[i] = fit.weights
            s, n = sse(test, fit)
            errs.append(s / n)
        mse = float(np.mean(errs)) if errs else np.inf
        if mse < best_mse - 1e-15:
            best, best_mse = cand, mse
    if best is None:
        best = candidates[0]
    final = fit_fn(all_train(grams), best, None) if warm else fit_fn(all_train(grams), best)
    return final, best, best_mse


RIDGE_ALPHAS = [round(14.5 + 0.1 * i, 1) for i in range(11)]
LASSO_ALPHAS = [5e-5] + [1e-4 * i for i in range(1, 9)]
ENET_ALPHAS = [1e-4 * i for i in range(1, 8)]
ENET_RATIOS = [0.8, 0.85, 0.9, 0.95, 0.99, 1.0]


def ridge(grams):
    return select_and_fit(grams, RIDGE_ALPHAS, fit_ridge)


def lasso(grams):
    return select_and_fit(grams, LASSO_ALPHAS, lambda g, a, w0: fit_elastic_net(g, a, 1.0, start=w0), warm=True)


def elastic_net(grams, folds=None):
    grid = [(a, r) for r in ENET_RATIOS for a in ENET_ALPHAS]
    return select_and_fit(grams, grid, lambda g, c, w0: fit_elastic_net(g, c[0], c[1], start=w0), warm=True, folds=folds)


class RandomFeatures:
    """Random Fourier features of the RBF kernel ``exp(-gamma*||u - v||^2)`` (Rahimi and Recht, 2007)."""

    def __init__(self, dim_in: int, n_features: int = 200, gamma: float = 0.0004, seed: int = 42):
        rng = np.random.default_rng(seed)
        self.omega = rng.normal(0.0, np.sqrt(2 * gamma), size=(dim_in, n_features))
        self.phase = rng.uniform(0, 2 * np.pi, size=n_features)
        self.norm = np.sqrt(2.0 / n_features)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return self.norm * np.cos(x @ self.omega + self.phase)


def kernel(table: DataFrame, befores: list[int], c: float = 20.0, band: float = 0.008, n_features: int = 200,
           seed: int = 42, passes: int = 12):
    """Kernel regression on random features: ``||w||^2/2 + c * sum(max(0, |error| - band))``.

    One fit for each of ``befores``, learned from the rows with a smaller ``block``; a pass serves all fits.
    Solved by reweighted least squares: in each pass a row outside the band pulls towards the band's edge with
    weight ``c / distance``, and rows inside it do not count. Only Gram matrices leave the executors.
    """
    rff = RandomFeatures(len(table.select("x").first()["x"]), n_features, seed=seed)
    copies = F.explode(F.filter(F.array(*[F.lit(b) for b in befores]), lambda b: b > F.col("block")))
    rows = table.select("x", "label_kw", F.lit("train").alias("split"), copies.alias("test_fold"))
    fits = {b: fit_ridge(g, 1.0 / (2.0 * c)) for b, g in gram_by_block(rows, rff).items()}
    for _ in range(passes):

        def pull(design: np.ndarray, y: np.ndarray, block: int, fits=dict(fits)) -> tuple[np.ndarray, np.ndarray]:
            error = y - fits[block].intercept - design @ fits[block].weights
            outside = np.abs(error) - band
            return np.where(outside > 0, c / np.maximum(outside, band), 0.0), y - band * np.sign(error)

        for b, gram in gram_by_block(rows, rff, pull).items():
            if gram[0, 0] > 0:  # else every row lies within the band
                fits[b] = fit_ridge(gram, 1.0)
    return fits, rff


def linear_values(fits: dict[tuple[str, int], LinearFit], rff: RandomFeatures | None, fold, x):
    """Each model's prediction (map by name) from its fit for the row's ``fold``."""

    @pandas_udf("map<string,double>")
    def values(fold: pd.Series, x: pd.Series) -> pd.Series:
        plain, at = np.vstack(x.to_numpy()).astype(float), fold.to_numpy()
        out = [{} for _ in at]
        for (name, before), fit in fits.items():
            rows = np.flatnonzero(at == before)
            if len(rows):
                design = rff(plain[rows]) if name == "kernel" else plain[rows]
                for i, value in zip(rows, fit.intercept + design @ fit.weights):
                    out[i][name] = float(value)
        return pd.Series(out)

    return values(fold, x)


def linear_value(x: str, weights: Column, intercept: Column) -> Column:
    """``b + w . x`` as a JVM expression over the feature array."""
    return intercept + F.aggregate(F.zip_with(x, weights, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
