"""Tree ensembles: best single split, folds that learn from earlier rows only, and forests grown in branches."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.models import boosting
from meterflow.models import ensembles as en
from meterflow.models.fleet import FleetModels
from meterflow.session import checkpoint_root

ROWS, BLOCKS = 330, 11


@pytest.fixture(scope="module")
def values():
    rng = np.random.default_rng(5)
    x = rng.integers(0, 40, size=(ROWS, 4)).astype(float)
    return x, np.where(x[:, 2] > 17, 3.0, 0.0) + 0.05 * x[:, 0] + rng.normal(0, 0.1, ROWS)


def table(spark, x, y):
    checkpoint_root(spark)
    rows = [(i, i * BLOCKS // ROWS, float(y[i]), "train", [float(v) for v in x[i]]) for i in range(len(y))]
    return spark.createDataFrame(rows, "row long, block int, label_kw double, split string, x array<double>").checkpoint()


def boosted(rows, preset, before):
    edges = en.bin_edges(rows)
    fits = boosting.boost(rows, edges, [preset], [(0, before)])
    last = boosting.boosted_values(fits, edges, F.lit(before), F.col("x"))[preset.name]
    return np.array([r[0] for r in rows.orderBy("row").select(last).collect()])


def test_one_split_is_the_best_one(spark, values):
    x, y = values
    found = boosted(table(spark, x, y), en.Preset("single", 1, 1, merge=1), BLOCKS)
    errors = [sum(((s - s.mean()) ** 2).sum() for s in (y[f <= c], y[f > c])) for f in x.T for c in np.unique(f)[:-1]]
    assert np.isclose(((y - found) ** 2).sum(), min(errors))


@pytest.mark.parametrize("loss", ["squared", "adaptive"])
def test_later_rows_do_not_change_a_fold(spark, values, loss):
    x, y = values
    preset = en.Preset("few", 4, 2, 0.5 if loss == "squared" else 1.0, loss)
    later = np.arange(ROWS) * BLOCKS // ROWS >= 6
    first, second = (boosted(table(spark, x, labels), preset, 6) for labels in (y, np.where(later, -50.0, y)))
    assert np.allclose(first, second)
    assert np.abs(first - y).mean() < 0.6 * np.abs(y - y.mean()).mean()


@pytest.mark.parametrize("branch_rows", [20, 10_000])
def test_forests_predict_every_row_of_their_block(spark, values, monkeypatch, branch_rows):
    monkeypatch.setattr(en, "BRANCH_ROWS", branch_rows)
    x, y = values
    rows = table(spark, x, y)
    presets = [en.Preset("random", 8, random_cuts=True), en.Preset("bagged", 4, bootstrap=True)]
    chunks = en.packed(rows, en.bin_edges(rows))
    found = en.forest_values(*en.fit_forests(chunks, presets, [(0, 5), (0, 10)]), chunks).collect()
    wanted = {i for i in range(ROWS) if i * BLOCKS // ROWS in (5, 10)}
    for preset in presets:
        got = {r["row"]: r["predicted_kw"] for r in found if r["name"] == preset.name}
        assert got.keys() == wanted
        assert np.mean([abs(got[i] - y[i]) for i in wanted]) < 0.4


def test_a_fully_grown_tree_repeats_its_labels(values):
    x, y = values
    bins = x.astype(np.uint8)
    _, which = np.unique(bins, axis=0, return_inverse=True)
    means = (np.bincount(which, y) / np.bincount(which))[which]
    for preset in (en.Preset("random", 1, random_cuts=True), en.Preset("exact", 1, merge=1)):
        tree = en.grow_branch(bins, y, np.ones(ROWS), 0.0, preset, [0])
        assert np.allclose(tree.value[tree.leaves(bins)], means)


def test_only_branches_with_many_rows_are_grown_in_further_passes(spark, values, monkeypatch):
    monkeypatch.setattr(en, "BRANCH_ROWS", 60)
    x, y = values
    opened = []
    grow = en._grow

    def watched(fit, found):
        grow(fit, found)
        opened.append(len(fit.open))

    monkeypatch.setattr(en, "_grow", watched)
    rows = table(spark, x, y)
    en.fit_forests(en.packed(rows, en.bin_edges(rows)), [en.Preset("random", 6, random_cuts=True)], [(0, BLOCKS)])
    assert 0 < max(opened) <= ROWS / 60


def test_leaf_values_follow_each_row_down_its_tree(values):
    x, y = values
    bins = x.astype(np.uint8)
    grown = boosting.grow_ensemble(en.Preset("deep", 5, 4, 0.3, merge=1), BLOCKS, 0, y, bins)
    expected = []
    for feature, cut, value in zip(grown.feature, grown.cut, grown.value):
        node = np.zeros(ROWS, int)
        for _ in range(4):
            node = 2 * node + 1 + (bins[np.arange(ROWS), feature[node]] > cut[node])
        expected.append(value[node])
    assert np.array_equal(grown.leaf_values(np.ascontiguousarray(bins.T), slice(None)), expected)
    assert np.allclose(grown.predict(bins), grown.start + 0.3 * np.sum(expected, axis=0, dtype=float))


def test_packed_targets_are_added_up_exactly_in_any_order(values):
    x, y = values
    bins = np.ascontiguousarray(x.astype(np.uint8).T)
    packed, one, scale = boosting.packed_targets(y)
    node = (x[:, 0] > 15).astype(np.uint8)
    both = boosting.histograms(bins, np.arange(4), [packed], node, 2, 40)[0]
    order = np.random.default_rng(1).permutation(ROWS)
    whole = boosting.histograms(bins, np.arange(4), [packed[order]], np.zeros(ROWS, np.uint8), 1, 40, order)[0, 0]
    assert np.array_equal(whole - both[0], both[1])
    count = np.rint(whole / one)
    assert np.array_equal(count, [np.bincount(f, minlength=40) for f in bins])
    assert np.allclose((whole - count * one) / scale, [np.bincount(f, y, 40) for f in bins], atol=1e-6)


def test_the_best_cut_is_among_the_close_features(values):
    x, y = values
    bins = np.ascontiguousarray(x.astype(np.uint8).T)
    sums = boosting.histograms(bins, np.arange(4), [np.ones(ROWS), y], np.zeros(ROWS, np.uint8), 1, 40)
    best = en.best_cuts(sums, en.Preset("one", 1, 1, merge=1), [0])[0][0]
    assert set(boosting.close_features(*sums, 1, 1e-6)) == {0, best}


def test_a_worker_gets_the_ensembles_of_one_block_only(spark, values, monkeypatch):
    rows = table(spark, *values)
    edges = en.bin_edges(rows)
    fits = boosting.boost(rows, edges, [en.Preset("few", 4, 2, 0.5)], [(0, 4), (0, 7)])
    whole = rows.select("row", boosting.boosted_values(fits, edges, F.col("block"), F.col("x"))["few"].alias("value")).orderBy("row").collect()
    sent, plain = [], boosting.boosted_values
    monkeypatch.setattr(boosting, "boosted_values", lambda fits, *rest: sent.append({f.before for f in fits}) or plain(fits, *rest))
    found = boosting.with_boosted_values(rows, fits, edges, F.col("x")).select("row", F.col("boosted")["few"].alias("value")).orderBy("row").collect()
    assert found == whole and sum(r["value"] is not None for r in found) == 2 * ROWS // BLOCKS
    assert sent == [{4}, {7}]


def test_a_row_is_predicted_once(spark, values):
    rows = table(spark, *values).withColumns({"home_id": F.lit("a"), "ts": F.col("row"), "split": F.when(F.col("block") == 10, "test").otherwise("train")})
    fitted = FleetModels(rows, ["boosted_shallow"], folds=False, trees={"boosted_shallow": 4})
    found = fitted.predictions().where(F.col("split") == "test")
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert found.count() == ROWS // BLOCKS
