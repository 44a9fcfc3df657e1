"""The same-day estimate board: shape, ranking, and the persistence baseline against pandas."""

import os

import pytest

from meterflow.jobs import forecasting
from meterflow.jobs.features import hourly
from meterflow.operators.timeseries import daily_feature_base


def test_same_day_board(spark, small_dir, tmp_path):
    board = forecasting.same_day_load_estimate(spark, small_dir, out_dir=str(tmp_path / "out"), models=["ridge"])
    rows = {(r.model, r.split): r for r in board.collect()}
    assert set(rows) == {("ridge", "train"), ("ridge", "test"), ("baseline", "train"), ("baseline", "test")}
    for split in ("train", "test"):
        ranked = sorted((r for r in rows.values() if r.split == split), key=lambda r: r.rank_no)
        assert [r.rank_no for r in ranked] == [1, 2]
        assert ranked[0].mae_kw <= ranked[1].mae_kw
    assert os.path.isdir(tmp_path / "out" / "daily_features")
    assert os.path.isdir(tmp_path / "out" / "test_predictions" / "model=ridge")

    daily = daily_feature_base(hourly(spark, small_dir)).toPandas()
    cols = ["load_kw", *forecasting.SAME_DAY_FEATURES]
    daily = daily.dropna(subset=cols).sort_values(["home_id", "day"])
    errs = {"train": [], "test": []}
    for _, g in daily.groupby("home_id"):
        n = len(g)
        n_test = -(-n * 2 // 10)
        loads = g["load_kw"].tolist()
        for i in range(2, n):
            split = "test" if i >= n - n_test else "train"
            errs[split].append(abs(loads[i] - loads[i - 2]))
    for split, e in errs.items():
        if e:
            assert rows[("baseline", split)].mae_kw == pytest.approx(sum(e) / len(e))
