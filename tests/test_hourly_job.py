"""The hourly forecasting job with few trees: its board, its tables, and models that predict the same once saved."""

import numpy as np

from meterflow.jobs import forecasting
from meterflow.models.fleet import MODELS, FleetModels
from meterflow.models.saved import SavedModels

FEW = {"boosted_robust": 40, "boosted_shallow": 60, "boosted_subsampled": 40, "adaboost": 5, "random_trees": 4, "bagged_trees": 3}


def test_board_and_saved_models(spark, medium_dir, tmp_path):
    out = str(tmp_path / "out")
    board = {(r["model"], r["split"]): r for r in forecasting.hourly_forecast_job(spark, medium_dir, out, trees=FEW).collect()}
    expected = {(m, s) for m in MODELS for s in ("cv", "train", "test")} | {("blend", "train"), ("blend", "test"), ("baseline", "test")}
    assert board.keys() == expected
    for split in ("cv", "train", "test"):
        ranked = sorted((r for r in board.values() if r["split"] == split), key=lambda r: r["rank_no"])
        assert [r["rank_no"] for r in ranked] == list(range(1, len(ranked) + 1))
        assert [r["mae_kw"] for r in ranked] == sorted(r["mae_kw"] for r in ranked)

    stored = spark.read.parquet(f"{out}/predictions").where("split = 'test' AND model = 'ridge'").toPandas()
    mean_label = spark.read.parquet(f"{out}/predictions").where("split = 'train' AND model = 'ridge'").toPandas()["label_kw"].mean()
    simple = np.abs(stored["label_kw"] - mean_label).mean()
    assert all(board[m, "test"]["mae_kw"] < simple for m in MODELS)


def test_saved_models_predict_as_fitted_ones(spark, medium_dir, tmp_path):
    names = ["ridge", "kernel", "boosted_shallow", "adaboost", "random_trees"]
    prep = forecasting.Prepared(spark, medium_dir)
    fitted = FleetModels(prep.table, names, folds=False, trees=FEW)
    forecasting.save_models(fitted, prep.medians, prep.scales, str(tmp_path / "models"))
    keys = ["model", "home_id", "ts"]
    before = fitted.predictions(last_fit=True).toPandas().sort_values(keys)
    after = SavedModels(spark, str(tmp_path / "models")).predict(prep.raw).toPandas().sort_values(keys)
    assert len(before) == len(after) == len(names) * prep.table.count()
    assert np.allclose(before["predicted_kw"], after["predicted_kw"])
