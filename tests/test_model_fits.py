"""Exact quantiles with a frequent value, and the elastic net's optimality conditions."""

import numpy as np
from pyspark.sql import functions as F

from meterflow.models.data import exact_quantiles
from meterflow.models.linear import fit_elastic_net
from meterflow.session import checkpoint_root


def test_quantiles_with_mostly_equal_values(spark):
    checkpoint_root(spark)
    value = F.when(F.col("id") % 10 != 0, 0.0).otherwise(F.col("id").cast("double"))
    rows = spark.range(1001).repartition(5).select(F.lit("a").alias("feature"), value.alias("value"))
    found = {r["q"]: r["value"] for r in exact_quantiles(rows, [0.25, 0.5, 0.9, 0.95]).collect()}
    values = [0.0 if i % 10 else float(i) for i in range(1001)]
    assert found.keys() == {0.25, 0.5, 0.9, 0.95}
    for q, got in found.items():
        assert abs(got - np.quantile(values, q)) < 1e-9


def test_elastic_net_is_optimal():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12))
    y = x[:, 0] - 2 * x[:, 3] + rng.normal(size=300)
    z = np.hstack([np.ones((300, 1)), x, y[:, None]])
    for alpha, ratio in ((0.5, 1.0), (0.1, 0.8), (50.0, 1.0)):
        fit = fit_elastic_net(z.T @ z, alpha, ratio)
        slope = x.T @ (y - fit.intercept - x @ fit.weights) / 300 - alpha * (1 - ratio) * fit.weights
        assert np.all(np.abs(slope) <= alpha * ratio + 1e-6)
        used = fit.weights != 0
        assert np.allclose(slope[used], alpha * ratio * np.sign(fit.weights[used]), atol=1e-6)
