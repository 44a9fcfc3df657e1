"""Fitted models of a fleet as tables: saved once, and read back to predict new rows.

All parameters of bounded size are rows of one table, an array each under a path such as ``linear/ridge/weights``. The
branches of forests, whose size grows with the training rows, are a table of their own.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.models import boosting
from meterflow.models import ensembles as en
from meterflow.models.data import scaled
from meterflow.models.fleet import TEST_BLOCK, FleetModels
from meterflow.models.linear import LinearFit, RandomFeatures

ARRAYS = "path string, kind string, shape array<int>, data binary"


def save_models(models: FleetModels, medians: list[float], scales: list[float], folder: str) -> None:
    """Write the models that were fitted on all train rows, with the scaling of their inputs."""
    arrays = {"names": models.names, "medians": medians, "scales": scales, "edges": models.edges, "stack_edges": models.stack_edges}
    for (name, before), fit in models.linear.items():
        if before == TEST_BLOCK:
            arrays |= {f"linear/{name}/intercept": fit.intercept, f"linear/{name}/weights": fit.weights}
    if models.rff is not None:
        arrays |= {"kernel/omega": models.rff.omega, "kernel/phase": models.rff.phase}
    for kind, fits in (("boosted", models.boosted), ("stack", models.stack)):
        for shard, fit in enumerate(f for f in fits if f.before == TEST_BLOCK):
            arrays |= {f"{kind}/{fit.preset.name}/{shard}/{name}": getattr(fit, name) for name in ("start", *boosting.ARRAYS)}
    for number, fit in enumerate(models.forest):
        if fit.before == TEST_BLOCK:
            arrays |= {f"forest/{fit.preset.name}/{number}/{name}": getattr(fit.tree, name) for name in en.TREE}
    rows = [(path, a.dtype.str, list(a.shape), a.tobytes()) for path, a in ((path, np.asarray(value)) for path, value in arrays.items())]
    models.table.sparkSession.createDataFrame(rows, ARRAYS).coalesce(1).write.mode("errorifexists").parquet(f"{folder}/parameters")
    if models.branches is not None:
        last = [k for k, fit in enumerate(models.forest) if fit.before == TEST_BLOCK]
        models.branches.where(F.col("fit").isin(last)).write.mode("errorifexists").parquet(f"{folder}/branches")


class SavedModels(FleetModels):
    """Models read back from ``save_models``."""

    def __init__(self, spark: SparkSession, folder: str):
        rows = spark.read.schema(ARRAYS).parquet(f"{folder}/parameters").collect()
        found = {r["path"]: np.frombuffer(bytes(r["data"]), r["kind"]).reshape(r["shape"]) for r in rows}
        self.names, self.edges, self.stack_edges = found["names"].tolist(), found["edges"], found["stack_edges"]
        self.medians, self.scales = found["medians"].tolist(), found["scales"].tolist()
        self.linear, ensembles, trees, self.rff = {}, {}, {}, None
        for path, array in found.items():
            kind, *rest = path.split("/")
            if kind == "linear" and rest[1] == "weights":
                self.linear[rest[0], TEST_BLOCK] = LinearFit(float(found[f"linear/{rest[0]}/intercept"]), array)
            elif kind in ("boosted", "stack"):
                ensembles.setdefault((kind, rest[0], int(rest[1])), {})[rest[2]] = array
            elif kind == "forest":
                trees.setdefault((int(rest[1]), rest[0]), {})[rest[2]] = array
        if "kernel/omega" in found:
            self.rff = RandomFeatures(*found["kernel/omega"].shape)
            self.rff.omega, self.rff.phase = found["kernel/omega"], found["kernel/phase"]
        presets = en.PRESETS | {"stack": en.replace(en.PRESETS["boosted_subsampled"], name="stack")}
        for kind in ("boosted", "stack"):
            fits = [boosting.Ensemble(presets[name], TEST_BLOCK, **{n: float(a) if n == "start" else a for n, a in arrays.items()})
                    for (k, name, _), arrays in sorted(ensembles.items()) if k == kind]
            setattr(self, kind, fits)
        # Branches name their tree by its place among all fits, so places of fits for folds stay, without predicting any row.
        tops = {number: en.Fit(presets[name], TEST_BLOCK, 0, number, en.Tree(**arrays)) for (number, name), arrays in trees.items()}
        self.forest = [tops.get(k, en.Fit(en.PRESETS["random_trees"], -1, 0)) for k in range(max(tops, default=-1) + 1)]
        self.branches = spark.read.schema(en.BRANCHES).parquet(f"{folder}/branches") if tops else None

    def predict(self, rows: DataFrame) -> DataFrame:
        """Predictions of every model for rows (home_id, ts, split, label_kw, x) with features as they were before scaling."""
        unscaled = rows.select("home_id", "ts", "split", "label_kw", "x", F.lit(TEST_BLOCK).alias("block"))
        self.table = scaled(unscaled, self.medians, self.scales).withColumn("row", F.monotonically_increasing_id()).checkpoint()
        self.chunks = en.packed(self.table, self.edges) if self.forest else None
        return self.predictions(last_fit=True)
