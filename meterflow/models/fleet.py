"""All forecasting models of a fleet, fitted for the validation folds and the test rows in shared passes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.models import boosting
from meterflow.models import ensembles as en
from meterflow.models import linear as lin

TEST_BLOCK = 10
EARLY, LATE = -2, -1   # halves of the leading rows, which no fold tests
LINEAR = ["ridge", "lasso", "elastic_net"]
BOOSTED = ["boosted_robust", "boosted_shallow", "boosted_subsampled", "adaboost"]
FORESTS = ["random_trees", "bagged_trees"]
STACK_BASES = LINEAR + BOOSTED + FORESTS
MODELS = LINEAR + ["kernel"] + BOOSTED + FORESTS + ["stack"]


def with_blocks(table: DataFrame) -> DataFrame:
    """Number the rows (``row``) and give each its place in time (``block``), written once."""
    leading = (F.col("split") == "train") & F.col("test_fold").isNull()
    half = F.percent_rank().over(Window.partitionBy("home_id", leading).orderBy("ts")) < 0.5
    block = F.when(F.col("split") == "test", TEST_BLOCK).when(~leading, F.col("test_fold")).when(half, EARLY)
    return table.withColumn("block", block.otherwise(LATE).cast("int")).withColumn(
        "row", F.monotonically_increasing_id()).checkpoint()


class FleetModels:
    """Models fitted on the rows before each of ``befores``; the stack also needs its bases' fits for every fold."""

    def __init__(self, table: DataFrame, names: list[str], folds: bool, trees: dict[str, int] | None = None):
        self.names, self.trees, self.table = names, trees, table
        self.plain = [n for n in MODELS if n in names or ("stack" in names and n in STACK_BASES)]
        present = sorted(r["block"] for r in table.select("block").distinct().collect())
        every = folds or "stack" in names
        self.befores = [b for b in present if b > present[0] and (every or b == TEST_BLOCK)]
        self._fit_linear()
        boosted, forests = ([n for n in self.plain if n in kind] for kind in (BOOSTED, FORESTS))
        ranges = [(EARLY, b) for b in self.befores]
        self.edges = en.bin_edges(table) if boosted or forests else np.zeros((0, 0))
        self.boosted = boosting.boost(table, self.edges, en.sized(boosted, trees), ranges) if boosted else []
        self.forest, self.branches, self.chunks = [], None, None
        if forests:
            self.chunks = en.packed(table, self.edges)
            self.forest, self.branches = en.fit_forests(self.chunks, en.sized(forests, trees), ranges)
            if folds or "stack" in names:  # used more than once
                self.branches = self.branches.checkpoint()
        self.stack, self.stack_edges = [], np.zeros((0, 0))
        if "stack" in names:
            self._fit_stack(present, folds)

    def _fit_linear(self) -> None:
        self.linear, self.rff = {}, None
        names = [n for n in self.plain if n in LINEAR]
        if names:
            grams = lin.gram_by_block(self.table.withColumn("split", F.lit("train")).withColumn(
                "test_fold", F.col("block") - EARLY))
            for before in self.befores:
                # The leading halves are one block, unless only the first of them may be learned from.
                known = {b + EARLY: g for b, g in grams.items() if b + EARLY < before}
                lead = sum(g for b, g in known.items() if b < 0)
                own = {lin.LEADING: lead} | {b: g for b, g in known.items() if b >= 0}
                for name in names:
                    self.linear[name, before] = getattr(lin, name)(own)[0]
        if "kernel" in self.plain:
            fits, self.rff = lin.kernel(self.table, self.befores)
            self.linear |= {("kernel", b): f for b, f in fits.items()}

    def _base_values(self, last_fit: bool) -> DataFrame:
        """The table with ``values``: predictions by model name, from each row's own fold or from the last fit."""
        fold = F.lit(TEST_BLOCK) if last_fit else F.col("block")
        maps = []
        if self.linear:
            maps.append(lin.linear_values(self.linear, self.rff, fold, F.col("x")))
        found = self.table
        if self.boosted:
            found = boosting.with_boosted_values(found, self.boosted, self.edges, F.col("x"), TEST_BLOCK if last_fit else None)
            maps.append(F.col("boosted"))
        if self.forest:
            grown = en.forest_values(self.forest, self.branches, self.chunks, TEST_BLOCK if last_fit else None)
            entries = F.map_from_entries(F.collect_list(F.struct("name", "predicted_kw")))
            found = found.join(grown.groupBy("row").agg(entries.alias("_forests")), "row", "left")
            maps.append(F.coalesce("_forests", F.create_map().cast("map<string,double>")))
        return found.withColumn("values", F.map_concat(*maps)).drop("_forests", "boosted")

    def _fit_stack(self, present: list[int], folds: bool) -> None:
        """Boosted trees over the bases' predictions of rows they had not learned from, beside the features."""
        self.own = self._base_values(last_fit=False).where(F.col("block") > present[0]).checkpoint()
        rows = self.own.withColumn("x", self._stack_x())
        self.stack_edges = en.bin_edges(rows)
        # The first fold has no earlier fold to learn from, so it takes the later half of the leading rows.
        ranges = [(0 if any(0 <= p < b for p in present) else LATE, b)
                  for b in self.befores if b >= 0 and (folds or b == TEST_BLOCK)]
        preset = en.replace(en.sized(["boosted_subsampled"], self.trees)[0], name="stack")
        self.stack = boosting.boost(rows, self.stack_edges, [preset], ranges)

    def predictions(self, last_fit: bool = False) -> DataFrame:
        """(home_id, ts, split, block, label_kw, model, predicted_kw) for every model asked for.

        Each row is predicted by the fit that learned the blocks before its own; with ``last_fit`` all rows are
        predicted by the fit for the test rows, so train rows are in sample.
        """
        own = not last_fit and "stack" in self.names
        found = self.own if own else self._base_values(last_fit)
        if "stack" in self.names:
            found = boosting.with_boosted_values(found, self.stack, self.stack_edges, self._stack_x(), TEST_BLOCK if last_fit else None)
            found = found.withColumn("values", F.map_concat("values", "boosted"))
        # A plain explode makes Spark look for empty maps first, for which it predicts every row again.
        return found.select("home_id", "ts", "split", "block", "label_kw", F.explode_outer("values").alias(
            "model", "predicted_kw")).where(F.col("model").isin(self.names))

    @staticmethod
    def _stack_x():
        return F.concat(F.array(*[F.element_at("values", F.lit(n)) for n in STACK_BASES]), "x")
