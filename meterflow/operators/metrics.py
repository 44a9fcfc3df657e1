"""Scores of an appliance estimate against metered truth, as one partial-then-final aggregation.

On/off counts treat a missing value as off (threshold compared with ``>=``); energy and error metrics
treat a missing value as 0 and count every row. Ratios with a zero denominator are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


PARTS = ["tp", "fp", "fn", "estimate_sum", "truth_sum", "absolute_sum", "squared_sum", "rows"]


def score_parts(estimate: Column, truth: Column, threshold: Column) -> list[Column]:
    """What one row adds to the sums that all scores follow from, named as in PARTS."""
    on, true_on = F.coalesce(estimate >= threshold, F.lit(False)), F.coalesce(truth >= threshold, F.lit(False))
    e, t = F.coalesce(estimate, F.lit(0.0)), F.coalesce(truth, F.lit(0.0))
    counts = [(on & true_on).cast("long"), (on & ~true_on).cast("long"), (~on & true_on).cast("long")]
    return [c.alias(name) for name, c in zip(PARTS, [*counts, e, t, F.abs(e - t), (e - t) * (e - t), F.lit(1).cast("long")])]


def scores_of_sums(sums: DataFrame) -> DataFrame:
    """tp, tn, fp, fn, energy_error, rows, mae_w and rmse_w from the sums of PARTS; other columns stay."""
    largest = F.greatest("estimate_sum", "truth_sum")
    energy = F.when(largest != 0, F.try_divide(F.abs(F.col("estimate_sum") - F.col("truth_sum")), largest))
    others = [c for c in sums.columns if c not in PARTS]
    return sums.select(
        *others, "tp", (F.col("rows") - F.col("tp") - F.col("fp") - F.col("fn")).alias("tn"), "fp", "fn", energy.alias("energy_error"), "rows",
        (F.col("absolute_sum") / F.col("rows")).alias("mae_w"), F.sqrt(F.col("squared_sum") / F.col("rows")).alias("rmse_w"),
    )


def confusion_and_errors(df: DataFrame, keys: list[str], estimate: str = "estimate_w", truth: str = "truth_w",
                         threshold: str = "threshold") -> DataFrame:
    """Per key group: tp, tn, fp, fn, energy_error, rows, mae_w, rmse_w."""
    parts = df.select(*keys, *score_parts(F.col(estimate), F.col(truth), F.col(threshold)))
    return scores_of_sums(parts.groupBy(*keys).agg(*[F.sum(p).alias(p) for p in PARTS]))


def on_off_scores(counts: DataFrame) -> DataFrame:
    """Recall, precision, accuracy and F1 from confusion counts; NULL when undefined."""
    tp, tn, fp, fn = (F.col(c).cast("double") for c in ("tp", "tn", "fp", "fn"))
    recall = F.try_divide(tp, tp + fn)
    precision = F.try_divide(tp, tp + fp)
    return counts.withColumn("recall", recall).withColumn("precision", precision).withColumn(
        "accuracy", F.try_divide(tp + tn, tp + tn + fp + fn)
    ).withColumn("f1", F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
