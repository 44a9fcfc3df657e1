"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: (``node``, ``component``), named by the smallest node in it.

    ``links`` has two integer columns. Each round first hangs every node's larger neighbours, then its smaller
    ones, on the smallest node it knows, until each component is one star. Rounds grow with the logarithm of the
    longest chain. A component's smallest node has no row of its own.
    """
    checkpoint_root(links.sparkSession)
    first, second = links.columns
    stars = links.where(F.col(first) != F.col(second)).select(
        F.greatest(first, second).alias("node"), F.least(first, second).alias("component")
    ).distinct().checkpoint()
    before = None
    while (now := tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "component") % (1 << 40))).first())) != before:
        before = now
        both = stars.union(stars.select("component", "node")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = both.join(lowest, "node").where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()
        lowest = larger.groupBy("node").agg(F.min("other").alias("low"))
        smaller = larger.join(lowest, "node").where("other > low").select(F.col("other").alias("node"), "low")
        stars = smaller.union(lowest).distinct().toDF("node", "component").checkpoint()
    return stars
