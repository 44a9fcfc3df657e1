"""Mixing sources to target weights by weighted fair queueing.

Every source gets a target number of words. Its documents queue in a fixed shuffled order, and each has a
virtual finish time: the source's words up to and with it, over the source's target. Taking documents in
order of finish time keeps all sources level; the mix ends where its total budget is spent. A source whose
target exceeds its size queues a second time behind itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_SLICE = 20_000


def word_count(text: Column) -> Column:
    """Number of words between ASCII blanks; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Per source (``source``, ``source_size``) its ``target`` number of words.

    Sources in code-point order, NULL last, weigh ``weights`` in turn and divide ``share`` times all words.
    No target exceeds ``most`` times its source; what is cut off goes to the others by weight. So the sources
    that reach their limit first, by size per weight, are filled to it, and the rest divide what remains.
    """
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("reach", "place")
    turn = (F.col("place") - 1) % len(weights) + 1
    level = (F.col("budget") - F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))) / F.sum(
        "weight"
    ).over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    # The level rises while sources fill up and falls after the first that stays below its limit, whose level holds.
    return (
        sizes.withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("reach", F.col("limit") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("reach") > F.col("level"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"))
    )


def mixing_plan(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: doc_id, text_hash, source, size, source_size, target, copies (0 to 2).

    ``most`` may be at most 2. Documents without words are never taken. NULL sources form one source of their
    own; rows alike in everything are queued one by one. The same documents give the same mix on every run.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "source", word_count(F.col("text")).alias("size")).checkpoint()
    slices = max(1, -(-sized.count() // ROWS_PER_SLICE))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)

    # A source's queue is cut into slices of the shuffled order, so that no task holds a whole source.
    order = F.xxhash64(F.lit(seed), F.coalesce("doc_id", "text_hash"))
    queue = sized.withColumn("order", order).withColumn("slice", F.pmod(F.shiftrightunsigned("order", 20), F.lit(slices)))
    lengths = queue.groupBy("source", "slice").agg(F.sum("size").alias("length"))
    before = F.sum("length").over(Window.partitionBy("source").orderBy("slice")) - F.col("length")
    starts = lengths.select(F.col("source").alias("of"), F.col("slice").alias("part"), before.alias("ahead"))
    within = Window.partitionBy("source", "slice").orderBy("order", "doc_id", "size", "text_hash").rowsBetween(Window.unboundedPreceding, 0)
    queued = (
        queue.withColumn("words", F.sum("size").over(within))
        .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part")))
        .drop("of", "part")
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("finish", F.try_divide(F.col("ahead") + F.col("words"), F.col("target")))  # NULL in a source without words
        .withColumn("again", F.col("finish") + F.try_divide("source_size", "target"))
        .select("doc_id", "text_hash", "source", "size", "source_size", "target", "finish", "again")
        .checkpoint()
    )
    end = last_finish(queued, slices, share)
    taken = F.when(F.col("size") == 0, 0).otherwise((F.col("finish") <= end).cast("int") + (F.col("again") <= end).cast("int"))
    return queued.select("doc_id", "text_hash", "source", "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"), taken.alias("copies"))


def last_finish(queued: DataFrame, slices: int, share: float) -> float:
    """The last finish time at which the mix still fits its budget of ``share`` times all words.

    Sums per short span of time find the span where the budget runs out; only that span is sorted.
    """
    offers = queued.where("size > 0").select("size", F.explode(F.array("finish", "again")).alias("finish"))
    offers = offers.withColumn("span", F.least(F.floor(F.col("finish") * slices), F.lit(2 * slices)))
    budget = F.lit(float(share)) * (F.sum("length").over(Window.partitionBy()) / 2)
    spans = offers.groupBy("span").agg(F.sum("size").alias("length"))
    total = F.sum("length").over(Window.orderBy("span"))
    full = spans.select("span", "length", total.alias("total"), budget.alias("budget")).where("total > budget").orderBy("span").first()
    if full is None:
        return float("inf")
    running = F.sum("size").over(Window.orderBy("finish").rangeBetween(Window.unboundedPreceding, 0))
    inside = offers.where(F.col("span") == full["span"]).groupBy("finish").agg(F.sum("size").alias("size"))
    last = inside.withColumn("running", running).where(F.col("running") <= full["budget"] - (full["total"] - full["length"])).agg(F.max("finish")).first()[0]
    return last if last is not None else full["span"] / slices


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as it is taken. No two may have both ``doc_id`` and text in common."""
    plan = mixing_plan(docs, **options).where("copies > 0").select(F.col("doc_id").alias("taken_id"), F.col("text_hash").alias("taken_hash"), F.col("copies").alias("taken_copies"))
    chosen = docs.join(plan, docs["doc_id"].eqNullSafe(plan["taken_id"]) & (F.xxhash64(docs["text"]) == plan["taken_hash"]))
    copies = F.explode(F.sequence(F.lit(1), F.col("taken_copies"))).alias("taken_copy")
    return chosen.select(*[docs[c] for c in docs.columns], copies).drop("taken_copy")
