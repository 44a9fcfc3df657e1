"""Searching all vectors of a table for the best matches of many query vectors.

Vectors are dealt by hash into shards of bounded size and queries into blocks. Each (shard, block) pair is
one group: it is searched on its own and returns k matches per query, and the best k of all shards remain.
Which search runs inside a group is up to the caller.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 16_384
BLOCK_ROWS = 1_024

#: (ids, vectors, query ids, queries, k) to (query positions, ids, scores)
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def sound_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """(``vec_id``, ``vector`` of doubles, ``dims``) of the rows with a key and a non-empty vector of finite components."""
    found = table.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return found.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite).withColumn("dims", F.size("vector"))


def matrix(table: pa.Table) -> np.ndarray:
    column = table["vector"].combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        floor = np.partition(scores, len(scores) - k)[len(scores) - k]
        some = np.flatnonzero(scores >= floor)
    else:
        some = np.arange(len(scores))
    return some[np.lexsort((ids[some], -scores[some]))[:k]]


def nearest(vectors: DataFrame, is_query: Column, k: int, search: Search, score_type: str) -> DataFrame:
    """For each query row its k best matches among all other rows: query_id, rank, vec_id, score.

    ``vectors`` comes from ``sound_vectors``. Vectors are compared with those of as many components only. Fewer
    than k rows are returned if there are no more candidates. Ties go to the smaller ``vec_id``.
    """
    counts = vectors.agg(F.count("*").alias("rows"), F.count_if(is_query).alias("queries")).first()
    shards, blocks = max(1, -(-counts["rows"] // SHARD_ROWS)), max(1, -(-counts["queries"] // BLOCK_ROWS))
    place = F.xxhash64("vec_id")
    stored = vectors.withColumn("shard", F.pmod(place, F.lit(shards))).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = vectors.where(is_query).withColumn("block", F.pmod(place, F.lit(blocks))).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    # Both sides' keys must have one type, or equal keys would be sent to different partitions.
    stored, asked = (side.withColumns({c: F.col(c).cast("long") for c in ("shard", "block")}) for side in (stored, asked))

    def search_group(stored: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(stored) or not len(asked):
            found = (np.zeros(0, np.int64),) * 3
            query_ids = np.zeros(0, np.int64)
        else:
            query_ids = asked["vec_id"].to_numpy()
            found = search(stored["vec_id"].to_numpy(), matrix(stored), query_ids, matrix(asked), k)
        return pa.table({"query_id": query_ids[found[0]], "vec_id": found[1], "score": found[2]}).cast(
            pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64() if score_type == "long" else pa.float64())])
        )

    keys = ("dims", "shard", "block")
    found = stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search_group, f"query_id long, vec_id long, score {score_type}")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
