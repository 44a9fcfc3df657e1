"""Vector searches against brute force on small made-up vectors, odd rows included."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.llm import vectors as shared
from meterflow.llm.neighbours import approximate_neighbours
from meterflow.llm.topk import exact_top_k

SCHEMA = "vec_id long, embedding array<float>, shard int"


def made_up_vectors():
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(1500, 16)) * rng.lognormal(0, 0.7, (1500, 1))).astype(np.float32)
    vectors[700:760] = vectors[0]  # ties
    odd = [(2000, None, 1), (2050, [], 1), (2100, [float("nan")] * 16, 1), (2150, [None] * 16, 1), (None, [1.0] * 16, 1)]
    return vectors, [(k, v.tolist(), 1) for k, v in enumerate(vectors)] + odd


def best(scores, own, k):
    order = np.lexsort((np.arange(len(scores)), -scores))
    return [int(i) for i in order if i != own][:k]


@pytest.fixture(autouse=True)
def several_shards_and_blocks(monkeypatch):
    monkeypatch.setattr(shared, "SHARD_ROWS", 400)
    monkeypatch.setattr(shared, "BLOCK_ROWS", 12)


def test_exact_top_k_equals_brute_force(spark):
    vectors, rows = made_up_vectors()
    whole = np.floor(256 * vectors.astype(float)).astype(np.int64)
    found = {}
    for r in exact_top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0, 5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert sorted(found) == list(range(0, 1500, 50))
    for query, pairs in found.items():
        scores = whole @ whole[query]
        assert pairs == [(i, scores[i]) for i in best(scores, query, 5)]


def test_neighbours_reach_their_recall(spark):
    vectors, rows = made_up_vectors()
    vectors = vectors.astype(float)
    found = {}
    for r in approximate_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, 20).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
        assert abs(r["score"] - vectors[r["query_id"]] @ vectors[r["vec_id"]]) < 1e-9
    hits = sum(len(found[q] & set(best(vectors @ vectors[q], q, 20))) for q in range(0, 1500, 20))
    assert all(len(f) == 20 for f in found.values()) and hits >= 0.9 * 20 * len(found) and len(found) == 75


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0], 0), (1, [0.5, 0.5], 0), (20, [1.0], 0)], SCHEMA)
    for search in (exact_top_k, approximate_neighbours):
        assert [(r["query_id"], r["vec_id"]) for r in search(few, F.col("vec_id") % 20 == 0, 5).collect()] == [(0, 1)]
        assert search(few.where("false"), F.lit(True), 5).count() == 0
