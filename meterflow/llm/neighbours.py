"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

A rotation learned on a sample turns each vector into a binary code whose Hamming distance follows the angle
between vectors. A code is cut into substrings of one byte, each with its own index. Two codes within Hamming
radius r differ by at most r // m bits in one of m substrings, so probing every substring that close to the
query's finds all codes in the radius. Their original vectors are then ranked by inner product.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.vectors import best_of, nearest, sound_vectors

SAMPLE_ROWS = 4096
SAMPLE_QUERIES = 256
CODE_BITS = 64
TARGET_RECALL = 0.97  # of the sample's own neighbours; those among all rows are closer, so more of them are found
BYTE_DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


class BinaryCodes(NamedTuple):
    rotation: np.ndarray  # dims x bits
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits(vectors @ self.rotation > 0, axis=1)


def fit_codes(sample: np.ndarray, k: int, rounds: int = 30) -> BinaryCodes:
    """Alternate between the signs nearest to the rotated vectors and the rotation nearest to those signs; then
    take the Hamming radius that holds TARGET_RECALL of the k nearest neighbours within the sample."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    _, _, axes = np.linalg.svd(unit, full_matrices=False)
    axes = axes[:CODE_BITS].T
    reduced = unit @ axes
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(reduced @ turn).T @ reduced)
        turn = (left @ right).T
    codes = BinaryCodes(axes @ turn, 0)
    scores = sample[:SAMPLE_QUERIES] @ sample.T
    np.fill_diagonal(scores, -np.inf)
    near = np.argsort(-scores, axis=1)[:, : min(k, len(sample) - 1)]
    packed = codes.encode(sample)
    distance = np.bitwise_count(packed[: len(scores), None] ^ packed[near]).sum(2)
    return codes._replace(radius=int(np.quantile(distance, TARGET_RECALL, method="higher")) if distance.size else CODE_BITS)


def search_codes(model: BinaryCodes):
    """Search of one shard: build the substring indexes, probe them for each query, rank what lies in the radius.

    If the radius holds fewer than k codes it is widened, up to the whole shard, so that no query goes short.
    """

    def search(ids, vectors, query_ids, queries, k):
        exact = vectors.shape[1] != len(model.rotation)  # other dimensions than the model's are compared in full
        codes, asked = (np.zeros((len(x), 1), np.uint8) if exact else model.encode(x) for x in (vectors, queries))
        substrings = codes.shape[1]
        order = np.argsort(codes, axis=0, kind="stable")
        starts = np.stack([np.searchsorted(codes[order[:, m], m], np.arange(257)) for m in range(substrings)])
        found = []
        for q, (own, query, code) in enumerate(zip(query_ids, queries, asked)):
            radius = model.radius
            while True:
                seen = np.zeros(len(ids), bool)
                for m in range(substrings):
                    for value in np.flatnonzero(BYTE_DISTANCE[code[m]] <= radius // substrings):
                        seen[order[starts[m, value] : starts[m, value + 1], m]] = True
                near = np.flatnonzero(seen)
                near = near[(np.bitwise_count(codes[near] ^ code).sum(1) <= radius) & (ids[near] != own)]
                if len(near) >= k or radius >= 8 * substrings:
                    break
                radius += 2
            scores = (vectors[near] * query).sum(1)
            top = best_of(ids[near], scores, k)
            found.append((np.full(len(top), q), ids[near][top], scores[top]))
        return tuple(np.concatenate(x) for x in zip(*found))

    return search


def approximate_neighbours(table: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """About the k rows with the largest inner product for each query row: query_id, rank, vec_id, score.

    The codes are fitted on SAMPLE_ROWS vectors and every row is indexed. Scores are those of the original
    vectors. A row is never its own match. Rows without a key, or whose vector is NULL, empty, zero or has a NULL
    or non-finite component, take no part.
    """
    vectors = sound_vectors(table, key, vector).where(F.exists("vector", lambda x: x != 0))
    sample = [r["vector"] for r in vectors.select("vector", "vec_id").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).collect()]
    dims = max(map(len, sample), key=[len(v) for v in sample].count) if len({len(v) for v in sample}) > 1 else len(sample[0]) if sample else 1
    sample = np.array([v for v in sample if len(v) == dims]) if sample else np.ones((1, 1))
    return nearest(vectors, is_query, k, search_codes(fit_codes(sample, k)), "double")
