"""Exact top-k search by inner product, with vectors grouped by length.

A group's vectors are sorted by length and cut into buckets. The k-th best score so far, over the query's
length and the bucket's greatest length, is the cosine that a vector of the bucket needs to get in. Above 1,
no later bucket can matter. A high cosine confines the query's largest coordinate to a narrow range, and only
vectors inside it are verified; a low one leaves the length as the better filter.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.vectors import best_of, nearest, sound_vectors

BUCKET_ROWS = 512
COORDINATE_COSINE = 0.3  # from here on a coordinate prunes more than length does
SLACK = 1e-9  # for rounding of lengths and cosines; scores are exact


def search_by_length(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    lengths = np.sqrt((vectors.astype(float) ** 2).sum(1))
    order = np.lexsort((ids, -lengths))
    ids, vectors, lengths = ids[order], vectors[order].astype(np.int64), lengths[order]
    unit = np.ascontiguousarray((vectors / np.maximum(lengths, 1e-300)[:, None]).T)
    found = []
    for q, (own, query) in enumerate(zip(query_ids, queries.astype(np.int64))):
        size = np.sqrt(float((query.astype(float) ** 2).sum()))
        axis = int(np.abs(query).argmax())
        toward = query[axis] / size if size else 0.0
        best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for begin in range(0, len(ids), BUCKET_ROWS):
            end = min(begin + BUCKET_ROWS, len(ids))
            some = slice(begin, end)
            if len(best) == k and best[-1] > 0:
                cosine = best[-1] / (size * lengths[begin]) - SLACK if size * lengths[begin] else 2.0
                if cosine > 1:
                    break
                if cosine >= COORDINATE_COSINE:
                    spread = np.sqrt((1 - cosine**2) * (1 - min(1.0, toward**2))) + SLACK
                    some = begin + np.flatnonzero(np.abs(unit[axis, begin:end] - cosine * toward) <= spread + (1 - cosine) * abs(toward))
                else:
                    some = slice(begin, begin + int(np.searchsorted(-lengths[begin:end], -(best[-1] / size - SLACK), side="right")))
            scores = vectors[some] @ query
            new = ids[some]
            keep = new != own
            if len(best) == k:
                keep &= scores >= best[-1]
            if keep.any():
                best_ids, best = np.concatenate([best_ids, new[keep]]), np.concatenate([best, scores[keep]])
                top = best_of(best_ids, best, k)
                best_ids, best = best_ids[top], best[top]
        found.append((np.full(len(best), q), best_ids, best))
    return tuple(np.concatenate(x) for x in zip(*found))


def exact_top_k(table: DataFrame, is_query: Column, k: int, scale: int = 256, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k rows with the highest inner product for each query row, exactly: query_id, rank, vec_id, score.

    Components are first turned into the integers floor(``scale`` * x), so scores are whole numbers and equal on
    every machine. A row is never its own match. Rows without a key, or whose vector is NULL, empty or has a NULL
    or non-finite component, take no part.
    """
    vectors = sound_vectors(table, key, vector).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    return nearest(vectors, is_query, k, search_by_length, "long")
