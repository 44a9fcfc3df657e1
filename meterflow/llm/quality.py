"""Document quality: logistic regression over hashed word n-grams, trained with follow-the-regularised-leader.

A text is a sparse vector over hashed single words, word pairs and word endings, each weighted by its
share of the text, so that length alone moves no score. All pairs of a word with itself share one
feature, so repetition counts whichever word repeats. Scoring is one sparse dot product over the whole text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.labels import training_sample
from meterflow.llm.words import mix, plain_bytes, split_words, text_slices, word_ngrams

BITS = 20  # hashed features: 2 ** BITS weights
ORDERS = (1, 2)
ENDING_BYTES = 2
SCALE = 8.0  # a text whose n-grams all have weight w scores SCALE * w per kind of feature
MAX_TRAINING_DOCS = 8000
HOLD_OUT_FOLDS = 5


class QualityModel(NamedTuple):
    weights: np.ndarray  # float32, 2 ** BITS
    bias: float


def features(texts: pa.Array):
    """Per run of texts: first row, number of texts, then row, feature and value of every n-gram."""
    table = plain_bytes()
    for first, end, content, offsets in text_slices(texts):
        words = split_words(content, offsets, table)
        rows, slots, values = [], [], []
        for n in ORDERS:
            grams, at = word_ngrams(words, n)
            row = words.row[at]
            if n == 2:
                grams[words.hash[at] == words.hash[at + 1]] = 0
            rows.append(row)
            slots.append(grams)
            values.append(SCALE / np.bincount(row, minlength=end - first)[row])
        ending = sum(
            np.where(words.size >= k, content[words.end - np.minimum(k, words.size)], 0).astype(np.uint64) << np.uint64(8 * k)
            for k in range(1, ENDING_BYTES + 1)
        )
        rows.append(words.row)
        slots.append(mix(ending))
        values.append(values[0])
        yield first, end - first, np.concatenate(rows), (np.concatenate(slots) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(values)


def fit_ftrl(texts: pa.Array, y: np.ndarray, passes: int = 2, rate: float = 0.5, l1: float = 1e-4, l2: float = 1e-3) -> QualityModel:
    """Per-coordinate follow-the-regularised-leader over the texts in a fixed shuffled order."""
    examples = []
    for _, count, row, slot, value in features(texts):
        order = np.argsort(row, kind="stable")
        cuts = np.searchsorted(row[order], np.arange(1, count))
        for slots, values in zip(np.split(slot[order], cuts), np.split(value[order], cuts)):
            unique, inverse = np.unique(slots, return_inverse=True)
            examples.append((unique.astype(np.int32), np.bincount(inverse, values, len(unique)).astype(np.float32)))
    size = (1 << BITS) + 1  # the last coordinate is the bias
    z, n = np.zeros(size), np.zeros(size)

    def weights_at(at):
        return np.where(np.abs(z[at]) <= l1, 0.0, -(z[at] - np.sign(z[at]) * l1) / ((1.0 + np.sqrt(n[at])) / rate + l2))

    rng = np.random.default_rng(0)
    for _ in range(passes):
        for k in rng.permutation(len(examples)):
            at, x = np.append(examples[k][0], size - 1), np.append(examples[k][1], 1.0)
            w = weights_at(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - y[k]) * x
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) * w / rate
            n[at] += gradient**2
    w = weights_at(np.arange(size))
    return QualityModel(w[:-1].astype(np.float32), float(w[-1]))


def fit_quality(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS, folds: int = HOLD_OUT_FOLDS) -> QualityModel:
    """Learn from at most ``max_docs`` labelled documents outside hold-out fold 0.

    Training runs in one executor task over that bounded sample; only the weights reach the driver.
    Without any labelled text the model is neutral and scores 0.5.
    """

    def train(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values(["text", "y"])
        model = fit_ftrl(pa.array(sample["text"]), sample["y"].to_numpy(float))
        return pd.DataFrame({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    rows = training_sample(docs, labels, "quality", folds, max_docs).groupBy().applyInPandas(train, "weights binary, bias double").collect()
    if not rows:
        return QualityModel(np.zeros(1 << BITS, np.float32), 0.0)
    return QualityModel(np.frombuffer(rows[0]["weights"], np.float32), rows[0]["bias"])


def score_texts(texts: pa.Array, model: QualityModel) -> np.ndarray:
    scores = np.zeros(len(texts))
    for first, count, row, slot, value in features(texts):
        scores[first : first + count] = np.bincount(row, model.weights[slot] * value, count)
    return 1 / (1 + np.exp(-np.clip(scores + model.bias, -30, 30)))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that a text is of good quality, 0 to 1. NULL and empty texts get the model's prior."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(texts, model))

    return score(text)
