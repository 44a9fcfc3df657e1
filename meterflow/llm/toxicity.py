"""Toxicity: a convolutional text classifier trained in numpy, with thresholds calibrated by language.

A word's vector is the sum of two small vectors, looked up by the hash of the word and by that of its
first letters, so inflected and compound forms are known by their stem; filters over one, two and three neighbouring words
slide over the whole text, and each keeps its strongest response anywhere in it. So one passage decides,
however long the text around it is. The language that picks a threshold is told from the text's own
function words, never from a language column.

All labelled texts are learned from. One task trains a first network on a share of them; then tasks go on from it side
by side, each with its own share, and what they changed is averaged.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.labels import labelled_texts
from meterflow.llm.words import letter_bytes, mix, split_words, text_slices
from meterflow.session import new_output_dir

WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 8
STEM_BYTES = 4
MIN_TEXTS = 5  # a word or stem has a vector of its own if this many training texts hold it; all others share one
MIN_SHARE = 1e-5  # and if this share of them does, so that the model stays small however many texts there are
SHARD_TEXTS = 6400  # about so many texts train one network
PIECE = 1 << 16  # parameters averaged at a time
TRAINING_STEPS = 20_000  # texts seen in training; small samples are gone through more often
CALIBRATION_SHARE = 5  # one in five training texts sets thresholds and is not trained on
HOLD_OUT_FOLDS = 5

#: Frequent function words by which a text's language is told.
FUNCTION_WORDS = {
    "en": "the of and to in is that for with was on are this be",
    "de": "der die und das den von zu mit ist nicht ein dem auf für",
    "fr": "le les des et une est dans pour qui sur du pas au avec",
    "es": "el los y del las por con para una su al lo como más",
}


class ToxicityModel(NamedTuple):
    known: np.ndarray  # sorted hashes of words and stems; the k-th has vector k + 1
    vectors: np.ndarray  # (words + 1, DIMENSIONS)
    filters: list[np.ndarray]  # per width: (width, DIMENSIONS, FILTERS)
    offsets: np.ndarray  # per filter
    output: np.ndarray  # per filter, then the bias
    languages: np.ndarray  # (words + 1, languages): marks function words
    thresholds: np.ndarray  # log odds per language, then for texts without function words


def text_words(texts: pa.Array):
    table = letter_bytes()
    for first, end, content, offsets in text_slices(texts):
        words = split_words(content, offsets, table)
        stems = mix(words.head & np.uint64((1 << 8 * STEM_BYTES) - 1))
        yield first, end - first, np.stack([words.hash, stems], axis=1), words.row


def word_rows(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Vector number of each hash, 0 for those without a vector."""
    if not len(known):
        return np.zeros(hashes.shape, np.int64)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at + 1, 0)


def responses(vectors: np.ndarray, filters: list[np.ndarray]):
    """Per width, the response of its filters at each place of one padded text."""
    for kernel in filters:
        width = len(kernel)
        size = len(vectors) - width + 1
        yield sum(vectors[k : k + size] @ kernel[k] for k in range(width))


def new_network(words: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Random parameters (word vectors, filters by width, offsets, output) and their sums of squared gradients."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 0.1, (words + 1, DIMENSIONS))
    filters = [rng.normal(0, 0.3, (w, DIMENSIONS, FILTERS)) for w in WIDTHS]
    values = [vectors, *filters, np.zeros(len(WIDTHS) * FILTERS), np.append(rng.normal(0, 0.3, len(WIDTHS) * FILTERS), -1.0)]
    return values, [np.full_like(x, 1e-6) for x in values]


def train_network(values: list[np.ndarray], sums: list[np.ndarray], texts: list[np.ndarray], y: np.ndarray, passes: int, rate: float = 0.1) -> None:
    """Adaptive-gradient descent in place, one text at a time; only the strongest place of each filter gets a gradient."""
    rng = np.random.default_rng(0)
    vectors, *filters, offsets, output = values

    def step(value, total, gradient, at=...):
        total[at] += gradient**2
        value[at] -= rate * gradient / np.sqrt(total[at])

    for _ in range(passes):
        for k in rng.permutation(len(texts)):
            ids = texts[k]
            x = vectors[ids].sum(1)
            best = [(r.argmax(0), r.max(0)) for r in responses(x, filters)]
            raw = np.concatenate([b for _, b in best]) + offsets
            hidden = np.append(np.maximum(raw, 0), 1.0)
            error = 1 / (1 + np.exp(-np.clip(hidden @ output, -30, 30))) - y[k]
            if abs(error) < 0.01:
                continue
            back = error * output[:-1] * (raw > 0)
            step(output, sums[-1], error * hidden)
            for j, (kernel, (at, _)) in enumerate(zip(filters, best)):
                part = back[j * FILTERS : (j + 1) * FILTERS]
                for o in range(len(kernel)):
                    to_vector = kernel[o] * part
                    step(kernel, sums[1 + j], x[at + o].T * part, o)
                    unique, inverse = np.unique(ids[at + o], return_inverse=True)
                    gradient = np.zeros((len(unique), DIMENSIONS))
                    np.add.at(gradient, inverse.reshape(-1, 2), to_vector.T[:, None])
                    step(vectors, sums[0], gradient, unique)
            step(offsets, sums[-2], back)


def padded(ids: np.ndarray) -> np.ndarray:
    """Texts shorter than the widest filter are filled up with the shared word."""
    return np.concatenate([ids, np.zeros((max(WIDTHS) - 1, 2), np.int64)])


def cut_rows(values: np.ndarray, row: np.ndarray, count: int) -> list[np.ndarray]:
    return np.split(values, np.searchsorted(row, np.arange(1, count)))


def count_words(batches):
    """In how many texts of each batch every word and stem occurs."""
    for batch in batches:
        found = [np.unique(part) for _, count, hashes, row in text_words(batch.column("text")) for part in cut_rows(hashes, row, count)]
        unique, seen = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(unique.view(np.int64)), pa.array(seen)], ["hash", "seen"])


def known_words(texts: DataFrame, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the words with vectors of their own, and the marks of function words."""
    seen = texts.select("text").mapInArrow(count_words, "hash long, seen long").groupBy("hash").agg(F.sum("seen").alias("seen"))
    frequent = seen.where(F.col("seen") >= max(MIN_TEXTS, MIN_SHARE * count)).select("hash").toArrow()["hash"].to_numpy().view(np.uint64)
    function_words = [np.concatenate([h[:, 0] for _, _, h, _ in text_words(pa.array([listed]))]) for listed in FUNCTION_WORDS.values()]
    known = np.union1d(frequent, np.concatenate(function_words))
    languages = np.zeros((len(known) + 1, len(function_words)), np.float32)
    for k, hashes in enumerate(function_words):
        languages[word_rows(hashes, known), k] = 1
    return known, languages


def best_threshold(odds: np.ndarray, toxic: np.ndarray, clean: np.ndarray, otherwise: float) -> float:
    """The log odds that part the classes with the fewest errors, midway in the gap; ``otherwise`` if a class is rare.

    ``toxic`` and ``clean`` count the texts with each of the ascending ``odds``.
    """
    if min(toxic.sum(), clean.sum()) < 10:
        return otherwise
    errors = np.append(0, np.cumsum(toxic)) + np.append(np.cumsum(clean[::-1])[::-1], 0)
    cuts = np.concatenate([odds[:1] - 1, (odds[1:] + odds[:-1]) / 2, odds[-1:] + 1])
    return float(np.median(cuts[errors == errors.min()]))


def calibrated(model: ToxicityModel, texts: DataFrame) -> ToxicityModel:
    """Thresholds from all ``texts``, whose log odds are counted in steps of a thousandth."""

    def score(batches):
        for batch in batches:
            odds, language = log_odds(batch.column("text"), model)
            steps = np.round(np.clip(odds, -30, 30) * 1000).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(language), pa.array(steps), batch.column("y")], ["language", "step", "y"])

    scored = texts.select("text", "y").mapInArrow(score, "language long, step int, y int")
    found = scored.groupBy("language", "step").agg(F.sum("y").alias("toxic"), F.sum(1 - F.col("y")).alias("clean")).toPandas()

    def threshold(rows: pd.DataFrame, otherwise: float) -> float:
        rows = rows.groupby("step")[["toxic", "clean"]].sum().sort_index()
        return best_threshold(rows.index.to_numpy() / 1000, rows["toxic"].to_numpy(), rows["clean"].to_numpy(), otherwise)

    overall = threshold(found, 0.0)
    return model._replace(thresholds=np.array([threshold(found[found["language"] == k], overall) for k in range(len(model.thresholds))]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, folds: int = HOLD_OUT_FOLDS, shard_texts: int = SHARD_TEXTS) -> ToxicityModel | None:
    """Learn from all labelled documents outside hold-out fold 0. None if there is no labelled text to learn from."""
    spark = docs.sparkSession
    folder = new_output_dir(spark, "toxicity_texts")
    labelled_texts(docs, labels, "toxic", folds).write.parquet(folder)
    texts = spark.read.schema("text string, y int, place long").parquet(folder)
    count = texts.count()
    if not count:
        return None
    known, languages = known_words(texts, count)
    held = F.pmod("place", F.lit(CALIBRATION_SHARE)) == 0
    shards = max(1, round(count * (1 - 1 / CALIBRATION_SHARE) / shard_texts))
    dealt = texts.where(~held).select("text", "y", F.pmod(F.xxhash64("place"), F.lit(shards)).cast("int").alias("shard"))

    def train(rows: pd.DataFrame, values: list[np.ndarray], sums: list[np.ndarray], steps: int) -> None:
        rows = rows.sort_values(["text", "y"]).sample(frac=1, random_state=0)
        ids = [padded(word_rows(part, known)) for _, n, hashes, row in text_words(pa.array(rows["text"])) for part in cut_rows(hashes, row, n)]
        train_network(values, sums, ids, rows["y"].to_numpy(float), 1 + steps // len(ids))

    def first(rows: pd.DataFrame) -> pd.DataFrame:
        values, sums = new_network(len(known))
        train(rows, values, sums, TRAINING_STEPS)
        return pd.DataFrame({"values": [flat(values).tobytes()], "sums": [flat(sums).tobytes()]})

    def further(rows: pd.DataFrame) -> pd.DataFrame:
        values, sums = cut_like(start, shapes), cut_like(start_sums, shapes)
        train(rows, values, sums, 0)
        return changed_pieces(flat(values) - start)

    def average(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"piece": [key[0]], "change": [mean_change(rows).tobytes()]})

    shapes = [x.shape for x in new_network(len(known))[0]]
    found = dealt.where("shard = 0").groupBy().applyInPandas(first, "values binary, sums binary").collect()
    start, start_sums = (np.frombuffer(found[0][n], np.float32) if found else flat(v) for n, v in zip(("values", "sums"), new_network(len(known))))
    learned = start.copy()
    if shards > 1:
        changes = dealt.where("shard > 0").groupBy("shard").applyInPandas(further, "piece int, place binary, change binary")
        for piece, change in changes.groupBy("piece").applyInPandas(average, "piece int, change binary").collect():
            learned[piece : piece + PIECE] += np.frombuffer(change, np.float32)[: len(learned) - piece]
    vectors, *filters, offsets, output = (x.astype(np.float32) for x in cut_like(learned, shapes))
    return calibrated(ToxicityModel(known, vectors, filters, offsets, output, languages, np.zeros(languages.shape[1] + 1)), texts.where(held))


def changed_pieces(change: np.ndarray) -> pd.DataFrame:
    """The parameters that one shard moved, by piece: a shard knows few of the words, however many the model has."""
    pieces = [(k, change[k : k + PIECE]) for k in range(0, len(change), PIECE)]
    moved = [(k, part, np.flatnonzero(part).astype(np.uint16)) for k, part in pieces if part.any()]
    return pd.DataFrame([(k, at.tobytes(), part[at].tobytes()) for k, part, at in moved], columns=["piece", "place", "change"])


def mean_change(rows: pd.DataFrame) -> np.ndarray:
    """The mean change of a piece's parameters, each over the shards that moved it."""
    total, moved = np.zeros(PIECE), np.zeros(PIECE)
    for place, change in zip(rows["place"], rows["change"]):
        at = np.frombuffer(place, np.uint16)
        total[at] += np.frombuffer(change, np.float32)
        moved[at] += 1
    return (total / np.maximum(moved, 1)).astype(np.float32)


def flat(values: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([x.ravel() for x in values]).astype(np.float32)


def cut_like(values: np.ndarray, shapes: list[tuple[int, ...]]) -> list[np.ndarray]:
    """Undo ``flat``."""
    ends = np.cumsum([int(np.prod(shape)) for shape in shapes])
    return [part.reshape(shape).astype(float) for part, shape in zip(np.split(values, ends[:-1]), shapes)]


def log_odds(texts: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of toxicity of whole texts, and the number of each text's language."""
    odds, language = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
    pad = max(WIDTHS) - 1
    for first, count, hashes, row in text_words(texts):
        # All texts of the run lie in one array, each followed by its padding, so that no filter spans two texts.
        length = np.bincount(row, minlength=count) + pad
        start = np.append(0, np.cumsum(length))
        ids = np.zeros((start[-1], 2), np.int64)
        ids[np.arange(len(row)) + pad * row] = word_rows(hashes, model.known)
        best = []
        for kernel in model.filters:
            # Each offset's share of a response depends on one word only, so it is worked out once per known word.
            size = len(ids) - len(kernel) + 1
            answer = np.zeros((len(ids), FILTERS), np.float32)
            for k in range(len(kernel)):
                per_word = model.vectors @ kernel[k]
                answer[:size] += per_word[ids[k : k + size, 0]]
                answer[:size] += per_word[ids[k : k + size, 1]]
            valid = np.arange(len(ids)) < np.repeat(start[1:] - len(kernel) + 1, length)
            answer[~valid] = -np.inf
            best.append(np.maximum.reduceat(answer, start[:-1], axis=0))
        hidden = np.maximum(np.concatenate(best, axis=1) + model.offsets, 0)
        odds[first : first + count] = hidden @ model.output[:-1] + model.output[-1]
        votes = np.add.reduceat(model.languages[ids[:, 0]], start[:-1], axis=0)
        language[first : first + count] = np.where(votes.max(1) > 0, votes.argmax(1), votes.shape[1])
    return odds, language


def score_texts(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    odds, language = log_odds(texts, model)
    return 1 / (1 + np.exp(-np.clip(odds - model.thresholds[language], -30, 30)))


def toxicity_score(text: Column, model: ToxicityModel | None) -> Column:
    """Toxicity of a whole text, 0 to 1; 0.5 is the threshold of its language. NULL reads as the empty text.

    Without a model (nothing labelled) every score is 0.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(texts, model) if model else np.zeros(len(texts)))

    return score(text)
