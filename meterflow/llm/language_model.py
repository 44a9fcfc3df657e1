"""Scoring texts with a word bigram model smoothed by deleted interpolation.

The chance of a word mixes three estimates: its share among what follows the word before it, its share among all
words, and an equal share for every known word. How much each counts depends on how often the word before was
seen. These weights are learned by expectation-maximisation on deleted counts: each training token is judged by
the counts that the rest of the corpus has.

Texts are worked on in blocks of bounded size. Each block asks once for every distinct n-gram it has; the
n-grams' owners add up the counts of all blocks and send the sums back. So no task holds the counts of the whole
corpus, and a frequent n-gram costs one entry per block. To learn the weights, tokens are counted on a logarithmic
grid of half powers of two; each token is then scored from its exact counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.words import mix, plain_bytes, split_words, text_slices
from meterflow.session import new_output_dir

BLOCK_BYTES = 8 << 20
#: Bytes by which an owner tells its words and pairs apart. Owners get more as the corpus grows, not larger, so
#: about one pair in 10 ** 8 is confused with another at any size, and no word.
KEY_BYTES = (7, 6)
START, END = np.uint64(1 << 56), np.uint64(2 << 56)  # stand before and after every text
WORD, PAIR = 0, 1
ADDED = 0.1  # count added to every word in the base score
CONTEXT_BUCKETS = (1, 2, 4, 16, 128, 1024, 16384)  # how often the word before was seen
LEVELS = 64
CELLS = (len(CONTEXT_BUCKETS) + 1) * LEVELS * LEVELS
ROUNDS = 60

ASKED = "part long, block long, kind int, keys binary, counts binary"
ANSWERED = "block long, part long, kind int, counts binary"
SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, counts binary, deleted array<long>, vocabulary long, train_tokens long"


def block_grams(docs: pa.Table):
    """The tokens of a block's texts, one start and one end each, and its distinct words and word pairs.

    Returns the text of each token (without starts), and for each kind the keys ordered by owner, and the key of
    each token; words are also looked up as the word before.
    """
    lower = plain_bytes()
    lower[ord("A") : ord("Z") + 1] += 32
    texts = docs["text"].combine_chunks()
    _, _, content, offsets = next(text_slices(texts, 1 << 62))
    words = split_words(content, offsets, lower)
    tokens = np.bincount(words.row, minlength=len(texts)) + 2
    ends = np.cumsum(tokens)
    sequence = np.zeros(ends[-1], np.uint64)
    sequence[np.arange(len(words.row)) + 2 * words.row + 1] = words.hash
    sequence[ends - tokens], sequence[ends - 1] = START, END
    row = np.repeat(np.arange(len(texts)), tokens)
    token = np.ones(len(sequence), bool)
    token[ends - tokens] = False
    at = np.flatnonzero(token)
    pairs = mix(sequence[at - 1] * np.uint64(0x165667B19E3779F9) + sequence[at])
    return row[at], at, sequence, pairs


def by_owner(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys ordered by the part that owns them, the place of each key among them, and each part's start."""
    unique, place = np.unique(keys, return_inverse=True)
    owner = (mix(unique) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(owner, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return unique[order], rank[place], np.searchsorted(owner[order], np.arange(parts + 1))


def pack(values: np.ndarray) -> bytes:
    """Whole numbers from 0 as compressed bytes, those of one place value together."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(4, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    size = int.from_bytes(packed[:4], "little")
    planes = np.frombuffer(pa.decompress(packed[4:], 8 * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).reshape(-1).view("<u8")


def pack_keys(keys: np.ndarray, width: int) -> bytes:
    """Ascending keys by their ``width`` highest bytes, each as its distance from the one before."""
    return pack(np.diff(keys >> np.uint64(64 - 8 * width), prepend=np.uint64(0)))


def ask_counts(parts: int):
    def ask(docs: pa.Table) -> pa.Table:
        row, at, sequence, pairs = block_grams(docs)
        train = ~docs["held_out"].to_numpy()
        known = np.zeros(len(sequence))
        known[at] = train[row]
        first = np.flatnonzero(sequence == START)
        known[first] = train
        tables = []
        for kind, keys, weight in ((WORD, sequence, known), (PAIR, pairs, train[row])):
            unique, place, cuts = by_owner(keys, parts)
            counts = np.bincount(place, weight, len(unique))
            some = np.flatnonzero(np.diff(cuts))
            spans = [slice(*cuts[part : part + 2]) for part in some]
            tables.append(
                pa.table(
                    {
                        "part": some, "block": np.full(len(some), docs["block"][0].as_py()), "kind": np.full(len(some), kind, np.int32),
                        "keys": [pack_keys(unique[s], KEY_BYTES[kind]) for s in spans], "counts": [pack(counts[s]) for s in spans],
                    }
                )
            )
        return pa.concat_tables(tables)

    return ask


def add_counts(asked: pa.Table) -> pa.Table:
    """Sum the counts of all blocks for one part's n-grams; also the number of its known words and their tokens."""
    answers = []
    for kind in (WORD, PAIR):
        some = asked.filter(pc.equal(asked["kind"], kind))
        if not len(some):
            continue
        keys = np.concatenate([np.cumsum(unpack(k), dtype=np.uint64) for k in some["keys"].to_pylist()])
        counts = [unpack(c) for c in some["counts"].to_pylist()]
        unique, place = np.unique(keys, return_inverse=True)
        totals = np.bincount(place, np.concatenate(counts), len(unique))
        found = np.split(totals[place], np.cumsum([len(c) for c in counts])[:-1])
        answers.append(some.select(["block", "part", "kind"]).append_column("counts", pa.array([pack(f) for f in found], pa.binary())))
        if kind == WORD:
            known = totals[unique != START >> np.uint64(64 - 8 * KEY_BYTES[WORD])]
            sums = {"block": -1, "part": some["part"][0].as_py(), "kind": WORD, "counts": pack(np.array([(known > 0).sum(), known.sum()]))}
            answers.append(pa.Table.from_pylist([sums], answers[0].schema))
    return pa.concat_tables(answers)


def grid_cells(before: np.ndarray, pair: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The cell of each token, from the counts of the word before, of both together and of the word itself."""
    share = np.where(pair > 0, 1 + np.round(2 * np.log2(np.maximum(before, 1) / np.maximum(pair, 1))), 0)
    level = np.where(word > 0, 1 + np.round(2 * np.log2(np.maximum(word, 1))), 0)
    bucket = np.searchsorted(CONTEXT_BUCKETS, before, side="right")
    return ((bucket * LEVELS + np.minimum(share, LEVELS - 1)) * LEVELS + np.minimum(level, LEVELS - 1)).astype(np.uint16)


def text_counts(parts: int):
    """Score a block's texts by single words, and pack each text's counts for the mixed model: those of its start and words, then of its pairs."""

    def counts_of(docs: pa.Table, answers: pa.Table) -> pa.Table:
        schema = pa.schema(
            [("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("log_counts", pa.float64()), ("counts", pa.binary()),
             ("deleted", pa.list_(pa.int64())), ("vocabulary", pa.int64()), ("train_tokens", pa.int64())]
        )
        if not len(docs):  # the sums of the parts' words belong to no block
            sums = np.sum([unpack(c) for c in answers["counts"].to_pylist()], axis=0)
            return pa.Table.from_pylist([{"vocabulary": int(sums[0]), "train_tokens": int(sums[1])}], schema)
        row, at, sequence, pairs = block_grams(docs)
        counts = []
        for kind, keys in ((WORD, sequence), (PAIR, pairs)):
            some = answers.filter(pc.equal(answers["kind"], kind)).sort_by("part")
            totals = np.concatenate([unpack(c) for c in some["counts"].to_pylist()]).astype(np.int64)
            counts.append(totals[by_owner(keys, parts)[1]])
        word, before, pair = counts[0][at], counts[0][at - 1], counts[1]
        train = ~docs["held_out"].to_numpy()
        size = len(docs)
        own = train[row]
        deleted = np.bincount(grid_cells(before[own] - 1, pair[own] - 1, word[own] - 1), minlength=CELLS)
        ends = np.append(0, np.cumsum(np.bincount(row, minlength=size))).tolist()
        texts = [pack(np.concatenate([counts[0][first + k : end + k + 1], pair[first:end]])) for k, (first, end) in enumerate(zip(ends, ends[1:]))]
        return pa.table(
            {
                "doc_id": docs["doc_id"], "held_out": docs["held_out"],
                "n_tokens": pa.array(np.bincount(row, minlength=size)), "n_known": pa.array(np.bincount(row, word > 0, size).astype(np.int64)),
                "log_counts": pa.array(np.bincount(row, np.log10(word + ADDED), size)),
                "counts": pa.array(texts, pa.binary()),
                "deleted": pa.array([deleted, *[None] * (size - 1)], pa.list_(pa.int64())),
                "vocabulary": pa.nulls(size, pa.int64()), "train_tokens": pa.nulls(size, pa.int64()),
            }
        ).cast(schema)

    return counts_of


def fit_weights(deleted: np.ndarray, vocabulary: int, tokens: int) -> np.ndarray:
    """How much each of the three estimates counts after a word of each bucket, by expectation-maximisation over the deleted counts."""
    cell = np.arange(CELLS)
    level, share, bucket = cell % LEVELS, cell // LEVELS % LEVELS, cell // LEVELS**2
    estimates = np.stack(
        [np.where(share > 0, 2.0 ** ((1 - share) / 2), 0), np.where(level > 0, 2.0 ** ((level - 1) / 2) / max(tokens, 1), 0), np.full(CELLS, 1 / (vocabulary + 1))], axis=1
    )
    weights = np.full((len(CONTEXT_BUCKETS) + 1, 3), 1 / 3)
    weights[0] = 0, 0.5, 0.5  # nothing is known to follow a word never seen
    for _ in range(ROUNDS):
        parts = estimates * weights[bucket]
        parts *= (deleted / parts.sum(1))[:, None]
        totals = np.stack([np.bincount(bucket, parts[:, k], len(weights)) for k in range(3)], axis=1) + [1e-3, 1e-3, 1]
        totals[0, 0] = 0
        weights = totals / totals.sum(1, keepdims=True)
    return weights


def text_score(words: np.ndarray, pairs: np.ndarray, weights: np.ndarray, vocabulary: int, tokens: int) -> float:
    """log10 of a text's mixed probability, from the counts of its start and words and of each with the one before."""
    before = words[:-1]
    weight = weights[np.searchsorted(CONTEXT_BUCKETS, before, side="right")]
    chance = weight[:, 0] * pairs / np.maximum(before, 1) + weight[:, 1] * words[1:] / max(tokens, 1) + weight[:, 2] / (vocabulary + 1)
    return float(np.log10(chance).sum())


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """log10 probability of every whole text, learned from all texts that are not ``held_out``.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (single words with 0.1 added to every
    count) and score (the mixed model). Letters A-Z count as lower case; every text has an end token, also an
    empty or NULL one. A word never seen in training counts as one unknown word.
    """
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + size // BLOCK_BYTES
    blocks = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), held_out.alias("held_out"), F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(parts)).alias("block"))
    answers = blocks.groupBy("block").applyInArrow(ask_counts(parts), ASKED).groupBy("part").applyInArrow(add_counts, ANSWERED)
    folder = new_output_dir(docs.sparkSession, "language-model")
    blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(text_counts(parts), SCORED).write.option("compression", "zstd").parquet(folder)
    found = docs.sparkSession.read.schema(SCORED).parquet(folder)

    sums = found.agg(F.max("vocabulary"), F.max("train_tokens")).first()
    vocabulary, tokens = sums[0] or 0, sums[1] or 0
    deleted = np.zeros(CELLS)
    for cell, count in found.select(F.posexplode("deleted")).where("col > 0").groupBy("pos").agg(F.sum("col")).collect():
        deleted[cell] = count
    weights = fit_weights(deleted, vocabulary, tokens)

    @F.arrow_udf("double")
    def score(counts: pa.Array) -> pa.Array:
        found = (unpack(c.as_py()).astype(np.int64) for c in counts)  # one more word, the start, than pairs
        return pa.array([text_score(c[: len(c) // 2 + 1], c[len(c) // 2 + 1 :], weights, vocabulary, tokens) for c in found], pa.float64())

    base = F.col("log_counts") - F.col("n_tokens") * F.lit(float(np.log10(tokens + ADDED * (vocabulary + 1))))
    return found.where("n_tokens IS NOT NULL").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), score("counts").alias("score")
    )
