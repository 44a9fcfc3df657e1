"""Drawing the documents that are most like a target text collection, by importance resampling over hashed n-grams.

Words and pairs of words fall into buckets by CRC-32. A bucket's gain is the log of its share in the target over its
share in the corpus, and a document weighs the mean gain of its words and pairs. Adding Gumbel noise to the weights
and taking the highest sums draws documents without replacement in proportion to their importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.crc import crc32_spans
from meterflow.llm.words import text_slices
from meterflow.session import checkpoint_root

BUCKETS = 10_000
LONGEST_RUN = 2
SPACE = 0x20
SLICE_BYTES = 1 << 19


def word_bytes() -> np.ndarray:
    """Digits, letters and all bytes beyond ASCII belong to words; A-Z count as lower case, everything else as a space."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    table[:128][[not chr(b).isalnum() for b in range(128)]] = SPACE
    return table


WORD_BYTES = word_bytes()


def text_buckets(texts: pa.Array, buckets: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: first text, end, words of each text, and each n-gram's text and bucket, repeats included."""
    for begin, stop, content, offsets in text_slices(texts, SLICE_BYTES):
        content = np.insert(content, offsets[1:], SPACE)  # so that no word goes on in the next text
        offsets = offsets + np.arange(len(offsets))
        plain = WORD_BYTES[content]
        kept = plain != SPACE
        kept[1:] |= kept[:-1].copy()  # words, and one space after each
        joined = plain[kept]
        end = np.flatnonzero(joined == SPACE)
        start = np.append(0, end[:-1] + 1)[: len(end)]
        text = np.searchsorted(offsets, np.flatnonzero(kept)[end], side="right") - 1
        grams, owners = [], []
        for length in range(1, LONGEST_RUN + 1):
            head = np.flatnonzero(text[: len(text) - length + 1] == text[length - 1 :])
            grams.append(crc32_spans(joined, start[head], end[head + length - 1]) % np.uint32(buckets))
            owners.append(text[head])
        yield begin, stop, np.bincount(text, minlength=stop - begin), np.concatenate(owners), np.concatenate(grams)


def bucket_counts(docs: DataFrame, buckets: int) -> DataFrame:
    """How many n-grams of all texts fall into each bucket: bucket, n. Buckets without any have no row."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for *_, grams in text_buckets(batch.column(0), buckets):
                total += np.bincount(grams, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": some, "n": total[some]})

    return docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """Each bucket's gain, 1000 * ln(share in the target / share in the corpus), rounded down; every bucket counts once more than seen."""
    corpus, wanted = bucket_counts(docs, buckets), bucket_counts(target, buckets).withColumnRenamed("n", "wanted")
    both = docs.sparkSession.range(buckets).withColumnRenamed("id", "bucket").join(corpus, "bucket", "left").join(wanted, "bucket", "left").na.fill(0)
    everything = Window.partitionBy()
    s, t = F.sum("n").over(everything) + buckets, F.sum("wanted").over(everything) + buckets
    ratio = (F.col("wanted") + 1).cast("double") * s / ((F.col("n") + 1).cast("double") * t)
    return np.array([row["gain"] for row in both.select("bucket", F.floor(1000 * F.log(ratio)).alias("gain")).orderBy("bucket").collect()], np.int64)


def document_weight(text: Column, gains: np.ndarray) -> Column:
    """(``n_words``, ``n_features``, ``weight``) of a whole text; all 0 without words."""

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        columns = np.zeros((3, len(texts)), np.int64)
        for begin, stop, words, owner, grams in text_buckets(texts, len(gains)):
            features = np.bincount(owner, minlength=stop - begin)
            total = np.bincount(owner, gains[grams], stop - begin).astype(np.int64)
            columns[:, begin:stop] = words, features, total // np.maximum(features, 1)
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_words", "n_features", "weight"])

    return weigh(text)


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, those most like the ``text`` of ``target`` first.

    Returns for every document doc_id, n_features, weight, score and rank: 1, 2, 3... in order of drawing, NULL if
    not drawn. Ties go to the smaller doc_id. Texts are read whole; NULL reads as empty. A NULL doc_id comes first in
    ties. The same documents give the same draw on every run.
    """
    checkpoint_root(docs.sparkSession)
    gains = bucket_gains(docs, target, buckets)
    found = docs.select("doc_id", document_weight(F.col("text"), gains).alias("found")).select("doc_id", "found.*")
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = found.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))).checkpoint()

    # Scores are whole thousandths, so however many documents there are, they share a bounded number of scores. Counts per
    # score tell where each begins in the ranking, and no score is frequent, as noise spreads even equal documents.
    able = F.col("n_words") >= min_words
    sizes = scored.where(able).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    above = Window.orderBy(F.desc("score"))
    starts = sizes.select(
        F.col("score").alias("of"), (F.sum("n").over(above) - F.col("n")).alias("ahead"), F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("drawn")
    ).where("ahead < drawn")
    within = F.row_number().over(Window.partitionBy("score", able).orderBy("doc_id", "n_features", "weight"))
    placed = scored.withColumn("place", within).join(F.broadcast(starts), able & (F.col("score") == F.col("of")), "left")
    rank = F.col("ahead") + F.col("place")
    return placed.select("doc_id", "n_features", "weight", "score", F.when(rank <= F.col("drawn"), rank).alias("rank"))
