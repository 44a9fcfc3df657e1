"""Labelled training samples shared by the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_fold(key: Column, folds: int) -> Column:
    """Fold 0 to ``folds`` - 1 of a row, from the CRC-32 of its key's text; NULL keys fall in fold 0."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, max_docs: int) -> DataFrame:
    """At most ``max_docs`` labelled texts outside fold 0, as (text, y); which ones is fixed by a hash of the key.

    The sample is picked on keys alone, so only its own texts are read and moved.
    """
    known = (
        labels.select(F.col("doc_id").alias("label_id"), F.col(label).alias("y"))
        .where(F.col("y").isin(0, 1) & (hash_fold(F.col("label_id"), folds) != 0))
        .orderBy(F.xxhash64("label_id"), "label_id", "y")
        .limit(max_docs)
    )
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    return texts.join(F.broadcast(known), texts["doc_id"] == known["label_id"]).select("text", F.col("y").cast("int").alias("y"))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, folds: int) -> DataFrame:
    """All labelled texts outside fold 0, as (text, y, place); ``place`` is a hash of the key, to deal them out by.

    Texts and labels are always merged by key: labels grow with the texts, so they must not be sent to every task.
    """
    known = labels.select(F.col("doc_id").alias("label_id"), F.col(label).cast("int").alias("y"))
    known = known.where(F.col("y").isin(0, 1) & (hash_fold(F.col("label_id"), folds) != 0))
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull() & (hash_fold(F.col("doc_id"), folds) != 0))
    return texts.join(known.hint("merge"), texts["doc_id"] == known["label_id"]).select("text", "y", F.xxhash64("label_id").alias("place"))
