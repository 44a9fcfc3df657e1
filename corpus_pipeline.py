"""Preparing a corpus for training, stage by stage: from raw documents to token ids of the final mix.

Each stage takes (spark, docs, data_dir) and works on all that the stage before it kept. Its result is written
to the cluster's shared folder and read again by the next, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.bpe import encode_text
from meterflow.llm.mixing import mixed_documents
from meterflow.llm.quality import fit_quality, quality_score
from meterflow.llm.queries import QUALITY_THRESHOLD, table, tokenizer_path
from meterflow.llm.repeats import remove_repeats
from meterflow.llm.simhash import drop_near_duplicates
from meterflow.session import new_output_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, learned from the labelled ones, rejects."""
    model = fit_quality(docs, table(spark, data_dir, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= QUALITY_THRESHOLD)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group with like fingerprints."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 13 or more words that an earlier document has; texts without any stay as they are."""
    found = remove_repeats(docs, window=13)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    changed = found.withColumn("text", text)
    length = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return changed.withColumn("n_chars", length).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources are mixed by their weights."""
    return mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's token ids."""
    return docs.withColumn("token_ids", encode_text(F.col("text"), tokenizer_path()))


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_by_source),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    folder = new_output_dir(spark, "corpus")
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
