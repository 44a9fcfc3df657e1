"""The text and vector operators applied to whole tables of a data folder.

Each function takes (spark, data_dir) and returns one row per document, page or match. Long results such as
token ids and cleaned texts are given as SHA-256 digests, so that two runs or two systems can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.alignment import align_tokenizers
from meterflow.llm.bpe import decode_tokens, encode_text
from meterflow.llm.labels import hash_fold
from meterflow.llm.language_model import score_documents
from meterflow.llm.mixing import mixing_plan
from meterflow.llm.neighbours import approximate_neighbours
from meterflow.llm.pages import article_texts
from meterflow.llm.quality import fit_quality, quality_score
from meterflow.llm.repeats import remove_repeats
from meterflow.llm.resampling import importance_sample
from meterflow.llm.secret_scan import fit_evidence, labelled_strings, secret_spans, write_spans
from meterflow.llm.simhash import near_duplicates
from meterflow.llm.topk import exact_top_k
from meterflow.llm.toxicity import fit_toxicity, toxicity_score

QUALITY_THRESHOLD = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, and digests of its token ids and of the text decoded from them."""
    path = tokenizer_path()
    ids = table(spark, data_dir, "documents").select("doc_id", encode_text(F.col("text"), path).alias("ids"))
    texts = ids.select("doc_id", "ids", decode_tokens(F.col("ids"), path).alias("decoded"))
    return texts.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 vectors with the highest whole-number inner product for every 50th vector, exactly."""
    return exact_top_k(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the 20 nearest vectors of every 20th vector, from binary codes, ranked by exact inner product."""
    return approximate_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many repeat a passage of 13 or more words of an earlier one, and a digest of the rest."""
    kept = remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text"), window=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash of every document over 3-word shingles, and its near-duplicate group at up to 3 differing bits."""
    found = near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, without menus, notices, adverts and readers' comments."""
    pages = article_texts(table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; ``held_out`` marks those whose labels training never sees."""
    docs = table(spark, data_dir, "documents")
    model = fit_toxicity(docs, table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", (hash_fold(F.col("doc_id"), 5) == 0).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document under single words and under the bigram model; a tenth is held out from learning."""
    return score_documents(table(spark, data_dir, "documents"), hash_fold(F.col("doc_id"), 10) == 0)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix of one and a half times all words, sources weighing 5, 2, 1 in turn."""
    plan = mixing_plan(table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; ``held_out`` marks those whose labels training never sees."""
    docs = table(spark, data_dir, "documents")
    model = fit_quality(docs, table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", (hash_fold(F.col("doc_id"), 5) == 0).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: how many of each fixed pattern, a digest of where those are, and the places of all."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", secret_spans(F.col("text"), fit_evidence(labelled_strings(docs))).alias("found"))
    fixed = F.filter("found", lambda s: s["kind"] < 3)
    counts = [F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{name}") for kind, name in enumerate(("assign", "access", "hex"))]
    return found.select("doc_id", *counts, F.sha2(write_spans(fixed), 256).alias("base_sha256"), write_spans(F.col("found")).alias("spans"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a quarter of the documents with 20 words or more, those most like the benchmark's texts first."""
    return importance_sample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), percent=25, min_words=20)


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer match in every document, and how widely their links are shared."""
    found = align_tokenizers(table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    return found.withColumn("groups_sha256", F.coalesce(F.lower(F.hex("groups_sha256")), F.lit("")))
