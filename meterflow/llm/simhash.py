"""Near-duplicate documents by SimHash, found through the bit counts of fingerprint segments.

A fingerprint's 64 bits form 32 segments of two. The bit counts of the segments place it as a point in a
space where the Manhattan distance is never above the number of differing bits, so points further apart than
the limit can be ruled out. Points within the limit d differ in at most d of the grid's axis groups; with
d + GROUPS_ALIKE groups, they agree in GROUPS_ALIKE whole groups at least, and share the grid cell these span.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.components import connected_components
from meterflow.session import checkpoint_root

SEED = 42
GROUPS_ALIKE = 3
CELL_ROWS = 8192  # larger cells are compared block by block, each pair of blocks in a group of its own
SHINGLES_AT_ONCE = 1 << 16


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """Each bit is set if it is set in more than half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words)] if len(words) < shingle_words else list(map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, len(shingles))
    ones = sum(
        np.unpackbits(hashes[k : k + SHINGLES_AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
        for k in range(0, len(hashes), SHINGLES_AT_ONCE)
    )
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """64-bit SimHash of a whole text as a (signed) long; texts without words, and NULL, have fingerprint 0."""

    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        found = (text_fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words) for t in pc.cast(texts, pa.binary()))
        return pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return of_texts(text)


def segment_counts(bits: Column) -> Column:
    """The bit count of each two-bit segment, written in place as 00, 01 or 11.

    So written, two points' Manhattan distance is the number of bits in which they differ.
    """
    odd = F.lit(0x5555555555555555)
    next_bit = F.shiftrightunsigned(bits, 1)
    return bits.bitwiseOR(next_bit).bitwiseAND(odd).bitwiseOR(F.shiftleft(bits.bitwiseAND(next_bit).bitwiseAND(odd), 1))


def grid_cells(point: Column, max_bits: int) -> Column:
    """The cells that hold a point: one for every choice of GROUPS_ALIKE axis groups."""
    groups = max_bits + GROUPS_ALIKE
    edges = [2 * (32 * k // groups) for k in range(groups + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    chosen = [sum(c) for c in combinations(masks, GROUPS_ALIKE)]
    signed = [m - (1 << 64) if m >> 63 else m for m in chosen]
    return F.array(*[F.struct(F.lit(k).alias("choice"), point.bitwiseAND(F.lit(m)).alias("counts")) for k, m in enumerate(signed)])


def star_links(bits: np.ndarray, ids: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint of a cell, the smallest id that links within the cell lead to."""
    odd, one = np.uint64(0x5555555555555555), np.uint64(1)
    counts = ((bits | (bits >> one)) & odd) | ((bits & (bits >> one) & odd) << one)
    order = np.argsort(ids, kind="stable")
    bits, counts, lowest, left = bits[order], counts[order], ids[order].copy(), np.arange(len(ids))
    while len(left):
        root, frontier, left = left[0], left[:1], left[1:]
        while len(frontier) and len(left):
            some, frontier = frontier[:256], frontier[256:]
            near = np.bitwise_count(counts[some, None] ^ counts[left]) <= max_bits
            near[near] = np.bitwise_count((bits[some, None] ^ bits[left])[near]) <= max_bits
            near = near.any(0)
            lowest[left[near]] = lowest[root]
            frontier, left = np.concatenate([frontier, left[near]]), left[~near]
    result = np.empty_like(lowest)
    result[order] = lowest
    return result


def fingerprint_links(classes: DataFrame, max_bits: int) -> DataFrame:
    """Links that join all fingerprints at most ``max_bits`` bits apart, directly or through others: (``low``, ``id``).

    ``classes`` has distinct ``bits`` with an ``id`` each. Every cell adds at most one link per member.
    """

    @F.arrow_udf("array<long>")
    def lowest_linked(bits: pa.Array, ids: pa.Array) -> pa.Array:
        at = bits.offsets.to_numpy()
        flat_bits = bits.values.to_numpy().view(np.uint64)
        flat_ids = ids.values.to_numpy()
        base = ids.offsets.to_numpy()[0] - at[0]
        parts = [star_links(flat_bits[a:b], flat_ids[a + base : b + base], max_bits) for a, b in zip(at, at[1:])]
        return pa.ListArray.from_arrays(pa.array(at - at[0]), pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64)))

    cells = classes.select("bits", "id", F.explode(grid_cells(segment_counts(F.col("bits")), max_bits)).alias("cell")).select("bits", "id", "cell.*")
    shared = cells.groupBy("choice", "counts").agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / CELL_ROWS)
    members = (
        cells.join(shared, ["choice", "counts"])
        .withColumn("block", F.pmod(F.xxhash64("bits"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .groupBy("choice", "counts", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
        .agg(F.collect_list(F.struct("bits", "id")).alias("members"))
        .where(F.size("members") > 1)
    )
    linked = members.select(F.col("members.id").alias("ids"), lowest_linked(F.col("members.bits"), F.col("members.id")).alias("lows"))
    return linked.select(F.explode(F.arrays_zip("lows", "ids")).alias("link")).select(F.col("link.lows").alias("low"), F.col("link.ids").alias("id")).where("low != id").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints lie within ``max_bits`` bits, also through others: doc_id, bits, component_id.

    ``component_id`` is the smallest ``doc_id`` reachable, itself included. Texts without words share
    fingerprint 0 and are linked like any other. Documents with a NULL ``doc_id`` keep it NULL and get the
    component of their fingerprint's other documents, or NULL if there are none. Each distinct fingerprint is
    compared once, however many copies it has.
    """
    checkpoint_root(docs.sparkSession)
    marked = docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("bits")).checkpoint()
    classes = marked.groupBy("bits").agg(F.min("doc_id").alias("id")).where("id IS NOT NULL").checkpoint()
    found = connected_components(fingerprint_links(classes, max_bits))
    components = classes.join(found, classes["id"] == found["node"], "left").select("bits", F.coalesce("component", "id").alias("component_id"))
    return marked.join(components, "bits", "left").select("doc_id", "bits", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep exactly one row of every near-duplicate group, with all its columns.

    It is the one with the smallest ``doc_id``, NULL last, and among those with the smallest hash of its text.
    Documents with a NULL ``doc_id`` link others and are kept like any other.
    """
    checkpoint_root(docs.sparkSession)
    text_hash = F.xxhash64(docs["text"])
    marked = docs.select("doc_id", text_hash.alias("text_hash"), fingerprint(F.col("text"), shingle_words).alias("bits")).checkpoint()
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")).alias("first")
    classes = marked.groupBy("bits").agg(first).withColumn("id", F.col("bits")).checkpoint()
    found = connected_components(fingerprint_links(classes.select("bits", "id"), max_bits))
    groups = classes.join(found, classes["id"] == found["node"], "left").groupBy(F.coalesce("component", "id")).agg(F.min("first").alias("first"))
    kept = groups.select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash"))
    rows = docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]) & (text_hash == kept["kept_hash"]), "left_semi")
    if marked.groupBy("doc_id", "text_hash").count().where("count > 1").isEmpty():
        return rows
    one = F.min_by(F.struct(*docs.columns), F.xxhash64(*docs.columns)).alias("row")
    return rows.groupBy("doc_id", F.xxhash64("text")).agg(one).select("row.*")
