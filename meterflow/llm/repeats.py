"""Substring deduplication: passages that an earlier document already has are removed word by word.

Windows are matched by a 64-bit hash of all their words, so among n different windows about n * n / 2 ** 65 are
confused. Of the short word runs in a window, the one with the smallest hash is its seed. The seed decides in which
group the window is compared: equal windows have equal seeds, and neighbouring windows mostly share theirs, so they
travel as one run instead of one by one. Windows that an earlier document has too are marked; together they cover
the maximal repeats of at least ``window`` words. All windows around one frequent seed are in one group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.llm.words import plain_bytes, split_words, text_slices, word_ngrams

SEED_WORDS = 5
GROUP_BYTES = 8 << 20  # text behind the windows that meet in one group
SLICE_BYTES = 2 << 20

MESSAGE = "part long, docs array<long>, starts array<int>, lengths array<int>, windows array<long>, done_docs array<long>, done_starts array<int>, done_lengths array<int>"


def runs(doc: np.ndarray, at: np.ndarray, breaks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Join neighbouring positions of one document: index of each run's first, its document, start and length."""
    new = np.ones(len(at), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + 1)
    if breaks is not None:
        new[1:] |= breaks[1:] != breaks[:-1]
    first = np.flatnonzero(new)
    return first, doc[first], at[first].astype(np.int32), np.diff(np.append(first, len(at))).astype(np.int32)


def first_owner(windows: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each window, the smallest document among those that have an equal one."""
    if not len(windows):
        return doc
    order = np.argsort(windows)
    border = np.flatnonzero(np.append(True, np.diff(windows[order]) != 0))
    least = np.minimum.reduceat(doc[order], border)
    owner = np.empty_like(doc)
    owner[order] = np.repeat(least, np.diff(np.append(border, len(order))))
    return owner


def lists(values: np.ndarray, cuts: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(values, kind))


def windows_by_seed(window: int, parts: int):
    """Cut texts into windows and address them by seed. Of windows that texts read together have in common only
    the first owner's are sent on; the others are known to be repeats already (``done``)."""
    table = plain_bytes()

    def of_batches(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for first, _, content, offsets in text_slices(batch.column("text"), SLICE_BYTES):
                words = split_words(content, offsets, table)
                grams, place = word_ngrams(words, window)
                if not len(grams):
                    continue
                short = word_ngrams(words._replace(row=np.zeros_like(words.row)), SEED_WORDS)[0]
                seed = short[place]
                for k in range(1, window - SEED_WORDS + 1):
                    np.minimum(seed, short[place + k], out=seed)
                row = words.row[place]
                text_start = np.searchsorted(words.row, np.arange(row[-1] + 1))
                doc, at = ids[first + row], place - text_start[row]
                repeat = doc > first_owner(grams, doc)
                _, done_doc, done_start, done_length = runs(doc[repeat], at[repeat])

                part = (seed[~repeat] % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                part, doc, at, grams = part[order], doc[~repeat][order], at[~repeat][order], grams[~repeat][order]
                begin, run_doc, run_start, run_length = runs(doc, at, part)
                border = np.flatnonzero(np.append(True, np.diff(part) != 0)) if len(part) else np.zeros(1, np.int64)
                cuts, run_cuts = np.append(border, len(part)), np.append(np.searchsorted(begin, border), len(begin))
                done_cuts = np.append(0, np.full(len(border), len(done_doc)))  # all with the first message
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(part[border] if len(part) else np.zeros(1, np.int64)),
                        lists(run_doc, run_cuts, pa.int64()), lists(run_start, run_cuts, pa.int32()), lists(run_length, run_cuts, pa.int32()),
                        lists(grams.view(np.int64), cuts, pa.int64()),
                        lists(done_doc, done_cuts, pa.int64()), lists(done_start, done_cuts, pa.int32()), lists(done_length, done_cuts, pa.int32()),
                    ],
                    names=["part", "docs", "starts", "lengths", "windows", "done_docs", "done_starts", "done_lengths"],
                )

    return of_batches


def flat(column: pa.ChunkedArray) -> np.ndarray:
    return pa.concat_arrays([c.flatten() for c in column.chunks]).to_numpy() if column.num_chunks else np.zeros(0, np.int64)


def block_of(doc: np.ndarray, blocks: int) -> np.ndarray:
    """The block of documents that an id belongs to; ``block_column`` is the same for a column."""
    return (doc ^ (doc >> 17)) % blocks


def block_column(doc: Column, blocks: int) -> Column:
    return F.pmod(doc.bitwiseXOR(F.shiftright(doc, 17)), F.lit(blocks))


def repeated_runs(blocks: int):
    """All windows of one group of seeds: those owned by an earlier document, as runs, one row per block of documents."""

    def of_messages(messages: pa.Table) -> pa.Table:
        lengths = flat(messages["lengths"])
        run_of = np.repeat(np.arange(len(lengths)), lengths)
        doc = flat(messages["docs"])[run_of]
        at = flat(messages["starts"])[run_of] + np.arange(len(run_of)) - (np.cumsum(lengths) - lengths)[run_of]
        repeat = doc > first_owner(flat(messages["windows"]), doc)
        _, *found = runs(doc[repeat], at[repeat])
        docs, starts, sizes = (np.concatenate([x, flat(messages[name])]) for x, name in zip(found, ("done_docs", "done_starts", "done_lengths")))
        block = block_of(docs, blocks)
        order = np.argsort(block, kind="stable")
        border = np.flatnonzero(np.append(True, np.diff(block[order]) != 0)) if len(order) else np.zeros(0, np.int64)
        cuts = np.append(border, len(order))
        columns = (lists(docs[order], cuts, pa.int64()), lists(starts[order], cuts, pa.int32()), lists(sizes[order], cuts, pa.int32()))
        return pa.table([pa.array(block[order][border]), *columns], names=["block", "docs", "starts", "lengths"])

    return of_messages


def without_repeats(window: int):
    """Cut the repeated windows out of one block's documents."""

    def of_block(docs: pa.Table, found: pa.Table) -> pa.Table:
        doc, start, length = (flat(found[name]) for name in ("docs", "starts", "lengths"))
        order = np.argsort(doc, kind="stable")
        doc, start, length = doc[order], start[order], length[order]
        ids = docs["doc_id"].to_pylist()
        kept, counts, removed = [], [], []
        for key, text in zip(ids, docs["text"].cast(pa.large_binary())):
            words = (text.as_py() or b"").split()
            counts.append(len(words))
            first, end = np.searchsorted(doc, [key, key + 1]) if key is not None else (0, 0)
            if end > first:
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, start[first:end], 1)
                np.add.at(change, start[first:end] + length[first:end] + window - 1, -1)
                words = [w for w, covered in zip(words, np.cumsum(change).tolist()) if not covered]
            removed.append(counts[-1] - len(words))
            kept.append(b" ".join(words))
        added = {"kept_text": pa.array(kept, pa.binary()).cast(pa.string()), "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
        for name, values in added.items():
            docs = docs.append_column(name, values)
        return docs.drop_columns("repeat_block")

    return of_block


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every word inside a run of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Adds ``kept_text`` (the remaining words, one space between them), ``n_words`` and ``n_removed``; columns of
    these names are replaced. Repeats are judged on the texts as given, and repeats within one document stay.
    NULL texts have no words. Documents with a NULL ``doc_id`` neither lose nor lend text; others must be unique.
    """
    docs = docs.drop("kept_text", "n_words", "n_removed").withColumn("doc_id", F.col("doc_id").cast("long"))
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + size // GROUP_BYTES
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    found = (
        texts.mapInArrow(windows_by_seed(window, parts), MESSAGE)
        .groupBy("part")
        .applyInArrow(repeated_runs(parts), "block long, docs array<long>, starts array<int>, lengths array<int>")
    )
    block = block_column(F.coalesce("doc_id", F.xxhash64("text")), parts)
    schema = T.StructType([*docs.schema.fields, *T.StructType.fromDDL("kept_text string, n_words long, n_removed long").fields])
    return docs.withColumn("repeat_block", block).groupBy("repeat_block").cogroup(found.groupBy("block")).applyInArrow(without_repeats(window), schema)
