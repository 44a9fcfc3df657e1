"""Aligning two tokenizers' tokens over a corpus, to learn which tokens stand for the same text.

Both tokenizers cut a text's bytes; wherever both end a token, the text falls into groups, and the tokens of a group
are linked with each other. How many documents link a pair of ids tells how firmly the two belong together.

Copies of a text are aligned once and count as often as they occur. Texts are dealt into blocks of bounded size. A
block asks once for each of its pairs, however many of its texts have it, and gets their counts in the corpus back.

Where no token of either vocabulary goes on over a space behind another character, both tokenizers end a token before
every such space. Texts are cut into words there, a word is encoded and aligned once, and texts add up their words.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.session import new_output_dir

CHARS_AT_ONCE = 1 << 20
MEMORY_CHARS = 2 << 20  # length of all words that a Python worker remembers, about 250,000
#: A space where words part: behind anything but white space, and not the text's last character.
CUT = re.compile(r"(?<=\S) (?!\Z)")
BLOCK_CHARS = 8 << 20
HOT_SHARE = 1000  # texts that make up over one in so many rows, of which there are fewer, are joined in parts
HOT_PARTS = 64

ALIGNED = "key binary, copies long, block long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 binary, pairs array<long>, links array<long>"
MEASURED = "key binary, n_a long, n_b long, n_groups long, n_links long, groups_sha256 binary, n_best long, count_sum long"


class Tokens:
    """A vocabulary: the ``bytes`` that each id stands for."""

    bytes: list[bytes]

    def written(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids))


class ByteTokenizer(Tokens):
    """A byte-level BPE tokenizer, whose vocabulary writes every byte as one printable character."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already fill the cores
        from tokenizers import Tokenizer

        self.coder = Tokenizer.from_file(path)
        self.coder.encode_special_tokens = True  # a special token's name in a text is text
        plain = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
        others = sorted(set(range(256)) - set(plain))
        byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
        vocabulary = self.coder.get_vocab()
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.bytes[number] = bytes(map(byte_of.__getitem__, token))

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.coder.encode_batch_fast([f" {t}" for t in texts], add_special_tokens=False)]


class PieceTokenizer(Tokens):
    """A SentencePiece tokenizer with byte fallback. It puts a space before every text by itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.coder = SentencePieceProcessor(model_file=path)
        pieces = [self.coder.id_to_piece(k) for k in range(self.coder.get_piece_size())]
        self.bytes = [bytes([int(p[3:-1], 16)]) if self.coder.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.coder.encode(texts, num_threads=1)


def write_groups(ids: list[np.ndarray], groups: tuple[np.ndarray, np.ndarray], digits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All groups as ``a1,a2|b1;a3|b2,b3;``, and where each group's text ends."""
    sizes = [np.bincount(g) for g in groups]
    before = np.cumsum(sizes[1]) - sizes[1], np.cumsum(sizes[0])
    total = len(ids[0]) + len(ids[1])
    written = np.empty((total, digits.shape[1] + 1), np.uint8)
    for one, (numbers, group, mark) in enumerate(zip(ids, groups, b"|;")):
        place = np.arange(len(numbers)) + before[one][group]
        last = np.append(group[1:] != group[:-1], True)
        written[place, :-1] = digits[numbers]
        written[place, -1] = np.where(last, mark, ord(","))
    shown = written != ord(" ")
    return written[shown], np.cumsum(shown.sum(1))[np.cumsum(sizes[0] + sizes[1]) - 1]


class Aligner:
    """Both tokenizers, and how they cut the words met first, which include the frequent ones."""

    def __init__(self, byte_path: str, piece_path: str):
        self.coders = ByteTokenizer(byte_path), PieceTokenizer(piece_path)
        self.has_words = not any(re.search(r"\S ", token.decode(errors="replace")) for t in self.coders for token in t.bytes)
        self.sizes = [np.array(list(map(len, t.bytes))) for t in self.coders]
        most = max(map(len, self.sizes))
        width = len(str(most))
        self.digits = np.frombuffer("".join(str(k).rjust(width) for k in range(most)).encode(), np.uint8).reshape(most, width)
        self.places: dict[str, int] = {}  # of words in ``known``
        self.known = self.align_words([])
        self.room = MEMORY_CHARS

    def align_words(self, words: list[str]) -> dict[str, list | np.ndarray]:
        """Counts, written groups and linked pairs of each word; a word is ``whole`` if its tokens give its bytes back.

        ``pairs`` holds the words' distinct linked pairs one after another, ``n_pairs`` for each word, each as the first
        id times the second vocabulary's size plus the second id, and ``links`` how often each is linked.
        """
        encoded = [t.encode(words) for t in self.coders]
        plain = [f" {w}".encode() for w in words]
        whole = [True] * len(words)
        if any(t.written(chain.from_iterable(lists)) != b"".join(plain) for t, lists in zip(self.coders, encoded)):
            whole = [all(t.written(x) == text for t, x in zip(self.coders, found)) for text, *found in zip(plain, *encoded)]
            encoded = [[x if sound else [] for x, sound in zip(lists, whole)] for lists in encoded]
        ids = [np.fromiter(chain.from_iterable(lists), np.int64) for lists in encoded]
        word_of = [np.repeat(np.arange(len(words)), np.fromiter(map(len, lists), np.int64)) for lists in encoded]
        # All whole words stand one after another in both tokenizers' bytes, so their ends are common ends too.
        ends = [np.cumsum(size[x]) for size, x in zip(self.sizes, ids)]
        is_end = np.zeros((2, int(ends[0].max(initial=0)) + 1), bool)
        is_end[0, ends[0]] = is_end[1, ends[1]] = True
        common = is_end[1, ends[0]], is_end[0, ends[1]]
        groups = tuple(np.cumsum(c) - c for c in common)
        word_of_group = word_of[0][common[0]]
        links = np.bincount(groups[0]) * np.bincount(groups[1])
        found = {"whole": np.array(whole, bool)} | {n: np.bincount(w, minlength=len(words)) for n, w in zip(("n_a", "n_b", "n_groups"), (*word_of, word_of_group))}
        found["n_links"] = np.bincount(word_of_group, links, len(words)).astype(np.int64)

        written, group_end = write_groups(ids, groups, self.digits)
        written, word_end = written.tobytes(), np.append(0, group_end)[np.append(0, np.cumsum(found["n_groups"]))].tolist()
        found["written"] = [written[a:b] for a, b in zip(word_end, word_end[1:])]

        # A group's equal tokens are taken together, so that a long run of few tokens has few pairs.
        (a_group, a, a_times), (b_group, b, b_times) = (repeated(group, number) for group, number in zip(groups, ids))
        partners = np.bincount(b_group)
        left, right = ranges((np.cumsum(partners) - partners)[a_group], partners[a_group])
        word, found["pairs"], found["links"] = repeated(word_of_group[a_group[left]], a[left] * len(self.sizes[1]) + b[right], a_times[left] * b_times[right])
        found["n_pairs"] = np.bincount(word, minlength=len(words))
        return found

    def align_texts(self, texts: list[str]) -> dict[str, list | np.ndarray]:
        """Counts, digest, distinct linked ``pairs`` and their ``links`` of each text, as ``align_words`` gives them for words.

        Texts whose tokens do not give their bytes back have no tokens.
        """
        words = [CUT.split(t) if self.has_words else [t] for t in texts]
        before = len(self.places)
        place = np.array([self.places.setdefault(w, len(self.places)) for some in words for w in some])
        new = list(islice(self.places, before, None))
        fresh = self.align_words(new)
        known = {n: old + fresh[n] if n == "written" else np.concatenate([old, fresh[n]]) for n, old in self.known.items()}
        length = sum(map(len, new))
        if length <= self.room:
            self.known, self.room = known, self.room - length
        else:
            for word in new:
                del self.places[word]

        end = np.cumsum(list(map(len, words)))
        text_of = np.repeat(np.arange(len(texts)), np.diff(end, prepend=0))
        sound = np.bincount(text_of, ~known["whole"][place], len(texts)) == 0
        result = {n: np.bincount(text_of, known[n][place], len(texts)).astype(np.int64) * sound for n in ("n_a", "n_b", "n_groups", "n_links")}
        written = list(map(known["written"].__getitem__, place.tolist()))
        result["groups_sha256"] = [hashlib.sha256(b"".join(written[b - len(w) : b])[:-1]).digest() if s else None for w, b, s in zip(words, end.tolist(), sound)]

        text, word, times = repeated(text_of[sound[text_of]], place[sound[text_of]])
        n_pairs = known["n_pairs"]
        of, pair = ranges((np.cumsum(n_pairs) - n_pairs)[word], n_pairs[word])
        text, pair, times = repeated(text[of], known["pairs"][pair], times[of] * known["links"][pair])
        cut = np.searchsorted(text, np.arange(len(texts) + 1))
        result |= {n: [values[a:b] for a, b in zip(cut, cut[1:])] for n, values in (("pairs", pair), ("links", times))}
        return result


@lru_cache(maxsize=2)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """One for every Python worker."""
    return Aligner(byte_path, piece_path)


def ranges(first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges that start at ``first``, behind the number of their range."""
    owner = np.repeat(np.arange(len(first)), length)
    return owner, np.arange(len(owner)) + (first - np.cumsum(length) + length)[owner]


def repeated(owner: np.ndarray, value: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (owner, value) in order, and how often each occurs, or the sum of its ``times``."""
    size = int(value.max(initial=0)) + 1
    key = owner * size + value  # one number sorts far quicker than two
    if times is None:
        key.sort()
    else:
        order = key.argsort()
        key, times = key[order], times[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    return *np.divmod(key[first], size), np.diff(np.append(first, len(key))) if times is None else np.add.reduceat(times, first)


def align_partition(byte_path: str, piece_path: str):
    """Align the texts of a partition, in blocks of about BLOCK_CHARS."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, names = 0, ALIGNED.replace(",", "").split()[::2]
        for batch in batches:
            ends = np.cumsum(pc.utf8_length(batch["text"]).to_numpy().astype(np.int64))
            start = 0
            while start < len(batch):
                stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + CHARS_AT_ONCE, side="right")))
                some = batch.slice(start, stop - start)
                found = aligner(byte_path, piece_path).align_texts(some["text"].to_pylist())
                block = (TaskContext.get().partitionId() << 32) + (done + int(ends[start])) // BLOCK_CHARS
                found |= {"key": some["key"], "copies": some["copies"], "block": np.full(len(some), block)}
                found |= {n: pa.array(found[n], pa.list_(pa.int64())) for n in ("pairs", "links")} | {"groups_sha256": pa.array(found["groups_sha256"], pa.binary())}
                yield pa.RecordBatch.from_pydict({n: found[n] for n in names})
                start = stop
            done += int(ends[-1]) if len(ends) else 0

    return align


def sum_links(aligned: pa.Table, counted: pa.Table) -> pa.Table:
    """Per text of a block: links whose pair is the best for its first token, and the sum of all links' counts."""
    pairs, links = (aligned[name].combine_chunks() for name in ("pairs", "links"))
    text = np.repeat(np.arange(len(aligned)), pc.list_value_length(pairs).to_numpy())
    known = counted.sort_by("pair")
    place = np.searchsorted(known["pair"].to_numpy(), pairs.flatten().to_numpy())
    times = links.flatten().to_numpy()
    best, total = (np.zeros(len(aligned), np.int64) for _ in range(2))
    np.add.at(best, text, times * known["best"].to_numpy()[place])
    np.add.at(total, text, times * known["docs"].to_numpy()[place])
    kept = aligned.select(["key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
    return kept.append_column("n_best", pa.array(best)).append_column("count_sum", pa.array(total))


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer match in every document.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose pair more documents have than any other
    pair of the same first token, ties included), count_sum (over links, the number of documents that have the pair)
    and groups_sha256 (binary digest of the groups, NULL without tokens). NULL and empty texts have no tokens, nor have
    texts that one of the tokenizers changes. ``byte_path`` and ``piece_path`` name the tokenizers' files on every node.
    """
    spark = docs.sparkSession
    folder = new_output_dir(spark, "token-alignment")
    key = F.unhex(F.sha2("text", 256))
    texts = docs.where("text <> ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies")).select("text", "copies", key.alias("key"))
    texts.mapInArrow(align_partition(byte_path, piece_path), ALIGNED).write.option("compression", "zstd").parquet(f"{folder}/aligned")
    aligned = spark.read.schema(ALIGNED).parquet(f"{folder}/aligned")

    asked = aligned.select("block", "copies", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.sum("copies").alias("docs"))
    asked.write.option("compression", "zstd").parquet(f"{folder}/asked")
    asked = spark.read.schema("block long, pair long, docs long").parquet(f"{folder}/asked")
    second_size = len(PieceTokenizer(piece_path).bytes)
    partners = Window.partitionBy(F.floor(F.col("pair") / second_size))  # at most the second vocabulary
    counted = asked.groupBy("pair").agg(F.sum("docs").alias("docs")).withColumn("best", (F.col("docs") == F.max("docs").over(partners)).cast("long"))
    answers = asked.select("block", "pair").join(counted, "pair").select("block", "pair", "docs", "best")
    measured = aligned.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(sum_links, MEASURED)

    rows = aligned.agg(F.sum("copies")).first()[0] or 0
    hot = aligned.where(F.col("copies") > rows / HOT_SHARE).select(F.col("key").alias("hot"))
    part = F.when(F.col("hot").isNotNull(), F.pmod(F.xxhash64("doc_id"), F.lit(HOT_PARTS))).otherwise(0).cast("int")
    ids = docs.select("doc_id", key.alias("of")).join(F.broadcast(hot), F.col("of") == F.col("hot"), "left").select("doc_id", "of", part.alias("of_part"))
    parts = F.explode(F.when(F.col("hot").isNotNull(), F.sequence(F.lit(0), F.lit(HOT_PARTS - 1))).otherwise(F.array(F.lit(0)))).alias("part")
    spread = measured.join(F.broadcast(hot), F.col("key") == F.col("hot"), "left").select(measured["*"], parts)
    joined = ids.join(spread, (F.col("of") == F.col("key")) & (F.col("of_part") == F.col("part")), "left")
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return joined.select("doc_id", *[F.coalesce(n, F.lit(0).cast("long")).alias(n) for n in numbers], "groups_sha256")
