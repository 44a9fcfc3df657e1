"""Byte-pair encoding of texts to token ids and back, for a lower-casing vocabulary with word ends.

A short word is one row of an array: its parts, and the rank of joining each with the next. Again and again
the lowest rank is looked up, the boundary there is deleted and the ranks beside it are looked up anew. All
new words of a batch go through these steps together; words met before come from a bounded memory.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

NO_RANK = np.int32(2**31 - 1)
SHORT_WORD = 48  # bytes; longer words are merged one by one through a heap
MEMORY_WORDS = 250_000
TEXTS_AT_ONCE = 256
#: Characters that Python's split() takes for white space and the vocabulary does not.
NOT_BLANK = "\x1c\x1d\x1e\x1f"
BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself if printable, else the next from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordBpe:
    """Vocabulary, merge ranks and word memory of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, steps = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("|".join(re.escape(s) for s in sorted(self.special, key=len, reverse=True)) or r"(?!)")
        self.pieces = regex.compile(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split"))
        self.tokens = [""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for token, number in [*vocabulary.items(), *self.special.items()]:
            self.tokens[number] = token
        characters = byte_characters()
        self.inner = np.array([vocabulary[c] for c in characters], np.int32)
        self.last = np.array([vocabulary[c + end] for c in characters], np.int32)
        pairs = np.array([(vocabulary[a], vocabulary[b]) for a, b in model["merges"]], np.int64)
        self.joined = np.array([vocabulary[a + b] for a, b in model["merges"]], np.int32)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        self.rank_of = np.argsort(keys, kind="stable").astype(np.int32)
        self.pairs = keys[self.rank_of]
        self.memory: dict[str, bytes] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (right >= 0), self.rank_of[at], NO_RANK)

    def merge_short(self, words: list[bytes]) -> list[bytes]:
        """Token ids of short words, each as the bytes of its int32 array."""
        length = np.fromiter(map(len, words), np.int64, len(words))
        width = int(length.max()) + 1
        parts = np.full((len(words), width), -1, np.int32)
        parts[np.arange(width) < length[:, None]] = self.inner[np.frombuffer(b"".join(words), np.uint8)]
        parts[np.arange(len(words)), length - 1] = self.last[[w[-1] for w in words]]
        ranks = np.full((len(words), width), NO_RANK)
        ranks[:, :-1] = self.ranks(parts[:, :-1], parts[:, 1:])
        final, live = np.full_like(parts, -1), np.arange(len(words))
        columns = np.arange(width)
        while len(live):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(live)), at]
            more = best != NO_RANK
            if not more.all():
                final[live[~more]] = parts[~more]
                live, parts, ranks, at, best = live[more], parts[more], ranks[more], at[more], best[more]
            row = np.arange(len(live))
            after = np.minimum(columns + (columns > at[:, None]), width - 1)
            parts, ranks = np.take_along_axis(parts, after, 1), np.take_along_axis(ranks, after, 1)
            parts[row, at] = self.joined[best]
            ranks[row, at] = self.ranks(parts[row, at], parts[row, np.minimum(at + 1, width - 1)])
            before = np.maximum(at - 1, 0)
            ranks[row, before] = np.where(at > 0, self.ranks(parts[row, before], parts[row, at]), ranks[row, before])
        ends = np.cumsum((final >= 0).sum(1) * final.itemsize).tolist()
        ids = final[final >= 0].tobytes()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def merge_long(self, word: bytes) -> bytes:
        """The same merges for one long word, in time that grows little faster than its length."""
        parts = self.inner[np.frombuffer(word, np.uint8)].tolist()
        parts[-1] = int(self.last[word[-1]])
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        first = self.ranks(np.array(parts[:-1]), np.array(parts[1:]))
        queue = [(int(r), k, parts[k], parts[k + 1]) for k, r in enumerate(first) if r != NO_RANK]
        heapify(queue)
        while queue:
            rank, k, left, right = heappop(queue)
            other = after[k]
            if parts[k] != left or other >= len(parts) or parts[other] != right:
                continue
            parts[k], parts[other], after[k] = int(self.joined[rank]), -1, after[other]
            if after[k] < len(parts):
                before[after[k]] = k
            for a, b in ((before[k], k), (k, after[k])):
                if a >= 0 and b < len(parts):
                    new = int(self.ranks(np.array([parts[a]]), np.array([parts[b]]))[0])
                    if new != NO_RANK:
                        heappush(queue, (new, a, parts[a], parts[b]))
        return np.array([p for p in parts if p >= 0], np.int32).tobytes()

    def encode_strings(self, strings: list[str]) -> dict[str, bytes]:
        """Token ids of normalised strings without white space."""
        pieces = [[s.encode()] if s.isalpha() else [p.encode() for p in self.pieces.findall(s)] for s in strings]
        unique = {p for found in pieces for p in found}
        short = sorted((p for p in unique if len(p) <= SHORT_WORD), key=len)
        encoded = {p: self.merge_long(p) for p in unique if len(p) > SHORT_WORD}
        for k in range(0, len(short), 4096):
            encoded.update(zip(short[k : k + 4096], self.merge_short(short[k : k + 4096])))
        return {s: encoded[found[0]] if len(found) == 1 else b"".join(map(encoded.__getitem__, found)) for s, found in zip(strings, pieces)}

    def split(self, text: str) -> list[str]:
        """Normalise a text and cut it at white space."""
        # Lower case is taken letter by letter, so a capital sigma never becomes the form for word ends.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return [s for s in BLANKS.split(text) if s] if any(c in text for c in NOT_BLANK) else text.split()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of whole texts, each as the bytes of its int32 array."""
        split = [[self.split(part) for part in self.special_pattern.split(text)] for text in texts]
        new = set()
        for parts in split:
            for strings in parts:
                new.update(filterfalse(self.memory.__contains__, strings))
        keep = len(self.memory) < MEMORY_WORDS
        self.memory.update(self.encode_strings(list(new)))
        result = []
        for text, parts in zip(texts, split):
            found = [b"".join(map(self.memory.__getitem__, strings)) for strings in parts]
            for k, name in enumerate(self.special_pattern.findall(text) if len(parts) > 1 else ()):
                found[k] += np.int32(self.special[name]).tobytes()
            result.append(b"".join(found))
        if not keep:  # the words met first include the frequent ones; later ones are let go again
            for s in new:
                del self.memory[s]
        return result


@lru_cache(maxsize=2)
def tokenizer(path: str) -> WordBpe:
    """One tokenizer per file and Python worker."""
    return WordBpe(path)


def encode_text(text: Column, path: str) -> Column:
    """Token ids (array of int) of a whole text. NULL and empty texts have none.

    ``path`` names the tokenizer's file on every node. Its special tokens are recognised where a text has them;
    none are added.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        coder = tokenizer(path)
        ids, ends = [], [0]
        for k in range(0, len(texts), TEXTS_AT_ONCE):
            some = coder.encode([t or "" for t in texts[k : k + TEXTS_AT_ONCE].to_pylist()])
            ids.append(b"".join(some))
            ends.extend(len(i) // 4 for i in some)
        return pa.ListArray.from_arrays(pa.array(np.cumsum(ends), pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    return encode(text)


def decode_tokens(ids: Column, path: str) -> Column:
    """The text of an array of token ids: the tokens as the vocabulary writes them, one space between. NULL for NULL."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        tokens = tokenizer(path).tokens
        return pa.array([None if not x.is_valid else " ".join(map(tokens.__getitem__, x.values.to_numpy().tolist())) for x in lists], pa.string())

    return decode(ids)
