"""Words, word hashes and word n-grams of whole Arrow batches, computed by numpy without a loop per word.

A word is a run of bytes that are not separators; which bytes separate, and which bytes count as
equal, is set by a 256-entry byte map (0 marks a separator).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that end a word: space, tab, newline, vertical tab, form feed, carriage return.
BLANKS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
SLICE_BYTES = 1 << 20

_FIRST, _SECOND, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], np.uint64)


def plain_bytes() -> np.ndarray:
    """Every byte but blanks belongs to a word and stands for itself (NUL, which marks separators, becomes 255)."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255
    table[list(BLANKS)] = 0
    return table


def letter_bytes() -> np.ndarray:
    """Words of letters only: ASCII letters without regard to case, and all bytes of other scripts."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    table[:128][[not chr(b).isalpha() for b in range(128)]] = 0
    return table


class Words(NamedTuple):
    hash: np.ndarray  # uint64
    row: np.ndarray  # the text each word belongs to
    end: np.ndarray  # where the word ends in the texts' bytes
    size: np.ndarray  # bytes in the word
    head: np.ndarray  # the word's first eight bytes, as one uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * _FIRST
    x = (x ^ (x >> np.uint64(29))) * _SECOND
    return x ^ (x >> np.uint64(32))


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts (NULL reads as empty) into runs of about ``slice_bytes``: first row, end row,
    their bytes and the offset of each text. A longer text makes a run of its own."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    content = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1)
        yield first, end, content[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def split_words(content: np.ndarray, offsets: np.ndarray, byte_map: np.ndarray) -> Words:
    """The words of consecutive texts, in order. No word spans two texts."""
    mapped = byte_map[content]
    inside = mapped != 0
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    border = offsets[1:-1]
    border = border[(border > 0) & (border < len(mapped))]
    opens[border] = inside[border]
    closes[border - 1] = inside[border - 1]
    start = np.flatnonzero(opens)
    end = np.flatnonzero(closes) + 1
    size = left = end - start
    row = np.searchsorted(offsets, start, side="right") - 1

    hashes = left.astype(np.uint64) * _STEP
    padded = np.concatenate([mapped, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(mapped) + 1, "<u8", padded, strides=(1,))
    head = eight[start] & _KEEP[np.minimum(left, 8)]
    live = slice(None)
    while len(start):
        hashes[live] = mix(hashes[live] ^ (eight[start] & _KEEP[np.minimum(left, 8)]))
        more = left > 8
        live = np.flatnonzero(more) if isinstance(live, slice) else live[more]
        start, left = start[more] + 8, left[more] - 8
    return Words(hashes, row, end, size, head)


def word_ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` consecutive words of one text, and the position of their first words."""
    size = max(0, len(words.hash) - n + 1)
    grams = words.hash[:size].copy()
    for k in range(1, n):
        grams = mix(grams * _STEP + words.hash[k : k + size])
    first = np.flatnonzero(words.row[:size] == words.row[n - 1 : n - 1 + size]) if size else np.zeros(0, np.int64)
    return grams[first], first
