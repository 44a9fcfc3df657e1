"""CRC-32 of many spans of bytes at once.

A CRC is linear: a byte adds the same bits to the result wherever it stands, as long as it is equally far from the
end. So the contribution of every byte value at every distance is tabulated, and a span's checksum is the XOR of its
bytes' contributions and of a constant for its length. Spans longer than the table are folded block by block.
"""

from __future__ import annotations

import numpy as np

BLOCK = 64
POLYNOMIAL = 0xEDB88320
ALL_ONES = np.uint32(0xFFFFFFFF)


def contributions() -> np.ndarray:
    """For each distance from a block's end (0: last byte) and byte value, the bits it adds to the checksum."""
    table = np.zeros((BLOCK, 256), np.uint32)
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = (byte >> 1) ^ np.where(byte & 1, np.uint32(POLYNOMIAL), np.uint32(0))
    table[0] = byte
    for distance in range(1, BLOCK):
        table[distance] = (table[distance - 1] >> 8) ^ byte[table[distance - 1] & 255]
    return table


TABLE = contributions()


def advance(state: np.ndarray, size: int) -> np.ndarray:
    """The checksum register after ``size`` (4 to BLOCK) more zero bytes."""
    moved = np.zeros_like(state)
    for k in range(4):
        moved ^= TABLE[size - 1 - k][(state >> np.uint32(8 * k)) & np.uint32(255)]
    return moved


def starting_states() -> np.ndarray:
    """The register, at first all ones, after 0 to BLOCK zero bytes."""
    states = [int(ALL_ONES)]
    for _ in range(BLOCK):
        states.append(states[-1] >> 8 ^ int(TABLE[0][states[-1] & 255]))
    return np.array(states, np.uint32)


STARTS = starting_states()


def crc32_spans(content: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of ``content[start:end]`` for each of many non-empty spans, which may overlap. Together they hold under 2 GB."""
    if not len(start):
        return np.zeros(0, np.uint32)
    start, end = start.astype(np.int32), end.astype(np.int32)
    blocks = (end - start - 1) // BLOCK + 1  # the first of a span's blocks may be short
    first = np.cumsum(blocks, dtype=np.int32) - blocks
    size = np.full(blocks.sum(), BLOCK, np.int32)
    size[first] = end - start - (blocks - 1) * BLOCK
    block_end = np.cumsum(size, dtype=np.int32)
    moved = np.repeat(end - block_end[first + blocks - 1], blocks)  # from the blocks one after another to the content

    place = np.arange(block_end[-1], dtype=np.int32)
    distance = np.repeat(block_end - 1, size) - place
    added = TABLE.reshape(-1).take(distance * 256 + content.take(np.repeat(moved, size) + place))
    parts = np.bitwise_xor.reduceat(added, block_end - size)

    state = STARTS[size[first]] ^ parts[first]
    longer, done = np.flatnonzero(blocks > 1), 1
    while len(longer):
        state[longer] = advance(state[longer], BLOCK) ^ parts[first[longer] + done]
        done += 1
        longer = longer[blocks[longer] > done]
    return state ^ ALL_ONES
