"""Static range asymmetric numeral system (rANS): token ids at nearly the entropy of their counts.

One frequency table serves all blocks. A block's ids are dealt out to lanes in turn, each with a
state of its own, so that numpy codes a row of lanes at a time; all lanes share one stream of 32-bit
words. Every ``CHECKPOINT`` ids the lanes' states and a checksum are noted, from where decoding can
start, in parallel with other parts of the block.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

CHECKPOINT = 1 << 17
MOST_LANES = 1024
LOW = np.uint64(1 << 31)  # states stay between this and 2**63
HEAD = struct.Struct("<QIII")
PART = struct.Struct("<QI")


class FrequencyTable:
    """Frequencies of all ids that occur, scaled to a power of two."""

    def __init__(self, ids: np.ndarray, scaled: np.ndarray):
        size = int(ids.max()) + 1 if len(ids) else 1
        self.bits = max(0, int(scaled.sum()).bit_length() - 1)
        self.frequency, self.start = np.zeros(size, np.uint64), np.zeros(size, np.uint64)
        self.frequency[ids] = scaled
        self.start[ids] = np.cumsum(scaled) - scaled
        self.symbol = np.repeat(ids, scaled).astype(np.uint32)

    @staticmethod
    def scale(counts: np.ndarray) -> np.ndarray:
        """Frequencies in proportion to ``counts``, each at least 1, with a power of two as sum."""
        if not len(counts):
            return np.zeros(0, np.int64)
        total = 1 << max(12, (16 * len(counts)).bit_length())
        out = 1 + np.floor(counts / counts.sum() * (total - len(counts))).astype(np.int64)
        out[np.argmax(counts)] += total - out.sum()
        return out


def encode(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """A block of ids, all of which the table has."""
    lanes = min(MOST_LANES, 1 << max(0, len(ids) // 256).bit_length())
    rows, each = -(-len(ids) // lanes), CHECKPOINT // lanes
    state, words, parts, n_words = np.full(lanes, LOW), [], [], 0
    shift, limit = np.uint64(table.bits), np.uint64(63 - table.bits)
    for row in range(rows - 1, -1, -1):
        symbols = ids[row * lanes:(row + 1) * lanes]
        frequency, x = table.frequency[symbols], state[:len(symbols)]
        full = x >= frequency << limit
        out = x[full].astype(np.uint32)
        x[full] >>= np.uint64(32)
        quotient = x // frequency
        x[:] = (quotient << shift) + (x - quotient * frequency) + table.start[symbols]
        words.append(out)
        n_words += len(out)
        if row % each == 0:
            crc = zlib.crc32(ids[row * lanes:(row + each) * lanes].astype("<u4"))
            parts.append((n_words, crc, state.astype("<u8").tobytes()))
    head = HEAD.pack(len(ids), lanes, len(parts), n_words)
    notes = b"".join(PART.pack(n_words - at, crc) + states for at, crc, states in reversed(parts))
    return head + notes + (np.concatenate(words[::-1]).astype("<u4").tobytes() if words else b"")


def n_parts(block: bytes) -> int:
    """Number of places where decoding can start."""
    return HEAD.unpack_from(block)[2]


def decode(block: bytes, table: FrequencyTable, part: int) -> np.ndarray:
    """The ids from one checkpoint to the next."""
    count, lanes, parts, n_words = HEAD.unpack_from(block)
    at = HEAD.size + part * (PART.size + 8 * lanes)
    place, crc = PART.unpack_from(block, at)
    state = np.frombuffer(block, "<u8", lanes, at + PART.size).astype(np.uint64)
    words = np.frombuffer(block, "<u4", n_words, HEAD.size + parts * (PART.size + 8 * lanes))
    out = np.empty(min(CHECKPOINT, count - part * CHECKPOINT), np.uint32)
    shift, mask = np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    for first in range(0, len(out), lanes):
        x = state[:len(out) - first]
        slot = x & mask
        symbols = table.symbol[slot]
        x[:] = table.frequency[symbols] * (x >> shift) + slot - table.start[symbols]
        short = np.flatnonzero(x < LOW)
        x[short] = (x[short] << np.uint64(32)) | words[place:place + len(short)]
        place += len(short)
        out[first:first + lanes] = symbols
    if zlib.crc32(out.astype("<u4")) != crc:
        raise ValueError(f"part {part} of a token block is damaged")
    return out
