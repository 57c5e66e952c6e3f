"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word's hash is a polynomial in its bytes modulo 2**64, read from one running sum over the whole
buffer, so the cost is a few array passes per byte however many words there are. Such polynomials
collide for certain regular patterns of a thousand bytes and more, so words of over 64 bytes are hashed
with BLAKE2 instead. Two different words share a hash with a probability of about 2**-64.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
LONG_BYTES = 64
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def byte_classes(separators: bytes = b"", only: bytes | None = None,
                 lower: bool = False) -> np.ndarray:
    """For each byte its value in a hash, or 0 where it separates words.

    ``separators`` lists the separating bytes; or ``only`` the ASCII bytes that form words, beside
    all bytes of non-ASCII characters. ``lower`` makes A-Z count as a-z.
    """
    table = np.arange(1, 257, dtype=np.uint64)
    if lower:
        table[65:91] = table[97:123]
    if only is None:
        table[list(separators)] = 0
    else:
        table[[b for b in range(128) if b not in only]] = 0
    return table


SPACES = b" \t\n\x0b\x0c\r"
SPACED = byte_classes(SPACES)
SPACED_LOWER = byte_classes(SPACES, lower=True)
ALPHANUMERIC_LOWER = byte_classes(
    only=b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", lower=True)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def hash_long(hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
    """Replace the hashes of the words of over 64 bytes in ``data`` (uint8) by those of BLAKE2."""
    for i in np.flatnonzero(ends - starts > LONG_BYTES):
        digest = hashlib.blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i for i < n; the usual chunk's tables are kept."""
    if n > 2 * CHUNK_BYTES:
        return _powers(BASE, n), _powers(INVERSE, n)
    if not _tables:
        _tables[0] = _powers(BASE, 2 * CHUNK_BYTES), _powers(INVERSE, 2 * CHUNK_BYTES)
    return _tables[0]


@dataclass
class Words:
    """Texts ``first`` to ``last`` of a batch: one entry per word, texts one after another."""

    first: int
    last: int
    data: np.ndarray      # bytes of the texts
    edges: np.ndarray     # where each text starts in data, and the end
    hashes: np.ndarray
    starts: np.ndarray    # of each word in data
    ends: np.ndarray
    bounds: np.ndarray    # index of each text's first word, and the number of words

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def left(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self.hashes))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's bytes and its offsets into them; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts holding about ``size`` bytes; a longer text stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def words_of(column: pa.Array, classes: np.ndarray) -> Iterator[Words]:
    """The words of a string column, chunk by chunk."""
    data, offsets = text_buffer(column)
    for first, last in chunks(offsets):
        edges = offsets[first:last + 1] - offsets[first]
        part = data[offsets[first]:offsets[last]]
        values = classes[part]
        inside = np.zeros(len(part) + 2, np.int8)
        inside[1:-1] = values != 0
        turn = np.diff(inside)
        begins, stops = turn[:-1] == 1, turn[1:] == -1
        cut = edges[1:-1]
        cut = cut[(cut > 0) & (cut < len(part))]
        joined = cut[(values[cut] != 0) & (values[cut - 1] != 0)]  # words of two texts that touch
        begins[joined] = True
        stops[joined - 1] = True
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        up, down = powers(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values * up[:len(part)], out=total[1:])
        hashes = mix((total[ends] - total[starts]) * down[starts])
        hash_long(hashes, (values - np.uint64(1)).astype(np.uint8), starts, ends)
        yield Words(first, last, part, edges, hashes, starts, ends, np.searchsorted(starts, edges))


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` hashes, by its start; runs may cross from text to text."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    if n <= 8:
        out = np.zeros(count, np.uint64)
        for i in range(n):
            out = out * np.uint64(BASE) + hashes[i:i + count]
        return mix(out)
    up, down = powers(len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:len(hashes)], out=total[1:])
    return mix((total[n:] - total[:-n]) * down[:count])


def smallest_grams(words: Words, window: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``n``-word runs, and for each window of ``window`` words its smallest one.

    The second array has, by a window's first word, the first word of the run with the smallest
    hash in it (the last of equals), or -1 where the window leaves its text.
    """
    hashes = grams(words.hashes, n)
    count = len(hashes) - (window - n)
    if count <= 0:
        return hashes, np.zeros(0, np.int64)
    least, place = hashes[:count].copy(), np.arange(count)
    for i in range(1, window - n + 1):
        lower = hashes[i:i + count] <= least
        np.copyto(least, hashes[i:i + count], where=lower)
        np.copyto(place, np.arange(i, i + count), where=lower)
    place[words.left()[:count] < window] = -1
    return hashes, place


def signed(hashes: np.ndarray) -> np.ndarray:
    """The same bits as Spark's bigint."""
    return hashes.view(np.int64)
