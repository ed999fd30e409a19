"""Words and word shingles of Arrow text columns as 64-bit hashes, computed with numpy over the raw bytes.

Texts arrive in Arrow batches inside Spark tasks. Every function works on slices of a few hundred kilobytes, so the
memory of a task does not depend on how many rows a batch holds, only on its longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

#: Odd, and 3 modulo 8, so that differences of two powers keep all but a few low bits.
_BASE = 0x9E3779B97F4A7C1B
_STEP = 0xD6E8FEB86659FD95
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A") : ord("Z") + 1] += 32


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A lookup table that is true for the byte values of the given inclusive ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Words are runs of anything but ASCII white space.
SPACED_WORDS = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC_WORDS = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


class Words(NamedTuple):
    """Word hashes of a slice of texts; ``first[i]:first[i + 1]`` are the words of text ``i``."""

    hashes: np.ndarray
    first: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values that spreads every input bit over the result."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 2 * SLICE_BYTES)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = tuple(tables)
    return _powers


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cuts a string column into ``(row of the first text, bytes, text offsets in them)``; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        end = min(n, max(row + 1, end))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def hash_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Hashes of the words of each text, ASCII letters in lower case; ``word_bytes`` tells which bytes form words."""
    n = len(data)
    inside = word_bytes[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    firsts, lasts = offsets[:-1], offsets[1:] - 1
    filled = firsts <= lasts
    starts[firsts[filled]] = inside[firsts[filled]]
    ends[lasts[filled]] = inside[lasts[filled]]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    powers, inverses = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[LOWER_ASCII[data]] * powers[:n], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * inverses[start])
    return Words(hashes, np.searchsorted(start, offsets))


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(text number, hash)`` of every run of ``size`` consecutive words of a text, in text order."""
    hashes, first = words
    n = max(0, len(hashes) - size + 1)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    combined = np.zeros(n, np.uint64)
    for i in range(size):
        combined = combined * np.uint64(_STEP) + hashes[i : i + n]
    whole = text[:n] == text[size - 1 :] if n else np.zeros(0, bool)
    return text[:n][whole], mix(combined[whole] + np.uint64(size))


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(text number, hash)`` of the distinct shingles of each text, sorted by both.

    A text with fewer than ``size`` words, but not none, has its whole word sequence as its one shingle.
    """
    text, hashes = shingle_hashes(words, size)
    counts = np.diff(words.first)
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        if len(short):
            combined = np.zeros(len(short), np.uint64)
            for i in range(length):
                combined = combined * np.uint64(_STEP) + words.hashes[words.first[short] + i]
            text = np.concatenate([text, short])
            hashes = np.concatenate([hashes, mix(combined + np.uint64(length))])
    order = np.argsort(hashes)
    order = order[np.argsort(text[order], kind="stable")]
    text, hashes = text[order], hashes[order]
    fresh = np.ones(len(text), bool)
    fresh[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[fresh], hashes[fresh]
