"""Vectorised hashes of words, shingles and byte windows over Arrow text batches.

A batch of texts is one byte array plus offsets. A prefix sum of ``table[byte] * BASE**position``
gives the hash of any byte range in constant time, so words and windows of a whole batch are hashed
with a few NumPy passes and no Python step per word. All hashes are 64 bits and the same in every
process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

#: Texts are handled in slices of about this many bytes; a longer text makes a slice of its own.
SLICE_BYTES = 1 << 21


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that sums and products of them look random."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)

SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

#: White space and ASCII punctuation, for words without the marks around them.
MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def powers(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of BASE ("up") or of its inverse modulo 2**64 ("down")."""
    if len(_powers[kind]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), BASE if kind == "up" else INVERSE, dtype=np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps)
    return _powers[kind][:n]


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece hold about ``limit`` bytes."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        offsets = byte_view(batch.column(column))[1]
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary column and the offset of each row's first byte; null is empty."""
    if pa.types.is_string(texts.type) or pa.types.is_binary(texts.type):
        texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, starts, data = texts.buffers()
    offsets = np.frombuffer(starts, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running hash sums, from which ``range_hashes`` derives the hash of any byte range."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[data] * powers("up", len(data)), out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * powers("down", len(sums))[starts])


def word_ranges(
    data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACES
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each run of bytes that are not breaks, ASCII white space by default, and
    the offsets of each row's first word. A word never crosses two rows."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~breaks[data]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[inside[edges] & inside[edges + 1]]  # a word ends and another begins at this row
    starts[edges] = True
    ends[edges] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACES
) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, A-Z lowercased, and the offsets of each row's first word."""
    data = LOWER[data]
    starts, ends, rows = word_ranges(data, offsets, breaks)
    return range_hashes(prefix_sums(data), starts, ends), rows


def shingle_sets(words: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of ``width`` consecutive words of each row, ascending within the row, and
    the offsets of each row's first one. A row with fewer words has its whole sequence as one."""
    counts = np.diff(rows)
    hashes = np.zeros(len(words), dtype=np.uint64)
    row_of = np.repeat(np.arange(len(counts)), counts)
    left = rows[1:][row_of] - np.arange(len(words))  # words from this one to the row's end
    for i in range(width):
        there = left > i
        following = np.zeros(len(words), dtype=np.uint64)
        following[: len(words) - i] = words[i:]
        hashes = np.where(there, mix(hashes * BASE + following + np.uint64(1)), hashes)
    whole = (left >= width) | (left == counts[row_of])
    hashes, row_of = hashes[whole], row_of[whole]
    starts = np.searchsorted(row_of, np.arange(len(counts) + 1))
    for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
        hashes[start:end].sort()
    first = np.ones(len(hashes), dtype=bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (row_of[1:] != row_of[:-1])
    return hashes[first], np.searchsorted(row_of[first], np.arange(len(counts) + 1))
