"""Whole-column text work on the UTF-8 buffers of Arrow batches, without a Python object per text or word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
"""Texts are handled together up to this many bytes; a longer text is handled alone."""

PIECE_BYTES = 1 << 18
"""Bytes that are turned into words at a time."""

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_WORD = np.zeros(256, dtype=bool)
_WORD[0x80:] = _WORD[ord("0"):ord("9") + 1] = _WORD[ord("a"):ord("z") + 1] = True
_BASE = 0x9E3779B97F4A7C15


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    def run(base: int) -> np.ndarray:
        out = np.full(length, base, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return run(_BASE), run(pow(_BASE, -1, 1 << 64))


def text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` of successive runs of rows; nulls are empty texts."""
    filled = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(filled.buffers()[1], dtype=np.int64)[filled.offset:filled.offset + len(filled) + 1]
    data = filled.buffers()[2]
    everything = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(filled):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1)
        yield row, everything[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The row and the 64-bit hash of every word (see ``words``), in order.

    The bytes are worked on in pieces, so a long text needs little more memory than its result.  A word that runs
    over the end of a piece is carried on.
    """
    power, inverse = _powers(min(len(data), PIECE_BYTES) + 1)
    rows, hashes, value, length = [], [], 0, 0
    for low in range(0, len(data), PIECE_BYTES):
        lower = _LOWER[data[low:low + PIECE_BYTES]]
        size, inside = len(lower), _WORD[lower]
        edge = np.zeros(size + 1, dtype=bool)
        edge[offsets[np.searchsorted(offsets, low):np.searchsorted(offsets, low + size, side="right")] - low] = True
        total = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum((lower + np.uint64(1)) * power[:size], out=total[1:])
        starts = np.flatnonzero(inside & (np.concatenate(([True], ~inside[:-1])) | edge[:-1]))
        ends = np.flatnonzero(inside & (np.concatenate((~inside[1:], [True])) | edge[1:])) + 1
        found = (total[ends] - total[starts]) * inverse[starts]
        at = low + starts
        if length:
            if len(starts) and not starts[0] and not edge[0]:
                found[0] = (value + pow(_BASE, length, 1 << 64) * int(found[0])) % (1 << 64)
                at[0] -= length
                starts[0] -= length
            else:
                found = np.concatenate((np.array([value], np.uint64), found))
                starts, ends, at = (np.concatenate(([x], y)) for x, y in ((-length, starts), (0, ends), (low - length, at)))
        value = length = 0
        if size == PIECE_BYTES and inside[-1] and not edge[-1]:
            value, length = int(found[-1]), int(ends[-1] - starts[-1])
            found, at = found[:-1], at[:-1]
        rows.append((np.searchsorted(offsets, at, side="right") - 1).astype(np.int32))
        hashes.append(mix64(found))
    if not rows:
        return np.zeros(0, np.int32), np.zeros(0, np.uint64)
    return np.concatenate(rows), np.concatenate(hashes)


def shingle_hashes(row: np.ndarray, words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``length`` words per row, sorted; a row of fewer words is one run."""
    n, rows, runs = len(words), [], []
    if not n:
        return row, words
    for low in range(0, n, PIECE_BYTES):
        high, factor = min(n, low + PIECE_BYTES), np.uint64(1)
        joined, size = np.zeros(high - low, np.uint64), np.zeros(high - low, np.int32)
        for k in range(min(length, n - low)):
            end = min(high, n - k)
            same = row[low + k:end + k] == row[low:end]
            factor = np.uint64((int(factor) * _BASE + 2 * k) & (1 << 64) - 1) | np.uint64(1)
            joined[:end - low] += words[low + k:end + k] * factor * same
            size[:end - low] += same
        first = row[low:high] != np.concatenate(([row[low - 1] if low else -1], row[low:high - 1]))
        whole = (size == length) | first
        rows.append(row[low:high][whole])
        runs.append(mix64(joined[whole]))
    row, joined = np.concatenate(rows), np.concatenate(runs)
    del rows, runs
    if row[0] == row[-1]:  # a single text, perhaps a very long one
        joined.sort()
    else:
        order = np.lexsort((joined, row))
        row, joined = row[order], joined[order]
    fresh = np.concatenate(([True], (row[1:] != row[:-1]) | (joined[1:] != joined[:-1])))
    return row[fresh], joined[fresh]
