"""Words and rolling word windows of many texts at once, as numpy arrays.

The texts of an Arrow column lie one behind the other in one buffer of UTF-8
bytes.  Words are what white space (space, tab to carriage return) separates;
word and window identities are 64-bit hashes that depend on the words alone, so
they agree between tasks, machines and runs.
"""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE = 1 << 18
_LONG_WORD = 1 << 12
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = np.uint64(0xD6E8FEB86659FD93)
_MIX = np.uint64(0xFF51AFD7ED558CCD)

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(_BASE, _SLICE + _LONG_WORD)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _SLICE + _LONG_WORD)


class Words(NamedTuple):
    """``starts`` and ``ends`` of all words in ``data``; text ``i`` has the words
    ``firsts[i]`` to ``firsts[i + 1]`` and the bytes ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    def left(self) -> np.ndarray:
        """For each word, the words from it to the end of its text."""
        return np.repeat(self.firsts[1:], np.diff(self.firsts)) - np.arange(len(self.starts))

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    size = offsets[-1] - offsets[0]
    data = np.frombuffer(data, np.uint8, size, offsets[0]) if size else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split_words(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """All words of a column of texts; ``lower`` turns A-Z into a-z first."""
    data, offsets = text_bytes(column)
    if lower:
        data = _LOWER[data]
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, offsets, none, none, np.zeros(len(offsets), np.int64))
    space = _IS_SPACE[data]
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = space[:-1], space[1:]
    edges = offsets[1:-1]
    before[edges[edges < len(data)]] = True
    after[edges[edges > 0] - 1] = True
    starts = np.flatnonzero(before & ~space)
    ends = np.flatnonzero(after & ~space) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads the differences between hashes over all their bits, in place."""
    values ^= values >> np.uint64(32)
    values *= _MIX
    values ^= values >> np.uint64(29)
    return values


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span's bytes.  Neither starts nor ends may decrease."""
    out = np.empty(len(starts), np.uint64)
    sums = np.zeros(len(_UP) + 1, np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = np.searchsorted(starts, base + _SLICE)
        part = data[base:min(ends[last - 1], base + len(_UP))]
        np.cumsum(_BYTE[part] * _UP[:len(part)], out=sums[1:len(part) + 1])
        begin, end = starts[first:last] - base, np.minimum(ends[first:last] - base, len(part))
        out[first:last] = (sums[end] - sums[begin]) * _DOWN[begin]
        first = last
    for i in np.flatnonzero(ends - starts > _LONG_WORD):
        digest = hashlib.blake2b(data[starts[i]:ends[i]], digest_size=8).digest()
        out[i] = np.frombuffer(digest, np.uint64)[0]
    return mixed(out)


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` bytes from each place on, for up to 2 ** 18 bytes or a little more."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _UP[:len(data)], out=sums[1:])
    count = max(0, len(data) - size + 1)
    return mixed((sums[size:] - sums[:count]) * _DOWN[:count])


def word_hashes(words: Words) -> np.ndarray:
    return span_hashes(words.data, words.starts, words.ends)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words, by its first word; the last ``size - 1`` are 0."""
    out = np.zeros(len(hashes), np.uint64)
    count = len(hashes) - size + 1
    if count > 0:
        run = hashes[:count] + np.uint64(size)
        for i in range(1, size):
            run *= _STEP
            run += hashes[i:i + count]
        out[:count] = mixed(run)
    return out


def texts_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """A string column from texts that lie one behind the other in ``data``."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(data))


def text_slices(batches: Iterator[pa.RecordBatch], size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``size`` bytes of ``text``, one row at least."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(ends):
            limit = (ends[start - 1] if start else 0) + size
            stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def release_memory() -> None:
    """Give memory that this worker has left free back to the machine."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def released(result: pa.Table) -> pa.Table:
    """``result``, after giving back what the call that made it has left free."""
    release_memory()
    return result
