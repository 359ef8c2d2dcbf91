"""Words of many texts at once as numpy arrays, and hashed features of their characters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

_byte = np.arange(256)
_letter = ((_byte >= 65) & (_byte <= 90)) | ((_byte >= 97) & (_byte <= 122)) | (_byte >= 128)
_letter_or_digit = _letter | ((_byte >= 48) & (_byte <= 57))


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, pa.Array]]:
    """Cut an array of non-null strings into runs of about ``max_bytes``; a longer text is a run of its own."""
    ends = _offsets(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + max_bytes, side="right")) - 1)
        yield at, texts.slice(at, to - at)
        at = to


def _offsets(texts: pa.Array) -> np.ndarray:
    if not len(texts):
        return np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


_tables: list[np.ndarray] = []


def _powers(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, at least ``size`` of each. One pair of tables serves all texts."""
    if not _tables or len(_tables[0]) < size:
        _tables.clear()
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _tables.append(np.cumprod(steps, dtype=np.uint64, out=steps))
    return list(_tables)


class Words:
    """The words (runs of letters and of characters beyond ASCII) of an array of texts.

    ``counts`` has the number of words of each text and ``hashes`` a hash of each word in turn. With ``distinct``,
    ``order`` has each word's number among the distinct ones; features are hashes of a distinct word's characters.
    """

    def __init__(self, texts: pa.Array, distinct: bool = True, digits: bool = False):
        ends = _offsets(texts)
        data = texts.buffers()[2] if len(texts) else None
        data = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data else np.zeros(0, np.uint8)
        ends = ends - ends[0]
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = (_letter_or_digit if digits else _letter)[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        cut = ends[1:-1]
        first[cut] = inside[cut]
        last = inside[:-1] & ~inside[1:]
        inner = cut[(cut > 0) & (cut <= len(last))]
        last[inner - 1] = inside[inner - 1]
        starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.counts = np.diff(np.searchsorted(starts, ends))
        size = (len(data) // (1 << 18) + 1) << 18
        power, self._back = _powers(size)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], dtype=np.uint64)])
        self.starts, self.stops = starts, stops
        self.hashes = self._hash(starts, stops)
        if distinct:
            _, index, self.order = np.unique(self.hashes, return_index=True, return_inverse=True)
            self.starts, self.stops = starts[index], stops[index]

    def _hash(self, starts: np.ndarray, stops: np.ndarray, salt: int = 0) -> np.ndarray:
        value = (self._sums[stops] - self._sums[starts]) * self._back[starts] + np.uint64(salt * 0xD1B54A32D192ED03 & _MASK)
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        return value ^ (value >> np.uint64(29))

    def whole(self, buckets: int) -> np.ndarray:
        """A bucket for each distinct word."""
        return (self._hash(self.starts, self.stops, 1) % np.uint64(buckets)).astype(np.int64)

    def affix(self, size: int, buckets: int, end: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Distinct words of at least ``size`` bytes, and the bucket of each one's beginning or end of that size."""
        own = np.flatnonzero(self.stops - self.starts >= size)
        at = self.stops[own] - size if end else self.starts[own]
        return own, (self._hash(at, at + size, 2 * size + end) % np.uint64(buckets)).astype(np.int64)

    def grams(self, size: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """For every ``size`` bytes in a row inside a distinct word: the word, ascending, and a bucket."""
        many = np.maximum(self.stops - self.starts - size + 1, 0)
        own = np.repeat(np.arange(len(many)), many)
        at = np.arange(len(own)) - np.repeat(np.cumsum(many) - many, many) + self.starts[own]
        return own, (self._hash(at, at + size, 100 + size) % np.uint64(buckets)).astype(np.int64)
