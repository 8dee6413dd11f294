"""Helpers for texts as flat numpy arrays: one buffer of bytes, one array of offsets.

Python code in tasks handles each distinct word once; everything that runs per
word of the corpus is a numpy or Arrow kernel over a whole batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

#: Bytes of text that one step works on; a longer single text is a step of its own.
STEP_BYTES = 2 << 20
#: Characters of distinct units that a store remembers before it starts afresh.
HELD_CHARS = 16 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: A-Z as a-z, other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string column; null texts read as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]] if len(texts) else raw[:0], offsets - offsets[0]


def steps(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of about `size` bytes of text, so that working memory is bounded."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_buffers(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end
        pa.default_memory_pool().release_unused()


def strings(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Byte ranges of a buffer as an Arrow binary array; the ranges must be in order and not overlap."""
    if len(starts) and (starts[1:] != ends[:-1]).any():
        keep = np.zeros(len(raw) + 1, np.int8)
        keep[starts] += 1
        keep[ends] -= 1
        raw = raw[np.cumsum(keep[:-1]).astype(bool)]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    else:
        offsets = np.concatenate([starts, ends[-1:]]) if len(starts) else np.zeros(1, np.int64)
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(raw))]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of marked bytes; a run ends where its text ends."""
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(inside))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of bytes other than ASCII white space: their starts, ends and the words before each text."""
    starts, ends = runs(~SPACE[raw], offsets)
    return starts, ends, np.searchsorted(starts, offsets)


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the slices flat[starts[i] : starts[i] + lengths[i]]."""
    total = int(lengths.sum())
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return flat[shift + np.arange(total)]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A list column from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


class IdStore:
    """Ids of distinct units of text: each unit is encoded once, texts are assembled from the results."""

    def __init__(self, limit: int):
        self.limit = limit
        self._clear()

    def encode_units(self, units: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def _clear(self) -> None:
        self.known: dict[str, int] = {}
        self.held = 0
        self.ids, self.used = np.zeros(1 << 20, np.uint32), 0
        self.starts, self.lengths = np.zeros(1 << 18, np.int64), np.zeros(1 << 18, np.int64)

    def _add(self, new: list[str]) -> None:
        encoded = self.encode_units(new)
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter(chain.from_iterable(encoded), np.uint32, int(lengths.sum()))
        n = len(self.known)
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while n + len(new) > len(self.starts):
            self.starts, self.lengths = (np.concatenate([x, np.zeros_like(x)]) for x in (self.starts, self.lengths))
        self.ids[self.used:self.used + len(flat)] = flat
        self.starts[n:n + len(new)] = self.used + np.cumsum(lengths) - lengths
        self.lengths[n:n + len(new)] = lengths
        self.used += len(flat)
        self.held += sum(map(len, new))
        self.known.update(zip(new, range(n, n + len(new)), strict=True))

    def ids_of(self, units: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all units in one array, and the offsets of the units in it."""
        coded = units.dictionary_encode()
        names = coded.dictionary.cast(pa.large_string()).to_pylist()
        if len(self.known) + len(names) > self.limit or self.held > HELD_CHARS:
            self._clear()
        new = [w for w in names if w not in self.known]
        if new:
            self._add(new)
        unit = np.fromiter(map(self.known.__getitem__, names), np.int64, len(names))[coded.indices.to_numpy()]
        lengths = self.lengths[unit]
        return gather(self.ids, self.starts[unit], lengths), np.concatenate([[0], np.cumsum(lengths)])
