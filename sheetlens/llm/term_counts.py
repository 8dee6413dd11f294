"""Counts of terms per group of texts, by sorting terms packed into machine words.

A term is a run of letters A-Z, which count as a-z, and characters beyond
ASCII.  Terms of up to eight bytes fit one 64-bit word, those of up to sixteen
two; both are radix-sorted.  Longer terms are sorted as bytes, one bucket per
length.  Equal terms then stand side by side and are counted as runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from sheetlens.llm import ragged

#: Bytes of text counted at once; more of them repeat a term more often.
_STEP_BYTES = 8 << 20

_TERM = np.zeros(256, bool)
_TERM[65:91] = _TERM[97:123] = _TERM[128:] = True


def radix_order(words: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Sort `order` by words[order], from the lowest to the highest sixteen bits; ties keep their order."""
    for shift in range(0, 64, 16):
        digit = (words >> np.uint64(shift)).astype(np.uint16)[order]
        if len(digit) and (digit != digit[0]).any():
            order = order[np.argsort(digit, kind="stable")]  # numpy's stable sort of 16-bit integers is a radix sort
    return order


def _packed(raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Up to eight bytes from each start as a big-endian word, zero beyond the length."""
    words = np.ndarray(len(raw) - 7, ">u8", raw, strides=(1,))[starts].astype(np.uint64)
    unused = (8 * (8 - np.minimum(lengths, 8))).astype(np.uint64)
    return words >> unused << unused


def _sorted_terms(raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per bucket of lengths: its terms with equal ones side by side, and where each differs from the one before."""
    short = np.flatnonzero(lengths <= 8)
    words = _packed(raw, starts[short], lengths[short])
    order = radix_order(words, np.arange(len(short)))
    yield short[order], np.diff(words[order], prepend=~words[order[:1]]) != 0
    middle = np.flatnonzero((lengths > 8) & (lengths <= 16))
    high, low = _packed(raw, starts[middle], lengths[middle]), _packed(raw, starts[middle] + 8, lengths[middle] - 8)
    order = radix_order(high, radix_order(low, np.arange(len(middle))))
    yield middle[order], (np.diff(high[order], prepend=~high[order[:1]]) != 0) | (np.diff(low[order], prepend=~low[order[:1]]) != 0)
    long = np.flatnonzero(lengths > 16)
    long = long[np.argsort(lengths[long], kind="stable")]
    for bucket in np.split(long, np.flatnonzero(np.diff(lengths[long])) + 1):
        if len(bucket):
            size = int(lengths[bucket[0]])
            terms = ragged.gather(raw, starts[bucket], lengths[bucket]).view(f"S{size}")
            order = np.argsort(terms, kind="stable")
            terms = terms[order]
            yield bucket[order], np.concatenate([[True], terms[1:] != terms[:-1]])


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts from batches of lang, source and text: how often a group has a term, and in how many texts."""
    for batch in ragged.steps(batches, size=_STEP_BYTES):
        lang, source = batch["lang"].dictionary_encode(), batch["source"].dictionary_encode()
        group = lang.indices.to_numpy() * np.int64(len(source.dictionary)) + source.indices.to_numpy()
        order = np.argsort(group, kind="stable")
        raw, offsets = ragged.text_buffers(batch["text"].take(pa.array(order)))
        starts, ends = ragged.runs(_TERM[raw], offsets)
        lengths, text = ends - starts, np.searchsorted(offsets, starts, "right") - 1
        group = group[order][text]
        raw = np.concatenate([ragged.LOWER[raw], np.zeros(16, np.uint8)])
        for terms, new in _sorted_terms(raw, starts, lengths):
            if not len(terms):
                continue
            # Sorting keeps the texts in order, and those of a group together.
            new_text = new | (np.diff(text[terms], prepend=-1) != 0)
            first = np.flatnonzero(new | (np.diff(group[terms], prepend=-1) != 0))
            one = terms[first]
            where = np.concatenate([[0], np.cumsum(lengths[one])])
            names = pa.LargeStringArray.from_buffers(
                len(one), pa.py_buffer(where), pa.py_buffer(ragged.gather(raw, starts[one], lengths[one])))
            yield pa.RecordBatch.from_arrays(
                [lang.dictionary.take(pa.array(group[one] // len(source.dictionary))),
                 source.dictionary.take(pa.array(group[one] % len(source.dictionary))), names.cast(pa.string()),
                 pa.array(np.diff(first, append=len(terms))), pa.array(np.add.reduceat(new_text, first, dtype=np.int64))],
                ["lang", "source", "term", "n", "texts"])
