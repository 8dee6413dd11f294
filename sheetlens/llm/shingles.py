"""Sets of word shingles of whole texts, as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from sheetlens.llm import ragged

_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash per word; equal words have equal hashes in every process."""
    coded = ragged.strings(raw, starts, ends).dictionary_encode()
    names = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(names, categorize=False) if len(names) else np.zeros(0, np.uint64)
    return hashes[coded.indices.to_numpy()]


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as (hashes, offsets), sorted within a text.

    A-Z count as a-z and words are split at ASCII white space.  A text of fewer
    than `size` words is one shingle; a text without words has none.
    """
    raw, offsets = ragged.text_buffers(texts)
    raw = ragged.LOWER[raw]
    starts, ends, before = ragged.words(raw, offsets)
    hashes = word_hashes(raw, starts, ends)
    n = np.diff(before)
    rolled = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        part = np.zeros(len(hashes), np.uint64)
        part[:max(0, len(hashes) - k)] = hashes[k:]
        rolled = ragged.mixed(rolled + _STEP) + part
    sets = []
    for i, count in enumerate(n):
        if count >= size:
            found = np.sort(ragged.mixed(rolled[before[i]:before[i + 1] - size + 1]))
            sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        elif count:
            short = np.array([count], np.uint64)
            for k in range(before[i], before[i + 1]):
                short = ragged.mixed(short + _STEP) + hashes[k:k + 1]
            sets.append(ragged.mixed(short))
        else:
            sets.append(np.zeros(0, np.uint64))
    sizes = np.array([len(s) for s in sets], np.int64)
    flat = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    return flat, np.concatenate([[0], np.cumsum(sizes)])
