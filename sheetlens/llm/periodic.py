"""Stretches of text that repeat themselves, found on a grammar that compresses the words.

Word numbers are replaced pair by pair, frequent pairs first, until each
stretch is one symbol.  A periodic stretch lies across the boundary between
the two halves of some symbol, so each boundary is searched once, whatever the
number of places its symbol stands for, and the finds are carried to all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlens.llm import ragged

#: A run repeats its period at least so often and has at least so many words.
_REPEATS, _LEAST_WORDS = 4, 6
#: Every window of so many words inside a run occurs in it again.
_WINDOW = 5
_PRIME = np.uint64(2 ** 31 - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _candidate_stretches(words: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all stretches whose windows occur again in the same text; no run reaches beyond one."""
    n = len(words)
    if n < _LEAST_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = np.searchsorted(before, np.arange(n - _WINDOW + 1), "right") - 1
    key = ragged.mixed(text.astype(np.uint64) + _STEP)
    for k in range(_WINDOW):
        key = ragged.mixed(key + _STEP) + words[k:n - _WINDOW + 1 + k].astype(np.uint64)
    order = np.argsort(key)
    same = np.diff(key[order]) == 0
    again = np.zeros(len(key), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    again &= np.arange(_WINDOW, n + 1) <= before[text + 1]
    edge = np.diff(again, prepend=False, append=False)
    starts, ends = np.flatnonzero(edge)[::2], np.flatnonzero(edge)[1::2]
    # Windows of two texts never follow each other: the last ones of a text reach into the next and are left out.
    keep = ends - starts + _WINDOW - 1 >= _LEAST_WORDS
    return starts[keep], ends[keep] + _WINDOW - 1


def _pairs_to_join(symbols: np.ndarray, stretch: np.ndarray) -> np.ndarray:
    """Places i whose symbols i and i + 1 are joined in this round of pair replacement.

    A pair gives way to a more frequent neighbour that shares a symbol with
    it.  Frequencies count by powers of two, and a hash breaks ties, so that
    each round joins a fixed share of the symbols at least.
    """
    inside = np.flatnonzero(stretch[1:] == stretch[:-1])
    pair = symbols[inside] << np.uint64(32) | symbols[inside + 1]
    _, code, count = np.unique(pair, return_inverse=True, return_counts=True)
    rank = np.empty(len(count), np.int64)
    rank[np.lexsort((ragged.mixed(np.arange(len(count), dtype=np.uint64)), np.log2(count).astype(int)))] = np.arange(1, len(count) + 1)
    at = np.zeros(len(symbols) + 1, np.int64)  # zero where no pair starts
    at[inside + 1] = rank[code]
    here, left, right = at[1:], at[:-1], np.append(at[2:], 0)
    # In a row of equal pairs, as in "a a a a", every second one counts.
    place = np.arange(len(here))
    row = np.maximum.accumulate(np.where(here != left, place, 0))
    return np.flatnonzero((here > 0) & (here >= left) & (here >= right) & ((place - row) % 2 == 0))


class _Prints:
    """Polynomial fingerprints of all stretches of a sequence."""

    def __init__(self, words: np.ndarray, seed: int):
        rng = np.random.default_rng(seed)
        base, values = int(rng.integers(2 ** 20, int(_PRIME))), ragged.mixed(words.astype(np.uint64) + np.uint64(seed)) % _PRIME
        self.power = np.ones(len(words) + 1, np.uint64)
        done = 1
        while done < len(self.power):
            more = min(done, len(self.power) - done)
            self.power[done:done + more] = self.power[:more] * np.uint64(pow(base, done, int(_PRIME))) % _PRIME
            done += more
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(values * self.power[:-1] % _PRIME, dtype=np.uint64) % _PRIME])

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the stretches of this length from a and from b > a seem equal; never false for equal ones."""
        first, second = (self.sums[x + length] + _PRIME - self.sums[x] for x in (a, b))
        return first % _PRIME * self.power[b - a] % _PRIME == second % _PRIME

    def common(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray, back: bool) -> np.ndarray:
        """How many words from a and b on (or back from before them) are equal, up to the limit."""
        low, high = np.zeros_like(limit), limit.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.equal(a - middle, b - middle, middle) if back else self.equal(a, b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _crossing(prints: _Prints, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Periodic stretches at the boundaries `middle` of symbols that read from start to end: symbol, start, end, period.

    One of the sides holds half of such a stretch, hence two equal periods next
    to the boundary; only these are extended.
    """
    longest = (end - start) // _REPEATS
    symbol = np.repeat(np.arange(len(start)), longest)
    period = np.arange(len(symbol)) - np.repeat(np.cumsum(longest) - longest, longest) + 1
    found = []
    for shift in (0, 2):  # two periods that start at the boundary, or end there
        first = middle[symbol] - shift * period
        fits = np.flatnonzero((first >= start[symbol]) & (first + 2 * period <= end[symbol]))
        fits = fits[prints.equal(first[fits], first[fits] + period[fits], period[fits])]
        a, q, of = first[fits], period[fits], symbol[fits]
        left = a - prints.common(a, a + q, a - start[of], back=True)
        right = a + q + prints.common(a, a + q, end[of] - a - q, back=False)
        long = right - left >= np.maximum(_LEAST_WORDS, _REPEATS * q)
        found.append(np.stack([of, left, right, q])[:, long])
    of, left, right, q = np.concatenate(found, axis=1)
    order = np.lexsort((q, right, left, of))  # multiples of a period give the same stretch
    of, left, right, q = (x[order] for x in (of, left, right, q))
    least = np.ones(len(of), bool)
    least[1:] = (np.diff(of) != 0) | (np.diff(left) != 0) | (np.diff(right) != 0)
    return of[least], left[least], right[least], q[least]


def _merged(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, ...]:
    """The stretches that lie in no longer one of the same period, by start and period."""
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = np.maximum.accumulate(period * (end.max(initial=0) + 1) + end)
    keep = np.diff(reach, prepend=-1) > 0
    start, end, period = start[keep], end[keep], period[keep]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _grammar_runs(words: np.ndarray, stretch: np.ndarray, seed: int) -> tuple[np.ndarray, ...]:
    prints = _Prints(words, seed)
    symbols, start, named = words.astype(np.uint64), np.arange(len(words)), int(words.max(initial=0)) + 1
    end, found = start + 1, [np.zeros((3, 0), np.int64)]
    while len(at := _pairs_to_join(symbols, stretch)):
        _, one, code = np.unique(symbols[at] << np.uint64(32) | symbols[at + 1], return_index=True, return_inverse=True)
        of, left, right, period = _crossing(prints, start[at[one]], start[at[one] + 1], end[at[one] + 1])
        # Every place of a symbol has the stretches found in its first place.
        held = np.bincount(of, minlength=len(one))
        place = np.repeat(np.arange(len(at)), held[code])
        which = ragged.gather(np.arange(len(of)), (np.cumsum(held) - held)[code], held[code])
        moved = start[at[place]] - start[at[one[of[which]]]]
        found.append(np.stack([left[which] + moved, right[which] + moved, period[which]]))
        symbols[at] = named + code
        named += len(one)
        end[at] = end[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, start, end, stretch = symbols[keep], start[keep], end[keep], stretch[keep]
    return _merged(*np.concatenate(found, axis=1))


def runs(words: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and periods of all runs in texts of word numbers, `before` being the words before each text.

    A run is a stretch whose words repeat with a smallest period of q words, at
    least max(6, 4 q) long, and that no neighbouring word extends.
    """
    first, last = _candidate_stretches(words, before)
    lengths = last - first
    place = ragged.gather(np.arange(len(words)), first, lengths)
    inner, stretch = words[place], np.repeat(np.arange(len(first)), lengths)
    seed = 1
    while True:
        start, end, period = _grammar_runs(inner, stretch, seed)
        size = end - start - period
        check = ragged.gather(np.arange(len(inner)), start, size)
        if (inner[check] == inner[check + np.repeat(period, size)]).all():
            return place[start], place[start] + end - start, period
        seed += 1  # different words had equal fingerprints


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in ragged.steps(batches):
        raw, offsets = ragged.text_buffers(batch["text"])
        starts, ends, before = ragged.words(raw, offsets)
        coded = ragged.strings(raw, starts, ends).dictionary_encode()
        first, last, period = runs(coded.indices.to_numpy().astype(np.int64), before)
        repeated = np.zeros(len(starts) + 1, np.int64)
        np.add.at(repeated, first + period, 1)
        np.add.at(repeated, last, -1)
        kept = np.flatnonzero(np.cumsum(repeated[:-1]) == 0)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *_by_text(first, last, period, before), _joined(raw, starts[kept], ends[kept], np.searchsorted(kept, before))],
            ["doc_id", "runs", "strongest", "text"])


def _by_text(first: np.ndarray, last: np.ndarray, period: np.ndarray, before: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """The runs of each text as a list, and the one that repeats most often."""
    text = np.searchsorted(before, first, "right") - 1
    fields = ["start", "length", "period"]
    flat = np.stack([first - before[text], last - first, period])
    at = np.searchsorted(text, np.arange(len(before)))
    best = [max(flat[:, a:b].T.tolist(), key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2])) if b > a else None
            for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
    struct = pa.struct([(f, pa.int64()) for f in fields])
    return (pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.StructArray.from_arrays([pa.array(x) for x in flat], fields)),
            pa.array([b and dict(zip(fields, b, strict=True)) for b in best], struct))


def _joined(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray) -> pa.Array:
    """The words of each text, joined by single spaces."""
    lengths = ends - starts + 1
    where = np.concatenate([[0], np.cumsum(lengths)])
    spaced = ragged.gather(np.append(raw, np.uint8(32)), starts, lengths)
    spaced[where[1:] - 1] = 32
    last = where[before[1:]] - (before[1:] > before[:-1])  # without the space after the last word
    drop = np.ones(len(spaced), bool)
    drop[last[before[1:] > before[:-1]]] = False
    sizes = last - where[before[:-1]]
    return pa.LargeStringArray.from_buffers(
        len(sizes), pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)])), pa.py_buffer(spaced[drop])).cast(pa.string())


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of repeated words in every text and leave one period of each.

    docs: doc_id and text; further columns are ignored.  Words are what stands
    between ASCII white space.  Returns per row: doc_id, runs (start, length
    and period in words, by start, then period), strongest (the run of most
    periods; of equals the earliest, then that of the shortest period) and
    text, the words without those that a run repeats, joined by single spaces.

    A null or empty text has no runs and gives an empty text.  Each row is
    judged by its own text, also where ids are null or repeated.
    """
    run = "struct<start: long, length: long, period: long>"
    return docs.select("doc_id", "text").mapInArrow(_collapsed, f"doc_id long, runs array<{run}>, strongest {run}, text string")


def run_digests(docs: DataFrame) -> DataFrame:
    """The runs of every text in short: their number, the strongest one, and digests of all runs and of the collapsed text.

    Takes and judges rows as `collapse_runs` does.  Returns doc_id, n_runs,
    start, length, period and exponent_milli (thousandths of periods, rounded
    down) of the strongest run, runs_sha256 (a line `start,length,period` per
    run) and collapsed_sha256.
    """
    line = lambda run: F.concat(run["start"], F.lit(","), run["length"], F.lit(","), run["period"], F.lit("\n"))
    return collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
