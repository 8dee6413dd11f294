"""Exact token counts of texts and of all their prefixes, for byte-level pair encodings.

The encoding of a word's prefix ends in exactly one token that can stand next
to the encoding before it.  So one pass over a word finds the last token and
the token count of every prefix, and questions about truncation or budgets are
answered from these counts without encoding again.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetlens.llm import ragged

#: How the encoding cuts a text into words before it merges bytes.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPACES = regex.compile(r"\s+")
#: Entries that a worker remembers before it starts afresh.
CACHED = 500_000
#: Characters of the longest word or unit that is remembered, so that the entries' number bounds their memory.
LONGEST_CACHED = 64


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in vocabulary files: visible Latin-1 for itself, the others from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PrefixCounter:
    """Token counts by the vocabulary and merges of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = _byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.at_special = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.token = {as_bytes(t): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        lengths: dict[bytes, set[int]] = {}
        for token in self.token:
            lengths.setdefault(token[-2:], {1}).add(len(token))
        #: Lengths of the tokens that end in two given bytes, the longest first.
        self.lengths = {ending: sorted(found, reverse=True) for ending, found in lengths.items()}
        self.rank, self.parts, self.merge = dict.fromkeys(self.token.values(), -1), {}, {}
        for rank, (left, right) in enumerate(merges):
            a, b = self.token[as_bytes(left)], self.token[as_bytes(right)]
            whole = self.token[as_bytes(left) + as_bytes(right)]
            self.merge[a, b] = rank
            if whole not in self.parts:
                self.rank[whole], self.parts[whole] = rank, (a, b)
        self.pairs: dict[tuple[int, int], bool] = {}
        self.words: dict[str, int] = {}
        self.units: dict[str, int] = {}

    def _apart(self, a: int, b: int) -> bool:
        """True if two neighbouring tokens stay apart: undoing their merges, latest first, never
        uncovers a merge across the border that would have come earlier."""
        if (known := self.pairs.get((a, b))) is not None:
            return known
        key, limit, apart = (a, b), len(self.merge), True
        while True:
            if self.merge.get((a, b), limit) < limit:
                apart = False
                break
            if self.rank[a] < 0 and self.rank[b] < 0:
                break
            if self.rank[a] > self.rank[b]:
                limit, a = self.rank[a], self.parts[a][1]
            else:
                limit, b = self.rank[b] + 1, self.parts[b][0]
        if len(self.pairs) >= CACHED:
            self.pairs.clear()
        self.pairs[key] = apart
        return apart

    def word_prefixes(self, word: bytes) -> list[int]:
        """Token counts of all prefixes of one word, by bytes; the first is 0."""
        last, counts = [-1], [0]
        for end in range(1, len(word) + 1):
            # Near the start of a word all slices are fewer than the lengths to try.
            for start in range(end) if end <= 12 else [end - n for n in self.lengths.get(word[end - 2:end], (1,)) if n <= end]:
                token = self.token.get(word[start:end])
                if token is not None and (not start or last[start] >= 0 and self._apart(last[start], token)):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
            else:
                raise ValueError("the vocabulary lacks single bytes")
        return counts

    def _plain_prefixes(self, text: str) -> list[int]:
        counts = [0] * (len(text) + 1)

        def put(word: str, start: int) -> None:
            by_byte, at = self.word_prefixes(word.encode()), 0
            for i, char in enumerate(word):
                at += len(char.encode())
                counts[start + i + 1] = counts[start] + by_byte[at]

        for m in WORDS.finditer(text):  # each word as it counts when the text goes on
            put(m[0], m.start())
            if len(m[0]) == 3 and m[0] in ("'re", "'ve", "'ll"):
                counts[m.start() + 2] = counts[m.start()] + 2
        for m in SPACES.finditer(text):  # a run of spaces as it counts when the text ends inside it
            put(m[0], m.start())
        return counts

    def prefixes(self, text: str) -> list[int]:
        """Token counts of all prefixes of a text, by characters; the last is the whole text's count."""
        counts, done, at = [0], 0, 0
        for m in [*(self.at_special.finditer(text) if self.at_special else ()), None]:
            segment, special = text[at:m.start() if m else len(text)], m[0] if m else ""
            local = self._plain_prefixes(segment + special[:-1])
            counts += [done + c for c in local[1:]]
            done += local[len(segment)] + bool(special)
            if special:
                counts.append(done)
                at = m.end()
        return counts

    def count(self, text: str) -> int:
        """Tokens of a text, from the counts of its words."""
        if (known := self.units.get(text)) is not None:
            return known
        total = 0
        pieces = self.at_special.split(text) if self.at_special else [text]
        for piece in pieces:
            for word in WORDS.findall(piece):
                if (n := self.words.get(word)) is None:
                    if len(self.words) >= CACHED:
                        self.words.clear()
                    n = self.word_prefixes(word.encode())[-1]
                    if len(word) <= LONGEST_CACHED:
                        self.words[word] = n
                total += n
        total += len(pieces) - 1
        if len(self.units) >= CACHED:
            self.units.clear()
        if len(text) <= LONGEST_CACHED:
            self.units[text] = total
        return total

    def _units(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where a text can be cut without changing its tokens: before white space that follows a word."""
        space = ragged.SPACE[raw]
        cut = np.flatnonzero(space[1:] & ~space[:-1]) + 1
        wide = cut[raw[cut - 1] >= 128]
        text = raw.tobytes()
        joined = [c for c in wide.tolist() if text[max(0, c - 4):c].decode("utf-8", "ignore")[-1:].isspace()]
        cut = np.setdiff1d(cut, joined, assume_unique=True) if joined else cut
        return np.union1d(cut, offsets)

    def texts(self, texts: pa.Array, budget: int) -> tuple[np.ndarray, np.ndarray]:
        """Per text its token count and the length of its longest prefix of at most `budget` tokens."""
        raw, offsets = ragged.text_buffers(texts)
        if not len(raw):
            return np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        bounds = self._units(raw, offsets)
        coded = ragged.strings(raw, bounds[:-1], bounds[1:]).dictionary_encode()
        units = coded.dictionary.cast(pa.large_string()).to_pylist()
        each = np.fromiter(map(self.count, units), np.int64, len(units))[coded.indices.to_numpy()]
        before = np.concatenate([[0], np.cumsum(each)])
        first = np.searchsorted(bounds, offsets)
        total = before[first[1:]] - before[first[:-1]]
        chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
        fits = chars[offsets[1:]] - chars[offsets[:-1]]
        for i in np.flatnonzero(total > budget):
            unit = int(np.searchsorted(before[first[i]:first[i + 1]], before[first[i]] + budget)) + first[i] - 1
            unit = max(unit, first[i])
            local = self.prefixes(raw[bounds[unit]:bounds[unit + 1]].tobytes().decode())
            room = budget - (before[unit] - before[first[i]])
            inside = max(k for k, n in enumerate(local) if n <= room)
            fits[i] = chars[bounds[unit]] - chars[offsets[i]] + inside
        return total, fits


@lru_cache(maxsize=2)
def counter(path: str) -> PrefixCounter:
    """The counter of a tokenizer file, built once per worker."""
    return PrefixCounter(path)


def counted(text: Column, tokenizer: str, budget: int) -> Column:
    """Struct of n_tokens and fitting_chars, the length of the longest prefix of at most `budget` tokens."""
    @F.arrow_udf("struct<n_tokens bigint, fitting_chars bigint>")
    def counts(texts: pa.Array) -> pa.Array:
        parts = [counter(tokenizer).texts(part["text"], budget)
                 for part in ragged.steps(iter([pa.RecordBatch.from_arrays([texts], ["text"])]))]
        columns = [pa.array(np.concatenate([np.zeros(0, np.int64), *column])) for column in zip(*parts, strict=True)]
        return pa.StructArray.from_arrays(columns or [pa.array([], pa.int64())] * 2, ["n_tokens", "fitting_chars"])

    return counts(text)


def token_counts(docs: DataFrame, tokenizer: str, budget: int = 512) -> DataFrame:
    """Count the tokens of every document and find where a token budget cuts it.

    docs: doc_id and text (null: empty); tokenizer: a byte-level tokenizer
    file.  Special strings inside a text count as one token, as the tokenizer
    has it by default.  Returns per row: doc_id, n_bytes, n_tokens, over_limit
    (more than `budget` tokens) and fitting_chars (characters that a cut to
    the budget keeps).
    """
    found = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        counted(F.col("text"), tokenizer, budget).alias("found"))
    return found.select("doc_id", "n_bytes", "found.n_tokens", (F.col("found.n_tokens") > budget).alias("over_limit"),
                        "found.fitting_chars")
