"""Word pieces of texts: the likeliest split by piece scores, and back to text.

A text is cut into the pieces with the greatest sum of log scores (Viterbi).
Pieces are found by walking a double-array trie: one array of bases, one of
parents, and one step per character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from math import inf, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sheetlens.llm import ragged

SPACE = "▁"
#: Penalty below the least score for a character without a piece, which is then spelt in bytes.
UNKNOWN_PENALTY = 10.0
CACHED_UNITS = 500_000
_NORMAL, _UNKNOWN, _USER, _BYTE = 1, 2, 4, 6


class DoubleArray:
    """A trie in two arrays: the child of state s by code c is base[s] + c, if its parent is s."""

    def __init__(self, words: dict[str, int]):
        letters = sorted({c for word in words for c in word})
        self.code = {c: i + 1 for i, c in enumerate(letters)}
        tree: dict = {}
        for word, value in words.items():
            node = tree
            for c in word:
                node = node.setdefault(self.code[c], {})
            node[0] = value
        size = 4 * sum(map(len, words)) + 2 * len(letters) + 2
        self.base, self.parent, self.value = [0] * size, [-1] * size, [-1] * size
        self.parent[0], free, waiting = 0, 1, [(0, tree)]
        while waiting:
            state, node = waiting.pop()
            self.value[state] = node.pop(0, -1)
            if not node:
                continue
            codes = sorted(node)
            while self.parent[free] >= 0:
                free += 1
            slot = free
            while slot < codes[0] or any(self.parent[slot - codes[0] + c] >= 0 for c in codes):
                slot += 1
            self.base[state] = slot - codes[0]
            for c, child in node.items():
                self.parent[self.base[state] + c] = state
                waiting.append((self.base[state] + c, child))

    def prefixes(self, codes: list[int], start: int) -> Iterator[tuple[int, int]]:
        """Ends and values of the words that begin at a position."""
        base, parent, value, state = self.base, self.parent, self.value, 0
        for end in range(start, len(codes)):
            following = base[state] + codes[end]
            if not codes[end] or parent[following] != state or not following:
                return
            state = following
            if value[state] >= 0:
                yield end + 1, value[state]


class PieceModel(ragged.IdStore):
    """Encoder and decoder for a piece model file with byte fallback.

    Models trained for pair merging store merge ranks where others store log
    scores; a rank r then counts as the log frequency -log(r + 2) that Zipf's
    law gives it.
    """

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2 as format
        super().__init__(CACHED_UNITS)
        model = format.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        ranked = model.trainer_spec.model_type == format.TrainerSpec.BPE
        self.pieces = [p.piece for p in model.pieces]
        self.score = [-log(i + 2) if ranked else p.score for i, p in enumerate(model.pieces)]
        usable = {p.piece: i for i, p in enumerate(model.pieces) if p.type in (_NORMAL, _USER)}
        self.trie = DoubleArray(usable)
        self.unknown = min(self.score[i] for i in usable.values()) - UNKNOWN_PENALTY
        self.byte = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == _BYTE}
        self.value = {i: b for b, i in self.byte.items()}
        self.unknown_id = next(i for i, p in enumerate(model.pieces) if p.type == _UNKNOWN)

    def split(self, text: str) -> list[int]:
        """Ids of the split of `text`, with spaces already marked, that has the greatest score."""
        n, codes = len(text), [self.trie.code.get(c, 0) for c in text]
        best, came = [0.0] + [-inf] * n, [(0, -1)] * (n + 1)
        for start in range(n):
            single = False
            for end, piece in self.trie.prefixes(codes, start):
                single |= end == start + 1
                if best[start] + self.score[piece] > best[end]:
                    best[end], came[end] = best[start] + self.score[piece], (start, piece)
            if not single and best[start] + self.unknown > best[start + 1]:
                best[start + 1], came[start + 1] = best[start] + self.unknown, (start, -1)
        ids, end = [], n
        while end:
            start, piece = came[end]
            if piece >= 0:
                ids.append(piece)
            else:
                ids += [self.byte.get(b, self.unknown_id) for b in reversed(text[start:end].encode())]
            end = start
        return ids[::-1]

    def encode_units(self, units: list[str]) -> list[list[int]]:
        return [self.split(unit.replace(" ", SPACE)) for unit in units]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the offsets of the texts in it.

        No piece has a space after another character, so texts are split at
        each run of spaces and every distinct part is encoded once.
        """
        texts = pc.replace_substring(texts.fill_null(""), SPACE, " ")
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        raw, offsets = ragged.text_buffers(texts)
        if not len(raw):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        space = raw == 32
        bounds = np.union1d(np.flatnonzero(space[1:] & ~space[:-1]) + 1, offsets)
        ids, at = self.ids_of(ragged.strings(raw, bounds[:-1], bounds[1:]))
        return ids, at[np.searchsorted(bounds, offsets)]

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids: bytes joined, space marks turned to spaces, the leading one dropped."""
        if any(i in self.value for i in set(ids)):
            text = b"".join(bytes([self.value[i]]) if i in self.value else self.pieces[i].encode() for i in ids).decode("utf-8", "replace")
        else:
            text = "".join(map(self.pieces.__getitem__, ids))
        return text.replace(SPACE, " ").removeprefix(" ")


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """The model of a file, built once per worker."""
    return PieceModel(path)


def _encoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    model = piece_model(path)
    for batch in ragged.steps(batches):
        ids, offsets = model.encode(batch["text"])
        restored = [model.decode(ids[offsets[i]:offsets[i + 1]].tolist()) == (text or "").replace(SPACE, " ")
                    for i, text in enumerate(batch["text"].to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], ragged.lists(ids.astype(np.int32), offsets), pa.array(np.diff(offsets)), pa.array(restored)],
            ["doc_id", "ids", "n_pieces", "restored"])


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """Encode every document into piece ids and decode them again.

    docs: doc_id (long) and text (null: empty); model: a piece model file.
    Returns per row: doc_id, ids, n_pieces and restored (decoding gives the
    text back; the space mark itself reads as a space).
    """
    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(
        partial(_encoded, path=model), "doc_id long, ids array<int>, n_pieces long, restored boolean")
