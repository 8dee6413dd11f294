"""Training sequences without padding: each document is cut into pieces of power-of-two lengths.

No sequence crosses a document.  Pieces of one length form a bucket, from
which batches of equal shape are drawn.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlens.llm import ragged

#: Distinct words whose ids a worker remembers before it starts afresh.
CACHED_WORDS = 500_000

_IS_STOP, _IS_LETTER = np.zeros(256, bool), np.zeros(256, bool)
_IS_STOP[list(b".,;:!?")] = True
_IS_LETTER[list(range(65, 91)) + list(range(97, 123))] = True


class WordIds(ragged.IdStore):
    """Token ids of texts from a tokenizer that treats white space only as a boundary."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        super().__init__(CACHED_WORDS)
        self.tokenizer = Tokenizer.from_file(path)

    def encode_units(self, units: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(units, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the offsets of the texts in it."""
        raw, offsets = ragged.text_buffers(texts)
        if b"<|" not in raw.tobytes():  # special strings are told apart by case, all else is not
            raw = ragged.LOWER[raw]
        starts, ends, _ = ragged.words(raw, offsets)
        cut = _word_stops(raw)
        starts, ends = (np.sort(np.concatenate([side, cut])) for side in (starts, ends))
        ids, at = self.ids_of(ragged.strings(raw, starts, ends))
        return ids, at[np.searchsorted(starts, offsets)]


def _word_stops(raw: np.ndarray) -> np.ndarray:
    """Where a letter meets a stop: the tokenizer cuts there too, and words with and without stops then count as one."""
    stop = np.flatnonzero(_IS_STOP[raw])
    stop = stop[stop >= 2]
    before, lead = raw[stop - 1], raw[stop - 2]
    accented = (lead == 0xC3) & (before >= 0x80) & (before != 0x97) & (before != 0xB7)
    return stop[_IS_LETTER[before] | accented]


@lru_cache(maxsize=2)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Full sequences first, then one piece for each binary digit of the rest."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def _pieces(batches: Iterator[pa.RecordBatch], path: str, longest: int, end_id: int, keep_ids: bool) -> Iterator[pa.RecordBatch]:
    for batch in ragged.steps(batches):
        ids, offsets = _word_ids(path).encode(batch["text"])
        document, start, length, crc, slices = [], [], [], [], []
        for i in range(batch.num_rows):
            own = np.append(ids[offsets[i]:offsets[i + 1]], np.uint32(end_id)).astype("<u4")
            at = 0
            for n in piece_lengths(len(own), longest):
                document.append(i)
                start.append(at)
                length.append(n)
                crc.append(zlib.crc32(own[at:at + n]))
                at += n
            slices.append(own)
        columns = [batch["doc_id"].take(pa.array(document, pa.int64())), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                   pa.array(crc, pa.int64()), pa.array((np.diff(offsets) + 1)[document])]
        if keep_ids:
            columns.append(ragged.lists(np.concatenate(slices).astype(np.int32), np.concatenate([[0], np.cumsum(length)])))
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"][:len(columns)])


def pack(docs: DataFrame, tokenizer: str, longest: int = 2048, end_id: int = 1, keep_ids: bool = True) -> DataFrame:
    """Cut the token ids of every document, closed by `end_id`, into sequences of power-of-two lengths.

    docs: doc_id and text (null: empty); tokenizer: a tokenizer file whose
    ids do not depend on white space beyond word boundaries; longest: a power
    of two.  Returns per piece: doc_id, start, length, ids_crc32, doc_tokens,
    ids (on request), sequence_id, offset and bucket.  A piece fills its
    sequence, so offset is 0 and nothing is padded.  Write the result with
    partitionBy("bucket") to draw batches of one shape.  An empty text is one
    piece that holds only the end id.
    """
    if longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * keep_ids
    pieces = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        partial(_pieces, path=tokenizer, longest=longest, end_id=end_id, keep_ids=keep_ids), schema)
    return pieces.select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
                         F.log2("length").cast("int").alias("bucket"))
