"""Chats as training text, assembled column by column in one buffer.

A turn reads as a header line with the role, the text and an end mark:

    ### user
    What is new?</turn>

Texts that hold these marks get a backslash inside them, so that no text can
pass for a turn; reading a chat back takes the backslash out again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlens.llm import ragged

END = "</turn>\n"
_TURN = re.compile(r"### ([^\n]*)\n(.*?)</turn>\n", re.S)
_ESCAPED = re.compile(r"(<|#)\\(\\*)(/turn>|## )")


def escape(texts: pa.Array) -> pa.Array:
    """Put a backslash into every mark, and one more into marks that already have some."""
    return pc.replace_substring_regex(texts, r"(<|#)(\\*)(/turn>|## )", r"\1\\\2\3")


def unescape(text: str) -> str:
    """The text as it was before `escape`."""
    return _ESCAPED.sub(r"\1\2\3", text)


def _role_line(role: str) -> str:
    return "### " + role.replace("\\", "\\\\").replace("\n", "\\n") + "\n"


def read_turns(chat: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted chat."""
    plain = lambda role: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
    return [(plain(role), unescape(text)) for role, text in _TURN.findall(chat)]


def _chats(table: pa.Table, trained_role: str) -> pa.RecordBatch:
    """Format whole conversations whose rows are in order."""
    conv, role = table["conv_id"].combine_chunks(), table["role"].combine_chunks().fill_null("").dictionary_encode()
    text, text_at = ragged.text_buffers(escape(table["text"].combine_chunks().fill_null("")))
    headers = [_role_line(r).encode() for r in role.dictionary.to_pylist()]
    header_size = np.array([len(h) for h in headers], np.int64)
    fixed = np.frombuffer(b"".join(headers) + END.encode(), np.uint8)
    header_at = np.cumsum(header_size) - header_size

    n, code = table.num_rows, role.indices.to_numpy()
    starts, lengths = np.empty((n, 3), np.int64), np.empty((n, 3), np.int64)
    starts[:, 0], lengths[:, 0] = header_at[code], header_size[code]
    starts[:, 1], lengths[:, 1] = len(fixed) + text_at[:-1], np.diff(text_at)
    starts[:, 2], lengths[:, 2] = len(fixed) - len(END), len(END)
    out = ragged.gather(np.concatenate([fixed, text]), starts.reshape(-1), lengths.reshape(-1))
    ends = np.cumsum(lengths.reshape(-1)).reshape(n, 3)

    key, missing = conv.fill_null(0).to_numpy(), conv.is_null().to_numpy(zero_copy_only=False)
    first = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (missing[1:] != missing[:-1])]))
    chat_at = np.concatenate([ends[first, 0] - lengths[first, 0], [len(out)]])
    chars = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
    trained = np.flatnonzero(code == (role.dictionary.to_pylist() + [trained_role]).index(trained_role))
    in_chat = np.searchsorted(first, trained, "right") - 1
    mask_at = np.searchsorted(trained, np.concatenate([first, [n]]))
    chats = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(chat_at), pa.py_buffer(out)])
    return pa.RecordBatch.from_arrays([
        conv.take(pa.array(first)), pa.array(np.diff(np.concatenate([first, [n]]))), chats.cast(pa.string()),
        ragged.lists(chars[ends[trained, 0]] - chars[chat_at[in_chat]], mask_at),
        ragged.lists(chars[ends[trained, 1]] - chars[ends[trained, 0]], mask_at)],
        ["conv_id", "n_turns", "chat", "loss_starts", "loss_lengths"])


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format every conversation and mark the texts that count for the loss.

    turns: conv_id (long), turn, role and text (null: empty); a conversation's
    rows are ordered by turn, then role and text.  Rows without a conv_id form
    one conversation.  Returns per conversation: conv_id, n_turns, chat, and
    the loss mask as loss_starts and loss_lengths in characters of the chat.
    """
    def chats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            if kept and (kept[-1]["conv_id"][-1].as_py() != batch["conv_id"][0].as_py()):
                yield _chats(pa.Table.from_batches(kept), trained_role)
                kept = []
            last = batch["conv_id"][-1].as_py()
            other = (batch["conv_id"].is_valid() if last is None else pc.fill_null(pc.not_equal(batch["conv_id"], last), True))
            cut = batch.num_rows - (other.to_pylist()[::-1] + [True]).index(True)
            if cut:
                yield _chats(pa.Table.from_batches([*kept, batch.slice(0, cut)]), trained_role)
                kept = []
            kept.append(batch.slice(cut))
        if kept:
            yield _chats(pa.Table.from_batches(kept), trained_role)

    order = ["conv_id", "turn", "role", "text"]
    return (turns.select(F.col("conv_id").cast("long").alias("conv_id"), *order[1:]).repartition("conv_id")
            .sortWithinPartitions(*order).drop("turn")
            .mapInArrow(chats, "conv_id long, n_turns long, chat string, loss_starts array<long>, loss_lengths array<long>"))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Read formatted chats back and digest them, to compare with their source.

    Returns per conversation: conv_id, n_turns, turns_sha256 (of role, line
    break, text and line break per turn), loss_chars and loss_sha256 (of the
    unescaped text under the loss mask) and formatted_chars.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns, loss = read_turns(row["chat"]), "".join(
                    unescape(row["chat"][a:a + n]) for a, n in zip(row["loss_starts"], row["loss_lengths"], strict=True))
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append({"conv_id": row["conv_id"], "n_turns": len(turns), "turns_sha256": hashlib.sha256(said.encode()).hexdigest(),
                             "loss_chars": len(loss), "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(),
                             "formatted_chars": len(row["chat"])})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return chats.mapInArrow(digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")
