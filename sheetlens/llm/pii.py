"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust the score."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetlens.llm import ragged

#: Kinds in the order of a document's span list; the first four are always reported.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn")
#: Score of a confirmed span without context, and words nearby that raise it.
START_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "ssn": 0.3}
CONTEXT = {
    "email": ("mail", "contact", "write"), "ip": ("ip", "address", "host", "server"),
    "card": ("card", "credit", "visa", "payment"), "phone": ("phone", "tel", "call", "mobile", "fax"),
    "iban": ("iban", "bank", "account"), "ssn": ("ssn", "social", "security"),
}
CONTEXT_BYTES, CONTEXT_SCORE, LEAST_SCORE = 48, 0.3, 0.5

#: What follows the @ of an address; the part before it is a run of letters, digits and ._%+-
_DOMAIN = re.compile(rb"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(rb"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(rb"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
#: Characters of an account number by its country code.
IBAN_LENGTHS = {code.encode(): length for length, codes in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU"}.items() for code in codes.split()}
_IBAN_OF = {n: re.compile(rb"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){%d}(?![A-Za-z0-9])" % (n - 4)) for n in set(IBAN_LENGTHS.values())}
_SSN = re.compile(rb"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_WORDS = {kind: re.compile(rb"\b(?:" + b"|".join(w.encode() for w in words) + rb")", re.I) for kind, words in CONTEXT.items()}


def _table(chars: bytes) -> np.ndarray:
    marked = np.zeros(256, bool)
    marked[list(chars)] = True
    return marked


_DIGITS = b"0123456789"
_IS_DIGIT, _IS_IP = _table(_DIGITS), _table(_DIGITS + b".")
_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_IS_UPPER, _IS_LOCAL = _table(_UPPER), _table(_UPPER + _UPPER.lower() + _DIGITS + b"._%+-")


def luhn(digits: bytes) -> bool:
    """The check digit of payment cards."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = (d - 48) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def mod97(iban: bytes) -> bool:
    """The check digits of bank accounts: the number, letters as 10 to 35, leaves 1."""
    iban = iban.replace(b" ", b"")
    return int("".join(str(int(chr(c), 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _is_byte(part: bytes) -> bool:
    part = part.lstrip(b"0")
    return len(part) <= 3 and int(part or b"0") <= 255


def _digits(span: bytes) -> bytes:
    return bytes(c for c in span if 48 <= c <= 57)


def _proposed(raw: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[str, int, int]]:
    """Confirmed spans as (kind, start byte, end byte), in order within a kind and text.

    Numpy finds the few places where a kind can occur, so the patterns never
    run over ordinary prose, and each place is read once, so that the time
    grows with the length of the texts whatever they hold.
    """
    text = raw.tobytes()
    end_of = lambda i: int(offsets[np.searchsorted(offsets, i, "right")])

    at = np.flatnonzero(raw == 64)
    if len(at):
        starts, ends = ragged.runs(_IS_LOCAL[raw], offsets)
        run = np.searchsorted(ends, at)
        first = offsets[np.searchsorted(offsets, at, "right") - 1]
        named = (at > first) & (np.append(ends, -1)[run] == at)
        done = 0
        for i, start in zip(at[named].tolist(), starts[run[named]].tolist(), strict=True):
            if i > done and (m := _DOMAIN.match(text, i + 1, end_of(i))):
                yield "email", max(start, done), m.end()
                done = m.end()

    place = np.flatnonzero(_IS_IP[raw])
    document = np.searchsorted(offsets, place, "right")
    cut = np.flatnonzero((np.diff(place) > 1) | (np.diff(document) > 0)) + 1
    first, last = np.concatenate([[0], cut]), np.concatenate([cut, [len(place)]])
    dots = np.concatenate([[0], np.cumsum(raw[place] == 46)])
    for i in np.flatnonzero((last - first >= 7) & (dots[last] - dots[first] >= 3)) if len(place) else ():
        start = int(place[first[i]])
        for m in _IP.finditer(text[start:place[last[i] - 1] + 1]):
            if all(_is_byte(part) for part in m[0].split(b".")):
                yield "ip", start + m.start(), start + m.end()

    place = np.flatnonzero(_IS_DIGIT[raw])
    document = np.searchsorted(offsets, place, "right")
    gap = np.diff(place)
    between = raw[np.minimum(place + 1, len(raw) - 1)][:-1]
    near = (gap == 1) | ((gap == 2) & ((between == 32) | (between == 45)))
    cut = np.flatnonzero(~near | (np.diff(document) > 0)) + 1
    first, last = np.concatenate([[0], cut]), np.concatenate([cut, [len(place)]])
    for i in np.flatnonzero((last - first >= 13) & (last - first <= 19)) if len(place) else ():
        start, end = int(place[first[i]]), int(place[last[i] - 1]) + 1
        if luhn(_digits(text[start:end])):
            yield "card", start, end

    dash = np.flatnonzero((raw[3:-3] == 45) & (raw[6:] == 45)) if len(raw) > 6 else ()
    for start in map(int, dash):
        before = text[start - 1] if start not in offsets else 32
        if before not in _DIGITS + b"-" and _SSN.match(text, start, end_of(start)):
            yield "ssn", start, start + 11

    done = 0
    for i in np.flatnonzero(raw == 43).tolist():
        if i >= done and (m := _PHONE.match(text, i, end_of(i))):
            done = m.end()
            if 9 <= len(_digits(m[0])) <= 15:
                yield "phone", *m.span()

    place = place[(place >= 2) & (place + 1 < len(raw))]
    done = 0
    for i in (place[_IS_DIGIT[raw[place + 1]] & _IS_UPPER[raw[place - 1]] & _IS_UPPER[raw[place - 2]]] - 2).tolist() if len(place) else ():
        inside = text[max(0, i - 1):i].isalnum() and i not in offsets
        pattern = _IBAN_OF.get(IBAN_LENGTHS.get(text[i:i + 2]), _IBAN)
        if i >= done and not inside and (m := pattern.match(text, i, end_of(i))) and mod97(m[0]):
            done = m.end()
            yield "iban", *m.span()


def _found(texts: pa.Array) -> list[list[dict]]:
    raw, offsets = ragged.text_buffers(texts)
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    if not len(raw):
        return found
    extra = np.concatenate([[0], np.cumsum((raw & 0xC0) == 0x80)])
    for kind, start, end in _proposed(raw, offsets):
        i = int(np.searchsorted(offsets, start, "right")) - 1
        low, high = int(offsets[i]), int(offsets[i + 1])
        around = raw[max(low, start - CONTEXT_BYTES):start].tobytes() + b" " + raw[end:min(high, end + CONTEXT_BYTES)].tobytes()
        score = min(1.0, START_SCORE[kind] + CONTEXT_SCORE * bool(_WORDS[kind].search(around)))
        if kind in BASE_KINDS or score >= LEAST_SCORE:
            found[i].append({"kind": kind, "start": int(start - low - (extra[start] - extra[low])),
                             "end": int(end - low - (extra[end] - extra[low])), "score": score})
    for spans in found:
        spans.sort(key=lambda s: (KINDS.index(s["kind"]), s["start"]))
    return found


_SPANS_TYPE = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()), T.StructField("score", T.DoubleType())]))
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    return (part["text"] for part in ragged.steps(iter([batch])))


@F.arrow_udf(_SPANS_TYPE)
def find_spans(texts: pa.Array) -> pa.Array:
    """Spans of personal data in a text, by kind and start, in code points; null and empty texts have none."""
    return pa.array([spans for part in _slices(texts) for spans in _found(part)], _SPANS)


@F.arrow_udf(T.StringType())
def mask_spans(texts: pa.Array) -> pa.Array:
    """The text with each span of personal data replaced by its kind, as in <EMAIL>; overlapping spans become one."""
    masked = []
    for part in _slices(texts):
        for text, spans in zip(part.to_pylist(), _found(part), strict=True):
            end, pieces = 0, []
            for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
                if span["start"] >= end:
                    pieces += [text[end:span["start"]], f"<{span['kind'].upper()}>"]
                end = max(end, span["end"])
            masked.append("".join([*pieces, text[end:]]) if pieces else text)
    return pa.array(masked, pa.string())


def personal_data(docs: DataFrame) -> DataFrame:
    """Count and list the personal data of every document.

    docs: doc_id and text; further columns are ignored.  Returns per row, also
    for repeated ones: doc_id, the number of spans of each base kind, a digest
    of the base spans (base_sha256) and all spans as text, kind:start:end
    joined by commas.  Null and empty texts have no spans.
    """
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = docs.select("doc_id", find_spans("text").alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))
