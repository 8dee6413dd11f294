"""Decoding of one .xlsx workbook held in memory: its sheet list and its cells.

This is the per-file helper behind the workbook jobs in
``sheetlens.sources.workbooks``; Spark runs it inside tasks, one file at a
time.  Sheets are streamed with ``iterparse``, so a large sheet never
becomes one XML tree.  Only the standard library is used.
"""

from __future__ import annotations

import io
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree as ET

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that show a date or time (ECMA-376, 18.8.30).
DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 27, 28, 29, 30, 31, 32, 33, 34, 35, 36,
                   45, 46, 47, 50, 51, 52, 53, 54, 55, 56, 57, 58}

# Cell kinds, in the order the type inference widens them.
KINDS = ["blank", "boolean", "date", "number", "text"]


# What a damaged archive, compressed part, XML text or number raises while it is decoded.
_DAMAGE = (ET.ParseError, zipfile.BadZipFile, zlib.error, struct.error, OSError, EOFError, LookupError, ValueError,
           TypeError, AttributeError, NotImplementedError, RuntimeError)
_LAST_ROW = 1_048_576


class WorkbookError(Exception):
    """A workbook or sheet that cannot be read; ``stage`` is ``file`` or ``sheet``."""

    def __init__(self, stage: str, message: str):
        super().__init__(message)
        self.stage = stage
        self.message = message


def _col_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


_REF = re.compile(r"([A-Z]+)(\d+)")


def _is_date_code(code: str) -> bool:
    """A custom number format shows a date when it has d, m, y, h or s outside quotes."""
    text = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code.lower())
    return bool(re.search(r"[dmyhs]", text)) and "general" not in text


class Workbook:
    """An opened workbook: sheet names in workbook order, date styles, shared strings."""

    def __init__(self, content: bytes):
        try:
            self.zip = zipfile.ZipFile(io.BytesIO(content))
            names = set(self.zip.namelist())
        except _DAMAGE as e:
            raise WorkbookError("file", f"not a readable zip archive: {e}") from None
        if "xl/workbook.xml" not in names:
            raise WorkbookError("file", "no workbook part (xl/workbook.xml)")
        try:
            root = ET.fromstring(self.zip.read("xl/workbook.xml"))
            rels = {}
            if "xl/_rels/workbook.xml.rels" in names:
                for r in ET.fromstring(self.zip.read("xl/_rels/workbook.xml.rels")):
                    rels[r.get("Id")] = r.get("Target")
        except _DAMAGE as e:
            raise WorkbookError("file", f"unreadable workbook part: {e}") from None
        pr = root.find(f"{_MAIN}workbookPr")
        self.date1904 = pr is not None and pr.get("date1904", "0").lower() in ("1", "true")
        self.sheets: list[tuple[str, str]] = []
        sheets = root.find(f"{_MAIN}sheets")
        for s in (sheets if sheets is not None else []):
            target = rels.get(s.get(f"{_REL}id"), "")
            if target.startswith("/"):
                part = target.lstrip("/")
            else:
                part = posixpath.normpath(posixpath.join("xl", target))
            self.sheets.append((s.get("name"), part))
        self._names = names
        self._strings: list[str] | None = None
        self._date_styles: set[int] | None = None

    @property
    def sheet_names(self) -> list[str]:
        return [n for n, _ in self.sheets]

    def _read(self, part: str) -> bytes:
        try:
            return self.zip.read(part)
        except _DAMAGE as e:
            raise WorkbookError("file", f"unreadable part {part}: {e}") from None

    def _root(self, part: str) -> ET.Element:
        try:
            return ET.fromstring(self._read(part))
        except _DAMAGE as e:
            raise WorkbookError("file", f"unreadable part {part}: {e}") from None

    def strings(self) -> list[str]:
        """The shared strings table; rich text runs are joined, phonetic runs skipped."""
        if self._strings is None:
            out = []
            if "xl/sharedStrings.xml" in self._names:
                root = self._root("xl/sharedStrings.xml")
                for si in root.iter(f"{_MAIN}si"):
                    out.append(_text_of(si))
            self._strings = out
        return self._strings

    def date_styles(self) -> set[int]:
        """Indexes of cell styles whose number format shows a date or time."""
        if self._date_styles is None:
            found: set[int] = set()
            if "xl/styles.xml" in self._names:
                root = self._root("xl/styles.xml")
                custom = set()
                fmts = root.find(f"{_MAIN}numFmts")
                for f in (fmts if fmts is not None else []):
                    if _is_date_code(f.get("formatCode", "")):
                        custom.add(int(f.get("numFmtId")))
                xfs = root.find(f"{_MAIN}cellXfs")
                for i, xf in enumerate(xfs if xfs is not None else []):
                    fid = int(xf.get("numFmtId", "0"))
                    if fid in DATE_FORMAT_IDS or fid in custom:
                        found.add(i)
            self._date_styles = found
        return self._date_styles

    def cells(self, sheet: str) -> Iterator[tuple[int, int, str, str | None]]:
        """Non-empty cells of a sheet as (row, col, kind, raw), in sheet order.

        Wholly blank rows between non-empty rows give one (row, 1, 'blank',
        None); leading and trailing blank rows give nothing.
        """
        parts = dict(self.sheets)
        if sheet not in parts:
            raise WorkbookError("sheet", f"no sheet named {sheet!r}")
        part = parts[sheet]
        if part not in self._names:
            raise WorkbookError("file", f"sheet part {part} is missing")
        date_kind = "date1904" if self.date1904 else "date1900"
        last_row = 0
        try:
            strings, dates = self.strings(), self.date_styles()
            with self.zip.open(part) as packed:  # a first pass finds damage before any cell is given out
                while packed.read(1 << 20):
                    pass
            stream = self.zip.open(part)
            row_no = 0
            for _, el in ET.iterparse(stream, events=("end",)):
                if el.tag != f"{_MAIN}row":
                    continue
                r = el.get("r")
                row_no = int(r) if r else row_no + 1
                if not last_row < row_no <= _LAST_ROW:
                    raise ValueError(f"row number {row_no} out of order")
                out = []
                col_no = 0
                for c in el.iter(f"{_MAIN}c"):
                    ref = c.get("r")
                    m = _REF.match(ref) if ref else None
                    col_no = _col_number(m.group(1)) if m else col_no + 1
                    cell = _cell(c, strings, dates, date_kind)
                    if cell is not None:
                        out.append((row_no, col_no, cell[0], cell[1]))
                el.clear()
                if not out:
                    continue
                if last_row:
                    for blank in range(last_row + 1, row_no):
                        yield (blank, 1, "blank", None)
                last_row = row_no
                yield from out
        except _DAMAGE as e:
            raise WorkbookError("file", f"unreadable sheet {sheet!r}: {e}") from None


def _text_of(el: ET.Element) -> str:
    """Plain text of a string item: its own text, or its rich runs joined; no phonetics."""
    parts = [t.text or "" for t in el.findall(f"{_MAIN}t")]
    parts += [t.text or "" for r in el.findall(f"{_MAIN}r") for t in r.findall(f"{_MAIN}t")]
    return "".join(parts)


def _cell(c: ET.Element, strings: list[str], dates: set[int],
          date_kind: str) -> tuple[str, str] | None:
    """Kind and raw text of one cell element, or None for an empty cell."""
    t = c.get("t", "n")
    if t == "inlineStr":
        isel = c.find(f"{_MAIN}is")
        text = _text_of(isel) if isel is not None else ""
        return ("text", text) if text != "" else None
    v = c.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None
    raw = v.text
    if t == "s":
        try:
            text = strings[int(raw)]
        except (ValueError, IndexError):
            return ("error", "#REF!")
        return ("text", text) if text != "" else None
    if t == "str":
        return ("text", raw) if raw != "" else None
    if t == "b":
        return ("boolean", "TRUE" if raw.strip() in ("1", "true") else "FALSE")
    if t == "e":
        return ("error", raw)
    if t == "d":
        return ("text", raw)
    style = int(c.get("s", "0") or 0)
    return (date_kind if style in dates else "number", raw)
