"""Build small .xlsx files by hand for tests, written as raw XML parts."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RNS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def col_letters(n: int) -> str:
    s = ""
    while n:
        n, r = divmod(n - 1, 26)
        s = chr(65 + r) + s
    return s


def cell_xml(ref: str, cell, strings: list[str]) -> str:
    """One cell from a (kind, value) pair.

    Kinds: s (shared text), inline, rich, n (number), d (date-styled number),
    b (boolean), e (error), f (formula: value is (formula, cached number)).
    """
    kind, value = cell
    if kind == "s":
        strings.append(value)
        return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
    if kind == "inline":
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
    if kind == "rich":
        runs = "".join(f'<r><t xml:space="preserve">{escape(v)}</t></r>' for v in value)
        strings.append(runs)
        return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
    if kind == "n":
        return f'<c r="{ref}"><v>{value}</v></c>'
    if kind == "d":
        return f'<c r="{ref}" s="1"><v>{value}</v></c>'
    if kind == "b":
        return f'<c r="{ref}" t="b"><v>{1 if value else 0}</v></c>'
    if kind == "e":
        return f'<c r="{ref}" t="e"><v>{value}</v></c>'
    if kind == "f":
        formula, cached = value
        return f'<c r="{ref}"><f>{escape(formula)}</f><v>{cached}</v></c>'
    raise ValueError(kind)


def workbook_bytes(sheets: dict[str, dict[int, list]], date1904: bool = False) -> bytes:
    """An .xlsx file; ``sheets`` maps a name to {row number: [cell or None, ...]}."""
    strings: list[str] = []
    parts = {}
    for i, (name, rows) in enumerate(sheets.items(), start=1):
        body = []
        for r in sorted(rows):
            cells = [cell_xml(f"{col_letters(j)}{r}", c, strings)
                     for j, c in enumerate(rows[r], start=1) if c is not None]
            body.append(f'<row r="{r}">{"".join(cells)}</row>')
        parts[f"xl/worksheets/sheet{i}.xml"] = (
            f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{NS}"><sheetData>'
            + "".join(body) + "</sheetData></worksheet>")
    sheet_list = "".join(f'<sheet name="{escape(n)}" sheetId="{i}" r:id="rId{i}"/>'
                         for i, n in enumerate(sheets, start=1))
    pr = '<workbookPr date1904="1"/>' if date1904 else ""
    parts["xl/workbook.xml"] = (f'<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="{NS}" '
                                f'xmlns:r="{RNS}">{pr}<sheets>{sheet_list}</sheets></workbook>')
    rels = "".join(
        f'<Relationship Id="rId{i}" Type="{RNS}/worksheet" Target="worksheets/sheet{i}.xml"/>'
        for i in range(1, len(sheets) + 1))
    parts["xl/_rels/workbook.xml.rels"] = (
        '<?xml version="1.0" encoding="UTF-8"?><Relationships '
        f'xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
    parts["xl/styles.xml"] = (f'<?xml version="1.0" encoding="UTF-8"?><styleSheet xmlns="{NS}">'
                              '<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14" '
                              'applyNumberFormat="1"/></cellXfs></styleSheet>')
    sst = "".join(f"<si>{s}</si>" if s.startswith("<r>") else
                  f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings)
    parts["xl/sharedStrings.xml"] = (f'<?xml version="1.0" encoding="UTF-8"?><sst xmlns="{NS}">'
                                     f"{sst}</sst>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, xml in parts.items():
            z.writestr(name, xml)
    return buf.getvalue()
