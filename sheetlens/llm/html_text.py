"""All visible text of web pages, laid out as a browser would: blocks, lists and aligned tables.

A page is read tag by tag onto a stack of open elements, with the end tags
that HTML leaves out implied.  Each open element that starts a block, list
item or table cell writes to a box of its own; boxes are joined when they close.
Elements nested deeper than browsers nest them lie in the deepest one that is
open, so that the time grows with the length of a page whatever it holds.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|([^<]+|<)", re.S)
#: Read once a tag has been found that never ends: the tags after it end at the next ">", in quotes or not.
_LOOSE_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|([^<]+|<)", re.S)
#: Open elements, indents and the width of a column in characters, beyond which nothing is nested, indented or aligned.
DEEPEST, MOST_INDENTS, WIDEST = 512, 16, 200
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_UNSEEN = frozenset("head script style noscript template title iframe object select datalist audio video canvas".split())
_RAW = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("script", "style", "textarea", "title", "iframe", "noscript")}
#: Elements that can stand in a head; anything else ends a head that is still open.
_HEAD = frozenset("base link meta title noscript noframes style script template".split())
#: What the content of an element in a drawing or formula is: "svg" draws no text of its own, "text" and "math" do, "" is HTML again.
_LABELS = {"text": "text", "foreignobject": "", "desc": "", "title": ""}
_CONTENT = {"svg": _LABELS, "text": _LABELS, "math": dict.fromkeys("mi mo mn ms mtext annotation-xml".split(), "")}
_UNDRAWN = frozenset("title desc metadata defs symbol clippath mask marker pattern annotation annotation-xml mphantom".split())
#: Labels and cells that stand apart from the text around them, and HTML elements that end a drawing or formula left open.
_APART = frozenset("text foreignobject mtd".split())
_ENDS_FOREIGN = frozenset("""b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu
    meta nobr ol p pre ruby s small span strong strike sub sup table tt u ul var""".split())
_UNQUOTED_SLASH = re.compile(r"=\s*[^\s\"']*/\Z")
_SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure hr".split())
_BLOCKS = _SPACED | frozenset("""address article aside body center details dialog dd div dt fieldset figcaption footer form
    header html legend li main menu nav option section summary tr td th thead tbody tfoot caption""".split())
#: Open elements that a start tag closes, and the elements beyond which it closes nothing.
_CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",), "td": ("td", "th"), "th": ("td", "th"),
           "tr": ("td", "th", "tr"), "tbody": ("td", "th", "tr", "thead", "tbody", "caption"),
           "thead": ("caption",), "tfoot": ("td", "th", "tr", "thead", "tbody")}
_SCOPE = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "option": ("select", "datalist")}
_ATTRIBUTE = re.compile(r"([^\s/>][^\s/>=]*)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]*)))?")
_MAY_HIDE = re.compile("hidden|style", re.I)
_HIDING_STYLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|(?:content-)?visibility\s*:\s*hidden)", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")


class _Box:
    """Text of one open element: finished lines and the line being written."""

    __slots__ = ("tag", "unseen", "lines", "line", "gap", "number", "rows", "foreign", "block", "indents", "flat")

    def __init__(self, tag: str, unseen: bool, foreign: str = "", parent: _Box | None = None):
        self.tag, self.unseen, self.foreign = tag, unseen, foreign
        #: The box that text in this element goes to, the indents around it, and open elements too deep for a box of their own.
        self.block: _Box = self if tag in _BLOCKS or not parent else parent.block
        self.indents: int = (parent.indents if parent else 0) + (tag in ("li", "dd", "blockquote"))
        self.flat: dict[str, int] = {}
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap, self.number = False, 0
        self.rows: list[list[str]] = []

    def end_line(self) -> None:
        text = "".join(self.line)
        text = text.strip("\n") if self.tag == "pre" else _SPACE.sub(" ", text).strip(" ")
        self.line = []
        if text:
            self.add(text.replace("\x00", ""), False)

    def add(self, text: str, spaced: bool) -> None:
        if self.lines and (spaced or self.gap):
            self.lines.append("")
        self.lines.append(text)
        self.gap = spaced

    def text(self) -> str:
        self.end_line()
        return "\n".join(self.lines)


def _hides(attributes: str) -> bool:
    """Whether a tag's attributes hide its element: by the name `hidden` or by the style."""
    if not _MAY_HIDE.search(attributes):
        return False
    values: dict[str, str] = {}
    for name, *value in _ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), "".join(value))
    return "hidden" in values or bool(_HIDING_STYLE.search(unescape(values.get("style", ""))))


def _aligned(rows: list[list[str]]) -> str:
    """Table rows with each column as wide as its widest cell of up to WIDEST characters; a cell's line breaks become spaces."""
    rows = [[" ".join(cell.split("\n")).strip() for cell in row] for row in rows]
    widths = [0] * max(map(len, rows))
    for row in rows:
        for i, cell in enumerate(row):
            if widths[i] < len(cell) <= WIDEST:
                widths[i] = len(cell)
    return "\n".join("  ".join(cell.ljust(width) for cell, width in zip(row, widths, strict=False)).rstrip() for row in rows)


def _close(stack: list[_Box]) -> None:
    box = stack.pop()
    if box.tag not in _BLOCKS or box.unseen:
        return
    text = box.text()
    row = next((b for b in reversed(stack) if b.tag in ("tr", "table")), None)
    if box.tag in ("td", "th") and row:
        row.rows = row.rows or [[]]
        row.rows[-1].append(text)
        return
    if box.tag == "tr" and box.rows:
        table = next((b for b in reversed(stack) if b.tag == "table"), None)
        if table:
            if text:
                table.add(text, False)
            table.rows += box.rows
            return
    if box.rows:
        text = "\n".join(filter(None, (text, _aligned(box.rows))))
    if not text:
        return
    parent = stack[-1].block
    parent.end_line()
    if box.tag == "li":
        owner = next((b for b in reversed(stack) if b.tag in ("ul", "ol", "menu")), parent)
        owner.number += 1
        mark = f"{owner.number}. " if owner.tag == "ol" else "- "
        text = mark + (text.replace("\n", "\n" + " " * len(mark)) if box.indents <= MOST_INDENTS else text)
    elif box.tag in ("dd", "blockquote") and box.indents <= MOST_INDENTS:
        text = "  " + text.replace("\n", "\n  ")
    nested = box.tag in ("ul", "ol", "menu") and parent.tag == "li"
    parent.add(text, box.tag in _SPACED and not nested)


def visible_text(html: str | None) -> str:
    """The visible text of a page; null and empty pages give an empty text."""
    html = html or ""
    stack = [_Box("html", False)]
    target = stack[0]
    at, end, tokens, last = 0, len(html), _TOKEN, html.rfind(">")
    while at < end:
        token = tokens.match(html, at)
        if not token:
            target.line.append(html[at])
            at += 1
            continue
        at = token.end()
        closing, tag, attributes, text = token.groups()
        if text == "<" and html[at:at + 2].strip("/")[:1].isalpha():
            tokens = _LOOSE_TOKEN
            if at < last:  # read again, to the next ">"
                at -= 1
                token = tokens.match(html, at)
                at = token.end()
                closing, tag, attributes, text = token.groups()
        if text == "<" and at > last:  # no tag can end any more: all is text up to a comment
            comment = html.find("<!--", at)
            at, text = end, "<" + html[at:comment if comment >= 0 else end]
        if stack[-1].tag == "head" and (text.strip(" \t\n\r\f") if text else tag and not closing and tag.lower() not in _HEAD):
            _close(stack)
        foreign = stack[-1].foreign
        if foreign and html.startswith("<![CDATA[", token.start()):
            finish = html.find("]]>", token.start())
            if not stack[-1].unseen and foreign != "svg":
                target.line.append(html[token.start() + 9:finish if finish >= 0 else end])
            at = finish + 3 if finish >= 0 else end
            continue
        if text:
            if not stack[-1].unseen and foreign != "svg":
                text = unescape(text) if "&" in text else text
                target.line.append(text)
            continue
        if not tag:
            continue
        tag = tag.lower()
        if foreign and not closing and tag in _ENDS_FOREIGN:
            while stack[-1].foreign:
                _close(stack)
            foreign, target = "", stack[-1].block
        if (tag in _APART and foreign or stack[-1].tag == "mfrac") and not stack[-1].unseen:
            target.line.append(" ")
        if closing and stack[-1].flat.get(tag):
            stack[-1].flat[tag] -= 1
            if tag in _BLOCKS and not stack[-1].unseen:
                target.end_line()
        elif closing:
            if tag == "p" and not any(b.tag == "p" for b in stack):
                continue
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    while len(stack) > depth:
                        _close(stack)
                    break
                if stack[depth].tag in ("td", "th", "table") and tag not in ("table", "tr", "tbody", "thead", "tfoot"):
                    break
        elif tag == "br":
            if target.line and not stack[-1].unseen:
                target.end_line() if target.tag != "pre" else target.line.append("\n")
            continue
        elif tag in _VOID:
            if tag == "hr":
                target.end_line()
                target.gap = True
            continue
        else:
            closes, scope = _CLOSES.get(tag, ()), _SCOPE.get(tag, ("table",))
            if tag in _BLOCKS and tag not in _CLOSES:
                closes, scope = ("p",), ("table", "td", "th", "li", "div", "section", "article", "button")
            for depth in range(len(stack) - 1, 0, -1) if closes and not foreign else ():
                if stack[depth].tag in scope:
                    break
                if stack[depth].tag in closes:
                    while len(stack) > depth:
                        _close(stack)
            inner = tag if tag in ("svg", "math") else _CONTENT[foreign].get(tag, foreign) if foreign else ""
            if (foreign or inner) and attributes.endswith("/") and not _UNQUOTED_SLASH.search(attributes):
                continue
            unseen = stack[-1].unseen or tag in _UNSEEN or bool(foreign and tag in _UNDRAWN) or _hides(attributes)
            if tag in _RAW and not foreign:
                finish = _RAW[tag].search(html, at)
                if not unseen:
                    target.line.append(unescape(html[at:finish.start() if finish else end]))
                at = finish.end() if finish else end
                continue
            if tag in _BLOCKS and not unseen and target.tag not in ("table", "tr"):
                target.end_line()
            if len(stack) < DEEPEST or unseen and not stack[-1].unseen:
                stack.append(_Box(tag, unseen, inner, stack[-1]))
            else:
                stack[-1].flat[tag] = stack[-1].flat.get(tag, 0) + 1
        target = stack[-1].block
    while len(stack) > 1:
        _close(stack)
    return stack[0].text()


@F.arrow_udf(T.StringType())
def rendered(pages: pa.Array) -> pa.Array:
    """The visible text of each page."""
    return pa.array([visible_text(page.as_py()) for page in pages], pa.string())


def page_texts(pages: DataFrame) -> DataFrame:
    """The visible text of every page: page_id, url and text.

    pages: page_id, url and html; further columns are ignored.  Every row gives
    one row, repeated ones too; null and empty pages have an empty text.
    """
    return pages.select("page_id", "url", rendered("html").alias("text"))
