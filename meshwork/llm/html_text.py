"""Visible text of web pages, laid out as a browser would place it.

The parser keeps the stack of open elements and supplies the end tags that
HTML lets authors leave out. Text of elements that are not displayed is
skipped. Blocks start on their own lines, paragraphs and headings stand apart
by an empty line, list items carry their bullet or number and the indent of
their list, and the cells of a table line up in columns. White space collapses
except in ``pre`` elements.

All visible text is kept, navigation and footers included. A null or empty
page gives an empty text.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_HIDDEN = frozenset("head title script style template noscript iframe object audio video canvas datalist".split())
#: Not displayed inside these elements, though elsewhere.
_HIDDEN_IN = {
    "svg": frozenset("desc metadata defs symbol clippath mask marker pattern".split()),
    "math": frozenset(("annotation", "annotation-xml")),
}
#: What may stand in ``head``; anything else ends it.
_IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Empty lines wanted around a block.
_BLOCKS = dict.fromkeys(
    "address article aside body center dd details dialog div dt fieldset figcaption footer form header hgroup html legend li main nav option search section summary tr caption".split(), 1
) | dict.fromkeys("blockquote dl figure h1 h2 h3 h4 h5 h6 hr menu ol p pre table ul".split(), 2)
#: A start tag ends these open elements, looked for up to the given ones.
_ROWS, _CELLS = frozenset(("thead", "tbody", "tfoot", "tr", "td", "th", "caption")), frozenset(("td", "th"))
_IMPLIED = {
    "li": (frozenset(("li",)), frozenset(("ul", "ol", "menu"))),
    "dt": (frozenset(("dt", "dd")), frozenset(("dl",))),
    "dd": (frozenset(("dt", "dd")), frozenset(("dl",))),
    "option": (frozenset(("option",)), frozenset(("select", "datalist"))),
    "td": (_CELLS, frozenset(("tr", "table"))),
    "th": (_CELLS, frozenset(("tr", "table"))),
    "tr": (frozenset(("tr", "caption")), frozenset(("table",))),
    "thead": (_ROWS, frozenset(("table",))),
    "tbody": (_ROWS, frozenset(("table",))),
    "tfoot": (_ROWS, frozenset(("table",))),
    "body": (frozenset(("head",)), frozenset()),
}
_ENDS_P = frozenset(_BLOCKS) - {"li", "dt", "dd", "option", "tr", "caption", "html", "body", "legend", "summary"}
_SCOPE = frozenset(("td", "th", "caption", "table", "html"))
_TABLE, _NOTHING = frozenset(("table",)), frozenset()
_NOT_SHOWN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_SPACE = " \t\n\r\f"


class Flow:
    """Text of one block context: the page, or one table cell."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.lines = 0  # line breaks due before the next text
        self.space = False
        self.marks: list[str] = []  # bullet of each open list item, due once
        self.indent = 0

    def gap(self, lines: int) -> None:
        self.lines, self.space = max(self.lines, lines), False

    def text(self, data: str, verbatim: bool = False) -> None:
        words = data if verbatim else _collapse(data)
        if not verbatim:
            self.space |= data[:1] in _SPACE
            if not words:
                return
        if self.lines or not self.parts:
            mark = "".join(self.marks)
            self.marks.clear()
            self.parts.append("\n" * (self.lines if self.parts else 0) + " " * max(0, self.indent - len(mark)) + mark)
        elif self.space:
            self.parts.append(" ")
        self.parts.append(words)
        self.lines, self.space = 0, not verbatim and data[-1] in _SPACE

    def result(self) -> str:
        return "".join(self.parts)


def _collapse(data: str) -> str:
    """One space for each run of white space, none at the ends; no-break spaces stay."""
    for other in "\t\n\r\f":
        if other in data:
            data = data.replace(other, " ")
    return " ".join(filter(None, data.split(" "))) if "  " in data else data.strip(" ")


def align(rows: list[list[str]]) -> str:
    """Rows of cells as lines with their columns padded to equal width."""
    rows = [[" ".join(cell.split("\n")) for cell in row] for row in rows if any(row)]
    widths = [max(len(row[i]) if i < len(row) else 0 for row in rows) for i in range(max(map(len, rows), default=0))]
    return "\n".join("  ".join(cell.ljust(w) for cell, w in zip(row, widths)).rstrip() for row in rows)


class PageText(HTMLParser):
    """Lays out one page; ``render`` may be called again for the next."""

    def render(self, html: str) -> str:
        self.reset()
        self.open: list[tuple[str, bool]] = []  # tag, whether it hides its content
        self.n_open: Counter[str] = Counter()
        self.hidden = self.verbatim = 0
        self.flows = [Flow()]
        self.tables: list[list[list[str]]] = []
        self.spans: list[tuple[int, int]] = []  # columns and rows of each open cell
        self.taken: list[dict[int, int]] = []  # last row that a cell above reaches down to, by column of each table
        self.lists: list[list] = []  # kind and last number
        self.feed(html)
        self.close()
        while self.open:
            self.shut()
        return self.flows[0].result()

    def inside(self, tag: str) -> bool:
        return self.n_open[tag] > 0

    def end_head(self) -> None:
        while self.open and self.open[-1][0] == "head":
            self.shut()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _IN_HEAD:
            self.end_head()
        if tag in _IMPLIED:
            self.end_open(*_IMPLIED[tag])
        if tag in _ENDS_P:
            self.end_open(frozenset(("p",)), _SCOPE)
        given = dict(attrs)
        flow = self.flows[-1]
        hides = tag in _HIDDEN or "hidden" in given or bool(_NOT_SHOWN.search(given.get("style") or ""))
        hides |= any(tag in names and self.inside(parent) for parent, names in _HIDDEN_IN.items())
        if not self.hidden and not hides:
            if tag == "br":
                flow.lines, flow.space = flow.lines + 1, False
            elif tag == "img" and given.get("alt"):
                flow.text(given["alt"])
            elif tag == "text" and self.inside("svg"):
                flow.gap(1)
            elif tag in _BLOCKS:
                flow.gap(1 if tag in ("ul", "ol", "menu") and self.lists else _BLOCKS[tag])
        if tag in _VOID:
            return
        self.open.append((tag, hides))
        self.n_open[tag] += 1
        self.hidden += hides
        if self.hidden:
            return
        if tag in ("ul", "ol", "menu"):
            self.lists.append([tag, _number(given.get("start"), 1) - 1])
            flow.indent += 2 if tag != "ol" else 3
        elif tag == "li" and self.lists:
            kind = self.lists[-1]
            kind[1] = _number(given.get("value"), kind[1] + 1)
            flow.marks = [f"{kind[1]}. " if kind[0] == "ol" else "- "]
        elif tag == "pre":
            self.verbatim += 1
        elif tag == "table":
            self.tables.append([])
            self.taken.append({})
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in _CELLS and self.tables:
            self.flows.append(Flow())
            self.spans.append(tuple(min(max(_number(given.get(side), 1), 1), 1000) for side in ("colspan", "rowspan")))

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_starttag("br", [])
        elif tag not in _VOID:
            self.end_open(frozenset((tag,)), _TABLE if tag in _ROWS else _NOTHING if tag == "table" else _SCOPE)

    def end_open(self, tags: frozenset[str], stop: frozenset[str]) -> None:
        """End the innermost open element of ``tags``, with all inside it, unless one of ``stop`` is nearer."""
        if not any(self.n_open[tag] for tag in tags):
            return
        for i in range(len(self.open) - 1, -1, -1):
            name = self.open[i][0]
            if name in tags:
                while len(self.open) > i:
                    self.shut()
                if tags is not _ROWS:
                    return
            elif name in stop:
                return

    def place(self, cell: str, columns: int, rows: int) -> None:
        """Put a cell into the first free column of the last row of the table."""
        row, number, taken = self.tables[-1][-1], len(self.tables[-1]) - 1, self.taken[-1]
        while taken.get(len(row), -1) >= number:
            row.append("")
        if rows > 1:
            taken.update(dict.fromkeys(range(len(row), len(row) + columns), number + rows - 1))
        row += [cell, *[""] * (columns - 1)]

    def shut(self) -> None:
        tag, hides = self.open.pop()
        self.n_open[tag] -= 1
        shown = not self.hidden
        self.hidden -= hides
        if not shown:
            return
        if tag in _CELLS and self.tables:
            cell = self.flows.pop().result()
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.place(cell, *self.spans.pop())
        elif tag == "table":
            self.taken.pop()
            rows = align(self.tables.pop())
            if rows:
                self.flows[-1].gap(1)
                self.flows[-1].text(rows, verbatim=True)
        elif tag in ("ul", "ol", "menu"):
            self.lists.pop()
            self.flows[-1].indent -= 2 if tag != "ol" else 3
        elif tag == "pre":
            self.verbatim -= 1
        elif tag == "text" and self.inside("svg"):
            self.flows[-1].gap(1)
        if tag in _BLOCKS:
            self.flows[-1].gap(1 if tag in ("ul", "ol", "menu") and self.lists else _BLOCKS[tag])

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip(_SPACE):
            self.end_head()
        if not self.hidden and data:
            self.flows[-1].text(data, self.verbatim > 0)


def _number(text: str | None, default: int) -> int:
    return int(text) if text and re.fullmatch(r"-?[0-9]{1,9}", text) else default


def page_text(html: Column) -> Column:
    """Visible text of ``html``."""

    @F.pandas_udf("string")
    def render(pages: pd.Series) -> pd.Series:
        page = PageText(convert_charrefs=True)
        return pd.Series([page.render(html) if html else "" for html in pages], dtype=object)

    return render(html)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the column text in place of html; one row per input row."""
    return pages.withColumn("text", page_text(F.col("html"))).drop("html")
