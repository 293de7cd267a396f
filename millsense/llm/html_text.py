"""Visible text of web pages, laid out as a reader sees it.

The markup is read into a stack of open elements that closes implied tags the
way browsers do. Each element renders its content when it closes: blocks get
their own lines, paragraphs a blank line, list items their mark and indent, and
table cells line up in columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

from millsense.session import ship_package

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_HIDDEN = frozenset("head script style template noscript title select datalist iframe object canvas audio video".split())
#: Notes about a drawing or formula that browsers do not show.
_HIDDEN |= frozenset("desc metadata annotation annotation-xml".split())
#: What can stand in a head; any other start tag ends it.
_IN_HEAD = frozenset("base link meta title style script noscript template".split())
_SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure fieldset".split())
BLOCKS = _SPACED | frozenset(
    "html body div section article aside header footer nav main address form li dt dd tr td th thead tbody tfoot caption figcaption hr details summary legend textarea".split()
)
#: Open elements that a start tag closes, and the elements that shield them.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"td", "th", "tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "body": ({"head"}, set()),
}
_INVISIBLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")
#: Elements that keep their line breaks.
_KEEPS_LINES = ("pre", "textarea")
#: Columns are padded up to this width; longer cells run on.
_MAX_PAD = 40
#: Elements nested deeper than this become siblings, as in browsers.
_MAX_DEPTH = 512


class _Element:
    __slots__ = ("tag", "hidden", "lines", "inline", "items", "rows", "gap")

    def __init__(self, tag: str, hidden: bool):
        self.tag, self.hidden = tag, hidden
        self.lines: list[str] = []
        self.inline: list[str] = []
        self.items = 0
        self.rows: list[list[str]] = []
        self.gap = False  # a blank line is due before the next line

    def end_line(self) -> None:
        text = "".join(self.inline)
        self.inline = []
        text = text.strip("\n") if self.tag in _KEEPS_LINES else _SPACE.sub(" ", text).strip(" ")
        if text:
            self.add(text.split("\n"))

    def add(self, lines: list[str]) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        if self.lines:
            self.lines.extend(lines)
        else:
            self.lines = lines


class _Page(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Element("html", False)]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _IN_HEAD:
            self._end_head()
        top = self.open[-1]
        if tag in _VOID and top.hidden:
            return
        if tag == "br":
            top.inline.append("\n") if top.tag == "pre" else self._block().end_line()
            return
        if tag in _VOID:
            if tag == "hr":
                self._block().end_line()
            return
        if tag in ("html", "body") and any(e.tag == tag for e in self.open[1:]):
            return
        self._close_implied(tag)
        self._close_to(min(len(self.open), _MAX_DEPTH))
        values = dict(attrs)
        hidden = (
            self.open[-1].hidden
            or tag in _HIDDEN
            or "hidden" in values
            or bool(_INVISIBLE.search(values.get("style") or ""))
        )
        if not hidden and (tag == "text" or tag == "tspan" and not values.keys().isdisjoint(("x", "y", "dy"))):
            self._block().inline.append(" ")  # labels of a drawing stand apart
        self.open.append(_Element(tag, hidden))

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                self._close_to(depth)
                return
            if self.open[depth].tag in ("td", "th", "table") and tag not in ("tr", "table", "tbody", "thead", "tfoot"):
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip(" \t\n\r\f"):
            self._end_head()
        if not self.open[-1].hidden:
            self._block().inline.append(data)

    def _end_head(self) -> None:
        """Close a head that is still open when something visible begins."""
        if self.open[-1].tag == "head":
            self._close_to(len(self.open) - 1)

    def _block(self) -> _Element:
        """The innermost element that holds lines; inline elements write into it."""
        for element in reversed(self.open):
            if element.tag in BLOCKS:
                return element
        return self.open[0]

    def _close_implied(self, tag: str) -> None:
        closes, shields = _CLOSES.get(tag, (set(), set()))
        if tag in BLOCKS and tag not in ("td", "th", "tr", "li", "textarea"):
            closes, shields = closes | {"p"}, shields | {"td", "th", "li", "table", "div"}
        last = None
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in shields:
                break
            if self.open[depth].tag in closes:
                last = depth
        if last is not None:
            self._close_to(last)

    def _close_to(self, depth: int) -> None:
        while len(self.open) > depth:
            self._finish(self.open.pop())

    def _finish(self, done: _Element) -> None:
        if done.hidden or done.tag not in BLOCKS:
            return
        done.end_line()
        parent = self._block()
        if done.tag in ("td", "th"):
            if not parent.rows:
                parent.rows.append([])
            parent.rows[-1].append(" ".join(line.strip() for line in done.lines if line.strip()))
            return
        if done.tag in ("tr", "thead", "tbody", "tfoot") and done.rows:
            parent.end_line()
            parent.rows.extend(done.rows)
            done.rows = []
        parent.end_line()
        lines = done.lines + _aligned(done.rows)
        if not lines:
            return
        if done.tag == "li":
            parent.items += 1
            mark = f"{parent.items}. " if parent.tag == "ol" else "- "
            lines = [mark + lines[0], *[" " * len(mark) + line if line else line for line in lines[1:]]]
        spaced = done.tag in _SPACED and not (done.tag in ("ul", "ol") and parent.tag == "li")
        parent.gap |= spaced
        parent.add(lines)
        parent.gap = spaced

    def text(self) -> str:
        self._close_to(1)
        root = self.open[0]
        root.end_line()
        return "\n".join(root.lines + _aligned(root.rows))


def _aligned(rows: list[list[str]]) -> list[str]:
    """Table rows with their columns padded to a common width."""
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        for k, cell in enumerate(row):
            widths[k] = max(widths[k], min(len(cell), _MAX_PAD))
    return [" | ".join(cell.ljust(width) for cell, width in zip(row, widths)).rstrip() for row in rows if any(row)]


def visible_text(html: str | None) -> str:
    """All text of a page that a browser would show, with its layout; empty for NULL."""
    page = _Page()
    page.feed(html or "")
    page.close()
    return page.text()


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.assign(text=[visible_text(html) for html in batch["html"]])[["page_id", "url", "text"]].astype(
            {"page_id": "Int64"}
        )


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages(page_id, url, html, ...)``.

    A NULL or empty page has an empty text. Unclosed and misnested tags are
    repaired. Repeated rows are extracted one by one; other columns are ignored.
    """
    ship_package(pages.sparkSession)
    columns = pages.selectExpr("CAST(page_id AS long) AS page_id", "url", "html")
    return columns.mapInPandas(_extract, "page_id long, url string, text string")
