"""Visible text of web pages, laid out as a reader sees it.

A page becomes a tree, with the end tags that HTML lets authors leave out put
in.  What a browser would not show is skipped; the rest is written with blocks
on lines of their own, blank lines around paragraphs, marked list items and
aligned table cells.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
HIDDEN = {"head", "title", "script", "style", "template", "noscript", "iframe", "object", "svg", "canvas", "audio", "video", "datalist"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "blockquote", "pre", "figure", "hr"}
BLOCKS = SPACED | {"html", "body", "div", "article", "section", "nav", "header", "footer", "main", "aside", "address", "form",
                   "fieldset", "li", "dt", "dd", "tr", "caption", "figcaption", "details", "summary", "option", "legend"}
#: What a head may hold; anything else ends it.
IN_HEAD = {"title", "meta", "link", "base", "script", "style", "noscript", "template"}
#: Elements that end when one of the listed tags begins, unless one of the last group stands between.
ENDED_BY = {
    "p": (BLOCKS - {"tr", "caption"}, {"td", "th", "table", "button"}),
    "li": ({"li"}, {"ul", "ol", "table"}),
    "dt": ({"dt", "dd"}, {"dl", "table"}), "dd": ({"dt", "dd"}, {"dl", "table"}),
    "option": ({"option", "optgroup"}, {"select", "table"}),
    "td": ({"td", "th", "tr", "tbody", "thead", "tfoot"}, {"table"}), "th": ({"td", "th", "tr", "tbody", "thead", "tfoot"}, {"table"}),
    "tr": ({"tr", "tbody", "thead", "tfoot"}, {"table"}), "caption": ({"tr", "td", "tbody", "thead", "tfoot"}, {"table"}),
    "head": ({"body", *BLOCKS} - {"html"}, set()),
}
#: Deeper elements become siblings, as in browsers, so that no page nests without end.
DEEPEST = 150
#: Table columns up to this width are padded to align the next one.
ALIGNED = 40
_UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")


class Element:
    """A tag with its attributes and, in order, its child elements and texts."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str | None]) -> None:
        self.tag, self.attributes, self.children = tag, attributes, []

    def visible(self) -> bool:
        a = self.attributes
        return not (self.tag in HIDDEN or "hidden" in a or (self.tag == "dialog" and "open" not in a)
                    or _UNSEEN.search(a.get("style") or ""))


class TreeBuilder(HTMLParser):
    """Builds the tree below ``root``; ``path`` holds the elements that are still open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.path = [self.root]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        for at in range(len(self.path) - 1, 0, -1):
            ended, barrier = ENDED_BY.get(self.path[at].tag, ((), ()))
            if tag in ended:
                crossed = {e.tag for e in self.path[at + 1:]}
                if not crossed & barrier:
                    del self.path[at:]
        if self.path[-1].tag == "head" and tag not in IN_HEAD:
            self.path.pop()
        if tag in ("td", "th") and self.path[-1].tag != "tr" and any(e.tag == "table" for e in self.path):
            self.handle_starttag("tr", [])
        element = Element(tag, dict(attrs))
        self.path[-1].children.append(element)
        if tag not in EMPTY and len(self.path) < DEEPEST:
            self.path.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.path) - 1, 0, -1):
            if self.path[at].tag == tag:
                del self.path[at:]
                return
            if self.path[at].tag == "table":
                return

    def handle_data(self, data: str) -> None:
        if self.path[-1].tag == "head" and data.strip():
            self.path.pop()
        self.path[-1].children.append(data)


class Page:
    """Lines of text under construction."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.open: list[str] = []
        self.spaced = False

    def end_line(self) -> None:
        line = "".join(self.open)
        self.open = []
        if line.strip():
            self.add([line.strip()])

    def add(self, lines: list[str]) -> None:
        if self.spaced and self.lines:
            self.lines.append("")
        self.spaced = False
        self.lines += lines

    def space(self) -> None:
        self.end_line()
        self.spaced = True

    def write(self, element: Element) -> None:
        """Add an element's visible content."""
        for child in element.children:
            if isinstance(child, str):
                text = _SPACE.sub(" ", child)
                self.open.append(text.lstrip(" ") if not self.open or self.open[-1].endswith(" ") else text)
            elif child.visible():
                self.element(child)

    def element(self, element: Element) -> None:
        tag = element.tag
        if tag == "br":
            if not "".join(self.open).strip():
                self.spaced = bool(self.lines)
            self.end_line()
            return
        margin = self.space if tag in SPACED else self.end_line if tag in BLOCKS else None
        if margin:
            margin()
        if tag == "pre":
            text = "".join(_texts(element)).expandtabs().strip("\n")
            self.add([x.rstrip() for x in text.split("\n")] if text.strip() else [])
        elif tag in ("ul", "ol"):
            self.add(_list(element))
        elif tag == "table":
            self.add(_table(element))
        else:
            if tag in ("td", "th") and self.open:
                self.open.append(" ")
            self.write(element)
        if margin:
            margin()


def _texts(element: Element) -> Iterator[str]:
    for child in element.children:
        if isinstance(child, str):
            yield child
        elif child.tag == "br":
            yield "\n"
        elif child.visible():
            yield from _texts(child)


def _lines(element: Element) -> list[str]:
    page = Page()
    page.write(element)
    page.end_line()
    return page.lines


def _list(element: Element) -> list[str]:
    """Items after a dash or their number, further lines indented."""
    lines, number = [], 0
    first = element.attributes.get("start") or "1"
    first = int(first) if re.fullmatch(r"-?[0-9]{1,9}", first) else 1
    for child in element.children:
        if isinstance(child, str):
            lines += [child.strip()] if child.strip() else []
        elif child.visible():
            mark = ""
            if child.tag == "li":
                mark = f"{first + number}. " if element.tag == "ol" else "- "
                number += 1
            page = Page()
            page.write(child) if child.tag == "li" else page.element(child)
            page.end_line()
            lines += [(" " * len(mark) if k else mark) + x if x else "" for k, x in enumerate(page.lines)]
    return lines


def _table(element: Element) -> list[str]:
    """Rows of one-line cells with aligned columns; a row with longer cells has them one below the other."""
    rows, before = [], []
    sections = [(element, c) for c in element.children]
    while sections:
        parent, child = sections.pop(0)
        if isinstance(child, str):
            before += [child.strip()] if child.strip() else []
        elif not child.visible():
            continue
        elif child.tag in ("thead", "tbody", "tfoot"):
            sections[:0] = [(child, c) for c in child.children]
        elif child.tag == "tr":
            cells = []
            for cell in child.children:
                if isinstance(cell, str):
                    before += [cell.strip()] if cell.strip() else []
                elif cell.visible():
                    cells.append(_lines(cell))
                    span = cell.attributes.get("colspan") or "1"
                    cells += [[]] * (min(int(span), 100) - 1 if re.fullmatch("[0-9]{1,4}", span) else 0)
            rows.append(cells)
        else:
            before += _lines(child)
    flat = [cells for cells in rows if all(len(c) < 2 for c in cells)]
    widths: dict[int, int] = {}
    for cells in flat:
        for k, cell in enumerate(cells):
            size = len(cell[0]) if cell else 0
            widths[k] = max(widths.get(k, 0), size if size <= ALIGNED else 0)
    lines = before
    for cells in rows:
        if all(len(c) < 2 for c in cells):
            line = "  ".join((c[0] if c else "").ljust(widths[k]) for k, c in enumerate(cells)).rstrip()
            lines += [line] if line else []
        else:
            lines += [x for c in cells for x in c]
    return lines


def page_text(html: str) -> str:
    """The visible text of one page."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return "\n".join(_lines(builder.root))


def visible_text(html: Column) -> Column:
    """The visible text of a column of pages; null for null, empty where nothing shows."""

    @F.arrow_udf("string")
    def render(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pages:
            yield pa.array([None if h is None else page_text(h) for h in batch.to_pylist()], pa.string())

    return render(html)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of all ``pages``."""
    pages = read_table(spark, folder, "pages")
    return pages.select("page_id", "url", visible_text(F.col("html")).alias("text"))
