"""Visible text of web pages, laid out as a reader sees it.

A tree builder closes elements that HTML lets authors leave open, visibility
rules drop what a browser doesn't show, and a renderer keeps block spacing,
list marks and the columns of tables.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INVISIBLE = frozenset(
    "head title script style template noscript iframe object canvas audio video select datalist".split()
)
#: Further elements that aren't shown within drawings (svg) and formulas (math).
FOREIGN_INVISIBLE = frozenset(
    "desc metadata defs symbol clippath mask pattern marker lineargradient radialgradient filter "
    "annotation annotation-xml mphantom".split()
)
#: Parts of drawings and formulas that stand apart from what is next to them.
APART = frozenset("text foreignobject mtr mlabeledtr mtd".split())
#: Within these parts of drawings and formulas the rules of HTML hold again.
HTML_INSIDE = {"svg": frozenset("foreignobject desc title".split()), "math": frozenset("mi mo mn ms mtext".split())}
#: Tags that end a drawing or formula left open.
ENDS_FOREIGN = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta "
    "nobr ol p pre ruby s small span strong strike sub sup table tt u ul var".split()
)
#: Blocks set apart by an empty line, and blocks that only start a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure form fieldset hr".split())
BLOCKS = SPACED | frozenset(
    "html body div section article header footer main nav aside address li dt dd tr caption figcaption details "
    "summary center legend thead tbody tfoot".split()
)
#: An opening tag ends these open elements, unless one of the barriers stands between.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "body": ({"head"}, set()),
}
#: What may stand in a head; any other tag or text ends it, as its end tag and the body's tag may be left out.
IN_HEAD = frozenset("head base basefont bgsound link meta title noscript noframes script style template".split())
_CLOSES_P = SPACED | {"div", "section", "article", "header", "footer", "main", "nav", "aside", "address", "li", "dd", "dt"}
_P_BARRIERS = {"td", "th", "table", "button", "li", "dd", "dt"}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_HIDDEN_DRAWING = {("display", "none"), ("visibility", "hidden")}
_BLANKS = re.compile(r"[ \t\n\f\r]+")


class Element:
    """An element and its content: texts and further elements.

    ``language`` is html, svg or math, and ``inner`` that of the elements within.
    """

    __slots__ = ("tag", "language", "inner", "hidden", "apart", "start", "children")

    def __init__(self, tag: str, attributes: dict[str, str | None], language: str = "html") -> None:
        self.tag = tag
        self.language = self.inner = tag if tag in HTML_INSIDE else language
        self.hidden = (
            tag in INVISIBLE or "hidden" in attributes or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
        )
        self.apart = False
        if self.language != "html":
            self._place_foreign(attributes)
        start = attributes.get("start") or ""
        self.start = int(start) if tag == "ol" and re.fullmatch("[0-9]{1,9}", start) else 1
        self.children: list[Element | str] = []

    def _place_foreign(self, attributes: dict[str, str | None]) -> None:
        tag = self.tag
        if tag in HTML_INSIDE[self.language] or (
            tag == "annotation-xml" and (attributes.get("encoding") or "").lower() in ("text/html", "application/xhtml+xml")
        ):
            self.inner = "html"
        self.hidden |= tag in FOREIGN_INVISIBLE or not _HIDDEN_DRAWING.isdisjoint(attributes.items())
        # A piece of text with a place of its own is mostly a new line.
        self.apart = tag in APART or (tag == "tspan" and "x" in attributes)


class TreeBuilder(HTMLParser):
    """Builds the element tree of a page, however incomplete its tags are."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self._open = [self.root]
        self._count = {"html": 1}

    def _close(self, depth: int) -> None:
        for element in self._open[depth:]:
            self._count[element.tag] -= 1
        del self._open[depth:]

    def _end_implied(self, ends: set[str] | frozenset[str], barriers: set[str]) -> None:
        if not any(self._count.get(tag) for tag in ends):
            return
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in barriers or self._open[depth].language != "html":
                return
            if self._open[depth].tag in ends:
                self._close(depth)
                # Ending one may uncover another, such as the row around a cell.
                return self._end_implied(ends, barriers)

    def _end_head(self) -> None:
        if self._open[-1].tag == "head":
            self._close(len(self._open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag not in IN_HEAD:
            self._end_head()
        if tag in ENDS_FOREIGN or (tag == "font" and not {"color", "face", "size"}.isdisjoint(dict(attrs))):
            while self._open[-1].inner != "html":
                self._close(len(self._open) - 1)
        language = self._open[-1].inner
        if language == "html":
            if tag in _CLOSES_P:
                self._end_implied({"p"}, _P_BARRIERS)
            if tag in IMPLIED_ENDS:
                self._end_implied(*IMPLIED_ENDS[tag])
        element = Element(tag, dict(attrs), language)
        self._open[-1].children.append(element)
        if tag not in VOID or element.language != "html":
            self._open.append(element)
            self._count[tag] = self._count.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """A slash closes elements of drawings and formulas; HTML ignores it."""
        self.handle_starttag(tag, attrs)
        if self._open[-1].tag == tag and self._open[-1].language != "html":
            self._close(len(self._open) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag != "html" and self._count.get(tag):
            for depth in range(len(self._open) - 1, 0, -1):
                if self._open[depth].tag == tag:
                    return self._close(depth)

    def handle_data(self, data: str) -> None:
        if self._open[-1].tag == "head" and _BLANKS.sub("", data):
            self._end_head()
        parent = self._open[-1]
        # Drawings show only what stands in their text elements.
        if parent.inner != "svg" or self._count.get("text"):
            parent.children.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """CDATA is text in drawings and formulas; in HTML, marked sections are comments and end at the next ``>``."""
        if self._open[-1].language != "html" and self.rawdata.startswith("<![CDATA[", i):
            end = self.rawdata.find("]]>", i)
            self.handle_data(self.rawdata[i + 9 : end if end >= 0 else len(self.rawdata)])
            return end + 3 if end >= 0 else len(self.rawdata)
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)


class _Layout:
    """Collects lines: blanks collapse, and asked-for line breaks merge."""

    def __init__(self) -> None:
        self._parts: list[str] = []
        self._breaks = 0
        self._blank = False
        self.prefix = ""

    def text(self, data: str, exact: bool) -> None:
        if exact:
            lines = data.split("\n")
        else:
            data = _BLANKS.sub(" ", data)
            self._blank |= data.startswith(" ")
            lines = [data.strip(" ")]
        for i, line in enumerate(lines):
            if i:
                self._breaks += 1
            if line:
                self._begin()
                self._parts.append(line)
        if not exact and lines[0]:
            self._blank = data.endswith(" ")

    def _begin(self) -> None:
        if self._breaks:
            self._parts.append("\n" * self._breaks if self._parts else "")
        elif self._blank and self._parts:
            self._parts.append(" ")
        self._breaks, self._blank = 0, False
        if self.prefix:
            self._parts.append(self.prefix)
            self.prefix = ""

    def line(self, least: int, more: bool = False) -> None:
        """The next text comes on a new line, after least - 1 empty ones; more: in addition to breaks already due."""
        self._breaks = self._breaks + least if more else max(self._breaks, least)
        self._blank = False

    def result(self) -> str:
        return "".join(self._parts)


def _table(rows: list[list[str]]) -> str:
    """Cells one below the other, columns as wide as their widest cell."""
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        for i, cell in enumerate(row[:-1]):
            widths[i] = max(widths[i], len(cell))
    return "\n".join("  ".join(c.ljust(widths[i]) if i < len(row) - 1 else c for i, c in enumerate(row)) for row in rows)


def render(root: Element) -> str:
    """The visible text below an element. Works through an explicit stack, so depth is no limit."""
    layout = _Layout()
    done: list[tuple] = []  # (layout to return to, list counters, rows of the table)
    lists: list[list] = []
    stack: list[tuple[str, object, bool]] = [("open", root, False)]
    while stack:
        step, item, exact = stack.pop()
        if isinstance(item, str):
            layout.text(item, exact)
            continue
        tag = item.tag
        if step == "open":
            if item.hidden:
                continue
            if tag == "br":
                layout.line(1, more=True)
                continue
            if item.apart:
                layout.text(" ", exact=False)
            if tag in BLOCKS:
                layout.line(2 if tag in SPACED and not (lists and tag in ("ul", "ol")) else 1)
            if tag in ("ul", "ol"):
                lists.append([tag, item.start])
            elif tag == "li":
                kind = lists[-1] if lists else ["ul", 1]
                layout.prefix = "  " * max(0, len(lists) - 1) + (f"{kind[1]}. " if kind[0] == "ol" else "- ")
                kind[1] += 1
            elif tag == "table" or (tag in ("td", "th") and done):
                done.append((layout, lists, []))
                layout, lists = _Layout(), []
            elif tag == "tr" and done:
                done[-1][2].append([])
            stack.append(("close", item, exact))
            exact = exact or tag in ("pre", "textarea")
            stack += [("open", child, exact) for child in reversed(item.children)]
            continue
        if item.apart:
            layout.text(" ", exact=False)
        if tag in ("ul", "ol"):
            lists.pop()
        elif tag == "li":
            layout.prefix = ""
        elif tag in ("td", "th") and done:
            cell = " ".join(layout.result().split())
            layout, lists, _ = done.pop()
            rows = done[-1][2]
            if not rows:
                rows.append([])
            rows[-1].append(cell)
        elif tag == "table":
            loose = layout.result()  # a caption, or text outside the cells
            layout, lists, rows = done.pop()
            content = "\n".join(x for x in (loose, _table([r for r in rows if any(r)])) if x)
            if content:
                layout.text(content, exact=True)
        if tag in BLOCKS:
            layout.line(2 if tag in SPACED and not (lists and tag in ("ul", "ol")) else 1)
    return layout.result()


def visible_text(html: str) -> str:
    """Text of a page as a reader sees it; an empty page has none."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return "\n".join(line.rstrip() for line in render(builder.root).split("\n")).strip("\n")


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id and the visible ``text`` of each whole page.

    A null or empty page has an empty text. Repeated rows are rendered one by
    one; other columns are dropped.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch[at : at + 500]
                texts = [visible_text(html.as_py() or "") for html in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.int64()), pa.array(texts, pa.string())], ["page_id", "text"]
                )

    return pages.select("page_id", "html").mapInArrow(extract, "page_id long, text string")
