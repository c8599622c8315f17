"""Text of web pages as a reader sees it: layout-aware rendering of raw HTML.

A small tree builder closes elements that HTML lets authors leave open.  The
renderer skips what a browser hides, separates blocks by line breaks, marks list
items and aligns the cells of tables.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp noembed noframes iframe".split())
HIDDEN = frozenset("head script style template noscript iframe object audio video canvas datalist noembed noframes title".split())
#: Parts of drawings and formulas that are not drawn where they stand.
UNDRAWN = frozenset("defs desc metadata symbol clippath mask marker annotation annotation-xml mphantom".split())
#: Blocks with an empty line around them, and those on lines of their own.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure".split())
BLOCKS = SPACED | frozenset("address article aside body center dd details div dt fieldset figcaption footer form header hr html legend li main nav section summary tr".split())
#: Longer cells do not widen their column.
WIDE_CELL = 80
#: What browsers take of a cell's colspan and rowspan.
_MOST_SPAN = 1000
#: An opening tag closes these open elements, up to the nearest boundary.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
    "option": ({"option"}, {"select"}), "body": ({"head"}, {"html"}),
} | {part: ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}) for part in ("thead", "tbody", "tfoot")}
#: A tag whose end is missing reaches to the end of the page, so every character is read once.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)
    (?P<attributes>(?:[\s/=]++|[^\s/>=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+))?+)*+)(?P<closed>>|\Z)""",
    re.S | re.X,
)
_ATTRIBUTE = re.compile(r"""([^\s/>=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+))?+""")
_BLANK = re.compile(r"[ \t\n\r\f]+")
_TABLE_PARTS = frozenset("table thead tbody tfoot tr".split())


class Element:
    """An element: ``hidden`` with all it holds, or just its own text not ``shown``."""

    __slots__ = ("name", "hidden", "shown", "attributes", "children", "text")

    def __init__(self, name: str, hidden: bool = False, shown: bool = True, attributes: str = ""):
        self.name, self.hidden, self.shown, self.attributes, self.children, self.text = name, hidden, shown, attributes, [], None

    def span(self, name: str) -> int:
        """Columns or rows that a cell covers."""
        value = attribute_values(self.attributes).get(name, "") if name in self.attributes.lower() else ""
        return min(max(int(value), 1), _MOST_SPAN) if value.isdecimal() and len(value) < 10 else 1


def attribute_values(attributes: str) -> dict[str, str]:
    """Lower-cased attributes of a tag by name; the first of a name counts."""
    values: dict[str, str] = {}
    for name, value in _ATTRIBUTE.findall(attributes.lower()):
        values.setdefault(name, html.unescape(value.strip("\"'")))
    return values


def visibility(attributes: str, shown: bool) -> tuple[bool, bool]:
    """(hidden, shown) of an element by its attributes, inside one whose text is ``shown`` or not."""
    lower = attributes.lower()
    if "hidden" not in lower and "style" not in lower:
        return False, shown
    values = attribute_values(attributes)
    style = dict(part.split(":", 1) for part in re.sub(r"\s", "", values.get("style", "")).split(";") if ":" in part)
    setting = style.get("visibility", "").removesuffix("!important")
    hidden = "hidden" in values or style.get("display", "").removesuffix("!important") == "none"
    return hidden, setting not in ("hidden", "collapse") and (shown or setting == "visible")


class _OpenElements:
    """The open elements from the page inwards, with the places of each name among them."""

    def __init__(self, root: Element):
        self.stack, self.places = [root], defaultdict(list)

    def innermost(self, names: Iterable[str]) -> int:
        return max((self.places[name][-1] for name in names if self.places[name]), default=0)

    def push(self, element: Element) -> None:
        self.places[element.name].append(len(self.stack))
        self.stack.append(element)

    def close(self, place: int) -> None:
        """Close the element at ``place`` and all inside it."""
        while len(self.stack) > place > 0:
            self.places[self.stack.pop().name].pop()


def parse(page: str) -> tuple[Element, list[Element]]:
    """The page as a tree of elements and strings, and its tables, outer ones first."""
    root, tables, at = Element("html"), [], 0
    opened = _OpenElements(root)
    while tag := _TAG.search(page, at):
        if tag["closed"] == "":
            break  # the page ends inside a tag
        if tag.start() > at:
            opened.stack[-1].children.append(page[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name or name == "html":
            continue
        if tag["end"]:
            place = opened.innermost([name])
            # a stray end tag inside a cell does not close what is around the table
            if place >= opened.innermost(["table"] if name in _TABLE_PARTS else ["table", "td", "th"]):
                opened.close(place)
            continue
        closed, boundary = _CLOSES.get(name, ({"p"}, {"table", "td", "th", "li", "div"}) if name in BLOCKS else ((), ()))
        limit = opened.innermost(boundary)
        while (place := opened.innermost(closed)) > limit:
            opened.close(place)
            if name not in _CLOSES:
                break
        parent = opened.stack[-1]
        undrawn = name in UNDRAWN and (opened.places["svg"] or opened.places["math"])
        hidden, shown = visibility(tag["attributes"], parent.shown)
        element = Element(name, bool(name in HIDDEN or undrawn or hidden), shown, tag["attributes"])
        parent.children.append(element)
        if name == "table":
            tables.append(element)
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}[\s/>]", re.I).search(page, at)
            element.children.append(page[at : end.start() if end else len(page)])
            at = end.start() if end else len(page)
        elif name not in VOID and not tag["attributes"].rstrip().endswith("/"):
            opened.push(element)
    opened.stack[-1].children.append(page[at:])
    return root, tables


class _Writer:
    """Collects text; a pending break becomes line ends only before more text."""

    def __init__(self):
        self.parts: list[str] = []
        self.pending, self.space = 0, False

    def text(self, data: str) -> None:
        data = _BLANK.sub(" ", data)
        bare = data.strip(" ")
        if not bare:
            self.space |= bool(data)
            return
        if self.pending and self.parts:
            self.parts.append("\n" * self.pending)
        elif (self.space or data[0] == " ") and self.parts and not self.parts[-1].endswith("\n"):
            self.parts.append(" ")
        self.parts.append(bare)
        self.pending, self.space = 0, data[-1] == " "

    def lines(self, data: str) -> None:
        """Text whose own line ends and spaces count."""
        if data.strip():
            self.parts += ["\n" * self.pending if self.parts else "", data]
            self.pending, self.space = 0, False

    def gap(self, n: int) -> None:
        self.pending, self.space = max(self.pending, n), False

def _chosen(select: Element) -> list[Element]:
    """The options that a closed or open list shows."""
    options, todo = [], [select]
    while todo:
        node = todo.pop()
        if node.name == "option":
            options.append(node)
        else:
            todo += [child for child in reversed(node.children) if isinstance(child, Element) and not child.hidden]
    if "multiple" in attribute_values(select.attributes) or select.span("size") > 1:
        return options
    return [option for option in options if "selected" in attribute_values(option.attributes)][-1:] or options[:1]


def _render(root: Element) -> str:
    """Text of ``root``'s visible content; tables inside it have their text already."""
    out = _Writer()
    # a stack of its own, since pages can nest deeper than Python's calls
    todo: list[tuple] = [(root, "", 0)]
    while todo:
        node, marker, lists = todo.pop()
        if isinstance(node, int):
            out.gap(node)
        elif isinstance(node, str):
            text = html.unescape(node) if "&" in node else node
            out.lines(text.strip("\n")) if marker == "pre" else out.text(text)
        elif node.hidden:
            continue
        elif node.name == "br":
            out.gap(min(out.pending + 1, 2))
        elif node.text is not None:
            out.gap(2)
            out.lines(node.text)
            out.gap(2)
        else:
            is_list = node.name in ("ul", "ol")
            # each label of a drawing has a place of its own, and so has each option
            gap = int(node.name in ("text", "option")) if node.name not in BLOCKS else 2 if node.name in SPACED and not (is_list and lists) else 1
            if gap:
                out.gap(gap)
                todo.append((gap, "", 0))
            if node.name == "li" and marker and node.shown:
                out.lines(marker)
                out.space = True
            children, number = [], 0
            for child in _chosen(node) if node.name == "select" else node.children:
                if isinstance(child, str) and not node.shown:
                    continue
                mark = "pre" if node.name == "pre" or marker == "pre" else ""
                if isinstance(child, Element) and child.name == "li":
                    number += 1
                    mark = "  " * max(lists + is_list - 1, 0) + (f"{number}." if node.name == "ol" else "-")
                children.append((child, mark, lists + is_list))
            todo += reversed(children)
    return "".join(out.parts)


def _table(table: Element) -> str:
    """Rows as lines, with every cell where its column begins; other content comes first."""
    rows, other, todo = [], [], list(reversed(table.children))
    covered: dict[int, int] = {}  # columns that cells of earlier rows reach into, and for how many rows
    sizes: dict[tuple[int, int], int] = defaultdict(int)  # of the widest cell by first column and number of columns
    while todo:
        node = todo.pop()
        if isinstance(node, str):
            other.append(_BLANK.sub(" ", html.unescape(node)).strip() if table.shown else "")
        elif node.hidden:
            continue
        elif node.name in ("thead", "tbody", "tfoot"):
            todo += reversed(node.children)
        elif node.name == "tr":
            row, column, further = [], 0, {c: n - 1 for c, n in covered.items() if n > 1}
            for cell in node.children:
                if isinstance(cell, str) and not (cell.strip() and node.shown) or isinstance(cell, Element) and cell.hidden:
                    continue
                text = html.unescape(cell) if isinstance(cell, str) else _render(cell)
                columns, down = (1, 1) if isinstance(cell, str) else (cell.span("colspan"), cell.span("rowspan"))
                while column in covered:
                    column += 1
                row.append((column, _BLANK.sub(" ", text).strip()))
                if len(row[-1][1]) <= WIDE_CELL:
                    sizes[column, columns] = max(sizes[column, columns], len(row[-1][1]))
                if down > 1:
                    further |= dict.fromkeys(range(column, column + columns), down - 1)
                column += columns
            covered = further
            rows.append(row)
        else:
            other.append(node.text if node.text is not None else _render(node))
    widths: dict[int, int] = defaultdict(int)
    for (column, columns), size in sorted(sizes.items(), key=lambda item: (item[0][1], item[0][0])):
        inside = [widths[c] for c in range(column, column + columns - 1) if c in widths]
        last = column + columns - 1 if columns == 1 or column + columns - 1 in widths else column
        widths[last] = max(widths[last], size - sum(inside) - 2 * len(inside) if last != column else size)
    begins, begin = {}, 0
    for column in sorted({column for row in rows for column, _ in row} | set(widths)):
        begins[column] = begin
        begin += widths[column] + 2 if widths[column] else 0
    lines = []
    for row in rows:
        parts, length = [], 0
        for column, text in row:
            gap = max(begins[column] - length, 2 if length else 0)
            parts += [" " * gap, text]
            length += gap + len(text)
        lines.append("".join(parts).rstrip())
    return "\n".join(line for line in [*other, *lines] if line.strip())


def render_page(page: str | None) -> str:
    """All visible text of a page; null and blank pages give an empty text."""
    if not page or not page.strip():
        return ""
    root, tables = parse(page)
    for table in reversed(tables):  # inner ones first
        table.text = "" if table.hidden else _table(table)
    return _render(root)


def _render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [render_page(page) for page in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])


def page_texts(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """(id, text) with the visible text of every page.

    Null, blank and wholly hidden pages have an empty text.  Broken markup is
    read as far as it goes and never fails.  Ids are bigints; other columns are
    ignored.
    """
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(html_column).alias("html"))
    return rows.mapInArrow(_render_batches, "id long, text string")
