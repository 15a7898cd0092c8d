"""Renders web pages as plain text, laid out as a reader would see them.

A tree is built from the tags, closing elements that HTML lets authors leave open (list
items, paragraphs, table cells) where the next tag implies it. Text is emitted in order:
blocks on lines of their own, with an empty line around paragraphs and headings; list items
behind a dash or their number, indented by depth; table rows with their columns aligned;
preformatted text as it stands. Scripts, styles, templates, comments and elements hidden by
attribute or inline style aren't visible and are left out; everything else is kept, also labels
in drawings and visible parts of invisible elements.

Pages are rendered one by one in Arrow batches without a shuffle.

Defined results: a null or empty page gives an empty text; elements left open are closed
where the page ends, and a tag that the page's end cuts off isn't shown; repeated rows are rendered one by one; other columns are passed on without
``html``, and ``text`` replaces a column of that name.
"""

from __future__ import annotations

import re
from bisect import bisect, bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_warehouse.llm.store import ship_code

# Attributes as HTML reads them: a quote opens a value only right behind the equals sign. A quote
# that is never closed opens none.
ATTRIBUTE = r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>"'][^\s>]*+))?+)?+"""
# Comments, tags, other markup, tags that the page's end cuts off, text. Nothing is read twice.
TOKEN = re.compile(rf"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([A-Za-z][^\s/>]*+)((?:[\s/]++|{re.sub(r"[(](?=[^?])", "(?:", ATTRIBUTE)})*+)>|<[!?/][^>]*+>?|<[A-Za-z].*+|([^<]++|<)""", re.S)
ATTRIBUTES = re.compile(ATTRIBUTE)
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe"}
UNSEEN = {"head", "script", "style", "title", "noscript", "template", "iframe", "object", "datalist",
          "defs", "desc", "metadata", "symbol", "clippath", "mask", "pattern", "marker"}
IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = {"address", "article", "aside", "body", "caption", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
          "figure", "footer", "form", "header", "html", "legend", "main", "nav", "section", "summary", "text", "tr", "table", "ul", "ol", "li"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "table", "ul", "ol", "dl"}
# A tag that begins closes these open elements, unless one of the second set lies between.
IMPLIED = {
    "li": ({"li", "p"}, {"ul", "ol"}), "dt": ({"dt", "dd", "p"}, {"dl"}), "dd": ({"dt", "dd", "p"}, {"dl"}),
    "tr": ({"tr", "td", "th", "p"}, {"table"}), "td": ({"td", "th", "p"}, {"table", "tr"}), "th": ({"td", "th", "p"}, {"table", "tr"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}), "option": ({"option"}, {"select"}), "body": ({"head"}, {"html"}),
}
CLOSES_P = (BLOCKS | SPACED | {"hr"}) - {"text"}
# End tags of other elements don't reach out of these.
CELLS = {"td", "th", "caption"}
TABLE_PARTS = CELLS | {"table", "thead", "tbody", "tfoot", "tr"}
DRAWINGS = {"svg", "math"}


class Element:
    """An element: ``hidden`` with all it holds, or ``unseen`` but for parts made visible again."""

    __slots__ = ("tag", "hidden", "unseen", "columns", "rows", "children")

    def __init__(self, tag: str, attributes: str = "", unseen: bool = False):
        self.tag, self.hidden, self.unseen, self.columns, self.rows, self.children = tag, False, unseen, 1, 1, []
        if not attributes:
            return
        values = {}
        for name, *value in ATTRIBUTES.findall(attributes):      # of equal names the first counts
            values.setdefault(name.lower(), unescape("".join(value)))
        styles = read_styles(values.get("style", ""))
        self.hidden = styles.get("display") == "none" or "hidden" in values and "display" not in styles
        if styles.get("visibility") in ("hidden", "collapse", "visible"):
            self.unseen = styles["visibility"] != "visible"
        if tag in ("td", "th"):
            self.columns = _span(values.get("colspan"), 1000)
            self.rows = _span(values.get("rowspan"), 65534)


def _span(value: str | None, most: int) -> int:
    """A cell's extent; HTML itself sets the upper bounds."""
    digits = re.match(r"\s*\+?([0-9]{1,9})", value or "")
    return min(max(int(digits[1]), 1), most) if digits else 1


def read_styles(style: str) -> dict[str, str]:
    """Inline style declarations; the last of a name counts, or the last important one."""
    styles = {}
    for declaration in re.sub(r"/\*.*?(?:\*/|\Z)", "", style, flags=re.S).lower().split(";"):
        name, _, value = declaration.partition(":")
        value, important, _ = value.partition("!")
        if important or not styles.get(name.strip(), ("", ""))[1]:
            styles[name.strip()] = value.strip(), important
    return {name: value for name, (value, _) in styles.items()}


class OpenElements:
    """The elements that are open, and where each tag stands among them."""

    def __init__(self, root: Element):
        self.stack, self.places = [root], defaultdict(list)

    def push(self, element: Element) -> None:
        self.places[element.tag].append(len(self.stack))
        self.stack.append(element)

    def cut(self, place: int) -> None:
        while len(self.stack) > place:
            self.places[self.stack.pop().tag].pop()

    def last(self, tags: Iterable[str]) -> int:
        """The place of the innermost open element of these tags, or 0."""
        return max((self.places[t][-1] for t in tags if self.places[t]), default=0)

    def end(self, tag: str) -> None:
        """An end tag closes the innermost element of its name, but none around a table cell."""
        place = self.last([tag])
        if place > (0 if tag in TABLE_PARTS and tag not in CELLS else self.last(CELLS - {tag})):
            self.cut(place)

    def imply(self, tags: set[str], within: set[str]) -> None:
        """Close the outermost element of these tags that lies inside the last one of ``within``."""
        border = self.last(within)
        inside = [self.places[t][i] for t in tags if (i := bisect(self.places[t], border)) < len(self.places[t])]
        if inside:
            self.cut(min(inside))


def build_tree(html: str) -> Element:
    root = Element("html")
    open_, at = OpenElements(root), 0
    while match := TOKEN.match(html, at):
        at = match.end()
        slash, name, attributes, text = match.groups()
        name = name and name.lower()
        # The first thing that can't stand in a head ends it.
        if open_.stack[-1].tag == "head" and (text.strip() if text else name and not slash and name not in IN_HEAD):
            open_.cut(len(open_.stack) - 1)
        parent = open_.stack[-1]
        if text is not None:
            if not parent.unseen:
                parent.children.append(unescape(text))
        elif name is None:
            continue
        elif slash:
            if name == "br":
                parent.children.append(Element("br"))
            else:
                open_.end(name)
        else:
            if name in IMPLIED:
                open_.imply(*IMPLIED[name])
            elif name in CLOSES_P:
                open_.imply({"p"}, {"table", "td", "th", "li", "div", "button"})
            parent = open_.stack[-1]
            element = Element(name, attributes, parent.unseen)
            parent.children.append(element)
            # Only drawings have elements that a slash closes at once.
            if attributes.endswith("/") and (name in DRAWINGS or open_.last(DRAWINGS)):
                continue
            if name in RAW:
                end = re.compile(rf"</{name}(?=[\s/>])[^>]*+>?", re.I).search(html, at)
                inner = html[at:end.start() if end else len(html)]
                if not element.unseen:
                    element.children.append(unescape(inner) if name == "textarea" else inner)
                at = end.end() if end else len(html)
            elif name not in VOID:
                open_.push(element)
    return root


class Page:
    """Lines of text under construction."""

    def __init__(self):
        self.lines, self.now, self.gap = [], [], False

    def text(self, text: str) -> None:
        self.now.append(text)

    def end(self, gap: bool = False) -> None:
        line = re.sub(r"[ \t\n\r\f\v]+", " ", "".join(self.now)).strip(" ")
        self.now = []
        if line:
            self.add([line])
        self.gap |= gap

    def add(self, lines: list[str]) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines += lines


def render_element(root: Element) -> list[str]:
    """The visible lines of an element; a stack stands in for recursion, as pages nest deeply."""
    page, todo = Page(), [(root, False)]
    while todo:
        node, done = todo.pop()
        if isinstance(node, str):
            page.text(node)
        elif node.hidden or node.tag in UNSEEN:
            continue
        elif done:
            page.end(node.tag in SPACED)
        elif node.tag in ("br", "hr"):
            page.end()
        elif node is not root and node.tag in ("ul", "ol", "table", "pre") and _depth(node) < 100:
            page.end(True)
            lines = {"table": _table, "pre": _pre}.get(node.tag, _list)(node)
            if lines:
                page.add(lines)
            page.gap = True
        else:
            if node.tag in BLOCKS or node.tag in SPACED:
                page.end(node.tag in SPACED)
                todo.append((node, True))
            todo += [(child, False) for child in reversed(node.children)]
    page.end()
    return page.lines


def _depth(root: Element) -> int:
    """How deep lists and tables nest below an element."""
    deepest, todo = 0, [(root, 0)]
    while todo and deepest < 100:
        node, depth = todo.pop()
        deepest = max(deepest, depth)
        todo += [(c, depth + (c.tag in ("ul", "ol", "table"))) for c in node.children if isinstance(c, Element)]
    return deepest


def _list(root: Element) -> list[str]:
    lines, number = [], 0
    for child in root.children:
        if isinstance(child, str) or child.tag != "li":
            box = Element("div")
            box.children = [child]
            lines += render_element(box)
        elif not child.hidden:
            number += 1
            mark = f"{number}. " if root.tag == "ol" else "- "
            own = [x for x in render_element(child) if x]
            if child.unseen and not own:
                continue
            lines += [(mark if i == 0 else " " * len(mark)) + x for i, x in enumerate(own or [""])]
    return lines


def _table(root: Element) -> list[str]:
    rows, other, todo = [], [], list(reversed(root.children))
    taken = {}      # columns that cells of earlier rows reach into, and for how many more rows
    while todo:
        node = todo.pop()
        if isinstance(node, str):
            other += [node.strip()] if node.strip() else []
        elif node.hidden or node.tag in UNSEEN:
            continue
        elif node.tag == "tr":
            row, column, below = [], 0, {}
            loose = Element("div")
            for cell in node.children:
                if isinstance(cell, str) or cell.tag not in ("td", "th"):
                    loose.children.append(cell)
                elif not cell.hidden:
                    while column in taken:
                        column += 1
                    row.append((column, column + cell.columns, " ".join(filter(None, render_element(cell)))))
                    if cell.rows > 1:
                        below |= dict.fromkeys(range(column, column + cell.columns), cell.rows - 1)
                    column += cell.columns
            row += [(column + i, column + i + 1, line) for i, line in enumerate(render_element(loose))]
            taken = {c: n - 1 for c, n in taken.items() if n > 1} | below
            rows.append(row)
        elif node.tag in ("thead", "tbody", "tfoot"):
            todo += reversed(node.children)
        else:
            other += render_element(node)
    return other + _align([row for row in rows if any(text for _, _, text in row)])


def _align(rows: list[list[tuple[int, int, str]]]) -> list[str]:
    """Lines with the cells (first column, end, text) of all rows below each other."""
    starts = sorted({start for row in rows for start, _, _ in row})
    width = [0] * len(starts)
    placed = [[(bisect_left(starts, start), bisect_left(starts, end), text) for start, end, text in row] for row in rows]
    for first, end, text in sorted((cell for row in placed for cell in row), key=lambda cell: cell[1] - cell[0]):
        # What a wide cell needs beyond its columns goes to the last of them.
        width[end - 1] += max(0, len(text) - sum(width[first:end]) - 2 * (end - first - 1))
    left = [0, *accumulate(w + 2 for w in width)]
    lines = []
    for row in placed:
        line, at = [], 0
        for first, _, text in row:
            if text:
                line += [" " * (left[first] - at), text]
                at = left[first] + len(text)
        lines.append("".join(line))
    return lines


def _pre(root: Element) -> list[str]:
    parts, todo = [], [root]
    while todo:
        node = todo.pop()
        if isinstance(node, str):
            parts.append(node)
        elif node.tag == "br":
            parts.append("\n")
        elif not node.hidden and node.tag not in UNSEEN:
            todo += reversed(node.children)
    return "".join(parts).strip("\n").split("\n") if "".join(parts).strip() else []


def page_to_text(html: str | None) -> str:
    return "\n".join(render_element(build_tree(html or "")))


def render(pages: DataFrame) -> DataFrame:
    """Pages with ``text`` in place of ``html``."""
    ship_code(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            names = [c for c in rows.schema.names if c not in ("html", "text")]
            text = pa.array([page_to_text(html.as_py()) for html in rows.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([*map(rows.column, names), text], [*names, "text"])

    kept = pages.drop("text")
    return kept.mapInArrow(run, kept.drop("html").withColumn("text", F.lit("")).schema)
