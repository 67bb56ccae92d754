"""Visible text of HTML pages, laid out roughly as a browser shows it.

A page becomes a tree, with the end tags that HTML leaves out put in. Rendering skips what a browser
hides and keeps all other text: blocks stand on lines of their own, paragraphs are set apart by an
empty line, list items carry bullets or numbers, preformatted text keeps its white space, and the
cells of a table are aligned in columns.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from html import unescape
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.runtime import ship_by_value
from statloom.sources.tables import read_table

#: A quote opens a value only directly after an equals sign; elsewhere it is a character like others.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>|<[!?/][^>]*(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is text up to their own end tag.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = frozenset("head script style template noscript iframe noembed noframes datalist object audio video canvas title".split())
#: Elements of drawings that describe or define something and show no text.
UNDRAWN = frozenset("clippath defs desc marker mask metadata pattern symbol".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
BLOCKS = PARAGRAPHS | frozenset("address article aside body caption center dd details dialog dir div dt fieldset figcaption footer form header hgroup html legend li main menu nav section summary tr".split())
#: A start tag closes these open elements, unless one of the barriers lies between.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption", "colgroup"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    **{part: ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption", "colgroup"}, {"table"}) for part in ("thead", "tbody", "tfoot")},
}
_SCOPES = frozenset("table td th caption button html template".split())
#: Elements nested deeper than this stand beside each other, as in browsers, which bounds work and recursion.
DEEPEST = 250
#: Table columns are padded to at most this width, so one long cell does not widen every row.
WIDEST = 120
#: Cells are moved to the right by at most this many characters.
FARTHEST = 2000
#: Columns and rows that one cell can span, as in browsers.
MOST_COLUMNS, MOST_ROWS = 1000, 65534


class Node:
    """An element with its attributes and children, which are elements and texts.

    An element that is not ``visible`` keeps no text of its own, but may hold visible elements.
    """

    __slots__ = ("tag", "attributes", "children", "visible")

    def __init__(self, tag: str, attributes: dict[str, str] | None = None, visible: bool = True) -> None:
        self.tag, self.attributes, self.children = tag, attributes or {}, []
        stated = _VISIBILITY.findall(self.attributes.get("style", ""))
        self.visible = stated[-1].lower() == "visible" if stated else visible

    def add_text(self, text: str) -> None:
        self.children.append(unescape(text) if self.visible else " ")

    def span(self, name: str, most: int) -> int:
        """How many columns or rows a cell takes."""
        stated = self.attributes.get(name, "").strip()
        return min(max(int(stated[:6]), 1), most) if stated.isascii() and stated.isdigit() else 1

    @property
    def hidden(self) -> bool:
        if self.tag in UNSEEN or "hidden" in self.attributes or self.attributes.get("type", "").lower() == "hidden":
            return True
        return bool(_NOT_DISPLAYED.search(self.attributes.get("style", "")))


def _attributes(text: str) -> dict[str, str]:
    return {name.lower(): unescape(a or b or c) for name, a, b, c in _ATTRIBUTE.findall(text)}


def _close(stack: list[Node], tags: set[str], barriers: frozenset[str] | set[str]) -> None:
    """Close the open elements down to the lowest of ``tags`` above the nearest barrier."""
    lowest = None
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag in tags:
            lowest = depth
        elif stack[depth].tag in barriers:
            break
    if lowest:
        del stack[lowest:]


def parse(html: str) -> Node:
    """The element tree of ``html``; broken markup never fails and loses no visible text."""
    root = Node("html")
    stack, at = [root], 0
    while at < len(html):
        token = _TOKEN.search(html, at)
        text = html[at : token.start() if token else len(html)]
        if text:
            stack[-1].add_text(text)
        if not token:
            break
        at = token.end()
        closing, tag = token[1], (token[2] or "").lower()
        if not tag:
            continue
        if closing:
            if any(node.tag == tag for node in stack[1:]):
                scope = frozenset() if tag in ("table", "html", "body") else frozenset({"table"}) - {tag}
                _close_last(stack, tag, scope)
            elif tag == "br":
                stack[-1].children.append(Node("br"))
            continue
        if tag in CLOSES:
            _close(stack, *CLOSES[tag])
        if tag in BLOCKS:
            _close(stack, {"p"}, _SCOPES)
        del stack[DEEPEST:]
        node = Node(tag, _attributes(token[3]) if token[3] else None, stack[-1].visible)
        closed = token[3].endswith("/") and tag not in VOID
        if (closed or tag in UNDRAWN) and any(parent.tag == "svg" for parent in stack):
            if closed:
                continue
            node.attributes["hidden"] = ""
        stack[-1].children.append(node)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            node.add_text(html[at : end.start() if end else len(html)])
            at = end.end() if end else len(html)
        elif tag not in VOID:
            stack.append(node)
    return root


def _close_last(stack: list[Node], tag: str, barriers: frozenset[str]) -> None:
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag == tag:
            del stack[depth:]
            return
        if stack[depth].tag in barriers:
            return


class Page:
    """Lines of text under construction. White space collapses and breaks never pile up."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line, self.gap, self.space = "", 0, False

    def text(self, text: str) -> None:
        words = text.split()
        if not words:
            self.space = self.space or bool(text)
            return
        if self.line and (self.space or text[0].isspace()) and not self.line.endswith(" "):
            self.line += " "
        self.line += " ".join(words)
        self.space = text[-1].isspace()

    def feed(self) -> None:
        self.lines.append(self.line.rstrip())
        self.line, self.space = "", False

    def block(self, empty: int) -> None:
        """End the line and leave at least ``empty`` empty lines before what follows."""
        if self.line.strip():
            self.feed()
        if self.lines:
            while len(self.lines) < 1 + empty or any(self.lines[len(self.lines) - empty :]):
                self.lines.append("")

    def result(self) -> str:
        self.block(0)
        return "\n".join(self.lines).strip("\n")


def _table(node: Node) -> str:
    """The rows of a table with cells aligned on a grid; a cell with several lines keeps them."""
    rows: list[list[tuple[int, int, list[str]]]] = []
    captions, waiting = [], list(reversed(node.children))
    free_from: dict[int, int] = {}  # the first row in which a column is free of a cell from above
    while waiting:
        child = waiting.pop()
        if isinstance(child, str):
            if child.strip():
                captions.append(" ".join(child.split()))
        elif child.hidden:
            continue
        elif child.tag == "tr":
            row, at = [], 0
            for cell in child.children:
                if cell.hidden if isinstance(cell, Node) else not cell.strip():
                    continue
                across, down = (cell.span("colspan", MOST_COLUMNS), cell.span("rowspan", MOST_ROWS)) if isinstance(cell, Node) else (1, 1)
                while free_from.get(at, 0) > len(rows):
                    at += 1
                row.append((at, at + across, render(cell).split("\n")))
                if down > 1:
                    free_from.update(dict.fromkeys(range(at, at + across), len(rows) + down))
                at += across
            rows.append(row)
        elif child.tag in ("thead", "tbody", "tfoot"):
            free_from.clear()
            waiting.extend(reversed(child.children))
        else:
            captions.append(render(child))
    return "\n".join([caption for caption in captions if caption] + _aligned(rows))


def _aligned(rows: list[list[tuple[int, int, list[str]]]]) -> list[str]:
    """Lines of text for rows of cells, each with its first column, the column after it, and its lines."""
    starts = sorted({start for row in rows for start, _, _ in row})
    widths, spanning = [0] * len(starts), []
    for row in rows:
        for start, end, lines in row:
            first, last, width = bisect_left(starts, start), bisect_left(starts, end) - 1, min(WIDEST, max(map(len, lines)))
            if first == last:
                widths[first] = max(widths[first], width)
            else:
                spanning.append((first, last, width))
    for first, last, width in spanning:
        widths[last] = max(widths[last], width - sum(widths[first:last]) - 2 * (last - first))
    edges = dict(zip(starts, accumulate((width + 2 for width in widths), initial=0)))
    out = []
    for row in rows:
        for number in range(max((len(lines) for _, _, lines in row), default=0)):
            parts, length = [], 0
            for start, _, lines in row:
                if edges[start]:
                    parts.append(" " * max(min(edges[start], FARTHEST) - length, 2))
                    length += len(parts[-1])
                parts.append(lines[number] if number < len(lines) else "")
                length += len(parts[-1])
            out.append("".join(parts).rstrip())
    return out


def render(node: Node | str) -> str:
    """The visible text of ``node``, without recursion except into tables."""
    page = Page()
    lists: list[list] = []
    waiting: list[tuple[Node | str, str]] = [(node, "open")]
    preformatted = 0
    while waiting:
        item, phase = waiting.pop()
        if isinstance(item, str):
            if preformatted:
                first, *rest = item.split("\n")
                page.line += first
                for line in rest:
                    page.feed()
                    page.line = line
            else:
                page.text(item)
            continue
        tag = item.tag
        if phase == "close":
            preformatted -= tag == "pre"
            if tag in ("ul", "ol", "menu"):
                lists.pop()
            if tag in BLOCKS:
                page.block(int(tag in PARAGRAPHS and not lists))
            continue
        if item.hidden:
            continue
        if tag == "br":
            page.feed()
        elif tag == "img" and item.attributes.get("alt"):
            page.text(item.attributes["alt"] if item.visible else " ")
        elif tag == "input":
            shown = item.visible and (item.attributes.get("value") or item.attributes.get("placeholder"))
            page.text(f" {shown or ''} ")
        elif tag == "table":
            page.block(1)
            page.lines += _table(item).split("\n")
            page.block(1)
        else:
            if tag in BLOCKS:
                page.block(int(tag in PARAGRAPHS and not lists))
            if tag == "li":
                depth, kind = max(len(lists) - 1, 0), lists[-1] if lists else ["ul", 0]
                kind[1] += 1
                if item.visible:
                    page.line = "  " * depth + (f"{kind[1]}. " if kind[0] == "ol" else "- ")
            elif tag in ("td", "th") and item is not node or tag in ("option", "text"):
                page.text(" ")
            if tag in ("ul", "ol", "menu"):
                start = item.attributes.get("start", "1")
                lists.append([tag, int(start) - 1 if start.isascii() and start.isdigit() else 0])
            preformatted += tag == "pre"
            waiting.append((item, "close"))
            waiting.extend((child, "open") for child in reversed(item.children))
    return page.result()


def visible_text(html: str | None) -> str:
    """The visible text of a page; empty for null."""
    return render(parse(html)) if html else ""


def extracted(html: Column) -> Column:
    """The visible text of each page, as a column."""

    @F.pandas_udf("string")
    def text_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(visible_text)

    return text_of(html)


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page: page_id, url and text. Null and empty pages have empty texts."""
    return read_table(spark, data_dir, "pages").select("page_id", "url", extracted(F.col("html")).alias("text"))


ship_by_value(__name__)
