"""Renders web pages to plain text that keeps their layout: blocks, lists and aligned table cells.

A tolerant tree builder adds the end tags that authors leave out; the renderer then walks the tree, skips what a browser
doesn't show, and lays the rest out.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from adlens.llm.media import holds
from adlens.llm.text import chunks

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*+)>?""", re.DOTALL)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
CSS_ASIDE = re.compile(r"""/\*.*?(?:\*/|\Z)|"[^"\n]*"|'[^'\n]*'""", re.DOTALL)
STYLE_SHEET = re.compile(r"<style([^>]*)>(.*?)</style", re.DOTALL | re.IGNORECASE)
SHOWING = re.compile(r"(?<![\w-])(display|visibility)\s*:\s*([\w-]+)\s*(!?)", re.IGNORECASE)
#: One element's part of a selector, after ">" if its parent must match the part before.
SELECTOR_PART = re.compile(r">?(?:\*|[a-zA-Z][\w-]*)?(?:[.#][\w-]+)*")

#: What a head may hold; anything else ends it.
IN_HEAD = frozenset("base basefont bgsound link meta title noscript noframes style script template head html".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW_TEXT = frozenset("script style textarea title".split())
UNSEEN = frozenset("head script style template noscript title datalist iframe object audio video canvas defs symbol desc metadata".split())
#: Input fields that show no value as text.
VALUELESS = frozenset("hidden checkbox radio password file image color range".split())
BLOCKS = frozenset("address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form header hgroup html legend main menu nav ol pre search section summary ul table caption option".split())
#: Other elements that start a line; "text" is a label in a drawing.
LINES = frozenset("li tr br text".split())
#: Blocks that stand apart by an empty line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr".split())
#: An opening tag ends these open elements, unless one of the borders lies between.
ENDS = {tag: (frozenset({"p"}), frozenset({"table", "td", "th", "button"})) for tag in (BLOCKS | SPACED) - {"html", "body", "option", "caption"}}
ENDS |= {"li": (frozenset({"li", "p"}), frozenset({"ul", "ol", "menu", "table"})), "option": (frozenset({"option"}), frozenset({"select"}))}
ENDS |= dict.fromkeys(("dt", "dd"), (frozenset({"dt", "dd", "p"}), frozenset({"dl", "table"})))
ENDS |= dict.fromkeys(("td", "th"), (frozenset({"td", "th", "caption"}), frozenset({"table"})))
ENDS |= {"tr": (frozenset({"tr", "td", "th", "caption"}), frozenset({"table"}))}
ENDS |= dict.fromkeys(("thead", "tbody", "tfoot"), (frozenset({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}), frozenset({"table"})))
ENDS |= {"body": (frozenset({"head"}), frozenset())}
#: Wider cells are set as they are, so one long cell doesn't widen its whole column.
COLUMN_WIDTH = 60
#: Most rows that a cell can cover.
MOST_ROWS = 65_534


@dataclass
class Element:
    tag: str
    attributes: dict[str, str]
    children: list[Element | str] = field(default_factory=list)


def parse(html: str) -> Element:
    """The page as a tree. Unknown, unclosed and stray tags are tolerated."""
    root = Element("html", {})
    path, at = [root], 0
    depths: dict[str, list[int]] = {}  # where each tag is open below the root, so that no tag costs a search

    def close(depth: int) -> None:
        for element in path[depth:]:
            depths[element.tag].pop()
        del path[depth:]

    def deepest(tags: Iterable[str]) -> int:
        return max((depths[t][-1] for t in tags if depths.get(t)), default=0)

    while match := TOKEN.search(html, at):
        if match.start() > at:
            if path[-1].tag == "head" and html[at:match.start()].strip():
                close(len(path) - 1)
            path[-1].children.append(html[at:match.start()])
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            if depth := deepest([tag]):
                if tag in ("table", "body") or deepest(("td", "th")) <= depth:
                    close(depth)
            elif tag == "br":
                path[-1].children.append(Element("br", {}))
            continue
        if path[-1].tag == "head" and tag not in IN_HEAD:
            close(len(path) - 1)
        ends, borders = ENDS.get(tag, (frozenset(), frozenset()))
        if ends and deepest(ends) > (border := deepest(borders)):
            inside = (depths[e][bisect_right(depths[e], border):] for e in ends if depths.get(e) and depths[e][-1] > border)
            close(min(found[0] for found in inside))
        attributes = {m[1].lower(): unescape(m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(match[3])} if match[3].strip(" /") else {}
        if tag == "html":
            root.attributes |= attributes
            continue
        element = Element(tag, attributes)
        path[-1].children.append(element)
        if tag in RAW_TEXT:
            end = re.compile(f"</{tag}", re.IGNORECASE).search(html, at)
            stop = end.start() if end else len(html)
            element.children.append(html[at:stop])
            at = (html.find(">", stop) + 1 or len(html)) if end else stop
        elif tag not in VOID:
            depths.setdefault(tag, []).append(len(path))
            path.append(element)
    if path[-1].tag == "head" and html[at:].strip():
        close(len(path) - 1)
    path[-1].children.append(html[at:])
    return root


class Place(NamedTuple):
    """What an element takes over from those around it.

    `above` and `parent` have a bit for each selector part that an element around it, or the nearest one, matches.
    """

    literal: bool = False
    shown: bool = True
    above: int = 0
    parent: int = 0


class StyleRules:
    """The display and visibility that a page's style sheets set on a desktop screen.

    Selectors may name tags, classes, ids, parents and ancestors; rules with other selectors are ignored.
    """

    def __init__(self, html: str) -> None:
        self.parts: dict[str, list[tuple[int, frozenset[str]]]] = {}  # numbered, by one of the names that they ask for
        self.before: list[str] = []  # how each part hangs on the part before: "" for none, " " or ">"
        self.declared: dict[int, list[tuple[tuple[int, ...], str, str]]] = {}  # by a selector's last part
        if re.search("none|hidden|collapse", html, re.IGNORECASE):
            self._read(html)

    def _read(self, html: str) -> None:
        for given, sheet in STYLE_SHEET.findall(html):
            media = next((m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(given) if m[1].lower() == "media"), "")
            open_blocks = [("", holds(unescape(media)))]  # selectors of each open block, and whether it applies
            for text, brace in re.findall(r"([^{}]*)([{}])", CSS_ASIDE.sub(" ", sheet)):
                selectors, applies = open_blocks[-1]
                before, _, start = text.rpartition(";") if brace == "{" else (text, "", "")
                if applies and (found := SHOWING.findall(before)):
                    for selector in selectors.split(","):
                        self._add(selector, found)
                start = start.strip()
                if brace == "}":
                    del open_blocks[max(1, len(open_blocks) - 1):]
                elif start.startswith("@"):
                    open_blocks.append((selectors, applies and (start[:6].lower() != "@media" or holds(start[6:]))))
                else:
                    open_blocks.append((start, applies and not selectors))  # rules within rules are ignored

    def _add(self, selector: str, found: list[tuple[str, str, str]]) -> None:
        parts = re.sub(r"\s*>\s*", " >", selector.strip()).split()
        if not parts or parts[0][0] == ">" or not all(p != ">" and SELECTOR_PART.fullmatch(p) for p in parts):
            return
        weight = [0, 0, 0]
        for i, part in enumerate(parts):
            names = [n if n[0] in ".#" else n.lower() for n in re.findall(r"\*|[.#]?[\w-]+", part)]
            for name in names:
                if name != "*":
                    weight["#.".find(name[0]) % 3] += 1  # ids, classes, tags
            self.parts.setdefault(names[-1], []).append((len(self.before), frozenset(names)))
            self.before.append("" if i == 0 else ">" if part[0] == ">" else " ")
        self.declared[len(self.before) - 1] = [((bool(mark), 0, *weight, len(self.before), k), name.lower(), value.lower()) for k, (name, value, mark) in enumerate(found)]

    def enter(self, element: Element, around: Place) -> Place | None:
        """The place of what `element` holds, or None if nothing in it shows. Inline styles go before style sheets."""
        given, matched = element.attributes, 0
        if element.tag in UNSEEN:
            return None
        literal = around.literal or element.tag in ("pre", "textarea")
        if not self.parts and "style" not in given and "hidden" not in given:
            return around if literal == around.literal else around._replace(literal=literal)
        rules = [((True, 1, k) if mark else (False, 1, k), name.lower(), value.lower()) for k, (name, value, mark) in enumerate(SHOWING.findall(given.get("style", "")))]
        if self.parts:
            names = {"*", element.tag, f"#{given.get('id', '')}", *(f".{c}" for c in given.get("class", "").split())}
            for number, needed in (part for name in names for part in self.parts.get(name, ())):
                before = self.before[number]
                if needed <= names and (not before or (around.parent if before == ">" else around.above) >> number - 1 & 1):
                    matched |= 1 << number
                    rules += self.declared.get(number, ())
        styles = {"display": "none" if "hidden" in given else "", "visibility": "inherit"}
        styles |= {name: value for _, name, value in sorted(rules)}
        if styles["display"] == "none":
            return None
        shown = around.shown if styles["visibility"] in ("inherit", "unset") else styles["visibility"] not in ("hidden", "collapse")
        return Place(literal, shown, around.above | matched, matched)


class Page:
    """Text under construction: white space is folded and line breaks wait until more text comes."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.space = 0, False

    def end_line(self, breaks: int) -> None:
        self.breaks, self.space = max(self.breaks, breaks), False

    def write(self, text: str, literal: bool = False) -> None:
        if literal:
            self.literal(text)
            return
        pieces = text.split()
        if not pieces:
            self.space = self.space or bool(text)
            return
        self.literal((" " if (self.space or text[0].isspace()) and self.parts and not self.breaks else "") + " ".join(pieces))
        self.space = text[-1].isspace()

    def literal(self, text: str) -> None:
        if self.parts and self.breaks:
            self.parts.append("\n" * self.breaks)
        self.parts.append(text)
        self.breaks, self.space = 0, False

    def text(self) -> str:
        return "".join(self.parts)


class Table:
    """Rows of cell texts. A cell that covers more rows or columns leaves the other places empty."""

    def __init__(self) -> None:
        self.rows: list[list[str]] = []
        self.covered: dict[int, int] = {}  # the last row that a cell further up covers, by column

    def add(self, text: str, attributes: dict[str, str]) -> None:
        if not self.rows:
            self.rows.append([])
        row, number = self.rows[-1], len(self.rows) - 1
        while self.covered.get(len(row), -1) >= number:
            row.append("")
        columns, rows = (int(x) if re.fullmatch(r"\d{1,5}", x, re.ASCII) else 1 for x in (attributes.get("colspan", ""), attributes.get("rowspan", "")))
        for k in range(max(1, min(columns, 50))):
            if rows != 1:  # 0 stands for all rows that follow
                self.covered[len(row)] = number + (rows or MOST_ROWS) - 1
            row.append("" if k else text)


def aligned(rows: list[list[str]]) -> str:
    """Table rows as lines, with columns that start at the same place."""
    widths: dict[int, int] = {}
    cells = [[[line.rstrip() for line in cell.split("\n")] for cell in row] for row in rows]
    for row in cells:
        for i, cell in enumerate(row):
            widths[i] = max(widths.get(i, 0), *(len(line) for line in cell if len(line) <= COLUMN_WIDTH), 0)
    lines = []
    for row in cells:
        for k in range(max(map(len, row), default=0)):
            lines.append("  ".join((cell[k] if k < len(cell) else "").ljust(widths.get(i, 0)) for i, cell in enumerate(row)).rstrip())
    return "\n".join(lines)


def render(html: str) -> str:
    """All visible text of a page. Blocks start lines, items get markers and indents, table cells line up."""
    rules = StyleRules(html)
    pages, tables, numbers = [Page()], [], []
    stack: list[tuple[str, Element | str, Place]] = [("enter", parse(html), Place())]
    while stack:
        step, node, place = stack.pop()
        page = pages[-1]
        if isinstance(node, str):
            if place.shown:
                page.write(unescape(node) if "&" in node else node, place.literal)
            continue
        tag = node.tag
        breaks = 2 if tag in SPACED else 1 if tag in BLOCKS or tag in LINES else 0
        if step == "enter":
            inner = rules.enter(node, place)
            if inner is None:
                continue
            if tag == "input":
                if inner.shown and node.attributes.get("type", "").lower() not in VALUELESS:
                    page.write(f" {node.attributes.get('value', '')} ")
                continue
            if tag == "br":
                page.end_line(min(2, page.breaks + 1))
                continue
            if breaks:
                page.end_line(1 if tag in ("ul", "ol") and numbers else breaks)
            if tag == "table":
                tables.append(Table())
            elif tag == "tr" and tables:
                tables[-1].rows.append([])
            elif tag in ("ul", "ol", "menu"):
                start = node.attributes.get("start", "1")
                numbers.append(int(start) if tag == "ol" and re.fullmatch(r"\d{1,9}", start, re.ASCII) else 1 if tag == "ol" else None)
            if tag == "li" or tag in ("td", "th") and tables:
                pages.append(Page())
            stack.append(("leave", node, place))
            stack += [("enter", child, inner) for child in reversed(node.children)]
            continue
        if tag == "li":
            text = pages.pop().text().strip("\n")
            marker = "- "
            if numbers and numbers[-1] is not None:
                marker, numbers[-1] = f"{numbers[-1]}. ", numbers[-1] + 1
            if text:
                pages[-1].literal(marker + text.replace("\n", "\n" + " " * len(marker)))
        elif tag in ("td", "th") and tables:
            tables[-1].add(pages.pop().text().strip("\n"), node.attributes)
        elif tag == "table":
            if text := aligned(tables.pop().rows):
                pages[-1].literal(text)
        elif tag in ("ul", "ol", "menu"):
            numbers.pop()
            breaks = 1 if numbers else breaks
        if breaks:
            pages[-1].end_line(breaks)
    return pages[0].text().strip("\n")


def extract_text(pages: DataFrame) -> DataFrame:
    """The rows of `pages` with `text`, the rendered `html`. Null pages give null, empty ones an empty text.

    Rows may repeat. An own column named text is replaced.
    """
    pages = pages.drop("text")
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in pages.schema.fields)

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "html"):
            texts = [None if html is None else render(html) for html in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])

    return pages.mapInArrow(rendered, fields + "text string")
