"""The visible text of web pages, laid out as a browser would show it.

A page is read into a tree in which left-out end tags are implied, as browsers
do.  Elements that are never shown are skipped, and so is what attributes or simple
rules of the page's style sheets hide.
Blocks start new lines, paragraphs and headings stand apart, list items keep
their marks and nesting, and the cells of a table are aligned in columns.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate, pairwise

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
NEVER_SHOWN = frozenset("head script style template noscript title iframe object audio video canvas datalist defs desc metadata symbol".split())
RAW = frozenset("script style textarea title iframe noscript".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())
BLOCKS = SPACED | frozenset(
    "address article aside body caption dd details dialog div dt fieldset figcaption footer form header hgroup html "
    "legend li main menu nav section summary option text tr td th thead tbody tfoot".split()
)
INDENTED = frozenset(["li", "dd", "blockquote"])
#: Open elements that a start tag ends, and the elements that shield those outside them.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "body": ({"head"}, {"html"}),
}
_ENDS_PARAGRAPH = BLOCKS - {"html", "body", "tr", "td", "th", "thead", "tbody", "tfoot", "option", "caption"} | {"hr"}
_SHIELDS_PARAGRAPH = {"td", "th", "table", "li", "div", "section", "article", "blockquote", "button", "caption"}

_TAG = re.compile(r"<(/?)([A-Za-z][^\s/>]*+)")
#: The rest of a tag; only a value, after an equals sign, can quote its end mark.
_REST = re.compile(r"""((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
_MAY_HIDE = re.compile(r"hidden|style", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?""")
_STYLE_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_SIMPLE_SELECTOR = re.compile(r"(?=[^*])([A-Za-z][\w-]*)?([.#][\w-]+)?")
_LONG_REFERENCE = re.compile(r"&#[xX]?[0-9a-fA-F]{50,};?")
_SPACE = re.compile(r"[ \t\n\r\f]+")

#: Elements nested deeper than this stand beside each other instead, as in browsers.
DEEPEST = 512
#: Lists and quotes inside so many others are not indented further.
INDENTS = 20


@dataclass(slots=True)
class Element:
    name: str
    attributes: str = ""
    children: list = field(default_factory=list)


def _unescaped(text: str) -> str:
    """The text with its character references replaced; no character has a number of fifty digits."""
    return unescape(_LONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text


class OpenElements:
    """The elements around the current place, innermost last, with the depths of each name."""

    def __init__(self, root: Element):
        self.stack = [root]
        self.depths: dict[str, list[int]] = defaultdict(list)

    def push(self, element: Element) -> None:
        self.depths[element.name].append(len(self.stack))
        self.stack.append(element)

    def cut(self, depth: int) -> None:
        """End all elements from a depth on."""
        while len(self.stack) > depth:
            self.depths[self.stack.pop().name].pop()

    def deepest(self, names: Iterable[str]) -> int:
        return max((self.depths[name][-1] for name in names if self.depths.get(name)), default=0)

    def close(self, names: Iterable[str], shields: Iterable[str]) -> None:
        """End the open elements of these names that no shield stands around."""
        shield = self.deepest(shields)
        while (depth := self.deepest(names)) > shield:
            self.cut(depth)


def parse(page: str) -> Element:
    """The tree of a page; text is a string among the children.

    A tag that never ends is text.  After a quoted value that swallows the rest of
    the page, quotes no longer hide the end marks of tags.
    """
    root = Element("#page")
    around = OpenElements(root)
    at = seek = 0  # text not yet taken starts at the one, the next tag is sought from the other
    quotes = True
    while (start := page.find("<", seek)) >= 0:
        tag = rest = None
        if page.startswith(("<!", "<?"), start):
            mark = "-->" if page.startswith("<!--", start) else ">"
            stop = page.find(mark, start + len(mark) + 1)
            stop = len(page) if stop < 0 else stop + len(mark)
        elif tag := _TAG.match(page, start):
            rest = _REST.match(page, tag.end()) if quotes else None
            quotes = rest is not None
            stop = rest.end() if rest else page.find(">", tag.end()) + 1
            if not stop:
                break
        else:
            seek = start + 1
            continue
        if start > at:
            around.stack[-1].children.append(_unescaped(page[at:start]))
        at = seek = stop
        if not tag:
            continue
        name = tag[2].lower()
        if tag[1]:
            if depth := around.deepest([name]):
                around.cut(depth)
            continue
        if name in IMPLIED:
            around.close(*IMPLIED[name])
        if name in _ENDS_PARAGRAPH:
            around.close(["p"], _SHIELDS_PARAGRAPH)
        around.cut(DEEPEST)
        attributes = page[tag.end() : stop - 1]
        element = Element(name, attributes)
        around.stack[-1].children.append(element)
        if name in VOID or attributes.endswith("/") and name not in BLOCKS:
            continue
        around.push(element)
        if name in RAW:  # all text up to the element's own end tag, whatever it looks like
            end = re.compile(rf"</{name}[\s/>]", re.IGNORECASE).search(page, at)
            stop = end.start() if end else len(page)
            element.children.append(page[at:stop] if name == "style" else _unescaped(page[at:stop]))
            at = seek = stop
    if at < len(page):
        around.stack[-1].children.append(_unescaped(page[at:]))
    return root


def _attributes(written: str) -> dict[str, str]:
    values: dict[str, str] = {}
    for name, *value in _ATTRIBUTE.findall(written):
        values.setdefault(name.lower(), _unescaped("".join(value)))  # of repeated attributes the first counts
    return values


def _declared(style: str) -> dict[str, tuple[bool, str]]:
    """What a style says of display and visibility: whether it is important, and the value."""
    found: dict[str, tuple[bool, str]] = {}
    for declaration in _STYLE_COMMENT.sub(" ", style).lower().split(";"):
        name, _, value = declaration.partition(":")
        value, mark, _ = value.partition("!")
        name, important = name.strip(), bool(mark)
        if name in ("display", "visibility") and (important or not found.get(name, (False, ""))[0]):
            found[name] = (important, value.strip())
    return found


class StyleRules:
    """Rules of a page's style sheets for an element name, a class, an id, or a name with one of these.

    Other selectors and blocks for some media only are passed over: in doubt, text is shown.
    """

    def __init__(self, root: Element):
        #: For each selector and property: importance, rank of the selector, place in the page, value.
        self.rules: dict[str, dict[str, tuple[bool, int, int, str]]] = defaultdict(dict)
        work, place = [root], 0
        while work:
            element = work.pop()
            if element.name != "style":
                work += [c for c in reversed(element.children) if isinstance(c, Element)]
                continue
            for selectors, style in self._blocks("".join(element.children)):
                declared = _declared(style)
                for selector in selectors.split(",") if declared else ():
                    simple = _SIMPLE_SELECTOR.fullmatch(selector.strip())
                    if not simple:
                        continue
                    name, mark = (simple[1] or "").lower(), simple[2] or ""
                    rank = 2 * {"": 0, ".": 1, "#": 2}[mark[:1]] + bool(name)
                    known, place = self.rules[name + mark], place + 1
                    for key, (important, value) in declared.items():
                        known[key] = max(known.get(key, (False, 0, 0, "")), (important, rank, place, value))

    @staticmethod
    def _blocks(sheet: str) -> Iterator[tuple[str, str]]:
        depth, selectors = 0, ""
        parts = re.split(r"([{}])", _STYLE_COMMENT.sub(" ", sheet))
        for text, brace in zip(parts[::2], parts[1::2], strict=False):
            if brace == "{":
                if depth == 0:
                    selectors = text.rpartition(";")[2].strip()
                depth += 1
            else:
                if depth == 1 and not selectors.startswith("@"):
                    yield selectors, text
                depth = max(depth - 1, 0)

    def shows(self, element: Element, visible: bool) -> tuple[bool, bool]:
        """Whether an element is laid out at all, and whether its own text is visible; the latter is inherited."""
        if not self.rules and not _MAY_HIDE.search(element.attributes):
            return True, visible
        values = _attributes(element.attributes)
        found = {"display": (False, -1, 0, "none" if "hidden" in values else "")}
        marks = ["", *("." + c for c in values.get("class", "").split()), "#" + values.get("id", "")]
        for selector in (name + mark for mark in marks for name in ("", element.name)) if self.rules else ():
            for key, rule in self.rules.get(selector, {}).items():
                found[key] = max(found.get(key, rule), rule)
        for key, (important, value) in _declared(values.get("style", "")).items():
            found[key] = max(found.get(key, (False, 0, 0, "")), (important, 9, 0, value))
        visibility = found.get("visibility", (False, 0, 0, "inherit"))[3]
        if visibility in ("visible", "hidden", "collapse", "initial"):
            visible = visibility in ("visible", "initial")
        return found["display"][3] != "none", visible


@dataclass(slots=True)
class Cell:
    lines: list[str]
    columns: int = 1


class Box:
    """Lines of text collected for one block."""

    def __init__(self, element: Element, around: Box | None = None):
        self.element = element
        self.keep_space = bool(around and around.keep_space) or element.name in ("pre", "textarea")
        self.indents: int = (around.indents if around else 0) + (element.name in INDENTED)
        self.lines: list[str] = []
        self.inline: list[str] = []
        self.cells: list[Cell] = []
        self.rows: list[list[Cell]] = []
        self.gap = False
        self.items = 0

    def end_line(self) -> None:
        text, self.inline = "".join(self.inline), []
        new = text.strip("\n").split("\n") if self.keep_space and text.strip() else []
        if not self.keep_space:
            new = [line for part in text.split("\v") if (line := _SPACE.sub(" ", part).strip(" "))]
        self.add(new, False)

    def add(self, lines: list[str], spaced: bool) -> None:
        """Put a block's lines below; a spaced one has an empty line before and after."""
        if lines:
            if self.lines and (spaced or self.gap):
                self.lines.append("")
            self.lines += lines
            self.gap = spaced


def _columns(rows: list[list[Cell]]) -> list[list[tuple[int, int]]]:
    """The first column of each cell and the one after its last; columns in which no cell starts are left out."""
    starts = [[0, *accumulate(cell.columns for cell in row)] for row in rows]
    number = {start: i for i, start in enumerate(sorted({s for row in starts for s in row[:-1]}))}
    used = sorted(number)
    return [[(number[a], bisect_left(used, b)) for a, b in pairwise(row)] for row in starts]


def _table_lines(rows: list[list[Cell]]) -> list[str]:
    """The cells of a table in columns as wide as their widest cell.

    Where over nine tenths of that would be empty, as beside one very long cell,
    columns are not aligned: cells of one line follow each other in a line, and
    the cells of other rows stand one below the other.
    """
    places = _columns(rows)
    width = [0] * max((end for row in places for _, end in row), default=0)
    cells = [(cell, a, b) for row, place in zip(rows, places, strict=True) for cell, (a, b) in zip(row, place, strict=True)]
    for cell, a, b in sorted(cells, key=lambda c: c[2] - c[1]):
        missing = max(map(len, cell.lines), default=0) - sum(width[a:b]) - 2 * (b - a - 1)
        width[b - 1] += max(missing, 0)
    before = [0, *accumulate(w + 2 for w in width)]  # where each column starts
    heights = [max((len(cell.lines) for cell in row), default=0) for row in rows]
    space = sum(height * before[place[-1][0]] for height, place in zip(heights, places, strict=True))
    marks = sum(1 + len(line) - line.count(" ") for cell, *_ in cells for line in cell.lines)
    out = []
    for row, place, height in zip(rows, places, heights, strict=True):
        if space <= 9 * marks:
            for k in range(height):
                parts = [
                    (cell.lines[k] if k < len(cell.lines) else "").ljust(before[b] - before[a] - 2)
                    for cell, (a, b) in zip(row, place, strict=True)
                ]
                out.append("  ".join(parts).rstrip())
        elif height == 1:
            out.append("  ".join(line for cell in row for line in cell.lines))
        else:
            out += [line for cell in row for line in cell.lines]
    return out


def _columns_spanned(cell: Element) -> int:
    if "colspan" not in cell.attributes.lower():
        return 1
    written = re.match(r"\s*([0-9]{1,9})", _attributes(cell.attributes).get("colspan", ""))
    return min(max(int(written[1]), 1), 1000) if written else 1


def _open_row(boxes: list[Box]) -> Box | None:
    """The nearest open row of the innermost table, whatever lies between."""
    for box in reversed(boxes):
        if box.element.name == "tr":
            return box
        if box.element.name == "table":
            return None
    return None


def _finish(box: Box, around: list[Box]) -> None:
    """Hand a closed block's lines to the block around it, and a cell's to its row."""
    box.end_line()
    parent = around[-1]
    name, lines = box.element.name, box.lines
    if name in ("td", "th"):
        if row := _open_row(around):
            row.cells.append(Cell(lines, _columns_spanned(box.element)))
        else:
            parent.add(lines, False)
        return
    if name == "tr":
        if box.cells:
            parent.rows.append(box.cells)
        parent.add(lines, False)  # what stands in the row outside its cells
        return
    if name in ("thead", "tbody", "tfoot") and parent.element.name == "table":
        parent.rows += box.rows
        parent.add(lines, False)
        return
    if box.rows:
        box.add(_table_lines(box.rows), False)
    deep = box.indents > INDENTS
    if name == "li" and lines:
        parent.items += 1
        mark = f"{parent.items}. " if parent.element.name == "ol" else "- "
        indent = "" if deep else " " * len(mark)
        lines = [mark + lines[0], *(indent + line if line else "" for line in lines[1:])]
    elif name in INDENTED and not deep:
        lines = ["  " + line if line else "" for line in lines]
    nested = name in ("ul", "ol") and parent.element.name == "li"
    parent.add(lines, name in SPACED and not nested)


def visible_text(page: str | None) -> str:
    """All text that a page shows, by lines."""
    root = parse(page or "")
    rules = StyleRules(root)
    boxes = [Box(root)]
    work: list = [(root, iter(root.children), True)]
    while work:
        element, children, visible = work[-1]
        box = boxes[-1]
        for child in children:
            if isinstance(child, str):
                if visible:
                    box.inline.append(child)
            elif child.name == "br":
                box.inline.append("\n" if box.keep_space else "\v")
            elif child.name == "hr":
                box.end_line()
            elif child.name not in NEVER_SHOWN:
                laid_out, shown = rules.shows(child, visible)
                if not laid_out:
                    continue
                if child.name in BLOCKS:
                    box.end_line()
                    boxes.append(Box(child, box))
                work.append((child, iter(child.children), shown))
                break
        else:
            work.pop()
            if element.name in BLOCKS:
                _finish(boxes.pop(), boxes)
    boxes[0].end_line()
    if boxes[0].rows:
        boxes[0].add(_table_lines(boxes[0].rows), False)
    return "\n".join(boxes[0].lines)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The id, url and ``text`` of every page, one row for each row.

    A null or empty page has an empty text.  Time and memory grow with a page's
    length, however odd it is; repeated rows are each read, and other columns are left out.
    """

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield pd.Series([visible_text(page) for page in html], dtype=object)

    return pages.select(F.col(id_col), F.col(url_col), text(F.col(html_col)).alias("text"))
