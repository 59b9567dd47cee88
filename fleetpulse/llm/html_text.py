"""Render HTML to the text a reader sees: blocks, lists and tables laid out, hidden parts left out.

One pass builds the tree as a stack of open elements, adding the tags that HTML lets
authors leave out. A block element gathers its lines and hands them to its parent when it
closes, so deeply nested pages need no recursion. Every step forward takes time for what it
reads only, so broken or hostile pages take no longer than others of their size.
"""

from __future__ import annotations

import html
import re
import sys
from bisect import bisect_right
from collections import defaultdict, deque
from collections.abc import Iterable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# A quote opens a value only after "=". A tag that never ends takes the rest of the page, as in a browser.
VALUE = r"\"[^\"]*+\"|'[^']*+'|[^\s>]*+"
ATTRIBUTE = re.compile(rf"([^\s/>][^\s/>=]*+)(?:\s*+=\s*+({VALUE}))?+")
TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|{ATTRIBUTE.pattern})*+)(?:>|\Z)|<|[^<]+", re.S)
BLANKS = re.compile(r"[ \t\n\f\r]+")
HIDING = re.compile(r"(?:^|[;\s])(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = frozenset("script style title template noscript head iframe noembed noframes datalist object "
                   "audio video canvas svg".split())
IN_HEAD = frozenset("title style script meta link base noscript template".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl menu table blockquote pre figure hr fieldset".split())
BLOCKS = SPACED | frozenset(
    "html body div article section nav header footer main aside address form li dt dd tr td th thead tbody "
    "tfoot caption center details summary dialog figcaption hgroup legend search option optgroup".split())
CELLS = frozenset(["td", "th"])
ROW_GROUPS = frozenset(["thead", "tbody", "tfoot"])
TABLE_PARTS = ROW_GROUPS | {"table", "tr"}
LISTS = frozenset(["ul", "ol", "menu"])
# A start tag closes the open elements on the left, up to an element on the right.
IMPLIED_ENDS = {
    "li": (frozenset(["li"]), LISTS), "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])), "option": (frozenset(["option"]), frozenset(["select"])),
    "td": (CELLS, frozenset(["table"])), "th": (CELLS, frozenset(["table"])),
    "tr": (CELLS | {"tr", "caption"}, frozenset(["table"])),
    **{g: (CELLS | ROW_GROUPS | {"tr", "caption"}, frozenset(["table"])) for g in ROW_GROUPS},
}
PARAGRAPH_LIMITS = CELLS | {"table", "button", "caption", "body"}
INDENTED = frozenset("li dd blockquote table".split())
MOST_LEVELS = 20  # lists, quotes and tables nested deeper than this are laid out as plain lines
WIDEST_CELL = 100  # longer lines stick out of their column and do not widen it
WIDEST_TABLE = 250  # columns that would begin farther right are not aligned, so few letters never need many blanks


class Block:
    """Lines gathered so far, and the line being written."""

    __slots__ = ("tag", "lines", "inline", "gap", "rows", "item", "pre", "across", "down", "level")

    def __init__(self, tag: str, pre: bool = False, level: int = 0):
        self.level = level + (tag in INDENTED)
        self.tag = tag if self.level <= MOST_LEVELS else "div"
        self.pre, self.lines, self.inline, self.gap = pre, deque(), [], False
        self.rows: list[list[tuple[list[str], int, int]]] = []  # of a table: its rows' cells with the columns and rows they span
        self.item, self.across, self.down = 0, 1, 1

    def end_line(self, forced: bool = False) -> None:
        if self.inline or forced:
            text = "".join(self.inline)
            self.inline = []
            if self.pre:
                self.add(text.split("\n"), False)
            elif (text := BLANKS.sub(" ", text).strip(" ")) or forced:
                self.add([text], False)

    def add(self, lines: Iterable[str], spaced: bool) -> None:
        """Append lines, with one blank line between them and spaced neighbours."""
        lines = lines if isinstance(lines, deque) else deque(lines)
        if lines:
            if (self.gap or spaced) and self.lines and self.lines[-1]:
                self.lines.append("")
            if len(lines) > len(self.lines):  # move the shorter part
                lines.extendleft(reversed(self.lines))
                self.lines = lines
            else:
                self.lines.extend(lines)
            self.gap = spaced


def placed_cells(rows: list[list[tuple[list[str], int, int]]]) -> list[list[tuple[int, int, list[str]]]]:
    """Each row's cells with their first column and the one after their last, below cells that span rows."""
    held: dict[int, tuple[int, int]] = {}  # first column of a cell: the column after it, the row after it
    out = []
    for number, row in enumerate(rows):
        at, cells = 0, []
        for lines, across, down in row:
            while at in held and held[at][1] > number:
                at = held[at][0]
            cells.append((at, at + across, lines))
            held[at] = (at + across, number + down)
            at += across
        out.append(cells)
    return out


def table_lines(rows: list[list[tuple[list[str], int, int]]]) -> list[str]:
    """Cells as text columns, two spaces apart. A row looks the same however many others there are."""
    placed = placed_cells(rows)
    columns = sorted({start for row in placed for start, _, _ in row})
    width = dict.fromkeys(columns, 0)
    for row in placed:
        for start, end, lines in row:
            if bisect_right(columns, end - 1) == bisect_right(columns, start):
                width[start] = max(width[start], max((len(line) for line in lines if len(line) <= WIDEST_CELL), default=0))
    left, room = {}, 0
    for column in columns:
        left[column] = room if room <= WIDEST_TABLE else 0
        room += width[column] + 2
    out = []
    for row in placed:
        for i in range(max((len(lines) for _, _, lines in row), default=0)):
            line = ""
            for start, _, lines in row:
                if i < len(lines) and lines[i]:
                    line = (line + "  " if line else "").ljust(left[start]) + lines[i]
            out.append(line.rstrip())
    return out


def hand_over(child: Block, parent: Block) -> None:
    """Lay out a closed block inside its parent."""
    child.end_line()
    lines = child.lines
    while lines and not lines[-1]:
        lines.pop()
    tag = child.tag
    if tag in CELLS and parent.tag in ("tr", "table"):
        if parent.tag == "table" and not parent.rows:
            parent.rows.append([])
        parent.rows[-1].append((list(lines), child.across, child.down))
        return
    if tag == "tr" and parent.tag == "table":
        parent.rows.extend(child.rows)
        child.rows = []
    elif child.rows:
        lines.extend(table_lines(child.rows))
    parent.end_line()
    if tag == "li" and lines:
        parent.item += 1
        mark = f"{parent.item}. " if parent.tag == "ol" else "- "
        lines = [(" " * len(mark) if i else mark) + line if line else "" for i, line in enumerate(lines)]
    elif tag in ("dd", "blockquote"):
        lines = ["  " + line if line else "" for line in lines]
    parent.add(lines, tag in SPACED and not (tag in LISTS and parent.tag == "li"))


def attributes(tag: str) -> dict[str, str]:
    """A tag's attributes; of a repeated one the first counts."""
    found: dict[str, str] = {}
    for name, value in ATTRIBUTE.findall(tag):
        found.setdefault(name.lower(), html.unescape(value[1:-1] if value[:1] in ("'", '"') and value[-1:] == value[0] else value))
    return found


def is_hidden(tag: str) -> bool:
    if not tag or not any(word in tag.lower() for word in ("hidden", "none", "collapse")):
        return False
    given = attributes(tag)
    return "hidden" in given or bool(HIDING.search(given.get("style", "")))


def span(value: str | None, most: int) -> int:
    """How many columns or rows a cell covers; nonsense counts as one."""
    digits = re.match(r"\s*(\d{1,9})", value or "", re.A)
    return min(max(1, int(digits[1])), most) if digits else 1


def render(page: str) -> str:
    """The visible text of one page."""
    root = Block("body")
    stack: list[tuple[str, bool, Block]] = [("body", False, root)]  # tag, hidden, block that takes the text
    places: dict[str, list[int]] = defaultdict(list)  # where in the stack each tag is open

    def innermost(tags: Iterable[str]) -> int:
        return max((places[tag][-1] for tag in tags if places[tag]), default=0)

    def close(depth: int) -> None:
        while len(stack) > depth:
            tag, hidden, block = stack.pop()
            places[tag].pop()
            if block is not stack[-1][2] and not hidden:
                hand_over(block, stack[-1][2])

    def close_nearest(tags: frozenset[str], limits: frozenset[str]) -> None:
        """Close the outermost of these elements that is inside the innermost limit."""
        limit = innermost(limits)
        inside = [places[tag][bisect_right(places[tag], limit)] for tag in tags if places[tag] and places[tag][-1] > limit]
        if inside:
            close(min(inside))

    at, size = 0, len(page)
    while at < size:
        token = TOKEN.match(page, at)
        at = token.end()
        name = token[2]
        if name is None:
            text = token[0]
            if text[0] == "<" and len(text) > 1:
                continue  # comment, doctype or processing instruction
            if stack[-1][0] == "head" and not text.isspace():
                close(len(stack) - 1)
            _, hidden, block = stack[-1]
            if not hidden:
                block.inline.append(html.unescape(text) if "&" in text else text)
            continue
        name = name.lower()
        if token[1]:
            # An end tag inside a cell closes nothing outside it, unless it ends a part of the table.
            if places[name] and (places[name][-1] >= innermost(CELLS) or name in TABLE_PARTS):
                close(places[name][-1])
            continue
        if name in ("html", "body"):
            close_nearest(frozenset(["head"]), frozenset())
            stack[-1] = (stack[-1][0], stack[-1][1] or is_hidden(token[3]), stack[-1][2])
            continue
        if stack[-1][0] == "head" and name not in IN_HEAD:
            close(len(stack) - 1)
        if name in IMPLIED_ENDS:
            close_nearest(*IMPLIED_ENDS[name])
        elif name in BLOCKS:
            close_nearest(frozenset(["p"]), PARAGRAPH_LIMITS)
        _, hidden, block = stack[-1]
        if name in VOID:
            if name == "br" and not hidden:
                block.inline.append("\n") if block.pre else block.end_line(True)
            elif name == "hr" and not hidden:
                block.end_line()
                block.gap = True
            continue
        hidden = hidden or name in UNSEEN or is_hidden(token[3])
        if name in RAW:
            end = re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.I).search(page, at)
            text = page[at:end.start() if end else size]
            at = end.end() if end else size
            if not hidden:
                block.inline.append(html.unescape(text))
            continue
        if name in BLOCKS and not hidden:
            block = Block(name, block.pre or name == "pre", block.level)
            if name == "tr":
                block.rows.append([])
            elif name in CELLS and "span" in token[3].lower():
                given = attributes(token[3])
                block.across, block.down = span(given.get("colspan"), 1000), span(given.get("rowspan"), 65534)
            elif name in ROW_GROUPS and stack[-1][2].tag == "table":
                block = stack[-1][2]
        places[name].append(len(stack))
        stack.append((name, hidden, block))
    close(1)
    root.end_line()
    return "\n".join(root.lines).strip("\n")


@pandas_udf(StringType())
def _rendered(pages: pd.Series) -> pd.Series:
    return pages.map(render, na_action="ignore")


def visible_text(page: Column) -> Column:
    """The text that a reader of an HTML page sees.

    Paragraphs, headings, lists and tables are set apart by a blank line, other blocks by a
    line break. List items get a mark or number, nested lists an indent, and table cells
    are padded to columns. Scripts, styles, titles, comments and elements hidden by
    attribute or inline style are left out. Null gives null, an empty page an empty text;
    text without tags is returned with its white space collapsed. Broken mark-up is
    closed where HTML says it ends.
    """
    return _rendered(page)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
