"""Visible text of web pages, laid out as a text browser would.

A tree builder reads the markup, closing the elements whose end tags may be left out.
Everything that a reader of the page would see is written: blocks on lines of their own,
paragraphs apart, list items with their marks, and table cells in aligned columns.
Scripts, styles, the head and hidden elements are not.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimelens.llm.texts import text_function

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/><]*)((?:"[^"]*"|'[^']*'|[^'"<>])*+)>?"""
                    r"""|[^<]+|<""", re.DOTALL)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not markup; what they hold is never shown.
_RAW = frozenset("script style template noscript iframe object".split())
_UNSEEN = frozenset("head title datalist".split()) | _RAW
#: Drawings and formulas: within them a tag that ends in a slash has no content, and these elements are not shown.
_FOREIGN = frozenset(("svg", "math"))
_UNDRAWN = frozenset("defs desc metadata symbol annotation annotation-xml".split())
#: Parts of a formula that stand apart from the next one.
_SYMBOLS = frozenset("mi mn mo ms mtext".split())
_APART = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
_BLOCK = _APART | frozenset("html body div section article aside header footer nav main address fieldset form hr "
                            "details summary figcaption li dt dd tr caption legend".split())
#: An opening tag closes the nearest open element of the first set, unless one of the second stands between.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}), "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
    "option": ({"option"}, {"select"}), "body": ({"head"}, set()),
} | {tag: ({"p"}, {"table", "td", "th", "button"}) for tag in _BLOCK - {"li", "dt", "dd", "tr", "html", "body"}}
_CELLS = frozenset("td th caption".split())
_TABLE_PARTS = frozenset("thead tbody tfoot tr".split()) | _CELLS
#: An end tag closes nothing beyond the nearest open element of these; most tags have the last set.
_HOLDS = {"table": frozenset(), "li": frozenset(("ul", "ol", "table")) | _CELLS} | dict.fromkeys(
    _TABLE_PARTS, frozenset(("table",)))
_HELD = frozenset(("table",)) | _CELLS
_ATTRIBUTE = re.compile(r"""([^\s=/"'][^\s=/]*)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']\S*))?""")
_MAY_HIDE = re.compile("hidden|none", re.IGNORECASE)
_UNSHOWN = re.compile(r"(?:^|[;\s])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE)
#: A slash at the end that belongs to no unquoted value.
_SELF_CLOSED = re.compile(r"""(?<!\S)/$|["']/$|^[^=]*/$|["'\s][^\s="']+/$""")
_SPAN = re.compile(r"""(?<![\w-])(col|row)span\s*=\s*["']?\s*(\d+)""", re.IGNORECASE)
#: The widest and the deepest cell that HTML knows.
_MOST_COLUMNS, _MOST_ROWS = 1000, 65534
#: A column is padded to this width at most; longer cells push the rest of their line.
_WIDEST = 40


def _hides(attributes: str) -> bool:
    """Whether an element with these attributes is not shown."""
    if not _MAY_HIDE.search(attributes):
        return False
    return any(name.lower() == "hidden" or name.lower() == "style" and _UNSHOWN.search(unescape(value.strip("\"'")))
               for name, value in _ATTRIBUTE.findall(attributes))


def _spans(attributes: str) -> tuple[int, int]:
    """How many columns and rows a cell covers; a row span of 0 reaches the end of the table."""
    found = {side.lower(): int(size[:9]) for side, size in reversed(_SPAN.findall(attributes))}
    return min(found.get("col", 1) or 1, _MOST_COLUMNS), min(found.get("row", 1) or _MOST_ROWS, _MOST_ROWS)


class _Open:
    """The open elements, with the places of each tag among them."""

    def __init__(self):
        self.tags: list[str] = []
        self.places: dict[str, list[int]] = {}

    def __len__(self) -> int:
        return len(self.tags)

    def push(self, tag: str) -> None:
        self.places.setdefault(tag, []).append(len(self.tags))
        self.tags.append(tag)

    def nearest(self, tags: Iterable[str]) -> int:
        """Place of the innermost open element with one of these tags, or -1."""
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=-1)

    def closed(self, place: int) -> Iterator[tuple[str, str, str]]:
        """Close every element from the innermost one out to this place."""
        while len(self.tags) > place:
            tag = self.tags.pop()
            self.places[tag].pop()
            yield "close", tag, ""


def events(html: str) -> Iterator[tuple[str, str, str]]:
    """The page's tree as ("open", tag, attributes), ("close", tag, "") and ("text", text, "") in order."""
    stack = _Open()
    foreign = at = 0  # foreign: the size of the stack at the outermost open drawing or formula
    while at < len(html):
        if len(stack) < foreign:
            foreign = 0
        m = _TOKEN.match(html, at)
        at = m.end()
        tag = m[2].lower() if m[2] else ""
        if not tag:
            if m[0][:2] not in ("<!", "<?"):
                yield "text", m[0], ""
        elif m[1]:
            place = stack.nearest((tag,))
            if place >= 0 and place >= stack.nearest(_HOLDS.get(tag, _HELD)):
                yield from stack.closed(place)
        else:
            ended, walls = _CLOSES.get(tag, ((), ()))
            place = stack.nearest(ended)
            if place >= 0 and place > stack.nearest(walls):
                yield from stack.closed(place)
            yield "open", tag, m[3]
            if tag in _VOID or (foreign or tag in _FOREIGN) and _SELF_CLOSED.search(m[3]):
                yield "close", tag, ""
            elif tag == "textarea":
                end = re.compile("</textarea", re.IGNORECASE).search(html, at)
                start, at = at, end.start() if end else len(html)
                yield "text", html[start:at], ""
                stack.push(tag)
            elif tag in _RAW:
                end = re.compile(f"</{tag}", re.IGNORECASE).search(html, at)
                at = end.start() if end else len(html)
                stack.push(tag)
            else:
                stack.push(tag)
                if tag in _FOREIGN:
                    foreign = foreign or len(stack)
    yield from stack.closed(0)


class _Lines:
    """Text under way: white space is joined, and blocks ask for line breaks before what comes next."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks = 0
        self.space = False

    def text(self, text: str, kept: bool = False) -> None:
        if not kept:
            words = text.split()
            if not words:
                self.space |= bool(text)
                return
            self.space |= text[0].isspace()
            ends, text = text[-1].isspace(), " ".join(words)
        if self.parts and self.breaks:
            self.parts.append("\n" * self.breaks)
        elif self.parts and self.space and not self.parts[-1].endswith("\n"):
            self.parts.append(" ")
        self.parts.append(text)
        self.breaks, self.space = 0, not kept and ends

    def done(self) -> str:
        return "".join(self.parts).strip("\n")


def _table(rows: list[list[tuple[str, int, int]]]) -> str:
    """Rows of cells, each with the columns and rows it covers, as text with aligned columns.

    A cell may have several lines. Columns without any text take no room.
    """
    taken: dict[int, int] = {}  # columns covered from above, and the first row where they are free again
    widths: dict[int, int] = {}
    placed: list[list[tuple[int, list[str]]]] = []
    for at, row in enumerate(rows):
        column = 0
        placed.append([])
        for text, columns, deep in row:
            while taken.get(column, 0) > at:
                column += 1
            if text:
                lines = text.split("\n")
                placed[-1].append((column, lines))
                widths[column] = max(widths.get(column, 0), *(min(_WIDEST, len(line)) for line in lines))
            if deep > 1:
                taken.update(dict.fromkeys(range(column, column + columns), at + deep))
            column += columns
    start, begins = 0, {}
    for column in sorted(widths):
        begins[column] = start
        start += widths[column] + 2
    out = []
    for cells in placed:
        for i in range(max((len(lines) for _, lines in cells), default=0)):
            line = ""
            for column, lines in cells:
                if i < len(lines) and lines[i]:
                    line = (line and line + "  ").ljust(begins[column]) + lines[i]
            out.append(line.rstrip())
    return "\n".join(line for line in out if line)


def rendered(html: str) -> str:
    """All visible text of a page."""
    out, hidden, pre, foreign = [_Lines()], 0, 0, 0
    tables: list[list[list[tuple[str, int, int]]]] = []
    lists: list[int] = []  # the next number of each open list, 0 for one without numbers
    cells: list[tuple[int, int]] = []  # how many columns and rows each open cell covers
    covers: list[str] = []  # open elements from a hidden one on
    for kind, tag, rest in events(html):
        if kind == "text":
            if not hidden:
                out[-1].text(unescape(tag), kept=pre > 0)
            continue
        if hidden or kind == "open" and (
                tag in _UNSEEN or foreign and tag in _UNDRAWN or rest and _hides(rest)):
            if kind == "open":
                covers.append(tag)
            else:
                covers.pop()
            hidden = len(covers)
            continue
        opens, lines = kind == "open", out[-1]
        if tag == "br" and opens:
            lines.breaks += 1
        elif tag in ("td", "th") and tables:
            if opens:
                cells.append(_spans(rest))
                out.append(_Lines())
            elif cells and len(out) > 1:
                tables[-1] = tables[-1] or [[]]
                tables[-1][-1].append((out.pop().done(), *cells.pop()))
            continue
        elif tag == "tr" and tables:
            if opens:
                tables[-1].append([])
            continue
        elif tag == "textarea" or foreign and tag == "text":
            lines.breaks = max(lines.breaks, 1)
        elif tag in _FOREIGN:
            foreign += 1 if opens else -1
        elif foreign and tag in _SYMBOLS:
            lines.space = True
        elif tag in _BLOCK:
            # A list within a list stands close to its item.
            inner = tag in ("ul", "ol") and len(lists) > (not opens)
            lines.breaks = max(lines.breaks, 2 if tag in _APART and not inner else 1)
        if tag == "table":
            if opens:
                tables.append([])
            elif text := _table(tables.pop()):
                lines.text(text, kept=True)
                lines.breaks = 2
        elif tag in ("ul", "ol"):
            if opens:
                lists.append(int(tag == "ol"))
            else:
                lists.pop()
        elif tag == "li" and opens:
            mark = "-"
            if lists and lists[-1]:
                mark, lists[-1] = f"{lists[-1]}.", lists[-1] + 1
            lines.text("  " * min(20, max(0, len(lists) - 1)) + mark, kept=True)
            lines.space = True
        elif tag in ("pre", "textarea"):
            pre += 1 if opens else -1
    return out[0].done()


def visible_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per input row: page_id and the page's visible text.

    A null page counts as an empty one. Repeated rows stay repeated. Other columns
    are not read.
    """
    render = text_function(lambda batch: [rendered(h) for h in batch], "string")
    return pages.select(F.col(id_col).alias("page_id"), render(F.col(html_col)).alias("text"))
