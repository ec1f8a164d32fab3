"""Visible text of HTML pages, laid out: blocks, lists and aligned tables keep their shape."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from rowgate.llm.columns import str_texts

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their end tag.
RAW = set("script style textarea title noscript iframe noembed noframes xmp".split())
UNSEEN = set("head script style title noscript template iframe noembed noframes datalist object annotation annotation-xml".split())
#: Parts of an SVG drawing that are not drawn where they stand.
UNDRAWN = set("defs desc metadata symbol clippath mask marker pattern".split())
#: Blocks, with the line breaks around them: 2 leaves an empty line.
BLOCKS = dict.fromkeys("address article aside body center dd details dialog div dt fieldset figcaption figure footer form header hgroup html legend li main nav option search section summary tr optgroup".split(), 1)
BLOCKS |= dict.fromkeys("blockquote dl h1 h2 h3 h4 h5 h6 hr menu ol p pre table ul".split(), 2)
#: What a start tag ends first: the open elements that it implies to be over, and the
#: elements beyond which it does not reach.
_CELLS, _ROWS = {"td", "th"}, {"thead", "tbody", "tfoot", "caption", "colgroup"}
_OPTIONS = {"option"}
IMPLIED = {"li": ({"li"}, {"ul", "ol", "menu"}), "option": (_OPTIONS, {"select"}), "optgroup": (_OPTIONS | {"optgroup"}, {"select"})}
IMPLIED |= dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"}))
IMPLIED |= dict.fromkeys(_CELLS, (_CELLS | {"caption"}, {"table"}))
IMPLIED["tr"] = (_CELLS | {"tr", "caption", "colgroup"}, {"table"})
IMPLIED |= dict.fromkeys(_ROWS, (_CELLS | _ROWS | {"tr"}, {"table"}))
_HEAD = set("base link meta noscript script style template title head html".split())
#: Quotes count only where a value begins; elsewhere they are characters like any other.
_ATTRIBUTE = re.compile(r"""[\s/]*([^\s/>][^\s/>=]*)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)
_NAME, _GAPS = re.compile(r"/?[a-zA-Z][^\s/>]*"), re.compile(r"[ \t\n\r\f]+")
#: Elements whose text keeps its spaces and line breaks.
KEPT = {"pre", "textarea"}
#: Elements that may be open at once, as in browsers; deeper ones only give their text.
DEPTH = 512
#: Table columns wider than this are not padded, so one long cell cannot swell a table.
PADDED = 60


class Element:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str]) -> None:
        self.tag, self.attributes, self.children = tag, attributes, []

    def hidden(self) -> bool:
        own = self.attributes
        return self.tag in UNSEEN or "hidden" in own or bool(_HIDDEN.search(own.get("style", "")))

    def shown(self) -> list:
        """The children, without the second copy of a formula that KaTeX wrote twice: its
        drawn copy, whose parts are not in reading order."""
        kinds = [c.attributes.get("class") if isinstance(c, Element) else None for c in self.children] if self.attributes.get("class") == "katex" else []
        return [c for c, kind in zip(self.children, kinds) if kind != "katex-html"] if "katex-mathml" in kinds else self.children


def _tag_rest(page: str, at: int) -> tuple[dict[str, str], int]:
    """The attributes of a tag whose name ended before ``at``, and where the tag ends."""
    attributes = {}
    while found := _ATTRIBUTE.match(page, at):
        name, value = found.groups("")
        attributes[name.lower()] = unescape(value.strip("\"'"))
        at = found.end()
    end = page.find(">", at)
    return attributes, end if end >= 0 else len(page)


def _span(value: str, most: int) -> int:
    """A cell's rows or columns; browsers bound them, too."""
    return max(1, min(int(value), most)) if value.isdecimal() and value.isascii() and len(value) < 9 else 1


def _within(opened: list[Element], *tags: str) -> bool:
    return any(e.tag in tags for e in opened)


def parse(page: str) -> Element:
    """The page's element tree. Start tags end what they imply to be over; end tags without
    a start are dropped; whatever is open at the end of the page ends there."""
    root = Element("html", {})
    opened, at = [root], 0
    held: Counter = Counter()  # open elements by tag

    def close(tags: set[str], beyond: set[str], once: bool = False) -> None:
        if not any(held[t] for t in tags):
            return
        for depth in range(len(opened) - 1, 0, -1):
            if opened[depth].tag in tags:
                held.subtract(e.tag for e in opened[depth:])
                del opened[depth:]
                tags = set() if once else tags - {"p"}
            elif opened[depth].tag in beyond:
                return

    while (start := page.find("<", at)) >= 0:
        if start > at:
            opened[-1].children.append(unescape(page[at:start]))
        name = _NAME.match(page, start + 1)
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(page)
        elif page.startswith(("<!", "<?"), start):
            end = page.find(">", start)
            at = end + 1 if end >= 0 else len(page)
        elif not name:
            opened[-1].children.append("<")
            at = start + 1
        else:
            (attributes, end), tag = _tag_rest(page, name.end()), name[0].lower()
            at = end + 1
            if tag[0] == "/":
                tag = tag[1:]
                close({tag}, set() if tag == "table" else {"table"} if tag in IMPLIED else _CELLS | {"table"}, once=True)
                continue
            if tag not in _HEAD:
                close({"head"}, set())
            if tag in IMPLIED:
                close(*IMPLIED[tag])
            elif tag in BLOCKS:
                close({"p"}, _CELLS | {"table", "button"})
            if tag in ("html", "body") and len(opened) == 1 and tag == "html":
                root.attributes |= attributes
                continue
            element = Element(tag, attributes)
            opened[-1].children.append(element)
            if tag in RAW:
                over = re.compile(f"</{tag}", re.I).search(page, at)
                stop = over.start() if over else len(page)
                if tag == "textarea":
                    element.children.append(unescape(page[at:stop]))
                at = _tag_rest(page, stop)[1] + 1
            elif tag not in VOID and not (page[end - 1] == "/" and (held["svg"] or held["math"])) and len(opened) < DEPTH:
                opened.append(element)
                held[tag] += 1
    if at < len(page):
        opened[-1].children.append(unescape(page[at:]))
    return root


class Flow:
    """Text laid out in lines: spaces collapse, blocks start new lines."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line, self.gap, self.indent, self.marker = [], 0, "", ""
        self.spaced, self.kept, self.blank = True, False, 0

    def text(self, text: str) -> None:
        text = _GAPS.sub(" ", text)
        if self.spaced and text.startswith(" "):
            text = text[1:]
        if text:
            self.line.append(text)
            self.spaced = text.endswith(" ")

    def keep(self, text: str) -> None:
        """Add text that keeps its spaces and line breaks; empty lines at its ends are left out."""
        for k, part in enumerate(text.split("\n")):
            if k and self.line:
                self._add("".join(self.line))
                self.line, self.kept = [], True
            elif k:
                self.blank += self.kept
            if part:
                self.line.append(part)
                self.spaced = False

    def _add(self, line: str) -> None:
        if self.lines and self.gap > 1:
            self.lines.append("")
        self.lines += [""] * self.blank
        self.lines.append((self.marker or self.indent) + line)
        self.gap, self.marker, self.blank = 1, "", 0

    def end_line(self, gap: int = 1) -> None:
        """End a begun line; the next one follows ``gap`` breaks on, or more if asked before."""
        line = "".join(self.line).rstrip(" ")
        if line:
            self._add(line)
        self.gap = max(self.gap, gap)
        self.line, self.spaced, self.kept, self.blank = [], True, False, 0

    def whole(self, lines: list[str]) -> None:
        """Lines that keep their spaces."""
        self.end_line()
        if lines and self.lines and self.gap > 1:
            self.lines.append("")
        self.lines += [(self.marker or self.indent) + line for line in lines]
        self.gap, self.marker = 1, ""


class Table:
    """Rows of cells; a cell that spans rows keeps its columns free in the next ones."""

    def __init__(self) -> None:
        self.rows: list[list[str]] = []
        self.taken: dict[int, int] = {}  # the last row that a cell above fills, by column

    def add(self, text: str, rows: int, columns: int) -> None:
        if not self.rows:
            self.rows.append([])
        row, at = self.rows[-1], len(self.rows) - 1
        while self.taken.get(len(row), -1) >= at:
            row.append("")
        if rows > 1:
            self.taken |= dict.fromkeys(range(len(row), len(row) + columns), at + rows - 1)
        row += [text, *[""] * (columns - 1)]


def table_lines(rows: list[list[str]]) -> list[str]:
    """Rows of cells with aligned columns; a cell of several lines takes several lines."""
    split = [[cell.split("\n") for cell in row] for row in rows]
    widths = [0] * max(map(len, rows), default=0)
    for row in split:
        for k, cell in enumerate(row):
            widths[k] = max(widths[k], *map(len, cell))
    widths = [w if w <= PADDED else 0 for w in widths]
    lines = []
    for row in split:
        for n in range(max(map(len, row), default=0)):
            cells = [(cell[n] if n < len(cell) else "").ljust(widths[k]) for k, cell in enumerate(row)]
            lines.append("  ".join(cells).rstrip())
    return lines


def render(root: Element) -> str:
    """All visible text of an element tree."""
    flows, tables, lists = [Flow()], [], []
    walk: list = [iter([root])]
    opened: list[Element] = []
    kept = 0  # open elements that keep spaces
    while walk:
        child = next(walk[-1], None)
        flow = flows[-1]
        if child is None:
            walk.pop()
            if opened:
                kept -= opened[-1].tag in KEPT
                _leave(opened.pop(), flows, tables, lists)
        elif isinstance(child, str):
            if kept:
                flow.keep(child)
            else:
                flow.text(child)
        elif child.tag == "br":
            if not flow.line:
                flow.gap = min(flow.gap + 1, 2)
            flow.end_line()
        elif child.tag in ("img", "input"):
            if not child.hidden() and child.attributes.get("type") != "hidden":
                flow.text(child.attributes.get("alt") or (child.attributes.get("value") or "" if child.tag == "input" else ""))
        elif not child.hidden() and not (child.tag in UNDRAWN and _within(opened, "svg")):
            if child.tag == "text" and _within(opened, "svg"):
                flow.text(" ")  # labels stand apart
            if child.tag in BLOCKS:
                flow.end_line(1 if lists and child.tag in ("ul", "ol", "menu") else BLOCKS[child.tag])
            if child.tag in ("ul", "ol", "menu"):
                lists.append([child.tag == "ol", 0, flow.indent])
            elif child.tag == "li" and lists:
                lists[-1][1] += 1
                mark = f"{lists[-1][1]}. " if lists[-1][0] else "- "
                flow.marker, flow.indent = lists[-1][2] + mark, lists[-1][2] + " " * len(mark)
            elif child.tag == "table":
                tables.append(Table())
            elif child.tag == "tr" and tables:
                tables[-1].rows.append([])
            elif child.tag in _CELLS and tables:
                flows.append(Flow())
            kept += child.tag in KEPT
            opened.append(child)
            walk.append(iter(child.shown()))
    flows[0].end_line()
    return "\n".join(flows[0].lines)


def _leave(element: Element, flows: list[Flow], tables: list, lists: list) -> None:
    tag, flow = element.tag, flows[-1]
    if tag in BLOCKS:
        flow.end_line(1 if len(lists) > 1 and tag in ("ul", "ol", "menu") else BLOCKS[tag])
    if tag in ("ul", "ol", "menu"):
        flow.indent = lists.pop()[2]
    elif tag == "li" and lists:
        flow.marker, flow.indent = "", lists[-1][2]
    elif tag in _CELLS and tables:
        flow.end_line()
        rows, columns = (element.attributes.get(f"{side}span", "1") for side in ("row", "col"))
        tables[-1].add("\n".join(flows.pop().lines), _span(rows, 65_534), _span(columns, 1000))
    elif tag == "table":
        rows = [row for row in tables.pop().rows if any(row)]
        if rows:
            flow.whole(table_lines(rows))
        flow.gap = 2


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text): the visible text of every page of columns page_id, url, html.

    Scripts, styles, the head and hidden elements are left out; all other text is kept, menus,
    footers, formulas and labels of drawings included. NULL and empty pages, and pages without visible text, give ''.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([render(parse(p)) for p in str_texts(batch.column(2))], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(read, "page_id long, url string, text string")
