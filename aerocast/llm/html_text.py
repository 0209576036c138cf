"""Visible text of HTML pages, laid out as blocks, lists and tables.

The tree is built with the tags that HTML lets authors leave out, hidden parts
are skipped, and tables are set in aligned columns.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from aerocast.llm.tables import read_text_table

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("head script style template noscript datalist iframe object svg canvas audio video select textarea title".split())
#: What may stand in a head; anything else ends it.
IN_HEAD = set("head base basefont bgsound link meta title noscript noframes style script template".split())
#: Blocks with an empty line around them, and those that only start a new line.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure article section".split())
BLOCKS = SPACED | set("html body div nav header footer main aside form fieldset address li dt dd tr caption hr figcaption details summary thead tbody tfoot td th".split())
#: A start tag closes an open element of these, unless one of the walls stands between.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "td", "th"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, set()),
}
_WALLS = {"table", "td", "th", "button", "caption"}
_NOT_SHOWN = re.compile(r"(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))", re.I)
_COMMENT = re.compile(r"/\*.*?(?:\*/|$)", re.S)
#: An at-rule: its name, its condition, and the rules in its block.
_AT_RULE = re.compile(r"@([\w-]++)([^{};]*+)(?:;|\{((?:[^{}]*+\{[^{}]*+\})*+)[^{}]*+\})")
_ON_SCREEN = re.compile(r"\s*(?:only\s+)?(?:all|screen)?\s*", re.I)
_RULE = re.compile(r"([^{}]+)\{([^{}]*)\}")
_SIMPLE = re.compile(r"(?:[a-z][a-z0-9]*|[.#][\w-]+)", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")


def screen_rules(css: str) -> list[tuple[str, str]]:
    """Selectors and declarations that always hold on a screen.

    Rules for other media, or for some window sizes only, don't count: text is better shown than lost.
    """

    def opened(rule: re.Match) -> str:
        name, condition, block = rule.groups()
        holds = name.lower() == "media" and any(_ON_SCREEN.fullmatch(c) for c in condition.split(","))
        return block or "" if holds else ""

    return _RULE.findall(_AT_RULE.sub(opened, _COMMENT.sub(" ", css)))


class Element:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag, self.attributes, self.children = tag, attributes, []


class TreeBuilder(HTMLParser):
    """Elements and texts of a page, and the simple selectors that its style sheets hide."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.open, self.hidden = [self.root], set()
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.open.pop()
        closes, walls = IMPLIED.get(tag, (set(), set()))
        if tag in BLOCKS and tag not in IMPLIED:
            closes, walls = {"p"}, _WALLS
        elif tag in ("li", "dt", "dd"):
            closes = closes | {"p"}
        self._close(closes, walls, every=True)
        element = Element(tag, {k: v or "" for k, v in attrs})
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)

    def _close(self, tags: set[str], walls: set[str], every: bool = False) -> None:
        cut = None
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in tags:
                cut = k
                if not every:
                    break
            elif self.open[k].tag in walls:
                break
        if cut:
            del self.open[cut:]

    def handle_endtag(self, tag: str) -> None:
        if tag in ("br", "p") and all(e.tag != tag for e in self.open):
            self.open[-1].children.append(Element(tag, {}))
        else:
            self._close({tag}, {"table"} if tag != "table" else set())

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "style":
            for selectors, rule in screen_rules(data):
                if _NOT_SHOWN.search(rule):
                    self.hidden |= {s.strip().lower() for s in selectors.split(",") if _SIMPLE.fullmatch(s.strip())}
        elif self.open[-1].tag == "head" and data.strip():
            self.open.pop()
        self.open[-1].children.append(data)

    def shows(self, e: Element) -> bool:
        a = e.attributes
        if e.tag in HIDDEN or "hidden" in a or _NOT_SHOWN.search(a.get("style", "")) or e.tag == "dialog" and "open" not in a:
            return False
        return not self.hidden or self.hidden.isdisjoint([e.tag, "#" + a.get("id", "").lower(), *("." + c.lower() for c in a.get("class", "").split())])


class Page:
    """Lines of text under construction."""

    def __init__(self):
        self.lines, self.line, self.gap = [], [], False
        #: The mark of a list item whose first line is still to come.
        self.marker = ""

    def text(self, data: str) -> None:
        data = _SPACE.sub(" ", data)
        if data.startswith(" ") and (not self.line or self.line[-1].endswith((" ", "\n"))):
            data = data[1:]
        if data:
            self.line.append(data)

    def end_line(self, spaced: bool = False) -> None:
        if text := "".join(self.line).rstrip(" "):
            if self.gap and self.lines:
                self.lines.append("")
            self.lines.append(self.marker + text)
            self.gap, self.marker = False, ""
        self.line = []
        self.gap |= spaced

    def block(self, text: str) -> None:
        """Add lines that are set already."""
        self.end_line(True)
        if text and self.marker:
            self.lines.append(self.marker.rstrip())
            self.marker = ""
        if text:
            self.lines += [""] * bool(self.lines) + text.split("\n")
        self.gap = True

    def finish(self) -> str:
        self.end_line()
        return "\n".join(self.lines)


def _span(value: str | None, most: int) -> int:
    """The rows or columns that a cell covers; 0 stands for all that follow."""
    return min(int(value) or most, most) if (value or "").isdecimal() else 1


class Table:
    """Rows of cells, each in the column where a browser puts it."""

    def __init__(self):
        self.rows, self.taken, self.reach = [], set(), {}

    def start_section(self) -> None:
        self.reach = {}

    def start_row(self) -> None:
        self.rows.append([])
        # Columns covered by cells of earlier rows.
        self.taken = set(self.reach)
        self.reach = {column: rows - 1 for column, rows in self.reach.items() if rows > 1}

    def add(self, cell: str, attributes: dict[str, str]) -> None:
        if not self.rows:
            self.start_row()
        row = self.rows[-1]
        while len(row) in self.taken:
            row.append("")
        columns, rows = _span(attributes.get("colspan"), 1000), _span(attributes.get("rowspan"), 65534)
        if rows > 1:
            self.reach |= {len(row) + k: rows - 1 for k in range(columns)}
        row += [cell] + [""] * (columns - 1)


def aligned(rows: list[list[str]]) -> str:
    """Table rows with their cells in columns; a cell of several lines is set in one."""
    rows = [[" ".join(c.split()) for c in r] for r in rows]
    widths = [max((len(r[k]) for r in rows if k < len(r) - 1), default=0) for k in range(max(map(len, rows), default=0))]
    lines = ["  ".join(c.ljust(w) for c, w in zip(r, widths)).rstrip() for r in rows]
    return "\n".join(x for x in lines if x)


def visible_text(html: str | None) -> str | None:
    """The text that a browser would show; None for None. The walk keeps its own stack, so depth has no limit."""
    if html is None:
        return None
    tree = TreeBuilder(html)
    pages, tables, lists = [Page()], [], []
    todo: list[tuple[str, object]] = [("enter", tree.root)]
    while todo:
        step, node = todo.pop()
        page = pages[-1]
        if step == "enter" and isinstance(node, str):
            page.text(node)
        elif step == "enter":
            tag = node.tag
            if not tree.shows(node):
                continue
            if tag == "br":
                page.end_line()
            elif tag == "img":
                page.text(node.attributes.get("alt", ""))
            elif tag == "pre":
                raw = "".join(_plain(node, tree)).strip("\n")
                page.block(raw)
            else:
                if tag in ("td", "th") and tables:
                    pages.append(Page())
                elif tag in BLOCKS:
                    page.end_line(tag in SPACED and not (tag in ("ul", "ol") and lists))
                if tag == "table":
                    tables.append(Table())
                    pages.append(Page())
                elif tag == "tr" and tables:
                    tables[-1].start_row()
                elif tag in ("thead", "tbody", "tfoot") and tables:
                    tables[-1].start_section()
                elif tag in ("ul", "ol"):
                    lists.append(0 if tag == "ol" else None)
                elif tag == "li":
                    if lists and lists[-1] is not None:
                        lists[-1] += 1
                    page.marker = "  " * (len(lists) - 1) + (f"{lists[-1]}. " if lists and lists[-1] is not None else "- ")
                todo.append(("leave", node))
                todo += [("enter", c) for c in reversed(node.children)]
        else:
            tag = node.tag
            if tag in ("td", "th") and tables:
                tables[-1].add(pages.pop().finish(), node.attributes)
            elif tag == "table":
                beside = pages.pop().finish()
                pages[-1].block("\n".join(x for x in (beside, aligned(tables.pop().rows)) if x))
            elif tag in ("ul", "ol"):
                lists.pop()
                page.end_line(not lists)
            elif tag in BLOCKS:
                page.end_line(tag in SPACED)
                if tag == "li":
                    page.marker = ""
    return pages[0].finish()


def _plain(element: Element, tree: TreeBuilder) -> list[str]:
    """Texts of preformatted content as they stand."""
    out, todo = [], [element]
    while todo:
        node = todo.pop()
        if isinstance(node, str):
            out.append(node)
        elif node.tag == "br":
            out.append("\n")
        elif tree.shows(node):
            todo += reversed(node.children)
    return out


@F.arrow_udf(StringType())
def _visible_texts(pages: pa.Array) -> pa.Array:
    return pa.array([visible_text(p.as_py()) for p in pages], pa.string())


def with_visible_text(pages: DataFrame) -> DataFrame:
    """Replace the column ``html`` by ``text``, its visible text. Null gives null, a page without any gives ''."""
    return pages.select(*[_visible_texts(F.col("html").cast("string")).alias("text") if c == "html" else pages[c] for c in pages.columns if c != "text"])


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Visible text of the table pages."""
    return with_visible_text(read_text_table(spark, root, "pages"))
