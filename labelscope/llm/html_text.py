"""Render web pages as text the way a browser lays them out.

Tags build a tree, with the end tags that HTML lets authors omit. All visible
text is then written with its layout: blocks on lines of their own, paragraphs
and headings between blank lines, list markers, and table cells in columns.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope.llm.text_arrays import slices
from labelscope.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
HIDDEN = frozenset("head title script style template noscript iframe noembed noframes object audio video canvas svg math datalist select".split())
IN_HEAD = frozenset("title meta link base script style noscript template".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure".split())
BLOCK = SPACED | frozenset("html body address article aside center details dialog dd div dt fieldset figcaption footer form header hgroup hr legend li main menu nav section summary caption optgroup option".split())
#: A start tag ends open elements of the second group, but none outside the third.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
}
IMPLIED_ENDS |= {"tbody": IMPLIED_ENDS["thead"], "tfoot": IMPLIED_ENDS["thead"]}
WIDEST_COLUMN = 40

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*+"|'[^']*+'|[^'">]++)*+)>""", re.S)
_INVISIBLE = re.compile(r"""display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)""", re.I)
_HIDDEN_ATTRIBUTE = re.compile(r"""(?:^|[\s"'/])hidden(?=[\s=/]|$)(?!\s*=\s*["']?until-found)""", re.I)
_STYLE = re.compile(r"""\sstyle\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_SPAN = re.compile(r"""\scolspan\s*=\s*["']?(\d{1,3})""", re.I)
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_SPACE = re.compile(r"[ \t\n\r\f]+")


@dataclass(slots=True)
class Element:
    tag: str
    attributes: str = ""
    children: list[Element | str] = field(default_factory=list)

    def visible(self) -> bool:
        if self.tag in HIDDEN:
            return False
        if not self.attributes:
            return True
        style = _STYLE.search(self.attributes)
        return not (style and _INVISIBLE.search(style[1])) and not _HIDDEN_ATTRIBUTE.search(_QUOTED.sub('""', self.attributes))


def parse(html: str) -> Element:
    """Build the element tree of a page; broken markup never fails."""
    root = Element("html")
    stack, at = [root], 0
    depths: defaultdict[str, list[int]] = defaultdict(list)

    def close(tags: set[str], within: set[str], all_open: bool = False) -> None:
        """End the innermost open element of ``tags`` inside the nearest of ``within``, or all of them."""
        edge = max((depths[t][-1] for t in within if depths[t]), default=0)
        inside = [depths[t][bisect_right(depths[t], edge) if all_open else -1] for t in tags if depths[t] and depths[t][-1] > edge]
        if inside:
            cut = min(inside) if all_open else max(inside)
            while len(stack) > cut:
                depths[stack.pop().tag].pop()

    def start(tag: str, attributes: str = "") -> None:
        element = Element(tag, attributes)
        stack[-1].children.append(element)
        if tag not in VOID:
            depths[tag].append(len(stack))
            stack.append(element)

    look = 0
    while (less := html.find("<", look)) >= 0:
        found = _TOKEN.match(html, less)
        if not found:
            look = less + 1
            continue
        if less > at:
            stack[-1].children.append(unescape(html[at:less]))
        at = look = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            close({tag}, {"table", "td", "th"} - {tag} if tag not in ("table", "tr", "tbody", "thead", "tfoot") else {"table"} - {tag})
            continue
        if depths["head"] and tag not in IN_HEAD:
            close({"head"}, set())
        if tag in BLOCK:
            close({"p"}, {"table", "td", "th", "button", "object"}, all_open=True)
        if tag in IMPLIED_ENDS:
            close(*IMPLIED_ENDS[tag], all_open=True)
        if tag in ("td", "th") and stack[-1].tag != "tr" and depths["table"]:
            start("tr")
        if tag in ("html", "body") and (tag == "html" or depths["body"]):
            continue
        start(tag, found[3])
        if tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I).search(html, at)
            stack[-1].children.append(html[at : end.start() if end else len(html)])
            at = look = end.end() if end else len(html)
            depths[stack.pop().tag].pop()
    if at < len(html):
        stack[-1].children.append(unescape(html[at:]))
    return root


class _Page:
    """Text under way: collapses white space and holds back line breaks until text follows."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks, self.space, self.indent, self.marker = 0, False, 0, ""

    def text(self, text: str, keep_space: bool = False) -> None:
        if not keep_space:
            text = _SPACE.sub(" ", text)
            lead, text = text[:1] == " ", text.strip(" ")
            self.space |= lead
            if not text:
                return
        elif not text:
            return
        if self.breaks or not self.parts:
            self.parts.append("\n" * self.breaks if self.parts else "")
            self.parts.append(" " * (self.indent - len(self.marker)) + self.marker)
            self.marker = ""
        elif self.space:
            self.parts.append(" ")
        self.breaks, self.space = 0, False
        self.parts.append(text)

    def trailing_space(self) -> None:
        self.space = True

    def line(self, count: int = 1) -> None:
        self.breaks, self.space = max(self.breaks, count), False

    def __str__(self) -> str:
        return "".join(self.parts)


def _columns(rows: list[list[str]]) -> list[str]:
    """Lines of a table with its cells aligned; cells wider than 40 characters push their line."""
    widths: list[int] = []
    for row in rows:
        widths.extend([0] * (len(row) - len(widths)))
        for i, cell in enumerate(row):
            widths[i] = max(widths[i], min(len(cell), WIDEST_COLUMN))
    return ["  ".join(cell.ljust(widths[i]) for i, cell in enumerate(row)).rstrip() for row in rows]


def render(root: Element) -> str:
    """Write the visible text below ``root`` with its layout."""
    pages, tables, lists = [_Page()], [], []
    todo: list[tuple[Element | str, bool, bool]] = [(root, False, False)]
    while todo:
        node, leave, pre = todo.pop()
        page = pages[-1]
        if isinstance(node, str):
            if pre:
                for number, line in enumerate(node.split("\n")):
                    if number:
                        page.breaks += 1
                    page.text(line, keep_space=True)
            else:
                page.text(node)
                if node[-1:] in " \t\n\r\f" and node.strip():
                    page.trailing_space()
            continue
        tag = node.tag
        cell = tag in ("td", "th") and tables
        if not leave:
            if not node.visible():
                continue
            if tag == "br":
                page.breaks, page.space = page.breaks + 1, False
                continue
            if tag in BLOCK:
                page.line(2 if tag in SPACED and not (tag in ("ul", "ol") and lists) else 1)
            if tag in ("ul", "ol", "menu"):
                lists.append([tag, 0])
                page.indent += 3 if tag == "ol" else 2
            elif tag == "li":
                kind = lists[-1] if lists else ["ul", 0]
                kind[1] += 1
                page.marker = f"{kind[1]}. " if kind[0] == "ol" else "- "
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif cell:
                pages.append(_Page())
                if not tables[-1]:
                    tables[-1].append([])
            todo.append((node, True, pre))
            inner = pre or tag in ("pre", "textarea")
            todo.extend((child, False, inner) for child in reversed(node.children))
            continue
        if tag in ("ul", "ol", "menu"):
            lists.pop()
            page.indent -= 3 if tag == "ol" else 2
        elif cell:
            text = " ".join(str(pages.pop()).split())
            span = _SPAN.search(node.attributes)
            tables[-1][-1].extend([text] + [""] * (int(span[1]) - 1 if span and int(span[1]) else 0))
            continue
        elif tag == "table":
            for line in _columns([row for row in tables.pop() if any(row)]):
                page.line()
                page.text(line, keep_space=True)
        if tag in BLOCK:
            page.line(2 if tag in SPACED and not (tag in ("ul", "ol") and lists) else 1)
    return str(pages[0])


def page_text(html: str | None) -> str:
    """Visible text of a page; a null or empty page has none."""
    return render(parse(html)) if html else ""


def extract(pages: DataFrame) -> DataFrame:
    """Return page_id and text of every page (page_id, html), one row per row; other columns are ignored.

    Repeated pages come out as often as they went in, an empty table stays
    empty. Time grows in proportion to a page's length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            yield pa.record_batch([batch.column("page_id"), pa.array(map(page_text, batch.column("html").to_pylist()), pa.string())], ["page_id", "text"])

    return pages.select(F.col("page_id").cast("long"), "html").mapInArrow(run, "page_id long, text string")


def extracted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return extract(read_table(spark, data_dir, "pages"))
