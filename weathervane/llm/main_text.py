"""The main text of web pages.

A page is parsed into a tree. Paragraphs pass points for their length and commas
to the elements around them, fewer the farther away, and an element loses points
in proportion to the share of its text that is links. The article around the best
element is kept, or on pages without one all that is not mostly links, without what
is never article text: menus, page headers, footers, sidebars, notices, adverts,
forms and comments.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from weathervane.llm.tables import read_table
from weathervane.llm.words import slices

EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
SKIPPED = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe menu nav noscript object script select "
    "style svg template textarea title video".split()
)
#: Class and id words of elements around an article. Names such as ``has-sidebar`` tell what an element holds.
HOLDS = r"(?:^|(?<=\s))(?!(?:has|have|with|no|without|is)[_-])(?:\S*[_-])?"
AROUND = re.compile(
    HOLDS + r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|sidebar|menu|"
    r"nav|navbar|navigation|breadcrumbs?|footer|comments?|disqus|replies|share|sharing|social|"
    r"newsletter|subscribe|related|recommended|pagination|pager|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Inside an article, and in names such as ``entry-header``, these hold its title.
HEADS = re.compile(HOLDS + r"(?<!entry.)(?<!post.)(?<!article.)(?<!story.)(?:header|masthead)(?:$|[\s_-])", re.IGNORECASE)
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
CONTAINERS = frozenset(("html", "body", "main", "article"))
PARAGRAPHS = frozenset(("p", "pre", "blockquote", "td", "li", "dd"))
#: An open element of the key's kind ends where one of its values begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
LEAST_PARAGRAPH = 25


class Element:
    __slots__ = ("tag", "parent", "parts", "skipped", "score", "chars", "link_chars")

    def __init__(self, tag: str, parent: Element | None, skipped: bool = False):
        self.tag, self.parent, self.skipped = tag, parent, skipped
        self.parts: list[str | Element] = []
        self.score, self.chars, self.link_chars = 0.0, 0, 0


class Tree(HTMLParser):
    """Builds the element tree; unclosed and stray tags are repaired as browsers do."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.open = Element("html", None)

    def _close(self, tags: set[str], within: frozenset[str] | set[str]) -> None:
        at = self.open
        while at.parent is not None and at.tag not in within:
            if at.tag in tags:
                self.open = at.parent
                return
            at = at.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in EMPTY:
            self.open.parts.append(Element(tag, self.open))
            return
        if tag not in INLINE:
            self._close({"p"}, CONTAINERS | {"div", "section", "td", "li", "blockquote"})
        for ended, by in ENDED_BY.items():
            if tag in by:
                self._close({ended}, {"ul", "ol", "dl", "table", "select"})
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        skipped = tag in SKIPPED or (tag not in CONTAINERS and bool(names) and bool(AROUND.search(names)))
        if not skipped and tag not in CONTAINERS and (tag == "header" or HEADS.search(names)):
            skipped = not self._inside("article")
        element = Element(tag, self.open, skipped)
        self.open.parts.append(element)
        self.open = element

    def _inside(self, tag: str) -> bool:
        at = self.open
        while at is not None and at.tag != tag:
            at = at.parent
        return at is not None

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self._close({tag}, set() if tag in CONTAINERS or tag not in INLINE else {"p", "div", "article", "td", "li"})

    def handle_data(self, data: str) -> None:
        self.open.parts.append(data)


def _reopen(root: Element) -> None:
    """Keeps elements that hold the page's only articles, whatever their class says."""
    if any(e.tag in ("article", "main") for e in _walk(root)):
        return
    waiting = [root]
    while waiting:
        element = waiting.pop()
        waiting += [p for p in element.parts if isinstance(p, Element) and p.tag not in SKIPPED]
        if element.tag in ("article", "main"):
            while element is not None:
                element.skipped, element = False, element.parent


def _is_title(element: Element) -> bool:
    """Whether all text of an element is a heading."""
    return element.tag in HEADINGS or element.chars == sum(e.chars for e in _walk(element) if e.tag in HEADINGS)


def _walk(root: Element) -> list[Element]:
    """The elements that may hold article text, parents first."""
    found, waiting = [], [root]
    while waiting:
        element = waiting.pop()
        found.append(element)
        waiting += [p for p in reversed(element.parts) if isinstance(p, Element) and not p.skipped]
    return found


def blocks(element: Element) -> list[str]:
    """The text of each block in page order, with single spaces."""
    out: list[str] = []
    current: list[str] = []

    def flush() -> None:
        if text := " ".join("".join(current).split()):
            out.append(text)
        current.clear()

    waiting: list[str | Element | None] = [element]
    while waiting:
        part = waiting.pop()
        if part is None:
            flush()
        elif isinstance(part, str):
            current.append(part)
        elif not part.skipped:
            if part.tag in INLINE:
                waiting += reversed(part.parts)
            else:
                flush()
                waiting.append(None)
                waiting += reversed(part.parts)
    flush()
    return out


def score(root: Element) -> list[Element]:
    """Gives every element its points and returns them, best first."""
    elements = _walk(root)
    for element in reversed(elements):
        element.chars += sum(len(p.strip()) for p in element.parts if isinstance(p, str))
        if element.tag == "a":
            element.link_chars = element.chars
        if element.parent is not None:
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
    for element in elements:
        if element.tag in PARAGRAPHS and element.chars >= LEAST_PARAGRAPH:
            text = " ".join(blocks(element)) if element.tag == "p" else "".join(p for p in element.parts if isinstance(p, str))
            points = 1 + text.count(",") + min(len(text) / 100, 3)
            above, distance = element.parent, 1
            while above is not None:
                above.score += points / distance
                above, distance = above.parent, distance * 2
    for element in elements:
        element.score *= 1 - element.link_chars / max(1, element.chars)
    return sorted(elements, key=lambda e: -e.score)


def main_text(html: str | None) -> str:
    """The article text of a page; empty if there is none."""
    tree = Tree()
    tree.feed(html or "")
    tree.close()
    _reopen(tree.root)
    ranked = score(tree.root)
    best = ranked[0]
    if not best.score:  # only very short paragraphs: trust the page's own markup
        best = next((e for tag in ("article", "main") for e in ranked if e.tag == tag), tree.root)
    around = [best]
    while around[-1].tag not in ("article", "main") and around[-1].parent is not None:
        around.append(around[-1].parent)
    if around[-1].tag not in ("article", "main"):
        for inner, outer in zip(around, around[1:]):
            for part in outer.parts:
                if isinstance(part, Element) and part is not inner and 2 * part.link_chars > part.chars:
                    part.skipped = part.skipped or not _is_title(part)
    return " ".join(blocks(around[-1]))


def extracted_pages(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text and its length in code points.

    A null or empty page has an empty text. Repeated rows are treated one by one;
    other columns are ignored. Nothing inside the kept elements is shortened.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            texts = [main_text(html) for html in part.column("html").to_pylist()]
            columns = [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())]
            yield pa.record_batch([*columns, pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    chosen = pages.select(pages.page_id.cast("long"), pages.url.cast("string"), pages.html.cast("string"))
    return chosen.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return extracted_pages(read_table(spark, source_dir, "pages"))
