"""Main text of web pages, separated from boilerplate by a minimum cut.

A page is cut into blocks of text. For each block, a small classifier turns its
surroundings (elements, class names, links, length) into two costs: that of calling
it boilerplate and that of calling it content. Blocks that follow each other, or
stand under the same element, are tied by a further cost for calling them
different things. The cheapest labelling of the whole page is a minimum cut, found
by maximum flow, so a short paragraph inside an article keeps its place and a long
line inside a menu does not.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwork.llm.batches import text_slices

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset(
    "head script style template noscript svg math iframe object canvas audio video select textarea button datalist".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split())
CLOSED_BY_SIBLING = {"li": "ul ol menu", "dt": "dl", "dd": "dl", "tr": "table", "td": "tr", "th": "tr", "option": "select"}

# How much an element around a block speaks for content (above 0) or boilerplate (below 0).
ELEMENT_WEIGHTS = {"article": 4, "main": 3, "nav": -9, "footer": -9, "aside": -9, "form": -9, "menu": -9, "dialog": -9,
                   "header": -7, "h1": 1, "p": 0.5, "blockquote": 0.5, "pre": 0.5, "figcaption": -0.5}
ROLE_WEIGHTS = {"main": 3, "article": 4, "navigation": -9, "banner": -7, "contentinfo": -9, "complementary": -9,
                "search": -9, "dialog": -9, "alert": -9, "alertdialog": -9, "menu": -9, "menubar": -9}
CONTENT_NAMES = frozenset("article body content entry main page post story text wrapper container layout".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disclaimer discussion disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup privacy promo promoted promotion recommended related replies reply respond search share "
    "sharing sidebar signup social sponsor sponsored subscribe subscription teaser toolbar topbar widget".split())
# Inside an article, names often come from its own headings ("market-share", "privacy"). There a
# class counts only if boilerplate names and these words make up all of it, and an id only if it is
# one of ARTICLE_IDS.
FRAME_WORDS = frozenset("area bar block box button buttons container content inline item items link links list section slot unit wrapper".split())
ARTICLE_IDS = frozenset("ad ads advert advertisement adverts comment comments disqus newsletter related replies respond sidebar".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NAME_WEIGHT = -9
LINK_COST = 4
ARTICLE_LINK_COST = 2  # articles list their sources
MOST_WEIGHT = 4.5  # nested content elements never outweigh boilerplate inside them
TIE = 0.8


@dataclass
class Element:
    tag: str
    weight: float
    hidden: bool
    in_article: bool


@dataclass
class Block:
    """Text that stands between two block-level tags."""

    parent: int
    in_article: bool
    weight: float = -math.inf  # the highest of its pieces: an advert inside a paragraph leaves the paragraph its weight
    pieces: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(self.pieces).split())


def is_boilerplate(tag: str, classes: str, own_id: str, in_article: bool) -> bool:
    """Whether the names of an element say that it holds boilerplate."""
    own_id = "" if tag in HEADINGS else own_id
    if in_article:
        parts = [set(re.findall(r"[a-z0-9]+", name)) for name in classes.split()]
        return own_id in ARTICLE_IDS or any(own & BOILERPLATE_NAMES and own <= BOILERPLATE_NAMES | FRAME_WORDS for own in parts)
    names = set(re.findall(r"[a-z0-9]+", f"{classes} {own_id}"))
    return bool(names & BOILERPLATE_NAMES) and not (names & CONTENT_NAMES and not names & {"comment", "comments", "ad", "ads"})


@lru_cache(maxsize=4096)
def element_weight(tag: str, attributes: tuple[tuple[str, str | None], ...], in_article: bool) -> tuple[float, bool]:
    """What one element says about the text in it, and whether it is hidden."""
    named = dict(attributes)
    classes, own_id = (named.get("class") or "").lower(), (named.get("id") or "").lower().strip()
    weight = ELEMENT_WEIGHTS.get(tag, 0) + ROLE_WEIGHTS.get((named.get("role") or "").lower(), 0)
    if tag not in ("html", "body", "article", "main"):
        if is_boilerplate(tag, classes, own_id, in_article):
            weight += NAME_WEIGHT
        elif CONTENT_NAMES.intersection(re.findall(r"[a-z0-9]+", f"{classes} {own_id}")):
            weight += 1
    style = re.sub(r"\s", "", (named.get("style") or "").lower())
    hidden = (tag in HIDDEN or "hidden" in named or (named.get("aria-hidden") or "").lower() == "true"
              or "display:none" in style or "visibility:hidden" in style)
    return weight, hidden


class BlockParser(HTMLParser):
    """Collects the visible text blocks of a page, however badly its tags are closed."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[Element, int]] = [(Element("", 0.0, False, False), 0)]
        self.elements = 0
        self.links = 0
        self.current: Block | None = None

    def _close(self, depth: int) -> None:
        self.links -= sum(element.tag == "a" for element, _ in self.open[depth:])
        del self.open[depth:]

    def _find(self, tag: str, barriers: str = "") -> int:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0].tag == tag:
                return depth
            if self.open[depth][0].tag in barriers.split():
                return 0
        return 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.current = None
            depth = self._find("p", "table td th article section div") if tag not in VOID else 0
            depth = depth or (self._find(tag, CLOSED_BY_SIBLING[tag]) if tag in CLOSED_BY_SIBLING else 0)
            if depth:
                self._close(depth)
        elif tag == "br" and self.current:
            self.current.pieces.append(" ")
        if tag in VOID:
            return
        outer = self.open[-1][0]
        weight, hidden = element_weight(tag, tuple(attrs), outer.in_article)
        if tag == "header" and outer.in_article:
            weight = 0.0
        self.elements += 1
        self.links += tag == "a"
        in_article = outer.in_article or tag in ("article", "main")
        self.open.append((Element(tag, min(MOST_WEIGHT, outer.weight + weight), outer.hidden or hidden, in_article), self.elements))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip a declaration such as ``<![if x]>`` up to its end, or that of the page, as browsers do."""
        end = self.parse_bogus_comment(i, report)
        return len(self.rawdata) if end < 0 else end

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.current = None
        depth = self._find(tag)
        if depth:
            self._close(depth)

    def handle_data(self, data: str) -> None:
        element = self.open[-1][0]
        if element.hidden:
            return
        if self.current is None:
            if data.isspace():
                return
            depth = next(d for d in range(len(self.open) - 1, -1, -1) if self.open[d][0].tag not in INLINE)
            above = self.open[max(depth - 1, 0)][1]
            self.current = Block(above, element.in_article)
            self.blocks.append(self.current)
        self.current.pieces.append(data)
        if not data.isspace():
            self.current.weight = max(self.current.weight, element.weight)
        if self.links:
            self.current.linked += len(data)


def label_costs(block: Block, text: str) -> tuple[float, float]:
    """The costs of calling a block boilerplate and content: negative log-likelihoods."""
    links = (ARTICLE_LINK_COST if block.in_article else LINK_COST) * min(1.0, block.linked / len(text))
    evidence = (-1 + block.weight - links + min(2.0, math.log1p(text.count(" ")) / 2)
                + 0.5 * (text[-1] in ".!?…:;\"'»”"))
    evidence = max(-30.0, min(30.0, evidence))
    return math.log1p(math.exp(evidence)), math.log1p(math.exp(-evidence))


def minimum_cut(source: list[float], sink: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the source's side of a minimum cut.

    Flow that can pass straight through a node is taken off first; the rest moves
    along ``ties`` by shortest augmenting paths, in phases over a level graph.
    """
    excess = [a - b for a, b in zip(source, sink)]
    if all(value > 0 for value in excess) or all(value <= 0 for value in excess):
        return [value > 0 for value in excess]
    near: list[list[int]] = [[] for _ in excess]
    ends, room = [], []
    for one, other, size in ties:
        near[one].append(len(ends))
        near[other].append(len(ends) + 1)
        ends += [other, one]
        room += [size, size]
    small = 1e-9
    while True:
        level = [0 if value > small else -1 for value in excess]
        queue = deque(i for i, value in enumerate(level) if value == 0)
        reached = False
        while queue:
            node = queue.popleft()
            reached |= excess[node] < -small
            for edge in near[node]:
                if room[edge] > small and level[ends[edge]] < 0:
                    level[ends[edge]] = level[node] + 1
                    queue.append(ends[edge])
        if not reached:
            return [value >= 0 for value in level]
        tried = [0] * len(excess)
        for start in [i for i, value in enumerate(excess) if value > small]:
            path, node = [], start
            while excess[start] > small:
                if excess[node] < -small:
                    flow = min(excess[start], -excess[node], *(room[edge] for edge in path))
                    excess[start] -= flow
                    excess[node] += flow
                    for edge in path:
                        room[edge] -= flow
                        room[edge ^ 1] += flow
                    path, node = [], start
                    continue
                while tried[node] < len(near[node]):
                    edge = near[node][tried[node]]
                    if room[edge] > small and level[ends[edge]] == level[node] + 1:
                        break
                    tried[node] += 1
                else:
                    if not path:
                        break
                    node = ends[path.pop() ^ 1]
                    tried[node] += 1
                    continue
                path.append(edge)
                node = ends[edge]


def main_text(html: str | None) -> str:
    """The text of the content blocks in page order, one line each; empty where there is none."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    found = [(block, text) for block in parser.blocks if (text := block.text())]
    if not found:
        return ""
    ties, last = [], {}
    for at, (block, _) in enumerate(found):
        before = last.get(block.parent)
        if at:
            ties.append((at - 1, at, TIE if before == at - 1 else TIE / 4))
        if before is not None and before != at - 1:
            ties.append((before, at, TIE / 2))
        last[block.parent] = at
    costs = [label_costs(block, text) for block, text in found]
    content = minimum_cut([cost[0] for cost in costs], [cost[1] for cost in costs], ties)
    return "\n".join(text for (_, text), kept in zip(found, content) if kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. A page
    that is null or has no main text gets an empty ``text``. Repeated rows are
    extracted each, and an empty table gives an empty result.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "html"):
            texts = [main_text(html) for html in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                pa.array([len(text) for text in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(spark.read.parquet(f"{root}/pages.parquet"))
