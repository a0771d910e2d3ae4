"""Main text of web pages by scoring the containers of their paragraphs."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import takewhile

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold a paragraph; its points go to the element around them.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote td th caption figcaption".split())
BLOCKS = PARAGRAPHS | frozenset("html head body main article section div ul ol dl table thead tbody tfoot tr figure "
                                "hr address details summary nav header footer aside form fieldset menu".split())
# An element of the key's kind ends when one of the listed elements starts beside it.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
            "tr": {"tr"}, "option": {"option"}}
# What may stand in a page's head; anything else ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
NOT_TEXT = frozenset("head title script style noscript template footer button select textarea menu dialog iframe "
                     "object svg canvas audio video".split())
# Elements, and words in class and id names, that mark a place beside the article. Layouts are named after them too.
PLACES = frozenset("nav header aside form".split())
PLACE_WORDS = frozenset("banner breadcrumb breadcrumbs footer header menu modal nav navbar navigation pagination share "
                        "sharing sidebar social subscribe toolbar widget".split())
# Words that mark other texts, which may well be longer than the article.
OTHER_WORDS = frozenset("ad ads advert adverts advertisement advertising comment comments consent cookie cookies disqus "
                        "newsletter notice notices popup promo promoted promotion related replies respond sponsor "
                        "sponsored".split())
ROLES = frozenset("navigation banner complementary contentinfo search form dialog alert menu menubar".split())
# From these words on, a class name tells what else the page has, as in ``content-with-sidebar``.
ABOUT_PAGE = frozenset("has with no without".split())
# Last words of class names that tell a setting of the page, as in ``comments-open``.
SETTINGS = frozenset("open closed enabled disabled on off".split())
PLACE, OTHER = 1, 2
WHOLE = frozenset(["article", "main"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A text of so many characters is a paragraph; a shorter one if it has a comma or ends like a sentence.
PARAGRAPH_CHARS = 80
SENTENCE = re.compile(r"""[,،、，]|[.!?:…。！？؟।]["'”’»)\]]*$""")


class _Node:
    __slots__ = ("tag", "parent", "mark", "dropped", "apart", "linked", "held", "points", "chars", "links", "reads", "kept")

    def __init__(self, tag: str, parent: _Node | None, mark: int = 0, dropped: bool = False):
        self.tag, self.parent, self.mark, self.apart, self.held = tag, parent, mark, False, 0.0
        self.dropped = dropped or (parent is not None and parent.dropped)
        self.linked = tag == "a" or (parent is not None and parent.linked and tag not in BLOCKS)
        self.points, self.chars, self.links, self.reads, self.kept = 0.0, 0, 0, False, False

    @property
    def score(self) -> float:
        return self.points * (1 - self.links / self.chars) if self.chars else 0.0


def _mark(tag: str, attrs: list[tuple[str, str | None]]) -> int:
    """Whether an element seems to be a ``PLACE`` beside the article, an ``OTHER`` text or neither (0)."""
    if tag in PLACES:
        return PLACE
    if tag in WHOLE and not any(k == "class" and re.search("comment|repl", v or "", re.I) for k, v in attrs) \
            or tag in ("html", "body"):
        return 0
    mark = 0
    for name, value in attrs:
        if name == "hidden" or (name == "role" and (value or "").lower() in ROLES):
            mark = max(mark, PLACE)
        if name in ("class", "id"):
            for label in (value or "").split():
                words = [w.lower() for w in re.findall("[A-Z]?[a-z]+|[A-Z]+", label)]
                if words and words[-1] in SETTINGS:
                    continue
                words = set(takewhile(lambda w: w not in ABOUT_PAGE, words))
                mark = max(mark, OTHER if words & OTHER_WORDS else PLACE if words & PLACE_WORDS else 0)
    return mark


class _Page(HTMLParser):
    """Collects the blocks of text of a page and the elements around them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Node("", None)]
        self.nodes = self.open[:]
        self.blocks: list[tuple[str, _Node]] = []
        self.pieces: list[str] = []
        self.in_links = 0
        self.titled = False

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            node = next(n for n in reversed(self.open) if n.tag in BLOCKS or not n.tag)
            linked = min(self.in_links, len(text))
            block = _Node("#text", node)
            block.chars, block.links = len(text), linked
            block.reads = linked < len(text) / 4 and (len(text) >= PARAGRAPH_CHARS or bool(SENTENCE.search(text)))
            self.nodes.append(block)
            self.blocks.append((text, block))
            block.held = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked / len(text))
        self.pieces, self.in_links = [], 0

    def close_to(self, index: int) -> None:
        if any(n.tag in BLOCKS for n in self.open[index:]):
            self.end_block()
        del self.open[index:]

    def last_open(self, tags: set[str] | frozenset[str], within: frozenset[str]) -> int:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                return i
            if self.open[i].tag in within:
                break
        return 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.close_to(len(self.open) - 1)
        if tag in BLOCKS:
            self.end_block()
            if i := self.last_open({"p"}, BLOCKS - {"p"}):
                self.close_to(i)
        ended = {k for k, by in ENDED_BY.items() if tag in by}
        if ended and (i := self.last_open(ended, frozenset(["ul", "ol", "dl", "table", "select"]))):
            self.close_to(i)
        if tag in VOID:
            self.pieces.append(" ")
            return
        if tag == "main" or tag == "h1" and not self.titled:
            # The title never stands in the comments, so the elements around it are named after something else.
            self.titled = True
            for node in self.open:
                node.mark = min(node.mark, PLACE)
        mark = _mark(tag, attrs)
        # Within a line, what is marked goes at once; a block is weighed when the whole page is known.
        node = _Node(tag, self.open[-1], mark, tag in NOT_TEXT or mark > 0 and tag not in BLOCKS)
        self.open.append(node)
        self.nodes.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if i := self.last_open({tag}, frozenset() if tag in BLOCKS or tag in NOT_TEXT else BLOCKS):
            self.close_to(i)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self.close_to(len(self.open) - 1)
        if not self.open[-1].dropped:
            self.pieces.append(data)
            if self.open[-1].linked:
                self.in_links += len(data.strip())


def _drop_marked(page: _Page) -> None:
    """Drop the marked elements, except those that hold most of the page's text, and give out the points of the rest.

    Comments and other texts of their own count only on pages that have nothing else.
    """
    for node in page.nodes[1:]:
        node.apart = node.parent.apart or node.mark == OTHER
    alone = all(block.apart for _, block in page.blocks)
    for node in reversed(page.nodes[1:]):
        if alone or not node.apart:
            node.parent.held += node.held
    for node in page.nodes[1:]:
        node.dropped = node.dropped or node.parent.dropped or (
            node.mark > 0 and (node.apart and not alone or node.held <= page.nodes[0].held / 2))
    for _, block in page.blocks:
        if block.dropped:
            block.chars, block.links, block.reads = 0, 0, False
        else:
            holder = block.parent.parent if block.parent.tag in PARAGRAPHS else block.parent
            holder.points += block.held


def _keep_beside(inner: _Node, outer: _Node, inside: dict[_Node, list[_Node]], enough: float) -> None:
    """Keep what belongs to the article among all that stands beside ``inner``, up to the borders of ``outer``."""
    while inner is not outer:
        follows = near = False
        for node in reversed(inside[inner.parent]):
            if node is inner or node.links < node.chars / 2 and (node.reads or node.score >= enough):
                node.kept = node.kept or node is not inner
                follows = near = True
            elif node.tag in HEADINGS:
                # A heading goes with the text below it, and the title with any text after it.
                node.kept = near or follows and node.tag == "h1"
            elif node.chars and node.links >= node.chars / 2:
                near = False
        inner = inner.parent


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, separated by an empty line.

    Each paragraph earns points for its length and its commas. They go to the
    element around it, and from each element half of them to the next one
    outward; the share of text inside links is taken off. The element with most
    points is the article, or the ``article`` or ``main`` element around it.

    Leads, titles and sections beside it belong to it too: up to the outermost
    ``article`` or ``main`` element, or on the whole page if there is none.
    Each is judged by itself. It must not be mostly links, and hold a paragraph
    (by length, comma or full stop, with few links) or a fifth of the article's
    points. Headings go with the text below them.

    Menus, page headers, footers, side bars, forms, adverts, notices and comments
    are left out by element, role, class and id before the scoring. An element
    that only seems to be one of them, because it holds most of the page's text, stays.
    """
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    _drop_marked(page)
    inside = defaultdict(list)
    for node in page.nodes[1:]:
        inside[node.parent].append(node)
    for node in reversed(page.nodes[1:]):
        node.parent.points += node.points / 2
        node.parent.chars += node.chars
        node.parent.links += node.links
        node.parent.reads = node.parent.reads or node.reads
    best = max((n for n in page.nodes if n.tag not in PARAGRAPHS), key=lambda n: n.score)
    around, node = [], best
    while node is not None:
        if node.tag in WHOLE:
            around.append(node)
        node = node.parent
    inner, outer = (around[0], around[-1]) if around else (best, page.nodes[0])
    inner.kept = True
    _keep_beside(inner, outer, inside, best.score / 5)
    for node in page.nodes[1:]:
        node.kept = node.kept or node.parent.kept
    return "\n\n".join(text for text, node in page.blocks if node.kept and not node.dropped)


@F.pandas_udf(StringType())
def _main_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for pages in batches:
        yield pd.Series([main_text(html) for html in pages], dtype=object)


def extract_main_text(html: Column) -> Column:
    """``main_text`` of each page; empty for null, empty and textless pages."""
    return _main_texts(html)
