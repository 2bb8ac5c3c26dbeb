"""Main text of web pages, block by block.

A page is flattened into text blocks. Each block is described by its word count
and link density, those of its neighbours, and by the kind of element it lies
in. A decision tree trained on a small labelled table says which blocks belong
to the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.trees import Tree, fit_tree

# Elements without readable text.
UNREAD = {"script", "style", "noscript", "template", "svg", "head", "title", "iframe", "object", "select", "textarea", "button"}
# Elements that do not end a block; every other tag does.
INLINE = set(
    "a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# End tags that may be left out: a tag closes the open elements listed first, up to one of those listed second.
_SCOPES = {"table", "td", "th", "caption", "button", "object", "template", "svg"}
_ENDS_P = """address article aside blockquote center details dialog dir div dl dd dt fieldset figcaption figure footer form h1 h2 h3
    h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul""".split()
_ROWS = {"caption", "colgroup", "tr", "td", "th"}
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"} | _SCOPES),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"} | _SCOPES)),
    **dict.fromkeys(("rt", "rp"), ({"rt", "rp"}, {"ruby"})),
    **dict.fromkeys(("td", "th"), ({"td", "th", "caption", "colgroup"}, {"tr", "table"})),
    "tr": (_ROWS, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (_ROWS | {"thead", "tbody", "tfoot"}, {"table"})),
}
P_ENDS = dict.fromkeys(_ENDS_P, ({"p"}, _SCOPES))
# Elements that may stand in the head; any other one ends it.
IN_HEAD = set("base basefont bgsound head link meta noscript script style template title".split())
# Elements and words in class, id and role that name what is around an article.
AROUND = {"nav", "footer", "aside", "header", "form", "menu", "dialog"}
AROUND_WORDS = set(
    """ad ads advert advertisement banner breadcrumb breadcrumbs byline comment comments consent contentinfo cookie cookies
    copyright disclaimer footer form header login masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo promoted reactions related replies search share sharing sidebar signup social sponsor sponsored
    subscribe tags teaser toolbar tracking widget""".split()
)
MAIN = {"article", "main"}
MAIN_WORDS = set("article body content entry main post story text".split())
_NAME = re.compile(r"[a-z]+|[A-Z][a-z]*")
# Words that page builders also put at the end of the names of ordinary containers.
ONLY_LEADING = {"widget"}
# Elements that never hold a whole page, and names of text that can be longer than the article.
NEVER_WRAPPERS = {"nav", "footer", "aside", "menu", "dialog"}
LONG_AROUND_WORDS = set("comment comments consent cookie cookies disclaimer reactions related replies".split())
# With fewer words than this outside marked elements, the article must be in one of them.
LEAST_ARTICLE_WORDS = 40
# Elements that hold one line or paragraph; their names say how it looks, not where the article is.
SINGLE = INLINE | set("p h1 h2 h3 h4 h5 h6 li dt dd td th pre figcaption caption".split())


def names_around(tag: str, names: list[str]) -> set[str]:
    """Words in class, id and role names that place the element around an article.

    On an element of one line or paragraph only a whole name counts: ``byline``
    does, ``section-header`` says how the text looks.
    """
    found = set()
    for name in names:
        words = [w.lower() for w in _NAME.findall(name)]
        if tag not in SINGLE:
            found |= {w for i, w in enumerate(words) if w in AROUND_WORDS and not (i and w in ONLY_LEADING)}
        elif len(words) == 1:
            found |= AROUND_WORDS.intersection(words)
    return found


@dataclass
class Element:
    """An open or closed element; ``parent`` is its position in the page's list."""

    tag: str
    parent: int
    around: int  # the innermost element named as around an article that it is or lies in; 0 if none
    named: bool  # its own name is one of an article's container
    names: set[str]  # words of its own name that are in AROUND_WORDS


@dataclass
class Block:
    element: int = 0
    text: list[str] = field(default_factory=list)
    linked: int = 0


class _Flattener(HTMLParser):
    """Collects the text blocks of a page in order, and the elements they lie in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", 0, 0, False, set())]
        self.blocks = [Block()]
        self._open = [0]
        self._count: Counter[str] = Counter()  # open elements by tag
        self._unread = self._links = 0

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers are not needed

    def _break_at(self, tag: str) -> None:
        """Start a new block, unless an inline tag leaves the text where it is."""
        at, last = self._open[-1], self.blocks[-1]
        if tag in INLINE and self.elements[at].around == self.elements[last.element].around:
            return
        if last.text:
            self.blocks.append(Block(at))
        else:
            last.element = at

    def _imply_ends(self, tag: str) -> None:
        """Close the elements whose end tags may be left out before ``tag``."""
        if self._count["head"] and (tag == "body" or tag not in IN_HEAD and self.elements[self._open[-1]].tag == "head"):
            self._close("head")
        for ended, scopes in filter(None, (P_ENDS.get(tag), IMPLIED_ENDS.get(tag))):
            if not any(self._count[t] for t in ended):
                continue
            outermost = None
            for at in range(len(self._open) - 1, 0, -1):
                own = self.elements[self._open[at]].tag
                if own in ended:
                    outermost = at
                elif outermost or own in scopes:
                    break
            if outermost:
                self._close_from(outermost)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self._imply_ends(tag)
        if tag not in VOID:
            names = [name for k, v in attrs if k in ("class", "id", "role") and v for name in v.split()]
            parent, marks = self._open[-1], names_around(tag, names)
            around = tag in AROUND or bool(marks) and tag not in ("html", "body", "article", "main")
            at = len(self.elements)
            named = tag not in SINGLE and any(w.lower() in MAIN_WORDS for name in names for w in _NAME.findall(name))
            self._open.append(at)
            self.elements.append(Element(tag, parent, at if around else self.elements[parent].around, named, marks))
            self._count[tag] += 1
            self._unread += tag in UNREAD
            self._links += tag == "a"
        self._break_at(tag)

    def handle_endtag(self, tag: str) -> None:
        self._close(tag)
        self._break_at(tag)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` with what was left open inside it; nothing if none is open."""
        if self._count[tag]:
            self._close_from(next(i for i in range(len(self._open) - 1, 0, -1) if self.elements[self._open[i]].tag == tag))

    def _close_from(self, at: int) -> None:
        for closed in self._open[at:]:
            tag = self.elements[closed].tag
            self._count[tag] -= 1
            self._unread -= tag in UNREAD
            self._links -= tag == "a"
        del self._open[at:]

    def handle_data(self, data: str) -> None:
        if self.elements[self._open[-1]].tag == "head" and data.strip():
            self._close("head")
            self._break_at("head")
        if not self._unread:
            self.blocks[-1].text.append(data)
            if self._links:
                self.blocks[-1].linked += len(data.split())


def _inside(elements: list[Element], marked: list[bool]) -> list[bool]:
    """Whether each element is a marked one or lies in one."""
    inside = list(marked)
    for i, e in enumerate(elements[1:], 1):
        inside[i] = inside[i] or inside[e.parent]
    return inside


def _wrappers(elements: list[Element], words: list[int]) -> set[int]:
    """Elements named as around an article that hold the article itself, such as a form around the whole page.

    ``words`` counts the words directly in each element that are not links. One
    marked element is chosen by the text in it and in no marked element further
    in: it holds ``main``, or more text than lies outside all marked elements
    while no article is elsewhere. Without a heading or article in it, no other
    marked element may hold more text. All marked elements around it are wrappers too.
    """
    text: dict[int, int] = {0: 0}
    leads: dict[int, set[str]] = {}
    nearest = [0] * len(elements)  # the innermost article or main
    articles = set()  # those with text outside all marked elements
    never = _inside(elements, [e.tag in NEVER_WRAPPERS for e in elements])
    long = _inside(elements, [bool(e.names & LONG_AROUND_WORDS) for e in elements])
    for i, (e, n) in enumerate(zip(elements, words)):
        nearest[i] = i if e.tag in MAIN else nearest[e.parent]
        text[e.around] = text.get(e.around, 0) + n
        if e.tag in MAIN | {"h1"} and not e.names:
            leads.setdefault(e.around, set()).add(e.tag)
        if n and not e.around and nearest[i]:
            articles.add(nearest[i])
    best = (False, 0, 0)
    for k, n in text.items():
        if not k or not n or never[k]:
            continue
        own = leads.get(k, set())
        alone = n > text[0] and articles <= {nearest[k]}
        longest = n == max(text.values())
        if "main" in own or alone and (own or text[0] < LEAST_ARTICLE_WORDS and longest and not long[k]):
            best = max(best, ("main" in own, n, k))
    found, up = set(), best[2]
    while up:
        found.add(up)
        up = elements[elements[up].parent].around
    return found


def _main_elements(elements: list[Element], words: list[int]) -> list[bool]:
    """Elements in ``article``, ``main`` or a container named like one that holds most of the text.

    ``words`` counts the words directly in each element that are not around an article.
    """
    held = list(words)
    for i in range(len(elements) - 1, 0, -1):
        held[elements[i].parent] += held[i]
    return _inside(elements, [e.tag in MAIN or e.named and 2 * n > held[0] for e, n in zip(elements, held)])


FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "around", "main")


def blocks_of(html: str | None) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Texts of the page's blocks, white space collapsed, their features, and which lie in ``article`` or ``main``."""
    parser = _Flattener()
    parser.feed(html or "")
    parser.close()
    elements = parser.elements
    found = [(b, words) for b in parser.blocks if (words := "".join(b.text).split())]
    unlinked, free = [0] * len(elements), [0] * len(elements)
    for block, words in found:
        unlinked[block.element] += max(0, len(words) - block.linked)
    wrappers = _wrappers(elements, unlinked) if any(e.around for e in elements) else set()
    around = [e.around > 0 and e.around not in wrappers for e in elements]
    for block, words in found:
        free[block.element] += 0 if around[block.element] else len(words)
    main, article = _main_elements(elements, free), _inside(elements, [e.tag in MAIN for e in elements])
    rows = [(len(words), min(1.0, b.linked / len(words)), around[b.element], main[b.element]) for b, words in found]
    own = np.array(rows, float).reshape(-1, 4)
    edge = np.zeros((1, 2))
    before, after = np.vstack([edge, own[:-1, :2]]), np.vstack([own[1:, :2], edge])
    x = np.hstack([own[:, :2], before[: len(own)], after[: len(own)], own[:, 2:]])
    return [" ".join(words) for _, words in found], x, np.array([article[b.element] for b, _ in found], bool)


# Labelled blocks: words, link density, the same of the block before and after, inside an
# element around the article, inside a main element, and whether the block is article text.
LABELLED_BLOCKS = (
    # articles in a main element: headings, long and very short paragraphs, link lists in the text
    (6, 0.0, 4, 1.0, 60, 0.0, 0, 1, 1),
    (85, 0.0, 6, 0.0, 40, 0.1, 0, 1, 1),
    (40, 0.1, 85, 0.0, 1, 0.0, 0, 1, 1),
    (1, 0.0, 40, 0.1, 120, 0.0, 0, 1, 1),
    (120, 0.02, 1, 0.0, 9, 0.0, 0, 1, 1),
    (9, 0.0, 120, 0.02, 5, 0.2, 0, 1, 1),
    (3, 1.0, 30, 0.0, 4, 1.0, 0, 1, 1),
    (2, 0.0, 8, 0.0, 12, 0.0, 0, 1, 1),
    (15, 0.5, 22, 0.0, 3, 0.0, 0, 1, 1),
    (1, 0.0, 2, 1.0, 1, 0.0, 0, 1, 1),
    (4, 0.0, 12, 0.0, 0, 0.0, 0, 1, 1),
    (10, 0.0, 9, 0.0, 300, 0.0, 0, 1, 1),
    (300, 0.0, 10, 0.0, 10, 0.0, 0, 1, 1),
    (1, 1.0, 5, 0.0, 2, 0.0, 0, 1, 1),
    (5, 0.0, 300, 0.0, 20, 0.0, 0, 1, 1),
    (20, 0.0, 1, 0.0, 2, 1.0, 0, 1, 1),
    (50, 0.0, 45, 0.0, 12, 1.0, 0, 1, 1),
    (2, 0.0, 3, 1.0, 50, 0.0, 0, 1, 1),
    (12, 0.0, 2, 0.0, 3, 0.0, 0, 1, 1),
    (60, 0.0, 3, 0.0, 1, 0.0, 0, 1, 1),
    # articles without such an element: long text, or short text between long blocks
    (90, 0.0, 8, 0.0, 70, 0.0, 0, 0, 1),
    (70, 0.05, 90, 0.0, 14, 0.0, 0, 0, 1),
    (14, 0.0, 70, 0.05, 55, 0.0, 0, 0, 1),
    (25, 0.0, 30, 0.0, 41, 0.0, 0, 0, 1),
    (33, 0.1, 25, 0.0, 18, 0.0, 0, 0, 1),
    (7, 0.0, 64, 0.0, 48, 0.0, 0, 0, 1),
    (8, 0.0, 3, 0.0, 90, 0.0, 0, 0, 1),
    (3, 0.0, 90, 0.0, 80, 0.0, 0, 0, 1),
    (2, 0.0, 60, 0.0, 70, 0.0, 0, 0, 1),
    # the same: a heading and the items of a plain list
    (4, 0.0, 0, 0.0, 3, 0.0, 0, 0, 1),
    (3, 0.0, 4, 0.0, 2, 0.0, 0, 0, 1),
    (2, 0.0, 3, 0.0, 3, 0.0, 0, 0, 1),
    (3, 0.0, 2, 0.0, 0, 0.0, 0, 0, 1),
    # menus, link lists and stray short lines outside an article
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 0, 0),
    (2, 1.0, 1, 1.0, 3, 1.0, 0, 0, 0),
    (3, 1.0, 2, 1.0, 8, 0.0, 0, 0, 0),
    (5, 0.8, 40, 0.0, 4, 1.0, 0, 0, 0),
    (12, 0.9, 5, 0.8, 11, 0.9, 0, 0, 0),
    (30, 0.9, 12, 0.9, 25, 0.8, 0, 0, 0),
    (4, 0.0, 2, 1.0, 2, 1.0, 0, 0, 0),
    # menus, adverts, notices, comments and footers, inside a main element or not
    (1, 1.0, 0, 0.0, 1, 1.0, 1, 0, 0),
    (2, 1.0, 1, 1.0, 12, 0.0, 1, 0, 0),
    (12, 0.0, 2, 1.0, 9, 0.0, 1, 0, 0),
    (45, 0.0, 12, 0.0, 6, 0.0, 1, 0, 0),
    (150, 0.0, 80, 0.0, 30, 0.0, 1, 0, 0),
    (10, 0.1, 60, 0.0, 0, 0.0, 1, 0, 0),
    (20, 0.0, 75, 0.0, 35, 0.0, 1, 1, 0),
    (64, 0.0, 20, 0.0, 71, 0.0, 1, 1, 0),
    (3, 0.0, 90, 0.0, 44, 0.0, 1, 1, 0),
    (5, 1.0, 3, 0.0, 6, 1.0, 1, 1, 0),
    (110, 0.05, 5, 1.0, 15, 0.0, 1, 1, 0),
    (1, 0.0, 2, 0.0, 60, 0.0, 1, 1, 0),
    (9, 0.0, 9, 0.0, 9, 0.0, 1, 1, 0),
    (9, 0.0, 9, 0.0, 9, 0.0, 1, 0, 0),
    (300, 0.0, 1, 0.0, 1, 0.0, 1, 0, 0),
)


@lru_cache
def block_classifier(labelled: tuple[tuple[float, ...], ...] = LABELLED_BLOCKS) -> Tree:
    """A decision tree over ``FEATURES``; the last value of each labelled row is 1 for article text."""
    table = np.array(labelled, float)
    return fit_tree(table[:, :-1], table[:, -1], least=1)


def main_text(html: str | None, classifier: Tree | None = None) -> str:
    """The article's blocks in page order, one per line; empty if there is none.

    On a page with an ``article`` or ``main`` element, text outside that element is
    not part of it. Names such as ``content`` only help to judge the blocks inside.
    """
    texts, x, inside = blocks_of(html)
    if not texts:
        return ""
    chosen = (classifier or block_classifier()).predict(x) >= 0.5
    if (chosen & inside).any():
        chosen &= inside
    return "\n".join(t for t, keep in zip(texts, chosen) if keep)


def with_main_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of each page; a null page gives an empty text.

    An existing column ``into`` is replaced.
    """
    classifier = block_classifier()

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(h, classifier) for h in batch], dtype=object)

    return pages.withColumn(into, extract.asNondeterministic()(F.col(html)))
