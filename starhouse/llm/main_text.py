"""Extract the main text of web pages by tag-path ratios.

Every piece of text has a path of tags from the root. Content comes in long pieces with much
punctuation under few paths, menus and notices in short ones. For each path the mean length
and the mean punctuation of its pieces are fused into a score; scores are smoothed over
neighbouring pieces, so that a short paragraph between long ones counts as content, and a
threshold selects the content pieces, and the headings right before them belong to them. The
innermost section that holds all of these is the article, and its whole text is kept. What
pages mark as something else (menus, footers, forms, adverts, comments and the like) takes no
part, unless it holds most of the page's sentences: some pages are one form, or name the sidebar
that they lack.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starhouse.llm.frames import with_results
from starhouse.llm.words import in_slices

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?][^>]*>""", re.S)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LEAST_PROSE = 60
_PUNCTUATION = re.compile(r"[.,;:!?。、，！？؟،]")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
RAW = frozenset("script style textarea title noscript template iframe svg math object".split())
OTHER_TAGS = frozenset("head nav footer aside form menu dialog button select".split())
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored banner promo cookie cookies consent notice alert popup modal comment comments disqus "
    "respond sidebar menu nav navbar navigation breadcrumb breadcrumbs pagination pager footer contentinfo complementary search share sharing social related "
    "newsletter subscribe signup login toolbar widget dialog masthead".split()
)
ARTICLE = frozenset(("article", "main"))
PARAGRAPH = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre figure figcaption td th tr".split()) | INLINE
CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())
NEVER_CONTENT = frozenset("head nav footer aside menu dialog button select".split())
READERS = frozenset("comment comments disqus respond".split())
SHARING = frozenset("share sharing social".split())
ABSENT = frozenset("no not has with without".split())  # `no-sidebar` names a page, not its sidebar

# What the markup says of an element.
CONTENT, OTHER, OTHER_UNLESS_MOST, OTHER_UNLESS_PROSE = range(4)


def _marked_as(tag: str, attributes: str, in_article: bool) -> int:
    """Whether an element is marked as something other than content, and what may still make it content."""
    if tag in NEVER_CONTENT:
        return OTHER
    if tag in OTHER_TAGS or tag == "header" and not in_article:
        return OTHER_UNLESS_MOST
    if not attributes or tag in ("html", "body") or tag in ARTICLE:
        return CONTENT
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower().split()
    words = {w for name in names if (own := re.split("[_-]+", name))[0] not in ABSENT for w in own} & OTHER_NAMES
    if _HIDDEN.search(attributes) or not READERS.isdisjoint(words):
        return OTHER
    return (OTHER_UNLESS_PROSE if in_article and words <= SHARING else OTHER_UNLESS_MOST) if words else CONTENT


class Page:
    """The elements of a page in the order of their start tags, and its pieces of text.

    An element is a number; those within it follow it up to its end. Each has the number of its tag
    path and of the section that it lies in, so a page takes memory in proportion to its length."""

    def __init__(self, page: str):
        self.parents, self.marks, self.ends, self.sections, self.articles, self.path_of = [0], [CONTENT], [0], [0], [False], [0]
        self.paths, self.headings = {}, [False]
        self.texts: list[str] = []
        self.places: list[int] = []
        self.fresh: list[bool] = []
        self._read(page)
        self.sizes = np.array([len(" ".join(t.split())) for t in self.texts], float)
        self.points = np.array([len(_PUNCTUATION.findall(t)) for t in self.texts], float)

    def _open(self, tag: str, attributes: str, parent: int) -> int:
        """Number a new element."""
        above = self.articles[parent]
        self.marks.append(_marked_as(tag, attributes, above))
        self.parents.append(parent)
        self.ends.append(0)
        self.articles.append(above or tag in ARTICLE)
        self.sections.append(self.sections[parent] if above or tag in PARAGRAPH else len(self.parents) - 1)  # an article isn't divided
        path = self.path_of[parent], tag
        if path not in self.paths:
            self.paths[path] = len(self.headings)
            self.headings.append(self.headings[path[0]] or tag in HEADINGS)
        self.path_of.append(self.paths[path])
        return len(self.parents) - 1

    def _read(self, page: str) -> None:
        stack, opened, at, fresh = [("", 0)], Counter(), 0, True

        def text(to: int) -> bool:
            if to > at:
                self.texts.append(html.unescape(page[at:to]))
                self.places.append(stack[-1][1])
                self.fresh.append(fresh)
            return fresh and to <= at

        def close(depth: int) -> None:
            for tag, number in stack[depth:]:
                opened[tag] -= 1
                self.ends[number] = len(self.parents)
            del stack[depth:]

        while match := _TAG.search(page, at):
            fresh = text(match.start())
            at = match.end()
            tag = (match[2] or match[5] or "").lower()
            if not tag:
                continue
            fresh = fresh or tag not in INLINE
            if match[1] or match[4]:
                if opened[tag]:
                    close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag))
            elif tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = end.end() if end else at if tag == "noscript" else len(page)
            elif tag not in VOID:
                if tag in CLOSES_ITSELF and opened[tag]:  # a new paragraph ends an open one
                    depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag or stack[i][0] not in INLINE), 0)
                    if stack[depth][0] == tag:
                        close(depth)
                attributes = match[3] or match[6] or ""
                if not attributes.endswith("/") or tag in INLINE:
                    stack.append((tag, self._open(tag, attributes, stack[-1][1])))
                    opened[tag] += 1
        text(len(page))
        close(0)

    def content(self) -> np.ndarray:
        """The pieces outside elements that the markup sets apart from the content.

        An element that holds most of the page's sentences is content whatever it is called, and so
        is prose among the sharing links of an article."""
        sums = [np.concatenate([[0], np.cumsum(np.bincount(self.places, x, len(self.parents)))]) if self.texts else np.zeros(len(self.parents) + 1) for x in (self.sizes, self.points)]
        other = [False] * len(self.parents)
        for i, (mark, parent) in enumerate(zip(self.marks, self.parents)):
            if mark in (OTHER_UNLESS_MOST, OTHER_UNLESS_PROSE):
                size, points = (x[self.ends[i]] - x[i] for x in sums)
                most = points >= 0.8 * sums[1][-1] > 0 and size >= 0.5 * sums[0][-1]
                mark = CONTENT if most or mark == OTHER_UNLESS_PROSE and size >= LEAST_PROSE and points else OTHER
            begins_article = self.articles[i] and not self.articles[parent]
            other[i] = mark == OTHER or other[parent] and not begins_article
        return np.flatnonzero(~np.array(other)[self.places]) if self.texts else np.zeros(0, int)

    def covering(self, section: int, place: int) -> int:
        """The smallest section that holds both a section and the element `place`."""
        while not section <= place < self.ends[section]:
            section = self.sections[self.parents[section]]
        return section


def _article(page: Page, pieces: np.ndarray) -> np.ndarray:
    """The pieces of the smallest section that holds all text on content paths and its headings."""
    sizes, places = page.sizes[pieces], np.array(page.places)[pieces]
    if not sizes.any():
        return pieces[:0]
    _, path = np.unique(paths := np.array(page.path_of)[places], return_inverse=True)
    nodes = np.maximum(1, np.bincount(path, sizes > 0))
    fused = np.log1p(np.bincount(path, sizes) / nodes) * (1 + np.log1p(np.bincount(path, page.points[pieces]) / nodes))
    kernel = np.exp(-np.arange(-2, 3) ** 2 / 2)
    scores = np.convolve(np.pad(fused[path], 2, "edge"), kernel / kernel.sum(), "valid")
    least, section, follows = min(scores.max(), scores.mean()), None, False
    for score, size, place, of in zip(scores[::-1], sizes[::-1], places[::-1].tolist(), paths[::-1]):
        if size:
            inside = section is not None and section <= place < page.ends[section]
            follows = score >= least or inside or follows and page.headings[of]
            if follows:
                section = page.sections[place] if section is None else page.covering(section, place)
    return pieces[(places >= section) & (places < page.ends[section])]


def main_text(page: str | None) -> str:
    """The article of one page: blocks in page order joined by one space, no runs of white space."""
    read = Page(page or "")
    pieces = read.content()
    inside = [p for p in pieces.tolist() if read.sections[read.places[p]]]
    found = _article(read, np.array(inside, int) if inside else pieces)
    return " ".join("".join(" " * read.fresh[p] + read.texts[p] for p in found.tolist()).split())


def extract_main_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Add main_text to `pages`, from the whole markup in `column`.

    A null or empty page, or one without content, gives ''. Markup that is cut off or badly
    nested is read as far as it goes; text without any markup is content. Repeated rows get
    the same text. Other columns pass through; one named main_text is replaced."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, dict]]:
        for batch in in_slices(batches, column):
            yield batch, {"main_text": pa.array([main_text(x) for x in batch.column(column).to_pylist()], pa.string())}

    return with_results(pages, "main_text string", work)
