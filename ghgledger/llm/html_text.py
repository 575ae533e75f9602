"""The main text of web pages by tree scoring.

Every block of text gives points for its length and commas, less the share of it that is
links, to the elements around it: all to the nearest, fewer to those further out.  The
element with the most points holds the article; siblings that score well belong to it.
Forms and elements named like page furniture are left out, unless they hold the page itself.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset "
                   "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section "
                   "summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
DROPPED = frozenset("aside button canvas dialog footer head iframe menu nav noscript object script select style "
                    "svg template textarea title".split())
#: All that a head may hold; anything else ends it.
METADATA = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words in a class, an id or a role that mark what is not part of an article.
UNRELATED = frozenset("ad ads adverts advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
                      "consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation "
                      "newsletter notice notification pagination popup promo promoted related replies reply search share "
                      "sidebar social sponsor sponsored subscribe toolbar widget".split())
#: An opening tag of the key ends an open element of these kinds, up to the nearest list or table.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}}
LIMITS = frozenset("ul ol dl table body html".split())
WHOLE = frozenset("html body article main".split())
LEVELS = 5


class _Element:
    """An open tag.  ``holder`` is the nearest block around it, itself included; ``depth`` counts the tags around it."""

    __slots__ = ("tag", "parent", "depth", "holder", "dropped", "doubtful", "points", "size", "filled", "titled", "out", "region")

    def __init__(self, tag: str, parent: _Element | None, dropped: bool, doubtful: bool = False):
        self.tag, self.parent, self.dropped, self.doubtful = tag, parent, dropped, doubtful
        self.depth = parent.depth + 1 if parent else 0
        self.holder: _Element = parent.holder if parent and tag not in BLOCKS else self
        self.points, self.size, self.filled, self.titled, self.out = 0.0, 0, False, False, False
        self.region: _Element | None = None


class _Page(HTMLParser):
    """Collects the elements of a page, and its blocks as (element, text, characters in links)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.at = self.root = _Element("", None, False)
        self.elements = [self.root]
        #: The open elements of each tag, the innermost last.
        self.open: dict[str, list[_Element]] = {}
        self.blocks: list[tuple[_Element, str, int]] = []
        self.text: list[str] = []
        self.linked = self.links = 0

    def parse_comment(self, i: int, report: bool = True) -> int:
        """Where the comment at ``i`` ends; one that is never closed takes the rest of the page."""
        end = super().parse_comment(i, report)
        return end if end >= 0 else len(self.rawdata)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Where a section such as ``<![if x]>`` ends: at its first ``>``, as in browsers."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                self.blocks.append((self.at.holder, text, self.linked))
            self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.at.tag == "head" and tag not in METADATA:
            self.end_element({"head"}, frozenset())
        if tag in BLOCKS:
            self.end_block()
            self.end_element({"p"}, BLOCKS - {"p"})
            if tag in CLOSED_BY:
                self.end_element(CLOSED_BY[tag], LIMITS)
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        self.links += tag == "a"
        dropped = tag in DROPPED or any(k == "hidden" for k, _ in attrs) and tag not in WHOLE
        marked = not dropped and self.unrelated(tag, attrs)
        # A block may turn out to hold the whole page; parts of a line can't.
        doubtful = marked and tag in BLOCKS and tag != "header"
        self.at = _Element(tag, self.at, self.at.dropped or dropped or marked and not doubtful, doubtful)
        self.elements.append(self.at)
        self.open.setdefault(tag, []).append(self.at)

    def unrelated(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag == "form":
            return True
        if tag in WHOLE:
            return False
        names = re.split(r"[^a-z]+", " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower())
        if tag == "header" or "header" in names:
            # The header of an article has its title, that of a page does not.
            return not self.open.get("article")
        return not UNRELATED.isdisjoint(names)

    def end_element(self, tags: set[str], limits: frozenset[str]) -> None:
        """Close the nearest open element of ``tags`` unless one of ``limits`` stands before it."""
        nearest = max((self.open[t][-1] for t in tags if self.open.get(t)), key=lambda e: e.depth, default=None)
        if nearest is None or any(self.open[t][-1].depth > nearest.depth for t in limits if self.open.get(t)):
            return
        while self.at is not nearest.parent:
            self.links -= self.at.tag == "a"
            self.open[self.at.tag].pop()
            self.at = self.at.parent

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        if tag not in VOID:
            self.end_element({tag}, frozenset() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        if self.at.tag == "head" and data.strip():
            self.end_element({"head"}, frozenset())
        if not self.at.dropped:
            self.text.append(data)
            if self.links:
                self.linked += len(data)


def _without_furniture(page: _Page) -> list[tuple[_Element, str, int]]:
    """The blocks outside doubtful elements that do not hold the page itself.

    One holds the page if it has most of the text.  A long list of comments has that too, but
    then the title and a fair part of the text stand outside.
    """
    for element, text, linked in page.blocks:
        element.size += len(text) - linked
        element.filled = True
    for e in reversed(page.elements):
        e.titled = e.titled or e.filled and e.tag in ("h1", "main")
        if e.parent:
            e.parent.size += e.size
            e.parent.filled = e.parent.filled or e.filled
            e.parent.titled = e.parent.titled or e.titled
    total, titled = page.root.size, page.root.titled
    for e in page.elements:
        e.out = (e.parent is not None and e.parent.out or e.doubtful and (
            2 * e.size <= total or titled and not e.titled and 10 * (total - e.size) >= e.size))
    return [b for b in page.blocks if not b[0].out]


def main_text(html: str) -> str:
    """The article of a page, one line for each block; empty if there is none."""
    page = _Page()
    # A tag that the page breaks off in is none.
    broken = re.compile("<[A-Za-z/!?]").search(html, html.rfind(">") + 1)
    page.feed(html[: broken.start()] if broken else html)
    page.close()
    page.end_block()
    blocks = _without_furniture(page)
    best = None
    for element, text, linked in blocks:
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * max(0.0, 1 - linked / len(text))
        around = element.parent if element.tag in HEADINGS or element.tag == "p" else element
        for level in range(1, LEVELS + 1):
            if around is None:
                break
            around.points += points / level
            if best is None or around.points > best.points:
                best = around
            around = around.parent
    if best is None:
        return ""
    # An article is taken whole, with its title and all its sections.
    around = best
    while around:
        if around.tag == "article":
            best = around
        around = around.parent
    # Each element belongs to the best one or to one of its siblings, or to neither.
    for e in page.elements:
        e.region = e if e is best or e.parent is best.parent else e.parent and e.parent.region
    return "\n".join(text for element, text, linked in blocks if _belongs(element.region, best, linked <= len(text) / 4))


def _belongs(region: _Element | None, best: _Element, few_links: bool) -> bool:
    """Whether a block of ``region`` is in the best element or in a sibling that is part of the article."""
    if region is None or region is best:
        return region is best
    plain = region.tag == "p" or region.tag in HEADINGS
    return few_links and (plain or region.points >= max(3.0, best.points / 5))


def html_text(html: Column) -> Column:
    """The main text of each page; empty for null pages and for those without any."""

    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "") for p in pages], pa.string())

    return extracted(html)
