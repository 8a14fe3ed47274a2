"""Main text of web pages by a minimum cut between content and boilerplate.

A page becomes a graph of its text blocks. A small linear classifier rates each block by itself,
from what its surrounding elements are for, its length, its links and its punctuation. The rating
ties the block to the content or the boilerplate side. Neighbours in the page, and blocks of the
same parent element, are tied to each other, more strongly inside one element. The cheapest cut
that separates both sides then labels all blocks at once, so a one-word paragraph stays in its
article and a long advert beside it does not.

Names such as ``has-header`` or ``no-sidebar`` often stand on an element around the whole page. What an
element is called therefore says nothing about its text if it holds a main element or an article, unless the
name is that of a section with articles of its own, such as comments.

Defined results: a null or empty page has an empty text. Unclosed elements end where a browser would
end them or with the element around them. Every input row gives one result row.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.tables import read

# Elements whose text is never shown as such, void elements, and those that do not end a block.
HIDDEN = {"head", "title", "script", "style", "template", "noscript", "svg", "iframe", "object", "canvas", "textarea",
          "select", "button", "datalist"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr"}
# What a head may hold; anything else ends it. Elements of other languages, which a slash may close, and what ends them.
IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
FOREIGN, FOREIGN_TEXT = {"svg", "math"}, {"foreignobject", "desc", "title", "annotation-xml"}
ENDS_FOREIGN = {"b", "big", "blockquote", "body", "br", "center", "code", "dd", "div", "dl", "dt", "em", "embed", "h1", "h2",
                "h3", "h4", "h5", "h6", "head", "hr", "i", "img", "li", "menu", "ol", "p", "pre", "ruby", "s", "small", "span",
                "strong", "strike", "sub", "sup", "table", "tt", "u", "ul", "var"}
# Open elements that a start tag ends. The search for them passes through these elements, or up to the table.
_CELLS = {"td", "th", "caption", "colgroup"}
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": _CELLS | {"tr"}} | {
    part: _CELLS | {"tr", "thead", "tbody", "tfoot"} for part in ("thead", "tbody", "tfoot")}
PASSED = INLINE | {"p", "div", "address"}
# What elements are for, by tag, role, class or id.
CONTENT_TAGS, OTHER_TAGS = {"article", "main"}, {"nav", "footer", "aside", "form", "menu", "dialog"}
CONTENT_NAMES = re.compile(r"(?:^|[\s_-])(?:article|main|content|post|entry|story)(?:$|[\s_-])", re.I)
OTHER_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|"
    r"nav\w*|menu|breadcrumbs?|pagination|pager|sidebar|side|widget|header|masthead|footer|comments?|replies|respond|disqus|"
    r"share|sharing|social|related|recommended|login|signup|search|complementary|contentinfo)(?:$|[\s_-])", re.I)

# Sections beside the main text that may hold articles of their own. The latter names also stand on whole pages.
SIDE_ARTICLES = re.compile(r"(?:^|\s)(?:comments?|replies|respond|disqus|related|recommended)(?:$|[\s_-])", re.I)
SIDE_OR_PAGE = re.compile(r"(?:^|\s)(?:sidebar|side|widget|ads?|advert\w*|sponsor\w*|promo\w*|popup|modal)(?:$|[\s_-])", re.I)

# Ratings: positive speaks for content.
INSIDE_CONTENT, INSIDE_OTHER, ALL_LINKS, LONG, SENTENCE, BASE = 4.0, -12.0, -3.0, 1.5, 0.5, -0.5
SAME_PARENT, NEXT_ELSEWHERE = 0.8, 0.1


class _Blocks(HTMLParser):
    """Collects the text blocks of a page as (text, rating, parent element).

    The rating is complete after ``close``, when it is known what each element holds.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, float, int]] = []
        # Open elements: tag, number, whether hidden, links or not.
        self.open: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]
        # All elements by number: tag, class, id and role, number of the parent.
        self.elements: list[tuple[str, str, int]] = [("", "", 0)]
        self.pieces, self.linked = [], 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Browsers take ``<![`` and all up to the next ``>`` for a comment, whatever it says."""
        return self.rawdata.find(">", i) + 1 or -1

    def _end_block(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            if text:
                parent = next(e for e in reversed(self.open) if e[0] not in INLINE and e[0] != "p")
                rating = BASE + LONG * min(len(text) / 100, 1) + ALL_LINKS * min(self.linked / len(text), 1)
                self.blocks.append((text, rating + SENTENCE * (text[-1] in ".!?…。"), parent[1]))
            self.pieces, self.linked = [], 0

    def _end_before(self, tag: str) -> None:
        """End the open elements that a browser ends at this start tag, other than paragraphs."""
        if self.open[-1][0] == "head" and tag not in IN_HEAD or tag == "body":
            self._end_head()
        if self.open[-1][2] and tag in ENDS_FOREIGN:
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k][0] in FOREIGN:
                    del self.open[k:]
                elif self.open[k][0] in FOREIGN_TEXT:
                    break
        if tag in ENDS:
            in_list = tag in ("li", "dt", "dd")
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k][0] in ENDS[tag]:
                    del self.open[k:]
                elif self.open[k][0] not in PASSED if in_list else self.open[k][0] == "table":
                    break

    def _end_head(self) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == "head":
                del self.open[k:]

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self._end_block()
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k][0] == "p":
                    del self.open[k:]
                elif self.open[k][0] not in INLINE:
                    break
        elif tag == "br":
            self.pieces.append(" ")
        self._end_before(tag)
        if tag in VOID:
            return
        _, around, hidden, link = self.open[-1]
        names = " ".join(value for name, value in attrs if value and name in ("class", "id", "role")) if attrs else ""
        self.open.append((tag, len(self.elements), hidden or tag in HIDDEN, link or tag == "a"))
        self.elements.append((tag, names, around))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        # Outside foreign elements, browsers ignore the closing slash.
        if tag not in VOID and any(element[0] in FOREIGN for element in self.open):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self._end_block()
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break
            if tag in INLINE and self.open[k][0] not in INLINE:
                break

    def handle_data(self, data):
        if self.open[-1][0] == "head" and not data.isspace():
            self._end_head()
        if not self.open[-1][2]:
            self.pieces.append(data)
            if self.open[-1][3]:
                self.linked += len(data)

    def close(self):
        super().close()
        self._end_block()
        purposes = self._purposes()
        self.blocks = [(text, rating + purposes[parent], parent) for text, rating, parent in self.blocks]

    def _purposes(self) -> list[float]:
        """Ratings of what each element is for."""
        named = [bool(names and OTHER_NAMES.search(names)) for _, names, _ in self.elements]
        # Main elements and articles in each element. Parents have lower numbers than what they hold.
        mains = [int(tag == "main") for tag, _, _ in self.elements]
        articles = [int(tag == "article" and not other) for (tag, _, _), other in zip(self.elements, named)]
        for k in range(len(self.elements) - 1, 0, -1):
            tag, names, around = self.elements[k]
            if tag == "main" and not articles[k]:
                articles[k] = 1  # it is one article itself
            if (mains[k] or articles[k]) and tag not in HIDDEN and (tag not in OTHER_TAGS or tag == "form"):
                mains[around] += mains[k]
                if not (named[k] and SIDE_ARTICLES.search(names)):
                    articles[around] += articles[k]
        purposes = [0.0]
        for k, (tag, names, around) in enumerate(self.elements[1:], 1):
            purpose = purposes[around]
            # A form may hold the whole page, too.
            other = (named[k] or tag == "form") and not (
                tag in ("html", "body") or mains[k] or articles[k] and not SIDE_ARTICLES.search(names)
                and (articles[k] == articles[0] or not SIDE_OR_PAGE.search(names)))
            if other or tag in OTHER_TAGS and tag != "form" or tag == "header" and purpose <= 0:
                purpose = INSIDE_OTHER
            elif purpose == 0 and (tag in CONTENT_TAGS or names and CONTENT_NAMES.search(names)):
                purpose = INSIDE_CONTENT
            purposes.append(purpose)
        return purposes


def content_side(ratings: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which blocks a minimum cut leaves on the content side, by maximum flow.

    A positive rating is the capacity from the content terminal, a negative one that to the
    other; ties (a, b, capacity) hold both ways.
    """
    n = len(ratings)
    near: list[dict[int, float]] = [{} for _ in range(n)]
    for a, b, capacity in ties:
        near[a][b] = near[a].get(b, 0) + capacity
        near[b][a] = near[b].get(a, 0) + capacity
    # A block rated more strongly than all its ties together keeps its side, and passes its ties on as ratings.
    rest, side = list(ratings), [None] * n
    waiting = deque(range(n))
    while waiting:
        k = waiting.popleft()
        if side[k] is None and abs(rest[k]) > sum(near[k].values()):
            side[k] = rest[k] > 0
            for other, capacity in near[k].items():
                del near[other][k]
                rest[other] += capacity if side[k] else -capacity
                waiting.append(other)
            near[k] = {}
    undecided = [k for k in range(n) if side[k] is None]
    # Augmenting paths from blocks with supply to blocks with demand, always a shortest one.
    while True:
        before: dict[int, int | None] = {k: None for k in undecided if rest[k] > 1e-9}
        queue, end = deque(before), None
        while queue and end is None:
            k = queue.popleft()
            for other, capacity in near[k].items():
                if capacity > 1e-9 and other not in before:
                    before[other] = k
                    if rest[other] < -1e-9:
                        end = other
                        break
                    queue.append(other)
        if end is None:
            break
        path = [end]
        while before[path[-1]] is not None:
            path.append(before[path[-1]])
        steps = list(zip(path[1:], path))
        flow = min(rest[path[-1]], -rest[end], *(near[a][b] for a, b in steps))
        for a, b in steps:
            near[a][b] -= flow
            near[b][a] += flow
        rest[path[-1]] -= flow
        rest[end] += flow
    # What supply still reaches is content; so is a block that a cut may put on either side and that is rated well.
    return [(k in before) if side[k] is None else side[k] for k in range(n)]


def main_text(html: str) -> str:
    """The blocks of a page's main text, with a blank line between them."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    ties, last_of = [], {}
    for k, (_, _, parent) in enumerate(parser.blocks):
        if k and parser.blocks[k - 1][2] != parent:
            ties.append((k - 1, k, NEXT_ELSEWHERE))
        if parent in last_of:
            ties.append((last_of[parent], k, SAME_PARENT))
        last_of[parent] = k
    kept = content_side([rating for _, rating, _ in parser.blocks], ties)
    return "\n\n".join(text for (text, _, _), keep in zip(parser.blocks, kept) if keep)


def extract(pages: DataFrame, html_col: str = "html", name: str = "text") -> DataFrame:
    """The same rows with the main text of their page in the column ``name``."""

    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(html) if html else "" for html in batch.to_pylist()], pa.string())

    return pages.withColumn(name, F.arrow_udf(texts, "string")(F.col(html_col)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every crawled page, without menus, adverts and other boilerplate."""
    texts = extract(read(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
