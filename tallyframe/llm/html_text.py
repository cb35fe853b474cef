"""The main text of web pages, found by gradient-boosted trees over the elements of a page.

Every element is described by its tag, its attributes' words, its depth, its
siblings and how dense text, links and markup are below it. The trees learn
from pages that mark their article themselves; each such page is also shown
with its telling tags replaced, so that pages without them are read as well.
The elements to keep are then chosen for the whole page at once: nothing is
kept inside an element that goes.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.boosting import BoostedTrees
from tallyframe.llm.hashing import batches
from tallyframe.llm.labelled import drawn
from tallyframe.llm.tables import read_table, stored

#: Pages to learn from, at most, unless a caller says otherwise.
MOST_PAGES = 600

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold text to read.
UNREAD = set("script style head title noscript template svg iframe object canvas audio video button select textarea".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Tags that say what an element is for, and words of ids and classes that do.
ARTICLE_TAGS, OTHER_TAGS = {"article", "main"}, {"nav", "header", "footer", "aside", "menu", "dialog"}
GOOD_WORDS = set("article content post entry body main story text".split())
BAD_WORDS = set(
    "ad ads advert advertisement banner sponsor sponsored promo cookie consent notice alert popup modal nav navbar menu breadcrumb breadcrumbs sidebar "
    "side widget related recommended share social footer header masthead comment comments reply replies respond newsletter subscribe login search pager pagination tags".split()
)
GROUPS = ("p", "h1 h2 h3 h4 h5 h6", "li dd dt", "ul ol dl", "table tbody thead tr td th", "div section", "a", "article main", "nav menu", "header", "footer", "aside dialog", "blockquote pre figure")
GROUP_OF = {tag: i for i, tags in enumerate(GROUPS) for tag in tags.split()}
#: What an opening tag closes when it was left open.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}}


@dataclass
class Element:
    tag: str
    parent: int
    depth: int
    place: int  # among its siblings
    words: frozenset[str]
    children: int = 0
    own: int = 0  # characters directly in it


@dataclass
class Page(HTMLParser):
    """A page's elements, parents first, and its pieces of text: ``(element, block, text)``."""

    elements: list[Element] = field(default_factory=lambda: [Element("body", -1, 0, 0, frozenset())])
    pieces: list[tuple[int, int, str]] = field(default_factory=list)

    def __post_init__(self):
        super().__init__(convert_charrefs=True)
        self.open, self.block, self.unread, self.tags = [0], 0, 0, Counter()

    def close_to(self, depth: int) -> None:
        for n in self.open[depth:]:
            self.block += self.elements[n].tag not in INLINE
            self.unread -= self.elements[n].tag in UNREAD
            self.tags[self.elements[n].tag] -= 1
        del self.open[depth:]

    def innermost(self, tags: set[str], within: set[str] = frozenset()) -> int:
        """How deep the innermost open element of ``tags`` is, 0 if there is none inside ``within``."""
        if not any(self.tags[tag] for tag in tags):
            return 0
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.elements[self.open[depth]].tag
            if tag in tags:
                return depth
            if tag in within:
                break
        return 0

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            return
        if tag not in INLINE:
            self.block += 1
            if tag in CLOSES:
                depth = self.innermost(CLOSES[tag], HOLDS.get(tag, frozenset()))
            else:
                depth = self.innermost({"p"}, {"td", "th", "button", "object"})
            if depth:
                self.close_to(depth)
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            return
        parent = self.elements[self.open[-1]]
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop"))
        words = frozenset(w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names)) if names else frozenset()
        self.elements.append(Element(tag, self.open[-1], len(self.open), parent.children, words))
        parent.children += 1
        self.open.append(len(self.elements) - 1)
        self.tags[tag] += 1
        self.unread += tag in UNREAD

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in ("path", "circle", "rect", "use"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag == "br":
            return
        depth = self.innermost({tag})
        if depth:
            self.close_to(depth)

    def handle_data(self, data):
        if not self.unread:
            self.pieces.append((self.open[-1], self.block, data))
            self.elements[self.open[-1]].own += len(data.strip())


def parsed(html: str | None) -> Page:
    page = Page()
    page.feed(html or "")
    page.close()
    return page


def beside(page: Page) -> np.ndarray:
    """How surely the words of its id and classes put each element beside the main text, from 0 to 1; so does being a form.

    The less of the page's text is below the element, the surer. What holds other
    elements and half of the text or more is a wrapper that only tells what else it has, as ``has-sidebar`` does, or a form around the whole page.
    Text in navigation, headers, footers and the like does not count.
    """
    below = np.array([x.own for x in page.elements], float)
    for i in range(len(below) - 1, 0, -1):
        if page.elements[i].tag not in OTHER_TAGS:
            below[page.elements[i].parent] += below[i]
    wraps = np.array([x.children > 0 or bool(x.words & GOOD_WORDS) for x in page.elements])
    named = np.array([x.tag == "form" or bool(x.words & BAD_WORDS) for x in page.elements])
    return named * np.where(wraps, np.maximum(0, 1 - 2 * below / max(1, below[0])), 1)


def described(page: Page, plain: bool = False) -> np.ndarray:
    """One row of features per element. ``plain`` reads telling tags and paragraphs as ``div``."""
    e = page.elements
    n = len(e)
    text, links, tags, blocks, stops = (np.zeros(n) for _ in range(5))
    before = np.full(n, -1.0)
    seen = 0
    for element, _, piece in page.pieces:
        size = len(piece.strip())
        stops[element] += piece.count(".") + piece.count(",")
        if before[element] < 0:
            before[element] = seen
        seen += size
    for i in range(n - 1, -1, -1):
        text[i] += e[i].own
        if e[i].tag == "a":
            links[i] = text[i]
        if i:
            up = e[i].parent
            text[up] += text[i]
            links[up] += links[i]
            stops[up] += stops[i]
            tags[up] += tags[i] + 1
            blocks[up] += blocks[i] + (e[i].tag not in INLINE and e[i].own > 0)
            if before[i] >= 0 and (before[up] < 0 or before[i] < before[up]):
                before[up] = before[i]
    rows, aside = np.zeros((n, 16)), beside(page)
    for i, x in enumerate(e):
        group = GROUP_OF.get(x.tag, len(GROUPS))
        if plain and x.tag in ARTICLE_TAGS | OTHER_TAGS | {"p"}:
            group = GROUP_OF["div"]
        up = max(0, x.parent)
        above = rows[up, 13:16] if i else (0, 0, 0)
        good, bad = len(x.words & GOOD_WORDS), len(x.words & BAD_WORDS) if aside[i] else 0
        telling = 0 if plain else (x.tag in ARTICLE_TAGS) - (x.tag in OTHER_TAGS)
        rows[i] = (
            group,
            x.depth,
            x.place,
            e[up].children,
            math.log1p(text[i]),
            links[i] / (text[i] + 1),
            text[i] / (tags[i] + 1),
            stops[i] / (text[i] + 1),
            blocks[i],
            text[i] / (seen + 1),
            max(0, before[i]) / (seen + 1),
            text[i] / (text[up] + 1),
            good - bad,
            max(above[0], aside[i]),
            max(above[1], good),
            above[2] if above[2] < 0 else (telling or above[2]),
        )
    return rows


#: Features that depend on the layout of a site: tag, depth, siblings and place in the page.
LAYOUT = [0, 1, 2, 3, 10]


def marked(page: Page) -> np.ndarray | None:
    """Which elements a page itself marks as its article, or None if it marks none."""
    aside = beside(page)
    state = np.zeros(len(page.elements), np.int64)  # 1 inside the article, -1 inside what isn't part of it
    for i, x in enumerate(page.elements[1:], 1):
        up = state[x.parent]
        if up < 0 or x.tag in OTHER_TAGS or aside[i]:
            state[i] = -1
        else:
            state[i] = 1 if up > 0 or x.tag in ARTICLE_TAGS or {"article", "body"} <= x.words else 0
    return state > 0 if (state > 0).any() else None


def named(x: np.ndarray) -> np.ndarray:
    """Log-odds from the words of ids and classes on an element and around it, known without examples.

    They stay within the range of the trees, which can overrule them.
    """
    return np.where(x[:, 13] > 0, -3.5 * x[:, 13], np.where(x[:, 14] > 0, 1.0, 0.0))


def judged(trees: BoostedTrees, x: np.ndarray) -> np.ndarray:
    """The log-odds of each element to be main text, from the trees and the naming words."""
    return np.clip(trees.margin(x), -4, 4) + named(x)


def untaught(pages: list[Page], x: np.ndarray) -> np.ndarray:
    """The log-odds without any examples: from telling tags, naming words and how much of a block's text is links.

    Links and headings are judged by what they stand in, so that a linked word stays in its sentence.
    """
    links, at = x[:, 5].copy(), 0
    for page in pages:
        for i, element in enumerate(page.elements[1:], 1):
            if element.tag in INLINE or GROUP_OF.get(element.tag) == GROUP_OF["h1"]:
                links[at + i] = links[at + element.parent]
        at += len(page.elements)
    return 2 + 4 * x[:, 15] - 4 * links + named(x)


def chosen(page: Page, margin: np.ndarray) -> np.ndarray:
    """The elements to keep: the best total log-odds, weighed by text, with nothing kept inside what goes.

    An element that has only its children's text is kept when they are worth it.
    """
    e, total = page.elements, np.zeros(len(page.elements))
    for i in range(len(e) - 1, -1, -1):
        total[i] += margin[i] * e[i].own**0.5
        if i and total[i] > 0:
            total[e[i].parent] += total[i]
    kept = total > 0
    for i in range(1, len(e)):
        kept[i] &= kept[e[i].parent]
    return kept


def main_text(page: Page, kept: np.ndarray) -> str:
    """The text of the kept elements: white space as one space inside a block, one block a line."""
    lines: dict[int, list[str]] = {}
    for element, block, piece in page.pieces:
        if kept[element]:
            lines.setdefault(block, []).append(piece)
    found = (" ".join("".join(pieces).split()) for pieces in lines.values())
    return "\n".join(line for line in found if line)


def examples(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features, label and weight of the elements of pages that mark their article, each page in both readings.

    In the plain reading the layout is shuffled among the elements, so that
    the trees also learn to tell text by what it is like. Every element is also
    shown as it would be below a comment section or the like, where text that
    reads like an article is none.
    """
    for record in batches(records, "html", 4 << 20):
        x, y, w, keys = [np.empty((0, 16))], [np.empty(0)], [np.empty(0)], []
        for html, key in zip(record["html"].to_pylist(), record["key"].to_pylist()):
            page, rng = parsed(html), np.random.default_rng(zlib.crc32(html.encode()))
            labels = marked(page)
            if labels is not None:
                for plain in (False, True):
                    rows = described(page, plain)
                    if plain:
                        rows[:, LAYOUT] = rows[rng.permutation(len(rows))][:, LAYOUT]
                    below = rows.copy()
                    below[:, 12] -= rng.integers(0, 2, len(rows))
                    below[:, 13] = np.maximum(below[:, 13], rng.uniform(0.2, 1, len(rows)))
                    x += [rows, below]
                    keys += [key] * 2 * len(rows)
                    y += [labels, np.zeros(len(rows))]
                    w += [np.array([element.own > 0 for element in page.elements], float)] * 2
        rows = np.column_stack([np.concatenate(x), np.concatenate(y), np.concatenate(w)])
        ends = pa.array(np.arange(0, rows.size + 1, 18), pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(rows.reshape(-1)))], names=["key", "row"])


def learn(pages: DataFrame, most_pages: int = MOST_PAGES) -> BoostedTrees | None:
    """The classifier, from at most ``most_pages`` pages, the same in every run; None if no page marks its article."""
    pages = pages.select("page_id", "html").where("html is not null and page_id is not null")
    sample = pages.join(F.broadcast(drawn(pages.select("page_id"), most_pages, "page_id")), "page_id", "left_semi")
    sample = sample.select("html", F.xxhash64("page_id", "html").alias("key"))
    found = stored(sample.mapInArrow(examples, "key long, row array<double>"), "page-elements").toArrow()
    rows = found["row"].combine_chunks()
    rows = rows.flatten().to_numpy().reshape(-1, 18)[np.argsort(found["key"].to_numpy(), kind="stable")]
    rows = rows[rows[:, 17] > 0]
    return BoostedTrees().fit(rows[:, :16], rows[:, 16], rows[:, 17], named(rows)) if len(rows) else None


def extracted(pages: DataFrame, most_pages: int = MOST_PAGES) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text, for every row; empty for NULL and for pages without any."""
    model = pages.sparkSession.sparkContext.broadcast(learn(pages, most_pages))

    def read(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = model.value
        for record in batches(records, "html", 4 << 20):
            found = [parsed(html) for html in record["html"].to_pylist()]
            x = np.concatenate([described(p) for p in found])
            margin = judged(trees, x) if trees else untaught(found, x)
            cuts = np.cumsum([len(p.elements) for p in found])[:-1]
            texts = [main_text(p, chosen(p, m)) for p, m in zip(found, np.split(margin, cuts))]
            yield pa.RecordBatch.from_arrays([record["page_id"], record["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(read, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extracted(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
