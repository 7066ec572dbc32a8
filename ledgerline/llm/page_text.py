"""Main text of web pages: text-to-tag ratios of streamed parser events, smoothed and clustered.

The standard library's parser turns a page into blocks.  Article blocks hold
much text for few tags; smoothed over their neighbours, their ratios stand out.
Where most of them lie in article or main elements, these are the article;
otherwise it is the smallest container that holds them all and the page's title.
All its text blocks are returned, short ones too, except for page furniture.
Names of elements that furniture and articles have in common, such as
"discussion", only count where the ratio is that of furniture.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements that never close.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run on within a line of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that are pieces of a running text, never the container of a whole one.
PIECES = frozenset("blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split())
#: Elements whose text is not part of an article.
FURNITURE = frozenset("aside button canvas datalist dialog footer head iframe menu nav noscript object script select style svg template textarea title".split())
#: Words in class, id or role that mark such elements, unless these hold most of the article.
FURNITURE_NAMES = frozenset("""
ad ads advert adverts advertisement advertising sponsored sponsor promo promotion sidebar nav navbar breadcrumb breadcrumbs masthead
cookie cookies consent notice notices popup modal overlay newsletter subscribe signup widget pagination complementary contentinfo
""".split())
#: Words that articles use for parts of their own, too: these mark furniture only where little text comes on many tags.
POSSIBLE_NAMES = frozenset("""
alert banner dialog discussion footer form header login menu navigation recommended related replies search share sharing social toolbar
""".split())
#: Readers' comments are often longer than the article, so they have to hold nearly all text to count as it.
DISCUSSION_NAMES = frozenset("comment comments respond disqus".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SMOOTHING_BLOCKS = 1.5
_NAMES = re.compile(r"[a-z]+")
#: Names of an article's own header and parts, and names that tell what a layout has or lacks.
_ARTICLE_HEADER = re.compile(r"(?<![a-z])(?:entry|post|article|story)[-_]+header(?![a-z])")
_NO_FURNITURE = re.compile(r"(?<![a-z])(?:has|no|with|without|entry)[-_]\S*")


class _Blocks(HTMLParser):
    """Text blocks of a page with their number of tags and the elements around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parents, self.kinds = [-1], ["#page"]
        #: Elements named like furniture: the one around each, the share of the article that makes it no furniture,
        #: and whether much text for its tags does so, too.
        self.named: list[tuple[int, float, bool]] = [(0, 0.0, False)]
        self.named_tags = [0]
        self.open: list[tuple[str, int, bool, int]] = [("#page", 0, False, 0)]
        self.texts: list[str] = []
        self.tags: list[int] = []
        self.within: list[int] = []
        self._blocks: list[tuple[int, list[tuple[str, int, int]]]] = []
        self._parts: list[tuple[str, int, int]] = []
        self._tags = 0

    def end_block(self) -> None:
        if self._parts:
            self._blocks.append((self._tags, self._parts))
            self._parts, self._tags = [], 0

    def drop_furniture(self) -> None:
        """Fills texts, tags and within from all blocks, without the elements that only hold furniture."""
        whole = np.array([(sum(len(x[0].strip()) for x in parts), tags) for tags, parts in self._blocks]).reshape(-1, 2)
        _, least = region_ratios(*whole[whole[:, 0] > 0].T)
        inside = _within(self, [k in ("article", "main") for k in self.kinds])
        sizes = np.zeros((2, len(self.named)))  # of the text in articles, and of all text
        for _, parts in self._blocks:
            for text, holder, name in parts:
                size = len(text.strip())
                sizes[:, name] += size * inside[holder], size
        for i in range(len(self.named) - 1, 0, -1):  # elements follow those around them
            sizes[:, self.named[i][0]] += sizes[:, i]
            self.named_tags[self.named[i][0]] += self.named_tags[i]
        held = sizes[0] if sizes[0, 0] else sizes[1]
        shown = [True]
        for i, (around, share, by_ratio) in enumerate(self.named[1:], 1):
            dense = by_ratio and sizes[1, i] >= least * self.named_tags[i]
            shown.append(shown[around] and (dense or held[i] > share * held[0]))
        tags = 0
        for more, parts in self._blocks:
            tags += more
            parts = [x for x in parts if shown[x[2]]]
            if text := " ".join("".join(x[0] for x in parts).split()):
                self.texts.append(text)
                self.tags.append(tags)
                self.within.append(parts[-1][1])
                tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        self._tags += 1
        if tag == "br":
            self._parts and self._parts.append((" ", *self._parts[-1][1:]))
        if tag in VOID:
            return
        if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and any(x[0] == tag for x in self.open[-4:]):
            self._close_sibling(tag)
        given = {k: v.lower() for k, v in attrs if k in ("class", "id", "role") and v}
        names = " ".join(given.values())
        _, holder, hidden, name = self.open[-1]
        of_article = (tag == "header" or "header" in names) and (any(x[0] in ("article", "main") for x in self.open) or bool(_ARTICLE_HEADER.search(names)))
        hidden = hidden or tag in FURNITURE or tag == "header" and not of_article
        if not hidden and tag not in ("html", "body", "article", "main"):
            hidden = any(k == "hidden" for k, _ in attrs)
            words = set(_NAMES.findall(_NO_FURNITURE.sub(" ", names))) - {"header" if of_article else ""}
            comments = not DISCUSSION_NAMES.isdisjoint(words)
            certain = tag == "form" or comments or not FURNITURE_NAMES.isdisjoint(words) and not (tag == "section" and set(given) == {"id"})
            certain = certain or given.get("role") in POSSIBLE_NAMES
            if tag not in HEADINGS and (certain or not words.isdisjoint(FURNITURE_NAMES | POSSIBLE_NAMES)):
                self.named.append((name, 0.9 if comments else 0.5, not certain))
                self.named_tags.append(0)
                name = len(self.named) - 1
        self.named_tags[name] += 1
        if tag not in INLINE:
            self.parents.append(holder)
            self.kinds.append(tag)
            holder = len(self.parents) - 1
        self.open.append((tag, holder, hidden, name))

    def _close_sibling(self, tag: str) -> None:
        """An open element of the same kind ends here unless another block lies between."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if self.open[i][0] not in INLINE:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break
            if tag in INLINE and self.open[i][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        _, holder, hidden, name = self.open[-1]
        if not hidden:
            self._parts.append((data, holder, name))


def _smooth(values: np.ndarray) -> np.ndarray:
    reach = int(3 * SMOOTHING_BLOCKS)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING_BLOCKS) ** 2)
    total = np.convolve(np.ones(len(values)), kernel)[reach:reach + len(values)]
    return np.convolve(values, kernel)[reach:reach + len(values)] / total


def region_ratios(sizes: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, float]:
    """Smoothed text-to-tag ratios of blocks, and the least ratio of those that hold content."""
    if not len(sizes):
        return sizes, 0.0
    ratios = _smooth(sizes / np.maximum(1, tags))
    return ratios, min(ratios.max(), ratios.std())


def _within(page: _Blocks, marked: list[bool]) -> np.ndarray:
    """For each element, whether it or one around it is marked."""
    for i in range(1, len(marked)):  # elements follow their parents
        marked[i] = marked[i] or marked[page.parents[i]]
    return np.array(marked)


def main_text(html: str | None) -> str:
    """The article of a page, a block a paragraph; empty without one."""
    page = _Blocks()
    page.feed(html or "")
    if page.rawdata.startswith("<!--"):  # a comment that never ends
        page.rawdata = ""
    page.close()
    page.end_block()
    page.drop_furniture()
    if not page.texts:
        return ""
    sizes = np.array([len(x) for x in page.texts])
    ratios, least = region_ratios(sizes, np.array(page.tags))
    chosen = ratios >= least
    within = np.array(page.within)
    inside = _within(page, [k in ("article", "main") for k in page.kinds])[within]
    if sizes[chosen & inside].sum() < sizes[chosen].sum() / 2:
        held = np.bincount(within[chosen | np.array([page.kinds[i] == "h1" for i in within])], minlength=len(page.kinds))
        for i in range(len(held) - 1, 0, -1):  # elements follow their parents
            held[page.parents[i]] += held[i]
        holder = int(np.flatnonzero(held == held[0])[-1])
        while page.kinds[holder] in PIECES:
            holder = page.parents[holder]
        inside = _within(page, [i == holder for i in range(len(held))])[within]
    return "\n\n".join(x for x, i in zip(page.texts, inside, strict=True) if i)


def extract_text(html: Column) -> Column:
    """The main text of each whole page; null and empty pages give an empty string."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py()) for x in pages], pa.string())

    return extract(html)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return pages.select("page_id", "url", extract_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
