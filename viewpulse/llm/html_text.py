"""Main text of web pages by the ratio of text to tags.

The standard library's parser streams a page's events into lines, one for each
block element. A line's ratio is its number of characters divided by its number of
tags (links count twice). The ratios are smoothed with a Gaussian and split at a
threshold into content and other lines. Menus, notices, forms and similar elements
never give content, whatever their ratio. An ``article`` or ``main`` element in
which content was found is taken whole, since short paragraphs belong to it too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol option p pre section summary table tbody "
    "td tfoot th thead title tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# elements whose text is never part of an article
DROPPED = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe math menu nav noscript object script select "
    "style svg template textarea title video".split()
)
# words in class, id or role that mark notices, adverts, menus, sidebars and reader comments
MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disclaimer|disqus"
    r"|footer|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|replies|share|sharing"
    r"|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
ENDS_PARAGRAPH = BLOCKS - {"br"}
WHOLE = ("article", "main")
SPREAD = 2.0  # standard deviation of the smoothing, in lines
WHITE = re.compile(r"\s+")


class _Lines(HTMLParser):
    """Collects (text, tags, marked elements around it, enclosing article) for each block
    of a page that isn't in an element to drop."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int]] = []
        self.open: list[tuple[str, bool, bool]] = []
        self.text: list[str] = []
        self.tags = self.dropped = self.marked = self.articles = 0
        self.inside: list[int] = []

    def end_line(self) -> None:
        text = WHITE.sub(" ", "".join(self.text)).strip()
        if text and not self.dropped:
            self.lines.append((text, max(1, self.tags), self.marked, self.inside[-1] if self.inside else 0))
        self.text, self.tags = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 2 if tag == "a" else 1
        if tag in VOID:
            return
        if tag in ENDS_PARAGRAPH and self.open and self.open[-1][0] == "p":
            self.close_from(len(self.open) - 1)
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        hidden = any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)
        drop = tag in DROPPED or hidden or (tag == "header" and not self.inside)
        marked = tag not in ("html", "body", *WHOLE) and bool(MARKS.search(named))
        self.open.append((tag, drop, marked))
        self.dropped += drop
        self.marked += marked
        if tag in WHOLE and not self.dropped:
            self.articles += 1
            self.inside.append(self.articles)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def close_from(self, depth: int) -> None:
        """Close the open elements from ``depth`` on."""
        for tag, drop, marked in reversed(self.open[depth:]):
            if tag in WHOLE and not self.dropped and self.inside:
                self.inside.pop()
            self.dropped -= drop
            self.marked -= marked
        del self.open[depth:]

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                self.close_from(depth)
                break
            if self.open[depth][0] in WHOLE and tag not in ("body", "html"):
                break  # a stray end tag doesn't end the article around it

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """HTML has no marked sections; what looks like one is a comment."""
        return self.parse_bogus_comment(i, 0)

    def handle_data(self, data: str) -> None:
        self.text.append(data)


def smooth(values: np.ndarray, spread: float = SPREAD) -> np.ndarray:
    """Gaussian smoothing; the ends count as repeated."""
    reach = int(3 * spread)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / spread) ** 2)
    return np.convolve(np.pad(values, reach, mode="edge"), weights / weights.sum(), mode="valid")


def main_text(html: str | None) -> str:
    """The article of one page: its blocks in order, joined by one space."""
    if not html:
        return ""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    if not parser.lines:
        return ""
    # a mark around all of a page's text is that of a layout, such as "with-sidebar"
    least = min(line[2] for line in parser.lines)
    lines = [line for line in parser.lines if line[2] == least]
    ratio = np.array([len(text) / tags for text, tags, _, _ in lines])
    smoothed = smooth(ratio)
    content = smoothed >= min(smoothed.std(), smoothed.max())
    articles = {line[3] for line, kept in zip(lines, content, strict=True) if kept and line[3]}
    if articles:
        return " ".join(line[0] for line in lines if line[3] in articles)
    return " ".join(line[0] for line, kept in zip(lines, content, strict=True) if kept)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    A page without content, an empty one and a null one give an empty text. Rows are
    handled one by one, so repeated pages and ids stay as they are; other columns are
    ignored.
    """

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["text"] = [main_text(html) for html in batch.pop("html")]
            batch["n_chars"] = batch["text"].str.len().astype("int64")
            yield batch

    kinds = dict(pages.dtypes)
    schema = f"page_id {kinds['page_id']}, url string, text string, n_chars bigint"
    return pages.select("page_id", "url", "html").mapInPandas(texts, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``extract`` over the whole pages table."""
    return extract(spark.read.parquet(f"{tables_dir}/pages.parquet"))
