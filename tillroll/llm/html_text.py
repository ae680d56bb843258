"""Main text of web pages by composite text density.

A page is parsed into a tree. Elements that announce themselves as something
other than the article (navigation, footers, forms, adverts, reader comments,
hidden parts) are left out. For every other node the link-adjusted number of
characters per tag is computed (composite text density, Sun, Song and Liao,
2011), and the node whose children's densities sum highest is taken as the
core of the article. Walking up from it towards the body, the content grows to
the highest ancestor at least as dense as the body itself, or to the enclosing
`article` or `main` element.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.tables import ship_library

MAIN_TEXT = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre section summary"
    " table tbody tfoot thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NOT_ARTICLE = frozenset("aside button dialog footer head menu nav select".split())
LANDMARKS = frozenset(("article", "main"))
# An element that opens closes an open element of these kinds, looking no further up than the second set.
CLOSES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "option": (("option",), ("select",)),
}
NOT_ARTICLE_ROLES = frozenset("alert banner complementary contentinfo dialog form menu navigation search".split())
NOT_ARTICLE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus"
    " footer masthead menu modal nav navbar navigation newsletter notice popup promo promotion related replies share"
    " sharing sidebar signup social sponsor sponsored subscribe".split()
)
# Names that are never given to an element around the article.
READERS_OR_LINKS = frozenset("breadcrumb breadcrumbs comment comments disqus related replies".split())
SITE_HEADERS = frozenset(("header", "site-header", "page-header", "top-header"))

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"
    r"|<(?P<raw>script|style|noscript|template|iframe|textarea|title|svg|object)\b.*?(?:</(?P=raw)\b[^>]*(?:>|\Z)|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?:>|\Z)|[^>]*+(?:>|\Z))"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"([a-z-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_NAME = re.compile(r"[a-z]+", re.IGNORECASE)


def _is_not_article(tag: str, attributes: str, in_article: bool) -> bool | None:
    """Whether an element is something else than the article; None if it looks so, but may also be a frame around all."""
    if tag in NOT_ARTICLE or (tag == "header" and not in_article):
        return True
    if len(attributes) < 4:
        return None if tag == "form" else False
    if tag in LANDMARKS and "comment" not in attributes.lower() or tag in ("html", "body"):
        return False
    values = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _ATTRIBUTE.finditer(attributes)}
    if values.get("role") in NOT_ARTICLE_ROLES or values.get("aria-hidden") == "true":
        return True
    if re.search(r"display\s*:\s*none", values.get("style", "")) or re.search(r"\shidden(?=[\s/>=]|$)", attributes):
        return True
    looks_so = tag == "form"
    for name in f"{values.get('class', '')} {values.get('id', '')}".split():
        words = _NAME.findall(name)
        if name in SITE_HEADERS:
            return True
        if not {"has", "no", "with", "without"} & set(words) and NOT_ARTICLE_NAMES & set(words):
            if READERS_OR_LINKS & set(words):
                return True
            looks_so = True
    return None if looks_so else False


class _Page:
    """Nodes in document order (a node's parent comes before it) and the text pieces they hold."""

    def __init__(self, source: str):
        self.parent, self.tag, self.dropped = [-1], ["html"], [False]
        self._frames: list[int] = []
        self.pieces: list[tuple[int, int, str]] = []
        self._open, self._names, self._block = [0], Counter(html=1), 0
        at = 0
        for m in _TOKEN.finditer(source):
            if m.start() > at:
                self._text(source[at : m.start()])
            at = m.end()
            if m["tag"]:
                (self._close if m["end"] else self._start)(m["tag"].lower(), m["attributes"])
        self._text(source[at:])
        self._drop()

    def _text(self, text: str) -> None:
        if text:
            self.pieces.append((self._open[-1], self._block, text))

    def _drop(self) -> None:
        """Settle which nodes are dropped, with all that they hold, and remove their text.

        An element that looks like a form or sidebar stays if the page's `main` is in
        it, or an `article` or `h1` along with most of the page's text outside links.
        """
        if self._frames:
            chars = [0] * len(self.tag)
            has_main, has_title = [tag == "main" for tag in self.tag], [tag in ("article", "h1") for tag in self.tag]
            for node, _, text in self.pieces:
                chars[node] += len(text.strip())
            for node in range(len(self.tag) - 1, 0, -1):
                up = self.parent[node]
                has_main[up] |= has_main[node]
                has_title[up] |= has_title[node]
                if self.tag[node] != "a":
                    chars[up] += chars[node]
            for node in self._frames:
                self.dropped[node] = not (has_main[node] or has_title[node] and 2 * chars[node] > chars[0])
        for node in range(1, len(self.tag)):
            self.dropped[node] |= self.dropped[self.parent[node]]
        self.pieces = [piece for piece in self.pieces if not self.dropped[piece[0]]]

    def _pop_to(self, tags: tuple[str, ...], stop: tuple[str, ...] | frozenset[str]) -> None:
        """Close the nearest open element of `tags`, unless one of `stop` lies nearer."""
        if not any(self._names[tag] for tag in tags):
            return
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self.tag[self._open[depth]]
            if tag in tags:
                for node in self._open[depth:]:
                    self._names[self.tag[node]] -= 1
                del self._open[depth:]
                return
            if tag in stop:
                return

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self._block += 1
            self._pop_to(("p",), BLOCKS)
        if tag in CLOSES:
            self._pop_to(*CLOSES[tag])
        up, node = self._open[-1], len(self.tag)
        self.parent.append(up)
        self.tag.append(tag)
        in_article = any(self._names[x] for x in LANDMARKS)
        other = _is_not_article(tag, attributes, in_article)
        self.dropped.append(bool(other))
        if other is None:
            self._frames.append(node)
        if tag in VOID:
            self._text(" ")
        else:
            if tag in ("td", "th"):
                self._text(" ")
            self._open.append(node)
            self._names[tag] += 1

    def _close(self, tag: str, _: str) -> None:
        if tag in BLOCKS:
            self._block += 1
        self._pop_to((tag,), ())


def _density(chars: float, tags: float, link_chars: float, link_tags: float, body_links: float) -> float:
    """Characters per tag, lowered where much of the text is links; `body_links` is the body's share of link text."""
    if not chars:
        return 0.0
    tags, link_tags = max(tags, 1), max(link_tags, 1)
    base = math.log(chars / max(chars - link_chars, 1) * link_chars + body_links * chars + math.e)
    ratio = chars / max(link_chars, 1) * tags / link_tags
    return chars / tags * max(math.log(max(ratio, 1.0)) / base, 0.0)


def _content_root(page: _Page) -> int:
    """The node that holds the article."""
    n = len(page.tag)
    chars, tags, link_chars, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
    for node, _, text in page.pieces:
        chars[node] += len(text.strip())
    for node in range(n - 1, 0, -1):
        if page.dropped[node]:
            continue
        up = page.parent[node]
        if page.tag[node] == "a":
            link_chars[node], link_tags[node] = chars[node], tags[node] + 1
        chars[up] += chars[node]
        tags[up] += tags[node] + 1
        link_chars[up] += link_chars[node]
        link_tags[up] += link_tags[node]
    body_links = link_chars[0] / max(chars[0], 1)
    density = [_density(*x, body_links) for x in zip(chars, tags, link_chars, link_tags)]
    sums = [0.0] * n
    for node in range(1, n):
        if not page.dropped[node]:
            sums[page.parent[node]] += density[node]
    body = next((i for i, tag in enumerate(page.tag) if tag == "body"), 0)
    best = root = max(range(n), key=lambda i: (sums[i], chars[i], -i))
    node = best
    while node > 0 and node != body:
        if page.tag[node] in LANDMARKS:
            return node
        if density[node] >= density[body]:
            root = node
        node = page.parent[node]
    return root


def main_text(source: str | None) -> str:
    """The article's text: blocks parted by an empty line, white space inside a block as one space."""
    page = _Page(source or "")
    if not page.pieces:
        return ""
    root = _content_root(page)
    inside = [False] * len(page.tag)
    inside[root] = True
    for node in range(root + 1, len(page.tag)):
        inside[node] = inside[page.parent[node]]
    blocks: dict[int, list[str]] = {}
    for node, block, text in page.pieces:
        if inside[node]:
            blocks.setdefault(block, []).append(html.unescape(text))
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of each row of `pages` (page_id, url, html): page_id, url, text, n_chars (code points).

    One narrow pass, no shuffle. A null, empty or text-free page gives an empty
    text; null ids and urls, repeated rows and an empty table pass through; other
    columns are ignored.
    """
    ship_library()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(2)]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, MAIN_TEXT.names)

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extract, MAIN_TEXT)
