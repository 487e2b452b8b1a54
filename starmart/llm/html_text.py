"""Main text of web pages: site templates are found by counting repeated subtrees per host.

Every block element of a page, prose in articles included, is hashed with its tags and its text. Spark counts
on how many different pages of a host each hash occurs; subtrees that recur on a large share of them are the
site's template and are deleted. Pages with equal main text count as one, so a copied article is no template.
What markup itself declares to be navigation, adverts, forms, notices or comments goes as well: that serves
surroundings whose text varies from page to page, and hosts with a single page.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from starmart.llm.tables import stored

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var br wbr img".split())
#: Prose, which must recur on more pages than other elements to be a template.
PROSE = set("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd pre blockquote figure figcaption table thead tbody tfoot tr td th".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Inside an article, containers whose class may tell in one of its words that they are no part of it.
CONTAINERS = set("div ul ol span".split())
NEVER_TEXT = set("head script style noscript template svg math button select textarea iframe object canvas audio video".split())
#: Surroundings by their tag, unless they hold the article.
SURROUNDINGS = set("nav aside form dialog menu".split())
PARAGRAPHS = {"p", "pre", "blockquote"}
#: Words in class, id or role that declare an element to be no part of the article.
DECLARED = set("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies "
               "consent gdpr notice notification alert newsletter subscribe subscription signup login sidebar menu nav "
               "navbar navigation breadcrumb breadcrumbs comment comments disqus respond replies related share sharing social "
               "widget popup modal overlay pagination pager search complementary contentinfo dialog".split())
#: These too, but not inside an article, where they hold its own title or notes.
DECLARED_OUTSIDE = {"header", "footer", "masthead", "topbar", "bottombar"}
#: A start tag that ends an open element of the same kind, up to the nearest of the named parents.
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"),
        "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
WORD = re.compile(r"[a-z]+")
PAGE, MAIN, ARTICLE = range(3)


class Page(HTMLParser):
    """Reads one page in a single pass, into pieces of text and the subtrees that hold them."""

    def __init__(self, html: str):
        from xxhash import xxh64_intdigest

        super().__init__(convert_charrefs=True)
        self.digest = xxh64_intdigest
        #: (text, region); None parts two blocks.
        self.pieces: list[tuple[str, int] | None] = []
        #: (hash, first piece, end of pieces) of every subtree that may be a template.
        self.subtrees: list[tuple[int, int, int]] = []
        #: First piece and end of pieces of elements declared to be no part of the article, and of article and main elements.
        self.declared: list[tuple[int, int]] = []
        self.articles: list[tuple[int, int]] = []
        self.mains: list[tuple[int, int]] = []
        #: Places and lengths of text in paragraphs.
        self.prose: list[tuple[int, int]] = []
        #: First pieces of headings.
        self.headings: set[int] = set()
        #: Open elements: tag, whether its text is never shown, region, first piece, content so far, whether it is declared.
        self.open: list[tuple[str, bool, int, int, list[str], bool]] = [("", False, PAGE, 0, [], False)]
        self.feed(html)
        self.close()
        while len(self.open) > 1:
            self._end()
        self._drop_declared()

    def _drop_declared(self) -> None:
        """Empties declared elements, except those that are or hold the page's article, main element or most of its prose."""
        inside = lambda part, whole: whole[0] <= part[0] and part[1] <= whole[1]
        held = list(self.mains)
        if self.articles and self.declared:
            # Comments may be article elements too: the page's own lies in the fewest declared elements, then is the longest.
            held.append(min(self.articles, key=lambda part: (sum(inside(part, whole) for whole in self.declared), part[0] - part[1])))
        prose = self.prose
        if not prose and not held:
            prose = [(at, len(piece[0].strip())) for at, piece in enumerate(self.pieces) if piece]
        total = sum(length for _, length in prose)
        for first, end in self.declared:
            if not any(inside(part, (first, end)) for part in held) and (
                    2 * sum(length for at, length in prose if first <= at < end) <= total):
                self.pieces[first:end] = [None] * (end - first)

    def _end(self) -> None:
        tag, dropped, region, first, content, declared = self.open.pop()
        digest = self.digest(f"<{tag}>{'|'.join(content)}")
        self.open[-1][4].append(str(digest))
        if declared:
            self.declared.append((first, len(self.pieces)))
        if tag == "article":
            self.articles.append((first, len(self.pieces)))
        elif region == MAIN > self.open[-1][2]:
            self.mains.append((first, len(self.pieces)))
        if tag not in INLINE:
            self.pieces.append(None)
            # The last bit tells prose from other elements.
            digest = digest & ~1 | (tag in PROSE)
            if not dropped and tag not in ("html", "body", "main") and any(self.pieces[first:]):
                if tag in HEADINGS:
                    self.headings.add(first)
                self.subtrees.append((digest - (1 << 63), first, len(self.pieces)))

    def _end_open(self, tags: str, within: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.open[depth][0]
            if tag in tags.split():
                while len(self.open) > depth:
                    self._end()
                return
            if tag in within.split():
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self.pieces.append(None)
            return
        if tag in ENDS:
            self._end_open(*ENDS[tag])
        elif tag not in INLINE:
            self._end_open("p", "article section div td th li body aside nav footer header form blockquote")
        if tag not in INLINE:
            self.pieces.append(None)
        _, dropped, region, _, _, _ = self.open[-1]
        dropped = dropped or tag in NEVER_TEXT
        declared = False
        if not dropped and tag not in ("html", "body", "main"):
            declared = tag in SURROUNDINGS or tag == "footer" or tag == "header" and region != ARTICLE
            if attrs and not declared:
                found = dict(attrs)
                names = " ".join(found.get(name) or "" for name in ("class", "id", "role")).lower()
                # An article's longer names, such as comments-open, tell its state and not what it is. Sections and
                # tables in it are named after what they are about, and headings get ids from their own words.
                parts = WORD.findall(names)
                if tag == "article" or region == ARTICLE:
                    parts = WORD.findall((found.get("class") or "").lower()) if tag in CONTAINERS and region == ARTICLE else []
                    parts += names.split() if tag not in HEADINGS else (found.get("class") or "").lower().split()
                words = set(parts)
                declared = bool(words & DECLARED) or "hidden" in found or found.get("aria-hidden") == "true" or (
                    "display:none" in (found.get("style") or "").replace(" ", "").lower()) or (
                    region != ARTICLE and bool(words & DECLARED_OUTSIDE))
        if tag == "article":
            region = ARTICLE
        elif tag == "main" or ("role", "main") in attrs:
            region = max(region, MAIN)
        self.open.append((tag, dropped, region, len(self.pieces), [], declared))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        # An inline end tag does not close blocks around it.
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                while len(self.open) > depth:
                    self._end()
                return
            if tag in INLINE and self.open[depth][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        _, dropped, region, _, content, _ = self.open[-1]
        content.append(" ".join(data.split()))
        if not dropped:
            if any(element[0] in PARAGRAPHS for element in self.open):
                self.prose.append((len(self.pieces), len(data.strip())))
            self.pieces.append((data, region))

    def text(self, templates: np.ndarray | None = None, known: list[int] | None = None, host: str = "") -> str:
        """The article's blocks, a line each, without the subtrees in ``templates`` or ``known``."""
        pieces = list(self.pieces)
        recurring = self.templates(templates, host).union(known or ())
        found = [(first, end) for digest, first, end in self.subtrees if digest in recurring]
        for first, end in found:
            if first not in self.headings:
                pieces[first:end] = [None] * (end - first)
        # A heading that many pages share, such as Summary, goes only with text below it that they share.
        for first, end in reversed(found):
            below = next((at for at in range(end, len(pieces)) if self.pieces[at] and self.pieces[at][0].strip()), None)
            if first in self.headings and below is not None and not pieces[below]:
                pieces[first:end] = [None] * (end - first)
        for region in (ARTICLE, MAIN, PAGE):
            blocks: list[list[str]] = [[]]
            for piece in pieces:
                if piece is None:
                    blocks.append([])
                elif piece[1] >= region:
                    blocks[-1].append(piece[0])
            lines = [line for line in (" ".join("".join(block).split()) for block in blocks) if line]
            if lines:
                return "\n".join(lines)
        return ""

    def templates(self, templates: np.ndarray | None, host: str) -> set[int]:
        """Hashes of this page's subtrees that are in the sorted array of (host, subtree) codes."""
        if templates is None or not len(templates) or not self.subtrees:
            return set()
        names = [digest for digest, _, _ in self.subtrees]
        codes = np.array([self.code(host, name) for name in names], np.int64)
        at = np.minimum(np.searchsorted(templates, codes), len(templates) - 1)
        return {name for name, same in zip(names, templates[at] == codes) if same}

    def code(self, host: str, digest: int) -> int:
        """A number for a subtree of a host; it keeps the subtree's last bit."""
        return (self.digest(f"{host} {digest}") & ~1 | digest & 1) - (1 << 63)


def host_of(url: Column) -> Column:
    """The lower-cased host of a URL; empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def template_codes(pages: DataFrame, html: str, url: str, share: float, prose_share: float, min_pages: int) -> DataFrame:
    """Codes of (host, subtree) for subtrees on enough of their host's different pages.

    Headings, paragraphs, lists and tables must stand on ``prose_share`` of them, other elements on ``share``,
    and all on ``min_pages``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, codes, texts = [], [], []
            for host, source in zip(*batch.columns):
                host = host.as_py()
                if host and source.as_py():
                    page = Page(source.as_py())
                    name = page.digest(host) - (1 << 63)
                    own = {page.code(host, digest) for digest, _, _ in page.subtrees} | {name}
                    hosts += [name] * len(own)
                    codes += own
                    texts += [page.digest(page.text()) - (1 << 63)] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.int64()) for values in (hosts, codes, texts)], ["host", "code", "page"])

    found = pages.select(host_of(F.col(url)).alias("host"), F.col(html).alias("html")).mapInArrow(read, "host long, code long, page long")
    counts = stored(found.distinct().groupBy("host", "code").count().where(F.col("count") >= min_pages))
    # The host's own code stands on each of its pages.
    totals = counts.where("code = host").select("host", F.col("count").alias("pages"))
    least = F.when(F.col("code") % 2 == 0, share).otherwise(prose_share) * F.col("pages")
    return counts.where("code != host").join(totals, "host").where(F.col("count") >= least).select("code")


def _reader(shared, last: bool):
    """An Arrow function that finds a page's templates among the broadcast codes; the last gives its text."""

    def read(hosts: pa.Array, sources: pa.Array, known: pa.Array) -> pa.Array:
        out = []
        for host, source, old in zip(hosts, sources, known):
            host, old, page = host.as_py(), old.as_py() or [], Page(source.as_py() or "")
            out.append(page.text(shared.value, old, host) if last else [*old, *page.templates(shared.value, host)])
        return pa.array(out, pa.string() if last else pa.list_(pa.int64()))

    return F.arrow_udf(read, StringType() if last else ArrayType(LongType()))


def main_text(pages: DataFrame, html: str = "html", url: str = "url", share: float = 0.2,
              prose_share: float = 0.8, min_pages: int = 3, block_templates: int = 4_000_000) -> DataFrame:
    """Columns ``row`` (the input row as a struct) and ``text``, the page's main text.

    Text inside a block has single spaces, blocks are lines. NULL, empty and text-free pages give an empty
    text; pages without a host are cleaned by their markup alone; repeated rows are treated alike. A template
    stands on at least ``share`` of its host's different pages, or ``prose_share`` if it is a heading, paragraph,
    list or table, and on ``min_pages``.
    Template codes are broadcast, eight bytes each, at most ``block_templates`` at a time; what earlier blocks
    found is kept with the page.
    """
    spark = pages.sparkSession
    codes = stored(template_codes(pages, html, url, share, prose_share, min_pages))
    blocks = max(1, math.ceil(codes.count() / block_templates))
    rows = pages.select(F.struct("*").alias("row"), F.lit(None).cast("array<bigint>").alias("known"))
    for block in range(blocks):
        part = codes.where(F.pmod("code", F.lit(blocks)) == block).toArrow().column(0).to_numpy()
        shared = spark.sparkContext.broadcast(np.sort(part))
        last = block == blocks - 1
        step = _reader(shared, last)
        made = step(host_of(F.col(f"row.{url}")), F.col(f"row.{html}"), "known")
        rows = rows.select("row", made.alias("text" if last else "known"))
        if not last:
            rows = stored(rows)
    return rows
