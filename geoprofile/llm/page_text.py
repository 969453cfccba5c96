"""Main text of web pages, without what their site repeats on page after page.

Every page is read once into blocks of text, each with the elements around it. An
element's subtree is hashed over its names and text. Spark counts the hashes per
host: a subtree that stands on pages of different titles is part of the site's
template, and all text in it goes. A site with few pages shows its template too
rarely for that, so elements that call themselves navigation, advert, comments and
the like go as well. Paragraphs, headings and lists without a class or id are the
author's own text: they go only with an element around them, never for being repeated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoprofile.llm.staging import stored, table

#: A template stands on pages of so many titles, and of one title for every two pages:
#: copies of one article have their text in common, but are no template.
MIN_TITLES, PAGES_PER_TITLE = 3, 2
#: Parts in which a host's pages look up its templates.
PARTS = 16
#: Rows per result batch, which bounds the memory for texts.
ROWS = 64

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split())
#: Elements whose content is never text of the page.
SILENT = frozenset("head title script style noscript template iframe object svg canvas math audio video select button "
                   "textarea datalist dialog".split())
#: The author's own text, as long as it has no class or id.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table thead tbody tfoot tr td th caption "
                  "figure figcaption".split())
CELLS = frozenset(("td", "th"))
#: An opening tag ends open elements of these kinds, up to the nearest element of the second group.
ENDS = {"li": ("li", "ul ol"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"),
        "td": ("td th", "tr table"), "th": ("td th", "tr table")}
ENDS = {tag: (frozenset(a.split()), frozenset(b.split())) for tag, (a, b) in ENDS.items()}
#: Elements, roles and words in a class or id that say what surrounds an article.
AROUND_TAGS = frozenset("nav footer aside form menu".split())
AROUND_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
AROUND_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs footer cookie cookies consent gdpr notice notices alert popup modal overlay "
    "newsletter subscribe signup login search share sharing social related recommended comment comments disqus respond "
    "replies pagination pager toolbar copyright".split())
HEADER_WORDS = frozenset(("header", "masthead", "topbar"))
#: A name like has-sidebar says what stands beside the element.
BESIDE = frozenset(("has", "no", "with", "without"))
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+").findall
UNFINISHED_TAG = re.compile(r"<[a-zA-Z/!][^<>]*\Z")


def name_words(names: str) -> set[str]:
    """Lower-case words of class names and ids."""
    split = (NAME_WORDS(name) for name in names.split())
    return {w.lower() for words in split if words and words[0].lower() not in BESIDE for w in words}


class Element:
    """An element with the digest of its subtree.

    `around` tells that its own names set it apart from an article, `holds_heading` that
    the page's heading or article is inside, so that its names don't count.
    """

    __slots__ = ("around", "digest", "holds_heading", "names", "tag", "unit")

    def __init__(self, tag: str, names: str, around: bool) -> None:
        self.tag, self.names, self.around, self.holds_heading = tag, names, around, False
        self.digest = xxhash.xxh3_64(f"{tag} {names}".encode("utf-8", "replace"))
        self.unit = 0

    def alone(self) -> bool:
        """Whether the element can be part of a template by itself."""
        return self.tag not in ("html", "body", "main", "article") and (self.tag not in PROSE or self.names != "")


class PageReader(HTMLParser):
    """Collects blocks of text, each with the elements around it."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        self.blocks: list[tuple[str, list[Element]]] = []
        self.text: list[str] = []
        self.title: list[str] = []
        self.silent = 0
        self.regions: set[str] = set()
        self.heading_in: set[str] | None = None
        self.feed(UNFINISHED_TAG.sub("", html))
        self.close()
        self.end_elements(0)
        self.end_block()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            self.blocks.append((text, self.open.copy()))
            if self.open:
                self.open[-1].digest.update(text.encode("utf-8", "replace") + b"\n")

    def end_elements(self, depth: int) -> None:
        """Close all elements from a depth on; each one's digest becomes part of its parent's."""
        while len(self.open) > depth:
            if self.open[-1].tag not in CELLS:
                self.end_block()
            element = self.open.pop()
            self.silent -= element.tag in SILENT
            element.unit = element.digest.intdigest() - (1 << 63)
            if self.open:
                self.open[-1].digest.update(element.digest.digest())

    def end_nearest(self, tags: frozenset[str], within: frozenset[str] = frozenset()) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth].tag in within:
                return
            if self.open[depth].tag in tags:
                return self.end_elements(depth)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in CELLS or tag == "br":
            self.text.append(" ")
        elif tag == "hr" or tag not in INLINE and tag not in VOID:
            self.end_block()
            if self.open and self.open[-1].tag == "p":
                self.end_elements(len(self.open) - 1)
        if tag in INLINE or tag in VOID:
            return
        if tag in ENDS:
            self.end_nearest(*ENDS[tag])
        given = dict(attrs)
        names = " ".join(f"{given.get('class') or ''} {given.get('id') or ''}".split())
        words = name_words(names) if names and tag not in ("html", "body") else frozenset()
        inside = {e.tag for e in self.open} & {"article", "main"}
        around = (tag in AROUND_TAGS or given.get("role") in AROUND_ROLES or "hidden" in given
                  or not AROUND_WORDS.isdisjoint(words)
                  or not inside and (tag == "header" or not HEADER_WORDS.isdisjoint(words)))
        if given.get("role") == "main":
            tag = "main"
        # An article among comments is a comment, but a whole page may stand in a form.
        apart = around or any(e.around and not e.holds_heading and e.tag != "form" for e in self.open)
        starts = tag in ("article", "main") and not apart and tag not in inside
        if self.heading_in is None and tag == "h1":
            self.heading_in = inside
        if tag == "h1" or starts and not self.regions:
            for element in self.open:
                element.holds_heading = True
        if starts:
            self.regions.add(tag)
        self.open.append(Element(tag, names, around))
        self.silent += tag in SILENT

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_nearest(frozenset((tag,)))

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.text.append(data)
        elif self.open[-1].tag == "title":
            self.title.append(data)

    def region(self) -> str | None:
        """The element that holds the main text: articles, unless the heading stands beside them in main."""
        if "article" in self.regions and self.heading_in != {"main"}:
            return "article"
        return "main" if "main" in self.regions else None


def read_page(html: str | None) -> tuple[int, list[dict]]:
    """A digest of the page's title, and its blocks: text, within (digests of elements around it), around.

    `around` tells that the markup sets the block apart from the main text. A page
    without a title has the digest of its blocks.
    """
    page = PageReader(html or "")
    region, blocks = page.region(), []
    for text, elements in page.blocks:
        around = (region is not None and all(e.tag != region for e in elements)
                  or any(e.around and not e.holds_heading for e in elements))
        blocks.append({"text": text, "around": around, "within": [e.unit for e in elements if e.alone()]})
    title = " ".join("".join(page.title).split()) or "\n".join(b["text"] for b in blocks)
    return xxhash.xxh3_64_intdigest(title.encode("utf-8", "replace")) - (1 << 63), blocks


BLOCK = pa.struct([("text", pa.string()), ("around", pa.bool_()), ("within", pa.list_(pa.int64()))])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = [n for n in batch.schema.names if n != "html"]
        for start in range(0, batch.num_rows, ROWS):
            rows = batch.slice(start, ROWS)
            titles, blocks = zip(*map(read_page, rows.column("html").to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays(
                [*map(rows.column, kept), pa.array(titles, pa.int64()), pa.array(blocks, pa.list_(BLOCK))],
                [*kept, "title", "blocks"])


def page_blocks(pages: DataFrame) -> DataFrame:
    """pages with title and blocks in place of html (see read_page)."""
    block = T.StructType().add("text", "string").add("around", "boolean").add("within", T.ArrayType(T.LongType()))
    kept = T.StructType([f for f in pages.schema if f.name != "html"])
    return pages.mapInArrow(_read, kept.add("title", "long").add("blocks", T.ArrayType(block)))


def site_templates(units: DataFrame) -> DataFrame:
    """(host, unit) of subtrees that stand on pages of many titles, from (host, title, units) of pages."""
    rows = units.where("host != ''").select("host", "title", F.explode("units").alias("unit"))
    titles = rows.groupBy("host", "unit", "title").agg(F.count(F.lit(1)).alias("pages"))
    return (titles.groupBy("host", "unit").agg(F.count(F.lit(1)).alias("titles"), F.sum("pages").alias("pages"))
            .where((F.col("titles") >= MIN_TITLES) & (F.col("titles") * PAGES_PER_TITLE >= F.col("pages")))
            .select("host", "unit"))


def main_texts(pages: DataFrame) -> DataFrame:
    """Every page's main text, in blocks joined by an empty line; the other columns stay, html goes.

    pages has url and html. White space in a block becomes one space. A page without
    html, or without text of its own, has an empty text. Pages without a host in their
    url share no template with others. Repeated rows all stay and count as copies of one
    page. A column named text is replaced.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]*)", 1))
    key = F.xxhash64("url", "html")
    units = stored(
        page_blocks(pages.select(key.alias("key"), F.coalesce(host, F.lit("")).alias("host"), "html"))
        .select("key", "host", "title", F.array_distinct(F.flatten("blocks.within")).alias("units")), "main_texts")
    # A large host's templates are looked up in several parts, as one may stand on all its pages.
    parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    templates = site_templates(units).withColumn("part", parts)
    known = (units.dropDuplicates(["key"]).select("key", "host", F.explode("units").alias("unit"))
             .withColumn("part", F.pmod("key", F.lit(PARTS)).cast("int"))
             .join(templates, ["host", "unit", "part"]).groupBy("key").agg(F.collect_set("unit").alias("template")))
    others = F.struct(*[F.col(c) for c in pages.columns if c not in ("html", "text")]).alias("page")
    own = F.filter("blocks", lambda b: ~b["around"] & ~F.arrays_overlap(
        b["within"], F.coalesce("template", F.array().cast("array<bigint>"))))
    return (page_blocks(pages.select(key.alias("key"), others, "html")).join(known, "key", "left")
            .select("page.*", F.array_join(F.transform(own, lambda b: b["text"]), "\n\n").alias("text")))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of the pages table, and its length."""
    return (main_texts(table(spark, folder, "pages")).select("page_id", "url", "text")
            .withColumn("n_chars", F.char_length("text").cast("long")))
