"""The main text of web pages, found through the template that pages of one host share.

1. Every page lists its tokens: its containers, each known by the names on the
   way to it, such as html, body, article, and its blocks of text.  A token's
   occurrence vector says how often it occurs on each distinct page of the host.
   Tokens with equal vectors form an equivalence class; vectors are compared by
   hashes that add up over pages, so no page has to meet another one.
2. Classes that occur on most pages are valid.  They are nested into the host's
   template: containers in containers, and repeated texts in the container they
   stand in.
3. A container whose own texts are all repeated is a fixed part and goes, however
   long it is.  One that also holds a page's own text is a slot, and keeps its
   standing words.  A repeated heading belongs to what it heads.
4. The main text fills the smallest template container that encloses all slots of
   the article: headline, lead and every section.  Menus, notices and the like
   are left out, unless they enclose the article itself.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyrank.llm import words as W
from skyrank.sources.storage import checkpoint

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title|select)\b(?:"[^"]*"|'[^']*'|[^'">])*+>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^'">])*+)>"""
    r"""|<[!?][^>]*>|<[a-z/!?][^<>]*\Z""", re.S | re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

CONTAINERS = {"html", "body", "div", "section", "article", "main", "table", "tbody", "tr", "td", "center"}
BLOCKS = CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "blockquote", "pre", "hr",
                       "figure", "figcaption", "th", "thead", "tfoot", "caption", "address", "details", "summary", "fieldset",
                       "nav", "header", "footer", "aside", "form", "dialog", "menu"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
ASIDE_TAGS = {"nav", "footer", "aside", "form", "dialog", "menu", "button", "head"}
ASIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "sponsor", "sponsored", "promo", "cookie", "cookies",
               "consent", "notice", "notices", "sidebar", "comment", "comments", "replies", "menu", "nav", "navbar", "navigation",
               "breadcrumb", "breadcrumbs", "share", "social", "related", "newsletter", "subscribe", "popup", "modal", "footer",
               "cookie-notice", "cookie-banner", "cookie-consent", "ad-banner", "ad-container", "comment-list", "comments-area",
               "main-menu", "main-navigation", "share-buttons", "social-share", "related-posts", "site-footer", "widget-area"}
MOST = 0.5
# on fewer distinct pages, what they share may as well be their subject
LEAST_PAGES = 3
# tokens of all templates that are sent to every task; beyond 64 MB of them, pages meet their template in a shuffle
BROADCAST_TOKENS = 8_000_000


HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


@dataclass(slots=True)
class Element:
    """An open or closed element of a page; ``aside`` if its name says that it holds no main text."""

    tag: str
    parent: Element | None
    aside: bool
    core: str
    path: int  # hash of the containers on the way here, itself included
    block: Element | None  # the innermost element that breaks the text, which may be itself
    container: Element | None  # likewise the innermost container
    in_core: bool  # inside an article or main element, or one itself
    size: int = 0
    count: int = 0


@dataclass(slots=True)
class Block:
    text: str
    element: Element | None
    linked: bool
    heading: bool


def _is_aside(tag: str, names: set[str], outer: Element | None) -> bool:
    if tag in ("html", "body", "article", "main"):
        return False
    if tag == "header" or "header" in names:  # the heading of an article belongs to it
        return not (outer and outer.in_core)
    return tag in ASIDE_TAGS or not ASIDE_NAMES.isdisjoint(names)


def _inherit(elements: list[Element], own) -> dict[int, int]:
    """For every element, the sum of ``own`` over it and all that enclose it; parents stand before their children."""
    total: dict[int, int] = {}
    for x in elements:
        total[id(x)] = own(x) + (total[id(x.parent)] if x.parent else 0)
    return total


def _free_article(elements: list[Element]) -> str:
    """Let no aside enclose the page's main element, article or, without both, headline; return which of them the page has."""
    within: Element | None = None
    kind = ""
    for core in ("main", "article", "h1"):
        found = [x for x in elements if x.core == core and x.size]
        if found and within:
            inside = _inherit(elements, lambda x: x is within)
            found = [x for x in found if inside[id(x)]]
        if not found or core == "h1" and kind:
            continue
        # teasers and comments can be articles too, but stand in more asides than the page's own; a form or a
        # name can span the page, the elements made for asides do not
        asides = _inherit(elements, lambda x: x.aside and 1 + (x.tag in ASIDE_TAGS and x.tag != "form"))
        within = min(found, key=lambda x: (asides[id(x)], -x.size))
        kind = kind or core
        x = within
        while x:
            if core != "h1" or x.tag not in ("head", "header", "nav", "footer", "aside"):
                x.aside = False
            x = x.parent
    return kind


def _path(outer: int, tag: str, names: set[str]) -> int:
    """Hash of a container's name and those around it; numbers in names differ from page to page and don't count."""
    plain = sorted({re.sub(r"[^a-z]+", "-", x).strip("-") for x in names} - {""}) if names else []
    return int.from_bytes(blake2b(".".join([tag, *plain]).encode(), digest_size=8, key=outer.to_bytes(8, "little", signed=True)).digest(),
                          "little", signed=True)


def page_blocks(page: str) -> tuple[list[Element], list[Block]]:
    """All elements of a page, and the blocks of its article in page order, without asides.

    Time and memory grow with the length of the page, however deep or broken its markup is.
    """
    elements: list[Element] = []
    found: list[Block] = []
    stack: list[Element] = []
    opened: Counter = Counter()
    held: list[str] = []
    plain = False  # whether the open block has text outside links

    def hold(text: str) -> None:
        nonlocal plain
        held.append(text)
        plain = plain or not opened["a"] and not text.isspace()

    def close_block() -> None:
        nonlocal plain
        if held:
            text = " ".join(entities.unescape("".join(held)).split())
            held.clear()
            if text:
                inner = stack[-1] if stack else None
                found.append(Block(text, inner, not plain, bool(inner and inner.block and inner.block.tag in HEADINGS)))
                if inner:
                    inner.size += len(text)
        plain = False

    def leave(last: Element) -> None:
        """Close an open element and all in it."""
        if stack[-1].block is not (last.parent.block if last.parent else None):
            close_block()
        while True:
            x = stack.pop()
            opened[x.tag] -= 1
            if x.parent:
                x.parent.size += x.size
            if x is last:
                return

    at = 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            hold(page[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if token["end"]:
            if opened[tag]:
                last = next(x for x in reversed(stack) if x.tag == tag)
                if last.aside:
                    close_block()
                leave(last)
            elif tag in BLOCKS:
                close_block()
            continue
        if tag == "br":
            held.append(" ")
        breaks = tag in BLOCKS
        if breaks:
            close_block()
            around = stack[-1].block if stack else None
            if around and (around.tag == "p" or around.tag == tag == "li"):  # a new block ends an open paragraph, a new item the one before
                leave(around)
        if tag in VOID:
            continue
        marks = token["attributes"]
        names = {x for groups in NAMED.findall(marks) for x in "".join(groups).lower().split()} if marks else set()
        outer = stack[-1] if stack else None
        aside = _is_aside(tag, names, outer)
        if aside:
            close_block()
        core = tag if tag in ("main", "article", "h1") else "main" if "main" in names and "role" in marks.lower() else ""
        path = outer.path if outer else 0
        x = Element(tag, outer, aside, core, _path(path, tag, names) if tag in CONTAINERS else path, outer.block if outer else None,
                    outer.container if outer else None, core in ("article", "main") or bool(outer and outer.in_core))
        if breaks:
            x.block = x
        if tag in CONTAINERS:
            x.container = x
        opened[tag] += 1
        stack.append(x)
        elements.append(x)
    if at < len(page):
        hold(page[at:])
    close_block()
    if stack:
        leave(stack[0])

    kind = _free_article(elements)
    asides = _inherit(elements, lambda x: x.aside)
    free = [x for x in found if not (x.element and asides[id(x.element)])]
    if kind in ("main", "article"):  # a headline and a lead can stand before the element
        cores, heads = _inherit(elements, lambda x: x.core == kind), _inherit(elements, lambda x: x.tag == "h1")
        inside = [bool(x.element and cores[id(x.element)]) for x in free]
        first = inside.index(True) if True in inside else 0
        start = next((i for i in range(first) if free[i].element and heads[id(free[i].element)]), first)
        free = [x for i, x in enumerate(free) if inside[i] or start <= i < first]
    return elements, free


def _text_tokens(blocks: list[Block]) -> np.ndarray:
    t = W.texts(pa.array([x.text for x in blocks], pa.string()))
    return W.span_hashes(t.data, t.offset[:-1], t.offset[1:]).view(np.int64)


def host_templates(pages: DataFrame, host: str = "host", html: str = "html") -> DataFrame:
    """(host, template): the hashes of all tokens in each host's template."""

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, html):
            sites, found, counts, known = [], [], [], []
            for site, page in zip(batch.column(host).to_pylist(), batch.column(html).to_pylist()):
                elements, blocks = page_blocks(page or "")
                if not blocks:
                    continue
                texts = _text_tokens(blocks)
                token, times = np.unique(np.r_[np.array([x.path for x in elements if x.container is x], np.int64), texts], return_counts=True)
                sites += [site] * len(token)
                found.append(token)
                counts.append(times)
                # pages with the same text are one page, whatever menus and notices stand around it
                known.append(np.full(len(token), hash(tuple(texts.tolist()))))
            if sites:
                yield pa.record_batch([pa.array(sites, pa.string()), *[pa.array(np.concatenate(x)) for x in (found, known, counts)]],
                                      ["host", "token", "page", "times"])

    each = checkpoint(pages.select(host, html).mapInArrow(tokens, "host string, token long, page long, times long")  # read twice
                      .groupBy("host", "token", "page").agg(F.max("times").alias("times")))
    place = F.xxhash64("page", "times")
    # halves of the hash, as whole ones would exceed a long when added up
    seen = each.groupBy("host", "token").agg(F.count("*").alias("pages"), F.sum(place.bitwiseAND(0xFFFFFFFF)).alias("low"),
                                             F.sum(F.shiftrightunsigned(place, 32)).alias("high"))
    sites = each.groupBy("host", "page").agg(F.lit(1).alias("one")).groupBy("host").agg(F.count("*").alias("all_pages"))
    often = seen.where(F.col("pages") >= LEAST_PAGES).join(sites, "host").where(F.col("pages") > MOST * F.col("all_pages"))
    classes = often.groupBy("host", "low", "high").agg(F.collect_list("token").alias("tokens"))
    return classes.groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("template"))


def main_text(page: str, template: set[int]) -> str:
    """The blocks in the slots of a page's main text, joined by empty lines."""
    elements, blocks = page_blocks(page)
    own = [token not in template for token in _text_tokens(blocks).tolist()] if template else [True] * len(blocks)

    def place(x: Block) -> int:
        return id(x.element.container) if x.element else 0

    if any(mine and not x.heading for x, mine in zip(blocks, own)):  # else near copies of one page, no filled template
        slots = {place(x) for x, mine in zip(blocks, own) if mine}
        headed = False  # whether the block after a heading stays
        for i in range(len(blocks) - 1, -1, -1):
            if not blocks[i].heading:
                headed = own[i] = own[i] or place(blocks[i]) in slots
            else:
                own[i] = own[i] or headed
        blocks = [x for x, stays in zip(blocks, own) if stays]
    # lists of links beside the article are no part of it
    prose = [x for x in blocks if not x.linked] or blocks
    for x in prose:
        if x.element:
            x.element.count += 1
    for x in reversed(elements):
        if x.parent:
            x.parent.count += x.count
    slot = next((x for x in reversed(elements) if x.count == len(prose) and x.container is x and x.path in template), None)
    if slot:
        inside = _inherit(elements, lambda x: x is slot)
        blocks = [x for x in blocks if x.element and inside[id(x.element)]]
    return "\n\n".join(x.text for x in blocks)


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Add ``text``, the blocks of the page's main text joined by empty lines, to every page.

    Character references are decoded and white space inside a block becomes one
    space.  A missing or empty page has an empty text.  Pages without a host are
    treated as one host.  An input column ``text`` is replaced.
    """
    pages = pages.drop("text")
    names = pages.columns
    site = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1))
    templates = checkpoint(host_templates(pages.select(site.alias("host"), F.col(html).alias("html"))))
    tokens = templates.agg(F.sum(F.size("template"))).first()[0] or 0
    host = "_" * (1 + max(map(len, names)))  # longer than every input column's name, so none of them
    template = host + "_"
    known = templates.select(F.col("host").alias(host), F.col("template").alias(template))
    placed = pages.withColumn(host, site).join(F.broadcast(known) if tokens <= BROADCAST_TOKENS else known, host, "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, html):
            texts = [main_text(page or "", set(tokens or ())) for page, tokens
                     in zip(batch.column(html).to_pylist(), batch.column(template).to_pylist())]
            yield pa.record_batch([*[batch.column(n) for n in names], pa.array(texts, pa.string())], [*names, "text"])

    return placed.select(*names, template).mapInArrow(extract, T.StructType([*pages.schema.fields, T.StructField("text", T.StringType())]))
