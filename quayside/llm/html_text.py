"""The main text of web pages, without markup, page furniture and site templates.

Each page is parsed once into blocks of text. Menus, footers, adverts and the like go by their tags
and class names. What a site repeats goes by counting: every element subtree is hashed, and a subtree
that recurs on several pages of a host is part of its template.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import materialize

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never read.
UNREAD = frozenset("canvas head iframe noscript object script select style svg template textarea title".split())
#: Elements whose text belongs to no article.
FURNITURE = UNREAD | frozenset("aside button dialog footer form menu nav".split())
#: Words in a class, id or role that mark an element as page furniture.
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent gdpr notice popup modal "
    "newsletter subscribe signup sidebar menu nav navbar navigation breadcrumb breadcrumbs footer comment comments "
    "disqus respond related share sharing social toolbar pagination pager".split()
)
#: Words that say no more about an element that one of the words above marks. Inside an article, a class such as
#: ``notice-period`` only marks furniture if all its words are in one of these two lists.
PLAIN_WORDS = frozenset(
    "area bar block body bottom box btn button buttons card col container content form group header icon icons inline inner "
    "item items left link links list main module outer panel post posts right row section slot text title top unit widget "
    "wrap wrapper".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that hold running text; inside an article they are its content even if a site repeats them.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li blockquote pre dt dd td th caption figcaption".split())
CONTAINERS = frozenset(
    "address article body details div dl fieldset figure header hgroup html main ol section summary table tbody tfoot "
    "thead tr ul".split()
)
BLOCKS = TEXT_BLOCKS | CONTAINERS | FURNITURE | {"hr"}
#: An opening tag ends these open elements, unless one of the second kind lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
#: A subtree is part of the template if it recurs on so many pages of a host, however large the host is.
TEMPLATE_PAGES = 5
#: Templates that may be broadcast, at about 100 bytes each.
BROADCAST_TEMPLATES = 200_000
#: The innermost elements around a block that are looked up among the templates.
LOOKED_UP = 64

_WORD = re.compile(r"[a-z]+")


class _Element:
    __slots__ = ("article", "barred", "digest", "furniture", "hash", "removable", "tag", "text", "unread", "wrapped")

    def __init__(self, tag: str, parent: _Element | None, marked: bool):
        self.tag = tag
        begins = tag in ("article", "main")
        #: The nearest article around.
        self.article: _Element | None = self if begins else parent.article if parent else None
        # A header inside an article holds its title.
        own = tag in FURNITURE or marked or (tag == "header" and not self.article)
        above = bool(parent and parent.furniture)
        #: Whether this is furniture of the article around it, or of the page if there is none.
        self.furniture = own or (above and not begins)
        #: Whether it is so for another reason than a form around it.
        self.barred = (own and tag != "form") or marked or bool(parent and parent.barred)
        #: Whether the article stands inside furniture, which may just be a wrapper with a misleading name.
        self.wrapped = bool(parent and (parent.wrapped or (begins and above)))
        self.unread = tag in UNREAD or bool(parent and parent.unread)
        self.removable = tag in BLOCKS and tag not in ("html", "body", "article", "main")
        self.removable &= not (self.article is not None and tag in TEXT_BLOCKS)
        self.hash = xxhash.xxh64(tag)
        self.digest = 0
        #: The text of an article, without furniture such as adverts.
        self.text = xxhash.xxh64() if begins else None


class _Blocks(HTMLParser):
    """Collects text blocks, each with the innermost element around it and the removable ones further out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[_Element] = []
        self.count: Counter[str] = Counter()
        self.parts: list[str] = []
        self.blocks: list[tuple[str, _Element | None, list[_Element]]] = []

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            self.blocks.append((text, self.open[-1] if self.open else None, [e for e in self.open[-LOOKED_UP:] if e.removable]))

    def close_from(self, k: int) -> None:
        """Ends the open elements from the k-th on. Each one's digest goes into that of its parent."""
        while len(self.open) > k:
            e = self.open.pop()
            self.count[e.tag] -= 1
            e.digest = e.hash.intdigest()
            if self.open:
                self.open[-1].hash.update(e.digest.to_bytes(8))

    def pop_to(self, tags: set[str], stop: frozenset[str] | set[str] = frozenset()) -> None:
        if not any(self.count[t] for t in tags):
            return
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k].tag in tags:
                self.flush()
                self.close_from(k)
                return
            if self.open[k].tag in stop:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.pop_to({"p"}, CONTAINERS | {"td", "th", "li"})
            self.flush()
        elif tag == "br":
            self.parts.append(" ")
        if tag in ENDS:
            self.pop_to(*ENDS[tag])
        parent = self.open[-1] if self.open else None
        if tag in VOID:
            if parent:
                parent.hash.update(tag)
            return
        keep = tag in ("html", "body", "article", "main")
        self.open.append(_Element(tag, parent, not keep and _is_marked(tag, attrs, bool(parent and parent.article))))
        self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # A closing slash means nothing in HTML.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        self.pop_to({tag})

    def handle_data(self, data: str) -> None:
        raw = data.encode("utf-8", "replace")
        inner = self.open[-1] if self.open else None
        if inner:
            inner.hash.update(raw)
        if not (inner and inner.unread):
            self.parts.append(data)
            if inner and inner.article and not inner.furniture and not data.isspace():
                inner.article.text.update(raw)


def _is_marked(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    """Whether class, id or role mark an element as page furniture."""
    if not attrs or tag not in BLOCKS | {"span", "a"}:
        return False
    # Inside an article, ids of headings and sections are often made from the heading's words.
    telling = ("class", "role") if in_article and (tag in HEADINGS or tag == "section") else ("class", "id", "role")
    names = " ".join(v for k, v in attrs if v and k in telling).lower().split()
    words = [set(_WORD.findall(name)) for name in names]
    return any(w & FURNITURE_WORDS and (not in_article or w <= FURNITURE_WORDS | PLAIN_WORDS) for w in words)


def _main_blocks(blocks: list[tuple[str, _Element | None, list[_Element]]]) -> list[tuple[str, _Element | None, list[_Element]]]:
    """The blocks of the page's articles. If it has none, those outside all furniture.

    An article inside furniture is a reader's comment or a teaser, or the wrapper has a misleading name. It
    counts as the latter if it is longer than what the page has besides. Failing all that, a form around the
    whole page is looked into.
    """
    sound = [b for b in blocks if not (b[1] and b[1].furniture)]
    inside = [b for b in sound if b[1] and b[1].article and not b[1].wrapped]
    if inside:
        return inside
    wrapped = [b for b in sound if b[1] and b[1].wrapped]
    others = [b for b in sound if not (b[1] and b[1].wrapped)]
    length = lambda some: sum(len(b[0]) for b in some)
    if length(wrapped) > length(others):
        return wrapped
    return others or [b for b in blocks if not (b[1] and b[1].barred)]


def text_blocks(html: str | None) -> list[tuple[str, list[int], list[int | None]]]:
    """Text blocks in page order, each with the hashes of the subtrees around it and of the articles these are in.

    See :func:`_main_blocks` for which blocks count.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    parser.close_from(0)
    signed = lambda digest: digest - (1 << 63)
    return [
        (
            text,
            [signed(e.digest) for e in around],
            [signed(e.article.text.intdigest()) if e.article else None for e in around],
        )
        for text, _, around in _main_blocks(parser.blocks)
    ]


def extract_main_text(df: DataFrame, html_col: str, url_col: str) -> DataFrame:
    """Puts ``text`` in place of the html (and of any earlier ``text``): its blocks in page order, joined by a blank line.

    Character references are decoded and white space inside a block becomes one space. A subtree is
    dropped if it recurs on ``TEMPLATE_PAGES`` different pages of the host, where copies of one article count
    once for what is inside it; paragraphs and headings of an article stay even then. NULL pages and pages
    without text give an empty text. Pages with a NULL or unreadable URL count as one host. Repeated
    pages are counted once and all returned; an empty table gives an empty result.
    """
    columns = [c for c in df.columns if c not in (html_col, "text")]
    kept = [F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(columns)]

    @F.pandas_udf("array<struct<text:string,around:array<bigint>,articles:array<bigint>>>")
    def blocks_of(pages: pd.Series) -> pd.Series:
        return pd.Series([[{"text": t, "around": a, "articles": c} for t, a, c in text_blocks(p)] for p in pages], dtype=object)

    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = materialize(
        df.select(
            *kept, host.alias("host"), F.xxhash64(html_col).alias("page"), blocks_of(F.col(html_col)).alias("blocks")
        ),
        "pages",
    )
    pages = pages.withColumn("row", F.monotonically_increasing_id())
    placed = F.flatten(F.transform("blocks", lambda b: F.arrays_zip(b["around"].alias("subtree"), b["articles"].alias("article"))))
    placed = pages.select("host", "page", "row", F.explode(F.array_distinct(placed)).alias("at"))
    subtrees = placed.select("host", F.coalesce("at.article", "page").alias("page"), "at.subtree").distinct()
    recurring = subtrees.groupBy("host", "subtree").agg(F.count("*").alias("n")).where(F.col("n") >= TEMPLATE_PAGES)
    templates = materialize(recurring.select("host", "subtree"), "templates")
    # Pages stay where they are unless there are too many templates to send to every executor.
    if templates.count() <= BROADCAST_TEMPLATES:
        templates = F.broadcast(templates)
    found = placed.select("host", "row", "at.subtree").join(templates, ["host", "subtree"])
    found = materialize(found.groupBy("row").agg(F.collect_set("subtree").alias("template")), "page-templates")
    own = F.filter(
        "blocks", lambda b: F.col("template").isNull() | ~F.coalesce(F.arrays_overlap(b["around"], "template"), F.lit(False))
    )
    text = F.array_join(F.transform(own, lambda b: b["text"]), "\n\n").alias("text")
    return pages.join(found, "row", "left").select(*[f"c{k}" for k in range(len(columns))], text).toDF(*columns, "text")
