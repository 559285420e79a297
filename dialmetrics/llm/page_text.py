"""Main text of web pages: markup says what belongs to the article, repetition over a host what is boilerplate.

What stands outside a page's article is a stream of tokens. A host's streams
form a suffix array, kept as the table of all suffixes by their first
:data:`LONG` tokens: that order is enough, because a longer repeated run covers
the same tokens as its overlapping parts. Shorter runs count only as whole
blocks, so that a common phrase stays in its sentence. Runs that pages with
different main text share are boilerplate and go; other runs stay unless their
element is marked as a menu, advert or the like. Text inside an article is
never taken for boilerplate, as pages may carry the same article.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from html import unescape
from itertools import accumulate, chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dialmetrics.llm.common import slices

#: Tokens in a row that are boilerplate wherever they stand, once pages of a host share them.
LONG = 40
#: Tokens that shared whole blocks in a row must have.
WHOLE = 5
#: Odd factors that each put a page's phrases in another order; two pages agree on the
#: first phrase of an order as often as their texts overlap.
ORDERS = np.random.default_rng(0).integers(2**62, size=8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FIRSTS = [f"first{i}" for i in range(len(ORDERS))]
#: Orders in which pages must differ to have different main text.
DIFFERENT = 4

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements without text of the page, up to their end tag.
UNREAD = frozenset(
    "script style title noscript template iframe textarea svg object video audio canvas annotation annotation-xml".split()
)
#: Elements that start and end a block of text.
BLOCK = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol p pre search section summary table tbody tfoot thead tr ul".split()
)
#: Elements that an equal one right after them closes.
CLOSED_BY_NEXT = frozenset("li dd dt tr td th option p".split())
ASIDE = frozenset("nav footer aside form menu dialog button select search".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words in a class, id or role that mark an element as no part of the article.
MARKS = frozenset(
    "ad ads adv advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner cookie cookies consent gdpr "
    "notice notices notification alert popup modal overlay sidebar menu nav navbar navigation breadcrumb breadcrumbs pagination pager "
    "comment comments reply replies disqus respond share sharing social related recommended newsletter subscribe subscription signup "
    "login search footer contentinfo complementary widget toolbar skip".split()
)
#: The words of :data:`MARKS` that also count on a piece of a line, such as a ``<span>``.
ADVERTS = frozenset("ad ads adv advert adverts advertisement advertising adsense sponsor sponsored promo promotion".split())
#: Words that say nothing about an element but how it is built.
PLAIN = frozenset("area bar block bottom box container content form inner item items left list outer panel right section top wrap wrapper".split())
_TAG = re.compile(
    r"""<!--.*?(?:--!?>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|</?[a-zA-Z!?][^>]*+(?:>|\Z)""",
    re.S,
)
_NAMED = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_PARTS = re.compile(r"[^a-z]+")
_ENDS = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in UNREAD}


@dataclass(frozen=True)
class Block:
    """A block's text with single spaces, and where it stands."""

    text: str
    in_article: bool
    marked: bool


def _is_marked(name: str, attributes: str, in_article: bool) -> bool:
    if name in ASIDE or (name == "header" and not in_article):
        return True
    return name not in ("html", "body", "article", "main") and _is_named_aside(name, attributes, in_article)


def _is_named_aside(name: str, attributes: str, in_article: bool = False) -> bool:
    """Whether an element's class, role or id says that it is no part of the article.

    Ids often repeat a heading. So they only count if all their words name
    parts of a page, on a section at least two, and never on a heading. Within
    an article, pieces of a line only go as adverts.
    """
    if not attributes:
        return False
    marks = MARKS if name in BLOCK or not in_article else ADVERTS
    for kind, a, b, c in _NAMED.findall(attributes):
        words = [w for w in _PARTS.split((a or b or c).lower()) if w]
        if marks.isdisjoint(words):
            continue
        if kind.lower() != "id":
            return True
        if name not in HEADINGS and len(words) > (name == "section") and all(w in MARKS or w in PLAIN for w in words):
            return True
    return False


def page_blocks(html: str) -> list[Block]:
    """The blocks of a page in order; unclosed and cut-off markup is read as browsers do.

    What marks an element doesn't count if the page's article or ``<main>`` is
    inside: ``has-sidebar`` then describes the layout. Of several articles,
    that is the one in the fewest marked elements, then the longest; never one
    that is called a comment or the like itself.
    """
    container = "article" if re.search(r"<article[\s>]", html, re.I) else "main"
    found: list[tuple[str, int, tuple[int, ...]]] = []
    pieces: list[str] = []
    # name, place of the article around it or 0, places of the marked elements around it
    open_: list[tuple[str, int, tuple[int, ...]]] = [("", 0, ())]
    articles: dict[int, tuple[int, ...]] = {}
    layout: set[int] = set()

    def flush() -> None:
        if not pieces:
            return
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            found.append((text, *open_[-1][1:]))

    at, size = 0, len(html)
    while at < size:
        tag = _TAG.search(html, at)
        to = tag.start() if tag else size
        if to > at:
            pieces.append(html[at:to])
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        if not name:
            continue
        if name in BLOCK:
            flush()
        elif name in ("br", "td", "th"):
            pieces.append(" ")
        if tag[1] or tag[4]:
            for i in range(len(open_) - 1, 0, -1):
                if open_[i][0] == name:
                    if any(x[2] for x in open_[i:]) or name == container:
                        flush()
                    del open_[i:]
                    break
            continue
        if name == "svg" and (tag[3] or tag[6] or "").endswith("/"):
            continue
        if name in UNREAD:
            end = _ENDS[name].search(html, at)
            at = end.start() if end else size
            continue
        if name in VOID:
            continue
        if name in BLOCK and open_[-1][0] == "p" or name in CLOSED_BY_NEXT and open_[-1][0] == name:
            open_.pop()
        _, article, marks = open_[-1]
        attributes = tag[3] or tag[6] or ""
        if _is_marked(name, attributes, bool(article)):
            flush()
            marks += (at,)
        if name == "main":
            layout.update(marks)
        if name == container and not article:
            article = at
            if not _is_named_aside(name, attributes):
                articles[at] = marks
        open_.append((name, article, marks))
    flush()
    if articles:
        sizes = Counter()
        for text, article, _ in found:
            sizes[article] += len(text)
        layout.update(articles[min(articles, key=lambda a: (len(articles[a]), -sizes[a]))])
    return [Block(text, article > 0, not layout.issuperset(marks)) for text, article, marks in found]


def _runs(sizes: list[int]) -> list[tuple[int, int]]:
    """Place and length of the runs to compare in a stream of blocks with these numbers of tokens.

    From each block's start and back from its end as few whole blocks as have
    :data:`WHOLE` tokens, and every :data:`LONG` tokens.
    """
    ends = list(accumulate(sizes, initial=0))
    runs = set()
    for start, end in zip(ends, ends[1:]):
        after, before = bisect_left(ends, start + WHOLE), bisect_right(ends, end - WHOLE) - 1
        if after < len(ends):
            runs.add((start, ends[after] - start))
        if before >= 0:
            runs.add((ends[before], end - ends[before]))
    return [*runs.union((i, LONG) for i in range(ends[-1] - LONG + 1))]


def _first_phrases(blocks: list[Block]) -> np.ndarray:
    """The first three-word phrase of a page's main text in each of :data:`ORDERS`."""
    unmarked = [b for b in blocks if not b.marked]
    words = " ".join(b.text for b in [b for b in unmarked if b.in_article] or unmarked).encode("utf-8", "replace").split()
    codes = np.array([*map(crc32, words or [b""]), 0, 0], dtype=np.uint64)
    phrases = codes[:-2] + codes[1:-1] * np.uint64(0x9E3779B1) + codes[2:] * np.uint64(0x85EBCA77C2B2AE63)
    phrases ^= phrases >> np.uint64(29)
    return np.array([(phrases * order >> np.uint64(33)).min() for order in ORDERS], dtype=np.int32)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of a page's tokens outside the article: page, host, place, length, digest, and the page's first phrases."""
    for batch in slices(batches):
        pages, hosts, places, lengths, heads, counts, firsts = [], [], [], [], [], [], []
        for page, host, html in zip(*(c.to_pylist() for c in batch.columns)):
            blocks = page_blocks(html or "")
            outside = [b.text.split() for b in blocks if not b.in_article]
            tokens = list(chain.from_iterable(outside))
            runs = _runs([len(t) for t in outside])
            if not runs:
                continue
            pages += [page] * len(runs)
            hosts += [host] * len(runs)
            for place, length in runs:
                places.append(place)
                lengths.append(length)
                text = " ".join(tokens[place : place + length]).encode("utf-8", "replace")
                heads.append(blake2b(text, digest_size=8).digest())
            counts.append(len(runs))
            firsts.append(_first_phrases(blocks))
        kinds = pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.binary()
        columns = [pa.array(c, k) for c, k in zip((pages, hosts, places, lengths, heads), kinds)]
        orders = np.repeat(np.array(firsts, dtype=np.int32).reshape(-1, len(ORDERS)), np.array(counts, dtype=np.int64), axis=0)
        columns += [pa.array(np.ascontiguousarray(c)) for c in orders.T]
        yield pa.RecordBatch.from_arrays(columns, ["page", "host", "place", "length", "head", *FIRSTS])


_KEPT = pa.list_(pa.struct([("place", pa.int32()), ("text", pa.string())]))


def _unmarked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages with their unmarked blocks; ``place`` counts tokens outside the article and is null inside it."""
    for batch in slices(batches):
        lists = []
        for html in batch.column(3).to_pylist():
            kept, place = [], 0
            for b in page_blocks(html or ""):
                if not b.marked:
                    kept.append({"place": None if b.in_article else place, "text": b.text})
                if not b.in_article:
                    place += len(b.text.split())
            lists.append(kept)
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(lists, _KEPT)], ["page_id", "url", "page", "blocks"])


def main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``.

    ``text`` joins the blocks by line feeds and is empty for null or empty
    html. Pages whose main text is mostly the same, such as one page under two
    urls, don't make each other boilerplate; each is returned. Null urls share
    one host. Other columns are ignored.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"))
    rows = rows.select("page_id", "url", F.xxhash64("page_id", "url", "html").alias("page"), "html")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    firsts = ", ".join(f"{c} int" for c in FIRSTS)
    suffixes = rows.select("page", host.alias("host"), "html").mapInArrow(
        _suffixes, f"page long, host string, place int, length int, head binary, {firsts}"
    ).select("page", F.struct("place", "length").alias("run"), F.xxhash64("host", "head").alias("head"), *FIRSTS)
    differing = sum((F.min(c) != F.max(c)).cast("int") for c in FIRSTS)
    repeated = suffixes.groupBy("head").agg(differing.alias("differing")).where(F.col("differing") >= DIFFERENT)
    covered = (
        suffixes.select("page", "run", "head").join(repeated.select("head"), "head", "left_semi")
        .groupBy("page").agg(F.collect_set("run").alias("runs"))  # of one page's own tokens
    )
    schema = StructType([*rows.schema.fields[:3], *StructType.fromDDL("blocks array<struct<place:int,text:string>>").fields])
    kept = rows.mapInArrow(_unmarked, schema).join(covered, "page", "left")
    runs = F.coalesce("runs", F.array().cast("array<struct<place:int,length:int>>"))

    def unique(block: Column) -> Column:
        def alone(token: Column, i: Column) -> Column:
            return ~F.exists(runs, lambda run: (block.place + i).between(run.place, run.place + run.length - 1))

        return F.when(block.place.isNull(), block.text).otherwise(F.array_join(F.filter(F.split(block.text, " "), alone), " "))

    texts = F.filter(F.transform("blocks", unique), lambda t: t != "")
    return kept.select("page_id", "url", F.array_join(texts, "\n").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
