"""Main text of web pages by template deduction over the pages of each host.

The tokens of a page are its elements, each named by its place, and its lines of
text. Tokens that occur equally often on every page of a host share an occurrence
vector and form an equivalence class: what one template writes on each of its
pages. Vectors are compared by a 128-bit fingerprint that folds together page by
page, so a host with a third of all pages needs no task of its own.

A class is valid if its tokens keep their order on all pages and it doesn't
interleave with a class on more pages. Valid classes nest: the outermost ones are
the frame of the site, and what stands between their tokens are its slots. A class
inside a slot, such as the headings of all recipes, belongs to the slot's text. A
slot that varies holds text of the page; one that is filled from a small stock of
lines, or with links, is a menu or an advert.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.operators.joins import DEFAULT_BROADCAST_BYTES, bounded_broadcast, estimated_bytes
from wellspark.session import cut_lineage

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>"
    r"|<(?P<raw>script|style|template|noscript|textarea|title|iframe|svg|select|button)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>",
    re.S | re.I,
)
QUOTES = "\"'"
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

#: Elements within a line of text; every other tag ends a block.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strong strike sub sup time tt u var wbr".split())
#: Elements that hold other blocks.
CONTAINERS = set("html head body nav header footer aside form dialog menu article main section div ul ol dl table figure details fieldset".split())
#: Elements that are never part of the article.
ASIDE = set("head nav header footer aside form dialog menu".split())
#: Class names, ids and roles of elements around menus, notices, adverts and reader comments.
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent gdpr notice popup modal overlay newsletter subscribe "
    "subscription signup login comment comments respond reply replies disqus sidebar menu nav navbar navigation breadcrumb breadcrumbs header "
    "masthead footer share sharing social related recommended widget widgets pagination pager toolbar search "
    "site-header page-header site-footer page-footer main-menu nav-menu main-nav site-nav site-navigation main-navigation post-navigation widget-area "
    "cookie-banner cookie-notice cookie-consent cookie-bar ad-banner ad-container ad-slot ad-wrapper comment-list comments-area comment-respond comment-form "
    "share-buttons social-links social-share related-posts related-articles newsletter-signup search-form left-sidebar right-sidebar sidebar-left sidebar-right "
    "disqus_thread contentinfo complementary".split()
)
#: An equivalence class is a template only if this many pages of its host have it and it has this many tokens.
LEAST_PAGES = 5
LEAST_TOKENS = 2
#: A slot varies if its lines are on fewer pages each, on average.
STOCK_PAGES = 4
#: Where templates are too large to go to every task, the pages of a host are dealt to so many groups.
HOST_SHARES = 64


def _set_aside(tag: str, attributes: str) -> bool:
    if tag in ASIDE:
        return True
    names = " ".join(m.strip(QUOTES) for m in NAMED.findall(attributes)).lower().split()
    if tag in ("html", "body", "main", "article"):
        return any(re.match("comment|reply", n) for n in names)
    return any(n in ASIDE_NAMES for n in names)


class Block(NamedTuple):
    """A block of text: its place, whether most of it is links, the kind of article around it, if any, and where its element starts."""

    place: str
    text: str
    linked: bool
    kind: str
    element: int


def _article_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks of the article.

    An article element decides together with the main element around it. One
    that lies in an element set aside can be a teaser or the article itself, so
    it decides only if it has more text than the rest of the page.
    """
    kinds = {b.kind for b in blocks}
    open_ = {"article", "main"} if kinds & {"article", "main"} else {""}
    if "article" not in kinds and "wrapped" in kinds:
        size = lambda wanted: sum(len(b.text) for b in blocks if b.kind in wanted)
        if size({"wrapped"}) > size(open_):
            open_ = {"wrapped"}
    return [b for b in blocks if b.kind in open_]


def _place(around: str, tag: str, attributes: str) -> str:
    """The place of an element: the tags around it, each with its first class name or id, without numbers."""
    name = NAMED.search(attributes) if tag not in ("html", "body") else None
    return f"{around}>{tag}" + (f".{re.sub('[0-9]+', '', (name[1].strip(QUOTES).split() or [''])[0])}" if name else "")


def page_blocks(page: str) -> list[Block]:
    """The blocks of text of a page's article, in their places.

    Without an article or main element, all blocks outside of menus, notices and
    the like count. Unclosed elements end with the element around them.
    """
    blocks: list[Block] = []
    open_: list[tuple[str, str, bool, str, int]] = []  # tag, place, set aside, kind of article, start
    line: list[str] = []
    links: list[str] = []
    in_link = False

    def add(text: str) -> None:
        line.append(text)
        if in_link:
            links.append(text)

    def end_block() -> None:
        text = " ".join("".join(line).split())
        linked = 2 * len("".join(links).strip()) > len(text)
        line.clear()
        links.clear()
        place, aside, kind, start = open_[-1][1:] if open_ else ("", False, "", -1)
        if text and not aside:
            blocks.append(Block(place, text, linked, kind, start))

    at = 0
    for found in MARKUP.finditer(page):
        add(entities.unescape(page[at : found.start()]))
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag == "a":
            in_link = not found["close"]
        if not tag or tag in INLINE:
            continue
        if tag == "br":
            line.append(" ")
            continue
        end_block()
        if tag not in CONTAINERS:
            continue
        in_link = False
        if found["close"]:
            depth = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == tag), None)
            if depth is not None:
                del open_[depth:]
            continue
        place, aside, kind = open_[-1][1:4] if open_ else ("", False, "")
        # the header of an article holds its title, other headers that of the site
        own = _set_aside("div" if tag == "header" and kind in ("article", "wrapped") else tag, found["attributes"])
        if tag in ("article", "main") and kind in ("", "main") and not own:
            aside, kind = False, "wrapped" if aside else tag
        open_.append((tag, _place(place, tag, found["attributes"]), aside or own, kind, found.start()))
    add(entities.unescape(page[at:]))
    end_block()
    return _article_blocks(blocks)


def _key(place: str, text: str = "") -> int:
    """A signed 64-bit name of a token in its place."""
    return xxhash.xxh64_intdigest(f"{place}\n{text}".encode("utf-8", "surrogatepass")) - (1 << 63)


class Token(NamedTuple):
    """An element or a line on one page: how often it occurs, and where first and last."""

    token: int
    place: int
    is_line: bool
    linked: bool
    times: int
    first: int
    last: int


def _tokens(page: str) -> list[Token]:
    found: dict[int, Token] = {}
    elements = set()
    for n, block in enumerate(page_blocks(page)):
        place = _key(block.place)
        new = [Token(_key(block.place, block.text), place, True, block.linked, 1, 2 * n + 1, 2 * n + 1)]
        if block.element not in elements:
            elements.add(block.element)
            new.append(Token(place, place, False, False, 1, 2 * n, 2 * n))
        for t in new:
            before = found.get(t.token, t._replace(times=0))
            found[t.token] = before._replace(times=before.times + 1, last=t.last)
    return list(found.values())


def page_tokens(pages: DataFrame) -> DataFrame:
    """One row per host, page and different token of ``pages`` (host, html), with the fields of ``Token``.

    ``page`` is a hash of the page's content. Exact copies of a page count once, so
    a copied article is no template.
    """

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(host, _key("page", page), *t) for host, page in zip(batch["host"], batch["html"]) for t in _tokens(page)]
            yield pd.DataFrame(rows, columns=["host", "page", *Token._fields])

    fields = "token long, place long, is_line boolean, linked boolean, times int, first int, last int"
    return pages.select("host", "html").mapInPandas(tokens, f"host string, page long, {fields}").dropDuplicates(["host", "page", "token"])


def token_counts(tokens: DataFrame) -> DataFrame:
    """Pages, pages as a link, and the fingerprint of the occurrence vector (``vector``, ``vector2``) of each host's tokens."""
    folded = lambda *seen: F.bit_xor(F.xxhash64(*seen))
    return tokens.groupBy("host", "place", "token", "is_line").agg(
        F.count("*").alias("pages"), F.count_if("linked").alias("linked"), folded("page", "times").alias("vector"), folded("times", "page").alias("vector2")
    )


def equivalence_classes(counts: DataFrame) -> DataFrame:
    """(host, token, is_line, class, pages) of the tokens that share their occurrence vector with others, from ``counts`` per token."""
    vector = ["host", "pages", "vector", "vector2"]
    classes = counts.filter(F.col("pages") >= LEAST_PAGES).groupBy(*vector).agg(F.collect_list(F.struct("token", "is_line")).alias("tokens"))
    large = classes.filter(F.size("tokens") >= LEAST_TOKENS)
    return large.select("host", F.col("vector").alias("class"), "pages", F.explode("tokens").alias("t")).select("host", "class", "pages", "t.*")


def frame_classes(tokens: DataFrame, classes: DataFrame) -> DataFrame:
    """(host, class) of the valid classes that lie in no slot of another one on every page."""
    placed = tokens.select("host", "page", "token", "first", "last").join(bounded_broadcast(classes), ["host", "token"])
    order = F.xxhash64(F.transform(F.sort_array(F.collect_list(F.struct("first", "token"))), lambda t: t["token"]))
    spans = placed.groupBy("host", "page", "class", "pages").agg(order.alias("order"), F.min("first").alias("first"), F.max("last").alias("last"))
    nested = spans.groupBy("host", "page").agg(F.collect_list(F.struct("class", "pages", "order", "first", "last")).alias("all"))
    one = nested.select("host", "all", F.explode("all").alias("c")).select("host", "all", "c.*")
    around = lambda o: (o["first"] < F.col("first")) & (o["last"] > F.col("last"))
    over_start = lambda o: (o["first"] < F.col("first")) & o["last"].between(F.col("first"), F.col("last"))
    over_end = lambda o: (o["last"] > F.col("last")) & o["first"].between(F.col("first"), F.col("last"))
    interleaved = F.exists("all", lambda o: (o["pages"] > F.col("pages")) & (over_start(o) | over_end(o)))
    judged = one.select("host", "class", "order", F.exists("all", around).alias("inside"), interleaved.alias("interleaved"))
    whole = judged.groupBy("host", "class").agg((F.min("order") == F.max("order")).alias("ordered"), F.bool_or("interleaved").alias("interleaved"), F.bool_and("inside").alias("inside"))
    return whole.filter("ordered AND NOT interleaved AND NOT inside").select("host", "class")


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, fixed, closed): the lines of each host's frame and the places of menus and adverts, for ``pages`` (host, html)."""
    tokens = cut_lineage(page_tokens(pages), "tokens")
    counts = cut_lineage(token_counts(tokens), "counts")
    classes = cut_lineage(equivalence_classes(counts), "classes")
    lines = classes.filter("is_line").join(frame_classes(tokens, classes), ["host", "class"], "left_semi")
    fixed = lines.groupBy("host").agg(F.collect_list("token").alias("fixed"))
    of_lines = lambda value: F.sum(F.when(F.col("is_line"), value))
    places = counts.groupBy("host", "place").agg(
        F.max(F.when(~F.col("is_line"), F.col("pages"))).alias("all_pages"),
        of_lines(1).alias("stock"),
        of_lines(F.col("pages")).alias("shown"),
        of_lines(F.col("linked")).alias("linked"),
    )
    menu = (F.col("shown") >= STOCK_PAGES * F.col("stock")) | (2 * F.col("linked") > F.col("shown"))
    closed = places.filter((F.col("all_pages") >= LEAST_PAGES) & menu).groupBy("host").agg(F.collect_list("place").alias("closed"))
    return fixed.join(closed, "host", "full")


def article_text(page: str, fixed: set[int], closed: set[int]) -> str:
    """The text in the slots of a page that vary.

    Slots within an article or main element always count, and so do the fixed lines
    between them, such as the headings of recipes; only those before the first and
    behind the last slot are notices of the site. All slots count on a page that has
    text in no other, such as a list of links. An article element with mostly fixed
    lines holds one of many edited copies, and keeps them.
    """
    found = page_blocks(page)
    own = [_key(b.place, b.text) not in fixed for b in found] if fixed else [True] * len(found)
    first, last = (own.index(True), len(own) - own[::-1].index(True)) if any(own) else (0, 0)
    blocks = [b for n, (b, mine) in enumerate(zip(found, own)) if mine or b.kind and first < n < last]
    if any(b.kind for b in found) and 2 * sum(len(b.text) for b in blocks) < sum(len(b.text) for b in found):
        blocks = found
    varying = [b for b in blocks if b.kind or _key(b.place) not in closed] if closed else blocks
    return "\n\n".join(b.text for b in varying or blocks)


def _with_template(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """``pages`` with their host's ``fixed`` lines and ``closed`` slots.

    Written templates have a known size, and small ones go to every task. Others
    are dealt out by host and page hash, so no host lands in one task.
    """
    if estimated_bytes(templates) <= DEFAULT_BROADCAST_BYTES // 4:
        return pages.join(F.broadcast(templates), "host", "left")
    dealt = pages.withColumn("share", F.pmod(F.xxhash64("html"), F.lit(HOST_SHARES)))
    shared = templates.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(HOST_SHARES - 1)).cast("array<long>")))
    return dealt.join(shared, ["host", "share"], "left")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of every page of ``pages`` (page_id, url, html).

    Returns page_id, url, text and n_chars, one row per input row. Character
    references are decoded, white space within a block is one space, and blocks
    are joined by an empty line. A null page, or one without an article's text,
    has the empty text. Pages without a URL share the empty host.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"://([^/?#]*)", 1), F.lit("")))
    placed = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))

    @F.pandas_udf("string")
    def article(html: pd.Series, fixed: pd.Series, closed: pd.Series) -> pd.Series:
        numbers = lambda found: set() if found is None else set(found)
        return pd.Series([article_text(page, numbers(lines), numbers(places)) for page, lines, places in zip(html, fixed, closed)], dtype=object)

    return _with_template(placed, cut_lineage(host_templates(placed.select("host", "html")), "templates")).select("page_id", "url", article("html", "fixed", "closed").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
