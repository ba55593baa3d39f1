"""The main text of web pages, found by agreement among the pages of a host.

Pages of one host share templates. Each page proposes the container that holds
most of its text, as a path of tags and classes without numbers. The votes are
counted per host, and the winning paths say where all its pages have their text,
also those whose own layout misleads.
"""

from __future__ import annotations

import html as entities
import re
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.llm.common import map_texts, saved
from atelier.sources.tables import read_table

# Paths of a host that count as its templates: the best ones, each with this share of the votes at least.
MAX_PATHS, MIN_SHARE = 8, 0.05
# The proposed container has at least this share of a page's text outside menus and the like.
COVER = 0.7
LONG_PATH = 500  # characters, beyond which the upper part of a path is given by its checksum

# A quote opens a value only behind "=", and one that never closes is an ordinary character.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)""", re.S)
_CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "object"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark",
           "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "label"}
_NOT_TEXT = {"nav", "footer", "aside", "form", "button", "select", "svg", "canvas", "head", "dialog", "menu", "audio", "video", "math"}
_NOT_TEXT_NAME = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|sponsor\w*|promo\w*|comments?|disqus|replies|cookies?|consent|notice|popup|modal|newsletter|subscri\w*"
    r"|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|header|masthead|related|share|sharing|social|widget|toolbar|pagination|login|complementary|contentinfo)(?:$|[\s_-])", re.I)
# Inline elements that don't belong to the sentence around them.
_INLINE_NAME = re.compile(r"(?:^|[\s_-])(?:ad|ads|advert\w*|sponsor\w*|promo\w*|share|sharing|social|newsletter|subscri\w*)(?:$|[\s_-])", re.I)
# A layout that has or lacks a part isn't that part.
_LAYOUT = re.compile(r"(?:^|(?<=[\s_-]))(?:has|with|no|without)[_-]\S*", re.I)
_ENDS_P = {"p", "li", "td", "th", "tr", "dt", "dd", "option"}


@dataclass
class Node:
    path: str
    parent: int
    clean: bool  # outside menus and the like
    tag: str = ""
    named: bool = False  # its class, id or role is that of a menu or the like
    article: bool = False  # it is an article or the main element, or inside one


@dataclass
class Page:
    """The elements of a page, and its blocks of text with the element that holds each."""

    nodes: list[Node] = field(default_factory=lambda: [Node("", -1, True)])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def _names(attributes: str) -> str:
    return " ".join(a or b or c for a, b, c in _CLASS.findall(attributes)) if "=" in attributes else ""


def _text_sizes(page: Page) -> list[int]:
    """Characters of text in each element, with all that it holds."""
    sizes = [0] * len(page.nodes)
    for i, text in page.blocks:
        sizes[i] += len(text)
    for i in range(len(sizes) - 1, 0, -1):  # parents come first
        sizes[page.nodes[i].parent] += sizes[i]
    return sizes


def _drop_named(page: Page) -> None:
    """Leave out elements named like menus, except those around a headline, the main element or the first article.

    On a page without any of these, an element with most of the text stays.
    """
    nodes, around = page.nodes, set()
    marks = [i for i, n in enumerate(nodes) if n.clean and n.tag in ("h1", "main")]
    marks += [i for i, n in enumerate(nodes) if n.clean and n.tag == "article"][:1]
    for i in marks:
        while i >= 0 and i not in around:
            around.add(i)
            i = nodes[i].parent
    if not marks:
        sizes = _text_sizes(page)
        around = {i for i, size in enumerate(sizes) if size >= COVER * sizes[0]}
    for i, n in enumerate(nodes[1:], 1):  # parents come first
        n.clean = n.clean and nodes[n.parent].clean and (not n.named or i in around)
    page.blocks = [(i, text) for i, text in page.blocks if nodes[i].clean]


def parse(page: str) -> Page:
    """Read a page leniently: unclosed and stray tags are allowed, and a tag cut off at the end is dropped."""
    out, open_, run, at = Page(), [0], [], 0
    nodes, open_tags = out.nodes, Counter()
    foreign, depth_in = "", 0  # the inline advert or the like that is open, and how many elements of its kind

    def flush() -> None:
        text = " ".join(entities.unescape("".join(run)).split())
        run.clear()
        if text and nodes[open_[-1]].clean:
            out.blocks.append((open_[-1], text))

    while at < len(page):
        tag = _TAG.search(page, at)
        if not foreign:
            run.append(page[at:tag.start()] if tag else page[at:])
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if name == "br":
            run.append(" ")
        if name in _INLINE and name not in _VOID:
            if name == foreign:
                depth_in += -1 if tag[1] else 1
                foreign = foreign if depth_in else ""
            elif not foreign and not tag[1] and not tag[3].endswith("/") and "=" in tag[3] and _INLINE_NAME.search(_LAYOUT.sub("", _names(tag[3]))):
                foreign, depth_in = name, 1
        if not name or name in _INLINE or name in _VOID and name != "hr":
            continue
        foreign = ""  # it ends with its block at the latest
        flush()
        if tag[1]:
            while open_tags[name]:  # stray end tags close nothing
                closed = nodes[open_.pop()].tag
                open_tags[closed] -= 1
                if closed == name:
                    break
        elif name in _RAW:
            end = re.compile(f"</{re.escape(name)}[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name != "hr":
            if nodes[open_[-1]].tag == "p" or name in _ENDS_P and nodes[open_[-1]].tag == name:
                open_tags[nodes[open_.pop()].tag] -= 1
            above, names = nodes[open_[-1]], _names(tag[3])
            clean = above.clean and name not in _NOT_TEXT and (name != "header" or above.article)
            told = _LAYOUT.sub("", names)
            if above.article:  # the header of an article has its headline
                told = re.sub("header", "", told, flags=re.I)
            named = name not in ("html", "body", "article", "main") and bool(_NOT_TEXT_NAME.search(told))
            first = re.sub("[0-9]+", "#", names.split()[0]) if names else ""
            up = above.path if len(above.path) < LONG_PATH else f"#{zlib.crc32(above.path.encode('utf-8', 'surrogatepass')):08x}"
            nodes.append(Node(f"{up}/{name}" + (f".{first}" if first else ""), open_[-1], clean, name, named=named,
                              article=above.article or name in ("article", "main")))
            open_.append(len(nodes) - 1)
            open_tags[name] += 1
    flush()
    _drop_named(out)
    return out


def best_path(page: Page) -> tuple[str | None, int]:
    """The path of the deepest element with most of the page's text, and how much text that is."""
    sizes = _text_sizes(page)
    total = sizes[0]
    large = [n for n, size in zip(page.nodes, sizes) if size >= COVER * total and n.tag not in ("p", "li", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "blockquote", "td")]
    return (large[-1].path, total) if total else (None, 0)


def _nearest(page: Page, wanted: Callable[[int], bool]) -> list[int | None]:
    """For each element the nearest one below the body that is ``wanted``: itself or one around it."""
    out: list[int | None] = []
    for i, n in enumerate(page.nodes):  # parents come first
        if i == 0 or n.tag in ("html", "body"):
            out.append(None)
        else:
            out.append(i if wanted(i) else out[n.parent])
    return out


def text_at(page: Page, paths: list[str]) -> str:
    """The whole article around the first of ``paths`` that the page has; without any, around its own best container.

    That is the nearest article or main element, or else the nearest one that
    also holds a headline. If only the body does, the text starts at the last
    headline before the container.
    """
    nodes = page.nodes
    there = {n.path for n in nodes}
    path = next((p for p in paths if p in there), None) or best_path(page)[0]
    headlines = [i for i, n in enumerate(nodes) if n.clean and n.tag == "h1"]
    with_headline: set[int] = set()
    for i in headlines:
        while i > 0 and i not in with_headline:
            with_headline.add(i)
            i = nodes[i].parent
    article = _nearest(page, lambda i: nodes[i].tag in ("article", "main"))
    headed = _nearest(page, with_headline.__contains__)
    whole, before = set(), set()
    for i, n in enumerate(nodes):
        if n.path == path and n.clean:
            wide = article[i] or headed[i]
            whole.add(wide or i)
            earlier = bisect_left(headlines, i)
            if not wide and i and n.tag not in ("html", "body") and earlier and not before:
                before.update(range(headlines[earlier - 1], i))
    inside = []
    for i, n in enumerate(nodes):  # parents come first
        inside.append(i in whole or n.parent >= 0 and inside[n.parent])
    return "\n".join(t for i, t in page.blocks if inside[i] or i in before)


def _host(url: str) -> Column:
    return F.lower(F.regexp_extract(F.col(url), "^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def host_paths(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``host`` and its winning ``paths``, best first. Every page with text votes once."""
    def propose(texts: list[str | None]) -> list[list]:
        return [[best_path(parse(t or ""))[0] for t in texts]]

    hosts = pages.select(_host(url).alias("host"), F.col(html).alias("html"))
    votes = (map_texts(hosts, "html", ["host"], [T.StructField("path", T.StringType())], propose)
             .where("path IS NOT NULL").groupBy(F.col("doc.host").alias("host"), "path").agg(F.count(F.lit(1)).alias("votes")))
    own = Window.partitionBy("host")
    ranked = (votes.withColumn("rank", F.row_number().over(own.orderBy(F.desc("votes"), "path")))
              .withColumn("share", F.col("votes") / F.sum("votes").over(own)))
    best = ranked.where((F.col("rank") <= MAX_PATHS) & (F.col("share") >= MIN_SHARE))
    return saved(best.groupBy("host").agg(F.sort_array(F.collect_list(F.struct("rank", "path")))["path"].alias("paths")), "paths")


def extract(pages: DataFrame, keep: list[str], url: str = "url", html: str = "html") -> DataFrame:
    """``doc`` and ``text`` of every page. NULL and empty pages have an empty text; pages without a host are one host."""
    paths = host_paths(pages, url, html)
    rows = pages.select(F.struct(*keep).alias("page"), F.coalesce(_host(url), F.lit("")).alias("_host"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    joined = rows.join(paths.select(F.coalesce("host", F.lit("")).alias("host"), "paths"), F.col("_host") == F.col("host"), "left")
    # The paths travel in front of the page, up to the first character that HTML can't have.
    both = joined.select("page", F.concat(F.coalesce(F.array_join("paths", "\n"), F.lit("")), F.lit("\0"), F.col("html")).alias("both"))

    def read(texts: list[str | None]) -> list[list]:
        split = (t.partition("\0") for t in texts)
        return [[text_at(parse(page), paths.split("\n")) for paths, _, page in split]]

    return map_texts(both, "both", ["page"], [T.StructField("text", T.StringType())], read).select(F.col("doc.page").alias("doc"), "text")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return (extract(read_table(spark, tables_dir, "pages"), ["page_id", "url"])
            .select("doc.page_id", "doc.url", "text", F.length("text").cast("long").alias("n_chars")))
