"""Main text of web pages by tag-path ratios.

Every block of text has a path of tags from the root.  Blocks of the article
share a path and hold much text and punctuation for their number; menus and
notices don't.  Per path, text length and punctuation a block are computed,
smoothed over neighbouring blocks and multiplied; blocks above a threshold mark
the article.  The smallest container that holds all of them and their title is
then taken whole, with its headings, lists and short paragraphs, but without
parts whose tag or class says that they are something else.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsync.llm.tables import corpus_table

#: Elements whose content isn't text of the page.  Without an end tag, the first
#: ones run to the end of the page, as in browsers; the others are skipped alone.
RAW = ("script", "style", "title", "iframe", "textarea")
UNSEEN = ("noscript", "template", "svg", "object", "canvas", "math", "select")
#: Elements that hold page furniture.
FURNITURE = {"nav", "footer", "aside", "dialog", "menu"}
#: Whole class names, ids and roles that say the same.
FURNITURE_NAMES = set("""
    ad ads advert adverts advertisement advertising adsbygoogle ad-banner ad-container ad-slot ad-wrapper banner-ad sponsored promo
    cookie cookies cookie-banner cookie-bar cookie-consent cookie-notice consent popup modal newsletter newsletter-signup subscribe
    sidebar left-sidebar right-sidebar sidebar-left sidebar-right widget widgets widget-area complementary
    menu main-menu nav-menu nav navbar navigation main-nav main-navigation site-navigation nav-links breadcrumb breadcrumbs
    footer site-footer page-footer contentinfo login login-form search search-box search-form searchform
    share share-buttons sharing social social-icons social-links social-media social-share
    related related-articles related-links related-posts related-stories recommended recommended-posts""".split())
#: Those that say so only outside an article.
PAGE_NAMES = {"header", "site-header", "masthead", "banner", "notice", "alert"}
#: What readers wrote may be longer than the article.
COMMENT_NAMES = set("""comment comments comments-area comments-section comment-list commentlist comment-form comment-respond disqus
    disqus-thread replies respond""".split())
#: Words that say so as parts of longer names, outside an article.
COMMENT_WORDS = {"comment", "comments", "disqus", "replies"}
NOTICE_WORDS = {"ads", "advert", "adverts", "advertisement", "consent", "cookie", "cookies", "gdpr", "newsletter", "notice", "notification", "popup"}
#: With one of these, a name tells how a page is laid out, not what an element holds.
LAYOUT_WORDS = {"closed", "has", "no", "open", "with", "without"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "button", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that end an open paragraph, item or cell of the same kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
LEAVES = HEADINGS | {"p", "li", "dt", "dd", "td", "th", "tr", "pre", "blockquote", "ul", "ol", "dl",
          "table", "tbody", "thead", "figcaption"}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:" + "|".join(RAW + UNSEEN) + r")(?=[\s/>])[^>]*(?<=/)>"
    r"|<(?P<raw>" + "|".join(RAW) + r")(?=[\s>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<unseen>" + "|".join(UNSEEN) + r")(?=[\s>])[^>]*>[^<]*+(?:<(?!/?(?P=unseen)[\s/>])[^<]*+)*+</(?P=unseen)\s*>"
    r"|</?(?:" + "|".join(UNSEEN) + r")(?=[\s>])[^>]*>"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<rest>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?…。，！？؟]")
_SPACE = re.compile(r"\s+")


@dataclass
class Block:
    """Text between two block-level tags, and the innermost element around it."""

    text: str
    path: int
    node: int
    tag: str
    linked: int


class Tree:
    """The elements of a page in the order of their start tags; 0 is the page.

    Each knows its parent, so a page costs no more for being nested deeply."""

    def __init__(self):
        self.tags, self.parents, self.paths = [""], [0], [0]
        self._names: dict[tuple[int, str], int] = {}

    def add(self, tag: str, parent: int) -> int:
        """A new element's number.  Elements with equal tags all the way up share a path."""
        self.tags.append(tag)
        self.parents.append(parent)
        self.paths.append(self._names.setdefault((self.paths[parent], tag), len(self._names) + 1))
        return len(self.tags) - 1

    def around(self, node: int) -> list[int]:
        """The element and all that hold it, without the page."""
        found = []
        while node:
            found.append(node)
            node = self.parents[node]
        return found

    def sums(self, amounts: dict[int, int]) -> list[int]:
        """For each element, the amounts of all elements in it."""
        total = [amounts.get(n, 0) for n in range(len(self.tags))]
        for n in range(len(total) - 1, 0, -1):
            total[self.parents[n]] += total[n]
        return total

    def within(self, node: int) -> range:
        """The element and all that it holds: their numbers follow each other."""
        end = node + 1
        while end < len(self.parents) and self.parents[end] >= node:
            end += 1
        return range(node, end)

    def container(self, first: int, last: int) -> int:
        """The innermost container that holds two elements."""
        while first != last:
            if first < last:
                last = self.parents[last]
            else:
                first = self.parents[first]
        while self.tags[first] in LEAVES:
            first = self.parents[first]
        return first


@dataclass
class _Element:
    tag: str
    node: int
    furniture: bool
    in_article: bool


def _attributes(rest: str) -> dict[str, str]:
    return {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(rest)}


def _hidden(own: dict[str, str]) -> bool:
    return "hidden" in own or own.get("aria-hidden", "").lower() == "true" or bool(_NOT_SHOWN.search(own.get("style", "")))


def _named(tag: str, own: dict[str, str], in_article: bool) -> str:
    """"comments", "likely comments" or "furniture" if an element's names say so, else nothing."""
    names = f"{own.get('class', '')} {own.get('role', '')}".lower().replace("_", "-").split()
    if tag not in HEADINGS and tag != "section" and "section" not in names:  # their ids are made from their headings
        names += own.get("id", "").lower().replace("_", "-").split()
    if not COMMENT_NAMES.isdisjoint(names):
        return "comments"
    if not in_article:
        words = [w for w in (set(name.split("-")) for name in names) if w.isdisjoint(LAYOUT_WORDS)]
        if any(w & COMMENT_WORDS for w in words):
            return "likely comments"
        if any(w & NOTICE_WORDS for w in words):
            return "furniture"
    return "furniture" * (not FURNITURE_NAMES.isdisjoint(names) or not in_article and not PAGE_NAMES.isdisjoint(names))


def _without_doubtful(found: list[Block], tree: Tree, doubtful: dict[int, str]) -> list[Block]:
    """``found`` without the ``doubtful`` elements, but for those that hold the
    longest ``article`` element or, comments aside, most of the page's text."""
    own: dict[int, int] = defaultdict(int)
    for b in found:
        own[b.node] += max(0, len(b.text) - b.linked)
    held = tree.sums(own)
    articles = [n for n, tag in enumerate(tree.tags) if tag == "article" and held[n]]
    around = set(tree.around(max(articles, key=held.__getitem__))) if articles else set()
    gone = [False] * len(held)
    for n, parent in enumerate(tree.parents):
        kind = doubtful.get(n)
        always = kind == "comments" or kind == "likely comments" and articles
        gone[n] = gone[parent] or kind is not None and n not in around and bool(always or held[n] <= held[0] / 2)
    return [b for b in found if not gone[b.node]]


def blocks(page: str) -> tuple[list[Block], Tree]:
    """The text blocks of a page outside its furniture, and its elements."""
    found: list[Block] = []
    tree = Tree()
    pressed: list[int] = []  # where the block's buttons start and end among its parts
    counts: dict[str, int] = defaultdict(int)  # open elements by tag
    doubtful: dict[int, str] = {}
    unseen_from = spans = 0  # parts before an open hidden span, and spans open since
    open_: list[_Element] = []
    parts: list[str] = []
    linked = in_link = at = 0

    def flush() -> None:
        nonlocal linked, spans
        if spans:
            del parts[unseen_from:]
            spans = 0
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if pressed and text:  # a button is text only within other text
            edges = [0, *pressed, len(parts)]
            if len(edges) % 2 == 0 and not any("".join(parts[i:j]).strip() for i, j in zip(edges[::2], edges[1::2])):
                text = ""
        parts.clear()
        pressed.clear()
        node = open_[-1].node if open_ else 0
        if text and not (open_ and open_[-1].furniture):
            found.append(Block(text, tree.paths[node], node, tree.tags[node], linked))
        linked = 0

    def close(tag: str) -> None:
        while counts[tag]:
            last = open_.pop()
            counts[last.tag] -= 1
            if last.tag == tag:
                return

    for m in _TOKEN.finditer(page):
        if m.start() > at:
            parts.append(page[at:m.start()])
            linked += (m.start() - at) * bool(in_link)
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = not m["end"]
        if tag == "br":
            parts.append(" ")
        if tag == "button" and len(pressed) % 2 == bool(m["end"]):
            pressed.append(len(parts))
        if tag == "span":
            if spans:
                spans += -1 if m["end"] else 1
                if not spans:
                    del parts[unseen_from:]
            elif m["rest"] and _hidden(_attributes(m["rest"])):
                unseen_from, spans = len(parts), 1
        if tag in INLINE or tag in VOID and tag != "hr":
            continue
        flush()
        if m["end"]:
            close(tag)
            continue
        if open_ and open_[-1].tag == "p":
            close("p")
        if tag in CLOSES and open_ and open_[-1].tag in CLOSES[tag]:
            close(open_[-1].tag)
        if tag != "hr" and not m["rest"].endswith("/"):
            outer = open_[-1] if open_ else _Element("", 0, False, False)
            furniture = tag in FURNITURE or tag == "header" and not outer.in_article
            node = tree.add(tag, outer.node)
            own = _attributes(m["rest"]) if m["rest"] and not furniture else {}
            if tag == "form" or own and _hidden(own):
                doubtful[node] = "furniture"
            elif own and tag not in ("html", "body", "article", "main") and (kind := _named(tag, own, outer.in_article)):
                doubtful[node] = kind
            open_.append(_Element(tag, node, furniture or outer.furniture, outer.in_article or tag in ("article", "main")))
            counts[tag] += 1
    parts.append(page[at:])
    flush()
    return _without_doubtful(found, tree, doubtful) if doubtful else found, tree


def content_scores(found: list[Block]) -> np.ndarray:
    """Text and punctuation a block of each path, smoothed and multiplied."""
    sums: dict[int, list[float]] = defaultdict(lambda: [0, 0, 0])
    for b in found:
        total = sums[b.path]
        total[0] += 1
        total[1] += max(0, len(b.text) - b.linked)
        total[2] += len(_PUNCTUATION.findall(b.text)) * (b.linked < len(b.text) / 2)
    ratios = np.array([[sums[b.path][1] / sums[b.path][0], sums[b.path][2] / sums[b.path][0]] for b in found])
    padded = np.pad(ratios, ((1, 1), (0, 0)), "edge")
    smooth = padded[:-2] / 4 + padded[1:-1] / 2 + padded[2:] / 4
    return smooth[:, 0] * (smooth[:, 1] + 0.1)


def article_blocks(found: list[Block], tree: Tree, chosen: list[bool]) -> list[Block]:
    """All blocks of the smallest container of the ``chosen`` ones and their title.

    An ``article`` or ``main`` element around them is taken whole.  Otherwise a
    heading in front that outranks those inside is the title, unless a menu lies
    between.  If only the page itself holds all of it, links alone before the
    first text and after the last are left out, but not those below a heading.
    """
    def links_only(b: Block) -> bool:
        return b.linked >= len(b.text) and b.tag not in HEADINGS

    places = [b.node for b, yes in zip(found, chosen) if yes]
    holder = tree.container(min(places), max(places))
    around = tree.around(holder)[::-1]
    marked = [n for kind in ("article", "main") for n in around if tree.tags[n] == kind]
    if marked:
        holder = marked[0]
    while holder and tree.tags[holder] not in ("html", "body"):
        within = tree.within(holder)
        inside = [i for i, b in enumerate(found) if b.node in within]
        top = min((found[i].tag for i in inside if found[i].tag in HEADINGS), default="h7")
        title = next((i for i in range(inside[0] - 1, -1, -1) if found[i].tag in HEADINGS and found[i].tag < top), None)
        if marked or title is None or any(b.tag == "li" and links_only(b) for b in found[title:inside[0]]):
            return [found[i] for i in inside]
        holder = tree.container(*sorted((holder, found[title].node)))
    text = [i for i, (b, yes) in enumerate(zip(found, chosen)) if yes or not links_only(b)]
    return found[text[0]:None if found[text[-1]].tag in HEADINGS else text[-1] + 1]


def main_text(page: str | None, threshold: float = 0.2) -> str:
    """The article's blocks, joined by an empty line.  A null page, one without
    text or one that is all furniture gives the empty text."""
    found, tree = blocks(page or "")
    if not found:
        return ""
    scores = content_scores(found)
    return "\n\n".join(b.text for b in article_blocks(found, tree, (scores >= threshold * scores.max()).tolist()))


def extract_main_text(df: DataFrame, html_col: str = "html", text_col: str = "text", threshold: float = 0.2) -> DataFrame:
    """``df`` with ``text_col``, the main text of each page, in place of ``html_col``.

    Other columns stay as they are; one that is named like ``text_col`` is replaced.
    """
    kept = [f for f in df.schema if f.name not in (html_col, text_col)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py(), threshold) for x in batch.column(0)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], texts], names=[*(f.name for f in kept), text_col])

    schema = df.select(*[F.col(f"`{f.name}`") for f in kept], F.lit("").alias(text_col)).schema
    return df.select(F.col(html_col), *[F.col(f"`{f.name}`") for f in kept]).mapInArrow(extract, schema)


def page_text_job(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    texts = extract_main_text(corpus_table(spark, root, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
