"""Main text of web pages by minimum cut.

A page is read into blocks, the stretches of text between block-level tags. A classifier
prices each block: what it would cost to call it boilerplate, and what to call it content,
from the elements around it, its length and its links. Blocks that follow each other, and
blocks next to each other in one element, are tied by smoothness edges. The minimum cut of
this graph is the cheapest labelling: it keeps a short line inside an article and drops a
long one inside a menu.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsriver.session import ship_package

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Their contents are never text of the page.
SILENT = {"template", "svg", "math", "object", "canvas", "head", "select", "option", "button", "audio", "video"}
#: What stands in these isn't even markup.
RAW = {"script", "style", "noscript", "iframe", "title", "textarea", "xmp", "noembed", "noframes"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
          "td", "th", "br", "wbr", "img"}
#: An open paragraph or list item ends where one of these begins.
ENDS_OPEN = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "p"}}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements, roles, and words in class or id that mark boilerplate or the article.
ASIDE_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog", "fieldset"}
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu", "form"}
ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disclaimer", "discussion", "disqus", "footer", "form", "gdpr", "header", "login", "masthead", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "promoted", "recommended", "related",
    "replies", "respond", "share", "sharing", "sidebar", "signup", "skip", "social", "sponsor", "sponsored", "subscribe", "toolbar",
    "topbar", "widget"}
#: Of these, the ones that also occur in names of an article's own parts, as in "related-work" or "social-history" ...
OPEN_WORDS = {"disclaimer", "discussion", "form", "notice", "recommended", "related", "share", "sharing", "social"}
#: ... unless nothing but words like these stands beside them, as in "related-posts" or "social-icons".
LAYOUT_WORDS = {
    "area", "articles", "bar", "block", "box", "button", "buttons", "container", "group", "icon", "icons", "inner", "items", "left",
    "link", "links", "list", "media", "news", "outer", "panel", "posts", "products", "reading", "right", "section", "stories", "topics",
    "videos", "wrap", "wrapper"}
MAIN_TAGS, MAIN_ROLES = {"article", "main"}, {"main", "article"}
MAIN_WORDS = {"article", "articlebody", "body", "content", "entry", "main", "post", "story", "text"}
#: Even with evidence in their names, these hold the page rather than a part of it.
NEUTRAL = {"html", "body", "article", "main"}
TOKEN = re.compile(
    r"""(?P<text>[^<]+|<(?![a-zA-Z/!?]))|<!--.*?(?:-->|\Z)|</(?P<end>[a-zA-Z][^\s/>]*)[^>]*(?:>|\Z)"""
    r"""|<(?P<start>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^>"']++|"[^"]*"|'[^']*')*+)>|<(?P<start_>[a-zA-Z][^\s/>]*)[^>]*(?:>|\Z)|<[^>]*(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s"'<>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
NAME_PARTS = re.compile(r"[a-z]+|[A-Z][a-z]*")
#: What a mark of boilerplate says: nothing, little (its name may mean a part of the article, or it is on a distant
#: wrapper, which may hold the whole page), or much: on the parent, on the element itself, or on one that never holds
#: an article.
CLEAR, HINTED, DISTANT, PARENT, MARKED, FIRM = range(6)
#: Prices: of a cut against clear evidence, for standing in the article, for a weak mark, and of each smoothness edge.
CERTAIN, ARTICLE, DOUBT, SMOOTH = 1000, 12, 3, 3


@dataclass
class Element:
    tag: str
    aside: int
    main: bool
    silent: bool = False  # nothing inside is text of the page
    last: int = -1  # the latest block directly inside


@dataclass
class Block:
    aside: int
    main: bool
    sibling: int
    heading: bool = False
    parts: list[str] = field(default_factory=list)
    linked: int = 0


def name_mark(words: set[str], title: bool) -> int:
    """How the words of one class or id mark boilerplate; ``title`` elements may be called headers."""
    aside = words & ASIDE_WORDS
    if title or words & {"article", "entry", "post", "story"}:
        aside -= {"header"}
    if not aside:
        return CLEAR
    return HINTED if aside <= OPEN_WORDS and words - aside - LAYOUT_WORDS - MAIN_WORDS else MARKED


@lru_cache(maxsize=4096)
def named_evidence(attrs: str, title: bool = False) -> tuple[int, bool]:
    """How a tag's attributes mark boilerplate, and whether they mark the article."""
    named = {m[1].lower(): unescape(m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(attrs)}
    names = [NAME_PARTS.findall(n) for n in f"{named.get('class', '')} {named.get('id', '')}".split()]
    names = [{w.lower() for w in parts} for parts in names if parts and parts[0] not in {"has", "with", "no", "without"}]
    role = named.get("role", "").lower()
    hidden = "hidden" in named or re.search(r"display\s*:\s*none", named.get("style", "")) is not None
    marks = [MARKED if role == "form" else CLEAR, *(name_mark(words, title) for words in names)]
    return FIRM if hidden or role in ASIDE_ROLES - {"form"} else max(marks), role in MAIN_ROLES or any(words & MAIN_WORDS for words in names)


class PageReader:
    """Collects a page's blocks; open, wrong and missing tags are taken as browsers do, as far as it matters here."""

    def __init__(self, html: str) -> None:
        self.open, self.blocks, self.current = [Element("", CLEAR, False)], [], None
        self.link = 0
        at = 0
        while token := TOKEN.match(html, at):
            at = token.end()
            if text := token["text"]:
                self.handle_data(unescape(text) if "&" in text else text)
            elif tag := token["start"] or token["start_"]:
                tag = tag.lower()
                if tag not in RAW:
                    self.handle_starttag(tag, token["attrs"] or "")
                elif end := re.compile(f"</{tag}[^>]*>", re.I).search(html, at):
                    at = end.end()
                else:
                    break
            elif tag := token["end"]:
                self.handle_endtag(tag.lower())

    def handle_starttag(self, tag: str, attrs: str) -> None:
        if tag in INLINE:
            if self.current and tag in {"br", "td", "th"}:
                self.current.parts.append(" ")
            self.link += tag == "a"
            return
        self.current, self.link = None, 0
        if tag in VOID or tag in {"svg", "math"} and attrs.endswith("/"):
            return
        while len(self.open) > 1 and self.open[-1].tag in ENDS_OPEN.get(tag, {"p"}):
            self.open.pop()
        outer, main = self.open[-1], tag in MAIN_TAGS
        aside = MARKED if tag in {"form", "fieldset"} else FIRM if tag in ASIDE_TAGS else CLEAR
        if attrs:
            named_aside, named_main = named_evidence(attrs, tag in HEADINGS or tag == "header" and outer.main)
            aside = max(aside, named_aside if tag not in NEUTRAL else CLEAR)
            main |= named_main and tag != "body"
        if tag == "header" and not outer.main:
            aside = FIRM
        passed = outer.aside if outer.aside in {CLEAR, HINTED, FIRM} else DISTANT if tag in MAIN_TAGS else max(outer.aside - 1, DISTANT)
        silent = tag != "body" and (outer.silent or tag in SILENT - {"head"})
        self.open.append(Element(tag, max(passed, aside), outer.main or main, silent))

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.link -= tag == "a" and self.link > 0
            return
        self.current, self.link = None, 0
        if any(e.tag == tag for e in self.open[1:]):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self.open[-1].silent or not data:
            return
        if self.current is None:
            if data.isspace():
                return
            own = self.open[-1]
            holder = self.open[-2] if own.tag in {"p", "li", *HEADINGS} and own.last < 0 and len(self.open) > 1 else own
            self.current = Block(own.aside, own.main, holder.last, own.tag in HEADINGS)
            holder.last = len(self.blocks)
            self.blocks.append(self.current)
        self.current.parts.append(data)
        self.current.linked += len(data) if self.link else 0


def price(block: Block, text: str, has_main: bool) -> int:
    """How much more it costs to call a block boilerplate than content; below zero, the other way round."""
    if block.aside > DISTANT:
        return -CERTAIN
    share = min(block.linked / len(text), 1.0)
    own = min(len(text.split()), 40) // 4 + 2 * text.endswith((".", "!", "?", "…", "。", '"', "”"))
    if block.main and not block.aside:
        return ARTICLE + own - round(8 * share)  # articles have lists of links, too
    own -= round(14 * share) + (DOUBT if block.aside else 0)
    if block.main and (block.aside == HINTED or not has_main):
        return own + (DOUBT if block.aside == HINTED else ARTICLE)
    return own - (ARTICLE if has_main else 2 - 4 * block.heading)


def cut(prices: list[int], ties: list[tuple[int, int]]) -> list[bool]:
    """Which nodes stay on the content side of the minimum cut.

    Flow is pushed in phases, each along all shortest paths that have room. Ties are short and
    narrow, so paths are too: a few phases do, and each takes time in proportion to the page.
    """
    edges: list[dict[int, int]] = [{} for _ in prices]
    for a, b in ties:
        edges[a][b] = edges[a].get(b, 0) + SMOOTH
        edges[b][a] = edges[b].get(a, 0) + SMOOTH
    left = list(prices)  # what each node can still take from the source, or still give to the sink
    while True:
        depth = {n: 0 for n, p in enumerate(left) if p > 0}
        queue, reached = deque(depth), False
        while queue:
            a = queue.popleft()
            for b, room in edges[a].items():
                if room and b not in depth:
                    depth[b] = depth[a] + 1
                    reached |= left[b] < 0
                    queue.append(b)
        if not reached:
            return [n in depth for n in range(len(prices))]
        ahead = {a: [b for b in edges[a] if depth.get(b) == d + 1] for a, d in depth.items()}
        for source in [n for n, d in depth.items() if d == 0]:
            path = [source]
            while path and left[source] > 0:
                a = path[-1]
                if left[a] < 0:
                    flow = min(left[source], -left[a], *(edges[x][y] for x, y in zip(path, path[1:])))
                    left[source] -= flow
                    left[a] += flow
                    for x, y in zip(path, path[1:]):
                        edges[x][y] -= flow
                        edges[y][x] += flow
                    path = [source]
                elif ahead[a] and edges[a][ahead[a][-1]]:
                    path.append(ahead[a][-1])
                elif ahead[a]:
                    ahead[a].pop()
                else:
                    path.pop()
                    if path:
                        ahead[path[-1]].pop()


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one a line, white space inside a block made one space."""
    blocks = [(b, " ".join("".join(b.parts).split())) for b in PageReader(html or "").blocks]
    has_main = any(b.main and not b.aside for b, _ in blocks)
    ties = [(n - 1, n) for n in range(1, len(blocks))]
    ties += [(b.sibling, n) for n, (b, _) in enumerate(blocks) if b.sibling >= 0]
    content = cut([price(b, text, has_main) for b, text in blocks], ties)
    return "\n".join(text for (_, text), stays in zip(blocks, content) if stays and text)


def _extract(column: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py()) for page in column], pa.string())


def extract_text(html: Column, pages: DataFrame) -> Column:
    """Main text of each page as a column; null and empty pages, and pages without an article, give an empty text."""
    ship_package(pages.sparkSession, "llm")
    return F.arrow_udf(_extract, "string").asNondeterministic()(html.cast("string"))  # one parse, however often it is used
