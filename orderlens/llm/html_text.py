"""Main text of web pages by composite text density."""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Elements that never hold article text.
DROPPED_TAGS = frozenset(
    "head title script style noscript template nav header footer aside form button select "
    "textarea iframe object svg canvas dialog menu".split()
)
#: Words in a class, id or role that mark menus, notices, adverts, sidebars and reader comments.
DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disclaimer footer header menu modal "
    "nav navbar navigation newsletter notice popup promo related search share sidebar social "
    "sponsor sponsored subscribe".split()
)
#: A class, id or role is one of these words, or a usual form of one such as site-footer or
#: comment-list. Names of wrappers, such as has-sidebar or content-sidebar-wrap, are not.
_LISTED = "|".join(sorted(DROPPED_NAMES))
_DROPPED_NAME = re.compile(
    rf"(?:(?:site|page|main|top|bottom|left|right|primary|secondary|global|mobile|user|reader)[_-]+)*(?:{_LISTED})"
    rf"(?:[_-]+(?:{_LISTED}|area|bar|block|box|buttons?|form|icons?|items?|links?|list|media|posts?|articles|"
    r"results|section|signup|slot|text|top|bottom|left|right|unit|widget|\d+(?:x\d+)?))*"
)
#: Elements that end the running block of text.
BLOCK_TAGS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 "
    "h3 h4 h5 h6 hr html li main ol p pre section summary table tbody td tfoot th thead tr "
    "ul".split()
)
#: Elements without a meaning of their own.
PLAIN_TAGS = frozenset("a address center div font hr img small span".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
#: Start tags that end an open element of these kinds, as browsers do when the end tag is missing.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
    "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}
#: An implied end never reaches beyond these.
SCOPE_TAGS = frozenset("html body table ul ol dl article section div main".split())


class _Node:
    __slots__ = ("tag", "parent", "parts", "dropped", "named", "chars", "link_chars", "tags", "link_tags")

    def __init__(self, tag: str, parent: _Node | None, dropped: bool):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.named = False
        self.parts: list[_Node | str] = []
        self.chars = self.link_chars = self.tags = self.link_tags = 0


class _Tree(HTMLParser):
    """Builds the element tree; everything inside dropped elements is left out of it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = _Node("html", None, False)
        self.body: _Node | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end({"p"})
        if tag in ENDED_BY:
            self._end(ENDED_BY[tag])
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        node = _Node(tag, self.at, self.at.dropped or tag in DROPPED_TAGS)
        node.named = tag not in ("html", "body", "main") and any(
            map(_DROPPED_NAME.fullmatch, names.split())
        )
        if not node.dropped:
            self.at.parts.append(node)
        if tag == "body" and self.body is None:
            self.body = node
        if tag not in VOID_TAGS:
            self.at = node

    def _end(self, tags: set[str]) -> None:
        node = self.at
        while node.parent and node.tag not in tags and node.tag not in SCOPE_TAGS:
            node = node.parent
        if node.tag in tags and node.parent:
            self.at = node.parent

    def handle_endtag(self, tag: str) -> None:
        node = self.at
        while node.parent and node.tag != tag:
            node = node.parent
        if node.parent:
            self.at = node.parent

    def handle_data(self, data: str) -> None:
        if not self.at.dropped:
            self.at.parts.append(data)


def _text_length(node: _Node) -> int:
    """Characters below ``node`` without those in elements with a dropped name."""
    length, stack = 0, [node]
    while stack:
        for part in stack.pop().parts:
            if isinstance(part, str):
                length += len(part.strip())
            elif not part.named:
                stack.append(part)
    return length


def _drop_named(top: _Node) -> None:
    """Takes out elements with a dropped name, unless they hold the page's main article.

    That is the longest article outside such elements (comments and teasers in sidebars are often
    articles as well), or of all outer ones if every article lies in one.
    """
    nodes, free, named = [(top, False)], [], []
    for node, below_named in nodes:
        if node.tag == "article":
            (named if below_named or node.named else free).append(node)
        below = below_named or node.named
        nodes += [(part, below) for part in node.parts if isinstance(part, _Node)]
    outer = [node for node in named if not _within_article(node)]
    holders = set()
    at = max(free or outer, key=_text_length, default=None)
    while at is not None:
        holders.add(id(at))
        at = at.parent
    for node, _ in nodes:
        node.dropped = node.named and id(node) not in holders
    for node, _ in nodes:
        node.parts = [p for p in node.parts if isinstance(p, str) or not p.dropped]


def _within_article(node: _Node) -> bool:
    while (node := node.parent) is not None:
        if node.tag == "article":
            return True
    return False


def _measured(top: _Node) -> list[_Node]:
    """All nodes below and with ``top``, parents first, with the counts of their subtrees."""
    nodes = [top]
    for node in nodes:
        nodes += [part for part in node.parts if isinstance(part, _Node)]
    for node in reversed(nodes):
        node.chars += sum(len(" ".join(p.split())) for p in node.parts if isinstance(p, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node is not top:
            up = node.parent
            up.chars += node.chars
            up.link_chars += node.link_chars
            up.tags += node.tags + 1
            up.link_tags += node.link_tags
    return nodes


def _density(node: _Node, body: _Node) -> float:
    """Characters per tag, scaled down the more of the characters and tags are links."""
    if not node.chars:
        return 0.0
    chars, links = node.chars, node.link_chars
    base = math.log(
        chars / max(chars - links, 1) * links + body.link_chars / body.chars * chars + math.e
    )
    ratio = chars / max(links, 1) * max(node.tags, 1) / max(node.link_tags, 1)
    return chars / max(node.tags, 1) * math.log(max(ratio, 1.0)) / max(math.log(base + 1), 1e-9)


def _main_parts(body: _Node) -> list[_Node]:
    """The subtree whose children have the largest sum of densities, with what belongs to it.

    Inside an article element the whole article is the text. The least density on the way from
    the body to it is the threshold: subtrees beside the way that reach it belong to the text as
    well, in page order. Without an article element, see ``_widened``.
    """
    nodes = _measured(body)
    density = {id(node): _density(node, body) for node in nodes}

    def children_sum(node: _Node) -> float:
        return sum(density[id(p)] for p in node.parts if isinstance(p, _Node))

    best = max(nodes, key=children_sum)
    way = [best]
    while way[-1] is not body:
        way.append(way[-1].parent)
    articles = [node for node in way if node.tag == "article"]
    if not articles:
        return [_widened(way, density)]
    best = articles[-1]
    way = way[way.index(best) :]
    threshold = min(density[id(node)] for node in way)
    before, after = [], []
    for node, below in zip(way[:0:-1], way[-2::-1]):
        at = node.parts.index(below)
        beside = [
            [p for p in parts if isinstance(p, _Node) and density[id(p)] >= threshold > 0]
            for parts in (node.parts[:at], node.parts[at + 1 :])
        ]
        before += beside[0]
        after = beside[1] + after
    return [*before, best, *after]


def _widened(way: list[_Node], density: dict[int, float]) -> _Node:
    """The densest subtree, first on its ``way`` to the body, or the outermost element on the way
    that adds at least a quarter to its text, so that thinner sections of one text stay together.

    Blocks that are mostly links are no text. If the text lies in the body itself, so do greetings
    and copyright lines: plain blocks before and after it that are less dense than the page go.
    """

    def is_text(part: _Node | str) -> bool:
        return isinstance(part, str) or part.tag not in BLOCK_TAGS or 2 * part.link_chars <= part.chars

    best = way[0]
    for below, node in zip(way, way[1:]):
        added = sum(
            len(p.strip()) if isinstance(p, str) else p.chars
            for p in node.parts
            if p is not below and is_text(p)
        )
        if added and 4 * added >= best.chars:
            best = node
    for node in way[: way.index(best) + 1]:
        node.parts = [p for p in node.parts if p in way or is_text(p)]
    if best is way[-1]:
        for end in (0, -1):
            while len(best.parts) > 1 and _is_furniture(best.parts[end], density, density[id(best)]):
                del best.parts[end]
    return best


def _is_furniture(part: _Node | str, density: dict[int, float], threshold: float) -> bool:
    if isinstance(part, str):
        return not part.strip()
    return part.tag in PLAIN_TAGS and density[id(part)] < threshold


def _blocks(node: _Node, out: list[list[str]]) -> None:
    """Appends the text below ``node`` to ``out``, a list for each block (without recursion, as
    pages may nest deeply)."""
    stack: list[tuple[_Node, int]] = [(node, 0)]
    out.append([])
    while stack:
        at, i = stack.pop()
        if i == len(at.parts):
            if at.tag in BLOCK_TAGS:
                out.append([])
            continue
        stack.append((at, i + 1))
        part = at.parts[i]
        if isinstance(part, str):
            out[-1].append(part)
        else:
            if part.tag in BLOCK_TAGS:
                out.append([])
            elif part.tag == "br":
                out[-1].append(" ")
            stack.append((part, 0))


def main_text(html: str | None) -> str:
    """The main text of a page: one line per block, white space in a block as one space.

    Empty for null, for pages without text, and for pages that consist of dropped elements.
    """
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    _drop_named(tree.body or tree.root)
    blocks: list[list[str]] = []
    for part in _main_parts(tree.body or tree.root):
        _blocks(part, blocks)
    lines = (" ".join("".join(block).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


@F.arrow_udf(T.StringType())
def _main_text(html: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py()) for page in html], pa.string())


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html, ...).

    Null and empty pages have an empty text. Repeated rows stay, each with its text; columns that
    ``pages`` has beside these are left out, whatever their names.
    """
    return pages.select(
        "page_id", "url", _main_text(F.col("html").cast("string")).alias("text")
    ).withColumn("n_chars", F.length("text").cast("bigint"))
