"""Main text of web pages by composite text density.

A page is parsed into a tree of elements. An element's density is its
characters per tag, lowered by the share of its characters that are link text;
the element whose children have the largest densities in sum holds the
article. The lowest density on the path from the body down to it is the
threshold for further parts of the article elsewhere on the page.

Navigation, advertisements and the like are left out first. What only a class
name or a form suggests to be such furniture stays if the page's text or the
article's heading is in it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType

# A quote opens a value only right after "="; elsewhere it is a character like any other, and ">" ends the tag.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>?"
                   r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:\"[^\"]*\"|'[^']*')|=)*)(?:>|\Z)", re.S)
RAW = re.compile(r"(?:script|style|noscript|template|textarea|title|iframe|svg|math|xmp|noembed|noframes)\Z")
ATTRIBUTE = re.compile(r"\b(?:class|id|role|hidden|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr output q "
                   "ruby rp rt s samp small span strike strong sub sup time tt u var wbr img".split())
# Elements that never hold article text.
FURNITURE = frozenset("head nav footer aside button select option menu dialog object canvas audio video map".split())
# Words in class, id or role that suggest page furniture, and those of them for what readers wrote below the article.
MARKS = frozenset("ad ads advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment comments "
                  "consent contentinfo cookie cookies disqus footer form header masthead menu modal nav navbar navigation "
                  "newsletter notice notices pagination pager popup promo promoted promotion related replies search share "
                  "sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split())
REPLIES = frozenset("comment comments disqus replies".split())
# Start tags that end an open element: tag -> the elements it ends, and where the search for them stops.
BLOCKS = frozenset("address article aside blockquote details dialog div dl fieldset figcaption figure footer form h1 h2 h3 "
                   "h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul".split())
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "option": ({"option"}, {"select"})} | {tag: ({"p"}, {"td", "th", "button", "article"}) for tag in BLOCKS}


class Node:
    __slots__ = ("tag", "parent", "children", "furniture", "chars", "tags", "link_chars", "link_tags", "density", "total",
                 "marks", "own", "plain", "heading")

    def __init__(self, tag: str, parent: Node | None, furniture: bool = False, marks: frozenset[str] = frozenset()):
        self.tag, self.parent, self.furniture, self.marks = tag, parent, furniture, marks
        self.own = self.plain = 0
        self.heading: Node | None = None
        self.children: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


def furniture_marks(tag: str, attributes: str, inside_article: bool) -> frozenset[str]:
    """What suggests that an element is page furniture: its tag, or words in its attributes."""
    if tag == "form" or tag == "header" and not inside_article:
        return frozenset([tag])
    if not attributes or tag in ("html", "body", "article", "main") and "comment" not in attributes.lower():
        return frozenset()
    words = {w for found in ATTRIBUTE.findall(attributes) for w in re.split(r"[^a-z]+", "".join(found).lower())}
    return MARKS & words - {"header"} if inside_article else MARKS & words


def parse(page: str) -> tuple[Node, list[Node]]:
    """Element tree of a page, and its elements with parents before children.

    Forgiving as browsers are: end tags nobody opened are ignored, open
    elements end with their parent, and a new paragraph or list item ends the
    one before. A long chain of unclosed elements costs no recursion.
    """
    root = node = Node("#page", None)
    nodes, at, articles = [root], 0, 0
    unended: Counter[str] = Counter()  # open elements by tag, so that none is sought in vain
    while found := TOKEN.search(page, at):
        if found.start() > at:
            node.children.append(page[at:found.start()])
        at = found.end()
        if found[2] is None:
            if found[0].startswith("<![CDATA["):
                node.children.append(found[0][9:].removesuffix("]]>"))
            continue
        tag = found[2].lower()
        if found[1]:
            if unended[tag]:
                ended = None
                while ended != tag:
                    ended = node.tag
                    unended[ended] -= 1
                    articles -= ended in ("article", "main")
                    node = node.parent
            elif tag in ("p", "br"):
                node.children.append(" ")
            continue
        if RAW.match(tag):
            end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in ENDS and any(unended[t] for t in ENDS[tag][0]):
            ended, stop = ENDS[tag]
            opened = node
            while opened is not root and opened.tag not in ended and opened.tag not in stop:
                opened = opened.parent
            if opened.tag in ended:
                while node is not opened.parent:
                    unended[node.tag] -= 1
                    articles -= node.tag in ("article", "main")
                    node = node.parent
        child = Node(tag, node, tag in FURNITURE, furniture_marks(tag, found[3], articles > 0))
        node.children.append(child)
        nodes.append(child)
        if tag not in VOID and not found[3].endswith("/"):
            node = child
            unended[tag] += 1
            articles += tag in ("article", "main")
    if at < len(page):
        node.children.append(page[at:])
    return root, nodes


def judge_marked(nodes: list[Node]) -> None:
    """Decide which of the marked elements are furniture.

    An element stays if it holds the article's heading or most of the page's
    text outside links. The heading is the first one in the lowest element
    with a heading and most of the text. An advertisement may be longer than a
    short article, so text beside an ``article`` or ``main`` element does not
    count; and readers' replies stay only if no other text would.
    """
    for node in reversed(nodes):
        if node.furniture:
            continue
        node.own = sum(len(" ".join(c.split())) for c in node.children if isinstance(c, str))
        node.plain = 0 if node.tag == "a" else node.plain + node.own
        if node.tag == "h1" and node.plain:
            node.heading = node
        if node.parent:
            node.parent.plain += node.plain
            node.parent.heading = node.heading or node.parent.heading
    page = core = nodes[0]
    while inner := next((c for c in core.children if isinstance(c, Node) and c.heading and 2 * c.plain > page.plain), None):
        core = inner
    above, node = set(), core.heading
    while node:
        above.add(node)
        node = node.parent
    unclear = []
    for node in nodes:
        if node.marks and not node.furniture and node not in above:
            node.furniture = True
            if 2 * node.plain > page.plain:
                unclear.append(node)
    if not unclear:
        return
    gone, left, articles = set(), 0, set()
    for node in nodes:
        if node.furniture or node.parent in gone:
            gone.add(node)
        elif node.tag != "a":
            left += node.own
            if node.tag in ("article", "main") and node.plain:
                articles.add(node)
    around: dict[Node | None, int] = {None: 0}  # how many of the articles each element is or lies in
    for node in nodes:
        around[node] = around[node.parent] + (node in articles)
    for node in unclear:
        node.furniture = left > 0 if node.marks & REPLIES else around[node] < len(articles)


def measure(nodes: list[Node]) -> None:
    """Composite density of every element, and the sum of its children's."""
    for node in reversed(nodes):
        if node.furniture:
            continue
        node.chars += node.own
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent:
            up = node.parent
            up.chars, up.tags = up.chars + node.chars, up.tags + node.tags + 1
            up.link_chars, up.link_tags = up.link_chars + node.link_chars, up.link_tags + node.link_tags
    body = next((n for n in nodes if n.tag == "body"), nodes[0])
    links = body.link_chars / max(1, body.chars)
    for node in nodes:
        if node.furniture or not node.chars:
            continue
        other = max(1, node.chars - node.link_chars)
        scale = log(node.chars / other * node.link_chars + links * node.chars + e)
        spread = node.chars / max(1, node.link_chars) * max(1, node.tags) / max(1, node.link_tags)
        node.density = node.chars / max(1, node.tags) * max(0.0, log(max(spread, 1.0)) / log(scale) if scale > 1 else log(max(spread, 1.0)))
        if node.parent:
            node.parent.total += node.density


def article_root(root: Node, nodes: list[Node]) -> Node:
    """The element that holds the whole article.

    Besides the element with the largest sum, elements at least as dense as
    the sparsest one on its path from the body belong to the article, so the
    result is the lowest element above all of them; an enclosing ``article``
    or ``main`` element marks the article's own bounds.
    """
    alive = {root}
    for node in nodes[1:]:
        if not node.furniture and node.parent in alive:
            alive.add(node)
    best = max((n for n in nodes if n in alive), key=lambda n: n.total)
    path, node = [], best
    while node:
        path.append(node)
        node = node.parent
    for node in path:
        if node.tag in ("article", "main"):
            return node
    inner = [n for n in path if n.tag not in ("#page", "html")] or path
    threshold = min(n.density for n in inner)
    # Elements are in page order, so those below one follow it without a gap.
    place = {node: i for i, node in enumerate(nodes)}
    last = list(range(len(nodes)))
    for node in reversed(nodes[1:]):
        last[place[node.parent]] = max(last[place[node.parent]], last[place[node]])
    top = best
    for node in nodes:
        if node in alive and node.tag not in INLINE and node.tag not in ("#page", "html", "body") and node.density >= threshold:
            while not place[top] <= place[node] <= last[place[top]]:
                top = top.parent
    return top


def text_of(top: Node) -> str:
    """Text below an element without page furniture; blocks are set apart by one space."""
    parts, stack = [], [top]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            parts.append(html.unescape(item))
        elif item is top or not item.furniture:
            if item.tag not in INLINE:
                parts.append(" ")
                stack.append(" ")
            stack.extend(reversed(item.children))
    return " ".join("".join(parts).split())


def main_text(page: str | None) -> str:
    """Main text of one page; empty for a null or empty page or one without text."""
    root, nodes = parse(page or "")
    judge_marked(nodes)
    measure(nodes)
    return text_of(article_root(root, nodes))


@F.arrow_udf(StringType())
def extracted(pages: pa.Array) -> pa.Array:
    """Main text of the html in a column."""
    return pa.array([main_text(page.as_py()) for page in pages], pa.string())


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, main text and its length in code points, for every page."""
    return (pages.select("page_id", "url", extracted("html").alias("text"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
