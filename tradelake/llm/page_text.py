"""Main text of web pages by wrapper induction.

All pages of a host are aligned with one page of it by simple tree matching: two nodes match if they have the same tag
and class, and their children are matched in order so that as many nodes as possible pair up. Spark then
gathers what each node of the reference page held over all pages. A node that never changes belongs to the
host's template; the varying slots hold content. Menus, adverts and other page furniture vary as well, so
slots that their tag, class, id or role calls such are left out, and where a page marks its article, only
slots inside it count.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm.common import stored
from tradelake.operators.small import broadcast_if_small
from tradelake.sources.tables import read_table

#: Up to so many hosts, their reference pages are sent to every executor; beyond, Spark shuffles the pages by host.
BROADCAST_HOSTS = 5_000

#: A node must be the same on at least so many pages to count as template.
MIN_PAGES = 5

#: Elements nested deeper stand beside each other, as in browsers.
MAX_DEPTH = 200

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg\b(?:[^>"']|"[^"]*"|'[^']*')*/>"""
    r"|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_FURNITURE = frozenset("head nav footer aside form menu button select dialog".split())
_FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner promo sponsor sponsored sidebar cookie cookies consent notice notices popup"
    " modal newsletter subscribe comment comments reply replies share social related breadcrumb breadcrumbs menu nav navbar"
    " navigation pagination pager footer contentinfo complementary search login".split()
)
#: Names never make these furniture: their classes often tell what else a page holds, as in <body class="sidebar">.
_CONTENT = frozenset("html body article main h1 h2 h3 h4 h5 h6".split())
#: An element of the key closes an open element of the value.
_CLOSES = {"li": "li", "dd": "dd", "dt": "dt", "tr": "tr", "td": "td", "th": "th", "option": "option"}


class Node:
    __slots__ = ("tag", "name", "parts", "kids", "shape", "size", "holds_article")

    def __init__(self, tag: str, name: str = ""):
        self.tag, self.name, self.parts, self.kids = tag, name, [], []

    def close(self) -> Node:
        """Note the shape and size of the finished tree below."""
        for kid in self.kids:
            kid.close()
        self.holds_article = any(kid.is_article() or kid.holds_article for kid in self.kids)
        self.size = 1 + sum(kid.size for kid in self.kids)
        self.shape = hash((self.tag, self.name, *(kid.shape for kid in self.kids)))
        return self

    def is_block(self) -> bool:
        """Whether this is a run of text that no other block interrupts."""
        return self.tag not in _INLINE and self.tag not in _VOID and all(x.tag in _INLINE or x.tag in _VOID for x in self.kids)

    def is_article(self) -> bool:
        return self.tag in ("article", "main") or self.name == "main"

    def is_furniture(self, in_article: bool) -> bool:
        if self.tag in _FURNITURE or (self.tag == "header" and not in_article):
            return True
        if not self.name or self.tag in _CONTENT or self.holds_article:
            return False
        return not _FURNITURE_NAMES.isdisjoint(self.name.lower().split())


def parse(page: str) -> Node:
    """The element tree of a page. Unclosed and stray tags are taken as browsers do, as far as text is concerned."""
    root = Node("")
    stack, at = [root], 0
    for found in _TOKEN.finditer(page):
        if found.start() > at:
            stack[-1].parts.append(page[at : found.start()])
        at = found.end()
        tag = found[3]
        if not tag:
            continue
        tag = tag.lower()
        if found[2]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
                if tag in ("p", "li") and stack[i].tag in ("article", "section", "div", "td", "nav", "main", "aside"):
                    break  # a stray end tag doesn't close what is around it
            continue
        closes = _CLOSES.get(tag) or (None if tag in _INLINE or tag in _VOID else "p")
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag == closes:
                del stack[i:]
                break
            if stack[i].tag not in _INLINE and stack[i].tag != "p":
                break
        names = " ".join(next(filter(None, x), "") for x in _NAMES.findall(found[4])) if found[4] else ""
        node = Node(tag, names)
        stack[-1].parts.append(node)
        stack[-1].kids.append(node)
        if tag not in _VOID and len(stack) < MAX_DEPTH:
            stack.append(node)
    stack[-1].parts.append(page[at:])
    return root.close()


def align(one: Node, two: Node, pairs: list[tuple[Node, Node]] | None = None) -> int:
    """Simple tree matching: the most nodes that can be paired in order, and those ``pairs``."""
    if one.tag != two.tag or one.name != two.name:
        return 0
    if one.shape == two.shape:
        if pairs is not None:
            _pair_all(one, two, pairs)
        return one.size
    if pairs is not None:
        pairs.append((one, two))
    a, b = one.kids, two.kids
    best = [[0] * (len(b) + 1)]
    gains = []
    for x in a:
        above, row, gain = best[-1], [0], [align(x, y) for y in b]
        for j, g in enumerate(gain):
            row.append(max(above[j + 1], row[j], above[j] + g))
        best.append(row)
        gains.append(gain)
    if pairs is not None:
        i, j = len(a), len(b)
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                align(a[i], b[j], pairs)
    return best[-1][-1] + 1


def _pair_all(one: Node, two: Node, pairs: list[tuple[Node, Node]]) -> None:
    pairs.append((one, two))
    for x, y in zip(one.kids, two.kids):
        _pair_all(x, y, pairs)


def _gather(node: Node, out: list[str], drop: Callable[[Node], bool]) -> None:
    edge = "" if node.tag in _INLINE else " "
    out.append(edge)
    for part in node.parts:
        if isinstance(part, str):
            out.append(html.unescape(part) if "&" in part else part)
        elif not drop(part):
            _gather(part, out, drop)
    out.append(edge)


def text_of(node: Node, drop: Callable[[Node], bool] = lambda _: False) -> str:
    """The text below a node without dropped nodes, with one space for any white space and between blocks."""
    out: list[str] = []
    _gather(node, out, drop)
    return " ".join("".join(out).split())


def main_text(root: Node, template: set[int]) -> str:
    """Text of a page's content. ``template`` has the ``id()`` of nodes that the host's template holds."""
    articles: list[Node] = []

    def find(node: Node) -> None:
        for kid in node.kids:
            if kid.is_article() and not kid.is_furniture(True):
                articles.append(kid)
            elif not kid.is_furniture(False):
                find(kid)

    find(root)
    if articles:
        return " ".join(filter(None, (text_of(x, lambda node: id(node) in template or node.is_furniture(True)) for x in articles if id(x) not in template)))
    return text_of(root, lambda node: id(node) in template or node.is_furniture(False))


def _numbered(root: Node) -> dict[int, int]:
    """Number of each node in page order, by ``id()``."""
    order, stack = {}, [root]
    while stack:
        node = stack.pop()
        order[id(node)] = len(order)
        stack.extend(reversed(node.kids))
    return order


def _reader() -> Callable[[str, str], tuple[Node, dict[int, int]]]:
    """Parse a host's reference page once for the pages that follow one another."""
    seen: dict[str, tuple[Node, dict[int, int]]] = {}

    def read(host: str, reference: str) -> tuple[Node, dict[int, int]]:
        if host not in seen:
            if len(seen) > 1000:
                seen.clear()
            root = parse(reference)
            seen[host] = root, _numbered(root)
        return seen[host]

    return read


def _observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each reference node held on each page: host, node, hash of its text, hash of the page's text."""
    read = _reader()
    for batch in batches:
        hosts, nodes, texts, wholes = [], [], [], []
        for host, reference, page in zip(*(batch.column(c).to_pylist() for c in ("host", "reference", "html"))):
            root, order = read(host, reference)
            pairs: list[tuple[Node, Node]] = []
            align(root, parse(page), pairs)
            whole = crc32(text_of(pairs[0][1]).encode("utf-8", "replace"))
            for one, two in pairs:
                if two is pairs[0][1] or two.is_block():
                    hosts.append(host)
                    nodes.append(order[id(one)])
                    texts.append(crc32(text_of(two).encode("utf-8", "replace")))
                    wholes.append(whole)
        yield pa.RecordBatch.from_pydict(
            {"host": pa.array(hosts, pa.string()), "node": pa.array(nodes, pa.int32()), "text": pa.array(texts, pa.int64()), "page": pa.array(wholes, pa.int64())}
        )


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    read = _reader()
    for batch in batches:
        out = []
        for host, reference, page, fixed in zip(*(batch.column(c).to_pylist() for c in ("host", "reference", "html", "fixed"))):
            tree, template = parse(page), set()
            if fixed:
                root, order = read(host, reference)
                pairs: list[tuple[Node, Node]] = []
                align(root, tree, pairs)
                known = set(fixed)
                template = {id(two) for one, two in pairs if order[id(one)] in known}
            out.append(main_text(tree, template))
        yield pa.RecordBatch.from_pydict({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(out, pa.string())})


def page_texts(pages: DataFrame) -> DataFrame:
    """Per row: ``page_id``, ``url`` and ``text``, the main text of ``html``.

    A null page has an empty text. Pages whose URL is null or has no host are aligned with each other. Repeated rows are
    read one by one.
    """
    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))
    pages = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    # A page of middling length has the host's usual tree; empty pages and stubs lack the template.
    filled = pages.where(F.trim("html") != "").withColumn("n", F.length("html"))
    middle = stored(filled.groupBy("host").agg(F.percentile_approx("n", 0.5).alias("middle")), "page-lengths")
    typical = filled.join(broadcast_if_small(middle, BROADCAST_HOSTS), "host")
    references = stored(
        typical.groupBy("host").agg(F.min(F.struct(F.abs(F.col("n") - F.col("middle")).alias("off"), "html"))["html"].alias("reference")),
        "page-references",
    )
    # What only copies of one page have in common is no template.
    seen = (
        pages.join(broadcast_if_small(references, BROADCAST_HOSTS), "host")
        .select("host", "reference", "html")
        .mapInArrow(_observe, "host string, node int, text bigint, page bigint")
        .groupBy("host", "node")
        .agg(F.count("*").alias("pages"), ((F.min("text") == F.max("text")) & (F.min("page") != F.max("page"))).alias("same"))
    )
    fixed = seen.where((F.col("node") > 0) & F.col("same") & (F.col("pages") >= MIN_PAGES))
    wrappers = stored(
        references.join(fixed.groupBy("host").agg(F.collect_list("node").alias("fixed")), "host", "left"), "page-wrappers"
    )
    return pages.join(broadcast_if_small(wrappers, BROADCAST_HOSTS), "host", "left").select(
        "page_id", "url", "host", "reference", "html", "fixed"
    ).mapInArrow(_extract, "page_id bigint, url string, text string")


def main_page_text(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every row of ``pages`` and its length in characters."""
    texts = page_texts(read_table(spark, base, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
