"""The main text of web pages, found by a tree-structured graphical model.

Every block element of a page is a node that is main text, furniture, or a
frame around both. The words of a node's class, id and role, its share of link
text and its length speak for one of the three; parent-child potentials, one
table for each tag of the child, say which may stand inside which. Sum-product
messages, passed up the tree and down again, give each node's marginal from the
whole page. All tables are counted on labelled pages.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatline.llm.labelled_pages import PAGES
from beatline.sources.tables import read_table

FURNITURE, MAIN, FRAME = range(3)
# Text goes only where furniture is this likely.
DROP_FROM = 0.5

# Raw text runs to its end tag or the end of the page.
_RAW = "script|style|textarea|iframe"
# A quote opens a value only straight after "="; elsewhere it is an ordinary character.
_ATTRIBUTES = r"""(?>[^>=]+|=\s*(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*)?)*+"""
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*(?:>|\Z)"""
    rf"""|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>|(?P<endless></?[a-zA-Z].*)"""
    r"""|(?P<text>[^<]+|<)""",
    re.DOTALL | re.IGNORECASE,
)
# Elements whose content isn't shown, with where they end. Without an end tag, only the tag is left out.
_SILENT = {
    tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE)
    for tag in "noscript template select button svg object video audio canvas annotation annotation-xml".split()
} | {"title": re.compile(r"</title\s*>|(?=</head\s*>|<body[\s>])", re.IGNORECASE)}
_MAY_CLOSE_ITSELF = ("svg", "annotation")
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul caption".split()
)
# Elements that divide a page; the others hold its text.
_SECTIONS = frozenset("article aside body div footer form header main nav ol section table ul".split())
# Elements that an opening tag ends, up to the nearest element that holds them.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table", "tbody", "thead", "tfoot"}),
}
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Node:
    __slots__ = ("tag", "attributes", "parent", "characters", "linked")

    def __init__(self, tag: str, attributes: str, parent: int) -> None:
        self.tag, self.attributes, self.parent = tag, attributes, parent
        self.characters = self.linked = 0


class OpenElements:
    """The elements around the current place of a page, and the innermost one of each tag."""

    def __init__(self) -> None:
        self.stack, self.places = [(0, "html")], defaultdict(list)

    def open(self, node: int, tag: str) -> None:
        self.places[tag].append(len(self.stack))
        self.stack.append((node, tag))

    def innermost(self, tags) -> int:
        return max((self.places[t][-1] for t in tags if self.places[t]), default=0)

    def close(self, place: int) -> None:
        """Close the element at ``place`` and all inside it; 0 closes none."""
        while place and len(self.stack) > place:
            self.places[self.stack.pop()[1]].pop()


class SilentEnds:
    """Where unseen elements end; looks at every part of a page once for each tag."""

    def __init__(self, page: str) -> None:
        self.page, self.found = page, {}

    def after(self, tag: str, at: int) -> int:
        """The end of an element whose content starts at ``at``, or ``at`` if it has no end tag."""
        start, end = self.found.get(tag, (-1, -1))
        if start < at:
            m = _SILENT[tag].search(self.page, at)
            start, end = self.found[tag] = m.span() if m else (len(self.page) + 1, -1)
        return max(at, end)


def parse_blocks(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Block elements, parents first, and (element, text) runs in page order.

    Inline elements belong to their block. Missing and stray end tags and quotes
    are tolerated; from a tag that never ends, the page is text. Text is decoded,
    with single spaces; empty runs are left out. Time grows with the page's length.
    """
    nodes, around, runs, pieces = [Node("html", "", -1)], OpenElements(), [], []
    links, linked, at, ends = 0, 0, 0, SilentEnds(page)

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            node = around.stack[-1][0]
            runs.append((node, text))
            nodes[node].characters += len(text)
            nodes[node].linked += min(linked, len(text))
        linked = 0

    while at < len(page):
        m = _TOKEN.match(page, at)
        at = m.end()
        text = m["text"] or m["endless"]
        if text:
            pieces.append(text)
            linked += len(text) if links else 0
            continue
        if not m["tag"]:
            continue
        tag, closes = m["tag"].lower(), bool(m["close"])
        if tag in _SILENT:
            if not closes and not (tag in _MAY_CLOSE_ITSELF and m["attributes"].endswith("/")):
                at = ends.after(tag, at)
        elif tag == "a":
            links = 0 if closes else 1
        elif tag == "br":
            pieces.append(" ")
        elif tag in _BLOCKS:
            flush()
            links = 0
            if closes:
                around.close(around.innermost([tag]))
                continue
            if around.stack[-1][1] == "p":
                around.close(len(around.stack) - 1)
            ended, holders = _ENDS.get(tag, ((), ()))
            last = around.innermost(ended)
            if last > around.innermost(holders):
                around.close(last)
            nodes.append(Node(tag, m["attributes"], around.stack[-1][0]))
            if tag != "hr":
                around.open(len(nodes) - 1, tag)
    flush()
    return nodes, runs


def evidence(nodes: list[Node]) -> list[list[str]]:
    """What speaks for the kind of each node; text and links count with their frames.

    Paragraphs, headings, list items and cells mostly follow what holds them, so
    only their names speak for themselves.
    """
    characters, linked = [n.characters for n in nodes], [n.linked for n in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        characters[nodes[i].parent] += characters[i]
        linked[nodes[i].parent] += linked[i]
    found = []
    for node, n, a in zip(nodes, characters, linked):
        says = []
        if node.tag in _SECTIONS:
            says += [f"<{node.tag}>", f"length {0 if n < 40 else 1 if n < 200 else 2}"]
        if node.tag in _SECTIONS and n:
            says.append(f"links {0 if a < n / 5 else 1 if a < n / 2 else 2}")
        names = {w.lower() for w in _WORD.findall(" ".join(_NAMES.findall(node.attributes)))} if node.attributes else ()
        says += names or (["unnamed"] if node.tag in _SECTIONS else [])
        found.append(says)
    return found


class PageModel(NamedTuple):
    """Log-weights of evidence, and by tag the potentials of (parent's, child's kind)."""

    weights: dict[str, tuple[float, float, float]]
    first: tuple[float, float, float]
    inside: dict[str, list[list[float]]]

    def marginals(self, nodes: list[Node]) -> list[list[float]]:
        """Sum-product: each node's probabilities of the three kinds."""
        own = []
        for says in evidence(nodes):
            logs = [0.0, 0.0, 0.0]
            for word in says:
                for kind, w in enumerate(self.weights.get(word, ())):
                    logs[kind] += w
            top = max(logs)
            own.append([math.exp(x - top) for x in logs])
        up, belief = [None] * len(nodes), own
        inside = [self.inside.get(node.tag, self.inside[""]) for node in nodes]
        for i in range(len(nodes) - 1, 0, -1):
            a, b, c = belief[i]
            message = [row[0] * a + row[1] * b + row[2] * c for row in inside[i]]
            total = sum(message)
            up[i] = message = [x / total for x in message]
            frame = belief[nodes[i].parent]
            scale = frame[0] * message[0] + frame[1] * message[1] + frame[2] * message[2]
            for kind in range(3):
                frame[kind] *= message[kind] / scale
        belief[0] = _normal([b * f for b, f in zip(belief[0], self.first)])
        for i in range(1, len(nodes)):
            others = [b / m for b, m in zip(belief[nodes[i].parent], up[i])]
            down = [sum(others[k] * inside[i][k][kind] for k in range(3)) for kind in range(3)]
            belief[i] = _normal([b * d for b, d in zip(belief[i], down)])
        return belief


def _normal(x: list[float]) -> list[float]:
    total = sum(x)
    return [v / total for v in x]


def labelled_kinds(nodes: list[Node]) -> list[int]:
    """Kinds from ``keep`` and ``drop`` attributes; a frame holds main text lower down."""
    kinds = []
    for node in nodes:
        words = set(re.sub(r"""=\s*("[^"]*"|'[^']*')""", " ", node.attributes).split())
        inherited = kinds[node.parent] if node.parent >= 0 else FURNITURE
        kinds.append(MAIN if "keep" in words else FURNITURE if "drop" in words else inherited)
    for i in range(len(nodes) - 1, 0, -1):
        if kinds[i] != FURNITURE and kinds[nodes[i].parent] == FURNITURE:
            kinds[nodes[i].parent] = FRAME
    return kinds


def fit_pages(pages: tuple[str, ...] = PAGES) -> PageModel:
    """Count evidence and parent-child kinds on labelled pages, smoothed.

    A node whose kind differs from its parent's counts in full; one that merely
    continues its parent is mostly explained by the parent and counts a tenth.
    """
    says, kinds_of, pairs = Counter(), Counter(), Counter()
    for page in pages:
        nodes, _ = parse_blocks(page)
        kinds = labelled_kinds(nodes)
        for node, words, kind in zip(nodes, evidence(nodes), kinds):
            counts = 1.0 if node.parent < 0 or kinds[node.parent] != kind else 0.1
            kinds_of[kind] += counts
            for w in words:
                says[w, kind] += counts
            if node.parent >= 0:
                for tag in ("", node.tag):
                    pairs[tag, kinds[node.parent], kind] += 1
    weights = {
        w: tuple(math.log((says[w, k] + 0.3) / (kinds_of[k] + 0.6)) for k in range(3)) for w, _ in says
    }
    general = [_normal([pairs["", p, k] + 0.1 for k in range(3)]) for p in range(3)]
    inside = {
        tag: [_normal([pairs[tag, p, k] + 0.3 * general[p][k] for k in range(3)]) for p in range(3)]
        for tag in {t for t, _, _ in pairs}
    }
    return PageModel(weights, (0.2, 0.2, 0.6), inside)


@lru_cache(maxsize=1)
def standard_model() -> PageModel:
    return fit_pages()


def main_text(page: str | None, model: PageModel | None = None) -> str:
    """The page's main blocks joined by newlines; empty without any."""
    if not page:
        return ""
    nodes, runs = parse_blocks(page)
    kinds = (model or standard_model()).marginals(nodes)
    return "\n".join(text for node, text in runs if kinds[node][FURNITURE] < DROP_FROM)


@F.arrow_udf(T.StringType())
def main_text_column(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Column of :func:`main_text` for a column of HTML; null reads as empty."""
    for batch in pages:
        yield pa.array((main_text(page.as_py()) for page in batch), pa.string())


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    pages = read_table(spark, base, "pages").select("page_id", "url", main_text_column("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
