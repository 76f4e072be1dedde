"""Main text of web pages: gradient-boosted trees over the nodes of the page.

A page becomes a tree of block elements whose leaves are blocks of text. For each node the
trees give the log-odds that it holds article text, from its size and density, its share of
link text, depth, siblings, tag and attribute words. Decoding then picks the best choice for
the whole tree in which a node is only kept inside kept ancestors, so that no block is taken
from a part that was left out.

No labelled pages are needed: the trees are fitted on pages composed by ``page_layouts``.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.page_layouts import composed_pages
from ledgerlens.llm.tables import per_text, quoted, with_fields

# Comments, self-closed drawings, elements whose content is no text, tags, other markup, a tag
# cut off at the end. A hyphen continues a tag's name: <svg-icon> is no drawing.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])[^>]*/>"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|title|object)(?=[\s/>])[^>]*>"
    r".*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[/!?a-z][^>]*(?:>|\Z)", re.S | re.I)
ATTRIBUTE = re.compile(r"""([a-z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strong strike sub sup time tt u var wbr big acronym".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Starting one of these ends a paragraph that is still open.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 "
                           "h6 header hr main nav ol p pre section table ul figure details".split())
# An element of these kinds ends an open one of its own kind (in the same list or table).
ENDS_OWN_KIND = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr",),
                 "th": ("tr",), "option": ("select",)}

TAG_KINDS = ("nav", "header", "footer", "aside", "article main", "section", "p blockquote pre",
             "h1 h2 h3 h4 h5 h6", "ul ol dl li dt dd", "form fieldset button input", "div",
             "table tbody tr td th", "body html", "figure figcaption", "head")
# Words in class, id and role attributes, by what they tend to mark.
ATTRIBUTE_KINDS = (
    "nav menu navbar navigation breadcrumb breadcrumbs pagination pager tabs toc skip",
    "footer foot colophon copyright legal bottom",
    "header head masthead topbar banner logo brand top",
    "sidebar aside widget related recommended trending popular complementary rail more",
    "ad ads advert advertisement sponsor sponsored promo promotion promoted adslot",
    "cookie cookies consent notice alert popup modal gdpr overlay dialog warning privacy toast",
    "comment comments reply replies discussion disqus respond reader",
    "form newsletter subscribe signup login search contact register subscription",
    "share social sharing follow twitter facebook tags",
    "article post content main entry story text body page blog prose",
)
_TAG_BIT = {tag: 1 << n for n, tags in enumerate(TAG_KINDS) for tag in tags.split()}
_WORD_BIT = {word: 1 << (n + len(TAG_KINDS)) for n, words in enumerate(ATTRIBUTE_KINDS)
             for word in words.split()}
HIDDEN = 1 << (len(TAG_KINDS) + len(ATTRIBUTE_KINDS))
N_BITS = len(TAG_KINDS) + len(ATTRIBUTE_KINDS) + 1
FITTING_TASKS = 4


@lru_cache(maxsize=20_000)
def _attribute_bits(attributes: str) -> int:
    bits = 0
    for name, *values in ATTRIBUTE.findall(attributes):
        value = "".join(values)
        if name.lower() in ("class", "id", "role"):
            for word in PART.findall(value):
                bits |= _WORD_BIT.get(word.lower(), 0)
        elif name.lower() == "style" and re.search(r"display\s*:\s*none", value, re.I):
            bits |= HIDDEN
    return bits | (HIDDEN if re.search(r"(?:^|\s)hidden(?:\s|=|$)", attributes) else 0)


@dataclass
class PageTree:
    """Nodes of a page in document order; parents come before their children."""

    parent: list[int] = field(default_factory=lambda: [-1])
    bits: list[int] = field(default_factory=lambda: [0])
    tags: list[str] = field(default_factory=lambda: ["#page"])
    texts: dict[int, str] = field(default_factory=dict)         # of leaves
    link_chars: dict[int, int] = field(default_factory=dict)

    def add(self, parent: int, tag: str, bits: int) -> int:
        self.parent.append(parent)
        self.tags.append(tag)
        self.bits.append(bits)
        return len(self.parent) - 1


def parse_page(source: str) -> PageTree:
    """The block tree of a page. Never fails: what is no markup counts as text."""
    tree = PageTree()
    open_tags: list[tuple[str, int]] = [("#page", 0)]
    parts: list[str] = []
    opened: Counter[str] = Counter()            # how many elements of each kind are open
    links, linked, at = 0, 0, 0

    def end_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                leaf = tree.add(open_tags[-1][1], "#text", 0)
                tree.texts[leaf], tree.link_chars[leaf] = text, min(linked, len(text))
            parts.clear()
        linked = 0

    def close(tag: str, within: tuple[str, ...] = ()) -> None:
        if not opened[tag]:
            return
        for place in range(len(open_tags) - 1, 0, -1):
            if open_tags[place][0] == tag:
                opened.subtract(name for name, _ in open_tags[place:])
                del open_tags[place:]
                return
            if open_tags[place][0] in within:
                return

    for token in TOKEN.finditer(source):
        if token.start() > at:
            text = source[at:token.start()]
            parts.append(text)
            if links:
                linked += len(text)
        at = token.end()
        name = token.group(3)
        if not name:
            continue
        tag, ends = name.lower(), token.group(2)
        if tag == "a":
            links = 0 if ends else 1
        if tag in INLINE:
            continue
        end_block()
        if ends:
            close(tag)
            continue
        if tag in ENDS_PARAGRAPH:
            close("p", ("td", "th", "li", "div", "article", "section", "body"))
        if tag in ENDS_OWN_KIND:
            close(tag, ENDS_OWN_KIND[tag])
        if tag not in VOID:
            bits = _TAG_BIT.get(tag, 0) | (_attribute_bits(token.group(4)) if token.group(4) else 0)
            opened[tag] += 1
            open_tags.append((tag, tree.add(open_tags[-1][1], tag, bits)))
    if at < len(source):
        parts.append(source[at:])
    end_block()
    return tree


def node_features(tree: PageTree) -> np.ndarray:
    """One row per node: sizes and densities of its subtree, place, siblings, how it relates
    to the page's longest run of text, and the kinds of its own tag and attribute words and of its ancestors'."""
    n = len(tree.parent)
    parent, own = tree.parent, np.array(tree.bits, np.int64)
    size, link, marks, leaves, nodes = ([0] * n for _ in range(5))
    for leaf, text in tree.texts.items():
        size[leaf], link[leaf], leaves[leaf] = len(text), tree.link_chars[leaf], 1
        marks[leaf] = text.count(".") + text.count(",")
    first = list(range(n))
    children = [0] * n
    for i in range(n - 1, 0, -1):
        p = parent[i]
        size[p] += size[i]
        link[p] += link[i]
        marks[p] += marks[i]
        leaves[p] += leaves[i]
        nodes[p] += nodes[i] + 1
        children[p] += 1
    depth, above, rank, seen = [0] * n, [0] * n, [0] * n, [0] * n
    for i in range(1, n):
        p = parent[i]
        depth[i] = depth[p] + 1
        above[i] = above[p] | tree.bits[p]
        rank[i] = seen[p]
        seen[p] += 1
    size, link, marks, leaves, nodes = (np.array(x, float) for x in (size, link, marks, leaves, nodes))
    up = np.maximum(np.array(parent), 0)
    leaf_nodes = np.array(list(tree.texts), int)
    siblings = np.array(children, float)[up]
    # The page's longest run of text under one parent, and how much of that a node's parent holds.
    loose = np.zeros(n)
    np.add.at(loose, up[up[leaf_nodes]], size[leaf_nodes] - link[leaf_nodes])
    inner = loose.copy()
    for i in range(n - 1, 0, -1):
        inner[parent[i]] = max(inner[parent[i]], inner[i])
    base = np.column_stack([
        leaves == 0, [t == "#text" for t in tree.tags], depth, np.log1p(size),
        size / max(size[0], 1), size / np.maximum(size[up], 1), link / np.maximum(size, 1),
        np.log1p(size / (nodes + 1)), 100 * marks / np.maximum(size, 1), np.log1p(leaves),
        np.log1p(size / np.maximum(leaves, 1)), np.log1p(siblings),
        np.array(rank) / np.maximum(siblings, 1), np.array(first) / n,
        inner / max(inner[0], 1), loose[up] / max(inner[0], 1), loose[up[up]] / max(inner[0], 1)])
    bit = np.arange(N_BITS)
    return np.hstack([base, (own[:, None] >> bit) & 1, (np.array(above)[:, None] >> bit) & 1])


@dataclass(frozen=True)
class TreeEnsemble:
    """Boosted regression trees as flat arrays; a leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        at = np.repeat(self.roots[None, :], len(rows), axis=0)
        line = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            goes_left = rows[line, self.feature[at]] <= self.threshold[at]
            at = np.where(goes_left, self.left[at], self.right[at])
        return self.value[at].sum(axis=1)


def _flat(model) -> TreeEnsemble:
    """The trees of a fitted Spark model; its log-odds are twice their weighted sum."""
    rows, roots = [], []

    def add(node, weight: float) -> int:
        place = len(rows)
        rows.append([0, 0.0, place, place, 2 * weight * node.prediction()])
        if node.subtreeDepth() > 0:
            split = node.split()
            rows[place][0], rows[place][1] = split.featureIndex(), split.threshold()
            rows[place][2] = add(node.leftChild(), weight)
            rows[place][3] = add(node.rightChild(), weight)
        return place

    for tree, weight in zip(model.trees, model.treeWeights):
        roots.append(add(tree._call_java("rootNode"), weight))
    feature, threshold, left, right, value = (np.array(x) for x in zip(*rows))
    return TreeEnsemble(feature, threshold, left, right, value, np.array(roots),
                        max(t.depth for t in model.trees))


def fit_page_model(spark: SparkSession, pages: int = 1000, trees: int = 40, depth: int = 5,
                   seed: int = 7) -> TreeEnsemble:
    """Fit the trees on that many composed pages. The result is the same for the same seed.

    Tasks compose the pages and each takes its share of them, so that the driver holds none.
    """
    share = -(-pages // FITTING_TASKS)

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch["id"].to_pylist():
                for source, marker in islice(composed_pages(pages, seed), part * share, (part + 1) * share):
                    tree = parse_page(source)
                    wanted = [marker in tree.texts.get(i, "") for i in range(len(tree.parent))]
                    for i in range(len(wanted) - 1, 0, -1):
                        wanted[tree.parent[i]] |= wanted[i]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(list(node_features(tree)), pa.list_(pa.float64())),
                         pa.array(wanted).cast(pa.float64())], names=["x", "label"])

    parts = spark.range(0, FITTING_TASKS, numPartitions=FITTING_TASKS)
    table = (parts.mapInArrow(compose, "x array<double>, label double")
             .select(array_to_vector("x").alias("features"), "label"))
    # Each split sees a third of the features, so that no tree relies on names of roles alone.
    trainer = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed,
                            featureSubsetStrategy="onethird")
    return _flat(trainer.fit(table))


def chosen_text(tree: PageTree, log_odds: np.ndarray) -> str:
    """The kept blocks in page order, joined by blanks.

    Of all choices in which every kept node has kept ancestors, takes the likeliest: a node
    stays if it and its best descendants together speak for it, and its parent stays.
    """
    total = log_odds.tolist()
    for i in range(len(total) - 1, 0, -1):
        if total[i] > 0:
            total[tree.parent[i]] += total[i]
    kept = [True] + [False] * (len(total) - 1)
    for i in range(1, len(total)):
        kept[i] = kept[tree.parent[i]] and total[i] > 0
    return " ".join(text for leaf, text in tree.texts.items() if kept[leaf])


def extract_main_text(pages: DataFrame, model: TreeEnsemble, html_col: str = "html",
                      result_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page in ``result_col``.

    Character references are decoded and white space within a block becomes one blank. Null
    counts as an empty page; a page without main text gets an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def make() -> Callable[[list[str]], pa.Array]:
        trees = shared.value

        def run(sources: list[str]) -> pa.Array:
            parsed = [parse_page(source) for source in sources]
            rows = [node_features(tree) for tree in parsed]
            odds = np.split(trees.log_odds(np.concatenate(rows)), np.cumsum(list(map(len, rows)))[:-1])
            return pa.array([chosen_text(t, o) for t, o in zip(parsed, odds)], pa.string())

        return run

    found = per_text(make, pa.string(), "string")(F.col(quoted(html_col)))
    return with_fields(pages, F.struct(found.alias(result_col)), [result_col])
