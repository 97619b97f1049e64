"""The main text of web pages.

A page is read as a flat row of text blocks. Each is described by its number of words and the
share of them inside links, by the same of its two neighbours, and by the part of the page it
lies in. A decision tree, trained on a small labelled table, tells which blocks are the
article's.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "in_article", "set_apart")

#: Labelled blocks: the features in order, then 1 for the article's text. ``links`` are shares of
#: words; ``in_article`` is 1 inside <article> or <main>, -1 outside on a page that has one, 0 on a
#: page without; ``set_apart`` is 1 in menus, footers, adverts and the like. The rows are made up.
LABELLED_BLOCKS = (
    # headings, paragraphs and short lines of articles
    (6, 0.0, 4, 0.0, 80, 0.0, 1, 0, 1),
    (80, 0.0, 6, 0.0, 45, 0.1, 1, 0, 1),
    (45, 0.1, 80, 0.0, 2, 0.0, 1, 0, 1),
    (2, 0.0, 45, 0.1, 120, 0.0, 1, 0, 1),
    (1, 0.0, 1, 1.0, 12, 0.0, 1, 0, 1),
    (12, 0.3, 1, 0.0, 8, 0.0, 1, 0, 1),
    (3, 1.0, 60, 0.0, 70, 0.0, 1, 0, 1),
    (300, 0.02, 0, 0.0, 0, 0.0, 1, 0, 1),
    (9, 0.0, 0, 0.0, 0, 0.0, 1, 0, 1),
    (25, 0.5, 40, 0.0, 33, 0.2, 1, 0, 1),
    # lists of links inside articles
    (2, 1.0, 2, 1.0, 3, 1.0, 1, 0, 0),
    (3, 1.0, 2, 1.0, 1, 1.0, 1, 0, 0),
    (5, 1.0, 4, 1.0, 6, 1.0, 1, 0, 0),
    # adverts, notices, sharing bars and comments, inside articles and outside
    (12, 0.0, 60, 0.0, 70, 0.0, 1, 1, 0),
    (45, 0.0, 5, 0.0, 30, 0.0, 1, 1, 0),
    (3, 1.0, 50, 0.0, 3, 1.0, 1, 1, 0),
    (90, 0.0, 4, 0.5, 60, 0.0, 1, 1, 0),
    (1, 1.0, 1, 1.0, 1, 1.0, -1, 1, 0),
    (14, 0.0, 1, 1.0, 8, 0.0, -1, 1, 0),
    (60, 0.0, 12, 0.0, 40, 0.0, -1, 1, 0),
    (20, 0.2, 90, 0.0, 0, 0.0, -1, 1, 0),
    (70, 0.0, 40, 0.0, 55, 0.0, 0, 1, 0),
    (2, 1.0, 3, 1.0, 2, 1.0, 0, 1, 0),
    (9, 0.0, 30, 0.0, 0, 0.0, 0, 1, 0),
    # what lies outside the article on pages that have one
    (5, 0.0, 0, 0.0, 2, 1.0, -1, 0, 0),
    (40, 0.0, 90, 0.0, 10, 0.0, -1, 0, 0),
    (10, 0.0, 40, 0.0, 0, 0.0, -1, 0, 0),
    (3, 1.0, 3, 1.0, 3, 1.0, -1, 0, 0),
    # pages without <article> or <main>
    (60, 0.0, 7, 0.0, 80, 0.05, 0, 0, 1),
    (80, 0.05, 60, 0.0, 35, 0.0, 0, 0, 1),
    (35, 0.0, 80, 0.05, 4, 0.0, 0, 0, 1),
    (15, 0.1, 40, 0.0, 50, 0.0, 0, 0, 1),
    (7, 0.0, 2, 1.0, 60, 0.0, 0, 0, 1),
    (4, 0.0, 35, 0.0, 25, 0.0, 0, 0, 1),
    (2, 1.0, 2, 1.0, 3, 1.0, 0, 0, 0),
    (3, 1.0, 2, 1.0, 60, 0.0, 0, 0, 0),
    (4, 0.75, 3, 1.0, 2, 1.0, 0, 0, 0),
    (8, 0.9, 35, 0.0, 6, 1.0, 0, 0, 0),
)

#: Names in ``class``, ``id`` and ``role`` of what is set apart from the text around it, whole or as
#: part of a longer name such as ``site-footer``.
_APART = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies "
    "dialog footer gdpr login menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted "
    "recommended related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_COMMENTS = frozenset("comment comments disqus replies reply respond responses".split())
#: What follows these in a name is around the element or missing, as in ``content-with-sidebar``.
_ELSEWHERE = frozenset("has no with without".split())
_APART_TAGS = frozenset(("nav", "footer", "aside", "form", "dialog", "menu"))
_ARTICLE_TAGS = frozenset(("article", "main"))
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_ALONE = frozenset("area base col embed hr input link meta param source track".split())
#: What these hold is no text of the page; without an end tag they hold nothing.
_HIDDEN_TAGS = frozenset("noscript template select button svg iframe object audio video canvas".split())
_HIDDEN = re.compile(rf"<(?:{'|'.join(sorted(_HIDDEN_TAGS))})[\s/>]", re.IGNORECASE)
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea)(?=[\s/>])[^>]*+(?<!/)>.*?(?:</\1(?=[\s/>])[^>]*+>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[a-zA-Z/!?][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_TOP = ("", False, -1, False)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)


def _names(attributes: str) -> set[str]:
    """The words of an element's names, up to one that says they describe something else."""
    if "=" not in attributes:
        return set()
    names = [name for found in _NAMED.findall(attributes) for name in "".join(found).lower().split()]
    return {part for name in names for part in takewhile(lambda part: part not in _ELSEWHERE, re.split("[-_]+", name))}


def _hidden_ends(html: str) -> dict[int, int]:
    """Where each hidden element begins and ends; one without an end tag of its own is left out."""
    ends: dict[int, int] = {}
    starts = defaultdict(list)
    for found in _MARKUP.finditer(html) if _HIDDEN.search(html) else ():
        tag = (found[3] or "").lower()
        if tag not in _HIDDEN_TAGS:
            continue
        if not found[2]:
            if not found[4].endswith("/"):
                starts[tag].append(found.start())
        elif starts[tag]:
            ends[starts[tag].pop()] = found.end()
    return ends


def _set_apart(words: np.ndarray, marks: np.ndarray, elements: list[tuple[int, bool]], lenient: bool) -> np.ndarray:
    """Which blocks are in an element that sets its content apart.

    ``marks`` has the innermost such element of each block, or -1, and ``elements`` the one around
    each and whether it is apart for certain, as comments and footers are. If ``lenient``, others,
    known by a name or forms, are around the text when they hold most of the page's words.
    """
    held = np.bincount(marks + 1, words, len(elements) + 1)[1:]
    for own in range(len(elements) - 1, -1, -1):
        if elements[own][0] >= 0:
            held[elements[own][0]] += held[own]
    apart = np.zeros(len(elements) + 1, bool)  # the last entry is for marks of -1
    for own, (around, certain) in enumerate(elements):
        apart[own] = apart[around] or certain or not lenient or 2 * held[own] <= words.sum()
    return apart[marks]


def text_blocks(html: str, lenient: bool = False) -> tuple[list[str], np.ndarray]:
    """A page's text blocks in order, and a row of ``FEATURES`` for each.

    If ``lenient``, a form or an element named like a sidebar that holds most of the page is no
    longer set apart.
    """
    texts, rows = [], []
    open_tags: list[tuple[str, bool, int, bool]] = []  # tag, in an article, place in apart or -1, in comments
    apart: list[tuple[int, bool]] = []
    parts: list[str] = []
    state = _TOP
    linked = words_linked = 0

    def close_block() -> None:
        nonlocal parts, words_linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            words = text.count(" ") + 1
            texts.append(text)
            rows.append((words, min(1.0, words_linked / words), state[1], state[2]))
        parts, words_linked = [], 0

    def add(text: str) -> None:
        nonlocal words_linked
        parts.append(text)
        if linked:
            words_linked += len(text.split())

    place = 0
    hidden = _hidden_ends(html)
    for found in _MARKUP.finditer(html):
        if found.start() < place:  # in a hidden element
            continue
        if found.start() > place:
            add(html[place : found.start()])
        place = found.end()
        closing, tag, attributes = found[2], (found[3] or "").lower(), found[4]
        if not tag:
            continue
        if tag in _HIDDEN_TAGS:
            place = hidden.get(found.start(), place)
            continue
        if tag in _INLINE:
            if tag == "a":
                linked = not closing
            elif tag == "br":
                parts.append(" ")
            continue
        close_block()
        if tag in _ALONE or attributes.endswith("/"):
            continue
        if closing:
            if any(own[0] == tag for own in open_tags):
                while open_tags.pop()[0] != tag:
                    pass
        elif tag not in ("p", "h1", "h2", "h3", "h4", "h5", "h6") or _names(attributes):
            if open_tags and open_tags[-1][0] == "p":  # a paragraph ends where the next block begins
                open_tags.pop()
            _, inside, mark, comments = open_tags[-1] if open_tags else _TOP
            names = _names(attributes) if tag not in ("html", "body") else set()
            comments |= bool(names & _COMMENTS)
            inside |= tag in _ARTICLE_TAGS
            if comments or tag in _APART_TAGS or names & _APART or not inside and (tag == "header" or "header" in names):
                apart.append((mark, comments or tag in _APART_TAGS and tag != "form"))
                mark = len(apart) - 1
            open_tags.append((tag, inside, mark, comments))
        elif open_tags and open_tags[-1][0] == "p":
            open_tags.pop()
        state = open_tags[-1] if open_tags else _TOP
    if place < len(html):
        add(html[place:])
    close_block()
    if not rows:
        return [], np.zeros((0, len(FEATURES)))
    words, links, inside, marks = np.array(rows, float).T
    around = [np.concatenate(x) for x in (([0], words[:-1]), ([0], links[:-1]), (words[1:], [0]), (links[1:], [0]))]
    aside = _set_apart(words, marks.astype(np.int64), apart, lenient)
    has_article = bool(((inside > 0) & ~aside).any())  # teasers in a sidebar are articles too, but not the page's
    return texts, np.column_stack([words, links, *around, np.where(inside > 0, 1, -int(has_article)), aside])


@dataclass(frozen=True)
class BlockTree:
    """A decision tree as arrays; ``feature`` is -1 at a leaf, whose ``value`` is the label."""

    feature: np.ndarray
    value: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def label(self, rows: np.ndarray) -> np.ndarray:
        node = np.zeros(len(rows), np.int64)
        while (inner := self.feature[node] >= 0).any():
            low = rows[np.arange(len(rows)), self.feature[node]] <= self.value[node]
            node = np.where(inner, np.where(low, self.left[node], self.right[node]), node)
        return self.value[node] > 0.5


def fit_blocks(spark: SparkSession, labelled: tuple[tuple[float, ...], ...] = LABELLED_BLOCKS) -> BlockTree:
    """Train the tree on a small table of labelled blocks."""
    rows = spark.createDataFrame([tuple(map(float, row)) for row in labelled], [*FEATURES, "label"]).coalesce(1)
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    model = DecisionTreeClassifier(maxDepth=6, minInstancesPerNode=1, seed=1).fit(rows)
    nodes: list[list[float]] = []

    def walk(node) -> int:
        nodes.append([-1, node.prediction(), 0, 0])
        own = len(nodes) - 1
        if node.subtreeDepth():
            split = node.split()
            nodes[own] = [split.featureIndex(), split.threshold(), walk(node.leftChild()), walk(node.rightChild())]
        return own

    walk(model._call_java("rootNode"))
    feature, value, left, right = np.array(nodes, float).T
    return BlockTree(feature.astype(np.int64), value, left.astype(np.int64), right.astype(np.int64))


def main_blocks(html: str, tree: BlockTree) -> list[str]:
    """The blocks that the tree takes for the article's.

    Only if there are none may a form or a named element around most of the page hold them.
    """
    for lenient in (False, True):
        texts, rows = text_blocks(html, lenient)
        kept = tree.label(rows)
        if kept.any() or not rows[:, -1].any():
            break
    return [text for text, own in zip(texts, kept) if own]


def extract_main_text(pages: DataFrame, tree: BlockTree) -> DataFrame:
    """Add ``text`` to ``pages``: the blocks of ``html`` that the tree takes for the article's.

    Character references are decoded, white space inside a block becomes one blank, and blocks
    are joined by line breaks. A page without such blocks, or without html, has an empty text. A
    column named ``text`` is replaced.
    """
    pages = pages.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = ["\n".join(main_blocks(html.as_py() or "", tree)) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], [*batch.schema.names, "text"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema)
    return pages.mapInArrow(run, f"{schema}, text string")
