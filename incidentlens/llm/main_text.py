"""Main text of web pages by a graphical model over the DOM tree.

Each block element is a node that is main text or not. Its own features and its parent's label
speak for either, and sum-product messages, passed up and down the tree, give every node's
marginal probability. The weights are learned from labelled pages by gradient ascent on their
likelihood, for which the same messages give the expected counts.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from incidentlens.llm.page_layouts import OTHER_NAMES, labelled_pages

FEATURE_BITS = 14
#: Pages whose trees pass their messages together.
PAGES_AT_ONCE = 256

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']+|"[^"]*"|'[^']*'|["'])*+)>|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^>]*\Z""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements that stand within a line of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
_RAW = frozenset("script style title textarea xmp iframe noembed noframes template".split())
#: Elements that end an open element of these names before they start.
_ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
#: Elements that keep what is inside them from ending what is outside.
_SCOPES = frozenset("ul ol dl table article section main aside nav header footer form div body html blockquote figure".split())
#: What says that an element is not main text: its tag, or a word in its class, id or role.
_OTHER_FEATURES = frozenset(f"name={name}" for name in OTHER_NAMES) | {"hidden"}
_TELLING = frozenset("nav header footer aside form noscript button label select option".split())


class Tree(NamedTuple):
    """The block elements of a page in page order, and its runs of text with their elements."""

    parents: list[int]
    features: list[list[int]]
    labels: list[int]
    blocks: list[tuple[int, str]]


def _slot(feature: str) -> int:
    return crc32(feature.encode("utf-8", "surrogatepass")) & ((1 << FEATURE_BITS) - 1)


def parse(page: str) -> Tree:
    """Build the tree of block elements. Missing end tags, comments and cut-off pages are allowed.

    A ``data-main`` attribute of 1 or 0 labels an element and what is inside it, for training.
    """
    parents, names, features, labels, blocks = [-1], ["#page"], [["tag=#page"]], [0], []
    sizes, links = [0], [0]
    stack, run, in_link = [0], [], False

    def end_run() -> None:
        nonlocal run
        if run:
            text = " ".join(html.unescape("".join(run)).split())
            if text:
                blocks.append((stack[-1], text))
                sizes[stack[-1]] += len(text)
            run = []

    def add_text(text: str) -> None:
        run.append(text)
        if in_link:
            links[stack[-1]] += len(text)

    at = 0
    while at < len(page):
        token = _TOKEN.search(page, at)
        if token is None:
            add_text(page[at:])
            break
        if token.start() > at:
            add_text(page[at : token.start()])
        at = token.end()
        name = (token[2] or "").lower()
        if not name:
            continue
        if name in _RAW and not token[1]:
            if not token[3].endswith("/"):
                close = re.compile(rf"</{re.escape(name)}[^>]*(?:>|\Z)", re.I).search(page, at)
                at = close.end() if close else len(page)
        elif name in _INLINE:
            if name == "br":
                run.append(" ")
            elif name == "a":
                in_link = not token[1]
        elif token[1]:
            end_run()
            in_link = False
            for depth in range(len(stack) - 1, 0, -1):
                if names[stack[depth]] == name:
                    del stack[depth:]
                    break
                if name in ("p", "li") and names[stack[depth]] in _SCOPES:
                    break
        else:
            end_run()
            in_link = False
            ends = _ENDS.get(name, {"p"})
            while len(stack) > 1 and names[stack[-1]] in ends:
                stack.pop()
            found = [f"tag={name}"]
            label = labels[stack[-1]]
            for key, *values in _ATTRIBUTE.findall(token[3]) if token[3] else ():
                value = "".join(values)
                if key in ("class", "id", "role"):
                    found.extend({f"name={x.lower()}" for x in _NAME_PART.findall(value)})
                elif key in ("hidden", "aria-hidden") or key == "style" and re.search(r"display\s*:\s*none", value):
                    found.append("hidden")
                elif key == "data-main":
                    label = int(value == "1")
            parents.append(stack[-1])
            names.append(name), features.append(found), labels.append(label), sizes.append(0), links.append(0)
            if name not in _VOID:
                stack.append(len(names) - 1)
    end_run()
    marked = [False] * len(names)
    for k, found in enumerate(features):
        size = sizes[k]
        found.append("size=" + ("0" if not size else "1" if size < 30 else "2" if size < 120 else "3"))
        if size:
            found.append("links=" + ("0" if links[k] < 0.2 * size else "1" if links[k] < 0.7 * size else "2"))
        # Without a telling name on the element or around it, its text has to decide.
        marked[k] = marked[max(parents[k], 0)] or names[k] in _TELLING or any(x in _OTHER_FEATURES for x in found)
        if not marked[k]:
            found.append(" ".join(("plain", *(x for x in found if not x.startswith("name=")))))
        features[k] = [_slot(x) for x in ["any", *found]]
    return Tree(parents, features, labels, blocks)


class Forest(NamedTuple):
    """Several trees as arrays; levels lists the nodes by depth, roots first."""

    parents: np.ndarray
    levels: list[np.ndarray]
    features: np.ndarray
    owners: np.ndarray
    labels: np.ndarray
    starts: list[int]


def plant(trees: list[Tree]) -> Forest:
    starts = np.cumsum([0, *(len(t.parents) for t in trees)]).tolist()
    parents = np.array([p + start if p >= 0 else -1 for t, start in zip(trees, starts) for p in t.parents])
    depth = [0] * len(parents)
    for k, parent in enumerate(parents.tolist()):
        if parent >= 0:
            depth[k] = depth[parent] + 1
    depths = np.array(depth)
    order = np.argsort(depths, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(depths[order])) + 1)
    sizes = [len(f) for t in trees for f in t.features]
    features = np.fromiter((x for t in trees for f in t.features for x in f), np.int64, sum(sizes))
    return Forest(parents, levels, features, np.repeat(np.arange(len(sizes)), sizes), np.array([x for t in trees for x in t.labels]), starts)


class TreeModel(NamedTuple):
    """Feature weights for main text, and a weight for each pair of parent's and child's label."""

    weights: np.ndarray
    pairs: np.ndarray


def marginals(forest: Forest, model: TreeModel) -> tuple[np.ndarray, np.ndarray]:
    """Each node's probability of both labels, and each pair's with its parent (0 for roots)."""
    n = len(forest.parents)
    belief = np.zeros((n, 2))
    belief[:, 1] = np.bincount(forest.owners, model.weights[forest.features], n)
    up = np.zeros((n, 2))
    for nodes in forest.levels[:0:-1]:
        up[nodes] = np.logaddexp(belief[nodes, :1] + model.pairs[:, 0], belief[nodes, 1:] + model.pairs[:, 1])
        np.add.at(belief, forest.parents[nodes], up[nodes])
    joint = np.zeros((n, 2, 2))
    for nodes in forest.levels[1:]:
        outside = belief[forest.parents[nodes]] - up[nodes]
        joint[nodes] = outside[:, :, None] + model.pairs + belief[nodes][:, None, :]
        belief[nodes] += np.logaddexp(outside[:, :1] + model.pairs[0], outside[:, 1:] + model.pairs[1])
        joint[nodes] = np.exp(joint[nodes] - joint[nodes].max(axis=(1, 2), keepdims=True))
        joint[nodes] /= joint[nodes].sum(axis=(1, 2), keepdims=True)
    chance = np.exp(belief - belief.max(axis=1, keepdims=True))
    return chance / chance.sum(axis=1, keepdims=True), joint


def fit(pages: list[str], steps: int = 200, rate: float = 0.2, penalty: float = 3e-4) -> TreeModel:
    """Learn from pages labelled with ``data-main`` attributes (see :func:`parse`)."""
    forest = plant([parse(page) for page in pages])
    children = np.flatnonzero(forest.parents >= 0)
    seen_pairs = np.zeros((2, 2))
    np.add.at(seen_pairs, (forest.labels[forest.parents[children]], forest.labels[children]), 1)
    values, speeds = [np.zeros(1 << FEATURE_BITS), np.zeros((2, 2))], [0.0, 0.0]
    for _ in range(steps):
        nodes, joint = marginals(forest, TreeModel(*values))
        missing = (forest.labels - nodes[:, 1])[forest.owners]
        slopes = [np.bincount(forest.features, missing, 1 << FEATURE_BITS), seen_pairs - joint[children].sum(axis=0)]
        for k, slope in enumerate(slopes):
            slope = slope / len(pages) - penalty * values[k]
            speeds[k] = speeds[k] + slope**2
            values[k] = values[k] + rate * 3 * slope / (np.sqrt(speeds[k]) + 1e-8)
    return TreeModel(*values)


def page_texts(pages: list[str], model: TreeModel) -> list[str]:
    """The main text of each page: its blocks with a marginal of at least one half, one a line."""
    trees = [parse(page) for page in pages]
    if not trees:
        return []
    forest = plant(trees)
    main = marginals(forest, model)[0][:, 1] >= 0.5
    return ["\n".join(text for node, text in tree.blocks if main[start + node]) for tree, start in zip(trees, forest.starts)]


def _extract(batches: Iterator[pa.RecordBatch], model: tuple) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), PAGES_AT_ONCE):
            part = batch.slice(at, PAGES_AT_ONCE)
            texts = page_texts([x or "" for x in part.column(2).to_pylist()], TreeModel(*model))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def main_text(pages: DataFrame, model: TreeModel | None = None) -> DataFrame:
    """(page_id, url, text) for each row of ``pages`` (page_id, url, html, ...).

    White space in a block becomes one space, blocks are joined by line breaks in page order, and
    character references are decoded. A null or empty page has an empty text. Without a ``model``
    one is fitted to the pages of :mod:`page_layouts`.
    """
    known = tuple(model or fit(labelled_pages()))
    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        lambda batches: _extract(batches, known), "page_id long, url string, text string"
    )


def main_text_from_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
