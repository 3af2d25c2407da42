"""The main text of web pages, found by a graphical model over their elements.

Every block element of a page is a node that is main text or not. Its tag, class
words, text length and links speak for either, and so does the element around it:
a tie between parent and child rewards equal answers, less so where the child
carries a name of its own, as comments inside an article do. On a tree, sum-product
message passing gives each node's exact probability: messages go from the leaves up and
from the root down. The same pass yields the gradient that fits the weights to labelled pages.

Inline elements (links, emphasis) belong to the block around them.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import text_slices

# Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements whose text is never shown.
HIDDEN = {"head", "script", "style", "noscript", "template", "textarea", "select", "option", "iframe", "object", "svg", "title"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s", "samp",
    "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
# Open elements that a start tag ends, and the elements that keep it from looking further out.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"})}

LABEL = "data-main"  # marks the labelled elements of training pages: 1 for main text, 0 for other text inside it
FEATURES = 1 << 12
WORD = re.compile("[a-z]+")
SPACE = re.compile(r"\s+")


@dataclass
class Page:
    """The block elements of a page in page order, and its texts with the element that holds each."""

    parent: list[int] = field(default_factory=lambda: [-1])
    tag: list[str] = field(default_factory=lambda: ["page"])
    names: list[str] = field(default_factory=lambda: [""])
    label: list[int] = field(default_factory=lambda: [0])
    texts: list[tuple[int, str]] = field(default_factory=list)
    linked: list[int] = field(default_factory=lambda: [0])


class _Builder(HTMLParser):
    """Builds a ``Page``; end tags may be missing or stray, as in real pages."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page, self.open = Page(), [("page", 0)]  # open elements with their block
        self.hidden = self.links = 0

    def _pop_to(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.open[at:]
        self.page.texts.append((self.open[-1][1], " "))

    def _close(self, tags: set[str], barrier: set[str]) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in tags:
                return self._pop_to(at)
            if self.open[at][0] in barrier:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.page.texts.append((self.open[-1][1], " "))
            return
        block = self.open[-1][1]
        if tag not in INLINE:
            if tag == "body":
                self._close({"head"}, set())
            self._close({"p"}, {"td", "th", "li", "div", "article", "section", "button", "table"})
            if tag in CLOSES:
                self._close(*CLOSES[tag])
            block = self.open[-1][1]
            given, page = dict(attrs), self.page
            page.texts.append((block, " "))
            page.parent.append(block)
            page.tag.append(tag)
            page.names.append(" ".join(given.get(name) or "" for name in ("class", "id", "role")).lower())
            page.label.append(int(given[LABEL] == "1") if LABEL in given else page.label[block])
            page.linked.append(0)
            block = len(page.parent) - 1
        self.open.append((tag, block))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                if tag in INLINE and self.open[at][1] != self.open[-1][1]:
                    return  # it was opened outside the present block
                spaced = tag not in INLINE
                block = self.open[-1][1]
                self._pop_to(at)
                if not spaced:
                    self.page.texts[-1] = (block, "")
                return

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            block = self.open[-1][1]
            self.page.texts.append((block, data))
            self.page.linked[block] += len(data) if self.links else 0


def parse(html: str) -> Page:
    builder = _Builder()
    builder.feed(html)
    builder.close()
    return builder.page


def _size(n: int) -> int:
    return min(n.bit_length() // 2, 6)


def _node_features(page: Page) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features as pairs of node and number, and the kind of tie each node has with its parent."""
    own, below, links = ([0] * len(page.parent) for _ in range(3))
    ends = [""] * len(page.parent)
    for block, text in page.texts:
        if len(text) > 1:
            own[block] += len(text)
            ends[block] = text
    for i in range(len(own) - 1, -1, -1):
        below[i] += own[i]
        links[i] += page.linked[i]
        if i:
            below[page.parent[i]] += below[i]
            links[page.parent[i]] += links[i]
    nodes, numbers, ties = [], [], np.zeros(len(own), dtype=np.int64)
    for i, (tag, names) in enumerate(zip(page.tag, page.names, strict=True)):
        words = WORD.findall(names)
        share = 4 * links[i] // max(below[i], 1)
        sentence = ends[i].rstrip()[-1:] in ".!?"
        found = [f"tag {tag}", f"own {_size(own[i])} {sentence}", f"below {_size(below[i])}", f"links {share}", *(f"word {w}" for w in words), *(f"start {w[:4]}" for w in words)]
        nodes += [i] * len(found)
        numbers += [zlib.crc32(name.encode()) % FEATURES for name in found]
        ties[i] = 2 if words else tag in ("nav", "header", "footer", "aside", "form", "article", "main", "section", "div")
    return np.array(nodes), np.array(numbers), ties


@dataclass
class Forest:
    """The trees of several pages side by side, as arrays."""

    parent: np.ndarray
    levels: list[np.ndarray]
    feature_node: np.ndarray
    feature: np.ndarray
    tie: np.ndarray
    first: np.ndarray  # each page's first node


def forest(pages: list[Page]) -> Forest:
    sizes = np.array([len(page.parent) for page in pages])
    first = np.cumsum(sizes) - sizes
    parts = [_node_features(page) for page in pages]
    parent = np.concatenate([np.array(page.parent) + (start if start else 0) for page, start in zip(pages, first.tolist(), strict=True)])
    parent[first] = -1
    levels, level = [], first
    order = np.argsort(parent, kind="stable")
    ranked = parent[order]
    while len(level):
        levels.append(level)
        low, high = np.searchsorted(ranked, level), np.searchsorted(ranked, level, side="right")
        counts = high - low
        level = order[np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())]
    nodes = np.concatenate([nodes + start for (nodes, _, _), start in zip(parts, first.tolist(), strict=True)])
    return Forest(parent, levels, nodes, np.concatenate([p[1] for p in parts]), np.concatenate([p[2] for p in parts]), first)


@dataclass
class Model:
    """``weights`` of the features for main text; ``ties`` by kind, parent's and child's answer."""

    weights: np.ndarray
    ties: np.ndarray


def marginals(trees: Forest, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Each node's log-probabilities, and those of each pair of parent and child (unused for roots)."""
    n = len(trees.parent)
    up = np.zeros((n, 2))
    np.add.at(up[:, 1], trees.feature_node, model.weights[trees.feature])
    tie = model.ties[trees.tie]
    message = np.zeros((n, 2))
    for level in reversed(trees.levels[1:]):
        message[level] = np.logaddexp.reduce(tie[level] + up[level][:, None, :], axis=2)
        np.add.at(up, trees.parent[level], message[level])
    belief, pairs = up.copy(), np.zeros((n, 2, 2))
    belief[trees.levels[0]] -= np.logaddexp.reduce(up[trees.levels[0]], axis=1, keepdims=True)
    for level in trees.levels[1:]:
        outside = belief[trees.parent[level]] - message[level]
        pairs[level] = outside[:, :, None] + tie[level] + up[level][:, None, :]
        belief[level] = np.logaddexp.reduce(pairs[level], axis=1)
    return belief, pairs


def fit_pages(pages: list[Page], steps: int = 200, rate: float = 0.15, decay: float = 1e-4) -> Model:
    """Weights that make the labels of ``pages`` most likely, by gradient ascent from zero."""
    trees = forest(pages)
    label = np.concatenate([page.label for page in pages])
    children = np.concatenate(trees.levels[1:]) if len(trees.levels) > 1 else np.zeros(0, dtype=np.int64)
    place = (trees.tie * 4 + label[trees.parent] * 2 + label)[children]
    wanted = np.bincount(place, minlength=12).reshape(3, 2, 2)
    shape = FEATURES + 12
    theta, mean, square = np.zeros(shape), np.zeros(shape), np.zeros(shape)
    for step in range(1, steps + 1):
        belief, pairs = marginals(trees, Model(theta[:FEATURES], theta[FEATURES:].reshape(3, 2, 2)))
        miss = label - np.exp(belief[:, 1])
        expected = np.zeros((3, 2, 2))
        np.add.at(expected, trees.tie[children], np.exp(pairs[children]))
        gradient = np.r_[np.bincount(trees.feature, miss[trees.feature_node], minlength=FEATURES), (wanted - expected).ravel()] / len(pages) - decay * theta
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Model(theta[:FEATURES], theta[FEATURES:].reshape(3, 2, 2))


def fit(labelled: DataFrame, most_pages: int = 2000) -> Model:
    """Fit the model to labelled pages: ``html`` in which ``data-main="1"`` marks the element
    with the main text and ``data-main="0"`` other text inside it.

    ``most_pages`` bounds the pages brought to the driver; when there are more, those
    with the smallest hashes are taken. Null pages are left out.
    """
    sample = labelled.where("html is not null").select("html").orderBy(F.xxhash64("html"), "html").limit(most_pages)
    pages = [parse(row.html) for row in sample.collect()]
    if not pages:
        raise ValueError("no labelled page to learn from")
    return fit_pages(pages)


def extract(pages: list[Page], model: Model) -> list[str]:
    """The texts of the elements that are main text with a probability of one half or more."""
    trees = forest(pages)
    main = marginals(trees, model)[0][:, 1] >= np.log(0.5)
    joined = []
    for page, start in zip(pages, trees.first.tolist(), strict=True):
        chosen = main[start : start + len(page.parent)].tolist()
        joined.append(SPACE.sub(" ", "".join(text if chosen[block] else " " for block, text in page.texts)).strip())
    return joined


def main_text(html: Column, model: Model) -> Column:
    """The main text of a page: character references decoded, white space runs as one space, blocks joined by one.

    Null and empty pages, and pages without main text, give the empty text. Pages
    are read whole; a task holds about a megabyte of them at a time.
    """

    def extracted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = []
            for slice_ in text_slices(batch):
                texts += extract([parse(text.decode()) for text in slice_], model)
            yield pa.array(texts, pa.string())

    return F.arrow_udf(extracted, "string")(html)
