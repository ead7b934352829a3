"""The main text of web pages, by a graphical model over their trees.

Each block of a page is content or not.  What a block looks like speaks for
one or the other, and so does the label of its parent.  Messages are passed
up the tree and down again (sum-product), which gives every block its exact
probability of being content, all of the page considered.  The weights are
those under which labelled pages are most likely.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventpanel.llm.page_layouts import labelled_pages
from eventpanel.llm.page_trees import FEATURES, Forest, parse_pages

#: Pages are worked on in runs of about this many characters, which bounds the memory of a batch.
RUN_CHARS = 4_000_000
TRAINING_PAGES = 600


@dataclass(frozen=True)
class PageModel:
    """Log-potentials: one weight for each feature, and a parent-by-child table for elements and for leaves."""

    weights: np.ndarray
    pairs: np.ndarray


def _sum(logs: np.ndarray, axis: int) -> np.ndarray:
    """Add the two labels' probabilities, given as logarithms, along ``axis``."""
    a, b = np.moveaxis(logs, axis, 0)
    return np.logaddexp(a, b)


def pass_messages(forest: Forest, model: PageModel) -> tuple[np.ndarray, np.ndarray]:
    """Each node's log-probabilities of its two labels, and those of each parent-child pair of labels."""
    n = len(forest.parent)
    kind = forest.leaf.astype(np.int64)
    upward = np.zeros((n, 2))
    upward[:, 1] = np.bincount(forest.feature_node, model.weights[forest.feature], n)
    sent, joint = np.zeros((n, 2)), np.zeros((n, 2, 2))
    order = np.argsort(forest.depth, kind="stable")
    levels = np.split(order, np.cumsum(np.bincount(forest.depth))[:-1]) if n else []
    for level in reversed(levels[1:]):
        sent[level] = _sum(upward[level][:, None, :] + model.pairs[kind[level]], 2)
        np.add.at(upward, forest.parent[level], sent[level])
    belief = upward.copy()
    for level in levels[1:]:
        others = belief[forest.parent[level]] - sent[level]
        joint[level] = others[:, :, None] + model.pairs[kind[level]] + upward[level][:, None, :]
        belief[level] = _sum(joint[level], 1)
        belief[level] -= _sum(belief[level], 1)[:, None]
    return belief - _sum(belief, 1)[:, None], joint - _sum(_sum(joint, 2), 1)[:, None, None]


def node_labels(forest: Forest, content: np.ndarray) -> np.ndarray:
    """Labels of all nodes from those of the leaves: content from the least element that holds all of it downwards."""
    held = content.astype(np.int64)
    order = np.argsort(-forest.depth, kind="stable")
    inner = order[forest.depth[order] > 0]
    for i in inner.tolist():
        held[forest.parent[i]] += held[i]
    root = np.arange(len(held))
    for i in inner[::-1].tolist():
        root[i] = root[forest.parent[i]]
    whole = held == held[root]
    above = np.zeros(len(held), bool)  # elements with a child that holds the page's whole content
    above[forest.parent[inner[whole[inner] & (held[inner] > 0)]]] = True
    return ((held > 0) & ~above).astype(np.int64)


def train(pages: Sequence[str], steps: int = 150, rate: float = 0.2, penalty: float = 1.0) -> PageModel:
    """Fit a model to pages whose article words begin with ``c``, by gradient steps on their likelihood."""
    forest = parse_pages(pages)
    content = np.zeros(len(forest.parent), bool)
    for _, node, text in forest.leaves:
        content[node] = text.lstrip("© ")[:1] == "c"
    labels = node_labels(forest, content)
    inner, kind = forest.depth > 0, forest.leaf.astype(np.int64)
    cells = kind[inner] * 4 + labels[forest.parent[inner]] * 2 + labels[inner]
    seen_pairs = np.bincount(cells, minlength=8).reshape(2, 2, 2)
    seen = np.bincount(forest.feature, labels[forest.feature_node], len(FEATURES))
    values = np.zeros(len(FEATURES) + 8)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        model = PageModel(values[:-8], values[-8:].reshape(2, 2, 2))
        single, joint = pass_messages(forest, model)
        expected = np.bincount(forest.feature, np.exp(single[forest.feature_node, 1]), len(FEATURES))
        chances = np.exp(joint)
        expected_pairs = np.stack([chances[inner & (kind == k)].sum(0) for k in (0, 1)])
        slope = np.concatenate([seen - expected, (seen_pairs - expected_pairs).ravel()]) - penalty * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values = values + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return PageModel(values[:-8], values[-8:].reshape(2, 2, 2))


@lru_cache(maxsize=1)
def default_model() -> PageModel:
    """The model trained on the library's labelled pages."""
    return train(labelled_pages(TRAINING_PAGES, seed=1))


def main_texts(pages: Sequence[str], model: PageModel) -> list[str]:
    """The content blocks of each page, joined by line ends."""
    forest = parse_pages(pages)
    chances, _ = pass_messages(forest, model)
    found: list[list[str]] = [[] for _ in pages]
    for page, node, text in forest.leaves:
        if chances[node, 1] > chances[node, 0]:
            found[page].append(text)
    return ["\n".join(blocks) for blocks in found]


def extract_main_text(pages: DataFrame, model: PageModel | None = None, html_column: str = "html") -> DataFrame:
    """The main text of every page: the struct ``row`` of the other columns, and ``text``.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line ends in page order.  A null or empty
    page, or one without content, has an empty text.  Repeated rows are kept.
    """
    model = model or default_model()

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, run, size = [], [], 0
            for html in batch.column(1):
                run.append(html.as_py() or "")
                size += len(run[-1])
                if size > RUN_CHARS:
                    texts += main_texts(run, model)
                    run, size = [], 0
            texts += main_texts(run, model)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["row", "text"])

    others = [pages[c] for c in pages.columns if c != html_column]
    rows = pages.select(F.struct(*others).alias("row"), pages[html_column].alias("html"))
    return rows.mapInArrow(extracted, StructType().add("row", rows.schema["row"].dataType).add("text", "string"))
