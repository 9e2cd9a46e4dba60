"""Main content extraction from web pages, using a conditional random field over the DOM tree.

Each node has a binary label: content or not. A unary potential scores the node's own features, and
a pairwise potential links it to its parent, so that a one-word paragraph tends to share its
article's label and a long notice its sidebar's. One upward and one downward sum-product pass give
each node's exact marginal probability of being content.

Training maximises the likelihood of labelled pages under a Gaussian prior. Each page is used twice,
once without the hints from semantic tags and class names, so the model also handles pages made of
generic ``div`` elements.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.batches import add_computed_columns
from fleetledger.llm.documents import sanitize_text
from fleetledger.llm.dom import (
    ARTICLE,
    FURNITURE,
    HEADINGS,
    LIKELY_MAIN,
    MAIN,
    NO_HINT,
    Node,
    parse_page,
)
from fleetledger.llm.examples import SampleSize, sample_per_label, limit_bytes_per_label

BLOCK_SEPARATOR = "\n\n"
DEFAULT_SAMPLE = SampleSize(rows=500, text_bytes=1 << 24)

_CHUNK_BYTES = 1 << 20
_STEPS, _STEP_SIZE = 120, 0.3
# Strength of the L2 regularisation towards the prior weights, per training page.
_PRIOR_STRENGTH = 0.02
_PARAGRAPH_TAGS = frozenset("blockquote p pre".split())
_WRAPPER_TAGS = frozenset("article div form section".split())


class NodeFeatures(NamedTuple):
    """A node's feature vector. The defaults are the prior weights, in log-odds of being content."""

    is_element: float = -1.0
    is_text: float = -1.5
    in_furniture: float = -8.0
    in_marked_main: float = 3.0
    beside_marked_main: float = -4.0
    in_densest: float = 2.0
    link_share: float = -4.0
    furniture_share: float = -12.0
    log_length: float = 0.1
    ends_sentence: float = 0.3
    is_paragraph: float = 0.7
    is_heading: float = 0.5
    is_title: float = 1.0
    has_copyright: float = -1.0


# Prior edge log-potentials, indexed by parent state and then child state.
_PRIOR_COUPLING = ((1.5, 0.0), (0.0, 1.5))


class Forest(NamedTuple):
    """A batch of page trees: node features, parent indices, and non-root node indices by depth."""

    features: np.ndarray
    parents: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, pages: Sequence[list[Node]]) -> "Forest":
        features, parents, depths = [], [], []
        for nodes in pages:
            root = len(parents)
            features += extract_node_features(nodes)
            for node in nodes:
                parents.append(root + node.parent if node.parent >= 0 else -1)
                depths.append(depths[root + node.parent] + 1 if node.parent >= 0 else 0)
        by_depth = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )
        return cls(np.array(features, np.float64), np.array(parents), by_depth[1:])


@dataclass(frozen=True)
class ContentModel:
    """A tree-structured CRF with node feature weights and parent-child log-potentials."""

    weights: np.ndarray = field(default_factory=lambda: np.array(NodeFeatures()))
    coupling: np.ndarray = field(default_factory=lambda: np.array(_PRIOR_COUPLING))

    @classmethod
    def train(
        cls,
        pages: DataFrame,
        main_text_col: str | None = None,
        sample: SampleSize = DEFAULT_SAMPLE,
    ) -> "ContentModel":
        """Fit the model in a single task on distinct pages, within the limits of ``sample``.

        ``main_text_col`` names a column with each page's target text, its blocks separated by blank
        lines. If omitted, labels are derived from pages with an ``article`` or ``main`` element:
        everything inside it is content, except boilerplate and blocks that are mostly links.
        Unlabelled pages are skipped, and if no pages remain the prior model is returned.
        """
        target_text = (
            F.lit(None) if main_text_col is None else sanitize_text(main_text_col)
        )
        has_semantic_tag = F.col("html").rlike(r"(?i)<(article|main)[\s>]")
        labelled = pages.where(
            has_semantic_tag
            if main_text_col is None
            else F.col(main_text_col).isNotNull()
        )
        labelled = labelled.select(
            F.lit(0), sanitize_text("html"), target_text.cast("string")
        )
        examples = sample_per_label(
            labelled.toDF("label", "html", "wanted"), "html", sample.rows, 1
        )

        def fit_group(table: pa.Table) -> pa.Table:
            table = table.sort_by("html")
            model = cls.fit(table["html"].to_pylist(), table["wanted"].to_pylist())
            return pa.table(
                {"weights": [model.weights], "coupling": [model.coupling.ravel()]}
            )

        grouped = limit_bytes_per_label(examples, "html", sample.text_bytes).groupBy(
            "label"
        )
        schema = "weights array<double>, coupling array<double>"
        fitted = grouped.applyInArrow(fit_group, schema).collect()
        return (
            cls(np.array(fitted[0][0]), np.reshape(fitted[0][1], (2, 2)))
            if fitted
            else cls()
        )

    @classmethod
    def fit(
        cls, pages: Sequence[str], main_texts: Sequence[str | None]
    ) -> "ContentModel":
        """Fit in-memory pages by gradient ascent (AdaGrad) on the conditional log-likelihood."""
        trees, labels = [], []
        for html, main_text in zip(pages, main_texts):
            nodes = parse_page(html)
            trees += [
                nodes,
                [replace(node, hint=NO_HINT, furniture_chars=0) for node in nodes],
            ]
            labels += 2 * _labels(nodes, main_text)
        forest = Forest.of(trees)
        states = np.array(labels, np.int64)
        children = np.flatnonzero(forest.parents >= 0)
        observed_edges = np.bincount(
            2 * states[forest.parents[children]] + states[children], minlength=4
        )
        prior = np.append(NodeFeatures(), _PRIOR_COUPLING)
        parameters = prior.copy()
        squared_grad_sum = np.full(len(prior), 1e-4)
        model = cls(parameters[:-4], parameters[-4:].reshape(2, 2))
        for _ in range(_STEPS):
            marginals, expected_edges = model.infer(forest)
            likelihood_grad = np.append(
                (states - marginals) @ forest.features,
                observed_edges - expected_edges.ravel(),
            )
            gradient = likelihood_grad / len(trees) - _PRIOR_STRENGTH * (
                parameters - prior
            )
            squared_grad_sum += gradient**2
            parameters += _STEP_SIZE * gradient / np.sqrt(squared_grad_sum)
        return model

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add a ``text`` column with the blocks of ``html`` whose content probability exceeds 0.5.

        Character references are decoded, whitespace and line breaks within a block collapse to one
        space, and blocks are joined in document order with a blank line. A page that is null or has
        no content yields an empty string.
        """

        def extract_batch(html_batch: pa.Array) -> list[list[str]]:
            return [self.main_texts(html_batch.to_pylist())]

        return add_computed_columns(
            pages, sanitize_text("html"), "text string", extract_batch, _CHUNK_BYTES
        )

    def main_texts(self, pages: Sequence[str]) -> list[str]:
        """Return the main text of each in-memory page, as described in :meth:`extract`."""
        trees = [parse_page(html) for html in pages]
        is_content = iter((self.infer(Forest.of(trees))[0] > 0.5).tolist())
        return [
            BLOCK_SEPARATOR.join(
                node.text for node in nodes if next(is_content) and node.text
            )
            for nodes in trees
        ]

    def infer(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's content probability and the expected edge count for each state pair.

        With binary states, each message is a single log-odds value. Message passing is vectorised
        over one depth level of all trees at a time.
        """

        def compute_message(
            log_odds: np.ndarray, log_potentials: np.ndarray
        ) -> np.ndarray:
            log_negative, log_positive = (
                np.logaddexp(row[0], row[1] + log_odds) for row in log_potentials
            )
            return log_positive - log_negative

        log_odds = forest.features @ self.weights
        upward_messages = []
        for nodes in reversed(forest.levels):
            upward_messages.append(compute_message(log_odds[nodes], self.coupling))
            np.add.at(log_odds, forest.parents[nodes], upward_messages[-1])
        expected_edges = np.zeros(4)
        for nodes in forest.levels:
            parent_logit = log_odds[forest.parents[nodes]] - upward_messages.pop()
            child_logit = log_odds[nodes]
            joint = np.stack(
                [
                    0 * parent_logit,
                    child_logit,
                    parent_logit,
                    parent_logit + child_logit,
                ]
            ) + self.coupling.reshape(4, 1)
            joint = np.exp(joint - joint.max(axis=0))
            expected_edges += (joint / joint.sum(axis=0)).sum(axis=1)
            log_odds[nodes] += compute_message(parent_logit, self.coupling.T)
        return (1 + np.tanh(log_odds / 2)) / 2, expected_edges.reshape(2, 2)


def extract_node_features(nodes: list[Node]) -> list[NodeFeatures]:
    """Compute the feature vector for each node of a page."""
    chars = _subtree_sums(nodes, [len(node.text) for node in nodes])
    link_chars = _subtree_sums(
        nodes, [min(node.link_chars, len(node.text)) for node in nodes]
    )
    non_link_chars = [total - linked for total, linked in zip(chars, link_chars)]
    in_boilerplate = _flag_boilerplate(nodes, non_link_chars)
    candidate_chars = [
        count if node.text and not is_boilerplate else 0
        for node, count, is_boilerplate in zip(nodes, non_link_chars, in_boilerplate)
    ]
    in_main = _flag_marked_main_content(
        nodes, _subtree_sums(nodes, candidate_chars), in_boilerplate
    )
    in_densest = _flag_densest_subtree(nodes, candidate_chars)
    has_main = any(in_main)
    return [
        NodeFeatures(
            is_element=not node.text,
            is_text=bool(node.text),
            in_furniture=in_boilerplate[i],
            in_marked_main=in_main[i] and not in_boilerplate[i],
            beside_marked_main=has_main and not in_main[i],
            in_densest=in_densest[i] and not in_boilerplate[i],
            link_share=(link_chars[i] / max(chars[i], 1)) ** 2,
            furniture_share=min(node.furniture_chars / max(chars[i], 1), 1) ** 2,
            log_length=math.log1p(min(len(node.text), 1_000)),
            ends_sentence=node.text.endswith((".", "!", "?", "。")),
            is_paragraph=node.tag in _PARAGRAPH_TAGS,
            is_heading=node.tag in HEADINGS,
            is_title=node.tag == "h1",
            has_copyright="©" in node.text,
        )
        for i, node in enumerate(nodes)
    ]


def _flag_boilerplate(nodes: list[Node], non_link_chars: list[int]) -> list[bool]:
    """Flag boilerplate elements and their descendants.

    A form or layout container that holds an ``h1`` or ``main`` element and most of the non-link
    text is treated as a page wrapper rather than boilerplate.
    """
    title_counts = _subtree_sums(nodes, [node.tag in ("h1", "main") for node in nodes])
    is_boilerplate = [
        node.hint == FURNITURE
        and not (
            node.tag in _WRAPPER_TAGS and title_count and 2 * n > non_link_chars[0]
        )
        for node, title_count, n in zip(nodes, title_counts, non_link_chars)
    ]
    return _propagate_to_descendants(nodes, is_boilerplate)


def _flag_marked_main_content(
    nodes: list[Node], subtree_chars: list[int], in_boilerplate: list[bool]
) -> list[bool]:
    """Flag the subtrees that the markup identifies as main content.

    Among the elements with the strongest hint, select the one with the most text, along with any
    of its siblings that have at least a quarter as much.
    """
    hinted = [i for i, node in enumerate(nodes) if node.hint and not in_boilerplate[i]]
    for hint in (ARTICLE, MAIN, LIKELY_MAIN):
        if candidates := {i for i in hinted if nodes[i].hint == hint}:
            best = max(sorted(candidates), key=subtree_chars.__getitem__)
            siblings = {i for i in candidates if nodes[i].parent == nodes[best].parent}
            is_main = [
                i in siblings and 4 * n >= subtree_chars[best]
                for i, n in enumerate(subtree_chars)
            ]
            return _propagate_to_descendants(nodes, is_main)
    return [False] * len(nodes)


def _flag_densest_subtree(nodes: list[Node], candidate_chars: list[int]) -> list[bool]:
    """Flag the subtree of the element with the most paragraph text.

    An element's own paragraphs count at full weight, and its children's at half weight.
    """
    scores = [0.0] * len(nodes)
    for node, count in zip(nodes, candidate_chars):
        if count:
            is_wrapped = node.tag in _PARAGRAPH_TAGS or node.tag in HEADINGS
            container = nodes[node.parent].parent if is_wrapped else node.parent
            scores[container] += count
            if container:
                scores[nodes[container].parent] += count / 2
    densest = max(range(len(nodes)), key=scores.__getitem__)
    return _propagate_to_descendants(
        nodes, [i == densest and any(candidate_chars) for i in range(len(nodes))]
    )


def _labels(nodes: list[Node], main_text: str | None) -> list[bool]:
    """Label a node as content if most of its text is content.

    Outer wrappers, where a single child element already holds all the content, are excluded.
    """
    if main_text is None:
        is_target = [
            features.in_marked_main and features.link_share < 0.5
            for features in extract_node_features(nodes)
        ]
    else:
        target_blocks = {
            " ".join(block.split()) for block in main_text.split(BLOCK_SEPARATOR)
        }
        is_target = [node.text in target_blocks for node in nodes]
    chars = _subtree_sums(nodes, [len(node.text) for node in nodes])
    content_chars = _subtree_sums(
        nodes, [len(node.text) * flag for node, flag in zip(nodes, is_target)]
    )
    wrappers = {
        node.parent
        for node, n in zip(nodes, content_chars)
        if n == content_chars[0] and not node.text
    }
    return [
        2 * content_chars[i] > chars[i] and i not in wrappers for i in range(len(nodes))
    ]


def _subtree_sums(nodes: list[Node], values: Sequence[int]) -> list[int]:
    sums = list(values)
    for i in range(len(nodes) - 1, 0, -1):
        sums[nodes[i].parent] += sums[i]
    return sums


def _propagate_to_descendants(nodes: list[Node], flags: Sequence[bool]) -> list[bool]:
    inherited = list(flags)
    for i in range(1, len(nodes)):
        inherited[i] = inherited[i] or inherited[nodes[i].parent]
    return inherited
