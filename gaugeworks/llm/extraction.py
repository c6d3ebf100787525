"""Main-text extraction with a conditional random field (CRF) over a page's DOM tree.

Each node has one of three states: *frame* (page layout), *content* or *clutter* (boilerplate). Features give each node
a unary potential per state, and a pairwise potential, selected by the node's role, links it to its parent. Sum-product
belief propagation up and down the tree gives each text node its exact marginal probability of being content.

Training requires only the main text of some pages. The states of the enclosing elements are latent.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions import quoted
from gaugeworks.llm import dom
from gaugeworks.llm.arrays import log_sum_exp
from gaugeworks.llm.columns import build_struct_column, text_of, with_struct_fields
from gaugeworks.llm.fitting import SparseRows, bounded_sample, minimise
from gaugeworks.llm.page_features import NOTICE_PHRASES, ROLES, PageOutline
from gaugeworks.workspace import stage

FRAME, CONTENT, CLUTTER = STATES = range(3)

# Training starts from these priors and retains them for features absent from the training pages.
# Transitions are a child's state probabilities, indexed by its role and its parent's state; weights are log-potentials.
_MIN_PROBABILITY = 1e-5
_PRIOR_TRANSITIONS = np.log(
    [
        [
            [0.7, 0.05, 0.25],
            [_MIN_PROBABILITY, 0.98, 0.02],
            [_MIN_PROBABILITY, _MIN_PROBABILITY, 1],
        ],
        [
            [_MIN_PROBABILITY, _MIN_PROBABILITY, 1],
            [_MIN_PROBABILITY, _MIN_PROBABILITY, 1],
            [_MIN_PROBABILITY, _MIN_PROBABILITY, 1],
        ],
        [
            [_MIN_PROBABILITY, 1, _MIN_PROBABILITY],
            [_MIN_PROBABILITY, 1, _MIN_PROBABILITY],
            [_MIN_PROBABILITY, 1, _MIN_PROBABILITY],
        ],
    ]
)
_PRIOR_WEIGHTS = {
    "cued text": (0, -2, 0),
    "marked text": (0, 2, 0),
    "beside text": (0, -1, 0),
    "around text length 4": (0, 1, 0),
    "around text length 5": (0, 2, 0),
    **{f"notice {phrase}": (0, -6, 0) for phrase in NOTICE_PHRASES},
    **{f"{zone} text": (0, 1, 0) for zone in ("core", "flat")},
    **{f"{zone} text with many links": (0, -1, 0) for zone in ("core", "flat")},
    **{f"{zone} block with many links": (0, 0, 6) for zone in ("core", "flat")},
}

_UNLABELLED = -1
_LOG_ZERO = -1e4


@dataclass(frozen=True)
class ExtractionModel:
    """CRF parameters: one row of ``weights`` per feature, and parent-child log-potentials per role."""

    features: Mapping[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def extract(self, pages: Sequence[str]) -> dict[str, list]:
        """Compute the output columns of ``extract_main_text`` for a batch of pages."""
        trees = list(map(dom.parse, pages))
        outlines = list(map(PageOutline, trees))
        forest = Forest(
            [[node.parent for node in nodes] for nodes in trees],
            [outline.roles() for outline in outlines],
        )
        feature_matrix = _encode_features(
            chain.from_iterable(outline.features() for outline in outlines),
            self.features,
        )
        _, marginals, _ = forest.infer(
            _compute_node_potentials(feature_matrix, self.weights), self.transitions
        )
        texts, confidences = [], []
        for nodes, content_probs in zip(
            trees, np.split(marginals[:, CONTENT], forest.roots[1:])
        ):
            is_text = np.array([node.tag == dom.TEXT_TAG for node in nodes])
            texts.append(
                "\n".join(
                    dom.get_block_texts(
                        compress(nodes, is_text & (content_probs > 0.5))
                    ).values()
                )
            )
            confidences.append(
                np.maximum(content_probs, 1 - content_probs)[is_text].min(initial=1)
            )
        return {"text": texts, "confidence": confidences}


def label_by_markup(
    pages: DataFrame, html_col: str = "html", max_pages: int = 500
) -> DataFrame:
    """Derive training labels from markup, returning ``html`` and ``main_text`` for pages that tag their article.

    At most ``max_pages`` pages, sampled by hash, are inspected.
    """

    def extract_marked_text(markup: str) -> str:
        outline = PageOutline(dom.parse(markup))
        text_nodes = (
            node
            for node, zone in zip(outline.nodes, outline.zones)
            if node.tag == dom.TEXT_TAG and zone == "marked"
        )
        return "\n".join(dom.get_block_texts(text_nodes).values())

    sampled_pages = bounded_sample(
        pages.select(text_of(html_col).alias("html")), max_pages, pages.count()
    )
    fields = build_struct_column(
        lambda batch: {"main_text": list(map(extract_marked_text, batch))},
        "main_text string",
        F.col("html"),
    )
    return stage(with_struct_fields(sampled_pages, fields).filter("main_text != ''"))


def fit_extractor(
    labelled: DataFrame,
    html_col: str = "html",
    text_col: str = "main_text",
    max_pages: int = 500,
    max_nodes: int = 200_000,
    prior_strength: float = 1.0,
) -> ExtractionModel:
    """Fit the CRF on pages labelled with their main text, one block per line. Pages with a null text are ignored.

    The training set is sampled by hash and capped at ``max_pages`` distinct pages and ``max_nodes`` total nodes. Each
    page is augmented with a copy whose semantic tags and names are masked, so the model generalises to pages without
    them. ``prior_strength`` controls regularisation toward the priors, which are used as is if no page is labelled.
    """
    pairs = labelled.filter(F.col(quoted(text_col)).isNotNull())
    pairs = pairs.select(
        text_of(html_col).alias("html"), text_of(text_col).alias("text")
    )
    view_schema = "struct<roles: array<int>, features: array<array<string>>>"
    schema = f"parents array<int>, labels array<int>, views array<{view_schema}>"
    fields = build_struct_column(
        _build_training_examples, schema, F.col("html"), F.col("text")
    )
    examples = with_struct_fields(
        bounded_sample(pairs, max_pages, labelled.count()), fields
    )
    # This unpartitioned window only covers the sampled pages.
    cumulative_nodes = (
        "sum(size(parents) * size(views)) OVER (ORDER BY xxhash64(html, text))"
    )
    examples = examples.filter(f"size(parents) * size(views) <= {max_nodes}")
    examples = examples.selectExpr(
        "parents", "labels", "views", f"{cumulative_nodes} AS nodes"
    ).filter(f"nodes <= {max_nodes}")
    examples = [
        (row.parents, row.labels, *view)
        for row in examples.collect()
        for view in row.views
    ]

    node_features = [
        features for *_, page_features in examples for features in page_features
    ]
    feature_names = sorted({*_PRIOR_WEIGHTS, *chain.from_iterable(node_features)})
    feature_index = {name: i for i, name in enumerate(feature_names)}
    params = np.vstack(
        [
            [_PRIOR_WEIGHTS.get(name, (0, 0, 0)) for name in feature_names],
            *_PRIOR_TRANSITIONS,
        ]
    )
    if examples:
        trees, labels, roles, _ = zip(*examples)
        feature_matrix = _encode_features(node_features, feature_index)
        params = _fit_potentials(
            Forest(trees, roles),
            feature_matrix,
            np.concatenate(labels),
            params,
            prior_strength,
        )
    return ExtractionModel(feature_index, *_unpack_parameters(params))


def extract_main_text(
    pages: DataFrame, model: ExtractionModel, html_col: str = "html"
) -> DataFrame:
    """Add columns extracted from each page's full markup, without a shuffle, replacing any with the same names.

    - ``text``: the blocks with a content probability above 0.5, in document order, one per line, with character
      references decoded and whitespace collapsed;
    - ``confidence``: the probability of the least confident keep-or-drop decision.

    Markup may be malformed and of any length. A null or empty page produces an empty text, duplicate rows get the
    same text, and empty input returns an empty result.
    """
    return with_struct_fields(
        pages,
        build_struct_column(
            model.extract, "text string, confidence double", text_of(html_col)
        ),
    )


class Forest:
    """Multiple page trees flattened into one node list, so that message passing is vectorised per level.

    Each tree is defined by its nodes' parent indices (-1 for the root) and roles. Parents must precede their children.
    """

    def __init__(self, trees: Sequence[Sequence[int]], roles: Sequence[Sequence[int]]):
        parents, depths = [], []
        for tree in trees:
            root = len(parents)
            for parent in tree:
                parents.append(root + parent)
                depths.append(depths[root + parent] + 1 if parent >= 0 else 0)
        self._parents = np.array(parents)
        self._roles = np.concatenate(roles)
        self.roots, *self._levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )

    def infer(
        self, potentials: np.ndarray, transitions: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the log partition function, the node marginals and the expected parent-child transition counts.

        Each root is treated as the child of a ``FRAME`` node.
        """
        inside = potentials.copy()
        upward = np.empty_like(potentials)
        for level in reversed(self._levels):
            upward[level] = log_sum_exp(
                transitions[self._roles[level]] + inside[level, None, :]
            )
            np.add.at(inside, self._parents[level], upward[level])
        upward[self.roots] = log_sum_exp(
            transitions[self._roles[self.roots]] + inside[self.roots, None, :]
        )

        marginals = np.empty_like(potentials)
        transition_counts = np.zeros_like(transitions)
        for level in [self.roots, *self._levels]:
            parent_marginals = (
                np.eye(len(STATES))[[FRAME]]
                if level is self.roots
                else marginals[self._parents[level]]
            )
            # The downward message is the parent's belief with this child's upward message divided out.
            edge_potentials = transitions[self._roles[level]]
            joint = parent_marginals[:, :, None] * np.exp(
                edge_potentials + inside[level, None, :] - upward[level, :, None]
            )
            marginals[level] = joint.sum(axis=1)
            transition_counts += np.tensordot(
                np.eye(len(transitions))[self._roles[level]], joint, (0, 0)
            )
        return upward[self.roots, FRAME].sum(), marginals, transition_counts


def _encode_features(
    node_features: Iterable[Sequence[str]], feature_index: Mapping[str, int]
) -> SparseRows:
    columns_by_row = [
        [feature_index[name] for name in names if name in feature_index]
        for names in node_features
    ]
    return SparseRows.of_indicators(columns_by_row, len(feature_index))


def _unpack_parameters(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split the stacked parameters into feature weights and transitions."""
    weights, transitions = np.split(params, [-len(ROLES) * len(STATES)])
    return weights, transitions.reshape(len(ROLES), len(STATES), len(STATES))


def _compute_node_potentials(
    feature_matrix: SparseRows, weights: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [feature_matrix.times(weights[:, state]) for state in STATES]
    )


def _build_training_examples(
    pages: Sequence[str], texts: Sequence[str]
) -> dict[str, list]:
    """Build each page's tree, full and masked feature views, and labels (1 for main text, 0 for other text).

    Elements are unlabelled, as are main-text blocks that occur more often in the page than in the main text.
    """
    examples = {"parents": [], "labels": [], "views": []}
    for nodes, text in zip(map(dom.parse, pages), texts):
        blocks = dom.get_block_texts(node for node in nodes if node.tag == dom.TEXT_TAG)
        page_counts, target_counts = Counter(blocks.values()), Counter(
            " ".join(line.split()) for line in text.split("\n")
        )
        labels = {
            line: (
                _UNLABELLED
                if 0 < target_counts[line] < count
                else int(line in target_counts)
            )
            for line, count in page_counts.items()
        }
        examples["parents"].append([node.parent for node in nodes])
        examples["labels"].append(
            [
                labels[blocks[node.block]] if node.tag == dom.TEXT_TAG else _UNLABELLED
                for node in nodes
            ]
        )
        examples["views"].append(
            [
                (view.roles(), view.features())
                for view in (PageOutline(nodes), PageOutline(nodes, True))
            ]
        )
    return examples


def _fit_potentials(
    forest: Forest,
    feature_matrix: SparseRows,
    labels: np.ndarray,
    prior: np.ndarray,
    prior_strength: float,
) -> np.ndarray:
    """Maximise the regularised likelihood. The gradient is the difference between free and clamped expectations."""
    label_mask = np.zeros((len(labels), len(STATES)))
    label_mask[labels == 1] = np.where(np.array(STATES) == CONTENT, 0, _LOG_ZERO)
    label_mask[labels == 0, CONTENT] = _LOG_ZERO

    def compute_loss(delta: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = _unpack_parameters(prior + delta.reshape(prior.shape))
        potentials = _compute_node_potentials(feature_matrix, weights)
        free = forest.infer(potentials, transitions)
        clamped = forest.infer(potentials + label_mask, transitions)
        loss, node_grad, transition_grad = (
            left - right for left, right in zip(free, clamped)
        )
        weight_grad = np.column_stack(
            [feature_matrix.transposed_times(node_grad[:, state]) for state in STATES]
        )
        return (
            loss + prior_strength / 2 * delta @ delta,
            np.vstack([weight_grad, *transition_grad]).ravel() + prior_strength * delta,
        )

    return prior + minimise(compute_loss, np.zeros(prior.size), steps=40).reshape(
        prior.shape
    )
