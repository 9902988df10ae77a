"""A skip-chain conditional random field (Sutton and McCallum, 2004).

The score of a labelling is the sum of its feature weights, plus an edge weight for each edge whose
endpoints have the same label. Chain edges share one weight and skip edges another. Together they
form cycles, so both training and inference compute marginals with loopy belief propagation.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from quotemill.llm.pii.graph import FeatureGraph
from quotemill.llm.pii.patterns import PII_KINDS
from quotemill.llm.support.arrays import VectorisedHashTable

LABELS = (None, *PII_KINDS)
NUM_SWEEPS = 8
CLAMP_LOG_POTENTIAL = 50.0
TRAINING_STEPS = 60
LEARNING_RATE = 0.4
WEIGHT_DECAY = 0.03
MIN_FEATURE_COUNT = 3


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=0))
    return weights / weights.sum(axis=0)


def propagate_beliefs(
    unary: np.ndarray,
    edge_sets: list[tuple[np.ndarray, np.ndarray]],
    num_sweeps: int = NUM_SWEEPS,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Run synchronous sum-product message passing for a fixed number of sweeps.

    ``unary`` has one row of log-potentials per label. Each edge set holds two rows of endpoint
    indices and a matrix of pairwise log-potentials. Returns the variable marginals and, for each
    edge set, the expected number of edges with each label pair.
    """
    directed_edges = [
        (endpoints[side], endpoints[1 - side], np.exp(pairwise if side else pairwise.T))
        for endpoints, pairwise in edge_sets
        for side in (0, 1)
    ]
    receivers = np.concatenate([targets for _, targets, _ in directed_edges])
    beliefs, messages = unary, [0.0] * len(directed_edges)

    def compute_cavities() -> list[np.ndarray]:
        """Return each sender's cavity distribution: its belief without the receiver's message."""
        return [
            _softmax(beliefs.take(senders, axis=1) - messages[index ^ 1])
            for index, (senders, _, _) in enumerate(directed_edges)
        ]

    for _ in range(num_sweeps):
        edge_cavities = zip(directed_edges, compute_cavities(), strict=True)
        messages = [
            np.log(potentials @ cavity) for (_, _, potentials), cavity in edge_cavities
        ]
        incoming = [
            np.bincount(receivers, row, unary.shape[1]) for row in np.hstack(messages)
        ]
        beliefs = unary + np.array(incoming, unary.dtype)

    cavities, pair_counts = compute_cavities(), []
    for (_, pairwise), left, right in zip(
        edge_sets, cavities[::2], cavities[1::2], strict=True
    ):
        potentials = np.exp(pairwise)
        pair_counts.append(
            potentials * (left / (left * (potentials @ right)).sum(axis=0) @ right.T)
        )
    return _softmax(beliefs), pair_counts


def _build_edge_sets(
    graph: FeatureGraph, *weights: float
) -> list[tuple[np.ndarray, np.ndarray]]:
    identity = np.eye(len(LABELS), dtype=np.float32)
    return [
        (edges, w * identity)
        for edges, w in zip((graph.chain, graph.skip), weights, strict=True)
    ]


@dataclass(frozen=True)
class SkipChainModel:
    """CRF parameters: feature hashes, a column of label weights for each, and two edge weights."""

    features: np.ndarray
    weights: np.ndarray
    chain_weight: float
    skip_weight: float

    @cached_property
    def _column_of(self) -> VectorisedHashTable:
        return VectorisedHashTable(self.features, np.arange(len(self.features)), 0)

    def marginals(self, graph: FeatureGraph, observed: np.ndarray) -> np.ndarray:
        """Return one row of probabilities per label, clamping the nonzero ``observed`` labels."""
        unary = sum(
            self.weights.take(self._column_of(row), axis=1) for row in graph.features
        )
        clamped = np.flatnonzero(observed)
        unary[observed[clamped], clamped] += CLAMP_LOG_POTENTIAL
        return propagate_beliefs(
            unary, _build_edge_sets(graph, self.chain_weight, self.skip_weight)
        )[0]


def fit_skip_chain(graph: FeatureGraph, labels: np.ndarray) -> SkipChainModel:
    """Maximise the likelihood of ``labels`` (indices into ``LABELS``) using Adam with weight decay.

    Column 0 is reserved for rare and unknown features, and its weights stay at 0.
    """
    unique_features, counts = np.unique(graph.features, return_counts=True)
    features = np.union1d(
        unique_features[counts >= MIN_FEATURE_COUNT], np.zeros(1, np.uint64)
    )
    column_lookup = VectorisedHashTable(features, np.arange(len(features)), 0)
    columns = np.array([*map(column_lookup, graph.features)])
    one_hot = np.eye(len(LABELS), dtype=np.float32)[:, labels]
    n_agreeing = [
        np.sum(labels[edges[0]] == labels[edges[1]])
        for edges in (graph.chain, graph.skip)
    ]

    params, moment1, moment2 = np.zeros(
        (3, len(LABELS) * len(features) + 2), np.float32
    )
    weights = params[:-2].reshape(len(LABELS), -1)
    for step in range(TRAINING_STEPS):
        unary = weights[:, columns].sum(axis=1)
        marginals, pair_counts = propagate_beliefs(
            unary, _build_edge_sets(graph, *params[-2:])
        )
        residuals = np.tile(one_hot - marginals, len(columns)) * (columns.ravel() > 0)
        feature_grads = [
            np.bincount(columns.ravel(), row, len(features)) for row in residuals
        ]
        grad = (
            np.append(feature_grads, n_agreeing - np.einsum("ijj->i", pair_counts))
            - WEIGHT_DECAY * params
        )
        moment1 = 0.7 * moment1 + 0.3 * grad
        moment2 = 0.8 * moment2 + 0.2 * grad**2
        step_size = LEARNING_RATE * min(1, 3 * (1 - step / TRAINING_STEPS))
        params += step_size * moment1 / (np.sqrt(moment2) + 0.1)
    return SkipChainModel(features, weights, *params[-2:].tolist())
