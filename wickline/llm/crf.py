"""A conditional random field on an arbitrary graph, using loopy belief propagation. Labels index the rows of arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from wickline.llm.adam import Adam

# Use a fixed iteration count so that a text's result does not depend on the rest of its batch.
_SWEEPS = 6


class Graph(NamedTuple):
    """Node `i` has feature indices `features[:, i]` with `values[:, i]`; edge `e` connects the nodes `ends[:, e]`."""

    features: np.ndarray
    values: np.ndarray
    ends: np.ndarray
    edge_kinds: np.ndarray


class Potentials(NamedTuple):
    """Log potentials: `node` per label and feature, and `agreement` per edge type for endpoints sharing a label.

    Edge potentials are the same for all labels, so edges alone cannot produce an entity without node evidence.
    """

    node: np.ndarray
    agreement: np.ndarray


def marginals(graph: Graph, potentials: Potentials) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's label probabilities and each edge's probability of matching labels. Exact on a tree."""
    unary = sum(
        potentials.node.take(indices, axis=1) * values
        for indices, values in zip(graph.features, graph.values)
    )
    n_edges = len(graph.edge_kinds)
    senders = graph.ends.ravel()
    receivers = graph.ends[::-1].ravel()
    coupling = np.tile(np.expm1(potentials.agreement)[graph.edge_kinds], 2)

    # Messages `e` and `e + n_edges` pass along the same edge in opposite directions.
    messages, beliefs = np.zeros((len(unary), 2 * n_edges)), unary
    for _ in range(_SWEEPS):
        cavity_probs = _softmax(
            beliefs.take(senders, axis=1) - np.roll(messages, n_edges, axis=1)
        )
        messages = np.log1p(coupling * cavity_probs)
        beliefs = unary + [
            np.bincount(receivers, row, unary.shape[1]) for row in messages
        ]
    match_probs = (cavity_probs[:, :n_edges] * cavity_probs[:, n_edges:]).sum(axis=0)
    return _softmax(beliefs), (1 + coupling[:n_edges]) * match_probs / (
        1 + coupling[:n_edges] * match_probs
    )


def train(
    graph: Graph,
    labels: np.ndarray,
    n_labels: int,
    n_features: int,
    n_edge_kinds: int,
    steps: int = 80,
    l2_penalty: float = 0.2,
) -> Potentials:
    """Maximise the likelihood of `labels` under a Gaussian prior, using belief propagation marginals for the gradient."""
    params = np.zeros(n_labels * n_features + n_edge_kinds)
    potentials = Potentials(
        params[:-n_edge_kinds].reshape(n_labels, n_features), params[-n_edge_kinds:]
    )
    observed_agreement = np.equal(*labels[graph.ends])
    optimiser = Adam(params)
    for step in range(steps):
        errors, expected_agreement = marginals(graph, potentials)
        errors[labels, np.arange(len(labels))] -= 1
        node_grads = [
            np.bincount(
                graph.features.ravel(), (graph.values * row).ravel(), n_features
            )
            for row in errors
        ]
        edge_grads = np.bincount(
            graph.edge_kinds, expected_agreement - observed_agreement, n_edge_kinds
        )
        optimiser.step(
            np.concatenate([*node_grads, edge_grads]) + l2_penalty * params,
            rate=0.6 * (1 - step / steps),
        )
    return potentials


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=0))
    return weights / weights.sum(axis=0)
