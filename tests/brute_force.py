"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence

import numpy as np

Link = tuple[str, str, float]


def least_of_component(edges: Iterable[tuple]) -> dict:
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def page_ranks(edges: Sequence[Link], steps: int) -> dict[str, float]:
    nodes = {node for edge in edges for node in edge[:2]}
    dangling_nodes = nodes - {source for source, _, _ in edges}
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(steps):
        dangling_mass = sum(ranks[node] for node in dangling_nodes)
        next_ranks = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for source, target, weight in edges:
            next_ranks[target] += 0.85 * ranks[source] * weight
        ranks = next_ranks
    return ranks


def absorption_probabilities(edges: Sequence[Link], absorbing_state: str) -> Counter:
    probabilities = Counter({absorbing_state: 1})
    for _ in range(5000):
        next_probabilities = Counter({absorbing_state: 1})
        for source, target, weight in edges:
            if source != absorbing_state:
                next_probabilities[source] += weight * probabilities[target]
        probabilities = next_probabilities
    return +probabilities


def area_under_roc(rows: Sequence[dict], label_col: str, score_col: str) -> float:
    """Return the probability that a positive row outscores a negative one; ties count as half."""
    positive_scores = np.array([row[score_col] for row in rows if row[label_col]])
    negative_scores = np.array([row[score_col] for row in rows if not row[label_col]])
    return (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2
