"""Brute-force reference implementations of the library's distributed algorithms."""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import combinations


def clean_name(name: str) -> str:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), name)
    return " ".join(word for word in re.split("[ _|-]", lowercased) if word)


def similar_pairs(
    texts: Iterable[str], threshold: float
) -> list[tuple[str, str, float]]:
    trigrams = {
        text: set(zip(text, text[1:], text[2:])) for text in texts if len(text) >= 3
    }
    scored_pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(sorted(trigrams), 2)
    )
    return [pair for pair in scored_pairs if pair[2] >= threshold]


def components(edges: Iterable[Iterable]) -> list[set]:
    """Find connected components by merging overlapping groups of nodes."""
    groups: list[set] = []
    for nodes in map(set, edges):
        overlapping = [group for group in groups if group & nodes]
        groups = [group for group in groups if not group & nodes] + [
            nodes.union(*overlapping)
        ]
    return groups
