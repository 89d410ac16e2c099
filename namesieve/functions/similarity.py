"""Blocking keys for string similarity joins that avoid a cross join."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import combinations

from namesieve.functions.text import positions, character_ngrams

# Placeholder for the edit position in a key. Tokens and terms never contain a line feed.
_GAP = r"'\n'"

_SIGNATURE_SIZE = 4
# Larger overlaps would produce too many combinations, so they use single-item signatures.
_MAX_COMBINED_OVERLAP = 14


def edit_keys(text: str) -> str:
    """Build join keys that distinct strings share if and only if their Levenshtein distance is 1.

    Each key is the string with a placeholder substituted or inserted at one position.
    """

    def build_keys(last_pos: str, width: int) -> str:
        return f"transform({positions(1, last_pos)}, _at -> overlay({text}, {_GAP}, _at, {width}))"

    return f"concat({build_keys(f'length({text})', 1)}, {build_keys(f'length({text}) + 1', 0)})"


def character_bigrams(text: str) -> str:
    """Return the distinct character bigrams of a string."""
    return f"array_distinct({character_ngrams(text, 2)})"


def signature_indices(size: int, threshold: Fraction) -> list[tuple[int, ...]]:
    """Return the index combinations that form a sorted set's signatures for an exact Jaccard join.

    Uses prefix filtering: if two sorted sets share ``o`` items, their first ``k`` shared items lie
    within the first ``size - o + k`` of each, so those prefixes share a ``k``-item combination.
    """
    indices = set()
    for overlap in range(math.ceil(threshold * size), size + 1):
        k = min(overlap, _SIGNATURE_SIZE) if overlap <= _MAX_COMBINED_OVERLAP else 1
        indices.update(combinations(range(size - overlap + k), k))
    return sorted(indices)


def largest_combined_size(threshold: Fraction) -> int:
    """Return the set size above which all signatures are single items from the set's prefix."""
    return math.floor(_MAX_COMBINED_OVERLAP / threshold)
