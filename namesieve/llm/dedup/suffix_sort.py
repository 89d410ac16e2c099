"""Sparse suffix array and LCP array construction, using mergesort with hash comparisons.

Prefix sums of a polynomial hash test substring equality in constant time. Binary search then finds
the longest common prefix (LCP) of two suffixes, and the next byte determines their order.
Hashes can collide, so the result is verified against the raw bytes and the sort is retried with
another base on failure. All comparisons in a merge step are vectorised.
"""

from __future__ import annotations

import random
from collections.abc import Iterable
from functools import partial
from math import isqrt
from typing import NamedTuple

import numpy as np

from namesieve.llm.arrays import concat_ranges, offsets_to_row_indices

_PRIME = (1 << 31) - 1


class SuffixArray(NamedTuple):
    """Sorted suffix indices (``order``) and each one's LCP with its predecessor (``common``)."""

    order: np.ndarray
    common: np.ndarray

    def classes(self, length: int) -> np.ndarray:
        """Return class ids, equal for suffixes in a group that share a ``length``-byte prefix."""
        class_ids = np.empty(len(self.order), np.int64)
        class_ids[self.order] = np.cumsum(self.common < length)
        return class_ids


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    group_offsets: np.ndarray,
    bases: Iterable[int] | None = None,
) -> SuffixArray:
    """Sort the suffixes ``data[start:end]`` within each group defined by ``group_offsets``.

    The first suffix of a group has -1 in ``common``. The result never depends on ``bases``.
    """
    for base in bases or iter(partial(random.Random(0).randrange, 256, _PRIME), None):
        suffixes = _HashedSuffixes(data, starts, ends, base)
        order = _mergesort(suffixes, group_offsets)
        if order is not None and (
            verified := _verify_suffix_array(suffixes, order, group_offsets)
        ):
            return verified
    raise ArithmeticError("the suffix hashes collided for every base")


class _HashedSuffixes:
    """Vectorised pairwise suffix comparisons. Both operands are arrays of suffix indices."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int
    ):
        powers = _powers(base, len(data) + 1)
        self._data = data
        self._starts = starts
        self._lengths = ends - starts
        self._scales = powers[starts]
        # Prefix sums may overflow, but their difference across a single suffix does not.
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * powers[:-1], out=self._sums[1:])

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        low = np.zeros(len(left), np.int64)
        high = np.minimum(self._lengths[left], self._lengths[right])
        # Most pairs are duplicates, so probe the full length first.
        pending, probe = np.arange(len(left)), high.copy()
        while len(pending):
            lhs, rhs = left[pending], right[pending]
            equal = self._hash(lhs, probe, rhs) == self._hash(rhs, probe, lhs)
            low[pending[equal]], high[pending[~equal]] = probe[equal], probe[~equal] - 1
            pending = pending[low[pending] < high[pending]]
            probe = (low[pending] + high[pending] + 1) // 2
        return low

    def in_order(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        return self._byte_at(left, lcp) <= self._byte_at(right, lcp)

    def prefixes(self, suffixes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._data[concat_ranges(self._starts[suffixes], lengths)]

    def _hash(
        self, suffixes: np.ndarray, lengths: np.ndarray, others: np.ndarray
    ) -> np.ndarray:
        """Hash each prefix, scaled by the other suffix's starting power to make them comparable."""
        starts = self._starts[suffixes]
        sums = self._sums[starts + lengths] - self._sums[starts]
        return sums % _PRIME * self._scales[others] % _PRIME

    def _byte_at(self, suffixes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        values = np.full(len(suffixes), -1)
        in_bounds = positions < self._lengths[suffixes]
        values[in_bounds] = self._data[(self._starts[suffixes] + positions)[in_bounds]]
        return values


def _mergesort(
    suffixes: _HashedSuffixes, group_offsets: np.ndarray
) -> np.ndarray | None:
    """Run a bottom-up mergesort, ranking each suffix of a right run within its left run.

    Returns ``None`` if a hash collision produces inconsistent ranks.
    """
    order, width = np.arange(group_offsets[-1]), 1
    group_positions = order - group_offsets[offsets_to_row_indices(group_offsets)]
    while (in_right_run := group_positions & width > 0).any():
        right_indices = np.flatnonzero(in_right_run)
        right_start = right_indices - group_positions[right_indices] % width
        low = right_start - width
        high = right_start.copy()
        while len(pending := np.flatnonzero(low < high)):
            middle = (low[pending] + high[pending]) // 2
            pairs = order[middle], order[right_indices[pending]]
            sorts_after = suffixes.in_order(*pairs, suffixes.common_extension(*pairs))
            low[pending[sorts_after]] = middle[sorts_after] + 1
            high[pending[~sorts_after]] = middle[~sorts_after]
        targets = low + right_indices - right_start
        if (np.diff(targets) <= 0).any():
            return None
        merged = np.full(len(order), -1)
        merged[targets] = order[right_indices]
        merged[merged < 0] = order[~in_right_run]
        order, width = merged, 2 * width
    return order


def _verify_suffix_array(
    suffixes: _HashedSuffixes, order: np.ndarray, group_offsets: np.ndarray
) -> SuffixArray | None:
    """Return the suffix array if every adjacent pair's LCP and order match the raw bytes."""
    successors = 1 + np.flatnonzero(np.diff(offsets_to_row_indices(group_offsets)) == 0)
    left = order[successors - 1]
    right = order[successors]
    lcp = np.full(len(order), -1)
    lcp[successors] = lengths = suffixes.common_extension(left, right)
    prefixes_match = np.array_equal(
        suffixes.prefixes(left, lengths), suffixes.prefixes(right, lengths)
    )
    is_valid = prefixes_match and suffixes.in_order(left, right, lengths).all()
    return SuffixArray(order, lcp) if is_valid else None


def _powers(base: int, count: int) -> np.ndarray:
    block_size = isqrt(count) + 1
    low, high = (
        np.array(
            [pow(base, step * exponent, _PRIME) for exponent in range(block_size)],
            np.uint64,
        )
        for step in (1, block_size)
    )
    return (np.outer(high, low) % _PRIME).ravel()[:count]
