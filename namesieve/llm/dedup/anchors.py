"""Select the sparse text positions where suffixes must be sorted to find every repeated window.

The *anchor* of a window is its minimizer (Roberts et al., 2004): the half-length substring with
the smallest hash, taking the leftmost on a tie. It depends only on the window's bytes, so equal
windows have equal anchors at the same offset. Consecutive windows usually share an anchor and
together form a *segment*. There is about one segment per quarter of the window length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np

from namesieve.llm.arrays import mix64, run_offsets

# Number of windows processed at a time, chosen so that their hashes fit in the CPU cache.
_CHUNK_SIZE = 1 << 15
_HASH_BASE = 0x9E3779B97F4A7C15


class Stretches(NamedTuple):
    """Segment positions in order, with each segment's anchor hash and content hash."""

    starts: np.ndarray
    ends: np.ndarray
    anchor_starts: np.ndarray
    anchors: np.ndarray
    digests: np.ndarray

    def take(self, selection: np.ndarray) -> Stretches:
        return Stretches(*(column[selection] for column in self))

    @classmethod
    def join(cls, parts: Iterable[Stretches]) -> Stretches:
        empty = cls(*[np.zeros(0, np.int64)] * len(cls._fields))
        return cls(*map(np.concatenate, zip(empty, *parts, strict=True)))


def find_segments(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Iterator[Stretches]:
    """Yield segments that cover each window exactly once, excluding windows that span two texts."""
    n_windows = offsets[-1] - window + 1
    for chunk_start in range(0, n_windows, _CHUNK_SIZE):
        hashes = _SubstringHashes(
            data[chunk_start : min(chunk_start + _CHUNK_SIZE, n_windows) + window - 1],
            window,
        )
        anchor_bytes = (window + 1) // 2
        min_positions = _sliding_argmin(
            hashes.of_all(anchor_bytes), window - anchor_bytes + 1
        )
        runs = run_offsets(min_positions)
        anchors = min_positions[runs[:-1]].astype(np.int64)

        text_indices = np.searchsorted(offsets, anchors + chunk_start, "right") - 1
        starts = np.maximum(runs[:-1], offsets[text_indices] - chunk_start)
        ends = np.minimum(
            runs[1:] - 1 + window, offsets[text_indices + 1] - chunk_start
        )
        starts, ends, anchors = (
            c[ends - starts >= window] for c in (starts, ends, anchors)
        )
        yield Stretches(
            starts + chunk_start,
            ends + chunk_start,
            anchors + chunk_start,
            hashes.of(anchors, anchors + anchor_bytes),
            hashes.of(starts, ends),
        )


class _SubstringHashes:
    """Polynomial hashes modulo 2^64. Used only to select and route anchors, so collisions are safe."""

    def __init__(self, data: np.ndarray, window: int):
        powers, self._inverses = _power_tables(_CHUNK_SIZE + window)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * powers[: len(data)], out=self._sums[1:])

    def of_all(self, length: int) -> np.ndarray:
        differences = self._sums[length:] - self._sums[:-length]
        return differences * self._inverses[: len(differences)]

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        ).view(np.int64)


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each window of ``width`` values. Indices replace the low 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = values & ~index_mask | np.arange(len(values), dtype=np.uint64)
    covered = 1
    while step := min(covered, width - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima & index_mask


@cache
def _power_tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ``base^(i + 2)`` and ``base^-(i + 1)``, offset so that even the first byte is mixed."""
    powers = np.cumprod(np.full(count + 1, _HASH_BASE, np.uint64))[1:]
    return powers, np.cumprod(np.full(count, pow(_HASH_BASE, -1, 1 << 64), np.uint64))
