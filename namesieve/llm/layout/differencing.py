"""Bin packing into fixed-capacity windows, using Karmarkar-Karp multiway differencing (1982)."""

from __future__ import annotations

import heapq
from bisect import insort
from operator import attrgetter
from typing import NamedTuple


class Span(NamedTuple):
    """A range of ``length`` tokens in a document, beginning at offset ``start``."""

    length: int
    document: int
    start: int


class Window(NamedTuple):
    load: int
    spans: tuple[Span, ...]


_LOAD = attrgetter("load")


def balance_spans(spans: list[Span], n_windows: int) -> list[Window]:
    """Balance spans across windows and return the non-empty windows in ascending order of load.

    Each span starts as its own partial partition. The two partitions with the largest load spread
    are repeatedly merged, pairing high loads with low loads, until one partition remains.
    """
    partitions = [
        (-s.length, tiebreaker, [Window(s.length, (s,))])
        for tiebreaker, s in enumerate(spans)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, tiebreaker, first = heapq.heappop(partitions)
        merged = _merge(first, partitions[0][2], n_windows)
        min_load = merged[0].load if len(merged) == n_windows else 0
        heapq.heapreplace(partitions, (min_load - merged[-1].load, tiebreaker, merged))
    return partitions[0][2] if partitions else []


def fill_windows(spans: list[Span], capacity: int, max_padding: float) -> list[Window]:
    """Pack spans into windows, increasing the window count until none exceeds ``capacity``.

    Spans are split only if the padding fraction would exceed ``max_padding``, and only until
    that limit is met or the window count reaches its minimum.
    """
    n_tokens = sum(span.length for span in spans)
    min_windows = -(-n_tokens // capacity)
    max_windows = max(min_windows, int(n_tokens / (1 - max_padding) / capacity))
    return (
        _redistribute_excess_windows(
            _search_window_count(spans, capacity, min_windows), capacity, max_windows
        )
        if spans
        else []
    )


def _search_window_count(
    spans: list[Span], capacity: int, min_windows: int
) -> list[Window]:
    """Return windows that fit, choosing their count by exponential and then binary search."""
    lower_bound, step = min_windows - 1, 1
    while (best_windows := balance_spans(spans, lower_bound + step))[
        -1
    ].load > capacity:
        lower_bound, step = lower_bound + step, 2 * step
    while step := step // 2:
        if (windows := balance_spans(spans, lower_bound + step))[-1].load > capacity:
            lower_bound += step
        else:
            best_windows = windows
    return best_windows


def _merge(first: list[Window], second: list[Window], n_windows: int) -> list[Window]:
    """Merge two partitions by pairing their windows in opposite order of load.

    Both are sorted and omit empty windows, so only the least loaded pair with a non-empty window.
    """
    larger, smaller = (first, second) if len(first) >= len(second) else (second, first)
    n_pairs = max(0, len(larger) + len(smaller) - n_windows)
    pairs = zip(larger[:n_pairs], reversed(smaller[:n_pairs]), strict=True)
    del larger[:n_pairs]
    for left, right in pairs:
        insort(
            larger, Window(left.load + right.load, left.spans + right.spans), key=_LOAD
        )
    for window in smaller[n_pairs:]:
        insort(larger, window, key=_LOAD)
    return larger


def _redistribute_excess_windows(
    windows: list[Window], capacity: int, max_windows: int
) -> list[Window]:
    """Keep the ``max_windows`` fullest windows and fill them, emptiest first, from the rest."""
    excess_spans = [span for window in windows[:-max_windows] for span in window.spans]
    filled = []
    for load, spans in windows[-max_windows:]:
        while excess_spans and load < capacity:
            length, document, start = excess_spans.pop()
            n_moved = min(length, capacity - load)
            load = load + n_moved
            spans = (*spans, Span(n_moved, document, start))
            if n_moved < length:
                excess_spans.append(Span(length - n_moved, document, start + n_moved))
        filled.append(Window(load, spans))
    return filled
