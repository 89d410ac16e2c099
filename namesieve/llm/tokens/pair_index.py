"""Vectorized byte-pair encoding of many words, using an inverted index of pair positions.

All words are stored in one linked list of symbols. The index maps the rank of each adjacent pair
to its positions. Each step merges the lowest active rank at all of its positions and reindexes
only the pairs on either side of a merge. Stale entries are skipped lazily when their rank is
processed, so they never have to be searched for or deleted.
"""

from __future__ import annotations

import heapq

import numpy as np

from namesieve.llm.arrays import append_to_rows, lengths_to_offsets, is_run_start


class Merges:
    """A model's merge rules as ``(left_id, right_id, merged_id)`` tuples, ordered by rank."""

    def __init__(self, merges: list[tuple[int, int, int]], vocab_size: int):
        self.by_rank, self.n_ranks = merges, len(merges)
        # Two sentinels that never merge: a word separator and a tombstone for merged symbols.
        self.gap, self.gone = vocab_size, vocab_size + 1
        left_ids, right_ids, merged_ids = np.array(merges, np.int64).reshape(-1, 3).T
        # Deduplicate rules by pair, keeping the last occurrence.
        pairs, indices = np.unique(
            (left_ids << 32 | right_ids)[::-1], return_index=True
        )
        self._pairs = np.append(pairs, np.iinfo(np.int64).max)
        self._ranks = np.append(self.n_ranks - 1 - indices, 0)
        self._ranks = self._ranks.astype(np.min_scalar_type(self.n_ranks))

        first_use = np.full(vocab_size, self.n_ranks)
        for input_ids in (left_ids, right_ids):
            np.minimum.at(first_use, input_ids, np.arange(self.n_ranks))
        self.is_used_earlier = (
            first_use[merged_ids] < np.arange(self.n_ranks)
        ).tolist()

    def ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the rank of each symbol pair, or ``n_ranks`` if it has no merge rule."""
        pairs = left_ids.astype(np.int64) << 32 | right_ids
        indices = self._pairs.searchsorted(pairs)
        ranks = self._ranks[indices]
        ranks[self._pairs[indices] != pairs] = self.n_ranks
        return ranks


def merge_words(
    symbols: np.ndarray, offsets: np.ndarray, merges: Merges
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each word's symbols until no rule applies, and return token ids and word offsets."""
    return _PairIndex(symbols, offsets, merges).run()


class _PairIndex:
    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, merges: Merges):
        self._merges = merges
        self._symbols, self._offsets = append_to_rows(symbols, offsets, merges.gap)
        positions = np.arange(len(self._symbols), dtype=np.int32)
        # The list is circular, so the first word is also preceded by a separator.
        self._before = np.roll(positions, 1)
        self._after = np.roll(positions, -1)
        self._occurrences: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._file(positions)

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        while self._active:
            self._apply(heapq.heappop(self._active))
        is_token = self._symbols < self._merges.gap
        return self._symbols[is_token], lengths_to_offsets(is_token)[self._offsets]

    def _apply(self, rank: int) -> None:
        symbols = self._symbols
        next_pos = self._after
        prev_pos = self._before
        left, right, merged = self._merges.by_rank[rank]
        positions = np.concatenate(self._occurrences.pop(rank), dtype=np.intp)
        positions = positions[
            (symbols[positions] == left) & (symbols[next_pos[positions]] == right)
        ]
        if not len(positions):
            return
        if self._merges.is_used_earlier[rank]:
            positions = self._first_in_each_word(np.unique(positions))
        elif left == right:
            positions = self._without_overlaps(np.unique(positions))

        right_positions = next_pos[positions]
        successors = next_pos[right_positions]
        symbols[positions], symbols[right_positions] = merged, self._merges.gone
        next_pos[positions], prev_pos[successors] = successors, positions
        # Adjacent merges index their shared pair twice; merging it twice in one step is harmless.
        self._file(np.concatenate([prev_pos[positions], positions], dtype=np.int32))

    def _file(self, positions: np.ndarray) -> None:
        """Index the pairs starting at ``positions`` by merge rank."""
        ranks = self._merges.ranks(
            self._symbols[positions], self._symbols[self._after[positions]]
        )
        order = ranks.argsort(kind="stable")[
            : np.count_nonzero(ranks < self._merges.n_ranks)
        ]
        if not len(order):
            return
        ranks, positions = ranks[order], positions[order]
        starts = is_run_start(ranks).nonzero()[0]
        ends = [*starts[1:].tolist(), len(ranks)]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts.tolist(), ends, strict=True
        ):
            if (occurrences := self._occurrences.get(rank)) is None:
                occurrences = self._occurrences[rank] = []
                heapq.heappush(self._active, rank)
            occurrences.append(positions[start:end])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop every second pair in a run like ``aaaa``, since overlaps merge left to right."""
        indices = np.arange(len(positions))
        starts_run = np.append(True, self._after[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * starts_run)) % 2 == 0
        ]

    def _first_in_each_word(self, positions: np.ndarray) -> np.ndarray:
        """Return the first position in each word and requeue the rest.

        The rest are deferred because this merge can create a higher-priority pair.
        """
        is_first = is_run_start(self._offsets.searchsorted(positions, side="right"))
        self._file(positions[~is_first])
        return positions[is_first]
