"""BPE segmentation in a single left-to-right pass, without applying merges.

A sequence of pieces is the BPE segmentation of its text if and only if every adjacent pair is
*compatible*: encoding their concatenation returns the same two pieces. Of all the pieces that end
a given prefix, exactly one is therefore compatible with the last piece of the preceding text.
Recording that piece for every prefix and backtracking yields the segmentation (van Antwerpen and
Neubeck, "So many tokens, so little time", 2024).
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise
from math import inf

import ahocorasick

# One step in a piece's merge history: (first symbol, last symbol, score of the next merge).
_State = tuple[str, str, float]
_MAX_CACHE_ENTRIES = 1_000_000


class PrefixTable:
    """Segmenter equivalent to merging the highest-scoring pair first, leftmost on ties."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._histories = {
            piece: steps for piece in scores if (steps := self._history(piece))
        }
        # Cached compatibility results for each piece, keyed by the preceding piece.
        self._verdicts = {piece: {} for piece in self._histories if len(piece) > 1}
        self._n_verdicts = 0
        self._automaton = ahocorasick.Automaton()
        for piece, cache in self._verdicts.items():
            self._automaton.add_word(piece, (piece, len(piece), cache))
        self._automaton.make_automaton()

    def segment(self, text: str) -> list[str]:
        """Split a text into pieces. Each out-of-vocabulary character becomes its own piece."""
        # Default to the single character, which must be compatible if no longer piece is.
        last_pieces, resolved_end = list(text), -1
        for end, (piece, length, cache) in (
            self._automaton.iter(text) if self._verdicts else ()
        ):
            if end == resolved_end:
                continue
            compatible = end < length or cache.get(last_pieces[end - length])
            if (
                compatible
                or compatible is None
                and self._judge(last_pieces[end - length], piece)
            ):
                last_pieces[end], resolved_end = piece, end

        pieces, end = [], len(text) - 1
        while end >= 0:
            pieces.append(piece := last_pieces[end])
            end -= len(piece)
        return pieces[::-1]

    def compatible(self, left: str, right: str) -> bool:
        """Replay both merge histories and check that no cross-boundary merge takes priority."""
        left_states = iter(self._histories.get(left) or self._history(left))
        right_states = iter(self._histories.get(right) or self._history(right))
        (_, tail, left_score), (head, _, right_score) = next(left_states), next(
            right_states
        )
        while True:
            boundary_score = self._scores.get(tail + head, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                head, _, right_score = next(right_states)
            elif left_score > -inf:
                _, tail, left_score = next(left_states)
            else:
                return True

    def _judge(self, left: str, right: str) -> bool:
        self._n_verdicts += 1
        if self._n_verdicts % _MAX_CACHE_ENTRIES == 0:
            for cache in self._verdicts.values():
                cache.clear()
        return self._verdicts[right].setdefault(left, self.compatible(left, right))

    def _history(self, piece: str) -> list[_State]:
        """Return the merge steps that build a piece from characters, or ``[]`` if unreachable."""
        symbols, states = list(piece), []
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -inf)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(scores)) == -inf:
                return []
            states.append((symbols[0], symbols[-1], best_score))
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return [*states, (piece, piece, -inf)]
