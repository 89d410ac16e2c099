"""Detector results for a single value."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from namesieve.functions.text import is_symbols_only
from namesieve.settings import ONLY_SYMBOLS, REASONS


@dataclass(frozen=True)
class Findings:
    """Detector results for one normalized value, as SQL expressions evaluated only if selected.

    Attributes:
        norm: the normalized value.
        conditions: the match predicate of each detector that uses the word list, keyed by reason.
        found_in: for a pattern hit, ``norm`` if a rule matches that form, otherwise ``squeezed``.
        pattern: for a pattern hit, the smallest pattern that matches that form.
        n_variants: for a variant hit, the number of distinct variants that the value equals.
        leet_token: for a leet hit, the leftmost leet spelling.
        is_suspect: a cheap prefilter that is true whenever any detector matches.
    """

    norm: str
    conditions: Mapping[str, str]
    found_in: str = "NULL"
    pattern: str = "NULL"
    n_variants: str = "NULL"
    leet_token: str = "NULL"
    is_suspect: str = "true"

    def holds(self, reason: str) -> str:
        """Build a non-null predicate for whether one detector matches, regardless of the others."""
        return (
            f"if({self.is_suspect}, coalesce({self._condition(reason)}, false), false)"
        )

    def reason(self, include_symbols: bool = True) -> str:
        """Build SQL for the first matching reason, or null. The symbols-only check is optional."""
        reasons = [
            reason for reason in REASONS if include_symbols or reason != ONLY_SYMBOLS
        ]
        cases = " ".join(
            f"WHEN {self._condition(reason)} THEN '{reason}'" for reason in reasons
        )
        return f"if({self.is_suspect}, CASE {cases} END, NULL)"

    def either(self, other: Findings) -> Findings:
        """Combine two word lists' conditions with OR. ``self`` should have the cheaper ones."""
        return Findings(
            self.norm,
            {
                r: f"({condition} OR {other.conditions[r]})"
                for r, condition in self.conditions.items()
            },
            is_suspect=f"({' OR '.join([*self.conditions.values(), other.is_suspect])})",
        )

    def _condition(self, reason: str) -> str:
        return (
            is_symbols_only(self.norm)
            if reason == ONLY_SYMBOLS
            else self.conditions[reason]
        )
