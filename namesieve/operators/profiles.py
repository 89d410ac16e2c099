"""Screening for deliberately stylized names, such as those on public profiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from namesieve.functions.text import is_symbols_only
from namesieve.operators.fields import field_values
from namesieve.operators.full_leet import Alphabet, LeetDetector
from namesieve.operators.joins import Lookup
from namesieve.operators.lookalikes import Lookalikes
from namesieve.operators.screen import Screen, evaluate_once, norm_exprs, with_verdicts
from namesieve.session import materialize, ensure_parallelism
from namesieve.settings import LEET, NAME_COLUMNS, ONLY_SYMBOLS, PATTERN, VARIANT


class ProfileScreen:
    """A screen that detects terms obfuscated with homoglyphs, full leetspeak or both.

    Each value has a *plain* form, with its homoglyphs replaced. The symbol detector checks only
    that form, so a name in circled letters isn't flagged as symbols-only. The other three detectors
    match on either form, and leet detection uses ``alphabet`` instead of the standard letter map.

    For a typical word list this is a projection. Otherwise each distinct value is screened once,
    and only the flagged values are joined back.
    """

    def __init__(
        self, screen: Screen, alphabet: Alphabet, lookalikes: Mapping[str, str]
    ):
        self._screen = screen
        self._lookalikes = Lookalikes(lookalikes)
        self._leet = LeetDetector(screen.terms, alphabet)

    def records(
        self, df: DataFrame, columns: Sequence[str] = NAME_COLUMNS
    ) -> DataFrame:
        """Add the same columns as ``Screen.records``, plus the ``plain`` form of the first hit."""
        norms = norm_exprs(columns)
        if self._screen.is_inline and self._leet.is_inline:
            inspected, plain_exprs, reasons = self._inspect(df, norms)
        else:
            join_keys = {f"_hit_{index}": [norm] for index, norm in enumerate(norms)}
            inspected = Lookup(self._flagged(df, columns), ["norm"]).attach_each(
                df, join_keys
            )
            plain_exprs, reasons = (
                [f"{hit}.{field}" for hit in join_keys] for field in ("plain", "reason")
            )
        return with_verdicts(inspected, df, columns, reasons, plain=plain_exprs)

    def _flagged(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        norms = ensure_parallelism(
            materialize(field_values(df, columns).select("norm").distinct())
        )
        inspected, (plain,), (reason,) = self._inspect(norms, ["norm"])
        flagged = evaluate_once(inspected, {"reason": reason}).where(
            "reason IS NOT NULL"
        )
        return flagged.selectExpr("norm", f"{plain} AS plain", "reason")

    def _inspect(
        self, df: DataFrame, norms: Sequence[str]
    ) -> tuple[DataFrame, list[str], list[str]]:
        """Return ``df`` with helper columns, and each norm's plain-form and reason expressions."""
        plain_columns = {f"_plain_{index}": norm for index, norm in enumerate(norms)}
        # Most plain forms equal the normalized value, so avoid screening them twice.
        changed = [
            f"if({plain} = {norm}, NULL, {plain})"
            for plain, norm in plain_columns.items()
        ]
        forms = [*norms, *changed]
        inspected, leet_findings = self._leet.inspect(
            self._lookalikes.with_plain(df, plain_columns), forms
        )
        inspected, findings = self._screen.inspect(inspected, forms)

        def build_reason_expr(index: int, plain: str) -> str:
            both_forms = slice(index, None, len(norms))
            conditions = {ONLY_SYMBOLS: [is_symbols_only(plain)]}
            conditions |= {
                r: [finding.holds(r) for finding in findings[both_forms]]
                for r in (PATTERN, VARIANT)
            }
            conditions[LEET] = [
                finding.holds(LEET) for finding in leet_findings[both_forms]
            ]
            cases = (
                f"WHEN {' OR '.join(exprs)} THEN '{name}'"
                for name, exprs in conditions.items()
            )
            return f"CASE {' '.join(cases)} END"

        return (
            inspected,
            list(plain_columns),
            [build_reason_expr(*pair) for pair in enumerate(plain_columns)],
        )
