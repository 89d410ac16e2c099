"""The four detectors as standalone filters on long-format values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from namesieve.functions.constants import identifier
from namesieve.functions.text import is_symbols_only
from namesieve.operators.screen import Screen, evaluate_once, norm_exprs
from namesieve.settings import LEET, NAME_COLUMNS, PATTERN, REASONS, VARIANT

# Short detector names used in column names.
DETECTOR_NAMES = dict(
    zip(REASONS, ("symbols", "pattern", "variant", "leet"), strict=True)
)


def match_symbols(values: DataFrame) -> DataFrame:
    """Return values that contain only symbols. This detector needs no word list."""
    return values.where(is_symbols_only("norm"))


def match_patterns(values: DataFrame, screen: Screen) -> DataFrame:
    """Return values matching a rule, with the matched form (``found_in``) and minimum ``pattern``."""
    return _match(values, screen, PATTERN, found_in="found_in", pattern="pattern")


def match_variants(values: DataFrame, screen: Screen) -> DataFrame:
    """Return values containing a masked, swapped or substituted spelling, with ``n_variants``."""
    return _match(values, screen, VARIANT, n_variants="n_variants")


def match_leet(values: DataFrame, screen: Screen) -> DataFrame:
    """Return values containing a leet spelling, with the leftmost matching ``token``."""
    return _match(values, screen, LEET, token="leet_token")


def all_detectors(
    df: DataFrame, screen: Screen, columns: Sequence[str] = NAME_COLUMNS
) -> DataFrame:
    """Add one flag per detector, true if it matches any of ``columns``.

    The flags are ``by_symbols``, ``by_pattern``, ``by_variant`` and ``by_leet``.
    """
    inspected, findings = screen.inspect(df, norm_exprs(columns))
    flag_exprs = {
        f"by_{name}": " OR ".join(finding.holds(reason) for finding in findings)
        for reason, name in DETECTOR_NAMES.items()
    }
    return evaluate_once(inspected, flag_exprs).selectExpr(
        *map(identifier, df.columns), *flag_exprs
    )


def _match(values: DataFrame, screen: Screen, reason: str, **details: str) -> DataFrame:
    inspected, (finding,) = screen.inspect(values, ["norm"])
    detail_exprs = [
        f"{getattr(finding, attribute)} AS {alias}"
        for alias, attribute in details.items()
    ]
    return inspected.where(finding.holds(reason)).selectExpr(
        *map(identifier, values.columns), *detail_exprs
    )
