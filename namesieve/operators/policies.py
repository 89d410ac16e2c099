"""Screening policies that depend on a row's source, its timestamp, or a moderator override."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.operators.edits import listing_periods
from namesieve.operators.fields import field_values
from namesieve.operators.joins import Lookup, with_join_hint
from namesieve.operators.lexicon import distinct_terms
from namesieve.operators.matching.expansion import Expansion
from namesieve.operators.matching.findings import Findings
from namesieve.operators.matching.joined import JoinMatcher
from namesieve.operators.screen import Screen, norm_exprs, with_verdicts
from namesieve.session import materialize, ensure_parallelism
from namesieve.settings import (
    LEET,
    NAME_COLUMNS,
    PATTERN,
    STANDARD_DISGUISES,
    VARIANT,
    Disguises,
)

# Reason code for a name that no detector flags but a moderator has labelled offensive.
REVIEW_REASON = "REVIEW"


def screen_with_owner_lists(
    df: DataFrame,
    shared_screen: Screen,
    owner_terms: DataFrame,
    owner_col: str = "source_code",
    columns: Sequence[str] = NAME_COLUMNS,
) -> DataFrame:
    """Screen each row against the shared list plus the ``owner_terms`` for its ``owner_col``.

    The owner is part of the join key, so a single join handles any number of owner lists.
    """
    terms = materialize(distinct_terms(owner_terms.select(owner_col, "term")))
    matcher = JoinMatcher(
        Expansion.of_terms(terms, shared_screen.disguises), scope=[owner_col]
    )
    inspected_df, owner_findings = matcher.inspect(
        df, norm_exprs(columns), prefix="_own"
    )
    inspected_df, shared_findings = shared_screen.inspect(
        inspected_df, norm_exprs(columns)
    )
    reasons = [
        owner.either(shared).reason()
        for owner, shared in zip(owner_findings, shared_findings, strict=True)
    ]
    return with_verdicts(inspected_df, df, columns, reasons)


def screen_as_of(
    df: DataFrame,
    terms: DataFrame,
    edit_log: DataFrame,
    time_col: str = "received_at",
    columns: Sequence[str] = NAME_COLUMNS,
    disguises: Disguises = STANDARD_DISGUISES,
) -> DataFrame:
    """Screen each row against the version of the word list in effect at its ``time_col``.

    Each distinct value is matched once against every term that was ever listed. Each row's
    timestamp is then checked against the validity periods of its matches.
    """
    periods = materialize(listing_periods(terms, edit_log))
    screen = Screen(periods, disguises)
    norms = screen.suspects(field_values(df, columns).select("norm")).distinct()
    match_periods = (
        screen.term_hits(ensure_parallelism(materialize(norms)))
        .join(with_join_hint(periods), "term")
        .groupBy("norm")
        .agg(F.expr("collect_set(struct(reason, since, until)) AS periods"))
    )
    inspected_df, may_match = screen.rough_test(df, norm_exprs(columns))
    join_keys = {f"_hits_{i}": [norm] for i, norm in enumerate(norm_exprs(columns))}
    inspected_df = Lookup(match_periods, ["norm"]).attach_each(
        inspected_df, join_keys, may_match
    )

    is_active = f"(_p.since <= {time_col}) IS NOT FALSE AND ({time_col} < _p.until) IS NOT FALSE"
    reasons = []
    for hits_col, (norm,) in join_keys.items():
        conditions = {
            reason: f"exists({hits_col}.periods, _p -> _p.reason = '{reason}' AND {is_active})"
            for reason in (PATTERN, VARIANT, LEET)
        }
        reasons.append(Findings(norm, conditions).reason())
    return with_verdicts(inspected_df, df, columns, reasons)


def screen_with_overrides(
    df: DataFrame,
    screen: Screen,
    labels: DataFrame,
    columns: Sequence[str] = NAME_COLUMNS,
) -> DataFrame:
    """Screen each row, letting moderator ``labels`` override the verdict for each ``norm``.

    Only labels that disagree with the screen are looked up, since the rest have no effect.
    """
    conflicting_labels = screen.values(labels).where(
        "(offensive = 1) = (reason IS NULL)"
    )
    overrides = Lookup(conflicting_labels.select("norm", "offensive"), ["norm"])
    join_keys = {f"_ruling_{i}": [norm] for i, norm in enumerate(norm_exprs(columns))}
    inspected_df, findings = screen.inspect(
        overrides.attach_each(df, join_keys), norm_exprs(columns)
    )
    reasons = [
        f"CASE {override_col}.offensive WHEN 0 THEN NULL WHEN 1 THEN '{REVIEW_REASON}' ELSE {reason} END"
        for override_col, reason in zip(
            join_keys, (finding.reason() for finding in findings), strict=True
        )
    ]
    return with_verdicts(inspected_df, df, columns, reasons)


def verdict_differences(
    df: DataFrame, old: Screen, new: Screen, columns: Sequence[str] = NAME_COLUMNS
) -> DataFrame:
    """Return rows whose first match differs between two screens, with the change's ``effect``."""

    def apply_screen(input_df: DataFrame, screen: Screen, prefix: str) -> DataFrame:
        renames = {"field_name": f"{prefix}_field", "reason": f"{prefix}_reason"}
        return (
            screen.records(input_df, columns)
            .drop("flag", "norm")
            .withColumnsRenamed(renames)
        )

    effect = """CASE WHEN old_reason IS NULL THEN 'flagged'
                     WHEN new_reason IS NULL THEN 'cleared'
                     ELSE 'changed' END"""
    return (
        apply_screen(apply_screen(df, old, "old"), new, "new")
        .where("NOT (old_field <=> new_field AND old_reason <=> new_reason)")
        .selectExpr("*", f"{effect} AS effect")
    )
