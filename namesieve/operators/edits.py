"""Apply a change log of additions and removals to a word list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.operators.lexicon import split_terms


def term_edits(edit_log: DataFrame) -> DataFrame:
    """Return ``term``, ``edited_at``, ``edit_id`` and ``listed`` for each term added or removed."""
    valid_edits = edit_log.where("edit_kind IN ('add', 'remove')")
    return split_terms(
        valid_edits, keep=["edited_at", "edit_id", "edit_kind = 'add' AS listed"]
    )


def edit_outcomes(terms: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Return ``status`` and ``last_edit_id`` for each term listed before or after the edits.

    The status is ``kept``, ``added`` or ``removed``. The latest edit, by timestamp and then ID,
    takes precedence.
    """
    latest_edit_expr = "max(struct(edited_at, edit_id, listed))"
    outcomes = (
        _listing_events(terms, edit_log)
        .groupBy("term")
        .agg(
            F.expr("bool_or(edit_id IS NULL) AS was_listed"),
            F.expr(f"{latest_edit_expr} AS last"),
        )
    )
    return outcomes.where("was_listed OR last.listed").selectExpr(
        "term",
        "if(was_listed, if(last.listed, 'kept', 'removed'), 'added') AS status",
        "last.edit_id AS last_edit_id",
    )


def apply_term_edits(terms: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Return the listed terms after applying all edits."""
    return edit_outcomes(terms, edit_log).where("status != 'removed'").select("term")


def listing_periods(terms: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Return the validity intervals ``[since, until)`` of each ``term``. Null means unbounded."""
    states = (
        _listing_events(terms, edit_log)
        .groupBy("term", F.col("edited_at").alias("since"))
        .agg(F.expr("max(struct(edit_id, listed)).listed AS listed"))
    )
    until_expr = "lead(since) OVER (PARTITION BY term ORDER BY since NULLS FIRST)"
    return (
        states.selectExpr("*", f"{until_expr} AS until").where("listed").drop("listed")
    )


def _listing_events(terms: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Union the edits with the initial terms, as additions whose null timestamp sorts first."""
    initial_terms = terms.selectExpr("term", "true AS listed")
    return term_edits(edit_log).unionByName(initial_terms, allowMissingColumns=True)
