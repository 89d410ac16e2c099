"""Propose the word list additions and removals that most improve agreement with moderators.

An edit's *gain* is the net increase in the number of reviews that agree with the screen's
verdict.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.functions.constants import constant_frame, string_array_literal
from namesieve.functions.text import lookup_forms, is_letters_only, is_symbols_only
from namesieve.learning.holdout import report_quality, count_review_votes
from namesieve.operators.lexicon import terms_of
from namesieve.operators.screen import Screen
from namesieve.session import materialize

# Minimum gain required for an edit, since a single review may be mislabeled.
MIN_GAIN = 2
# Shorter terms would match initials and titles, which are rarely reviewed and so appear harmless.
MIN_ADDED_LENGTH = 4


def propose_edits(
    reviews: DataFrame, screen: Screen, cutoff: datetime, max_edits: int, output: str
) -> DataFrame:
    """Return up to ``max_edits`` rows of ``term`` and ``edit_kind``, scored with the actual screen.

    Removals are selected first, so additions can fix the false negatives they introduce. Holdout
    disagreement counts before and after are logged and written to ``output/quality.json``.
    """
    spark = reviews.sparkSession
    votes = materialize(
        _with_matching_terms(count_review_votes(reviews, cutoff), screen)
    )
    training = votes.where(f"yes + no > 0 AND NOT {is_symbols_only('norm')}")

    removal_gains = training.where("size(terms) = 1").selectExpr(
        "terms[0] AS term", "no - yes gain"
    )
    removals = _select_top_terms(removal_gains, max_edits)
    is_unmatched = f"size(array_except(terms, {string_array_literal(removals)})) = 0"
    additions = _select_top_terms(
        _addition_gains(
            training.where(is_unmatched).select("norm", "yes", "no"), screen
        ),
        max_edits - len(removals),
    )

    additions_screen = Screen(terms_of(spark, additions), screen.disguises)
    errors_before, errors_after = (
        additions_screen.values(votes.where("held_yes + held_no > 0"))
        .selectExpr(
            f"coalesce(sum(if(size(terms) > 0 OR {is_symbols_only('norm')}, held_no, held_yes)), 0)",
            f"coalesce(sum(if({is_unmatched} AND reason IS NULL, held_yes, held_no)), 0)",
        )
        .first()
    )
    report_quality(
        spark,
        output,
        disagreements_before=errors_before,
        disagreements_after=errors_after,
    )

    edit_kinds = dict.fromkeys(removals, "remove") | dict.fromkeys(additions, "add")
    edits = ({"term": term, "edit_kind": kind} for term, kind in edit_kinds.items())
    return constant_frame(spark, edits, "term string, edit_kind string")


def _with_matching_terms(votes: DataFrame, screen: Screen) -> DataFrame:
    """Add ``terms``, a possibly empty array of the terms that match each ``norm``."""
    matches = screen.term_hits(votes).select(*votes.columns, "term")
    with_unmatched = matches.unionByName(votes, allowMissingColumns=True)
    return with_unmatched.groupBy(*votes.columns).agg(
        F.collect_set("term").alias("terms")
    )


def _addition_gains(unmatched: DataFrame, screen: Screen) -> DataFrame:
    """Compute the gain of each candidate term on each unmatched name.

    Candidates are words from names that a majority of reviews marked offensive. When several match
    the same name, a positive gain is split between them, but a loss applies to each in full.
    """
    words = unmatched.where("yes > no").selectExpr(
        f"explode({lookup_forms('norm')}) AS term"
    )
    words = words.where(
        f"{is_letters_only('term')} AND length(term) >= {MIN_ADDED_LENGTH}"
    )
    candidates = materialize(words.subtract(screen.terms))
    return _with_matching_terms(
        unmatched, Screen(candidates, screen.disguises)
    ).selectExpr(
        "explode(terms) AS term", "(yes - no) / if(yes > no, size(terms), 1) AS gain"
    )


def _select_top_terms(gains: DataFrame, limit: int) -> list[str]:
    totals = gains.groupBy("term").agg(
        F.expr("sum(CAST(gain AS decimal(28, 6))) AS gain")
    )
    top_rows = (
        totals.where(f"gain >= {MIN_GAIN}").orderBy(F.desc("gain"), "term").take(limit)
    )
    return [row.term for row in top_rows]
