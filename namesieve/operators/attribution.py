"""Attribute hits to the terms, disguises and context words that produced them.

These functions build on ``Screen.term_hits``, which reports all hits regardless of precedence. They
take ``values`` in long format, as returned by :func:`~namesieve.operators.fields.field_values`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.functions.constants import constant_frame, string_array_literal
from namesieve.functions.regexes import escape
from namesieve.functions.text import strip_separators
from namesieve.operators.fields import norm_counts
from namesieve.operators.screen import Screen


def explain_matches(values: DataFrame, screen: Screen) -> DataFrame:
    """Return every hit for each distinct norm, with the norm's row count as ``n_names``."""
    return screen.term_hits(norm_counts(screen.suspects(values.select("norm"))))


def context_word_hits(values: DataFrame, screen: Screen) -> DataFrame:
    """Count the names (``n_names``) in which a context rule matches after each ``context_word``."""
    context_words = screen.disguises.context_words
    contained_words_expr = f"filter({string_array_literal(context_words)}, _word -> contains(norm, _word) OR contains(squeezed, _word))"
    candidates = (
        explain_matches(values, screen)
        .where("shape = 'context'")
        .selectExpr("*", f"{strip_separators('norm')} AS squeezed")
        .selectExpr("*", f"explode({contained_words_expr}) AS context_word")
    )
    searched, match_conditions = screen.engines.search(
        candidates, ["norm", "squeezed"], escape("context_word"), needle="context_word"
    )
    matched = (
        searched.where(" OR ".join(match_conditions))
        .select("context_word", "norm", "n_names")
        .distinct()
    )
    zero_counts = constant_frame(
        values.sparkSession,
        ({"context_word": word, "n_names": 0} for word in context_words),
        "context_word string, n_names bigint",
    )
    counts = matched.drop("norm").union(zero_counts)
    return counts.groupBy("context_word").agg(F.sum("n_names").alias("n_names"))


def term_hit_counts(values: DataFrame, screen: Screen) -> DataFrame:
    """Return hit counts for every term.

    ``n_names`` counts matched names, ``n_keys`` their distinct record keys, and ``n_sole`` the
    names that no other term matches. ``values`` must have ``entry_id`` and ``record_key`` columns.
    Duplicate entries count once.
    """
    matched_values = (
        screen.term_hits(values)
        .groupBy("entry_id", "field_pos", "record_key")
        .agg(F.collect_set("term").alias("terms"))
        .selectExpr("explode(terms) AS term", "record_key", "size(terms) AS n_terms")
    )
    return (
        matched_values.unionByName(screen.terms, allowMissingColumns=True)
        .groupBy("term")
        .agg(
            F.count("n_terms").alias("n_names"),
            F.count_distinct("record_key").alias("n_keys"),
            F.expr("count_if(n_terms = 1) AS n_sole"),
        )
    )


def disguise_usage(values: DataFrame, screen: Screen, by: str) -> DataFrame:
    """Aggregate hits into ``n_names``, ``n_spellings`` and ``n_terms`` per ``by`` and ``origin``.

    ``values`` must have an ``entry_id`` column. Duplicate entries count once.
    """
    return (
        screen.term_hits(values)
        .groupBy(by, "origin")
        .agg(
            F.count_distinct("entry_id", "field_pos").alias("n_names"),
            F.count_distinct("norm").alias("n_spellings"),
            F.count_distinct("term").alias("n_terms"),
        )
    )
