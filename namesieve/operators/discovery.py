"""Find spellings similar to listed terms, as candidates for new terms and disguises."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesieve.functions.constants import constant_array, string_array_literal
from namesieve.functions.similarity import (
    edit_keys,
    largest_combined_size,
    character_bigrams,
    signature_indices,
)
from namesieve.functions.text import is_letters_only, tokenize
from namesieve.operators.joins import with_join_hint, with_shuffle_hint
from namesieve.operators.screen import Screen
from namesieve.session import materialize, ensure_parallelism
from namesieve.settings import STANDARD_DISGUISES, Disguises

# Fuzzy matching on shorter words produces too many false positives.
MIN_WORD_LENGTH = 5

_N_BIGRAM_BUCKETS = 4096


def count_unflagged_tokens(
    counts: DataFrame, screen: Screen, repeats: bool
) -> DataFrame:
    """Return each ``token`` in the unflagged values with its frequency ``n``.

    ``counts`` must have ``norm`` and ``n_names`` columns. If ``repeats`` is true, every occurrence
    of a token counts; otherwise it counts once per value.
    """
    tokens_expr = tokenize("norm") if repeats else f"array_distinct({tokenize('norm')})"
    return (
        screen.values(counts)
        .where("reason IS NULL")
        .selectExpr(f"explode({tokens_expr}) AS token", "n_names")
        .groupBy("token")
        .agg(F.sum("n_names").alias("n"))
    )


def frequent_tokens(tokens: DataFrame, share: Fraction) -> DataFrame:
    """Return rows whose ``n`` is at least ``share`` of ``n_total``, the sum of all ``n``."""
    tokens = materialize(tokens)
    (total,) = tokens.selectExpr("coalesce(sum(n), 0)").first()
    return tokens.where(f"n >= {math.ceil(total * share)}").selectExpr(
        "*", f"{total}L AS n_total"
    )


def find_single_edit_matches(tokens: DataFrame, terms: DataFrame) -> DataFrame:
    """Join each row of ``tokens`` to each distinct ``term`` at Levenshtein distance exactly 1."""
    terms = materialize(terms)
    term_keys = terms.selectExpr("term", f"explode({edit_keys('term')}) AS key")
    return (
        ensure_parallelism(materialize(_filter_by_length(tokens, terms, n_edits=1)))
        .selectExpr("*", f"explode({edit_keys('token')}) AS key")
        .join(with_join_hint(term_keys), "key")
        .where("token != term")
        .drop("key")
        .distinct()
    )


def spelling_chains(tokens: DataFrame, terms: DataFrame, max_steps: int) -> DataFrame:
    """Find the distinct tokens reachable from a term by single edits through other tokens.

    Returns ``token``, the shortest path length ``n_steps``, and the minimum ``term`` at that
    distance. The search is breadth-first. Each step emits the frontier's terms by edit key, keeps
    one term per key and joins back to the tokens, so neighbour pairs are never enumerated. Each
    token is also its own join key, which carries earlier results forward.
    """
    tokens = ensure_parallelism(
        materialize(_filter_by_length(tokens, terms, max_steps))
    )
    token_keys = tokens.selectExpr(
        "token", f"explode(array_append({edit_keys('token')}, token)) key"
    )
    visited = terms.selectExpr("term AS token", "struct(0 AS n_steps, term) AS best")
    for step in range(max_steps):
        keys_expr = f"array_append(if(best.n_steps = {step}, {edit_keys('token')}, array()), token)"
        candidate_expr = (
            f"if(key = token, best, struct({step + 1} AS n_steps, best.term AS term))"
        )
        best_by_key = (
            visited.selectExpr("*", f"explode({keys_expr}) AS key")
            .groupBy("key")
            .agg(F.expr(f"min({candidate_expr}) AS best"))
        )
        reached = token_keys.join(best_by_key.hint("shuffle_hash"), "key")
        visited = reached.groupBy("token").agg(F.min("best").alias("best"))
    return visited.select("token", "best.*")


def similar_spellings(
    tokens: DataFrame, terms: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return distinct, non-identical ``token`` and ``term`` pairs with similar bigram sets.

    ``similarity`` is the Jaccard index and is at least ``threshold``. Only strings that share a
    signature are compared. Similar sets always share one, so there are no false negatives.
    Signatures use a string's rarest bigrams, so common syllables don't inflate the candidate set.
    """
    tokens = materialize(tokens)
    terms = materialize(terms)
    bigram_counts = _bigram_counts(terms)
    candidates = (
        _signatures(tokens, "token", threshold, bigram_counts)
        .join(
            with_shuffle_hint(_signatures(terms, "term", threshold, bigram_counts)),
            "signature",
        )
        .where("token != term")
        .select("token", "term")
        .distinct()
    )
    bigram_sets = f"{character_bigrams('token')}, {character_bigrams('term')}"
    return (
        candidates.selectExpr("*", f"size(array_intersect({bigram_sets})) shared")
        .selectExpr("*", f"size(array_union({bigram_sets})) AS in_either")
        .where(f"shared * {threshold.denominator} >= in_either * {threshold.numerator}")
        .selectExpr("token", "term", "shared / in_either AS similarity")
    )


def mined_substitutions(
    values: DataFrame, terms: DataFrame, disguises: Disguises = STANDARD_DISGUISES
) -> DataFrame:
    """Find the ``letter`` to ``symbol`` substitutions that turn a term into a token in ``values``.

    ``terms`` must be distinct, and ``values`` in long format with an ``entry_id``. Returns
    ``n_terms``, ``n_names`` and whether the substitution is already ``known``. The join key is the
    string with the letter or symbol replaced by a space.
    """
    terms = materialize(terms.where(is_letters_only("term")))
    term_keys = terms.selectExpr(
        "term", "explode(array_distinct(split(term, ''))) AS letter"
    ).selectExpr("*", "replace(term, letter, ' ') AS gapped")
    token_keys = (
        values.where(f"NOT {is_letters_only('norm')}")
        .selectExpr("entry_id", "field_pos", f"explode({tokenize('norm')}) AS token")
        .selectExpr("*", "regexp_substr(token, '[^a-z]') AS symbol")
        .selectExpr("*", "replace(token, symbol, ' ') AS gapped")
    )
    known_substitutions = string_array_literal(map("".join, disguises.substitutions))
    return (
        token_keys.join(with_join_hint(term_keys), "gapped")
        .groupBy("letter", "symbol")
        .agg(
            F.count_distinct("term").alias("n_terms"),
            F.count_distinct("entry_id", "field_pos").alias("n_names"),
        )
        .selectExpr(
            "*",
            f"array_contains({known_substitutions}, concat(letter, symbol)) AS known",
        )
    )


def _filter_by_length(tokens: DataFrame, terms: DataFrame, n_edits: int) -> DataFrame:
    """Drop tokens too long to be within ``n_edits`` of a term, as edit keys use quadratic space."""
    (max_term_length,) = terms.selectExpr("coalesce(max(length(term)), 0)").first()
    return tokens.where(f"length(token) <= {max_term_length + n_edits}")


def _bigram_counts(terms: DataFrame) -> Column:
    """Return approximate term counts per bigram, as a constant array indexed by hash bucket."""
    bigrams = terms.selectExpr(f"explode({character_bigrams('term')}) AS pair")
    counts = dict(
        bigrams.groupBy(F.expr(f"pmod(hash(pair), {_N_BIGRAM_BUCKETS})"))
        .count()
        .collect()
    )
    return constant_array(
        (counts.get(bucket, 0) for bucket in range(_N_BIGRAM_BUCKETS)), "bigint"
    )


def _signatures(
    df: DataFrame, column: str, threshold: Fraction, bigram_counts: Column
) -> DataFrame:
    """Return one row per string and hashed signature, skipping those with a bigram in no term."""
    max_size = largest_combined_size(threshold)
    indices_by_size = [
        signature_indices(size, threshold) for size in range(max_size + 1)
    ]
    # Encode each bigram as an integer that sorts by frequency, then by hash.
    count_expr = f"counts[pmod(hash(_pair), {_N_BIGRAM_BUCKETS})]"
    sort_key_expr = f"shiftleft({count_expr}, 32) + pmod(hash(_pair), {1 << 32})"
    bigrams_expr = (
        f"sort_array(transform({character_bigrams(column)}, _pair -> {sort_key_expr}))"
    )

    max_unmatched_expr = (
        f"size(pairs) * {(1 - threshold).numerator} DIV {(1 - threshold).denominator}"
    )
    prefix_indices_expr = (
        f"transform(sequence(0, CAST({max_unmatched_expr} AS int)), _at -> array(_at))"
    )
    indices_expr = (
        f"if(size(pairs) <= {max_size}, places[size(pairs)], {prefix_indices_expr})"
    )
    filtered_indices_expr = (
        f"filter({indices_expr}, _places -> get(pairs, get(_places, 0)) >= {1 << 32})"
    )
    signatures_expr = f"transform({filtered_indices_expr}, _places -> xxhash64(transform(_places, _at -> pairs[_at])))"
    return (
        ensure_parallelism(df)
        .withColumns(
            {
                "counts": bigram_counts,
                "places": constant_array(indices_by_size, "array<array<int>>"),
            }
        )
        .withColumn("pairs", F.expr(bigrams_expr))
        .selectExpr(column, f"{signatures_expr} AS signatures")
        .selectExpr(column, "explode_outer(signatures) AS signature")
    )
