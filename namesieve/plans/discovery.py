"""Queries that search for potential false negatives of the screen."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from namesieve.functions.text import lookup_forms
from namesieve.operators import discovery
from namesieve.operators.discovery import MIN_WORD_LENGTH
from namesieve.operators.fields import distinct_tokens, field_values, norm_counts
from namesieve.operators.lexicon import distinct_terms, plain_terms
from namesieve.operators.prefilter import Prefilter, confirm_members
from namesieve.operators.variants import build_dictionary_entries
from namesieve.plans import shared_sql as sql
from namesieve.plans.inputs import (
    load_feed,
    load_common_terms,
    load_all_terms,
    build_standard_screen,
)
from namesieve.session import new_scratch_path
from namesieve.sources.folders import store_scratch

_PASSING_TOKENS_SQL = """
passing_tokens AS (
    SELECT entry_id, field_pos, unnest(tokens) AS token
    FROM names JOIN forms USING (norm) ANTI JOIN reasons USING (norm))"""

_LONG_WORDS_SQL = """
long_plain_terms AS (SELECT term FROM stems WHERE kind = 'plain' AND length(term) >= 5),
long_tokens AS (
    FROM (SELECT DISTINCT unnest(tokens) AS token FROM forms) WHERE length(token) >= 5)"""


def _one_edit_apart_sql(col_a: str, col_b: str) -> str:
    """Build a SQL predicate that checks for an edit distance of exactly one.

    The prefix/suffix check is safe because a single edit to a string of at least five characters
    preserves either its first two or its last two characters.
    """
    return f"""if(abs(length({col_a}) - length({col_b})) <= 1
                  AND (left({col_a}, 2) = left({col_b}, 2) OR right({col_a}, 2) = right({col_b}, 2)),
                  {sql.edit_distance_sql(col_a, col_b)} = 1, false)"""


def near_miss_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tokens in unflagged names that are one edit away from a listed term."""
    screen = build_standard_screen(spark, data_dir)
    entries = (
        load_feed(spark, data_dir)
        .select("entry_id", "first_name", "last_name")
        .distinct()
    )
    tokens = discovery.count_unflagged_tokens(
        norm_counts(field_values(entries)), screen, repeats=False
    )
    near_misses = discovery.find_single_edit_matches(
        tokens, plain_terms(screen.terms, MIN_WORD_LENGTH)
    )
    return near_misses.selectExpr("token", "term", "n AS n_names")


NEAR_MISS_TOKENS_SQL = f"""
WITH {sql.SCREENED_FEED}, {_PASSING_TOKENS_SQL}, {_LONG_WORDS_SQL},
counted AS (
    SELECT token, count(DISTINCT (entry_id, field_pos)) AS n_names FROM passing_tokens GROUP BY ALL)
SELECT token, term, n_names
FROM counted JOIN long_plain_terms ON {_one_edit_apart_sql("token", "term")}"""


def spelling_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tokens within six edits of a listed term, where every step is a token in the feed."""
    screen = build_standard_screen(spark, data_dir)
    tokens = distinct_tokens(field_values(load_feed(spark, data_dir)), MIN_WORD_LENGTH)
    chains = discovery.spelling_chains(
        tokens, plain_terms(screen.terms, MIN_WORD_LENGTH), 6
    )
    screened = screen.values(chains.selectExpr("*", "token AS norm"))
    return screened.selectExpr(
        "token", "n_steps", "term", "reason IS NOT NULL AS caught"
    )


SPELLING_CHAINS_SQL = f"""
WITH {sql.SCREENED_FEED}, {_LONG_WORDS_SQL},
reached AS (
    WITH RECURSIVE walk(place, n_steps, term) AS (
        SELECT term, 0, term FROM long_plain_terms
        UNION SELECT token, n_steps + 1, min(term)
              FROM walk JOIN long_tokens ON {_one_edit_apart_sql("place", "token")}
              WHERE n_steps < 6 GROUP BY ALL)
    FROM walk),
flagged AS (WITH {sql.matching_ctes("(SELECT place AS norm FROM reached)")} SELECT norm FROM reasons)
SELECT token, n_steps, term, token IN (FROM flagged) AS caught
FROM reached JOIN long_tokens ON token = place
QUALIFY row_number() OVER (PARTITION BY token ORDER BY n_steps, term) = 1"""


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tokens that account for at least 0.1% of token occurrences in unflagged names.

    Approximate counts would suffice, but names repeat so often that exact counts are just as cheap.
    """
    counts = norm_counts(field_values(load_feed(spark, data_dir)))
    tokens = discovery.count_unflagged_tokens(
        counts, build_standard_screen(spark, data_dir), repeats=True
    )
    frequent_tokens = discovery.frequent_tokens(tokens, share=Fraction(1, 1000))
    return frequent_tokens.withColumnRenamed("n", "approx_count")


APPROX_FREQUENT_TOKENS_SQL = f"""
WITH {sql.SCREENED_FEED}, {_PASSING_TOKENS_SQL}
SELECT token, count(*) AS approx_count, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM passing_tokens GROUP BY token QUALIFY approx_count * 1000 >= n_total"""


def approx_similar_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name tokens with a bigram Jaccard similarity of at least 0.7 to any listed term."""
    tokens = distinct_tokens(field_values(load_feed(spark, data_dir)), MIN_WORD_LENGTH)
    terms = plain_terms(load_all_terms(spark, data_dir), MIN_WORD_LENGTH)
    return discovery.similar_spellings(tokens, terms, threshold=Fraction(7, 10))


APPROX_SIMILAR_SPELLINGS_SQL = f"""
WITH {sql.expansion_ctes(sql.ALL_TERM_LINES)}, {sql.screening_ctes("name_records", "entry_id")},
{_LONG_WORDS_SQL},
pairs AS (
    SELECT text, is_term, unnest(items) AS pair, len(items) AS size
    FROM (SELECT *, list_distinct([text[i:i + 1] FOR i IN range(1, length(text))]) AS items
          FROM (SELECT token AS text, false AS is_term FROM long_tokens
                UNION ALL SELECT term, true FROM long_plain_terms)))
SELECT a.text AS token, b.text AS term, count(*) / (a.size + b.size - count(*)) AS similarity
FROM pairs a JOIN pairs b USING (pair) WHERE NOT a.is_term AND b.is_term AND a.text <> b.text
GROUP BY a.text, b.text, a.size, b.size HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))"""


def mined_substitutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine letter-to-symbol substitutions from the feed to extend the substitution map."""
    names = field_values(load_feed(spark, data_dir), keep=["entry_id"])
    terms = plain_terms(load_common_terms(spark, data_dir), MIN_WORD_LENGTH)
    return discovery.mined_substitutions(names, terms)


MINED_SUBSTITUTIONS_SQL = f"""
WITH {sql.SCREENED_FEED},
odd_tokens AS (
    SELECT *, regexp_extract(token, '[^a-z]') AS symbol
    FROM (SELECT entry_id, field_pos, unnest(tokens) AS token FROM names JOIN forms USING (norm))
    WHERE symbol <> ''),
letters AS (
    SELECT DISTINCT term, unnest(string_split(term, '')) AS letter FROM terms
    WHERE regexp_full_match(term, '[a-z]{{5,}}'))
SELECT letter, symbol, count(DISTINCT term) AS n_terms,
    count(DISTINCT (entry_id, field_pos)) AS n_names,
    letter || symbol IN (SELECT letter || symbol FROM substitutions) AS known
FROM odd_tokens JOIN letters ON length(term) = length(token)
    AND replace(term, letter, symbol) = token
GROUP BY letter, symbol"""


def variant_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compact prefilter of all variants and return the feed strings that pass it."""
    entries = build_dictionary_entries(distinct_terms(load_all_terms(spark, data_dir)))
    variants = store_scratch(entries.selectExpr("variant AS candidate"), "variants")
    prefilter = Prefilter.build(
        variants, "candidate", new_scratch_path(spark, "prefilter")
    )
    norms = field_values(load_feed(spark, data_dir)).select("norm").distinct()
    forms = norms.selectExpr(f"explode({lookup_forms('norm')}) AS candidate").distinct()
    candidates = prefilter.candidates(forms.where("candidate != ''"), "candidate")
    return confirm_members(candidates, variants, "candidate").toDF(
        "candidate", "is_variant"
    )
