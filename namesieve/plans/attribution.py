"""Queries that attribute hits in the feed to terms, obfuscation types and context words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesieve.operators import attribution
from namesieve.operators.cover import greedy_cover
from namesieve.operators.fields import field_values
from namesieve.plans import shared_sql as sql
from namesieve.plans.inputs import load_repartitioned_feed, build_standard_screen


def explain_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every term, rule and variant that matches each name, not only the first hit."""
    hits = attribution.explain_matches(
        _read_name_values(spark, data_dir), build_standard_screen(spark, data_dir)
    )
    return hits.select("norm", "term", "origin", "evidence", "reason", "n_names")


EXPLAIN_MATCHES_SQL = f"""
WITH {sql.SCREENED_FEED}
SELECT norm, term, origin, evidence, reason, count(*) AS n_names
FROM names JOIN hits USING (norm) GROUP BY ALL"""


def context_word_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the names matched using each context word."""
    return attribution.context_word_hits(
        _read_name_values(spark, data_dir), build_standard_screen(spark, data_dir)
    )


CONTEXT_WORD_HITS_SQL = rf"""
WITH {sql.SCREENED_FEED},
tried AS MATERIALIZED (
    SELECT word, norm, squeezed, '\b' || word || '[[:space:]]*' || body || '\b' AS alone
    FROM rule_hits, context_words WHERE shape = 'context'),
caught AS (
    SELECT DISTINCT word, norm FROM tried
    WHERE regexp_matches(norm, alone) OR regexp_matches(squeezed, alone))
SELECT word AS context_word, count(norm) AS n_names
FROM context_words LEFT JOIN (caught JOIN names USING (norm)) USING (word) GROUP BY word"""


def term_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hit counts for each listed term, including terms with no hits."""
    return attribution.term_hit_counts(
        _read_name_values(spark, data_dir), build_standard_screen(spark, data_dir)
    )


TERM_HIT_COUNTS_SQL = f"""
WITH {sql.SCREENED_FEED},
caught AS (
    SELECT *, count(*) OVER (PARTITION BY entry_id, field_pos) AS n_terms
    FROM (SELECT DISTINCT entry_id, field_pos, record_key, term FROM names JOIN hits USING (norm)))
SELECT term, count(entry_id) AS n_names, count(DISTINCT record_key) AS n_keys,
    count(*) FILTER (n_terms = 1) AS n_sole
FROM terms LEFT JOIN caught USING (term) GROUP BY term"""


def disguise_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hit counts by source and obfuscation type."""
    screen = build_standard_screen(spark, data_dir)
    return attribution.disguise_usage(
        _read_name_values(spark, data_dir), screen, by="source_code"
    )


DISGUISE_USAGE_SQL = f"""
WITH {sql.SCREENED_FEED}
SELECT source_code, origin, count(DISTINCT (entry_id, field_pos)) AS n_names,
    count(DISTINCT norm) AS n_spellings, count(DISTINCT term) AS n_terms
FROM names JOIN hits USING (norm) GROUP BY ALL"""


def greedy_term_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to 20 terms to maximize coverage of the full list's matches."""
    hits = build_standard_screen(spark, data_dir).term_hits(
        _read_name_values(spark, data_dir)
    )
    return greedy_cover(hits, max_picks=20)


def _read_name_values(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = load_repartitioned_feed(spark, data_dir)
    return field_values(entries, keep=["entry_id", "record_key", "source_code"])
