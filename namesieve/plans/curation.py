"""Queries for maintaining large word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesieve.operators import curation
from namesieve.operators.lexicon import distinct_terms
from namesieve.plans import shared_sql as sql
from namesieve.plans.inputs import load_all_terms, source_terms


def expansion_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rules and variants generated per source, and how many of them can never match."""
    return curation.expansion_sizes(
        distinct_terms(source_terms(spark, data_dir)), "source_code"
    )


EXPANSION_SIZES_SQL = f"""
WITH {sql.expansion_ctes("source_terms")},
entries AS (
    SELECT term, origin, pattern AS entry, false AS unreachable FROM rules
    UNION ALL SELECT term, origin, variant, regexp_matches(variant, '[[:space:]]') FROM variants)
SELECT source_code, origin, count(DISTINCT term) AS n_terms, count(DISTINCT entry) AS n_entries,
    count(DISTINCT entry) FILTER (unreachable) AS n_unreachable
FROM {sql.terms_sql("source_terms")} JOIN entries USING (term) GROUP BY ALL"""


def variant_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of terms that share a variant, which makes hit attribution ambiguous."""
    return curation.variant_collisions(distinct_terms(load_all_terms(spark, data_dir)))


VARIANT_COLLISIONS_SQL = f"""
WITH {sql.expansion_ctes(sql.ALL_TERM_LINES)},
spelled AS (SELECT DISTINCT term, variant FROM variants WHERE origin <> 'leet')
SELECT a.term AS term_a, b.term AS term_b, count(*) AS n_shared, min(variant) AS first_shared
FROM spelled a JOIN spelled b USING (variant) WHERE a.term < b.term GROUP BY ALL"""


def term_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group terms into connected components by shared variants, so they can be curated together."""
    return curation.term_families(distinct_terms(load_all_terms(spark, data_dir)))


TERM_FAMILIES_SQL = f"""
WITH RECURSIVE pairs AS MATERIALIZED ({VARIANT_COLLISIONS_SQL}),
links AS (SELECT unnest([term_a, term_b]) AS term, unnest([term_b, term_a]) AS other FROM pairs),
reached(term, origin) AS (
    SELECT term, term FROM {sql.terms_sql(sql.ALL_TERM_LINES)}
    UNION SELECT other, origin FROM reached JOIN links USING (term) WHERE origin < other),
families AS (SELECT term, min(origin) AS family FROM reached GROUP BY term)
SELECT *, count(*) OVER (PARTITION BY family) AS family_size FROM families"""


def overlapping_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pruning candidates: terms whose spelling is already matched by other terms."""
    return curation.overlapping_terms(distinct_terms(load_all_terms(spark, data_dir)))


OVERLAPPING_TERMS_SQL = f"""
WITH {sql.expansion_ctes(sql.ALL_TERM_LINES)}, {sql.matching_ctes("(SELECT stem AS norm FROM stems)")}
SELECT stems.term, count(DISTINCT hits.term) AS n_covering, min(hits.term) AS first_covering
FROM stems JOIN hits ON norm = stem AND hits.term <> stems.term GROUP BY ALL"""
