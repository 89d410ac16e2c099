"""Queries that expand, edit and validate word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesieve.jobs.dictionary_store import DictionaryStore
from namesieve.operators import rules, variants
from namesieve.operators.edits import edit_outcomes
from namesieve.operators.faults import find_line_faults
from namesieve.operators.lexicon import distinct_terms
from namesieve.plans import shared_sql as sql
from namesieve.plans.inputs import split_into_batches, load_common_terms, load_all_terms
from namesieve.session import new_scratch_path
from namesieve.sources.folders import store
from namesieve.sources.settings_table import VARIANT_KINDS, parse_disguises
from namesieve.sources.tables import read_table
from namesieve.sources.text import write_word_list


def pattern_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the word list's pattern rules, including dropped-vowel spellings, for inspection."""
    rules_df = rules.expand_pattern_rules(load_common_terms(spark, data_dir).distinct())
    return store(rules_df, new_scratch_path(spark, "pattern-rules"))


PATTERN_RULES_SQL = (
    f"WITH {sql.expansion_ctes()} SELECT term, origin, shape, body, pattern FROM rules"
)


def variant_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the word list's obfuscated variants: masks, transpositions, substitutions and leet."""
    variants_df = variants.build_variant_table(
        distinct_terms(load_common_terms(spark, data_dir))
    )
    return store(variants_df, new_scratch_path(spark, "variant-table"))


VARIANT_TABLE_SQL = (
    f"WITH {sql.expansion_ctes()} SELECT term, origin, variant FROM variants"
)


def custom_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the word list's variants from user-defined masks, substitutions and leet mappings."""
    settings = parse_disguises(
        read_table(spark, data_dir, "screen_settings"), VARIANT_KINDS
    )
    return variants.build_variant_table(
        distinct_terms(load_common_terms(spark, data_dir)), settings
    )


CUSTOM_VARIANTS_SQL = f"""
WITH {sql.expansion_ctes(settings=sql.CUSTOM_SETTINGS)} SELECT term, origin, variant FROM variants"""


def variant_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the variant and leet lookup dictionaries for the union of all word lists."""
    dictionary_df = variants.dictionary(distinct_terms(load_all_terms(spark, data_dir)))
    return store(dictionary_df, new_scratch_path(spark, "variant-dictionary"))


VARIANT_DICTIONARY_SQL = f"""
WITH {sql.expansion_ctes(sql.ALL_TERM_LINES)}
SELECT if(origin = 'leet', 'leet', 'variant') AS dictionary, variant,
    count(DISTINCT term) AS n_terms, min(term) AS first_term
FROM variants GROUP BY ALL"""


def edited_word_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the edit log, write the updated list as text, and return each term's status."""
    edits = read_table(spark, data_dir, "word_list_edits")
    outcomes = edit_outcomes(load_common_terms(spark, data_dir), edits)
    write_word_list(
        outcomes.where("status != 'removed'"), new_scratch_path(spark, "word-list")
    )
    return outcomes


EDITED_WORD_LIST_SQL = f"""
WITH {sql.EDITED_LIST},
outcomes AS (
    SELECT *, term IN (SELECT term FROM listings WHERE edit_id IS NULL) AS was_listed
    FROM last_listings)
SELECT term, CASE WHEN NOT was_listed THEN 'added' WHEN listed THEN 'kept' ELSE 'removed' END
    AS status, edit_id AS last_edit_id
FROM outcomes WHERE was_listed OR listed"""


def dictionary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the word list's dictionaries, then incrementally merge each batch of edits."""
    dictionary_store = DictionaryStore(spark, new_scratch_path(spark, "dictionaries"))
    dictionary_store.start_from(distinct_terms(load_common_terms(spark, data_dir)))
    for edits in split_into_batches(
        read_table(spark, data_dir, "word_list_edits"), "edit_id"
    ):
        dictionary_store.merge(edits)
    return dictionary_store.read()


DICTIONARY_MERGE_SQL = f"""
WITH {sql.EDITED_LIST}, {sql.expansion_ctes("edited_list")}
SELECT if(origin = 'leet', 'leet', 'variant') AS dictionary, variant, count(DISTINCT term) n_terms
FROM variants GROUP BY ALL"""


def lexicon_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine submitted lines that are malformed or will not match as intended."""
    faults = find_line_faults(read_table(spark, data_dir, "source_terms"))
    return store(faults, new_scratch_path(spark, "quarantined-terms")).drop("line")


LEXICON_FAULTS_SQL = rf"""
WITH {sql.expansion_ctes("source_terms")},
submitted AS (
    SELECT *, term_id > min(term_id) OVER (PARTITION BY source_code, term) AS is_repeat
    FROM {sql.terms_sql("source_terms")} JOIN stems USING (term)),
faults AS (
    SELECT term_id, source_code, unnest([
        if(regexp_matches(line, '[^[:space:]]'), NULL, 'blank'),
        if(regexp_matches(line, '[\r\n]'), 'line_break', NULL)]) AS fault
    FROM source_terms
    UNION SELECT term_id, source_code, unnest([
        if(regexp_matches(term, '^[[:space:]]|[[:space:]]$'), 'padded', NULL),
        if(is_repeat, 'repeated', NULL),
        if(term IN (SELECT term FROM checked_rules WHERE NOT valid), 'invalid_pattern', NULL),
        if(term IN (SELECT term FROM bodies WHERE body = ''), 'empty_body', NULL),
        if(kind = 'literal' AND regexp_matches(term, '^[[:punct:]]|[[:punct:]]$'),
           'edge_punctuation', NULL),
        if(kind = 'literal' AND contains(term, '.*'), 'inner_wildcard', NULL),
        if(contains(term, ','), 'comma', NULL)])
    FROM submitted)
SELECT * FROM faults WHERE fault IS NOT NULL"""
