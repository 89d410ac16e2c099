"""Queries that assign a screening verdict to each row of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesieve.operators import policies
from namesieve.operators.edits import apply_term_edits
from namesieve.operators.free_text import screen_words
from namesieve.operators.full_leet import LEET_ALPHABET, FullLeetScreen
from namesieve.operators.lexicon import terms_of
from namesieve.operators.moderation import get_latest_labels, remove_cleared_variants
from namesieve.operators.rules import expand_pattern_rules
from namesieve.operators.screen import VERDICT_COLUMNS, Screen, StoredScreen
from namesieve.operators.variants import build_variant_table
from namesieve.plans import shared_sql as sql
from namesieve.plans.inputs import (
    ENTRY_VERDICT,
    TEXT_COLUMNS,
    load_feed,
    load_common_terms,
    load_all_terms,
    source_terms,
    load_repartitioned_feed,
    build_standard_screen,
)
from namesieve.session import new_scratch_path
from namesieve.sources.folders import store
from namesieve.sources.settings_table import parse_disguises
from namesieve.sources.tables import read_repartitioned, read_table

# Word list for free-text screening.
INSULTS = (
    "clown disgusting idiot loser moron pathetic scum stupid trash worthless".split()
)

_VERDICTS_SQL = f"SELECT {', '.join(ENTRY_VERDICT)} FROM screened"
_MATCHED_FEED_SQL = f"{sql.long_form_cte('name_records')}, {sql.matching_ctes('names')}"


def screen_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the first and last name of each feed row against the word list."""
    return (
        build_standard_screen(spark, data_dir)
        .records(load_feed(spark, data_dir))
        .select(*ENTRY_VERDICT)
    )


SCREEN_RECORDS_SQL = f"WITH {sql.SCREENED_FEED} {_VERDICTS_SQL}"


def screen_large_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the feed against the union of all word lists, which grows with the data."""
    screen = Screen(load_all_terms(spark, data_dir))
    return screen.records(load_feed(spark, data_dir)).select(*ENTRY_VERDICT)


SCREEN_LARGE_LEXICON_SQL = f"""
WITH {sql.expansion_ctes(sql.ALL_TERM_LINES)}, {sql.screening_ctes("name_records", "entry_id")}
{_VERDICTS_SQL}"""


def screen_by_source_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each row against the common word list plus its source-specific list."""
    screened = policies.screen_with_owner_lists(
        load_feed(spark, data_dir),
        build_standard_screen(spark, data_dir),
        source_terms(spark, data_dir),
    )
    return screened.select("entry_id", "record_key", "source_code", *VERDICT_COLUMNS)


_ON_OWN_LIST_SQL = f"""
term IS NULL OR term IN (SELECT term FROM {sql.terms_sql("word_list")}) OR EXISTS (
    FROM own WHERE own.term = detections.term AND own.source_code = names.source_code)"""

SCREEN_BY_SOURCE_LIST_SQL = f"""
WITH {sql.expansion_ctes(sql.ALL_TERM_LINES)}, {_MATCHED_FEED_SQL},
own AS {sql.terms_sql("source_terms")},
{sql.first_hit_ctes("name_records", "entry_id", _ON_OWN_LIST_SQL)}
SELECT entry_id, record_key, source_code, {", ".join(VERDICT_COLUMNS)} FROM screened"""


def screen_custom_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen all four text columns with user-defined context words, masks and symbols."""
    settings = parse_disguises(read_table(spark, data_dir, "screen_settings"))
    screen = Screen(load_common_terms(spark, data_dir), settings)
    return screen.records(
        load_repartitioned_feed(spark, data_dir), TEXT_COLUMNS
    ).select(*ENTRY_VERDICT)


SCREEN_CUSTOM_SETTINGS_SQL = f"""
WITH {sql.expansion_ctes(settings=sql.CUSTOM_SETTINGS)},
{sql.screening_ctes("name_records", "entry_id", TEXT_COLUMNS)}
{_VERDICTS_SQL}"""


def screen_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each row against the word list as of the time the row was received."""
    edits = read_table(spark, data_dir, "word_list_edits")
    screened = policies.screen_as_of(
        load_feed(spark, data_dir), load_common_terms(spark, data_dir), edits
    )
    return screened.select(*ENTRY_VERDICT)


_LISTED_THEN_SQL = """
term IS NULL OR (
    SELECT arg_max(listed, (edited_at, edit_id)) FROM listings
    WHERE listings.term = detections.term AND edited_at <= received_at)"""

SCREEN_AS_OF_SQL = f"""
WITH {sql.EDITED_LIST}, {sql.expansion_ctes("(SELECT term AS line FROM listings)")}, {_MATCHED_FEED_SQL},
{sql.first_hit_ctes("name_records", "entry_id", _LISTED_THEN_SQL)}
{_VERDICTS_SQL}"""


def screen_with_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the feed with moderator overrides: pass cleared names and flag offensive ones."""
    labels = get_latest_labels(read_table(spark, data_dir, "name_reviews"))
    screen = build_standard_screen(spark, data_dir)
    screened = policies.screen_with_overrides(
        load_repartitioned_feed(spark, data_dir), screen, labels
    )
    return screened.select(*ENTRY_VERDICT)


SCREEN_WITH_OVERRIDES_SQL = f"""
WITH {sql.expansion_ctes()}, {_MATCHED_FEED_SQL}, {sql.LATEST_LABELS},
first_hits AS (
    SELECT entry_id, field_name, norm, coalesce(reason, 'REVIEW') AS reason
    FROM names LEFT JOIN reasons USING (norm) LEFT JOIN standing_labels USING (norm)
    WHERE coalesce(offensive = 1, reasons.reason IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY field_pos) = 1)
SELECT entry_id, record_key, (reason IS NOT NULL)::INT AS flag, field_name, norm, reason
FROM name_records LEFT JOIN first_hits USING (entry_id)"""


def screen_pruned_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the expanded word list without moderator-cleared variants, then screen against it.

    Unlike an override, this also clears longer names that contain such a variant as a token.
    """
    terms = load_common_terms(spark, data_dir).distinct()
    output_dir = new_scratch_path(spark, "expansion")
    labels = get_latest_labels(read_table(spark, data_dir, "name_reviews"))
    screen = StoredScreen(
        store(expand_pattern_rules(terms), f"{output_dir}/rules"),
        store(
            remove_cleared_variants(build_variant_table(terms), labels),
            f"{output_dir}/variants",
        ),
    )
    return screen.records(load_repartitioned_feed(spark, data_dir)).select(
        *ENTRY_VERDICT
    )


_NOT_PRUNED_SQL = """
rank < 3 OR (norm, rank) IN (
    SELECT norm, rank FROM hits
    WHERE evidence NOT IN (SELECT norm FROM standing_labels WHERE offensive = 0))"""

SCREEN_PRUNED_VARIANTS_SQL = f"""
WITH {sql.expansion_ctes()}, {_MATCHED_FEED_SQL}, {sql.LATEST_LABELS},
{sql.first_hit_ctes("name_records", "entry_id", _NOT_PRUNED_SQL)}
{_VERDICTS_SQL}"""


def screen_full_leet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the feed using a leet alphabet that covers all 26 letters."""
    screen = FullLeetScreen(build_standard_screen(spark, data_dir))
    return screen.records(load_feed(spark, data_dir)).select(*ENTRY_VERDICT)


_GLYPHS_SQL = ", ".join(
    f"('{letter}', '{glyph}')"
    for letter, glyphs in LEET_ALPHABET.items()
    for glyph in glyphs
)
_ALPHABET_SQL = f"(VALUES {_GLYPHS_SQL}) AS alphabet(letter, glyph)"

SCREEN_FULL_LEET_SQL = f"""
WITH {sql.expansion_ctes()}, {sql.leet_screening_ctes("name_records", "entry_id", _ALPHABET_SQL)}
{_VERDICTS_SQL}"""


def list_edit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries whose verdict would change if the word list edits were applied."""
    old_screen = build_standard_screen(spark, data_dir)
    new_screen = Screen(
        apply_term_edits(
            old_screen.terms, read_table(spark, data_dir, "word_list_edits")
        )
    )
    differences = policies.verdict_differences(
        load_repartitioned_feed(spark, data_dir), old_screen, new_screen
    )
    return differences.select(
        "entry_id",
        "record_key",
        "old_field",
        "old_reason",
        "new_field",
        "new_reason",
        "effect",
    ).distinct()


LIST_EDIT_IMPACT_SQL = f"""
WITH before AS ({SCREEN_RECORDS_SQL}),
after AS (
    WITH {sql.EDITED_LIST}, {sql.expansion_ctes("edited_list")},
    {sql.screening_ctes("name_records", "entry_id")} {_VERDICTS_SQL})
SELECT DISTINCT entry_id, before.record_key,
    before.field_name AS old_field, before.reason AS old_reason,
    after.field_name AS new_field, after.reason AS new_reason,
    CASE WHEN before.flag = 0 THEN 'flagged' WHEN after.flag = 0 THEN 'cleared' ELSE 'changed' END
        AS effect
FROM before JOIN after USING (entry_id)
WHERE old_field IS DISTINCT FROM new_field OR old_reason IS DISTINCT FROM new_reason"""


def screen_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each document's tokens for insults, including obfuscated spellings."""
    documents = read_repartitioned(spark, data_dir, "documents")
    return screen_words(documents, "text", Screen(terms_of(spark, INSULTS))).drop(
        "text"
    )


SCREEN_FREE_TEXT_SQL = f"""
WITH {sql.expansion_ctes(f"(SELECT unnest({INSULTS}) AS line)")},
texts AS (SELECT doc_id, {sql.tokens_sql("lower(coalesce(text, ''))")} AS tokens FROM documents),
words AS (SELECT doc_id, unnest(tokens) AS norm, generate_subscripts(tokens, 1) AS pos FROM texts),
{sql.matching_ctes("words")},
word_reasons AS (SELECT norm, arg_min(reason, rank) AS reason FROM hits GROUP BY norm)
SELECT doc_id, len(tokens) AS n_tokens, count(pos) AS n_flagged, min(pos) AS first_pos,
    arg_min(norm, pos) AS first_token, arg_min(reason, pos) AS first_reason
FROM texts LEFT JOIN (words JOIN word_reasons USING (norm)) USING (doc_id) GROUP BY ALL"""
