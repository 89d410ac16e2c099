"""Queries on the word list's stored rules and variants, with manual edits applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesieve.jobs.expansion_store import ExpansionStore
from namesieve.operators.hand_edits import RULES, VARIANTS, validate_edits
from namesieve.plans import shared_sql as sql
from namesieve.plans.inputs import (
    ENTRY_VERDICT,
    load_common_terms,
    load_repartitioned_feed,
)
from namesieve.session import new_scratch_path
from namesieve.sources.tables import read_table

_EDITS_SQL = r"""
edits AS (
    SELECT edit_id, edit_kind, target, lower(COLUMNS(['term', 'origin', 'match_text']))
    FROM expansion_edits WHERE target IN ('rules', 'variants')),
additions AS (
    SELECT *, replace(match_text, '\s', '[[:space:]]') AS regex,
        target = 'variants' OR TRY(regexp_matches('', regex)) IS NOT NULL AS valid
    FROM edits WHERE edit_kind = 'add' AND term <> '' AND origin <> '' AND match_text <> ''),
removals AS (
    FROM edits WHERE edit_kind = 'remove' AND coalesce(term, origin, match_text) IS NOT NULL)"""

_IS_REMOVED_SQL = """EXISTS (
    FROM removals
    WHERE removals.target = own.target AND coalesce(removals.edit_id > own.edit_id, true)
      AND coalesce(removals.term = own.term, true) AND coalesce(removals.origin = own.origin, true)
      AND coalesce(removals.match_text = own.match_text, true))"""

_EDITED_SQL = f"""
edited AS (
    WITH {sql.expansion_ctes()}, {_EDITS_SQL}
    FROM (SELECT 'rules' AS target, term, origin, pattern AS match_text, needle, regex, valid
          FROM checked_rules
          UNION ALL BY NAME
          SELECT 'variants' AS target, term, origin, variant AS match_text FROM variants
          UNION ALL BY NAME SELECT *, '' AS needle FROM additions) AS own
    WHERE NOT {_IS_REMOVED_SQL})"""


def screen_edited_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the rules and variants, apply manual edits, and screen the feed using those tables."""
    screen = _build_edited_store(spark, data_dir).screen()
    return screen.records(load_repartitioned_feed(spark, data_dir)).select(
        *ENTRY_VERDICT
    )


SCREEN_EDITED_TABLES_SQL = f"""
WITH {_EDITED_SQL}
FROM (
    WITH checked_rules AS (SELECT *, match_text AS pattern FROM edited WHERE target = 'rules'),
    variants AS (SELECT term, origin, match_text AS variant FROM edited WHERE target = 'variants'),
    {sql.screening_ctes("name_records", "entry_id")}
    SELECT {", ".join(ENTRY_VERDICT)} FROM screened)"""


def edited_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule and variant left after manual edits, with the edit that last added it."""
    store = _build_edited_store(spark, data_dir)
    rules, variants = (
        df.selectExpr(
            f"'{target}' AS target",
            "term",
            "origin",
            f"{text_col} match_text",
            "edit_id",
        )
        for target, df, text_col in (
            (RULES, store.rules(), "pattern"),
            (VARIANTS, store.variants(), "variant"),
        )
    )
    return rules.union(variants)


EDITED_EXPANSION_SQL = f"""
WITH {_EDITED_SQL}
SELECT target, term, origin, match_text, max(edit_id) AS edit_id FROM edited GROUP BY ALL"""


def expansion_edit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate manual edits without applying them, reporting which would have no effect and why."""
    return validate_edits(read_table(spark, data_dir, "expansion_edits")).select(
        "edit_id", "status"
    )


EXPANSION_EDIT_CHECK_SQL = f"""
WITH {_EDITS_SQL},
judged AS (
    SELECT edit_id, CASE WHEN {_IS_REMOVED_SQL} THEN 'undone' WHEN NOT valid THEN 'invalid'
        WHEN target = 'variants' AND regexp_matches(match_text, '[[:space:]]') THEN 'unreachable'
        ELSE 'addition' END AS status
    FROM additions AS own UNION ALL SELECT edit_id, 'removal' FROM removals)
SELECT edit_id, coalesce(status, 'ignored') AS status
FROM expansion_edits LEFT JOIN judged USING (edit_id)"""


def _build_edited_store(spark: SparkSession, data_dir: str) -> ExpansionStore:
    store = ExpansionStore(spark, new_scratch_path(spark, "expansion"))
    store.expand(load_common_terms(spark, data_dir))
    store.edit(read_table(spark, data_dir, "expansion_edits"))
    return store
