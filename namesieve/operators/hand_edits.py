"""Manual edits to the rule and variant tables of a word list.

An edit log is ordered by ``edit_id`` and has ``edit_kind``, ``target`` and three row key columns:
``term``, ``origin`` and ``match_text`` (the pattern or variant). An ``add`` specifies all three. A
``remove`` specifies any of them and deletes every row that matches on those columns.

The log isn't replayed sequentially. A row is kept if its latest addition is newer than its latest
matching removal, which takes one aggregation and a few equi-joins regardless of the log's length.
"""

from __future__ import annotations

from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.operators.joins import Lookup
from namesieve.operators.rules import compile_rules

RULES, VARIANTS = "rules", "variants"
ROW_KEY_COLUMNS = ("term", "origin", "match_text")

_IS_ADDITION = "edit_kind = 'add' AND " + " AND ".join(
    f"{column} != ''" for column in ROW_KEY_COLUMNS
)
_IS_REMOVAL = (
    f"edit_kind = 'remove' AND coalesce({', '.join(ROW_KEY_COLUMNS)}) IS NOT NULL"
)
_IS_VALID_EDIT = (
    f"target IN ('{RULES}', '{VARIANTS}') AND ({_IS_ADDITION} OR {_IS_REMOVAL})"
)


def row_changes(df: DataFrame, edit_log: DataFrame, target: str) -> DataFrame:
    """Return the log's changes to the target table ``df``: row key, ``edit_id`` and ``deleted``.

    For each row, the change with the highest ``edit_id`` takes precedence. An edit's key columns
    are lowercased but not trimmed, and incomplete or unknown edits are ignored.
    """
    edits = (
        _lowercase_edits(edit_log)
        .where(_IS_VALID_EDIT)
        .where(F.col("target") == target)
    )
    additions = edits.where(_IS_ADDITION).selectExpr(
        *ROW_KEY_COLUMNS, "edit_id", "false AS deleted"
    )
    all_keys = df.select(*ROW_KEY_COLUMNS).union(additions.select(*ROW_KEY_COLUMNS))
    deletions = _with_last_removal(all_keys, edits.where(_IS_REMOVAL)).where(
        "removal_id IS NOT NULL"
    )
    return additions.union(deletions.selectExpr(*ROW_KEY_COLUMNS, "removal_id", "true"))


def validate_edits(edit_log: DataFrame) -> DataFrame:
    """Return each edit's ``edit_id`` and ``status``, using only the log and without applying it.

    The status is the first that applies: ``ignored``; ``removal``; ``undone`` by a later removal;
    ``invalid``, for a pattern that matches nothing; ``unreachable``, for a variant containing
    whitespace, which no token can equal; ``addition``. Rules that will run also get an ``engine``.
    """
    edits = _lowercase_edits(edit_log)
    valid_edits = edits.where(_IS_VALID_EDIT)
    additions = _with_last_removal(
        valid_edits.where(_IS_ADDITION), valid_edits.where(_IS_REMOVAL), "target"
    )
    pattern = f"if(target = '{RULES}', match_text, '')"
    status = rf"""CASE WHEN removal_id > edit_id THEN 'undone'
                       WHEN NOT valid THEN 'invalid'
                       WHEN target = '{VARIANTS}' AND match_text RLIKE r'\s' THEN 'unreachable'
                       ELSE 'addition' END"""
    is_active_rule = f"status = 'addition' AND target = '{RULES}'"
    addition_statuses = (
        compile_rules(additions.selectExpr("*", "'raw' AS shape", f"{pattern} AS body"))
        .selectExpr("edit_id", f"{status} AS status", "target", "engine")
        .selectExpr(
            "edit_id", "status", f"if({is_active_rule}, engine, NULL) AS engine"
        )
    )
    other_statuses = edits.where(
        f"({_IS_VALID_EDIT} AND edit_kind = 'add') IS NOT TRUE"
    ).selectExpr("edit_id", f"if({_IS_VALID_EDIT}, 'removal', 'ignored') AS status")
    return addition_statuses.unionByName(other_statuses, allowMissingColumns=True)


def _lowercase_edits(edit_log: DataFrame) -> DataFrame:
    key_columns = (F.lower(column).alias(column) for column in ROW_KEY_COLUMNS)
    return edit_log.select("edit_id", "edit_kind", "target", *key_columns)


def _with_last_removal(
    df: DataFrame, removals: DataFrame, *scope_columns: str
) -> DataFrame:
    """Add ``removal_id``, with one lookup per combination of key columns used by the removals."""

    def build_join_key(columns) -> str:
        return f"to_json(struct({', '.join([*scope_columns, *columns])}), map('ignoreNullFields', 'true'))"

    # Safe to collect: there are at most seven combinations.
    if not (
        key_masks := removals.select(*map(F.isnotnull, ROW_KEY_COLUMNS))
        .distinct()
        .collect()
    ):
        return df.selectExpr("*", "CAST(NULL AS bigint) AS removal_id")
    latest_removals = removals.groupBy(
        F.expr(f"{build_join_key(ROW_KEY_COLUMNS)} AS name")
    ).agg(F.max("edit_id").alias("edit_id"))
    keys = {
        f"_by_{i}": [build_join_key(compress(ROW_KEY_COLUMNS, mask))]
        for i, mask in enumerate(key_masks)
    }
    latest_id = f"array_max(array({', '.join(f'{alias}.edit_id' for alias in keys)}))"
    joined = Lookup(latest_removals, ["name"]).attach_each(df, keys)
    return joined.selectExpr(*df.columns, f"{latest_id} AS removal_id")
