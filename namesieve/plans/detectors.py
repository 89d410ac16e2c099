"""Queries that run normalization and individual detectors on all text columns of the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesieve.operators import detectors
from namesieve.operators.fields import field_values, with_normalized_forms
from namesieve.plans import shared_sql as sql
from namesieve.plans.inputs import (
    TEXT_COLUMNS,
    load_feed,
    load_repartitioned_feed,
    build_standard_screen,
)

_VALUES_SQL = sql.long_form_cte("name_records", TEXT_COLUMNS)
_MATCHED_SQL = f"{sql.expansion_ctes()}, {_VALUES_SQL}, {sql.matching_ctes('names')}"


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value in long format, with the three normalized forms the detectors use."""
    values = field_values(
        load_repartitioned_feed(spark, data_dir), TEXT_COLUMNS, ["entry_id"]
    )
    return with_normalized_forms(values).selectExpr(
        "* EXCEPT (tokens)",
        "array_join(tokens, ' ') AS tokens",
        "size(tokens) AS n_tokens",
    )


NORMALIZE_NAMES_SQL = f"""
WITH {_MATCHED_SQL}
SELECT entry_id, field_pos, field_name, norm, squeezed,
    coalesce(array_to_string(forms.tokens, ' '), '') AS tokens, len(forms.tokens)::INT AS n_tokens
FROM names JOIN forms USING (norm)"""


def detect_only_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that consist only of symbols."""
    values = field_values(load_feed(spark, data_dir), TEXT_COLUMNS, keep=["entry_id"])
    return detectors.match_symbols(values).drop("field_pos")


DETECT_ONLY_SYMBOLS_SQL = rf"""
WITH {_VALUES_SQL}
SELECT entry_id, field_name, norm FROM names
WHERE length(norm) > 4 AND NOT regexp_matches(norm, '\pL') AND regexp_matches(norm, '[^0-9]')"""


def detect_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that match a pattern rule, each with one deterministically chosen rule."""
    return detectors.match_patterns(
        _read_field_values(spark, data_dir), build_standard_screen(spark, data_dir)
    )


DETECT_PATTERNS_SQL = f"""
WITH {_MATCHED_SQL}, {sql.MIN_PATTERNS}
SELECT entry_id, field_name, norm, found_in, pattern FROM names JOIN least_patterns USING (norm)"""


def detect_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values containing a masked, transposed or substituted spelling of a listed term."""
    return detectors.match_variants(
        _read_field_values(spark, data_dir), build_standard_screen(spark, data_dir)
    )


DETECT_VARIANTS_SQL = f"""
WITH {_MATCHED_SQL},
counted AS (
    SELECT norm, count(DISTINCT evidence)::INT AS n_variants FROM hits WHERE rank = 3 GROUP BY norm)
SELECT entry_id, field_name, norm, n_variants FROM names JOIN counted USING (norm)"""


def detect_leet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values containing the leetspeak spelling of a listed term."""
    return detectors.match_leet(
        _read_field_values(spark, data_dir), build_standard_screen(spark, data_dir)
    )


DETECT_LEET_SQL = f"""
WITH {_MATCHED_SQL},
leftmost AS (
    SELECT norm, arg_min(evidence, list_position(tokens, evidence)) AS token
    FROM hits JOIN forms USING (norm) WHERE origin = 'leet' GROUP BY norm)
SELECT entry_id, field_name, norm, token FROM names JOIN leftmost USING (norm)"""


def _read_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = load_repartitioned_feed(spark, data_dir)
    return field_values(entries, TEXT_COLUMNS, keep=["entry_id"]).drop("field_pos")
