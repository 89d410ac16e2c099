"""Queries on the lines of the raw extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesieve.jobs import extracts as jobs
from namesieve.operators import extracts, reports
from namesieve.plans import shared_sql as sql
from namesieve.plans.inputs import load_screened_extract, build_standard_screen
from namesieve.session import new_scratch_path
from namesieve.sources.tables import read_repartitioned, read_table

_FIELDS_SQL = f"""{sql.expansion_ctes()}, {sql.RECORDS},
all_fields AS (
    SELECT line_id, generate_subscripts(fields, 1)::INT - 1 AS field_pos, lower(unnest(fields)) norm
    FROM records),
{sql.matching_ctes("all_fields")}"""


def reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records flagged by each detector."""
    return reports.reason_counts(load_screened_extract(spark, data_dir))


REASON_COUNTS_SQL = f"""
WITH {sql.SCREENED_EXTRACT}
SELECT reason, count(*) AS n FROM screened WHERE flag = 1 GROUP BY reason"""


def screen_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail messages as a table, adding the key and field the text output omits."""
    return extracts.flagged_details(
        load_screened_extract(spark, data_dir, with_pattern=True)
    ).select(
        "line_id",
        "record_key",
        "field_name",
        "norm",
        "reason",
        "message_head",
        "pattern",
    )


SCREEN_DETAILS_SQL = f"""
WITH {sql.SCREENED_EXTRACT}, {sql.MIN_PATTERNS}
SELECT line_id, record_key, field_name, norm, reason,
    norm || ' contains profanity ( ' || reason || ' )'
        || CASE reason WHEN 'ONLY SYMBOLS' THEN ': ' || norm WHEN 'REGEXP' THEN ':' ELSE '' END
        AS message_head,
    if(reason = 'REGEXP', pattern, NULL) AS pattern
FROM screened LEFT JOIN least_patterns USING (norm) WHERE flag = 1"""


def screen_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen every field of each record, not only the first and last name."""
    screened = extracts.screen_all_fields(
        _lines(spark, data_dir), build_standard_screen(spark, data_dir)
    )
    return screened.select("line_id", "flag", "field_pos", "norm", "reason")


SCREEN_ALL_FIELDS_SQL = f"""
WITH {_FIELDS_SQL}
SELECT line_id, (count(reason) > 0)::INT AS flag, min(hit.field_pos) AS field_pos,
    arg_min(norm, hit.field_pos) AS norm, arg_min(reason, hit.field_pos) AS reason
FROM records LEFT JOIN (FROM all_fields JOIN reasons USING (norm)) hit USING (line_id)
GROUP BY line_id"""


def field_hit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per field position to show which fields are worth screening."""
    return extracts.field_hit_profile(
        _lines(spark, data_dir), build_standard_screen(spark, data_dir)
    )


FIELD_HIT_PROFILE_SQL = f"""
WITH {_FIELDS_SQL}
SELECT field_pos, count(*) AS n_values,
    count(*) FILTER (reason = 'ONLY SYMBOLS') AS n_symbols,
    count(*) FILTER (reason = 'REGEXP') AS n_pattern,
    count(*) FILTER (reason = 'TRANSPOSITION/SYMBOLS/VOWELS') AS n_variant,
    count(*) FILTER (reason = 'LEET SPEAK') AS n_leet
FROM all_fields LEFT JOIN reasons USING (norm) WHERE norm <> '' GROUP BY field_pos"""


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the extract and quarantine lines whose names may not be in the expected fields."""
    lines = read_table(spark, data_dir, "record_lines")
    return jobs.validate_extract(lines, new_scratch_path(spark, "validated")).drop(
        "line"
    )


VALIDATE_RECORDS_SQL = f"""
WITH {sql.RECORDS}
SELECT line_id, file_name, n_fields,
    CASE WHEN line = '' THEN 'blank'
         WHEN n_fields < 81 THEN 'too_few_fields'
         WHEN n_fields > 81 THEN 'too_many_fields'
         WHEN NOT regexp_full_match(fields[1], '[0-9]{{10}}') THEN 'bad_key'
         WHEN first_name = '' AND last_name = '' THEN 'no_name'
         ELSE 'ok' END AS status
FROM records"""


def redact_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the extract with flagged names redacted and all other fields unchanged."""
    screen = build_standard_screen(spark, data_dir)
    output_path = new_scratch_path(spark, "redacted")
    return jobs.redact_extract(_lines(spark, data_dir), screen, output_path).drop(
        "file_name"
    )


REDACT_EXTRACT_SQL = f"""
WITH {sql.SCREENED_EXTRACT},
blanked AS (
    SELECT line_id, list([6, 8][field_pos + 1]) AS places
    FROM names JOIN reasons USING (norm) GROUP BY line_id)
SELECT line_id,
    array_to_string([if(place IN places, '', field) FOR field, place IN fields], ',') AS line,
    coalesce(len(places), 0)::INT AS n_redacted
FROM records LEFT JOIN blanked USING (line_id)"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "record_lines")
