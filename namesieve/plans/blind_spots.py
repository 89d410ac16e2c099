"""Queries for listed terms that evade screening because of field layout or character encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesieve.functions.lookalikes import INVISIBLE, ASCII_MAPPING
from namesieve.operators import blind_spots
from namesieve.operators.fields import field_values
from namesieve.plans import shared_sql as sql
from namesieve.plans.inputs import (
    load_feed,
    load_repartitioned_feed,
    build_standard_screen,
)
from namesieve.sources.tables import read_table


def cross_field_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words and phrases that the screen misses because they span first and last name."""
    entries = load_repartitioned_feed(spark, data_dir)
    hits = blind_spots.cross_field_hits(entries, build_standard_screen(spark, data_dir))
    return hits.select("entry_id", "record_key", "norm", "reason").distinct()


CROSS_FIELD_HITS_SQL = f"""
WITH {sql.expansion_ctes()},
joined AS (
    SELECT DISTINCT *, first_name || ' ' || last_name AS whole FROM name_records
    WHERE first_name <> '' AND last_name <> ''),
{sql.long_form_cte("joined", ["first_name", "last_name", "whole"])}, {sql.matching_ctes("names")},
{sql.first_hit_ctes("joined", "entry_id", "field_name <> 'whole' OR rank > 1")}
SELECT entry_id, record_key, norm, reason FROM screened WHERE field_name = 'whole'"""


def lookalike_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spellings that pass only because of accents, homoglyphs or invisible characters."""
    names = field_values(load_feed(spark, data_dir))
    hits = blind_spots.lookalike_hits(names, build_standard_screen(spark, data_dir))
    hit_counts = hits.groupBy("norm", "plain_norm", "reason").count()
    return hit_counts.withColumnRenamed("count", "n_names")


LOOKALIKE_HITS_SQL = f"""
WITH {sql.expansion_ctes()}, {sql.long_form_cte("name_records")},
both_forms AS (
    SELECT norm, count(*) AS n_names,
        translate(regexp_replace(norm, '{INVISIBLE}', '', 'g'),
                  '{"".join(ASCII_MAPPING)}', $to${"".join(ASCII_MAPPING.values())}$to$) AS plain_norm
    FROM names GROUP BY norm HAVING plain_norm <> norm),
{sql.matching_ctes("(SELECT unnest([norm, plain_norm]) AS norm FROM both_forms)")}
SELECT both_forms.norm, plain_norm, arg_min(reason, rank) AS reason, n_names
FROM both_forms ANTI JOIN reasons USING (norm) JOIN hits ON hits.norm = plain_norm GROUP BY ALL"""


def screen_shifted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the extract, including names shifted into other fields by extra commas."""
    lines = read_table(spark, data_dir, "record_lines")
    screened = blind_spots.screen_misaligned_records(
        lines, build_standard_screen(spark, data_dir)
    )
    return screened.select(
        "line_id", "record_key", "flag", "field_pos", "norm", "reason"
    )


SCREEN_SHIFTED_RECORDS_SQL = f"""
WITH {sql.expansion_ctes()}, {sql.RECORDS},
places AS (
    SELECT line_id, field_pos, lower(fields[field_pos + 1]) AS norm
    FROM (SELECT *, unnest(range(5, 8 + greatest(n_fields - 81, 0)))::INT AS field_pos FROM records)
    WHERE field_pos <> 6 OR n_fields > 81),
{sql.matching_ctes("places")},
first_hits AS (
    FROM places JOIN reasons USING (norm)
    QUALIFY row_number() OVER (
        PARTITION BY line_id ORDER BY field_pos NOT IN (5, 7), field_pos) = 1)
SELECT line_id, record_key, (reason IS NOT NULL)::INT AS flag, field_pos, norm, reason
FROM records LEFT JOIN first_hits USING (line_id)"""
