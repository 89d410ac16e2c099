"""Queries on the tagged output of an earlier run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesieve.operators.tagged_runs import audit_line_counts, parse_details_with_keys
from namesieve.plans import shared_sql as sql
from namesieve.sources.tables import read_table


def tagged_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each tagged file for missing, truncated and unrecognized lines before it is split."""
    return audit_line_counts(read_table(spark, data_dir, "tagged_lines"))


TAGGED_AUDIT_SQL = f"""
WITH {sql.TAGGED}
SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (tag = 'detail') AS n_details,
    count(*) FILTER (tag = 'output') AS n_verdicts,
    n_lines - n_details - n_verdicts AS n_other,
    count(*) FILTER (tag = 'output' AND code = '1') AS n_flagged,
    count(*) FILTER (tag IN ('detail', 'output')
        AND NOT regexp_full_match(line, 'detail,[^,]*,1|output,[^,]*,[01]')) AS n_misshapen,
    n_details = n_flagged AS balanced
FROM tagged GROUP BY file_name"""


def tagged_detail_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the detail lines into a table and recover their missing record keys."""
    return parse_details_with_keys(read_table(spark, data_dir, "tagged_lines"))


TAGGED_DETAIL_KEYS_SQL = r"""
WITH parsed AS (
    SELECT *, lead(line) OVER (PARTITION BY file_name ORDER BY line_id) AS next_line,
        regexp_extract(line, '^detail,(.*?) contains profanity \( '
            || '(ONLY SYMBOLS|REGEXP|TRANSPOSITION/SYMBOLS/VOWELS|LEET SPEAK) \)(.*),1$',
            ['norm', 'reason', 'tail']) AS parts
    FROM tagged_lines)
SELECT line_id,
    if(regexp_full_match(next_line, 'output,[^,]*,1'), split_part(next_line, ',', 2), NULL)
        AS record_key,
    if(parts.reason <> '', parts.norm, NULL) AS norm, nullif(parts.reason, '') AS reason,
    if(parts.reason = 'REGEXP', regexp_replace(parts.tail, '^:', ''), NULL) AS pattern
FROM parsed WHERE prefix(line, 'detail,')"""
