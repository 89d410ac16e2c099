"""Validate submitted word lists and report lines that will not behave as intended."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.functions.terms import parse_terms
from namesieve.operators.joins import Lookup
from namesieve.operators.lexicon import classify_terms, split_terms
from namesieve.operators.rules import rule_bodies, compile_rules

_LINE_COLUMNS = ("term_id", "source_code", "line")

_LINE_CHECKS = {
    "blank": f"size({parse_terms('line')}) = 0",
    "line_break": r"regexp_like(line, r'[\r\n]')",
}
_TERM_CHECKS = {
    "padded": r"regexp_like(term, r'\A\s|\s\z')",
    "repeated": "term_id > repeats.first_id",
    # A term with leading or trailing punctuation matches only next to another word character.
    "edge_punctuation": r"kind = 'literal' AND regexp_like(term, r'\A\p{Punct}|\p{Punct}\z')",
    # Inside a term, ".*" is literal text rather than a wildcard.
    "inner_wildcard": "kind = 'literal' AND contains(term, '.*')",
    # A comma in a pattern shifts the fields of a detail line.
    "comma": "contains(term, ',')",
}
_RULE_CHECKS = {
    "empty_body": "body = ''",
    "invalid_pattern": "NOT valid",
}


def find_line_faults(lines: DataFrame) -> DataFrame:
    """Return distinct ``term_id``, ``source_code``, ``line`` and ``fault`` for each failed check."""
    terms = split_terms(lines, keep=_LINE_COLUMNS)
    join_keys = ["source_code", "term"]
    term_counts = terms.groupBy(*join_keys).agg(
        F.min("term_id").alias("first_id"), F.count("*").alias("n")
    )
    duplicates = Lookup(term_counts.where("n > 1"), join_keys)
    return (
        _explode_faults(lines, _LINE_CHECKS)
        .union(
            _explode_faults(
                duplicates.attach(classify_terms(terms), join_keys, "repeats"),
                _TERM_CHECKS,
            )
        )
        .union(_explode_faults(compile_rules(rule_bodies(terms)), _RULE_CHECKS))
        .distinct()
    )


def _explode_faults(df: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    fault_exprs = ", ".join(
        f"if({condition}, '{fault}', NULL)" for fault, condition in conditions.items()
    )
    return df.selectExpr(
        *_LINE_COLUMNS, f"explode(array_compact(array({fault_exprs}))) AS fault"
    )
