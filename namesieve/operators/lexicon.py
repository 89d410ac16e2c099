"""Parse the lines of a word list into terms."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from namesieve.functions.constants import constant_frame
from namesieve.functions.terms import is_plain, parse_terms, term_kind, term_stem
from namesieve.session import get_shuffle_partitions


def split_terms(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode each ``line`` into one row per ``term``, retaining duplicates and ``keep`` columns."""
    return lines.selectExpr(*keep, f"explode({parse_terms('line')}) AS term")


def terms_of(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    """Create a DataFrame of terms from a word list given as Python strings."""
    return split_terms(
        constant_frame(spark, ({"line": line} for line in lines), "line string")
    )


def distinct_terms(terms: DataFrame) -> DataFrame:
    """Deduplicate the rows and repartition them across all cores before expansion.

    Expansion grows each term several hundredfold. Adaptive execution can't predict that, and would
    otherwise coalesce these small partitions into one.
    """
    return terms.distinct().repartition(get_shuffle_partitions(terms.sparkSession))


def classify_terms(terms: DataFrame) -> DataFrame:
    """Add the ``kind`` and ``stem`` of each ``term``."""
    return terms.selectExpr(
        "*", f"{term_kind('term')} AS kind", f"{term_stem('term')} AS stem"
    )


def term_summary(terms: DataFrame) -> DataFrame:
    """Return each distinct ``term`` with its ``kind``, ``stem`` and source line count ``n_lines``."""
    term_counts = terms.groupBy("term").count()
    return classify_terms(term_counts).selectExpr(
        "term", "kind", "stem", "count AS n_lines"
    )


def plain_terms(terms: DataFrame, min_length: int) -> DataFrame:
    """Return the distinct terms with no punctuation and at least ``min_length`` characters."""
    is_eligible = f"{is_plain('term')} AND length(term) >= {min_length}"
    return terms.select("term").where(is_eligible).distinct()
