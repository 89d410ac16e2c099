"""Row-level validation of the leet and lookalike tables, with usage counts from real names.

Both checks return every row lowercased, with the first matching ``status`` and ``n_names``, the
number of input values whose ``norm`` contains the row's glyph.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.functions.constants import quote
from namesieve.functions.regexes import one_of_characters
from namesieve.functions.text import has_whitespace, is_letters_only, character_ngrams
from namesieve.operators.fields import norm_counts
from namesieve.operators.joins import with_join_hint
from namesieve.sources.alphabets import (
    IS_LEET_GLYPH,
    IS_LOOKALIKE,
    lookalikes_from,
    lowercase_columns,
)


def check_leet_alphabet(table: DataFrame, values: DataFrame) -> DataFrame:
    """Validate a leet table with columns ``glyph_id``, ``letter`` and ``glyph``.

    A row is ``ignored`` unless it has a single letter and a glyph; ``repeated`` if it duplicates an
    earlier row; ``idle`` if the glyph equals the letter; ``unreachable`` if the glyph contains
    whitespace, which tokens never do; ``ordinary`` if the glyph is only letters, which risks false
    positives on legitimate names; and ``ok`` otherwise.
    """
    status_conditions = {
        "ignored": f"({IS_LEET_GLYPH}) IS NOT TRUE",
        "repeated": "glyph_id > min(glyph_id) OVER (PARTITION BY letter, glyph)",
        "idle": "glyph = letter",
        "unreachable": has_whitespace("glyph"),
        "ordinary": is_letters_only("glyph"),
    }
    lowercased = lowercase_columns(table, "letter", "glyph")
    return _with_glyph_usage(
        lowercased.selectExpr("glyph_id", "letter", "glyph", _first(status_conditions)),
        values,
    )


def check_lookalikes(table: DataFrame, values: DataFrame) -> DataFrame:
    """Validate a lookalike table with columns ``char_id``, ``glyph`` and ``plain``.

    A row is ``ignored`` unless it has a single-character glyph and a replacement; ``overridden`` or
    ``repeated`` if superseded by the glyph's latest row, with a different or identical replacement
    respectively; ``idle`` if it is a no-op; ``chained`` if the replacement contains a lookalike
    (replacement is not recursive); ``ordinary`` if the glyph is ASCII; and ``ok`` otherwise.
    """
    replaced_glyphs = (
        glyph for glyph, plain in lookalikes_from(table).items() if glyph != plain
    )
    status_conditions = {
        "ignored": f"({IS_LOOKALIKE}) IS NOT TRUE",
        "overridden": "plain != newest.plain",
        "repeated": "char_id < newest.char_id",
        "idle": "glyph = plain",
        "chained": f"regexp_like(plain, {quote(one_of_characters(replaced_glyphs))})",
        "ordinary": "octet_length(glyph) = 1",
    }
    latest_expr = f"max(if({IS_LOOKALIKE}, struct(char_id, plain), NULL)) OVER (PARTITION BY glyph)"
    with_latest = lowercase_columns(table, "glyph", "plain").withColumn(
        "newest", F.expr(latest_expr)
    )
    return _with_glyph_usage(
        with_latest.selectExpr("char_id", "glyph", "plain", _first(status_conditions)),
        values,
    )


def _first(status_conditions: Mapping[str, str]) -> str:
    cases = (
        f"WHEN {condition} THEN '{status}'"
        for status, condition in status_conditions.items()
    )
    return f"CASE {' '.join(cases)} ELSE 'ok' END AS status"


def _with_glyph_usage(df: DataFrame, values: DataFrame) -> DataFrame:
    """Add ``n_names``, the number of values that contain each glyph.

    The join key is the glyph's first character, so each distinct norm is compared only with glyphs
    that start with one of its characters.
    """
    glyphs = (
        df.where("glyph != ''")
        .selectExpr("glyph", "left(glyph, 1) AS start")
        .distinct()
    )
    usage_counts = (
        norm_counts(values)
        .selectExpr(
            "*", f"explode(array_distinct({character_ngrams('norm', 1)})) AS start"
        )
        .join(with_join_hint(glyphs), "start")
        .where("contains(norm, glyph)")
        .groupBy("glyph")
        .agg(F.sum("n_names").alias("n_names"))
    )
    return df.join(usage_counts, "glyph", "left").selectExpr(
        *df.columns, "nvl(n_names, 0) AS n_names"
    )
