"""Load user-defined obfuscation settings from a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.functions.text import normalize_case
from namesieve.settings import Disguises

VARIANT_KINDS = ("mask", "double_mask", "substitution", "leet")
ALL_KINDS = ("context", *VARIANT_KINDS)

_IS_VALID_SETTING = """CASE setting_kind
    WHEN 'context' THEN text != ''
    WHEN 'mask' THEN length(text) = 1
    WHEN 'double_mask' THEN length(text) = 2
    WHEN 'substitution' THEN length(letter) = 1 AND length(text) = 1
    WHEN 'leet' THEN length(letter) = 1 AND length(text) = 1 END"""


def parse_disguises(
    settings_df: DataFrame, kinds: Sequence[str] = ALL_KINDS
) -> Disguises:
    """Build obfuscation settings from rows of the given ``kinds``, replacing the defaults.

    Values are lowercased, and rows with an unknown kind or invalid length are ignored. A letter may
    have multiple substitutions, but only its latest leet symbol by ``setting_id`` is kept.
    """
    rows = (
        settings_df.withColumn("letter", F.expr(normalize_case("letter")))
        .withColumn("text", F.expr(normalize_case("setting_text")))
        .where(F.col("setting_kind").isin(*kinds) & F.expr(_IS_VALID_SETTING))
        .groupBy("setting_kind", "letter", "text")
        .agg(F.max("setting_id").alias("newest"))
        .collect()
    )
    rows.sort(key=lambda row: row.newest)

    def get_values(kind: str) -> tuple[str, ...]:
        return tuple(
            dict.fromkeys(row.text for row in rows if row.setting_kind == kind)
        )

    def get_pairs(kind: str) -> tuple[tuple[str, str], ...]:
        return tuple((row.letter, row.text) for row in rows if row.setting_kind == kind)

    return Disguises(
        context_words=get_values("context"),
        masks=get_values("mask"),
        double_masks=get_values("double_mask"),
        substitutions=get_pairs("substitution"),
        leet=tuple(dict(get_pairs("leet")).items()),
    )
