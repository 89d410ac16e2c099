"""Input loaders and helpers shared across queries."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from namesieve.operators.extracts import screen_lines
from namesieve.operators.lexicon import split_terms
from namesieve.operators.profiles import ProfileScreen
from namesieve.operators.screen import VERDICT_COLUMNS, Screen
from namesieve.sources.alphabets import leet_alphabet_from, lookalikes_from
from namesieve.sources.tables import read_repartitioned, read_table

TEXT_COLUMNS = ("first_name", "middle_name", "last_name", "street")
ENTRY_VERDICT = ("entry_id", "record_key", *VERDICT_COLUMNS)


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed of name entries."""
    return read_table(spark, data_dir, "name_records")


def load_repartitioned_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, repartitioned so that even a small input uses all cores."""
    return read_repartitioned(spark, data_dir, "name_records")


def load_common_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the terms of the common word list, including duplicates."""
    return split_terms(read_table(spark, data_dir, "word_list"))


def source_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the terms submitted by each ``source_code``, including duplicates."""
    return split_terms(
        read_table(spark, data_dir, "source_terms"), keep=["source_code"]
    )


def load_all_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the union of common and per-source terms, including duplicates."""
    return load_common_terms(spark, data_dir).union(
        source_terms(spark, data_dir).select("term")
    )


def build_standard_screen(spark: SparkSession, data_dir: str) -> Screen:
    """Build a screen from the common word list with the default obfuscation rules."""
    return Screen(load_common_terms(spark, data_dir))


def leet_alphabet(spark: SparkSession, data_dir: str) -> dict[str, list[str]]:
    """Load the mapping of letters to leetspeak glyphs from ``data_dir``."""
    return leet_alphabet_from(read_table(spark, data_dir, "leet_alphabet"))


def plain_texts(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Load the mapping of homoglyphs to their plain-text equivalents from ``data_dir``."""
    return lookalikes_from(read_table(spark, data_dir, "lookalike_chars"))


def build_profile_screen(spark: SparkSession, data_dir: str) -> ProfileScreen:
    """Build a profile screen from the common word list and the leetspeak and homoglyph tables."""
    alphabets = leet_alphabet(spark, data_dir), plain_texts(spark, data_dir)
    return ProfileScreen(build_standard_screen(spark, data_dir), *alphabets)


def load_screened_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed and add verdicts from the standard screen."""
    return build_standard_screen(spark, data_dir).records(
        load_repartitioned_feed(spark, data_dir)
    )


def load_screened_extract(
    spark: SparkSession, data_dir: str, with_pattern: bool = False
) -> DataFrame:
    """Load and parse the extract lines, and add verdicts from the standard screen."""
    lines = read_table(spark, data_dir, "record_lines")
    return screen_lines(
        lines, build_standard_screen(spark, data_dir), with_pattern=with_pattern
    )


def split_into_batches(
    df: DataFrame, order_col: str, n_batches: int = 2
) -> list[DataFrame]:
    """Split all rows into similar-sized batches by ranges of ``order_col``, which must be non-null."""
    percentiles = ", ".join(str(i / n_batches) for i in range(1, n_batches))
    quantiles_expr = f"approx_percentile({order_col}, array({percentiles}), 100)"
    (bounds,) = df.selectExpr(f"CAST({quantiles_expr} AS array<string>)").first()
    data_type = df.schema[order_col].dataType.simpleString()
    predicates = [
        "false",
        *(f"{order_col} < CAST('{bound}' AS {data_type})" for bound in bounds or []),
        "true",
    ]
    return [
        df.where(f"NOT ({below_lower}) AND {below_upper}")
        for below_lower, below_upper in pairwise(predicates)
    ]
