"""Read the ``NAME.parquet`` tables in a data directory with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesieve.sources.folders import is_below_size_limits

_SMALL_TABLE_BYTES = 256 << 20
_MAX_REPARTITION_TASKS = 64

SCHEMAS = {
    # The raw extract and the tagged output of an earlier run, one row per line of text.
    "record_lines": "line_id bigint, file_name string, line string",
    "tagged_lines": "line_id bigint, file_name string, line string",
    # Change feed of name inserts, updates and deletes. Rows sharing an entry_id are duplicates.
    "name_records": (
        "entry_id bigint, record_key string, source_code string, change_kind string, "
        "first_name string, middle_name string, last_name string, street string, "
        "updated_at timestamp_ntz, received_at timestamp_ntz"
    ),
    # The shared word list, its changelog, and the terms submitted by each source.
    "word_list": "line_no bigint, line string",
    "word_list_edits": "edit_id bigint, edited_at timestamp_ntz, edit_kind string, line string",
    "source_terms": "term_id bigint, source_code string, line string",
    # User-defined obfuscation settings.
    "screen_settings": "setting_id bigint, setting_kind string, letter string, setting_text string",
    # Manual edits to the stored rules and variants.
    "expansion_edits": (
        "edit_id bigint, edit_kind string, target string, "
        "term string, origin string, match_text string"
    ),
    # Public profile names, and the leet and homoglyph alphabets often used to obfuscate them.
    "profile_names": "entry_id bigint, record_key string, first_name string, last_name string",
    "leet_alphabet": "glyph_id bigint, letter string, glyph string",
    "lookalike_chars": "char_id bigint, glyph string, plain string",
    # Moderator labels for individual names.
    "name_reviews": "review_id bigint, name_text string, reviewed_at timestamp_ntz, offensive int",
    "documents": "doc_id bigint, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table in ``SCHEMAS``, repartitioned if small to parallelize costly per-row work."""
    return repartition_if_small(
        read_table(spark, data_dir, name), f"{data_dir}/{name}.parquet"
    )


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition a table if it is cheap to shuffle and has too few files to use all cores."""
    spark = df.sparkSession
    n_tasks = min(spark.sparkContext.defaultParallelism, _MAX_REPARTITION_TASKS)
    is_small = is_below_size_limits(
        spark, path, n_files=n_tasks // 2, n_bytes=_SMALL_TABLE_BYTES
    )
    return df.repartition(n_tasks) if is_small else df
