"""Readers for corpus tables, each stored as ``NAME.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesieve.sources.tables import repartition_if_small


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality),
    ``pages`` (page_id, url, html) or ``embeddings`` (vec_id, embedding)."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_corpus_repartitioned(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a corpus table, repartitioning it if small so expensive per-row work uses all cores."""
    df = read_corpus_table(spark, data_dir, name)
    return repartition_if_small(df, f"{data_dir}/{name}.parquet")
