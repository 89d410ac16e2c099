"""Five-stage pipeline that turns a documents table into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last preserve the input columns, including extra columns of any name. Every stage
processes texts without truncation and returns an empty result for empty input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namesieve.llm.dedup.near import drop_near_duplicates
from namesieve.llm.dedup.passages import remove_repeated_passages
from namesieve.llm.dedup.sketches import SimilarityConfig
from namesieve.llm.quality.classifier import drop_low_scores
from namesieve.llm.quality.rules import STANDARD_POLICY, filter_by_policy
from namesieve.llm.queries import GOOD_SCORE, fit_corpus_model, pack_corpus
from namesieve.llm.tables import read_corpus_repartitioned
from namesieve.session import new_scratch_path
from namesieve.sources.folders import list_complete_subfolders, store


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    All documents are kept if there are no labels. Null text is scored as an empty string. Scores
    depend only on the text, so duplicates get the same result regardless of id. The threshold is
    inclusive.
    """
    model = fit_corpus_model(spark, sf_dir)
    return drop_low_scores(docs, model, GOOD_SCORE) if model.n_examples else docs


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the standard quality rules, dropping null and empty texts.

    Ids are ignored, so duplicates get the same result. Thresholds are inclusive.
    """
    return filter_by_policy(docs, STANDARD_POLICY)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id.

    Null ids sort last. If rows tie on the lowest id, including exact duplicates, only one is kept.
    Null texts and texts with no words never match another document and are always kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 50 bytes that also appear in a document with a lower id.

    Documents with no remaining text are dropped. Rows with equal ids are not deduplicated against
    each other, and rows with a null id are excluded from matching. Null and empty texts pass
    through unchanged. ``n_chars`` is recomputed if present.
    """
    deduped_df = remove_repeated_passages(docs, min_bytes=50)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and assign each chunk, with its ids, a position in a 2048-token sequence.

    Every row is packed, including those with null or duplicate ids. Null or empty text yields only
    the end token, and long text is split into several chunks. Other columns are dropped.
    """
    return pack_corpus(docs)


STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("near_dedup", keep_one_of_each_group),
    ("suffix_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage is checkpointed as Parquet under ``work_dir``, which defaults to a new directory in
    the shared scratch location. Pass the ``work_dir`` of an interrupted run to resume it and skip
    completed stages. An empty table runs through every stage and produces no chunks.
    """
    work_dir = work_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_repartitioned(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = f"{work_dir}/{name}"
        if completed_attempts := list_complete_subfolders(spark, stage_dir):
            docs = spark.read.parquet(f"{stage_dir}/{completed_attempts[0]}")
        else:
            docs = store(
                stage(spark, docs, sf_dir), f"{stage_dir}/attempt-{uuid.uuid4().hex}"
            )
    return docs
