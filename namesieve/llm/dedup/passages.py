"""Exact substring deduplication against earlier documents, using a distributed suffix sort.

The result matches that of a suffix array over the whole corpus (Lee et al., "Deduplicating Training
Data Makes Language Models Better", 2022), but only suffixes starting at *anchors* (see ``anchors``)
that occur more than once are sorted:

1. Partition documents into blocks of a few megabytes. This is the only shuffle of full texts.
   Identical texts are co-located and deduplicated locally, unless they would overflow the block.
2. Emit a few bytes per anchor from each block to find the shared anchors (see ``census``).
3. Emit the context bytes around each shared anchor, deduplicated within each block.
4. Suffix-sort the contexts by anchor (see ``suffix_sort``) to find duplicate windows. Hot windows
   are resolved by tree reduction, so no single task receives every occurrence.
5. Merge the duplicate windows into spans and remove them from each block.

Hashes only determine which bytes are compared in step 4, so collisions never affect correctness,
only run time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from namesieve.llm.columns import named, unique_column_name
from namesieve.llm.dedup import passage_steps as steps
from namesieve.llm.dedup.census import find_shared_anchors
from namesieve.llm.workers import per_group, prepare_workers
from namesieve.operators.joins import Lookup
from namesieve.sources.folders import store_scratch

# Approximate ratio of context bytes to block bytes when every anchor is shared.
_CONTEXT_EXPANSION = 4
# Estimated per-row overhead, excluding the text.
_ROW_BYTES = 64


@dataclass(frozen=True)
class Passages:
    """Duplicate matching and partitioning settings. Only the first two affect the result.

    Attributes:
        min_bytes: minimum length of a duplicate passage.
        whole_characters: expand spans to UTF-8 character boundaries.
        block_bytes: approximate amount of text a task holds in memory at a time.
        hot_variety: maximum number of distinct contexts of one anchor, counted per block, that are
            sorted together. An anchor with more is a *hot* key and is spread across all tasks.
        fan_in: maximum number of tasks whose anchor lists are merged by one task. The defaults need
            one merge round for up to 25 GB of text, and two for up to 100 TB.
    """

    min_bytes: int = 50
    whole_characters: bool = False
    block_bytes: int = 6 << 20
    hot_variety: int = 100_000
    fan_in: int = 4096

    def __post_init__(self):
        if self.min_bytes < 1 or min(self.hot_variety, self.fan_in) < 2:
            raise ValueError(
                "min_bytes must be positive, and hot_variety and fan_in at least 2"
            )


def with_repeated_spans(
    documents: DataFrame,
    config: Passages = Passages(),
    doc_id: str = "doc_id",
    text: str = "text",
    output: str = "repeats",
) -> DataFrame:
    """Add a struct of ``spans`` (maximal duplicate byte ranges) and ``kept`` (the remaining bytes).

    A byte is a duplicate if it lies in a substring of ``min_bytes`` that also occurs in a document
    with a smaller integer id. Substrings are matched on the input and never span documents.

    Null text is treated as empty. Rows with the same id, including duplicate rows, are not
    deduplicated against each other, and rows with a null id are excluded from matching. Empty input
    gives empty output. A text larger than a block is not split, so memory grows with its length.
    """
    prepare_workers(documents.sparkSession)
    aliases = {name: f"c{i}" for i, name in enumerate(documents.columns)}
    aliased_df = documents.toDF(*aliases.values())
    blocked_df, n_blocks = _assign_blocks(
        aliased_df, aliases[doc_id], aliases[text], config.block_bytes
    )
    blocks = blocked_df.repartition("block").groupBy("block")
    dedup_steps = steps.PassageSteps(
        to_arrow_schema(aliased_df.schema),
        aliases[doc_id],
        aliases[text],
        config.min_bytes,
        n_blocks,
        config.hot_variety,
        config.whole_characters,
    )

    anchors_df = find_shared_anchors(
        blocks, dedup_steps.tally, n_blocks, config.hot_variety, config.fan_in
    )
    contexts_df = per_group(
        dedup_steps.contexts, steps.CONTEXT_SCHEMA, blocks, anchors_df.groupBy("block")
    )
    matches_df = anchors_df
    for repeats_df in _repeats_by_round(contexts_df, dedup_steps, n_blocks):
        matches_df = matches_df.unionByName(repeats_df, allowMissingColumns=True)
    schema = StructType([*aliased_df.schema, *StructType.fromDDL(steps.RESULT_SCHEMA)])
    result_df = per_group(dedup_steps.cut, schema, blocks, matches_df.groupBy("block"))

    passthrough_names = (name for name in aliases if name.lower() != output.lower())
    restored_cols = (F.col(aliases[name]).alias(name) for name in passthrough_names)
    return result_df.select(*restored_cols, F.struct("spans", "kept").alias(output))


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = 50,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove duplicate spans, expanded to character boundaries, from each text.

    Fully duplicated documents are dropped. Those without duplicates are unchanged, even if null.
    """
    repeats_col = unique_column_name(documents, "repeats")
    config = Passages(min_bytes, whole_characters=True)
    annotated_df = with_repeated_spans(documents, config, doc_id, text, repeats_col)
    is_unchanged = F.size(f"{repeats_col}.spans") == 0
    kept_bytes = F.col(f"{repeats_col}.kept")
    return (
        annotated_df.where(is_unchanged | (F.octet_length(kept_bytes) > 0))
        .withColumn(
            text, F.when(is_unchanged, named(text)).otherwise(kept_bytes.cast("string"))
        )
        .drop(repeats_col)
    )


def _repeats_by_round(
    contexts_df: DataFrame, dedup_steps: steps.PassageSteps, n_blocks: int
) -> Iterator[DataFrame]:
    """Yield the duplicate windows found in each round of the tree reduction (step 4).

    Blocks containing a hot window are compared ``hot_variety`` at a time. Only the earliest
    occurrence advances, since the others are already known to be duplicates. Up to
    ``hot_variety`` blocks need one round, and up to its square need two.
    """
    blocks_per_group = dedup_steps.hot_variety
    while True:
        salt_sql = f"if(key < 0, block DIV {blocks_per_group}, 0)"
        bucket = F.expr(f"pmod(key + {salt_sql}, {_CONTEXT_EXPANSION * n_blocks})")
        buckets = contexts_df.groupBy(bucket.alias("bucket"))
        yield per_group(dedup_steps.repeats, steps.REPEAT_SCHEMA, buckets)
        if blocks_per_group >= n_blocks:
            return
        contexts_df = per_group(dedup_steps.earliest, steps.CONTEXT_SCHEMA, buckets)
        blocks_per_group *= dedup_steps.hot_variety


def _assign_blocks(
    df: DataFrame, doc_id: str, text: str, block_bytes: int
) -> tuple[DataFrame, int]:
    """Return ``df`` with a ``block`` column, and a block count based on size and parallelism."""
    hashed_df = df.withColumn("digest", F.xxhash64(text))
    size_expr = F.expr(
        f"sum(coalesce(octet_length({text}), 0) + {_ROW_BYTES}L) AS n_bytes"
    )
    sizes_df = store_scratch(hashed_df.groupBy("digest").agg(size_expr), "text-sizes")
    (n_bytes,) = sizes_df.selectExpr("coalesce(sum(n_bytes), 0)").first()
    n_blocks = max(
        df.sparkSession.sparkContext.defaultParallelism, n_bytes // block_bytes + 1
    )

    skewed_digests = Lookup(
        sizes_df.where(F.col("n_bytes") > block_bytes // 2), ["digest"]
    )
    # Also salt by input partition, to spread duplicate rows that share the same id.
    salt = F.when(
        F.col("flood").isNotNull(), F.xxhash64(doc_id, F.spark_partition_id())
    )
    block = F.pmod(F.xxhash64("digest", salt), n_blocks).alias("block")
    return (
        skewed_digests.attach(hashed_df, ["digest"], "flood").select(
            *df.columns, block
        ),
        n_blocks,
    )
