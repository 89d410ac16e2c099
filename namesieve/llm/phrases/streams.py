"""N-gram counts as externally sorted streams, in prefix and suffix order.

This is the layout of Heafield, Pouzyrevsky, Clark and Koehn, "Scalable Modified Kneser-Ney Language
Model Estimation" (2013). Spark sorts each stream, spilling to disk as needed, and splits it into
equally sized range partitions. A frequent word, phrase or language therefore spans many tasks
instead of skewing one.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.functions.constants import constant_array, count_at_most
from namesieve.llm.phrases.keys import COUNTS, RELATIVES, RUNS, KeyBatchTransforms
from namesieve.session import get_shuffle_partitions
from namesieve.sources.folders import store_scratch

# Limits on the sample used to choose range bounds. The choice of bounds doesn't affect the result.
_SAMPLES_PER_RANGE = 64
_MAX_SAMPLES = 500_000
_BOUND_CHARACTERS = 48

# Reverses the words of a key, keeping the tag first.
_REVERSED_KEY = """concat(substring_index(key, ' ', 1),
    array_join(reverse(split(substr(key, instr(key, ' ') + 1), ' ')), ' '), ' ')"""


def count_ngrams(
    texts_df: DataFrame, transforms: KeyBatchTransforms, min_count: int
) -> DataFrame:
    """Return the ``key`` and ``count`` of every n-gram that occurs at least ``min_count`` times.

    Expects ``tag`` and ``text`` columns. Only one window per word is shuffled, in sorted runs with
    identical windows pre-aggregated. Shorter n-grams are counted by summing over contiguous rows
    of the merged runs.
    """
    sample_df = _sample_rows(texts_df, texts_df.count()).mapInArrow(
        transforms.windows, COUNTS
    )
    sample_df = store_scratch(sample_df, "sampled-windows")
    bounds = _range_bounds(sample_df, sample_df.count())
    return (
        texts_df.mapInArrow(partial(transforms.runs, bounds), RUNS)
        .repartitionById(len(bounds) + 1, "range")
        .mapInArrow(transforms.unpacked, COUNTS)
        .sortWithinPartitions("key")
        .mapInArrow(partial(transforms.prefix_counts, min_count), COUNTS)
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
        .where(f"count >= {min_count}")
    )


def with_related_counts(
    counts_df: DataFrame, transforms: KeyBatchTransforms
) -> DataFrame:
    """Return the prefix, suffix and extension counts of each ``key``.

    Expects materialized :func:`count_ngrams` output. ``lefts[k]`` is the count of the key's
    ``k``-word prefix and ``rights[k]`` that of its ``k``-word suffix; at index 0, both hold the
    language's total word count. ``extension`` is the maximum count of the phrase extended by one
    word at either end, or 0 if no such phrase is frequent.
    """
    n_keys = counts_df.count()
    reversed_df = counts_df.withColumn("key", F.expr(_REVERSED_KEY))
    prefix_df = _merge_orders(counts_df, n_keys, transforms)
    suffix_df = _merge_orders(reversed_df, n_keys, transforms).withColumn(
        "key", F.expr(_REVERSED_KEY)
    )
    forward_df, backward_df = (
        df.groupBy("key").agg(F.max(F.struct("extension", "counts")).alias(name))
        for name, df in (("forward", prefix_df), ("backward", suffix_df))
    )
    return forward_df.join(backward_df.hint("merge"), "key").selectExpr(
        "key",
        "forward.counts AS lefts",
        "backward.counts AS rights",
        "greatest(forward.extension, backward.extension) AS extension",
    )


def _merge_orders(
    counts_df: DataFrame, n_keys: int, transforms: KeyBatchTransforms
) -> DataFrame:
    """Range-partition the counts and apply ``transforms.relatives`` to each partition.

    Each key is replicated to every partition that may contain one of its extensions, so partitions
    can be processed independently. At most one key per order is copied across each boundary.
    """
    bounds = _range_bounds(counts_df, n_keys)
    # '!' follows the space in byte order, so this sorts after every extension of the key.
    upper_bound_expr = "concat(left(key, length(key) - 1), '!')"
    first_range, last_range = (
        count_at_most(column, "bounds", len(bounds)) for column in ("key", "beyond")
    )
    return (
        counts_df.withColumns(
            {
                "bounds": constant_array(bounds, "string"),
                "beyond": F.expr(upper_bound_expr),
            }
        )
        .selectExpr(
            "key", "count", f"explode(sequence({first_range}, {last_range})) AS range"
        )
        .repartitionById(len(bounds) + 1, "range")
        .sortWithinPartitions("key")
        .drop("range")
        .mapInArrow(transforms.relatives, RELATIVES)
    )


def _range_bounds(counts_df: DataFrame, n_keys: int) -> list[str]:
    n_ranges = get_shuffle_partitions(counts_df.sparkSession)
    sample_df = _sample_rows(counts_df, n_keys).selectExpr(
        f"left(key, {_BOUND_CHARACTERS})"
    )
    keys = sorted(key for (key,) in sample_df.collect())
    return sorted({keys[len(keys) * i // n_ranges] for i in range(1, n_ranges) if keys})


def _sample_rows(df: DataFrame, n_rows: int) -> DataFrame:
    sample_size = min(
        _SAMPLES_PER_RANGE * get_shuffle_partitions(df.sparkSession), _MAX_SAMPLES
    )
    return df.sample(sample_size / max(n_rows, sample_size), seed=0)
