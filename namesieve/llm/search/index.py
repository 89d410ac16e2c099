"""An inverted file (IVF) index of embeddings, stored as a table with a column per rotated block."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namesieve.llm.arrays import from_matrix, to_matrix
from namesieve.llm.columns import named
from namesieve.llm.search.codebook import (
    Codebook,
    split_column_blocks,
    fit_codebook,
    fit_centroids,
)
from namesieve.llm.workers import per_group, prepare_workers
from namesieve.sources.folders import store_scratch

_SAMPLE_ROWS_PER_LIST = 128
# Capped because all list centroids are shipped to every task.
_MAX_CENTROID_BYTES = 64 << 20


class VectorIndex(NamedTuple):
    """An IVF index. ``rows`` has ``vec_id``, the original ``vector``, ``list_id`` and blocks."""

    rows: DataFrame
    codebook: Codebook
    list_sizes: np.ndarray


def build_index(
    embeddings: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    n_lists: int | None = None,
    fit_rows: int = 20_000,
    seed: int = 0,
) -> VectorIndex:
    """Index all valid rows into about ``n_lists`` inverted lists (default: sqrt of the row count).

    Group centroids are fitted on a hash-based sample of at most ``fit_rows`` vectors. Each group is
    then split into lists in its own task, with the same sample limit. Rows are dropped if the id
    is null, or if the vector is null, all zeros, or contains a null or non-finite value. Duplicate
    rows are indexed once. Other columns are ignored, and an empty table produces an index that
    returns no results.

    Raises:
        ValueError: the vectors differ in dimension. ``recall.search_table`` handles mixed
            dimensions by indexing each separately.
    """
    prepare_workers(embeddings.sparkSession)
    vectors = filter_valid_vectors(embeddings, vec_id, vector)
    if len(counts := count_by_dimension(vectors) or {1: 0}) > 1:
        raise ValueError(
            f"an index takes vectors of one length; the rows by length are {counts}"
        )
    ((dimensions, n_rows),) = counts.items()

    n_lists = max(
        min(n_lists or isqrt(n_rows), _MAX_CENTROID_BYTES // (4 * dimensions)), 1
    )
    _, sample = sample_vectors(vectors, dimensions, fit_rows, seed)
    codebook = fit_codebook(sample, isqrt(n_lists), seed)
    codebook = _split_groups_into_lists(
        codebook, vectors, max(n_rows / n_lists, 1), fit_rows, seed
    )

    blocks_ddl = ", ".join(f"{name} array<float>" for name in codebook.block_names)
    schema = f"{vectors.schema.toDDL()}, list_id long, {blocks_ddl}"
    rows = vectors.distinct().mapInArrow(partial(_assign_lists, codebook), schema)
    rows = store_scratch(rows, "vector-index")
    list_sizes = np.zeros(len(codebook.centres), np.int64)
    for list_id, size in rows.groupBy("list_id").count().collect():
        list_sizes[list_id] = size
    return VectorIndex(rows, codebook, list_sizes)


def filter_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Select ``vec_id`` and ``vector`` for rows with a non-null id and a finite non-zero vector."""
    vectors = df.select(
        named(vec_id).cast("long").alias("vec_id"), named(vector).alias("vector")
    )
    return vectors.where(
        "vec_id IS NOT NULL AND exists(vector, _x -> _x != 0)"
        " AND forall(vector, _x -> abs(_x) < double('inf'))"
    )


def count_by_dimension(vectors: DataFrame) -> dict[int, int]:
    """Count the rows returned by :func:`filter_valid_vectors` for each vector dimension."""
    return dict(sorted(vectors.groupBy(F.size("vector")).count().collect()))


def sample_vectors(
    vectors: DataFrame, dimensions: int, max_rows: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect a sample of up to ``max_rows`` ids and vectors, independent of partitioning."""
    sample = (
        vectors.orderBy(F.xxhash64(F.lit(seed), "vec_id", "vector"))
        .limit(max_rows)
        .toArrow()
    )
    values = sample["vector"].combine_chunks().flatten().to_numpy()
    return sample["vec_id"].to_numpy(), values.reshape(-1, dimensions).astype(
        np.float64
    )


def _split_groups_into_lists(
    codebook: Codebook,
    vectors: DataFrame,
    rows_per_list: float,
    fit_rows: int,
    seed: int,
) -> Codebook:
    """Split each group into inverted lists of about ``rows_per_list`` rows."""
    stride = max(int(rows_per_list // _SAMPLE_ROWS_PER_LIST), 1)
    row_hash = F.xxhash64(F.lit(seed), "vector")
    downsampled = (
        vectors.where(row_hash % stride == 0)
        .select("vector", row_hash.alias("draw"))
        .distinct()
    )
    schema = "draw long, group long, direction array<float>"
    row_number = F.row_number().over(Window.partitionBy("group").orderBy("draw"))
    sample = (
        downsampled.mapInArrow(partial(_assign_groups, codebook), schema)
        .withColumn("turn", row_number)
        .where(f"turn <= {fit_rows}")
    )
    fit = partial(_fit_list_centroids, rows_per_list / stride, seed)
    fitted = per_group(
        fit, "group long, centre array<float>", sample.groupBy("group")
    ).toArrow()

    if not len(fitted):
        return codebook
    group_ids = fitted["group"].to_numpy()
    centroids = to_matrix(fitted["centre"])
    unsampled = np.setdiff1d(np.arange(len(codebook.groups)), group_ids)
    group_ids = np.append(group_ids, unsampled)
    centroids = np.vstack([centroids, codebook.groups[unsampled]])
    offsets = np.append(0, np.bincount(group_ids).cumsum())
    return codebook._replace(
        centres=centroids[group_ids.argsort(kind="stable")], group_offsets=offsets
    )


def _assign_groups(
    codebook: Codebook, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        unit_vectors = codebook.directions(to_matrix(batch["vector"]))
        columns = [
            batch["draw"],
            codebook.nearest_groups(unit_vectors),
            from_matrix(unit_vectors),
        ]
        yield pa.record_batch(columns, ["draw", "group", "direction"])


def _fit_list_centroids(rows_per_list: float, seed: int, sample: pa.Table) -> pa.Table:
    n_lists = max(round(len(sample) / rows_per_list), 1)
    centroids = fit_centroids(to_matrix(sample["direction"]), n_lists, seed)
    return pa.table(
        {"group": sample["group"][: len(centroids)], "centre": from_matrix(centroids)}
    )


def _assign_lists(
    codebook: Codebook, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch["vector"].flatten().to_numpy().reshape(-1, codebook.dimensions)
        unit_vectors = codebook.directions(vectors)
        list_ids = pa.array(codebook.nearest_lists(unit_vectors))
        yield pa.record_batch(
            [
                *batch.columns,
                list_ids,
                *map(from_matrix, split_column_blocks(unit_vectors)),
            ],
            [*batch.schema.names, "list_id", *codebook.block_names],
        )
