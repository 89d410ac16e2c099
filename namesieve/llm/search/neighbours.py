"""Batch approximate nearest neighbour (ANN) search by inner product."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namesieve.functions.constants import constant_array
from namesieve.llm.arrays import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    to_matrix,
)
from namesieve.llm.search.codebook import Codebook
from namesieve.llm.search.index import VectorIndex, filter_valid_vectors
from namesieve.llm.search.scan import (
    RESULT_SCHEMA,
    DimensionScan,
    compute_pruning_thresholds,
)
from namesieve.operators.joins import Lookup
from namesieve.session import get_shuffle_partitions
from namesieve.sources.folders import store_scratch

# Number of (query, list) pairs ranked at a time.
_MAX_SIMILARITIES_PER_BATCH = 1 << 21
# Larger than any segment count, and prime so that a segment's replicas go to different tasks.
_TILES_PER_REPLICA = 2**31 - 1


@dataclass(frozen=True)
class SearchConfig:
    """Parameters for searching a vector index.

    Attributes:
        k: number of neighbours to return per query.
        n_probes: number of nearest lists to probe per query; see ``recall.probes_for_recall``.
        significance: probability that a single pruning test discards a borderline true neighbour.
        segment_rows: approximate number of indexed rows a task holds in memory.
        block_queries: number of queries a task processes at a time.
    """

    k: int
    n_probes: int
    significance: float = 0.002
    segment_rows: int = 16_384
    block_queries: int = 1024


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    config: SearchConfig,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score`` for each neighbour.

    Each query returns ``k`` rows, or all available rows if fewer, excluding its own id. Ties go to
    the smaller id. Queries that are invalid or have the wrong dimension return no rows, and queries
    that share an id are ranked together.

    The inverted lists are concatenated, keeping nearby lists together, and split into equal-sized
    segments, so a skewed list is spread over many tasks. A task holds one segment in memory and
    streams the queries that probe it. Only hot segments, with over twice the average query load,
    are replicated to spread that load, so the index rows shuffled stay below twice the index size
    regardless of the number of queries.
    """
    vectors = filter_valid_vectors(queries, vec_id, vector)
    vectors = vectors.where(F.size("vector") == index.codebook.dimensions).distinct()
    thresholds = compute_pruning_thresholds(
        index.codebook.dimensions, config.significance
    )
    scan = DimensionScan(index.codebook, config.k, thresholds, config.block_queries)
    n_partitions = get_shuffle_partitions(queries.sparkSession)
    tiles = (
        _assign_tiles(index, vectors, config)
        .repartitionById(n_partitions, F.expr(f"CAST(tile % {n_partitions} AS int)"))
        .sortWithinPartitions("tile", F.isnotnull("probes"))
    )
    return top_k_per_query(tiles.mapInArrow(scan.search_tiles, RESULT_SCHEMA), config.k)


def top_k_per_query(results: DataFrame, k: int) -> DataFrame:
    """Rank the partial results from all tasks and keep the top ``k`` per query."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return results.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        f"rank <= {k}"
    )


def _assign_tiles(
    index: VectorIndex, queries: DataFrame, config: SearchConfig
) -> DataFrame:
    """Union indexed rows and queries (with ``probes``), adding a ``tile`` key to co-locate them."""
    router = _QueryRouter(index.codebook, index.list_sizes, config)
    schema = f"{queries.schema.toDDL()}, segment long, probes array<long>"
    routed = store_scratch(queries.mapInArrow(router.route, schema), "routes")

    n_segments = int(index.list_sizes.sum()) // config.segment_rows + 1
    queries_per_replica = max(
        2 * routed.count() // n_segments + 1, config.block_queries
    )
    n_replicas = F.ceil(F.count("*") / queries_per_replica).alias("n_copies")
    replica_counts = Lookup(routed.groupBy("segment").agg(n_replicas), ["segment"])
    salted_queries = replica_counts.attach(routed, ["segment"], "demand").withColumn(
        "copy", F.pmod(F.xxhash64("vec_id"), "demand.n_copies")
    )
    segments = replica_counts.attach(
        _assign_segments(index, config.segment_rows), ["segment"], "demand"
    )
    replicas = segments.withColumn(
        "copy", F.expr("explode(sequence(0, demand.n_copies - 1))")
    )
    combined = replicas.unionByName(salted_queries, allowMissingColumns=True)
    tile = F.col("copy") * _TILES_PER_REPLICA + F.col("segment")
    return combined.withColumn("tile", tile).drop("segment", "demand", "copy")


def _assign_segments(index: VectorIndex, segment_rows: int) -> DataFrame:
    """Assign each row a ``segment`` by hashing it to a position within its list's offset range."""
    start, size = (
        F.get(constant_array(values.tolist(), "bigint"), F.col("list_id").cast("int"))
        for values in (lengths_to_offsets(index.list_sizes), index.list_sizes)
    )
    with_position = index.rows.withColumn(
        "place", start + F.pmod(F.xxhash64("vec_id", "vector"), size)
    )
    return with_position.withColumn(
        "segment", F.expr(f"place DIV {segment_rows}")
    ).drop("place")


@dataclass(frozen=True)
class _QueryRouter:
    codebook: Codebook
    list_sizes: np.ndarray
    search: SearchConfig

    def route(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit a row per query and probed segment, with the lists to probe there, nearest first."""
        batch_size = _MAX_SIMILARITIES_PER_BATCH // len(self.list_sizes) + 1
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                yield self._route(batch.slice(start, batch_size))

    def _route(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        query_idx, list_ids = self._probes(to_matrix(batch["vector"]))
        offsets = lengths_to_offsets(self.list_sizes)
        first, last = (
            np.array([offsets[list_ids], offsets[list_ids + 1] - 1])
            // self.search.segment_rows
        )
        n_segments = last - first + 1
        route_keys = np.repeat(query_idx, n_segments) << 32 | concat_ranges(
            first, n_segments
        )
        order = np.argsort(route_keys, kind="stable")
        key_offsets = run_offsets(route_keys[order])
        route_keys = route_keys[order[key_offsets[:-1]]]
        return (
            batch.take(route_keys >> 32)
            .append_column("segment", pa.array(route_keys & 0xFFFFFFFF))
            .append_column(
                "probes",
                list_array(np.repeat(list_ids, n_segments)[order], key_offsets),
            )
        )

    def _probes(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query index, list id) pairs to probe.

        Each query probes its ``n_probes`` nearest lists, plus as many more as needed to cover ``k``
        rows other than itself.
        """
        ranked_lists = np.argsort(
            -self.codebook.affinities(self.codebook.directions(vectors))
        )
        sizes = self.list_sizes[ranked_lists]
        should_probe = sizes.cumsum(axis=1) - sizes <= self.search.k
        should_probe[:, : self.search.n_probes] = True
        query_idx, ranks = np.nonzero(should_probe & (sizes > 0))
        return query_idx, ranked_lists[query_idx, ranks]
