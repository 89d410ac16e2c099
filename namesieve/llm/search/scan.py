"""Adaptive dimension sampling (ADSampling; Gao and Long, 2023) for maximum inner product search.

A candidate can beat a query's current k-th best only if their unit vectors lie within some radius.
After a random rotation, the fraction of a squared distance in the first ``d`` of ``D`` dimensions
follows Beta(d/2, (D-d)/2), regardless of the data. After each block of dimensions, the scan tests
the hypothesis "within that radius" and prunes the candidate if the partial distance rejects it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from namesieve.llm.arrays import (
    flatten_lists,
    offsets_to_row_indices,
    run_offsets,
    is_run_start,
    to_matrix,
)
from namesieve.llm.search.codebook import (
    BLOCK_DIMENSIONS,
    Codebook,
    split_column_blocks,
    lengths,
)

RESULT_SCHEMA = "query_id long, vec_id long, score double"

_CANDIDATE_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 4096
# Distances accumulate in float32, so candidates within this tolerance are never pruned.
_ROUNDING_TOLERANCE = 1e-5
# Above this fraction of remaining pairs, one dense matmul is cheaper than gathering them.
_DENSITY_THRESHOLD = 1 / 8


def compute_pruning_thresholds(
    dimensions: int, significance: float
) -> tuple[float, ...]:
    """Return the ``1 - significance`` quantile of the squared-distance share after each block."""
    rng = np.random.default_rng(0)
    samples = [
        rng.beta(n_scanned / 2, (dimensions - n_scanned) / 2, 200_000)
        for n_scanned in range(BLOCK_DIMENSIONS, dimensions, BLOCK_DIMENSIONS)
    ]
    return (
        *(
            float(np.quantile(s, 1 - significance)) if significance else 1.0
            for s in samples
        ),
        1.0,
    )


class VectorBatch:
    """An Arrow table's ``vec_id`` and ``vector`` columns as NumPy arrays, with rotated blocks."""

    def __init__(self, rows: pa.Table, codebook: Codebook):
        self.ids = rows["vec_id"].to_numpy()
        self.originals = to_matrix(rows["vector"])
        self.lengths = lengths(self.originals)
        if codebook.block_names[0] in rows.column_names:
            self.blocks = [to_matrix(rows[name]) for name in codebook.block_names]
        else:
            self.blocks = split_column_blocks(codebook.directions(self.originals))
        self.squares = [np.square(block).sum(axis=1) for block in self.blocks]


class TopKCandidates:
    """The running top ``k`` candidates per query, by descending score and then ascending id."""

    def __init__(self, n_queries: int, k: int):
        self.scores = np.full((n_queries, k), -np.inf)
        self.ids = np.zeros((n_queries, k), np.int64)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        affected = np.unique(query_idx)
        k = self.scores.shape[1]
        query_idx = np.append(np.repeat(affected, k), query_idx)
        ids = np.append(self.ids[affected], ids)
        scores = np.append(self.scores[affected], scores)
        order = np.lexsort((ids, -scores, query_idx))
        top_idx = order[
            np.searchsorted(query_idx[order], affected)[:, None] + np.arange(k)
        ]
        self.scores[affected], self.ids[affected] = scores[top_idx], ids[top_idx]

    def table(self, query_ids: np.ndarray) -> pa.Table:
        is_filled = self.scores > -np.inf
        columns = (
            query_ids[is_filled.nonzero()[0]],
            self.ids[is_filled],
            self.scores[is_filled],
        )
        return pa.table(columns, ["query_id", "vec_id", "score"])


@dataclass(frozen=True)
class DimensionScan:
    """Searches index segments, processing any number of queries per segment in batches."""

    codebook: Codebook
    k: int
    limits: tuple[float, ...]
    block_queries: int = 1024

    def search_tiles(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Search each tile. Input must be grouped by ``tile``, with segment rows before queries."""
        for _, tile_batches in groupby(_split_batches_by_tile(batches), itemgetter(0)):
            segment_batches, candidates = [], None
            for _, is_query, batch in tile_batches:
                if not is_query:
                    segment_batches.append(batch)
                elif segment_batches:
                    if candidates is None:
                        sort_keys = [("list_id", "ascending"), ("vec_id", "ascending")]
                        rows = pa.Table.from_batches(segment_batches).sort_by(sort_keys)
                        candidates = VectorBatch(rows, self.codebook)
                        list_ids = rows["list_id"].to_numpy()
                    for start in range(0, len(batch), self.block_queries):
                        query_batch = batch.slice(start, self.block_queries)
                        yield from self._search(
                            candidates, list_ids, query_batch
                        ).to_batches()

    def _search(
        self, candidates: VectorBatch, list_ids: np.ndarray, query_batch: pa.RecordBatch
    ) -> pa.Table:
        """Return each query's top ``k`` from the lists in its ``probes``, with exact scores."""
        queries = VectorBatch(query_batch.select(["vec_id", "vector"]), self.codebook)
        top_k = TopKCandidates(len(query_batch), self.k)
        for query_idx, candidate_idx in _iter_probed_lists(
            list_ids, query_batch["probes"]
        ):
            kth_scores = top_k.scores[query_idx, -1]
            query_idx, candidate_idx = self.survivors(
                queries, query_idx, candidates, candidate_idx, kth_scores
            )
            scores = inner_products(
                queries.originals, query_idx, candidates.originals, candidate_idx
            )
            top_k.offer(query_idx, candidates.ids[candidate_idx], scores)
        return top_k.table(queries.ids)

    def survivors(
        self,
        queries: VectorBatch,
        query_idx: np.ndarray,
        candidates: VectorBatch,
        candidate_idx: np.ndarray,
        kth_scores: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return non-self (query, candidate) index pairs that may reach the query's k-th score."""
        min_cosines = (
            kth_scores[:, None]
            / queries.lengths[query_idx, None]
            / candidates.lengths[candidate_idx]
        )
        is_not_self = queries.ids[query_idx, None] != candidates.ids[candidate_idx]
        rows, columns = np.nonzero(
            is_not_self & (min_cosines <= 1 + _ROUNDING_TOLERANCE)
        )
        sq_radii = 2 - 2 * np.minimum(min_cosines[rows, columns], 1)
        sq_dists = np.zeros(len(rows), np.float32)
        for block, threshold in enumerate(self.limits):
            left = queries.blocks[block][query_idx]
            right = candidates.blocks[block][candidate_idx]
            sq_norms = (
                queries.squares[block][query_idx],
                candidates.squares[block][candidate_idx],
            )
            if len(rows) > _DENSITY_THRESHOLD * min_cosines.size:
                sq_dists += (np.add.outer(*sq_norms) - 2 * left @ right.T)[
                    rows, columns
                ]
            else:
                products = np.einsum("ij,ij->i", left[rows], right[columns])
                sq_dists += sq_norms[0][rows] + sq_norms[1][columns] - 2 * products
            keep_idx = np.flatnonzero(
                sq_dists <= threshold * sq_radii + _ROUNDING_TOLERANCE
            )
            rows, columns, sq_radii, sq_dists = (
                a[keep_idx] for a in (rows, columns, sq_radii, sq_dists)
            )
        return query_idx[rows], candidate_idx[columns]


def inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute float64 inner products, summing in order so that identical vectors tie exactly."""
    products = np.empty(len(left_rows))
    for start in range(0, len(products), _PAIR_BATCH_SIZE):
        chunk = slice(start, start + _PAIR_BATCH_SIZE)
        terms = np.multiply(
            left[left_rows[chunk]], right[right_rows[chunk]], dtype=np.float64
        )
        products[chunk] = terms.cumsum(axis=1)[:, -1]
    return products


def _split_batches_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Yield ``(tile, is_query, batch)``, splitting where the tile changes or its queries start."""
    for batch in batches:
        keys = 2 * batch["tile"].to_numpy() + np.asarray(batch["probes"].is_valid())
        for start, end in pairwise(run_offsets(keys)):
            yield *divmod(keys[start], 2), batch[start:end]


def _iter_probed_lists(
    list_ids: np.ndarray, probes: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query indices, candidate indices) for each probed list.

    Each query's nearest list comes first, to tighten its pruning bound early.
    """
    probed_lists, offsets = flatten_lists(probes)
    query_idx = offsets_to_row_indices(offsets)
    sort_keys = np.where(is_run_start(query_idx), 0, 1 << 32) | probed_lists
    order = np.argsort(sort_keys, kind="stable")
    for run_start, run_end in pairwise(run_offsets(sort_keys[order])):
        start, end = np.searchsorted(
            list_ids, probed_lists[order[run_start]] + np.arange(2)
        )
        for offset in range(start, end, _CANDIDATE_BATCH_SIZE):
            yield query_idx[order[run_start:run_end]], np.arange(
                offset, min(offset + _CANDIDATE_BATCH_SIZE, end)
            )
