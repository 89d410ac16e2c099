"""Executor-side steps of near-duplicate detection, orchestrated by ``near``."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from namesieve.llm.arrays import dense_codes, from_matrix, to_matrix
from namesieve.llm.dedup.sketches import (
    Shingles,
    SimilarityConfig,
    band_buckets,
    hamming_distances,
    fold_sketches,
    odd_sketches,
)

SKETCH_SCHEMA = "n_shingles long, buckets array<long>, sketch array<long>"
EDGE_SCHEMA = "node long, root long"
CANDIDATE_SCHEMA = (
    "bucket long, low long, high long, node long, label long, block long, side long"
)
WIDE_SKETCH_SCHEMA = "node long, n_shingles long, sketch array<long>"
TILE_ASSIGNMENT_SCHEMA = "tile long, node long, label long, side long"


@dataclass(frozen=True)
class NearDedupSteps:
    """Transformations on Arrow data. A *tile* is a bounded group of texts that one task compares.

    Within a tile, texts with the same ``label`` are already connected, and texts on the same
    ``side`` are compared in another tile, so both kinds of pair are skipped.
    """

    similarity: SimilarityConfig

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` with its shingle count, band buckets and odd sketch; drop rows with no words."""
        for batch in batches:
            shingles = Shingles(batch["text"], self.similarity.shingle_words)
            signatures = shingles.min_hashes(self.similarity.n_samples)
            buckets = band_buckets(signatures, self.similarity.band_rows)
            yield (
                batch.drop_columns(["text"])
                .append_column("n_shingles", pa.array(shingles.sizes))
                .filter(shingles.sizes > 0)
                .append_column("buckets", from_matrix(buckets))
                .append_column("sketch", from_matrix(odd_sketches(signatures)))
            )

    def widen(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` with its wide sketch."""
        for batch in batches:
            shingles = Shingles(batch["text"], self.similarity.shingle_words)
            yield batch.drop_columns(["text"]).append_column(
                "sketch", shingles.wide_sketches()
            )

    def shortlist(self, tile: pa.Table) -> pa.Table:
        """Return one row per text whose odd sketch indicates a possible match in another block."""
        labels, blocks, sides = (
            tile[name].to_numpy() for name in ("label", "block", "side")
        )
        sketches = _Sketches(tile, self.similarity)
        is_candidate = np.zeros(len(tile), bool)
        for row in range(len(tile)):
            if is_candidate[row]:
                continue
            is_eligible = (
                (labels != labels[row])
                & (blocks != blocks[row])
                & (sides != sides[row])
            )
            if len(matches := sketches.plausible(row, np.flatnonzero(is_eligible))):
                is_candidate[row] = is_candidate[matches] = True
        return tile.drop_columns(["n_shingles", "sketch"]).filter(is_candidate)

    def sift(self, assignments: pa.Table) -> pa.Table:
        """Co-locate texts from different tiles whose wide sketches indicate a possible match.

        Emits one row per text for each other ``tile`` that contains a match. The row assigns the
        text to the combined tile for that pair, with its source tile as the ``side``.
        """
        widths = pc.list_value_length(assignments["sketch"]).to_numpy()
        nodes, sizes, labels, sides = (
            assignments[name].to_numpy()
            for name in ("node", "n_shingles", "label", "side")
        )
        tiles, tile_indices = np.unique(
            assignments["tile"].to_numpy(), return_inverse=True
        )
        has_match = np.zeros((len(assignments), len(tiles)), bool)
        for width in np.unique(widths):
            # Compare each pair once, at the width of its narrower sketch.
            rows = np.flatnonzero(widths >= width)
            bitmaps = fold_sketches(assignments["sketch"].take(rows), width)
            is_pending = np.ones(len(rows), bool)
            for i in np.flatnonzero(widths[rows] == width):
                row, is_pending[i] = rows[i], False
                differs = (
                    (labels != labels[row])
                    & (tile_indices != tile_indices[row])
                    & (sides != sides[row])
                )
                is_eligible = is_pending & differs[rows]
                candidates = rows[is_eligible]
                distances = hamming_distances(bitmaps[i], bitmaps[is_eligible])
                max_distances = self.similarity.most_unshared(
                    sizes[row] + sizes[candidates]
                )
                matches = candidates[distances <= max_distances]
                has_match[row, tile_indices[matches]] = has_match[
                    matches, tile_indices[row]
                ] = True
        rows, matched_tile_indices = np.nonzero(has_match)
        source_tiles = tiles[tile_indices[rows]]
        pair_tiles = source_tiles ^ tiles[matched_tile_indices]
        return pa.table(
            {
                "tile": pair_tiles,
                "node": nodes[rows],
                "label": labels[rows],
                "side": source_tiles,
            }
        )

    def link(self, tile: pa.Table) -> pa.Table:
        """Verify a tile's candidate pairs on their full shingle sets, skipping connected pairs.

        Returns one edge per merged label, to the label of the highest-weight text in its component.
        """
        tile = tile.sort_by([("weight", "descending"), ("node", "descending")])
        labels = tile["label"].to_numpy()
        sides = tile["side"].to_numpy()
        sketches = _Sketches(tile, self.similarity)
        codes = dense_codes(labels)

        @cache
        def get_shingles() -> Shingles:
            return Shingles(
                tile["text"].combine_chunks(), self.similarity.shingle_words
            )

        groups = codes.copy()
        for row in range(len(tile) - 1):
            is_eligible = (groups[row:] != groups[row]) & (sides[row:] != sides[row])
            if len(
                candidates := sketches.plausible(row, row + np.flatnonzero(is_eligible))
            ):
                intersection = get_shingles().intersections(row, candidates)
                union = sketches.sizes[row] + sketches.sizes[candidates] - intersection
                matched_groups = groups[
                    [
                        row,
                        *candidates[
                            100 * intersection >= self.similarity.percent * union
                        ],
                    ]
                ]
                groups[np.isin(groups, matched_groups)] = matched_groups.min()

        first_rows = np.unique(codes, return_index=True)[1]
        merged_rows = first_rows[groups[first_rows] != codes[first_rows]]
        return pa.table(
            {
                "node": labels[merged_rows],
                "root": labels[first_rows[groups[merged_rows]]],
            }
        )


class _Sketches:
    def __init__(self, tile: pa.Table, similarity: SimilarityConfig):
        self.sizes = tile["n_shingles"].to_numpy()
        self._bitmaps = to_matrix(tile["sketch"])
        self._similarity = similarity

    def plausible(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that could match ``row``, based on set sizes and odd sketches."""
        size = self.sizes[row]
        candidate_sizes = self.sizes[candidates]
        config = self._similarity
        candidates = candidates[
            100 * np.minimum(size, candidate_sizes)
            >= config.percent * np.maximum(size, candidate_sizes)
        ]
        estimates = config.estimate(
            hamming_distances(self._bitmaps[row], self._bitmaps[candidates])
        )
        return candidates[estimates >= config.least_estimate]
