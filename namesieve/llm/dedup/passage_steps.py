"""Executor-side steps of passage deduplication, orchestrated by ``passages``."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from namesieve.llm.arrays import (
    binary_array,
    dense_codes,
    flatten_bytes,
    flatten_lists,
    hash_isin,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    is_run_start,
)
from namesieve.llm.dedup.anchors import Stretches, find_segments
from namesieve.llm.dedup.census import AnchorCounts
from namesieve.llm.dedup.suffix_sort import sort_suffixes

CONTEXT_SCHEMA = (
    "key long, block long, number long, doc_id long, anchor_at long, context binary"
)
REPEAT_SCHEMA = "block long, numbers array<long>, starts array<long>, ends array<long>"
RESULT_SCHEMA = "spans array<struct<start: long, end: long>>, kept binary"


class _Block:
    """A block of documents in a deterministic order: sorted by id, with nulls last.

    ``is_copy`` flags exact duplicates of an earlier document, which don't need to be searched.
    """

    def __init__(self, rows: pa.Table, doc_id: str, text: str):
        self.rows = rows.sort_by([(doc_id, "ascending"), (text, "ascending")])
        self.number = rows["block"][0].as_py()
        self.doc_ids = self.rows[doc_id].drop_null().cast(pa.int64()).to_numpy()
        texts = self.rows[text].fill_null("").combine_chunks()
        self.data, self.offsets = flatten_bytes(texts)
        self.is_copy = _has_earlier(texts[: len(self.doc_ids)], self.doc_ids)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


class _CandidateSegments(NamedTuple):
    """A block's segments with a shared anchor. Identical segments have the same id in ``numbers``.

    For each id, ``firsts`` holds the index of its first segment and ``contents`` holds its bytes.
    """

    stretches: Stretches
    is_hot: np.ndarray
    numbers: np.ndarray
    firsts: np.ndarray
    contents: list[bytes]


@dataclass(frozen=True)
class PassageSteps:
    """Transformations on Arrow tables, listed in execution order."""

    row_schema: pa.Schema
    doc_id: str
    text: str
    window: int
    n_buckets: int
    hot_variety: int
    whole_characters: bool

    def tally(self, rows: pa.Table) -> AnchorCounts:
        """Return one block's anchors, each with a repeat flag and its distinct segment count minus one."""
        block = _Block(rows, self.doc_id, self.text)
        segments = self._stretches(block)
        anchors, counts = np.unique(segments.anchors, return_counts=True)
        repeated = segments.take(hash_isin(segments.anchors, anchors[counts > 1]))
        variant_anchors = repeated.anchors[
            np.unique(repeated.digests, return_index=True)[1]
        ]
        n_variants = np.bincount(
            np.searchsorted(anchors, variant_anchors), minlength=len(anchors)
        )
        return AnchorCounts(
            block.number, anchors, counts > 1, np.maximum(n_variants - 1, 0)
        )

    def contexts(self, rows: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Return the bytes and first document id of each distinct candidate segment in one block.

        The ``key`` is the anchor or, for a window with a hot anchor, a negative hash of its bytes.
        """
        block = _Block(rows, self.doc_id, self.text)
        candidates = self._suspects(block, shared_anchors)
        starts, _, anchor_starts, keys, _ = candidates.stretches.take(candidates.firsts)
        contexts = pa.array(candidates.contents, pa.binary())
        is_hot = candidates.is_hot[candidates.firsts]
        keys[is_hot] = [
            ~(xxh3_64_intdigest(c) >> 1) for c in contexts.filter(is_hot).to_pylist()
        ]
        return pa.table(
            {
                "key": keys,
                "block": np.full(len(keys), block.number),
                "number": np.arange(len(keys)),
                "doc_id": block.doc_ids[block.rows_at(starts)],
                "anchor_at": anchor_starts - starts,
                "context": contexts,
            }
        )

    def repeats(self, contexts: pa.Table) -> pa.Table:
        """Find the range of each context in one bucket that repeats windows from earlier documents.

        Suffixes are sorted both forward and backward from each anchor. Two windows are equal if
        the two LCP arrays show that their contexts match far enough in both directions.
        """
        contexts = _filter_comparable_contexts(contexts)
        data, offsets = flatten_bytes(contexts["context"])
        groups = run_offsets(contexts["key"].to_numpy())
        doc_ids = contexts["doc_id"].to_numpy()
        anchor_offsets = contexts["anchor_at"].to_numpy()
        anchors = offsets[:-1] + anchor_offsets
        lengths = np.diff(offsets)
        forward = sort_suffixes(data, anchors, offsets[1:], groups)
        backward = sort_suffixes(
            data[::-1], len(data) - anchors, len(data) - offsets[:-1], groups
        )

        starts = lengths.copy()
        ends = np.zeros_like(lengths)
        for prefix_length in range(anchor_offsets.max(initial=-1) + 1):
            window_starts = anchor_offsets - prefix_length
            valid_rows = np.flatnonzero(
                (window_starts >= 0) & (window_starts + self.window <= lengths)
            )
            classes = backward.classes(prefix_length) << 32 | forward.classes(
                self.window - prefix_length
            )
            duplicate_rows = valid_rows[
                _has_earlier(classes[valid_rows], doc_ids[valid_rows])
            ]
            starts[duplicate_rows] = window_starts[duplicate_rows]
            ends[duplicate_rows] = np.maximum(
                ends[duplicate_rows], window_starts[duplicate_rows] + self.window
            )
        blocks = contexts["block"].to_numpy()
        segment_ids = contexts["number"].to_numpy()
        matched_rows = np.flatnonzero(ends)
        matched_rows = matched_rows[
            np.lexsort((segment_ids[matched_rows], blocks[matched_rows]))
        ]
        runs = run_offsets(blocks[matched_rows])
        list_columns = (
            list_array(column[matched_rows], runs)
            for column in (segment_ids, starts, ends)
        )
        names = ["block", "numbers", "starts", "ends"]
        return pa.table([np.unique(blocks[matched_rows]), *list_columns], names)

    def earliest(self, contexts: pa.Table) -> pa.Table:
        """Return the hot-anchor windows in one bucket that no earlier document in it contains."""
        hot_windows = contexts.filter(pc.less(contexts["key"], 0))
        return hot_windows.filter(
            ~_has_earlier(
                hot_windows["context"].combine_chunks(),
                hot_windows["doc_id"].to_numpy(),
            )
        )

    def cut(self, rows: pa.Table, matches: pa.Table) -> pa.Table:
        """Add duplicate spans and remaining text to a block, given its shared anchors and ``repeats``."""
        block = _Block(rows, self.doc_id, self.text)
        starts, ends = self._covered(block, matches)
        row_indices = block.rows_at(starts)
        if self.whole_characters:
            starts = np.maximum(
                _align_to_char_boundary(block.data, starts, -1),
                block.offsets[row_indices],
            )
            ends = np.minimum(
                _align_to_char_boundary(block.data, ends, 1),
                block.offsets[row_indices + 1],
            )

        is_span_start = is_run_start(row_indices)
        is_span_start[1:] |= starts[1:] > ends[:-1]
        starts, ends, row_indices = (
            starts[is_span_start],
            ends[np.roll(is_span_start, -1)],
            row_indices[is_span_start],
        )
        span_offsets = np.searchsorted(row_indices, np.arange(len(block.offsets)))
        spans = [
            pa.array(positions - block.offsets[row_indices])
            for positions in (starts, ends)
        ]
        spans = list_array(
            pa.StructArray.from_arrays(spans, ["start", "end"]), span_offsets
        )

        deduplicated = np.concatenate(
            np.split(block.data, np.column_stack([starts, ends]).ravel())[::2]
        )
        deduplicated = binary_array(
            deduplicated,
            block.offsets - lengths_to_offsets(ends - starts)[span_offsets],
        )
        # Spark passes timestamps in the session time zone, but only accepts them back in UTC.
        input_rows = block.rows.drop_columns("block").cast(self.row_schema)
        return input_rows.append_column("spans", spans).append_column(
            "kept", deduplicated
        )

    def _covered(
        self, block: _Block, matches: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte ranges of exact duplicate documents and of each candidate's repeated part.

        The whole segment counts as repeated if an earlier document in this block also contains it.
        """
        candidates = self._suspects(block, matches)
        segment_ids, *bounds = (
            flatten_lists(matches[name])[0] for name in ("numbers", "starts", "ends")
        )
        relative_bounds = np.zeros((2, len(candidates.firsts)), np.int64)
        relative_bounds[:, segment_ids] = bounds

        starts, ends, *_ = candidates.stretches
        doc_ids = block.doc_ids[block.rows_at(starts)]
        is_duplicate = doc_ids > doc_ids[candidates.firsts][candidates.numbers]
        bounds = np.where(
            is_duplicate,
            [starts, ends],
            starts + relative_bounds[:, candidates.numbers],
        )
        duplicate_rows = np.flatnonzero(block.is_copy)
        starts, ends = np.hstack(
            [bounds, block.offsets[[duplicate_rows, duplicate_rows + 1]]]
        )
        has_min_length = ends - starts >= self.window
        return np.sort(starts[has_min_length]), np.sort(ends[has_min_length])

    def _suspects(self, block: _Block, shared_anchors: pa.Table) -> _CandidateSegments:
        """Select candidate segments, splitting hot-anchor segments into single windows to avoid skew."""
        segments = self._stretches(block)
        segments = segments.take(
            hash_isin(segments.anchors, pc.list_flatten(shared_anchors["anchors"]))
        )
        is_hot = hash_isin(
            segments.anchors, pc.list_flatten(shared_anchors["hot_anchors"])
        )
        n_parts = np.where(is_hot, segments.ends - segments.starts - self.window + 1, 1)
        source_indices = offsets_to_row_indices(lengths_to_offsets(n_parts))
        starts = concat_ranges(segments.starts, n_parts)
        segments = segments.take(source_indices)
        is_hot = is_hot[source_indices]
        ends = np.where(is_hot, starts + self.window, segments.ends)

        text, id_by_content = block.data.tobytes(), {}
        parts = map(text.__getitem__, map(slice, starts.data, ends.data))
        segment_ids = np.fromiter(
            (id_by_content.setdefault(part, len(id_by_content)) for part in parts),
            np.int64,
        )
        first_indices = np.flatnonzero(is_run_start(np.maximum.accumulate(segment_ids)))
        segments = segments._replace(starts=starts, ends=ends)
        return _CandidateSegments(
            segments, is_hot, segment_ids, first_indices, list(id_by_content)
        )

    def _stretches(self, block: _Block) -> Stretches:
        """Return the segments of documents that have an id and are not exact duplicates.

        Each anchor is reduced to a bucket id and the lower 32 bits of its hash.
        """
        doc_offsets = block.offsets[: len(block.doc_ids) + 1]
        segments = Stretches.join(find_segments(block.data, doc_offsets, self.window))
        segments = segments.take(~block.is_copy[block.rows_at(segments.starts)])
        buckets = (segments.anchors >> 32) % self.n_buckets
        return segments._replace(anchors=buckets << 32 | segments.anchors & 0xFFFFFFFF)


def _filter_comparable_contexts(contexts: pa.Table) -> pa.Table:
    """Return the contexts whose key occurs more than once, sorted by key."""
    contexts = contexts.sort_by("key")
    sizes = np.diff(run_offsets(contexts["key"].to_numpy()))
    return contexts.filter(np.repeat(sizes > 1, sizes))


def _has_earlier(classes: np.ndarray | pa.Array, doc_ids: np.ndarray) -> np.ndarray:
    """Flag each element whose equivalence class contains a smaller document id."""
    codes = dense_codes(classes)
    min_doc_ids = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return min_doc_ids[codes] < doc_ids


def _align_to_char_boundary(
    data: np.ndarray, positions: np.ndarray, direction: int
) -> np.ndarray:
    """Move positions in ``direction`` past UTF-8 continuation bytes (at most three in a row)."""
    for _ in range(3):
        is_continuation = (positions < len(data)) & (
            data.take(positions, mode="clip") & 0xC0 == 0x80
        )
        positions = positions + direction * is_continuation
    return positions
