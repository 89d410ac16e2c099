"""Quality classifier features: text structure statistics, hashed metadata and hashed words."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from namesieve.llm.arrays import (
    TokenizedTexts,
    dense_codes,
    distinct_per_row,
    flatten_bytes,
    flatten_lists,
    split_lines,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    split_words,
)
from namesieve.llm.quality.machine import SparseRows

# Each class's fraction of a text is a statistic. All other bytes form one additional class.
_CHARACTER_CLASSES = (
    *(string.ascii_lowercase, string.ascii_uppercase, string.digits, string.whitespace),
    *(".", ",;:", "!?", "\"'()-", "#$%&*+/<=>@[\\]^_`{|}~"),
)
_BYTE_TO_CLASS = np.zeros(256, np.int64)
for _kind, _characters in enumerate(_CHARACTER_CLASSES, 1):
    _BYTE_TO_CLASS[list(_characters.encode())] = _kind

# Feature index layout: statistics, a constant bias term, metadata buckets, word buckets.
N_STATISTICS = 9 + len(_CHARACTER_CLASSES) + 1
_METADATA_BUCKETS = 1 << 10
_WORD_BUCKETS = 1 << 16
_METADATA_OFFSET = N_STATISTICS + 1
_WORD_OFFSET = _METADATA_OFFSET + _METADATA_BUCKETS
N_FEATURES = _WORD_OFFSET + _WORD_BUCKETS


def extract_text_features(texts: pa.Array, metadata: pa.ListArray) -> SparseRows:
    """Build a sparse feature row from each text and its metadata hashes.

    Every row starts with all the statistics. Word counts are log-scaled and L2-normalized, so long
    and short texts carry equal weight.
    """
    words, n_texts = split_words(texts), len(texts)
    dense = np.column_stack([_compute_statistics(texts, words), np.ones(n_texts)])
    feature_indices = np.tile(np.arange(_METADATA_OFFSET), n_texts)
    statistics = SparseRows(
        feature_indices, dense.ravel(), np.arange(n_texts + 1) * _METADATA_OFFSET
    )

    hashes, offsets = flatten_lists(metadata)
    buckets, counts, offsets = distinct_per_row(hashes % _METADATA_BUCKETS, offsets)
    categories = SparseRows(_METADATA_OFFSET + buckets, counts, offsets)

    buckets, counts, offsets = distinct_per_row(
        words.hashes() % _WORD_BUCKETS, words.offsets
    )
    log_counts = np.log1p(counts)
    row_indices = offsets_to_row_indices(offsets)
    norms = np.sqrt(np.bincount(row_indices, np.square(log_counts)))
    return _hstack_sparse(
        statistics,
        categories,
        SparseRows(_WORD_OFFSET + buckets, log_counts / norms[row_indices], offsets),
    )


def _compute_statistics(texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
    """Compute log-scaled sizes and square roots of ratios. The root spreads out small ratios."""
    lines, (data, offsets) = split_lines(texts), flatten_bytes(texts)
    n_bytes, n_words, n_lines = (
        np.maximum(np.diff(bounds), 1)
        for bounds in (offsets, words.offsets, lines.offsets)
    )
    # Reset the previous word at the start of each text so bigrams don't span texts.
    previous_codes = np.append(-1, words.codes).astype(np.int64)
    previous_codes[words.offsets] = -1
    bigrams = dense_codes(previous_codes[:-1] << 32 | words.codes)
    _, counts, count_offsets = distinct_per_row(words.codes, words.offsets)
    n_classes = len(_CHARACTER_CLASSES) + 1
    class_counts = np.bincount(
        offsets_to_row_indices(offsets) * n_classes + _BYTE_TO_CLASS[data],
        minlength=len(texts) * n_classes,
    )
    sizes = [n_words, n_lines, n_bytes / n_words, n_words / n_lines]
    ratios = [
        row_sums(counts - 1, count_offsets) / n_words,
        row_sums(counts * (counts - 1), count_offsets) / n_words / n_words,
        row_sums(previous_codes[:-1] == words.codes, words.offsets) / n_words,
        _count_repeats(bigrams, words.offsets) / n_words,
        _count_repeats(lines.codes, lines.offsets) / n_lines,
        *(class_counts.reshape(-1, n_classes).T / n_bytes),
    ]
    return np.column_stack([*np.log(sizes), *np.sqrt(ratios)])


def _count_repeats(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the duplicate codes in each row, excluding first occurrences."""
    return np.diff(offsets) - np.diff(distinct_per_row(codes, offsets)[2])


def _hstack_sparse(*blocks: SparseRows) -> SparseRows:
    offsets = sum(block.offsets for block in blocks)
    features = np.empty(offsets[-1], np.int32)
    values = np.empty(offsets[-1], np.float32)
    write_offsets = offsets[:-1].copy()
    for block in blocks:
        lengths = np.diff(block.offsets)
        entry_indices = concat_ranges(write_offsets, lengths)
        features[entry_indices], values[entry_indices] = block.features, block.values
        write_offsets += lengths
    return SparseRows(features, values, offsets)
