"""Word shingles, MinHash LSH bands, and odd sketches of MinHash signatures.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per sample. Shared samples cancel
when two sketches are XORed, so the Hamming distance estimates how many samples differ. It is
accurate when few differ, which is the case that matters, and needs a tenth of a signature's space.

A *wide* sketch uses every shingle as a sample and grows with the text. The Hamming distance between
two wide sketches is a lower bound on the symmetric difference, so it gives no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from namesieve.llm.arrays import (
    dense_codes,
    distinct_per_row,
    flatten_lists,
    list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    split_words,
)

SKETCH_BITS = 1024
# Prune a pair only if its sketch distance is this many standard deviations above the expected one.
_SKETCH_DEVIATIONS = 6
# Minimum bits per shingle in a wide sketch; enough to distinguish a similarity of 0.77 from 0.8.
_BITS_PER_SHINGLE = 3


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Attributes:
        shingle_words: number of words per shingle.
        percent: minimum Jaccard similarity between two shingle sets, as a percentage.
        band_rows: number of MinHash samples per band.
        miss_rate: probability that a pair exactly at ``percent`` shares no band. It determines the
            number of bands, and drops steeply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )

    @cached_property
    def n_bands(self) -> int:
        band_miss_prob = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    @property
    def n_samples(self) -> int:
        return self.n_bands * self.band_rows

    def estimate(self, distance: np.ndarray | float) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        parity_bias = np.maximum(
            1 - 2 * np.float32(distance) / SKETCH_BITS, 1 / SKETCH_BITS
        )
        return 1 + SKETCH_BITS / (4 * self.n_samples) * np.log(parity_bias)

    @cached_property
    def least_estimate(self) -> float:
        """The lowest estimate expected for a similar pair. Pairs above it need an exact check."""
        threshold = self.percent / 100
        n_flips = 2 * self.n_samples * (1 - threshold)
        parity_bias = math.exp(-2 * n_flips / SKETCH_BITS)
        sampling_variance = 2 * n_flips * threshold * parity_bias**2
        collision_variance = (
            SKETCH_BITS / 4 * (1 - parity_bias**2) - n_flips * parity_bias**2
        )
        margin = _SKETCH_DEVIATIONS * (
            math.sqrt(sampling_variance + collision_variance) + 1
        )
        return float(self.estimate(SKETCH_BITS / 2 * (1 - parity_bias) + margin))

    def most_unshared(self, summed_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between two similar sets."""
        return summed_sizes * (100 - self.percent) // (100 + self.percent)


class Shingles:
    """Word shingles for a batch of texts. A text with words, but too few, is a single shingle."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        self._words = split_words(texts)
        self._width = shingle_words
        n_words = np.diff(self._words.offsets)
        counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
        self._offsets, self._starts = lengths_to_offsets(counts), concat_ranges(
            self._words.offsets[:-1], counts
        )
        self._n_words = np.repeat(n_words, counts)
        self._members, _, self._set_offsets = distinct_per_row(
            self._codes, self._offsets
        )
        self.sizes = np.diff(self._set_offsets)

    def intersections(self, text_index: int, candidates: np.ndarray) -> np.ndarray:
        """Count the shingles a text shares with each candidate, exactly and without hashing."""
        in_text = np.zeros(len(self._starts), bool)
        in_text[
            self._members[
                self._set_offsets[text_index] : self._set_offsets[text_index + 1]
            ]
        ] = True
        candidate_codes = self._members[
            concat_ranges(self._set_offsets[candidates], self.sizes[candidates])
        ]
        return row_sums(
            in_text[candidate_codes], lengths_to_offsets(self.sizes[candidates])
        )

    def min_hashes(self, n_samples: int) -> np.ndarray:
        """Return a MinHash signature per text with shingles, salting each sample by its index."""
        hashes = self._hashes().astype(np.uint32)
        starts = self._offsets[:-1][self.sizes > 0]
        salts = mix64(np.arange(1, n_samples + 1, dtype=np.uint64))
        samples = np.empty((n_samples, len(starts)), np.uint32)
        permuted = np.empty_like(hashes)
        for row, multiplier in zip(samples, salts.astype(np.uint32) | 1, strict=True):
            np.minimum.reduceat(
                np.multiply(hashes, multiplier, out=permuted), starts, out=row
            )
        return mix64(np.ascontiguousarray(samples.T) + salts)

    def wide_sketches(self) -> pa.ListArray:
        """Return each full shingle set's parity bitmap, as a power-of-two count of 64-bit words."""
        hashes = np.zeros(len(self._starts), np.uint64)
        hashes[self._codes] = self._hashes()
        n_bits = np.maximum(_BITS_PER_SHINGLE * self.sizes, SKETCH_BITS)
        widths = 1 << np.ceil(np.log2(n_bits / 64)).astype(np.int64)
        offsets = lengths_to_offsets(widths)
        text_indices = offsets_to_row_indices(self._set_offsets)
        words, bits = np.divmod(hashes[self._members], 64)
        positions = (
            offsets[text_indices] + words.astype(np.int64) % widths[text_indices]
        )
        sketches = np.zeros(offsets[-1], np.uint64)
        np.bitwise_xor.at(sketches, positions, np.uint64(1) << bits)
        return list_array(sketches.view(np.int64), offsets)

    def _hashes(self) -> np.ndarray:
        """Hash each shingle. Unlike codes, hashes are stable across batches."""
        hashes = np.zeros(len(self._starts), np.uint64)
        for word_hashes in self._columns(self._words.hashes()):
            hashes = mix64(hashes) + word_hashes
        return mix64(hashes)

    @cached_property
    def _codes(self) -> np.ndarray:
        """An integer code per shingle. Codes are equal if and only if the shingles are equal."""
        codes = np.zeros(len(self._starts), np.int64)
        radix = len(self._words.vocabulary) + 1
        for word_codes in self._columns(self._words.codes + 1):
            if (int(codes.max(initial=0)) + 1) * radix >= 1 << 63:
                codes = dense_codes(codes)
            codes = codes * radix + word_codes
        return dense_codes(codes)

    def _columns(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield all shingles' values at each word position, padding short shingles with 0."""
        for position in range(self._width):
            yield values.take(self._starts + position, mode="clip") * (
                position < self._n_words
            )


def band_buckets(signatures: np.ndarray, band_rows: int) -> np.ndarray:
    """Hash each band of each MinHash signature to an LSH bucket."""
    bands = signatures.reshape(
        len(signatures), signatures.shape[1] // band_rows, band_rows
    )
    return bands.sum(axis=2).view(np.int64)


def odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Return the parity bitmap of each MinHash signature, as 64-bit words."""
    sketches = np.zeros((len(signatures), SKETCH_BITS // 64), np.uint64)
    words, bits = np.divmod(signatures % SKETCH_BITS, 64)
    rows = np.arange(len(signatures))[:, None]
    np.bitwise_xor.at(sketches, (rows, words.astype(np.int64)), np.uint64(1) << bits)
    return sketches.view(np.int64)


def fold_sketches(sketches: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """XOR-fold wide sketches down to ``width`` words, which must not exceed their own width."""
    words, offsets = flatten_lists(sketches)
    return np.bitwise_xor.reduceat(words.reshape(-1, width), offsets[:-1] // width)


def hamming_distances(sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between a sketch and each candidate sketch."""
    return np.bitwise_count((sketch ^ candidates).view(np.uint64)).sum(axis=-1)
