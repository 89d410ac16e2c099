"""Task-local helpers for ragged arrays, stored as flat values plus row start offsets."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each row."""
    return np.diff(lengths_to_offsets(values)[offsets])


def append_to_rows(
    values: np.ndarray, offsets: np.ndarray, last: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``last`` to every row and return the new values and offsets."""
    return np.insert(values, offsets[1:], last), offsets + np.arange(len(offsets))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal values."""
    return np.append(np.flatnonzero(is_run_start(values)), len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string array into bytes and offsets. The array must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Invert :func:`list_array`, treating null lists as empty and dropping null values."""
    values = pc.list_flatten(lists)
    offsets = lengths_to_offsets(pc.list_value_length(lists).fill_null(0))
    if values.null_count:
        values, offsets = (
            values.drop_null(),
            lengths_to_offsets(values.is_valid())[offsets],
        )
    return values.to_numpy(), offsets


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array. Inverse of :func:`to_matrix`."""
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


class TokenizedTexts(NamedTuple):
    """The words or lines of a batch of texts, dictionary-encoded with a shared ``vocabulary``."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token. Unlike codes, hashes are stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split the texts on ASCII whitespace."""
    return _encode_non_empty_tokens(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def split_lines(texts: pa.Array) -> TokenizedTexts:
    """Split the texts into non-empty lines."""
    return _encode_non_empty_tokens(pc.split_pattern(texts, "\n"))


def distinct_per_row(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's distinct 32-bit codes in ascending order, their counts, and row offsets."""
    keys, counts = np.unique(
        offsets_to_row_indices(offsets) << 32 | codes.astype(np.int64),
        return_counts=True,
    )
    return (
        keys & 0xFFFFFFFF,
        counts,
        np.searchsorted(keys >> 32, np.arange(len(offsets))),
    )


def dense_codes(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode the values, assigning a dense integer code to each distinct value."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _encode_non_empty_tokens(token_lists: pa.ListArray) -> TokenizedTexts:
    tokens = token_lists.flatten()
    is_non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    offsets = lengths_to_offsets(is_non_empty)[token_lists.offsets.to_numpy()]
    return TokenizedTexts(
        encoded.indices.to_numpy()[is_non_empty], offsets, encoded.dictionary
    )


def hash_isin(
    values: np.ndarray, value_set: np.ndarray | pa.ChunkedArray
) -> np.ndarray:
    """Compute ``np.isin`` by hash lookup, which is faster than sorting for widely spread values."""
    return pc.is_in(values, pa.array(np.asarray(value_set))).to_numpy(
        zero_copy_only=False
    )
