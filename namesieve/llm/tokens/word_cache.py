"""Per-word token id cache, so that a worker tokenizes each common word only once."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from namesieve.llm.arrays import flatten_bytes, list_array

# About 35 MB per Python worker. Words over the length limit are re-encoded each time.
_MAX_CACHED_WORDS = 680_000
_MAX_CACHED_WORD_LENGTH = 40


def pack_ids(ids: Iterable[int]) -> bytes:
    """Pack token ids into int32 bytes, which concatenate much faster than lists."""
    return array("i", ids).tobytes()


class WordCache:
    """Lazily populated cache of token ids by word, backed by two Arrow arrays.

    Uses a quarter of the memory of a dict. Each word hashes to one slot, and on a collision the
    existing entry is kept. Common words appear early, so a full cache evicts its newest quarter.

    Args:
        encode_word: returns a word's ids, packed with :func:`pack_ids`.
        split_word: returns two more common strings whose concatenated ids equal the word's, or
            ``None``.
        capacity: approximate maximum number of cached words.
    """

    def __init__(
        self,
        encode_word: Callable[[str], bytes],
        split_word: Callable[[str], tuple[str, str] | None],
        capacity: int = _MAX_CACHED_WORDS,
    ):
        self._encode_word = encode_word
        self._split_word = split_word
        self._capacity = capacity
        # Empty slots point to entry 0, a sentinel holding the empty word and no ids.
        self._slots = np.zeros(4 * capacity, np.int32)
        self._entries = pa.record_batch({"word": [""], "ids": [b""]})

    def __len__(self) -> int:
        return len(self._entries) - 1

    def encode(self, words: pa.Array, offsets: np.ndarray) -> pa.ListArray:
        """Return the token ids for each text, given flattened words and per-text ``offsets``."""
        data, starts = flatten_bytes(self._look_up(words))
        return list_array(data.view(np.int32), starts[offsets] // 4)

    def _look_up(self, words: pa.Array) -> pa.BinaryArray:
        dict_encoded = words.dictionary_encode()
        distinct = dict_encoded.dictionary.cast(pa.string())
        strings = distinct.to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(hash, strings), np.int64, len(strings)) % len(
            self._slots
        )
        cached = self._entries.take(self._slots[slots])
        is_miss = pc.not_equal(cached["word"], distinct).to_numpy(zero_copy_only=False)
        if not is_miss.any():
            return cached["ids"].take(dict_encoded.indices)
        ids = self._compute(strings[is_miss])
        new_entries = pa.record_batch({"word": distinct.filter(is_miss), "ids": ids})
        self._remember(new_entries, slots[is_miss])
        return pc.replace_with_mask(cached["ids"], is_miss, ids).take(
            dict_encoded.indices
        )

    def _compute(self, words: np.ndarray) -> pa.BinaryArray:
        splits = list(map(self._split_word, words))
        parts = pa.array(chain.from_iterable(filter(None, splits)), pa.string())
        part_ids = iter(self._look_up(parts).to_numpy(zero_copy_only=False))
        ids = (
            next(part_ids) + next(part_ids) if split else self._encode_word(word)
            for word, split in zip(words, splits, strict=True)
        )
        return pa.array(ids, pa.binary())

    def _remember(self, new_entries: pa.RecordBatch, slots: np.ndarray) -> None:
        if len(self) >= self._capacity:
            self._entries = self._entries[: 1 + 3 * self._capacity // 4]
            self._slots[self._slots >= len(self._entries)] = 0
        is_short = (
            pc.binary_length(new_entries["word"]).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        )
        insert_indices = np.flatnonzero(is_short & (self._slots[slots] == 0))
        self._slots[slots[insert_indices]] = len(self._entries) + np.arange(
            len(insert_indices)
        )
        self._entries = pa.concat_batches(
            [self._entries, new_entries.take(insert_indices)]
        )
        pa.default_memory_pool().release_unused()
