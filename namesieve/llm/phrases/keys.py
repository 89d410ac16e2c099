"""N-gram sort keys, and the per-partition transforms that process them in sorted order.

A *key* is a language tag and a sequence of words, each followed by one space. In byte order, a key
sorts directly before all its extensions, so a sorted stream is a depth-first traversal of the
n-gram trie, with the bare tag as each language's root. A key's *order* is its number of words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from namesieve.llm.arrays import (
    append_to_rows,
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
)

COUNTS = "key string, count long"
RUNS = "range int, keys binary, counts array<int>"
RELATIVES = "key string, counts array<long>, extension long"

_SPACE = ord(" ")
# Keys never contain tabs, so a tab is a safe delimiter.
_BETWEEN_KEYS = "\t"
_WINDOWS_AT_ONCE = 600_000


@dataclass(frozen=True)
class KeyBatchTransforms:
    """Arrow batch transforms. Each holds at most one batch in memory and uses no hash table."""

    max_words: int
    breaks: str

    def windows(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the longest n-gram starting at each word, given ``tag`` and ``text`` columns.

        Every n-gram occurrence is a prefix of exactly one such window.
        """
        for batch in batches:
            words, row_indices, remaining_words = self._words(batch["text"])
            for chunk_start in range(0, len(words), _WINDOWS_AT_ONCE):
                starts = np.arange(
                    chunk_start, min(chunk_start + _WINDOWS_AT_ONCE, len(words))
                )
                columns = (
                    words.take(
                        pa.array(
                            starts + position, mask=remaining_words[starts] <= position
                        )
                    )
                    for position in range(self.max_words)
                )
                tags = batch["tag"].cast(pa.string()).take(row_indices[starts])
                keys = pc.binary_join_element_wise(
                    tags, *columns, "", null_handling="skip"
                )
                runs = pc.run_end_encode(keys.sort(), run_end_type=pa.int64())
                counts = np.diff(runs.run_ends, prepend=0)
                yield pa.record_batch({"key": runs.values, "count": counts})

    def runs(
        self, bounds: list[str], batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Split the sorted :meth:`windows` at range bounds and compress them for the shuffle."""
        compress = zstandard.ZstdCompressor(level=1).compress
        bounds = pa.array(bounds, pa.string())
        for windows in self.windows(batches):
            offsets = np.concatenate(
                [[0], _search_sorted(bounds, windows["key"]), [len(windows)]]
            )
            range_ids = np.flatnonzero(np.diff(offsets))
            offsets = np.unique(offsets)
            joined_keys = pc.binary_join(
                list_array(windows["key"], offsets), _BETWEEN_KEYS
            )
            yield pa.record_batch(
                {
                    "range": range_ids.astype(np.int32),
                    "keys": list(
                        map(compress, joined_keys.view(pa.binary()).to_pylist())
                    ),
                    "counts": list_array(windows["count"].cast(pa.int32()), offsets),
                }
            )

    def unpacked(self, runs: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Decompress the output of :meth:`runs` back into window keys and counts."""
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in runs:
            joined_keys = pa.array(
                map(decompress, batch["keys"].to_pylist()), pa.binary()
            )
            keys = (
                pc.split_pattern(joined_keys, _BETWEEN_KEYS).flatten().view(pa.string())
            )
            counts = batch["counts"].flatten().cast(pa.int64())
            yield pa.record_batch({"key": keys, "count": counts})

    def prefix_counts(
        self, min_count: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Aggregate sorted windows into counts of their frequent prefixes of every order.

        A batch's first and last prefixes may continue in another batch, so they are emitted even
        when below ``min_count``.
        """
        for batch in filter(len, batches):
            keys = _TokenizedKeys(batch["key"])
            counts = batch["count"].to_numpy()
            is_group_start = np.zeros(len(batch), bool)
            is_group_start[0] = True
            for order in range(self.max_words + 1):
                words = keys.words_at(order)
                is_group_start[1:] |= np.asarray(
                    pc.not_equal(words[1:], words[:-1]).fill_null(True)
                )
                starts = np.flatnonzero(is_group_start)
                totals = np.add.reduceat(counts, starts)
                keep_mask = totals >= min_count
                keep_mask[[0, -1]] = True
                keep_mask &= keys.orders[starts] >= order
                prefixes = keys.prefixes(starts[keep_mask], order)
                yield pa.record_batch({"key": prefixes, "count": totals[keep_mask]})

    def relatives(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge-join the n-gram orders of a sorted stream that contains every prefix of its keys.

        For each key, emit the ``counts`` of its prefixes from the root to the key itself, and the
        maximum count of a one-word ``extension``. The keys under the cursors at the end of a batch
        are carried over to the next one, so they are emitted again with any further extensions.
        """
        carryover = None
        for batch in filter(len, batches):
            if carryover is not None:
                batch = pa.concat_batches([carryover, batch])
            orders = _TokenizedKeys(batch["key"]).orders
            counts = batch["count"].to_numpy()
            # One cursor per order, pointing to the most recent key of that order.
            levels = np.arange(self.max_words + 1)
            row_indices = np.arange(len(batch))
            cursors = np.maximum.accumulate(
                row_indices[:, None] * (orders[:, None] == levels)
            )
            extension_counts = np.zeros_like(counts)
            child_indices = np.flatnonzero(orders)
            np.maximum.at(
                extension_counts,
                cursors[child_indices, orders[child_indices] - 1],
                counts[child_indices],
            )
            prefix_counts = counts[cursors[levels <= orders[:, None]]]
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "counts": list_array(prefix_counts, lengths_to_offsets(orders + 1)),
                    "extension": extension_counts,
                }
            )
            carryover = batch.take(cursors[-1, : orders[-1] + 1])

    def _words(self, texts: pa.Array) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
        """Tokenize texts into space-terminated words.

        Also return each word's row index and the number of words from it to the end of its segment.
        """
        data, offsets = append_to_rows(
            *flatten_bytes(pc.ascii_lower(texts)), last=_SPACE
        )
        is_break = _byte_mask(self.breaks)[data]
        is_break[offsets[1:] - 1] = True
        in_word = ~(is_break | _byte_mask(" \t")[data])
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        data[ends], in_word[ends] = _SPACE, True
        words = binary_array(data[in_word], lengths_to_offsets(ends - starts + 1)).view(
            pa.string()
        )

        segment_ends = np.searchsorted(starts, np.flatnonzero(is_break))
        remaining_words = np.repeat(
            segment_ends, np.diff(segment_ends, prepend=0)
        ) - np.arange(len(starts))
        row_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
        )
        return words, row_indices, remaining_words


class _TokenizedKeys:
    """A zero-copy view of keys split into words."""

    def __init__(self, keys: pa.Array):
        data, offsets = flatten_bytes(keys)
        word_offsets = np.append(0, np.flatnonzero(data == _SPACE) + 1)
        key_starts = np.searchsorted(word_offsets, offsets)
        self._words = binary_array(data, word_offsets).view(pa.string())
        self._firsts = key_starts[:-1]
        self.orders = np.diff(key_starts) - 1

    def words_at(self, position: int) -> pa.StringArray:
        """Return each key's word at ``position`` (0 is the tag), or null for keys too short."""
        return self._words.take(
            pa.array(self._firsts + position, mask=self.orders < position)
        )

    def prefixes(self, row_indices: np.ndarray, order: int) -> pa.StringArray:
        """Truncate the selected keys to ``order`` words. Each must have at least that many."""
        columns = (
            self._words.take(self._firsts[row_indices] + position)
            for position in range(order + 1)
        )
        return pc.binary_join_element_wise(*columns, "")


def _search_sorted(bounds: pa.Array, keys: pa.Array) -> np.ndarray:
    """Return the number of sorted keys below each bound, using a vectorized binary search."""
    positions = np.zeros(len(bounds), np.int64)
    for step in 1 << np.arange(len(keys).bit_length())[::-1]:
        candidates = np.minimum(positions + step, len(keys))
        positions = np.where(
            pc.less(keys.take(candidates - 1), bounds), candidates, positions
        )
    return positions


def _byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode("ascii")))
