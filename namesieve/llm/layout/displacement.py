"""Vectorised scatter and gather of byte buffer segments."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Each copied byte needs an eight-byte index, so large buffers are processed in chunks.
_BYTES_AT_ONCE = 1 << 21


class SegmentRelocator:
    """Copies each segment of a buffer to its target offset in another buffer.

    A difference array stores the change in shift at the first byte of each segment.
    Its cumulative sum gives the shift of every byte.

    Args:
        offsets: start offsets of the contiguous segments, in order, followed by the end offset.
        target_offsets: destination offset of each segment.
    """

    def __init__(self, offsets: np.ndarray, target_offsets: np.ndarray):
        is_nonempty = np.diff(offsets) > 0
        self._starts = offsets[:-1][is_nonempty]
        self._n_bytes = int(offsets[-1])
        self._shifts = target_offsets[is_nonempty] - self._starts

    def scatter(self, source: np.ndarray, relocated: np.ndarray) -> None:
        """Write every byte of ``source`` to its target position in ``relocated``."""
        for chunk, indices in self._places():
            relocated[indices] = source[chunk]

    def gather(self, relocated: np.ndarray) -> np.ndarray:
        """Reconstruct the source buffer. This is the inverse of :meth:`scatter`."""
        source = np.empty(self._n_bytes, np.uint8)
        for chunk, indices in self._places():
            source[chunk] = relocated[indices]
        return source

    def _places(self) -> Iterator[tuple[slice, np.ndarray]]:
        for start in range(0, self._n_bytes, _BYTES_AT_ONCE):
            end = min(start + _BYTES_AT_ONCE, self._n_bytes)
            first, last = np.searchsorted(self._starts, [start + 1, end])
            differences = np.zeros(end - start, np.int64)
            differences[0] = self._shifts[first - 1]
            differences[self._starts[first:last] - start] = np.diff(
                self._shifts[first - 1 : last]
            )
            yield slice(start, end), np.arange(start, end) + np.cumsum(differences)
