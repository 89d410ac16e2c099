"""A split block Bloom filter, stored as one block of eight 64-bit words per row.

Each key hashes to one block and sets one bit in each of its words, so building the filter takes one
aggregation and a membership test takes one lookup. ``key`` is one or more comma-separated SQL
expressions.
"""

from __future__ import annotations

WORD_COLUMNS = [f"word_{i}" for i in range(8)]
# 16 bits per key, for a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32


def block_index(key: str, n_blocks: int) -> str:
    """Return the index of the block that a key hashes to."""
    return f"pmod(xxhash64({key}), {n_blocks})"


def block_word_aggregates(key: str) -> list[str]:
    """Return the aggregate expressions that compute a block's ``WORD_COLUMNS`` from its keys."""
    return [f"bit_or({mask}) AS {word}" for word, mask in _bit_masks(key).items()]


def might_contain(block: str, key: str) -> str:
    """Check whether all of a key's bits are set in its block, a struct of ``WORD_COLUMNS``."""
    return " AND ".join(
        f"{block}.{word} & {mask} != 0" for word, mask in _bit_masks(key).items()
    )


def _bit_masks(key: str) -> dict[str, str]:
    """Return a single-bit mask per word, each derived from six bits of a second hash."""
    return {
        word: f"shiftleft(1L, CAST(shiftright(xxhash64({key}, 1), {6 * i}) & 63 AS int))"
        for i, word in enumerate(WORD_COLUMNS)
    }
