"""Generate obfuscated spellings of a term. Each builder returns an array, empty if inapplicable."""

from __future__ import annotations

from collections.abc import Sequence

from namesieve.functions.constants import quote, string_array_literal
from namesieve.functions.terms import is_wildcard, term_stem
from namesieve.functions.text import is_letters_only, positions

# Shorter words are skipped because their variants would cause too many false positives.
MIN_LEET_LENGTH = 3
MIN_MASK_LENGTH = 4
MIN_SCRAMBLE_LENGTH = 5


def symbol_masks(term: str, masks: Sequence[str]) -> str:
    """Generate variants of an a-z stem with the first occurrence of one letter masked (``b*lt``)."""
    stem = term_stem(term)
    masked = f"transform({string_array_literal(masks)}, _mask -> overlay({stem}, _mask, instr({stem}, _letter)))"
    return f"""if({is_letters_only(stem)} AND length({stem}) >= {MIN_MASK_LENGTH},
                  flatten(transform(array_distinct(split({stem}, '')), _letter -> {masked})),
                  array())"""


def interior_swaps(term: str) -> str:
    """Generate adjacent transpositions (``wdiget``), excluding the first and last two characters."""
    return _if_long_word(term, _adjacent_swaps(term, spared_at_end=2))


def double_masks(term: str, masks: Sequence[str]) -> str:
    """Generate variants with two adjacent characters masked, excluding the first (``wi--et``)."""
    start_positions = positions(2, f"length({term}) - 1")
    masked = f"transform({string_array_literal(masks)}, _mask -> overlay({term}, _mask, _at))"
    return _if_long_word(
        term, f"flatten(transform({start_positions}, _at -> {masked}))"
    )


def substitutions(term: str, pairs: Sequence[tuple[str, str]]) -> str:
    """Generate variants with all occurrences of one letter replaced by its symbol (``b@n@n@``)."""
    letters, symbols = (string_array_literal(pair[i] for pair in pairs) for i in (0, 1))
    replaced = f"if(contains({term}, _letter), replace({term}, _letter, _symbol), NULL)"
    return _if_long_word(
        term,
        f"array_compact(zip_with({letters}, {symbols}, (_letter, _symbol) -> {replaced}))",
    )


def transposed_spellings(spellings: str) -> str:
    """Generate adjacent transpositions of obfuscated spellings (``bl*t``, ``wdig3t``).

    The first character is never moved.
    """
    return f"flatten(transform({spellings}, _word -> {_adjacent_swaps('_word', spared_at_end=0)}))"


def leet_spellings(term: str, pairs: Sequence[tuple[str, str]]) -> str:
    """Generate the single variant of the stem with every mapped letter replaced (``w1dg37``)."""
    stem, symbols = term_stem(term), dict(pairs)
    spelling = f"translate({stem}, {quote(''.join(symbols))}, {quote(''.join(symbols.values()))})"
    return f"if(length({stem}) >= {MIN_LEET_LENGTH}, array({spelling}), array())"


def _if_long_word(term: str, spellings: str) -> str:
    is_eligible = f"NOT {is_wildcard(term)} AND length({term}) >= {MIN_SCRAMBLE_LENGTH}"
    return f"if({is_eligible}, {spellings}, array())"


def _adjacent_swaps(word: str, spared_at_end: int) -> str:
    start_positions = positions(2, f"length({word}) - {spared_at_end + 1}")
    return f"transform({start_positions}, _at -> overlay({word}, reverse(substr({word}, _at, 2)), _at))"
