"""SQL expressions for normalizing and tokenizing names.

Punctuation means the 32 ASCII punctuation characters, and whitespace means space, tab, LF, VT, FF
and CR. Lengths and positions are measured in code points, and positions are 1-based.
"""

from __future__ import annotations

# The symbol and leet detectors skip values of this length or shorter.
SHORT_VALUE_LENGTH = 4


def normalize_case(value: str) -> str:
    """Lowercase the value without trimming it. This normalized value is called ``norm``."""
    return f"lower({value})"


def strip_separators(norm: str) -> str:
    """Remove punctuation and whitespace to undo obfuscation such as ``w.i.d.g.e.t``."""
    return rf"regexp_replace({norm}, r'[\p{{Punct}}\s]+', '')"


def tokenize(norm: str) -> str:
    """Split on whitespace into non-empty tokens, preserving punctuation."""
    return rf"regexp_extract_all({norm}, r'\S+', 0)"


def extract_words(text: str) -> str:
    """Extract runs of ``A-Za-z0-9_``, consistent with regex word boundaries."""
    return rf"regexp_extract_all({text}, r'\w+', 0)"


def lookup_forms(norm: str) -> str:
    """Build the variant dictionary lookup keys: each token, plus the value without separators."""
    return f"array_append({tokenize(norm)}, {strip_separators(norm)})"


def has_whitespace(text: str) -> str:
    """Check whether the text contains whitespace, in which case it cannot equal a token."""
    return rf"regexp_like({text}, r'\s')"


def is_letters_only(text: str) -> str:
    """Check whether the text is a single word of a-z, as most names are."""
    return rf"regexp_like({text}, r'\A[a-z]++\z')"


def is_long(norm: str) -> str:
    """Check whether the value is long enough for the symbol and leet detectors."""
    return f"(length({norm}) > {SHORT_VALUE_LENGTH})"


def may_be_variant(norm: str) -> str:
    """Check whether the value is long enough for the variant detector, which skips initials."""
    return f"(length({norm}) > 2)"


def is_symbols_only(norm: str) -> str:
    """Check whether a long value has no letters in any script and is not all digits."""
    return rf"({is_long(norm)} AND regexp_like({norm}, r'\A(?![0-9]++\z)\P{{L}}++\z'))"


def positions(first: int, last: str) -> str:
    """Build the inclusive range ``first`` to ``last``. Unlike ``sequence``, it never descends."""
    return f"if({last} >= {first}, sequence({first}, {last}), array())"


def character_ngrams(text: str, ngram_size: int) -> str:
    """Extract all character n-grams in order. Using ``substr`` would take quadratic time."""
    return f"regexp_extract_all({text}, '(?s)(?=(.{{{ngram_size}}})).', 1)"


def longest_string(texts: str) -> str:
    """Return the longest string in an array, or null if the array is empty."""
    return f"array_max(transform({texts}, _text -> struct(length(_text), _text AS text))).text"
