"""SQL expressions for classifying word list terms and building pattern rules from them."""

from __future__ import annotations

from namesieve.functions.constants import string_array_literal
from namesieve.functions.regexes import escape
from namesieve.functions.text import normalize_case
from namesieve.settings import CONTEXT_LENGTH, VOWELS


def parse_terms(line: str) -> str:
    """Split a word list line into lowercase, untrimmed terms, dropping blank ones."""
    return rf"filter(split({normalize_case(line)}, r'[\r\n]'), _piece -> regexp_like(_piece, r'\S'))"


def is_plain(term: str) -> str:
    """Check whether the term has no punctuation; spaces and digits are allowed."""
    return rf"(NOT regexp_like({term}, r'\p{{Punct}}'))"


def is_wildcard(term: str) -> str:
    """Check whether the term starts or ends with ``.*``, which makes it a regular expression."""
    return f"(startswith({term}, '.*') OR endswith({term}, '.*'))"


def term_kind(term: str) -> str:
    """Classify the term as ``plain``, ``wildcard`` or ``literal`` (other text with punctuation)."""
    return f"""CASE WHEN {is_plain(term)} THEN 'plain'
                    WHEN {is_wildcard(term)} THEN 'wildcard'
                    ELSE 'literal' END"""


def term_stem(term: str) -> str:
    """Remove every ``.*`` from the term."""
    return f"replace({term}, '.*')"


def drop_one_vowel(term: str) -> str:
    """Generate one spelling per distinct vowel in the term by removing its first occurrence."""
    vowel_positions = f"array_remove(transform({string_array_literal(VOWELS)}, _vowel -> instr({term}, _vowel)), 0)"
    return f"transform({vowel_positions}, _at -> overlay({term}, '', _at, 1))"


def drop_all_vowels(term: str) -> str:
    """Remove all vowels from the term."""
    return f"translate({term}, '{VOWELS}', '')"


def rule_body(spelling: str, origin: str) -> str:
    """Build the regex for a spelling, stripping ``.*`` from wildcards with dropped vowels."""
    return f"""CASE WHEN {is_plain(spelling)} THEN {spelling}
                    WHEN NOT {is_wildcard(spelling)} THEN {escape(spelling)}
                    WHEN {origin} = 'base' THEN {spelling}
                    ELSE {term_stem(spelling)} END"""


def rule_shape(spelling: str, origin: str) -> str:
    """Choose how a rule matches: anywhere (``raw``), as a ``word``, or after a ``context`` word.

    Short spellings with dropped vowels look like initials and abbreviations, so matching them
    without context would cause false positives.
    """
    stem = f"if({is_wildcard(spelling)}, {term_stem(spelling)}, {spelling})"
    return f"""CASE WHEN {origin} = 'base' THEN if({is_wildcard(spelling)}, 'raw', 'word')
                    WHEN length({stem}) <= {CONTEXT_LENGTH} THEN 'context'
                    ELSE 'word' END"""


def rule_pattern(shape: str, body: str, context: str) -> str:
    """Build a rule's Perl-style regex; ``context`` is the context words joined by ``|``."""
    return rf"""CASE {shape}
        WHEN 'raw' THEN {body}
        WHEN 'word' THEN concat(r'\b', {body}, r'\b')
        WHEN 'context' THEN concat(r'\b(', {context}, r')\s*', {body}, r'\b') END"""
