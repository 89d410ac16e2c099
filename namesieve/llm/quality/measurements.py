"""Text metrics for the quality rules, computed in a single SQL expression with no shuffle."""

from __future__ import annotations

from namesieve.functions.constants import quote

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_SYMBOLS = "[#*$%&|<>]"
_WINDOW_WORDS = 3


def text_metrics(text_col: str) -> str:
    """Return SQL for a struct of counts over non-null text. Words are split on ASCII whitespace.

    * ``n_words``, ``word_chars``: words and their total length in code points;
    * ``n_symbols``, ``n_capitals``, ``n_digits``: characters in ``#*$%&|<>``, A-Z and 0-9;
    * ``n_lines``, ``n_dup_lines``: non-blank lines and those that duplicate an earlier one;
    * ``n_repeat_words``: words covered by a trigram that occurs more than once.
    """
    metrics = {
        "n_words": "size(_words)",
        "word_chars": "length(concat_ws('', _words))",
        "n_symbols": _count_matches(text_col, _SYMBOLS),
        "n_capitals": _count_matches(text_col, "[A-Z]"),
        "n_digits": _count_matches(text_col, "[0-9]"),
        "n_lines": "size(_lines)",
        "n_dup_lines": "size(_lines) - size(array_distinct(_lines))",
        "n_repeat_words": _count_repeated_words("_words"),
    }
    fields = ", ".join(
        f"'{name}', CAST({expr} AS bigint)" for name, expr in metrics.items()
    )
    words = f"regexp_extract_all({text_col}, {quote(_WORD_CHARACTER + '+')}, 0)"
    lines = f"filter(split({text_col}, '\\n'), _line -> _line RLIKE {quote(_WORD_CHARACTER)})"
    return _let("_words", words, _let("_lines", lines, f"named_struct({fields})"))


def _count_repeated_words(words: str) -> str:
    """Return SQL that counts the words covered by repeated n-grams.

    N-grams are sorted by a 32-bit hash to find candidates, which are then sorted by exact text.
    """
    ngram_words = ", ".join(
        f"{words}[_at + {offset}]" for offset in range(_WINDOW_WORDS)
    )
    last_words = f"slice({words}, {_WINDOW_WORDS}, size({words}))"
    packed_hashes = f"transform({last_words}, (_word, _at) -> shiftleft(xxhash64({ngram_words}), 32) + _at)"
    candidates = _items_with_duplicate_keys(packed_hashes, "shiftright({}, 32)")
    positions = f"transform({candidates}, _mark -> CAST(_mark & 4294967295 AS int))"
    ngrams = f"transform({positions}, _at -> (concat_ws(' ', {ngram_words}) AS words, _at AS place))"
    repeat_starts = (
        f"sort_array({_items_with_duplicate_keys(ngrams, '{}.words')}.place)"
    )
    # Count each n-gram's words only up to the next repeated n-gram. ``least`` ignores nulls.
    covered_words = f"least({_WINDOW_WORDS}, get(_starts, _i + 1) - _at)"
    total = f"aggregate(transform(_starts, (_at, _i) -> {covered_words}), 0, (_sum, _n) -> _sum + _n)"
    return _let("_starts", repeat_starts, total)


def _items_with_duplicate_keys(items: str, key_template: str) -> str:
    """Return SQL that selects the array items whose key occurs more than once.

    ``key_template`` must extract a leading part of an item, so that equal keys sort together.
    """
    current_key, previous_key, next_key = map(
        key_template.format, ("_item", "get(_sorted, _i - 1)", "get(_sorted, _i + 1)")
    )
    duplicates = f"filter(_sorted, (_item, _i) -> {current_key} = {previous_key} OR {current_key} = {next_key})"
    return _let("_sorted", f"sort_array({items})", duplicates)


def _count_matches(text_col: str, pattern: str) -> str:
    """Return SQL that counts the characters matching an ASCII character class."""
    return f"octet_length({text_col}) - octet_length(regexp_replace({text_col}, {quote(pattern)}, ''))"


def _let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body`` so that it is evaluated only once.

    With a regular column, the optimiser may inline the definition at every reference.
    """
    return f"transform(array({value}), {name} -> {body})[0]"
