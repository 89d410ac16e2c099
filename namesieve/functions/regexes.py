"""Run a word list's Perl-style patterns on Spark's Java regex engine."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable

from namesieve.functions.constants import quote, string_array_literal
from namesieve.functions.text import longest_string

# ASCII-only boundary. In some Java versions, \b treats accented letters as word characters.
WORD_BOUNDARY = r"(?:(?<!\w)(?=\w)|(?!\w)(?<=\w))"
# Treat only LF as a line terminator for "." and "$", as Perl does.
UNIX_LINES_FLAG = "(?d)"
NEVER_MATCH = "(?!)"

_POSIX_CLASSES = (
    "Alnum Alpha ASCII Blank Cntrl Digit Graph Lower Print Punct Space Upper XDigit"
)
# Maps Perl's named classes and their negations to Java syntax.
_NAMED_CLASSES = {"[:word:]": r"\w", "[:^word:]": r"\W"} | {
    f"[:{negation}{name.lower()}:]": rf"\{letter}{{{name}}}"
    for name in _POSIX_CLASSES.split()
    for negation, letter in (("", "p"), ("^", "P"))
}
_OPERATOR = r"[\\.^$|?*+()\[\]{}]"
NAMED_CLASS = r"\[:\^?[a-z]{3,}:\]"
CHAR_CLASS = rf"\[\^?+\]?+(?:{NAMED_CLASS}|\\.|[^\]\\])*+\]"
_BRACE_QUANTIFIER = r"\{\d+(?:,\d*)?\}"
_ESCAPE = r"\\[NpPx]\{[^}]*\}|\\k<\w+>|\\\d+|\\."
_ONE_CHARACTER = rf"(?:\\x\{{\w+\}}|\\[dDsSwWfnrt\W]|{CHAR_CLASS}|[^\\^$|?*+()\[{{])"
_REPEATED_ALTERNATION = (
    rf"\((?:\?:)?{_ONE_CHARACTER}(?:\|{_ONE_CHARACTER})*+\)(?=[*+]|{_BRACE_QUANTIFIER})"
)
_TOKEN = rf"(?s){_ESCAPE}|{CHAR_CLASS}|{_BRACE_QUANTIFIER}|{_REPEATED_ALTERNATION}|[^\\\[{{(]+|."
# Backreferences, named groups, inline flags and a leading quantifier would change meaning when
# embedded in a larger regex.
UNCOMBINABLE_SYNTAX = r"\\[1-9k]|\(\?(?![:=!>]|<[=!])|\A[?*+{]"
# The opener of a branch reset or conditional group, and a subroutine call.
_PERL_ONLY_GROUP_OPENER = r"\(\?(?:\||\(\w+\)|(?=\(\?))"
_GROUP_CALL = r"\(\?(?:&\w+|[+-]?\d+)\)"
_LOOK_BEHIND = r"\(\?<[=!]"
_GROUP_DEPTH = 3
_SHARED_PREFIX_LENGTH = 2
_PREFILTER_PREFIX_LENGTH = 5
_LOOKAHEAD_LENGTH = 3


def escape(text: str) -> str:
    """Backslash-escape every character outside ``A-Za-z0-9_``."""
    return replace_all(text, r"\W", r"\\$0")


def escape_string(text: str) -> str:
    """Escape a Python string the way :func:`escape` escapes a SQL expression."""
    return re.sub(r"\W", r"\\\g<0>", text, flags=re.ASCII)


def any_of(regexes: Iterable[str], depth: int = _SHARED_PREFIX_LENGTH) -> str:
    """Combine regexes, given as Python strings with no top-level ``|``, into one alternation.

    Java tries alternatives sequentially, so common prefixes are factored out.
    """
    branches, by_prefix = [], defaultdict(list)
    for regex in sorted(set(regexes)):
        if depth and re.match(r"\w(?![?*+{])", regex):
            by_prefix[regex[0]].append(regex[1:])
        else:
            branches.append(regex)
    for prefix, suffixes in by_prefix.items():
        branches.append(
            prefix
            + (suffixes[0] if len(suffixes) == 1 else any_of(suffixes, depth - 1))
        )
    return f"(?:{'|'.join(branches)})" if branches else NEVER_MATCH


def one_of_characters(characters: Iterable[str]) -> str:
    """Build a character class that matches any of the given characters."""
    members = escape_string("".join(sorted(set(characters))))
    return f"[{members}]" if members else NEVER_MATCH


def build_prefix_prefilter(literals: Iterable[str]) -> str:
    """Build a fast prefilter regex for Python strings, with no false negatives and few false positives.

    A lookahead of character classes rejects most positions before any alternative is tried.
    """
    prefixes = {literal[:_PREFILTER_PREFIX_LENGTH] for literal in literals}
    chars_by_position = list(zip(*prefixes))[:_LOOKAHEAD_LENGTH]
    return f"(?={''.join(map(one_of_characters, chars_by_position))}){any_of(map(escape_string, prefixes))}"


def trim_wildcards(pattern: str) -> str:
    """Strip leading and trailing ``.*``, which are redundant and make failed searches quadratic."""
    return replace_all(pattern, r"\A\.\*(?![?*+{])|(?<!\\)\.\*\z", "")


def to_java(pattern: str) -> str:
    """Translate a portable pattern to Java, rewriting word boundaries, ``{`` and character classes.

    A repeated alternation of single characters also becomes a character class, which Java can
    repeat without recursion.
    """
    rewritten = rf"""CASE WHEN _piece = r'\b' THEN {quote(WORD_BOUNDARY)}
                          WHEN _piece = '{{' THEN r'\{{'
                          WHEN startswith(_piece, '[') THEN {_java_class("_piece")}
                          WHEN _piece LIKE '(%)' THEN {_alternation_to_class("_piece", pattern)}
                          ELSE _piece END"""
    tokens = f"regexp_extract_all({pattern}, {quote(_TOKEN)}, 0)"
    return f"array_join(transform({tokens}, _piece -> {rewritten}), '')"


def to_re2(pattern: str) -> str:
    """Translate a portable pattern to RE2, so a trailing ``$`` allows a final LF as in Perl."""
    reordered = replace_all(pattern, r"(?<!\\)\$\\b\z", r"\\b\$")
    up_to_anchor = (
        rf"(?s)\G((?:{_ESCAPE}|{CHAR_CLASS}|[^$])*+)\$(?=(?:\|[^()]*+|\))*+\z)"
    )
    return replace_all(reordered, up_to_anchor, r"$1\\n?\\z")


def differs_in_re2(regex: str) -> str:
    """Check for syntax RE2 may interpret differently: an inner ``$``, flag or Unicode property."""
    return rf"({_mask_escapes_and_classes(regex)} RLIKE r'\$|\(\?[s-]*[im]' OR {regex} RLIKE r'\\[pP]')"


def may_recurse(regex: str) -> str:
    """Check for repeated groups or huge quantifiers, whose Java stack use may grow with input."""
    large_quantifier = r"[*+]|\{\d+,\}|\{(?:\d+,)?\d\d"
    return rf"{_mask_escapes_and_classes(regex)} RLIKE r'\)(?:{large_quantifier})|,\d{{4,}}\}}'"


def may_backtrack(regex: str) -> str:
    """Check for multiple unbounded quantifiers, which risk catastrophic backtracking in Java."""
    return (
        rf"regexp_count({_mask_escapes_and_classes(regex)}, r'[*+]+|\{{\d+,\}}\+?') > 1"
    )


def is_unsupported_in_java(pattern: str) -> str:
    """Check for group types that Java lacks, or a lookbehind whose length it can't determine."""
    masked = _mask_escapes_and_classes(pattern)
    return f"""({masked} RLIKE {quote(f"{_PERL_ONLY_GROUP_OPENER}|{_GROUP_CALL}")}
        OR {masked} RLIKE {quote(_LOOK_BEHIND)} AND NOT {compiles(pattern)})"""


def count_groups(pattern: str) -> str:
    """Count the capturing groups opened in a pattern."""
    return rf"""regexp_count({_mask_escapes_and_classes(pattern)}, r"(?<!\(\?)\((?![?*])|\(\?[<']\w")"""


def rule_regex(rule_type: str, body: str, context: str) -> str:
    """Build the Java regex for a rule. ``body`` includes the closing boundary."""
    prefix = rf"""CASE {rule_type}
        WHEN 'raw' THEN ''
        WHEN 'word' THEN {quote(WORD_BOUNDARY)}
        WHEN 'context' THEN concat({quote(WORD_BOUNDARY)}, '(', {context}, r')\s*') END"""
    return f"concat('{UNIX_LINES_FLAG}', {prefix}, {body})"


def re2_rule_regex(rule_type: str, body: str, context: str) -> str:
    """Build the RE2 version of :func:`rule_regex`, padded with wildcards for a full-string match."""
    prefix = rf"""CASE {rule_type}
        WHEN 'raw' THEN ''
        WHEN 'word' THEN r'\b'
        WHEN 'context' THEN concat(r'\b(?:', {context}, ')[[:space:]]*') END"""
    return f"concat('(?s:.*)(?:', {prefix}, {body}, ')(?s:.*)')"


def compiles(regex: str, pattern_class: str = "java.util.regex.Pattern") -> str:
    """Check whether a regex compiles with the given JVM regex engine."""
    return f"(try_reflect('{pattern_class}', 'compile', {regex}) IS NOT NULL)"


def is_valid(regex: str) -> str:
    """Check that a regex is well formed and its backreferences point to existing groups.

    It must compile in Java after lookbehinds and unsupported groups are replaced with plain groups.
    """
    without_calls = replace_all(regex, rf"(?<!\\){_GROUP_CALL}", "()")
    simplified = replace_all(
        without_calls, rf"(?<!\\)(?:{_PERL_ONLY_GROUP_OPENER}|{_LOOK_BEHIND})", "(?:"
    )
    backrefs = rf"regexp_extract_all({regex}, r'(?s)\\(?:([1-9])|.)')"
    max_backref = f"coalesce(try_cast(array_max({backrefs}) AS int), 0)"
    return f"({compiles(simplified)} AND {max_backref} <= {count_groups(regex)})"


def has_dangling_quantifier(pattern: str) -> str:
    """Check for a quantifier such as ``{2}`` with nothing to repeat, which Java fails to reject."""
    dangling = quote(rf"(?:\A|[?*+]|{_BRACE_QUANTIFIER}){_BRACE_QUANTIFIER}")
    return f"regexp_like({_mask_escapes_and_classes(pattern)}, {dangling})"


def has_unbounded_lookbehind(pattern: str) -> str:
    """Check for a lookbehind with no maximum length, which Java fails to reject."""
    without_anchors = replace_all(
        pattern, r"(?<!\\)(?:\\[bz]|[$^])(?:[*+]+|\{\d+,\})", "."
    )
    masked = _mask_escapes_and_classes(
        replace_all(without_anchors, r"(?<!\\)\\(?:[1-9]|k<\w+>)", ".*")
    )
    for _ in range(_GROUP_DEPTH):
        masked = replace_all(
            masked, r"\(\?[=!][^()]*\)[*+]?|\((?!\?<?[=!])([^()]*)\)", "$1."
        )
    unbounded = quote(rf"{_LOOK_BEHIND}[^()]*(?:\*|(?<![?}}])\+|\d,\}})")
    return f"regexp_like({masked}, {unbounded})"


def exact_literal(pattern: str) -> str:
    """Return the literal string that a pattern matches, or null if it contains regex operators."""
    unescaped, without_escapes = (
        replace_all(pattern, r"\\(\W)", repl) for repl in ("$1", "")
    )
    return f"if(regexp_like({without_escapes}, {quote(_OPERATOR)}), NULL, {unescaped})"


def required_literal(pattern: str) -> str:
    """Return a substring that every match must contain, or an empty string if none is found.

    Masks escapes, classes, groups and optional characters, then takes the longest remaining
    literal. Inline flags or a top-level ``|`` mean that no substring is guaranteed.
    """
    masked = replace_all(pattern, rf"(?s)\\[cx]\w+|{_ESCAPE}|{CHAR_CLASS}", ".")
    for _ in range(_GROUP_DEPTH):
        masked = replace_all(masked, r"\((?!\?[a-z-])[^()]*\)", ".")
    required = replace_all(masked, rf"(?s).\+*(?:[?*]|{_BRACE_QUANTIFIER})+", ".")
    literals = f"split({required}, {quote(_OPERATOR)})"
    return f"if(regexp_like({masked}, '[|()]'), '', {longest_string(literals)})"


def replace_all(text: str, regex: str, replacement: str) -> str:
    """Build a ``regexp_replace`` call, quoting ``regex`` and ``replacement`` as SQL literals."""
    return f"regexp_replace({text}, {quote(regex)}, {quote(replacement)})"


def _mask_escapes_and_classes(pattern: str) -> str:
    """Replace each escape and character class with a dot, so remaining metacharacters are operators."""
    return replace_all(pattern, f"(?s){_ESCAPE}|{CHAR_CLASS}", ".")


def _alternation_to_class(alternation: str, pattern: str) -> str:
    """Convert an alternation of single characters to a character class.

    The capturing group is kept if the pattern has backreferences. A dot respects the ``s`` flag.
    """
    has_backrefs = rf"regexp_like({pattern}, r'\\[1-9]')"
    dot = rf"if(regexp_like({pattern}, r'\(\?[a-z]*s'), r'\s\S', r'[^\n]')"
    inner = replace_all(alternation, r"\A\((?:\?:)?|\)\z", "")
    members = rf"""transform(regexp_extract_all({inner}, {quote("(?s)" + _ONE_CHARACTER)}, 0),
        _one -> CASE WHEN _one = '.' THEN {dot}
                     WHEN startswith(_one, '[') THEN {_java_class("_one")}
                     WHEN length(_one) = 1 THEN {escape("_one")}
                     ELSE _one END)"""
    template = (
        f"if({has_backrefs} AND NOT startswith({alternation}, '(?'), '([%s])', '[%s]')"
    )
    return f"format_string({template}, array_join({members}, ''))"


def _java_class(portable_class: str) -> str:
    """Translate named classes to Java syntax. Unknown names remain errors, as in Perl."""
    name_pairs = string_array_literal(
        f"{perl} {java}" for perl, java in _NAMED_CLASSES.items()
    )
    rewritten = f"""aggregate({name_pairs}, {portable_class}, (_members, _names) ->
        replace(_members, substring_index(_names, ' ', 1), substring_index(_names, ' ', -1)))"""
    return replace_all(rewritten, NAMED_CLASS, r"\\p{}")
