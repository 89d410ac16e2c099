"""Translate Perl patterns into portable regex syntax.

Perl has several notations for characters, quantifiers and backreferences, and treats an unknown
escape as a literal. Each is normalized to a single form that all engines accept.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from namesieve.functions.constants import quote
from namesieve.functions.regexes import (
    CHAR_CLASS,
    NAMED_CLASS,
    count_groups,
    replace_all,
)

# Expansions of Perl's whitespace classes, which other engines lack or define differently.
_SPACES = {
    r"\s": "[:space:]",
    r"\S": "[:^space:]",
    r"\h": r"\t\x{20}\x{a0}\x{1680}\x{2000}-\x{200a}\x{202f}\x{205f}\x{3000}",
    r"\v": r"\n-\r\x{85}\x{2028}\x{2029}",
}
# Perl's alphabetic aliases for lookarounds and atomic groups.
_GROUP_NAMES = {
    "(?=": ("pla", "positive_lookahead"),
    "(?!": ("nla", "negative_lookahead"),
    "(?<=": ("plb", "positive_lookbehind"),
    "(?<!": ("nlb", "negative_lookbehind"),
    "(?>": ("atomic",),
}
_OUTSIDE_CLASS = (
    {r"\e": r"\x{1b}"}
    | {escape: f"[{members}]" for escape, members in _SPACES.items()}
    | {f"(*{name}:": opener for opener, names in _GROUP_NAMES.items() for name in names}
)
_INSIDE_CLASS = (
    {r"\e": r"\x{1b}", r"\b": r"\x{8}"} | _SPACES | {c: "\\" + c for c in "[]&|~:"}
)

_ESCAPE = r"\\(?:[xopP]\{[^}]*\}|x\p{XDigit}{0,2}|[0-7]{1,3}|[cpP]?.)"
_BACKREFERENCE = r"\\g-?\d+|\\g\{-?\w+\}|\\k[<'{]\w+[>'}]"
_GROUP_OPENER = r"\(\?\(?[<'&]\w+[>')]|\(\?[\^a-z-]+[:)]|\(\*\w+:|\(\?#[^)]*\)"
_LENIENT_QUANTIFIER = r"\{ *(?:\d+ *(?:, *\d* *)?|, *\d+ *)\}"
_TOKEN = rf"(?s){_BACKREFERENCE}|{_ESCAPE}|{CHAR_CLASS}|{_GROUP_OPENER}|{_LENIENT_QUANTIFIER}|[^\\\[({{]+|."
_FINE_TOKEN = rf"(?s){_BACKREFERENCE}|{_ESCAPE}|{CHAR_CLASS}|{_GROUP_OPENER}|{_LENIENT_QUANTIFIER}|\(\?|(?<=\(\?)\(\d|."
# A brace quantifier at the start of a branch has nothing to repeat, so Perl treats it as a literal.
_BRANCH_START = r"(?:\||\((?:\?(?:[a-z-]*[:)]|[=!>]|<[=!]|<\w+>|\(\w+\)))?)(?=\{\d)"
_UP_TO_LITERAL_BRACE = (
    rf"(?s)\G((?:(?!{_BRANCH_START})(?:{_ESCAPE}|{CHAR_CLASS}|.))*+{_BRANCH_START})"
)
# Whitespace ignored under the x flag.
_PATTERN_WHITESPACE = r"\A[\s\x{85}\x{200e}\x{200f}\x{2028}\x{2029}]"
_CLASS_MEMBER = rf"(?s){NAMED_CLASS}|{_ESCAPE}|."
_PREDEFINED_CLASS = r"\A(?:\\[dDhpPsSvwW]|\[:)"


def is_portable(pattern: str) -> bool:
    """Check that a Python string has no escapes, brace quantifiers or complex groups or classes."""
    return not re.search(r"[\\{]|\((?!\w)|\[(?!\w+\])", pattern)


def to_portable(pattern: str, groups_before: str = "0") -> str:
    """Strip comments from a pattern and rewrite Perl-only syntax in portable form.

    ``groups_before`` is the number of capturing groups that precede it in the final regex.
    """
    tokens = f"regexp_extract_all(_read, {quote(_TOKEN)}, 0)"
    n_groups = f"""{groups_before} + {count_groups(f"array_join(slice({tokens}, 1, _at), '')")}"""
    token_pair = f"concat_ws('', _piece, get({tokens}, _at + 1))"
    group_ref = rf"try_cast(regexp_substr({token_pair}, r'-?\d+') AS int)"
    # Java does not allow underscores in group names.
    name = r"replace(regexp_extract(_piece, r'(\w+)\W\z'), '_', 'U')"
    flags = replace_all("translate(_piece, '^adlnpux', '')", "-(?=[:)])", "")
    rewritten = rf"""CASE
        WHEN _piece LIKE '[%]' THEN {_portable_class("_piece")}
        WHEN _piece RLIKE r'\A\{{.' THEN {_portable_quantifier("_piece")}
        WHEN startswith(_piece, '(?#') THEN ''
        WHEN startswith(_piece, '(?(') THEN concat('(?(', {name})
        WHEN startswith(_piece, '(?&') THEN concat('(?&', {name}, ')')
        WHEN _piece RLIKE r"\A\(\?[<']\w+[>']" THEN concat('(?<', {name}, '>')
        WHEN startswith(_piece, '(?^') AND _read RLIKE r'\(\?\^?[a-z]*[ims]' THEN concat(
            '(?-ims', right(_piece, 1), replace(replace({flags}, ':', ')'), '(?)'))
        WHEN startswith(_piece, '(?') THEN replace({flags}, '(?)')
        WHEN _piece RLIKE r'\A\\g\{{?-?[1-9]' THEN format_string(
            if(endswith(_piece, '}}'), r'(?:\%d)', r'\%d'),
            if({group_ref} > 0, {group_ref}, {n_groups} + 1 + {group_ref}))
        WHEN _piece RLIKE r'\A\\[gk]\W' THEN concat(r'\k<', {name}, '>')
        WHEN _piece RLIKE r'\A\\[1-9]' AND {group_ref} <= greatest(9, {n_groups}) THEN _piece
        ELSE {_portable_escape("_piece", _OUTSIDE_CLASS, "ijlmquy")} END"""
    portable = f"array_join(transform({tokens}, (_piece, _at) -> {rewritten}), '')"
    portable = replace_all(portable, _UP_TO_LITERAL_BRACE, r"$1\\")
    portable = (
        f"transform(array({_apply_syntax_flags(pattern)}), _read -> {portable})[0]"
    )
    return rf"if({pattern} RLIKE r'[\[({{]|\\\w', {portable}, {pattern})"


def _apply_syntax_flags(pattern: str) -> str:
    """Apply the flags that affect pattern parsing, since engines handle them differently.

    ``x`` removes whitespace and ``#`` comments, ``xx`` also removes spaces and tabs in character
    classes, and ``n`` makes unnamed groups non-capturing. A stack tracks each open group's flags.
    """
    active = "_so_far.flags[0]"
    outer = "slice(_so_far.flags, 2, size(_so_far.flags))"
    enabled, disabled = (
        f"regexp_extract(_mark, r'{prefix}([a-z]*)')" for prefix in (r"\?\^?", "-")
    )
    inherited = f"if(contains(_mark, '^'), '', translate({active}, {enabled}, ''))"
    flag_stack = rf"""CASE
        WHEN _so_far.in_comment THEN _so_far.flags
        WHEN _mark RLIKE r'\A\(\?[\^a-z-]' THEN array_prepend(
            if(endswith(_mark, ':'), _so_far.flags, {outer}), translate({inherited} || {enabled}, {disabled}, ''))
        WHEN _mark RLIKE r"\A\((?!\?[#&])" THEN array_prepend(
            if(startswith(_mark, '(?('), array_prepend(_so_far.flags, {active}), _so_far.flags), {active})
        WHEN _mark = ')' AND size(_so_far.flags) > 1 THEN {outer}
        ELSE _so_far.flags END"""
    is_comment = f"(_so_far.in_comment OR _mark = '#' AND contains({active}, 'x'))"
    stripped_class = replace_all("_mark", r"(?s)(\\.)|[ \t]", "$1")
    rewritten = f"""CASE WHEN {is_comment} OR contains({active}, 'x') AND _mark RLIKE {quote(_PATTERN_WHITESPACE)}
                        THEN '(?#)'
                    WHEN {active} LIKE '%x%x%' AND _mark LIKE '[%]' THEN {stripped_class}
                    WHEN contains({active}, 'n') AND _mark = '(' THEN '(?:'
                    ELSE _mark END"""
    tokens = f"regexp_extract_all({pattern}, {quote(_FINE_TOKEN)}, 0)"
    result = rf"""aggregate({tokens}, struct(array('') AS flags, false AS in_comment, '' AS text),
        (_so_far, _mark) -> struct(
            {flag_stack} AS flags,
            {is_comment} AND NOT contains(_mark, '\n') AS in_comment,
            _so_far.text || {rewritten} AS text)).text"""
    return rf"if({pattern} RLIKE r'\(\?\^?[a-z]*[nx]', {result}, {pattern})"


def _portable_quantifier(quantifier: str) -> str:
    """Normalize a brace quantifier. As in Perl, a range like ``{2,1}`` is valid but never matches."""
    normalized = f"replace(replace({quantifier}, ' '), '{{,', '{{0,')"
    low, high = (
        rf"try_cast(regexp_extract({normalized}, r'(\d+),(\d+)', {n}) AS int)"
        for n in (1, 2)
    )
    return rf"if({low} > {high}, r'{{0}}(?:(?!))', {normalized})"


def _portable_class(perl_class: str) -> str:
    """Rewrite a Perl character class in portable form.

    Escapes characters that other engines treat as operators, and hyphens next to a predefined
    class, which they would parse as a range.
    """
    opener = f"if(startswith({perl_class}, '[^'), '[^', '[')"
    inner = replace_all(perl_class, r"\A\[\^?|\]\z", "")
    members = f"regexp_extract_all({inner}, {quote(_CLASS_MEMBER)}, 0)"
    adjacent_to_class = " OR ".join(
        f"get({members}, _n {sign} 1) RLIKE {quote(_PREDEFINED_CLASS)}" for sign in "-+"
    )
    rewritten = rf"""if(_one = '-' AND ({adjacent_to_class}), r'\-',
                        {_portable_escape("_one", _INSIDE_CLASS, "gijklmquyz89")})"""
    portable = f"array_join(transform({members}, (_one, _n) -> {rewritten}), '')"
    return f"concat({opener}, {portable}, ']')"


def _portable_escape(
    token: str, replacements: Mapping[str, str], literal_escapes: str
) -> str:
    r"""Rewrite an escape, using ``\x{...}`` for character codes and Java's names for properties."""
    map_args = ", ".join(
        f"{quote(perl)}, {quote(portable)}" for perl, portable in replacements.items()
    )
    hex_code = rf"""CASE
        WHEN startswith({token}, r'\x') THEN concat('0', translate(substr({token}, 3), '{{ }}', ''))
        WHEN {token} RLIKE r'\A\\(o\{{ *)?[0-7]' THEN conv(regexp_substr({token}, r'\d+'), 8, 16)
        WHEN {token} RLIKE r'\A\\c.' THEN hex(ascii(upper(substr({token}, 3))) ^ 64) END"""
    return rf"""coalesce(
        map({map_args})[{token}],
        concat(r'\x{{', {hex_code}, '}}'),
        CASE WHEN {token} RLIKE r'\A\\[pP].' THEN {_portable_property(token)}
             WHEN {token} RLIKE r'\A\\[{literal_escapes}]' THEN substr({token}, 2)
             ELSE {token} END)"""


def _portable_property(escape: str) -> str:
    """Normalize a Unicode property name. Word lists rely on Perl's case-insensitive lookup."""
    letter = f"if(contains({escape}, '^') = startswith({escape}, r'\\p'), 'P', 'p')"
    java_name = """CASE WHEN length(_name) <= 2 OR _name RLIKE '^i[ns]' THEN initcap(_name)
                   WHEN contains(_name, '=') THEN _name
                   ELSE concat('Is', _name) END"""
    perl_name = f"lower(translate(substr({escape}, 3), '{{^ }}', ''))"
    return rf"format_string(r'\%s{{%s}}', {letter}, transform(array({perl_name}), _name -> {java_name})[0])"
