"""Full leetspeak detection: any letter may be replaced by any of its glyphs, as in ``vv1|)637``.

A word has thousands of such spellings, so they are never enumerated. A small term list is compiled
into a single regular expression, a trie of its stems, so screening remains a projection.

Otherwise, each distinct token is decoded a few letters at a time, tracking every possible parse.
After each stride, an equi-join keeps the parses that are a prefix of some stem. Candidate stems
that match the first six letters are then checked against the whole token, without backtracking.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from itertools import groupby
from math import prod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.functions.constants import constant_map, map_lookup, quote
from namesieve.functions.regexes import NEVER_MATCH, any_of, escape_string
from namesieve.functions.spellings import MIN_LEET_LENGTH
from namesieve.functions.terms import term_stem
from namesieve.functions.text import is_long, character_ngrams, tokenize
from namesieve.operators.joins import Lookup, with_join_hint, selective_join
from namesieve.operators.matching.findings import Findings
from namesieve.operators.matching.sizing import collect_terms_if_small
from namesieve.operators.screen import Screen
from namesieve.session import (
    INLINE_BYTES,
    materialize,
    get_shuffle_partitions,
    get_size_limit,
)
from namesieve.settings import LEET

# Common leetspeak substitutions for each letter.
LEET_ALPHABET = {
    "a": ("4", "@", "/\\", "/-\\", "^"),
    "b": ("8", "6", "|3", "ß"),
    "c": ("(", "[", "<", "{", "¢"),
    "d": ("|)", "[)", "|>", ")"),
    "e": ("3", "€", "£"),
    "f": ("|=", "ph"),
    "g": ("6", "9", "8", "&"),
    "h": ("#", "|-|", "]-[", "}{"),
    "i": ("1", "!", "|"),
    "j": ("_|", "_/"),
    "k": ("|<", "|{", "<"),
    "l": ("1", "|", "|_", "£"),
    "m": ("|\\/|", "/\\/\\", "^^"),
    "n": ("|\\|", "/\\/"),
    "o": ("0", "()", "[]", "°"),
    "p": ("|*", "|>", "|°"),
    "q": ("9", "0_", "(,)"),
    "r": ("2", "|2", "®"),
    "s": ("5", "$", "§"),
    "t": ("7", "+", "†"),
    "u": ("|_|", "(_)", "µ"),
    "v": ("\\/",),
    "w": ("\\/\\/", "\\^/", "vv"),
    "x": ("><", "}{", "%"),
    "y": ("`/", "¥"),
    "z": ("2", "7_"),
}

# The number of letters decoded from a token before it is checked against full stems, and the
# maximum number of parses that one row may expand into between two joins.
_KEY_LENGTH = 6
_MAX_PARSES_PER_STRIDE = 1000
# A regex uses stack space for each letter of a stem, and backtracks through every parse of a token.
_MAX_COMPILED_STEM_LENGTH = 64
_MAX_COMPILED_PARSES = 4096

Alphabet = Mapping[str, Sequence[str]]


class LeetDetector:
    """Detects tokens that match a term's stem, with any of its characters replaced by glyphs.

    Like the standard leet detector, it skips values of up to four characters and stems of up to
    two. Glyphs are literal strings; one may map to several letters or be a prefix of another.

    Args:
        terms: a DataFrame with one row per distinct ``term``.
        alphabet: a mapping from each character to its glyphs, none of which may be empty.
        as_listed: whether to also match tokens that equal a stem, with no substitutions.
    """

    def __init__(self, terms: DataFrame, alphabet: Alphabet, as_listed: bool = True):
        self._alphabet = {
            letter: sorted({letter, *glyphs}) for letter, glyphs in alphabet.items()
        }
        self._as_listed = as_listed
        self._stems = terms.selectExpr("term", f"{term_stem('term')} AS stem").where(
            f"length(stem) >= {MIN_LEET_LENGTH}"
        )
        self._regex = self._compile(
            collect_terms_if_small(self._stems.selectExpr("stem AS term"))
        )

    @property
    def is_inline(self) -> bool:
        """Whether the term list and the alphabet were compiled into the query plan."""
        return self._regex is not None

    def inspect(
        self, df: DataFrame, norms: Sequence[str]
    ) -> tuple[DataFrame, list[Findings]]:
        """Run the equivalent of ``Screen.inspect`` using only this detector."""
        if self.is_inline:
            return df.withColumn("_spellings", F.lit(self._regex)), list(
                map(_regex_findings, norms)
            )
        values = df.selectExpr(f"explode(array({', '.join(norms)})) AS norm")
        values = materialize(values.where(self._may_hit("norm")).distinct())
        leftmost_token = F.expr(
            f"min_by(token, array_position({tokenize('norm')}, token)) AS token"
        )
        leet_lookup = Lookup(
            self.term_hits(values).groupBy("norm").agg(leftmost_token), ["norm"]
        )
        join_keys = {f"_spelled_{i}": [norm] for i, norm in enumerate(norms)}
        may_match = None if self._as_listed else " OR ".join(map(self._may_hit, norms))
        findings = [
            Findings(
                norm,
                {LEET: f"({match_col} IS NOT NULL)"},
                leet_token=f"{match_col}.token",
            )
            for match_col, (norm,) in join_keys.items()
        ]
        return leet_lookup.attach_each(df, join_keys, may_match), findings

    def term_hits(self, values: DataFrame) -> DataFrame:
        """Join each row of ``values`` to every matching ``(token, term)`` pair for its ``norm``."""
        tokens = values.where(is_long("norm")).selectExpr(
            "*", f"explode(array_distinct({tokenize('norm')})) AS token"
        )
        distinct_tokens = (
            tokens.select("token").where(self._may_hit("token")).distinct()
        )
        if not self._as_listed:
            stem_tokens = with_join_hint(self._stems.selectExpr("stem AS token"))
            distinct_tokens = distinct_tokens.join(stem_tokens, "token", "left_anti")
        repartitioned_tokens = distinct_tokens.repartition(
            get_shuffle_partitions(values.sparkSession)
        )
        return selective_join(
            tokens, materialize(self._read(repartitioned_tokens)), ["token"]
        )

    def _may_hit(self, text_expr: str) -> str:
        if self._as_listed:
            return "true"
        glyphs = (
            escape_string(glyph) for glyph, letter in self._pairs() if glyph != letter
        )
        return f"regexp_like({text_expr}, {quote(any_of(glyphs))})"

    def _pairs(self) -> list[tuple[str, str]]:
        return [
            (glyph, letter)
            for letter, glyphs in self._alphabet.items()
            for glyph in glyphs
        ]

    def _compile(self, stems: list[str] | None) -> str | None:
        """Build a regex for the stems, or return None if it is too large, deep or ambiguous."""
        n_parses = {
            letter: _max_prefix_chain_length(glyphs)
            for letter, glyphs in self._alphabet.items()
        }
        if stems is None or any(
            len(stem) > _MAX_COMPILED_STEM_LENGTH
            or prod(n_parses.get(letter, 1) for letter in stem) > _MAX_COMPILED_PARSES
            for stem in stems
        ):
            return None
        exclusion = "" if self._as_listed else f"(?!{_build_trie_regex(stems, {})})"
        regex = rf"(?<!\S)(?=\S){exclusion}{_build_trie_regex(stems, self._alphabet)}"
        return (
            regex
            if len(regex) <= get_size_limit(self._stems.sparkSession, INLINE_BYTES)
            else None
        )

    def _read(self, tokens: DataFrame) -> DataFrame:
        """Return the ``(token, term)`` pairs where the token decodes to the term's stem."""
        pairs_by_first_char = defaultdict(list)
        for glyph, letter in self._pairs():
            pairs_by_first_char[glyph[0]].append([glyph, letter])
        branching_factor = 1 + _max_prefix_chain_length(
            [glyph for glyph, _ in self._pairs()]
        )
        stride = max(
            n
            for n in (1, 2, 3)
            if n == 1 or branching_factor**n <= _MAX_PARSES_PER_STRIDE
        )

        parses = tokens.selectExpr("token", "'' AS start", "1 AS at")
        for prefix_length in range(stride, _KEY_LENGTH + 1, stride):
            prefixes = self._stems.selectExpr(
                f"left(stem, {prefix_length}) AS start"
            ).distinct()
            parses = (
                parses.withColumn(
                    "_glyphs", constant_map(pairs_by_first_char, "array<array<string>>")
                )
                .selectExpr("token", f"{_extend_parses_expr(stride)} AS onward")
                .selectExpr("token", "inline_outer(onward)")
                .join(with_join_hint(prefixes), "start", "left_semi")
            )
        stems = self._stems.selectExpr("*", f"left(stem, {_KEY_LENGTH}) AS start")
        return (
            parses.join(with_join_hint(stems), "start")
            .withColumn("_glyphs", constant_map(self._alphabet, "array<string>"))
            .where(_matches_stem_expr())
            .select("token", "term")
            .distinct()
        )


class FullLeetScreen(Screen):
    """Wraps a screen and extends its leet detection to every spelling that an alphabet allows.

    It works wherever a :class:`Screen` does: for tables, record files, prose and streams. It flags
    everything the wrapped screen does; extra matches in :meth:`term_hits` have origin ``alphabet``.

    Args:
        screen: the screen to wrap, which supplies the terms and the other detectors.
        alphabet: the glyphs for each character, as loaded from a table by ``leet_alphabet_from``.
    """

    def __init__(self, screen: Screen, alphabet: Alphabet = LEET_ALPHABET):
        self._screen = screen
        self._leet = LeetDetector(screen.terms, alphabet, as_listed=False)
        self.terms = screen.terms
        self.disguises = screen.disguises
        self.engines = screen.engines
        self.is_inline = screen.is_inline and self._leet.is_inline

    def invalid_terms(self) -> DataFrame:
        return self._screen.invalid_terms()

    def inspect(
        self, df: DataFrame, norms: Sequence[str]
    ) -> tuple[DataFrame, list[Findings]]:
        # Run any leet join first to avoid shuffling the constants of a compiled term list.
        leet_df, leet_findings = self._leet.inspect(df, norms)
        inspected_df, findings = self._screen.inspect(leet_df, norms)
        return inspected_df, list(map(_with_leet, findings, leet_findings))

    def term_hits(self, values: DataFrame) -> DataFrame:
        leet_hits = self._leet.term_hits(values).selectExpr(
            "* EXCEPT (token)",
            "'alphabet' AS origin",
            f"'{LEET}' AS reason",
            "token AS evidence",
        )
        return self._screen.term_hits(values).unionByName(
            leet_hits, allowMissingColumns=True
        )


def _regex_findings(norm: str) -> Findings:
    """Build the findings for a normalized value using the compiled regex."""
    is_leet = f"({is_long(norm)} AND regexp_like({norm}, _spellings))"
    return Findings(
        norm, {LEET: is_leet}, leet_token=f"regexp_substr({norm}, _spellings)"
    )


def _with_leet(found: Findings, leet_findings: Findings) -> Findings:
    is_leet = leet_findings.conditions[LEET]
    tokens = f"{found.leet_token}, {leet_findings.leet_token}"
    return replace(
        found,
        conditions={
            **found.conditions,
            LEET: f"({found.conditions[LEET]} OR {is_leet})",
        },
        leet_token=f"get(array_intersect({tokenize(found.norm)}, array({tokens})), 0)",
        is_suspect=f"({found.is_suspect} OR {is_leet})",
    )


def _max_prefix_chain_length(glyphs: Sequence[str]) -> int:
    """Return the maximum number of glyphs that match at one position, each a prefix of the next."""
    return max((sum(map(glyph.startswith, glyphs)) for glyph in glyphs), default=0)


def _build_trie_regex(stems: Iterable[str], alphabet: Alphabet) -> str:
    """Build a trie regex that matches the rest of a token against any stem. Stems must be sorted."""
    branches = []
    for letter, group in groupby(stems, lambda stem: stem[:1]):
        glyphs = [
            g
            for g in alphabet.get(letter, [letter])
            if g.encode().split() == [g.encode()]
        ]
        if not letter:
            branches.append(r"(?!\S)")
        elif glyphs:
            suffix_regex = _build_trie_regex((stem[1:] for stem in group), alphabet)
            branches.append(f"(?:{'|'.join(map(escape_string, glyphs))}){suffix_regex}")
    return (
        branches[0]
        if len(branches) == 1
        else f"(?:{'|'.join(branches) or NEVER_MATCH})"
    )


def _extend_parses_expr(n_letters: int) -> str:
    """Build SQL for all ways to parse ``n_letters`` more of ``token``. Complete parses are unchanged."""
    current_char = "substr(token, _state.at, 1)"
    matches = f"""filter(coalesce({map_lookup(current_char, "_glyphs")}, array()),
                         _pair -> substr(token, _state.at, length(_pair[0])) = _pair[0])"""
    next_state = "struct(concat(_state.start, _pair[1]) AS start, _state.at + length(_pair[0]) AS at)"
    next_states = f"transform(array_union({matches}, array(array({current_char}, {current_char}))), _pair -> {next_state})"
    return f"""aggregate(sequence(1, {n_letters}), array(struct(start, at)),
        (_states, _step) -> flatten(transform(_states, _state -> {next_states})))"""


def _matches_stem_expr() -> str:
    """Build SQL that tests ``token`` against ``stem`` by tracking reachable positions per letter."""
    glyphs = f"coalesce({map_lookup('_letter', '_glyphs')}, array(_letter))"
    matches = f"filter({glyphs}, _glyph -> substr(token, _at, length(_glyph)) = _glyph)"
    next_positions = f"transform(_places, _at -> transform({matches}, _glyph -> _at + length(_glyph)))"
    return f"""aggregate({character_ngrams("stem", 1)}, array(1),
        (_places, _letter) -> array_distinct(flatten({next_positions})),
        _places -> array_contains(_places, length(token) + 1))"""
