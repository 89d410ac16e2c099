"""A cheap prefilter that lets most values skip the detectors, with no false negatives."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable

from pyspark.sql import functions as F

from namesieve.functions.constants import in_token_set, quote, token_set
from namesieve.functions.regexes import (
    UNIX_LINES_FLAG,
    UNCOMBINABLE_SYNTAX,
    any_of,
    build_prefix_prefilter,
    one_of_characters,
    rule_regex,
)
from namesieve.functions.text import strip_separators
from namesieve.operators.matching.engines import RE2, is_short
from namesieve.operators.rules import Rule, context_alternation
from namesieve.settings import Disguises

_STRIP_SEPARATORS = str.maketrans("", "", string.punctuation + string.whitespace)
# Shorter or empty needles occur in too many legitimate names to be useful for prefiltering.
_MIN_NEEDLE_LENGTH = 3


class CandidateFilter:
    """Checks necessary conditions for a match on a value, with and without its separators.

    * A variant or literal word requires its longest alphanumeric run to appear as a complete run.
      If it has no such run, it requires its first character.
    * A context rule requires a context word in the stripped value, unless a ``|`` bypasses it.
    * Any other rule requires its ``needle`` substring in the stripped value.
    * A symbols-only value must have no letters from a to z.

    A rule with a short or empty needle, such as ``b.?a.?d`` or ``[a-z]{400}``, has no selective
    substring. Its regex is evaluated directly to avoid making every value a candidate.
    """

    def __init__(
        self, rules: Iterable[Rule], keys: Iterable[str], disguises: Disguises
    ):
        literals = set(keys)
        needles = set(disguises.context_words)
        fallback_rules = []
        for rule in rules:
            if rule.shape == "context" and "|" not in rule.body:
                continue
            if rule.fixed and rule.shape == "word":
                literals.add(rule.needle)
            elif len(rule.needle.translate(_STRIP_SEPARATORS)) >= _MIN_NEEDLE_LENGTH:
                needles.add(rule.needle)
            else:
                fallback_rules.append(rule)
        self._regexes = _prefilter_regexes(
            fallback_rules, context_alternation(disguises)
        )
        self._needs_re2 = any(rule.engine == RE2 for rule in fallback_rules)

        digits = "".join(
            digit for digit in string.digits if digit not in disguises.masks
        )
        self._in_run = f"[{string.ascii_lowercase}{digits}]"
        find_runs = re.compile(f"{self._in_run}+").findall
        longest_runs = {
            literal: max(find_runs(literal), key=len, default="")
            for literal in literals
        }
        special_chars = one_of_characters(
            literal[0] for literal, run in longest_runs.items() if not run
        )
        needle_regex = build_prefix_prefilter(
            text.translate(_STRIP_SEPARATORS) for text in needles
        )
        self.constants = {
            "_runs": token_set(filter(None, longest_runs.values())),
            "_needles": F.lit(needle_regex),
            "_odd": F.lit(rf"\A[^a-z]*+\z|{special_chars}"),
            "_one_run_without_needle": F.lit(
                rf"\A(?:(?!{needle_regex}){self._in_run})++\z"
            ),
        }

    def expression(self, norm: str) -> str:
        """Return the SQL predicate, which requires ``constants`` to be present as columns.

        Most names are a single alphanumeric run and take the fast path.
        """
        runs = f"regexp_extract_all(concat({norm}, ' ', {strip_separators(norm)}), '{self._in_run}+', 0)"
        return f"""if(regexp_like({norm}, _one_run_without_needle),
            {in_token_set(norm, "_runs")} OR {self._may_hold_traceless(norm)},
            regexp_like({strip_separators(norm)}, _needles) OR regexp_like({norm}, _odd)
                OR exists({runs}, _run -> {in_token_set("_run", "_runs")})
                OR {self._may_hold_traceless(norm)} OR {self._may_hold_traceless(strip_separators(norm))})"""

    def _may_hold_traceless(self, text: str) -> str:
        """Return SQL for whether a rule with no selective substring may match ``text``.

        Text that is too long for Java to evaluate the regex on is always a candidate.
        """
        if not self._regexes:
            return "false"
        checks = [f"regexp_like({text}, {regex})" for regex in self._regexes]
        any_match = checks[0] if len(checks) == 1 else f"greatest({', '.join(checks)})"
        return (
            f"if(NOT {is_short(text)}, true, {any_match})"
            if self._needs_re2
            else any_match
        )


def _prefilter_regexes(rules: Iterable[Rule], context: str) -> list[str]:
    """Return SQL for a few regexes, at least one of which matches whenever any rule does."""
    regexes, alternatives = [], []
    for rule in rules:
        if re.search(UNCOMBINABLE_SYNTAX, rule.tail):
            regexes.append(rule_regex(quote(rule.shape), quote(rule.tail), context))
        else:
            alternatives.append(rule.tail if rule.needle else f"(?:{rule.tail})")
    return (
        [*regexes, quote(UNIX_LINES_FLAG + any_of(alternatives))]
        if alternatives
        else regexes
    )
