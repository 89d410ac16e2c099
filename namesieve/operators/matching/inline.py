"""Matching against a word list of checked size, compiled into constants of the query plan.

The rules become one regular expression and the variants two constant sets. Screening is then a
projection: no shuffle, no join and no Python, on tables and on streams alike.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesieve.functions.constants import constant_array, in_token_set, quote, token_set
from namesieve.functions.regexes import (
    WORD_BOUNDARY,
    UNIX_LINES_FLAG,
    UNCOMBINABLE_SYNTAX,
    any_of,
    escape_string,
    rule_regex,
)
from namesieve.functions.terms import rule_pattern
from namesieve.functions.text import (
    is_long,
    lookup_forms,
    may_be_variant,
    strip_separators,
    tokenize,
)
from namesieve.operators.matching.doubts import WARNING_KIND_EXPR, log_rule_warnings
from namesieve.operators.matching.engines import (
    PYTHON,
    RE2,
    RULE_COLUMNS,
    RegexEngines,
    is_short,
)
from namesieve.operators.matching.expansion import Expansion
from namesieve.operators.matching.findings import Findings
from namesieve.operators.matching.suspects import CandidateFilter
from namesieve.operators.rules import Rule, context_alternation
from namesieve.operators.variants import token_lookup_keys_sql
from namesieve.settings import LEET, PATTERN, VARIANT, Disguises


class _CollectedExpansion(NamedTuple):
    rules: list[Rule]
    variants: set[str]
    leet: set[str]
    doubts: list[tuple[str, str]]


def compile_inline(expansion: Expansion) -> InlineMatcher | None:
    """The matcher for an expansion that a check in :mod:`.sizing` has admitted.

    There is none if a rule runs in Python, which can't be called from within an expression.
    """
    fetched = _collect_expansion(expansion)
    if any(rule.engine == PYTHON for rule in fetched.rules):
        return None
    log_rule_warnings(fetched.doubts)
    return InlineMatcher(expansion, fetched)


class InlineMatcher:
    """Matches values against an expansion that is part of the plan."""

    def __init__(self, expansion: Expansion, fetched: _CollectedExpansion):
        self._disguises = disguises = expansion.disguises
        self._context = context_alternation(disguises)
        self._rule_table = expansion.rules
        self._key_table = expansion.keys
        rules, variants, leet, _ = fetched
        self.engines = RegexEngines(
            expansion.rules.sparkSession, {rule.engine for rule in rules}
        )
        self._own_regexes = [
            rule_regex(quote(rule.shape), quote(rule.tail), self._context)
            for rule in rules
            if _needs_own_regex(rule)
        ]
        self._suspects = CandidateFilter(rules, variants | leet, disguises)
        self._constants = self._suspects.constants | {
            "_regex": F.lit(
                _build_combined_regex(
                    [r for r in rules if not _needs_own_regex(r)], disguises
                )
            ),
            "_variants": token_set(variants),
            "_leet": token_set(leet),
            "_rules": _rules_by_prefix(rules),
        }

    def inspect(
        self, frame: DataFrame, norms: Sequence[str]
    ) -> tuple[DataFrame, list[Findings]]:
        """Add the constants as columns, which the optimizer folds into whatever uses them.

        A norm that has to be computed gets a column too. Any other may even be a lambda variable.
        """
        names = {
            n: n if n.isidentifier() else f"_norm_{at}" for at, n in enumerate(norms)
        }
        computed = {name: F.expr(norm) for norm, name in names.items() if name != norm}
        findings = [self._findings(names[norm]) for norm in norms]
        return frame.withColumns(self._constants | computed), findings

    def hits(self, values: DataFrame) -> DataFrame:
        """See ``Screen.term_hits``. Finds the rules and variants, then looks up their terms."""
        inspected, (found,) = self.inspect(values, ["norm"])
        matches = f"if({found.is_suspect}, {self._matches_in('norm')}, NULL)"
        evidence = f"coalesce(_variant, {rule_pattern('shape', 'body', self._context)})"
        return (
            inspected.selectExpr("*", f"{matches} AS _all")
            .selectExpr("*", "inline_outer(_all) AS (reason, _key, _variant)")
            .join(F.broadcast(self._terms_by_key()), ["reason", "_key"])
            .withColumn("evidence", F.expr(evidence))
            .drop(*self._constants, "_all", "_key", "_variant", "body")
        )

    def _matches_in(self, norm: str) -> str:
        """Reason, key in :meth:`_terms_by_key` and variant, if any, of all that hits a norm."""
        forms = f"array_distinct(array({norm}, {strip_separators(norm)}))"
        hit_forms = f"filter({forms}, _f -> {self._holds_rule('_f')})"
        rules = f"flatten(transform({hit_forms}, _f -> {self._rules_in('_f')}))"
        rule_keys = (
            f"array_distinct(transform({rules}, _r -> concat(_r.shape, _r.body)))"
        )
        keys = f"array_distinct({token_lookup_keys_sql('_v', self._disguises)})"
        return f"""concat(
            transform({rule_keys}, _k -> ('{PATTERN}', _k AS key, NULL AS variant)),
            flatten(transform(array_distinct({self._variants_in(norm)}),
                _v -> transform({keys}, _k -> ('{VARIANT}', _k AS key, _v AS variant)))),
            transform(array_distinct({self._leet_in(norm)}),
                _k -> ('{LEET}', _k AS key, _k AS variant)))"""

    def _terms_by_key(self) -> DataFrame:
        rules = self._rule_table.selectExpr(
            f"'{PATTERN}' AS reason",
            "concat(shape, body) AS _key",
            *("term", "origin", "body", *RULE_COLUMNS),
        )
        variants = self._key_table.selectExpr(
            f"if(origin = 'leet', '{LEET}', '{VARIANT}') AS reason",
            "explode(keys) AS _key",
            *("term", "origin"),
        )
        return rules.unionByName(variants, allowMissingColumns=True)

    def _findings(self, norm: str) -> Findings:
        in_norm = self._holds_rule(norm)
        in_squeezed = self._holds_rule(strip_separators(norm))
        return Findings(
            norm=norm,
            conditions={
                PATTERN: f"({norm} != '' AND ({in_norm} OR {in_squeezed}))",
                VARIANT: f"(size({self._variants_in(norm)}) > 0)",
                LEET: f"(size({self._leet_in(norm)}) > 0)",
            },
            found_in=f"if({in_norm}, 'norm', 'squeezed')",
            pattern=self._least_pattern(
                f"if({in_norm}, {norm}, {strip_separators(norm)})"
            ),
            n_variants=f"size(array_distinct({self._variants_in(norm)}))",
            leet_token=f"get({self._leet_in(norm)}, 0)",
            is_suspect=self._suspects.expression(norm),
        )

    def _holds_rule(self, text: str) -> str:
        tests = [
            f"regexp_like({text}, {regex})" for regex in ("_regex", *self._own_regexes)
        ]
        all_at_once = tests[0] if len(tests) == 1 else f"greatest({', '.join(tests)})"
        if RE2 not in self.engines.in_use:
            return all_at_once
        one_by_one = (
            f"exists(array({text}), _long -> size({self._rules_in('_long')}) > 0)"
        )
        return f"if({is_short(text)}, {all_at_once}, {one_by_one})"

    def _least_pattern(self, text: str) -> str:
        """The least pattern found in a text, which is evaluated only once."""
        pattern = rule_pattern("_r.shape", "_r.body", self._context)
        patterns = f"transform({self._rules_in('_f')}, _r -> {pattern})"
        return f"transform(array({text}), _f -> array_min({patterns}))[0]"

    def _rules_in(self, text: str) -> str:
        """The rules found in a text. Only those whose needle it holds are run."""
        groups = f"filter(_rules, _group -> contains({text}, _group.start))"
        finds = self.engines.on_jvm(text, self._context, prefix="_rule.")
        is_found = f"contains({text}, _rule.needle) AND {finds}"
        return f"filter(flatten({groups}.rules), _rule -> {is_found})"

    def _variants_in(self, norm: str) -> str:
        keys = token_lookup_keys_sql("_form", self._disguises)
        is_variant = f"exists({keys}, _probe -> {in_token_set('_probe', '_variants')})"
        return f"filter({lookup_forms(norm)}, _form -> {is_variant} AND {may_be_variant(norm)})"

    def _leet_in(self, norm: str) -> str:
        is_leet = f"{in_token_set('_token', '_leet')} AND {is_long(norm)}"
        return f"filter({tokenize(norm)}, _token -> {is_leet})"


def _collect_expansion(expansion: Expansion) -> _CollectedExpansion:
    """The valid rules, the variant and leet keys, and the doubtful terms, in one job."""
    keys = expansion.keys.selectExpr("origin", "array_join(keys, ' ') AS keys")
    both = expansion.rules.unionByName(keys, allowMissingColumns=True)
    rules = set()
    doubts = set()
    variants = set()
    leet = set()
    rows = both.selectExpr(
        "origin", "keys", "valid", WARNING_KIND_EXPR, "term", *Rule._fields
    ).collect()
    for origin, joined_keys, valid, doubt, term, *rule in rows:
        if joined_keys:
            (leet if origin == "leet" else variants).update(joined_keys.split(" "))
        if valid:
            rules.add(Rule(*rule))
        if doubt:
            doubts.add((doubt, term))
    return _CollectedExpansion(sorted(rules), variants, leet, sorted(doubts))


def _needs_own_regex(rule: Rule) -> bool:
    return not rule.fixed and (
        rule.needle == "" or bool(re.search(UNCOMBINABLE_SYNTAX, rule.tail))
    )


def _build_combined_regex(rules: list[Rule], disguises: Disguises) -> str:
    """One expression for all rules, with the boundaries and the context words written once."""

    def bodies(shape: str, closing: str) -> str:
        shaped = [rule for rule in rules if rule.shape == shape]
        fixed = any_of(escape_string(rule.needle) for rule in shaped if rule.fixed)
        return (
            f"{fixed}{closing}|{any_of(rule.tail for rule in shaped if not rule.fixed)}"
        )

    context = any_of(map(escape_string, disguises.context_words))
    at_boundary = rf"{bodies('word', WORD_BOUNDARY)}|{context}\s*(?:{bodies('context', WORD_BOUNDARY)})"
    return f"{UNIX_LINES_FLAG}{WORD_BOUNDARY}(?:{at_boundary})|{bodies('raw', '')}"


def _rules_by_prefix(rules: Iterable[Rule]) -> Column:
    """The rules as a constant, grouped by how their needle starts so that most can be skipped."""
    groups = defaultdict(list)
    for rule in rules:
        groups[rule.needle[:2]].append(rule._asdict())
    fields = ", ".join(f"{name} string" for name in ("needle", "body", *RULE_COLUMNS))
    return constant_array(
        ({"start": start, "rules": members} for start, members in groups.items()),
        f"struct<start string, rules array<struct<{fields}>>>",
    )
