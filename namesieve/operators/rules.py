"""Pattern rules: regular expressions that match a term, with or without its vowels."""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from namesieve.functions import regexes
from namesieve.functions.constants import quote
from namesieve.functions.perl import is_portable, to_portable
from namesieve.functions.terms import (
    drop_all_vowels,
    drop_one_vowel,
    rule_body,
    rule_pattern,
    rule_shape,
)
from namesieve.operators.matching.engines import JAVA, RE2, select_engine
from namesieve.settings import STANDARD_DISGUISES, VOWELS, Disguises


class Rule(NamedTuple):
    """A row returned by :func:`compile_rules`, without its source term."""

    shape: str
    body: str
    tail: str
    engine: str
    re2_tail: str
    needle: str
    fixed: bool


def context_alternation(disguises: Disguises) -> str:
    """Return a SQL literal of the regex-escaped context words, joined by ``|``."""
    return quote(
        "|".join(map(regexes.escape_string, disguises.context_words))
        or regexes.NEVER_MATCH
    )


def expand_pattern_rules(
    terms: DataFrame, disguises: Disguises = STANDARD_DISGUISES
) -> DataFrame:
    """Expand each row's ``term`` into at most seven rules, without a shuffle.

    Adds ``origin`` (``base``, ``drop_one`` or ``drop_all``), ``shape``, ``body`` and ``pattern``.
    Invalid patterns are kept. Empty bodies are dropped because they would flag every context word.
    """
    pattern = rule_pattern("shape", "body", context_alternation(disguises))
    return (
        rule_bodies(terms).where("body != ''").selectExpr("*", f"{pattern} AS pattern")
    )


def rule_bodies(terms: DataFrame) -> DataFrame:
    """Add ``origin``, ``shape`` and ``body`` for every spelling of each term, even if empty."""
    spellings = f"""concat(
        array(struct('base' AS origin, term AS spelling),
              struct('drop_all' AS origin, {drop_all_vowels("term")} AS spelling)),
        transform({drop_one_vowel("term")}, _s -> struct('drop_one' AS origin, _s AS spelling)))"""
    return terms.selectExpr("*", f"inline({spellings})").selectExpr(
        "* EXCEPT (spelling)",
        f"{rule_shape('spelling', 'origin')} AS shape",
        f"{rule_body('spelling', 'origin')} AS body",
    )


def needs_perl_translation(words: Iterable[str]) -> bool:
    """Return whether any term's rules may use Perl-specific syntax, including after vowel removal."""
    return not all(is_portable(re.sub(f"[{VOWELS}]", "", word)) for word in words)


def compile_rules(rules: DataFrame, respell: bool = True) -> DataFrame:
    """Add the columns needed to execute rules that have a ``shape`` and a ``body``.

    * ``tail``: the Java regex from the body onwards. The prefix is long and shared by all rules of
      a shape, so :func:`regexes.rule_regex` adds it only at execution time.
    * ``needle``: a literal substring that every match contains, possibly empty.
    * ``fixed``: whether the body is exactly that literal.
    * ``valid``: whether the pattern is a valid regular expression.
    * ``engine``: the regex engine used for long values; see :mod:`.matching.engines`.
    * ``re2_tail``: the tail in RE2 syntax if the engine is RE2, otherwise empty.

    ``respell=False`` skips Perl syntax translation. The plan is much smaller, but is only correct
    for terms where :func:`needs_perl_translation` is false.
    """
    body_expr = (
        to_portable("body", groups_before="CAST(shape = 'context' AS int)")
        if respell
        else "body"
    )
    trimmed_expr = f"if(shape = 'raw', {regexes.trim_wildcards('_bare')}, _bare)"
    with_boundary_expr = r"concat(_core, if(shape = 'raw', '', r'\b'))"
    is_valid = f"""{regexes.is_valid("_whole")} AND NOT {regexes.has_dangling_quantifier("_bare")}
                   AND NOT {regexes.has_unbounded_lookbehind("_bare")}"""
    return (
        rules.selectExpr("*", f"{body_expr} AS _bare")
        .selectExpr("*", f"{trimmed_expr} AS _core")
        .selectExpr(
            "*",
            f"{with_boundary_expr} AS _closed",
            f"{regexes.exact_literal('_core')} AS _fixed",
        )
        .selectExpr(
            "*",
            f"{regexes.to_java('_closed')} AS tail",
            f"if(_fixed IS NULL, {regexes.to_re2('_closed')}, '') AS _re2",
        )
        .selectExpr(
            "*",
            f"""{regexes.rule_regex("shape", "tail", context="'word'")} AS _whole""",
            f"""if(_fixed IS NULL, {select_engine(rules.sparkSession, "shape", "tail", "_re2")},
                   '{JAVA}') AS engine""",
        )
        .selectExpr(
            "* EXCEPT (_bare, _core, _closed, _fixed, _re2, _whole)",
            f"if(engine = '{RE2}', _re2, '') AS re2_tail",
            f"coalesce(_fixed, {regexes.required_literal('_core')}) AS needle",
            "_fixed IS NOT NULL AS fixed",
            f"_fixed IS NOT NULL OR {is_valid} AS valid",
        )
    )
