"""Regex engine selection, so that every valid rule can run on a value of any length.

Java uses a stack frame for each repetition of a group, so ``bad(ab|c)*word`` would overflow the
stack on a value of a few thousand characters. ``b.*a.*d.*y`` can also backtrack for hours on such a
value. Each rule is therefore assigned one of three engines:

``java``
    handles nearly all rules: those with no repeated group and at most one unbounded quantifier.
``re2``
    RE2/J, bundled with Spark's Hadoop client. It runs in linear time without using the stack. It
    recompiles the rule for each value, so short values are still handled by Java.
``python``
    the ``regex`` package, which backtracks on the heap. It handles what the others can't: repeated
    groups combined with a lookaround or backreference, and Perl's conditionals, branch resets and
    recursion. Python workers are only started if the word list contains such a rule.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from namesieve.functions import regexes

JAVA, RE2, PYTHON = "java", "re2", "python"
# Columns required to evaluate a rule.
RULE_COLUMNS = ("shape", "tail", "engine", "re2_tail")

_SHORT_LENGTH = 24
# RE2/J class names in the shaded and unshaded Hadoop clients.
_RE2_CLASSES = (
    "org.apache.hadoop.shaded.com.google.re2j.Pattern",
    "com.google.re2j.Pattern",
)
# Translations from Java syntax to the regex package's. Java's character classes are ASCII-only.
_PYTHON_SPELLINGS = (
    (r"\\[dsw]|\\p\{(?!I[ns])\w{3,}\}", r"[\g<0>&&\\p{ASCII}]"),
    (r"\\[DSW]|\\P\{(?!I[ns])\w{3,}\}", r"[\g<0>\\P{ASCII}]"),
    (r"\{Punct\}", "{posix_punct}"),
    (r"\{Is", "{"),
    (r"\\k", r"\\g"),
    (r"\\Z", r"(?=\\n?\\z)"),
    (r"\\z", r"\\Z"),
)


def is_short(text: str) -> str:
    """Build a predicate for text short enough that Java can safely run any rule it compiles."""
    return f"(length({text}) <= {_SHORT_LENGTH})"


def select_engine(spark: SparkSession, shape: str, tail: str, re2_tail: str) -> str:
    """Build SQL to pick a rule's engine. RE2/J falls back to Java unless the stack could overflow."""
    is_re2_compatible = "false"
    if re2_class := _re2_class(spark):
        compiles_in_re2 = regexes.compiles(
            regexes.re2_rule_regex(shape, re2_tail, "'word'"), re2_class
        )
        is_re2_compatible = (
            f"NOT {regexes.differs_in_re2(re2_tail)} AND {compiles_in_re2}"
        )
    may_recurse = regexes.may_recurse(tail)
    return f"""CASE WHEN {regexes.is_unsupported_in_java(tail)} THEN '{PYTHON}'
                    WHEN NOT ({may_recurse} OR {regexes.may_backtrack(tail)}) THEN '{JAVA}'
                    WHEN {is_re2_compatible} THEN '{RE2}'
                    ELSE if({may_recurse}, '{PYTHON}', '{JAVA}') END"""


class RegexEngines:
    """Evaluates rules from their ``RULE_COLUMNS``. Only engines ``in_use`` are added to the plan.

    ``context`` arguments are SQL expressions for the pattern that must precede a context rule.
    """

    def __init__(self, spark: SparkSession, in_use: Iterable[str]):
        self.in_use = frozenset(in_use)
        self._re2_class = _re2_class(spark)

    def on_jvm(self, text: str, context: str, prefix: str = "") -> str:
        """Build a match predicate for the rule with column ``prefix``. Safe to use in SQL lambdas."""
        shape, tail, engine, re2_tail = (prefix + column for column in RULE_COLUMNS)
        java_match = f"regexp_like({text}, {regexes.rule_regex(shape, tail, context)})"
        if RE2 not in self.in_use:
            return java_match
        re2_regex = regexes.re2_rule_regex(shape, re2_tail, context)
        re2_match = f"try_reflect('{self._re2_class}', 'matches', {re2_regex}, {text}) <=> 'true'"
        return f"if({engine} = '{JAVA}' OR {is_short(text)}, {java_match}, {re2_match})"

    def search(
        self, df: DataFrame, texts: Sequence[str], context: str, needle: str = "needle"
    ) -> tuple[DataFrame, list[str]]:
        """Return a DataFrame and, per text, a predicate on it that the needle and rule both match."""
        conditions = []
        for i, text in enumerate(texts):
            has_needle = f"contains({text}, {needle})"
            matches_rule = self.on_jvm(text, context)
            if PYTHON in self.in_use:
                needs_python = F.expr(f"engine = '{PYTHON}' AND {has_needle}")
                udf_args = text, regexes.rule_regex("shape", "tail", context)
                python_match = _make_python_search_udf()(
                    *(F.when(needs_python, F.expr(arg)) for arg in udf_args)
                )
                df = df.withColumn(f"_found_{i}", python_match)
                matches_rule = f"if(engine = '{PYTHON}', _found_{i}, {matches_rule})"
            conditions.append(f"({has_needle} AND {matches_rule})")
        return df, conditions


@cache
def _re2_class(spark: SparkSession) -> str | None:
    return next(
        filter(spark._jvm.org.apache.spark.util.Utils.classIsLoadable, _RE2_CLASSES),
        None,
    )


def _make_python_search_udf() -> Callable[[Column, Column], Column]:
    """Create a search UDF for Java regexes, self-contained so executors don't need this package."""
    import pyarrow as pa
    import regex

    flag_prefix = regexes.UNIX_LINES_FLAG

    def translate_escape(escape: re.Match) -> str:
        if escape["code"]:
            return rf"\U{int(escape['code'], 16):08x}"
        translated = escape[0]
        for java_syntax, python_syntax in _PYTHON_SPELLINGS:
            translated = re.sub(java_syntax, python_syntax, translated)
        return translated

    def compile_java_regex(pattern: str) -> regex.Pattern:
        escape_regex = r"(?s)\\x\{(?P<code>\w+)\}|\\[pP]\{[^}]*\}|\\."
        try:
            return regex.compile(
                re.sub(
                    escape_regex, translate_escape, pattern.removeprefix(flag_prefix)
                ),
                regex.V1,
            )
        except regex.error as error:
            error.add_note(f"while compiling the rule {pattern}")
            raise

    def search(texts, patterns):
        compile_cached = cache(compile_java_regex)
        pairs = zip(texts.to_pylist(), patterns.to_pylist(), strict=True)
        matches = [
            bool(pattern and compile_cached(pattern).search(text))
            for text, pattern in pairs
        ]
        return pa.array(matches, pa.bool_())

    return F.arrow_udf(search, "boolean")
