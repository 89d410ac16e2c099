"""Screen the text columns of any table against a word list."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.functions.constants import constant_frame, identifier, quote
from namesieve.functions.text import normalize_case
from namesieve.operators.joins import with_shuffle_hint
from namesieve.operators.lexicon import distinct_terms
from namesieve.operators.matching.expansion import Expansion
from namesieve.operators.matching.findings import Findings
from namesieve.operators.matching.inline import compile_inline
from namesieve.operators.matching.joined import JoinMatcher
from namesieve.operators.matching.sizing import (
    are_small_tables,
    has_small_expansion,
    collect_terms_if_small,
)
from namesieve.operators.rules import needs_perl_translation
from namesieve.session import materialize
from namesieve.settings import NAME_COLUMNS, PATTERN, STANDARD_DISGUISES, Disguises

VERDICT_COLUMNS = ("flag", "field_name", "norm", "reason")


class Screen:
    """A word list expanded into rules and variants for screening text.

    A list whose expansion fits in ``spark.namesieve.inlineBytes`` is compiled into the query plan,
    so screening needs no shuffle. A larger list, or one with a pattern that only Python can run, is
    joined with the distinct values, which scans the input table twice. Both strategies give the
    same results. Terms with an invalid pattern are logged when the screen is built; invalid
    patterns match nothing. Column names that start with an underscore are reserved for helper
    columns.

    Args:
        terms: a DataFrame with a ``term`` column, as returned by :func:`~namesieve.split_terms`.
        disguises: the obfuscation settings used to expand the terms.

    Attributes:
        terms: the distinct terms.
        disguises: the obfuscation settings passed in.
        is_inline: whether the list was compiled into the plan.
        engines: the regex engines that execute the rules.
    """

    def __init__(self, terms: DataFrame, disguises: Disguises = STANDARD_DISGUISES):
        spark = terms.sparkSession
        words = collect_terms_if_small(terms)
        if words is None:
            terms = materialize(distinct_terms(terms.select("term")))
        else:
            terms = constant_frame(
                spark, ({"term": word} for word in words), "term string"
            )
        is_small = words is not None and has_small_expansion(spark, words, disguises)
        translate_perl = words is None or needs_perl_translation(words)
        self._prepare(
            terms, Expansion.of_terms(terms, disguises, translate_perl), is_small
        )

    def _prepare(self, terms: DataFrame, expansion: Expansion, is_small: bool) -> None:
        inline_matcher = compile_inline(expansion) if is_small else None
        self._rules, self._matcher = expansion.rules, inline_matcher or JoinMatcher(
            expansion
        )
        self.terms, self.disguises = terms, expansion.disguises
        self.is_inline, self.engines = inline_matcher is not None, self._matcher.engines

    def invalid_terms(self) -> DataFrame:
        """Return the distinct terms that have an invalid pattern."""
        return self._rules.where("NOT valid").select("term").distinct()

    def records(
        self,
        df: DataFrame,
        columns: Sequence[str] = NAME_COLUMNS,
        with_pattern: bool = False,
    ) -> DataFrame:
        """Add a verdict to each row from its first hit, ordered by column and then by detector.

        Adds ``flag`` (1 or 0) and the hit's ``field_name``, ``norm`` and ``reason``, which are null
        if there is no hit. ``with_pattern`` adds the matching ``pattern`` for ``REGEXP`` hits.
        """
        inspected, findings = self.inspect(df, norm_exprs(columns))
        reasons = [finding.reason() for finding in findings]
        patterns = [finding.pattern for finding in findings] if with_pattern else None
        return with_verdicts(inspected, df, columns, reasons, patterns)

    def values(self, df: DataFrame, symbols: bool = True) -> DataFrame:
        """Screen each row's ``norm`` and add a ``reason``, which is null if it isn't flagged.

        ``symbols=False`` disables the symbols-only detector.
        """
        inspected, (finding,) = self.inspect(df, ["norm"])
        with_reason = evaluate_once(inspected, {"_hit": finding.reason(symbols)})
        return _select_added(with_reason, df, {"reason": "_hit"})

    def pieces(self, df: DataFrame, symbols: bool = True) -> DataFrame:
        """Screen each normalized value in the array column ``pieces``, such as a text's words.

        Adds ``hits``: the distinct flagged values in order, as structs of ``norm`` and ``reason``.
        """
        if self.is_inline:
            inspected, (finding,) = self.inspect(df, ["_piece"])
            verdict_expr = (
                f"struct(_piece AS norm, {finding.reason(symbols)} AS reason)"
            )
            hits = f"""filter(transform(array_distinct(pieces), _piece -> {verdict_expr}),
                              _judged -> _judged.reason IS NOT NULL)"""
            return _select_added(
                evaluate_once(inspected, {"_all": hits}), df, {"hits": "_all"}
            )

        with_row_id = materialize(
            df.selectExpr("*", "monotonically_increasing_id() AS _row")
        )
        norms = with_row_id.selectExpr(
            "_row", "posexplode(array_distinct(pieces)) AS (place, norm)"
        )
        sorted_hits = (
            "sort_array(collect_list(struct(place, struct(norm, reason) AS hit))).hit"
        )
        flagged = self.values(norms, symbols).where("reason IS NOT NULL")
        hits_by_row = flagged.groupBy("_row").agg(F.expr(f"{sorted_hits} AS _all"))
        joined = with_row_id.join(with_shuffle_hint(hits_by_row), "_row", "left")
        return _select_added(joined, df, {"hits": "coalesce(_all, array())"})

    def inspect(
        self, df: DataFrame, norms: Sequence[str]
    ) -> tuple[DataFrame, list[Findings]]:
        """Return ``df`` with helper columns, and the findings for each SQL expression in ``norms``.

        Each detector's findings can be selected from the returned DataFrame.
        """
        return self._matcher.inspect(df, norms)

    def rough_test(
        self, df: DataFrame, norms: Sequence[str]
    ) -> tuple[DataFrame, str | None]:
        """Like :meth:`inspect`, but return a cheap prefilter predicate with no false negatives.

        The predicate is ``None`` if the list wasn't compiled into the plan.
        """
        if not self.is_inline:
            return df, None
        inspected, findings = self.inspect(df, norms)
        return inspected, " OR ".join(finding.is_suspect for finding in findings)

    def suspects(self, values: DataFrame) -> DataFrame:
        """Return rows whose ``norm`` passes :meth:`rough_test`, or all if there is no predicate."""
        inspected, predicate = self.rough_test(values, ["norm"])
        return _select_added(inspected.where(predicate or "true"), values, {})

    def term_hits(self, values: DataFrame) -> DataFrame:
        """Return one row per input row and rule or variant that matches its ``norm``.

        Adds ``term``, ``origin``, ``reason`` and ``evidence`` (the pattern or variant), plus the
        columns that :attr:`engines` need to execute the rule, which are null for variants.
        """
        return self._matcher.hits(values)


class StoredScreen(Screen):
    """A screen built from a previously stored, and possibly edited, expansion.

    This allows finer control than the word list: a single variant that is a legitimate name can be
    removed, or an unusual obfuscation added.

    Args:
        rules: ``term``, ``origin``, ``shape`` and ``body``, from ``expand_pattern_rules``.
        variants: ``term``, ``origin`` and ``variant``, from ``build_variant_table``. A stored
            dictionary also works, with ``first_term`` as term and ``dictionary`` as origin.
        disguises: supplies the context words.
    """

    def __init__(
        self,
        rules: DataFrame,
        variants: DataFrame,
        disguises: Disguises = STANDARD_DISGUISES,
    ):
        terms = rules.select("term").union(variants.select("term")).distinct()
        expansion = Expansion.of_tables(rules, variants, disguises)
        self._prepare(terms, expansion, are_small_tables(rules, variants))


def norm_exprs(columns: Sequence[str]) -> list[str]:
    """Return SQL expressions that normalize the case of the given columns."""
    return [normalize_case(identifier(column)) for column in columns]


def evaluate_once(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add expensive columns so that downstream filters and projections don't recompute them.

    The optimizer inlines an expression into every filter on its result, but not across a generator.
    """
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    packed = df.selectExpr("*", f"struct({fields}) AS _packed")
    return packed.selectExpr("* EXCEPT (_packed)", "inline(array(_packed))")


def with_verdicts(
    inspected: DataFrame,
    df: DataFrame,
    columns: Sequence[str],
    reasons: Sequence[str],
    patterns: Sequence[str] | None = None,
    **details: Sequence[str],
) -> DataFrame:
    """Add the verdict columns to ``df`` by evaluating each column's reason on ``inspected``.

    Each entry in ``details`` has one expression per screened column and adds the first hit's value.
    """
    reason_columns = [f"_reason_{index}" for index in range(len(columns))]

    def select_first_hit(exprs: Iterable[str]) -> str:
        pairs = zip(reason_columns, exprs, strict=True)
        return f"CASE {' '.join(f'WHEN {col} IS NOT NULL THEN {expr}' for col, expr in pairs)} END"

    reason = f"coalesce({', '.join(reason_columns)})"
    new_columns = {
        "flag": f"if({reason} IS NULL, 0, 1)",
        "field_name": select_first_hit(map(quote, columns)),
        "norm": select_first_hit(norm_exprs(columns)),
        **{name: select_first_hit(exprs) for name, exprs in details.items()},
        "reason": reason,
    }
    if patterns is not None:
        new_columns["pattern"] = (
            f"if({reason} = '{PATTERN}', {select_first_hit(patterns)}, NULL)"
        )
    with_reasons = evaluate_once(
        inspected, dict(zip(reason_columns, reasons, strict=True))
    )
    return _select_added(with_reasons, df, new_columns)


def _select_added(
    df: DataFrame, original: DataFrame, new_columns: Mapping[str, str]
) -> DataFrame:
    """Select the columns of ``original`` and ``new_columns``, which replace any of the same name."""
    passthrough = [
        identifier(column) for column in original.columns if column not in new_columns
    ]
    return df.selectExpr(
        *passthrough, *(f"{expr} AS {name}" for name, expr in new_columns.items())
    )
