"""Rule-based quality checks: compute text metrics once and record rule failures in a bitmask.

Applying policies and running rule ablations then needs only the rule results, a few dozen bytes
per document, and never rescans the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.functions.constants import quote
from namesieve.llm.columns import named, text_or_empty, unpack, unique_column_name
from namesieve.llm.quality.measurements import text_metrics
from namesieve.sources.folders import store

# Failure conditions. A rule's position is its bit in stored results, so only append new rules.
RULES = {
    "too_few_words": "n_words < 50",
    "mostly_repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbol_noise": "100 * n_symbols > 10 * n_words",
    "mostly_duplicate_lines": "100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "shouting": "100 * n_capitals > 50 * word_chars",
    "mostly_digits": "100 * n_digits > 50 * word_chars",
    "many_repeated_words": "100 * n_repeat_words > 20 * n_words",
    "many_duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
}
_RULE_BITS = {rule: 1 << i for i, rule in enumerate(RULES)}


class Policy(NamedTuple):
    """The rules that a document must pass. Published versions must not be modified."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(_RULE_BITS[rule] for rule in set(self.rules))

    def adding(self, version: str, *rules: str) -> Policy:
        return Policy(version, self.rules + rules)


BASE_POLICY = Policy("v1", ("too_few_words", "mostly_repeated_words"))
STANDARD_POLICY = BASE_POLICY.adding(
    "v2",
    "symbol_noise",
    "mostly_duplicate_lines",
    "odd_word_length",
    "shouting",
    "mostly_digits",
)
STRICT_POLICY = STANDARD_POLICY.adding(
    "v3", "many_repeated_words", "many_duplicate_lines"
)


def with_rule_results(documents_df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the :func:`~.measurements.text_metrics` columns and a ``failed_rules`` bitmask.

    Uses only built-in functions and requires no shuffle. Each row is evaluated independently on
    its full text, in ``O(n log n)`` for ``n`` words, so duplicates get the same results and empty
    input produces empty output. Null or empty text gets 0 for every metric and fails only
    ``too_few_words``.
    """
    filled_col = unique_column_name(documents_df, "filled")
    metrics_col = unique_column_name(documents_df, "measured")
    # The generator blocks predicate pushdown, which would compute the metrics a second time.
    metrics_df = documents_df.withColumn(
        filled_col, text_or_empty(text_col)
    ).withColumn(metrics_col, F.explode(F.array(F.expr(text_metrics(filled_col)))))
    bitmask_expr = " | ".join(
        f"if({condition}, {_RULE_BITS[rule]}L, 0L)" for rule, condition in RULES.items()
    )
    return unpack(metrics_df.drop(filled_col), metrics_col).withColumn(
        "failed_rules", F.expr(bitmask_expr)
    )


def write_rule_results(
    documents_df: DataFrame,
    path: str,
    key_cols: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Write rule results and key columns, without the text, to a new directory and return them."""
    return store(
        with_rule_results(
            documents_df.select(*map(named, [*key_cols, text_col])), text_col
        ).drop(text_col),
        path,
    )


def apply_policy(
    results_df: DataFrame, policy: Policy = STANDARD_POLICY, output_col: str = "kept"
) -> DataFrame:
    """Add a boolean column indicating whether each document passes every rule in the policy."""
    return results_df.withColumn(
        output_col, F.expr(f"failed_rules & {policy.mask} = 0")
    )


def filter_by_policy(
    documents_df: DataFrame, policy: Policy = STANDARD_POLICY, text_col: str = "text"
) -> DataFrame:
    """Return the documents that pass the policy, unchanged, in a single scan with no join."""
    nested_df = documents_df.select(
        F.struct("*").alias("row"), named(text_col).alias("text")
    )
    return (
        apply_policy(with_rule_results(nested_df), policy).where("kept").select("row.*")
    )


def compare_policies(results_df: DataFrame, policies: Iterable[Policy]) -> DataFrame:
    """Return each policy's retained document and word counts and a bitmask of triggered rules."""
    policy_structs = ", ".join(
        f"({quote(p.version)} AS version, {p.mask}L AS mask)" for p in policies
    )
    passes_policy = "failed_rules & mask = 0"
    return (
        _aggregate_by_failures(results_df)
        .selectExpr("*", f"inline(array({policy_structs}))")
        .groupBy("version")
        .agg(
            F.expr(f"sum(if({passes_policy}, n_documents, 0)) AS kept_documents"),
            F.expr(f"sum(if({passes_policy}, n_words, 0)) AS kept_words"),
            F.expr("bit_or(failed_rules & mask) AS fired_rules"),
        )
    )


def ablate_rules(results_df: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Count each policy rule's failures and the documents and words recovered by removing it.

    ``always_with`` is a bitmask of the policy's other rules that fail whenever this one does,
    making it redundant; it is null for a rule that never fails. Empty input produces empty output.
    """
    rule_structs = ", ".join(
        f"({quote(rule)} AS rule, {_RULE_BITS[rule]}L AS bit)" for rule in policy.rules
    )
    failed_mask = f"failed_rules & {policy.mask}"
    return (
        _aggregate_by_failures(results_df)
        .selectExpr("*", f"inline(array({rule_structs}))")
        .groupBy("rule")
        .agg(
            F.expr(
                f"sum(if({failed_mask} & bit != 0, n_documents, 0)) AS failed_documents"
            ),
            F.expr(
                f"sum(if({failed_mask} = bit, n_documents, 0)) AS regained_documents"
            ),
            F.expr(f"sum(if({failed_mask} = bit, n_words, 0)) AS regained_words"),
            F.expr(
                f"bit_and(if({failed_mask} & bit != 0, {failed_mask} & ~bit, NULL)) AS always_with"
            ),
        )
    )


def rule_names(mask: int) -> list[str]:
    """Decode a bitmask into rule names."""
    return [rule for rule, bit in _RULE_BITS.items() if mask & bit]


def _aggregate_by_failures(results_df: DataFrame) -> DataFrame:
    """Count documents and words for each distinct combination of failed rules."""
    return results_df.groupBy("failed_rules").agg(
        F.count("*").alias("n_documents"), F.sum("n_words").alias("n_words")
    )
