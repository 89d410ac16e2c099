"""Check whether a word list is small enough to be compiled into a query plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namesieve.session import INLINE_BYTES, get_size_limit
from namesieve.settings import Disguises

# Estimated overhead per rule, excluding its text, and estimated number of rules per term.
_BYTES_PER_RULE = 128
_RULES_PER_TERM = 4
_MAX_TERM_BYTES = 1024


def collect_terms_if_small(terms: DataFrame) -> list[str] | None:
    """Collect the distinct terms, or return None if there are too many or any is too long.

    The inline size limit bounds how much is collected to the driver.
    """
    max_terms = get_size_limit(terms.sparkSession, INLINE_BYTES) // (
        _BYTES_PER_RULE * _RULES_PER_TERM
    )
    short_terms = terms.selectExpr(
        f"if(octet_length(term) <= {_MAX_TERM_BYTES}, term, NULL)"
    )
    words = [term for (term,) in short_terms.take(max_terms + 1)]
    if len(words) > max_terms:
        # Duplicates don't count toward the limit, but only a long list justifies the shuffle.
        words = [term for (term,) in short_terms.distinct().take(max_terms + 1)]
    return None if len(words) > max_terms or None in words else sorted(set(words))


def has_small_expansion(
    spark: SparkSession, words: list[str], disguises: Disguises
) -> bool:
    """Return whether the estimated expansion of ``words`` fits within the inline size limit."""
    n_bytes = sum(_expansion_size_bound(word, disguises) for word in words)
    return n_bytes <= get_size_limit(spark, INLINE_BYTES)


def are_small_tables(rules: DataFrame, variants: DataFrame) -> bool:
    """Return whether the rule and variant tables together fit within the inline size limit."""
    sizes = rules.selectExpr(
        f"octet_length(body) + {_BYTES_PER_RULE} AS n_bytes"
    ).union(variants.selectExpr("octet_length(variant) + 1"))
    (n_bytes,) = sizes.selectExpr("coalesce(sum(n_bytes), 0)").first()
    return n_bytes <= get_size_limit(rules.sparkSession, INLINE_BYTES)


def _expansion_size_bound(term: str, disguises: Disguises) -> int:
    """Return an upper bound in bytes for a term's lookup keys, plus an estimate for its rules."""
    n_masks = 1 + sum(mask.isalpha() for mask in disguises.masks)
    n_substitutions = sum(letter in term for letter, _ in disguises.substitutions)
    keys_per_position = (
        len(set(term)) * n_masks + len(disguises.double_masks) + n_substitutions + 1
    )
    return (
        len(term) * keys_per_position * (len(term.encode()) + 1)
        + _BYTES_PER_RULE * _RULES_PER_TERM
    )
