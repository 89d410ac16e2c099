"""Variants: the obfuscated spellings of a term that are looked up as whole tokens."""

from __future__ import annotations

import dataclasses
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.functions import spellings
from namesieve.functions.constants import quote
from namesieve.functions.text import has_whitespace, is_letters_only
from namesieve.settings import STANDARD_DISGUISES, Disguises

# Wildcard for any mask symbol in a lookup key. It is whitespace, so no token can contain it.
_ANY_MASK = "\t"
_MASK_ORIGINS = ("mask", "mask_swap")


def build_variant_lists(
    terms: DataFrame, disguises: Disguises = STANDARD_DISGUISES
) -> DataFrame:
    """Return one row per input row and ``origin``, with an array of its distinct ``variants``."""
    return _explode_by_label(
        terms, _build_variant_exprs(disguises), "origin", "variants"
    )


def build_variant_table(
    terms: DataFrame, disguises: Disguises = STANDARD_DISGUISES
) -> DataFrame:
    """Expand each row's ``term`` into one row per ``origin`` and ``variant``, without a shuffle."""
    variant_lists = build_variant_lists(terms, disguises)
    return variant_lists.selectExpr(
        "* EXCEPT (variants)", "explode(variants) AS variant"
    )


def build_dictionary_entries(
    terms: DataFrame, disguises: Disguises = STANDARD_DISGUISES
) -> DataFrame:
    """Return one row per input row, ``dictionary`` (``variant`` or ``leet``) and distinct ``variant``."""
    variant_exprs = _build_variant_exprs(disguises)
    leet_expr = variant_exprs.pop("leet")
    dictionary_exprs = {
        "variant": f"concat({', '.join(variant_exprs.values())})",
        "leet": leet_expr,
    }
    variant_lists = _explode_by_label(terms, dictionary_exprs, "dictionary", "variants")
    return variant_lists.selectExpr(
        "* EXCEPT (variants)", "explode(variants) AS variant"
    )


def dictionary(
    terms: DataFrame, disguises: Disguises = STANDARD_DISGUISES
) -> DataFrame:
    """Build both lookup dictionaries from distinct terms, with a term count for each variant."""
    return (
        build_dictionary_entries(terms, disguises)
        .groupBy("dictionary", "variant")
        .agg(F.count("*").alias("n_terms"), F.min("term").alias("first_term"))
    )


def build_lookup_keys(terms: DataFrame, disguises: Disguises) -> DataFrame:
    """Return :func:`build_variant_lists` in the screen's compact form: ``origin`` and ``keys``.

    Most variants differ only in their mask symbol, so they share one wildcard key. This shrinks
    the standard expansion to about a quarter of its size. Variants containing whitespace are
    dropped, since they can never match a token.
    """
    letters = tuple(mask for mask in disguises.masks if mask in string.ascii_lowercase)
    variant_lists = build_variant_lists(
        terms, dataclasses.replace(disguises, masks=(*letters, _ANY_MASK))
    )
    may_have_whitespace = (
        "true" if _can_insert_whitespace(disguises) else has_whitespace("term")
    )
    keys_expr = f"""if(origin NOT IN {_MASK_ORIGINS} AND {may_have_whitespace},
                  filter(variants, _variant -> NOT {has_whitespace("_variant")}), variants)"""
    return variant_lists.selectExpr("* EXCEPT (variants)", f"{keys_expr} AS keys")


def variants_to_lookup_keys(variants: DataFrame, disguises: Disguises) -> DataFrame:
    """Convert a possibly edited variant table to the compact form of :func:`build_lookup_keys`.

    Variants masked at one position collapse to a wildcard key only if every mask symbol is present.
    """
    matchable = variants.where(f"variant != '' AND NOT {has_whitespace('variant')}")
    key = F.expr(f"{token_lookup_keys_sql('variant', disguises)}[1] AS key")
    grouped = matchable.groupBy("term", "origin", key).agg(
        F.collect_set("variant").alias("variants")
    )
    n_symbols = len(set(disguises.masks) - set(string.ascii_lowercase))
    stripped_key = f"replace(key, '{_ANY_MASK}')"
    has_all_masks = f"""origin != 'leet' AND size(variants) = {n_symbols}
                      AND {is_letters_only(stripped_key)} AND length({stripped_key}) = length(key) - 1"""
    return grouped.selectExpr(
        "term", "origin", f"if({has_all_masks}, array(key), variants) AS keys"
    )


def token_lookup_keys_sql(token: str, disguises: Disguises) -> str:
    """Return SQL for a token's exact and wildcard keys, often equal; see :func:`build_lookup_keys`."""
    symbols = "".join(
        mask for mask in disguises.masks if mask not in string.ascii_lowercase
    )
    wildcard_key = f"translate({token}, {quote(symbols)}, '{_ANY_MASK * len(symbols)}')"
    return f"array({token}, {wildcard_key})"


def _can_insert_whitespace(disguises: Disguises) -> bool:
    symbols = [symbol for _, symbol in (*disguises.substitutions, *disguises.leet)]
    return not set(string.whitespace).isdisjoint(
        "".join((*symbols, *disguises.double_masks))
    )


def _build_variant_exprs(disguises: Disguises) -> dict[str, str]:
    masked = spellings.symbol_masks("term", disguises.masks)
    substituted = spellings.substitutions("term", disguises.substitutions)
    return {
        "mask": masked,
        "mask_swap": spellings.transposed_spellings(masked),
        "swap": spellings.interior_swaps("term"),
        "double_mask": spellings.double_masks("term", disguises.double_masks),
        "substitution": substituted,
        "substitution_swap": spellings.transposed_spellings(substituted),
        "leet": spellings.leet_spellings("term", disguises.leet),
    }


def _explode_by_label(
    terms: DataFrame, exprs: dict[str, str], label_col: str, array_col: str
) -> DataFrame:
    pairs = ", ".join(
        f"'{label}', array_distinct({expr})" for label, expr in exprs.items()
    )
    return terms.selectExpr("*", f"explode(map({pairs})) AS ({label_col}, {array_col})")
