"""Matcher inputs: the rules and lookup keys expanded from a word list."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from namesieve.operators.rules import rule_bodies, compile_rules
from namesieve.operators.variants import build_lookup_keys, variants_to_lookup_keys
from namesieve.settings import Disguises


@dataclass(frozen=True)
class Expansion:
    """A word list's rule and lookup key tables, both with ``term`` and ``origin`` columns.

    Attributes:
        rules: as returned by :func:`~namesieve.operators.rules.compile_rules`.
        keys: as returned by :func:`~namesieve.operators.variants.build_lookup_keys`.
        disguises: the context words used by the rules and the masks that the keys represent.
    """

    rules: DataFrame
    keys: DataFrame
    disguises: Disguises

    @classmethod
    def of_terms(
        cls, terms: DataFrame, disguises: Disguises, translate: bool = True
    ) -> Expansion:
        """Expand distinct terms, preserving any other columns."""
        rules = compile_rules(rule_bodies(terms).where("body != ''"), translate)
        return cls(rules, build_lookup_keys(terms, disguises), disguises)

    @classmethod
    def of_tables(
        cls, rules: DataFrame, variants: DataFrame, disguises: Disguises
    ) -> Expansion:
        """Build an expansion from existing rule and variant tables, without re-expanding terms."""
        bodies = (
            rules.where("body != ''")
            .select("term", "origin", "shape", "body")
            .distinct()
        )
        return cls(
            compile_rules(bodies),
            variants_to_lookup_keys(variants, disguises),
            disguises,
        )
