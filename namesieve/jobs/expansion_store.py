"""Persisted rule and variant tables for a word list, which maintainers can edit manually."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namesieve.operators.hand_edits import RULES, VARIANTS, row_changes
from namesieve.operators.lexicon import distinct_terms
from namesieve.operators.rules import expand_pattern_rules
from namesieve.operators.screen import StoredScreen
from namesieve.operators.variants import build_variant_table
from namesieve.settings import STANDARD_DISGUISES, Disguises
from namesieve.sources.keyed_table import KeyedTable

_RULE_KEYS = ["term", "origin", "pattern"]
_RULE_SCHEMA = "term string, origin string, pattern string, shape string, body string, edit_id long"
_VARIANT_KEYS = ["term", "origin", "variant"]
_VARIANT_SCHEMA = "term string, origin string, variant string, edit_id long"


class ExpansionStore:
    """Manages the ``path/rules`` and ``path/variants`` tables and builds a screen from them.

    Manual edits support changes that the word list can't express, such as removing one spelling
    that is a legitimate name or adding an arbitrary pattern. Each row has the ``edit_id`` that
    inserted it, or null if it was generated from the word list.
    """

    def __init__(
        self, spark: SparkSession, path: str, disguises: Disguises = STANDARD_DISGUISES
    ):
        self._rules = KeyedTable(
            spark, f"{path}/{RULES}", _RULE_SCHEMA, _RULE_KEYS, ["edit_id"]
        )
        self._variants = KeyedTable(
            spark, f"{path}/{VARIANTS}", _VARIANT_SCHEMA, _VARIANT_KEYS, ["edit_id"]
        )
        self._disguises = disguises

    def expand(self, terms: DataFrame) -> None:
        """Overwrite both tables with the expansion of a word list, discarding manual edits."""
        terms = distinct_terms(terms.select("term")).withColumn(
            "edit_id", F.lit(None).cast("long")
        )
        rules = expand_pattern_rules(terms, self._disguises)
        self._rules.replace(rules.dropDuplicates(_RULE_KEYS))
        self._variants.replace(build_variant_table(terms, self._disguises))

    def edit(self, edit_log: DataFrame) -> None:
        """Apply the inserts and deletes in a :mod:`~namesieve.operators.hand_edits` log.

        Only changed rows are written. A log may be applied in batches, oldest first. Edits are
        idempotent, so they can safely be replayed after an interrupted run.
        """
        rule_changes = row_changes(
            self.rules().withColumnRenamed("pattern", "match_text"), edit_log, RULES
        )
        raw_rule_exprs = "match_text AS pattern", "'raw' AS shape", "match_text AS body"
        self._rules.merge(rule_changes.selectExpr("*", *raw_rule_exprs))

        variants = self.variants().withColumnRenamed("variant", "match_text")
        variant_changes = row_changes(variants, edit_log, VARIANTS)
        self._variants.merge(variant_changes.withColumnRenamed("match_text", "variant"))

    def rules(self) -> DataFrame:
        """Read the rules: ``term``, ``origin``, ``pattern``, ``shape``, ``body``, ``edit_id``."""
        return self._rules.read()

    def variants(self) -> DataFrame:
        """Read the variants: ``term``, ``origin``, ``variant``, ``edit_id``."""
        return self._variants.read()

    def screen(self) -> StoredScreen:
        """Build a screen from the current tables only. Terms with invalid patterns are logged."""
        return StoredScreen(self.rules(), self.variants(), self._disguises)
