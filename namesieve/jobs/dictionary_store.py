"""Persisted variant dictionaries, updated incrementally from word list edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namesieve.operators.edits import term_edits
from namesieve.operators.joins import with_join_hint
from namesieve.operators.variants import build_dictionary_entries
from namesieve.session import materialize
from namesieve.settings import STANDARD_DISGUISES, Disguises
from namesieve.sources.keyed_table import KeyedTable

_SCHEMA = "dictionary string, entry string, n_terms bigint, edited_at timestamp_ntz, edit_id bigint"
_KEYS = ["dictionary", "entry"]


class DictionaryStore:
    """The ``variant`` and ``leet`` dictionaries, with a count of source terms per variant.

    The same table stores each term and its latest edit as a third dictionary. This lets a merge
    update terms and variants atomically and expand only the terms that were added or removed.
    Edits that were already merged, or are older than a term's latest edit, are ignored.
    """

    def __init__(
        self, spark: SparkSession, path: str, disguises: Disguises = STANDARD_DISGUISES
    ):
        self._table = KeyedTable(spark, path, _SCHEMA, _KEYS)
        self._disguises = disguises

    def start_from(self, terms: DataFrame) -> None:
        """Overwrite the table with dictionaries built from ``terms``, which must be distinct."""
        initial_terms = terms.selectExpr(
            "'term' dictionary",
            "term entry",
            "1 n_terms",
            "NULL edited_at",
            "NULL edit_id",
        )
        variants = _sum_term_counts(
            self._entries(terms.selectExpr("term", "1 AS n_terms"))
        )
        self._table.replace(
            initial_terms.unionByName(variants, allowMissingColumns=True)
        )

    def merge(self, edit_log: DataFrame) -> None:
        """Apply a batch of edits, upserting or deleting the affected variants."""
        existing = self._table.read(with_deleted=True)
        term_updates = materialize(
            _edited_terms(existing.where("dictionary = 'term'"), edit_log)
        )
        deltas = self._entries(
            term_updates.where("change != 0").selectExpr("term", "change AS n_terms")
        )
        affected = existing.join(
            with_join_hint(deltas.select(*_KEYS)), _KEYS, "left_semi"
        )
        variants = _sum_term_counts(deltas.union(affected.select(*deltas.columns)))
        terms = term_updates.selectExpr(
            "'term' AS dictionary", "term AS entry", "last.*"
        )
        updates = terms.unionByName(variants, allowMissingColumns=True)
        self._table.merge(updates.selectExpr("*", "n_terms = 0 AS deleted"))

    def read(self) -> DataFrame:
        """Return one row per ``dictionary`` and ``variant``, with ``n_terms``."""
        variants = self._table.read().where("dictionary != 'term'")
        return variants.selectExpr("dictionary", "entry AS variant", "n_terms")

    def terms(self) -> DataFrame:
        """Return the terms currently on the word list."""
        return (
            self._table.read().where("dictionary = 'term'").selectExpr("entry AS term")
        )

    def _entries(self, terms: DataFrame) -> DataFrame:
        entries = build_dictionary_entries(terms, self._disguises)
        return entries.selectExpr("dictionary", "variant AS entry", "n_terms")


def _sum_term_counts(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*_KEYS).agg(F.sum("n_terms").alias("n_terms"))


def _edited_terms(stored_terms: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Return newly edited terms with their ``last`` edit and count delta (``change``, -1 to 1)."""
    state_expr = "struct(edited_at, edit_id, n_terms)"
    previous_state = stored_terms.selectExpr("entry AS term", f"{state_expr} AS before")
    edits = term_edits(edit_log).selectExpr("*", "if(listed, 1L, 0L) AS n_terms")
    return (
        edits.selectExpr("term", f"{state_expr} AS last")
        .unionByName(previous_state, allowMissingColumns=True)
        .groupBy("term")
        .agg(F.max("before").alias("before"), F.max("last").alias("last"))
        .where("before IS NULL OR last > before")
        .selectExpr(
            "term", "last", "last.n_terms - coalesce(before.n_terms, 0) AS change"
        )
    )
