"""Normalize homoglyphs using a caller-supplied mapping, and suggest additions to that mapping."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.functions.constants import constant_map, identifier, map_lookup, quote
from namesieve.functions.text import is_letters_only, tokenize
from namesieve.operators.joins import with_join_hint
from namesieve.operators.screen import Screen, evaluate_once


class Lookalikes:
    """Replaces single-character glyphs with plain text. An empty replacement deletes the glyph.

    Glyphs are replaced in a single pass, so replacements never cascade. The mapping is embedded in
    the query plan as a constant and supports constant-time lookups.
    """

    def __init__(self, replacements: Mapping[str, str]):
        self._plain_texts = replacements
        ascii_glyphs = "".join(
            rf"\x{ord(glyph):02x}" for glyph in replacements if glyph.isascii()
        )
        self._ordinary = (
            rf"[\p{{ASCII}}&&[^{ascii_glyphs}]]" if ascii_glyphs else r"\p{ASCII}"
        )

    def may_change(self, norm: str) -> str:
        """Build a cheap predicate that is true for all values with a glyph, and few ASCII values."""
        unchanged_regex = quote(rf"\A{self._ordinary}*+\z")
        return f"(NOT regexp_like({norm}, {unchanged_regex}))"

    def with_plain(self, df: DataFrame, norms: Mapping[str, str]) -> DataFrame:
        """Add a column for each name in ``norms``, holding its value with the glyphs replaced."""
        plain_exprs = {name: self._plain(norm) for name, norm in norms.items()}
        replacement_map = constant_map(self._plain_texts, "string")
        return evaluate_once(
            df.withColumn("_plain_texts", replacement_map), plain_exprs
        ).drop("_plain_texts")

    def _plain(self, norm: str) -> str:
        segments = (
            f"regexp_extract_all({norm}, {quote(f'(?s){self._ordinary}++|.')}, 0)"
        )
        replacement = f"coalesce({map_lookup('_piece', '_plain_texts')}, _piece)"
        replaced = f"array_join(transform({segments}, _piece -> {replacement}), '')"
        return f"if({self.may_change(norm)}, {replaced}, {norm})"


def find_homoglyph_hits(
    values: DataFrame, screen: Screen, lookalikes: Lookalikes
) -> DataFrame:
    """Return the rows flagged on their ``plain`` form but not on ``norm``, with the ``reason``."""
    candidates = values.where(lookalikes.may_change("norm"))
    plain_df = lookalikes.with_plain(candidates, {"plain": "norm"})
    inspected, (norm_findings, plain_findings) = screen.inspect(
        plain_df.where("plain != norm"), ["norm", "plain"]
    )
    reason_expr = (
        f"if({norm_findings.reason()} IS NULL, {plain_findings.reason()}, NULL)"
    )
    hits = evaluate_once(inspected, {"_hidden": reason_expr}).where(
        "_hidden IS NOT NULL"
    )
    return hits.selectExpr(*map(identifier, plain_df.columns), "_hidden AS reason")


def unmapped_glyphs(
    values: DataFrame, terms: DataFrame, lookalikes: Lookalikes, min_length: int = 5
) -> DataFrame:
    """Suggest new mappings: each ``glyph`` used in place of the letter ``plain`` in listed terms.

    Looks for tokens that, after known glyphs are replaced, differ from an a-z term by exactly one
    non-ASCII character. Tokens and terms are equi-joined with that position masked. Returns the
    occurrence count ``n_uses``, distinct term count ``n_terms`` and minimum token as ``example``.
    """
    non_ascii = values.where(r"regexp_like(norm, r'\P{ASCII}')").select("norm")
    tokens = (
        lookalikes.with_plain(non_ascii, {"_plain": "norm"})
        .selectExpr(f"explode({tokenize('_plain')}) AS token")
        .where(r"regexp_like(token, r'\A[a-z]*+\P{ASCII}[a-z]*+\z')")
        .groupBy("token")
        .agg(F.count("*").alias("n_uses"))
        .withColumn("glyph", F.regexp_extract("token", "[^a-z]", 0))
        .withColumn("rest", F.regexp_replace("token", "[^a-z]", " "))
    )
    words = terms.where(f"{is_letters_only('term')} AND length(term) >= {min_length}")
    masked_terms = words.selectExpr(
        "term", "explode(sequence(1, length(term))) AS at"
    ).selectExpr(
        "term", "substr(term, at, 1) AS plain", "overlay(term, ' ', at, 1) AS rest"
    )
    return (
        tokens.join(with_join_hint(masked_terms), "rest")
        .groupBy("glyph", "plain")
        .agg(
            F.sum("n_uses").alias("n_uses"),
            F.count_distinct("term").alias("n_terms"),
            F.min("token").alias("example"),
        )
    )
