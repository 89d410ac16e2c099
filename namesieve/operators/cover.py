"""Shorten a word list while retaining most of its hits, using greedy maximum coverage."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from namesieve.functions.constants import constant_frame, string_array_literal
from namesieve.session import materialize

# Number of top terms compared per pass. This limits their overlaps to 2^14 combinations.
_MAX_CANDIDATES = 14


def greedy_cover(hits: DataFrame, max_picks: int) -> DataFrame:
    """Repeatedly pick the term that covers the most uncovered entries.

    ``hits`` must have ``entry_id`` and ``term`` columns. Returns ``pick_no``, ``term``, ``n_new``
    and ``n_covered``. Ties go to the term that sorts first. The result is identical to picking one
    term at a time, but each pass over the data can yield several: marginal gains never increase,
    so the top candidates can be picked as long as they beat the best non-candidate.
    """
    term_sets = hits.groupBy("entry_id").agg(
        F.expr("sort_array(collect_set(term)) AS terms")
    )
    term_set_counts = materialize(
        term_sets.groupBy("terms").agg(F.count("*").alias("n"))
    )

    picks: dict[str, int] = {}
    while len(picks) < max_picks:
        uncovered = term_set_counts.where(
            f"NOT arrays_overlap(terms, {string_array_literal(picks)})"
        )
        new_picks = dict(_guaranteed_picks(uncovered))
        if not new_picks:
            break
        picks |= new_picks

    rows, n_covered = [], 0
    for pick_no, (term, n_new) in zip(range(1, max_picks + 1), picks.items()):
        n_covered += n_new
        rows.append(
            {"pick_no": pick_no, "term": term, "n_new": n_new, "n_covered": n_covered}
        )
    schema = "pick_no int, term string, n_new bigint, n_covered bigint"
    return constant_frame(hits.sparkSession, rows, schema)


def _guaranteed_picks(uncovered: DataFrame) -> Iterator[tuple[str, int]]:
    """Yield the next picks and their marginal gains until a non-candidate could rank higher."""
    top_terms = (
        uncovered.selectExpr("explode(terms) AS term", "n")
        .groupBy("term")
        .agg(F.sum("n").alias("gain"))
        .orderBy(F.desc("gain"), "term")
        .take(_MAX_CANDIDATES + 1)
    )
    candidates = [row.term for row in top_terms[:_MAX_CANDIDATES]]
    cutoff = min(
        ((-row.gain, row.term) for row in top_terms[_MAX_CANDIDATES:]), default=(0, "")
    )
    overlaps: list[Row] = (
        uncovered.groupBy(
            F.expr(
                f"array_intersect(terms, {string_array_literal(candidates)}) AS terms"
            )
        )
        .agg(F.sum("n").alias("n"))
        .collect()
    )
    while candidates:
        best = min(
            (-sum(row.n for row in overlaps if t in row.terms), t) for t in candidates
        )
        if best > cutoff:
            return
        negated_gain, term = best
        yield term, -negated_gain
        candidates.remove(term)
        overlaps = [row for row in overlaps if term not in row.terms]
