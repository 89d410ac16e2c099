"""Reports for maintaining a large word list: expansion sizes, collisions and overlapping terms.

All functions take the output of :func:`~namesieve.operators.lexicon.distinct_terms`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.functions.terms import term_stem
from namesieve.functions.text import has_whitespace
from namesieve.operators.components import find_component_roots
from namesieve.operators.joins import Lookup, with_join_hint, with_shuffle_hint
from namesieve.operators.matching.expansion import Expansion
from namesieve.operators.matching.joined import JoinMatcher
from namesieve.operators.rules import rule_bodies
from namesieve.operators.variants import build_dictionary_entries, build_variant_lists
from namesieve.session import materialize
from namesieve.settings import STANDARD_DISGUISES, Disguises

_TERMS_PER_SLICE = 128


def expansion_sizes(
    terms: DataFrame, by: str, disguises: Disguises = STANDARD_DISGUISES
) -> DataFrame:
    """Return ``n_terms``, ``n_entries`` and ``n_unreachable`` per ``by`` and ``origin``.

    Entries are distinct rules or variants. A variant is unreachable if it contains whitespace.
    """
    rule_counts = (
        rule_bodies(terms)
        .where("body != ''")
        .groupBy(by, "origin")
        .agg(
            F.count_distinct("term").alias("n_terms"),
            F.count_distinct("shape", "body").alias("n_entries"),
            F.expr("0L AS n_unreachable"),
        )
    )
    # Count each term at its first variant to avoid shuffling the term column.
    variant_counts = (
        build_variant_lists(terms, disguises)
        .selectExpr(by, "origin", "posexplode(variants) AS (place, variant)")
        .groupBy(by, "origin", "variant")
        .agg(F.expr("count_if(place = 0) AS n_terms"))
        .groupBy(by, "origin")
        .agg(
            F.sum("n_terms").alias("n_terms"),
            F.count("*").alias("n_entries"),
            F.expr(f"count_if({has_whitespace('variant')}) AS n_unreachable"),
        )
    )
    return rule_counts.unionByName(variant_counts)


def variant_collisions(
    terms: DataFrame, disguises: Disguises = STANDARD_DISGUISES
) -> DataFrame:
    """Return pairs ``term_a`` < ``term_b`` sharing variants, with ``n_shared`` and ``first_shared``.

    Listing pairs requires a self-join, but only on the few variants that are shared. The join key
    is salted to spread skewed variants across tasks. Use :func:`term_families` to group related
    terms without enumerating pairs.
    """
    shared = _shared_variants(terms, disguises)
    n_salts_expr = f"ceil(n_terms / {_TERMS_PER_SLICE})"
    salted = shared.selectExpr(
        "variant", "term term_a", f"pmod(xxhash64(term), {n_salts_expr}) slice"
    )
    replicated = shared.selectExpr(
        "variant",
        "term AS term_b",
        f"explode(sequence(0, {n_salts_expr} - 1)) AS slice",
    )
    return (
        salted.join(with_shuffle_hint(replicated), ["variant", "slice"])
        .where("term_a < term_b")
        .groupBy("term_a", "term_b")
        .agg(F.count("*").alias("n_shared"), F.min("variant").alias("first_shared"))
    )


def term_families(
    terms: DataFrame, disguises: Disguises = STANDARD_DISGUISES
) -> DataFrame:
    """Group terms into connected components linked by shared variants.

    Returns each ``term`` with its ``family`` (the component's minimum term) and ``family_size``.
    """
    shared = _shared_variants(terms, disguises)
    min_terms = Lookup(
        shared.groupBy("variant").agg(F.min("term").alias("term")), ["variant"]
    )
    edges = min_terms.attach(shared, ["variant"], "least").selectExpr(
        "term node", "least.term root"
    )
    roots = find_component_roots(edges.where("node != root"))

    family_sizes = Lookup(
        roots.groupBy("root").agg(F.expr("count(*) + 1 AS n_terms")), ["root"]
    )
    members = terms.join(
        with_shuffle_hint(roots), F.expr("term = node"), "left"
    ).selectExpr("term", "coalesce(root, term) AS family")
    return family_sizes.attach(members, ["family"], "size").selectExpr(
        "term", "family", "coalesce(size.n_terms, 1) AS family_size"
    )


def overlapping_terms(
    terms: DataFrame, disguises: Disguises = STANDARD_DISGUISES
) -> DataFrame:
    """Return terms whose stem other terms match, with ``n_covering`` and ``first_covering``."""
    terms = materialize(terms)
    stems = terms.selectExpr("term AS covered", f"{term_stem('term')} AS norm")
    return (
        JoinMatcher(Expansion.of_terms(terms, disguises))
        .hits(stems)
        .where("term != covered")
        .groupBy("covered")
        .agg(
            F.count_distinct("term").alias("n_covering"),
            F.min("term").alias("first_covering"),
        )
        .withColumnRenamed("covered", "term")
    )


def _shared_variants(terms: DataFrame, disguises: Disguises) -> DataFrame:
    """Return ``term``, ``variant`` and ``n_terms`` for non-leet variants that terms may share.

    Only hashes are shuffled to detect duplicates. A false positive from a hash collision is
    harmless, because it matches no other term when joined on the variant.
    """
    entries = build_dictionary_entries(terms, disguises).where("dictionary = 'variant'")
    entries = entries.selectExpr("term", "variant", "xxhash64(variant) AS hash")
    hash_counts = entries.groupBy("hash").agg(F.count("*").alias("n_terms"))
    duplicate_hashes = materialize(hash_counts.where("n_terms > 1"))
    return materialize(
        entries.join(with_join_hint(duplicate_hashes), "hash").drop("hash")
    )
