"""Test variant collisions and term families against brute-force pairwise comparison."""

from itertools import combinations, product

from namesieve import terms_of
from namesieve.operators import curation
from tests.brute_force import generate_variants
from tests.support import to_multiset


def test_collisions_match_brute_force_when_most_terms_share_a_variant(spark):
    terms = [f"x{a}{b}yz" for a, b in product("abcdefghijklé", repeat=2)] + [
        "xabyz.*",
        "alone",
    ]
    variants = {
        t: {v for origin, v in generate_variants(t) if origin != "leet"} for t in terms
    }
    assert to_multiset(
        curation.variant_collisions(terms_of(spark, terms))
    ) == to_multiset(
        (a, b, len(shared), min(shared))
        for a, b in combinations(sorted(terms), 2)
        if (shared := variants[a] & variants[b])
    )


def test_term_families_group_similar_terms_transitively(spark):
    chain = ["warm", "worm", "word", "cord", "cold"]
    families_df = curation.term_families(
        terms_of(spark, [*chain, "bolt", "bolt.*", "rod"])
    )
    expected = [("bolt", "bolt", 2), ("bolt.*", "bolt", 2), ("rod", "rod", 1)]
    assert to_multiset(families_df) == to_multiset(
        [*expected, *((word, "cold", 5) for word in chain)]
    )
