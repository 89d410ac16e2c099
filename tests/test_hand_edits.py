"""Test manual edits to stored rules and variants. All words and edits are synthetic."""

import random

import pytest

from namesieve import terms_of
from namesieve.jobs.expansion_store import ExpansionStore
from namesieve.operators.hand_edits import validate_edits
from namesieve.settings import LEET, PATTERN, VARIANT
from namesieve.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import WORDS, to_multiset, column, table
from tests.test_screen import EXPECTED_REASONS


def make_edit_log_df(spark, edits):
    return table(spark, SCHEMAS["expansion_edits"], edits)


@pytest.fixture
def store(spark, tmp_path):
    store = ExpansionStore(spark, str(tmp_path))
    store.expand(terms_of(spark, WORDS))
    return store


def collect_reasons(spark, store, names):
    screened_df = store.screen().records(column(spark, "name", names), ["name"])
    return dict(screened_df.select("name", "reason").collect())


def test_unedited_store_matches_word_list_screening(spark, store):
    store.edit(make_edit_log_df(spark, []))
    assert collect_reasons(spark, store, EXPECTED_REASONS) == EXPECTED_REASONS


def test_edits_change_which_names_are_flagged(spark, store, size, caplog):
    edits = [
        ("remove", "rules", "WIDGET", "base", None),
        ("remove", "variants", "bolt", None, "b*lt"),
        ("add", "variants", "belt", "hand", "B*LT"),
        ("remove", "variants", None, "swap", None),
        ("add", "variants", "widget", "swap", "wigdet"),
        ("add", "variants", "rod", "hand", "rd"),
        ("add", "variants", "rod", "leet", "|20d"),
        ("add", "rules", "nut", "hand", r"\bnut(?:s|ty|[0-9]{1,3})+\b"),
        ("add", "rules", "cog", "hand", "cog"),
        ("remove", "rules", None, None, "cog"),
        ("add", "rules", "gear", "hand", "(gear"),
        ("remove", "rules", "rod ", None, None),
        ("Remove", "rules", "rod", None, None),
        ("remove", "rules", None, None, None),
    ]
    store.edit(
        make_edit_log_df(
            spark, [(edit_id, *edit) for edit_id, edit in enumerate(edits)]
        )
    )
    expected = {
        **dict.fromkeys(["widget", "wdiget", "rd", "|20d", "nut", "cog", "(gear"]),
        **dict.fromkeys(["holy wdgt", "rod", "nut" + "ty42" * 25_000], PATTERN),
        **dict.fromkeys(["b*lt", "wigdet", "r.d", "a rd"], VARIANT),
        "mr |20d": LEET,
    }
    assert collect_reasons(spark, store, expected) == expected
    assert "invalid pattern, which will match nothing: ['gear']" in caplog.text


def test_suspect_filter_stays_selective_for_patterns_with_few_literals(spark, store):
    patterns = [
        r"^([a-z]|\s){400,}",
        r"n(\.|-|\s)*a(\.|-|\s)*l",
        r"(\d)\1\1",
        "q(ab|c)*q",
        "zz|%",
    ]
    edits = [
        (n, "add", "rules", "nail", "hand", pattern)
        for n, pattern in enumerate(patterns)
    ]
    store.edit(make_edit_log_df(spark, edits))
    legitimate_names = ["alex", "lena", "anne-marie", "agent 12"]
    flagged_names = [
        "lorem " * 70,
        "n - a.l",
        "n_a_l",
        "a777",
        "a7.7.7",
        f"q{'abc' * 30_000}q",
        "a%",
    ]
    suspects_df = store.screen().suspects(
        column(spark, "norm", [None, *legitimate_names, *flagged_names] * 2)
    )
    assert to_multiset(suspects_df) == to_multiset(
        (name,) for name in flagged_names * 2
    )
    expected = (
        EXPECTED_REASONS
        | dict.fromkeys(legitimate_names)
        | dict.fromkeys([*flagged_names, "#$%&"], PATTERN)
    )
    assert collect_reasons(spark, store, expected) == expected


def test_overlapping_edit_batches_match_full_log_replay(spark, store, size):
    rng = random.Random(6)
    rows = {
        ("rules", term, *rule)
        for term in WORDS
        for rule in brute_force.generate_rules(term)
    }
    rows |= {
        ("variants", term, *pair)
        for term in WORDS
        for pair in brute_force.generate_variants(term)
    }
    candidate_rows = (
        sorted(rows)[:20]
        + rng.sample(sorted(rows), 20)
        + [("rules", "Cog", "hand", "")]
    )

    def make_random_edit():
        action, (target, *fields) = rng.choice(
            ["add", "add", "remove", None]
        ), rng.choice(candidate_rows)
        non_null_rate = 0.95 if action == "add" else 0.7
        return (
            action,
            target,
            *(field if rng.random() < non_null_rate else None for field in fields),
        )

    edits = [(i - 50, *make_random_edit()) for i in range(120)]
    for batch in (edits[:80], edits[40:]):
        store.edit(make_edit_log_df(spark, rng.sample(batch, len(batch))))
    rules_df = store.rules().selectExpr("'rules'", "term", "origin", "pattern")
    variants_df = store.variants().selectExpr("'variants'", "term", "origin", "variant")
    assert to_multiset(rules_df.union(variants_df)) == to_multiset(
        brute_force.replay_edits(rows, edits)
    )


def test_validation_classifies_each_edit(spark):
    expected = {
        (1, "add", "rules", "a", "hand", "(ab|c)+"): ("addition", "re2"),
        (2, "add", "rules", "a", "hand", "a["): ("invalid", None),
        (3, "add", "variants", "a", "hand", "a["): ("addition", None),
        (4, "add", "variants", "a", "hand", "a b"): ("unreachable", None),
        (5, "add", "rules", "b", "hand", "b"): ("undone", None),
        (6, "add", "variants", "b", "hand", "b"): ("addition", None),
        (7, "remove", "rules", "B", None, None): ("removal", None),
        (8, "add", "rules", "b", "hand", "b"): ("addition", "java"),
        (9, "add", "rules", "b", None, "b"): ("ignored", None),
        (10, "remove", None, "b", None, None): ("ignored", None),
    }
    validated_df = validate_edits(make_edit_log_df(spark, expected))
    assert to_multiset(validated_df) == to_multiset(
        (edit[0], *outcome) for edit, outcome in expected.items()
    )
