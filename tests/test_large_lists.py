"""Test that lists too large to broadcast shuffle few rows and lose no matches. Names are synthetic."""

from itertools import product

import pytest

from namesieve import Screen, terms_of
from namesieve.operators import policies
from namesieve.operators.matching import joined
from namesieve.session import BROADCAST_BYTES, FILTER_BYTES, INLINE_BYTES, materialize
from tests import brute_force
from tests.support import (
    WORDS,
    to_multiset,
    column,
    configured,
    entry,
    make_feed_df,
    count_shuffled_rows,
    table,
)
from tests.test_screen import EXPECTED_REASONS

LEGITIMATE_NAMES = [
    "mar" + "".join(letters) + "son" for letters in product("aeilmnrstu", repeat=3)
]


@pytest.fixture
def moved(spark, monkeypatch):
    """Disable table broadcasts and yield a function counting matcher shuffle rows by column name."""
    captured_dfs = []

    def materialize_spy(df):
        captured_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(joined, "materialize", materialize_spy)
    with configured(spark, {BROADCAST_BYTES: "0"}):
        yield lambda col_name: sum(
            sum(count_shuffled_rows(df, col_name)) for df in captured_dfs
        )


def screen_with_source_lists(spark, entries, source_terms):
    source_terms_df = table(spark, "source_code string, term string", source_terms)
    shared_screen = Screen(terms_of(spark, []))
    screened_df = policies.screen_with_owner_lists(
        make_feed_df(spark, entries), shared_screen, source_terms_df
    )
    return to_multiset(screened_df.select("entry_id", "reason"))


def test_unmatched_probes_are_not_shuffled(spark, moved):
    names = [
        "xxgizmoxx",
        "b*lt",
        *LEGITIMATE_NAMES,
        *(f"o'{name}" for name in LEGITIMATE_NAMES),
    ]
    entries = [entry(entry_id, last=name) for entry_id, name in enumerate(names)]
    screened = screen_with_source_lists(
        spark, entries, [("WEB", word) for word in WORDS]
    )
    assert screened == to_multiset(enumerate(map(EXPECTED_REASONS.get, names)))
    assert 0 < moved("anchor") < len(names) / 5
    assert 0 < moved("variant") < len(names) / 5


def test_unmatched_rules_and_variants_are_not_shuffled(spark, moved):
    with configured(spark, {INLINE_BYTES: "0"}):
        screen = Screen(terms_of(spark, WORDS + LEGITIMATE_NAMES))
    names = list(EXPECTED_REASONS) * 2
    screened_df = screen.records(column(spark, "name", names), ["name"])
    assert to_multiset(screened_df.select("name", "reason")) == to_multiset(
        (name, EXPECTED_REASONS[name]) for name in names
    )
    assert 0 < moved("tail") < len(LEGITIMATE_NAMES) / 2
    assert 0 < moved("origin") < len(LEGITIMATE_NAMES) / 2


@pytest.mark.parametrize(
    "names", [[], [None, ""], ["alex"]], ids=["no rows", "no text", "no hit"]
)
def test_input_without_matches_is_not_flagged(spark, large_screen, names):
    screened_df = large_screen.records(column(spark, "name", names), ["name"])
    assert to_multiset(screened_df.select("name", "flag")) == to_multiset(
        (name, 0) for name in names
    )


@pytest.mark.parametrize(
    "settings", [{}, {FILTER_BYTES: "0"}], ids=["filtered", "no room"]
)
def test_verdicts_for_null_empty_and_duplicate_rows_match_reference(spark, settings):
    terms_by_source = {"A": WORDS, "B": ["светло", "$$$$$", ".*[xz]{3}"]}
    source_terms = [
        (source, term) for source, terms in terms_by_source.items() for term in terms
    ] * 2
    names = [*EXPECTED_REASONS, "севтло", "с**тло", "$--$$", "axzxa"]
    cases = list(product(["A", "B", "a", "", None], names))
    entries = [
        entry(n // 2, None, last=name, source=s) for n, (s, name) in enumerate(cases)
    ] * 2
    with configured(spark, {BROADCAST_BYTES: "0"} | settings):
        screened = screen_with_source_lists(
            spark, entries, [*source_terms, (None, "alex")]
        )
    reference_screens = {
        source: brute_force.ReferenceScreen(terms_by_source.get(source, []))
        for source, _ in cases
    }
    reasons = [
        reference_screens[source].reason(name.lower()) if name else None
        for source, name in cases
    ]
    assert screened == to_multiset(
        [(n // 2, reason) for n, reason in enumerate(reasons)] * 2
    )
