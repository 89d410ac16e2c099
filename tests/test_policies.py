"""Tests for per-source lists, point-in-time screening, review overrides and full leet matching."""

import random
import re

from namesieve import Screen, terms_of
from namesieve.operators import policies
from namesieve.operators.full_leet import LEET_ALPHABET, FullLeetScreen
from namesieve.operators.moderation import get_latest_labels
from namesieve.plans import screens
from namesieve.settings import LEET, ONLY_SYMBOLS, PATTERN, VARIANT
from namesieve.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import (
    WORDS,
    to_multiset,
    column,
    entry,
    make_feed_df,
    timestamp_at_minute,
    table,
)


def collect_reasons(screened_df):
    return [row.reason for row in screened_df.orderBy("entry_id").collect()]


def test_owner_lists_apply_only_to_their_source(spark, size):
    owner_terms = [("A", "cog"), ("A", "b0l7"), ("B", "pin")]
    owner_terms_df = table(spark, "source_code string, term string", owner_terms)
    cases = [
        ("A", "cog", PATTERN),
        ("B", "cog", None),
        ("a", "cog", None),
        (None, "cog", None),
        (None, "b*lt", VARIANT),
        ("A", "mr b0l7", PATTERN),
        ("B", "mr b0l7", LEET),
        ("C", "?????", ONLY_SYMBOLS),
    ]
    entries_df = make_feed_df(
        spark,
        [
            entry(i, last=name, source=source)
            for i, (source, name, _) in enumerate(cases)
        ],
    )
    screened_df = policies.screen_with_owner_lists(
        entries_df, Screen(terms_of(spark, ["bolt"])), owner_terms_df
    )
    assert collect_reasons(screened_df) == [reason for *_, reason in cases]


def test_rows_are_screened_with_point_in_time_word_list(spark, size):
    edits = [
        (1, timestamp_at_minute(10), "remove", "bolt"),
        (2, timestamp_at_minute(30), "add", "bolt"),
        (3, timestamp_at_minute(20), "add", "belt"),
    ]
    cases = [
        (9, "bolt", PATTERN),
        (10, "bolt", None),
        (30, "bolt", PATTERN),
        (19, "b*lt", None),
        (20, "b*lt", VARIANT),
        (15, "?????", ONLY_SYMBOLS),
    ]
    entries_df = make_feed_df(
        spark,
        [
            entry(i, last=name, received=minute)
            for i, (minute, name, _) in enumerate(cases)
        ],
    )
    edits_df = table(spark, SCHEMAS["word_list_edits"], edits)
    screened_df = policies.screen_as_of(entries_df, terms_of(spark, ["bolt"]), edits_df)
    assert collect_reasons(screened_df) == [reason for *_, reason in cases]


def test_latest_review_label_overrides_screen_result(spark, screen, size):
    reviews = [
        (1, "Bolt", timestamp_at_minute(0), 1),
        (2, "BOLT", timestamp_at_minute(0), 0),
        (3, "bolt", timestamp_at_minute(5), None),
        (4, "alex", timestamp_at_minute(0), 1),
        (5, "rod", timestamp_at_minute(0), 1),
    ]
    names = [
        ("bolt", None),
        ("bolt", "b*lt"),
        ("bolt ", None),
        ("Alex", "rod"),
        ("rod", "alex"),
    ]
    entries_df = make_feed_df(
        spark,
        [entry(i, first=first, last=last) for i, (first, last) in enumerate(names)],
    )
    labels_df = get_latest_labels(table(spark, SCHEMAS["name_reviews"], reviews))
    screened_df = policies.screen_with_overrides(entries_df, screen, labels_df)
    assert collect_reasons(screened_df) == [
        None,
        VARIANT,
        PATTERN,
        policies.REVIEW_REASON,
        PATTERN,
    ]


def test_full_leet_matches_brute_force(spark, either_screen):
    rng = random.Random(3)
    stems = [word.replace(".*", "") for word in WORDS]

    def get_glyphs(letter):
        return (letter, *LEET_ALPHABET.get(letter, ()))

    def to_random_leet(word):
        return "".join(rng.choice(get_glyphs(letter)) for letter in word)

    misspelled = [stem[:-1] for stem in stems] + [stem + "s" for stem in stems]
    norms = {
        prefix + to_random_leet(w)
        for w in (stems + misspelled) * 15
        for prefix in ("", "mr ")
    }
    norms |= {"\\/\\/1|)637", "1" * 500, "|" * 500, ""}
    leet_regex = re.compile(
        "|".join(
            "".join(f"(?:{'|'.join(map(re.escape, get_glyphs(c)))})" for c in s)
            for s in stems
        )
    )
    reference = brute_force.ReferenceScreen(WORDS)

    def get_expected_reason(norm):
        tokens = set(brute_force.tokenize(norm)) - set(stems)
        is_leet = len(norm) > 4 and any(map(leet_regex.fullmatch, tokens))
        return reference.reason(norm) or (LEET if is_leet else None)

    screened_df = FullLeetScreen(either_screen).records(
        column(spark, "name", norms), ["name"]
    )
    assert dict(screened_df.select("name", "reason").collect()) == {
        n: get_expected_reason(n) for n in norms
    }


def test_full_leet_flags_a_superset_of_the_standard_screen(spark, medium_data):
    standard_flags, full_leet_flags = (
        to_multiset(query(spark, medium_data).select("entry_id", "flag"))
        for query in (screens.screen_records, screens.screen_full_leet)
    )
    assert full_leet_flags.total() == standard_flags.total()
    assert {flag for _, flag in full_leet_flags - standard_flags} == {1}
