"""Test parsing word lists into terms and expanding them into rules and variants."""

from collections import Counter

import pytest

from namesieve import Disguises, read_word_list, terms_of
from namesieve.functions import regexes
from namesieve.functions.constants import quote
from namesieve.operators.edits import edit_outcomes, listing_periods
from namesieve.operators.faults import find_line_faults
from namesieve.operators.lexicon import term_summary
from namesieve.operators.rules import expand_pattern_rules
from namesieve.operators.variants import dictionary, build_variant_table
from namesieve.sources.settings_table import parse_disguises
from namesieve.sources.tables import SCHEMAS
from namesieve.sources.text import write_word_list
from tests import brute_force
from tests.support import WORDS, to_multiset, column, timestamp_at_minute, table

EDGE_CASE_TERMS = [
    "ouiaou",
    "a",
    " pad ",
    "é🙂éabc",
    "x.*y",
    ".*",
    "a.a*",
    "o'_b",
    "свет",
    ".*[ae]z",
]


def test_parses_terms_without_stripping_whitespace_or_comments(spark):
    lines = ["Bolt", "bolt\r", "", " \t", " rod", "# note", "a\nB.*", "x.*y", "É"]
    assert to_multiset(term_summary(terms_of(spark, lines))) == to_multiset(
        [
            ("bolt", "plain", "bolt", 2),
            (" rod", "plain", " rod", 1),
            ("# note", "literal", "# note", 1),
            ("a", "plain", "a", 1),
            ("b.*", "wildcard", "b", 1),
            ("x.*y", "literal", "xy", 1),
            ("é", "plain", "é", 1),
        ]
    )


def test_word_list_round_trips(spark, tmp_path):
    terms_df = terms_of(spark, WORDS + EDGE_CASE_TERMS)
    write_word_list(terms_df, str(tmp_path / "list"))
    assert to_multiset(read_word_list(spark, str(tmp_path / "list"))) == to_multiset(
        terms_df
    )


def test_missing_word_list_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.txt"):
        read_word_list(spark, str(tmp_path / "absent.txt"))


def test_rule_shapes_and_bodies(spark):
    rules_df = expand_pattern_rules(
        terms_of(spark, ["banana", ".*flywheel", "t-nut", "oui"])
    )
    assert to_multiset(rules_df.select("origin", "shape", "body")) == to_multiset(
        [
            ("base", "word", "banana"),
            ("drop_one", "context", "bnana"),
            ("drop_all", "context", "bnn"),
            ("base", "raw", ".*flywheel"),
            ("drop_one", "word", "flywhel"),
            ("drop_all", "word", "flywhl"),
            ("base", "word", r"t\-nut"),
            ("drop_one", "context", r"t\-nt"),
            ("drop_all", "context", r"t\-nt"),
            ("base", "word", "oui"),
            *(("drop_one", "context", body) for body in ("ui", "oi", "ou")),
        ]
    )


def test_variant_counts_per_generator(spark):
    variants = build_variant_table(
        terms_of(spark, ["widget", "bolt", "rod", "ox", "gizmo.*"])
    ).collect()
    assert Counter((row.term, row.origin) for row in variants) == {
        ("widget", "mask"): 48,
        ("widget", "mask_swap"): 192,
        ("widget", "swap"): 2,
        ("widget", "double_mask"): 36,
        ("widget", "substitution"): 4,
        ("widget", "substitution_swap"): 16,
        ("widget", "leet"): 1,
        ("bolt", "mask"): 32,
        ("bolt", "mask_swap"): 64,
        ("bolt", "leet"): 1,
        ("rod", "leet"): 1,
        ("gizmo.*", "mask"): 40,
        ("gizmo.*", "mask_swap"): 120,
        ("gizmo.*", "leet"): 1,
    }


def test_expansion_of_edge_case_terms_agrees_with_brute_force(spark):
    words = WORDS + EDGE_CASE_TERMS
    terms_df = terms_of(spark, words)
    assert to_multiset(
        expand_pattern_rules(terms_df).select("term", "origin", "pattern")
    ) == to_multiset(
        (word, *rule) for word in words for rule in brute_force.generate_rules(word)
    )
    assert to_multiset(build_variant_table(terms_df)) == to_multiset(
        (word, *variant)
        for word in words
        for variant in brute_force.generate_variants(word)
    )


def test_dictionary_counts_each_term_once_per_variant(spark):
    entries_df = dictionary(terms_of(spark, ["boast", "beast"])).where(
        "variant IN ('b*ast', 'boa$t')"
    )
    assert to_multiset(entries_df) == to_multiset(
        [("variant", "b*ast", 2, "beast"), ("variant", "boa$t", 1, "boast")]
    )


def test_extracts_required_literal_from_pattern(spark):
    expected = {
        "abc(d|e)fg": "abc",
        "ab?cdef": "cdef",
        "abcd+e": "abcd",
        "abcd{0,2}e": "abc",
        "x[abcdef]yz": "yz",
        r"ab\dcde": "cde",
        r"\x41bcdef": "",
        "abc|def": "",
        "a(b)|(c)defg": "",
        "(?x)a b c": "",
        "(?!long)ab": "ab",
    }
    literals_df = column(spark, "p", expected).selectExpr(
        "p", regexes.required_literal("p")
    )
    assert dict(literals_df.collect()) == expected


def test_quoted_sql_literals_round_trip(spark):
    texts = [
        "it's",
        "\\",
        r"A",
        r"\%\_",
        "${spark.app.name}",
        "a\nb",
        "🙂",
        '"',
        "--/*",
    ]
    assert list(spark.range(1).selectExpr(*map(quote, texts)).first()) == texts


def test_settings_table_overrides_default_disguises(spark):
    rows = [
        ("context", None, "Uncle"),
        ("context", None, "uncle"),
        ("context", None, ""),
        ("mask", None, "?"),
        ("mask", None, "??"),
        ("mask", None, None),
        ("double_mask", None, ".."),
        ("substitution", "I", "1"),
        ("substitution", "i", "|"),
        ("substitution", None, "7"),
        ("leet", "g", "6"),
        ("leet", "g", "9"),
        ("leet", "g", "6"),
        ("leet", "g", "too long"),
        ("Mask", None, "!"),
        (None, "x", "%"),
    ]
    settings_df = table(
        spark, SCHEMAS["screen_settings"], [(n, *row) for n, row in enumerate(rows)]
    )
    assert parse_disguises(settings_df) == Disguises(
        ("uncle",), ("?",), ("..",), (("i", "1"), ("i", "|")), (("g", "6"),)
    )


def test_disguises_reject_multi_character_substitutions():
    with pytest.raises(ValueError, match="single characters"):
        Disguises(substitutions=(("f", "ph"),))


def test_latest_edit_by_timestamp_then_id_takes_precedence(spark):
    edits = [
        (1, timestamp_at_minute(20), "add", "Bolt"),
        (2, timestamp_at_minute(10), "remove", "bolt"),
        (3, timestamp_at_minute(5), "add", "nut"),
        (4, timestamp_at_minute(5), "remove", "nut\r"),
        (5, timestamp_at_minute(1), "remove", "rod"),
        (6, timestamp_at_minute(2), "add", "cog"),
        (7, timestamp_at_minute(3), "ADD", "rod"),
        (8, timestamp_at_minute(3), "add", None),
    ]
    terms_df = terms_of(spark, ["bolt", "rod", "pin"])
    edit_log_df = table(spark, SCHEMAS["word_list_edits"], edits)
    assert to_multiset(edit_outcomes(terms_df, edit_log_df)) == to_multiset(
        [
            ("bolt", "kept", 1),
            ("rod", "removed", 5),
            ("pin", "kept", None),
            ("cog", "added", 6),
        ]
    )
    assert to_multiset(listing_periods(terms_df, edit_log_df)) == to_multiset(
        [
            ("bolt", None, timestamp_at_minute(10)),
            ("bolt", timestamp_at_minute(20), None),
            ("rod", None, timestamp_at_minute(1)),
            ("pin", None, None),
            ("cog", timestamp_at_minute(2), None),
        ]
    )


def test_finds_faults_in_submitted_lines(spark, size):
    expected = {
        "bolt": [],
        "BOLT": ["repeated"],
        "rod\nrod": ["line_break"],
        " \r": ["blank", "line_break"],
        "nut ": ["padded"],
        ".*(open": ["invalid_pattern"],
        "gr[ae]y.*": ["invalid_pattern"],
        "o{2}ps.*": ["invalid_pattern"],
        "oui": ["empty_body"],
        "co$$": ["edge_punctuation"],
        "x.*y,z": ["inner_wildcard", "comma"],
    }
    rows = [(n, "A", line) for n, line in enumerate(expected)] + [(99, "B", "bolt")]
    faults_df = find_line_faults(table(spark, SCHEMAS["source_terms"], rows)).select(
        "line", "fault"
    )
    assert to_multiset(faults_df) == to_multiset(
        (line, f) for line, faults in expected.items() for f in faults
    )
