"""Tests for table-driven leet and look-alike matching against brute force, on synthetic names."""

import json
import random
import re

import pytest
from pyspark.errors import PySparkException

from namesieve import cli, terms_of
from namesieve.jobs.profiles import sort_profiles
from namesieve.operators.alphabet_checks import check_leet_alphabet, check_lookalikes
from namesieve.operators.detectors import match_leet
from namesieve.operators.free_text import screen_words
from namesieve.operators.full_leet import FullLeetScreen, LeetDetector
from namesieve.operators.lookalikes import Lookalikes, unmapped_glyphs
from namesieve.operators.profiles import ProfileScreen
from namesieve.plans import profiles
from namesieve.plans.inputs import load_common_terms
from namesieve.settings import LEET, ONLY_SYMBOLS, PATTERN, VARIANT
from namesieve.sources.alphabets import leet_alphabet_from, lookalikes_from
from namesieve.sources.tables import SCHEMAS, read_table
from tests import brute_force
from tests.support import WORDS, to_multiset, column, get_physical_plan, table

ALPHABET = {
    "w": ["vv", "\\/\\/"],
    "i": ["1", "|"],
    "d": ["|)"],
    "o": ["()", "( )"],
    " ": ["_"],
}
LOOKALIKE_MAP = {
    "ⓑ": "b",
    "ⓐ": "a",
    "ö": "o",
    "\u200b": "",
    "ﬂ": "fl",
    "𝐯": "v",
    "＊": "*",
    "ǀ": "|",
}


@pytest.fixture(scope="module", params=["small_data", "odd_data"])
def tables(request, spark):
    """Return a data directory, its profile rows and a reference screen built from its tables."""
    data_dir = request.getfixturevalue(request.param)
    glyphs, lookalikes, rows = (
        read_table(spark, data_dir, name).collect()
        for name in ("leet_alphabet", "lookalike_chars", "profile_names")
    )
    terms = [row.term for row in load_common_terms(spark, data_dir).collect()]
    return (
        data_dir,
        rows,
        brute_force.ReferenceProfileScreen(terms, [g[1:] for g in glyphs], lookalikes),
    )


def test_profile_screening_matches_brute_force(spark, tables, size):
    data_dir, rows, reference = tables
    expected = [
        (*r, *reference.verdict(first_name=r.first_name, last_name=r.last_name))
        for r in rows
    ]
    assert {row[-1] for row in expected} >= {None, PATTERN, LEET}
    assert to_multiset(profiles.screen_profile_names(spark, data_dir)) == to_multiset(
        expected
    )


def test_leet_screening_with_dirty_alphabet_matches_brute_force(spark, tables, size):
    data_dir, rows, reference = tables

    def get_expected_verdict(row):
        for field in ("first_name", "last_name"):
            norm = (row[field] or "").lower()
            tokens = (
                set(brute_force.tokenize(norm)) - set(reference.stems)
                if len(norm) > 4
                else ()
            )
            leet_matches = (
                brute_force.is_leet_spelling(t, s, reference.alphabet)
                for t in tokens
                for s in reference.stems
            )
            if reason := reference.screen.reason(norm) or any(leet_matches) and LEET:
                return 1, field, norm, reason
        return 0, None, None, None

    expected = [
        (row.entry_id, row.record_key, *get_expected_verdict(row)) for row in rows
    ]
    assert any(norm and not reference.screen.reason(norm) for *_, norm, _ in expected)
    assert to_multiset(profiles.screen_profile_leet(spark, data_dir)) == to_multiset(
        expected
    )


def test_custom_alphabet_screen_works_across_operators(spark, either_screen):
    screen = FullLeetScreen(either_screen, ALPHABET)
    values_df = column(
        spark, "norm", ["mr b()lt r0d", "mr r0d b()lt", "r()d", "bolt rod", None]
    )
    assert to_multiset(match_leet(values_df, screen)) == to_multiset(
        [("mr b()lt r0d", "b()lt"), ("mr r0d b()lt", "r0d")]
    )
    hits_df = screen.term_hits(
        screen.suspects(column(spark, "norm", ["r0d b()lt", "vvidget"]))
    )
    assert to_multiset(hits_df.select("term", "origin", "evidence")) == to_multiset(
        [
            ("rod", "leet", "r0d"),
            ("bolt", "alphabet", "b()lt"),
            ("widget", "alphabet", "vvidget"),
        ]
    )
    screened_df = screen_words(
        column(spark, "text", ["a VV1|)get and a rod"]), "text", screen
    )
    assert screened_df.select("n_flagged", "first_token", "first_reason").first() == (
        2,
        "vv1|)get",
        LEET,
    )


def test_lookalike_hits_match_brute_force(spark, tables, size):
    data_dir, rows, reference = tables
    name_fields = (
        (r, field) for r in rows for field in ("first_name", "last_name") if r[field]
    )
    expected = [
        (row.entry_id, row.record_key, field, norm, reference.plain(norm), reason)
        for row, field in name_fields
        if not reference.screen.reason(norm := row[field].lower())
        and (reason := reference.screen.reason(reference.plain(norm)))
    ]
    assert expected and to_multiset(
        profiles.mapped_lookalike_hits(spark, data_dir)
    ) == to_multiset(expected)


def test_known_names_return_expected_plain_text_and_reason(spark, either_screen):
    expected = {
        "Ⓑölt": ("bolt", PATTERN),
        "ⓑolt rod": ("bolt rod", PATTERN),
        "ⓐbolt": ("abolt", PATTERN),
        "ﬂywheel": ("flywheel", PATTERN),
        "b＊l\u200bt": ("b*lt", VARIANT),
        "VV||)get": ("vv||)get", LEET),
        "𝐯𝐯ǀdget": ("vv|dget", LEET),
        "re|)_anvil": ("re|)_anvil", LEET),
        "mr co$$": ("mr co$$", LEET),
        "r()d\u200b": ("r()d", None),
        "ǀǀǀǀǀ": ("|||||", ONLY_SYMBOLS),
        **dict.fromkeys(
            ["ⓐⓑⓐⓑⓐ", "r()d", "b( )lt", "w1dg37", "\u200b" * 5, ""], (None, None)
        ),
        None: (None, None),
    }
    screen = ProfileScreen(either_screen, ALPHABET, LOOKALIKE_MAP)
    screened_df = screen.records(column(spark, "name", expected), ["name"])
    assert to_multiset(screened_df.select("name", "plain", "reason")) == to_multiset(
        (name, reason and plain, reason) for name, (plain, reason) in expected.items()
    )


def test_profile_screening_with_small_list_is_a_single_map_stage(spark, screen):
    profiles_df = table(spark, SCHEMAS["profile_names"], [(1, "k", "a", "b")])
    plan = get_physical_plan(
        ProfileScreen(screen, ALPHABET, LOOKALIKE_MAP).records(profiles_df)
    )
    assert not re.search("Exchange|Join|Python|_plain_texts#|_spellings#", plan)


def test_dirty_alphabet_rows_are_normalized_or_ignored(spark):
    glyphs = [("F", "PH"), ("f", "ph"), ("f", "| ="), ("f", ""), ("f", None)]
    glyphs += [("sh", "$"), ("", "~"), (None, "?"), ("Ö", "oe")]
    rows = [(row_id, *pair) for row_id, pair in enumerate(glyphs)]
    alphabet = leet_alphabet_from(table(spark, SCHEMAS["leet_alphabet"], rows))
    assert alphabet == {"f": ["ph", "| ="], "ö": ["oe"]}

    rows = [
        (9, "É", "E"),
        (2, "é", "x"),
        (10, "é", None),
        (3, "rn", "m"),
        (4, "İ", "i"),
    ]
    rows += [(5, "", "x"), (6, None, "x"), (7, "𝐚", "A "), (8, "\u0301", "")]
    lookalike_map = lookalikes_from(table(spark, SCHEMAS["lookalike_chars"], rows))
    assert lookalike_map == {"é": "e", "𝐚": "a ", "\u0301": ""}


def test_alphabet_checks_report_status_and_usage_per_row(spark, size):
    def run_check(check, table_name, rows):
        alphabet_df = table(
            spark, SCHEMAS[table_name], [(i, *row[:2]) for i, row in enumerate(rows)]
        )
        names_df = column(spark, "norm", ["phil", "phil", "|=|=| =", "zoë", "𝐚ë$"])
        return [row[-2:] for row in sorted(check(alphabet_df, names_df).collect())]

    glyphs = [
        ("F", "PH", "ordinary", 2),
        ("f", "ph", "repeated", 2),
        ("f", "|=", "ok", 1),
    ]
    glyphs += [
        ("f", "| =", "unreachable", 1),
        ("l", "L", "idle", 2),
        ("e", "3", "ok", 0),
    ]
    glyphs += [
        ("sh", "$", "ignored", 1),
        ("f", "", "ignored", 0),
        (None, None, "ignored", 0),
    ]
    assert run_check(check_leet_alphabet, "leet_alphabet", glyphs) == [
        row[2:] for row in glyphs
    ]

    chars = [
        ("ë", "x", "overridden", 2),
        ("Ë", "E", "repeated", 2),
        ("ë", "e", "ok", 2),
    ]
    chars += [
        ("ë", None, "ignored", 2),
        ("ё", "ë", "chained", 0),
        ("æ", "𝐚e", "chained", 0),
    ]
    chars += [("𝐚", "a", "ok", 1), ("$", "s", "ordinary", 1), ("e", "e", "idle", 0)]
    assert run_check(check_lookalikes, "lookalike_chars", chars) == [
        row[2:] for row in chars
    ]


def test_cli_runs_without_alphabet_tables(spark, tmp_path, capsys):
    names = ["𝐁ö\u200blt", "\\/\\/ⓘ|)637", "Zoë", None]
    column(spark, "nick", names).write.parquet(f"{tmp_path}/profiles")
    (tmp_path / "words.txt").write_text("\n".join(WORDS))
    paths = (f"{tmp_path}/{name}" for name in ("profiles", "words.txt", "out"))
    assert cli.main(["profiles", *paths, "--columns", "nick"], spark) == 0
    assert json.loads(capsys.readouterr().out)["by_reason"] == {PATTERN: 1, LEET: 1}
    assert to_multiset(spark.read.parquet(f"{tmp_path}/out/accepted")) == to_multiset(
        [("Zoë",), (None,)]
    )


@pytest.mark.parametrize(
    ("plain_texts", "plain"),
    [
        ({"ё": "ë", "ë": "e", "a": "b", "b": "ab", "\n": "", "^": "]"}, "ëe bab]"),
        ({}, "ёë ab\n^"),
    ],
)
def test_lookalike_replacements_are_not_recursive(spark, plain_texts, plain):
    norms_df = column(spark, "norm", ["ёë ab\n^" * 20_000, "xyz", None])
    replaced_df = Lookalikes(plain_texts).with_plain(norms_df, {"plain": "norm"})
    assert [row.plain for row in replaced_df.collect()] == [plain * 20_000, "xyz", None]


@pytest.mark.parametrize(
    ("alphabet", "stems", "is_inline"),
    [
        ({"a": ["b", "ab", "|"], "b": ["|", "||", "]"], "c": ["\\", "a"]}, [], True),
        (dict.fromkeys("abcdefghijklmnopqrstuvwxyz0123456789", ["|"]), [], True),
        ({"a": ["|", "||", "|||"]}, ["a" * 40 + "b", "abc" * 400], False),
    ],
    ids=["letters as glyphs", "one glyph for all", "endless ways to parse"],
)
def test_ambiguous_alphabets_match_brute_force(spark, alphabet, stems, is_inline):
    rng = random.Random(8)
    stems = sorted(
        {*stems, *("".join(rng.choices("abc", k=rng.randint(3, 9))) for _ in range(30))}
    )
    spellings = (
        [rng.choice([c, *alphabet.get(c, ())]) for c in stem] for stem in stems * 4
    )
    tokens = {"".join(glyphs[: rng.choice([-1, None])]) for glyphs in spellings} | {
        "|" * 110
    }
    norms_df = column(spark, "norm", [f"mr. {token}" for token in tokens])
    expected = {
        (t, s)
        for t in tokens
        for s in stems
        if brute_force.is_leet_spelling(t, s, alphabet)
    }

    detector = LeetDetector(terms_of(spark, stems), alphabet)
    assert detector.is_inline == is_inline
    assert to_multiset(
        detector.term_hits(norms_df).select("token", "term")
    ) == to_multiset(expected)
    inspected_df, (match_exprs,) = detector.inspect(norms_df, ["norm"])
    hits_df = inspected_df.where(match_exprs.holds(LEET)).selectExpr(
        "norm", match_exprs.leet_token
    )
    assert to_multiset(hits_df) == to_multiset(
        {(f"mr. {token}", token) for token, _ in expected}
    )


def test_missing_lookalikes_are_proposed(spark, size):
    norms = ["widǥet", "a widǥet", "spröckeŧ", "widgeŧ", "ɍod", "wiđǥet", "zoë"]
    names_df = column(spark, "norm", norms)
    assert to_multiset(
        unmapped_glyphs(names_df, terms_of(spark, WORDS), Lookalikes(LOOKALIKE_MAP))
    ) == to_multiset([("ǥ", "g", 2, 1, "widǥet"), ("ŧ", "t", 2, 2, "sprockeŧ")])


def test_rerun_overwrites_outputs_only_on_success(spark, screen, tmp_path):
    def read_outputs():
        accepted_df, held_df = (
            spark.read.parquet(f"{tmp_path}/{name}") for name in ("accepted", "held")
        )
        return (
            to_multiset(accepted_df),
            to_multiset(held_df),
            json.loads((tmp_path / "counters.json").read_text()),
        )

    rows = [("Bölt", "own"), ("Rod", "own"), (None, "own"), ("Ann", None)]
    profiles_df = table(spark, "`nick.name` string, reason string", rows)
    counters = sort_profiles(
        profiles_df, ProfileScreen(screen, {}, {}), str(tmp_path), ["nick.name"]
    )
    assert (counters.n_records, counters.by_reason) == (4, {PATTERN: 1})

    stricter_screen = ProfileScreen(screen, ALPHABET, LOOKALIKE_MAP)
    sort_profiles(
        spark.read.parquet(f"{tmp_path}/accepted"),
        stricter_screen,
        str(tmp_path),
        ["nick.name"],
    )
    expected_held = to_multiset([("Bölt", "nick.name", "bolt", PATTERN)])
    expected = (
        to_multiset(rows[2:]),
        expected_held,
        {"n_records": 3, "by_reason": {PATTERN: 1}},
    )
    assert read_outputs() == expected

    with pytest.raises(PySparkException, match="lost"):
        failing_df = profiles_df.selectExpr(
            "*", "CAST(raise_error('lost') AS string) AS extra"
        )
        sort_profiles(failing_df, stricter_screen, str(tmp_path), ["nick.name"])
    assert read_outputs() == expected
