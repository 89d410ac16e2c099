"""Test the false-negative checks using synthetic obfuscated names and malformed lines."""

from namesieve import RecordLayout
from namesieve.operators import blind_spots
from namesieve.settings import PATTERN, VARIANT
from tests.support import to_multiset, column, table


def test_detects_terms_split_across_name_fields(spark, either_screen):
    names = [
        ("Wid", "Get"),
        ("mother", "wdget"),
        ("bolt", "rod"),
        ("r", None),
        ("###", "###"),
    ]
    names_df = table(spark, "first_name string, last_name string", names)
    hits_df = blind_spots.cross_field_hits(names_df, either_screen)
    assert dict(hits_df.select("norm", "reason").collect()) == dict.fromkeys(
        ["wid get", "mother wdget"], PATTERN
    )


def test_detects_homoglyphs_and_invisible_characters(spark, screen):
    expected_hits = {
        "b\N{CYRILLIC SMALL LETTER O}lt": ("bolt", PATTERN),
        "wid\N{ZERO WIDTH SPACE}get": ("widget", PATTERN),
        "ro\N{COMBINING ACUTE ACCENT}d": ("rod", PATTERN),
        "ｂ＊ｌｔ": ("b*lt", VARIANT),
        "bánána": ("banana", PATTERN),
        "ⓡⓞⓓ": ("rod", PATTERN),
        "𝐖𝒾𝔡𝕘ẹ🅃": ("widget", PATTERN),
    }
    hits_df = blind_spots.lookalike_hits(
        column(spark, "norm", [*expected_hits, "zoë", "é bolt"]), screen
    )
    assert to_multiset(hits_df) == to_multiset(
        (norm, *hit) for norm, hit in expected_hits.items()
    )


def test_detects_names_shifted_by_extra_delimiters(spark, either_screen):
    lines = [
        "1,ann,bolt,x",
        "2,ann,x,bolt",
        "3,rod,bolt,x",
        "4,ann,bolt",
        "5,a,b,B*lt,x",
    ]
    layout = RecordLayout(names={"name": 1}, n_fields=3)
    screened_df = blind_spots.screen_misaligned_records(
        column(spark, "line", [*lines, ""]), either_screen, layout
    )
    assert dict(screened_df.select("record_key", "field_pos").collect()) == {
        "1": 2,
        "2": None,
        "3": 1,
        "4": None,
        "5": 3,
        "": None,
    }
