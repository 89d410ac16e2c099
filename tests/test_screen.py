"""Test Screen against hand-computed cases and a brute-force reference, with small and large word lists."""

import random
import re
from itertools import batched

import pytest

from namesieve import Disguises, Screen, StoredScreen, terms_of
from namesieve.operators import detectors
from namesieve.operators.fields import field_values, with_normalized_forms
from namesieve.operators.free_text import screen_words
from namesieve.operators.rules import expand_pattern_rules
from namesieve.operators.variants import dictionary, build_variant_table
from namesieve.session import INLINE_BYTES
from namesieve.settings import LEET, ONLY_SYMBOLS, PATTERN, STANDARD_DISGUISES, VARIANT
from namesieve.sources.settings_table import VARIANT_KINDS, parse_disguises
from tests import brute_force
from tests.support import (
    WORDS,
    to_multiset,
    column,
    configured,
    get_physical_plan,
    table,
)

EXPECTED_REASONS = {
    "Alex": None,
    "null": None,
    "": None,
    None: None,
    # Whole-word matches in the value or its squeezed form. Word boundaries are ASCII-only.
    "WIDGET": PATTERN,
    "widgets": None,
    "éwidget": PATTERN,
    "x_widget": None,
    "w.i.d.g.e.t": PATTERN,
    "a w.i.d.g.e.t": None,
    "red anvil": PATTERN,
    # Wildcards match substrings; a literal that ends in punctuation needs a word character after it.
    "xxgizmoxx": PATTERN,
    "flywheels": PATTERN,
    "t-nut": PATTERN,
    "co$$": None,
    "co$$x": PATTERN,
    # Only a vowel's first occurrence is dropped; short results match only after a context word.
    "sprcket": PATTERN,
    "sprckt": PATTERN,
    "wdget": None,
    "mother wdget": PATTERN,
    "mother\vwdget": PATTERN,
    "holywdgt": PATTERN,
    "holy bnana": PATTERN,
    "holy banna": None,
    "flywhl": PATTERN,
    "xflywhl": None,
    "c-clmp": PATTERN,
    # Variants must equal a whole token, including punctuation, or the whole squeezed value.
    "b*lt": VARIANT,
    "b*lt!": None,
    "r*d": None,
    "ban*na": None,
    "bl*t": VARIANT,
    "wdiget": VARIANT,
    "widgte": None,
    "blot": None,
    "wi--et": VARIANT,
    "b@n@n@": VARIANT,
    "wdig3t": VARIANT,
    "wd-iget": VARIANT,
    "rde anvil": None,
    "re**anvil": VARIANT,
    "b*lt widget": PATTERN,
    # The leet detector's length threshold applies to the whole value, not the token.
    "w1dg37": LEET,
    "b0l7": None,
    "mr r0d": LEET,
    "w1dg-37": None,
    # Symbol-only values.
    "#$%&!": ONLY_SYMBOLS,
    "#$%&": None,
    "12345": None,
    "12345\n": ONLY_SYMBOLS,
    "12-345": ONLY_SYMBOLS,
    "     ": ONLY_SYMBOLS,
    "🙂🙂🙂🙂🙂": ONLY_SYMBOLS,
    "🙂🙂🙂🙂": None,
    "ゴボソタペ": None,
}

TRICKY_TERMS = [
    *(
        "ab",
        "a b",
        "bba ",
        "b_b",
        "$$$$$",
        "-ab-",
        "свет",
        "aébcd",
        "a1b2c",
        "aeaea",
        "b'c\\d",
    ),
    *(
        ".*ab+c",
        "c[ab]d.*",
        ".*(ab|cd)e?b.*",
        ".*dd|cc.*",
        "^ca.*",
        ".*bd$",
        ".*b.c.*",
        "b{2}d.*",
    ),
    *(
        ".*(ab",
        "c[ae]d.*",
        r".*b\.c",
        r".*\bdab",
        r".*d\d",
        ".*e(?=ba)",
        ".*c[]b[]c",
        ".*d{x",
    ),
]
EDGE_CASE_DISGUISES = Disguises(
    context_words=("st.", "señor", "c"),
    masks=("?", "€", "7", "e", " "),
    double_masks=("..", "#!", "a "),
    substitutions=(("a", "4"), ("a", "b"), ("b", "°"), ("-", "'"), ("c", " ")),
    leet=(("a", "@"), ("b", "\\"), ("d", "🙂")),
)


def random_norms(terms, disguises, count):
    """Generate distinct random values from terms, their variants, context words and separators."""
    rng = random.Random(7)
    variants = sorted(
        v for term in terms for _, v in brute_force.generate_variants(term, disguises)
    )
    stems = [term.replace(".*", "") for term in terms]
    pools = [
        variants,
        stems,
        [stem.replace(vowel, "", 1) for stem in stems for vowel in "aeio"],
        disguises.context_words[:3] or ["x"],
        list("abcde1") * 2,
        ["".join(rng.choices("abcde", k=3)) for _ in range(60)],
        list("  -_.$\n\r\té\xa0"),
    ]
    pool_samples = (rng.choices(pools, k=rng.randint(1, 4)) for _ in range(count))
    return sorted({"".join(map(rng.choice, sample)) for sample in pool_samples})


def test_records_returns_expected_reasons(spark, either_screen, size):
    assert either_screen.is_inline == (size == "small")
    screened_rows = either_screen.records(
        column(spark, "name", EXPECTED_REASONS), ["name"]
    ).collect()
    assert {row.name: row.reason for row in screened_rows} == EXPECTED_REASONS
    assert all(row.flag == (row.reason is not None) for row in screened_rows)


def test_hits_are_prioritized_by_field_then_detector(spark, either_screen):
    names = [("G1zm0", "#$%&!"), ("", "Widget "), ("mother", "wdget"), (None, None)] * 2
    df = table(spark, "first_name string, last_name string", names)
    screened_df = either_screen.records(df, with_pattern=True)
    expected = [
        ("G1zm0", "#$%&!", 1, "first_name", "g1zm0", LEET, None),
        ("", "Widget ", 1, "last_name", "widget ", PATTERN, r"\bwidget\b"),
        ("mother", "wdget", 0, None, None, None, None),
        (None, None, 0, None, None, None, None),
    ]
    assert to_multiset(screened_df) == to_multiset(expected * 2)


@pytest.mark.parametrize(
    ("terms", "disguises"),
    [
        (
            WORDS + [term for term in TRICKY_TERMS if "|cc" not in term],
            STANDARD_DISGUISES,
        ),
        (WORDS + TRICKY_TERMS[:11], EDGE_CASE_DISGUISES),
        ([*TRICKY_TERMS, r".*([cd])\1\1", ".*[$_]{3}"], Disguises((), (), (), (), ())),
    ],
    ids=["standard", "odd disguises", "no disguises and no needles"],
)
def test_random_values_match_brute_force(spark, size, terms, disguises):
    reference = brute_force.ReferenceScreen(terms, disguises)
    norms = random_norms(terms, disguises, 4000)
    screen = Screen(terms_of(spark, terms), disguises)

    screened_df = screen.records(
        column(spark, "name", norms), ["name"], with_pattern=True
    )
    assert to_multiset(screened_df.select("name", "reason", "pattern")) == to_multiset(
        (norm, reason, reference.least_pattern(norm) if reason == PATTERN else None)
        for norm, reason in zip(norms, map(reference.reason, norms), strict=True)
    )
    hits_df = screen.term_hits(column(spark, "norm", norms))
    assert to_multiset(
        hits_df.select("norm", "term", "origin", "evidence", "reason")
    ) == to_multiset((norm, *hit) for norm in norms for hit in reference.hits(norm))


def random_wildcards(count):
    """Yield regexes with character classes, groups and quantifiers, which vowel removal may invalidate."""
    rng = random.Random(1)
    atoms = [
        *"abcdebcd" * 3,
        *r". \. \d é 🙂 \\ \x62 [ab] [^c] []b] [(|] (b|cd) (?:dc)".split(),
    ]
    quantifiers = [""] * 14 + ["?", "*", "+", "{2}", "{0,2}", "+?"]
    for _ in range(count):
        suffix = "".join(rng.choice(atoms) + rng.choice(quantifiers) for _ in range(5))
        yield rng.choice([".*{}", "{}.*", ".*{}.*"]).format(
            rng.choice(["bc", "cd", "db"]) + suffix
        )


def test_random_wildcards_match_brute_force(spark, size):
    rng = random.Random(2)
    terms = list(random_wildcards(150))
    texts = (
        "".join(rng.choices("abcde" * 3 + "bcd" * 5 + " .1é🙂\\", k=7))
        for _ in range(600)
    )
    norms = {rng.choice(["", "bc", "sis cd"]) + text for text in texts}
    reference = brute_force.ReferenceScreen(terms)
    screen = Screen(terms_of(spark, terms))
    hits_df = screen.term_hits(column(spark, "norm", norms))
    assert to_multiset(
        hits_df.select("norm", "term", "origin", "evidence", "reason")
    ) == to_multiset((norm, *hit) for norm in norms for hit in reference.hits(norm))


def test_posix_classes_and_regex_comments_follow_perl_semantics(spark, size):
    terms = [
        ".*zz[[:digit:]&]",
        ".*ab[[:word:]]c",
        ".*yy[[:^digit:]]c",
        ".*kl(?#c)m",
        ".*pq(?#)*r",
    ]
    hits = ["zz5", "zz&", "abxc", "ab_c", "yyxc", "klm", "pr", "pqqr"]
    misses = ["zzd", "ab-c", "yy5c", "klcm"]
    screened_df = Screen(terms_of(spark, terms)).values(
        column(spark, "norm", hits + misses)
    )
    assert dict(screened_df.collect()) == dict.fromkeys(hits, PATTERN) | dict.fromkeys(
        misses
    )


def test_repeated_alternation_handles_very_long_values(spark, size, caplog):
    terms = [
        r".*bad(.|\s)*word",
        r".*k(?:[0-4]|\.|-|🙂){3,}z",
        r".*(x|y)+-\1!",
        ".*qq(ab|c)*q",
    ]
    screen = Screen(terms_of(spark, terms))
    assert f"regex package on the executors: {terms[2:3]}" in caplog.text
    hits = [
        "bad" + "lorem\n🙂 ip" * 10_000 + "word",
        "k" + "1🙂.-" * 25_000 + "z",
        "xy-y!",
        "qqcq",
    ]
    misses = ["bad" + "lorem ip" * 12_500, "k12z", "xy-x!"]
    screened_df = screen.records(
        column(spark, "name", hits + misses), ["name"], with_pattern=True
    )
    assert {row.name: row.pattern for row in screened_df.collect()} == (
        dict(zip(hits, terms, strict=True)) | dict.fromkeys(misses)
    )


def test_rules_without_literals_match_brute_force(spark, size):
    rng = random.Random(3)
    char_classes = ["".join(rng.sample("bcdfgh", 2)) for _ in range(300)]
    terms = [
        f".*[{first}]{{2}}[{second}]{{3}}" for first, second in batched(char_classes, 2)
    ]
    terms += [r".*(\d)\1", ".*7|9", ".*b", "bolt"]
    norms = {"".join(rng.choices("bcdfgh" * 4 + " 1179", k=6)) for _ in range(500)}
    reference = brute_force.ReferenceScreen(terms)
    screen = Screen(terms_of(spark, terms))
    hits_df = screen.term_hits(column(spark, "norm", norms))
    assert to_multiset(
        hits_df.select("norm", "term", "origin", "evidence", "reason")
    ) == to_multiset({(norm, *hit) for norm in norms for hit in reference.hits(norm)})


def test_context_word_is_required_only_for_first_alternative(spark):
    expected = {"xcd": PATTERN, "holy b": PATTERN, "b": None, "cdx": None}
    screened_df = Screen(terms_of(spark, [".*ab|cad"])).values(
        column(spark, "norm", expected)
    )
    assert dict(screened_df.collect()) == expected


@pytest.mark.parametrize("n_terms", [5, 5000])
def test_all_invalid_terms_are_logged(spark, caplog, n_terms):
    terms = [f".*({i}" for i in range(n_terms)]
    with configured(spark, {INLINE_BYTES: "100000"}):
        Screen(terms_of(spark, terms))
    assert sorted(re.findall(r"'(\.\*\(\d+)'", caplog.text)) == sorted(terms)


def test_duplicate_terms_do_not_prevent_inlining(spark):
    assert Screen(terms_of(spark, WORDS * 1000)).is_inline


def test_large_context_word_list_is_not_truncated(spark):
    settings_df = spark.range(10_001).selectExpr(
        "id setting_id",
        "'context' setting_kind",
        "'' letter",
        "concat('w', id, 'x') setting_text",
    )
    screen = Screen(terms_of(spark, ["bolt"]), parse_disguises(settings_df))
    expected = {"w0x blt": PATTERN, "w10000xblt": PATTERN, "w10001x blt": None}
    assert dict(screen.values(column(spark, "norm", expected)).collect()) == expected
    assert parse_disguises(settings_df, VARIANT_KINDS).context_words == ()


def test_invalid_patterns_are_reported_without_affecting_other_rules(
    spark, size, caplog
):
    screen = Screen(terms_of(spark, [".*(open", "gr[ae]yhound.*", "bolt"]))
    assert "['.*(open', 'gr[ae]yhound.*']" in caplog.text
    assert to_multiset(screen.invalid_terms()) == to_multiset(
        [(".*(open",), ("gr[ae]yhound.*",)]
    )
    screened_df = screen.values(column(spark, "norm", ["(open", "greyhounds", "bolt"]))
    assert dict(screened_df.collect()) == {
        "(open": None,
        "greyhounds": PATTERN,
        "bolt": PATTERN,
    }


def test_empty_word_list_flags_only_symbol_values(spark):
    screened_df = Screen(terms_of(spark, [" "])).records(
        column(spark, "name", EXPECTED_REASONS), ["name"]
    )
    assert {
        row.name: row.reason for row in screened_df.where("flag = 1").collect()
    } == {
        name: reason
        for name, reason in EXPECTED_REASONS.items()
        if reason == ONLY_SYMBOLS
    }


def test_detects_hit_at_end_of_very_long_value(spark, either_screen):
    padding = "lorem ipsum " * 5000
    norms = [padding + suffix for suffix in ("xgizmo", "b*lt", "r0d", "clean")]
    screened_df = either_screen.values(column(spark, "norm", norms))
    assert dict(screened_df.collect()) == dict(
        zip(norms, (PATTERN, VARIANT, LEET, None), strict=True)
    )


def test_handles_dotted_and_conflicting_column_names(spark, screen):
    df = table(spark, "`nick.name` string, reason string", [("Bolt", "earlier")])
    assert screen.records(df, ["nick.name"]).first().asDict() == {
        "nick.name": "Bolt",
        "flag": 1,
        "field_name": "nick.name",
        "norm": "bolt",
        "reason": PATTERN,
    }


def test_stored_screen_uses_edited_rules_and_variants(spark, size):
    terms_df = terms_of(spark, WORDS)
    variants_df = build_variant_table(terms_df).where("variant != 'wdiget'")
    extra_df = table(
        spark, "term string, origin string, variant string", [("bolt", "swap", "blot")]
    )
    screen = StoredScreen(
        expand_pattern_rules(terms_df).where("term != 'gizmo.*'"),
        variants_df.union(extra_df),
    )
    assert screen.is_inline == (size == "small")
    screened_df = screen.records(column(spark, "name", EXPECTED_REASONS), ["name"])
    overrides = {"wdiget": None, "wd-iget": None, "blot": VARIANT, "xxgizmoxx": None}
    assert (
        dict(screened_df.select("name", "reason").collect())
        == EXPECTED_REASONS | overrides
    )


def test_stored_screen_does_not_inflate_physical_plan(spark, screen):
    stored_screen = StoredScreen(
        expand_pattern_rules(screen.terms), build_variant_table(screen.terms)
    )
    plans = [
        get_physical_plan(s.values(column(spark, "norm", ["alex"])))
        for s in (stored_screen, screen)
    ]
    assert len(plans[0]) < 1.05 * len(plans[1])


def test_stored_screen_matches_only_stored_masks(spark, size):
    def make_mask_rows(term, origin, template):
        return [
            (term, origin, template.replace("?", mask))
            for mask in STANDARD_DISGUISES.masks
        ]

    rows = [
        *make_mask_rows("bolt", "mask", "b?lt")[1:] * 2,
        *make_mask_rows(None, None, "bo?t"),
        *make_mask_rows("widget", "double_mask", "wi??et"),
        *make_mask_rows("gizmo", "leet", "gi?mo"),
        *make_mask_rows("свет", "hand", "?вет"),
        *(("bolt", "mask", variant) for variant in (None, "", "b\tlt")),
    ]
    variants_df = table(spark, "term string, origin string, variant string", rows)
    expected = {
        **dict.fromkeys([None, "", "b@lt", "wi*#et"]),
        **dict.fromkeys(["b*lt", "bo@t", "wi**et", "mr *вет"], VARIANT),
        "gi*mo": LEET,
    }
    screen = StoredScreen(expand_pattern_rules(terms_of(spark, ["rod"])), variants_df)
    assert dict(screen.values(column(spark, "norm", expected)).collect()) == expected


def test_stored_dictionary_matches_word_list_results(spark):
    terms_df = terms_of(spark, WORDS)
    variants_df = dictionary(terms_df).selectExpr(
        "first_term AS term", "dictionary AS origin", "variant"
    )
    screen = StoredScreen(expand_pattern_rules(terms_df), variants_df)
    screened_df = screen.records(column(spark, "name", EXPECTED_REASONS), ["name"])
    assert dict(screened_df.select("name", "reason").collect()) == EXPECTED_REASONS


def test_normalized_forms(spark):
    df = table(
        spark, "a string, b string, c string", [(" O'Neil_\vJr.\xa0É ", "", " ")]
    )
    assert with_normalized_forms(field_values(df, ["a", "b", "c"])).collect() == [
        (0, "a", " o'neil_\vjr.\xa0é ", "oneiljr\xa0é", ["o'neil_", "jr.\xa0é"]),
        (2, "c", " ", "", []),
    ]


def test_each_detector_in_isolation(spark, either_screen):
    multi_hit_value = "widget r0d b*lt b#lt b*lt b0l7 bolt"
    values_df = column(spark, "norm", [multi_hit_value, "r.o.d", "alex"])
    assert to_multiset(
        detectors.match_patterns(values_df, either_screen)
    ) == to_multiset(
        [(multi_hit_value, "norm", r"\bbolt\b"), ("r.o.d", "squeezed", r"\brod\b")]
    )
    assert detectors.match_variants(values_df, either_screen).collect() == [
        (multi_hit_value, 2)
    ]
    assert detectors.match_leet(values_df, either_screen).collect() == [
        (multi_hit_value, "r0d")
    ]


def test_free_text_is_screened_word_by_word(spark, either_screen):
    texts = ["a ----- B*LT, then\nb*lt and (widget) b*lt", "bo lt", " ", None]
    screened_df = screen_words(column(spark, "text", texts), "text", either_screen)
    assert to_multiset(screened_df.drop("text")) == to_multiset(
        [(8, 3, 5, "b*lt", VARIANT), *((n, 0, None, None, None) for n in (2, 0, 0))]
    )
