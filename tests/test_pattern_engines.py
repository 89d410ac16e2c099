"""Tests for regex syntax support, engine selection and long inputs, using synthetic data."""

import json
import random
import re
import shutil
import subprocess

import pytest

from namesieve import Screen, StoredScreen, terms_of
from namesieve.operators import attribution, detectors
from namesieve.operators.matching import engines
from namesieve.operators.matching.engines import JAVA, PYTHON, RE2
from namesieve.operators.rules import (
    needs_perl_translation,
    expand_pattern_rules,
    compile_rules,
)
from namesieve.settings import PATTERN
from tests.support import to_multiset, column, get_physical_plan, table

# Prints the indices of the matching texts for each pattern, or null if the pattern is invalid.
PERL_SEARCH = """
    use JSON::PP; no warnings; local $/;
    my ($patterns, $texts) = @{decode_json(<STDIN>)};
    print encode_json([map {
        my $regex = eval { qr/$_/a };
        scalar($regex && eval { [grep { $texts->[$_] =~ $regex } 0 .. $#$texts] })
    } @$patterns]);
"""
# Patterns covering Perl regex syntax, each mapped to a text it matches.
SPELLINGS = {
    r"ka\yx\i\j\l\m\q\u": "kayxijlmqu",
    r"\e\ca\c[\a": "\x1b\x01\x1b\x07",
    r"\x7z\x{ e9 }\xg": "\x07zé\x00g",
    r"\0\012\141\o{142}\18": "\0\nab\x018",
    r"a\hb\vc\sd": "a\xa0b\x85c\vd",
    r"[\b\y\g\z\8\1]{6}": "\bygz8\x01",
    r"[\h\v\s]{3}k": "\u3000\u2028\vk",
    r"[a-\d]{3}[\w-!]{2}!": "a-5-!!",
    r"[]&&|~[]{5}": "]&|~[",
    r"[^]a-z][[:punct:]][[:^alpha:]]é": "1$éé",
    r"\pl\p{ll}\p{^l}\p{greek}\p{isalpha}[\p{nd}]": "éa1λж٣",
    r"[:alpha:]{2}[\[:digit:][[:sc:]]": ":p[s]",
    r"ab{,2}c{ 1, 2 }d{x": "accd{x",
    r"(a)(b)\g1\g{2}0\g-1\g{-2}": "abab0ba",
    r"(?<a_b>x)(?'c'y)\k<a_b>\k{c}\k'c'\g{c}": "xyxyyy",
    r"(?^:q)(?a)w(?^s:.)(?#note)e": "qw\ne",
    r"z(*pla:y)(*nlb:a)(*atomic:y+)x": "zyyx",
    r"(?|(m)|(n))\1o": "nno",
    r"(<)?tag(?(1)>|!)": "<tag>",
    r"(?<x_1>p)?j(?(<x_1>)p|(?(?=k)kk|l))": "jkk",
    r"(\((?:[a-z]|(?1))*\))!": "(a(b)c)!",
    r"(?<twice>uv)(?&twice)": "uvuv",
    r"end$": "end\n",
    r"fin($|\.)": "fin\n",
    r"stop$\n": "stop\n",
    r"(?m)^row$": "a\nrow\nb",
    r"(?x) g[ #] h\ i (?-x: j) + # an open ( in a comment": "g h i j",
    r"((?xx) [ f v ] {2}) w": "fv w",
    r"(?n)(d)(?<e>e)\1": "dee",
    r"(?s)h.(?^:.)h": "h\n-h",
    r"(t{2,1}|vw)t": "vwt",
    r"(?<=(ab|c){2})dd": "abcdd",
    r"u({1}|{2})(?:{3})\({2}": "u{2}{3}((",
}
INVALID_PATTERNS = [
    r"(a)\2",
    r"\p{nothing}",
    r"\k<none>",
    r"a**",
    r"[b-a]",
    r"(?(1)a",
    r"x\g",
    r"\o9",
]
INVALID_PATTERNS += [
    "[[:dgt:]&]",
    "[a[:^lpha:]]",
    "(?<=a+)b",
    "(?<!(c|a*))b",
    r"(a)(?<=\1)b",
]


def match_with_perl(patterns, norms):
    """Map each pattern to the norms it matches in Perl, as is or squeezed, or None if invalid."""
    perl = shutil.which("perl") or pytest.skip("Perl is not installed")
    forms = [
        form for n in norms for form in (n, re.sub(r"(?a)[!-/:-@\[-`{-~\s]", "", n))
    ]
    # Keep character classes ASCII-only after "(?^", which would otherwise reset Perl's /a flag.
    payload = json.dumps([[p.replace("(?^", "(?^a") for p in patterns], forms]).encode()
    output = subprocess.run(
        [perl, "-e", PERL_SEARCH], input=payload, capture_output=True
    ).stdout
    matches = (
        hits if hits is None else {norms[i // 2] for i in hits}
        for hits in json.loads(output)
    )
    return dict(zip(patterns, matches, strict=True))


def make_raw_rules_df(spark, patterns):
    rows = [(pattern, "hand", "raw", pattern) for pattern in patterns]
    return table(spark, "term string, origin string, shape string, body string", rows)


def make_screen(spark, patterns):
    empty_variants_df = table(spark, "term string, origin string, variant string", [])
    return StoredScreen(make_raw_rules_df(spark, patterns), empty_variants_df)


def assert_same_as_perl(spark, screen, patterns, norms):
    hits_df = screen.term_hits(column(spark, "norm", norms)).where(
        f"reason = '{PATTERN}'"
    )
    actual = {(row.evidence, row.norm) for row in hits_df.collect()}
    expected = match_with_perl(patterns, norms)
    assert actual == {
        (pattern, norm) for pattern in patterns for norm in expected[pattern] or ()
    }


@pytest.mark.parametrize(
    "lead",
    ["", "(?:%%|#)*", "(?:%%|#(?!#))*"],
    ids=["alone", "after a loop", "after a look-ahead"],
)
def test_regex_syntax_matches_perl_semantics(spark, lead):
    texts = list(SPELLINGS.values())
    texts += [text[:i] + text[i + 1 :] for text in texts for i in range(len(text))]
    norms = sorted({padding + text for text in texts for padding in ("", "%%#" * 9)})
    patterns = [lead + pattern for pattern in (*SPELLINGS, *INVALID_PATTERNS)]
    expected = match_with_perl(patterns, norms)
    screen = make_screen(spark, patterns)
    assert all(text in expected[lead + pattern] for pattern, text in SPELLINGS.items())
    assert to_multiset(screen.invalid_terms()) == to_multiset(
        (p,) for p in patterns if expected[p] is None
    )
    assert_same_as_perl(spark, screen, patterns, norms)


def random_loops(count, atoms, seed):
    """Generate wildcard terms with repeated groups that can match a text in more than one way."""
    rng = random.Random(seed)

    def random_group():
        n_branches = rng.randint(1, 3)
        branches = (
            "".join(rng.choices(atoms, k=rng.randint(1, 2))) for _ in range(n_branches)
        )
        return f"({'|'.join(branches)}){rng.choice(['*', '+', '*?', '{2,}', '{1,12}'])}"

    for _ in range(count):
        prefix = rng.choice(["", "^", r"\b", "cb", "d"])
        suffix = rng.choice(["$", r"\b", "cd", "bb"])
        yield f"{prefix}{random_group()}{rng.choice(['', 'c', random_group()])}{suffix}" + ".*"


@pytest.mark.parametrize(
    "extra", [[], ["(?!c)b", "(?<=b)c"]], ids=["regular", "with look-arounds"]
)
def test_random_repeated_groups_match_perl(spark, size, extra):
    rng = random.Random(4)
    atoms = [*"bcd" * 3, "bc", "[bd]", ".", r"\s", r"\w", "é", "🙂", "c{1,3}", *extra]
    terms_df = terms_of(spark, random_loops(40, atoms, seed=len(extra)))
    texts = (
        "".join(rng.choices("bcd" * 6 + " \n\vé🙂", k=rng.randint(1, 50)))
        for _ in range(150)
    )
    norms = sorted({rng.choice(["", "", "sis "]) + text for text in texts})
    patterns = sorted({row.pattern for row in expand_pattern_rules(terms_df).collect()})
    assert_same_as_perl(spark, Screen(terms_df), patterns, norms)


def random_pattern(rng, depth):
    """Generate a random, possibly invalid regex from groups, flags and quantifiers."""
    atoms = [*"abc" * 4, *" é1-#.^$]}🙂", *r"\b \w \d \s \z \. \é \n \1".split(), r"\ "]
    atoms += ["[ab]", "[^a]", "[é-ü]", "[[:alpha:]]", "[a b#]"]
    group_openers = (
        "( ( (?: (?: (?= (?! (?<= (?<! (?> (?| (?i: (?x: (?s: (?m: (?^:".split()
    )
    quantifiers = "* + ? *? +? ?? ++ ?+ {2} {1,2} {2,} {0} {2,1} {1}?".split()
    pattern = ""
    for _ in range(rng.randint(1, 2 + depth)):
        atom = rng.choice(atoms)
        if depth and rng.random() < 0.3:
            branches = (
                random_pattern(rng, depth - 1) for _ in range(rng.randint(1, 2))
            )
            atom = f"{rng.choice(group_openers)}{'|'.join(branches)})"
        if rng.random() < 0.05:
            pattern += f"(?{rng.choice('i m s n x xx -x ^'.split())})"
        pattern += atom + (rng.choice(quantifiers) if rng.random() < 0.25 else "")
    return pattern


def test_random_valid_patterns_compile_and_match_perl(spark):
    rng = random.Random(2)
    lengths = rng.choices([1, 2, 3, 5, 8, 30], k=100)
    norms = sorted(
        {"".join(rng.choices("aabbcc  é1-#.\n🙂", k=length)) for length in lengths}
    )
    expected = match_with_perl(
        sorted({random_pattern(rng, depth=2) for _ in range(1000)}), norms
    )
    patterns = [pattern for pattern, matches in expected.items() if matches is not None]
    # Perl 5.36 is unreliable for atomic constructs in a look-behind: it misses (?<=(?>a))b in "ab".
    patterns = [p for p in patterns if not re.search(r"\(\?<[=!].*([?+]\+|\(\?>)", p)]
    screen = make_screen(spark, patterns)
    assert len(patterns) > 700 and screen.invalid_terms().collect() == []
    assert_same_as_perl(spark, screen, patterns, norms)


def test_perl_translation_is_skipped_only_when_it_is_a_noop(spark):
    rng = random.Random(6)
    atoms = [*"abey1é_ ()[]{}|?*+^$-:&,", ".*", "\\", "[ae]", "[ab]", "(a", "(ab|c)"]
    words = {"".join(rng.choices(atoms, k=rng.randint(1, 6))) for _ in range(1500)}
    words |= {word + ".*" for word in words}
    portable_words = [word for word in words if not needs_perl_translation([word])]
    assert len(words) / 4 < len(portable_words) < len(words) * 3 / 4
    rules_df = expand_pattern_rules(terms_of(spark, portable_words))
    assert to_multiset(compile_rules(rules_df, respell=False)) == to_multiset(
        compile_rules(rules_df)
    )


def test_selects_cheapest_safe_engine_per_rule(spark):
    expected = {
        **dict.fromkeys(
            [r"a(.|\s)*b", "(ab|c){2}d", r"(.)\1+", r"\(ab\)*", "[()*]x"], JAVA
        ),
        **dict.fromkeys(["(ab|c)*d", "(ab|c){500}", "(a+b)+$", r"(ab)+?($|\s)"], RE2),
        **dict.fromkeys(
            [r"(ab|c)*\1", "(a(?!b))+", "(ab)*$\n", "a.{0,5000}b", "(a)(?1)"], PYTHON
        ),
        **dict.fromkeys(["a.*b", "a++b{2}", r"a\+b[*]c{2,}+", "a.*(?!b).*c"], JAVA),
        **dict.fromkeys(["a.*b.*c", r"\w+\d{2,}!"], RE2),
    }
    rules_df = compile_rules(make_raw_rules_df(spark, expected))
    assert dict(rules_df.select("body", "engine").collect()) == expected


def test_repeated_groups_match_100_000_characters_in_the_jvm(spark, size):
    terms = [
        ".*bad(ab|c)*word",
        r".*\bzorp(?:s|er|[0-9]{1,3})+\b",
        ".*[xy](q|qq)+[xy]",
        "bolt",
    ]
    screen = Screen(terms_of(spark, terms))
    assert screen.is_inline == (size == "small")
    hits = [
        "bad" + "abc" * 34_000 + "word",
        "zorp" + "s123" * 25_000,
        "x" + "q" * 100_000 + "y",
    ]
    misses = [
        "bad" + "abc" * 34_000 + "a word",
        "zorp" + "1" * 100_000 + "x",
        "x" + "q" * 100_000,
    ]
    expected = dict(zip(hits, terms)) | {
        "badcword": terms[0],
        misses[0] + " bolt": r"\bbolt\b",
    }
    matches_df = detectors.match_patterns(
        column(spark, "norm", [*expected, *misses]), screen
    )
    assert dict(matches_df.select("norm", "pattern").collect()) == expected
    assert "Python" not in get_physical_plan(matches_df)
    words_df = column(spark, "text", [f"a {hits[0]} z"]).selectExpr(
        "split(text, ' ') AS pieces"
    )
    assert screen.pieces(words_df).first().hits == [(hits[0], PATTERN)]


def test_multiple_wildcards_match_in_linear_time(spark, size):
    # A backtracking engine would try about 10**17 paths on the value with no trailing "k".
    long_text = "k" + "zrp" * 34_000
    values_df = column(
        spark, "norm", [long_text, long_text + "k", "z r p k", long_text + "\nk!"]
    )
    matches_df = detectors.match_patterns(
        values_df, Screen(terms_of(spark, [".*z.*r.*p.*k"]))
    )
    assert dict(matches_df.select("norm", "found_in").collect()) == {
        long_text + "k": "norm",
        "z r p k": "norm",
        long_text + "\nk!": "squeezed",
    }


def test_backtracking_only_patterns_do_not_overflow_the_stack(spark, size, caplog):
    terms = [r".*(ab|c)+-\1!", ".*bad(?:(?!x)\\w\\w|-)*word"]
    screen = Screen(terms_of(spark, terms))
    assert f"regex package on the executors: {terms}" in caplog.text
    hits = ["abc" * 34_000 + "-c!", "bad" + "ab-" * 34_000 + "word"]
    misses = ["cab-c!", "bad" + "ab-" * 34_000 + "xxword"]
    screened_df = screen.records(
        column(spark, "name", hits + misses), ["name"], with_pattern=True
    )
    expected = dict(zip(hits, terms, strict=True)) | dict.fromkeys(misses)
    assert dict(screened_df.select("name", "pattern").collect()) == expected


def test_context_words_are_counted_on_long_values_with_or_without_re2(
    spark, monkeypatch
):
    values_df = column(spark, "norm", ["holy " + "b" * 100_000, "sis b", "father c"])
    for engine in (RE2, PYTHON):
        screen = Screen(terms_of(spark, [".*(b|a)+e"]))
        assert engine in screen.engines.in_use
        counts_df = attribution.context_word_hits(values_df, screen).where(
            "n_names > 0"
        )
        assert dict(counts_df.collect()) == {"holy": 1, "sis": 1, "father": 1}
        monkeypatch.setattr(engines, "_re2_class", lambda spark: None)
