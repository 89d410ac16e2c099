"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import functions as F

_SYLLABLES = "ka lo mi ne su ta ré vö xi po da ung sch ble".split()


def words(n_words, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(n_words, seed):
    """Generate lines of random sentences, deterministically for a given seed."""
    rng = random.Random(f"marks {seed}")
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 3, 3, 1], k=n_words)
    return (
        "".join(map(str.__add__, words(n_words, seed), separators)).strip().capitalize()
    )


def make_near_duplicate(text, n_edits, seed):
    """Return the text with ``n_edits`` words replaced at random."""
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"w{rng.getrandbits(40)}"
    return " ".join(tokens)


# Covers nulls, blanks, non-Latin scripts, very long texts, and duplicate texts, rows and ids.
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "one   two\x00 ▁三 🙂 İ ΟΔΟΣ é <|endoftext|> <s> it's"),
    (6, generate_text(40_000, "long")),
    (7, "x" * 20_000),
    (8, "la " * 3_000),
    (9, "la " * 3_000),
    (-10, generate_text(120, "copied")),
    (11, generate_text(120, "copied")),
    (12, generate_text(90, "repeated")),
    (12, generate_text(90, "repeated")),
    (13, generate_text(70, "tied")),
    (13, generate_text(70, "also tied")),
    (None, generate_text(120, "copied")),
    (None, generate_text(80, "nameless")),
    (None, None),
    (2**62, make_near_duplicate(generate_text(120, "copied"), 1, "near")),
]


def make_documents_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def add_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's own, each holding its name as a literal."""
    return df.withColumns({name: F.lit(name) for name in (*names, "a.b `c`")})


def assert_conflicting_columns_preserved(df, *names):
    assert all(
        row[name] == name for row in df.collect() for name in (*names, "a.b `c`")
    )
