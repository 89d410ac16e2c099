"""Test collocation extraction against brute-force counts on synthetic texts."""

import random

import pyarrow as pa
import pytest

from namesieve.llm.phrases import keys
from namesieve.llm.phrases.collocations import (
    PhraseConfig,
    top_phrases_per_language,
    find_collocations,
    score_phrases,
)
from namesieve.llm.phrases.keys import COUNTS, KeyBatchTransforms
from namesieve.llm.phrases.streams import _merge_orders, with_related_counts
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_DOCUMENTS, add_conflicting_columns
from tests.support import to_multiset, configured, get_physical_plan

PASSES = KeyBatchTransforms(4, PhraseConfig.breaks)
# Words that sort before a space, are prefixes of each other, or differ only in non-ASCII characters.
WORDS = ["a", "A", "a\x01", "\x00", "ab", "b", "é", "É", "🙂", "￮", "a\xa0b", "x" * 60]
LANGUAGES = ["en", "en", "en", None, "und", "", "e n", "e+n", "%"]


def make_corpus_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string").coalesce(3)


def random_rows(n_rows):
    rng = random.Random(0)
    separators = [" "] * 30 + ["\t", "  ", *".,;:!?\n\v\f\r"]
    words = [*WORDS, *WORDS[:3] * 4, "new york", "new york city hall", "york city"]
    for _ in range(n_rows):
        text = "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(60))
        )
        yield rng.choice(LANGUAGES), text + rng.choice(words)


@pytest.mark.parametrize(
    ("phrases", "batch_rows"),
    [(PhraseConfig(4, 3), "7"), (PhraseConfig(5, 1, 50), "10000")],
)
def test_matches_brute_force_on_random_texts(spark, phrases, batch_rows):
    rows = list(random_rows(150))
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        actual = to_multiset(find_collocations(make_corpus_df(spark, rows), phrases))
    params = phrases.max_words, phrases.min_count, phrases.absorbed_percent
    assert (
        actual == to_multiset(brute_force.collocations(rows, *params))
        and len(actual) > 200
    )


def test_counts_edge_case_rows_without_truncation_or_deduplication(spark):
    rows = [
        (None if doc_id is None else "xx", text) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    df = add_conflicting_columns(
        make_corpus_df(spark, rows), "key", "tag", "count", "phrase", "score"
    )
    expected = to_multiset(brute_force.collocations(rows, 4, 2))
    assert to_multiset(find_collocations(df, PhraseConfig(min_count=2))) == expected


def test_phrase_is_subsumed_at_exact_threshold(spark):
    rows = [("en", "Red fox den. " * 8 + "red fox. " * 2 + "fox den, " * 3 + "red")]
    assert to_multiset(
        find_collocations(make_corpus_df(spark, rows), PhraseConfig(min_count=8))
    ) == to_multiset(
        [
            ("en", "red fox den", 8, 11, 11, 35, 727_272),
            ("en", "fox den", 11, 13, 11, 35, 916_666),
        ]
    )


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    n, max_long = 2**62 + 1, 2**63 - 1
    row = (
        "en a b c ",
        [max_long, max_long - 1, max_long, n],
        [max_long, max_long, max_long, n],
        n * 4 // 5 - 1,
    )
    schema = "key string, lefts array<long>, rights array<long>, extension long"
    assert score_phrases(spark.createDataFrame([row], schema), 80).collect() == [
        (
            "en",
            "a b c",
            n,
            max_long - 1,
            max_long,
            max_long,
            2_000_000 * n // (2 * max_long - 1),
        )
    ]


def test_top_phrases_are_ranked_by_score_count_and_byte_order(spark):
    phrases = [f"{word} {number}" for word in WORDS for number in range(20)]
    rows = [
        (lang, p, i % 2, i % 3) for lang in ("de", "en") for i, p in enumerate(phrases)
    ]
    df = spark.createDataFrame(
        rows, "lang string, phrase string, count long, score long"
    )
    ranked = sorted(
        rows[: len(phrases)], key=lambda row: (-row[3], -row[2], row[1].encode())
    )
    assert to_multiset(
        top_phrases_per_language(df, 25).select("lang", "rank", "phrase")
    ) == to_multiset(
        (lang, rank, row[1])
        for lang in ("de", "en")
        for rank, row in enumerate(ranked[:25], 1)
    )


def test_skewed_prefix_is_spread_across_partitions_without_hash_operators(spark):
    prefixes_df = spark.createDataFrame([("en ", 9000), ("en the ", 8000)], COUNTS)
    counts_df = prefixes_df.union(
        spark.range(4000).selectExpr("concat('en the ', id, ' ')", "id")
    )
    merged_df = _merge_orders(counts_df, 4002, PASSES).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    rows = merged_df.collect()
    assert max(to_multiset((row.task,) for row in rows).values()) < 1000
    assert all(row.counts[:2] == [9000, 8000] for row in rows if row.key != "en ")
    assert max(row.extension for row in rows if row.key == "en the ") == 3999
    plan = get_physical_plan(with_related_counts(counts_df, PASSES))
    assert (
        "SortMergeJoin" in plan
        and "HashAggregate" not in plan
        and "HashJoin" not in plan
    )


def test_chunking_long_text_preserves_all_windows(monkeypatch):
    monkeypatch.setattr(keys, "_WINDOWS_AT_ONCE", 2)
    batch = pa.record_batch({"tag": ["x ", "y "], "text": ["a b c d e", "f"]})
    windows = pa.concat_batches(PASSES.windows([batch]))["key"].to_pylist()
    assert windows == ["x a b c d ", "x b c d e ", "x c d e ", "x d e ", "x e ", "y f "]


@pytest.mark.parametrize(
    "rows", [[], [("en", None), (None, " . ")]], ids=["no rows", "no words"]
)
def test_input_without_words_returns_no_phrases(spark, rows):
    assert (
        top_phrases_per_language(
            find_collocations(make_corpus_df(spark, rows)), 5
        ).collect()
        == []
    )
