"""Test quality rule results against hand-computed values and a pure Python reference."""

import random
import re
from collections import Counter

import pytest

from namesieve.llm.quality import rules
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = [tuple(words[pos : pos + 3]) for pos in range(len(words) - 2)]
    counts = Counter(trigrams)
    covered = {
        pos + i
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def distinct_words(n_words):
    return " ".join(f"{chr(97 + n // 26)}{chr(97 + n % 26)}o" for n in range(n_words))


# Synthetic texts on both sides of each threshold, paired with the rules they fail.
CASES = [
    (None, ["too_few_words"]),
    (distinct_words(49), ["too_few_words"]),
    (distinct_words(50), []),
    (distinct_words(40) + " ha" * 10, []),
    (distinct_words(25) + " ha" * 25, ["many_repeated_words"]),
    (distinct_words(25) + " ha" * 26, ["mostly_repeated_words", "many_repeated_words"]),
    (distinct_words(50) + "#*$%&", []),
    (distinct_words(50) + "#*$|<>", ["symbol_noise"]),
    (distinct_words(50).upper(), ["shouting"]),
    (distinct_words(50).upper() + "######", ["symbol_noise", "shouting"]),
    (distinct_words(50) + "7" * 150, []),
    (distinct_words(50) + "7" * 151, ["mostly_digits"]),
    (distinct_words(50) + "m" * 601, ["odd_word_length"]),
    (distinct_words(50) + "\nagain" * 3, ["many_duplicate_lines"]),
    (
        distinct_words(50) + "\nagain" * 4,
        ["mostly_duplicate_lines", "many_duplicate_lines"],
    ),
]


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    df = make_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(CASES)]
    )
    return rules.write_rule_results(
        df, str(tmp_path_factory.mktemp("rules") / "ledger")
    )


def test_counts_match_python_reference(spark):
    rng, fragments = random.Random(5), [*"aab #\n\n\r\t\x0b 🙂", "a b ", " "]
    random_rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(60))))
        for n in range(100, 500)
    ]
    rows = EDGE_CASE_DOCUMENTS + random_rows
    counts_df = rules.with_rule_results(make_documents_df(spark, rows)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert to_multiset(counts_df) == Counter(
        (doc_id, *reference_counts(text or "")) for doc_id, text in rows
    )


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    # Among 400,000 distinct trigrams, about 20 pairs collide on a 32-bit hash.
    text_df = spark.sql("SELECT array_join(sequence(1, 400000), ' ') AS text")
    assert rules.with_rule_results(text_df).select(
        "n_words", "n_repeat_words"
    ).first() == (400_000, 0)


def test_each_rule_sets_its_bit_just_past_its_threshold(ledger):
    assert "text" not in ledger.columns
    failed_rules = [
        rules.rule_names(row.failed_rules) for row in ledger.orderBy("doc_id").collect()
    ]
    assert failed_rules == [expected for _, expected in CASES]


def test_compares_policies_on_stored_rule_results(ledger):
    comparison_df = rules.compare_policies(
        ledger, [rules.BASE_POLICY, rules.STANDARD_POLICY, rules.STRICT_POLICY]
    )
    assert to_multiset(
        comparison_df.select("version", "kept_documents", "fired_rules")
    ) == to_multiset([("v1", 12, 3), ("v2", 6, 127), ("v3", 4, 511)])
    assert rules.apply_policy(ledger, rules.STRICT_POLICY).where("kept").count() == 4


def test_ablation_matches_applying_policy_without_the_rule(ledger):
    ablation = {row.rule: row for row in rules.ablate_rules(ledger).collect()}
    for rule in rules.STANDARD_POLICY.rules:
        ablated_policy = rules.Policy(
            "trial", tuple(set(rules.STANDARD_POLICY.rules) - {rule})
        )
        n_kept = rules.apply_policy(ledger, ablated_policy).where("kept").count()
        assert ablation[rule].regained_documents == n_kept - 6
    assert ablation["shouting"][1:] == (2, 1, 50, 0)
    strict_row = (
        rules.ablate_rules(ledger, rules.STRICT_POLICY)
        .where("rule = 'mostly_repeated_words'")
        .first()
    )
    assert rules.rule_names(strict_row.always_with) == ["many_repeated_words"]


def test_filter_computes_metrics_once_and_preserves_other_columns(spark, tmp_path):
    conflicting_columns = (
        "kept",
        "n_words",
        "failed_rules",
        "row",
        "filled",
        "measured",
        "_words",
    )
    add_conflicting_columns(
        make_documents_df(spark, [(1, generate_text(80, 1)), (2, "")]),
        *conflicting_columns,
    ).write.parquet(str(tmp_path / "in"))
    df = spark.read.parquet(str(tmp_path / "in"))
    filtered_df = rules.filter_by_policy(df)
    assert filtered_df.columns == df.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [1]
    assert_conflicting_columns_preserved(filtered_df, *conflicting_columns)
    assert_conflicting_columns_preserved(
        rules.with_rule_results(df), *conflicting_columns[3:]
    )
    plan = get_physical_plan(filtered_df)
    assert plan.count("regexp_extract_all") == 1 and not re.search(
        "Exchange|Python|Arrow", plan
    )


def test_empty_input_produces_no_rule_results(odd_documents):
    empty_df = rules.with_rule_results(odd_documents.limit(0))
    assert empty_df.collect() == rules.ablate_rules(empty_df).collect() == []
