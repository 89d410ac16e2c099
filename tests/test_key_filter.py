"""Test that joins above the broadcast threshold lose no rows and shuffle few unmatched rows."""

import pytest

from namesieve.operators.joins import Lookup, selective_join
from namesieve.operators.key_filter import KeyFilter, prefilter_by_keys
from namesieve.session import BROADCAST_BYTES, FILTER_BYTES
from tests.support import (
    to_multiset,
    configured,
    get_physical_plan,
    count_shuffled_rows,
    table,
)

KEYS = ["name", "number"]


def make_keys_df(spark, start, stop):
    return spark.range(start, stop).selectExpr(
        "concat('n', id) AS name", "id AS number"
    )


@pytest.mark.parametrize(
    ("limit", "share"), [(1 << 20, 0.003), (35_000, 0.05), (18_000, 0.35)]
)
def test_filter_respects_size_limit_and_has_no_false_negatives(spark, limit, share):
    members_df = make_keys_df(spark, 0, 20_000)
    non_members_df = make_keys_df(spark, 20_000, 120_000)
    with configured(spark, {FILTER_BYTES: str(limit)}):
        key_filter = KeyFilter.of(members_df, KEYS)
    assert key_filter.blocks.count() * 112 <= limit
    assert key_filter.rejected(members_df, KEYS).isEmpty()
    assert key_filter.passed(non_members_df, KEYS).count() < share * 100_000


def test_prefilter_is_skipped_when_keys_exceed_capacity(spark):
    df = make_keys_df(spark, 0, 100)
    with configured(spark, {FILTER_BYTES: "1000"}):
        assert prefilter_by_keys(df, make_keys_df(spark, 50, 5000), KEYS) is df


def test_key_type_mismatch_raises(spark):
    with pytest.raises(TypeError, match="bigint.* can't test .*int"):
        prefilter_by_keys(
            table(spark, "number int", [(1,)]), make_keys_df(spark, 0, 9), ["number"]
        )


@pytest.mark.parametrize("n_listed", [0, 3])
def test_null_and_duplicate_keys_follow_standard_join_semantics(spark, size, n_listed):
    keys = [("a", 1), (None, 2), ("é", 3), ("a", 1), ("a", None), ("", 4), (None, None)]
    df = table(spark, "name string, number bigint", keys)
    lookup_rows = [(*key, f"note {n}") for n, key in enumerate(keys[:n_listed])]
    lookup_df = table(spark, "name string, number bigint, note string", lookup_rows)
    assert to_multiset(selective_join(df, lookup_df, KEYS)) == to_multiset(
        df.join(lookup_df, KEYS)
    )
    enriched_df = Lookup(lookup_df, KEYS).attach_to_few(df, KEYS, "found")
    assert to_multiset(enriched_df.select(*KEYS, "found.note")) == to_multiset(
        df.join(lookup_df, KEYS, "left")
    )


def test_only_candidate_rows_are_shuffled(spark):
    df = make_keys_df(spark, 0, 50_000)
    lookup_df = make_keys_df(spark, 49_000, 50_000)
    with configured(spark, {BROADCAST_BYTES: "0"}):
        enriched_df = Lookup(lookup_df, KEYS).attach_to_few(df, KEYS, "found")
        for joined_df, n_rows in (
            (selective_join(df, lookup_df, KEYS), 1000),
            (enriched_df, 50_000),
        ):
            assert len(joined_df.collect()) == n_rows
            assert 1000 <= max(count_shuffled_rows(joined_df, "name")) < 1200


def test_expensive_key_expression_is_evaluated_once(spark):
    df = make_keys_df(spark, 0, 100).selectExpr("sha2(name, 256) AS digest", "number")
    filtered_df = prefilter_by_keys(df, df.where("number < 3"), ["digest"])
    assert get_physical_plan(filtered_df).count("sha2(") == 1
