"""Tests for stored tables that are updated by incremental batch merges."""

from namesieve import terms_of
from namesieve.jobs.clean_names import CleanNameStore
from namesieve.jobs.dictionary_store import DictionaryStore
from namesieve.jobs.verdict_store import VerdictStore
from namesieve.operators.variants import dictionary
from namesieve.settings import PATTERN
from namesieve.sources.keyed_table import KeyedTable
from namesieve.sources.tables import SCHEMAS
from tests.support import to_multiset, entry, make_feed_df, timestamp_at_minute, table

SCHEMA = "key string, version int, value string"


def make_changes_df(spark, *rows):
    return table(spark, f"{SCHEMA}, deleted boolean", rows)


def test_tombstone_survives_compaction_and_late_updates(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], ["version"], compact_after=1
    )
    assert keyed_table.read().isEmpty()
    keyed_table.merge(
        make_changes_df(spark, ("a", 1, "first", False), (None, 1, "first", False))
    )
    keyed_table.merge(
        make_changes_df(spark, ("a", 5, None, True), (None, 1, "second", False))
    )
    assert list(tmp_path.glob("*-snapshot"))
    keyed_table.merge(make_changes_df(spark, ("a", 3, "late", False)))
    assert keyed_table.read().collect() == [(None, 1, "second")]


def test_uncommitted_merge_is_ignored(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    keyed_table.merge(make_changes_df(spark, ("a", 1, "whole", False)))
    keyed_table.merge(make_changes_df(spark, ("a", 2, "half written", False)))
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert keyed_table.read().collect() == [("a", 1, "whole")]
    keyed_table.merge(make_changes_df(spark, ("b", 3, "next", False)))
    assert to_multiset(keyed_table.read()) == to_multiset(
        [("a", 1, "whole"), ("b", 3, "next")]
    )


def test_verdict_merge_is_order_independent_and_idempotent(spark, screen, tmp_path):
    store = VerdictStore(spark, str(tmp_path))
    initial_rows = [
        ("untouched", 1, PATTERN),
        ("changed", 1, PATTERN),
        ("gone", 0, None),
    ]
    store.start_from(
        table(spark, "record_key string, flag int, reason string", initial_rows)
    )
    newer_batch = [
        entry(1, "changed", "alex", at=50, kind="C"),
        entry(2, "gone", at=None, received=50, kind="D"),
        entry(3, "new", "alex", at=50),
        entry(4, "", "bolt"),
        entry(5, "untouched", "alex", kind=None),
    ]
    late_batch = [
        entry(6, "changed", "bolt"),
        entry(7, "gone"),
        entry(8, "new", "rod", at=50),
    ]
    for batch_id, batch in [(0, newer_batch), (1, late_batch), (0, newer_batch)]:
        store.quarantine(make_feed_df(spark, batch), batch_id)
        store.merge(make_feed_df(spark, batch), screen)

    assert to_multiset(
        store.read().select("record_key", "flag", "entry_id")
    ) == to_multiset([("untouched", 1, None), ("changed", 0, 1), ("new", 1, 8)])
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/quarantine").select("entry_id")
    ) == to_multiset([(4,), (5,)])


def test_incremental_dictionary_merge_matches_full_rebuild(spark, tmp_path):
    store = DictionaryStore(spark, str(tmp_path))
    store.start_from(terms_of(spark, ["bolt", "belt", "widget"]))
    first_batch = [
        (1, timestamp_at_minute(9), "remove", "Bolt"),
        (2, timestamp_at_minute(9), "add", "widget"),
    ]
    second_batch = [
        (3, timestamp_at_minute(1), "add", "bolt"),
        (4, timestamp_at_minute(9), "add", "bilt"),
        (5, timestamp_at_minute(9), "remove", "absent"),
    ]
    for batch in (first_batch, second_batch, second_batch, first_batch):
        store.merge(table(spark, SCHEMAS["word_list_edits"], batch))

    expected_terms_df = terms_of(spark, ["belt", "bilt", "widget"])
    assert to_multiset(store.terms()) == to_multiset(expected_terms_df)
    assert to_multiset(store.read()) == to_multiset(
        dictionary(expected_terms_df).drop("first_term")
    )


def test_publish_overwrites_names_from_previous_run(spark, screen, tmp_path):
    reader = CleanNameStore(spark, str(tmp_path))
    for entry_id, key in enumerate(["old", "new"]):
        CleanNameStore(spark, str(tmp_path)).publish(
            make_feed_df(spark, [entry(entry_id, key, "ann")]), screen
        )
        assert reader.read().collect() == [(key, entry_id, "ann", None, "current")]
