"""Tests that physical plans scale well: column pruning, no shuffles and no Python UDFs."""

import re
from types import SimpleNamespace

import pytest

from namesieve.plans import extracts, reports, screens
from namesieve.session import (
    BROADCAST_BYTES,
    CHECKPOINT_DIR,
    new_scratch_path,
    get_shared_dir,
)
from namesieve.sources.tables import read_repartitioned
from tests.support import to_multiset, configured, get_physical_plan


@pytest.mark.parametrize("query", [screens.screen_records, extracts.screen_details])
def test_screening_is_a_single_map_stage(spark, small_data, query):
    plan = get_physical_plan(query(spark, small_data))
    assert not re.search("Exchange|Join|Python", plan)
    assert plan.count("FileScan") == 1


def test_scan_prunes_unused_columns(spark, small_data):
    plan = get_physical_plan(screens.screen_records(spark, small_data))
    scanned_columns = re.search(r"FileScan parquet \[(.*?)\]", plan).group(1)
    assert re.findall(r"(\w+)#", scanned_columns) == [
        "entry_id",
        "record_key",
        "first_name",
        "last_name",
    ]


def test_filtering_on_the_flag_does_not_screen_twice(spark, small_data):
    screened_df = screens.screen_records(spark, small_data)
    plans = [
        get_physical_plan(df) for df in (screened_df, screened_df.where("flag = 1"))
    ]
    assert plans[0].count("RLIKE") == plans[1].count("RLIKE") > 0


@pytest.mark.parametrize(
    "query",
    [screens.screen_as_of, screens.screen_full_leet, screens.screen_with_overrides],
)
def test_word_list_is_not_broadcast_above_threshold(spark, small_data, query):
    expected = to_multiset(query(spark, small_data))
    with configured(spark, {BROADCAST_BYTES: "0"}):
        screened_df = query(spark, small_data)
        assert not re.search(
            "Broadcast|_variants#|_regex#|_runs#", get_physical_plan(screened_df)
        )
        assert to_multiset(screened_df) == expected


def test_top_n_uses_partial_window_group_limit(spark, small_data):
    plan = get_physical_plan(reports.top_flagged_names(spark, small_data))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_repartitions_only_tables_with_few_files(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    for n_files in (1, n_cores):
        documents_df = spark.range(100 * n_cores, numPartitions=n_files).selectExpr(
            "id AS doc_id"
        )
        documents_df.write.mode("append").parquet(f"{tmp_path}/documents.parquet")
        plan = get_physical_plan(read_repartitioned(spark, str(tmp_path), "documents"))
        assert ("Exchange" in plan) == (n_files < n_cores // 2)


def test_large_table_with_few_files_is_not_repartitioned(
    spark, small_data, monkeypatch
):
    monkeypatch.setattr("namesieve.sources.tables._SMALL_TABLE_BYTES", 1000)
    assert "Exchange" not in get_physical_plan(
        read_repartitioned(spark, small_data, "documents")
    )


def test_scratch_paths_are_unique_and_under_configured_dir(spark):
    base_dir = spark.conf.get(CHECKPOINT_DIR, None) or get_shared_dir(spark)
    assert new_scratch_path(spark, "job").startswith(f"{base_dir.rstrip('/')}/job-")
    assert new_scratch_path(spark, "job") != new_scratch_path(spark, "job")


def make_fake_cluster_session(checkpoint_dir):
    """Return a stub YARN session with a read-only checkpoint directory setting."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: checkpoint_dir)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_cluster_without_shared_dir_raises():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_dir(make_fake_cluster_session(None))


def test_uses_existing_checkpoint_dir():
    assert (
        get_shared_dir(make_fake_cluster_session("hdfs:///scratch/mine"))
        == "hdfs:///scratch/mine"
    )
