"""Test the Feistel permutation, row numbering and shard assignment."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from namesieve.llm.layout.feistel import FeistelPermutation
from namesieve.llm.layout.sharding import (
    assign_shards,
    locate_rows,
    number_rows,
    write_shards,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
)
from tests.support import to_multiset, configured, get_physical_plan


@pytest.mark.parametrize("size", [1, 2, 3, 7, 17, 64, 1057])
def test_permutation_is_bijective_and_inverse_round_trips(spark, size):
    permutation = FeistelPermutation(size, seed=3)
    permuted_df = spark.range(size).selectExpr(
        "id", f"{permutation.forward('id')} AS moved"
    )
    rows = permuted_df.selectExpr(
        "*", f"{permutation.inverse('moved')} AS back"
    ).collect()
    assert sorted(row.moved for row in rows) == list(range(size))
    assert all(row.back == row.id for row in rows)
    assert all(
        row.moved == brute_force.feistel_permute(row.id, size, seed=3) for row in rows
    )


def test_large_permutation_is_uncorrelated_with_input_and_across_seeds(spark):
    first_expr, second_expr = (
        FeistelPermutation(10**12 + 1, seed).forward("id") for seed in (1, -2)
    )
    permuted_df = spark.range(4000).selectExpr(
        "id", f"{first_expr} AS one", f"{second_expr} AS other"
    )
    row = permuted_df.selectExpr(
        "corr(id, one)", "corr(one, other)", "avg(one) / 1e12"
    ).first()
    assert list(row) == pytest.approx([0, 0, 0.5], abs=0.05)


def test_edge_case_rows_get_contiguous_slots_in_balanced_shards(odd_documents):
    conflicting_columns = (
        "tie",
        "origin",
        "place",
        "block",
        "before",
        "position",
        "count",
        "_first",
    )
    df = add_conflicting_columns(
        odd_documents, *conflicting_columns, "shard", "row_number"
    )
    sharded_df = assign_shards(number_rows(df, ["doc_id"]), n_shards=4)
    rows = sharded_df.collect()
    assert to_multiset(sharded_df.select("doc_id", "text")) == Counter(
        EDGE_CASE_DOCUMENTS
    )
    assert sorted(row.slot * 4 + row.shard for row in rows) == list(range(len(rows)))
    ordered_ids = [row.doc_id for row in sorted(rows, key=lambda row: row.row_number)]
    assert ordered_ids == [None] * 3 + sorted(
        i for i, _ in EDGE_CASE_DOCUMENTS if i is not None
    )
    assert_conflicting_columns_preserved(sharded_df, *conflicting_columns)
    assert "Python" not in get_physical_plan(sharded_df)


def test_shard_assignment_is_independent_of_input_and_range_partitioning(
    spark, odd_documents
):
    expected = to_multiset(assign_shards(number_rows(odd_documents, ["doc_id"]), 4))
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        repartitioned_df = odd_documents.orderBy(F.desc("text")).repartition(7)
        assert (
            to_multiset(assign_shards(number_rows(repartitioned_df, ["doc_id"]), 4))
            == expected
        )


def test_skewed_key_is_split_across_partitions(spark):
    skewed_df = spark.range(24_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 7, id) AS doc_id"
    )
    numbered = number_rows(skewed_df, ["doc_id"])
    assert numbered.rows.select("row_number").distinct().count() == 24_000
    rows_per_file = [
        pq.read_metadata(f.removeprefix("file:")).num_rows
        for f in numbered.rows.inputFiles()
    ]
    assert max(rows_per_file) < 5_000


def test_locate_rows_recovers_row_number_from_shard_and_slot(spark):
    numbered = number_rows(spark.range(103), ["id"])
    sharded_df = assign_shards(numbered, n_shards=5, seed=9).drop("row_number")
    assert (
        locate_rows(sharded_df, 103, 5, seed=9).where("row_number <=> id").count()
        == 103
    )
    out_of_range_df = spark.sql("SELECT 3 AS shard, 20 AS slot")
    assert locate_rows(out_of_range_df, 103, 5, seed=9).first().row_number is None


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(number_rows(spark.range(50), ["id"]), 2), str(tmp_path / "out")
    )
    for shard in (0, 1):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        assert [s for f in files for s in pq.read_table(f)["slot"].to_pylist()] == list(
            range(25)
        )


def test_empty_input_produces_no_shard_assignments(odd_documents):
    assert (
        assign_shards(number_rows(odd_documents.limit(0), ["doc_id"]), 4).collect()
        == []
    )
