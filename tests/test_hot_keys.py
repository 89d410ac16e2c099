"""Test that skew-aware operators match single-task results and spread hot keys across partitions."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from namesieve.operators import ordered, timelines
from namesieve.operators.components import find_component_roots
from namesieve.operators.joins import Lookup, salted_join
from namesieve.operators.ordered import runs, with_next_value
from namesieve.operators.tagged_runs import parse_details_with_keys
from namesieve.session import BROADCAST_BYTES
from namesieve.settings import LEET, PATTERN
from namesieve.sources.tables import SCHEMAS
from tests.support import (
    to_multiset,
    configured,
    entry,
    make_feed_df,
    get_physical_plan,
    table,
)


def make_skewed_rows():
    """Return (key, time, id, value) rows with two hot keys: one changes value often, one rarely."""
    rng = random.Random(1)
    rows = []
    for row_id in range(1500):
        key = rng.choice(["hot", "steady", f"k{rng.randrange(150)}"])
        time = rng.randrange(12)
        rows.append(
            (
                key,
                time,
                row_id,
                str(time // 10) if key == "steady" else rng.choice("aab"),
            )
        )
    return rows


def group_by_key(rows):
    return [list(group) for _, group in groupby(sorted(rows), key=lambda row: row[0])]


def test_next_value_is_found_across_partitions(spark):
    rows = make_skewed_rows()
    df = table(spark, "key string, time int, id int, value string", rows)
    result_df = with_next_value(
        df, "key", ["time", "id"], "id", wanted="value = 'b' OR id = 0"
    )
    assert to_multiset(result_df) == to_multiset(
        (*row, next_row and next_row[2])
        for group in group_by_key(rows)
        for row, next_row in zip(group, [*group[1:], None], strict=True)
        if row[3] == "b" or row[2] == 0
    )


@pytest.mark.parametrize("n_copies", [0, 3, 800], ids=["distinct", "copies", "flood"])
def test_runs_are_merged_across_partitions(spark, n_copies):
    rows, expected = make_skewed_rows(), []
    for group in group_by_key(rows):
        key_runs = [list(run) for _, run in groupby(group, key=lambda row: row[3])]
        starts = [run[0][1] for run in key_runs] + [None]
        expected += [
            (run[0][0], i + 1, run[0][3], len(run), starts[i], starts[i + 1])
            for i, run in enumerate(key_runs)
        ]
    df = table(
        spark, "key string, time int, id int, value string", rows + rows[:1] * n_copies
    )
    runs_df = runs(df, "key", ["time", "id"], "value")
    columns = ("key", "run_no", "value", "n_rows", "start", "next_start")
    assert to_multiset(runs_df.select(*columns)) == to_multiset(expected)


def test_large_lookup_is_salted_instead_of_broadcast(spark):
    facts_df = spark.range(24_000, numPartitions=24).selectExpr(
        "if(id % 2 = 0, 7, id) AS key"
    )
    squares_df = spark.range(100).selectExpr("id", "id * id AS square")
    settings = {
        BROADCAST_BYTES: "100",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings):
        joined_df = Lookup(squares_df, ["id"]).attach(facts_df, ["key"], "found")
        assert "Broadcast" not in get_physical_plan(joined_df)
        rows = joined_df.select("key", "found.square", F.spark_partition_id()).collect()
    assert len(rows) == 24_000
    assert all(square == (key * key if key < 100 else None) for key, square, _ in rows)
    assert len({partition_id for key, _, partition_id in rows if key == 7}) >= 4


def test_salted_join_spreads_hot_key_across_partitions(spark):
    probes_df = spark.range(8_000).selectExpr("id", "if(id < 10, 'rare', '') AS anchor")
    rules_df = table(spark, "anchor string, rule int", [("", 1), ("", 2), ("rare", 3)])
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined_df = salted_join(
            probes_df, rules_df, ["anchor"], is_hot="anchor = ''", spread_by="id"
        )
        rows = joined_df.select("rule", F.spark_partition_id()).collect()
    assert Counter(rule for rule, _ in rows) == {1: 7990, 2: 7990, 3: 10}
    assert len({partition_id for rule, partition_id in rows if rule == 1}) >= 4


def test_range_partition_shuffles_once_into_balanced_partitions(spark):
    df = spark.range(40_000).selectExpr(
        "if(id % 2 = 0, 'hot', string(id)) AS key", "id"
    )
    partitioned_df = ordered._range_partition(df, "key", ["id"], has_copies=False)
    assert get_physical_plan(partitioned_df).count("Exchange") == 1
    sizes = [
        row["count"]
        for row in partitioned_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(sizes) < 1.5 * 40_000 / len(sizes) and len(sizes) >= 8


@pytest.mark.parametrize(
    ("row", "n_shuffles"),
    [("id DIV 2", 1), ("if(id % 2 = 0, 7, id)", 2)],
    ids=["pairs", "flood"],
)
def test_deduplicates_within_partitions_unless_duplicates_cause_skew(
    spark, row, n_shuffles
):
    df = spark.range(40_000).selectExpr("'hot' AS key", f"{row} AS id")
    partitioned_df = ordered._range_partition(df, "key", ["id"], has_copies=True)
    assert get_physical_plan(partitioned_df).count("Exchange") == n_shuffles
    sizes = [row["count"] for row in partitioned_df.groupBy("_block").count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) < 1.5 * 20_000 / len(sizes)


def test_connected_components_of_long_random_chain_and_star(spark, size):
    chain = random.Random(2).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((199, leaf) for leaf in range(100, 150))]
    edges_df = table(
        spark, "node int, root int", [(max(edge), min(edge)) for edge in edges]
    )
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 150), 199], 100
    )
    roots_df = find_component_roots(edges_df)
    assert to_multiset(roots_df) == to_multiset(expected.items())
    # A size estimate that grows with each iteration would stall query planning for long chains.
    assert (
        roots_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 20
    )


def test_retry_must_be_next_entry_within_time_and_edit_distance_limits(spark, screen):
    def make_attempts(case_id, *retries):
        key = f"key{case_id}"
        first = entry(case_id * 10, key, "Widget")
        return [
            first,
            first,
            *(
                entry(case_id * 10 + n, key, **fields)
                for n, fields in enumerate(retries, 1)
            ),
        ]

    entries = [
        *make_attempts(1, {"first": "Wídgét", "at": 30}),
        *make_attempts(2, {"first": "widgit", "at": 31}),
        *make_attempts(3, {"first": "wodgots", "at": 1}),
        *make_attempts(4, {"first": "alex", "at": 1}, {"first": "widgit", "at": 2}),
        *make_attempts(5, {"last": "widgit", "at": 1}),
        *make_attempts(6, {"first": "alex", "at": None}, {"first": "widg🙂t", "at": 0}),
    ]
    assert to_multiset(
        timelines.find_evasion_retries(make_feed_df(spark, entries), screen)
    ) == to_multiset(
        [
            ("key1", 10, "first_name", "widget", 11, "wídgét", 2),
            ("key6", 60, "first_name", "widget", 62, "widg🙂t", 1),
        ]
    )


def test_details_use_key_from_next_line_in_same_file(spark):
    # Synthetic data, including deliberately malformed lines.
    lines = [
        (1, "a", "detail,x,y contains profanity ( REGEXP ):x{1,2},1"),
        (2, "b", "output,other file,1"),
        (900, "a", "output,007,1"),
        (901, "a", "detail,cut sho"),
        (902, "a", "output,,1"),
        (
            903,
            "a",
            "detail, contains profanity ( LEET SPEAK ) contains profanity ( REGEXP ),1",
        ),
        (904, "a", "output,8,0"),
        (905, "a", "detail,last contains profanity ( OTHER ),1"),
        (906, "b", "output,other file,1"),
    ]
    assert to_multiset(
        parse_details_with_keys(table(spark, SCHEMAS["tagged_lines"], lines))
    ) == to_multiset(
        [
            (1, "007", "x,y", PATTERN, "x{1,2}"),
            (901, "", None, None, None),
            (903, None, "", LEET, None),
            (905, None, None, None, None),
        ]
    )
