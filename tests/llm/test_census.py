"""Test single-level and multi-level anchor aggregation against brute-force counts."""

from collections import Counter

import numpy as np
import pytest

from namesieve.llm.dedup import census
from namesieve.llm.dedup.census import (
    AnchorCounts,
    plan_aggregation_levels,
    find_shared_anchors,
)
from namesieve.llm.workers import prepare_workers

N_BLOCKS, HOT_VARIETY = 23, 12


def random_tally(block):
    """Generate anchor counts with many low-32-bit collisions and an anchor shared by all blocks."""
    rng = np.random.default_rng(block)
    hashes = rng.integers(N_BLOCKS, size=200) << 32 | rng.integers(256, size=200) << 24
    anchors = np.unique([*hashes, 5 << 32 | 7])
    is_repeated = rng.random(len(anchors)) < 0.1
    return AnchorCounts(
        block, anchors, is_repeated, is_repeated * rng.integers(15, size=len(anchors))
    )


@pytest.mark.parametrize(("fan_in", "n_levels"), [(23, 1), (5, 2), (3, 3)])
def test_shared_anchors_are_independent_of_fan_in(spark, monkeypatch, fan_in, n_levels):
    block_counts = [random_tally(block) for block in range(N_BLOCKS)]
    occurrences, context_counts = Counter(), Counter()
    for _, *columns in block_counts:
        for anchor, is_repeated, variety in zip(*columns, strict=True):
            occurrences[anchor] += 1 + is_repeated
            context_counts[anchor] += 1 + variety
    pairs = [
        (counts.sender, anchor) for counts in block_counts for anchor in counts.anchors
    ]

    captured_dfs = []
    original_per_group = census.per_group

    def spy(*args):
        captured_dfs.append(original_per_group(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(census, "per_group", spy)
    prepare_workers(spark)
    blocks = spark.range(N_BLOCKS).groupBy("id")
    result_rows = find_shared_anchors(
        blocks,
        lambda rows: block_counts[rows["id"][0].as_py()],
        N_BLOCKS,
        HOT_VARIETY,
        fan_in,
    ).collect()

    shared = sorted(
        (row.block, anchor) for row in result_rows for anchor in row.anchors
    )
    hot = sorted(
        (row.block, anchor) for row in result_rows for anchor in row.hot_anchors
    )
    assert shared == [
        (block, anchor) for block, anchor in pairs if occurrences[anchor] > 1
    ]
    assert hot == [
        (block, anchor)
        for block, anchor in pairs
        if context_counts[anchor] > HOT_VARIETY
    ]
    assert N_BLOCKS < len(hot) < len(shared) < len(pairs)

    rows_by_level = [df.collect() for df in captured_dfs if "meeting" in df.columns]
    assert len(rows_by_level) == n_levels
    for rows in rows_by_level:
        assert max(Counter(row.meeting for row in rows).values()) <= fan_in
        assert max(Counter(row.sender for row in rows).values()) <= fan_in


@pytest.mark.parametrize(
    ("n_blocks", "spans"),
    [(1, [1]), (4096, [1]), (4097, [4096, 1]), (16_000_000, [4096, 1])],
)
def test_adds_aggregation_level_only_when_fan_in_is_exceeded(n_blocks, spans):
    assert [
        level.span
        for level in plan_aggregation_levels(n_blocks, HOT_VARIETY, fan_in=4096)
    ] == spans
