"""Find the anchors in each block that occur more than once in the corpus.

An anchor's upper 32 bits identify its bucket, and there are as many buckets as blocks. With an
all-to-all shuffle, the row count would grow quadratically with the corpus, and a common anchor's
bucket would receive rows from every block. Anchor lists are instead routed through a butterfly
network: each level replaces one digit of the sender id with that digit of the bucket id, and
aggregates the lists in each resulting group. No task reads from or writes to more than ``fan_in``
others. Results propagate back along the same route.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from namesieve.llm.arrays import (
    flatten_lists,
    hash_isin,
    list_array,
    lengths_to_offsets,
    row_sums,
    offsets_to_row_indices,
    run_offsets,
)
from namesieve.llm.workers import per_group

_ANSWERS = "block long, anchors array<long>, hot_anchors array<long>"


class AnchorCounts(NamedTuple):
    """A task's sorted distinct anchors, with ``repeats`` flags and ``variety`` (contexts minus one)."""

    sender: int
    anchors: np.ndarray
    repeats: np.ndarray
    variety: np.ndarray


def find_shared_anchors(
    blocks: GroupedData,
    count_anchors: Callable[[pa.Table], AnchorCounts],
    n_blocks: int,
    hot_variety: int,
    fan_in: int,
) -> DataFrame:
    """Return lists of each ``block``'s repeated ``anchors``, running ``count_anchors`` on all blocks.

    Anchors with more than ``hot_variety`` contexts in total are also listed in ``hot_anchors``.
    """
    return _aggregate_levels(
        blocks, count_anchors, plan_aggregation_levels(n_blocks, hot_variety, fan_in)
    )


def plan_aggregation_levels(
    n_blocks: int, hot_variety: int, fan_in: int
) -> list[Level]:
    """Return the fewest levels that connect every block to every bucket, in execution order."""
    spans = [1]
    while spans[-1] * fan_in < n_blocks:
        spans.append(spans[-1] * fan_in)
    return [Level(span, hot_variety) for span in reversed(spans)]


@dataclass(frozen=True)
class Level:
    """A level where each ``meeting`` group receives ``span`` buckets from every ``span``-th sender."""

    span: int
    hot_variety: int

    @property
    def is_last(self) -> bool:
        """Whether each group is a single bucket, so only an anchor's lower 32 bits are sent."""
        return self.span == 1

    @property
    def schema(self) -> str:
        anchors = f"anchors array<{'int' if self.is_last else 'long'}>"
        return f"meeting long, sender long, {anchors}, repeats array<boolean>, variety array<int>"

    def address(self, counts: AnchorCounts) -> pa.Table:
        """Partition anchor counts into one row per destination group."""
        group_ids = (
            counts.anchors >> 32
        ) // self.span * self.span + counts.sender % self.span
        runs = run_offsets(group_ids)
        anchors = counts.anchors.astype(np.int32) if self.is_last else counts.anchors
        return pa.table(
            {
                "meeting": group_ids[runs[:-1]],
                "sender": np.full(len(runs) - 1, counts.sender),
                "anchors": list_array(anchors, runs),
                "repeats": list_array(counts.repeats, runs),
                "variety": list_array(counts.variety.astype(np.int32), runs),
            }
        )

    def add_up(self, rows: pa.Table) -> AnchorCounts:
        """Aggregate one group's anchor counts for the next level."""
        return self._totals(rows, self._anchors(rows))[0]

    def decide(self, rows: pa.Table) -> pa.Table:
        """Find the shared and hot anchors in one last-level group, where counts are complete."""
        anchors = self._anchors(rows)
        totals, inverse_indices = self._totals(rows, anchors)
        is_hot = totals.variety >= self.hot_variety
        return _group_results_by_sender(
            rows, anchors, totals.repeats[inverse_indices], is_hot[inverse_indices]
        )

    def pass_back(self, rows: pa.Table, results: pa.Table) -> pa.Table:
        """Propagate the next level's results back to one group's senders."""
        anchors = self._anchors(rows)
        anchor_lists = (
            pc.list_flatten(results[name]) for name in ("anchors", "hot_anchors")
        )
        return _group_results_by_sender(
            rows, anchors, *(hash_isin(anchors, values) for values in anchor_lists)
        )

    def _anchors(self, rows: pa.Table) -> np.ndarray:
        received = flatten_lists(rows["anchors"])[0]
        if not self.is_last:
            return received
        return rows["meeting"][0].as_py() << 32 | received.view(np.uint32).astype(
            np.int64
        )

    def _totals(
        self, rows: pa.Table, anchors: np.ndarray
    ) -> tuple[AnchorCounts, np.ndarray]:
        """Return the group's aggregated counts and each input anchor's index into them."""
        order = np.argsort(anchors)
        runs = run_offsets(anchors[order])
        inverse_indices = np.empty_like(order)
        inverse_indices[order] = offsets_to_row_indices(runs)
        repeats, variety = (
            flatten_lists(rows[name])[0][order] for name in ("repeats", "variety")
        )
        totals = AnchorCounts(
            rows["meeting"][0].as_py(),
            anchors[order[runs[:-1]]],
            repeats[runs[:-1]] | (np.diff(runs) > 1),
            np.minimum(row_sums(variety + 1, runs) - 1, self.hot_variety),
        )
        return totals, inverse_indices


def _aggregate_levels(
    senders: GroupedData,
    count_anchors: Callable[[pa.Table], AnchorCounts],
    levels: Sequence[Level],
) -> DataFrame:
    """Run ``levels`` recursively and return each sender's results, with its id in ``block``."""
    level, *remaining_levels = levels
    routed_counts = per_group(
        lambda rows: level.address(count_anchors(rows)), level.schema, senders
    )
    groups = routed_counts.groupBy("meeting")
    if level.is_last:
        return per_group(level.decide, _ANSWERS, groups)
    results = _aggregate_levels(groups, level.add_up, remaining_levels)
    return per_group(level.pass_back, _ANSWERS, groups, results.groupBy("block"))


def _group_results_by_sender(
    rows: pa.Table, anchors: np.ndarray, is_shared: np.ndarray, is_hot: np.ndarray
) -> pa.Table:
    offsets = flatten_lists(rows["anchors"])[1]
    shared, hot = (
        list_array(anchors[mask], lengths_to_offsets(mask)[offsets])
        for mask in (is_shared, is_hot)
    )
    results = pa.table({"block": rows["sender"], "anchors": shared, "hot_anchors": hot})
    return results.filter(shared.value_lengths().to_numpy() > 0)
