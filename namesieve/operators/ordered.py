"""Skew-tolerant lead and gaps-and-islands operations for keys too large for one task.

A window partitioned by key would send all rows of a hot key to one task. Instead, rows are first
range-partitioned by key and order into evenly sized *blocks*, so a hot key spans many. Windows run
within each block, and only the boundary rows are then combined across blocks.

Range boundaries come from a bounded sample, which takes two extra passes over the key and order
columns. If the rows are expensive to compute, pass just those columns as ``places``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from namesieve.functions.constants import constant_array, count_at_most
from namesieve.session import materialize, get_shuffle_partitions

_SAMPLES_PER_BLOCK = 100


def with_next_value(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value: str,
    wanted: str = "true",
    has_copies: bool = False,
    places: DataFrame | None = None,
) -> DataFrame:
    """Add ``next``, the ``value`` of the next row with the same key, then filter by ``wanted``.

    ``order_by`` must be unique within a key, except for duplicate rows, which are dropped if
    ``has_copies`` is set. ``next`` is null for the last row of each key.
    """
    block_window = _over_clause(["_block"], [key, *order_by])
    is_last = f"lead(true) {block_window} IS NULL"
    blocks = _range_partition(df, key, order_by, has_copies, places).selectExpr(
        "*",
        f"if(lead({key}) {block_window} <=> {key}, lead({value}) {block_window}, NULL) AS _next_in_block",
        f"{is_last} AS _is_last",
        f"{is_last} OR lag(true) {block_window} IS NULL AS _is_edge",
    )
    boundary_window = _over_clause([key, "if(_is_edge, NULL, _block)"], order_by)
    return (
        blocks.where(f"_is_edge OR {wanted}")
        .selectExpr(
            *df.columns,
            f"if(_is_last, lead({value}) {boundary_window}, _next_in_block) AS next",
        )
        .where(wanted)
    )


def runs(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value: str,
    places: DataFrame | None = None,
) -> DataFrame:
    """Collapse consecutive rows with the same ``key`` and ``value`` into one row per run.

    Returns ``key``, ``value``, ``run_no`` (1-based), ``n_rows``, ``start`` and ``next_start``. The
    last two hold the first ``order_by`` column at the start of this run and of the next.
    Duplicate rows count once. ``key`` must be non-null, and ``order_by`` unique within a key.
    """
    blocks = _range_partition(df, key, order_by, has_copies=True, places=places)
    local_runs = materialize(_runs_within_blocks(blocks, key, order_by, value))

    # Only a block's min and max keys can span other blocks, giving two boundary rows per block.
    boundary_keys = local_runs.groupBy("_block").agg(
        F.expr(f"array(min({key}), max({key})) AS outer_keys")
    )
    local_runs = local_runs.join(F.broadcast(boundary_keys), "_block")
    is_boundary = f"(piece_no IN (1, n_pieces) AND array_contains(outer_keys, {key}))"

    # A block's first run continues the previous block's last run if their values are equal.
    key_window = _over_clause([key], ["_block", "piece_no"])
    continues_run = (
        f"piece_no = 1 AND lag(struct({value})) {key_window} <=> struct({value})"
    )
    n_prior_local_runs = f"sum(if(piece_no = 1, n_pieces, 0)) {key_window} - n_pieces"
    boundary_runs = (
        local_runs.where(is_boundary)
        .selectExpr(
            "*",
            f"{continues_run} AS continues",
            f"lead(start) {key_window} AS later_start",
        )
        .selectExpr(
            "*", f"{n_prior_local_runs} - count_if(continues) {key_window} AS shift"
        )
    )
    merged_runs = boundary_runs.groupBy(
        key, F.expr("shift + piece_no AS run_no"), value
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("start").alias("start"),
        F.expr(
            "max_by(if(piece_no = n_pieces, later_start, next_start), _block) AS next_start"
        ),
    )

    offsets = boundary_runs.where("piece_no = 1 AND shift > 0").select(
        key, "_block", "shift"
    )
    interior_runs = (
        local_runs.where(f"NOT {is_boundary}")
        .join(F.broadcast(offsets), [key, "_block"], "left")
        .withColumn("run_no", F.expr("coalesce(shift, 0) + piece_no"))
    )
    return merged_runs.unionByName(interior_runs.select(*merged_runs.columns))


def _runs_within_blocks(
    blocks: DataFrame, key: str, order_by: Sequence[str], value: str
) -> DataFrame:
    block_window = _over_clause([key, "_block"], order_by)
    is_run_start = f"NOT lag(struct({value})) {block_window} <=> struct({value})"
    return (
        blocks.selectExpr("*", f"{is_run_start} AS opens")
        .selectExpr("*", f"count_if(opens) {block_window} AS piece_no")
        .groupBy(key, "_block", "piece_no", value)
        .agg(F.count("*").alias("n_rows"), F.min(order_by[0]).alias("start"))
        .selectExpr(
            "*",
            f"lead(start) {_over_clause([key, '_block'], ['piece_no'])} AS next_start",
            f"max(piece_no) OVER (PARTITION BY {key}, _block) AS n_pieces",
        )
    )


def _range_partition(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    has_copies: bool,
    places: DataFrame | None = None,
) -> DataFrame:
    """Assign each row to a range by binary search, then shuffle each range to its own partition.

    With ``has_copies``, rows are deduplicated within each block. If one row's duplicates would fill
    over half a block, they are dropped before partitioning, at the cost of a second shuffle.
    """
    n_blocks = get_shuffle_partitions(df.sparkSession)
    places = (df if places is None else places).select(key, *order_by)
    sample = _sorted_sample(places, _SAMPLES_PER_BLOCK * n_blocks)
    sample_counts = Counter(sample)
    if has_copies and max(sample_counts.values(), default=0) > _SAMPLES_PER_BLOCK // 2:
        df = df.distinct()
        sample = list(sample_counts)
        has_copies = False

    block_id = count_at_most(
        f"struct({', '.join([key, *order_by])})", "_cuts", n_blocks
    )
    blocks = (
        df.withColumn("_cuts", _range_boundaries(sample, places.schema, n_blocks))
        .selectExpr("* EXCEPT (_cuts)", f"{block_id} AS _block")
        .repartitionById(n_blocks, "_block")
    )
    return blocks.distinct() if has_copies else blocks


def _sorted_sample(places: DataFrame, sample_size: int) -> list[Row]:
    """Collect a sorted sample of about ``sample_size`` rows, with values cast to strings.

    Duplicate rows are sampled independently.
    """
    sample_df = places.sample(sample_size / max(places.count(), sample_size), seed=0)
    sorted_df = sample_df.orderBy(*places.columns).limit(2 * sample_size)
    return sorted_df.select(
        *(F.col(name).cast("string") for name in places.columns)
    ).collect()


def _range_boundaries(
    sample: Sequence[Row], schema: StructType, n_blocks: int
) -> Column:
    """Return the lower bound of each block after the first. Bounds don't affect correctness."""
    bounds = [
        sample[len(sample) * n // n_blocks].asDict()
        for n in range(1, n_blocks)
        if sample
    ]
    fields = ", ".join(f"{name} string" for name in schema.names)
    return constant_array(bounds, f"struct<{fields}>").cast(
        f"array<{schema.simpleString()}>"
    )


def _over_clause(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    return (
        f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)})"
    )
