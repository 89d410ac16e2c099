"""Reports on screened feeds and extracts.

Feed rows with the same ``entry_id`` are duplicates and are counted once. Every report uses map-side
partial aggregation, so the rows of a source or key are never all shuffled to one partition.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.functions.constants import constant_frame
from namesieve.operators.detectors import DETECTOR_NAMES
from namesieve.operators.screen import Screen
from namesieve.settings import NAME_COLUMNS

_FLAG_RATE = "try_divide(n_flagged, n_entries) AS flag_rate"
# 2^15 HyperLogLog registers give a standard error below 0.6 percent.
_SKETCH_LOG_SIZE = 15


def reason_counts(screened: DataFrame) -> DataFrame:
    """Count flagged rows per ``reason`` as ``n``. Reasons with no rows are omitted."""
    return screened.where("flag = 1").groupBy("reason").agg(F.count("*").alias("n"))


def daily_counts(screened: DataFrame) -> DataFrame:
    """Return ``n_entries`` and ``n_flagged`` per ``source_code`` and ``received_day``."""
    day_expr = "CAST(received_at AS date) AS received_day"
    return (
        screened.selectExpr("entry_id", "source_code", day_expr, "flag")
        .distinct()
        .groupBy("source_code", "received_day")
        .agg(F.count("*").alias("n_entries"), F.sum("flag").alias("n_flagged"))
    )


def flag_rates(daily: DataFrame) -> DataFrame:
    """Roll up :func:`daily_counts` with a ``flag_rate`` per ``grain``: source-day, source, all."""
    grains = """array(('source_day', source_code, received_day),
                      ('source', source_code, NULL AS received_day),
                      ('all', NULL AS source_code, NULL AS received_day))"""
    counts_by_grain = daily.selectExpr(
        f"inline({grains}) AS (grain, source_code, received_day)",
        "n_entries",
        "n_flagged",
    )
    # Guarantee a grand total even for an empty feed, which a rollup would omit.
    zero_total = constant_frame(
        daily.sparkSession,
        [{"grain": "all", "n_entries": 0, "n_flagged": 0}],
        "grain string, n_entries bigint, n_flagged bigint",
    )
    return (
        counts_by_grain.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("grain", "source_code", "received_day")
        .agg(
            F.sum("n_entries").alias("n_entries"), F.sum("n_flagged").alias("n_flagged")
        )
        .selectExpr("*", _FLAG_RATE)
    )


def flag_rate_spikes(
    daily: DataFrame, baseline_days: int = 7, factor: int = 3, min_flagged: int = 5
) -> DataFrame:
    """Return days whose flag rate is at least ``factor`` times the source's trailing baseline."""
    baseline_window = f"""OVER (PARTITION BY source_code ORDER BY unix_date(received_day)
                       RANGE BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING)"""
    # Cross-multiply as decimals so the comparison is exact and can't overflow.
    is_spike = f"""CAST(n_flagged AS decimal(18)) * CAST(base_entries AS decimal(18))
        >= CAST({factor} * base_flagged AS decimal(18)) * CAST(n_entries AS decimal(18))"""
    return (
        daily.selectExpr(
            "*",
            f"sum(n_entries) {baseline_window} base_entries",
            f"sum(n_flagged) {baseline_window} base_flagged",
        )
        .where(f"n_flagged >= {min_flagged} AND {is_spike}")
        .selectExpr(
            *daily.columns, _FLAG_RATE, "base_flagged / base_entries AS baseline_rate"
        )
    )


def detector_overlap(detections: DataFrame) -> DataFrame:
    """Return ``n_entries`` for each combination of the columns added by ``all_detectors``."""
    detector_columns = [f"by_{name}" for name in DETECTOR_NAMES.values()]
    return detections.groupBy(*detector_columns).agg(
        F.count_distinct("entry_id").alias("n_entries")
    )


def top_flagged_names(screened: DataFrame, n_places: int) -> DataFrame:
    """Return the top normalized names per reason, with rank ``place``, ``n_entries`` and ``n_keys``.

    Spark applies the rank limit within each task before shuffling by reason.
    """
    rank_expr = "row_number() OVER (PARTITION BY reason ORDER BY n_entries DESC, norm)"
    return (
        screened.where("flag = 1")
        .groupBy("reason", "norm")
        .agg(
            F.count_distinct("entry_id").alias("n_entries"),
            F.count_distinct("record_key").alias("n_keys"),
        )
        .selectExpr("reason", f"{rank_expr} AS place", "norm", "n_entries", "n_keys")
        .where(f"place <= {n_places}")
    )


def approx_distinct_flagged(screened: DataFrame) -> DataFrame:
    """Count ``n_rows`` and estimate ``approx_keys`` and ``approx_spellings`` per source and reason."""

    def estimate_distinct(column: str, alias: str):
        hashed = f"if({column} IS NULL, NULL, xxhash64({column}))"
        return F.expr(
            f"hll_sketch_estimate(hll_sketch_agg({hashed}, {_SKETCH_LOG_SIZE})) {alias}"
        )

    return (
        screened.where("flag = 1")
        .groupBy("source_code", "reason")
        .agg(
            F.count("*").alias("n_rows"),
            estimate_distinct("record_key", "approx_keys"),
            estimate_distinct("norm", "approx_spellings"),
        )
    )


def sampled_flag_rates(
    feed: DataFrame, screen: Screen, fraction: float, seed: int = 0
) -> DataFrame:
    """Return ``n_rows``, ``n_sampled`` and the sample's flag rate, ``approx_rate``, per source.

    Rows, including duplicates, are sampled map-side by hashing the entry ID and the row's position
    in its file, or in its partition if the source isn't file-based. The sample is therefore
    deterministic for a given input, and only counts are shuffled.
    """
    try:
        metadata = feed.metadataColumn("_metadata")
        position = [metadata["file_name"], metadata["row_index"]]
    except AnalysisException:
        position = [F.monotonically_increasing_id()]
    is_sampled = F.pmod(
        F.xxhash64("entry_id", *position, F.lit(seed)), 1 << 32
    ) < fraction * (1 << 32)
    masked_feed = feed.withColumn("is_drawn", is_sampled).withColumns(
        {name: F.expr(f"if(is_drawn, {name}, NULL)") for name in NAME_COLUMNS}
    )
    return (
        screen.records(masked_feed)
        .groupBy("source_code")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if("is_drawn").alias("n_sampled"),
            F.expr("try_divide(sum(flag), count_if(is_drawn)) AS approx_rate"),
        )
    )
