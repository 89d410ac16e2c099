"""Split profiles into those accepted for display and those quarantined for review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namesieve.functions.constants import identifier
from namesieve.jobs.screening import ScreeningMetrics, report_metrics, observe_metrics
from namesieve.operators.profiles import ProfileScreen
from namesieve.settings import NAME_COLUMNS
from namesieve.sources.folders import staged, write_report, create_writer

# Table and file names within the output directory.
ACCEPTED = "accepted"
HELD = "held"
COUNTERS = "counters.json"
HIT_COLUMNS = ("field_name", "plain", "reason")


def sort_profiles(
    profiles: DataFrame,
    screen: ProfileScreen,
    output: str,
    columns: Sequence[str] = NAME_COLUMNS,
) -> ScreeningMetrics:
    """Screen the profiles once and write two Parquet tables and a JSON file of counts by reason.

    ``output/accepted`` contains the unmatched rows unchanged, including those without a name.
    ``output/held`` contains the rest, with the ``field_name``, ``plain`` and ``reason`` of their
    first match. Existing outputs are overwritten only after every row has been screened, so the
    ``accepted`` table itself can be used as input to rescreen it against a newer word list.
    """
    output_paths = f"{output}/{ACCEPTED}", f"{output}/{HELD}"
    metrics = write_accepted_and_quarantined(profiles, screen, *output_paths, columns)
    report = {"n_records": metrics.n_records, "by_reason": metrics.by_reason}
    write_report(profiles.sparkSession, f"{output}/{COUNTERS}", report)
    return metrics


def write_accepted_and_quarantined(
    profiles: DataFrame,
    screen: ProfileScreen,
    accepted_path: str,
    quarantine_path: str,
    columns: Sequence[str],
) -> ScreeningMetrics:
    """Screen once into a staging table, then overwrite both output directories from it."""
    names = profiles.select(F.struct("*").alias("_row"), *map(identifier, columns))
    screened = screen.records(names, columns).select("_row", *HIT_COLUMNS)
    observed_df, observation = observe_metrics(screened)
    passthrough_cols = [
        F.col("_row")[name].alias(name) for name in profiles.drop(*HIT_COLUMNS).columns
    ]
    with staged(observed_df) as staged_df:
        flagged = staged_df.where("reason IS NOT NULL").select(
            *passthrough_cols, *HIT_COLUMNS
        )
        create_writer(flagged, replace=True).parquet(quarantine_path)
        create_writer(
            staged_df.where("reason IS NULL").select("_row.*"), replace=True
        ).parquet(accepted_path)
    return report_metrics(observation)


def read_screened_profiles(spark: SparkSession, output: str) -> DataFrame:
    """Union both output tables, setting ``flag`` to 1 for quarantined rows and 0 otherwise."""
    accepted, quarantined = (
        spark.read.parquet(f"{output}/{table}").withColumn("flag", F.lit(flag))
        for flag, table in enumerate((ACCEPTED, HELD))
    )
    return accepted.unionByName(quarantined, allowMissingColumns=True)
