"""Batch jobs that screen record files against a word list file."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from namesieve.functions.lines import DETAIL_LINE, VERDICT_LINE
from namesieve.operators.extracts import screen_lines, screen_whole_lines
from namesieve.operators.full_leet import Alphabet, FullLeetScreen
from namesieve.operators.screen import Screen
from namesieve.settings import REASONS, STANDARD_DISGUISES, Disguises
from namesieve.sources.folders import require_input_outside_outputs, staged
from namesieve.sources.records import STANDARD_LAYOUT, RecordLayout
from namesieve.sources.tagged import (
    select_detail_rows,
    read_tagged,
    select_verdict_rows,
    write_tagged,
)
from namesieve.sources.text import read_lines, read_word_list, write_lines

log = logging.getLogger(__name__)

# Subdirectories of a job's output directory.
VERDICTS = "verdicts"
DETAILS = "details"
TAGGED = "tagged"

# Exceptions raised by invalid input or cluster failures.
JOB_ERRORS = (OSError, ValueError, PySparkException, Py4JJavaError)


@dataclass(frozen=True)
class ScreeningMetrics:
    """A run's total record count and its nonzero flagged counts per detector."""

    n_records: int
    by_reason: dict[str, int]

    @property
    def n_flagged(self) -> int:
        """The number of flagged records."""
        return sum(self.by_reason.values())


@dataclass(frozen=True)
class JobResult:
    """The metrics of a successful run, or the exception from a failed one."""

    counters: ScreeningMetrics | None = None
    cause: Exception | None = None

    @property
    def succeeded(self) -> bool:
        """Whether the run wrote its outputs successfully."""
        return self.cause is None


def screen_files(
    spark: SparkSession,
    records: str,
    word_list: str,
    output: str,
    layout: RecordLayout = STANDARD_LAYOUT,
    disguises: Disguises = STANDARD_DISGUISES,
    all_fields: bool = False,
    leet_alphabet: Alphabet | None = None,
) -> ScreeningMetrics:
    """Screen the files matching the ``records`` glob and write two directories of gzipped text.

    ``output/verdicts`` contains ``KEY,FLAG`` for every line, and ``output/details`` contains
    ``detail,MESSAGE,1`` for every flagged line. Both are overwritten, including any partial output
    from an interrupted run, but only after all records have been screened. A failure before that
    point leaves the previous results intact. If ``all_fields`` is set, every field is screened
    rather than only the layout's name fields. If ``leet_alphabet`` is given, any spelling in that
    alphabet counts as leet.

    Raises:
        FileNotFoundError: the word list is missing, or no file matches ``records``.
    """
    output_paths = f"{output}/{VERDICTS}", f"{output}/{DETAILS}"
    for input_path in (records, word_list):
        require_input_outside_outputs(spark, input_path, *output_paths)
    screen = load_screen(spark, word_list, disguises, leet_alphabet)
    observed_df, observation = observe_metrics(
        _screen(spark, records, screen, layout, all_fields)
    )
    write_verdicts_and_details(observed_df, *output_paths)
    return report_metrics(observation)


def try_screen_files(
    spark: SparkSession, records: str, word_list: str, output: str, **options
) -> JobResult:
    """Run :func:`screen_files` for a scheduler, logging and returning errors instead of raising."""
    try:
        return JobResult(
            counters=screen_files(spark, records, word_list, output, **options)
        )
    except JOB_ERRORS as exc:
        log.error("Screening %s failed: %s", records, exc)
        return JobResult(cause=exc)


def screen_to_tagged(
    spark: SparkSession,
    records: str,
    word_list: str,
    output: str,
    layout: RecordLayout = STANDARD_LAYOUT,
    disguises: Disguises = STANDARD_DISGUISES,
    all_fields: bool = False,
    leet_alphabet: Alphabet | None = None,
) -> ScreeningMetrics:
    """Screen record files and write the combined verdicts and details to ``output/tagged``."""
    tagged_path = f"{output}/{TAGGED}"
    for input_path in (records, word_list):
        require_input_outside_outputs(spark, input_path, tagged_path)
    screen = load_screen(spark, word_list, disguises, leet_alphabet)
    observed_df, observation = observe_metrics(
        _screen(spark, records, screen, layout, all_fields)
    )
    write_tagged(observed_df, tagged_path, replace=True)
    return report_metrics(observation)


def split_tagged(spark: SparkSession, tagged_files: str, output: str) -> None:
    """Split tagged files into ``output/details`` and ``output/verdicts``, dropping other lines."""
    verdicts_path = f"{output}/{VERDICTS}"
    details_path = f"{output}/{DETAILS}"
    require_input_outside_outputs(spark, tagged_files, verdicts_path, details_path)
    with staged(read_tagged(spark, tagged_files)) as staged_df:
        write_lines(
            select_detail_rows(staged_df),
            "concat_ws(',', tag, payload, code)",
            details_path,
            replace=True,
        )
        write_lines(
            select_verdict_rows(staged_df), VERDICT_LINE, verdicts_path, replace=True
        )


def write_verdicts_and_details(
    screened: DataFrame, verdicts_path: str, details_path: str
) -> None:
    """Screen once into a narrow staging table, then overwrite both output directories from it."""
    lines = screened.selectExpr(
        f"{VERDICT_LINE} AS verdict", f"{DETAIL_LINE} AS detail"
    )
    with staged(lines) as staged_df:
        write_lines(
            staged_df.where("detail IS NOT NULL"), "detail", details_path, replace=True
        )
        write_lines(staged_df, "verdict", verdicts_path, replace=True)


def load_screen(
    spark: SparkSession,
    word_list: str,
    disguises: Disguises = STANDARD_DISGUISES,
    leet_alphabet: Alphabet | None = None,
) -> Screen:
    """Build a screen from a word list file, with full leet matching if an alphabet is given."""
    screen = Screen(read_word_list(spark, word_list), disguises)
    return FullLeetScreen(screen, leet_alphabet) if leet_alphabet else screen


def _screen(
    spark: SparkSession,
    records: str,
    screen: Screen,
    layout: RecordLayout,
    all_fields: bool,
) -> DataFrame:
    screen_fn = (
        screen_whole_lines if all_fields else partial(screen_lines, with_pattern=True)
    )
    screened = screen_fn(read_lines(spark, records), screen, layout)
    return screened.select("record_key", "flag", "norm", "reason", "pattern")


def observe_metrics(screened: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects row counts without an extra job or shuffle."""
    observation = Observation()
    counts = [
        F.expr(f"count_if(reason = '{reason}') AS `{reason}`") for reason in REASONS
    ]
    return (
        screened.observe(observation, F.count("*").alias("n_records"), *counts),
        observation,
    )


def report_metrics(observation: Observation) -> ScreeningMetrics:
    """Log and return the metrics from :func:`observe_metrics`. Call after writing the rows."""
    counts = observation.get
    metrics = ScreeningMetrics(
        counts["n_records"], {r: counts[r] for r in REASONS if counts[r]}
    )
    log.info("Screened %d records and flagged %s", metrics.n_records, metrics.by_reason)
    return metrics
