"""Screen names for blocked words. Each job prints its outcome as one line of JSON."""

from __future__ import annotations

import argparse
import dataclasses
import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from namesieve.functions.lookalikes import standard_lookalike_map
from namesieve.jobs import screening
from namesieve.jobs.profiles import sort_profiles
from namesieve.operators.full_leet import LEET_ALPHABET, Alphabet
from namesieve.operators.profiles import ProfileScreen
from namesieve.plans.catalog import QUERIES
from namesieve.session import build_session
from namesieve.settings import NAME_COLUMNS
from namesieve.sources.alphabets import leet_alphabet_from, lookalikes_from
from namesieve.sources.folders import store
from namesieve.sources.records import STANDARD_LAYOUT, RecordLayout
from namesieve.streaming.appends import append_verdict_files
from namesieve.streaming.feeds import run_available_now, read_line_feed


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job, and return the exit status: 0 for success, 1 for failure."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("namesieve").setLevel(logging.INFO)
    try:
        metrics = args.run(spark or build_session(f"namesieve {args.job}"), args)
    except screening.JOB_ERRORS as exc:
        print(json.dumps({"succeeded": False, "cause": str(exc)}))
        return 1
    print(
        json.dumps(
            {"succeeded": True, **(dataclasses.asdict(metrics) if metrics else {})}
        )
    )
    return 0


def _screen(
    spark: SparkSession, args: argparse.Namespace
) -> screening.ScreeningMetrics:
    job = screening.screen_to_tagged if args.tagged else screening.screen_files
    paths = args.records, args.word_list, args.output
    job_kwargs = {
        "all_fields": args.all_fields,
        "leet_alphabet": _alphabet(spark, args),
    }
    return job(spark, *paths, _build_layout(args), **job_kwargs)


def _split(spark: SparkSession, args: argparse.Namespace) -> None:
    screening.split_tagged(spark, args.tagged_files, args.output)


def _screen_incremental(spark: SparkSession, args: argparse.Namespace) -> None:
    lines = read_line_feed(spark, args.records)
    alphabet = _alphabet(spark, args)
    screen = screening.load_screen(spark, args.word_list, leet_alphabet=alphabet)
    checkpoint = f"{args.output}/checkpoint"
    run_available_now(
        append_verdict_files(
            lines, screen, args.output, checkpoint, _build_layout(args)
        )
    )


def _screen_profiles(
    spark: SparkSession, args: argparse.Namespace
) -> screening.ScreeningMetrics:
    table_path = args.lookalikes
    lookalikes = (
        lookalikes_from(spark.read.parquet(table_path))
        if table_path
        else standard_lookalike_map()
    )
    word_screen = screening.load_screen(spark, args.word_list)
    screen = ProfileScreen(word_screen, _alphabet(spark, args), lookalikes)
    profiles = spark.read.parquet(args.profiles)
    return sort_profiles(profiles, screen, args.output, args.columns)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    store(QUERIES[args.name](spark, args.data_dir), args.output)


def _alphabet(spark: SparkSession, args: argparse.Namespace) -> Alphabet | None:
    if args.leet_alphabet:
        return leet_alphabet_from(spark.read.parquet(args.leet_alphabet))
    return LEET_ALPHABET if args.full_leet else None


def _build_layout(args: argparse.Namespace) -> RecordLayout:
    names = {f"field_{position}": position for position in args.fields}
    return RecordLayout(separator=args.separator, key=args.key, names=names)


def _build_parser() -> argparse.ArgumentParser:
    leet = argparse.ArgumentParser(add_help=False)
    leet.add_argument("--leet-alphabet", help="Parquet table of letter and glyph")

    shared = argparse.ArgumentParser(add_help=False, parents=[leet])
    shared.add_argument("records", help="folder or glob of the record files")
    shared.add_argument("word_list", help="text file with one blocked term per line")
    shared.add_argument("output", help="folder under which the results are written")
    shared.add_argument(
        "--full-leet", action="store_true", help="know the built-in leet alphabet"
    )
    shared.add_argument("--separator", default=STANDARD_LAYOUT.separator)
    shared.add_argument(
        "--key", type=int, default=STANDARD_LAYOUT.key, help="position, from 0"
    )
    shared.add_argument(
        "--fields",
        type=int,
        nargs="+",
        default=list(STANDARD_LAYOUT.names.values()),
        help="positions of the fields to screen, in order",
    )

    parser = argparse.ArgumentParser(prog="namesieve", description=__doc__)
    jobs = parser.add_subparsers(dest="job", required=True)
    screen = jobs.add_parser("screen", parents=[shared], help="screen record files")
    screen.add_argument(
        "--tagged", action="store_true", help="write one tagged data set"
    )
    screen.add_argument(
        "--all-fields", action="store_true", help="screen every field of a line"
    )
    screen.set_defaults(run=_screen)
    incremental = jobs.add_parser(
        "screen-new", parents=[shared], help="screen files not seen before"
    )
    incremental.set_defaults(run=_screen_incremental)
    split = jobs.add_parser(
        "split", help="split tagged files into verdicts and details"
    )
    split.add_argument("tagged_files", help="folder or glob of the tagged files")
    split.add_argument("output", help="folder under which the results are written")
    split.set_defaults(run=_split)
    profiles = jobs.add_parser(
        "profiles", parents=[leet], help="accept or hold profiles"
    )
    profiles.add_argument("profiles", help="Parquet table of the profiles")
    profiles.add_argument("word_list", help="text file with one blocked term per line")
    profiles.add_argument("output", help="folder under which the results are written")
    profiles.add_argument(
        "--lookalikes", help="Parquet table of char_id, glyph and plain"
    )
    profiles.add_argument(
        "--columns", nargs="+", default=NAME_COLUMNS, help="what to screen"
    )
    profiles.set_defaults(run=_screen_profiles, full_leet=True)
    query = jobs.add_parser(
        "query",
        help="run a ready-made query on a folder of tables",
        epilog="\n".join(
            f"{name}: {fn.__doc__.splitlines()[0]}" for name, fn in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of those listed below"
    )
    query.add_argument("data_dir", help="folder of the Parquet tables")
    query.add_argument("output", help="new folder for the result, as Parquet")
    query.set_defaults(run=_run_query)
    return parser
