"""Tests for streaming jobs with late and duplicate rows, restarts and batch replays."""

import random
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from namesieve import ProfileScreen, Screen, terms_of
from namesieve.jobs.profiles import read_screened_profiles
from namesieve.jobs.verdict_store import VerdictStore
from namesieve.settings import LEET, NO_REASON, PATTERN, VARIANT
from namesieve.sources.unique_log import IndexConfig
from namesieve.streaming import appends
from namesieve.streaming.feeds import run_available_now, read_feed, read_line_feed
from namesieve.streaming.keys import FlagBursts, upsert_verdicts
from namesieve.streaming.totals import HourlyRates, ReasonCounters
from tests.support import (
    WORDS,
    to_multiset,
    entry,
    make_feed_df,
    read_gzip_lines,
    timestamp_at_minute,
    make_record_line,
)

INPUT_BATCHES = [
    [entry(1, "a", "bolt", at=130), entry(2, "b", at=200, kind="D", source=None)],
    [
        entry(1, "a", "bolt", at=130),
        entry(3, "b", "b*lt", at=179),
        entry(4, "c", "alex", at=None),
    ],
]


def delete_last_commit(checkpoint):
    """Delete the latest checkpoint commit to simulate a crash just after the last batch was written."""
    last_batch_id = max(
        int(file.name) for file in (checkpoint / "commits").glob("[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)


@pytest.fixture
def run(spark, tmp_path):
    """Return a runner that restarts a job for each input batch, replaying the previous batch."""

    def run_job(job, batches=INPUT_BATCHES):
        input_dir = str(tmp_path / "inbox")
        checkpoint = tmp_path / "checkpoint"
        for batch in batches:
            make_feed_df(spark, batch).write.mode("append").parquet(input_dir)
            run_available_now(job(read_feed(spark, input_dir), str(checkpoint)))
            delete_last_commit(checkpoint)

    return run_job


@pytest.fixture(scope="module", params=["compiled", "joined", "with a pasted line"])
def any_screen(request, spark):
    """Return a screen for WORDS as a small list, as a large list, or with a term too long to compile."""
    if request.param == "with a pasted line":
        return Screen(terms_of(spark, [*WORDS, "lorem ipsum " * 167]))
    return request.getfixturevalue(
        "screen" if request.param == "compiled" else "large_screen"
    )


def test_one_alert_per_entry(spark, any_screen, run, tmp_path):
    output_dir = str(tmp_path / "alerts")
    run(
        lambda df, checkpoint: appends.append_alerts(
            df, any_screen, output_dir, checkpoint
        )
    )
    assert to_multiset(
        spark.read.parquet(output_dir).select("entry_id")
    ) == to_multiset([(1,), (3,)])


def test_alerts_are_deduplicated_against_indexed_ids(spark, screen, run, tmp_path):
    output_dir = str(tmp_path / "alerts")
    index_config = IndexConfig(every_batches=2)
    batches = [
        [entry(n, first="bolt") for n in ids]
        for ids in ([1, 2], [3], [2, 4], [1, 4, 5])
    ]
    run(
        lambda df, checkpoint: appends.append_alerts(
            df, screen, output_dir, checkpoint, index_config
        ),
        batches,
    )
    alerts_df = spark.read.parquet(output_dir).select("entry_id", "batch")
    assert to_multiset(alerts_df) == to_multiset(
        [(1, 0), (2, 0), (3, 1), (4, 2), (5, 3)]
    )


def test_alphabet_change_does_not_reroute_existing_profiles(
    spark, screen, run, tmp_path
):
    alphabets = iter([({}, {"ö": "o"}), ({"o": ["()"]}, {})])
    batches = [[entry(n, first="Bölt"), entry(n + 1, last="b()lt")] for n in (1, 3)]

    def route_profiles(df, checkpoint):
        profile_screen = ProfileScreen(screen, *next(alphabets))
        return appends.append_routed_profiles(
            df, profile_screen, str(tmp_path), checkpoint
        )

    run(route_profiles, batches)
    profiles_df = read_screened_profiles(spark, str(tmp_path)).select(
        "entry_id", "batch", "reason"
    )
    assert to_multiset(profiles_df) == to_multiset(
        [(1, 0, PATTERN), (2, 0, None), (3, 1, None), (4, 1, LEET)]
    )


def test_counters_count_each_row_exactly_once(spark, any_screen, run, tmp_path):
    counters = ReasonCounters(spark, str(tmp_path / "counters"))
    run(lambda df, checkpoint: counters.follow(df, any_screen, checkpoint))
    assert to_multiset(counters.read()) == to_multiset(
        [
            ("WEB", PATTERN, 2),
            ("WEB", VARIANT, 1),
            ("WEB", NO_REASON, 1),
            (None, NO_REASON, 1),
        ]
    )


def test_late_row_updates_hourly_window_even_in_dst_gap(
    spark, any_screen, run, tmp_path
):
    hourly_rates = HourlyRates(spark, str(tmp_path / "hours"))
    run(lambda df, checkpoint: hourly_rates.follow(df, any_screen, checkpoint))
    assert to_multiset(hourly_rates.read()) == to_multiset(
        [(timestamp_at_minute(120), 3, 3, 1.0), (timestamp_at_minute(180), 1, 0, 0.0)]
    )


def test_late_entry_does_not_restore_deleted_key(spark, screen, run, tmp_path):
    store = VerdictStore(spark, str(tmp_path / "store"))
    run(lambda df, checkpoint: upsert_verdicts(df, screen, store, checkpoint))
    assert to_multiset(store.read()) == to_multiset(
        [
            ("a", 1, timestamp_at_minute(130), 1, PATTERN),
            ("c", 4, timestamp_at_minute(0), 0, None),
        ]
    )


def test_late_entry_merges_two_bursts(spark, screen, run, tmp_path):
    initial_batch = [
        entry(minute, first="bolt", at=minute)
        for minute in (0, 30, 60, 120, 130, 140, 171)
    ]
    bursts = FlagBursts(spark, str(tmp_path / "bursts"))
    late_batch = [entry(90, first="rod", at=90), initial_batch[0]]
    run(
        lambda df, checkpoint: bursts.follow(df, screen, checkpoint),
        [initial_batch, late_batch],
    )
    assert bursts.read().collect() == [
        ("k", timestamp_at_minute(0), timestamp_at_minute(140), 7, 2)
    ]


def test_bursts_are_independent_of_batch_boundaries(spark, screen, tmp_path, size):
    rng = random.Random(5)
    names = ["bolt", "rod", "b*lt"]
    events = [
        (f"k{rng.randrange(40)}", rng.randrange(-200, 200, 10), n, rng.choice(names))
        for n in range(400)
    ]
    bursts = FlagBursts(spark, str(tmp_path))
    for batch_id, batch in enumerate([events[:320], events[310:360], events[360:]]):
        entries_df = make_feed_df(
            spark, [entry(n, key, name, at=minute) for key, minute, n, name in batch]
        )
        bursts.merge(screen.records(entries_df), batch_id)

    sessions = []
    for key, minute, _, name in sorted(events):
        if (
            not sessions
            or sessions[-1][-1][0] != key
            or minute > sessions[-1][-1][1] + 30
        ):
            sessions.append([])
        sessions[-1].append((key, minute, name))
    assert to_multiset(bursts.read()) == to_multiset(
        (
            session[0][0],
            timestamp_at_minute(session[0][1]),
            timestamp_at_minute(session[-1][1]),
            len(session),
            len(spellings),
        )
        for session in sessions
        if len(session) >= 3 and (spellings := {name for *_, name in session})
    )


def test_word_list_change_does_not_alter_existing_verdicts(spark, tmp_path, size):
    input_dir, output_dir, checkpoint = (
        tmp_path / name for name in ("inbox", "output", "checkpoint")
    )
    for entry_id, word in enumerate(["bolt", "rod"]):
        make_feed_df(spark, [entry(entry_id, first="bolt")]).write.mode(
            "append"
        ).parquet(str(input_dir))
        stream_df = read_feed(spark, str(input_dir))
        screen = Screen(terms_of(spark, [word]))
        run_available_now(
            appends.append_screened(
                stream_df, screen, word, str(output_dir), str(checkpoint)
            )
        )
        delete_last_commit(checkpoint)
    output_df = spark.read.parquet(str(output_dir)).select(
        "entry_id", "list_version", "flag"
    )
    assert to_multiset(output_df) == to_multiset([(0, "bolt", 1), (1, "rod", 0)])


def test_record_files_produce_verdicts_exactly_once(spark, screen, tmp_path):
    input_dir = tmp_path / "inbox"
    checkpoint = tmp_path / "checkpoint"
    input_dir.mkdir()
    for key in "12":
        (input_dir / key).write_text(f"{make_record_line(key, 'alex', 'b*lt')}\n\n")
        lines_df = read_line_feed(spark, str(input_dir))
        run_available_now(
            appends.append_verdict_files(
                lines_df, screen, str(tmp_path), str(checkpoint)
            )
        )
        delete_last_commit(checkpoint)
    assert read_gzip_lines(tmp_path / "verdicts") == ["1,1", ",0", "2,1", ",0"]
    assert len(read_gzip_lines(tmp_path / "details")) == 2


def test_alerts_are_deduplicated_across_word_list_changes(spark, run, tmp_path):
    output_dir = str(tmp_path / "alerts")
    screens = (Screen(terms_of(spark, words)) for words in (["bolt"], ["rod", "bolt"]))
    batch = [entry(1, "a", "rod", "b*lt"), entry(2, "b", "rod")]
    run(
        lambda df, checkpoint: appends.append_alerts(
            df, next(screens), output_dir, checkpoint
        ),
        [batch] * 2,
    )
    alerts_df = spark.read.parquet(output_dir).select("entry_id", "reason")
    assert to_multiset(alerts_df) == to_multiset([(1, VARIANT), (2, PATTERN)])


def test_burst_merge_reads_only_affected_day_partitions(spark, screen, tmp_path):
    def make_flagged_df(*minutes):
        return screen.records(
            make_feed_df(
                spark, [entry(minute, first="bolt", at=minute) for minute in minutes]
            )
        )

    day = 24 * 60
    bursts = FlagBursts(spark, str(tmp_path))
    bursts.merge(
        make_flagged_df(*range(0, 2 * day, 30), 5 * day + 1, 5 * day + 2, 5 * day + 3),
        0,
    )
    unaffected_partitions = [
        sorted(log_dir.glob("days/day*"))[-1] for log_dir in tmp_path.iterdir()
    ]
    contents = {
        file: file.read_bytes()
        for partition in unaffected_partitions
        for file in partition.glob("part-*")
    }
    # Corrupt the unaffected partitions so that the batch fails if it reads them.
    for file in contents:
        file.write_text("unreadable")
    bursts.merge(make_flagged_df(-30, 9 * day), 1)
    for file, content in contents.items():
        file.write_bytes(content)
    assert to_multiset(
        bursts.read().select("first_at", "last_at", "n_entries")
    ) == to_multiset(
        [
            (timestamp_at_minute(-30), timestamp_at_minute(2 * day - 30), 97),
            (timestamp_at_minute(5 * day + 1), timestamp_at_minute(5 * day + 3), 3),
        ]
    )


def test_batches_clean_up_intermediate_checkpoints(spark, large_screen, run, tmp_path):
    def list_checkpoints():
        return set(Path(urlsplit(spark.sparkContext.getCheckpointDir()).path).iterdir())

    initial_checkpoints = list_checkpoints()
    bursts = FlagBursts(spark, str(tmp_path / "bursts"))
    run(
        lambda df, checkpoint: bursts.follow(df, large_screen, checkpoint),
        INPUT_BATCHES[:1],
    )
    assert list_checkpoints() == initial_checkpoints
