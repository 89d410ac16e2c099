"""Test the text file jobs and their CLI. All records are synthetic."""

import gzip
import json

import pytest

from namesieve import (
    RecordLayout,
    cli,
    read_records,
    screen_files,
    screen_to_tagged,
    split_tagged,
)
from namesieve.jobs.extracts import (
    redact_extract,
    suppress_flagged_keys,
    validate_extract,
)
from namesieve.jobs.screening import ScreeningMetrics, try_screen_files
from namesieve.plans.tagged_runs import tagged_audit
from namesieve.settings import LEET, ONLY_SYMBOLS, PATTERN, VARIANT
from namesieve.sources.text import read_lines, write_lines
from tests.support import to_multiset, column, read_gzip_lines, make_record_line, table

LINES = [
    make_record_line("007", "Widget", "x"),
    make_record_line("0", "b*lt", "x"),
    "8,a",
    "",
    "9,,,,,a,widget,b",
    '10,"a,b",,, "w1dg37" r0d,,x',
    make_record_line("007", "Zoë\rAnn", "#$%&!"),
]
VERDICTS = ["007,1", ",1", "8,0", ",0", "9,0", "10,1", "007,1"]
DETAILS = [
    r"detail,widget contains profanity ( REGEXP ):\bwidget\b,1",
    "detail,b*lt contains profanity ( TRANSPOSITION/SYMBOLS/VOWELS ),1",
    'detail, "w1dg37" r0d contains profanity ( LEET SPEAK ),1',
    "detail,#$%&! contains profanity ( ONLY SYMBOLS ): #$%&!,1",
]
COUNTERS = ScreeningMetrics(7, {PATTERN: 1, VARIANT: 1, LEET: 1, ONLY_SYMBOLS: 1})


@pytest.fixture
def paths(tmp_path):
    """Write the inputs and return the records glob, CRLF word list path and output directory."""
    (tmp_path / "part-0").write_text("\n".join(LINES[:4]) + "\n")
    (tmp_path / "part-1.gz").write_bytes(gzip.compress("\n".join(LINES[4:]).encode()))
    (tmp_path / "words.txt").write_text("Widget\r\n\r\nbolt\r\nrod\r\n")
    return str(tmp_path / "part-*"), str(tmp_path / "words.txt"), str(tmp_path / "out")


def assert_expected_output(output_dir):
    assert sorted(read_gzip_lines(f"{output_dir}/verdicts")) == sorted(VERDICTS)
    assert sorted(read_gzip_lines(f"{output_dir}/details")) == sorted(DETAILS)


def test_record_fields_are_read_by_position_as_strings(spark, tmp_path):
    (tmp_path / "part").write_text("0|| a |null\n\n007|0|x|\n")
    layout = RecordLayout(separator="|", names={"given": 2, "family": 3, "middle": 1})
    assert to_multiset(
        read_records(spark, str(tmp_path / "part"), layout)
    ) == to_multiset(
        [(4, "", " a ", "null", ""), (1, "", "", "", ""), (4, "007", "x", "", "")]
    )


def test_rerun_overwrites_stale_output_and_temporary_files(spark, paths, tmp_path):
    for stale_dir in ("out/verdicts/_temporary/0", "out/details"):
        (tmp_path / stale_dir).mkdir(parents=True)
        (tmp_path / stale_dir / "part-9.gz").write_bytes(gzip.compress(b"stale,1\n"))
    assert screen_files(spark, *paths) == COUNTERS
    assert_expected_output(paths[-1])


def test_failed_run_reports_cause_and_preserves_previous_output(spark, paths, tmp_path):
    records_glob, word_list_path, output_dir = paths
    assert try_screen_files(spark, *paths).counters == COUNTERS

    failed_run = try_screen_files(
        spark, records_glob, f"{word_list_path}.absent", output_dir
    )
    assert isinstance(failed_run.cause, FileNotFoundError)

    # Deliberately write a corrupt gzip file so the run fails partway through screening.
    (tmp_path / "part-2.gz").write_bytes(b"not gzip")
    assert not try_screen_files(spark, *paths).succeeded
    assert_expected_output(output_dir)


def test_empty_input_produces_empty_output(spark, paths, tmp_path):
    (tmp_path / "empty").touch()
    assert screen_files(spark, str(tmp_path / "empty"), *paths[1:]) == ScreeningMetrics(
        0, {}
    )
    assert read_gzip_lines(paths[-1]) == []


def test_rejects_input_inside_output_directory(spark, paths):
    _, word_list_path, output_dir = paths
    with pytest.raises(ValueError, match="would be replaced"):
        screen_files(spark, f"{output_dir}/verdicts/part-*", word_list_path, output_dir)


def test_two_stage_output_matches_single_job_output(spark, paths, size):
    output_dir = paths[-1]
    assert screen_to_tagged(spark, *paths) == COUNTERS
    tagged_lines = read_gzip_lines(f"{output_dir}/tagged")
    assert [tagged_lines[tagged_lines.index(detail) + 1] for detail in DETAILS] == [
        f"output,{verdict}" for verdict in VERDICTS if verdict.endswith("1")
    ]
    split_tagged(spark, f"{output_dir}/tagged/part-*", output_dir)
    assert_expected_output(output_dir)


def test_split_keeps_first_three_fields_and_drops_unrecognized_lines(spark, tmp_path):
    lines = [
        "detail,a{1,3},1",
        "output",
        "output,k,7,x",
        "OUTPUT,k,1",
        "",
        " output,k,1",
    ]
    (tmp_path / "in").write_text("\n".join(lines))
    split_tagged(spark, str(tmp_path / "in"), str(tmp_path))
    assert read_gzip_lines(tmp_path / "details") == ["detail,a{1,3}"]
    assert read_gzip_lines(tmp_path / "verdicts") == [",", "k,7"]


def test_every_line_is_accepted_or_quarantined_unchanged(spark, tmp_path):
    statuses = {
        "12,Ann,": "ok",
        "": "blank",
        "12,Ann": "too_few_fields",
        '12,"Ann,B",': "too_many_fields",
        "123,Ann,": "bad_key",
        "12,0,": "no_name",
    }
    layout = RecordLayout(names={"name": 1}, n_fields=3, key_pattern="[0-9]{2}")
    validate_extract(column(spark, "line", statuses), str(tmp_path), layout)
    for line, status in statuses.items():
        disposition = "accepted" if status == "ok" else "quarantine"
        assert read_gzip_lines(
            tmp_path / f"lines/disposition={disposition}/status={status}"
        ) == [line]


def test_accepted_lines_preserve_order_and_leading_bom(spark, tmp_path):
    accepted = ["\ufeffz,12", "m,13", "\ufeffa,11"]
    lines_df = column(spark, "line", ["cut", *accepted[:2], "", accepted[2]]).coalesce(
        1
    )
    layout = RecordLayout(key=1, names={"name": 0}, n_fields=2, key_pattern="[0-9]{2}")
    validate_extract(lines_df, str(tmp_path), layout)
    reloaded_df = read_lines(spark, f"{tmp_path}/lines/disposition=accepted")
    assert [row.line for row in reloaded_df.collect()] == accepted


def test_leading_bom_is_preserved_in_every_partition_directory(spark, tmp_path):
    lines = [
        "a,12",
        "\ufeffcut",
        "\ufeffb,13",
        "\ufeffx,y,z",
        "\ufeffcut too",
        "\ufeff\ufeff,x",
    ]
    layout = RecordLayout(key=1, names={"name": 0}, n_fields=2, key_pattern="[0-9]{2}")
    validate_extract(column(spark, "line", lines).coalesce(1), str(tmp_path), layout)
    assert to_multiset(read_lines(spark, f"{tmp_path}/lines")) == to_multiset(
        (line,) for line in lines
    )


def test_redaction_blanks_only_flagged_names(spark, screen, tmp_path):
    expected = {
        make_record_line("0", "Bolt", "r.o.d")
        + ',"bolt",,': make_record_line("0", "", "")
        + ',"bolt",,',
        make_record_line("1", "0", "B*LT"): make_record_line("1", "0", ""),
        "2,,,,,widget": "2,,,,,",
        "": "",
    }
    redacted_df = redact_extract(column(spark, "line", expected), screen, str(tmp_path))
    assert read_gzip_lines(tmp_path) == list(expected.values())
    assert [row.n_redacted for row in redacted_df.collect()] == [2, 1, 1, 0]


def test_every_feed_row_is_retained_or_suppressed(spark, size, tmp_path):
    verdicts_df = table(
        spark, "record_key string, flag int", [("a", 1), ("a", 1), ("b", 0), ("", 1)]
    )
    entries_df = column(spark, "record_key", ["a", "a", "A", "b", "", None])
    retained_df = suppress_flagged_keys(entries_df, verdicts_df, str(tmp_path))
    assert to_multiset(retained_df) == to_multiset([("A",), ("b",), ("",), (None,)])
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/entries/disposition=held_back")
    ) == {("a",): 2}


def test_cli_reports_success_and_failure(spark, paths, capsys):
    assert cli.main(["screen", *paths, "--fields", "7"], spark) == 0
    report = json.loads(capsys.readouterr().out)
    assert report == {"succeeded": True, "n_records": 7, "by_reason": {ONLY_SYMBOLS: 1}}

    assert cli.main(["split", f"{paths[0]}.absent", paths[-1]], spark) == 1
    assert "no such file" in json.loads(capsys.readouterr().out)["cause"]


def test_cli_screens_each_new_file_once(spark, paths):
    for _ in range(2):
        assert cli.main(["screen-new", *paths], spark) == 0
    assert_expected_output(paths[-1])


def test_cli_writes_query_result_without_overwriting_existing_directory(
    spark, small_data, tmp_path
):
    args = ["query", "tagged_audit", small_data, str(tmp_path / "audit")]
    assert [cli.main(args, spark) for _ in range(2)] == [0, 1]
    assert to_multiset(spark.read.parquet(args[-1])) == to_multiset(
        tagged_audit(spark, small_data)
    )


def test_all_fields_option_flags_terms_in_any_field(spark, paths, size):
    assert cli.main(["screen", *paths, "--all-fields"], spark) == 0
    verdicts = [line.replace("9,0", "9,1") for line in VERDICTS]
    assert sorted(read_gzip_lines(f"{paths[2]}/verdicts")) == sorted(verdicts)
    assert sorted(read_gzip_lines(f"{paths[2]}/details")) == sorted(
        [*DETAILS, DETAILS[0]]
    )


@pytest.mark.parametrize(
    "job", [["screen"], ["screen", "--all-fields"], ["screen-new"]]
)
def test_file_jobs_load_leet_alphabet_from_table(spark, paths, tmp_path, job):
    lines = make_record_line("11", "x", "|3O|_T"), make_record_line("12", "|3o£t", "x")
    (tmp_path / "part-2").write_text("\n".join(lines))
    glyphs_df = table(
        spark, "letter string, glyph string", [("B", "|3"), ("l", "|_"), ("l", None)]
    )
    glyphs_df.write.parquet(f"{tmp_path}/leet")
    assert cli.main([*job, *paths, "--leet-alphabet", f"{tmp_path}/leet"], spark) == 0
    assert {"11,1", "12,0"} < set(read_gzip_lines(f"{paths[2]}/verdicts"))
    detail = "detail,|3o|_t contains profanity ( LEET SPEAK ),1"
    assert set(read_gzip_lines(f"{paths[2]}/details")) == {*DETAILS, detail}


def test_lines_with_leading_bom_round_trip_at_any_file_position(spark, tmp_path):
    texts = [f"\ufeff{i}" for i in range(8)]
    write_lines(
        column(spark, "line", texts).repartition(4), "line", str(tmp_path / "out")
    )
    (tmp_path / "out" / "marked.txt").write_text("plain", encoding="utf-8-sig")
    assert to_multiset(read_lines(spark, str(tmp_path / "out"))) == to_multiset(
        [t] for t in [*texts, "plain"]
    )
