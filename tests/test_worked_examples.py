"""Tests for report queries on small tables with hand-computed results. All names are fictional."""

from datetime import date
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from namesieve.plans.catalog import QUERIES
from namesieve.settings import LEET, NO_REASON, ONLY_SYMBOLS, PATTERN, VARIANT
from namesieve.sources.tables import SCHEMAS
from tests.support import to_multiset, entry, timestamp_at_minute, make_record_line

MINUTES_PER_DAY = 24 * 60


def add_row_ids(*rows):
    return [
        (n, *row) if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)
    ]


def make_line_rows(*lines):
    return add_row_ids(*(("file", line) for line in lines))


def make_review_rows(*reviews):
    return add_row_ids(
        *(
            (name, timestamp_at_minute(minute), offensive)
            for name, minute, offensive in reviews
        )
    )


@pytest.fixture
def query(spark, tmp_path):
    """Return a runner for a named query on the given tables. The word list defaults to "widget" and "bolt"."""

    def run_query(name, words=("widget", "bolt"), **tables):
        for table_name, rows in {"word_list": add_row_ids(*words), **tables}.items():
            schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
            records = [dict(zip(schema.names, row, strict=True)) for row in rows]
            pq.write_table(
                pa.Table.from_pylist(records, schema),
                tmp_path / f"{table_name}.parquet",
            )
        return to_multiset(QUERIES[name](spark, str(tmp_path)))

    return run_query


def test_spike_requires_five_flags_and_triple_the_trailing_seven_day_rate(query):
    ids = count()

    def make_daily_entries(source, day, n_flagged, n_entries):
        names = ["bolt"] * n_flagged + ["alex"] * (n_entries - n_flagged)
        return [
            entry(next(ids), first=name, source=source, received=day * MINUTES_PER_DAY)
            for name in names
        ]

    four_flags = make_daily_entries("four", 1, 4, 4)
    entries = [
        *(*make_daily_entries("four", 0, 0, 9), *four_flags, four_flags[0]),
        *(
            *make_daily_entries("thrice", 0, 1, 2),
            *make_daily_entries("thrice", 2, 0, 4),
            *make_daily_entries("thrice", 3, 5, 10),
        ),
        *(
            *make_daily_entries("under thrice", 0, 1, 6),
            *make_daily_entries("under thrice", 1, 5, 11),
        ),
        *(*make_daily_entries(None, 0, 0, 1), *make_daily_entries(None, 7, 5, 20)),
        *(
            *make_daily_entries("eight days", 0, 0, 1),
            *make_daily_entries("eight days", 8, 5, 5),
        ),
    ]
    assert query("flag_rate_spikes", name_records=entries) == to_multiset(
        [
            ("thrice", date(2025, 3, 12), 10, 5, 0.5, 1 / 6),
            (None, date(2025, 3, 16), 20, 5, 0.25, 0.0),
        ]
    )


def test_screens_all_fields_and_reports_leftmost_hit(query):
    lines = (
        "1,,W1DG37,#$%&!,bolt",
        "BOLT,x",
        "2,null,2025-03-09 10:00,bolt",
        "",
        '3,"a,b",0',
    )
    assert query(
        "screen_all_fields", record_lines=make_line_rows(*lines)
    ) == to_multiset(
        [
            (0, 1, 2, "w1dg37", LEET),
            (1, 1, 0, "bolt", PATTERN),
            (2, 1, 2, "2025-03-09 10:00", ONLY_SYMBOLS),
            (3, 0, None, None, None),
            (4, 0, None, None, None),
        ]
    )


def test_field_hit_profile_counts_each_field_independently(query):
    lines = "bolt,,b*lt,0", "bolt,,b*lt,0", "#$%&!,,w1dg37,b*lt bolt"
    assert query(
        "field_hit_profile", record_lines=make_line_rows(*lines)
    ) == to_multiset([(0, 3, 1, 2, 0, 0), (2, 3, 0, 0, 2, 1), (3, 3, 0, 1, 0, 0)])


def test_key_verdict_uses_reason_from_first_flagged_line(query):
    names = [
        ("7", "alex"),
        ("7", "b*lt"),
        ("7", "bolt"),
        ("7", "w1dg37"),
        ("07", "alex"),
    ]
    lines = [
        make_record_line(key, name, "")
        for key, name in [*names, ("0", "bolt"), ("", "bolt")]
    ]
    assert query("key_verdicts", record_lines=make_line_rows(*lines)) == to_multiset(
        [("7", 4, 3, 1, VARIANT), ("07", 1, 0, 0, None)]
    )


def test_verdict_changes_compare_against_max_valid_previous_code(query):
    old_lines = (
        "output,a,0",
        "output,b,1",
        "output,b,0",
        "output,c,0",
        "output,d,2",
        "output,e,1",
    )
    new_records = [("a", "bolt"), ("b", "alex"), ("d", "alex"), ("e", "bolt")]
    assert query(
        "verdict_changes",
        tagged_lines=make_line_rows(*old_lines, "OUTPUT,f,1", "output,,1"),
        record_lines=make_line_rows(
            *(make_record_line(key, name, "") for key, name in new_records)
        ),
    ) == to_multiset(
        [
            ("a", 0, 1, "flagged"),
            ("b", 1, 0, "cleared"),
            ("c", 0, None, "gone_key"),
            ("d", None, 0, "new_key"),
        ]
    )


def test_audit_counts_malformed_lines_and_unknown_tags(query):
    valid_lines = "detail,m,1", "output,a,1", "output,b,0"
    invalid_lines = (
        "detail,m,n,1",
        "detail,m,0",
        "output,a,1,",
        "output,b",
        "output,c, 1",
        "",
        "Output,d,1",
    )
    rows = add_row_ids(
        *(("good", line) for line in valid_lines),
        *(("bad", line) for line in invalid_lines),
    )
    assert query("tagged_audit", tagged_lines=rows) == to_multiset(
        [("good", 3, 1, 2, 0, 1, 0, True), ("bad", 7, 2, 3, 2, 1, 5, False)]
    )


def test_context_word_counts_once_per_value_and_never_across_fields(query):
    duplicate_entry = entry(1, first="mother blt mother wdgt", last="holyblt")
    entries = [
        duplicate_entry,
        duplicate_entry,
        entry(2, "k", "sis", "blt"),
        entry(3, first="sister blt holy blt"),
    ]
    hit_counts = query("context_word_hits", name_records=entries)
    assert len(hit_counts) == 53
    assert {word: n for word, n in hit_counts if n} == {
        "mother": 2,
        "holy": 3,
        "sister": 1,
    }


def test_term_hit_counts_report_values_keys_and_exclusive_hits(query):
    duplicate_entry = entry(1, "a", "bolt b*lt", "BOLT")
    entries = [
        duplicate_entry,
        duplicate_entry,
        entry(2, None, "bolt widget"),
        entry(3, "b", "alex"),
    ]
    assert query(
        "term_hit_counts", ["widget", "bolt", "rod"], name_records=entries
    ) == to_multiset([("bolt", 3, 1, 2), ("widget", 1, 0, 0), ("rod", 0, 0, 0)])


def test_disguise_usage_counts_each_value_once_per_disguise(query):
    duplicate_entry = entry(1, first="bolt widget", last="Bolt")
    entries = [
        duplicate_entry,
        duplicate_entry,
        entry(2, first="bolt"),
        entry(3, first="b*lt w1dg37", source=None),
    ]
    assert query("disguise_usage", name_records=entries) == to_multiset(
        [("WEB", "base", 3, 2, 2), (None, "mask", 1, 1, 1), (None, "leet", 1, 1, 1)]
    )


def test_expansion_sizes_deduplicate_entries_across_terms(query):
    # "rod" and "red" both become "rd" after vowel removal, and are too short for any disguise but leet.
    terms = add_row_ids(
        ("A", "rod"), ("A", "RED"), ("A", "rod"), ("A", " "), ("B", "t t")
    )
    assert query("expansion_sizes", source_terms=terms) == to_multiset(
        [
            *(
                ("A", "base", 2, 2, 0),
                ("A", "drop_one", 2, 1, 0),
                ("A", "drop_all", 2, 1, 0),
            ),
            *(
                ("A", "leet", 2, 2, 0),
                ("B", "base", 1, 1, 0),
                ("B", "drop_all", 1, 1, 0),
            ),
            ("B", "leet", 1, 1, 1),
        ]
    )


def test_overlapping_terms_exclude_self_matches(query):
    terms = add_row_ids(
        ("A", "big bolt"), ("A", "bolt.*"), ("B", "bolt"), ("B", ".*(bad")
    )
    assert query("overlapping_terms", source_terms=terms) == to_multiset(
        [("big bolt", 2, "bolt"), ("bolt", 1, "bolt.*"), ("bolt.*", 1, "bolt")]
    )


def test_detector_overlap_combines_fields_and_deduplicates_entries(query):
    duplicate_entry = entry(1, first="#$%&!", last="b*lt")
    entries = [
        duplicate_entry,
        duplicate_entry,
        entry(2, first="bolt w1dg37"),
        entry(3),
        entry(4, "k", "alex", ""),
    ]
    assert query("detector_overlap", name_records=entries) == to_multiset(
        [
            (True, False, True, False, 1),
            (False, True, False, True, 1),
            (False, False, False, False, 2),
        ]
    )


def test_top_names_break_ties_by_code_point_and_are_limited_to_twenty(query):
    unique_name_entries = [entry(n, first=f"bolt {n:02}") for n in range(21)]
    repeated_name_entries = [
        entry(30, None, "Widget"),
        entry(31, "k", "widget"),
        unique_name_entries[20],
    ]
    entries = [*unique_name_entries, *repeated_name_entries, entry(40, last="b*lt")]
    assert query("top_flagged_names", name_records=entries) == to_multiset(
        [
            (PATTERN, 1, "widget", 2, 1),
            *((PATTERN, n + 2, f"bolt {n:02}", 1, 1) for n in range(19)),
            (VARIANT, 1, "b*lt", 1, 1),
        ]
    )


def test_list_edit_impact_reports_flagged_cleared_and_changed_entries(query):
    names = [
        ("rod", None),
        ("bolt", None),
        ("bolt", "widget"),
        ("bolt rod", None),
        ("alex", None),
    ]
    entries = [entry(n, "k", *pair, kind="D") for n, pair in enumerate(names)]
    edits = add_row_ids(
        (timestamp_at_minute(0), "add", "rod"),
        (timestamp_at_minute(1), "remove", "BOLT"),
    )
    assert query(
        "list_edit_impact", name_records=entries * 2, word_list_edits=edits
    ) == to_multiset(
        [
            (0, "k", None, None, "first_name", PATTERN, "flagged"),
            (1, "k", "first_name", PATTERN, None, None, "cleared"),
            (2, "k", "first_name", PATTERN, "last_name", PATTERN, "changed"),
        ]
    )


# The latest review determines the label; timestamp ties are broken by the highest ID.
JUDGEMENTS = make_review_rows(
    *(
        ("Bolt", 5, 1),
        ("bolt", 1, 0),
        ("bolt", 9, None),
        ("una bolt", 2, 1),
        ("una bolt", 2, 0),
    ),
    *(
        ("bolt widget", 0, 0),
        ("meanie", 0, 1),
        ("rude", 0, 1),
        ("alex", 0, 0),
        ("", 0, 1),
    ),
)


def test_accuracy_uses_latest_label_per_normalized_value(query):
    assert query("screen_accuracy", name_reviews=JUDGEMENTS) == to_multiset(
        [(PATTERN, 3, 1, 1 / 3, 1 / 3), (NO_REASON, 3, 2, 2 / 3, 2 / 3)]
    )


def test_false_positives_are_counted_for_every_matching_term(query):
    assert query(
        "term_false_alarms", ["widget", "bolt", "mean.*"], name_reviews=JUDGEMENTS
    ) == to_multiset(
        [
            ("bolt", "plain", 3, 2, 2 / 3, "bolt widget"),
            ("widget", "plain", 1, 1, 1.0, "bolt widget"),
            ("mean.*", "wildcard", 1, 0, 0.0, None),
        ]
    )


def test_mined_substitution_replaces_all_occurrences_of_one_letter_in_long_term(query):
    duplicate_entry = entry(1, first="widg3t widg3t", last="r33ds")
    entries = [
        duplicate_entry,
        duplicate_entry,
        entry(2, first="w€dget", last="r3eds"),
        entry(3, first="b0lt wxdget"),
    ]
    assert query(
        "mined_substitutions", ["widget", "bolt", "reeds"], name_records=entries
    ) == to_multiset([("e", "3", 2, 2, True), ("i", "€", 1, 1, False)])


def test_frequent_tokens_exclude_flagged_values(query):
    duplicate_entry = entry(1, first="ann " * 1498, last="bolt ann")
    entries = [
        duplicate_entry,
        duplicate_entry,
        entry(2, first="Lee lee", last="lee rare"),
    ]
    assert query("approx_frequent_tokens", name_records=entries) == to_multiset(
        [("ann", 2996, 3000), ("lee", 3, 3000)]
    )


def test_publishes_latest_clean_name_since_last_delete(query):
    entries = [
        *(entry(1, "current", "ann", at=1), entry(2, "current", None, "lee", at=1)),
        *(
            entry(3, "earlier", "ann", "lee", at=1),
            entry(4, "earlier", "bolt", "roe", at=2),
        ),
        *(
            entry(5, "earlier", "", at=None, received=3),
            entry(6, "earlier", "eve", at=9, kind="X"),
        ),
        *(entry(7, "none", "ann"), entry(8, "none", at=1, kind="D")),
        entry(9, "none", "bolt", at=2),
        *(
            entry(10, "gone", "ann"),
            entry(11, "gone", "ann", kind="D"),
            entry(12, "", "ann"),
        ),
    ]
    assert query("publish_clean_names", name_records=entries * 2) == to_multiset(
        [
            ("current", 2, None, "lee", "current"),
            ("earlier", 3, "ann", "lee", "earlier"),
            ("none", None, None, None, "none"),
        ]
    )
