"""Test the WARC format, the data source, and writing and reading pages."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException

from namesieve.llm.queries import archived_pages
from namesieve.llm.web.archives import (
    pages_to_records,
    read_warc,
    resolve_revisits,
    write_warc,
)
from namesieve.llm.web.warc_format import encode_record
from namesieve.session import BROADCAST_BYTES
from tests.llm.support import generate_text, add_conflicting_columns
from tests.support import (
    to_multiset,
    configured,
    get_physical_plan,
    count_shuffled_rows,
)

NOON = datetime(2025, 3, 9, 12, tzinfo=UTC)
# Synthetic pages: duplicate payloads, nulls, a duplicate row, and text that mimics WARC syntax.
PAGES = [
    (5, "http://a.example/5", "<p>same é"),
    (3, "http://a.example/3", "<p>same é"),
    (None, "http://a.example/none", "<p>same é"),
    (7, None, None),
    (8, "http://a.example/a b\r\nWARC-Type: forged", ""),
    (9, "http://a.example/ü", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"),
    (10, "http://a.example/long", generate_text(400_000, "long")),
    (11, "http://a.example/twice", "<p>twice"),
    (11, "http://a.example/twice", "<p>twice"),
]


def make_pages_df(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc")
    pages_df = add_conflicting_columns(
        make_pages_df(spark, PAGES), "payload", "content", "original", "record_type"
    )
    write_warc(pages_to_records(pages_df, NOON), str(archive_dir), file_bytes=1)
    return archive_dir


def test_payloads_round_trip_through_responses_and_revisits(spark, archive):
    responses_df = read_warc(spark, str(archive)).where("record_type = 'response'")
    revisits_df = read_warc(spark, str(archive), payloads=False).where(
        "record_type = 'revisit'"
    )
    resolved_df = resolve_revisits(revisits_df, responses_df)
    assert to_multiset(
        resolved_df.select("page_id", "original.page_id")
    ) == to_multiset([("5", "3"), (None, "3"), ("8", "7")])
    result_df = responses_df.select("page_id", "payload_digest", "payload").union(
        resolved_df.select("page_id", "payload_digest", "original.payload")
    )
    payloads = [
        (page_id and str(page_id), (html or "").encode()) for page_id, _, html in PAGES
    ]
    assert to_multiset(result_df) == to_multiset(
        (
            page_id,
            "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode(),
            data,
        )
        for page_id, data in payloads
    )


def test_files_are_standard_gzip_with_mandatory_headers(archive):
    records = [gzip.decompress(file.read_bytes()) for file in archive.iterdir()]
    assert len(records) == len(PAGES)
    for record in records:
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: re") and record.endswith(
            b"\r\n\r\n"
        )
        assert b"\r\nWARC-Record-ID: <urn:uuid:" in record
        assert b"\r\nWARC-Date: 2025-03-09T12:00:00Z\r\n" in record
    assert any(
        b"URI: http://a.example/a%20b%0D%0AWARC-Type:%20forged\r\n" in r
        for r in records
    )


def test_filter_pushdown_matches_spark_filtering(spark, archive):
    records_df = read_warc(spark, str(archive), payloads=False)
    in_memory_df = spark.createDataFrame(records_df.toArrow())
    for condition, filters in {
        "page_id IN ('3', '9', '10') AND content_length < 1000 AND target_uri LIKE 'http:%'": [
            ("page_id", "in", ["3", "9", "10"]),
            ("content_length", "<", 1000),
            ("target_uri", "startswith", "http:"),
        ],
        "page_id != '5' AND refers_to LIKE '%uuid%'": [
            ("page_id", "!=", "5"),
            ("refers_to", "contains", "uuid"),
        ],
    }.items():
        pushdown_df = read_warc(spark, str(archive), filters, payloads=False)
        assert "Filter (" not in get_physical_plan(pushdown_df.where(condition))
        expected = to_multiset(in_memory_df.where(condition))
        assert (
            to_multiset(pushdown_df)
            == to_multiset(records_df.where(condition))
            == expected
            != to_multiset([])
        )
    assert records_df.where("length(page_id) = 2").count() == 3
    assert records_df.count() == len(PAGES)


def test_loaded_dataframe_can_be_reused_with_different_filters(spark, archive):
    records_df = read_warc(spark, str(archive), [("target_uri", "startswith", "http:")])
    responses_df, revisits_df = (
        records_df.where(f"record_type = '{t}'") for t in ("response", "revisit")
    )
    assert to_multiset(
        responses_df.union(revisits_df).select("page_id", "record_type")
    ) == to_multiset(
        [(page_id, "response") for page_id in ("3", "9", "10", "11", "11")]
        + [(page_id, "revisit") for page_id in ("5", None, "8")]
    )
    originals_df = responses_df.selectExpr(
        "record_id AS refers_to", "page_id AS original"
    )
    pairs_df = revisits_df.join(originals_df, "refers_to").select("page_id", "original")
    assert to_multiset(pairs_df) == to_multiset([("5", "3"), (None, "3")])


def test_rejects_filter_on_non_header_column(spark, archive):
    with pytest.raises(PySparkException, match="needs a header column"):
        read_warc(spark, str(archive), [("payload", "=", "x")]).collect()


def test_filtered_out_payloads_are_not_decompressed(spark, tmp_path):
    corrupt_record = bytearray(
        encode_record({"WARC-Type": "metadata"}, generate_text(9000, 1).encode(), 6)
    )
    # Corrupt bytes deep in the block, so the error only surfaces if the payload is decompressed.
    corrupt_record[-900:-800] = bytes(100)
    valid_record = encode_record({"WARC-Type": "resource"}, b"kept", 6)
    (tmp_path / "part.warc.gz").write_bytes(corrupt_record + valid_record)
    resources_df = read_warc(spark, str(tmp_path), [("record_type", "=", "resource")])
    assert to_multiset(resources_df.select("payload")) == to_multiset([(b"kept",)])
    with pytest.raises(PySparkException, match="while reading .*part.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()


def test_third_party_files_are_read_and_packed_into_partitions(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: resource\r\nContent-Type: text/plain;\r\n q=1\r\n"
    record += b"Content-Length: 3\r\n\r\n\r\na\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(record * 2)
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(record * 2))
    (tmp_path / "members.warc.gz").write_bytes(gzip.compress(record) * 2)
    (tmp_path / "_uncommitted.warc.gz").write_bytes(gzip.compress(record))
    for n_bytes, min_partitions, expected_partitions in (
        (1, 1, 3),
        (10_000, 1, 1),
        (10_000, 8, 3),
    ):
        records_df = read_warc(
            spark, str(tmp_path), partition_bytes=n_bytes, min_partitions=min_partitions
        )
        rows = records_df.selectExpr(
            "content_type", "payload", "spark_partition_id()"
        ).collect()
        assert [row[:2] for row in rows] == [("text/plain; q=1", b"\r\na")] * 6
        assert len({row[2] for row in rows}) == expected_partitions


def test_reads_subdirectories_unless_hidden(spark, tmp_path):
    crawl_dir = tmp_path / "_crawl"
    for subdir in ("segment-1/warc", "old.warc", "_temporary/0", "segment-1/.trash"):
        (crawl_dir / subdir).mkdir(parents=True)
        record = encode_record({"WARC-Type": "resource"}, subdir.encode(), 1)
        (crawl_dir / subdir / "part.warc.gz").write_bytes(record)
    payloads_df = read_warc(spark, str(crawl_dir)).select("payload")
    assert to_multiset(payloads_df) == to_multiset(
        [(b"segment-1/warc",), (b"old.warc",)]
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, size):
    rows = [(n, "u", "tiny" if n % 2 else "large") for n in range(1, 301)]
    records_df = pages_to_records(make_pages_df(spark, rows), NOON, min_revisit_bytes=5)
    responses = records_df.where("record_type = 'response'").collect()
    assert sorted(int(row.page_id) for row in responses) == sorted(
        [2, *range(1, 301, 2)]
    )


def test_only_duplicate_pages_are_shuffled_above_broadcast_threshold(spark):
    rows = [(n, "u", f"<p>page {n % 980}") for n in range(1000)]
    with configured(spark, {BROADCAST_BYTES: "0"}):
        records_df = pages_to_records(make_pages_df(spark, rows), NOON)
        records = to_multiset(records_df)
        edge_case_records = to_multiset(
            pages_to_records(make_pages_df(spark, PAGES), NOON)
        )
    assert 40 <= max(count_shuffled_rows(records_df, "payload")) < 50
    assert records == to_multiset(pages_to_records(make_pages_df(spark, rows), NOON))
    assert edge_case_records == to_multiset(
        pages_to_records(make_pages_df(spark, PAGES), NOON)
    )


def test_archived_pages_with_duplicates_match_python_reference(spark, tmp_path):
    make_pages_df(spark, PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in PAGES]
    original_ids = {
        data: page_id
        for page_id, data in sorted(row for row in payloads if row[0])[::-1]
    }
    assert to_multiset(archived_pages(spark, str(tmp_path))) == to_multiset(
        (page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        + (
            ("response", None)
            if page_id == original_ids[data]
            else ("revisit", original_ids[data])
        )
        for page_id, data in payloads
    )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    write_warc(pages_to_records(make_pages_df(spark, []), NOON), str(tmp_path / "out"))
    assert read_warc(spark, str(tmp_path / "out")).collect() == []
