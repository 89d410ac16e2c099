"""Read and write web pages as WARC archives, with payload deduplication."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from namesieve.llm.columns import named, nulls_last
from namesieve.llm.web.warc_source import HEADER_SCHEMA, SCHEMA, WarcDataSource
from namesieve.llm.workers import prepare_workers
from namesieve.operators.joins import Lookup
from namesieve.sources.folders import qualify_path

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The base-32 alphabets used by Spark's ``conv`` and by RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def read_warc(
    spark: SparkSession,
    path: str,
    where: Sequence[tuple[str, str, object]] = (),
    payloads: bool = True,
    **options,
) -> DataFrame:
    """Read records from a ``.warc`` or ``.warc.gz`` file, or all such files under a directory.

    ``where`` lists header predicates to push down to the reader, such as
    ``[("record_type", "=", "response"), ("content_length", "<", 10**6)]``. Content blocks are only
    decompressed for matching records, and never if ``payloads`` is false. The result can be filtered
    further like any DataFrame. Missing headers are null; a corrupt file raises an error naming it.
    """
    _register_data_source(spark)
    options.setdefault("partition_bytes", spark._jconf.filesMaxPartitionBytes())
    options.setdefault("min_partitions", spark.sparkContext.defaultParallelism)
    reader = spark.read.format("warc").schema(SCHEMA if payloads else HEADER_SCHEMA)
    return reader.options(where=json.dumps(list(where)), **options).load(
        qualify_path(spark, path)
    )


def write_warc(records: DataFrame, path: str, **options) -> None:
    """Append records with any of the :func:`read_warc` columns to a directory as gzip files."""
    _register_data_source(records.sparkSession)
    writer = records.write.format("warc").mode("append").options(**options)
    writer.save(qualify_path(records.sparkSession, path))


def pages_to_records(
    pages: DataFrame,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Convert each page to a record for :func:`write_warc`, with its UTF-8 HTML as the payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes
    a ``response`` and the rest become ``revisit`` records that reference it and omit the payload.
    Only digests are aggregated to find duplicates. If there are too many to broadcast, a digest
    filter avoids shuffling unique pages, and heavily skewed payloads are split across tasks.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``; line breaks and spaces
    in URLs are percent-encoded. Null ids sort last. Rows tied on the lowest id are all responses,
    and duplicate rows produce duplicate records. Other columns are ignored, and empty input
    produces no records.
    """
    df = pages.select(
        named(page_id).alias("page_id"),
        _target_uri(named(url)).alias("target_uri"),
        F.coalesce(named(html), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    first_record = F.min(nulls_last(F.col("page_id"), _record_id()))
    # Deduplicate on SHA-256, because collisions can be crafted for the SHA-1 digest WARC uses.
    originals = (
        df.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(first_record.alias("first"), F.count("*").alias("n_pages"))
        .where("n_pages > 1")
        .select("content", F.col("first.key").alias("page_id"), "first.record_id")
    )
    df = Lookup(originals, ["content"]).attach_to_few(df, ["content"], "original")
    is_revisit = F.expr(
        "original IS NOT NULL AND original.page_id IS DISTINCT FROM page_id"
    )
    return df.withColumn("sha1", F.sha1("payload")).select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(),
        F.lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")).alias("date"),
        "target_uri",
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.concat(F.lit("sha1:"), base32_digest(F.col("sha1"))).alias("payload_digest"),
        F.when(is_revisit, _REVISIT_PROFILE).alias("profile"),
        F.when(is_revisit, F.col("original.record_id")).alias("refers_to"),
        F.col("page_id").cast("string"),
        F.format_string(_HTTP_HEAD, F.octet_length("payload"))
        .cast("binary")
        .alias("http_head"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )


def resolve_revisits(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each revisit to the response it references, added as the struct column ``original``.

    ``responses`` must have ``record_id`` plus the columns to attach, such as a payload or digest.
    The struct is null if the response is in another archive.
    """
    target_ids = revisits.select(F.col("refers_to").alias("record_id")).distinct()
    originals = responses.join(target_ids, "record_id", "left_semi").dropDuplicates(
        ["record_id"]
    )
    return Lookup(originals, ["record_id"]).attach(revisits, ["refers_to"], "original")


def base32_digest(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 digest to WARC's base32. Ten hex digits map to eight base32 digits."""
    groups = (
        F.conv(F.substring(sha1_hex, start, 10), 16, 32) for start in range(1, 40, 10)
    )
    digits = F.concat(*(F.lpad(group, 8, "0") for group in groups))
    return F.translate(digits, _CONV_DIGITS, _BASE32_DIGITS)


def _record_id() -> Column:
    """Derive a deterministic UUIDv8 from the page, so task retries produce the same id."""
    record_key = F.to_json(F.struct("page_id", "target_uri", "content"))
    pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    uuid = F.regexp_replace(
        F.sha2(record_key, 256), pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
    return uuid.alias("record_id")


def _target_uri(url: Column) -> Column:
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return F.coalesce(url, F.lit("about:blank"))


def _register_data_source(spark: SparkSession) -> None:
    prepare_workers(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
