"""``warc``, a Python data source that reads and writes directories of WARC files.

Files are opened through ``pyarrow.fs``, so a directory may be on a shared mount, HDFS, S3 or GCS.

Spark shares one reader across all scans of a loaded Python source in a query, so a filter pushed
down by one scan would apply to all of them. To avoid this, predicates are declared at load time,
and the reader accepts only the pushed filters that match them.
"""

from __future__ import annotations

import io
import json
import operator
import re
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from namesieve.llm.web.warc_format import Record, encode_record, scan_records

# Maps columns to WARC header names. Page-ID is an extension that stores a caller-supplied ID.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "page_id": "Page-ID",
}
HEADER_SCHEMA = ", ".join(
    [*(f"{column} string" for column in HEADERS), "content_length long"]
)
SCHEMA = f"{HEADER_SCHEMA}, http_head binary, payload binary"

_FIELD_NAMES = {column: name.lower() for column, name in HEADERS.items()}
_VISIBLE_ARCHIVE = re.compile(r"(/[^_./][^/]*)+\.warc(\.gz)?")
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1 << 10
# On object stores a rename is an I/O-bound copy, so renames run concurrently.
_MAX_CONCURRENT_RENAMES = 32
# Maps each operator to its comparison function and the constructor of the equivalent Spark filter.
_COMPARISON_OPERATORS = {
    "=": (operator.eq, ds.EqualTo),
    "!=": (operator.ne, lambda column, value: ds.Not(ds.EqualTo(column, value))),
    ">": (operator.gt, ds.GreaterThan),
    ">=": (operator.ge, ds.GreaterThanOrEqual),
    "<": (operator.lt, ds.LessThan),
    "<=": (operator.le, ds.LessThanOrEqual),
    "in": (
        lambda value, values: value in values,
        lambda column, values: ds.In(column, tuple(values)),
    ),
    "startswith": (str.startswith, ds.StringStartsWith),
    "endswith": (str.endswith, ds.StringEndsWith),
    "contains": (operator.contains, ds.StringContains),
}


class HeaderPredicate(NamedTuple):
    """A predicate such as ``("record_type", "=", "response")``. A missing header never matches."""

    column: str
    relation: str
    value: Any

    def holds(self, row: dict) -> bool:
        actual = row[self.column]
        return actual is not None and _COMPARISON_OPERATORS[self.relation][0](
            actual, self.value
        )

    def implied_filters(self) -> list[ds.Filter]:
        if (
            self.column not in (*HEADERS, "content_length")
            or self.relation not in _COMPARISON_OPERATORS
        ):
            raise ValueError(
                f"{self} needs a header column and one of {', '.join(_COMPARISON_OPERATORS)}"
            )
        _, make_filter = _COMPARISON_OPERATORS[self.relation]
        return [make_filter((self.column,), self.value), ds.IsNotNull((self.column,))]


class WarcDataSource(ds.DataSource):
    """Reads and writes the WARC files at ``path``.

    Read options: ``partition_bytes``, ``min_partitions`` and ``where`` (a JSON list of
    :class:`HeaderPredicate` triples). Write options: ``file_bytes`` and ``level``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        partition_bytes = int(self.options.get("partition_bytes", 128 << 20))
        min_partitions = int(self.options.get("min_partitions", 1))
        predicates = [
            HeaderPredicate(*spec)
            for spec in json.loads(self.options.get("where", "[]"))
        ]
        return WarcReader(
            self.options["path"], schema, predicates, partition_bytes, min_partitions
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "WARC files are only ever added to a folder; use mode 'append'"
            )
        file_bytes = int(self.options.get("file_bytes", 256 << 20))
        return WarcWriter(
            self.options["path"], file_bytes, int(self.options.get("level", 3))
        )


@dataclass
class WarcFiles(ds.InputPartition, ds.WriterCommitMessage):
    """The files read or written by a single task."""

    paths: list[str]


class WarcReader(ds.DataSourceReader):
    """Reads a record's block only if its headers match all predicates and the schema needs it."""

    def __init__(
        self,
        path: str,
        schema: StructType,
        predicates: list[HeaderPredicate],
        partition_bytes: int,
        min_partitions: int,
    ):
        self._path = path
        self._schema = to_arrow_schema(schema)
        self._tests = predicates
        self._partition_bytes = partition_bytes
        self._min_partitions = min_partitions
        self._applied = [
            f for predicate in predicates for f in predicate.implied_filters()
        ]

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        return [f for f in filters if f not in self._applied]

    def partitions(self) -> list[WarcFiles]:
        """Pack whole files into partitions with a target size of ``partition_bytes``.

        The target is lowered if needed to aim for at least ``min_partitions`` partitions.
        """
        files = _list_warc_files(self._path)
        even_split_bytes = sum(file.size for file in files) / self._min_partitions
        partitions, n_bytes = [WarcFiles([])], 0
        for file in files:
            if n_bytes and n_bytes + file.size > min(
                self._partition_bytes, even_split_bytes
            ):
                partitions.append(WarcFiles([]))
                n_bytes = 0
            partitions[-1].paths.append(file.path)
            n_bytes += file.size
        return partitions

    def read(self, partition: WarcFiles) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for row in self._rows(partition.paths):
            rows.append(row)
            n_bytes += _ROW_BYTES + len(row.get("payload", b""))
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, paths: list[str]) -> Iterator[dict]:
        filesystem, _ = _resolve_filesystem(self._path)
        needs_content = not {"http_head", "payload"}.isdisjoint(self._schema.names)
        for path in paths:
            with io.BufferedReader(filesystem.open_input_file(path), 1 << 20) as file:
                try:
                    for record in scan_records(file):
                        row = _header_row(record)
                        if all(predicate.holds(row) for predicate in self._tests):
                            if needs_content:
                                row["http_head"], row["payload"] = record.read_content()
                            yield row
                except Exception as error:
                    error.add_note(f"while reading {path}")
                    raise


class WarcWriter(ds.DataSourceArrowWriter):
    """Stages task output in uniquely named hidden files, which become visible on job commit.

    Failed or duplicate task attempts therefore never add records.
    """

    def __init__(self, path: str, file_bytes: int, level: int):
        self._path = path
        self._file_bytes = file_bytes
        self._level = level

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcFiles:
        filesystem, output_dir = _resolve_filesystem(self._path)
        filesystem.create_dir(output_dir)
        prefix = f"{output_dir}/_part-{TaskContext.get().partitionId():05}-{uuid.uuid4().hex}"
        members = (self._encode(row) for batch in iterator for row in batch.to_pylist())
        staged_files = WarcFiles([])
        for first_member in members:
            staged_files.paths.append(f"{prefix}-{len(staged_files.paths):03}.warc.gz")
            with filesystem.open_output_stream(
                staged_files.paths[-1], None, 1 << 20
            ) as file:
                n_bytes = file.write(first_member)
                while n_bytes < self._file_bytes and (member := next(members, None)):
                    n_bytes += file.write(member)
        return staged_files

    def commit(self, messages: list[WarcFiles]) -> None:
        filesystem, output_dir = _resolve_filesystem(self._path)
        filesystem.create_dir(output_dir)
        staged_paths = _written_paths(messages)
        final_paths = [
            f"{output_dir}/{path.removeprefix(f'{output_dir}/_')}"
            for path in staged_paths
        ]
        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            list(pool.map(filesystem.move, staged_paths, final_paths))

    def abort(self, messages: list[WarcFiles | None]) -> None:
        filesystem, _ = _resolve_filesystem(self._path)
        for path in _written_paths(messages):
            filesystem.delete_file(path)

    def _encode(self, row: dict) -> bytes:
        headers = {name: row.get(column) for column, name in HEADERS.items()}
        block = (row.get("http_head") or b"") + (row.get("payload") or b"")
        return encode_record(headers, block, self._level)


def _header_row(record: Record) -> dict:
    row = {column: record.headers.get(name) for column, name in _FIELD_NAMES.items()}
    return row | {"content_length": record.length}


def _list_warc_files(path: str) -> list[fs.FileInfo]:
    """Recursively list non-hidden WARC files, sorted by path, or just ``path`` if it is a file."""
    filesystem, base_path = _resolve_filesystem(path)
    if (entry := filesystem.get_file_info(base_path)).is_file:
        return [entry]
    entries = filesystem.get_file_info(fs.FileSelector(base_path, recursive=True))
    return [
        entry
        for entry in sorted(entries, key=operator.attrgetter("path"))
        if entry.is_file
        and _VISIBLE_ARCHIVE.fullmatch(entry.path.removeprefix(base_path))
    ]


def _written_paths(messages: Iterable[WarcFiles | None]) -> list[str]:
    return [path for message in messages if message for path in message.paths]


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and a path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").strip("/")
    return fs.FileSystem.from_uri(path.rstrip("/").replace("s3a://", "s3://", 1))
