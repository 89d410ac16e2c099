"""File and directory utilities for any file system that Spark can access."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from namesieve.session import locate, new_scratch_path

_SUCCESS = "_SUCCESS"


def create_writer(df: DataFrame, replace: bool = False) -> DataFrameWriter:
    """Create a writer that adds a ``_SUCCESS`` marker. By default, it fails if the path exists."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    return writer.mode("overwrite" if replace else "errorifexists")


def store(df: DataFrame, folder: str, replace: bool = False) -> DataFrame:
    """Write the DataFrame as Parquet and return a DataFrame that reads it back."""
    create_writer(df, replace).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def store_scratch(df: DataFrame, label: str) -> DataFrame:
    """Call :func:`store` with a new path in shared scratch storage, which survives executor loss."""
    return store(df, new_scratch_path(df.sparkSession, label))


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize the DataFrame at a new path in shared scratch storage, and delete it on exit."""
    staging_folder = new_scratch_path(df.sparkSession, "staged")
    try:
        yield store(df, staging_folder)
    finally:
        file_system, path = locate(df.sparkSession, staging_folder)
        file_system.delete(path, True)


def write_report(
    spark: SparkSession, file_path: str, metrics: Mapping[str, object]
) -> None:
    """Write run metrics to a single JSON file."""
    write_bytes(spark, file_path, json.dumps(metrics).encode())


def write_bytes(spark: SparkSession, file_path: str, content: bytes) -> str:
    """Write a single small file and return its fully qualified path."""
    file_system, path = locate(spark, file_path)
    with closing(file_system.create(path)) as stream:
        stream.write(content)
    return qualify_path(spark, file_path)


def read_report(spark: SparkSession, file_path: str) -> dict:
    """Read a JSON report written by :func:`write_report`."""
    file_system, path = locate(spark, file_path)
    with closing(file_system.open(path)) as stream:
        return json.loads(stream.readAllBytes())


def exists(spark: SparkSession, name: str) -> bool:
    """Return whether the file or folder exists."""
    file_system, path = locate(spark, name)
    return file_system.exists(path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{folder}/{_SUCCESS}")


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Mark a folder as complete by writing a ``_SUCCESS`` marker."""
    write_bytes(spark, f"{folder}/{_SUCCESS}", b"")


def list_complete_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subfolders that have a ``_SUCCESS`` marker."""
    file_system, marker_glob = locate(spark, f"{folder}/*/{_SUCCESS}")
    statuses = file_system.globStatus(marker_glob) or []
    return sorted(status.getPath().getParent().getName() for status in statuses)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's files and subfolders."""
    file_system, path = locate(spark, folder)
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files in a folder."""
    file_system, path = locate(spark, folder)
    return file_system.getContentSummary(path).getLength()


def is_below_size_limits(
    spark: SparkSession, table_path: str, n_files: int, n_bytes: int
) -> bool:
    """Return whether non-hidden files are below the count and size limits, stopping at either limit."""
    file_system, path = locate(spark, table_path)
    files = file_system.listFiles(path, True)
    while n_files > 0 and n_bytes > 0 and files.hasNext():
        status = files.next()
        if not status.getPath().getName().startswith(("_", ".")):
            n_files = n_files - 1
            n_bytes = n_bytes - status.getLen()
    return n_files > 0 and n_bytes > 0


def qualify_path(spark: SparkSession, name: str) -> str:
    """Return the fully qualified path, with its file system scheme and no trailing slash."""
    file_system, path = locate(spark, name)
    return file_system.makeQualified(path).toString().rstrip("/")


def require_input_outside_outputs(
    spark: SparkSession, source: str, *outputs: str
) -> None:
    """Raise ``ValueError`` if the input is inside an output folder that the job will overwrite."""
    source_path, *output_paths = (
        qualify_path(spark, name) + "/" for name in (source, *outputs)
    )
    if source_path.startswith(tuple(output_paths)):
        raise ValueError(
            f"the input {source} lies in an output folder, and would be replaced"
        )
