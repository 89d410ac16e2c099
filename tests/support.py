"""Helpers for building small test inputs and comparing results. All sample names are synthetic."""

import gzip
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb

from namesieve.functions.constants import constant_frame
from namesieve.sources.tables import SCHEMAS

# Harmless placeholders for blocklist terms; together they exercise every generator.
WORDS = [
    *("widget", "sprocket", "bolt", "rod", "banana", "red anvil"),
    *("gizmo.*", ".*flywheel", "t-nut", "c-clamp", "co$$"),
]


def table(spark, schema, rows):
    """Build a DataFrame from tuples in schema order. Column types must not contain commas."""
    column_names = [field.split()[0].strip("`") for field in schema.split(",")]
    serialized_rows = [
        [v.isoformat() if isinstance(v, datetime) else v for v in row] for row in rows
    ]
    return constant_frame(
        spark,
        (dict(zip(column_names, row, strict=True)) for row in serialized_rows),
        schema,
    )


def column(spark, name, values):
    """Build a DataFrame with a single string column."""
    return table(spark, f"{name} string", [(value,) for value in values])


def timestamp_at_minute(minutes):
    """Return a timestamp `minutes` after midnight on the test session's DST transition date."""
    return (
        None if minutes is None else datetime(2025, 3, 9) + timedelta(minutes=minutes)
    )


def entry(
    entry_id, key="k", first=None, last=None, at=0, kind="A", source="WEB", received=0
):
    """Build a feed row. `at` and `received` are offsets in minutes."""
    return (
        entry_id,
        key,
        source,
        kind,
        first,
        None,
        last,
        None,
        timestamp_at_minute(at),
        timestamp_at_minute(received),
    )


def make_feed_df(spark, entries):
    return table(spark, SCHEMAS["name_records"], entries)


def make_record_line(key, first, last):
    """Build a record line with just enough fields to hold the first and last names."""
    return f"{key},,,,,{first},,{last}"


def to_multiset(rows):
    """Convert a DataFrame or iterable of rows to a multiset, rounding floats to nine decimals."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(f"{v:.9f}" if isinstance(v, float) else v for v in row) for row in rows
    )


def read_gzip_lines(directory):
    """Read the lines of all gzip files under a directory, in path order."""
    texts = (
        gzip.decompress(file.read_bytes())
        for file in sorted(Path(directory).rglob("*.gz"))
    )
    return [line for text in texts for line in text.decode().split("\n")[:-1]]


def run_duckdb(data_dir, statement):
    """Run a DuckDB statement against the Parquet tables in a data directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection.execute(statement)


def assert_same_as_sql(df, data_dir, statement):
    expected = run_duckdb(data_dir, statement)
    assert df.columns == [name for name, *_ in expected.description]
    assert to_multiset(df) == to_multiset(expected.fetchall())


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df, column_name):
    """Return the row count of each shuffle containing the column. Collect `df` before calling."""
    counts = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if (node_name := node.nodeName()) == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node_name.endswith("QueryStage"):
            nodes.append(node.plan())
        elif node_name == "Exchange" and column_name in node.schema().fieldNames():
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        nodes += map(node.children().apply, range(node.children().size()))
    return counts


@contextmanager
def configured(spark, settings):
    """Temporarily set session configs. They are unset on exit, so must start at their defaults."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)
