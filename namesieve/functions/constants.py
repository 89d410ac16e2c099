"""Embed Python values in a query plan as literals."""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_ROWS_PER_TASK = 100
_TOKENS_PER_BUCKET = 4


def quote(text: str) -> str:
    """Quote a SQL string literal, escaping ``${`` to prevent Spark's variable substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def identifier(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_array_literal(values: Iterable[str]) -> str:
    """Build a SQL array literal from a small collection of strings."""
    return f"CAST(array({', '.join(map(quote, values))}) AS array<string>)"


def constant_array(items: Iterable, element_type: str) -> Column:
    """Encode a large array as one literal, not one expression per item. Pass structs as dicts."""
    return F.from_json(F.lit(json.dumps(list(items))), f"array<{element_type}>")


def constant_frame(spark: SparkSession, rows: Iterable[dict], schema: str) -> DataFrame:
    """Build a small DataFrame without the Python worker that ``createDataFrame`` requires."""
    rows = list(rows)
    n_partitions = min(
        len(rows) // _ROWS_PER_TASK + 1, spark.sparkContext.defaultParallelism
    )
    row = F.slice(
        constant_array(rows, f"struct<{schema}>"), F.expr("CAST(id AS int) + 1"), 1
    )
    return spark.range(len(rows), numPartitions=n_partitions).select(F.inline(row))


def token_set(tokens: Iterable[str]) -> Column:
    """Encode tokens as a single hash set literal for :func:`in_token_set`.

    Tokens must not contain spaces or line feeds. ``IN (...)`` would add one expression per member
    to the plan, costing seconds of analysis per query for the thousands of spellings in a typical
    word list.
    """
    members = set(tokens)
    buckets = [" "] * (len(members) // _TOKENS_PER_BUCKET + 1)
    for token in members:
        buckets[zlib.crc32(token.encode()) % len(buckets)] += token + " "
    return F.split(F.lit("\n".join(buckets)), "\n")


def in_token_set(token: str, buckets: str) -> str:
    """Check whether a token is in a :func:`token_set`, in constant time."""
    bucket = f"get({buckets}, CAST(crc32({token}) % size({buckets}) AS int))"
    return f"contains({bucket}, concat(' ', {token}, ' '))"


def constant_map(entries: Mapping[str, object], value_type: str) -> Column:
    """Encode a string-keyed map as a single literal for :func:`map_lookup`.

    Spark map lookups are linear scans, so the entries are hashed into many small buckets.
    """
    buckets = [{} for _ in range(len(entries) // _TOKENS_PER_BUCKET + 1)]
    for key, value in entries.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    return constant_array(buckets, f"map<string, {value_type}>")


def map_lookup(key: str, buckets: str) -> str:
    """Look up a key in a :func:`constant_map` in constant time, returning null if it is missing."""
    return f"get({buckets}, CAST(crc32({key}) % size({buckets}) AS int))[{key}]"


def count_at_most(value: str, bounds: str, n_bounds: int) -> str:
    """Count the items <= ``value`` in a sorted array of length ``n_bounds`` using binary search."""
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range(max(n_bounds.bit_length(), 1)))
    )
    return f"""aggregate(array({steps}), 0,
        (_n, _step) -> if(get({bounds}, _n + _step - 1) <= {value}, _n + _step, _n))"""
