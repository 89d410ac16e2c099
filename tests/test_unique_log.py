"""Tests for UniqueLog: deduplication by ID and bounded file reads per batch."""

import random
from itertools import pairwise
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from namesieve.sources import folders
from namesieve.sources.unique_log import IndexConfig, UniqueLog
from tests.support import to_multiset, table

SCHEMA = "id bigint, note string"


def rows(spark, ids, note=""):
    return table(spark, SCHEMA, [(row_id, note) for row_id in ids])


def write_history(log_dir, batch_ids):
    """Write synthetic batches of ten consecutive IDs each, using the log's directory layout."""
    for batch_id in batch_ids:
        batch_dir = log_dir / f"batch={batch_id}"
        batch_dir.mkdir()
        pq.write_table(
            pa.table({"id": range(10 * batch_id, 10 * batch_id + 10)}),
            batch_dir / "0.parquet",
        )
        (batch_dir / "_SUCCESS").touch()


def read_ids_by_file(df):
    files = (unquote(urlsplit(file).path) for file in df.inputFiles())
    return {Path(file): pq.ParquetFile(file).read()["id"].to_pylist() for file in files}


def test_deduplicates_by_id_keeping_row_from_earliest_batch(spark, tmp_path, size):
    rng = random.Random(9)
    boundary_ids = [-(2**63), 2**63 - 1, 0]
    ids = boundary_ids + [
        rng.randrange(-(2**63), 2**63) >> rng.randrange(60) for _ in range(120)
    ]
    batches = [rng.choices(ids, k=n) for n in (40, 0, 60, 5, 50, 30)] + [ids]
    log = UniqueLog(
        spark, str(tmp_path), SCHEMA, "id", IndexConfig(2, ids_per_range=10)
    )
    first_batch_by_id = {}
    for batch_id, batch in enumerate(batches):
        log.append(rows(spark, batch, str(batch_id)), batch_id)
        first_batch_by_id = dict.fromkeys(batch, str(batch_id)) | first_batch_by_id
    assert to_multiset(log.read()) == to_multiset(first_batch_by_id.items())


def test_file_access_per_batch_does_not_grow_with_history(spark, tmp_path, monkeypatch):
    log = UniqueLog(
        spark, str(tmp_path), SCHEMA, "id", IndexConfig(18, ids_per_range=60)
    )
    accessed_paths = []
    original_locate = folders.locate
    io_counts = {}
    monkeypatch.setattr(
        folders,
        "locate",
        lambda *path: accessed_paths.append(path) or original_locate(*path),
    )
    for batch_id in range(201):
        new_ids = range(10 * batch_id, 10 * batch_id + 10)
        duplicate_id = 7
        if batch_id and batch_id % 18 == 0 or batch_id in (20, 200):
            batch_df = rows(spark, [*new_ids, duplicate_id])
            accessed_paths.clear()
            log.append(batch_df, batch_id)
            io_counts[batch_id] = len(accessed_paths), len(
                log.earlier_ids(batch_df, batch_id).inputFiles()
            )
        else:
            write_history(tmp_path, [batch_id])
    assert io_counts[200] == io_counts[20] and io_counts[200][1] <= 4
    assert io_counts[198] == io_counts[36]
    assert to_multiset(log.read().select("id")) == to_multiset(
        (row_id,) for row_id in range(2010)
    )


def test_index_ranges_are_sorted_disjoint_and_rewritten_incrementally(spark, tmp_path):
    log = UniqueLog(
        spark, str(tmp_path), SCHEMA, "id", IndexConfig(2, ids_per_range=25)
    )
    all_ids_df = rows(spark, range(420))
    write_history(tmp_path, range(40))
    before = read_ids_by_file(log.earlier_ids(all_ids_df, 40))
    write_history(tmp_path, [40, 41])
    after = read_ids_by_file(log.earlier_ids(all_ids_df, 42))
    assert len(after) > 8 and len(before.keys() - after.keys()) == 1
    assert sum(sorted(after.values()), []) == list(range(420))
    assert all(
        prev_ids[-1] < next_ids[0]
        for prev_ids, next_ids in pairwise(sorted(after.values()))
    )


def test_interrupted_indexing_does_not_lose_data(spark, tmp_path, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    log = UniqueLog(spark, str(tmp_path), SCHEMA, "id", IndexConfig(2, ids_per_range=5))
    write_history(tmp_path, [0, 1])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "mark_complete", raise_interrupted)
        log.append(rows(spark, [3, 20]), 2)
    assert not log.has_batch(2)
    log.append(rows(spark, [3, 20]), 2)
    assert to_multiset(log.read().select("id")) == to_multiset(
        (row_id,) for row_id in range(21)
    )


def test_handles_null_ids_and_missing_batches(spark, tmp_path):
    log = UniqueLog(
        spark, str(tmp_path / "new"), SCHEMA, "id", IndexConfig(every_batches=1)
    )
    assert log.read().collect() == []
    log.append(table(spark, SCHEMA, [(None, "a"), (None, "a"), (None, "b")]), 3)
    log.append(table(spark, SCHEMA, [(None, "c"), (1, "d")]), 4)
    assert to_multiset(log.read()) == to_multiset(
        [(None, "a"), (None, "b"), (None, "c"), (1, "d")]
    )
