"""Packing tokenised documents into training sequences, with little padding and few splits."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesieve.llm.arrays import (
    append_to_rows,
    flatten_lists,
    from_matrix,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    run_offsets,
)
from namesieve.llm.columns import named, text_or_empty
from namesieve.llm.layout.differencing import Span, fill_windows
from namesieve.llm.tokens.word_bpe import make_batch_tokenizer
from namesieve.llm.workers import prepare_workers

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids array<int>, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long"
)
_SEQUENCE_SCHEMA = (
    "sequence_id long, ids array<int>, doc_ids array<long>, lengths array<long>"
)
_ToIds = Callable[[pa.Array], pa.Array]
_Step = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    Attributes:
        capacity: maximum number of tokens per sequence.
        end_id: optional end-of-document token id appended to each document.
        max_padding: padding fraction above which even documents that fit in a sequence are split.
        pool_tokens: approximate number of tokens packed together, which bounds task memory.
    """

    capacity: int = 2048
    end_id: int | None = None
    max_padding: float = 0.01
    pool_tokens: int = 1 << 20

    def __post_init__(self):
        if self.capacity < 1 or not 0 <= self.max_padding < 1:
            raise ValueError(
                "capacity must be positive, and max_padding at least 0 and below 1"
            )


def pack_documents(
    documents: DataFrame,
    packing: PackingConfig = PackingConfig(),
    doc_id: str = "doc_id",
    ids: str = "ids",
) -> DataFrame:
    """Pack documents into sequences, returning one row per document piece with its position.

    The columns are ``doc_id``, ``start`` (token offset within the document), ``length``,
    ``ids``, ``ids_crc32`` (checksum of the ids as little-endian int32), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (contiguous from 0 in each sequence). Long documents first fill
    whole sequences. Their remainders and all shorter documents are assigned to sequences by
    Karmarkar-Karp differencing.

    Each partition is packed locally, one pool of documents at a time, so there is no shuffle or
    key skew. Output is deterministic for the same input partitions; to mix sources, shard the
    documents first. Sequence ids are unique but not consecutive.

    Every row is a document, including duplicates and rows with a null id. Null arrays are treated
    as empty and null token ids are skipped. An empty document yields only ``end_id``, or no piece
    if that is unset. Ties are broken by row order. Other columns are ignored, and empty input
    gives empty output.
    """
    pack = partial(_pack_partition, lambda token_ids: token_ids, packing)
    return _apply_per_partition(
        documents, doc_id, named(ids).cast("array<int>"), pack, _PIECE_SCHEMA
    )


def pack_texts(
    documents: DataFrame,
    tokenizer_file: str,
    packing: PackingConfig = PackingConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise and pack texts on the same worker, treating null text as empty.

    See :func:`pack_documents` for details.
    """
    pack = partial(_pack_partition, make_batch_tokenizer(tokenizer_file), packing)
    return _apply_per_partition(
        documents, doc_id, text_or_empty(text), pack, _PIECE_SCHEMA
    )


def build_training_sequences(
    documents: DataFrame,
    tokenizer_file: str,
    pad_id: int,
    packing: PackingConfig = PackingConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Fuse :func:`pack_texts` and :func:`assemble_sequences` into one shuffle-free map stage."""
    pack = partial(_pack_partition, make_batch_tokenizer(tokenizer_file), packing)

    def assemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_padded_sequences(pieces, packing.capacity, pad_id)
            for pieces in pack(batches)
        )

    return _apply_per_partition(
        documents, doc_id, text_or_empty(text), assemble, _SEQUENCE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence, with padded ``ids`` and its pieces' ``doc_ids`` and ``lengths``.

    This shuffles the pieces, so write them to storage first. A packing task retried after executor
    loss may receive its rows in a different order and produce different sequences.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences_df = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"),
        (capacity - F.sum("length")).cast("int").alias("n_padding"),
    )
    return sequences_df.select(
        "sequence_id",
        F.concat(
            F.flatten("pieces.ids"), F.array_repeat(F.lit(pad_id), "n_padding")
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _apply_per_partition(
    documents: DataFrame, doc_id: str, content: Column, map_func: _Step, schema: str
) -> DataFrame:
    """Apply ``map_func`` to each partition and make its zero-based sequence ids globally unique."""
    prepare_workers(documents.sparkSession)
    input_df = documents.select(
        named(doc_id).cast("long").alias("doc_id"), content.alias("content")
    )
    id_offset = F.shiftleft(F.spark_partition_id().cast("long"), 32)
    return input_df.mapInArrow(map_func, schema).withColumn(
        "sequence_id", id_offset + F.col("sequence_id")
    )


def _pack_partition(
    to_ids: _ToIds, packing: PackingConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_sequences = 0
    tokenised = (
        batch.set_column(1, "ids", to_ids(batch["content"])) for batch in batches
    )
    for pool in _iter_pools(tokenised, packing.pool_tokens):
        tokens, offsets = flatten_lists(pool["ids"])
        if packing.end_id is not None:
            tokens, offsets = append_to_rows(tokens, offsets, packing.end_id)
        if sequences := _plan_sequences(np.diff(offsets).tolist(), packing):
            yield _build_piece_batch(
                sequences, n_sequences, pool["doc_id"], tokens, offsets
            )
            n_sequences += len(sequences)


def _iter_pools(
    batches: Iterable[pa.RecordBatch], pool_tokens: int
) -> Iterator[pa.Table]:
    pool, n_tokens = [], 0
    for batch in batches:
        pool.append(batch)
        n_tokens += len(batch["ids"].flatten()) + len(batch)
        if n_tokens >= pool_tokens:
            yield pa.Table.from_batches(pool)
            pool, n_tokens = [], 0
    if pool:
        yield pa.Table.from_batches(pool)


def _plan_sequences(
    lengths: list[int], packing: PackingConfig
) -> list[tuple[Span, ...]]:
    capacity = packing.capacity
    full_sequences = []
    remainders = []
    for doc_index, length in enumerate(lengths):
        split_point = length - length % capacity
        full_sequences += [
            (Span(capacity, doc_index, start),)
            for start in range(0, split_point, capacity)
        ]
        if split_point < length:
            remainders.append(Span(length - split_point, doc_index, split_point))
    return full_sequences + [
        window.spans
        for window in fill_windows(remainders, capacity, packing.max_padding)
    ]


def _build_piece_batch(
    sequences: list[tuple[Span, ...]],
    first_sequence_id: int,
    doc_ids: pa.ChunkedArray,
    tokens: np.ndarray,
    doc_offsets: np.ndarray,
) -> pa.RecordBatch:
    lengths, doc_indices, starts = np.array(
        [span for spans in sequences for span in spans]
    ).T
    sequence_offsets = lengths_to_offsets([len(spans) for spans in sequences])
    sequence_indices = offsets_to_row_indices(sequence_offsets)
    token_offsets = lengths_to_offsets(lengths)
    ids = tokens[concat_ranges(doc_offsets[doc_indices] + starts, lengths)].astype(
        "<i4", copy=False
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices).combine_chunks(),
            "start": starts,
            "length": lengths,
            "ids": list_array(ids, token_offsets),
            "ids_crc32": [
                zlib.crc32(piece) for piece in np.split(ids, token_offsets[1:-1])
            ],
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": token_offsets[:-1]
            - token_offsets[sequence_offsets[sequence_indices]],
        }
    )


def _build_padded_sequences(
    pieces: pa.RecordBatch, capacity: int, pad_id: int
) -> pa.RecordBatch:
    """Build padded sequences from one pool's pieces, which must already be in order."""
    sequence_ids = pieces["sequence_id"].to_numpy()
    sequence_offsets = run_offsets(sequence_ids)
    token_counts = row_sums(pieces["length"].to_numpy(), sequence_offsets)
    ids = np.full((len(token_counts), capacity), pad_id, np.int32)
    ids[np.arange(capacity) < token_counts[:, None]] = (
        pieces["ids"].flatten().to_numpy()
    )
    return pa.record_batch(
        {
            "sequence_id": sequence_ids[sequence_offsets[:-1]],
            "ids": from_matrix(ids),
            "doc_ids": list_array(pieces["doc_id"], sequence_offsets),
            "lengths": list_array(pieces["length"], sequence_offsets),
        }
    )
