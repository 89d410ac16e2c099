"""Fill-in-the-middle (FIM) examples (Bavarian et al., 2022), which move a text's middle to the end.

Each text is split at two points and written in one of three *forms*:

=========  ============================================
``psm``    ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
``spm``    ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
``plain``  the unchanged text
=========  ============================================

The transform and its inverse are map-only, with one vectorised scatter or gather per batch.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations, product
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namesieve.llm.arrays import binary_array, flatten_bytes, lengths_to_offsets
from namesieve.llm.columns import named, text_or_empty, unpack, unique_column_name
from namesieve.llm.layout.displacement import SegmentRelocator
from namesieve.llm.workers import prepare_workers

FORMS = ("plain", "psm", "spm")

_EXAMPLE_SCHEMA = (
    "n_units long, form string, prefix_chars long, middle_chars long, example string"
)
_PLAIN, _PSM, _SPM = range(3)
# Output positions of the prefix, middle and suffix for each form.
_SEGMENT_ORDERS = np.array([(0, 1, 2), (0, 2, 1), (1, 2, 0)])


@dataclass(frozen=True)
class InfillingConfig:
    """Settings for the FIM transform. The same seed and id always produce the same example.

    Attributes:
        seed: random seed. Change it to get different split points, e.g. for another epoch.
        percent: percentage of texts to transform.
        spm_percent: percentage of transformed texts that use the suffix-first form.
        unit: whether to split between lines (each including its line feed) or code points.
        sentinels: markers that precede the prefix, middle and suffix, respectively.
    """

    seed: int = 0
    percent: int = 50
    spm_percent: int = 50
    unit: Literal["line", "character"] = "character"
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self):
        if self.unit not in ("line", "character"):
            raise ValueError("unit must be 'line' or 'character'")
        # Overlaps could create a false match at a sentinel/text boundary and break restoration.
        is_nested = any(
            left in right for left, right in permutations(self.sentinels, 2)
        )
        has_overlap = any(
            left.endswith(right[:length])
            for left, right in product(self.sentinels, repeat=2)
            for length in range(1, len(right))
        )
        if len(self.sentinels) != 3 or is_nested or has_overlap:
            raise ValueError("three sentinels are needed that can't overlap each other")


def with_infilling(
    documents: DataFrame,
    config: InfillingConfig = InfillingConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add the FIM columns ``example``, ``form``, ``n_units``, ``prefix_chars`` and
    ``middle_chars``. The last two are lengths in code points and are null for the plain form.

    A text stays plain if it is empty, null or already contains a sentinel. Split points and form
    are derived from the SHA-256 of ``seed:doc_id`` (omitting a null id), so duplicate rows produce
    identical examples. Equal split points give an empty middle. Texts are processed whole,
    regardless of length. Empty input gives empty output.
    """
    prepare_workers(documents.sparkSession)

    @F.arrow_udf(_EXAMPLE_SCHEMA)
    def apply_fim(texts: pa.Array, draws: pa.Array) -> pa.Array:
        return make_examples(texts, draws.flatten().to_numpy().reshape(-1, 4), config)

    struct_col = unique_column_name(documents, "made")
    draws = _random_draws(config.seed, named(doc_id))
    return unpack(
        documents.withColumn(struct_col, apply_fim(text_or_empty(text), draws)),
        struct_col,
    )


def with_restored_text(
    examples: DataFrame,
    config: InfillingConfig = InfillingConfig(),
    example: str = "example",
    form: str = "form",
) -> DataFrame:
    """Add a ``restored`` column with the original text, using only the example and its form.

    A null example is treated as empty and a null form as plain. The result is null if the form is
    unknown or the example does not match it, e.g. after truncation.
    """
    prepare_workers(examples.sparkSession)

    @F.arrow_udf("string")
    def restore(texts: pa.Array, forms: pa.Array) -> pa.Array:
        return restore_texts(texts, forms, config.sentinels)

    forms = F.coalesce(named(form), F.lit(FORMS[_PLAIN]))
    return examples.withColumn("restored", restore(text_or_empty(example), forms))


def make_examples(
    texts: pa.Array, draws: np.ndarray, config: InfillingConfig
) -> pa.StructArray:
    """Build FIM examples for a batch of texts, using four random draws per text."""
    data, offsets = flatten_bytes(texts)
    unit_starts = _unit_starts(data, offsets, config.unit)
    unit_offsets = np.searchsorted(unit_starts, offsets)
    n_units = np.diff(unit_offsets)
    split_points = unit_starts[
        unit_offsets[:-1, None] + np.sort(draws[:, :2] % (n_units[:, None] + 1))
    ]
    segment_offsets = np.append(
        np.column_stack([offsets[:-1], split_points]), offsets[-1]
    )

    is_plain = (n_units == 0) | (draws[:, 2] % 100 >= config.percent)
    is_plain |= (_find_sentinels(texts, config.sentinels) >= 0).any(axis=1)
    forms = np.select(
        [is_plain, draws[:, 3] % 100 < config.spm_percent], [_PLAIN, _SPM], _PSM
    )

    sentinel_sizes = _sentinel_sizes(forms, config.sentinels)
    slots = 3 * np.arange(len(texts))[:, None] + _SEGMENT_ORDERS[forms]
    slot_sizes = np.empty(slots.size, np.int64)
    slot_sizes[slots] = sentinel_sizes + np.diff(segment_offsets).reshape(-1, 3)
    slot_offsets = lengths_to_offsets(slot_sizes)

    example_data = np.empty(slot_offsets[-1], np.uint8)
    SegmentRelocator(
        segment_offsets, (slot_offsets[slots] + sentinel_sizes).ravel()
    ).scatter(data, example_data)
    for positions, sentinel in zip(
        slot_offsets[slots[~is_plain]].T, config.sentinels, strict=True
    ):
        sentinel_bytes = np.frombuffer(sentinel.encode(), np.uint8)
        example_data[positions[:, None] + np.arange(len(sentinel_bytes))] = (
            sentinel_bytes
        )

    char_counts = (
        pc.utf8_length(_string_array(data, segment_offsets)).to_numpy().reshape(-1, 3)
    )
    columns = {
        "n_units": n_units,
        "form": pa.array(FORMS).take(forms),
        "prefix_chars": pa.array(char_counts[:, 0], pa.int64(), mask=is_plain),
        "middle_chars": pa.array(char_counts[:, 1], pa.int64(), mask=is_plain),
        "example": _string_array(example_data, slot_offsets[::3]),
    }
    return pa.record_batch(columns).to_struct_array()


def restore_texts(
    examples: pa.Array, form_names: pa.Array, sentinels: tuple[str, ...]
) -> pa.Array:
    """Reconstruct the original texts from a batch of examples and their form names."""
    example_data, offsets = flatten_bytes(examples)
    form_indices = pc.index_in(form_names, pa.array(FORMS, form_names.type))
    forms = form_indices.fill_null(_PLAIN).to_numpy()
    positions = _find_sentinels(examples, sentinels) * (forms != _PLAIN)[:, None]
    starts = positions + _sentinel_sizes(forms, sentinels)

    # Each segment ends at the next sentinel, or at the end of the example if it comes last.
    segment_orders = _SEGMENT_ORDERS[forms]
    bounds = np.column_stack(
        [np.take_along_axis(positions, segment_orders.argsort(), 1), np.diff(offsets)]
    )
    sizes = np.take_along_axis(bounds, segment_orders + 1, 1) - starts
    is_valid = (
        np.asarray(form_indices.is_valid())
        & (bounds[:, 0] == 0)
        & (sizes >= 0).all(axis=1)
    )

    segment_offsets = lengths_to_offsets((sizes * is_valid[:, None]).ravel())
    data = SegmentRelocator(
        segment_offsets, (offsets[:-1, None] + starts).ravel()
    ).gather(example_data)
    return pc.if_else(is_valid, _string_array(data, segment_offsets[::3]), None)


def _random_draws(seed: int, doc_id: Column) -> Column:
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    hex_chunks = (F.substring(digest, start, 8) for start in range(1, 33, 8))
    return F.array(*(F.conv(chunk, 16, 10).cast("long") for chunk in hex_chunks))


def _unit_starts(data: np.ndarray, offsets: np.ndarray, unit: str) -> np.ndarray:
    """Return the byte offset of each line or character, followed by the batch's end offset."""
    is_boundary = np.zeros(len(data) + 1, bool)
    if unit == "line":
        is_boundary[1:] = data == ord("\n")
    else:
        is_boundary[:-1] = data & 0xC0 != 0x80
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _find_sentinels(texts: pa.Array, sentinels: tuple[str, ...]) -> np.ndarray:
    """Return the byte offset of each sentinel's first occurrence in each text, or -1 if absent."""
    return np.column_stack(
        [pc.find_substring(texts, sentinel) for sentinel in sentinels]
    )


def _sentinel_sizes(forms: np.ndarray, sentinels: tuple[str, ...]) -> np.ndarray:
    return np.outer(forms != _PLAIN, [len(sentinel.encode()) for sentinel in sentinels])


def _string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    return binary_array(data, offsets).view(pa.string())
