"""Test infilling examples against a string-slicing reference on synthetic texts."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from namesieve.llm.layout import displacement
from namesieve.llm.layout.displacement import SegmentRelocator
from namesieve.llm.layout.infilling import (
    InfillingConfig,
    make_examples,
    restore_texts,
    with_infilling,
    with_restored_text,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan

TEXTS = [
    "\n",
    "\n\n\n",
    "a\r\nb\n",
    "é\n🙂\u2028x",
    "<P\n>",
    "x <M> y\nz",
    "<\nS>\n<",
    "«m»\n1",
]
ADDED_COLUMNS = "n_units", "form", "prefix_chars", "middle_chars", "example"


@pytest.mark.parametrize(
    "infilling",
    [
        InfillingConfig(7, 100, 50, "line"),
        InfillingConfig(1, 70, 20, sentinels=("«p»", "«m»", "<|suffix|>")),
    ],
    ids=["lines", "characters"],
)
def test_examples_match_reference_and_round_trip(spark, infilling):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate(TEXTS * 12),
        (99, (generate_text(4000, "huge") + "\n") * 200),
    ]
    df = add_conflicting_columns(
        make_documents_df(spark, rows), "made", "form", "example", "restored"
    )
    restored_df = with_restored_text(with_infilling(df, infilling), infilling)
    assert to_multiset(
        restored_df.select("doc_id", *ADDED_COLUMNS, "restored")
    ) == to_multiset(
        (
            doc_id,
            *brute_force.build_infilling_example(doc_id, text, infilling),
            text or "",
        )
        for doc_id, text in rows
    )
    assert_conflicting_columns_preserved(
        restored_df.drop("text", *ADDED_COLUMNS, "restored"), "made"
    )
    assert "Exchange" not in get_physical_plan(restored_df)


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from([*"<>PSM\né🙂", "<P>"])).map("".join)),
    st.sampled_from(["line", "character"]),
    st.integers(0, 99),
)
def test_arbitrary_batches_round_trip(texts, unit, seed):
    config = InfillingConfig(percent=90, unit=unit)
    draws = np.random.default_rng(seed).integers(1 << 32, size=(len(texts), 4))
    examples = make_examples(pa.array(["skipped", *texts])[1:], draws, config)
    restored = restore_texts(
        examples.field("example"), examples.field("form"), config.sentinels
    )
    assert restored.to_pylist() == texts


def test_restore_returns_null_when_example_does_not_match_form(spark):
    rows = [
        ("<P>a<S>c<M>b", "psm", "abc"),
        ("<P>a<S>c<M>b", "spm", None),
        ("<P>a<S>c", "psm", None),
        ("a<S>c<M>b", "psm", None),
        ("x<S>c<P>a<M>b", "spm", None),
        ("<S>c<P>a<M>b", "spm", "abc"),
        ("abc", "other", None),
        ("<P>a", None, "<P>a"),
        (None, "plain", ""),
        (None, "psm", None),
    ]
    df = spark.createDataFrame([row[:2] for row in rows], "example string, form string")
    assert to_multiset(with_restored_text(df.coalesce(1))) == to_multiset(rows)


def test_segments_are_relocated_intact_across_chunk_boundaries(monkeypatch):
    monkeypatch.setattr(displacement, "_BYTES_AT_ONCE", 3)
    source = np.frombuffer(b"abcdefghij", np.uint8)
    target = np.full(11, ord("-"), np.uint8)
    relocator = SegmentRelocator(
        np.array([0, 0, 3, 8, 8, 10]), np.array([5, 8, 0, 9, 6])
    )
    relocator.scatter(source, target)
    assert (
        target.tobytes() == b"defgh-ijabc"
        and relocator.gather(target).tobytes() == b"abcdefghij"
    )


@pytest.mark.parametrize(
    "sentinels", [("<P>", "<P>", "<S>"), ("||", "a", "b"), ("", "a", "b")]
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="sentinels"):
        InfillingConfig(sentinels=sentinels)


def test_empty_input_returns_no_rows(spark):
    assert (
        with_restored_text(with_infilling(make_documents_df(spark, []))).collect() == []
    )
