"""Test the reports and the corpus pipeline on the sample tables."""

import hashlib
import html
import re
import struct
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from namesieve.llm import queries
from namesieve.llm.quality.classifier import score_quality
from namesieve.session import materialize
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    add_conflicting_columns,
)
from tests.support import assert_same_as_sql, to_multiset


def read_rows(data_dir, table_name, *columns):
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def ids_to_bytes(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def texts(small_data):
    return read_rows(small_data, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
        (queries.rule_verdicts, queries.RULE_VERDICTS_SQL),
        (queries.rule_ablation, queries.RULE_ABLATION_SQL),
        (queries.infilling_round_trip, queries.INFILLING_ROUND_TRIP_SQL),
    ],
    ids=["archived_pages", "rule_verdicts", "rule_ablation", "infilling_round_trip"],
)
def test_report_matches_reference_sql(spark, small_data, query, statement):
    assert_same_as_sql(query(spark, small_data), small_data, statement)


def test_top_collocations_match_reference_sql(spark, medium_data):
    result_df = queries.top_collocations(spark, medium_data)
    assert_same_as_sql(result_df, medium_data, queries.TOP_COLLOCATIONS_SQL)


def test_extracts_article_text_from_pages(spark, small_data):
    def extract_article(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = read_rows(small_data, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(markup), len(extract_article(markup)))
        for page_id, url, markup in pages
    ]
    assert to_multiset(queries.extract_page_texts(spark, small_data)) == to_multiset(
        expected
    )


def test_quality_classifier_is_accurate_on_held_out_labels(spark, medium_data):
    labels = dict(read_rows(medium_data, "labels", "doc_id", "quality"))
    scores = queries.compute_quality_scores(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores
    )
    held_out = [row for row in scores if row.held_out and row.doc_id in labels]
    assert (
        sum(row.predicted == labels[row.doc_id] for row in held_out)
        >= 0.97 * len(held_out)
        > 50
    )


def test_near_duplicates_match_brute_force(spark, small_data, texts):
    expected = Counter(brute_force.find_duplicate_groups(texts, width=2))
    assert to_multiset(queries.find_near_duplicates(spark, small_data)) == expected


def test_duplicate_substring_stats_match_brute_force(spark, small_data, texts):
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts}
    assert to_multiset(
        queries.duplicate_substring_stats(spark, small_data)
    ) == to_multiset(
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(remaining),
            len(spans),
            sha256(remaining),
        )
        for doc_id, spans, remaining in brute_force.find_repeated_spans(texts, 50)
    )


def test_sentencepiece_round_trip_matches_reference(
    spark, small_data, texts, tokenizer_dir
):
    tokenizer = sentencepiece.SentencePieceProcessor(
        f"{tokenizer_dir}/piece_bpe_32k.model"
    )
    encoded = [(doc_id, tokenizer.encode(text, add_eos=True)) for doc_id, text in texts]
    assert to_multiset(
        queries.sentencepiece_round_trip(spark, small_data)
    ) == to_multiset(
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer.decode(ids)),
        )
        for doc_id, ids in encoded
    )


def test_byte_pair_round_trip_matches_reference(
    spark, small_data, texts, tokenizer_dir
):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    encoded = [
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in texts
    ]
    assert to_multiset(queries.byte_pair_round_trip(spark, small_data)) == to_multiset(
        (
            doc_id,
            len(ids),
            sha256(ids_to_bytes(ids)),
            sha256(tokenizer.decode(ids, False)),
        )
        for doc_id, ids in encoded
    )


def assert_packed(pieces_df, rows, tokenizer_dir):
    """Assert that each token is in exactly one piece and each sequence's pieces are contiguous."""
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    encoded = [
        (doc_id, [*encoding.ids, 1])
        for (doc_id, _), encoding in zip(rows, encodings, strict=True)
    ]
    ids_by_doc = {(doc_id, len(ids)): ids for doc_id, ids in encoded}
    sequence_lengths = Counter()
    packed_positions = Counter()
    for piece in pieces_df.orderBy("offset").collect():
        positions = range(piece.start, piece.start + piece.length)
        ids = [ids_by_doc[piece.doc_id, piece.doc_tokens][pos] for pos in positions]
        assert piece.ids_crc32 == zlib.crc32(ids_to_bytes(ids))
        assert (
            piece.offset == sequence_lengths[piece.sequence_id] <= 2048 - piece.length
        )
        sequence_lengths[piece.sequence_id] += piece.length
        packed_positions.update((piece.doc_id, pos) for pos in positions)
    assert packed_positions == Counter(
        (doc_id, pos) for doc_id, ids in encoded for pos in range(len(ids))
    )


def test_packed_pieces_contain_all_tokens(spark, small_data, texts, tokenizer_dir):
    assert_packed(queries.packed_pieces(spark, small_data), texts, tokenizer_dir)


def test_shuffled_shards_cover_every_document(spark, small_data, texts):
    shards = queries.shuffled_shards(spark, small_data).collect()
    assert to_multiset(row[:3] for row in shards) == to_multiset(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts
    )
    assert sorted(row.slot * 16 + row.shard for row in shards) == list(
        range(len(texts))
    )
    for row_number, row in enumerate(sorted(shards)):
        assert (row.slot, row.shard) == divmod(
            brute_force.feistel_permute(row_number, len(texts), 0), 16
        )


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, medium_data):
    vectors = dict(read_rows(medium_data, "embeddings", "vec_id", "embedding"))
    exact = brute_force.find_nearest_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    exact = {(query_id, vec_id, score) for query_id, _, vec_id, score in exact}
    approximate = (
        queries.embedding_neighbours(spark, medium_data).drop("rank").collect()
    )
    assert len(approximate) == len(exact) and len(
        exact & set(approximate)
    ) >= 0.9 * len(exact)


def test_pipeline_applies_every_stage_and_reuses_completed_output(
    spark, small_data, tokenizer_dir, tmp_path
):
    pieces_df = corpus_pipeline.run(spark, small_data, str(tmp_path))
    stage_dirs = [
        next((tmp_path / name).iterdir()) for name, _ in corpus_pipeline.STAGES
    ]
    scored, filtered, deduplicated, trimmed = (
        pq.read_table(path).to_pylist() for path in stage_dirs[:4]
    )
    assert 200 > len(scored) > len(filtered) > len(deduplicated) >= len(trimmed) > 120
    assert list(trimmed[0]) == pq.read_schema(f"{small_data}/documents.parquet").names

    groups = brute_force.find_duplicate_groups(
        [(row["doc_id"], row["text"]) for row in filtered], width=5
    )
    assert {row["doc_id"] for row in deduplicated} == {
        doc_id for doc_id, *_, is_first in groups if is_first
    }
    span_results = brute_force.find_repeated_spans(
        [(row["doc_id"], row["text"]) for row in deduplicated], 50
    )
    sizes = {
        doc_id: (len(remaining), len(spans))
        for doc_id, spans, remaining in span_results
    }
    for row in trimmed:
        n_remaining_bytes, n_spans = sizes[row["doc_id"]]
        assert (
            n_remaining_bytes - 6 * n_spans
            <= len(row["text"].encode())
            <= n_remaining_bytes
        )
        assert row["n_chars"] == len(row["text"])
    assert {row.doc_id for row in pieces_df.collect()} == {
        row["doc_id"] for row in trimmed
    }
    assert (
        corpus_pipeline.run(spark, small_data, str(tmp_path)).inputFiles()
        == pieces_df.inputFiles()
    )


CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "n_words",
    "component_id",
    "row_key",
    "repeats",
    "ids",
)


@pytest.fixture(params=[EDGE_CASE_DOCUMENTS, []], ids=["odd rows", "no rows"])
def rows(request):
    return request.param


@pytest.fixture
def docs(spark, rows):
    return add_conflicting_columns(
        make_documents_df(spark, rows).selectExpr("*", "bigint(NULL) n_chars"),
        *CONFLICTING_COLUMNS,
    )


def run_and_check_stage(stage, df, data_dir):
    """Run a stage, assert that other columns are preserved, and return its (doc_id, text) rows."""
    result_df = materialize(stage(df.sparkSession, df, data_dir))
    assert result_df.dtypes == df.dtypes
    assert_conflicting_columns_preserved(result_df, *CONFLICTING_COLUMNS)
    return to_multiset(result_df.select("doc_id", "text"))


def test_classifier_stage_filters_by_score_threshold(spark, small_data, rows, docs):
    model = queries.fit_corpus_model(spark, small_data)
    distinct_df = make_documents_df(
        spark, list(enumerate({text or "" for _, text in EDGE_CASE_DOCUMENTS}))
    )
    scores = {
        row.text: row.score for row in score_quality(distinct_df, model).collect()
    }
    assert min(scores.values()) < 0.7 < max(scores.values())
    expected = to_multiset(row for row in rows if scores[row[1] or ""] >= 0.7)
    assert (
        run_and_check_stage(corpus_pipeline.filter_by_classifier, docs, small_data)
        == expected
    )


def test_classifier_stage_keeps_all_rows_when_there_are_no_labels(
    spark, tmp_path, rows, docs
):
    docs.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    null_labels_df = spark.sql("SELECT 1L AS doc_id, int(NULL) AS quality")
    null_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert run_and_check_stage(
        corpus_pipeline.filter_by_classifier, docs, str(tmp_path)
    ) == to_multiset(rows)


def test_rule_stage_keeps_only_prose(rows, docs):
    expected = to_multiset(
        (doc_id, text) for doc_id, text in rows if ". " in (text or "")
    )
    assert (
        run_and_check_stage(corpus_pipeline.filter_by_rules, docs, "unused") == expected
    )


def test_deduplication_stage_keeps_first_row_of_each_group(rows, docs):
    groups = brute_force.find_duplicate_groups(rows, width=5)
    expected = to_multiset(
        {row for row, (*_, is_first) in zip(rows, groups, strict=True) if is_first}
    )
    assert (
        run_and_check_stage(corpus_pipeline.keep_one_of_each_group, docs, "unused")
        == expected
    )


def test_passage_stage_keeps_characters_outside_repeated_spans(rows, docs):
    expected = []
    for (doc_id, text), (_, spans, _) in zip(
        rows, brute_force.find_repeated_spans(rows, 50), strict=True
    ):
        data = bytearray((text or "").encode())
        for start, end in spans:
            data[start:end] = b"\xff" * (end - start)
        if not spans or (text := data.decode(errors="ignore")):
            expected.append((doc_id, text))
    for df in (docs, docs.drop("n_chars")):
        assert run_and_check_stage(
            corpus_pipeline.cut_repeated_passages, df, "unused"
        ) == to_multiset(expected)


def test_packing_stage_packs_every_row(spark, rows, docs, tokenizer_dir):
    assert_packed(
        corpus_pipeline.pack_sequences(spark, docs, "unused"), rows, tokenizer_dir
    )
