"""Report queries that run each operator with its production settings on a full corpus table.

Reports return sizes and hashes instead of texts and token ids, so runs can be compared cheaply.
Vocabulary files are loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namesieve.llm.dedup.near import with_duplicate_groups
from namesieve.llm.dedup.passages import Passages, with_repeated_spans
from namesieve.llm.dedup.sketches import SimilarityConfig
from namesieve.llm.layout.infilling import (
    InfillingConfig,
    with_infilling,
    with_restored_text,
)
from namesieve.llm.layout.packing import PackingConfig, pack_texts
from namesieve.llm.layout.sharding import assign_shards, number_rows
from namesieve.llm.phrases.collocations import (
    PhraseConfig,
    top_phrases_per_language,
    find_collocations,
)
from namesieve.llm.quality import rules
from namesieve.llm.quality.classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from namesieve.llm.search.recall import search_table
from namesieve.llm.tables import read_corpus_repartitioned, read_corpus_table
from namesieve.llm.tokens.byte_pairs import (
    decode_byte_pairs,
    encode_byte_pairs,
    ids_to_bytes,
)
from namesieve.llm.tokens.pieces import decode_pieces, encode_pieces
from namesieve.llm.web import archives
from namesieve.llm.web.main_text import with_main_text
from namesieve.session import new_scratch_path
from namesieve.sources.folders import store_scratch

# Minimum score for a document to be classified as high quality.
GOOD_SCORE = 0.7
# 25% holdout split; these labels are excluded from training.
_HELD_OUT = "crc32(CAST(doc_id AS string)) % 4 <=> 2"
# Metadata feature for the classifier. Language and source are excluded to avoid biasing it.
_SIZE_CLASS = "floor(log2(1 + coalesce(octet_length(text), 0)))"


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing navigation, ads, comments and markup."""
    pages = with_main_text(read_corpus_repartitioned(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads and report the records read back."""
    pages = read_corpus_table(spark, data_dir, "pages")
    warc_dir = new_scratch_path(spark, "warc")
    archives.write_warc(
        archives.pages_to_records(pages, captured_at=datetime.now(UTC)), warc_dir
    )

    page_id = F.col("page_id").cast(pages.schema["page_id"].dataType)
    responses = archives.read_warc(spark, warc_dir, [("record_type", "=", "response")])
    responses = responses.select(
        "record_id",
        page_id,
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        archives.base32_digest(F.sha1("payload")).alias("payload_digest"),
        "record_type",
    )
    responses = store_scratch(responses, "responses")
    revisits = archives.read_warc(
        spark, warc_dir, [("record_type", "=", "revisit")], payloads=False
    )
    revisits = archives.resolve_revisits(revisits, responses).select(
        page_id,
        *("original.payload_bytes", "original.payload_digest", "record_type"),
        F.col("original.page_id").alias("refers_to"),
    )
    return responses.drop("record_id").unionByName(revisits, allowMissingColumns=True)


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           min(page_id) OVER (PARTITION BY payload) AS first_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + ('0b' || substr(unhex(sha1(payload))::BIT::VARCHAR, 5 * digit + 1, 5))::INT]
           FOR digit IN range(32)], '') AS payload_digest,
       if(page_id IS DISTINCT FROM first_id, 'revisit', 'response') AS record_type,
       if(page_id IS DISTINCT FROM first_id, first_id, NULL) AS refers_to
FROM payloads
"""


def compute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the quality classifier, flagging ``held_out`` evaluation rows."""
    documents = read_corpus_repartitioned(spark, data_dir, "documents")
    return score_quality(documents, fit_corpus_model(spark, data_dir)).selectExpr(
        "doc_id",
        f"{_HELD_OUT} AS held_out",
        "score",
        f"CAST(score >= {GOOD_SCORE}D AS int) AS predicted",
    )


def fit_corpus_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in ``data_dir``, excluding the holdout split."""
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").where(f"NOT ({_HELD_OUT})")
    return fit_quality_model(documents, labels, metadata=[_SIZE_CLASS])


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quality rule results, then apply the base and standard policies to them."""
    documents = read_corpus_repartitioned(spark, data_dir, "documents")
    results = rules.write_rule_results(documents, new_scratch_path(spark, "ledger"))
    evaluated = rules.apply_policy(
        rules.apply_policy(results, rules.BASE_POLICY, "base_kept"),
        rules.STANDARD_POLICY,
    )
    return evaluated.selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("NOT base_kept AS base_failed", "kept", "failed_rules"),
    )


RULE_VERDICTS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), places AS (
    SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT row, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM places WINDOW w AS (PARTITION BY row ORDER BY place)
), repeated AS (
    SELECT row, place FROM windows WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row, three) > 1
), covered AS (
    SELECT row, count(DISTINCT place + step) AS n FROM repeated, range(3) AS _(step) GROUP BY row
), measured AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(body, '[A-Z]')) AS n_capitals,
           len(regexp_extract_all(body, '[0-9]')) AS n_digits,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words
    FROM texts LEFT JOIN covered USING (row)
), ledger AS (
    SELECT *, (n_words < 50)::BIGINT
              + 2 * (2 * n_repeat_words > n_words)::INT
              + 4 * (10 * n_symbols > n_words)::INT
              + 8 * (2 * n_dup_lines > n_lines)::INT
              + 16 * (word_chars NOT BETWEEN 2 * n_words AND 15 * n_words)::INT
              + 32 * (2 * n_capitals > word_chars)::INT
              + 64 * (2 * n_digits > word_chars)::INT
              + 128 * (5 * n_repeat_words > n_words)::INT
              + 256 * (10 * n_dup_lines > 3 * n_lines)::INT AS failed_rules
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failed_rules % 4 > 0 AS base_failed, failed_rules % 128 = 0 AS kept, failed_rules
FROM ledger
"""


def rule_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each standard quality rule's failures and the data recovered by disabling it."""
    documents = read_corpus_repartitioned(spark, data_dir, "documents")
    return rules.ablate_rules(
        rules.with_rule_results(documents.select("text")), rules.STANDARD_POLICY
    )


RULE_ABLATION_SQL = f"""
WITH failures AS (
    SELECT failed_rules % 128 AS failed, n_words, unnest({list(rules.STANDARD_POLICY.rules)}) AS rule,
           1 << unnest(range(7)) AS own
    FROM ({RULE_VERDICTS_SQL})
)
SELECT rule, count(*) FILTER (failed & own > 0) AS failed_documents,
       count(*) FILTER (failed = own) AS regained_documents,
       coalesce(sum(n_words) FILTER (failed = own), 0)::BIGINT AS regained_words,
       bit_and(failed - own) FILTER (failed & own > 0) AS always_with
FROM failures GROUP BY rule
"""


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at 80% word-bigram similarity and flag one to keep per cluster."""
    documents = read_corpus_repartitioned(spark, data_dir, "documents")
    grouped = with_duplicate_groups(
        documents, SimilarityConfig(shingle_words=2, percent=80)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def duplicate_substring_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document stats for removing substrings of 50+ bytes seen in earlier documents."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = "CAST(coalesce(octet_length(text), 0) AS bigint)"
    return with_repeated_spans(documents, Passages(min_bytes=50)).selectExpr(
        "doc_id",
        f"{n_bytes} AS n_bytes",
        f"{n_bytes} - octet_length(repeats.kept) AS n_removed",
        "CAST(size(repeats.spans) AS bigint) AS n_spans",
        "sha2(repeats.kept, 256) AS kept_sha256",
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and then decode each document with the 32k SentencePiece model."""
    model_file = _tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
    documents = read_corpus_repartitioned(spark, data_dir, "documents")
    return decode_pieces(
        encode_pieces(documents, model_file, add_end=True), model_file
    ).selectExpr(
        "doc_id",
        "CAST(size(ids) AS bigint) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and then decode each document with the 49k BPE vocabulary."""
    tokenizer_file = _tokenizer_path(tokenizer_dir, "word_bpe_49k.json")
    documents = read_corpus_repartitioned(spark, data_dir, "documents")
    return decode_byte_pairs(
        encode_byte_pairs(documents, tokenizer_file), tokenizer_file
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids_to_bytes(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def infilling_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply line-level fill-in-the-middle (FIM) to each document, then restore the original."""
    config = InfillingConfig(seed=7, percent=100, spm_percent=50, unit="line")
    documents = read_corpus_table(spark, data_dir, "documents")
    return with_restored_text(with_infilling(documents, config), config).selectExpr(
        *("doc_id", "n_units AS n", "form", "prefix_chars", "middle_chars"),
        "sha2(example, 256) AS output_sha256",
        "sha2(restored, 256) AS restored_sha256",
    )


INFILLING_ROUND_TRIP_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
           [('0x' || substr(sha256(concat('7:', doc_id)), 8 * i + 1, 8))::BIGINT FOR i IN range(4)]
               AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
           greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           CASE WHEN n = 0 OR regexp_matches(body, '<[PSM]>') THEN 'plain'
                WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
), parts AS (
    SELECT *, coalesce(array_to_string(lines[1:low], ''), '') AS head,
           coalesce(array_to_string(lines[low + 1:high], ''), '') AS middle,
           coalesce(array_to_string(lines[high + 1:], ''), '') AS tail
    FROM cut
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(head)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN concat('<P>', head, '<S>', tail, '<M>', middle)
                        WHEN 'spm' THEN concat('<S>', tail, '<P>', head, '<M>', middle)
                        ELSE body END) AS output_sha256,
       sha256(body) AS restored_sha256
FROM parts
"""


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, with up to four words and 30+ occurrences."""
    documents = read_corpus_repartitioned(spark, data_dir, "documents")
    phrases = find_collocations(
        documents, PhraseConfig(max_words=4, min_count=30, absorbed_percent=80)
    )
    return top_phrases_per_language(phrases, 2000).selectExpr(
        *(
            "lang",
            "rank",
            "phrase",
            "count AS a",
            "left_count AS l",
            "right_count AS r",
        ),
        *("lang_words AS n", "score"),
    )


TOP_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS piece_no, lang,
           regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM pieces
), places AS (
    SELECT piece_no, lang, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM numbered
), windows AS (
    SELECT lang, [word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w] AS ahead
    FROM places WINDOW w AS (PARTITION BY piece_no ORDER BY place)
), counts AS MATERIALIZED (
    SELECT lang, ahead[1:width] AS words, count(*) AS f
    FROM (SELECT *, unnest(range(1, list_count(ahead) + 1)) AS width FROM windows) GROUP BY ALL
), totals AS (
    SELECT lang, count(*) AS n FROM places GROUP BY lang
), candidates AS MATERIALIZED (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, f AS a
    FROM counts WHERE len(words) > 1 AND f >= 30
), weakest AS (
    SELECT cuts.lang, phrase, a, first_part.f AS l, rest.f AS r,
           (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) AS cuts
    JOIN counts AS first_part ON first_part.lang = cuts.lang AND first_part.words = cuts.words[1:k]
    JOIN counts AS rest ON rest.lang = cuts.lang AND rest.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest JOIN totals USING (lang)
WHERE NOT EXISTS (
    FROM candidates AS longer
    WHERE longer.lang = weakest.lang AND longer.phrase <> weakest.phrase
      AND contains(' ' || longer.phrase || ' ', ' ' || weakest.phrase || ' ')
      AND 100 * longer.a >= 80 * weakest.a)
QUALIFY rank <= 2000
"""


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed 2048-token training sequences."""
    return pack_corpus(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def pack_corpus(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise with the 49k BPE vocabulary and pack; each chunk has ``ids`` and ``ids_crc32``."""
    tokenizer_file = _tokenizer_path(tokenizer_dir, "word_bpe_49k.json")
    return pack_texts(documents, tokenizer_file, PackingConfig(capacity=2048, end_id=1))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a deterministic shuffle into 16 equal-row-count shards."""
    documents = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return assign_shards(number_rows(documents, ["doc_id"]), n_shards=16).selectExpr(
        *("doc_id", "size", "text_crc32", "'rows' AS law", "shard", "slot"),
        "CAST(NULL AS int) AS grown_shard",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding, with probes tuned for 97% recall."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return search_table(
        embeddings, embeddings.where("vec_id % 20 = 0"), k=20, recall=0.97
    )


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
