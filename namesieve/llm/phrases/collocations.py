"""Extract collocations: phrases whose parts rarely occur separately, such as names and idioms."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namesieve.llm.columns import named, text_or_empty
from namesieve.llm.phrases.keys import KeyBatchTransforms
from namesieve.llm.phrases.streams import count_ngrams, with_related_counts
from namesieve.llm.workers import prepare_workers
from namesieve.session import get_shuffle_partitions
from namesieve.sources.folders import store_scratch

# The score of a phrase whose parts never occur separately.
MAX_SCORE = 1_000_000
UNKNOWN_LANGUAGE = "und"
# Number of buckets merged into one task in each round of the top-N reduction.
_FAN_IN = 16


@dataclass(frozen=True)
class PhraseConfig:
    """Settings for phrase extraction.

    Attributes:
        max_words: maximum number of words in a phrase.
        min_count: minimum number of occurrences within a language.
        absorbed_percent: drop a phrase if a longer one accounts for at least this percentage of
            its occurrences.
        breaks: ASCII delimiters that a phrase cannot span. Words are split on spaces and tabs.
    """

    max_words: int = 4
    min_count: int = 30
    absorbed_percent: int = 80
    breaks: str = ".,;:!?\n\v\f\r"

    def __post_init__(self):
        if self.max_words < 2 or min(self.min_count, self.absorbed_percent) < 1:
            raise ValueError("max_words must be 2 or more, and the thresholds positive")
        if not self.breaks.isascii():
            raise ValueError("breaks must be ASCII characters")


def find_collocations(
    documents_df: DataFrame,
    config: PhraseConfig = PhraseConfig(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Score each frequent ``phrase`` per ``lang``, excluding those subsumed by a longer phrase.

    ASCII letters are lowercased, and occurrences may overlap. Each split between two words is
    scored by the Dice coefficient in millionths, rounded down: twice the phrase's ``count``
    divided by ``left_count + right_count``. ``score`` is the minimum over all splits, with ties
    going to the first. ``lang_words`` is the language's total word count. All arithmetic is exact.

    Null text is treated as empty and a null language as ``und``. Texts are not truncated and rows
    are not deduplicated. Other columns are ignored. Empty input produces empty output.
    """
    prepare_workers(documents_df.sparkSession)
    transforms = KeyBatchTransforms(config.max_words, config.breaks)
    language = F.coalesce(named(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts_df = documents_df.select(
        F.concat(F.url_encode(language), F.lit(" ")).alias("tag"),
        text_or_empty(text_col).alias("text"),
    )
    counts_df = store_scratch(
        count_ngrams(texts_df, transforms, config.min_count), "phrase-counts"
    )
    return score_phrases(
        with_related_counts(counts_df, transforms), config.absorbed_percent
    )


def score_phrases(related_counts_df: DataFrame, absorbed_percent: int) -> DataFrame:
    """Compute :func:`find_collocations` results from :func:`~.streams.with_related_counts` rows."""
    denominator = f"{_widen_count('lefts[_k]')} + rights[n_words - _k]"
    split_expr = f"struct({_widen_count('count')} * {2 * MAX_SCORE} DIV ({denominator}) AS score, _k AS k)"
    return (
        related_counts_df.selectExpr(
            "*", "size(lefts) - 1 AS n_words", "element_at(lefts, -1) AS count"
        )
        .where("n_words >= 2")
        .where(
            f"{_widen_count('extension')} * 100 < {_widen_count('count')} * {absorbed_percent}"
        )
        .selectExpr(
            "*",
            f"array_min(transform(sequence(1, n_words - 1), _k -> {split_expr})) AS cut",
        )
        .selectExpr(
            "url_decode(substring_index(key, ' ', 1)) AS lang",
            "rtrim(substr(key, instr(key, ' ') + 1)) AS phrase",
            "count",
            "lefts[cut.k] AS left_count",
            "rights[n_words - cut.k] AS right_count",
            "lefts[0] AS lang_words",
            "cut.score",
        )
    )


def top_phrases_per_language(collocations_df: DataFrame, top_n: int) -> DataFrame:
    """Return the top phrases per language by score, count and byte order, with a 1-based ``rank``.

    Phrases are ranked in rounds of hash buckets, so no single task ranks an entire language.
    """
    sort_keys = F.desc("score"), F.desc("count"), "phrase"
    n_buckets = get_shuffle_partitions(collocations_df.sparkSession)
    while n_buckets > 1:
        bucket_window = Window.partitionBy(
            "lang", F.pmod(F.xxhash64("phrase"), F.lit(n_buckets))
        )
        ranked_df = collocations_df.withColumn(
            "rank", F.row_number().over(bucket_window.orderBy(*sort_keys))
        )
        collocations_df = ranked_df.where(f"rank <= {top_n}")
        n_buckets = -(-n_buckets // _FAN_IN)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*sort_keys))
    return collocations_df.withColumn("rank", rank.cast("long")).where(
        f"rank <= {top_n}"
    )


def _widen_count(count_expr: str) -> str:
    """Return SQL that casts a count to decimal so that multiplying it cannot overflow."""
    return f"CAST({count_expr} AS decimal(20, 0))"
