"""A name classifier that uses only character-level features."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from namesieve.functions.constants import constant_frame, identifier, quote
from namesieve.functions.text import character_ngrams

_N_FEATURES = 1 << 17
_NGRAM_SIZES = (1, 2, 3, 4)
# A word shape collapses each run of letters, digits or symbols to one character: "k..sh" -> "a#a".
_WORD_SHAPE_REPLACEMENTS = {
    "[a-z]+": "a",
    "[0-9]+": "0",
    r"\p{Punct}+": "#",
    r"[^\p{ASCII}]+": "u",
    r"\s+": " ",
}


class NameModel:
    """Naive Bayes over the hashed character n-grams of a name and its word shape.

    Training is a single counting pass, so the model is independent of data partitioning. The
    n-grams generalize to spellings that no rule covers, such as typos and Unicode homoglyphs.
    """

    def __init__(self, classifier: NaiveBayesModel):
        self._classifier = classifier

    @classmethod
    def fit(cls, votes: DataFrame, positive_col: str, negative_col: str) -> NameModel:
        """Train on rows of ``norm``, weighted by their positive and negative example counts."""
        weighted_labels = f"inline(array((1D AS label, {positive_col} AS n), (0D AS label, {negative_col} AS n)))"
        # Add one featureless example per class so the model is defined even without reviews.
        prior = constant_frame(
            votes.sparkSession,
            ({"grams": [], "label": label, "n": 1} for label in (0, 1)),
            "grams array<string>, label double, n bigint",
        )
        examples = (
            _with_ngrams(votes)
            .selectExpr("grams", weighted_labels)
            .where("n > 0")
            .union(prior)
        )
        return cls(NaiveBayes(weightCol="n").fit(_hash_features(examples)))

    @classmethod
    def load(cls, path: str) -> NameModel:
        """Load a model written by :meth:`save`."""
        return cls(NaiveBayesModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self._classifier.save(path)

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1 for each ``norm``; higher favors the positive class.

        Overlapping n-grams are highly correlated, so the log odds are divided by the square root of
        the n-gram count. Otherwise nearly all scores would saturate at exactly 0 or 1.
        """
        classifier = self._classifier.copy().setPredictionCol("").setProbabilityCol("")
        predictions = classifier.transform(_hash_features(_with_ngrams(df)))
        log_odds = "(_evidence[1] - _evidence[0]) / sqrt(size(grams))"
        return predictions.withColumn(
            "_evidence", vector_to_array("rawPrediction")
        ).selectExpr(
            *map(identifier, df.columns), f"1 / (1 + exp(-{log_odds})) AS score"
        )


def _with_ngrams(df: DataFrame) -> DataFrame:
    word_shape = "norm"
    for pattern, replacement in _WORD_SHAPE_REPLACEMENTS.items():
        word_shape = f"regexp_replace({word_shape}, {quote(pattern)}, '{replacement}')"
    # Normalized names are lowercase, so uppercase letters can mark boundaries and n-gram types.
    ngram_exprs = [
        "array(_marked)",
        *(character_ngrams("_marked", ngram_size) for ngram_size in _NGRAM_SIZES),
        f"transform({character_ngrams('_outline', 3)}, _gram -> concat('O', _gram))",
    ]
    padded = df.selectExpr(
        "*",
        "concat('S', norm, 'E') AS _marked",
        f"concat('S', {word_shape}, 'E') AS _outline",
    )
    return padded.selectExpr(
        "* EXCEPT (_marked, _outline)", f"concat({', '.join(ngram_exprs)}) AS grams"
    )


def _hash_features(df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(numFeatures=_N_FEATURES, binary=True, inputCol="grams")
    return hashing_tf.setOutputCol("features").transform(df)
