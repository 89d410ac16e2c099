"""Screen free text token by token."""

from __future__ import annotations

from pyspark.sql import DataFrame

from namesieve.functions.constants import identifier
from namesieve.functions.text import normalize_case, tokenize
from namesieve.operators.screen import Screen


def screen_words(df: DataFrame, column: str, screen: Screen) -> DataFrame:
    """Tokenize a text column and screen each token independently.

    Adds ``n_tokens``, ``n_flagged``, and the first flagged token's ``first_pos`` (1-based),
    ``first_token`` and ``first_reason``. The symbols detector is disabled because harmless symbol
    sequences are common in prose. Matches never span tokens, so stripping separators can't merge
    adjacent words into a false positive.
    """
    tokens_expr = f"coalesce({tokenize(normalize_case(identifier(column)))}, array())"
    flagged_expr = "filter(pieces, _token -> array_contains(hits.norm, _token))"
    return screen.pieces(
        df.selectExpr("*", f"{tokens_expr} AS pieces"), symbols=False
    ).selectExpr(
        "* EXCEPT (pieces, hits)",
        "CAST(size(pieces) AS bigint) AS n_tokens",
        f"CAST(if(size(hits) = 0, 0, size({flagged_expr})) AS bigint) AS n_flagged",
        "array_position(pieces, get(hits, 0).norm) AS first_pos",
        "get(hits, 0).norm AS first_token",
        "get(hits, 0).reason AS first_reason",
    )
