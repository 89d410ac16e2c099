"""Find false negatives caused by split names, lookalike characters or misaligned fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.functions.constants import identifier
from namesieve.functions.lookalikes import normalize_lookalikes
from namesieve.functions.text import normalize_case
from namesieve.operators.screen import Screen, evaluate_once, norm_exprs
from namesieve.settings import NAME_COLUMNS
from namesieve.sources.records import STANDARD_LAYOUT, RecordLayout, parse_records


def cross_field_hits(
    df: DataFrame, screen: Screen, columns: Sequence[str] = NAME_COLUMNS
) -> DataFrame:
    """Return rows that match only with their fields concatenated. Adds ``norm`` and ``reason``."""
    fields = [identifier(column) for column in columns]
    concat_expr = normalize_case(f"concat_ws(' ', {', '.join(fields)})")
    non_empty = df.where(" AND ".join(f"{field} != ''" for field in fields))
    return _find_missed_hits(
        non_empty.selectExpr("*", f"{concat_expr} AS norm"), screen, columns
    )


def lookalike_hits(values: DataFrame, screen: Screen) -> DataFrame:
    """Return rows whose ``norm`` matches only after mapping lookalikes to ASCII (``plain_norm``)."""
    non_ascii = values.where(r"regexp_like(norm, r'\P{ASCII}')").selectExpr(
        "* EXCEPT (norm)", "norm AS typed", f"{normalize_lookalikes('norm')} AS norm"
    )
    return _find_missed_hits(non_ascii, screen, ["typed"]).selectExpr(
        "* EXCEPT (typed, norm, reason)",
        "typed AS norm",
        "norm AS plain_norm",
        "reason",
    )


def screen_misaligned_records(
    lines: DataFrame, screen: Screen, layout: RecordLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Screen each line's name fields and any positions extra separators may have shifted them to.

    Each extra field may have shifted a name one position to the right. Adds ``flag`` and the first
    hit's ``field_pos``, ``norm`` and ``reason``. The expected positions are checked first.
    """
    n_extra_expr = f"greatest(n_fields - {layout.n_fields}, 0)"
    expected_positions = ", ".join(map(str, layout.names.values()))
    shifted_positions = ", ".join(
        f"sequence({pos}, {pos} + {n_extra_expr})" for pos in layout.names.values()
    )
    candidates = (
        parse_records(lines, layout)
        .withColumn("_fields", F.expr(layout.split("line")))
        .withColumn(
            "_places",
            F.expr(
                f"array_distinct(concat(array({expected_positions}), {shifted_positions}))"
            ),
        )
        .withColumn(
            "pieces",
            F.expr(f"transform(_places, _at -> {normalize_case('get(_fields, _at)')})"),
        )
    )
    return screen.pieces(candidates).selectExpr(
        "* EXCEPT (_fields, _places, pieces, hits)",
        "if(size(hits) > 0, 1, 0) AS flag",
        "get(_places, CAST(array_position(pieces, get(hits, 0).norm) - 1 AS int)) AS field_pos",
        "get(hits, 0).norm AS norm",
        "get(hits, 0).reason AS reason",
    )


def _find_missed_hits(
    df: DataFrame, screen: Screen, columns: Sequence[str]
) -> DataFrame:
    """Return rows where a term matches ``norm`` but all ``columns`` pass. Adds ``reason``."""
    hits = screen.values(df, symbols=False).where("reason IS NOT NULL")
    inspected, findings = screen.inspect(hits, norm_exprs(columns))
    all_pass_expr = " AND ".join(f"{finding.reason()} IS NULL" for finding in findings)
    evaluated = evaluate_once(inspected, {"_passes": all_pass_expr})
    return evaluated.where("_passes").select(*map(identifier, hits.columns))
