"""Screen, validate and redact raw record lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.functions.constants import identifier, quote
from namesieve.functions.lines import MESSAGE_PREFIX
from namesieve.functions.text import normalize_case
from namesieve.operators.detectors import DETECTOR_NAMES
from namesieve.operators.screen import Screen, evaluate_once, norm_exprs
from namesieve.settings import PATTERN
from namesieve.sources.records import STANDARD_LAYOUT, RecordLayout, parse_records


def screen_lines(
    lines: DataFrame,
    screen: Screen,
    layout: RecordLayout = STANDARD_LAYOUT,
    with_pattern: bool = False,
) -> DataFrame:
    """Parse each ``line`` and add the screening result for its name fields."""
    return screen.records(
        parse_records(lines, layout), list(layout.names), with_pattern
    )


def flagged_details(screened: DataFrame) -> DataFrame:
    """Return flagged rows with ``message_head``, the message prefix that precedes the pattern."""
    return screened.where("flag = 1").selectExpr(
        "*", f"{MESSAGE_PREFIX} AS message_head"
    )


def screen_all_fields(
    lines: DataFrame, screen: Screen, layout: RecordLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Screen every field. Adds ``flag`` and the first hit's ``field_pos``, ``norm``, ``reason``."""
    return _field_hits(lines, screen, layout).selectExpr(
        "* EXCEPT (pieces, hits)",
        "if(size(hits) > 0, 1, 0) AS flag",
        "CAST(array_position(pieces, get(hits, 0).norm) - 1 AS int) AS field_pos",
        "get(hits, 0).norm AS norm",
        "get(hits, 0).reason AS reason",
    )


def screen_whole_lines(
    lines: DataFrame, screen: Screen, layout: RecordLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Run :func:`screen_all_fields`, adding each line's ``record_key`` and matched ``pattern``."""
    screened = screen_all_fields(parse_records(lines, layout), screen, layout)
    inspected, (finding,) = screen.inspect(screened, ["norm"])
    pattern_expr = f"if(reason = '{PATTERN}', {finding.pattern}, NULL) AS pattern"
    return inspected.selectExpr(*map(identifier, screened.columns), pattern_expr)


def field_hit_profile(
    lines: DataFrame, screen: Screen, layout: RecordLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Count non-empty values (``n_values``) and hits by reported detector, per ``field_pos``."""
    outcome_expr = "if(_field = '', NULL, coalesce(reasons[_field], ''))"
    return (
        evaluate_once(
            _field_hits(lines, screen, layout), {"reasons": "map_from_entries(hits)"}
        )
        .selectExpr(f"transform(pieces, _field -> {outcome_expr}) AS outcomes")
        .selectExpr("posexplode_outer(outcomes) AS (field_pos, outcome)")
        .where("outcome IS NOT NULL")
        .groupBy("field_pos")
        .agg(
            F.count("*").alias("n_values"),
            *(
                F.expr(f"count_if(outcome = '{reason}') AS n_{name}")
                for reason, name in DETECTOR_NAMES.items()
            ),
        )
    )


def validate_lines(
    lines: DataFrame, layout: RecordLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Add ``n_fields`` and ``status``, which is ``ok`` or the first failed layout check."""
    cases = (
        f"WHEN {condition} THEN '{status}'"
        for status, condition in line_statuses(layout).items()
    )
    status_expr = f"CASE {' '.join(cases)} END"
    return parse_records(lines, layout).selectExpr(
        *lines.columns, "n_fields", f"{status_expr} status"
    )


def line_statuses(layout: RecordLayout) -> dict[str, str]:
    """Return the SQL condition for each status of a parsed line, in order of precedence."""
    anchored_key_pattern = quote(rf"\A(?:{layout.key_pattern})\z")
    return {
        "blank": "line = ''",
        "too_few_fields": f"n_fields < {layout.n_fields}",
        "too_many_fields": f"n_fields > {layout.n_fields}",
        "bad_key": f"NOT regexp_like(record_key, {anchored_key_pattern})",
        "no_name": " AND ".join(f"{identifier(name)} = ''" for name in layout.names),
        "ok": "true",
    }


def redact_lines(
    lines: DataFrame, screen: Screen, layout: RecordLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Blank out flagged name fields and add ``n_redacted``, leaving the rest of the line intact."""
    inspected, findings = screen.inspect(
        parse_records(lines, layout), norm_exprs(list(layout.names))
    )
    hit_positions = ", ".join(
        f"if({finding.reason()} IS NULL, NULL, {position})"
        for finding, position in zip(findings, layout.names.values(), strict=True)
    )
    field_expr = "if(array_contains(_hit_places, _at), '', _field)"
    redacted_expr = f"transform({layout.split('line')}, (_field, _at) -> {field_expr})"
    line_expr = f"if(size(_hit_places) = 0, line, array_join({redacted_expr}, {quote(layout.separator)}))"
    return evaluate_once(
        inspected, {"_hit_places": f"array_compact(array({hit_positions}))"}
    ).selectExpr(
        *(
            f"{line_expr} AS line" if name == "line" else identifier(name)
            for name in lines.columns
        ),
        "size(_hit_places) AS n_redacted",
    )


def _field_hits(lines: DataFrame, screen: Screen, layout: RecordLayout) -> DataFrame:
    fields_expr = (
        f"transform({layout.split('line')}, _field -> {normalize_case('_field')})"
    )
    return screen.pieces(lines.selectExpr("*", f"{fields_expr} AS pieces"))
