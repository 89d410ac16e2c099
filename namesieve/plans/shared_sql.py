"""Shared common table expressions (CTEs) used to build the DuckDB versions of the queries.

They form a brute-force reference implementation of screening that evaluates every rule against
every value and shares no logic with the Spark code.
"""

from __future__ import annotations

from collections.abc import Sequence

from namesieve.settings import CONTEXT_WORDS, NAME_COLUMNS

ALL_TERM_LINES = "(SELECT line FROM word_list UNION ALL SELECT line FROM source_terms)"

STANDARD_SETTINGS = f"""
context_words AS (SELECT unnest({list(CONTEXT_WORDS)}) AS word),
context AS (SELECT '{"|".join(CONTEXT_WORDS)}' AS words),
masks AS (SELECT unnest(string_split('@#$%^&*_', '')) AS symbol),
double_masks AS (SELECT repeat(unnest(string_split('*-@#$%^&_', '')), 2) AS symbol),
substitutions AS (
    SELECT pair[1] AS letter, pair[2] AS symbol
    FROM (SELECT unnest(string_split('s$ i! l1 a@ e3 g8 o0 h# t+ u4', ' ')) AS pair)),
leet AS (SELECT 'aeiost' AS letters, '431057' AS symbols)"""

CUSTOM_SETTINGS = r"""
settings AS (
    SELECT setting_id, setting_kind AS kind, lower(letter) AS letter, lower(setting_text) AS symbol
    FROM screen_settings),
context AS (
    SELECT string_agg(regexp_replace(symbol, '([[:punct:]])', '\\\1', 'g'), '|') AS words
    FROM settings WHERE kind = 'context' AND symbol <> ''),
masks AS (FROM settings WHERE kind = 'mask' AND length(symbol) = 1),
double_masks AS (FROM settings WHERE kind = 'double_mask' AND length(symbol) = 2),
letter_settings AS (FROM settings WHERE length(letter) = 1 AND length(symbol) = 1),
substitutions AS (FROM letter_settings WHERE kind = 'substitution'),
leet AS (
    SELECT coalesce(string_agg(letter, '' ORDER BY letter), '') AS letters,
           coalesce(string_agg(symbol, '' ORDER BY letter), '') AS symbols
    FROM (SELECT letter, arg_max(symbol, setting_id) AS symbol
          FROM letter_settings WHERE kind = 'leet' GROUP BY letter))"""


def terms_sql(lines_table: str) -> str:
    """Build a subquery that explodes each line of ``lines_table`` into one row per ``term``."""
    return rf"""(
    FROM (SELECT *, unnest(regexp_split_to_array(lower(line), '[\r\n]')) AS term FROM {lines_table})
    WHERE regexp_matches(term, '[^[:space:]]'))"""


def term_kind_sql(expr: str) -> str:
    """Build an expression that classifies a term or spelling as plain, wildcard or literal."""
    return f"""CASE WHEN NOT regexp_matches({expr}, '[[:punct:]]') THEN 'plain'
        WHEN prefix({expr}, '.*') OR suffix({expr}, '.*') THEN 'wildcard' ELSE 'literal' END"""


def tokens_sql(expr: str) -> str:
    """Build an expression that tokenizes a normalized value on whitespace."""
    return f"regexp_extract_all({expr}, '[^[:space:]]+')"


def edit_distance_sql(left: str, right: str) -> str:
    """Build a code-point Levenshtein expression, recoding to ASCII because DuckDB counts bytes."""
    alphabet = f"array_to_string(list_sort(list_distinct(string_split({left} || {right}, ''))), '')"
    ascii_chars = "array_to_string([chr(code::INT) FOR code IN range(1, 128)], '')"
    return f"levenshtein({', '.join(f'translate({s}, {alphabet}, {ascii_chars})' for s in (left, right))})"


_RULES = rf"""
spellings AS (
    SELECT term, 'base' AS origin, term AS spelling FROM terms
    UNION SELECT term, 'drop_all', regexp_replace(term, '[aeiou]', '', 'g') FROM terms
    UNION SELECT term, 'drop_one', regexp_replace(term, vowel, '')
          FROM (SELECT term, unnest(['a', 'e', 'i', 'o', 'u']) AS vowel FROM terms)
          WHERE contains(term, vowel)),
bodies AS (
    SELECT term, origin, {term_kind_sql("spelling")} AS kind,
        if(kind = 'wildcard', replace(spelling, '.*', ''), spelling) AS stem,
        CASE WHEN kind = 'literal' THEN regexp_replace(spelling, '(\W)', '\\\1', 'g')
             WHEN origin = 'base' THEN spelling ELSE stem END AS body,
        CASE WHEN origin = 'base' THEN if(kind = 'wildcard', 'raw', 'word')
             WHEN length(stem) <= 5 THEN 'context' ELSE 'word' END AS shape,
        if(kind <> 'wildcard' OR regexp_full_match(spelling, '(\.\*)?[^[:punct:]]*(\.\*)?'),
           stem, '') AS needle
    FROM spellings),
rules AS (
    SELECT *, CASE shape WHEN 'raw' THEN body WHEN 'word' THEN '\b' || body || '\b'
        ELSE '\b(' || (FROM context) || ')\s*' || body || '\b' END AS pattern
    FROM bodies WHERE body <> ''),
checked_rules AS MATERIALIZED (
    -- Unlike Perl, RE2 leaves VT out of \s and refuses a backslash before a non-ASCII character.
    SELECT *,
        regexp_replace(replace(pattern, ')\s*', ')[[:space:]]*'), '\\([^[:ascii:]])', '\1', 'g')
            AS regex,
        TRY(regexp_matches('', regex)) IS NOT NULL AS valid
    FROM rules)"""

_VARIANTS = f"""
stems AS (SELECT term, replace(term, '.*', '') AS stem, {term_kind_sql("term")} AS kind FROM terms),
long_terms AS (SELECT term FROM stems WHERE kind <> 'wildcard' AND length(term) > 4),
disguised AS (
    SELECT term, 'mask' AS origin, stem[:at_ - 1] || symbol || stem[at_ + 1:] AS variant
    FROM (SELECT *, strpos(stem, unnest(string_split(stem, ''))) AS at_ FROM stems
          WHERE regexp_full_match(stem, '[a-z]{{4,}}')), masks
    UNION SELECT term, 'substitution', replace(term, letter, symbol)
          FROM long_terms JOIN substitutions ON contains(term, letter)),
swaps AS (
    SELECT term, origin || '_swap' AS origin, variant AS word,
        unnest(range(2, length(variant))) AS p
    FROM disguised
    UNION ALL SELECT term, 'swap', term, unnest(range(2, length(term) - 2)) FROM long_terms),
variants AS (
    FROM disguised
    UNION SELECT term, origin, word[:p - 1] || word[p + 1] || word[p] || word[p + 2:] FROM swaps
    UNION SELECT term, 'double_mask', term[:p - 1] || symbol || term[p + 2:]
          FROM (SELECT term, unnest(range(2, length(term))) AS p FROM long_terms), double_masks
    UNION SELECT term, 'leet', translate(stem, letters, symbols) FROM stems, leet
          WHERE length(stem) > 2)"""


def expansion_ctes(
    lines_table: str = "word_list", settings: str = STANDARD_SETTINGS
) -> str:
    """Build the ``terms``, ``stems``, ``rules`` and ``variants`` CTEs for a word list."""
    terms_cte = f"terms AS (SELECT DISTINCT term FROM {terms_sql(lines_table)})"
    return f"{settings}, {terms_cte}, {_RULES}, {_VARIANTS}"


def matching_ctes(table: str) -> str:
    """Build the ``forms``, ``hits`` and top-ranked ``reasons`` CTEs for a table's ``norm`` column.

    ``detections`` is the union of ``hits`` and the symbol detector's hits, whose term is null.
    """
    return rf"""
forms AS (
    SELECT norm, regexp_replace(norm, '[[:punct:][:space:]]', '', 'g') AS squeezed,
        {tokens_sql("norm")} AS tokens
    FROM (SELECT DISTINCT norm FROM {table} WHERE norm <> '')),
valid_rules AS MATERIALIZED (FROM checked_rules WHERE valid),
rule_hits AS (
    SELECT *, CASE WHEN regexp_matches(norm, regex) THEN 'norm'
                   WHEN regexp_matches(squeezed, regex) THEN 'squeezed' END AS found_in
    FROM forms JOIN valid_rules ON CASE WHEN contains(norm, needle) OR contains(squeezed, needle)
        THEN regexp_matches(norm, regex) OR regexp_matches(squeezed, regex) ELSE false END),
hits AS (
    SELECT norm, term, origin, pattern AS evidence, 2 AS rank, 'REGEXP' AS reason FROM rule_hits
    UNION SELECT norm, term, origin, variant, 3, 'TRANSPOSITION/SYMBOLS/VOWELS'
          FROM (SELECT norm, unnest(list_append(tokens, squeezed)) AS variant FROM forms)
          JOIN variants USING (variant) WHERE origin <> 'leet' AND length(norm) > 2
    UNION SELECT norm, term, origin, variant, 4, 'LEET SPEAK'
          FROM (SELECT norm, unnest(tokens) AS variant FROM forms WHERE length(norm) > 4)
          JOIN variants USING (variant) WHERE origin = 'leet'),
detections AS (
    SELECT norm, term, rank, reason FROM hits
    UNION SELECT norm, NULL, 1, 'ONLY SYMBOLS' FROM forms WHERE length(norm) > 4
          AND NOT regexp_matches(norm, '\pL') AND NOT regexp_full_match(norm, '[0-9]+')),
reasons AS (SELECT norm, arg_min(reason, rank) AS reason FROM detections GROUP BY norm)"""


def full_leet(alphabet: str) -> str:
    """Build ``leet_hits``: one row per ``norm`` in ``forms``, ``token`` and matching ``term``.

    ``alphabet`` is a table with ``letter`` and ``glyph`` columns.
    """
    return f"""
long_tokens AS (SELECT DISTINCT norm, unnest(tokens) AS token FROM forms WHERE length(norm) > 4),
writings AS (
    SELECT lower(letter) AS letter, lower(glyph) AS glyph FROM {alphabet} WHERE glyph <> ''
    UNION SELECT own, own FROM (SELECT unnest(string_split(stem, '')) AS own FROM stems)),
leet_hits AS (
    WITH RECURSIVE rests AS (
        SELECT token, term, token AS unread, stem AS unspelled
        FROM (SELECT DISTINCT token FROM long_tokens) JOIN writings ON prefix(token, glyph)
        JOIN stems ON stem[1] = letter WHERE length(stem) > 2
        UNION SELECT token, term, unread[length(glyph) + 1:], unspelled[2:]
              FROM rests JOIN writings ON unspelled[1] = letter AND prefix(unread, glyph)
              WHERE unspelled <> '')
    SELECT norm, token, term FROM rests JOIN long_tokens USING (token)
    WHERE unread = '' AND unspelled = '')"""


def leet_screening_ctes(
    table: str, id_column: str, alphabet: str = "leet_alphabet"
) -> str:
    """Extend :func:`screening_ctes` with ``alphabet`` leet hits on tokens that are not stems."""
    return f"""{long_form_cte(table)}, {matching_ctes("names")}, {full_leet(alphabet)},
widened AS (
    FROM detections UNION SELECT norm, term, 4, 'LEET SPEAK' FROM leet_hits
                          WHERE token NOT IN (SELECT stem FROM stems WHERE length(stem) > 2)),
{first_hit_ctes(table, id_column, detections="widened")}"""


def long_form_cte(table: str, columns: Sequence[str] = NAME_COLUMNS) -> str:
    """Build ``names``: unpivot non-empty values, adding field position, field name and ``norm``."""
    return "names AS ({})".format(
        " UNION ALL ".join(
            f"SELECT *, {position} AS field_pos, '{column}' AS field_name, lower({column}) AS norm "
            f"FROM {table} WHERE {column} <> ''"
            for position, column in enumerate(columns)
        )
    )


def first_hit_ctes(
    table: str, id_column: str, predicate: str = "true", detections: str = "detections"
) -> str:
    """Build ``screened``: each row with a verdict from its first hit matching ``predicate``."""
    return f"""
first_hits AS (
    SELECT {id_column}, field_name, norm, reason FROM names JOIN {detections} USING (norm)
    WHERE {predicate}
    QUALIFY row_number() OVER (PARTITION BY {id_column} ORDER BY field_pos, rank) = 1),
screened AS (
    SELECT *, (reason IS NOT NULL)::INT AS flag
    FROM {table} LEFT JOIN first_hits USING ({id_column}))"""


def screening_ctes(
    table: str, id_column: str, columns: Sequence[str] = NAME_COLUMNS
) -> str:
    """Build the full CTE chain, from unpivoting ``table`` through to ``screened``."""
    return f"{long_form_cte(table, columns)}, {matching_ctes('names')}, {first_hit_ctes(table, id_column)}"


# The screened feed; ``entries`` is its deduplicated version.
SCREENED_FEED = f"""{expansion_ctes()}, {screening_ctes("name_records", "entry_id")},
entries AS (SELECT DISTINCT * FROM screened)"""

RECORDS = """
records AS (
    SELECT *, string_split(line, ',') AS fields, len(fields)::INT AS n_fields,
        coalesce(nullif(fields[1], '0'), '') AS record_key,
        coalesce(nullif(fields[6], '0'), '') AS first_name,
        coalesce(nullif(fields[8], '0'), '') AS last_name
    FROM record_lines)"""

SCREENED_EXTRACT = (
    f"{expansion_ctes()}, {RECORDS}, {screening_ctes('records', 'line_id')}"
)

# Lexicographically smallest matching pattern per ``norm``, falling back to ``squeezed`` matches.
MIN_PATTERNS = """
least_patterns AS (
    SELECT norm, found_in, pattern FROM rule_hits
    QUALIFY row_number() OVER (PARTITION BY norm ORDER BY found_in, pattern) = 1)"""

TAGGED = """
tagged AS (
    SELECT *, split_part(line, ',', 1) AS tag, split_part(line, ',', 2) AS payload,
        split_part(line, ',', 3) AS code, len(string_split(line, ',')) AS n_fields
    FROM tagged_lines)"""

# The add/remove history of each term, and the word list that results from each term's latest edit.
EDITED_LIST = f"""
listings AS (
    SELECT term, '-infinity'::TIMESTAMP AS edited_at, NULL AS edit_id, true AS listed
    FROM {terms_sql("word_list")}
    UNION SELECT term, edited_at, edit_id, edit_kind = 'add' FROM {terms_sql("word_list_edits")}
          WHERE edit_kind IN ('add', 'remove')),
last_listings AS (
    FROM listings
    QUALIFY row_number() OVER (PARTITION BY term ORDER BY edited_at DESC, edit_id DESC) = 1),
edited_list AS (SELECT term AS line FROM last_listings WHERE listed)"""

LATEST_LABELS = """
standing_labels AS (
    SELECT lower(name_text) AS norm, offensive FROM name_reviews
    WHERE name_text <> '' AND offensive IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY norm ORDER BY reviewed_at DESC, review_id DESC) = 1)"""
