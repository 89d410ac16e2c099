"""Queries that screen public profile names obfuscated with leetspeak and homoglyphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namesieve.jobs.profiles import HIT_COLUMNS, read_screened_profiles, sort_profiles
from namesieve.operators.alphabet_checks import check_leet_alphabet, check_lookalikes
from namesieve.operators.fields import field_values, norm_counts
from namesieve.operators.full_leet import FullLeetScreen, LeetDetector
from namesieve.operators.lookalikes import (
    Lookalikes,
    find_homoglyph_hits,
    unmapped_glyphs,
)
from namesieve.plans import shared_sql as sql
from namesieve.plans.inputs import (
    ENTRY_VERDICT,
    leet_alphabet,
    load_common_terms,
    plain_texts,
    build_profile_screen,
    build_standard_screen,
)
from namesieve.session import materialize, new_scratch_path
from namesieve.sources.tables import read_repartitioned, read_table

_PLAIN_NAMES_SQL = f"""{sql.long_form_cte("profile_names")},
glyphs AS (
    SELECT lower(glyph) AS glyph, arg_max(lower(plain), char_id) AS replacement FROM lookalike_chars
    WHERE length(lower(glyph)) = 1 AND plain IS NOT NULL GROUP BY ALL),
characters AS (
    SELECT norm, unnest(parts) AS glyph, generate_subscripts(parts, 1) AS place
    FROM (SELECT DISTINCT norm, regexp_extract_all(norm, '(?s).') AS parts FROM names)),
plains AS (
    SELECT norm, string_agg(coalesce(replacement, glyph), '' ORDER BY place) AS plain
    FROM characters LEFT JOIN glyphs USING (glyph) GROUP BY norm)"""

_BOTH_FORMS_SQL = f"""{sql.expansion_ctes()}, {_PLAIN_NAMES_SQL},
{sql.matching_ctes("(SELECT unnest([norm, plain]) AS norm FROM plains)")}"""


def screen_profile_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split profiles into accepted and held tables, and return the rows written to both."""
    profiles = read_repartitioned(spark, data_dir, "profile_names")
    output_dir = new_scratch_path(spark, "profiles")
    sort_profiles(profiles, build_profile_screen(spark, data_dir), output_dir)
    return read_screened_profiles(spark, output_dir).select(
        *profiles.columns, "flag", *HIT_COLUMNS
    )


SCREEN_PROFILE_NAMES_SQL = f"""
WITH {_BOTH_FORMS_SQL}, {sql.full_leet("leet_alphabet")},
found AS (
    SELECT norm AS form, rank, reason FROM detections WHERE rank < 4
    UNION SELECT norm, 4, 'LEET SPEAK' FROM leet_hits),
first_hits AS (
    SELECT entry_id, field_name, plain, reason
    FROM (SELECT *, unnest([norm, plain]) AS form FROM names JOIN plains USING (norm))
    JOIN found USING (form) WHERE rank > 1 OR form = plain
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY field_pos, rank) = 1)
SELECT entry_id, record_key, first_name, last_name, (reason IS NOT NULL)::INT AS flag,
    field_name, plain, reason
FROM profile_names LEFT JOIN first_hits USING (entry_id)"""


def screen_profile_leet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen profile names using the full leet alphabet from ``data_dir``."""
    screen = FullLeetScreen(
        build_standard_screen(spark, data_dir), leet_alphabet(spark, data_dir)
    )
    return screen.records(read_repartitioned(spark, data_dir, "profile_names")).select(
        *ENTRY_VERDICT
    )


SCREEN_PROFILE_LEET_SQL = f"""
WITH {sql.expansion_ctes()}, {sql.leet_screening_ctes("profile_names", "entry_id")}
SELECT {", ".join(ENTRY_VERDICT)} FROM screened"""


def mapped_lookalike_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile names that are flagged only after mapped homoglyphs are replaced."""
    profiles = read_repartitioned(spark, data_dir, "profile_names")
    names = field_values(profiles, keep=["entry_id", "record_key"]).drop("field_pos")
    homoglyphs = Lookalikes(plain_texts(spark, data_dir))
    return find_homoglyph_hits(
        names, build_standard_screen(spark, data_dir), homoglyphs
    )


MAPPED_LOOKALIKE_HITS_SQL = f"""
WITH {_BOTH_FORMS_SQL}
SELECT entry_id, record_key, field_name, names.norm, plain, hidden.reason
FROM names JOIN plains USING (norm) ANTI JOIN reasons USING (norm)
JOIN reasons AS hidden ON hidden.norm = plain"""


def leet_spellings_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the profile names that contain each leet spelling of a term."""
    names = materialize(
        norm_counts(field_values(read_table(spark, data_dir, "profile_names")))
    )
    terms = materialize(load_common_terms(spark, data_dir).distinct())
    hits = LeetDetector(
        terms, leet_alphabet(spark, data_dir), as_listed=False
    ).term_hits(names)
    return hits.groupBy("term", "token").agg(F.sum("n_names").alias("n_names"))


LEET_SPELLINGS_IN_USE_SQL = f"""
WITH {sql.expansion_ctes()}, {sql.long_form_cte("profile_names")}, {sql.matching_ctes("names")},
{sql.full_leet("leet_alphabet")}
SELECT term, token, count(*) AS n_names FROM names JOIN leet_hits USING (norm)
WHERE token NOT IN (SELECT stem FROM stems WHERE length(stem) > 2) GROUP BY ALL"""


def unmapped_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find characters that replace a letter of a term but are missing from the homoglyph table."""
    names = field_values(read_table(spark, data_dir, "profile_names"))
    terms = load_common_terms(spark, data_dir).distinct()
    return unmapped_glyphs(names, terms, Lookalikes(plain_texts(spark, data_dir)))


UNMAPPED_LOOKALIKES_SQL = f"""
WITH {_PLAIN_NAMES_SQL},
tokens AS (
    SELECT token, regexp_extract(token, '[^a-z]') AS glyph
    FROM (SELECT unnest({sql.tokens_sql("plain")}) AS token FROM names JOIN plains USING (norm)
          WHERE regexp_matches(norm, '[^[:ascii:]]'))
    WHERE regexp_full_match(token, '[a-z]*[^[:ascii:]][a-z]*') AND length(token) >= 5),
guesses AS (SELECT *, chr(unnest(range(97, 123))::INT) AS plain FROM tokens)
SELECT glyph, plain, count(*) AS n_uses, count(DISTINCT term) AS n_terms, min(token) AS example
FROM guesses JOIN (SELECT DISTINCT term FROM {sql.terms_sql("word_list")})
    ON term = replace(token, glyph, plain)
GROUP BY ALL"""


def leet_alphabet_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each leet alphabet row and count the profile names that contain its glyph."""
    names = field_values(read_table(spark, data_dir, "profile_names"))
    return check_leet_alphabet(read_table(spark, data_dir, "leet_alphabet"), names)


LEET_ALPHABET_CHECK_SQL = f"""
WITH {sql.long_form_cte("profile_names")},
folded AS (SELECT glyph_id, lower(letter) AS letter, lower(glyph) AS glyph FROM leet_alphabet)
SELECT *,
    CASE WHEN (length(letter) = 1 AND glyph <> '') IS NOT TRUE THEN 'ignored'
         WHEN glyph_id > min(glyph_id) OVER (PARTITION BY letter, glyph) THEN 'repeated'
         WHEN glyph = letter THEN 'idle'
         WHEN regexp_matches(glyph, '[[:space:]]') THEN 'unreachable'
         WHEN regexp_full_match(glyph, '[a-z]+') THEN 'ordinary'
         ELSE 'ok' END AS status,
    (SELECT count(*) FROM names WHERE glyph <> '' AND contains(norm, glyph)) AS n_names
FROM folded"""


def lookalike_table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each homoglyph mapping and count the profile names that contain its glyph."""
    names = field_values(read_table(spark, data_dir, "profile_names"))
    return check_lookalikes(read_table(spark, data_dir, "lookalike_chars"), names)


LOOKALIKE_TABLE_CHECK_SQL = f"""
WITH {sql.long_form_cte("profile_names")},
folded AS (SELECT char_id, lower(glyph) AS glyph, lower(plain) AS plain FROM lookalike_chars),
standing AS (
    FROM folded WHERE length(glyph) = 1 AND plain IS NOT NULL
    QUALIFY char_id = max(char_id) OVER (PARTITION BY glyph))
SELECT own.*,
    CASE WHEN newest.glyph IS NULL OR own.plain IS NULL THEN 'ignored'
         WHEN own.plain <> newest.plain THEN 'overridden'
         WHEN own.char_id < newest.char_id THEN 'repeated'
         WHEN own.glyph = own.plain THEN 'idle'
         WHEN EXISTS (FROM standing WHERE glyph <> plain AND contains(own.plain, glyph))
             THEN 'chained'
         WHEN unicode(own.glyph) < 128 THEN 'ordinary'
         ELSE 'ok' END AS status,
    (SELECT count(*) FROM names WHERE own.glyph <> '' AND contains(norm, own.glyph)) AS n_names
FROM folded AS own LEFT JOIN standing AS newest ON own.glyph = newest.glyph"""
