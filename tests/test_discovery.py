"""Test similarity joins, greedy set cover and the prefilter against brute-force references."""

import random
from fractions import Fraction

from namesieve.operators import discovery
from namesieve.operators.cover import greedy_cover
from namesieve.operators.prefilter import Prefilter
from namesieve.plans import attribution
from namesieve.plans import discovery as discovery_plans
from namesieve.plans import shared_sql as sql
from tests.brute_force import edit_distance
from tests.support import to_multiset, column, run_duckdb, table


def random_words(seed, count, alphabet="abé🙂", lengths=(5, 6)):
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices(alphabet, k=rng.randint(*lengths))) for _ in range(count)}
    )


def reference_greedy_cover(hits, max_picks):
    entries_by_term, covered, picks = {}, set(), []
    for entry_id, term in hits:
        entries_by_term.setdefault(term, set()).add(entry_id)
    while len(picks) < max_picks:
        best_term = max(
            sorted(entries_by_term),
            key=lambda term: len(entries_by_term[term] - covered),
        )
        if not (newly_covered := entries_by_term[best_term] - covered):
            break
        covered |= newly_covered
        picks.append((len(picks) + 1, best_term, len(newly_covered), len(covered)))
    return picks


def test_single_edit_matches_agree_with_brute_force(spark, size):
    tokens = [*random_words(1, 300), "a" * 5000]
    terms = [*random_words(2, 40), "ab ab"]
    matches_df = discovery.find_single_edit_matches(
        column(spark, "token", tokens), column(spark, "term", terms)
    )
    assert to_multiset(matches_df.select("token", "term")) == to_multiset(
        (token, term)
        for token in tokens
        for term in terms
        if edit_distance(token, term) == 1
    )


def test_spelling_chains_match_breadth_first_search(spark, size):
    tokens = random_words(3, 260)
    terms = [*random_words(4, 5), tokens[0]]
    frontier = {term: term for term in terms}
    visited = {term: (0, term) for term in terms if term in tokens}
    for step in range(1, 5):
        candidates = [
            (term, token)
            for token in set(tokens) - set(visited)
            for node, term in frontier.items()
            if edit_distance(node, token) == 1
        ]
        frontier = {token: term for term, token in sorted(candidates, reverse=True)}
        visited |= {token: (step, term) for token, term in frontier.items()}
    assert frontier

    input_dfs = column(spark, "token", tokens), column(spark, "term", terms)
    chains_df = discovery.spelling_chains(*input_dfs, max_steps=4)
    assert to_multiset(chains_df) == to_multiset(
        (token, *nearest) for token, nearest in visited.items()
    )


def test_similar_spellings_finds_all_matches_at_any_length(spark):
    rng = random.Random(5)
    terms = [*random_words(6, 150, "abcdefghé🙂", lengths=(5, 40)), "aaaaa", "ababa"]
    tokens = {"aaaaaa", "babab", *terms[:5]}
    for term in terms * 6:
        pos = rng.randrange(len(term))
        inserted = "xyz"[: rng.randint(0, 3)]
        n_removed = rng.randint(0, 4)
        tokens.add(term[:pos] + inserted + term[pos + n_removed :] + "ab"[: pos % 3])

    def bigram_jaccard(*texts):
        left, right = (
            {text[i : i + 2] for i in range(len(text) - 1)} for text in texts
        )
        return Fraction(len(left & right), len(left | right))

    threshold = Fraction(7, 10)
    matches_df = discovery.similar_spellings(
        column(spark, "token", tokens), column(spark, "term", terms), threshold
    )
    assert to_multiset(matches_df) == to_multiset(
        (token, term, float(bigram_jaccard(token, term)))
        for token in tokens
        for term in terms
        if token != term and bigram_jaccard(token, term) >= threshold
    )


def test_greedy_cover_with_heavy_overlap_and_ties(spark):
    rng = random.Random(7)
    hits = [(rng.randrange(60), f"t{rng.randrange(40)}") for _ in range(400)]
    picks_df = greedy_cover(
        table(spark, "entry_id int, term string", hits), max_picks=30
    )
    assert picks_df.collect() == reference_greedy_cover(hits, 30)


def test_greedy_cover_of_feed_matches_reference(spark, small_data):
    query = f"WITH {sql.SCREENED_FEED} SELECT entry_id, term FROM names JOIN hits USING (norm)"
    expected = reference_greedy_cover(run_duckdb(small_data, query).fetchall(), 20)
    assert attribution.greedy_term_cover(spark, small_data).collect() == expected


def test_prefilter_is_compact_and_has_no_false_negatives(spark, tmp_path, size):
    texts_df = spark.range(200_000).selectExpr("id", "concat('é', id) AS text")
    Prefilter.build(texts_df.where("id < 100000"), "text", f"{tmp_path}/filter")
    prefilter = Prefilter(spark, f"{tmp_path}/filter")
    candidates_df = prefilter.candidates(texts_df, "text")
    n_members, n_false_positives = candidates_df.selectExpr(
        "count_if(id < 1e5)", "count_if(id >= 1e5)"
    ).first()
    assert n_members == 100_000
    assert n_false_positives < 500
    assert prefilter.size_in_bytes < 3 * 100_000


def test_empty_prefilter_rejects_all_rows(spark, tmp_path):
    empty_filter = Prefilter.build(
        column(spark, "text", []), "text", f"{tmp_path}/filter"
    )
    assert empty_filter.candidates(column(spark, "text", ["a"]), "text").isEmpty()


def test_variant_prefilter_keeps_all_members_with_few_false_positives(
    spark, small_data
):
    query = f"""
        WITH {sql.expansion_ctes(sql.ALL_TERM_LINES)}, {sql.screening_ctes("name_records", "entry_id")}
        SELECT DISTINCT text, text IN (SELECT variant FROM variants)
        FROM (SELECT unnest(list_append(tokens, squeezed)) AS text FROM forms) WHERE text <> ''"""
    probes = to_multiset(run_duckdb(small_data, query).fetchall())
    candidates = to_multiset(discovery_plans.variant_prefilter(spark, small_data))
    members = to_multiset(row for row in probes if row[1])
    assert members <= candidates <= probes
    assert (candidates - members).total() <= 0.01 * (probes - members).total()
