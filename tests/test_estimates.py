"""Test sketch-based and sampled estimates against exact results."""

import math
import re
from collections import defaultdict

from namesieve.operators.reports import daily_counts, flag_rates, sampled_flag_rates
from namesieve.plans import moderation, reports
from namesieve.plans import shared_sql as sql
from tests.support import (
    to_multiset,
    configured,
    run_duckdb,
    entry,
    make_feed_df,
    get_physical_plan,
)


def test_distinct_counts_are_within_five_percent(spark, medium_data):
    query = f"""
        WITH {sql.SCREENED_FEED}
        SELECT source_code, reason, count(*), count(DISTINCT record_key), count(DISTINCT norm)
        FROM screened WHERE flag = 1 GROUP BY ALL"""
    exact = {row[:2]: row[2:] for row in run_duckdb(medium_data, query).fetchall()}
    approx_rows = reports.approx_distinct_flagged(spark, medium_data).collect()
    assert {row[:2]: row.n_rows for row in approx_rows} == {
        key: counts[0] for key, counts in exact.items()
    }
    for row in approx_rows:
        for estimate, exact_count in zip(row[3:], exact[row[:2]][1:], strict=True):
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_sampled_rates_are_within_sampling_error(spark, medium_data):
    query = f"""
        WITH {sql.SCREENED_FEED} SELECT source_code, count(*), avg(flag) FROM screened GROUP BY 1"""
    exact = {
        source: stats for source, *stats in run_duckdb(medium_data, query).fetchall()
    }
    sampled = reports.sampled_flag_rates(spark, medium_data).collect()
    assert {row.source_code: row.n_rows for row in sampled} == {
        s: n for s, (n, _) in exact.items()
    }
    for source, n_rows, n_sampled, rate in sampled:
        exact_rate = exact[source][1]
        assert abs(n_sampled - 0.1 * n_rows) <= 5 * math.sqrt(0.09 * n_rows) + 3
        assert (rate is None) == (n_sampled == 0)
        if n_sampled:
            assert (
                abs(rate - exact_rate)
                <= 5 * math.sqrt(exact_rate * (1 - exact_rate) / n_sampled)
                + 3 / n_sampled
            )


def test_samples_duplicates_independently_and_deterministically_without_shuffling_names(
    spark, screen, tmp_path
):
    entries = [entry(0, first="bolt", source="copies")] * 1000 + [
        entry(n) for n in range(1, 500)
    ]
    make_feed_df(spark, entries).repartition(5).write.parquet(
        feed_path := str(tmp_path / "feed")
    )
    sampled_df = sampled_flag_rates(spark.read.parquet(feed_path), screen, 0.1)
    shuffle_keys = re.findall(
        r"Exchange \w+\((\w+)#\d+, \d+\)|Exchange", get_physical_plan(sampled_df)
    )
    assert shuffle_keys == ["source_code"]
    baseline = to_multiset(sampled_df)
    with configured(spark, {"spark.sql.files.minPartitionNum": "1"}):
        assert (
            to_multiset(sampled_flag_rates(spark.read.parquet(feed_path), screen, 0.1))
            == baseline
        )

    for rates_df in (
        sampled_df,
        sampled_flag_rates(make_feed_df(spark, entries), screen, 0.1),
    ):
        _, n_rows, n_sampled, rate = rates_df.where("source_code = 'copies'").first()
        assert (n_rows, rate) == (1000, 1.0) and abs(n_sampled - 100) <= 5 * math.sqrt(
            90
        ) + 3


def test_empty_feed_has_grand_total_row(spark, screen):
    rates_df = flag_rates(daily_counts(screen.records(make_feed_df(spark, []))))
    assert rates_df.collect() == [("all", None, None, 0, 0, None)]


def test_review_sample_selects_unlabeled_spellings_deterministically(
    spark, medium_data
):
    query = f"""
        WITH {sql.SCREENED_FEED}, {sql.LATEST_LABELS}
        SELECT reason, list(DISTINCT norm) FROM screened ANTI JOIN standing_labels USING (norm)
        WHERE flag = 1 GROUP BY reason"""
    pools = dict(run_duckdb(medium_data, query).fetchall())
    sampled = moderation.review_sample(spark, medium_data).collect()
    assert to_multiset(sampled) == to_multiset(
        moderation.review_sample(spark, medium_data)
    )

    draws_by_reason = defaultdict(dict)
    for reason, draw_no, norm, pool_size in sampled:
        assert pool_size == len(pools[reason]) and norm in pools[reason]
        draws_by_reason[reason][norm] = draw_no
    for reason, pool in pools.items():
        assert sorted(draws_by_reason[reason].values()) == list(
            range(1, min(25, len(pool)) + 1)
        )
