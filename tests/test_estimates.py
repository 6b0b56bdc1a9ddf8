"""Test that sketch and sample estimates stay within their documented error bounds."""

import math
from datetime import date

import numpy as np
import pytest

from eventshare import Calendar
from eventshare.operators import sketches
from eventshare.plans.catalog import with_definitions
from eventshare.plans.estimates import jobs
from eventshare.sources.tables import read_feed
from tests.support import assert_rows, configured, make_event, run_sql, write_tables


def _query_expected_rows(data: str, query: str) -> list[tuple]:
    return run_sql(data, with_definitions(query))[1]


def test_small_article_counts_are_exact(spark, any_tables):
    query = """
        SELECT country, 'slice', slice_start, count(DISTINCT article)
        FROM counted WHERE country IS NOT NULL AND article IS NOT NULL GROUP BY ALL
        UNION ALL
        SELECT country, 'block', block_start, count(DISTINCT article)
        FROM counted WHERE country IS NOT NULL AND article IS NOT NULL GROUP BY ALL
    """
    estimates = jobs.approx_distinct_articles(spark, any_tables)
    assert_rows(estimates, _query_expected_rows(any_tables, query))


def test_large_article_counts_have_bounded_error_and_sketch_size(spark):
    events = spark.range(600_000).selectExpr(
        "'USA' AS country",
        "concat('2020052', 6 + id % 3) AS dateadded",
        "concat('https://a.example/', id % 200000) AS sourceurl",
    )
    daily_sketches = sketches.article_sketches(events)
    assert all(len(row.sketch) < 130_000 for row in daily_sketches.collect())
    estimates = sketches.estimate_distinct_articles(
        daily_sketches, Calendar()
    ).collect()
    assert [row.articles for row in estimates] == pytest.approx([200_000] * 2, rel=0.05)

    sketches_with_duplicates = sketches.article_sketches(
        events.union(events).repartition(5)
    )
    assert_rows(
        sketches.estimate_distinct_articles(sketches_with_duplicates, Calendar()),
        estimates,
    )


def test_delay_quantiles_are_observed_values_within_rank_error(spark, any_tables):
    query = """
        SELECT date_trunc('month', file_day)::DATE, list(epoch(segment_ts - added_at) / 60)
        FROM feed WHERE added_at < segment_ts GROUP BY ALL
    """
    delays_by_month = {
        month: np.array(delays)
        for month, delays in _query_expected_rows(any_tables, query)
    }
    rows = jobs.approx_delay_quantiles(spark, any_tables).collect()
    assert {row.month_start: row.late_rows for row in rows} == {
        m: len(d) for m, d in delays_by_month.items()
    }
    for row in rows:
        delays = delays_by_month[row.month_start]
        for probability, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in delays
            assert np.mean(delays < value) <= probability + 0.005
            assert np.mean(delays <= value) >= probability - 0.005


def test_delay_quantiles_ignore_dst_invalid_timestamps_and_non_positive_delays(
    spark, tmp_path
):
    timestamps = [
        "20190907120030",
        "20190909120000",
        "20190910000000",
        "20190907",
        None,
    ]
    rows = [
        make_event("2019-09-09 12:00", dateadded=timestamp) for timestamp in timestamps
    ]
    quantiles = jobs.approx_delay_quantiles(
        spark, write_tables(tmp_path, feed_events=rows)
    )
    assert_rows(quantiles, [(date(2019, 9, 1), 1, 2879.5, 2879.5, 2879.5)])


def test_frequent_actors_include_common_and_exclude_rare_names(spark, any_tables):
    query = """
        SELECT block_index, actor1name, count(*), sum(count(*)) OVER (PARTITION BY block_index)
        FROM counted WHERE is_meeting AND actor1name != '' GROUP BY 1, 2
    """
    rows = jobs.frequent_meeting_actors(spark, any_tables).collect()
    frequent_actors = {(row.block_index, row.actor): row for row in rows}
    for block, actor, meeting_count, total in _query_expected_rows(any_tables, query):
        if row := frequent_actors.pop((block, actor), None):
            assert row.block_meetings == total
            assert meeting_count >= 0.001 * total >= abs(row.meetings - meeting_count)
        else:
            assert meeting_count < 0.002 * total
    assert not frequent_actors


def test_frequent_actors_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = "CASE WHEN id % 3 = 0 THEN 'hub' WHEN id % 498 = 1 THEN 'common' ELSE string(id) END"
    events = spark.range(996_000).selectExpr(
        f"{name_expr} AS actor1name", "'20200530' AS dateadded"
    )
    frequent_actors = sketches.find_frequent_actors(
        events, Calendar(), min_share=0.0015
    ).collect()
    counts = {row.actor: row.meetings for row in frequent_actors}
    assert counts == pytest.approx({"hub": 332_000, "common": 2000}, abs=996)


def test_sampling_is_deterministic_and_draws_duplicates_independently(spark, tmp_path):
    rows = [make_event("2020-05-01", code="036")] * 3000 + [
        make_event("2020-05-02") for _ in range(6000)
    ]
    data = write_tables(tmp_path, feed_events=[*rows, make_event("2019-05-01", "NZL")])
    sample = jobs.sampled_prevalence(spark, data).collect()
    assert {(row.country, row.block_index) for row in sample} == {
        ("USA", 0),
        ("NZL", 1),
    }

    (usa_row,) = (row for row in sample if row.country == "USA")
    assert abs(usa_row.sampled_events - 900) <= 1.5 * math.sqrt(9000)
    assert abs(usa_row.prevalence - 1 / 3) <= 5 * math.sqrt(
        2 / 9 / usa_row.sampled_events
    )

    with configured(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        assert_rows(jobs.sampled_prevalence(spark, data), sample)
    assert set(jobs.sampled_prevalence(spark, data, seed=1).collect()) != set(sample)
    assert_rows(
        jobs.sampled_prevalence(spark, data, fraction=0.0),
        [("USA", 0, 0, 0, None), ("NZL", 1, 0, 0, None)],
    )


def test_sampling_is_independent_of_file_names_and_partitioning(
    spark, sample_tables, tmp_path
):
    read_feed(spark, sample_tables).repartition(5).write.parquet(
        f"{tmp_path}/feed_events.parquet"
    )
    expected = jobs.sampled_prevalence(spark, sample_tables).collect()
    assert_rows(jobs.sampled_prevalence(spark, str(tmp_path)), expected)


def test_heavily_duplicated_delivery_is_sampled_at_requested_rate(spark):
    events = spark.range(4_000_000).selectExpr(
        "1L AS globaleventid",
        "TIMESTAMP_NTZ '2020-05-01' AS segment_ts",
        "'20200501' AS dateadded",
        "'USA' AS country",
        "true AS is_meeting",
    )
    samples = [
        sketches.compute_sampled_prevalence(events, Calendar(), 0.1, seed).first()
        for seed in (0, 1)
    ]
    assert samples[0] != samples[1]
    assert all(abs(row.sampled_events - 400_000) < 3_000 for row in samples)
