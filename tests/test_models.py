"""Test models against reference solutions and held-out data."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventshare.models import classifier, clusters, imputation
from eventshare.operators.prevalence import slice_means, count_study_events
from eventshare.plans.catalog import with_definitions
from eventshare.plans.models import jobs
from eventshare.runtime import checkpoint
from eventshare.settings import DEFAULT_CALENDAR, EVERY_COUNTRY, MEETING_CODES
from eventshare.sources.results import ResultStore
from eventshare.sources.tables import read_feed
from tests.support import (
    append_rows,
    assert_rows,
    configured,
    make_event,
    run_sql,
    write_tables,
)


def _query_expected_rows(data_dir: str, query: str) -> list[tuple]:
    return run_sql(data_dir, with_definitions(query))[1]


def _day_before_anchor(days_back: int) -> str:
    return str(DEFAULT_CALENDAR.anchor_day - timedelta(days_back))


def test_adjusted_prevalence_matches_full_ridge_regression(spark, tmp_path):
    rng = random.Random(1)
    n_slices, n_hosts = 4, 9
    samples = [
        (s, rng.choice([0, s, s + 5])) for s in rng.choices(range(n_slices), k=600)
    ]
    outcomes = [rng.random() < host / 10 for _, host in samples]
    rows = [
        make_event(
            _day_before_anchor(5 * s),
            code="036" if y else None,
            sourceurl=f"https://h{host}.example/",
        )
        for (s, host), y in zip(samples, outcomes)
    ]
    data_dir = write_tables(
        tmp_path,
        feed_events=[*rows, make_event(_day_before_anchor(0), sourceurl="no address")],
    )

    one_hot = np.eye(n_slices + n_hosts)
    design = [one_hot[s] + one_hot[n_slices + host] for s, host in samples] + list(
        one_hot[n_slices:] * 20**0.5
    )
    coefficients = np.linalg.lstsq(
        np.array(design), np.array(outcomes + [0.0] * n_hosts)
    )[0]
    result = (
        jobs.source_adjusted_prevalence(spark, data_dir)
        .orderBy(F.desc("slice_start"))
        .collect()
    )
    assert [row.adjusted_prevalence for row in result] == pytest.approx(
        coefficients[:n_slices]
    )
    assert sum(row.events for row in result) == len(samples)


def test_bootstrap_intervals_match_reference_and_are_deterministic(
    spark, sample_tables
):
    query = """
        SELECT country, list(prevalence) FILTER (block_index = 0) AS recent,
            list(prevalence) FILTER (block_index = 1) AS prior
        FROM counted_days GROUP BY ALL HAVING len(recent) >= 30 AND len(prior) >= 30
    """
    samples = {
        country: daily_shares
        for country, *daily_shares in _query_expected_rows(sample_tables, query)
    }
    result = jobs.bootstrap_change_interval(spark, sample_tables).collect()
    assert {row.country for row in result} == set(samples)
    rng = np.random.default_rng(0)
    for row in result:
        daily_shares = samples[row.country]
        recent, prior = (
            rng.choice(d, (20_000, len(d))).mean(axis=1) for d in daily_shares
        )
        assert (row.recent_mean, row.prior_mean) == pytest.approx(
            [np.mean(d) for d in daily_shares]
        )
        assert (row.change_low, row.change_high) == pytest.approx(
            np.quantile(recent - prior, [0.025, 0.975]), abs=np.std(recent - prior) / 2
        )
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_rows(jobs.bootstrap_change_interval(spark, sample_tables), result)


def test_bootstrap_requires_thirty_days_and_has_zero_width_for_constant_shares(
    spark, tmp_path
):
    recent = [
        make_event(_day_before_anchor(offset), country, "036")
        for offset in range(30)
        for country in ("", "B")
    ]
    prior = [
        make_event(_day_before_anchor(365 + offset), country, None)
        for offset in range(30)
        for country in ("", "B")
    ]
    data_dir = write_tables(tmp_path, feed_events=recent * 2 + prior[:-1])
    assert_rows(
        jobs.bootstrap_change_interval(spark, data_dir), [("", 1.0, 0.0, 1.0, 1.0)]
    )


def test_classifier_beats_actor_type_baseline_on_held_out_rows(
    spark, sample_tables, tmp_path
):
    query = """
        WITH rates AS (
            SELECT actor1type1code AS a, actor2type1code AS b,
                (count(*) FILTER (is_meeting) + 1) / (count(*) + 2) AS rate
            FROM feed WHERE eventcode IS NOT NULL AND file_day < '2020-03-01' GROUP BY ALL
        )
        SELECT DISTINCT globaleventid, segment_ts,
            CASE WHEN eventcode IS NOT NULL THEN is_meeting END, coalesce(rate, 0.5)
        FROM feed LEFT JOIN rates
            ON a IS NOT DISTINCT FROM actor1type1code AND b IS NOT DISTINCT FROM actor2type1code
        WHERE eventcode IS NULL OR file_day >= '2020-03-01'
    """

    def log_loss(rows: list) -> float:
        return -np.mean(
            [math.log(p if y else 1 - p) for *_, y, p in rows if y is not None]
        )

    baseline = _query_expected_rows(sample_tables, query)
    output_dir = str(tmp_path)
    scores = jobs.meeting_classifier(spark, sample_tables, output=output_dir).collect()
    assert_rows([row[:3] for row in scores], [row[:3] for row in baseline])
    assert all(0 < row.probability < 1 for row in scores)
    assert log_loss(scores) < log_loss(baseline)
    assert ResultStore(spark, output_dir).read(
        "log_loss"
    ).first().log_loss == pytest.approx(log_loss(scores))

    loaded_model = classifier.MeetingClassifier.load(spark, f"{output_dir}/model")
    feed_df = read_feed(spark, sample_tables).where(
        "eventcode IS NULL OR segment_ts >= '2020-03-01'"
    )
    masked_df = feed_df.withColumns(
        dict.fromkeys(["eventcode", "eventrootcode"], F.lit("04"))
    )
    rescored_df = loaded_model.score(
        classifier.extract_event_features(masked_df, MEETING_CODES)
    ).drop("is_meeting")
    assert_rows(rescored_df, [(*row[:2], row.probability) for row in scores])

    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_rows(
            jobs.meeting_classifier(spark, sample_tables), scores, tolerance=1e-9
        )


@pytest.mark.parametrize("training", [[], [make_event("2020-01-01", code="036")] * 3])
def test_classifier_handles_degenerate_training_set_and_malformed_fields(
    spark, tmp_path, training
):
    # Synthetic event with deliberately corrupted fields.
    malformed_event = make_event(
        "2020-04-01", "??", None, avgtone="9" * 400, nummentions="-1", numsources="n/a"
    )
    data_dir = write_tables(
        tmp_path, feed_events=[*training, malformed_event, malformed_event]
    )
    (row,) = jobs.meeting_classifier(spark, data_dir).collect()
    assert row.is_meeting is None and 0 < row.probability < 1


def test_forecasts_beat_country_mean_baseline(spark, sample_tables):
    query = """
        WITH days AS (
            SELECT country, slice_start, event_day, avg(is_meeting::INT) AS share FROM counted
            WHERE country IS NOT NULL AND greatest(event_day, file_day) < '2020-05-01' GROUP BY ALL
        ),
        averages AS (
            SELECT country, avg(mean) AS average
            FROM (SELECT country, slice_start, avg(share) AS mean FROM days GROUP BY ALL)
            GROUP BY ALL HAVING count(*) >= 12
        )
        SELECT country, slice_start, mean, events, average
        FROM averages
        CROSS JOIN (SELECT DISTINCT slice_start FROM calendar WHERE day >= '2020-05-01')
        LEFT JOIN slice_means USING (country, slice_start) ORDER BY 1, 2
    """
    expected = _query_expected_rows(sample_tables, query)
    result = sorted(jobs.prevalence_forecast(spark, sample_tables).collect())
    assert_rows([row[:3] for row in result], [row[:3] for row in expected])
    assert all(0 <= row.forecast <= 1 for row in result)
    errors = [
        (events * (row.forecast - actual) ** 2, events * (average - actual) ** 2)
        for row, (_, _, actual, events, average) in zip(result, expected)
        if events
    ]
    model_error, baseline_error = np.sum(errors, axis=0)
    assert model_error < baseline_error


def test_forecasts_ignore_rows_dated_or_delivered_after_cutoff(spark, tmp_path):
    history = [
        make_event(_day_before_anchor(offset), code="036" if offset % 4 else "010")
        for offset in range(30, 120)
    ]
    data_dir = write_tables(tmp_path, feed_events=history)
    original_forecasts = (
        jobs.prevalence_forecast(spark, data_dir).drop("actual").collect()
    )
    future_events = [
        make_event("2020-05-10"),
        make_event("2020-05-10", dateadded="20200420000000"),
        make_event("2020-04-20", dateadded="20200510000000"),
    ]
    append_rows(data_dir, "feed_events", future_events * 50)
    assert len(original_forecasts) == 6
    assert_rows(
        jobs.prevalence_forecast(spark, data_dir).drop("actual"), original_forecasts
    )


def test_forecasts_are_robust_to_duplicates_in_another_country(spark, tmp_path):
    codes = ["036", "010", "010", "010"] * 3
    days = [_day_before_anchor(offset) for offset in range(30, 120)]
    history = [
        make_event(day, country, code)
        for day in days
        for country in "AB"
        for code in codes
    ]
    duplicates = [make_event(_day_before_anchor(31), "A", "036")] * len(history)
    data_dir = write_tables(tmp_path, feed_events=history + duplicates)
    country_b_rows = (
        jobs.prevalence_forecast(spark, data_dir).where("country = 'B'").collect()
    )
    assert [row.forecast for row in country_b_rows] == pytest.approx(
        [0.25] * 6, abs=0.02
    )


@pytest.mark.parametrize(("spell_days", "expected"), [(300, 0.647), (10, 0.5)])
def test_backtest_extrapolates_only_historically_persistent_deviations(
    spark, tmp_path, spell_days, expected
):
    # The share alternates between 0.25 and 0.75, ending high. Fully extrapolated, the long regime
    # raises the 0.477 baseline by 35.5%, the most that this small sample supports.
    history = [
        make_event(
            _day_before_anchor(offset),
            code="036" if i < (12, 4)[(offset - 30) // spell_days % 2] else "010",
        )
        for offset in range(30, 545)
        for i in range(16)
    ]
    result_df = jobs.prevalence_forecast(
        spark, write_tables(tmp_path, feed_events=history)
    )
    assert [row.forecast for row in result_df.collect()] == pytest.approx(
        [expected] * 6, abs=0.02
    )


def test_clustering_raises_on_non_convergence(spark, monkeypatch):
    rows = [("A", 2, [1.0, 0.0]), ("B", 1, [0.0, 1.0])]
    features_df = spark.createDataFrame(
        rows, "country string, events long, mix array<double>"
    )
    monkeypatch.setattr(clusters, "_recentre", lambda _, centroids: centroids[::-1])
    with pytest.raises(RuntimeError, match="instead of settling"):
        clusters.cluster_countries(features_df, 2)


def test_clusters_converge_and_improve_on_initial_centroids(spark, any_tables):
    query = """
        SELECT country, eventrootcode, count(*) FROM feed
        WHERE country IS NOT NULL AND regexp_full_match(eventrootcode, '[0-9]{2}') GROUP BY ALL
    """
    counts = pd.DataFrame(_query_expected_rows(any_tables, query)).pivot(
        index=0, columns=1, values=2
    )
    event_totals = counts.sum(axis=1).loc[lambda totals: totals >= 30]
    features = counts.loc[event_totals.index].fillna(0).div(event_totals, axis=0)
    result = jobs.country_clusters(spark, any_tables).toPandas().set_index("country")
    assert result["events"].to_dict() == event_totals.to_dict()
    assert set(result["cluster_id"]) <= set(range(6))

    def min_distances(centroids: pd.DataFrame) -> np.ndarray:
        return np.linalg.norm(
            features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        ).min(axis=1)

    by_cluster = features.groupby(result["cluster_id"])
    distances = result["distance"][features.index].to_numpy()
    assert distances == pytest.approx(
        np.linalg.norm(features - by_cluster.transform("mean"), axis=1)
    )
    assert distances == pytest.approx(min_distances(by_cluster.mean()))
    assert np.sum(distances**2) <= np.sum(
        min_distances(features.loc[event_totals.nlargest(6).index]) ** 2
    )


def test_clustering_handles_few_countries_and_identical_features(spark, tmp_path):
    root_codes = {"A": "01", "B": "01", "": "99", "too few": "1"}
    rows = [
        make_event("2020-05-01", country, eventrootcode=code)
        for country, code in root_codes.items()
    ] * 30
    result_df = jobs.country_clusters(spark, write_tables(tmp_path, feed_events=rows))
    assert_rows(result_df, [("", 30, 0, 0.0), ("A", 30, 1, 0.0), ("B", 30, 1, 0.0)])


def test_prior_weights_maximise_the_likelihood(spark, any_tables):
    result = jobs.smoothed_prevalence(spark, any_tables).collect()
    expected = _query_expected_rows(
        any_tables, "SELECT slice_start, country, events, meetings FROM slice_means"
    )
    assert_rows([row[:4] for row in result], expected)

    blocks = defaultdict(list)
    for row in result:
        blocks[row.slice_start >= date(2019, 12, 3)].append(row)
    weights = np.geomspace(1, 1000, 7000)
    for rows in blocks.values():
        p = sum(row.meetings for row in rows) / sum(row.events for row in rows)
        # Express the beta-binomial likelihood as a product of sequential Polya urn draws.
        factors = Counter()
        for row in rows:
            factors.update((p, j) for j in range(row.meetings))
            factors.update((1 - p, j) for j in range(row.events - row.meetings))
            factors.subtract((1, j) for j in range(row.events))
        k = weights[
            sum(n * np.log(weights * q + j) for (q, j), n in factors.items()).argmax()
        ]
        for row in rows:
            assert row.prior_weight == pytest.approx(k, rel=0.005)
            assert row.smoothed == pytest.approx(
                (row.meetings + k * p) / (row.events + k), 0.005
            )


def test_uninformative_blocks_use_maximum_prior_weight(spark, tmp_path):
    single_rows = [make_event("2020-05-30", "A", "036"), make_event("2020-05-30", "B")]
    no_meetings = [make_event("2019-05-30", "A")] * 5
    data_dir = write_tables(tmp_path, feed_events=single_rows + no_meetings)
    assert_rows(
        jobs.smoothed_prevalence(spark, data_dir).select("prior_weight", "smoothed"),
        [(1000.0, 501 / 1001), (1000.0, 500 / 1001), (1000.0, 0.0)],
    )


def test_imputation_preserves_observed_cells_and_flags_estimates(spark, any_tables):
    query = """
        SELECT slice_start, country, mean
        FROM (SELECT DISTINCT slice_start FROM calendar)
        CROSS JOIN (SELECT DISTINCT country FROM slice_means)
        LEFT JOIN slice_means USING (slice_start, country)
    """
    result = jobs.fill_missing_cells(spark, any_tables).collect()
    assert all(0 <= row.prevalence <= 1 for row in result)
    observed = [
        (*row[:2], None if row.is_estimate else row.prevalence) for row in result
    ]
    assert_rows(observed, _query_expected_rows(any_tables, query))


def test_imputation_beats_country_mean_baseline_on_held_out_cells(spark, data_root):
    daily_df = count_study_events(
        read_feed(spark, str(data_root / "sf0.1")), EVERY_COUNTRY
    )
    means_df = checkpoint(slice_means(daily_df, DEFAULT_CALENDAR))
    is_held_out = F.expr("events >= 30 AND pmod(xxhash64(slice_start, country), 5) = 0")
    train_df = means_df.where(~is_held_out)
    baseline_df = train_df.groupBy("country").agg(
        F.avg("mean_prevalence").alias("average")
    )
    model_mse, baseline_mse = (
        imputation.impute_missing_cells(train_df, DEFAULT_CALENDAR, peers=8, reach=2)
        .join(means_df.where(is_held_out), ["slice_start", "country"])
        .join(baseline_df, "country")
        .selectExpr(
            "avg(pow(prevalence - mean_prevalence, 2))",
            "avg(pow(average - mean_prevalence, 2))",
        )
        .first()
    )
    assert model_mse < baseline_mse
