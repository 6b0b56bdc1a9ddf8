"""Test statistics against manually calculated results, including thresholds and ties."""

import math
from datetime import date, timedelta

from eventshare import Calendar, Study
from eventshare.plans.comparison import jobs as comparison
from eventshare.plans.quality import jobs as quality
from eventshare.plans.sensitivity import jobs as sensitivity
from eventshare.plans.series import jobs as series
from tests.support import assert_rows, make_event, write_tables


def day(
    delivery_day: str | date,
    country: str,
    meeting_count: int,
    event_count: int,
    **fields,
) -> list[dict]:
    codes = ["036"] * meeting_count + ["010"] * (event_count - meeting_count)
    return [make_event(str(delivery_day), country, code, **fields) for code in codes]


def may(day_of_month: int) -> date:
    return date(2020, 5, day_of_month)


def test_year_on_year_score_is_null_for_missing_block_or_zero_variance(spark, tmp_path):
    rows = day("2020-05-30", "A", 1, 4) + day("2018-12-03", "A", 3, 4)
    rows += day("2018-12-02", "A", 9, 9)
    rows += day("2019-12-03", "B", 1, 2) + day("2019-06-01", "B", 1, 2)
    rows += day("2020-01-01", "C", 2, 2) + day("2019-05-31", "C", 1, 1)
    assert_rows(
        comparison.year_on_year_test(spark, write_tables(tmp_path, feed_events=rows)),
        [
            ("A", 4, 1, 4, 3, -math.sqrt(2)),
            ("B", 2, 1, 0, 0, None),
            ("C", 2, 2, 1, 1, None),
        ],
    )


def test_disruption_day_is_in_post_period_for_both_years(spark, tmp_path):
    rows = day("2019-03-12", "A", 1, 4) + day("2019-03-13", "A", 1, 2)
    rows += day("2020-03-11", "A", 3, 4) + day("2020-03-12", "A", 1, 1)
    rows += day("2020-04-01", "A", 0, 9) + day("2020-03-12", "B", 1, 2)
    assert_rows(
        comparison.disruption_effect(spark, write_tables(tmp_path, feed_events=rows)),
        [("A", 0.25, 0.5, 0.75, 0.1, -0.9), ("B", None, None, None, 0.5, None)],
    )


def test_spike_detection_enforces_z_score_event_count_and_baseline_thresholds(
    spark, tmp_path
):
    cases = {
        "just high": (28, (10, 20), (9, 9)),
        "just low": (1, (10, 20), (0, 9)),
        "three events": (1, (2, 20), (2, 3)),
        "too mild": (1, (10, 20), (8, 8)),
        "two events": (1, (2, 20), (2, 2)),
        "thin baseline": (1, (2, 19), (9, 9)),
        "old baseline": (29, (10, 20), (9, 9)),
        "flat baseline": (1, (0, 20), (9, 9)),
    }
    rows = []
    for country, (lag_days, baseline, current) in cases.items():
        rows += day(may(30) - timedelta(lag_days), country, *baseline) + day(
            may(30), country, *current
        )
    assert_rows(
        series.prevalence_spikes(spark, write_tables(tmp_path, feed_events=rows)),
        [
            ("just high", may(30), 9, 9, 0.5, 3.0),
            ("just low", may(30), 9, 0, 0.5, -3.0),
            ("three events", may(30), 3, 2, 0.1, 1.7 / math.sqrt(0.27)),
        ],
    )


def test_change_point_ties_resolve_to_earliest_day(spark, tmp_path):
    rows = (
        day(may(1), "tie", 0, 2) + day(may(5), "tie", 2, 2) + day(may(9), "tie", 0, 2)
    )
    rows += (
        day(may(1), "step", 0, 1)
        + day(may(2), "step", 1, 3)
        + day(may(3), "step", 4, 4)
    )
    rows += day(may(1), "one day", 1, 2) + day("2019-05-01", "one day", 0, 2)
    assert_rows(
        series.prevalence_change_points(
            spark, write_tables(tmp_path, feed_events=rows)
        ),
        [("tie", 0, may(5), 0.0, 0.5, 1 / 3), ("step", 0, may(3), 0.25, 1.0, 1.125)],
    )


def test_trend_requires_ten_days_weights_them_equally_and_skips_empty_days(
    spark, tmp_path
):
    recent_start = date(2019, 12, 3)
    prior_start = date(2018, 12, 3)
    rows = [
        row
        for n in range(10)
        for row in day(recent_start + timedelta(2 * n), "line", n + 1, 10)
    ]
    rows += [
        row
        for n in range(9)
        for row in day(recent_start + timedelta(n), "nine days", 1, 2)
    ]
    for n in range(10):
        rows += day(
            prior_start + timedelta(n), "bowl", *((7, 7) if n in (0, 9) else (0, 1))
        )
    assert_rows(
        series.prevalence_trend(spark, write_tables(tmp_path, feed_events=rows)),
        [("line", 0, 10, 0.05, 0.1, 0.0), ("bowl", 1, 10, 0.0, 0.2, 0.4)],
    )


def test_each_weighting_filters_invalid_values_independently(spark, tmp_path):
    meeting = make_event(
        "2020-05-01", "A", "036", sourceurl="https://a.example", nummentions="007"
    )
    rows = [
        meeting,
        meeting,
        make_event("2020-05-01", "A", sourceurl="https://a.example", nummentions="6"),
        make_event("2020-05-02", "A", sourceurl="http://a.example", nummentions="4.0"),
        make_event(
            "2020-05-02",
            "A",
            None,
            sourceurl="HTTP://b.example",
            nummentions="1234567890",
        ),
        make_event("2019-05-01", "B", "036", sourceurl="a.example", nummentions="0"),
    ]
    assert_rows(
        sensitivity.weighted_prevalence(
            spark, write_tables(tmp_path, feed_events=rows)
        ),
        [("A", 0, 0.4, 0.25, 0.5, 0.7), ("B", 1, 1.0, 1.0, None, None)],
    )


def test_code_family_prevalence_uses_daily_total_as_denominator(spark, tmp_path):
    root_codes = {
        ("2020-05-01", "USA"): ["01", "--"],
        ("2020-05-02", "USA"): ["02"],
        ("2020-05-01", "NZL"): ["01", "1", None],
        ("2019-05-01", "USA"): ["01"],
        ("2019-05-01", "NZL"): ["012"],
        ("2019-05-01", "FRA"): ["03"],
    }
    rows = [
        make_event(*key, eventrootcode=code)
        for key, codes in root_codes.items()
        for code in codes
    ]
    assert_rows(
        comparison.code_family_similarity(
            spark, write_tables(tmp_path, feed_events=rows)
        ),
        [("01", 2, 1, 0.6), ("02", 1, 0, None)],
    )


def test_outages_split_at_midnight_and_revisions_are_not_duplicates(spark, tmp_path):
    original = make_event("2020-05-01 10:00")
    revised = make_event("2020-05-01 10:14", globaleventid=original["globaleventid"])
    rows = [original, original, revised, make_event("2020-05-01 12:00")]
    rows += [make_event(f"2020-05-03 {n // 4:02}:{n % 4 * 15:02}") for n in range(96)]
    assert_rows(
        quality.feed_completeness(spark, write_tables(tmp_path, feed_events=rows)),
        [(may(1), 4, 1, 2, 47), (may(2), 0, 0, 0, 96), (may(3), 96, 0, 96, 0)],
    )


def test_coverage_gap_requires_five_days_and_can_span_entire_block(spark, tmp_path):
    rows = [
        make_event(f"2020-05-{day_of_month}", "A") for day_of_month in (19, 25, 30)
    ] + [make_event("2019-08-01", "B")]
    assert_rows(
        quality.coverage_gaps(spark, write_tables(tmp_path, feed_events=rows)),
        [
            ("A", date(2018, 12, 3), date(2019, 5, 31), 180, 1),
            ("A", date(2019, 12, 3), may(18), 168, 0),
            ("A", may(20), may(24), 5, 0),
        ],
    )


def test_block_similarity_rank_counts_only_strictly_less_similar_consecutive_pairs(
    spark, tmp_path
):
    vectors = {9: (0, 1), 10: (1, 0), 29: (1, 0), 30: (1, 1)}
    rows = [
        row
        for day_of_month, shares in vectors.items()
        for country, meeting_count in zip(("NZL", "USA"), shares)
        for row in day(may(day_of_month), country, meeting_count, 1)
    ]
    study = Study(Calendar(may(30), 1, 2, 20, 2))
    assert_rows(
        sensitivity.headline_in_context(
            spark, write_tables(tmp_path, feed_events=rows), study
        ),
        [(4, may(30), may(10), math.sqrt(0.5), 3, 1 / 3)],
    )


def test_revision_effect_uses_latest_version_even_after_calendar_end(spark, tmp_path):
    overrides = {"dateadded": "20200526000000"}
    rows = [
        make_event("2020-05-26", code="036", globaleventid=1),
        make_event("2020-05-27", code="010", globaleventid=1, **overrides),
        *[make_event("2020-05-26", code="036", globaleventid=2)] * 2,
        make_event("2020-05-26", "NZL", "036", globaleventid=3),
        make_event("2020-06-02", "NZL", "036", globaleventid=3, **overrides),
    ]
    assert_rows(
        sensitivity.revision_effect(spark, write_tables(tmp_path, feed_events=rows)),
        [(may(26), "USA", 4, 0.75, 2, 0.5), (may(26), "NZL", 1, 1.0, 0, None)],
    )
