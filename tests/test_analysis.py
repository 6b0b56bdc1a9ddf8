"""Test the core analysis against manually calculated results."""

from dataclasses import replace
from datetime import date

import pytest

from eventshare import Calendar, Study
from eventshare.operators import prevalence, similarity
from eventshare.plans.quality.jobs import explain_missing_slices
from eventshare.plans.report import jobs
from eventshare.plans.studies.jobs import study_calendars, study_reports
from eventshare.runtime import create_local_dataframe
from eventshare.sources.day_files import MissingDaysError
from eventshare.sources.results import ResultStore
from tests.support import (
    append_rows,
    make_archive_tables,
    assert_rows,
    configured,
    make_event,
    get_file_mtimes,
    write_tables,
)

STUDY = Study(Calendar(date(2020, 5, 30), 2, 3, 10, 2))


def may(day: int) -> date:
    return date(2020, 5, day)


EVENTS = [
    *(make_event("2020-05-30", "USA", code) for code in ("036", "010", None, "0361")),
    make_event("2020-05-29", "USA", "043"),
    make_event("2020-05-30", "NZL", "044"),
    make_event("2020-05-30", "NZL", "36"),
    make_event("2020-05-28", "FRA", "036"),
    make_event("2020-05-27", None, "036"),
    make_event("2020-05-26", "USA", "038"),
    make_event("2020-05-26", "NZL", "010", dateadded="20200525000000"),
    make_event("2020-05-22", "USA", "036"),
    make_event("2020-05-22", "USA", "036", dateadded="20200520000000"),
    make_event("2020-05-20", "USA", "036"),
    make_event("2020-05-20", "USA", "010"),
    make_event("2020-05-19", "NZL", "043"),
    make_event("2020-05-18", "USA", "036"),
    make_event("2020-05-16", "USA", "010"),
    make_event("2020-05-15", "NZL", "010"),
    make_event("2020-05-30", "CAN", "036", dateadded="20100101000000"),
    make_event("2020-05-30", "USA", "036", dateadded="2020xx30000000"),
    make_event("2020-05-30", "USA", "036", dateadded=None),
]
EXPECTED_REPORT = [
    (0, "consecutive", may(15), may(17), None),
    (1, "consecutive", may(17), may(19), None),
    (2, "consecutive", may(19), may(25), 0.447214),
    (3, "consecutive", may(25), may(29), 0.780869),
    (4, "block", may(29), may(29), 1.0),
    (5, "block", may(29), may(19), 0.907959),
]


@pytest.fixture
def data(tmp_path):
    return write_tables(tmp_path, feed_events=EVENTS)


@pytest.mark.parametrize(
    "job", [jobs.similarity_report, jobs.ingest_and_report_available_days]
)
def test_report_and_auxiliary_tables(spark, data, tmp_path, job):
    output = str(tmp_path / "out")
    assert_rows(job(spark, data, STUDY, output=output), EXPECTED_REPORT, tolerance=1e-6)

    results = ResultStore(spark, output)
    assert_rows(
        results.read("matrix").select("slice_start", "nzl", "usa", "can"),
        [
            (may(15), 0.0, 0.0, None),
            (may(17), None, 1.0, None),
            (may(19), 1.0, 0.5, None),
            (may(25), 0.0, 1.0, None),
            (may(29), 0.5, 0.625, None),
        ],
    )
    assert_rows(results.read("missing_slices"), [(may(27), 0, 1)])
    assert_rows(results.read("unavailable_days"), [(may(17),), (may(25),)])


def test_reports_reasons_for_missing_slices(spark, tmp_path):
    rows = [
        make_event("2020-05-30", "FRA"),
        make_event("2020-05-28", dateadded="20200101000000"),
    ]
    single_block_study = Study(replace(STUDY.calendar, block_count=1))
    assert_rows(
        explain_missing_slices(
            spark, write_tables(tmp_path, feed_events=rows), single_block_study
        ),
        [
            (may(29), 0, 0, 1, 0, None, "no_analysed_country"),
            (may(27), 0, 1, 1, 1, date(2020, 1, 1), "misdated"),
            (may(25), 0, 2, 0, 0, None, "no_deliveries"),
        ],
    )


def test_report_is_unchanged_when_all_rows_are_duplicated(spark, data):
    append_rows(data, "feed_events", EVENTS)
    assert_rows(
        jobs.similarity_report(spark, data, STUDY), EXPECTED_REPORT, tolerance=1e-6
    )


def test_unavailable_days_raise_missing_days_error(spark, data):
    with pytest.raises(MissingDaysError) as exc_info:
        jobs.ingest_and_report(spark, data, STUDY)
    assert exc_info.value.days == [may(17), may(25)]


def test_ingest_prefers_archive_over_feed_and_is_idempotent(spark, tmp_path):
    archive_files = {
        "events_20200526.csv": [
            "EventCode,DATEADDED,Actor1CountryCode",
            "036,20200527,USA",
        ]
    }
    data = write_tables(
        tmp_path, feed_events=EVENTS, **make_archive_tables(archive_files)
    )
    store = tmp_path / "store"
    first_report = jobs.ingest_and_report_available_days(
        spark, data, STUDY, str(store)
    ).collect()
    assert {row.to_slice for row in first_report} == {
        may(17),
        may(19),
        may(27),
        may(29),
    }

    mtimes_before = get_file_mtimes(store)
    assert_rows(
        jobs.ingest_and_report_available_days(spark, data, STUDY, str(store)),
        first_report,
    )
    assert get_file_mtimes(store) == mtimes_before


def test_similarities_match_reference_values(spark):
    # Mean prevalence per slice from real news data for CAN, AUS, USA, GBR and NZL, to six decimals.
    matrix = {
        date(2019, 5, 27): (0.131849, 0.125520, 0.108674, 0.153085, 0.136596),
        date(2019, 12, 3): (0.097824, 0.114523, 0.102934, 0.142011, 0.128406),
        may(16): (0.116369, 0.102339, 0.098535, 0.129321, 0.157718),
        may(26): (0.090098, 0.123441, 0.086844, 0.120376, 0.123624),
    }
    rows = [
        (start, country, mean)
        for start, means in matrix.items()
        for country, mean in zip(("CAN", "AUS", "USA", "GBR", "NZL"), means)
    ]
    means = create_local_dataframe(
        spark, rows, "slice_start date, country string, mean_prevalence double"
    )
    assert_rows(
        similarity.similarity_report(means, Calendar()).filter("pair_index != 1"),
        [
            (0, "consecutive", date(2019, 5, 27), date(2019, 12, 3), 0.996371),
            (2, "consecutive", may(16), may(26), 0.987257),
            (3, "block", may(26), may(26), 1.0),
            (4, "block", may(26), date(2019, 5, 27), 0.992508),
        ],
        tolerance=2e-6,
    )


def test_nearest_slice_prefers_later_on_tie_and_falls_back_to_target(spark):
    targets = create_local_dataframe(
        spark, [(may(5),), (may(6),), (date(1990, 1, 1),)], "target_day date"
    )
    slices = create_local_dataframe(spark, [(may(1),), (may(11),)], "slice_start date")
    assert_rows(
        similarity.with_nearest_slice(targets, slices),
        [(may(5), may(1)), (may(6), may(11)), (date(1990, 1, 1), may(1))],
    )
    fallback_rows = similarity.with_nearest_slice(targets, slices.limit(0)).collect()
    assert all(row.slice_start == row.target_day for row in fallback_rows)


def test_daily_counts_accepts_custom_column_names(spark):
    orders = spark.sql("""
        VALUES (TIMESTAMP_NTZ '2020-05-01 23:59:00', 'north', 'sale'),
               (TIMESTAMP_NTZ '2020-05-01 00:00:00', 'north', NULL),
               (NULL, 'north', 'sale'),
               (TIMESTAMP_NTZ '2020-05-01 10:00:00', 'south', 'sale') AS orders(placed, area, kind)
    """)
    counts = prevalence.daily_counts(
        orders, ["sale"], ["north"], "placed", "area", "kind"
    )
    assert_rows(counts, [(may(1), "north", 2, 1)])


def test_matrix_assigns_unique_column_names_to_country_variants(spark, tmp_path):
    rows = [
        make_event("2020-05-30", "USA", "036"),
        make_event("2020-05-30", "usa"),
        make_event("2020-05-30", ""),
    ]
    data = write_tables(tmp_path, feed_events=rows)
    matrix = jobs.prevalence_matrix(spark, data, replace(STUDY, countries=None))
    assert matrix.first().asDict() == {
        "slice_start": may(29),
        "_": 0.0,
        "usa": 1.0,
        "usa_": 0.0,
    }


def test_empty_filter_lists_match_no_rows(spark, data):
    assert jobs.similarity_report(spark, data, replace(STUDY, countries=())).isEmpty()
    report = jobs.similarity_report(spark, data, replace(STUDY, codes=()))
    assert {row.similarity for row in report.collect()} == {None}


def test_invalid_studies_are_reported_and_valid_studies_run(spark, data, tmp_path):
    filters = list(STUDY.codes), list(STUDY.countries)
    max_int32 = 2**31 - 1
    studies = [
        (1, may(30), 2, 3, 10, 2, *filters),
        (2, None, 0, 3, 10, 2, *filters),
        (3, may(30), max_int32, max_int32, max_int32, max_int32, *filters),
    ]
    append_rows(data, "studies", studies)
    output = str(tmp_path / "out")
    assert_rows(
        study_reports(spark, data, output),
        [(1, *row) for row in EXPECTED_REPORT],
        tolerance=1e-6,
    )

    results = ResultStore(spark, output)
    assert_rows(results.read("missing_slices"), [(1, may(27), 0, 1)])
    assert_rows(
        results.read("invalid_studies"),
        [
            (2, ["anchor_day is missing", "slice_days must be at least 1"]),
            (3, ["the calendar has dates that Spark cannot represent"]),
        ],
    )


def test_study_supports_dates_before_year_one(spark, data):
    append_rows(
        data,
        "studies",
        [(1, may(30), 2, 3, 10**6, 2, list(STUDY.codes), ["USA", "NZL"])],
    )
    assert study_calendars(spark, data).count() == 6
    assert_rows(
        study_reports(spark, data),
        [
            (1, 0, "consecutive", may(25), may(29), 0.780869),
            (1, 1, "block", may(29), may(29), 1.0),
            (1, 2, "block", may(29), may(25), 0.780869),
        ],
        tolerance=1e-6,
    )


def test_report_writes_long_format_matrix_when_pivot_limit_is_exceeded(
    spark, data, tmp_path
):
    output = str(tmp_path / "out")
    with configured(spark, {"spark.sql.pivotMaxValues": "2"}):
        report = jobs.similarity_report(
            spark, data, replace(STUDY, countries=None), output
        )
    assert report.count() == 7
    matrix = ResultStore(spark, output).read("matrix")
    assert_rows(
        matrix.filter("slice_start >= '2020-05-27'"),
        [(may(27), "FRA", 1.0), (may(29), "NZL", 0.5), (may(29), "USA", 0.625)],
    )


def test_missing_slices_are_deduplicated_across_overlapping_blocks(spark, tmp_path):
    study = Study(Calendar(may(30), 2, 3, 2, 2))
    assert_rows(
        jobs.missing_slices(spark, write_tables(tmp_path), study),
        [(may(29), 0, 0), (may(27), 0, 1), (may(25), 0, 2), (may(23), 1, 2)],
    )
