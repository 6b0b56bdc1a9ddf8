"""Test daily CSV storage: exact round trips, idempotent reruns and interrupted writes."""

import csv
from datetime import date, datetime

import pytest

from eventshare import Calendar, Study
from eventshare.plans.ingest import jobs
from eventshare.plans.quality.jobs import audit_archive_files, validate_feed
from eventshare.plans.report.jobs import (
    ingest_and_report,
    report_from_day_files,
    similarity_report,
)
from eventshare.plans.streams.jobs import stream_daily_store, stream_day_files
from eventshare.sources.archive import read_archive
from eventshare.sources.day_files import DayFiles, MissingDaysError
from eventshare.sources.day_store import DayStore
from eventshare.sources.results import ResultStore
from eventshare.sources.tables import read_feed
from tests.support import (
    append_rows,
    make_archive_tables,
    assert_rows,
    configured,
    make_event,
    get_file_mtimes,
    write_tables,
)

# Two overlapping blocks covering 1 to 4 May.
CALENDAR = Calendar(date(2020, 5, 4), 1, 3, 1, 2)
HEADER = "DATEADDED,Actor1CountryCode,EventCode"


def may(day: int) -> date:
    return date(2020, 5, day)


@pytest.fixture
def data(tmp_path):
    # Synthetic archive with a deliberately truncated line, an empty file and a leftover temp file.
    archive_files = {
        "events_20200501.csv": [HEADER, "20200501,USA,036", "20200501,US", HEADER],
        "events_20200401.csv": [None],
        "events_20200502.csv.tmp": [HEADER, "20200502,USA,036"],
    }
    feed = [make_event(f"2020-05-0{day} 12:00") for day in (1, 1, 2, 2, 2, 4, 5)]
    return write_tables(
        tmp_path, feed_events=feed, **make_archive_tables(archive_files)
    )


@pytest.fixture
def store(tmp_path):
    return tmp_path / "day store"


def test_round_trip_preserves_values(spark, tmp_path, store):
    texts = [
        " x ",
        " ",
        '"',
        '""',
        "a\\",
        '\\"',
        'a,"b"',
        "007",
        "#",
        "a\nb",
        "a\r\nb",
        "é" * 9000,
    ]
    rows = [
        make_event("2020-05-01 00:00:00.000123", sourceurl=text)
        for text in [*texts, "", None]
    ]
    day_store = DayStore(spark, str(store))
    day_store.write(read_feed(spark, write_tables(tmp_path, feed_events=rows)))

    stored_df = day_store.read(["segment_ts", "sourceurl"])
    expected_ts = datetime(2020, 5, 1, microsecond=123)
    assert_rows(
        stored_df.selectExpr("CAST(segment_ts AS TIMESTAMP_NTZ)", "sourceurl"),
        [(expected_ts, text) for text in [*texts, None, None]],
    )
    (file,) = store.glob("*/file_day=2020-05-01/*.csv")
    with file.open(encoding="utf-8", newline="") as text:
        assert sorted(row["sourceurl"] for row in csv.DictReader(text)) == sorted(
            [*texts, "", ""]
        )


def test_overwrite_replaces_only_target_day_even_with_different_schema(
    spark, data, store
):
    day_store = DayStore(spark, str(store))
    feed = read_feed(spark, data)
    day_store.write(feed.filter("day(segment_ts) < 3"))
    day_store.write(
        feed.filter("day(segment_ts) = 2").limit(1).select("eventcode", "segment_ts")
    )
    assert_rows(
        day_store.read(["EventCode", "actor1countrycode"]),
        [(may(1), "010", "USA"), (may(1), "010", "USA"), (may(2), "010", None)],
    )
    (superseded_path,) = day_store.superseded()
    assert superseded_path.endswith("revision=000001-feed/file_day=2020-05-02")


def test_restore_and_backfill_is_idempotent(spark, data, store):
    assert_rows(
        jobs.restore_and_top_up(spark, data, CALENDAR, str(store)),
        [
            (date(2020, 4, 1), False, "restored", 0),
            (may(1), True, "restored", 3),
            (may(2), True, "loaded", 3),
            (may(3), True, "unavailable", 0),
            (may(4), True, "loaded", 1),
        ],
    )
    mtimes_before = get_file_mtimes(store)
    second_report = jobs.restore_and_top_up(spark, data, CALENDAR, str(store))
    assert {row.status for row in second_report.collect()} == {"kept", "unavailable"}
    assert get_file_mtimes(store) == mtimes_before


@pytest.mark.parametrize(("commits", "days_stored"), [(0, 0), (1, 2), (2, 3)])
def test_interrupted_run_commits_no_partial_days_and_resumes(
    spark, data, store, stop_before_commit, commits, days_stored
):
    stop_before_commit(commits)
    with pytest.raises(InterruptedError):
        jobs.restore_and_top_up(spark, data, CALENDAR, str(store), days_per_write=1)
    assert len(DayStore(spark, str(store)).days()) == days_stored

    report = jobs.restore_and_top_up(
        spark, data, CALENDAR, str(store), days_per_write=1
    )
    assert_rows(
        report.filter("in_calendar").select("file_day", "stored_rows"),
        [(may(1), 3), (may(2), 3), (may(3), 0), (may(4), 1)],
    )


def test_load_does_not_overwrite_existing_days(spark, data, store):
    DayStore(spark, str(store)).write(
        read_feed(spark, data).filter("day(segment_ts) = 2").limit(1)
    )
    assert_rows(
        jobs.load_missing_days(spark, data, CALENDAR, str(store)),
        [
            (may(1), "loaded", 2),
            (may(2), "kept", 1),
            (may(3), "unavailable", 0),
            (may(4), "loaded", 1),
        ],
    )


def test_repair_is_atomic_per_day_and_idempotent(
    spark, data, store, stop_before_commit
):
    stop_before_commit(1)
    with pytest.raises(InterruptedError):
        jobs.repair_partial_days(spark, data, str(store))
    assert_rows(DayStore(spark, str(store)).read(["eventcode"]), [(may(1), "036")])

    empty_day = (date(2020, 4, 1), "kept", 0, 0)
    first_report = jobs.repair_partial_days(spark, data, str(store))
    assert_rows(first_report, [empty_day, (may(1), "replaced", 1, 2)])
    mtimes_before = get_file_mtimes(store)
    second_report = jobs.repair_partial_days(spark, data, str(store))
    assert_rows(second_report, [empty_day, (may(1), "kept", 2, 2)])
    assert get_file_mtimes(store) == mtimes_before


def test_large_file_is_unpacked_in_parallel_preserving_line_order(
    spark, tmp_path, store
):
    lines = [
        HEADER,
        *(f"20200501,USA,{number}" for number in range(3000)),
        "",
        ' "open, ',
        HEADER,
    ]
    data = write_tables(tmp_path, **make_archive_tables({"events_20200501.csv": lines}))
    output = str(tmp_path / "out")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        DayStore(spark, str(store)).restore(read_archive(spark, data))
        assert jobs.scan_events_csv(spark, data, output=output).count() == 3000

    part_files = sorted(store.glob("*/file_day=2020-05-01/part-*"))
    assert len(part_files) > 4
    assert "".join(part.read_text() for part in part_files) == "\n".join(lines) + "\n"
    assert_rows(
        ResultStore(spark, output).read("skipped_lines").select("problem", "copies"),
        [("wrong_width", 1), ("open_quote", 1), ("header_repeat", 1)],
    )


def test_downloaded_files_are_parsed_with_per_file_headers(spark, tmp_path):
    (tmp_path / "news_20200501.csv").write_text(
        f"{HEADER}\r\n20200501,USA,036\r\n", "utf-8-sig"
    )
    (tmp_path / "news_20200502.csv").write_text(
        "EventCode,Extra,DATEADDED\n043,x,20200501"
    )
    (tmp_path / "news_20200231.csv").write_text(f"{HEADER}\n20200501,USA,010\n")
    (tmp_path / "notes.txt").write_text("not a day file")
    files = DayFiles(spark, str(tmp_path), "news_")
    columns = ["actor1countrycode", "eventcode"]

    assert_rows(files.read(columns), [(may(1), "USA", "036"), (may(2), None, "043")])
    assert_rows(
        files.read(columns, [may(2), may(3)], skip_missing=True),
        [(may(2), None, "043")],
    )
    with pytest.raises(MissingDaysError, match="2020-05-03"):
        files.read(columns, [may(2), may(3)])


def test_scan_reports_unexpected_headers_and_skipped_lines(spark, data, tmp_path):
    downloads = tmp_path / "my downloads"
    output = str(tmp_path / "out")
    for _ in range(2):
        DayFiles(spark, str(downloads)).unpack(read_archive(spark, data))
    jobs.scan_events_csv(spark, data, downloads=str(downloads), output=output)
    assert (downloads / "events_20200501.csv").read_text().startswith(HEADER)

    results = ResultStore(spark, output)
    assert_rows(results.read("odd_headers"), [("events_20200401.csv", "missing", None)])
    assert_rows(
        results.read("skipped_lines"),
        [
            (may(1), "wrong_width", "20200501,US", 1),
            (may(1), "header_repeat", HEADER, 1),
        ],
    )


def test_most_common_header_ties_resolve_lexicographically(spark, tmp_path):
    archive_files = {"a": [HEADER.lower()], "b": [HEADER], "c": [f"{HEADER},Extra"]}
    audit = audit_archive_files(
        spark, write_tables(tmp_path, **make_archive_tables(archive_files))
    )
    assert_rows(audit.filter("header_status = 'usual'").select("file_name"), [("b",)])


def test_unclosed_quote_in_header_marks_file_unusable(spark, tmp_path):
    archive_files = {"a": [f'{HEADER},"cut', "20200501,USA,036,x"]}
    audit = audit_archive_files(
        spark, write_tables(tmp_path, **make_archive_tables(archive_files))
    )
    assert_rows(audit, [("a", None, "unusable", 1, 0, 0, 1)])


def test_rerunning_conversion_replaces_table(spark, data, tmp_path):
    output = str(tmp_path / "out")
    for _ in range(2):
        jobs.convert_archive_to_columnar(spark, data, output)
    results = ResultStore(spark, output)
    assert_rows(
        results.read("events").select("event_day", "eventcode"), [(may(1), "036")]
    )
    assert_rows(
        results.read("quarantine").select("file_name", "line_text"),
        [("events_20200501.csv", "20200501,US"), ("events_20200501.csv", HEADER)],
    )
    assert [path.split("/")[-2] for path in results.superseded()] == [
        "revision=000001-results"
    ] * 2


def test_union_of_clean_and_quarantined_rows_equals_input(spark, data_root, tmp_path):
    data = str(data_root / "sf0.001")
    output = str(tmp_path / "out")
    validate_feed(spark, data, output)
    results = ResultStore(spark, output)
    combined_df = results.read("clean").union(
        results.read("quarantine").drop("reasons")
    )
    assert_rows(combined_df, read_feed(spark, data).collect())


def test_validation_reports_missing_column(spark, data, tmp_path):
    read_feed(spark, data).drop("dateadded").write.parquet(
        f"{tmp_path}/feed_events.parquet"
    )
    spark.sql("SELECT '010' AS event_code").write.parquet(
        f"{tmp_path}/event_codes.parquet"
    )
    with pytest.raises(ValueError, match="lacks the needed columns: dateadded"):
        validate_feed(spark, str(tmp_path))


@pytest.mark.parametrize("line_end", ["", "\r"])
def test_readers_handle_carriage_returns_consistently(spark, tmp_path, line_end):
    codes = ["p\rq", "036", "\r"]
    lines = [HEADER, *(f"20200501,USA,{code}" for code in codes)]
    archive_files = {"events_20200501.csv": [line + line_end for line in lines]}
    data = write_tables(tmp_path, **make_archive_tables(archive_files))

    assert_rows(
        jobs.scan_events_csv(spark, data, ["eventcode"]),
        [(may(1), code) for code in codes],
    )
    assert audit_archive_files(spark, data).first().good_lines == 3
    restored_df = jobs.restore_and_top_up(spark, data, CALENDAR).filter(
        "status = 'restored'"
    )
    assert restored_df.first().stored_rows == 3
    assert jobs.repair_partial_days(spark, data).first().rows_before == 3
    assert_rows(stream_day_files(spark, data), [(may(1), "USA", 3, 1, 1)])


def test_interrupted_feed_only_ingest_preserves_committed_days(
    spark, tmp_path, store, stop_before_commit
):
    study = Study(Calendar(may(4), 5, 24, 365, 1))
    append_rows(
        tmp_path,
        "feed_events",
        [make_event(str(day), code="036") for day in study.calendar.days()],
    )
    stop_before_commit(1)
    with pytest.raises(InterruptedError):
        ingest_and_report(spark, str(tmp_path), study, str(store))
    assert DayStore(spark, str(store)).days() == set(study.calendar.days()[-60:])

    mtimes_before = get_file_mtimes(store)
    report = ingest_and_report(spark, str(tmp_path), study, str(store))
    assert [row.similarity for row in report.collect()] == [1.0] * 24
    assert mtimes_before.items() <= get_file_mtimes(store).items()


def test_downloads_streaming_backfill_repair_and_report_share_directory(
    spark, tmp_path, store
):
    store.mkdir()
    (store / "events_20200501.csv").write_text(f"{HEADER}\n20200501,USA,036\n")
    segments = [
        make_event(
            f"2020-05-0{day} 0{hour}:00",
            ("USA", "NZL")[hour % 2],
            "036" if hour < day else "010",
        )
        for day in range(1, 5)
        for hour in range(6)
    ]
    for row in segments[5:12]:
        append_rows(tmp_path / "live", "feed_events", [row])
    streamed_df = stream_daily_store(
        spark, str(tmp_path / "live"), str(store), files_per_batch=1
    )
    assert_rows(
        streamed_df.select("file_day", "stored_rows"), [(may(1), 1), (may(2), 6)]
    )
    assert len(DayStore(spark, str(store)).read([], [may(2)]).inputFiles()) < 6

    data = write_tables(tmp_path, feed_events=segments)
    study = Study(CALENDAR)
    assert_rows(
        jobs.restore_and_top_up(spark, data, CALENDAR, str(store)).drop("in_calendar"),
        [
            (may(1), "kept", 1),
            (may(2), "kept", 6),
            (may(3), "loaded", 6),
            (may(4), "loaded", 6),
        ],
    )
    repaired_df = jobs.repair_partial_days(spark, data, str(store)).filter(
        "action = 'replaced'"
    )
    assert_rows(repaired_df, [(may(1), "replaced", 1, 6)])
    expected = similarity_report(spark, data, study).collect()
    assert_rows(ingest_and_report(spark, data, study, str(store)), expected)
    assert_rows(report_from_day_files(spark, data, study, str(store)), expected)


def test_day_folder_maintenance_preserves_provenance_and_is_idempotent(
    spark, tmp_path, store
):
    store.mkdir()
    (store / "events_20200501.csv").write_text(f"{HEADER}\n20200501,USA,036\n")
    (store / "events_20200401.csv").write_text("")
    (store / "notes.txt").write_text("not a day file")
    mtimes_before = get_file_mtimes(store)
    day_hours = ["1 06", "1 18", "2 06", "4 06", "4 18", "5 06"]
    feed = [make_event(f"2020-05-0{day_hour}:00", code="036") for day_hour in day_hours]
    data = write_tables(
        tmp_path, feed_events=[*feed, make_event("2020-05-05 07:00", "FRA", "036")]
    )
    job_args = (Study(CALENDAR), str(store), datetime(2020, 5, 4, 12))

    for _ in range(2):
        assert_rows(
            jobs.maintain_day_folder(
                spark, data, *job_args, output=str(tmp_path / "out")
            ),
            [
                (date(2020, 4, 1), "downloaded", False, 0, 0, 0),
                (may(1), "downloaded", True, 2, 2, 2),
                (may(2), "loaded", False, 1, 1, 1),
                (may(4), "streamed", True, 2, 2, 2),
                (may(5), "streamed", False, 2, 1, 1),
            ],
        )
    assert mtimes_before.items() <= get_file_mtimes(store).items()
    assert_rows(
        ResultStore(spark, str(tmp_path / "out")).read("unavailable_days"), [(may(3),)]
    )


@pytest.mark.parametrize(("rows", "shuffles", "files"), [(18_000, 0, 6), (600, 1, 3)])
def test_write_shuffles_only_to_avoid_small_files(
    spark, tmp_path, writes, rows, shuffles, files
):
    events = spark.range(rows, numPartitions=2).selectExpr(
        "id AS globaleventid",
        "make_timestamp_ntz(2020, 5, 1 + id % 3, 0, 0, 0) AS segment_ts",
    )
    day_store = DayStore(spark, str(tmp_path / "days"))
    day_store.write(events)

    (write,) = writes
    assert write.plan.count("Exchange") == shuffles
    assert shuffles or write.open_files > 3
    stored_df = day_store.read(["globaleventid"])
    assert len(stored_df.inputFiles()) == files
    assert_rows(stored_df, [(may(1 + n % 3), str(n)) for n in range(rows)])
