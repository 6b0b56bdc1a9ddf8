"""Test publishing and restoring archives, including missing or corrupt ones."""

import csv
import gzip
import io
from datetime import date

import pytest

from eventshare import Calendar
from eventshare.plans.ingest.jobs import publish_archive, restore_and_top_up
from eventshare.sources.day_store import DayStore
from eventshare.sources.packed_archive import PackedArchive, compute_day_fingerprints
from eventshare.sources.tables import read_feed
from tests.support import (
    append_rows,
    make_archive_tables,
    assert_rows,
    make_event,
    get_file_mtimes,
    write_tables,
)

# 29 April to 4 May.
CALENDAR = Calendar(date(2020, 5, 4), 1, 6, 365, 1)
TEXTS = [" x ", '"', "a\\", 'a,"b"', "007", "a\nb", "a\r\nb", "p\rq", "é" * 9000]


def may(day: int) -> date:
    return date(2020, 5, day)


@pytest.fixture
def data(tmp_path):
    regular_rows = [
        make_event(f"2020-{day} 12:00") for day in ("04-28", "04-30", "05-02", "05-04")
    ]
    edge_case_rows = [
        make_event("2020-05-01 00:00:00.000123", sourceurl=text)
        for text in [*TEXTS, ""]
    ]
    append_rows(
        tmp_path / "data",
        "feed_events",
        [*regular_rows, regular_rows[-1], *edge_case_rows],
    )
    return str(tmp_path / "data")


@pytest.fixture
def archive(tmp_path):
    return tmp_path / "shared archive"


def test_published_day_decompresses_to_single_csv_with_header_and_restores(
    spark, data, archive, tmp_path
):
    april_30 = date(2020, 4, 30)
    assert_rows(
        publish_archive(spark, data, CALENDAR, str(archive)),
        [(april_30, april_30, 1, 1), (may(1), may(2), 2, 11), (may(4), may(4), 1, 2)],
    )
    members = sorted(archive.glob("*/file_name=events_20200501.csv/*.gz"))
    text = gzip.decompress(b"".join(member.read_bytes() for member in members)).decode()
    reader = csv.DictReader(io.StringIO(text, newline=""))
    assert reader.fieldnames == read_feed(spark, data).columns
    assert sorted(row["sourceurl"] for row in reader) == sorted([*TEXTS, ""])

    store = str(tmp_path / "store")
    empty_data = write_tables(tmp_path / "elsewhere")
    report = restore_and_top_up(
        spark, empty_data, CALENDAR, store, archive=str(archive)
    )
    assert_rows(
        report.filter("status = 'restored'").select("file_day", "stored_rows"),
        [(april_30, 1), (may(1), 10), (may(2), 1), (may(4), 2)],
    )
    restored_df = DayStore(spark, store).read(["sourceurl"], [may(1)])
    assert_rows(restored_df, [(may(1), text) for text in [*TEXTS, None]])


def test_republish_packs_only_uncommitted_and_changed_days(
    spark, data, archive, stop_before_commit
):
    stop_before_commit(1)
    with pytest.raises(InterruptedError):
        publish_archive(spark, data, CALENDAR, str(archive), days_per_write=2)
    assert set(PackedArchive(spark, str(archive)).contents()) == {may(2), may(4)}

    append_rows(data, "feed_events", [make_event("2020-05-02 13:00")])
    index = publish_archive(spark, data, CALENDAR, str(archive))
    assert sorted(row.stored_rows for row in index.collect()) == [1, 2, 12]
    assert PackedArchive(spark, str(archive)).read().count() == 15
    assert len(list(archive.glob("*/file_name=events_20200504.csv"))) == 1


def test_pack_rejects_fingerprint_mismatch(spark, data, archive):
    feed = read_feed(spark, data)
    packed_archive = PackedArchive(spark, str(archive))
    with pytest.raises(OSError, match="their rows: 2020-05-01$"):
        packed_archive.pack(feed.replace("007", "7"), compute_day_fingerprints(feed))
    assert packed_archive.contents() == {}


@pytest.mark.parametrize("damaged", [None, "archive_files", "archive_lines"])
def test_missing_or_corrupt_archive_is_logged_once_and_not_retried(
    spark, data, tmp_path, caplog, damaged
):
    archive_path = tmp_path / "saved" / "data"
    store = str(tmp_path / "store")
    if damaged:
        write_tables(
            archive_path.parent,
            **make_archive_tables({"events_20200501.csv": ["a", "1"]}),
        )
        for file in (archive_path / f"{damaged}.parquet").iterdir():
            file.write_text("deliberately corrupted for the test")

    report = restore_and_top_up(spark, data, CALENDAR, store, archive=str(archive_path))
    assert {row.status for row in report.collect()} == {"loaded", "unavailable"}
    restore_and_top_up(spark, data, CALENDAR, store, archive=str(archive_path))
    assert caplog.text.count("going on without") == 1


def test_headerless_file_is_restored_unchanged(spark, tmp_path):
    archive_files = {
        "events_20200501.csv": [None],
        "events_20200502.csv": [None, "a,b"],
    }
    data = write_tables(tmp_path, **make_archive_tables(archive_files))
    store = tmp_path / "store"
    report = restore_and_top_up(spark, data, CALENDAR, str(store)).filter(
        "status = 'restored'"
    )
    assert_rows(report.select("file_day", "stored_rows"), [(may(1), 0), (may(2), 1)])
    part_files = sorted(
        path for path in get_file_mtimes(store) if path.name.startswith("part-")
    )
    assert [part.read_text() for part in part_files] == ["", "\na,b\n"]
