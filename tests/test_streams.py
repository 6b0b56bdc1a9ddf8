"""Tests that streaming results match batch results for any batching, input order or restart."""

import os
import random
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from eventshare.plans.catalog import load_expected_sql
from eventshare.plans.streams import jobs
from eventshare.sources.day_files import DayFiles
from eventshare.sources.tables import stream_feed
from eventshare.streaming.day_files import DayFilesStream
from eventshare.streaming.sessions import MeetingSessionsStream
from tests.support import (
    append_rows,
    assert_matches_sql,
    assert_rows,
    make_event,
    get_file_mtimes,
    write_tables,
)


def _split_shuffled_batches(data_root, table: str) -> list[list[dict]]:
    rows = pq.read_table(data_root / "sf0.001" / f"{table}.parquet").to_pylist()
    random.Random(3).shuffle(rows)
    return [rows[start::3] for start in range(3)]


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_daily_store,
        jobs.stream_daily_prevalence,
        jobs.stream_distinct_deliveries,
        jobs.stream_meeting_sessions,
    ],
)
def test_batch_replay_after_lost_checkpoint_commit_is_idempotent(
    spark, data_root, tmp_path, job
):
    first_batch, second_batch, third_batch = _split_shuffled_batches(
        data_root, "feed_events"
    )
    data_dir = write_tables(tmp_path, feed_events=first_batch)
    store_dir = tmp_path / "store"
    job(spark, data_dir, store=str(store_dir))
    for commit_file in (store_dir / "_checkpoint" / "commits").iterdir():
        commit_file.unlink()

    append_rows(data_dir, "feed_events", second_batch + third_batch)
    job(spark, data_dir, store=str(store_dir))
    mtimes_before = get_file_mtimes(store_dir)
    assert_matches_sql(
        job(spark, data_dir, store=str(store_dir)), data_dir, load_expected_sql(job)
    )
    assert get_file_mtimes(store_dir) == mtimes_before


def test_late_event_merges_two_sessions_in_running_stream(spark, tmp_path):
    def make_meeting(timestamp: str) -> dict:
        return make_event(timestamp, "USA", "036", actor2countrycode="NZL")

    rows = [
        make_meeting("2020-05-01"),
        make_meeting("2020-05-03"),
        make_meeting("2020-05-04 00:00:01"),
    ]
    data_dir = write_tables(tmp_path, feed_events=rows)
    job = MeetingSessionsStream(spark, str(tmp_path / "store"))
    query = job.start(
        stream_feed(spark, data_dir, files_per_batch=None), every="1 second"
    )
    try:
        query.processAllAvailable()
        assert job.read().count() == 3
        append_rows(data_dir, "feed_events", [make_meeting("2020-05-02")])
        query.processAllAvailable()
    finally:
        query.stop()

    last_event_time = datetime(2020, 5, 4, second=1)
    assert_rows(
        job.read(),
        [
            ("NZL", "USA", datetime(2020, 5, 1), datetime(2020, 5, 3), 3),
            ("NZL", "USA", last_event_time, last_event_time, 1),
        ],
    )


def test_each_landing_file_is_counted_once(spark, tmp_path, stop_before_commit):
    folder = tmp_path / "downloads"
    folder.mkdir()
    downloads = DayFiles(spark, str(folder))
    job = DayFilesStream(spark, str(tmp_path / "store"), downloads)
    # Synthetic files; the first has a deliberately truncated line.
    first_csv = "DATEADDED,Actor1CountryCode,EventCode\n20200501,USA,036\n20200501,U\n"
    (folder / "events_20200501.csv").write_text(first_csv)
    (folder / "events_20200501.csv.tmp").write_text(first_csv)

    stop_before_commit(1)
    with pytest.raises(StreamingQueryException):
        job.run(downloads.stream_lines())
    second_csv = "EventCode,Actor1CountryCode,DATEADDED\n010,USA,20200501\n"
    (folder / "events_20200502.csv").write_text(second_csv)
    # Files extracted from an old archive keep their original modification time.
    os.utime(folder / "events_20200502.csv", (1e9, 1e9))

    assert_rows(job.run(downloads.stream_lines()), [(date(2020, 5, 1), "USA", 2, 1, 2)])
    assert_rows(
        job.skipped.read(), [(date(2020, 5, 1), "wrong_width", "20200501,U", 1)]
    )


def test_multipart_file_spanning_batches_is_counted_once(spark, tmp_path):
    header = "DATEADDED,Actor1CountryCode,EventCode"
    parts_dir = tmp_path / "downloads" / "events_20200501.csv"
    parts_dir.mkdir(parents=True)
    (parts_dir / "part-00000").write_text(f"{header}\n20200501,USA,036\n")
    (parts_dir / "part-00001").write_text(f"20200501,USA,010\n{header}\n")
    downloads = DayFiles(spark, str(parts_dir.parent))
    job = DayFilesStream(spark, str(tmp_path / "store"), downloads)

    counts_df = job.run(downloads.stream_lines(files_per_batch=1))
    assert job.counts.has(1)
    assert_rows(counts_df, [(date(2020, 5, 1), "USA", 2, 1, 1)])
    assert_rows(job.skipped.read(), [(date(2020, 5, 1), "header_repeat", header, 1)])


def test_streaming_report_joins_before_single_partition_shuffle(
    spark, tmp_path, writes
):
    data_dir = write_tables(
        tmp_path, feed_events=[make_event("2020-05-30", code="036")]
    )
    assert jobs.stream_similarity_report(spark, data_dir).count() == 2

    (missing_slices_write,) = (
        write for write in writes if write.path.endswith("missing_slices")
    )
    assert (
        "Join" not in missing_slices_write.plan.partition("Exchange SinglePartition")[0]
    )
    slice_starts = pq.read_table(missing_slices_write.path)["slice_start"].to_pylist()
    assert len(slice_starts) == 71 and slice_starts == sorted(slice_starts)
