"""Tests that validation splits the feed into clean and quarantined rows in a single pass."""

from eventshare.plans.quality.jobs import validate_feed
from eventshare.sources.results import ResultStore
from tests.support import assert_rows, make_event, write_tables


def test_clean_and_quarantined_rows_are_written_in_one_pass_without_sort(
    spark, tmp_path, writes
):
    rows = [make_event("2020-05-01", code=code) for code in ("010", None, "010", "999")]
    data_dir = write_tables(
        tmp_path, feed_events=rows, event_codes=[("010", None, "Statement")]
    )
    quarantined_df = validate_feed(spark, data_dir, str(tmp_path / "out"))

    (write,) = writes
    assert write.open_files > 2
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    assert_rows(
        quarantined_df.select("reasons"), [(["missing_code"],), (["unknown_code"],)]
    )
    assert ResultStore(spark, str(tmp_path / "out")).read("clean").count() == 2
