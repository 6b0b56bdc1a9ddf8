"""Test that streaming feed ingestion avoids unnecessary shuffles."""

from eventshare.plans.streams import jobs
from tests.support import append_rows, assert_rows, configured, make_event, write_tables


def test_delivery_deduplication_uses_single_shuffle(spark, tmp_path, writes):
    original, revised = (
        make_event(f"2020-05-01 {hour}:00", globaleventid=1) for hour in (10, 11)
    )
    data = write_tables(tmp_path, feed_events=[original, original])
    store = str(tmp_path / "store")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        jobs.stream_distinct_deliveries(spark, data, store)
        append_rows(data, "feed_events", [original, revised, revised])
        stored_df = jobs.stream_distinct_deliveries(spark, data, store)

    assert writes[0].plan.count("Exchange") == 1
    assert "Aggregate" not in writes[0].plan.partition("Exchange")[2]
    assert_rows(
        stored_df.select("segment_ts"),
        [(row["segment_ts"],) for row in (original, revised)],
    )


def test_large_batch_is_written_to_daily_store_without_shuffle(spark, tmp_path, writes):
    rows = [make_event(f"2020-05-0{1 + n % 2}") for n in range(5_000)]
    report = jobs.stream_daily_store(spark, write_tables(tmp_path, feed_events=rows))

    (write,) = writes
    assert "Exchange" not in write.plan and write.open_files > 2
    assert_rows(report.select("stored_rows", "distinct_events"), [(2_500, 2_500)] * 2)


def test_large_out_of_order_batch_is_written_without_shuffle(spark, tmp_path, writes):
    cores = spark.sparkContext.defaultParallelism
    data = write_tables(tmp_path)
    store = tmp_path / "store"
    for _ in range(4 * cores):
        append_rows(
            data,
            "feed_events",
            [make_event(f"2020-05-0{1 + n % 2}") for n in range(1_000)],
        )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        report = jobs.stream_daily_store(spark, data, str(store))

    (write,) = writes
    assert "Exchange" not in write.plan and write.open_files > 2
    assert len(list(store.rglob("part-*.csv"))) == 2 * cores
    assert_rows(
        report.select("stored_rows", "distinct_events"), [(2_000 * cores,) * 2] * 2
    )
