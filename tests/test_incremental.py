"""Tests for tables updated incrementally in batches."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventshare.operators.incremental import to_event_versions, latest_events_table
from eventshare.plans.catalog import load_expected_sql
from eventshare.plans.ingest.jobs import merge_daily_counts, upsert_latest_events
from eventshare.sources import batch_tables, revisions
from eventshare.sources.batch_tables import BatchTable
from eventshare.sources.files import HadoopFileSystem
from tests.support import (
    append_rows,
    assert_matches_sql,
    assert_rows,
    make_event,
    get_file_mtimes,
    get_physical_plan,
    write_tables,
)


def count_parquet_rows(files) -> int:
    return sum(
        pq.read_metadata(file).num_rows for file in files if file.suffix == ".parquet"
    )


def test_counts_merge_exactly_once_across_failures_and_reruns(
    spark, tmp_path, stop_before_commit
):
    rows = [
        make_event("2019-11-30"),
        make_event("2019-12-31 23:45", code="036"),
        make_event("2020-01-01", dateadded="20191231000000"),
        make_event("2020-05-01", dateadded="20191231000000"),
    ]
    data_dir = write_tables(tmp_path, feed_events=rows)
    store = tmp_path / "counts"
    stop_before_commit(1)
    with pytest.raises(InterruptedError):
        merge_daily_counts(spark, data_dir, store=str(store))

    expected = [
        (date(2019, 11, 30), "USA", 1, 0, 0.0, 1, 1),
        (date(2019, 12, 31), "USA", 3, 1, 1 / 3, 1, 3),
    ]
    assert_rows(merge_daily_counts(spark, data_dir, store=str(store)), expected)
    # One row per delivery day, plus one from the interrupted write.
    assert (
        count_parquet_rows(get_file_mtimes(store)) == 4 + 1
    ), "stored counts were rewritten"

    mtimes_before = get_file_mtimes(store)
    assert_rows(merge_daily_counts(spark, data_dir, store=str(store)), expected)
    assert get_file_mtimes(store) == mtimes_before


def test_upsert_keeps_latest_version_with_out_of_order_batches(
    spark, tmp_path, stop_before_commit
):
    old = [
        make_event("2020-01-01", code="036", globaleventid=key)
        for key in (1, -(10**12), 10**15)
    ]
    new = [make_event("2020-04-01", None, None, globaleventid=key) for key in (1, 1, 2)]
    batches = {"old": old, "new": new, "all": old + new}
    data_dirs = {
        name: write_tables(tmp_path / name, feed_events=rows)
        for name, rows in batches.items()
    }
    store = str(tmp_path / "events")

    stop_before_commit(0)
    with pytest.raises(InterruptedError):
        upsert_latest_events(spark, data_dirs["new"], cuts=(), store=store)
    for name in ("new", "old", "new", "old"):
        latest_df = upsert_latest_events(spark, data_dirs[name], cuts=(), store=store)
    assert (
        assert_matches_sql(
            latest_df, data_dirs["all"], load_expected_sql(upsert_latest_events)
        )
        == 4
    )


def test_counts_include_appended_rows_regardless_of_batch_boundaries(spark, tmp_path):
    initial_rows = [
        make_event("2020-04-02"),
        make_event("2020-05-19"),
        make_event("2020-05-20 08:00", code="036"),
    ]
    store = tmp_path / "counts"
    merge_daily_counts(
        spark,
        write_tables(tmp_path / "early", feed_events=initial_rows),
        store=str(store),
    )

    data_dir = write_tables(
        tmp_path / "rewritten",
        feed_events=[*initial_rows, make_event("2020-05-20 16:00")],
    )
    query = load_expected_sql(merge_daily_counts)
    mtimes_before = get_file_mtimes(store)
    assert_matches_sql(
        merge_daily_counts(spark, data_dir, store=str(store)), data_dir, query
    )
    assert count_parquet_rows(get_file_mtimes(store).keys() - mtimes_before) == 1

    # Append a duplicate segment, a late-arriving segment and the first segment of a new day.
    append_rows(
        data_dir,
        "feed_events",
        [initial_rows[0], make_event("2020-03-01"), make_event("2020-05-21")],
    )
    assert_matches_sql(
        merge_daily_counts(spark, data_dir, store=str(store)), data_dir, query
    )
    rebatched_df = merge_daily_counts(
        spark, data_dir, cuts=[date(2020, 5, 20)], store=str(store)
    )
    assert_matches_sql(rebatched_df, data_dir, query)


def test_merge_allows_absent_days_but_rejects_partially_missing_days(spark, tmp_path):
    def merge(name: str, *timestamps: str):
        data_dir = write_tables(
            tmp_path / name, feed_events=[make_event(ts) for ts in timestamps]
        )
        return merge_daily_counts(spark, data_dir, store=str(tmp_path / "counts"))

    merge("first", "2020-05-20 08:00")
    assert [row.events for row in merge("next", "2020-05-21").collect()] == [1, 1]
    with pytest.raises(ValueError, match="lacks rows already merged for 2020-05-20"):
        merge("afternoon", "2020-05-20 16:00", "2020-05-20 17:00")


def test_small_batch_cost_stays_bounded_as_history_grows(spark, tmp_path, monkeypatch):
    def make_batch(ids: range, version: int):
        df = spark.range(ids.start, ids.stop, ids.step, numPartitions=1).toDF(
            "globaleventid"
        )
        ts = F.expr(f"TIMESTAMP_NTZ '2020-01-01' + INTERVAL {version} HOURS")
        return to_event_versions(
            df.withColumns({"segment_ts": ts, "version": F.lit(version)})
        )

    listings = []
    original_glob = HadoopFileSystem.glob
    monkeypatch.setattr(
        HadoopFileSystem,
        "glob",
        lambda *args: listings.append(original_glob(*args)) or listings[-1],
    )
    monkeypatch.setattr(revisions, "RETAINED_COMMITS", 2)
    history_df = make_batch(range(50_000), 0)
    table = latest_events_table(spark, str(tmp_path), history_df.schema)
    table.apply(history_df)

    rows_written = []
    for version in range(1, 41):
        mtimes_before = get_file_mtimes(tmp_path)
        listings.clear()
        table.apply(make_batch(range(version, 50_000, 5_000), version))
        assert [len(listing) for listing in listings] == [1]
        rows_written.append(
            count_parquet_rows(get_file_mtimes(tmp_path).keys() - mtimes_before)
        )
    assert (
        max(rows_written) <= 400
        and sum(rows_written[20:]) <= 2 * sum(rows_written[:20]) <= 8 * 200
    )

    assert len(list(tmp_path.glob("revision=*"))) < 20
    active_dirs = {
        str(Path(file.removeprefix("file://")).parent)
        for file in table.read().inputFiles()
    }
    assert active_dirs | set(table.superseded()) == {
        str(path) for path in tmp_path.glob("*/shard=*")
    }
    assert not active_dirs & set(table.superseded())
    expected = [(0, 50_000 - 400), *((version, 10) for version in range(1, 41))]
    assert_rows(table.read().groupBy("version").count(), expected)
    table.compact()
    assert len(table.read().inputFiles()) == 1
    assert_rows(table.read().groupBy("version").count(), expected)


def test_superseded_dirs_from_previous_run_are_listed_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(revisions, "RETAINED_COMMITS", 0)
    BatchTable(spark, str(tmp_path), "id long").apply(spark.range(3))
    table = BatchTable(spark, str(tmp_path), "id long")
    table.apply(spark.range(3, 5))
    table.compact()
    assert table.superseded() == [f"{tmp_path}/revision=000001-batch/shard=0"]
    assert_rows(table.read(), [(n,) for n in range(5)])


def test_latest_commit_lookup_uses_few_existence_checks(spark, tmp_path, monkeypatch):
    (tmp_path / "_commits").mkdir()
    for revision in range(1, 5_001):
        (tmp_path / "_commits" / f"{revision:06d}").write_text(
            '{"folders": [], "notes": {}}'
        )
    exists_calls = []
    original_exists = HadoopFileSystem.exists
    monkeypatch.setattr(
        HadoopFileSystem,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    store = revisions.RevisionStore(spark, str(tmp_path))
    assert store.current().number == 5_000 and len(exists_calls) < 60
    exists_calls.clear()
    assert store.current().number == 5_000 and len(exists_calls) == 1


def test_upsert_shuffles_once_per_write_and_read_prunes_columns(
    spark, tmp_path, writes
):
    rows = [
        make_event("2020-02-01", globaleventid=1, nummentions="3"),
        make_event("2020-04-01", country=None, globaleventid=1),
    ]
    latest_df = upsert_latest_events(spark, write_tables(tmp_path, feed_events=rows))

    assert [write.plan.count("Exchange") for write in writes] == [1, 1]
    assert not any("Sort" in write.plan.partition("Exchange")[2] for write in writes)
    assert "actor1name" not in get_physical_plan(latest_df)
    selected_df = latest_df.select("dateadded", "actor1countrycode", "nummentions")
    assert_rows(selected_df, [("20200401000000", None, None)])


def test_skewed_key_is_partially_aggregated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(batch_tables, "FEWEST_ROWS_PER_TASK", 100)
    skewed_df = spark.range(3_000).selectExpr(
        "if(id < 1000, NULL, id) AS key", "1L AS copies"
    )
    merged_df = batch_tables.merge_by_key(
        skewed_df,
        ["key"],
        lambda df: df.groupBy("key").agg(F.expr("sum(copies) AS copies")),
    )
    assert "partial_sum" in get_physical_plan(merged_df).rpartition("Exchange")[2]
    assert_rows(merged_df, [(None, 1_000), *((key, 1) for key in range(1_000, 3_000))])
