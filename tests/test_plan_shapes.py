"""Tests for physical plan properties that determine how the jobs scale."""

import re
from datetime import date

import pytest

from eventshare.operators.prevalence import slice_means, count_study_events
from eventshare.operators.similarity import similarity_report
from eventshare.plans.quality.jobs import reconcile_archive_with_feed
from eventshare.plans.rankings.jobs import ranked_sections
from eventshare.plans.steps.jobs import analysis_calendar, block_anchors, slice_summary
from eventshare.plans.studies.jobs import study_slice_prevalence
from eventshare.settings import DEFAULT_CALENDAR, DEFAULT_STUDY
from eventshare.sources.day_store import DayStore, repartition_by_day
from eventshare.sources.tables import read_feed
from tests.support import (
    append_rows,
    make_archive_tables,
    assert_rows,
    configured,
    make_event,
    get_physical_plan,
    write_tables,
)

UNTRUNCATED_PLAN_CONF = {"spark.sql.maxMetadataStringLength": "10000"}


def test_report_uses_single_scan_with_column_pruning_and_filter_pushdown(
    spark, sample_tables
):
    with configured(spark, UNTRUNCATED_PLAN_CONF):
        daily_df = count_study_events(read_feed(spark, sample_tables), DEFAULT_STUDY)
        report_df = similarity_report(
            slice_means(daily_df, DEFAULT_CALENDAR), DEFAULT_CALENDAR
        )
        report_df.collect()
        plan = get_physical_plan(report_df)

    (scan,) = re.findall("FileScan.*", plan)
    filters, columns = re.search(
        "PushedFilters: (.*), ReadSchema: struct<(.*)>", scan
    ).groups()
    assert len(columns.split(",")) == 4
    for predicate in (
        "In(actor1countrycode",
        "LessThan(segment_ts",
        "LessThan(dateadded",
    ):
        assert predicate in filters
    assert sorted(re.findall(r"Join \[(\w+)", plan)) == ["from_slice", "to_slice"]
    assert "Window" not in plan and "Python" not in plan


def test_partial_count_runs_before_shuffle_and_date_parsing_after(spark, sample_tables):
    plan = get_physical_plan(
        count_study_events(read_feed(spark, sample_tables), DEFAULT_STUDY)
    )
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert "partial_count" in before_shuffle
    assert "RLIKE" in after_shuffle and "RLIKE" not in before_shuffle


def test_feed_partitions_are_pruned_to_calendar_days(spark, tmp_path):
    rows = [make_event("2020-05-30"), make_event("2020-05-31", dateadded="20200530")]
    feed_df = read_feed(spark, write_tables(tmp_path, feed_events=rows))
    repartition_by_day(feed_df).write.partitionBy("file_day").parquet(
        f"{tmp_path}/feed_events.parquet"
    )

    daily_df = count_study_events(read_feed(spark, str(tmp_path)), DEFAULT_STUDY)
    assert re.search(r"PartitionFilters: \[\(*file_day", get_physical_plan(daily_df))
    assert_rows(daily_df, [(date(2020, 5, 30), "USA", 1, 0)])


def test_all_studies_share_one_scan_of_the_feed(spark, sample_tables):
    with configured(spark, UNTRUNCATED_PLAN_CONF):
        plan = get_physical_plan(study_slice_prevalence(spark, sample_tables))
    assert plan.count("feed_events.parquet") == 1


def test_pages_are_parsed_once_and_ranked_without_hash_partitioning(
    spark, sample_tables
):
    plan = get_physical_plan(ranked_sections(spark, sample_tables))
    assert plan.count("MapInArrow") == 1
    assert "hashpartitioning" not in plan and "Window" not in plan


def test_day_store_splits_skewed_writes_and_prunes_partitions_on_read(spark, tmp_path):
    events_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "id AS globaleventid",
        "make_timestamp_ntz(2020, 5, if(id % 3 = 0, 1, 2 + id % 29), 0, 0, 0) AS segment_ts",
    )
    store = DayStore(spark, str(tmp_path))
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k"}):
        store.write(events_df)

    files = store.read(["globaleventid"], [date(2020, 5, 1)]).inputFiles()
    assert len(files) >= 4
    assert all("file_day=2020-05-01" in file for file in files)


@pytest.fixture(scope="module")
def partitioned_feed(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("partitioned")
    feed_df = read_feed(
        spark,
        write_tables(
            folder, feed_events=[make_event("2020-05-30"), make_event("2021-01-01")]
        ),
    )
    repartition_by_day(feed_df).write.partitionBy("file_day").parquet(
        f"{folder}/feed_events.parquet"
    )
    append_rows(
        folder,
        "studies",
        [(1, date(2020, 5, 30), 7, 1, 365, 1, ["036"], ["USA", "NZL"])],
    )
    for table, rows in make_archive_tables(
        {"events_20200530.csv": ["GlobalEventId", "1"]}
    ).items():
        append_rows(folder, table, rows)
    return str(folder)


@pytest.mark.parametrize(
    "job",
    [
        study_slice_prevalence,
        reconcile_archive_with_feed,
        analysis_calendar,
        slice_summary,
        block_anchors,
    ],
)
def test_feed_scan_uses_partition_pruning_and_filter_pushdown(
    spark, partitioned_feed, job
):
    with configured(spark, UNTRUNCATED_PLAN_CONF):
        plan = get_physical_plan(job(spark, partitioned_feed))
    (scan,) = re.findall("FileScan.*feed_events.*", plan)
    partition_filters, pushed_filters = re.search(
        "PartitionFilters: (.*), PushedFilters: (.*)", scan
    ).groups()
    assert (
        "< 2020-05-31" in partition_filters
        and "LessThan(segment_ts,2020-05-31" in pushed_filters
    )
    if job is study_slice_prevalence:
        assert "In(actor1countrycode" in pushed_filters
        assert "GreaterThanOrEqual(dateadded,20200524" in pushed_filters
