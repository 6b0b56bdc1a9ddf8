"""Structured Streaming jobs.

Each job processes the files that have arrived since its last run against ``store``, at most
``files_per_batch`` per micro-batch, and returns the result. If ``every`` is set to a trigger
interval, such as "15 minutes", the job keeps running.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventshare.functions.dates import DAY_FILE_PREFIX
from eventshare.runtime import new_output_path
from eventshare.settings import (
    ANALYSED_COUNTRIES,
    DEFAULT_LAYOUT,
    DEFAULT_STUDY,
    MEETING_CODES,
    RankingLayout,
    Study,
)
from eventshare.sources.day_files import open_downloads
from eventshare.sources.tables import stream_feed, stream_pages
from eventshare.streaming.day_files import DayFilesStream
from eventshare.streaming.deliveries import DailyStoreStream, DistinctDeliveriesStream
from eventshare.streaming.prevalence import (
    DailyPrevalenceStream,
    SimilarityReportStream,
    SlidingPrevalenceStream,
)
from eventshare.streaming.rankings import LatestRankingsStream
from eventshare.streaming.sessions import MeetingSessionsStream

FILES_PER_BATCH = 1000


def stream_daily_store(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Append incoming segments to daily CSV files exactly once and summarise each stored day."""
    job = DailyStoreStream(spark, store or new_output_path(spark, "stream"))
    stored_df = job.run(stream_feed(spark, data_dir, files_per_batch), every)
    return stored_df.groupBy("file_day").agg(
        F.expr("count(*) AS stored_rows"),
        F.expr("count(DISTINCT globaleventid) AS distinct_events"),
        F.expr("count(DISTINCT segment_ts) AS segments"),
        F.expr("max(segment_ts) AS last_segment_ts"),
    )


def stream_distinct_deliveries(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate rows from redelivered segments while preserving event revisions."""
    job = DistinctDeliveriesStream(spark, store or new_output_path(spark, "stream"))
    return job.run(stream_feed(spark, data_dir, files_per_batch), every).select(
        "globaleventid", "segment_ts", "dateadded", "actor1countrycode", "eventcode"
    )


def stream_day_files(
    spark: SparkSession,
    data_dir: str,
    codes: Sequence[str] = MEETING_CODES,
    countries: Sequence[str] | None = ANALYSED_COUNTRIES,
    downloads: str | None = None,
    prefix: str = DAY_FILE_PREFIX,
    store: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Update daily counts as files arrive in ``downloads`` (by default the extracted archive)."""
    day_files = open_downloads(spark, data_dir, downloads, prefix)
    job = DayFilesStream(
        spark, store or new_output_path(spark, "stream"), day_files, codes, countries
    )
    return job.run(day_files.stream_lines(files_per_batch), every)


def stream_daily_prevalence(
    spark: SparkSession,
    data_dir: str,
    codes: Sequence[str] = MEETING_CODES,
    countries: Sequence[str] | None = None,
    store: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily prevalence per country, updating earlier days with late-arriving rows."""
    job = DailyPrevalenceStream(
        spark, store or new_output_path(spark, "stream"), codes, countries
    )
    return job.run(stream_feed(spark, data_dir, files_per_batch), every).select(
        "event_day", "country", "events", "meetings", "prevalence", "late_events"
    )


def stream_sliding_prevalence(
    spark: SparkSession,
    data_dir: str,
    codes: Sequence[str] = MEETING_CODES,
    countries: Sequence[str] | None = ANALYSED_COUNTRIES,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
    store: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Compute each country's meeting prevalence over sliding windows of delivery time."""
    store_path = store or new_output_path(spark, "stream")
    job = SlidingPrevalenceStream(
        spark, store_path, codes, countries, window_duration, slide_duration
    )
    return job.run(stream_feed(spark, data_dir, files_per_batch), every)


def stream_similarity_report(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    store: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Update the similarity report as events arrive."""
    job = SimilarityReportStream(
        spark, store or new_output_path(spark, "stream"), study
    )
    return job.run(stream_feed(spark, data_dir, files_per_batch), every)


def stream_meeting_sessions(
    spark: SparkSession,
    data_dir: str,
    codes: Sequence[str] = MEETING_CODES,
    gap_hours: int = 24,
    store: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Group each country pair's meeting events into sessions, such as a single summit."""
    job = MeetingSessionsStream(
        spark, store or new_output_path(spark, "stream"), codes, gap_hours
    )
    return job.run(stream_feed(spark, data_dir, files_per_batch), every)


def stream_latest_rankings(
    spark: SparkSession,
    data_dir: str,
    top_n: int = 5,
    layout: RankingLayout = DEFAULT_LAYOUT,
    store: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest top entries per site and section, ignoring failed and stale fetches."""
    job = LatestRankingsStream(
        spark, store or new_output_path(spark, "stream"), top_n, layout
    )
    return job.run(stream_pages(spark, data_dir, files_per_batch), every)
