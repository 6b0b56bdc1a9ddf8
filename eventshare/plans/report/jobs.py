"""Jobs for the core analysis.

A row's event date is derived from ``dateadded``. Jobs that take a ``study`` include a row only if
both its event date and its delivery date fall within the study calendar.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventshare.functions.dates import DAY_FILE_PREFIX, parse_day
from eventshare.functions.evaluation import evaluate_once
from eventshare.operators import ingest, prevalence, similarity
from eventshare.operators.analysis import (
    ANALYSIS_COLUMNS,
    Analysis,
    analyse,
    delivered_days,
)
from eventshare.operators.periods import assign_blocks
from eventshare.runtime import create_local_dataframe, new_output_path
from eventshare.settings import (
    ANALYSED_COUNTRIES,
    DEFAULT_STUDY,
    EVERY_COUNTRY,
    MEETING_CODES,
    Study,
)
from eventshare.sources.day_files import open_downloads
from eventshare.sources.day_store import DayStore
from eventshare.sources.results import ResultStore
from eventshare.sources.tables import read_feed
from eventshare.spans import format_day_ranges

logger = logging.getLogger(__name__)


def _publish(
    analysis: Analysis,
    unavailable_days: Sequence[date],
    output: str | None,
    **extra_tables: DataFrame,
) -> DataFrame:
    spark = analysis.means.sparkSession
    unavailable_df = create_local_dataframe(
        spark, [(day,) for day in unavailable_days], "file_day date"
    ).coalesce(1)
    tables = {**analysis.tables(), "unavailable_days": unavailable_df, **extra_tables}
    return ResultStore(spark, output).publish(tables)["report"].orderBy("pair_index")


def ingest_and_report(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    store: str | None = None,
    output: str | None = None,
    skip_unavailable: bool = False,
    days_per_write: int = ingest.DAYS_PER_WRITE,
    prefix: str = DAY_FILE_PREFIX,
    archive: str | None = None,
    *,
    on_progress: ingest.ProgressCallback | None = None,
) -> DataFrame:
    """Run the full pipeline: restore the archive, backfill missing days and build the report.

    The ``archive`` (by default the one in ``data_dir``) is restored only if ``store`` does not
    exist yet, and is skipped if missing or unreadable. The store may contain both streamed days
    and downloaded files named with ``prefix``. Days are loaded newest first and never reloaded, so
    an interrupted run can be resumed. ``on_progress`` is called after each completed step.

    Publishes ``day_status`` and the same tables as :func:`similarity_report`. Raises
    ``MissingDaysError`` if a calendar day is missing from every source, unless
    ``skip_unavailable`` is set.
    """
    feed = read_feed(spark, data_dir)
    days = study.calendar.days()
    day_store = DayStore(spark, store or new_output_path(spark, "store"), prefix)
    status_by_day = ingest.restore_and_backfill(
        day_store, archive or data_dir, feed, days, days_per_write, on_progress
    )
    events = day_store.read(ANALYSIS_COLUMNS, days, skip_missing=skip_unavailable)
    analysis = analyse(
        prevalence.daily_counts(events, study.codes, study.countries), study
    )
    unavailable_days = [day for day in days if status_by_day[day] == "unavailable"]
    status_df = ingest.build_day_status_table(spark, status_by_day).coalesce(1)
    return _publish(analysis, unavailable_days, output, day_status=status_df)


def ingest_and_report_available_days(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run :func:`ingest_and_report` unattended, reporting unavailable days instead of failing."""
    return ingest_and_report(
        spark, data_dir, study, store, output, skip_unavailable=True
    )


def similarity_report(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    output: str | None = None,
) -> DataFrame:
    """Compute slice-to-slice and year-on-year similarity of the country prevalence vectors.

    ``consecutive`` pairs compare each observed slice with the next. ``block`` pairs compare the
    slice nearest the calendar anchor with the slice nearest each block anchor; the last block pair
    is the headline metric.
    Publishes ``report``, ``matrix``, ``missing_slices`` and ``unavailable_days`` under ``output``.
    """
    feed = read_feed(spark, data_dir)
    days = study.calendar.days()
    unavailable_days = sorted(set(days) - set(delivered_days(feed, days)))
    if unavailable_days:
        logger.warning(
            "Nothing was delivered on %s", format_day_ranges(unavailable_days)
        )
    return _publish(
        analyse(prevalence.count_study_events(feed, study), study),
        unavailable_days,
        output,
    )


def report_from_day_files(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    downloads: str | None = None,
    prefix: str = DAY_FILE_PREFIX,
    skip_missing: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Run the analysis directly on a directory of daily CSV files, without reading the feed.

    Reads ``downloads`` if given, otherwise the extracted archive. Publishes the same tables as
    :func:`similarity_report`.
    """
    day_store = DayStore(
        spark, open_downloads(spark, data_dir, downloads, prefix).folder, prefix
    )
    days = study.calendar.days()
    events = day_store.read(ANALYSIS_COLUMNS, days, skip_missing)
    analysis = analyse(
        prevalence.daily_counts(events, study.codes, study.countries), study
    )
    return _publish(analysis, sorted(set(days) - day_store.days()), output)


def prevalence_matrix(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Pivot mean prevalence to one row per observed slice and one column per country."""
    daily_df = prevalence.count_study_events(read_feed(spark, data_dir), study)
    return Analysis(study, prevalence.slice_means(daily_df, study.calendar)).matrix()


def missing_slices(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """List the requested slices in which no analysed country has an event."""
    daily_df = prevalence.count_study_events(read_feed(spark, data_dir), study)
    observed_slices = prevalence.observed_slices(daily_df, study.calendar)
    return prevalence.missing_slices(observed_slices, study.calendar)


def label_events(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the study's rows, labelled with event date, slice, block and meeting flag."""
    events = prevalence.with_event_day(
        prevalence.select_study_rows(read_feed(spark, data_dir), study)
    )
    return assign_blocks(events, study.calendar).select(
        "globaleventid",
        "segment_ts",
        "event_day",
        "country",
        "is_meeting",
        "block_index",
        "slice_index",
        "slice_start",
    )


def daily_prevalence(
    spark: SparkSession,
    data_dir: str,
    codes: Sequence[str] = MEETING_CODES,
    countries: Sequence[str] | None = ANALYSED_COUNTRIES,
    day_column: str = "dateadded",
    group_column: str = "actor1countrycode",
    code_column: str = "eventcode",
) -> DataFrame:
    """Compute the meeting count, event count and meeting prevalence per day and country."""
    daily_df = prevalence.daily_counts(
        read_feed(spark, data_dir),
        codes,
        countries,
        day_column,
        group_column,
        code_column,
    )
    return prevalence.with_prevalence(
        daily_df.select("event_day", "country", "meetings", "events")
    )


def daily_vectors(
    spark: SparkSession,
    data_dir: str,
    codes: Sequence[str] = MEETING_CODES,
    countries: Sequence[str] | None = ANALYSED_COUNTRIES,
) -> DataFrame:
    """Build a sparse vector of prevalence by country for each day.

    Countries with no rows are omitted rather than zero-filled.
    """
    daily_df = prevalence.daily_counts(read_feed(spark, data_dir), codes, countries)
    return prevalence.build_daily_vectors(daily_df)


def slice_value_lists(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Collect the daily prevalence values that are averaged for each slice and country."""
    daily_df = prevalence.count_study_events(read_feed(spark, data_dir), study)
    return prevalence.collect_slice_values(daily_df, study.calendar)


def slice_prevalence(
    spark: SparkSession, data_dir: str, study: Study = EVERY_COUNTRY
) -> DataFrame:
    """Compute mean daily prevalence, pooled prevalence and counts per slice and country."""
    daily_df = prevalence.count_study_events(read_feed(spark, data_dir), study)
    means = prevalence.slice_means(daily_df, study.calendar)
    return prevalence.with_prevalence(means).withColumnRenamed(
        "prevalence", "pooled_prevalence"
    )


def nearest_slice(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Map each reported event date to the observed slice with the nearest ``slice_start``."""
    feed = read_feed(spark, data_dir)
    target_days = (
        feed.groupBy("sqldate")
        .count()
        .withColumn("target_day", evaluate_once(parse_day("sqldate")))
        .filter("target_day IS NOT NULL")
        .groupBy("target_day")
        .agg(F.sum("count").alias("events"))
    )
    observed_slices = prevalence.observed_slices(
        prevalence.count_study_events(feed, study), study.calendar
    )
    return similarity.with_nearest_slice(target_days, observed_slices).withColumn(
        "offset_days", F.expr("bigint(datediff(slice_start, target_day))")
    )
