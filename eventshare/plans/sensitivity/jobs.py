"""Jobs that rerun the analysis under alternative assumptions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from eventshare.operators import sensitivity
from eventshare.operators.analysis import analyse
from eventshare.operators.prevalence import count_study_events
from eventshare.settings import (
    ANALYSED_COUNTRIES,
    DEFAULT_CALENDAR,
    DEFAULT_STUDY,
    EVERY_COUNTRY,
    MEETING_CODES,
    Study,
)
from eventshare.sources.tables import read_feed


def headline_in_context(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Rank the year-on-year similarity against the similarities of consecutive slices.

    Cosine similarities of positive prevalence vectors cluster near 1, so the score needs a
    baseline to be meaningful.
    """
    analysis = analyse(count_study_events(read_feed(spark, data_dir), study), study)
    return sensitivity.rank_block_similarity(analysis.report())


def rolling_anchor_similarity(
    spark: SparkSession,
    data_dir: str,
    codes: Sequence[str] = MEETING_CODES,
    countries: Sequence[str] = ANALYSED_COUNTRIES,
    window_days: int = DEFAULT_CALENDAR.slice_days,
    lag_days: int = DEFAULT_CALENDAR.block_every_days,
) -> DataFrame:
    """Backfill the headline similarity for every possible run date to show its variability."""
    feed = read_feed(spark, data_dir)
    return sensitivity.compute_rolling_anchor_similarity(
        feed, codes, countries, window_days, lag_days
    )


def leave_one_out_similarity(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Measure each country's influence on year-on-year similarity by excluding it in turn."""
    daily_df = count_study_events(read_feed(spark, data_dir), study)
    return sensitivity.leave_one_out_similarity(daily_df, study.calendar)


def late_row_effect(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare slice means across same-day, in-calendar and all deliveries."""
    return sensitivity.late_row_effect(read_feed(spark, data_dir), study)


def reported_date_effect(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare slice means computed by date added and by reported event date."""
    return sensitivity.reported_date_effect(read_feed(spark, data_dir), study)


def revision_effect(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare slice means computed from all deliveries and from each event's latest version."""
    return sensitivity.revision_effect(read_feed(spark, data_dir), study)


def weighted_prevalence(
    spark: SparkSession, data_dir: str, study: Study = EVERY_COUNTRY
) -> DataFrame:
    """Compute prevalence weighted by rows, distinct events, articles and mentions."""
    return sensitivity.weighted_prevalence(read_feed(spark, data_dir), study)
