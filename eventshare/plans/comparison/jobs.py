"""Jobs that compare the latest block (``recent``) with the previous block (``prior``)."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventshare.operators import year_on_year
from eventshare.operators.prevalence import (
    flag_events,
    in_calendar,
    count_study_events,
    select_study_rows,
)
from eventshare.settings import (
    DEFAULT_CALENDAR,
    DEFAULT_STUDY,
    EVERY_COUNTRY,
    MEETING_CODES,
    Calendar,
    Study,
)
from eventshare.sources.tables import read_feed


def year_on_year_slices(
    spark: SparkSession, data_dir: str, study: Study = EVERY_COUNTRY
) -> DataFrame:
    """Compare each slice mean with the prior year's to show changes that cosine similarity hides."""
    daily_counts = count_study_events(read_feed(spark, data_dir), study)
    paired_means = year_on_year.compare_slice_means(daily_counts, study.calendar)
    return paired_means.withColumn("ratio", F.try_divide("recent_mean", "prior_mean"))


def year_on_year_test(
    spark: SparkSession, data_dir: str, study: Study = EVERY_COUNTRY
) -> DataFrame:
    """Test whether each country's meeting prevalence differs between the two blocks."""
    daily_counts = count_study_events(read_feed(spark, data_dir), study)
    return year_on_year.run_proportion_test(daily_counts, study.calendar)


def disruption_effect(
    spark: SparkSession,
    data_dir: str,
    study: Study = EVERY_COUNTRY,
    disruption_day: date = date(2020, 3, 12),
) -> DataFrame:
    """Estimate the change in prevalence after a disruption, net of the usual seasonal change."""
    daily_counts = count_study_events(read_feed(spark, data_dir), study)
    return year_on_year.estimate_disruption_effect(
        daily_counts, study.calendar, disruption_day
    )


def code_share_movers(
    spark: SparkSession, data_dir: str, study: Study = EVERY_COUNTRY, top: int = 10
) -> DataFrame:
    """Find the event codes with the largest change in share for each country."""
    events = select_study_rows(read_feed(spark, data_dir), study)
    return year_on_year.rank_code_share_changes(events, study.calendar, top)


def code_family_similarity(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute year-on-year similarity for every code family, as a baseline for meetings."""
    events = select_study_rows(read_feed(spark, data_dir), study)
    return year_on_year.compute_code_family_similarity(events, study.calendar)


def country_pair_prevalence(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    codes: Sequence[str] = MEETING_CODES,
) -> DataFrame:
    """Compare event counts and meeting prevalence between the two blocks for each country pair."""
    flagged_events = flag_events(
        in_calendar(read_feed(spark, data_dir), calendar), codes
    )
    return year_on_year.compute_country_pair_prevalence(flagged_events, calendar)
