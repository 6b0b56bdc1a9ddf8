"""Jobs that analyse each country's daily prevalence time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from eventshare.operators import series
from eventshare.operators.prevalence import daily_counts, count_study_events
from eventshare.settings import EVERY_COUNTRY, MEETING_CODES, Study
from eventshare.sources.tables import read_feed


def rolling_prevalence(
    spark: SparkSession,
    data_dir: str,
    codes: Sequence[str] = MEETING_CODES,
    countries: Sequence[str] | None = None,
    short_window_days: int = 5,
    long_window_days: int = 30,
) -> DataFrame:
    """Compute short and long trailing moving averages of each country's daily prevalence."""
    daily_df = daily_counts(read_feed(spark, data_dir), codes, countries)
    return series.compute_rolling_means(daily_df, short_window_days, long_window_days)


def prevalence_spikes(
    spark: SparkSession,
    data_dir: str,
    codes: Sequence[str] = MEETING_CODES,
    countries: Sequence[str] | None = None,
    baseline_days: int = 28,
    min_z_score: float = 3.0,
) -> DataFrame:
    """Detect daily spikes and dips in meetings by z-score against a country's trailing baseline."""
    daily_df = daily_counts(read_feed(spark, data_dir), codes, countries)
    return series.detect_spikes(daily_df, baseline_days, min_z_score)


def prevalence_change_points(
    spark: SparkSession, data_dir: str, study: Study = EVERY_COUNTRY
) -> DataFrame:
    """Find the date of the largest level shift in prevalence for each country and block."""
    return series.detect_change_points(
        count_study_events(read_feed(spark, data_dir), study), study.calendar
    )


def prevalence_trend(
    spark: SparkSession, data_dir: str, study: Study = EVERY_COUNTRY, min_days: int = 10
) -> DataFrame:
    """Fit a linear trend to daily prevalence for each country and block."""
    return series.fit_linear_trends(
        count_study_events(read_feed(spark, data_dir), study), study.calendar, min_days
    )
