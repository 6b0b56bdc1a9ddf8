"""Jobs that accept a small, known approximation error in exchange for bounded memory use."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventshare.operators import sketches
from eventshare.operators.prevalence import in_calendar, select_study_rows
from eventshare.settings import (
    DEFAULT_CALENDAR,
    DEFAULT_STUDY,
    EVERY_COUNTRY,
    MEETING_CODES,
    Calendar,
    Study,
)
from eventshare.sources.results import ResultStore
from eventshare.sources.tables import read_feed


def approx_distinct_articles(
    spark: SparkSession,
    data_dir: str,
    study: Study = EVERY_COUNTRY,
    output: str | None = None,
) -> DataFrame:
    """Estimate the number of distinct articles in each country's slices and blocks.

    Publishes ``article_sketches`` (one per country and day) under ``output`` and estimates from them.
    """
    daily_sketches = sketches.article_sketches(
        select_study_rows(read_feed(spark, data_dir), study)
    )
    stored_sketches = ResultStore(spark, output).publish(
        {"article_sketches": daily_sketches}
    )["article_sketches"]
    return sketches.estimate_distinct_articles(stored_sketches, study.calendar)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delay quantiles of late events in minutes, to help set a day's allowed lateness."""
    return sketches.estimate_delay_quantiles(read_feed(spark, data_dir))


def frequent_meeting_actors(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    codes: Sequence[str] = MEETING_CODES,
    min_share: float = 0.0015,
) -> DataFrame:
    """Find the heavy hitters among the high-cardinality actor names in each block's meetings."""
    meetings = read_feed(spark, data_dir).filter(F.col("eventcode").isin(*codes))
    return sketches.find_frequent_actors(
        in_calendar(meetings, calendar), calendar, min_share
    )


def sampled_prevalence(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Estimate prevalence per country and block from a reproducible sample of the rows."""
    events = select_study_rows(read_feed(spark, data_dir), study)
    return sketches.compute_sampled_prevalence(events, study.calendar, fraction, seed)
