"""Aggregate events into daily counts, and daily counts into slice and block means.

Only :func:`count_by_day` scans every event. Its partial hash aggregation reduces a skewed day or
country key to one row per task, and all later steps scale with days times groups.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventshare.functions.dates import event_day
from eventshare.functions.evaluation import evaluate_once
from eventshare.functions.numbers import safe_ratio
from eventshare.operators.periods import (
    assign_blocks,
    assign_slices,
    create_calendar_df,
    filter_by_date_added,
    filter_by_delivery_date,
    distinct_slices,
    expand_slices,
)
from eventshare.settings import Calendar, Study


def in_groups(column: str, countries: Sequence[str] | None) -> Column:
    """Return a predicate matching ``countries``, or any non-null group if it is ``None``."""
    return (
        F.col(column).isNotNull()
        if countries is None
        else F.col(column).isin(*countries)
    )


def filter_groups(
    events: DataFrame,
    countries: Sequence[str] | None,
    column: str = "actor1countrycode",
) -> DataFrame:
    """Keep exact matches of ``countries`` (all non-null groups if ``None``) and add ``country``."""
    return events.filter(in_groups(column, countries)).withColumn(
        "country", F.col(column)
    )


def flag_events(
    events: DataFrame, codes: Sequence[str], column: str = "eventcode"
) -> DataFrame:
    """Add ``is_meeting``, true for an exact match in ``codes``. Null codes yield false."""
    return events.withColumn(
        "is_meeting", F.coalesce(F.col(column).isin(*codes), F.lit(False))
    )


def in_calendar(feed: DataFrame, calendar: Calendar) -> DataFrame:
    """Keep the rows that were both delivered and dated within the calendar."""
    return filter_by_date_added(
        filter_by_delivery_date(feed, calendar.spans()), calendar.spans()
    )


def select_study_rows(feed: DataFrame, study: Study) -> DataFrame:
    """Filter the feed to the study's calendar and groups, adding ``country`` and ``is_meeting``."""
    events = filter_groups(in_calendar(feed, study.calendar), study.countries)
    return flag_events(events, study.codes)


def with_event_day(df: DataFrame, column: str = "dateadded") -> DataFrame:
    """Add ``event_day`` and drop the rows where it is null."""
    return df.withColumn("event_day", evaluate_once(event_day(column))).filter(
        "event_day IS NOT NULL"
    )


def count_events(events: DataFrame, *keys: Column | str) -> DataFrame:
    """Count ``events`` and ``meetings`` per key, including duplicate rows."""
    return events.groupBy(*keys).agg(
        F.expr("count(*) AS events"), F.expr("count_if(is_meeting) AS meetings")
    )


def count_by_day(
    events: DataFrame, *keys: Column | str, day: str = "dateadded"
) -> DataFrame:
    """Count ``events`` and ``meetings`` per ``event_day`` and key, dropping rows without a day.

    ``day`` names a column of dates, timestamps, or strings starting with ``yyyyMMdd``. Strings are
    grouped first and parsed once per group, which is several times faster than parsing per event.
    """
    if events.select(day).dtypes[0][1].startswith(("date", "timestamp")):
        dated_events = events.filter(F.col(day).isNotNull())
        return count_events(dated_events, F.to_date(day).alias("event_day"), *keys)
    counts = count_events(events, F.substring(day, 1, 8).alias("day_text"), *keys)
    return with_event_day(counts, "day_text").select("event_day", *counts.columns[1:])


def daily_counts(
    events: DataFrame,
    codes: Sequence[str],
    countries: Sequence[str] | None,
    day_column: str = "dateadded",
    group_column: str = "actor1countrycode",
    code_column: str = "eventcode",
) -> DataFrame:
    """Return (event_day, country, events, meetings) for ``events``, regardless of delivery date."""
    flagged = flag_events(
        filter_groups(events, countries, group_column), codes, code_column
    )
    return count_by_day(flagged, "country", day=day_column)


def count_study_events(feed: DataFrame, study: Study) -> DataFrame:
    """Return (event_day, country, events, meetings) for the rows in the study's scope."""
    return count_by_day(select_study_rows(feed, study), "country")


def pool(counts: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum ``events`` and ``meetings`` per key."""
    return counts.groupBy(*keys).agg(
        F.expr("sum(events) AS events"), F.expr("sum(meetings) AS meetings")
    )


def with_prevalence(counts: DataFrame) -> DataFrame:
    """Add ``prevalence``, the share of ``events`` that are ``meetings``."""
    return counts.withColumn(
        "prevalence", safe_ratio(F.col("meetings"), F.col("events"))
    )


def average_daily_prevalence(daily_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute totals and ``mean_prevalence``, the unweighted mean of daily prevalence, per key.

    Days with rows are weighted equally. Days without rows are excluded rather than treated as 0.
    """
    return daily_df.groupBy(*keys).agg(
        F.expr("count(*) AS observed_days"),
        F.expr("sum(events) AS events"),
        F.expr("sum(meetings) AS meetings"),
        F.expr("avg(meetings / events) AS mean_prevalence"),
    )


def slice_means(daily_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Apply :func:`average_daily_prevalence` per ``slice_start`` and ``country``."""
    return average_daily_prevalence(
        assign_slices(daily_df, calendar), "slice_start", "country"
    )


def compute_block_means(
    daily_df: DataFrame, calendar: Calendar, group: str = "country"
) -> DataFrame:
    """Apply :func:`average_daily_prevalence` per group and ``block_index``."""
    return average_daily_prevalence(
        assign_blocks(daily_df, calendar), group, "block_index"
    )


def build_daily_vectors(daily_df: DataFrame) -> DataFrame:
    """Collect each day's observed ``countries``, sorted ascending, and their ``prevalences``."""
    return (
        with_prevalence(daily_df)
        .groupBy("event_day")
        .agg(F.expr("sort_array(collect_list(struct(country, prevalence))) AS cells"))
        .selectExpr(
            "event_day", "cells.country AS countries", "cells.prevalence AS prevalences"
        )
    )


def collect_slice_values(daily_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Collect observed ``event_days`` and ``prevalences`` per slice and country, oldest first."""
    return (
        assign_slices(with_prevalence(daily_df), calendar)
        .groupBy("slice_start", "country")
        .agg(F.expr("sort_array(collect_list(struct(event_day, prevalence))) AS cells"))
        .selectExpr(
            "slice_start",
            "country",
            "cells.event_day AS event_days",
            "cells.prevalence AS prevalences",
        )
    )


def _matrix_columns(countries: Sequence[str]) -> dict[str, str]:
    """Map unique lower-case column names to countries.

    Spark column names are case-insensitive, so collisions such as ``USA`` and ``usa`` need a suffix.
    """
    columns: dict[str, str] = {}
    for country in sorted(set(countries)):
        name = country.lower()
        while name in columns or name in ("", "slice_start"):
            name += "_"
        columns[name] = country
    return columns


def prevalence_matrix(means: DataFrame, countries: Sequence[str]) -> DataFrame:
    """Pivot slice means to a row per slice and a lower-case column per country, null if missing."""
    prevalence_map = F.expr(
        "map_from_entries(collect_list(struct(country, mean_prevalence))) AS cells"
    )
    columns = [
        F.try_element_at("cells", F.lit(country)).alias(name)
        for name, country in _matrix_columns(countries).items()
    ]
    return (
        means.groupBy("slice_start").agg(prevalence_map).select("slice_start", *columns)
    )


def observed_slices(daily_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the ``slice_start`` of every non-empty slice."""
    return assign_slices(daily_df, calendar).select("slice_start").distinct()


def missing_slices(observed: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the distinct calendar slices whose ``slice_start`` is not in ``observed``."""
    expected = distinct_slices(
        expand_slices(create_calendar_df(observed.sparkSession, calendar))
    )
    return expected.join(observed, "slice_start", "left_anti")
