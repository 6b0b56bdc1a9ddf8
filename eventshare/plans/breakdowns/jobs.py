"""Jobs that aggregate events by dimensions other than country and slice."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from eventshare.operators import breakdowns
from eventshare.operators.prevalence import (
    compute_block_means,
    filter_groups,
    flag_events,
)
from eventshare.settings import (
    ANALYSED_COUNTRIES,
    DEFAULT_CALENDAR,
    MEETING_CODES,
    Calendar,
)
from eventshare.sources.tables import read_feed, read_table


def prevalence_cube(
    spark: SparkSession, data_dir: str, codes: Sequence[str] = MEETING_CODES
) -> DataFrame:
    """Compute prevalence by month, country and actor type with all subtotals, for dashboards.

    ``rollup_mask`` is a bitmask of rolled-up dimensions: 4 for month, 2 for country, 1 for actor type.
    """
    return breakdowns.prevalence_cube(flag_events(read_feed(spark, data_dir), codes))


def source_prevalence(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    codes: Sequence[str] = MEETING_CODES,
) -> DataFrame:
    """Compute counts and mean daily prevalence per news outlet and block."""
    daily_counts = breakdowns.count_by_host_and_day(
        read_feed(spark, data_dir), calendar, codes
    )
    return compute_block_means(daily_counts, calendar, group="host").select(
        "host", "block_index", "events", "meetings", "observed_days", "mean_prevalence"
    )


def intraday_prevalence(
    spark: SparkSession,
    data_dir: str,
    codes: Sequence[str] = MEETING_CODES,
    countries: Sequence[str] | None = ANALYSED_COUNTRIES,
) -> DataFrame:
    """Profile prevalence by weekday and quarter hour to show seasonality that biases short slices."""
    flagged_events = flag_events(
        filter_groups(read_feed(spark, data_dir), countries), codes
    )
    return breakdowns.intraday_prevalence(flagged_events)


def meeting_code_affinity(
    spark: SparkSession, data_dir: str, codes: Sequence[str] = MEETING_CODES
) -> DataFrame:
    """Find codes that often co-occur with meetings in articles, to help revise the meeting codes."""
    return breakdowns.code_affinity(flag_events(read_feed(spark, data_dir), codes))


def code_tree_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up event counts through the code hierarchy, so each code includes its descendants."""
    code_book = read_table(spark, data_dir, "event_codes")
    return breakdowns.code_tree_prevalence(read_feed(spark, data_dir), code_book)
