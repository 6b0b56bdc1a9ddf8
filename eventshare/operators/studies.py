"""Run multiple studies in one pass over the feed, each with its own calendar, codes and countries."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventshare.functions.dates import delivery_day
from eventshare.operators.periods import (
    CALENDAR_COLUMNS,
    assign_slices,
    is_in_calendar,
    filter_by_date_added,
    filter_by_delivery_date,
    distinct_slices,
    expand_blocks,
    expand_slices,
    slice_day_list,
)
from eventshare.operators.prevalence import (
    average_daily_prevalence,
    pool,
    with_event_day,
)
from eventshare.operators.similarity import similarity_report
from eventshare.settings import CALENDAR_SIZES
from eventshare.spans import Span, coalesce_spans

STUDY_KEY = ("study_id", *CALENDAR_COLUMNS)

_DAYS_SPANNED = (
    "(block_count - 1D) * block_every_days + double(slice_days) * slices_per_block"
)
_VALIDATION_RULES = {
    **{
        f"{name} is missing": f"{name} IS NULL"
        for name in ("anchor_day", "codes", "countries")
    },
    **{
        f"{name} must be at least 1": f"coalesce({name}, 0) < 1"
        for name in CALENDAR_SIZES
    },
    # Spark stores dates as 32-bit day offsets, which reach nearly six million years from the epoch.
    "the calendar has dates that Spark cannot represent": (
        f"{_DAYS_SPANNED} + abs(double(unix_date(anchor_day))) >= {2**31}"
    ),
}

# Predicate pushdown is not worthwhile for lists longer than these limits.
_MAX_FILTER_SPANS = 32
_MAX_FILTER_COUNTRIES = 1_000


def _validation_errors() -> Column:
    checks = ", ".join(
        f"if({condition}, '{reason}', NULL)"
        for reason, condition in _VALIDATION_RULES.items()
    )
    return F.expr(f"array_compact(array({checks}))")


def filter_valid_studies(studies: DataFrame) -> DataFrame:
    """Return the studies whose settings pass validation."""
    return studies.filter(F.size(_validation_errors()) == 0)


def invalid_studies(studies: DataFrame) -> DataFrame:
    """Return the ``study_id`` and ``reasons`` of every study that fails validation."""
    return studies.select("study_id", _validation_errors().alias("reasons")).filter(
        "size(reasons) > 0"
    )


def expand_study_calendars(studies: DataFrame) -> DataFrame:
    """Return one row per valid study, block and slice, with the list of days in the slice."""
    return expand_slices(filter_valid_studies(studies)).select(
        "study_id",
        "block_index",
        "slice_index",
        "block_anchor",
        "slice_start",
        slice_day_list().alias("day_list"),
    )


def _collect_study_spans(studies: DataFrame) -> list[Span]:
    """Return a bounded list of date ranges covering all blocks, collecting at most one per month."""
    block_start = "date_sub(block_anchor, slice_days * slices_per_block - 1)"
    first_day, last_day = (
        f"least(greatest({day}, DATE '{date.min}'), DATE '{date.max}')"
        for day in (block_start, "block_anchor")
    )
    by_month = expand_blocks(studies).groupBy(F.expr(f"trunc({first_day}, 'month')"))
    spans = by_month.agg(
        F.expr(f"min({first_day})"), F.expr(f"max({last_day})")
    ).collect()
    return coalesce_spans((span[1:] for span in spans), _MAX_FILTER_SPANS)


def _filter_feed_for_studies(feed: DataFrame, studies: DataFrame) -> DataFrame:
    """Filter the feed to the studies' days and countries, using predicate pushdown where possible."""
    spans = _collect_study_spans(studies)
    events = filter_by_date_added(filter_by_delivery_date(feed, spans), spans)
    events = events.withColumnRenamed("actor1countrycode", "country")
    countries = studies.selectExpr("explode(countries) AS country").dropna().distinct()
    country_codes = [row.country for row in countries.take(_MAX_FILTER_COUNTRIES + 1)]
    if len(country_codes) > _MAX_FILTER_COUNTRIES:
        return events.join(countries, "country", "left_semi")
    return events.filter(F.col("country").isin(country_codes))


def compute_study_slice_means(feed: DataFrame, studies: DataFrame) -> DataFrame:
    """Compute slice means per valid study, keeping its calendar in the ``STUDY_KEY`` columns.

    The feed is pre-aggregated once by every column that a study can filter on, so the join on
    country fans out only the counts to each study rather than the raw events.
    """
    study_countries = filter_valid_studies(studies).selectExpr(
        *STUDY_KEY, "codes", "explode(array_distinct(countries)) AS country"
    )
    event_counts = (
        _filter_feed_for_studies(feed, filter_valid_studies(studies))
        .groupBy(
            "country",
            "eventcode",
            delivery_day().alias("file_day"),
            F.substring("dateadded", 1, 8).alias("day_text"),
        )
        .agg(F.expr("count(*) AS events"))
    )
    study_counts = (
        with_event_day(event_counts, "day_text")
        .join(study_countries, "country")
        .filter(is_in_calendar("file_day") & is_in_calendar("event_day"))
        .withColumn(
            "meetings", F.expr("if(array_contains(codes, eventcode), events, 0)")
        )
    )
    daily_counts = pool(study_counts, *STUDY_KEY, "event_day", "country")
    return average_daily_prevalence(
        assign_slices(daily_counts), *STUDY_KEY, "slice_start", "country"
    )


def build_study_reports(slice_means: DataFrame) -> DataFrame:
    """Build each study's similarity report from the output of :func:`compute_study_slice_means`."""
    return similarity_report(slice_means, by=STUDY_KEY).drop(*CALENDAR_COLUMNS)


def find_study_missing_slices(slice_means: DataFrame, studies: DataFrame) -> DataFrame:
    """Return the slices of each valid study that have no mean."""
    expected_slices = distinct_slices(expand_study_calendars(studies), "study_id")
    return expected_slices.join(slice_means, ["study_id", "slice_start"], "left_anti")
