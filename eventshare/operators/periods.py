"""Expand calendars into blocks, slices and days, and assign dates to blocks and slices.

Assignments are computed arithmetically, so no calendar is joined, shuffled or broadcast. When a
function's ``calendar`` is omitted, the settings are read from each row's ``CALENDAR_COLUMNS``,
which lets multiple studies share one query plan.
"""

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventshare.functions.dates import subtract_days
from eventshare.settings import CALENDAR_SIZES, Calendar
from eventshare.spans import Span

CALENDAR_COLUMNS = ("anchor_day", *CALENDAR_SIZES)

# The blocks containing a day form a range of indices, which is empty outside the calendar.
_AGE_SQL = "bigint(datediff(anchor_day, {day}))"
_NEWEST_BLOCK_SQL = f"greatest(0, ceil(({_AGE_SQL} + 1 - bigint(slice_days) * slices_per_block) / block_every_days))"
_OLDEST_BLOCK_SQL = f"least(block_count - 1, floor({_AGE_SQL} / block_every_days))"
_IN_CALENDAR_SQL = f"{{day}} IS NOT NULL AND {_NEWEST_BLOCK_SQL} <= {_OLDEST_BLOCK_SQL}"
_BLOCK_INDICES_SQL = (
    f"if({_IN_CALENDAR_SQL}, sequence({_NEWEST_BLOCK_SQL}, {_OLDEST_BLOCK_SQL}), NULL)"
)
_AGE_IN_BLOCK_SQL = f"({_AGE_SQL} - block_index * block_every_days)"
_SLICE_START_SQL = (
    f"date_sub({{day}}, int(slice_days - 1 - {_AGE_IN_BLOCK_SQL} % slice_days))"
)
_BLOCK_START_SQL = "date_sub(anchor_day, int(block_index * block_every_days + slice_days * slices_per_block - 1))"


def with_calendar(df: DataFrame, calendar: Calendar | None) -> DataFrame:
    """Add the calendar's settings as literal columns, if a calendar is given."""
    if calendar is None:
        return df
    return df.withColumns(
        {name: F.lit(getattr(calendar, name)) for name in CALENDAR_COLUMNS}
    )


def create_calendar_df(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Create a single-row DataFrame of the calendar's settings."""
    return with_calendar(spark.range(1, numPartitions=1), calendar).drop("id")


def expand_blocks(df: DataFrame, calendar: Calendar | None = None) -> DataFrame:
    """Explode to one row per block, adding ``block_index`` and ``block_anchor``."""
    return (
        with_calendar(df, calendar)
        .withColumn("block_index", F.expr("explode(sequence(0L, block_count - 1))"))
        .withColumn(
            "block_anchor",
            subtract_days("anchor_day", F.expr("block_index * block_every_days")),
        )
    )


def expand_slices(df: DataFrame, calendar: Calendar | None = None) -> DataFrame:
    """Explode to one row per block and slice, adding ``slice_index`` and ``slice_start``."""
    offset_days = F.expr("(slice_index + 1) * slice_days - 1")
    return (
        expand_blocks(df, calendar)
        .withColumn(
            "slice_index", F.expr("explode(sequence(0L, slices_per_block - 1))")
        )
        .withColumn("slice_start", subtract_days("block_anchor", offset_days))
    )


def distinct_slices(slices: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate :func:`expand_slices` output, keeping each slice's indices in its newest block."""
    newest_position = F.expr("min(struct(block_index, slice_index)) AS place")
    return (
        slices.groupBy(*keys, "slice_start")
        .agg(newest_position)
        .select(*keys, "slice_start", "place.*")
    )


def expand_date_range(df: DataFrame, output_column: str) -> DataFrame:
    """Return one row per date from ``first_day`` through ``last_day``, in ``output_column``."""
    return (
        df.filter("first_day <= last_day")
        .selectExpr(
            "explode(sequence(unix_date(first_day), unix_date(last_day))) AS day_number"
        )
        .select(F.date_from_unix_date("day_number").alias(output_column))
    )


def slice_day_list() -> Column:
    """Return an array of the slice's dates, newest first, for a row of :func:`expand_slices`."""
    return F.expr(
        "transform(sequence(slice_days - 1, 0), days -> date_add(slice_start, days))"
    )


def is_in_calendar(day: str) -> Column:
    """Return a predicate for whether the date column ``day`` falls within the row's calendar."""
    return F.expr(_IN_CALENDAR_SQL.format(day=day))


def assign_blocks(
    df: DataFrame, calendar: Calendar | None = None, day: str = "event_day"
) -> DataFrame:
    """Emit each row once per block containing its day, dropping rows outside the calendar.

    Adds ``block_index``, ``block_start``, and the ``slice_index`` and ``slice_start`` in that block.
    """
    period_exprs = {
        "block_start": _BLOCK_START_SQL,
        "slice_index": f"{_AGE_IN_BLOCK_SQL} DIV slice_days",
        "slice_start": _SLICE_START_SQL,
    }
    return (
        with_calendar(df, calendar)
        .withColumn(
            "block_index", F.expr(f"explode({_BLOCK_INDICES_SQL})".format(day=day))
        )
        .withColumns(
            {name: F.expr(sql.format(day=day)) for name, sql in period_exprs.items()}
        )
    )


def assign_slices(
    df: DataFrame, calendar: Calendar | None = None, day: str = "event_day"
) -> DataFrame:
    """Emit each row once per distinct slice containing its day, adding ``slice_start``.

    Slices shared by overlapping blocks are deduplicated.
    """
    starts_sql = f"explode(array_distinct(transform({_BLOCK_INDICES_SQL}, block_index -> {_SLICE_START_SQL})))"
    return with_calendar(df, calendar).withColumn(
        "slice_start", F.expr(starts_sql.format(day=day))
    )


def _date_range_predicate(
    column: str, spans: Sequence[Span], to_literal: Callable[[date], str]
) -> str:
    """Build a SQL predicate matching any span. ``date.min`` and ``date.max`` mean unbounded."""
    predicates = []
    for start, end in spans:
        lower_bound = (
            "true" if start == date.min else f"{column} >= {to_literal(start)}"
        )
        upper_bound = (
            "true"
            if end == date.max
            else f"{column} < {to_literal(end + timedelta(1))}"
        )
        predicates.append(f"{lower_bound} AND {upper_bound}")
    return " OR ".join(predicates) or "false"


def filter_by_delivery_date(feed: DataFrame, spans: Sequence[Span]) -> DataFrame:
    """Keep the feed rows whose file day falls within any of ``spans``.

    Uses partition pruning if the feed is partitioned by ``file_day``.
    """
    if "file_day" in feed.columns:
        feed = feed.filter(
            _date_range_predicate("file_day", spans, lambda day: f"DATE '{day}'")
        )
    return feed.filter(
        _date_range_predicate("segment_ts", spans, lambda day: f"TIMESTAMP_NTZ '{day}'")
    )


def filter_by_date_added(feed: DataFrame, spans: Sequence[Span]) -> DataFrame:
    """Keep the feed rows whose ``dateadded`` may fall within any of ``spans``.

    ``yyyyMMdd`` strings sort chronologically, so no parsing is needed and predicate pushdown can
    skip Parquet row groups. Malformed values may pass this filter and are dropped during parsing.
    """
    return feed.filter(
        _date_range_predicate(
            "dateadded", spans, lambda day: f"'{day}'".replace("-", "")
        )
    )
