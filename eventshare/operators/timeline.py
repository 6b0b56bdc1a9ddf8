"""Time-ordered operations, partitioned by time bucket so that no task holds an entire timeline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _epoch_hour(time_col: str) -> Column:
    return F.expr(f"unix_date(date({time_col})) * 24L + hour({time_col})")


def with_next_time(
    df: DataFrame, group_cols: Sequence[str], time_col: str, output_col: str
) -> DataFrame:
    """Add the group's next timestamp as ``output_col``. Timestamps must be unique within a group.

    ``lead`` is first computed within hourly partitions. Only the first and last row of each hour
    then enter the group-wide window partition that spans all hours.
    """
    hour = _epoch_hour(time_col)
    hour_window = Window.partitionBy(*group_cols, hour).orderBy(time_col)
    next_in_hour = F.lead(time_col).over(hour_window)
    is_interior = (
        F.lag(time_col).over(hour_window).isNotNull() & next_in_hour.isNotNull()
    )
    boundary_window = Window.partitionBy(*group_cols, "inner_hour").orderBy(time_col)
    return (
        df.withColumns(
            {output_col: next_in_hour, "inner_hour": F.when(is_interior, hour)}
        )
        .withColumn(
            output_col, F.coalesce(output_col, F.lead(time_col).over(boundary_window))
        )
        .drop("inner_hour")
    )


def with_version_as_of(df: DataFrame, time_col: str, versions: DataFrame) -> DataFrame:
    """As-of join ``versions``, adding the latest ``valid_from`` at or before ``time_col``, or null.

    Rows and versions are unioned, and the version is forward-filled within monthly partitions.
    Rows before their month's first version fall back to a lookup of each month's last version. The
    lookup only covers months that have a version, so gaps between versions add no cost.
    """
    version_starts = versions.selectExpr(
        f"valid_from AS {time_col}", "valid_from"
    ).dropna()
    month = F.trunc(F.to_date(time_col), "month")
    latest_per_month = (
        version_starts.groupBy(month)
        .agg(F.max(time_col).alias("last"))
        .agg(F.collect_list("last"))
    )
    forward_filled = F.max("valid_from").over(
        Window.partitionBy(month).orderBy(time_col)
    )
    fallback_version = F.array_max(
        F.filter("closing", lambda ts: ts <= F.col(time_col))
    )
    return (
        df.unionByName(version_starts, allowMissingColumns=True)
        .withColumn("carried", forward_filled)
        .filter("valid_from IS NULL")
        .withColumn("closing", latest_per_month.scalar())
        .select(
            *df.columns, F.coalesce("carried", fallback_version).alias("valid_from")
        )
    )


def merge_adjacent_periods(
    periods: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Merge adjacent periods within a group that have equal ``value_cols``.

    A period runs from ``valid_from`` to ``valid_to`` (null if open-ended), and periods within a
    group must not overlap. Matching end and start boundaries cancel out in an aggregation, so only
    actual state changes need to be sorted.
    """
    boundaries = "stack(2, valid_from, 1, valid_to, -1) AS (time, step)"
    changes = (
        periods.selectExpr(
            *group_cols, f"struct({', '.join(value_cols)}) AS state", boundaries
        )
        .filter("time IS NOT NULL")
        .groupBy(*group_cols, "time", "state")
        .agg(F.expr("sum(step) AS step"))
        .filter("step != 0")
        .groupBy(*group_cols, F.col("time").alias("valid_from"))
        .agg(F.expr("max(if(step > 0, state, NULL)) AS state"))
    )
    return (
        with_next_time(changes, group_cols, "valid_from", "valid_to")
        .filter("state IS NOT NULL")
        .select(*group_cols, "valid_from", "valid_to", "state.*")
    )
