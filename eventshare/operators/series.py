"""Time series analysis of each country's daily counts.

Window functions run over one row per country and day, so large countries do not cause skew.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from eventshare.operators.periods import assign_blocks, expand_blocks
from eventshare.operators.prevalence import with_prevalence
from eventshare.settings import Calendar


def _date_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-country window bounded by calendar-day offsets from the current row's date."""
    return (
        Window.partitionBy("country")
        .orderBy(F.unix_date("event_day"))
        .rangeBetween(start, end)
    )


def compute_rolling_means(
    daily: DataFrame, short_days: int, long_days: int
) -> DataFrame:
    """Compute short and long trailing means of the daily share, skipping dates without rows."""
    if not 1 <= short_days < long_days:
        raise ValueError("The windows must satisfy 1 <= short_days < long_days")
    short = _date_range_window(1 - short_days, 0)
    long = _date_range_window(1 - long_days, 0)
    return with_prevalence(daily).select(
        "country",
        "event_day",
        "prevalence",
        F.avg("prevalence").over(short).alias(f"mean_{short_days}d"),
        F.avg("prevalence").over(long).alias(f"mean_{long_days}d"),
        F.count("*").over(long).alias(f"days_{long_days}d"),
    )


def detect_spikes(
    daily: DataFrame,
    baseline_days: int,
    min_z_score: float,
    min_events: int = 3,
    min_baseline_events: int = 20,
) -> DataFrame:
    """Find days whose meeting count is a z-score outlier against the trailing pooled share."""
    baseline_window = _date_range_window(-baseline_days, -1)
    z_score = "try_divide(meetings - events * baseline, sqrt(events * baseline * (1 - baseline)))"
    return (
        daily.withColumns(
            {
                "baseline_events": F.sum("events").over(baseline_window),
                "baseline_meetings": F.sum("meetings").over(baseline_window),
            }
        )
        .filter(F.col("events") >= min_events)
        .filter(F.col("baseline_events") >= min_baseline_events)
        .withColumn("baseline", F.expr("baseline_meetings / baseline_events"))
        .withColumn("z_score", F.expr(z_score))
        .filter(F.expr("round(abs(z_score), 9)") >= min_z_score)
        .select("country", "event_day", "events", "meetings", "baseline", "z_score")
    )


def detect_change_points(daily: DataFrame, calendar: Calendar) -> DataFrame:
    """Find the best single change point in the meeting share for each country and block.

    ``gain`` is the reduction in squared error from using two pooled shares instead of one.
    """
    series_window = Window.partitionBy("country", "block_index").orderBy("event_day")
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gain = "double(n_before) * (n - n_before) / n * pow(share_before - share_after, 2)"
    best_split_sql = """
        min_by(
            struct(event_day AS change_day, share_before, share_after, gain),
            struct(-round(gain, 9), event_day))
    """
    return (
        assign_blocks(daily, calendar)
        .withColumns(
            {
                "n_before": F.sum("events").over(preceding_window),
                "m_before": F.sum("meetings").over(preceding_window),
                "n": F.sum("events").over(full_window),
                "m": F.sum("meetings").over(full_window),
            }
        )
        .filter("n_before IS NOT NULL")
        .selectExpr(
            "*",
            "m_before / n_before AS share_before",
            "(m - m_before) / (n - n_before) AS share_after",
        )
        .withColumn("gain", F.expr(gain))
        .groupBy("country", "block_index")
        .agg(F.expr(f"{best_split_sql} AS best"))
        .select("country", "block_index", "best.*")
    )


def fit_linear_trends(daily: DataFrame, calendar: Calendar, min_days: int) -> DataFrame:
    """Fit a least-squares line to the daily shares of each country and block.

    Residuals are computed per point because the sum-of-squares shortcut loses half the
    significant digits when the fit is close.
    """
    series_window = Window.partitionBy("country", "block_index")
    points = assign_blocks(daily, calendar).selectExpr(
        "country",
        "block_index",
        "datediff(event_day, block_start) AS x",
        "meetings / events AS y",
    )
    return (
        points.withColumns(
            {
                "slope": F.regr_slope("y", "x").over(series_window),
                "intercept": F.regr_intercept("y", "x").over(series_window),
            }
        )
        .groupBy("country", "block_index")
        .agg(
            F.expr("count(*) AS observed_days"),
            F.expr("round(max(slope), 12) AS slope"),
            F.expr("round(max(intercept), 12) AS intercept"),
            F.expr("round(sqrt(avg(pow(y - intercept - slope * x, 2))), 12) AS rmse"),
        )
        .filter(F.col("observed_days") >= min_days)
    )


def find_coverage_gaps(
    daily: DataFrame, calendar: Calendar, min_days: int
) -> DataFrame:
    """Find gaps of at least ``min_days`` consecutive days without rows, per country and block."""
    # Add the days just outside the block as sentinels so leading and trailing gaps are detected.
    boundaries_sql = """
        concat(
            array(eve),
            filter(days, day -> day > eve AND day <= block_anchor),
            array(date_add(block_anchor, 1)))
    """
    gaps_sql = """
        transform(
            sequence(1, size(fences) - 1),
            i -> struct(date_add(fences[i - 1], 1) AS gap_start, date_sub(fences[i], 1) AS gap_end))
    """
    days = daily.groupBy("country").agg(
        F.expr("sort_array(collect_list(event_day)) AS days")
    )
    return (
        expand_blocks(days, calendar)
        .withColumn("eve", F.date_sub("block_anchor", calendar.block_days))
        .withColumn("fences", F.expr(boundaries_sql))
        .selectExpr("country", f"inline({gaps_sql})", "block_index")
        .withColumn("gap_days", F.expr("bigint(datediff(gap_end, gap_start) + 1)"))
        .filter(F.col("gap_days") >= max(min_days, 1))
        .select("country", "gap_start", "gap_end", "gap_days", "block_index")
    )
