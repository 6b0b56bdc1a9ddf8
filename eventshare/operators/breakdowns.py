"""Prevalence by dimensions other than country and slice."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventshare.functions.dates import event_time, quarter_hour
from eventshare.functions.evaluation import evaluate_once
from eventshare.functions.urls import article, host, origin
from eventshare.operators.graph import find_ancestors
from eventshare.operators.prevalence import (
    count_by_day,
    count_events,
    flag_events,
    in_calendar,
    pool,
    with_prevalence,
)
from eventshare.runtime import checkpoint
from eventshare.settings import Calendar


def _with_host(counts: DataFrame) -> DataFrame:
    """Parse ``host`` from ``origin`` and drop rows without one.

    Runs on aggregated counts to avoid parsing the host for every event.
    """
    return counts.withColumn("host", evaluate_once(host("origin"))).filter(
        "host IS NOT NULL"
    )


def count_by_host_and_day(
    feed: DataFrame, calendar: Calendar, codes: Sequence[str]
) -> DataFrame:
    """Return (event_day, host, events, meetings) for events within the calendar."""
    flagged_events = flag_events(in_calendar(feed, calendar), codes)
    counts = count_by_day(flagged_events, origin("sourceurl").alias("origin"))
    return pool(_with_host(counts), "event_day", "host")


def count_by_host_and_code(feed: DataFrame, min_events: int) -> DataFrame:
    """Return (host, eventcode, events) for hosts with at least ``min_events`` coded events."""
    coded_events = feed.filter("eventcode IS NOT NULL")
    return (
        _with_host(
            coded_events.groupBy(
                origin("sourceurl").alias("origin"), "eventcode"
            ).count()
        )
        .groupBy("host", "eventcode")
        .agg(F.sum("count").alias("events"))
        .withColumn("host_events", F.sum("events").over(Window.partitionBy("host")))
        .filter(F.col("host_events") >= min_events)
        .drop("host_events")
    )


def prevalence_cube(flagged_events: DataFrame) -> DataFrame:
    """Compute counts and prevalence by month, country and actor type, with all subtotals.

    ``rollup_mask`` distinguishes subtotals from null values. Events are pre-aggregated by day, so
    the cube's eightfold row expansion applies to daily counts instead of raw events.
    """
    daily = count_by_day(
        flagged_events,
        F.col("actor1countrycode").alias("country"),
        F.col("actor1type1code").alias("actor_type"),
    )
    dimensions = ["month_start", "country", "actor_type"]
    cube = (
        daily.withColumn("month_start", F.trunc("event_day", "month"))
        .cube(*dimensions)
        .agg(
            F.expr("bigint(grouping_id()) AS rollup_mask"),
            F.expr("sum(events) AS events"),
            F.expr("sum(meetings) AS meetings"),
        )
    )
    return with_prevalence(
        cube.select("rollup_mask", *dimensions, "events", "meetings")
    )


def intraday_prevalence(flagged_events: DataFrame) -> DataFrame:
    """Compute counts and prevalence by country, ISO weekday and quarter hour of ``dateadded``."""
    timestamp_counts = (
        count_events(flagged_events, "country", "dateadded")
        .withColumn("added_at", evaluate_once(event_time("dateadded")))
        .filter("added_at IS NOT NULL")
    )
    weekday_col = F.expr("bigint(weekday(date(added_at)) + 1) AS iso_weekday")
    quarter_hour_col = quarter_hour("added_at").alias("quarter_hour")
    return with_prevalence(
        pool(timestamp_counts, "country", weekday_col, quarter_hour_col)
    )


def code_affinity(flagged_events: DataFrame) -> DataFrame:
    """Compute each non-meeting code's lift for co-occurring with a meeting in the same article.

    Each article's codes are deduplicated before the shuffle, regardless of its row count.
    """
    articles = (
        flagged_events.filter(article(F.col("sourceurl")).isNotNull())
        # Spark sorts by the leading key here; hashes compare faster than URLs with shared prefixes.
        .groupBy(F.xxhash64("sourceurl"), "sourceurl").agg(
            F.expr("bool_or(is_meeting) AS has_meeting"),
            F.expr("collect_set(if(is_meeting, NULL, eventcode)) AS codes"),
        )
    )
    # Also count each article under a null code to get the totals in the same pass.
    counts = checkpoint(
        articles.selectExpr(
            "has_meeting", "explode(array_append(codes, NULL)) AS eventcode"
        )
        .groupBy("eventcode")
        .agg(
            F.expr("count(*) AS articles"),
            F.expr("count_if(has_meeting) AS meeting_articles"),
        )
    )
    rate = F.expr("meeting_articles / articles")
    base_rate = counts.filter("eventcode IS NULL").select(rate).scalar()
    return counts.filter("eventcode IS NOT NULL").withColumn(
        "lift", F.try_divide(rate, base_rate)
    )


def code_tree_prevalence(feed: DataFrame, code_book: DataFrame) -> DataFrame:
    """Roll up the code hierarchy, returning each code's own and subtree counts and prevalence."""
    counts = checkpoint(
        feed.groupBy(F.col("eventcode").alias("node")).agg(F.expr("count(*) AS events"))
    )
    total_events = counts.agg(F.sum("events")).scalar()
    return (
        find_ancestors(
            code_book.selectExpr("event_code AS node", "parent_code AS parent")
        )
        .join(counts, "node", "left")
        .fillna(0, ["events"])
        .groupBy(F.col("ancestor").alias("event_code"))
        .agg(
            F.expr("count(*) AS subtree_codes"),
            F.expr("sum(if(node = ancestor, events, 0)) AS own_events"),
            F.expr("sum(events) AS subtree_events"),
        )
        .withColumn("prevalence", F.try_divide("subtree_events", total_events))
    )
