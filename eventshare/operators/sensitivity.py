"""Sensitivity analysis: measure how the results depend on methodological choices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventshare.functions.dates import delivery_day, event_day, parse_day
from eventshare.functions.numbers import parse_count
from eventshare.functions.urls import article
from eventshare.functions.vectors import cosine_similarity_agg, cosine_similarity
from eventshare.operators.analysis import ANALYSIS_COLUMNS
from eventshare.operators.periods import (
    assign_blocks,
    assign_slices,
    is_in_calendar,
    filter_by_date_added,
    filter_by_delivery_date,
    expand_date_range,
    with_calendar,
)
from eventshare.operators.prevalence import (
    count_by_day,
    count_events,
    daily_counts,
    filter_groups,
    flag_events,
    pool,
    count_study_events,
    select_study_rows,
    with_event_day,
)
from eventshare.operators.similarity import build_slice_vectors
from eventshare.operators.year_on_year import (
    MEAN_SHARE,
    compare_blocks,
    compare_slice_means,
)
from eventshare.settings import Calendar, Study


def _compute_variant_means(
    counts: DataFrame, calendar: Calendar, variants: Sequence[str]
) -> DataFrame:
    """Compute each variant's ``<variant>_events`` and ``<variant>_mean`` per slice and country."""
    agg_exprs = []
    for variant in variants:
        filter_clause = f"FILTER (WHERE variant = '{variant}')"
        agg_exprs.append(
            F.expr(f"coalesce(sum(events) {filter_clause}, 0) AS {variant}_events")
        )
        agg_exprs.append(
            F.expr(f"avg(meetings / events) {filter_clause} AS {variant}_mean")
        )
    daily = pool(counts, "variant", "event_day", "country")
    return (
        assign_slices(daily, calendar).groupBy("slice_start", "country").agg(*agg_exprs)
    )


def late_row_effect(feed: DataFrame, study: Study) -> DataFrame:
    """Compare slice means with and without late-arriving rows.

    The variants are ``all`` rows, rows delivered within the calendar (``selected``) and rows
    delivered on their event date (``on_time``).
    """
    in_range = filter_by_date_added(feed, study.calendar.spans())
    flagged = flag_events(filter_groups(in_range, study.countries), study.codes)
    counts = count_by_day(flagged, "country", delivery_day().alias("file_day"))
    variants = {
        "all": F.lit(True),
        "selected": is_in_calendar("file_day"),
        "on_time": F.expr("file_day = event_day"),
    }
    labels = F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in variants.items()))
    )
    labelled = with_calendar(counts, study.calendar).withColumn(
        "variant", F.explode(labels)
    )
    return _compute_variant_means(labelled, study.calendar, list(variants))


def reported_date_effect(feed: DataFrame, study: Study) -> DataFrame:
    """Compare slice means using the ``added`` date and the ``reported`` date as the event date."""
    delivered = filter_by_delivery_date(feed, study.calendar.spans())
    flagged = flag_events(filter_groups(delivered, study.countries), study.codes)
    day_text = F.substring("dateadded", 1, 8).alias("day_text")
    date_by_variant = F.create_map(
        F.lit("added"), event_day("day_text"), F.lit("reported"), parse_day("sqldate")
    )
    labelled = count_events(flagged, "country", "sqldate", day_text).select(
        "*", F.explode(date_by_variant).alias("variant", "event_day")
    )
    return _compute_variant_means(labelled, study.calendar, ["added", "reported"])


def revision_effect(feed: DataFrame, study: Study) -> DataFrame:
    """Compare slice means from all ``delivered`` rows and from each event's ``latest`` version."""
    latest_row = F.max_by(
        F.struct("segment_ts", *ANALYSIS_COLUMNS), "segment_ts"
    ).alias("newest")
    variants = {
        "delivered": feed,
        "latest": feed.groupBy("globaleventid").agg(latest_row).select("newest.*"),
    }
    delivered, latest = (
        count_study_events(df, study).withColumn("variant", F.lit(name))
        for name, df in variants.items()
    )
    return _compute_variant_means(
        delivered.union(latest), study.calendar, list(variants)
    )


def weighted_prevalence(feed: DataFrame, study: Study) -> DataFrame:
    """Compute the meeting share by rows, events, articles and mentions, per country and block.

    A single grouping-sets aggregation produces both distinct events and distinct articles. Its
    keys include the event or article, which avoids skew from large countries or blocks.
    """
    rows = assign_blocks(
        with_event_day(select_study_rows(feed, study)), study.calendar
    ).withColumns(
        {
            "article": article(F.col("sourceurl")),
            "mentions": parse_count(F.col("nummentions"), max_digits=9),
        }
    )
    keys = ["country", "block_index"]
    counts = rows.groupingSets(
        [["globaleventid", *keys], ["article", *keys]],
        "globaleventid",
        "article",
        *keys,
    ).agg(
        F.expr("grouping(article) = 1 AS is_event"),
        F.expr("count(*) AS events"),
        F.expr("count_if(is_meeting) AS meetings"),
        F.expr("sum(mentions) AS mentions"),
        F.expr("sum(mentions * int(is_meeting)) AS meeting_mentions"),
    )
    # Each row counts once per grouping set, even with a null article, so ratios of sums still hold.
    return counts.groupBy(*keys).agg(
        F.expr("sum(meetings) / sum(events) AS by_rows"),
        F.expr("avg(int(meetings > 0)) FILTER (WHERE is_event) AS by_events"),
        F.expr(
            "avg(int(meetings > 0)) FILTER (WHERE article IS NOT NULL) AS by_articles"
        ),
        F.expr("try_divide(sum(meeting_mentions), sum(mentions)) AS by_mentions"),
    )


def leave_one_out_similarity(daily: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute the similarity of matching recent and prior slices, with and without each country."""
    return (
        build_slice_vectors(
            compare_slice_means(daily, calendar), ["recent_mean", "prior_mean"]
        )
        .filter(
            "array_max(recent_mean) IS NOT NULL AND array_max(prior_mean) IS NOT NULL"
        )
        .withColumn("similarity", cosine_similarity("recent_mean", "prior_mean"))
        .selectExpr("*", "posexplode(countries) AS (omitted, omitted_country)")
        .selectExpr(
            "*",
            "filter(recent_mean, (mean, i) -> i != omitted) AS recent_rest",
            "filter(prior_mean, (mean, i) -> i != omitted) AS prior_rest",
        )
        .select(
            "slice_start",
            "omitted_country",
            "similarity",
            cosine_similarity("recent_rest", "prior_rest").alias("similarity_without"),
        )
    )


def rank_block_similarity(report: DataFrame) -> DataFrame:
    """Rank each block pair of two distinct slices against the report's consecutive pairs.

    ``share_less_alike`` is the share of scored consecutive pairs with a lower similarity. Only a
    value near 0 indicates that slices differ more across blocks than consecutive ones typically do.
    """
    consecutive = report.filter("kind = 'consecutive'")
    lower_count = "size(filter(usual, other -> round(other, 9) < round(similarity, 9)))"
    return (
        report.filter("kind = 'block' AND from_slice != to_slice")
        .withColumn("usual", consecutive.agg(F.collect_list("similarity")).scalar())
        .selectExpr(
            "pair_index",
            "from_slice",
            "to_slice",
            "similarity",
            "bigint(size(usual)) AS consecutive_pairs",
            f"nvl2(similarity, try_divide({lower_count}, size(usual)), NULL) AS share_less_alike",
        )
    )


def compute_rolling_anchor_similarity(
    feed: DataFrame,
    codes: Sequence[str],
    countries: Sequence[str],
    window_days: int,
    lag_days: int,
) -> DataFrame:
    """Compare the window ending on each possible anchor date with the one ``lag_days`` earlier.

    Each daily count is exploded to the few anchors whose windows contain it, so the feed is
    aggregated once, not once per anchor.
    """
    if min(window_days, lag_days) < 1:
        raise ValueError("window_days and lag_days must be at least 1")
    windows = (
        daily_counts(feed, codes, countries)
        .selectExpr("*", "explode(array(0, 1)) AS block_index")
        .selectExpr("*", f"explode(sequence(0, {window_days - 1:d})) AS age")
        .selectExpr(
            "*", f"date_add(event_day, age + block_index * {lag_days:d}) AS anchor_day"
        )
    )
    scores = (
        compare_blocks(windows, ["anchor_day", "country"], mean=MEAN_SHARE)
        .groupBy("anchor_day")
        .agg(
            F.expr("count(recent_mean) AS recent_countries"),
            F.expr("count(prior_mean) AS prior_countries"),
            cosine_similarity_agg(
                "recent_mean", "prior_mean", len(set(countries))
            ).alias("similarity"),
        )
    )
    date_range = feed.selectExpr(
        f"date_add(date(min(segment_ts)), {lag_days:d}) AS first_day",
        "date(max(segment_ts)) AS last_day",
    )
    anchors = expand_date_range(date_range, "anchor_day")
    return anchors.join(scores, "anchor_day", "left").fillna(
        0, ["recent_countries", "prior_countries"]
    )
