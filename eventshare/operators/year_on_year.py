"""Comparisons of the latest block (``recent``) with the previous block (``prior``)."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventshare.functions.vectors import cosine_similarity_agg
from eventshare.operators.periods import assign_blocks
from eventshare.operators.prevalence import count_by_day
from eventshare.runtime import checkpoint
from eventshare.settings import Calendar

BLOCKS = {"recent": 0, "prior": 1}

# Aggregate templates for `compare_blocks`; {rows} is replaced with one block's FILTER clause.
EVENTS = "coalesce(sum(events) {rows}, 0)"
MEETINGS = "coalesce(sum(meetings) {rows}, 0)"
POOLED_SHARE = "sum(meetings) {rows} / sum(events) {rows}"
MEAN_SHARE = "avg(meetings / events) {rows}"


def filter_comparison_blocks(daily_counts: DataFrame, calendar: Calendar) -> DataFrame:
    """Apply :func:`assign_blocks` and keep the daily rows in the recent and prior blocks."""
    return assign_blocks(daily_counts, calendar).filter("block_index <= 1")


def compare_blocks(
    block_rows: DataFrame, keys: Sequence[Column | str], **measures: str
) -> DataFrame:
    """Aggregate each measure by ``keys`` into ``recent_<name>`` and ``prior_<name>`` columns."""
    agg_exprs = [
        F.expr(
            f"{template.format(rows=f'FILTER (WHERE block_index = {index})')} AS {block}_{name}"
        )
        for name, template in measures.items()
        for block, index in BLOCKS.items()
    ]
    return block_rows.groupBy(*keys).agg(*agg_exprs)


def _shift_to_recent_block(day_col: str) -> Column:
    return F.expr(f"date_add({day_col}, int(block_index * block_every_days))")


def compare_slice_means(daily_counts: DataFrame, calendar: Calendar) -> DataFrame:
    """Return ``recent_mean`` and the corresponding ``prior_mean`` per recent slice and country."""
    keys = [_shift_to_recent_block("slice_start").alias("slice_start"), "country"]
    return compare_blocks(
        filter_comparison_blocks(daily_counts, calendar), keys, mean=MEAN_SHARE
    )


def compare_block_means(daily_counts: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each country's mean daily prevalence as ``recent_mean`` and ``prior_mean``."""
    return compare_blocks(
        filter_comparison_blocks(daily_counts, calendar), ["country"], mean=MEAN_SHARE
    )


def run_proportion_test(daily_counts: DataFrame, calendar: Calendar) -> DataFrame:
    """Run a pooled two-proportion z-test per country; negative ``z_score`` means prevalence fell."""
    pooled_proportion = (
        "(recent_meetings + prior_meetings) / (recent_events + prior_events)"
    )
    z_score = """
        try_divide(
            try_divide(recent_meetings, recent_events) - try_divide(prior_meetings, prior_events),
            sqrt(p * (1 - p) * (try_divide(1, recent_events) + try_divide(1, prior_events))))
    """
    return (
        compare_blocks(
            filter_comparison_blocks(daily_counts, calendar),
            ["country"],
            events=EVENTS,
            meetings=MEETINGS,
        )
        .withColumn("p", F.expr(pooled_proportion))
        .selectExpr(
            "country",
            "recent_events",
            "recent_meetings",
            "prior_events",
            "prior_meetings",
            f"{z_score} AS z_score",
        )
    )


def estimate_disruption_effect(
    daily_counts: DataFrame, calendar: Calendar, disruption_day: date
) -> DataFrame:
    """Estimate the difference-in-differences effect on each country's prevalence.

    The effect is the change from ``disruption_day`` onwards, minus the same change in the prior block.
    """
    is_after = _shift_to_recent_block("event_day") >= F.lit(disruption_day)
    period_shares = (
        filter_comparison_blocks(daily_counts, calendar)
        .groupBy("country", "block_index", is_after.alias("is_after"))
        .agg(F.expr("sum(meetings) / sum(events) AS share"))
    )
    pivoted_shares = compare_blocks(
        period_shares,
        ["country"],
        before="max(if(is_after, NULL, share)) {rows}",
        after="max(if(is_after, share, NULL)) {rows}",
    )
    return pivoted_shares.selectExpr(
        "country",
        "prior_before",
        "prior_after",
        "recent_before",
        "recent_after",
        "round((recent_after - recent_before) - (prior_after - prior_before), 12) AS effect",
    )


def rank_code_share_changes(
    events: DataFrame, calendar: Calendar, top_n: int
) -> DataFrame:
    """Return the ``top_n`` codes by absolute change in share per country present in both blocks."""
    block_rows = filter_comparison_blocks(
        count_by_day(events, "country", "eventcode"), calendar
    )
    counts = compare_blocks(block_rows, ["country", "eventcode"], events=EVENTS)
    country_window = Window.partitionBy("country")
    share_cols = {
        f"{block}_share": F.try_divide(
            f"{block}_events", F.sum(f"{block}_events").over(country_window)
        )
        for block in BLOCKS
    }
    abs_change = F.expr("round(abs(recent_share - prior_share), 12)")
    rank = F.row_number().over(country_window.orderBy(abs_change.desc(), "eventcode"))
    return (
        counts.withColumns(share_cols)
        .dropna(subset=["eventcode", *share_cols])
        .withColumn("mover_rank", rank)
        .filter(F.col("mover_rank") <= top_n)
        .selectExpr(
            "country", "bigint(mover_rank) AS mover_rank", "eventcode", *share_cols
        )
    )


def code_family() -> Column:
    """Return ``eventrootcode`` if it is exactly two digits, otherwise null."""
    root_code = F.col("eventrootcode")
    return F.when(root_code.rlike(r"^[0-9]{2}\z"), root_code)


def compute_code_family_similarity(events: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute the year-on-year cosine similarity of countries' mean daily shares per code family."""
    daily_counts = count_by_day(events, "country", code_family().alias("family"))
    day_total = F.sum("events").over(Window.partitionBy("country", "event_day"))
    block_rows = filter_comparison_blocks(
        daily_counts.withColumn("share", F.col("events") / day_total), calendar
    )
    share_sums = compare_blocks(
        block_rows,
        ["family", "country"],
        events=EVENTS,
        sum="coalesce(sum(share) {rows}, 0)",
    )
    # Shares sum to 1 each day, so a country's total over all families is its number of observed days.
    country_window = Window.partitionBy("country")
    mean_cols = {
        f"{block}_mean": F.try_divide(
            f"{block}_sum", F.sum(f"{block}_sum").over(country_window)
        )
        for block in BLOCKS
    }
    family_stats = checkpoint(
        share_sums.withColumns(mean_cols)
        .groupBy("family")
        .agg(
            F.expr("sum(recent_events) AS recent_events"),
            F.expr("sum(prior_events) AS prior_events"),
            cosine_similarity_agg("recent_mean", "prior_mean", F.count("*")).alias(
                "similarity"
            ),
            F.expr("count(recent_mean, prior_mean) = count(*) AS complete"),
        )
    )
    # A country missing from either block invalidates every family's vector.
    all_complete = family_stats.agg(F.bool_and("complete")).scalar()
    return (
        family_stats.withColumn("similarity", F.when(all_complete, F.col("similarity")))
        .filter("family IS NOT NULL")
        .drop("complete")
    )


def with_country_pair(events: DataFrame) -> DataFrame:
    """Keep events between different countries and add the sorted pair ``country_a``, ``country_b``."""
    return events.filter("actor1countrycode != actor2countrycode").selectExpr(
        "*",
        "least(actor1countrycode, actor2countrycode) AS country_a",
        "greatest(actor1countrycode, actor2countrycode) AS country_b",
    )


def compute_country_pair_prevalence(
    flagged_events: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute event counts and meeting prevalence in both blocks per unordered country pair."""
    pair_cols = ["country_a", "country_b"]
    block_rows = filter_comparison_blocks(
        count_by_day(with_country_pair(flagged_events), *pair_cols), calendar
    )
    return compare_blocks(block_rows, pair_cols, events=EVENTS, prevalence=POOLED_SHARE)
