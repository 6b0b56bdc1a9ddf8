"""Meeting prevalence for countries grouped by ranking tier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventshare.functions.vectors import cosine_similarity_agg
from eventshare.operators.country_names import resolve_names
from eventshare.operators.periods import assign_blocks, expand_blocks
from eventshare.operators.prevalence import count_events, pool, with_prevalence
from eventshare.operators.sections import get_latest_fetches, select_section_entries
from eventshare.operators.timeline import with_version_as_of
from eventshare.operators.year_on_year import compare_block_means
from eventshare.runtime import checkpoint
from eventshare.settings import Calendar


def compute_section_prevalence(
    resolved_entries: DataFrame, daily_counts: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute pooled counts and prevalence over distinct countries per URL, section and block."""
    section_countries = (
        resolved_entries.filter("country_code IS NOT NULL")
        .selectExpr("url", "section_index", "country_code AS country")
        .distinct()
    )
    block_totals = pool(assign_blocks(daily_counts, calendar), "country", "block_index")
    return (
        expand_blocks(section_countries, calendar)
        .join(block_totals, ["country", "block_index"], "left")
        .groupBy("url", "section_index", "block_index")
        .agg(
            F.expr("count(*) AS countries"),
            F.expr("coalesce(sum(events), 0) AS events"),
            F.expr("coalesce(sum(meetings), 0) AS meetings"),
        )
        .withColumn("prevalence", F.try_divide("meetings", "events"))
    )


def compute_ranked_similarity(
    resolved_entries: DataFrame, daily_counts: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute the year-on-year cosine similarity over each URL's resolved countries."""
    observed_count = F.count("country")
    return (
        resolved_entries.select("url", "country_code")
        .distinct()
        .join(
            compare_block_means(daily_counts, calendar),
            F.expr("country_code = country"),
            "left",
        )
        .groupBy("url")
        .agg(
            observed_count.alias("observed_countries"),
            cosine_similarity_agg("recent_mean", "prior_mean", observed_count).alias(
                "similarity"
            ),
        )
    )


def compute_prevalence_by_tier_as_of(
    flagged_events: DataFrame, site_snapshots: DataFrame, country_names: DataFrame
) -> DataFrame:
    """Compute counts and prevalence per month and tier, using one site's ranking as of delivery.

    Events are pre-aggregated by segment and country, and the as-of lookup runs once per segment.
    """
    versions = checkpoint(
        get_latest_fetches(site_snapshots, "fetched_at").selectExpr(
            "fetched_at AS valid_from", "sections"
        )
    )
    tiers = (
        resolve_names(select_section_entries(versions), country_names)
        .groupBy("valid_from", F.col("country_code").alias("country"))
        .agg(F.expr("min_by(title, struct(section_index, position)) AS classification"))
    )
    segment_counts = (
        count_events(
            flagged_events, "segment_ts", F.col("actor1countrycode").alias("country")
        )
        .groupBy("segment_ts")
        .agg(F.expr("collect_list(struct(country, events, meetings)) AS counts"))
    )
    versioned_counts = with_version_as_of(
        segment_counts, "segment_ts", versions
    ).selectExpr(
        "trunc(date(segment_ts), 'month') AS month_start",
        "valid_from",
        "inline(counts)",
    )
    classified_counts = pool(
        versioned_counts, "month_start", "valid_from", "country"
    ).join(tiers, ["valid_from", "country"], "left")
    return with_prevalence(pool(classified_counts, "month_start", "classification"))
