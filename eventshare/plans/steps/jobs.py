"""Jobs that each run one intermediate step on the source tables, listed in pipeline order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventshare.functions import dates, numbers, vectors
from eventshare.operators import periods, prevalence, sections, similarity, year_on_year
from eventshare.settings import (
    ANALYSED_COUNTRIES,
    DEFAULT_CALENDAR,
    DEFAULT_LAYOUT,
    DEFAULT_STUDY,
    MEETING_CODES,
    Calendar,
    RankingLayout,
    Study,
)
from eventshare.sources.tables import read_feed, read_pages, read_table


def _count_daily_deliveries(
    spark: SparkSession, data_dir: str, calendar: Calendar | None = None
) -> DataFrame:
    feed = read_feed(spark, data_dir)
    if calendar is not None:
        feed = periods.filter_by_delivery_date(feed, calendar.spans())
    return feed.groupBy(dates.delivery_day().alias("file_day")).agg(
        F.expr("count(*) AS row_count")
    )


def _compute_slice_means(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    return prevalence.slice_means(daily_counts(spark, data_dir, study), study.calendar)


def _read_section_entries(
    spark: SparkSession, data_dir: str, layout: RankingLayout
) -> DataFrame:
    pages = read_pages(spark, data_dir).select("page_id", "html")
    return sections.select_section_entries(sections.parse_page_sections(pages, layout))


def analysis_calendar(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each calendar day with its block, slice and delivered row count."""
    return (
        periods.expand_slices(periods.create_calendar_df(spark, calendar))
        .withColumn("file_day", F.explode(periods.slice_day_list()))
        .join(_count_daily_deliveries(spark, data_dir, calendar), "file_day", "left")
        .fillna(0, ["row_count"])
        .select(
            "block_index",
            "block_anchor",
            "slice_index",
            "slice_start",
            "file_day",
            "row_count",
        )
    )


def slice_summary(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each slice's dates (newest first), number of days with deliveries and row count."""
    return (
        analysis_calendar(spark, data_dir, calendar)
        .groupBy("block_index", "slice_index", "slice_start")
        .agg(
            F.expr("sort_array(collect_list(file_day), false) AS day_list"),
            F.expr("count_if(row_count > 0) AS delivered_days"),
            F.expr("sum(row_count) AS row_count"),
        )
    )


def block_anchors(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each block's anchor (its latest date), last delivery date and row count."""
    return (
        analysis_calendar(spark, data_dir, calendar)
        .groupBy("block_index", "block_anchor")
        .agg(
            F.expr("max(if(row_count > 0, file_day, NULL)) AS last_delivery"),
            F.expr("sum(row_count) AS row_count"),
        )
    )


def delivery_day_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each delivery date as the compact date key used in file names and date fields."""
    return _count_daily_deliveries(spark, data_dir).withColumn(
        "day_key", dates.format_day("file_day")
    )


def expected_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected file name for each delivery date and whether it is in the archive."""
    archived_files = read_table(spark, data_dir, "archive_files").selectExpr(
        "file_name", "true AS saved"
    )
    return (
        _count_daily_deliveries(spark, data_dir)
        .withColumn("file_name", dates.daily_file_name("file_day"))
        .join(archived_files, "file_name", "left")
        .selectExpr(
            "file_day", "file_name", "row_count", "saved IS NOT NULL AS in_archive"
        )
    )


def volume_against_prior_block(
    spark: SparkSession,
    data_dir: str,
    lag_days: int = DEFAULT_CALENDAR.block_every_days,
) -> DataFrame:
    """Compare each delivery date's row count with the count ``lag_days`` earlier."""
    daily_volume = _count_daily_deliveries(spark, data_dir)
    return (
        daily_volume.withColumn(
            "prior_day", dates.subtract_days("file_day", F.lit(lag_days))
        )
        .join(daily_volume.toDF("prior_day", "prior_row_count"), "prior_day", "left")
        .fillna(0, ["prior_row_count"])
        .select("file_day", "row_count", "prior_day", "prior_row_count")
    )


def added_day_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct ``dateadded`` prefix with its parsed date, or null if invalid."""
    rows_by_prefix = read_feed(spark, data_dir).groupBy(
        F.substring("dateadded", 1, 8).alias("day_text")
    )
    counts = rows_by_prefix.agg(F.expr("count(*) AS row_count"))
    return counts.withColumn("event_day", dates.event_day("day_text"))


def reported_day_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct ``sqldate`` with its parsed date, or null if invalid."""
    counts = (
        read_feed(spark, data_dir)
        .groupBy("sqldate")
        .agg(F.expr("count(*) AS row_count"))
    )
    return counts.withColumn("reported_day", dates.parse_day("sqldate"))


def filter_groups(
    spark: SparkSession,
    data_dir: str,
    countries: Sequence[str] | None = ANALYSED_COUNTRIES,
) -> DataFrame:
    """Filter the feed to rows whose first actor is from an analysed country."""
    events = prevalence.filter_groups(read_feed(spark, data_dir), countries)
    return events.select(
        "globaleventid", "segment_ts", "country", "dateadded", "eventcode"
    )


def flag_events(
    spark: SparkSession,
    data_dir: str,
    codes: Sequence[str] = MEETING_CODES,
    countries: Sequence[str] | None = ANALYSED_COUNTRIES,
) -> DataFrame:
    """Add the event date (null if invalid) and meeting flag to the analysed countries' rows."""
    events = prevalence.flag_events(filter_groups(spark, data_dir, countries), codes)
    event_day = dates.event_day("dateadded").alias("event_day")
    return events.select(
        "globaleventid", "segment_ts", "country", event_day, "is_meeting"
    )


def daily_counts(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count the study's events and meetings per day and country."""
    return prevalence.count_study_events(read_feed(spark, data_dir), study)


def coded_prevalence(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute daily prevalence over events with a non-null code, or 0 if there are none."""
    events = prevalence.select_study_rows(read_feed(spark, data_dir), study)
    return (
        prevalence.count_by_day(
            events, "country", F.isnotnull("eventcode").alias("is_coded")
        )
        .groupBy("event_day", "country")
        .agg(
            F.expr("sum(meetings) AS meetings"),
            F.expr("sum(if(is_coded, events, 0)) AS coded_events"),
        )
        .withColumn(
            "prevalence", numbers.safe_ratio(F.col("meetings"), F.col("coded_events"))
        )
    )


def corrected_daily_counts(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Merge each day's on-time counts by country with the corrections delivered on other days."""
    events = prevalence.select_study_rows(read_feed(spark, data_dir), study)
    counts = prevalence.count_by_day(
        events, "country", dates.delivery_day().alias("file_day")
    )
    map_template = (
        "map_from_entries(collect_list(struct(country, events)) FILTER (WHERE {}))"
    )
    merged_map = vectors.merge_maps(
        *(
            F.expr(map_template.format(predicate))
            for predicate in ("prompt", "NOT prompt")
        )
    )
    return (
        prevalence.pool(
            counts, "event_day", "country", F.expr("file_day = event_day AS prompt")
        )
        .groupBy("event_day")
        .agg(
            F.sort_array(F.map_entries(merged_map)).alias("cells"),
            F.expr("sum(if(prompt, 0, events)) AS corrections"),
        )
        .selectExpr(
            "event_day",
            "cells.key AS countries",
            "cells.value AS events",
            "corrections",
        )
    )


def assign_slices(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Assign each daily prevalence value to the slice it is averaged into."""
    daily_df = prevalence.with_prevalence(daily_counts(spark, data_dir, study))
    assigned_df = periods.assign_slices(daily_df, study.calendar)
    return assigned_df.select("slice_start", "event_day", "country", "prevalence")


def sorted_slices(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """List the observed slices, oldest first."""
    observed_slices = prevalence.observed_slices(
        daily_counts(spark, data_dir, study), study.calendar
    )
    return observed_slices.orderBy("slice_start")


def comparison_pairs(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """List the slice pairs compared in the report, indexed in report order."""
    means = _compute_slice_means(spark, data_dir, study)
    return similarity.build_comparison_pairs(means, study.calendar).drop("countries")


def consecutive_pairs(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Pair each observed slice with the next, including the difference in days to expose gaps."""
    pairs = comparison_pairs(spark, data_dir, study).filter("kind = 'consecutive'")
    days_apart_expr = "bigint(datediff(to_slice, from_slice)) AS days_apart"
    return pairs.selectExpr("from_slice", "to_slice", days_apart_expr)


def block_pairs(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the observed slices nearest to the calendar anchor and to each block anchor."""
    return (
        comparison_pairs(spark, data_dir, study).filter("kind = 'block'").drop("kind")
    )


def pair_vectors(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the countries and the two prevalence vectors compared in each report row."""
    return similarity.build_pair_vectors(
        _compute_slice_means(spark, data_dir, study), study.calendar
    )


def slice_by_slice_similarity(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute cosine similarity between each recent slice and the same slice one block earlier."""
    paired_means = year_on_year.compare_slice_means(
        daily_counts(spark, data_dir, study), study.calendar
    )
    mean_columns = ["recent_mean", "prior_mean"]
    similarity_column = vectors.cosine_similarity(*mean_columns).alias("similarity")
    return similarity.build_slice_vectors(paired_means, mean_columns).select(
        "slice_start", similarity_column
    )


def heading_rows(
    spark: SparkSession, data_dir: str, layout: RankingLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """List the ranking rows classified as headings."""
    rows = sections.explode_table_rows(read_pages(spark, data_dir), layout)
    return rows.filter("is_heading").drop("is_heading")


def project_cells(
    spark: SparkSession, data_dir: str, layout: RankingLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Extract the name and score from each non-heading row with enough cells.

    Rows before the first heading are included.
    """
    entry_expr = sections.project_cells("cells", layout)
    return (
        sections.explode_table_rows(read_pages(spark, data_dir), layout)
        .filter(~F.col("is_heading") & (F.size("cells") >= layout.entry_width))
        .selectExpr("page_id", "row_index", f"inline(array({entry_expr}))")
        .withColumn("score", numbers.parse_number(F.col("score_text")))
    )


def assign_sections(
    spark: SparkSession, data_dir: str, layout: RankingLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return each entry with its section, position within the section and section size."""
    return _read_section_entries(spark, data_dir, layout).select(
        "page_id", "section_index", "position", "section_size", "title", "name"
    )


def score_readings(
    spark: SparkSession, data_dir: str, layout: RankingLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return each distinct score string with its parsed number, or null if invalid."""
    entries_by_score_text = _read_section_entries(spark, data_dir, layout).groupBy(
        "score_text"
    )
    counts = entries_by_score_text.agg(F.expr("count(*) AS entries"))
    return counts.withColumn("score", numbers.parse_number(F.col("score_text")))
