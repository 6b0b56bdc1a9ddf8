"""Data quality checks for the feed and the archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventshare.functions.dates import delivery_day, event_day, parse_day, quarter_hour
from eventshare.operators.analysis import ANALYSIS_COLUMNS
from eventshare.operators.periods import (
    assign_slices,
    filter_by_delivery_date,
    expand_date_range,
)
from eventshare.operators.prevalence import (
    filter_groups,
    missing_slices,
    observed_slices,
)
from eventshare.runtime import checkpoint
from eventshare.settings import Study
from eventshare.sources.archive import Archive
from eventshare.sources.csv_lines import check_lines, read_fields
from eventshare.sources.tables import require_columns
from eventshare.spans import group_consecutive_days

SEGMENTS_PER_DAY = 96


def check_feed(feed: DataFrame, code_book: DataFrame) -> DataFrame:
    """Add ``reasons``, an array of the validation rules each row fails (empty for valid rows)."""
    require_columns(
        feed, ["globaleventid", "segment_ts", *ANALYSIS_COLUMNS], "The feed"
    )
    require_columns(code_book, ["event_code"], "The code book")
    known_codes = code_book.selectExpr("event_code AS known_code").distinct()
    rules = {
        "bad_day": event_day("dateadded").isNull(),
        "bad_country": ~F.col("actor1countrycode").rlike(r"^[A-Z]{3}\z"),
        "missing_code": F.expr("eventcode IS NULL"),
        "unknown_code": F.expr("eventcode IS NOT NULL AND known_code IS NULL"),
    }
    reasons = F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in rules.items()))
    )
    return (
        feed.join(known_codes, F.expr("eventcode = known_code"), "left")
        .withColumn("reasons", reasons)
        .drop("known_code")
    )


def feed_completeness(feed: DataFrame) -> DataFrame:
    """Return row, duplicate and segment counts and the longest gap per date in the feed's range."""
    segment_counts = feed.groupBy(
        delivery_day().alias("file_day"), quarter_hour("segment_ts").alias("quarter")
    ).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT globaleventid, segment_ts) AS deliveries"),
    )
    daily_stats = checkpoint(
        segment_counts.groupBy("file_day").agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("sum(row_count - deliveries) AS repeated_rows"),
            F.expr("count(*) AS segments"),
            F.expr("sort_array(collect_list(quarter)) AS present"),
        )
    )
    longest_gap = f"""
        array_max(zip_with(
            array_prepend(present, -1L),
            array_append(present, {SEGMENTS_PER_DAY}L),
            (earlier, later) -> later - earlier - 1))
    """
    date_range = daily_stats.selectExpr(
        "min(file_day) AS first_day", "max(file_day) AS last_day"
    )
    return (
        expand_date_range(date_range, "file_day")
        .join(daily_stats, "file_day", "left")
        .fillna(0)
        .withColumn(
            "longest_gap", F.expr(f"coalesce({longest_gap}, {SEGMENTS_PER_DAY})")
        )
        .drop("present")
    )


def date_disagreement(feed: DataFrame) -> DataFrame:
    """Summarise, per delivery date, how the rows' added and reported dates differ from it."""
    date_counts = (
        feed.groupBy(
            delivery_day().alias("file_day"),
            F.substring("dateadded", 1, 8).alias("day_text"),
            "sqldate",
        )
        .agg(F.expr("count(*) AS copies"))
        .withColumns(
            {
                "delay": F.datediff("file_day", event_day("day_text")),
                "reported_day": parse_day("sqldate"),
            }
        )
    )
    return date_counts.groupBy("file_day").agg(
        F.expr("sum(copies) AS row_count"),
        F.expr("sum(if(delay = 0, copies, 0)) AS same_day"),
        F.expr("sum(if(delay > 0, copies, 0)) AS earlier_day"),
        F.expr("sum(if(delay < 0, copies, 0)) AS later_day"),
        F.expr("sum(if(delay IS NULL, copies, 0)) AS no_day"),
        F.expr("bigint(max(delay)) AS max_delay_days"),
        F.expr("sum(if(reported_day != file_day, copies, 0)) AS sqldate_differs"),
    )


def explain_missing_slices(feed: DataFrame, study: Study) -> DataFrame:
    """Return the delivered row counts and the inferred ``cause`` for each missing slice.

    The cause is ``no_deliveries``, ``no_analysed_country`` or ``misdated``. For ``misdated``,
    ``claimed_day`` is the most frequent event date among the analysed countries' rows.
    """
    counts = checkpoint(
        filter_by_delivery_date(feed, study.calendar.spans())
        .groupBy(
            delivery_day().alias("file_day"),
            F.substring("dateadded", 1, 8).alias("day_text"),
            "actor1countrycode",
        )
        .agg(F.expr("count(*) AS events"))
        .withColumn("event_day", event_day("day_text"))
    )
    observed = observed_slices(filter_groups(counts, study.countries), study.calendar)
    by_delivery = assign_slices(counts, study.calendar, day="file_day")
    delivered = by_delivery.groupBy("slice_start").agg(
        F.expr("sum(events) AS delivered_rows")
    )
    analysed = (
        filter_groups(by_delivery, study.countries)
        .groupBy("slice_start", "event_day")
        .agg(F.expr("sum(events) AS events"))
        .groupBy("slice_start")
        .agg(
            F.expr("sum(events) AS analysed_rows"),
            F.expr("max_by(event_day, struct(events, event_day)) AS claimed_day"),
        )
    )
    cause_sql = """
        CASE
            WHEN delivered_rows = 0 THEN 'no_deliveries'
            WHEN analysed_rows = 0 THEN 'no_analysed_country'
            ELSE 'misdated'
        END
    """
    return (
        missing_slices(observed, study.calendar)
        .join(delivered, "slice_start", "left")
        .join(analysed, "slice_start", "left")
        .fillna(0, ["delivered_rows", "analysed_rows"])
        .withColumn("cause", F.expr(cause_sql))
    )


def with_header_status(files: DataFrame) -> DataFrame:
    """Add ``header_status``: ``missing``, ``unusable``, ``usual`` or ``different``.

    An unusable header lacks required analysis columns. The usual header is the most common one.
    """
    most_common_header = files.agg(F.mode("header_line", deterministic=True)).scalar()
    missing_columns = F.array_except(F.lit(list(ANALYSIS_COLUMNS)), "header_names")
    header = F.col("header_line")
    status = (
        F.when(header.isNull(), "missing")
        .when(missing_columns.isNull() | (F.size(missing_columns) > 0), "unusable")
        .when(header == most_common_header, "usual")
        .otherwise("different")
    )
    return files.withColumn("header_status", status)


def audit_archive(archive: Archive) -> DataFrame:
    """Return the header status and line counts of each listed file, including unexpected files."""
    files = archive.all_files()
    count_exprs = {
        "line_count": "count(*)",
        "header_repeats": "count_if(problem = 'header_repeat')",
        "good_lines": "count_if(problem IS NULL)",
        "bad_lines": "count_if(problem != 'header_repeat')",
    }
    counts = (
        check_lines(archive.lines.join(files, "file_name"))
        .groupBy("file_name")
        .agg(*(F.expr(f"{sql} AS {name}") for name, sql in count_exprs.items()))
    )
    return (
        with_header_status(files)
        .select("file_name", "file_day", "header_status")
        .join(counts, "file_name", "left")
        .fillna(0, list(count_exprs))
    )


def reconcile_archive(archive: Archive, feed: DataFrame) -> DataFrame:
    """Return the event IDs found only in the archive or only in the feed, per archived day."""
    archive_ids = (
        read_fields(archive.checked_lines(), ["globaleventid"])
        .selectExpr("file_day", "globaleventid AS event_id", "true AS archived")
        .filter("event_id IS NOT NULL")
    )
    days = [
        row.file_day
        for row in archive.day_files().select("file_day").distinct().collect()
    ]
    feed_ids = (
        filter_by_delivery_date(feed, group_consecutive_days(days))
        .withColumn("file_day", delivery_day())
        .selectExpr(
            "file_day", "string(globaleventid) AS event_id", "false AS archived"
        )
    )
    return (
        archive_ids.unionByName(feed_ids)
        .groupBy("file_day", "event_id")
        .agg(F.expr("count(*) AS copies"), F.expr("count_if(archived) AS lines"))
        .filter("lines IN (0, copies)")
        .selectExpr(
            "file_day",
            "event_id",
            "if(lines > 0, 'archive', 'feed') AS found_in",
            "copies",
        )
    )
