"""Jobs that check data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventshare.operators import prevalence, quality, series
from eventshare.settings import DEFAULT_STUDY, EVERY_COUNTRY, Study
from eventshare.sources.archive import read_archive
from eventshare.sources.results import ResultStore
from eventshare.sources.tables import read_feed, read_table


def validate_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each row's day, country and code, and return the invalid rows with failure reasons.

    Publishes the full rows to the ``clean`` and ``quarantine`` tables under ``output``.
    """
    checked_feed = quality.check_feed(
        read_feed(spark, data_dir), read_table(spark, data_dir, "event_codes")
    )
    columns_by_table = {
        "clean": checked_feed.drop("reasons").columns,
        "quarantine": checked_feed.columns,
    }
    table_name = F.expr("if(size(reasons) = 0, 'clean', 'quarantine')")
    result_store = ResultStore(spark, output)
    result_store.publish_sorted_out(checked_feed, table_name, columns_by_table)
    return result_store.read("quarantine").select(
        "globaleventid",
        "segment_ts",
        "dateadded",
        "actor1countrycode",
        "eventcode",
        "reasons",
    )


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's received segments (out of 96), longest outage and duplicate rows."""
    return quality.feed_completeness(read_feed(spark, data_dir))


def date_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far the events' two date fields deviate from each delivery day."""
    return quality.date_disagreement(read_feed(spark, data_dir))


def coverage_gaps(
    spark: SparkSession, data_dir: str, study: Study = EVERY_COUNTRY, min_days: int = 5
) -> DataFrame:
    """Find date ranges where a country has no events, which cause missing values in slice vectors."""
    daily_counts = prevalence.count_study_events(read_feed(spark, data_dir), study)
    return series.find_coverage_gaps(daily_counts, study.calendar, min_days)


def explain_missing_slices(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Attribute each missing slice to an outage, the country filter or incorrect dates."""
    return quality.explain_missing_slices(read_feed(spark, data_dir), study)


def audit_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the archive for unexpected files, header drift and malformed lines."""
    return quality.audit_archive(read_archive(spark, data_dir))


def reconcile_archive_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the archive with the feed by delivery day, returning events missing from either."""
    return quality.reconcile_archive(
        read_archive(spark, data_dir), read_feed(spark, data_dir)
    )
