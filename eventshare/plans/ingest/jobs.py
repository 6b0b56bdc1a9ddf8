"""Jobs that write data. All are safe to stop and rerun; output paths default to a new shared folder."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventshare.functions.dates import DAY_FILE_PREFIX
from eventshare.operators import dating, incremental, ingest
from eventshare.operators.analysis import ANALYSIS_COLUMNS
from eventshare.operators.periods import is_in_calendar, with_calendar
from eventshare.operators.prevalence import with_prevalence
from eventshare.operators.quality import with_header_status
from eventshare.plans.report.jobs import report_from_day_files
from eventshare.plans.streams.jobs import FILES_PER_BATCH
from eventshare.runtime import new_output_path, stage
from eventshare.settings import (
    DEFAULT_CALENDAR,
    DEFAULT_STUDY,
    MEETING_CODES,
    Calendar,
    Study,
)
from eventshare.sources.archive import read_archive
from eventshare.sources.csv_lines import select_valid_rows
from eventshare.sources.day_files import open_downloads, skipped_lines
from eventshare.sources.day_store import DayStore
from eventshare.sources.files import HadoopFileSystem
from eventshare.sources.packed_archive import PackedArchive
from eventshare.sources.results import ResultStore
from eventshare.sources.tables import read_feed, stream_feed
from eventshare.streaming.deliveries import DailyStoreStream

_SCANNED_COLUMNS = (
    "globaleventid",
    "sqldate",
    "dateadded",
    "actor1name",
    "actor1countrycode",
    "eventcode",
    "sourceurl",
)
_READ_BACK_COLUMNS = (
    "globaleventid",
    "dateadded",
    "actor1name",
    "actor1countrycode",
    "eventcode",
    "actiongeo_fullname",
    "sourceurl",
)


def restore_and_top_up(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    store: str | None = None,
    days_per_write: int = ingest.DAYS_PER_WRITE,
    prefix: str = DAY_FILE_PREFIX,
    archive: str | None = None,
) -> DataFrame:
    """Restore the archive into a new store, then backfill the missing calendar days.

    Returns each day's status (restored, loaded, unavailable or, on a rerun, kept) and row count.
    ``archive`` defaults to the one in the data folder; it may be absent or come from
    :func:`publish_archive`. The store may be a folder of downloaded files named with ``prefix``.
    """
    day_store = DayStore(spark, store or new_output_path(spark, "store"), prefix)
    archive = archive or data_dir
    feed = read_feed(spark, data_dir)
    status = ingest.restore_and_backfill(
        day_store, archive, feed, calendar.days(), days_per_write
    )
    return with_calendar(
        ingest.build_load_report(spark, day_store, status), calendar
    ).select(
        "file_day",
        is_in_calendar("file_day").alias("in_calendar"),
        "status",
        "stored_rows",
    )


def load_missing_days(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    store: str | None = None,
    days_per_write: int = ingest.DAYS_PER_WRITE,
    prefix: str = DAY_FILE_PREFIX,
) -> DataFrame:
    """Backfill the calendar days missing from the store, leaving existing days unchanged.

    Returns each calendar day's status (kept, loaded or unavailable) and stored row count.
    """
    day_store = DayStore(spark, store or new_output_path(spark, "store"), prefix)
    feed = read_feed(spark, data_dir)
    status = ingest.load_missing_days(day_store, feed, calendar.days(), days_per_write)
    return ingest.build_load_report(spark, day_store, status)


def write_daily_partitions(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write the feed as daily UTF-8 CSV partitions with headers, and read the main columns back.

    Existing days are overwritten. Empty strings are read back as null; other values are unchanged.
    """
    day_store = DayStore(spark, store or new_output_path(spark, "store"))
    day_store.write(read_feed(spark, data_dir))
    events = day_store.read(_READ_BACK_COLUMNS)
    return events.withColumn("globaleventid", F.col("globaleventid").cast("bigint"))


def repair_partial_days(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    prefix: str = DAY_FILE_PREFIX,
) -> DataFrame:
    """Replace daily partitions that were written before all their segments had arrived.

    If the store does not exist yet, it is first restored from the archive, if there is one.
    """
    day_store = DayStore(spark, store or new_output_path(spark, "store"), prefix)
    ingest.restore_store_if_missing(spark, day_store, data_dir)
    return ingest.repair_partial_days(day_store, read_feed(spark, data_dir))


def maintain_day_folder(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    store: str | None = None,
    stream_from: datetime | None = None,
    prefix: str = DAY_FILE_PREFIX,
    output: str | None = None,
) -> DataFrame:
    """Stream into a download folder, backfill it, repair partial days, then build the report.

    The stream reads segments from ``stream_from`` onwards (all by default). The steps share state
    through the ``store`` folder, and downloaded files are never modified. Publishes the report
    tables under ``output`` and returns each stored day's origin and counts.
    """
    store_path = store or new_output_path(spark, "store")
    feed = read_feed(spark, data_dir)
    HadoopFileSystem(spark, store_path).make_folder(store_path)
    feed_stream = stream_feed(spark, data_dir, FILES_PER_BATCH)
    if stream_from:
        feed_stream = feed_stream.filter(f"segment_ts >= TIMESTAMP_NTZ '{stream_from}'")
    store_stream = DailyStoreStream(spark, store_path, prefix)
    store_stream.run(feed_stream)
    ingest.load_missing_days(store_stream.store, feed, study.calendar.days())
    ingest.repair_partial_days(store_stream.store, feed)
    report_from_day_files(spark, data_dir, study, store_path, prefix, output=output)
    return ingest.summarise_store(store_stream.store, study)


def publish_archive(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    archive: str | None = None,
    days_per_write: int = ingest.DAYS_PER_WRITE,
) -> DataFrame:
    """Write the calendar's days to a compressed archive and publish its index.

    A day is only committed after it has been read back and verified against the feed. A rerun writes
    only new and changed days. The index has one row per contiguous date range within a month; it is
    returned and published as the table ``days`` under ``<archive>/index``.
    """
    archive_path = archive or new_output_path(spark, "archive")
    packed_archive = PackedArchive(spark, archive_path)
    ingest.pack_days(
        packed_archive, read_feed(spark, data_dir), calendar.days(), days_per_write
    )
    return ResultStore(spark, f"{archive_path}/index").publish(
        {"days": packed_archive.index()}
    )["days"]


def recover_event_days(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Correct wrong or unparseable event dates by majority vote across each event's date fields.

    Publishes the full feed with ``event_day`` and ``votes`` as the table ``events`` under
    ``output``, and returns the rows whose resolved day differs from ``dateadded``.
    """
    resolved_events = dating.resolve_event_day(read_feed(spark, data_dir))
    return dating.filter_redated_rows(
        ResultStore(spark, output).publish({"events": resolved_events})["events"]
    )


def scan_events_csv(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = _SCANNED_COLUMNS,
    downloads: str | None = None,
    prefix: str = DAY_FILE_PREFIX,
    output: str | None = None,
) -> DataFrame:
    """Read the CSV files in ``downloads`` (default: the unpacked archive) as one all-string table.

    Each file is parsed using its own header. Publishes ``odd_headers`` (files with a non-standard
    header) and ``skipped_lines`` (malformed lines) under ``output``.
    """
    files = open_downloads(spark, data_dir, downloads, prefix)
    paths = files.paths()
    parsed_lines = stage(files.parse(files.lines(paths), columns))
    nonstandard_headers = (
        with_header_status(files.headers(paths))
        .filter("header_status != 'usual'")
        .select("file_name", "header_status", "header_line")
    )
    audit_tables = {
        "odd_headers": nonstandard_headers,
        "skipped_lines": skipped_lines(parsed_lines),
    }
    ResultStore(spark, output).publish(audit_tables)
    return select_valid_rows(parsed_lines)


def scan_selected_days(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    columns: Sequence[str] = ANALYSIS_COLUMNS,
    downloads: str | None = None,
    prefix: str = DAY_FILE_PREFIX,
    skip_missing: bool = True,
) -> DataFrame:
    """Read only the calendar's days from ``downloads`` (default: the unpacked archive)."""
    folder = open_downloads(spark, data_dir, downloads, prefix).folder
    return DayStore(spark, folder, prefix).read(columns, calendar.days(), skip_missing)


def convert_archive_to_columnar(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the daily CSV files to one typed Parquet table, partitioned by event day.

    Publishes ``events`` and ``quarantine`` (malformed lines) under ``output``.
    """
    parsed_lines = ingest.parse_archive_lines(read_archive(spark, data_dir)).hint(
        "rebalance", "event_day"
    )
    columns_by_table = {
        "events": parsed_lines.drop(*ingest.QUARANTINE_COLUMNS).columns,
        "quarantine": ingest.QUARANTINE_COLUMNS,
    }
    result_store = ResultStore(spark, output)
    table_name = F.expr("nvl2(problem, 'quarantine', 'events')")
    result_store.publish_sorted_out(
        parsed_lines, table_name, columns_by_table, split_by=["event_day"]
    )
    return result_store.read("events").select(
        "file_day",
        "event_day",
        "added_at",
        "globaleventid",
        "actor1countrycode",
        "eventcode",
        "nummentions",
        "avgtone",
    )


def merge_daily_counts(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[date] = (date(2020, 1, 1), date(2020, 5, 1)),
    first_batch: int = 1,
    codes: Sequence[str] = MEETING_CODES,
    store: str | None = None,
) -> DataFrame:
    """Incrementally merge batches into a daily counts table, so late rows update earlier days.

    The feed is split into batches at the delivery days in ``cuts``, numbered from ``first_batch``.
    Only rows not yet counted are merged, so the job can be rerun whenever new data arrives, with the
    same or different ``cuts``.
    """
    table = incremental.DailyCounts(
        spark, store or new_output_path(spark, "daily-counts"), codes
    )
    table.merge(read_feed(spark, data_dir), cuts, first_batch)
    return with_prevalence(table.read()).select(
        "event_day",
        "country",
        "events",
        "meetings",
        "prevalence",
        "first_batch",
        "last_batch",
    )


def upsert_latest_events(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[date] = (date(2020, 3, 1),),
    store: str | None = None,
) -> DataFrame:
    """Upsert each event's latest version into a stored table, handling revisions and duplicates.

    The feed is split into batches at the delivery days in ``cuts``. Applying batches is idempotent
    and order-independent. All columns are stored; the main ones are returned.
    """
    versions = incremental.to_event_versions(read_feed(spark, data_dir))
    table_path = store or new_output_path(spark, "latest-events")
    table = incremental.latest_events_table(spark, table_path, versions.schema)
    for batch in incremental.batches(versions, "last_segment_ts", cuts):
        table.apply(batch)
    return table.read().select(
        "globaleventid",
        "first_segment_ts",
        "last_segment_ts",
        "dateadded",
        "actor1countrycode",
        "eventcode",
        "nummentions",
    )
