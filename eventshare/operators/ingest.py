"""Backfill, restore and repair the store of daily files.

Decisions are made per day from directory names and daily counts; row data stays on the executors.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import date
from json import JSONDecodeError

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventshare.functions.dates import delivery_day, event_day, event_time
from eventshare.functions.numbers import parse_count, parse_plain_decimal
from eventshare.operators.analysis import delivered_days
from eventshare.operators.periods import filter_by_delivery_date
from eventshare.operators.prevalence import flag_events, in_groups
from eventshare.runtime import checkpoint, create_local_dataframe
from eventshare.settings import Study
from eventshare.sources.archive import Archive, find_archive
from eventshare.sources.csv_lines import parse_lines
from eventshare.sources.day_store import DayStore
from eventshare.sources.packed_archive import PackedArchive, compute_day_fingerprints
from eventshare.spans import group_consecutive_days, format_day_ranges

logger = logging.getLogger(__name__)

ProgressCallback = Callable[[Sequence[date]], None]

# Commit after this many days or rows to limit the work lost if a load is interrupted.
DAYS_PER_WRITE = 60
_ROWS_PER_WRITE = 50_000_000

QUARANTINE_COLUMNS = ("file_name", "line_id", "problem", "line_text")

_PARSERS = {
    "globaleventid": parse_count,
    "nummentions": parse_count,
    "numsources": parse_count,
    "avgtone": parse_plain_decimal,
}


def _filter_by_file_days(feed: DataFrame, days: Iterable[date]) -> DataFrame:
    return filter_by_delivery_date(feed, group_consecutive_days(days))


def _batch_days(
    rows_by_day: Mapping[date, int], days_per_write: int
) -> Iterator[list[date]]:
    """Yield batches of ``days_per_write`` days, newest first, split further by row count."""
    if days_per_write < 1:
        raise ValueError("days_per_write must be at least 1")
    batch: list[date] = []
    for position, day in enumerate(sorted(rows_by_day, reverse=True), start=1):
        batch.append(day)
        if (
            position % days_per_write == 0
            or sum(map(rows_by_day.get, batch)) >= _ROWS_PER_WRITE
        ):
            yield batch
            batch = []
    if batch:
        yield batch


def load_missing_days(
    store: DayStore,
    feed: DataFrame,
    days: Iterable[date],
    days_per_write: int = DAYS_PER_WRITE,
    on_progress: ProgressCallback | None = None,
) -> dict[date, str]:
    """Load the ``days`` missing from the store, newest first, without overwriting stored days.

    Returns each day's status: ``kept``, ``loaded`` or ``unavailable``. Days are committed in
    batches, large days individually, and a restart resumes after the last completed batch.
    ``on_progress`` is called with the days of each completed batch and may raise to abort the load.
    """
    stored_days = store.days()
    status = {
        day: "kept" if day in stored_days else "unavailable" for day in sorted(days)
    }
    missing_days = [day for day in status if day not in stored_days]
    feed_counts = delivered_days(feed, missing_days)
    for batch in _batch_days(
        {day: feed_counts.get(day, 0) for day in missing_days}, days_per_write
    ):
        if available_days := [day for day in batch if day in feed_counts]:
            store.write(_filter_by_file_days(feed, available_days))
            status.update(dict.fromkeys(available_days, "loaded"))
        if on_progress:
            on_progress(batch)
    if unavailable_days := [day for day in status if status[day] == "unavailable"]:
        logger.warning(
            "The feed has no rows for %s", format_day_ranges(unavailable_days)
        )
    return status


def restore_store_if_missing(
    spark: SparkSession, store: DayStore, archive_path: str
) -> set[date]:
    """Initialise a missing store from an archive and return the restored days.

    ``archive_path`` contains either the two archive tables or a :class:`PackedArchive`, and is not
    read if the store exists. Restoring is only an optimisation, so a missing or unreadable archive
    is logged and leaves the store unchanged.
    """
    if store.exists():
        return set()
    try:
        if archive := find_archive(spark, archive_path):
            store.restore(archive)
        elif (packed_archive := PackedArchive(spark, archive_path)).contents():
            store.write(packed_archive.read())
        else:
            logger.warning(
                "There is no archive at %s; going on without one", archive_path
            )
    except (Py4JJavaError, PySparkException, JSONDecodeError) as error:
        logger.warning(
            "Cannot restore the archive at %s; going on without it: %s",
            archive_path,
            error,
        )
    return store.days()


def restore_and_backfill(
    store: DayStore,
    archive_path: str,
    feed: DataFrame,
    days: Iterable[date],
    days_per_write: int = DAYS_PER_WRITE,
    on_progress: ProgressCallback | None = None,
) -> dict[date, str]:
    """Restore from ``archive_path`` if the store does not exist, then backfill missing days.

    Returns the status of each requested day and of each day that this call ``restored``.
    """
    restored = dict.fromkeys(
        restore_store_if_missing(feed.sparkSession, store, archive_path), "restored"
    )
    return load_missing_days(store, feed, days, days_per_write, on_progress) | restored


def pack_days(
    archive: PackedArchive,
    feed: DataFrame,
    days: Iterable[date],
    days_per_write: int = DAYS_PER_WRITE,
) -> None:
    """Pack, in batches, the ``days`` that are missing from the archive or differ from the feed."""
    archive_fingerprints = archive.contents()
    feed_fingerprints = compute_day_fingerprints(_filter_by_file_days(feed, days))
    pending_counts = {
        day: fingerprint.rows
        for day, fingerprint in feed_fingerprints.items() - archive_fingerprints.items()
    }
    for batch in _batch_days(pending_counts, days_per_write):
        archive.pack(
            _filter_by_file_days(feed, batch),
            {day: feed_fingerprints[day] for day in batch},
        )


def summarise_store(store: DayStore, study: Study) -> DataFrame:
    """Return each stored day's origin and counts of well-formed rows, study events and meetings."""
    flagged = flag_events(store.read(["actor1countrycode", "eventcode"]), study.codes)
    is_in_study = in_groups("actor1countrycode", study.countries)
    counts = flagged.groupBy("file_day").agg(
        F.count("*").alias("stored_rows"),
        F.count_if(is_in_study).alias("events"),
        F.count_if(is_in_study & F.col("is_meeting")).alias("meetings"),
    )
    return store.origins().join(counts, "file_day", "left").fillna(0)


def build_day_status_table(
    spark: SparkSession, status: Mapping[date, str]
) -> DataFrame:
    """Return each day's load status as a DataFrame."""
    return create_local_dataframe(
        spark, sorted(status.items()), "file_day date, status string"
    )


def build_load_report(
    spark: SparkSession, store: DayStore, status: Mapping[date, str]
) -> DataFrame:
    """Return each day's load ``status`` with its ``stored_rows`` count from the store."""
    status_df = build_day_status_table(spark, status)
    return status_df.join(store.row_counts(status), "file_day", "left").fillna(
        0, ["stored_rows"]
    )


def repair_partial_days(store: DayStore, feed: DataFrame) -> DataFrame:
    """Overwrite each stored day that has fewer well-formed rows than the feed delivered for it."""
    days = sorted(store.days())
    stored_counts = (
        store.read([]).groupBy("file_day").agg(F.expr("count(*) AS rows_before"))
    )
    feed_counts = (
        _filter_by_file_days(feed, days)
        .groupBy(delivery_day().alias("file_day"))
        .agg(F.expr("count(*) AS feed_rows"))
    )
    actions = checkpoint(
        create_local_dataframe(
            feed.sparkSession, [(day,) for day in days], "file_day date"
        )
        .join(stored_counts, "file_day", "left")
        .join(feed_counts, "file_day", "left")
        .fillna(0)
        .withColumn("action", F.expr("if(feed_rows > rows_before, 'replaced', 'kept')"))
    )
    partial_days = [
        row.file_day for row in actions.filter("action = 'replaced'").collect()
    ]
    if partial_days:
        store.write(_filter_by_file_days(feed, partial_days))
    return actions.join(store.row_counts(partial_days), "file_day", "left").selectExpr(
        "file_day",
        "action",
        "rows_before",
        "coalesce(stored_rows, rows_before) AS rows_after",
    )


def parse_archive_lines(archive: Archive) -> DataFrame:
    """Parse archive lines into the union of all header columns, casting numbers and timestamps.

    Unparseable values become null and their rows are kept. Malformed lines populate only
    ``file_day`` and the ``QUARANTINE_COLUMNS``; the latter are null for well-formed lines.
    """
    header_names = (
        archive.day_files().selectExpr("explode(header_names) AS name").distinct()
    )
    columns = {"dateadded", "actor1countrycode", "eventcode", *_PARSERS}
    columns.update(row.name for row in header_names.collect())
    columns -= {"", "file_day", "event_day", "added_at", *QUARANTINE_COLUMNS}
    parsed = parse_lines(
        archive.checked_lines(), sorted(columns), "file_name", "line_id"
    )
    return parsed.select("file_day", "values.*", "damage.*").withColumns(
        {
            "event_day": event_day("dateadded"),
            "added_at": event_time("dateadded"),
            **{name: parse(F.col(name)) for name, parse in _PARSERS.items()},
        }
    )
