"""A store of daily CSV files with atomic writes."""

import csv
import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import date
from functools import cached_property, reduce
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from eventshare.functions.dates import DAY_FILE_PREFIX, delivery_day
from eventshare.runtime import create_local_dataframe, open_files
from eventshare.sources.archive import Archive
from eventshare.sources.csv_lines import check_lines, read_fields
from eventshare.sources.day_files import DayFiles, HeaderCache, select_days
from eventshare.sources.revisions import (
    PartitionFolder,
    RevisionStore,
    due_for_compaction,
)
from eventshare.spans import format_day_ranges

logger = logging.getLogger(__name__)

# Spark's defaults would trim spaces, treat backslashes as escapes and truncate to milliseconds.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    # Values may contain line breaks, so files are not splittable and must be kept small.
    "maxRecordsPerFile": 400_000,
}
CSV_READ_OPTIONS = {**_CSV_DIALECT, "multiLine": True, "enforceSchema": False}

MIN_ROWS_PER_FILE = 2_000
TARGET_ROWS_PER_FILE = 20_000
MAX_OPEN_PARTITIONS = 1_000

_DOWNLOADED = "download"
_RESTORED = "archive"
_WRITTEN = "feed"
_STREAMED = "stream"
_ORIGINS = {
    _DOWNLOADED: "downloaded",
    _RESTORED: "restored",
    _WRITTEN: "loaded",
    _STREAMED: "streamed",
}


def repartition_by_day(events: DataFrame) -> DataFrame:
    """Add ``file_day`` and rebalance on it, so small days get one file and large days several."""
    return events.withColumn("file_day", delivery_day()).hint("rebalance", "file_day")


def _try_partition_without_shuffle(events: DataFrame) -> DataFrame | None:
    """Return the events partitioned for a shuffle-free write, or ``None`` if a shuffle is needed.

    Each task writes one file per day it holds. If those files would be too small, the input is
    coalesced, unless that would leave cores idle or give a task too many open files.
    """
    partition_id = F.spark_partition_id().alias("task")
    day = delivery_day().alias("day")
    row_count, file_count, day_count, max_days_per_task = (
        events.groupBy(partition_id, day)
        .agg(F.count("*").alias("events"))
        .withColumn("days", F.count("day").over(Window.partitionBy("task")))
        .selectExpr("sum(events)", "count(day)", "count(DISTINCT day)", "max(days)")
        .first()
    )
    if not file_count or max_days_per_task > MAX_OPEN_PARTITIONS:
        return None
    if row_count >= MIN_ROWS_PER_FILE * file_count:
        return events
    parallelism = events.sparkSession.sparkContext.defaultParallelism
    rows_per_file = row_count // (parallelism * day_count)
    if rows_per_file < MIN_ROWS_PER_FILE or day_count > MAX_OPEN_PARTITIONS:
        return None
    return events.coalesce(parallelism * max(1, rows_per_file // TARGET_ROWS_PER_FILE))


def _write_csv(events: DataFrame, path: str) -> None:
    """Write events as CSV partitioned by day, shuffling only if the days are too fragmented."""
    unshuffled_events = _try_partition_without_shuffle(events)
    if unshuffled_events is None:
        repartition_by_day(events).write.partitionBy("file_day").options(
            **CSV_WRITE_OPTIONS
        ).csv(path)
        return
    events_with_day = unshuffled_events.withColumn("file_day", delivery_day())
    with open_files(events.sparkSession, MAX_OPEN_PARTITIONS):
        events_with_day.write.partitionBy("file_day").options(**CSV_WRITE_OPTIONS).csv(
            path
        )


class DayStore:
    """Events from all ingestion sources, stored under ``root`` and partitioned by day.

    A day is either one or more ``file_day=<day>`` directories in revisions, or a downloaded
    ``<prefix>yyyyMMdd.csv`` file directly under ``root``. Downloaded and restored days are kept
    raw, including malformed lines, and are parsed line by line. Days written from the feed or by a
    stream are well-formed CSV and are read with Spark's CSV reader.
    """

    def __init__(
        self, spark: SparkSession, root: str, prefix: str = DAY_FILE_PREFIX
    ) -> None:
        self._spark = spark
        self._revisions = RevisionStore(spark, root)
        self._downloads = DayFiles(spark, root, prefix)
        self._headers = HeaderCache(spark, self._revisions.files)

    def exists(self) -> bool:
        """Return whether the store has a committed write or any downloaded files."""
        return self._revisions.current().number > 0 or bool(self._downloaded)

    def days(self) -> set[date]:
        """Return the stored days without opening their data files."""
        return set(self._folders())

    def origins(self) -> DataFrame:
        """Return each stored day's initial ``origin`` and whether it was later ``repaired``."""
        first_labels = self._revisions.current().notes.get("first_labels", {})
        rows = [
            (
                day,
                _ORIGINS[first_labels.get(str(day), folders[0].label)],
                str(day) in first_labels,
            )
            for day, folders in self._folders().items()
        ]
        return create_local_dataframe(
            self._spark, rows, "file_day date, origin string, repaired boolean"
        )

    def superseded(self) -> list[str]:
        """Return the directories of replaced days, for a retention job to delete."""
        return self._revisions.superseded()

    def restore(self, archive: Archive) -> None:
        """Store the archive's daily files unchanged."""
        self._replace_days(_RESTORED, archive.unpack)

    def write(self, events: DataFrame) -> None:
        """Write feed rows by ``file_day``, overwriting only the affected partitions."""
        self._replace_days(_WRITTEN, lambda path: _write_csv(events, path))

    def append(self, events: DataFrame, batch_id: int) -> None:
        """Append a micro-batch of feed rows by day, unless ``batch_id`` is already processed.

        Fully loaded days may already contain these rows, so they are skipped; a repair brings them
        up to date. A streamed day's small files are compacted as it grows.
        """
        if batch_id <= self._revisions.current().notes.get("last_batch", -1):
            return
        day_folders = self._folders()
        full_load_days = [
            day for day, folders in day_folders.items() if folders[0].label != _STREAMED
        ]
        if full_load_days:
            logger.info(
                "Not appending to days that were stored whole: %s",
                format_day_ranges(full_load_days),
            )
            events = events.filter(~delivery_day().isin(full_load_days))
        runs_to_compact = [
            run
            for day in day_folders.keys() - full_load_days
            for run in due_for_compaction(day_folders[day])
        ]
        if runs_to_compact:
            events = events.union(
                self._scan_csv(runs_to_compact, events.schema).drop("file_day")
            )
        with self._revisions.add(_STREAMED) as (path, commit):
            _write_csv(events, path)
            commit.replace(runs_to_compact, self._revisions.written_to(path, _STREAMED))
            commit.notes["last_batch"] = batch_id

    def read(
        self,
        columns: Sequence[str],
        days: Iterable[date] | None = None,
        skip_missing: bool = False,
    ) -> DataFrame:
        """Read ``file_day`` and ``columns`` (as strings, matched by header) of well-formed rows.

        Only the requested days are scanned. A missing day raises ``MissingDaysError``, or is
        logged and skipped if ``skip_missing`` is set.
        """
        folders = self._locate(days, skip_missing)
        parsed_dfs = (
            read_fields(check_lines(lines), columns)
            for lines in self._saved_lines(folders)
        )
        return reduce(DataFrame.union, parsed_dfs, self._read_written(folders, columns))

    def row_counts(self, days: Iterable[date]) -> DataFrame:
        """Count all rows after the header as ``stored_rows`` for each given day that is stored."""
        folders = self._locate(self.days().intersection(days), skip_missing=False)
        rows = self._read_written(folders, [])
        counts = rows.groupBy("file_day").agg(F.expr("count(*) AS stored_rows"))
        for lines in self._saved_lines(folders):
            counts = counts.union(lines.groupBy("file_day").agg(F.expr("count(*) - 1")))
        return counts

    @cached_property
    def _downloaded(self) -> dict[date, list[PartitionFolder]]:
        paths = self._downloads.paths().items()
        return {
            day: [PartitionFolder(path, _DOWNLOADED, str(day), size=0)]
            for day, path in paths
        }

    def _folders(self) -> dict[date, list[PartitionFolder]]:
        partitions = self._revisions.current().partitions().items()
        return self._downloaded | {
            date.fromisoformat(day): folders for day, folders in partitions
        }

    def _locate(
        self, days: Iterable[date] | None, skip_missing: bool
    ) -> list[PartitionFolder]:
        day_folders = select_days(self._folders(), days, skip_missing)
        return [folder for folders in day_folders.values() for folder in folders]

    def _replace_days(self, label: str, write_fn: Callable[[str], None]) -> None:
        with self._revisions.add(label) as (path, commit):
            write_fn(path)
            new_folders = self._revisions.written_to(path, label)
            days = {folder.partition for folder in new_folders}
            first_labels = commit.notes.setdefault("first_labels", {})
            for existing_folder, *_ in self._folders().values():
                if existing_folder.partition in days:
                    first_labels.setdefault(
                        existing_folder.partition, existing_folder.label
                    )
            commit.replace(
                (old for old in commit.folders if old.partition in days), new_folders
            )

    def _saved_lines(self, folders: list[PartitionFolder]) -> Iterator[DataFrame]:
        """Yield the raw lines of downloaded days, then of restored days, joined to their headers."""
        downloaded_paths, restored_paths = (
            {
                date.fromisoformat(day): path
                for path, label, day, _ in folders
                if label == source_label
            }
            for source_label in (_DOWNLOADED, _RESTORED)
        )
        if downloaded_paths:
            lines = self._downloads.lines(downloaded_paths)
            yield lines.join(self._downloads.headers(downloaded_paths), "file_name")
        if restored_paths:
            reader = self._spark.read.options(
                basePath=self._revisions.root, lineSep="\n"
            )
            text_df = reader.schema("value string, file_day date").text(
                list(restored_paths.values())
            )
            lines = text_df.selectExpr("file_day", "value AS line_text")
            yield lines.join(self._headers.of(restored_paths), "file_day")

    def _by_header(
        self, folders: Iterable[PartitionFolder]
    ) -> dict[str, list[PartitionFolder]]:
        """Group folders by header, reading one file per revision since its files share a header."""
        fs = self._revisions.files
        revision_headers: dict[str, str] = {}
        groups: dict[str, list[PartitionFolder]] = {}
        for folder in folders:
            revision_dir = dirname(folder.path)
            if revision_dir not in revision_headers:
                revision_headers[revision_dir] = fs.first_line(
                    fs.glob(f"{folder.path}/part-*")[0]
                )
            groups.setdefault(revision_headers[revision_dir], []).append(folder)
        return groups

    def _scan_csv(
        self, folders: Iterable[PartitionFolder], fields: Iterable[StructField]
    ) -> DataFrame:
        schema = StructType([*fields, StructField("file_day", DateType())])
        reader = self._spark.read.options(
            basePath=self._revisions.root, **CSV_READ_OPTIONS
        )
        return (
            reader.schema(schema)
            .csv([folder.path for folder in folders])
            .drop("revision")
        )

    def _read_written(
        self, folders: Iterable[PartitionFolder], columns: Sequence[str]
    ) -> DataFrame:
        null_string = F.lit(None).cast("string")
        rows = create_local_dataframe(self._spark, [], "file_day date")
        rows = rows.select("file_day", *(null_string.alias(name) for name in columns))
        written_folders = (
            folder for folder in folders if folder.label in (_WRITTEN, _STREAMED)
        )
        for header, group in self._by_header(written_folders).items():
            header_names = next(csv.reader([header]))
            group_df = self._scan_csv(
                group, (StructField(name, StringType()) for name in header_names)
            )
            available_columns = {name.lower() for name in header_names}
            projection = (
                name if name.lower() in available_columns else null_string
                for name in columns
            )
            rows = rows.union(group_df.select("file_day", *projection))
        return rows
