"""A compressed archive of daily feed files that other users can bootstrap their store from."""

import csv
import gzip
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eventshare.functions.dates import daily_file_name, delivery_day
from eventshare.runtime import create_local_dataframe
from eventshare.sources.day_store import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS
from eventshare.sources.revisions import PartitionFolder, RevisionStore
from eventshare.spans import format_day_ranges

_LABEL = "packed"


class DayFingerprint(NamedTuple):
    """Row count and order-independent checksum of one day's data."""

    rows: int
    checksum: int


def _cast_to_strings(events: DataFrame) -> DataFrame:
    """Cast all data columns to strings and append each row's target ``file_name``."""
    string_cols = (
        events[name].cast("string") for name in events.drop("file_day").columns
    )
    return events.select(
        *string_cols, daily_file_name(delivery_day()).alias("file_name")
    )


def _parse_file_day(file_name: str) -> date:
    return date.fromisoformat(file_name.removesuffix(".csv")[-8:])


def _collect_fingerprints(df: DataFrame) -> dict[date, DayFingerprint]:
    hash_cols = (
        F.coalesce(df[name], F.lit("")) for name in df.drop("file_name").columns
    )
    checksum = F.sum(F.xxhash64(*hash_cols).cast("decimal(28, 0)"))
    stats = df.groupBy("file_name").agg(F.count("*"), checksum).collect()
    return {
        _parse_file_day(name): DayFingerprint(row_count, int(total))
        for name, row_count, total in stats
    }


def compute_day_fingerprints(events: DataFrame) -> dict[date, DayFingerprint]:
    """Return a fingerprint per delivery day. As in CSV, empty strings and nulls are equivalent."""
    return _collect_fingerprints(_cast_to_strings(events))


def _compress_header(columns: Sequence[str]) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(columns)
    return gzip.compress(buffer.getvalue().encode(), mtime=0)


class PackedArchive:
    """Gzipped daily files under ``root``, which need not exist yet.

    Each day is a ``file_name=events_yyyyMMdd.csv`` partition folder of gzip members: a header,
    followed by one part file per write task. Concatenated in name order, they decompress to a
    single CSV file, so users without Spark can read it with ``zcat folder/*``.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._revisions = RevisionStore(spark, root)

    def contents(self) -> dict[date, DayFingerprint]:
        """Return the verified fingerprint of each committed day."""
        metadata = self._revisions.current().notes
        return {
            _parse_file_day(name): DayFingerprint(*entry["contents"])
            for name, entry in metadata.items()
        }

    def pack(self, events: DataFrame, expected: Mapping[date, DayFingerprint]) -> None:
        """Add or overwrite the days in ``events`` if the written data matches ``expected``."""
        string_df = _cast_to_strings(events)
        columns = string_df.drop("file_name").columns
        with self._revisions.add(_LABEL) as (path, commit):
            writer = string_df.hint("rebalance", "file_name").write.partitionBy(
                "file_name"
            )
            writer.options(**CSV_WRITE_OPTIONS).csv(
                path, header=False, compression="gzip"
            )
            written = self._revisions.written_to(path, _LABEL)
            actual = (
                _collect_fingerprints(self._unpack(written, columns)) if written else {}
            )
            if mismatched_days := {day for day, _ in actual.items() ^ expected.items()}:
                raise OSError(
                    f"These days do not unpack to their rows: {format_day_ranges(mismatched_days)}"
                )

            header = _compress_header(columns)
            for folder in written:
                self._revisions.files.write(f"{folder.path}/header.csv.gz", header)
                fingerprint = actual[_parse_file_day(folder.partition)]
                commit.notes[folder.partition] = {
                    "columns": columns,
                    "contents": fingerprint,
                }
            partitions = {folder.partition for folder in written}
            commit.replace(
                (old for old in commit.folders if old.partition in partitions), written
            )

    def read(self) -> DataFrame:
        """Read a non-empty archive. All columns except ``segment_ts`` are strings."""
        commit = self._revisions.current()
        folders_by_header: dict[tuple[str, ...], list[PartitionFolder]] = {}
        for folder in commit.folders:
            columns = tuple(commit.notes[folder.partition]["columns"])
            folders_by_header.setdefault(columns, []).append(folder)
        dfs = (
            self._unpack(folders, columns)
            for columns, folders in folders_by_header.items()
        )
        combined_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), dfs
        )
        segment_ts = F.col("segment_ts").cast("timestamp_ntz")
        return combined_df.withColumn("segment_ts", segment_ts).drop("file_name")

    def index(self) -> DataFrame:
        """Return file and row counts per range of consecutive committed days within a month."""
        row_counts = [
            (day, fingerprint.rows) for day, fingerprint in self.contents().items()
        ]
        month = F.trunc("file_day", "month")
        row_number = F.row_number().over(Window.partitionBy(month).orderBy("file_day"))
        return (
            create_local_dataframe(
                self._spark, row_counts, "file_day date, day_rows long"
            )
            .withColumn("run", F.struct(month, F.dayofmonth("file_day") - row_number))
            .groupBy("run")
            .agg(
                F.expr("min(file_day) AS first_day"),
                F.expr("max(file_day) AS last_day"),
                F.expr("count(*) AS day_files"),
                F.expr("sum(day_rows) AS stored_rows"),
            )
            .drop("run")
        )

    def _unpack(
        self, folders: Iterable[PartitionFolder], columns: Sequence[str]
    ) -> DataFrame:
        schema = StructType(
            [StructField(name, StringType()) for name in (*columns, "file_name")]
        )
        reader = self._spark.read.options(
            basePath=self._revisions.root, **CSV_READ_OPTIONS
        )
        paths = [folder.path for folder in folders]
        return reader.csv(paths, schema, header=False, pathGlobFilter="part-*").drop(
            "revision"
        )
