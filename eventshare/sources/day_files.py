"""A download directory of daily CSV files with headers, named ``<prefix>yyyyMMdd.csv``."""

import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import date
from posixpath import basename
from typing import TypeVar
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventshare.functions.dates import DAY_FILE_PREFIX, daily_file_name
from eventshare.runtime import create_local_dataframe, new_output_path
from eventshare.sources.archive import Archive, read_archive
from eventshare.sources.csv_lines import (
    check_lines,
    parse_lines,
    read_fields,
    with_header_names,
)
from eventshare.sources.files import HadoopFileSystem
from eventshare.sources.tables import create_stream_reader
from eventshare.spans import format_day_ranges

logger = logging.getLogger(__name__)

T = TypeVar("T")

_HEADER_READER_THREADS = 16


class MissingDaysError(FileNotFoundError):
    """Raised when one or more requested days have no file."""

    def __init__(self, days: Sequence[date]) -> None:
        super().__init__(
            f"No file for {len(days)} requested days: {format_day_ranges(days)}"
        )
        self.days = list(days)


def select_days(
    available: Mapping[date, T], days: Iterable[date] | None, skip_missing: bool
) -> dict[date, T]:
    """Filter ``available`` to the requested days, or return all entries if ``days`` is ``None``.

    Missing days raise ``MissingDaysError``, or log a warning if ``skip_missing`` is set.
    """
    requested_days = set(available if days is None else days)
    if missing_days := sorted(requested_days - set(available)):
        error = MissingDaysError(missing_days)
        if not skip_missing:
            raise error
        logger.warning("Skipping days. %s", error)
    return {day: entry for day, entry in available.items() if day in requested_days}


class HeaderCache:
    """Reads daily file headers concurrently and caches them by path."""

    def __init__(self, spark: SparkSession, files: HadoopFileSystem) -> None:
        self._spark, self._files = spark, files
        self._known: dict[str, tuple[str, str | None]] = {}

    def of(self, paths: Mapping[date, str]) -> DataFrame:
        """Return one header per day, read from its file or its directory's first part file."""
        uncached_paths = list(set(paths.values()) - set(self._known))
        with ThreadPoolExecutor(_HEADER_READER_THREADS) as pool:
            self._known.update(
                zip(uncached_paths, pool.map(self._read, uncached_paths))
            )
        headers = [(day, *self._known[path]) for day, path in paths.items()]
        schema = "file_day date, first_part string, header_line string"
        return with_header_names(create_local_dataframe(self._spark, headers, schema))

    def _read(self, path: str) -> tuple[str, str | None]:
        parts = self._files.glob(f"{path}/part-*") or [path]
        first_part = min(parts, key=lambda part: (len(part), part))
        return basename(first_part), self._files.first_line(first_part) or None


def skipped_lines(parsed_lines: DataFrame, copies: str = "1") -> DataFrame:
    """Count the malformed lines from :meth:`DayFiles.parse`, weighting each row by ``copies``."""
    return (
        parsed_lines.filter("damage IS NOT NULL")
        .groupBy("file_day", "damage.problem", "damage.line_text")
        .agg(F.expr(f"sum({copies}) - max(int(damage.may_be_header)) AS copies"))
        .filter("copies > 0")
    )


def _with_file_names(text_df: DataFrame) -> DataFrame:
    """Tag each line with its physical source file (``part``) and its daily ``file_name``."""
    parent_dir = (
        "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
    )
    return text_df.selectExpr(
        "value AS line_text",
        "_metadata.file_name AS part",
        f"if(startswith(_metadata.file_name, 'part-'), {parent_dir}, _metadata.file_name) AS file_name",
    )


class DayFiles:
    """The daily files in ``directory``. Names that do not match the pattern are ignored.

    A day too large for one task is stored as a directory of the same name, whose part files
    concatenate to the full file.
    """

    def __init__(
        self, spark: SparkSession, directory: str, prefix: str = DAY_FILE_PREFIX
    ) -> None:
        # Spark reports file names URL-encoded, so other characters would not match the listing.
        if quote(prefix, safe="") != prefix:
            raise ValueError(
                f"A prefix may hold only letters, digits and '_.-~', got {prefix!r}"
            )
        self._spark = spark
        self.folder = directory.rstrip("/")
        self._prefix = prefix
        self._files = HadoopFileSystem(spark, directory)
        self._headers = HeaderCache(spark, self._files)
        self._pattern = f"{self.folder}/{prefix}{'[0-9]' * 8}.csv"

    def paths(
        self, days: Iterable[date] | None = None, skip_missing: bool = False
    ) -> dict[date, str]:
        """Return the path for each requested day, defaulting to all days in the directory."""
        paths_by_day = {}
        for path in self._files.glob(self._pattern):
            with suppress(ValueError):
                paths_by_day[date.fromisoformat(path.removesuffix(".csv")[-8:])] = path
        return select_days(paths_by_day, days, skip_missing)

    def unpack(self, archive: Archive) -> None:
        """Extract the archived days missing from the directory, adding each file atomically."""
        existing_days = create_local_dataframe(
            self._spark, [(day,) for day in self.paths()], "file_day date"
        )
        missing_files = archive.day_files().join(existing_days, "file_day", "left_anti")
        if missing_files.isEmpty():
            return
        staging_dir = f"{self.folder}/_unpacking-{uuid.uuid4().hex}"
        files_to_unpack = archive.files.join(
            missing_files.select("file_name"), "file_name", "left_semi"
        )
        Archive(files_to_unpack, archive.lines, archive.prefix).unpack(staging_dir)
        self._files.discard_at_exit(staging_dir)
        for partition_dir in self._files.glob(f"{staging_dir}/file_day=*"):
            date_str = partition_dir.rpartition("=")[2].replace("-", "")
            parts = self._files.glob(f"{partition_dir}/part-*")
            source = parts[0] if len(parts) == 1 else partition_dir
            self._files.move(source, f"{self.folder}/{self._prefix}{date_str}.csv")

    def headers(self, paths: Mapping[date, str]) -> DataFrame:
        """Return the ``file_name`` and header of each of the given files."""
        file_name = daily_file_name("file_day", self._prefix)
        return self._headers.of(paths).withColumn("file_name", file_name)

    def lines(self, paths: Mapping[date, str]) -> DataFrame:
        """Read all lines of the given files, including headers."""
        text_df = self._spark.read.text(
            list(paths.values()), lineSep="\n", recursiveFileLookup=True
        )
        return _with_file_names(text_df)

    def stream_lines(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the lines of all daily files as the files arrive."""
        reader = create_stream_reader(self._spark, files_per_batch)
        return _with_file_names(
            reader.text(self._pattern, lineSep="\n", recursiveFileLookup=True)
        )

    def parse(self, lines: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Parse each line by its file's header into ``values``, or ``damage`` if malformed."""
        checked_lines = check_lines(lines.join(self.headers(self.paths()), "file_name"))
        may_be_header = "part = first_part AND line_text = coalesce(header_line, '')"
        return parse_lines(
            checked_lines, columns, F.expr(may_be_header).alias("may_be_header")
        )

    def read(
        self,
        columns: Sequence[str],
        days: Iterable[date] | None = None,
        skip_missing: bool = False,
    ) -> DataFrame:
        """Read ``file_day`` and ``columns`` (as strings), scanning only the requested days."""
        paths = self.paths(days, skip_missing)
        lines = self.lines(paths).join(self.headers(paths), "file_name")
        return read_fields(check_lines(lines), columns)


def open_downloads(
    spark: SparkSession,
    data_dir: str,
    download_dir: str | None,
    prefix: str = DAY_FILE_PREFIX,
) -> DayFiles:
    """Open ``download_dir`` as is, or unpack the archive into a new directory if none is given."""
    files = DayFiles(spark, download_dir or new_output_path(spark, "downloads"), prefix)
    if not download_dir:
        files.unpack(read_archive(spark, data_dir))
    elif not HadoopFileSystem(spark, download_dir).exists(download_dir):
        raise FileNotFoundError(f"There is no download folder {download_dir}")
    return files
