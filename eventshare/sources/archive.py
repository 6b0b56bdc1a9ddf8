"""An archive of daily CSV files, stored as a table of files and a table of their lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventshare.functions.dates import DAY_FILE_PREFIX, day_of_file_name
from eventshare.functions.evaluation import evaluate_once
from eventshare.sources.csv_lines import check_lines, with_header_names
from eventshare.sources.files import HadoopFileSystem
from eventshare.sources.tables import has_table, read_table


@dataclass(frozen=True)
class Archive:
    """``files`` has (file_name, header_line) and ``lines`` has (line_id, file_name, line_text)."""

    files: DataFrame
    lines: DataFrame
    prefix: str = DAY_FILE_PREFIX

    def all_files(self) -> DataFrame:
        """Return all files with ``header_names`` and ``file_day`` (null for unrecognised names)."""
        file_day = evaluate_once(day_of_file_name("file_name", self.prefix))
        return with_header_names(self.files).withColumn("file_day", file_day)

    def day_files(self) -> DataFrame:
        """Return the files whose names parse to a valid date."""
        return self.all_files().filter("file_day IS NOT NULL")

    def checked_lines(self) -> DataFrame:
        """Return the lines of the daily files with their fields and any validation error."""
        return check_lines(self.lines.join(self.day_files(), "file_name"))

    def unpack(self, path: str) -> None:
        """Write each daily file unchanged to ``path/file_day=<day>/``.

        Lines are range-partitioned evenly, so a large file is written by many tasks. Concatenating
        the part files in name order reproduces the original. A file without a header starts with a
        blank line, so that its first row is never mistaken for one, or is empty if it has no lines
        either.
        """
        headerless_files = self.day_files().filter("header_line IS NULL")
        empty_days = [
            row.file_day for row in self._without_lines(headerless_files).collect()
        ]
        files = self.day_files().filter(~F.col("file_day").isin(empty_days))
        raw_header_expr = (
            "coalesce(header_line, '') || if(is_crlf, chr(13), '') AS line_text"
        )
        headers = files.selectExpr("file_day", raw_header_expr)
        lines = self.lines.join(files, "file_name").select(
            "file_day", "line_id", "line_text"
        )
        sort_order = [F.asc("file_day"), F.asc_nulls_first("line_id")]
        (
            lines.unionByName(headers, allowMissingColumns=True)
            .repartitionByRange(*sort_order)
            .sortWithinPartitions(*sort_order)
            .drop("line_id")
            .write.partitionBy("file_day")
            .text(path)
        )
        for day in empty_days:
            HadoopFileSystem(files.sparkSession, path).write(
                f"{path}/file_day={day}/part-00000.txt", b""
            )

    def _without_lines(self, files: DataFrame) -> DataFrame:
        non_empty_files = (
            self.lines.join(files, "file_name", "left_semi")
            .select("file_name")
            .distinct()
        )
        return files.join(non_empty_files, "file_name", "left_anti")


def read_archive(spark: SparkSession, data_dir: str) -> Archive:
    """Read the archive tables from ``data_dir``."""
    return Archive(
        read_table(spark, data_dir, "archive_files"),
        read_table(spark, data_dir, "archive_lines"),
    )


def find_archive(spark: SparkSession, data_dir: str) -> Archive | None:
    """Read the archive from ``data_dir``, or return ``None`` if it does not exist."""
    return (
        read_archive(spark, data_dir)
        if has_table(spark, data_dir, "archive_files")
        else None
    )
