"""Readers for the input tables, each a ``<table>.parquet`` file or folder in one data folder."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from eventshare.sources.files import HadoopFileSystem

FEED_SCHEMA = """
    globaleventid bigint, segment_ts timestamp_ntz, sqldate string,
    actor1name string, actor1countrycode string, actor1type1code string,
    actor2name string, actor2countrycode string, actor2type1code string,
    isrootevent string, eventcode string, eventrootcode string,
    nummentions string, numsources string, avgtone string,
    actiongeo_fullname string, dateadded string, sourceurl string
"""
PAGE_SCHEMA = "page_id bigint, url string, fetched_at timestamp_ntz, html string"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the named table exists in ``data_dir``."""
    return HadoopFileSystem(spark, data_dir).exists(f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, inferring the schema from its Parquet files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed, with one row per delivery of a news event."""
    return read_table(spark, data_dir, "feed_events")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the country ranking pages, with one row per fetch."""
    return read_table(spark, data_dir, "ranking_pages")


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a file stream reader limited to ``files_per_batch`` files per micro-batch, if set."""
    # By default, Spark silently ignores files over a week older than the latest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch is None:
        return reader
    return reader.option("maxFilesPerTrigger", files_per_batch)


def _stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str,
    files_per_batch: int | None,
) -> DataFrame:
    reader = create_stream_reader(spark, files_per_batch).schema(schema)
    # The file stream source rejects a single-file path but accepts a glob that matches one file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def stream_feed(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    """Read the feed table as a file stream."""
    return _stream_table(spark, data_dir, "feed_events", FEED_SCHEMA, files_per_batch)


def stream_pages(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    """Read the ranking pages table as a file stream."""
    return _stream_table(spark, data_dir, "ranking_pages", PAGE_SCHEMA, files_per_batch)


def require_columns(
    df: DataFrame, required_columns: Iterable[str], table_name: str
) -> None:
    """Fail fast with ``ValueError`` if ``df`` is missing a required column (case-insensitive)."""
    available_columns = {name.lower() for name in df.columns}
    missing_columns = [
        name for name in required_columns if name.lower() not in available_columns
    ]
    if missing_columns:
        raise ValueError(
            f"{table_name} lacks the needed columns: {', '.join(missing_columns)}"
        )
