"""Intermediate tables on shared storage that truncate lineage and survive executor loss."""

from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from eventshare.runtime import new_output_path
from eventshare.sources.files import HadoopFileSystem

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write_and_release_shuffles(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back, releasing shuffle files that won't be reused."""
    spark = df.sparkSession
    original_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_setting)
    return spark.read.schema(df.schema).parquet(path)


def materialise_table(df: DataFrame) -> DataFrame:
    """Eagerly materialise ``df`` as a table that is deleted when the application exits."""
    path = new_output_path(df.sparkSession, "table")
    table = _write_and_release_shuffles(df, path)
    HadoopFileSystem(df.sparkSession, path).discard_at_exit(path)
    return table


class ScratchDirectory:
    """Temporary directory for one operator's intermediate tables, deleted on context exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = new_output_path(spark, "scratch")
        self._files = HadoopFileSystem(spark, self._folder)
        self._numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._files.discard(self._folder)

    def table(self, df: DataFrame) -> DataFrame:
        """Eagerly materialise ``df`` as a table that is readable until the context exits."""
        return _write_and_release_shuffles(df, f"{self._folder}/{next(self._numbers)}")
