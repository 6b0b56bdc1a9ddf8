"""Named result tables that are published and replaced atomically."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventshare.runtime import create_local_dataframe, new_output_path, open_files
from eventshare.sources.revisions import RevisionStore

logger = logging.getLogger(__name__)

_LABEL = "results"
_TABLE_COLUMN = "result_table"


class ResultStore:
    """A job's Parquet output tables under ``root``, which defaults to a new shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self._spark = spark
        self._revisions = RevisionStore(
            spark, root or new_output_path(spark, "results")
        )

    def publish(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write all ``tables`` atomically and return DataFrames backed by the written files."""
        with self._publication(tables) as path:

            @inheritable_thread_target(self._spark)
            def write_table(name: str) -> None:
                tables[name].write.parquet(f"{path}/{name}")

            with ThreadPoolExecutor(len(tables)) as pool:
                list(pool.map(write_table, tables))
        return {name: self.read(name) for name in tables}

    def publish_sorted_out(
        self,
        df: DataFrame,
        table_name: Column,
        columns: Mapping[str, Sequence[str]],
        split_by: Sequence[str] = (),
    ) -> None:
        """Evaluate ``df`` once and route each row to the table named by ``table_name``.

        ``columns`` maps each table to its columns, and ``split_by`` lists the partition columns.
        """
        with self._publication(
            {name: df.select(*cols) for name, cols in columns.items()}
        ) as path:
            writer = df.withColumn(_TABLE_COLUMN, table_name).write.partitionBy(
                _TABLE_COLUMN, *split_by
            )
            # Concurrent Parquet writers hold large buffers, so sort instead for many partitions.
            with nullcontext() if split_by else open_files(self._spark, len(columns)):
                writer.parquet(path)

    def exists(self) -> bool:
        """Return whether any results have been published."""
        return self._revisions.current().number > 0

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest published revision."""
        commit = self._revisions.current()
        if name not in commit.notes:
            raise FileNotFoundError(
                f"No table {name} is published in {self._revisions.root}"
            )
        schema = StructType.fromJson(commit.notes[name])
        if name not in commit.partitions():
            return create_local_dataframe(self._spark, [], schema)
        (folder,) = commit.partitions()[name]
        return self._spark.read.schema(schema).parquet(folder.path).to(schema)

    def superseded(self) -> list[str]:
        """List table paths from earlier revisions for a retention job to delete."""
        return self._revisions.superseded()

    @contextmanager
    def _publication(self, tables: Mapping[str, DataFrame]) -> Iterator[str]:
        with self._revisions.add(_LABEL) as (path, commit):
            yield path
            commit.folders = self._revisions.written_to(path, _LABEL)
            commit.notes = {
                name: tables[name].schema.toNullable().jsonValue() for name in tables
            }
        logger.info("Published %s in %s", ", ".join(tables), path)
