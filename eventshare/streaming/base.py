"""Base class for starting and resuming streaming jobs and reading their output."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """A streaming job that maintains its output under ``root`` and resumes from its checkpoint.

    The checkpoint is stored inside ``root`` because batch IDs are only valid for the table they
    were applied to. No job sets a watermark: rows can arrive months late and must still be counted.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    @abstractmethod
    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. After a restart, the last one may be replayed with the same ID."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with the trigger interval ``every``, such as ``"15 minutes"``.

        Without an interval, process all available input and stop.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self._transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply)
            .option("checkpointLocation", f"{self.root}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def run(self, stream_df: DataFrame, every: str | None = None) -> DataFrame:
        """Start the query, wait for it to terminate, and return the result."""
        query = self.start(stream_df, every)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()
