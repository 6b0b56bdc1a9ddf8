"""Streaming jobs that store raw feed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventshare.functions.dates import DAY_FILE_PREFIX, delivery_day
from eventshare.runtime import create_local_dataframe
from eventshare.sources.batch_tables import BatchTable, merge_by_key
from eventshare.sources.day_store import DayStore
from eventshare.sources.tables import FEED_SCHEMA
from eventshare.streaming.base import StreamJob

_STORED_SCHEMA = f"{FEED_SCHEMA}, file_day date"
_DELIVERY_KEY = ["globaleventid", "segment_ts"]


class DailyStoreStream(StreamJob):
    """Appends every row to the :class:`DayStore` at ``root``, which batch jobs can use as well."""

    def __init__(
        self, spark: SparkSession, root: str, prefix: str = DAY_FILE_PREFIX
    ) -> None:
        super().__init__(spark, root)
        self.store = DayStore(spark, root, prefix)

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.drop("file_day")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.append(batch_df, batch_id)

    def read(self) -> DataFrame:
        schema = StructType.fromDDL(FEED_SCHEMA)
        typed_cols = (F.col(field.name).try_cast(field.dataType) for field in schema)
        return self.store.read(schema.names).select(*typed_cols, "file_day")


class DistinctDeliveriesStream(StreamJob):
    """Appends deduplicated deliveries, no matter how late a duplicate arrives.

    Stateful deduplication would need unbounded state and would shuffle all duplicates of a delivery
    to one task. This job instead drops duplicates map-side and anti-joins against the target table.
    Duplicates share a segment timestamp, so only the micro-batch's time range is scanned. The
    deduplication, anti-join and write share a single shuffle on the delivery key.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        month = F.trunc("file_day", "month")
        self.table = BatchTable(
            spark,
            root,
            _STORED_SCHEMA,
            shard=month,
            order=["segment_ts"],
            rebalance=False,
        )

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn("file_day", delivery_day())

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        bounds = (
            batch_df.groupBy("file_day")
            .agg(F.min("segment_ts"), F.max("segment_ts"))
            .collect()
        )
        if not bounds:
            return
        days, min_timestamps, max_timestamps = zip(*bounds)
        days_df = create_local_dataframe(
            self.spark, [(day,) for day in days], "file_day date"
        )
        existing_df = (
            self.table.read(days_df)
            .filter(F.col("file_day").isin(*days))
            .filter(f"segment_ts >= TIMESTAMP_NTZ '{min(min_timestamps)}'")
            .filter(f"segment_ts <= TIMESTAMP_NTZ '{max(max_timestamps)}'")
        )
        deduplicated_df = merge_by_key(
            batch_df, _DELIVERY_KEY, lambda df: df.distinct()
        )
        self.table.apply(
            deduplicated_df.join(existing_df, _DELIVERY_KEY, "left_anti"), batch_id
        )

    def read(self) -> DataFrame:
        return self.table.read()
