"""A Parquet table with exactly-once batch ingestion, at a cost proportional to the batch size."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventshare.runtime import create_local_dataframe
from eventshare.sources.revisions import (
    PartitionFolder,
    RevisionStore,
    due_for_compaction,
)

_SHARD_COLUMN = "shard"
_LABEL = "batch"

MAX_ROWS_PER_TASK = 500_000
FEWEST_ROWS_PER_TASK = 50_000
_KEY_BUCKETS = 4096
_SKEW_RATIO = 8


def merge_by_key(
    rows: DataFrame, key: Sequence[str], merge: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``merge`` to wide rows with a mostly unique ``key``, shuffling each row only once.

    A plain aggregation would first buffer and spill every input partition for a map-side combine
    that removes almost nothing. Instead, keys are counted by hash bucket and the rows are
    repartitioned directly into as many tasks as needed. Only skewed buckets are also merged before
    the shuffle, so that a hot key does not overload one task; this requires ``merge`` to preserve
    the schema.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(_KEY_BUCKETS))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    skew_threshold = max(FEWEST_ROWS_PER_TASK, _SKEW_RATIO * total_rows / _KEY_BUCKETS)
    if skewed_buckets := [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]:
        is_skewed = bucket.isin(skewed_buckets)
        rows = rows.filter(~is_skewed).unionByName(merge(rows.filter(is_skewed)))
    parallelism = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        total_rows // FEWEST_ROWS_PER_TASK,
    )
    return merge(
        rows.repartition(
            max(1, parallelism, ceil(total_rows / MAX_ROWS_PER_TASK)), *key
        )
    )


class BatchTable:
    """A table that appends each batch as a run of files and compacts small runs into later ones.

    ``merge`` combines multiple versions of a row into one. It is applied to every run on write, and
    on read to shards with more than one run, so it must give the same result whether runs are
    merged all at once or incrementally. Its input has an extra ``revision`` column, which is
    greater for newer runs. Without ``merge``, all rows are retained.

    ``shard`` is the partition expression: a non-null, low-cardinality date or integer, such as a
    month. Rows that need to be merged together must be in the same shard. Files are sorted by
    ``order`` to enable data skipping for filters on those columns.

    A large table should specify the ``key`` that its ``merge`` groups by, provided the merge does
    not use ``revision``, so that writes use :func:`merge_by_key`. If rows are evenly distributed,
    this way or otherwise, disable ``rebalance`` to avoid an extra shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        shard: Column | None = None,
        order: Sequence[str] = (),
        key: Sequence[str] = (),
        rebalance: bool = True,
    ) -> None:
        self._spark = spark
        self._revisions = RevisionStore(spark, root)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._merge = merge or (lambda rows: rows)
        self._shard = F.lit(0) if shard is None else shard
        self._order = order
        self._key = key
        self._rebalance = rebalance

    def read(self, prune_by: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally pruned to the shards that the rows of ``prune_by`` map to."""
        shards = self._revisions.current().partitions()
        if shards and prune_by is not None:
            shard_values = (
                prune_by.select(self._shard.cast("string")).distinct().collect()
            )
            shards = {
                value: shards[value] for (value,) in shard_values if value in shards
            }
        compacted_runs = [runs[0] for runs in shards.values() if len(runs) == 1]
        unmerged_runs = [
            run for runs in shards.values() if len(runs) > 1 for run in runs
        ]
        rows = self._scan(compacted_runs).drop("revision")
        if not unmerged_runs:
            return rows
        versions = self._scan(unmerged_runs)
        # Keys are unique within a run, so a map-side combine would not reduce the shuffle.
        return rows.union(
            self._merged(versions.repartition(*self._key) if self._key else versions)
        )

    def notes(self) -> dict:
        """Return the metadata committed with the batches, with the latest value for each key."""
        return self._revisions.current().notes

    def has(self, batch_id: int) -> bool:
        """Return whether this batch, or a later one, has already been committed."""
        return batch_id <= self.notes().get("last_batch", -1)

    def apply(
        self, batch: DataFrame, batch_id: int | None = None, **notes: object
    ) -> None:
        """Atomically commit a batch and its ``notes``, unless ``batch_id`` is already processed."""
        if batch_id is not None:
            if self.has(batch_id):
                return
            notes["last_batch"] = batch_id
        self._write(batch, due_for_compaction, notes)

    def compact(self) -> None:
        """Compact every shard into a single run, so that reads need no merging."""
        self._write(self._scan([]), lambda runs: runs if len(runs) > 1 else [], {})

    def superseded(self) -> list[str]:
        """Return the directories that readers no longer need, for a retention job to delete."""
        return self._revisions.superseded()

    def _scan(self, runs: list[PartitionFolder]) -> DataFrame:
        schema = StructType([*self._schema, StructField("revision", LongType())])
        if not runs:
            return create_local_dataframe(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(*(run.path for run in runs))

    def _merged(self, rows: DataFrame) -> DataFrame:
        return self._merge(rows).select(*self._schema.names)

    def _write(
        self,
        batch: DataFrame,
        select_runs: Callable[[list[PartitionFolder]], list[PartitionFolder]],
        notes: dict,
    ) -> None:
        with self._revisions.add(_LABEL) as (path, commit):
            runs_to_compact = [
                run
                for runs in commit.partitions().values()
                for run in select_runs(runs)
            ]
            revision = F.lit(commit.number).cast("long")
            rows = self._scan(runs_to_compact).union(
                batch.select(*self._schema.names, revision)
            )
            if self._key:
                merged = merge_by_key(rows.drop("revision"), self._key, self._merged)
            else:
                merged = self._merged(rows)
            merged = merged.withColumns(
                {"revision": revision, _SHARD_COLUMN: self._shard}
            )
            if self._rebalance:
                merged = merged.hint("rebalance", _SHARD_COLUMN)
            merged.sortWithinPartitions(_SHARD_COLUMN, *self._order).write.partitionBy(
                _SHARD_COLUMN
            ).parquet(path)
            commit.replace(runs_to_compact, self._revisions.written_to(path, _LABEL))
            commit.notes |= notes
