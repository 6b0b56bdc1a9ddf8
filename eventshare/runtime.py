"""Shared storage, checkpointing and size-checked broadcast helpers that tolerate executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventshare.sources.files import HadoopFileSystem

BROADCAST_ROW_LIMIT = 500_000

_MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Maps each session to its original writer limit and the limits requested by its active writes.
_running_writes: dict[SparkSession, tuple[str, list[int]]] = {}
_running_writes_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder, which goes
    when the application ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="eventshare-")
        HadoopFileSystem(spark, shared_dir).discard_at_exit(shared_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory to use as a default output location."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory to avoid recomputing it downstream."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame) -> DataFrame:
    """Materialise ``frame`` as a Parquet table that is deleted when the application exits.

    This has slightly more startup overhead than :func:`checkpoint`, but pays off for large
    DataFrames and in loops: downstream steps can prune columns and plan joins from the actual
    table size instead of a compounded estimate.
    """
    spark = frame.sparkSession
    path = new_output_path(spark, "stage")
    frame.write.parquet(path)
    HadoopFileSystem(spark, path).discard_at_exit(path)
    return spark.read.schema(frame.schema).parquet(path)


def broadcast_if_small(frame: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``rows`` is within ``BROADCAST_ROW_LIMIT``.

    ``rows`` is an upper bound on its row count. Larger DataFrames are left to a shuffle join.
    """
    return F.broadcast(frame) if rows <= BROADCAST_ROW_LIMIT else frame


def repartition_across_cores(frame: DataFrame) -> DataFrame:
    """Ensure at least one partition per core, for inputs that are small but expensive per row."""
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(parallelism)
        if frame.rdd.getNumPartitions() < parallelism
        else frame
    )


def limit_arrow_batches(spark: SparkSession, size: int) -> None:
    """Limit Arrow batches sent to Python workers to about ``size`` bytes, unless a limit is set.

    Spark reads the limit only at execution time, so it stays set for the rest of the session.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, size)


@contextmanager
def open_files(spark: SparkSession, most: int) -> Iterator[None]:
    """Allow up to ``most`` concurrent file writers per task in a partitioned write.

    Otherwise each task first sorts its rows by partition, which spills to disk on large inputs.
    Concurrent writes in a session share the highest limit, and the last to finish restores the
    original setting.
    """
    with _running_writes_lock:
        original_limit, active_limits = _running_writes.setdefault(
            spark, (spark.conf.get(_MAX_WRITERS_KEY), [])
        )
        # Add one because Spark falls back to sorting as soon as the limit is reached.
        active_limits.append(most + 1)
        spark.conf.set(_MAX_WRITERS_KEY, max(active_limits))
    try:
        yield
    finally:
        with _running_writes_lock:
            active_limits.remove(most + 1)
            if not active_limits:
                del _running_writes[spark]
            spark.conf.set(_MAX_WRITERS_KEY, max(active_limits, default=original_limit))


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a local relation from a few metadata rows, so the optimizer knows its exact size."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if not rows:
        return spark.createDataFrame([], schema).limit(0)
    return spark.createDataFrame(pa.table(dict(zip(schema.names, zip(*rows)))), schema)
