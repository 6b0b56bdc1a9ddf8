"""Helpers for running NumPy and Arrow code on size-bounded blocks inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventshare.runtime import new_output_path
from eventshare.sources.files import HadoopFileSystem

Batches = Iterable[pa.RecordBatch]
Columns = dict[str, Any]

BLOCK_BYTES = 1 << 18

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip file so that executors need not have it installed."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_output_path(spark, package_dir.name)}.zip"
    fs = HadoopFileSystem(spark, path)
    fs.write(path, buffer.getvalue())
    fs.discard_at_exit(path)
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches; it must yield column dicts matching ``schema``."""
    _ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to blocks of rows containing about ``block_bytes`` of ``text`` each."""
    return map_batches(
        df, lambda batches: map(func, split_text_blocks(batches, block_bytes)), schema
    )


def split_text_blocks(
    batches: Batches, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into blocks that exceed ``block_bytes`` by at most one text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from split_by_key(batch, lengths_to_offsets(sizes)[:-1] // block_bytes)


def split_by_key(batch: pa.RecordBatch, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of consecutive rows with the same key."""
    starts = np.flatnonzero(is_run_start(keys))
    for start, end in zip(starts, [*starts[1:], len(keys)]):
        yield batch.slice(start, end - start)


def batch_to_columns(batch: pa.RecordBatch) -> Columns:
    """Return a batch's columns as a dict keyed by column name."""
    return dict(zip(batch.schema.names, batch.columns))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate like ``np.unique``, but several times faster at high cardinality."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending with the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
