"""ORC storage for a tokenized corpus, sorted by document id.

ORC stores token ids with integer run-length encoding. Files are split into stripes that tasks can
read independently. Each stripe has a row index and Bloom filters on ``doc_id``, so lookups can skip
files, stripes and row groups using metadata alone.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventshare.llm.documents import DOCUMENT_KEY, select_texts
from eventshare.llm.tasks import Batches, Columns, map_batches, split_text_blocks
from eventshare.llm.tokens import Vocabulary
from eventshare.runtime import broadcast_if_small

_ROW_SCHEMA = (
    "doc_id long, shard int, shard_offset long, n_tokens long, token_ids array<int>"
)
_SHARD_SCHEMA = "shard int, shard_start long"


@dataclass(frozen=True)
class StripeLayout:
    """ORC writer settings: stripe size, row index stride and Bloom filter false positive rate."""

    stripe_bytes: int = 16 << 20
    index_stride: int = 1_000
    false_positives: float = 0.01

    def writer_options(self) -> dict[str, str | int | float]:
        return {
            "compression": "zstd",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": min(self.index_stride, 5_000),
            "orc.create.index": "true",
            "orc.row.index.stride": self.index_stride,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.false_positives,
        }


class TokenStore:
    """A directory containing ``tokens`` (one ORC file per shard) and ``shards`` (start offsets)."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self.tokens_path = f"{root}/tokens"
        self._shards_path = f"{root}/shards"

    def write(
        self,
        documents: DataFrame,
        vocabulary: Vocabulary,
        layout: StripeLayout = StripeLayout(),
    ) -> None:
        """Tokenize ``documents`` and write them to the store, which must not already exist.

        Null or empty text is encoded as just the end-of-document token. Every row is stored: null
        ids sort first, and rows with the same id are ordered by text digest. Empty input produces
        an empty store. The store is readable only after the write completes.
        """

        def encode_partition(batches: Batches) -> Iterator[Columns]:
            shard = TaskContext.get().partitionId()
            tokens_written = 0
            for block in split_text_blocks(batches):
                ids = vocabulary.encode(block["text"])
                offsets = ids.offsets.to_numpy().astype(np.int64)
                yield {
                    "doc_id": block["doc_id"],
                    "shard": np.full(len(ids), shard),
                    "shard_offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": ids,
                }
                tokens_written += offsets[-1]

        # Break ties by input partition so that a skewed key can be spread across several shards.
        sorted_texts = select_texts(
            documents, F.spark_partition_id().alias("origin")
        ).sort(*DOCUMENT_KEY, "origin")
        tokens = map_batches(sorted_texts, encode_partition, _ROW_SCHEMA)
        tokens.write.options(**layout.writer_options()).orc(self.tokens_path)

        shard_sizes = self._rows().groupBy("shard").agg(F.sum("n_tokens").alias("size"))
        shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
        shard_sizes.select("shard", shard_start.alias("shard_start")).write.orc(
            self._shards_path
        )

    def read(self) -> DataFrame:
        """Read each document's ``doc_id``, corpus offset ``start``, ``n_tokens`` and ``token_ids``."""
        shards = self._spark.read.schema(_SHARD_SCHEMA).orc(self._shards_path)
        tokens = self._rows().join(broadcast_if_small(shards, shards.count()), "shard")
        start_expr = "shard_start + shard_offset AS start"
        return tokens.selectExpr("doc_id", start_expr, "n_tokens", "token_ids")

    def lookup(self, doc_ids: Sequence[int]) -> DataFrame:
        """Filter :meth:`read` to ``doc_ids``, using predicate pushdown to skip row groups."""
        return self.read().filter(F.col("doc_id").isin(*doc_ids))

    def _rows(self) -> DataFrame:
        return self._spark.read.schema(_ROW_SCHEMA).orc(self.tokens_path)
