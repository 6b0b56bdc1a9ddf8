"""Temperature sampling: flatten the sources' token shares, and sample documents to match them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventshare.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    select_texts,
    select_row_structs,
)
from eventshare.llm.scratch import ScratchDirectory, materialise_table
from eventshare.llm.tasks import Columns, batch_to_columns, map_texts
from eventshare.llm.tokens import Vocabulary
from eventshare.runtime import repartition_across_cores

_BISECTION_ITERATIONS = 60


@dataclass(frozen=True)
class MixtureConfig:
    """Targets and limits for the source mixture.

    ``entropy`` is the target entropy of the weights, as a fraction of that of uniform weights. The
    mixture has ``budget`` times the corpus's tokens. No source is read more than ``max_epochs``
    times, even if the entropy then misses its target. Documents are sampled in blocks of about
    ``block_tokens`` tokens.
    """

    entropy: float = 0.98
    budget: float = 1.0
    max_epochs: float = 4.0
    block_tokens: int = 16_384
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.entropy <= 1:
            raise ValueError("The entropy is a share between 0 and 1")
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError("The budget must be positive and no more than max_epochs")
        if self.block_tokens < 1:
            raise ValueError("A block needs at least one token")


def _bisect(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Return the value closest to ``target`` that satisfies ``predicate``.

    The predicate must be monotone and hold at ``feasible``.
    """
    if predicate(target):
        return target
    for _ in range(_BISECTION_ITERATIONS):
        midpoint = (feasible + target) / 2
        feasible, target = (
            (midpoint, target) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible


def choose_exponent(
    shares: np.ndarray, source_counts: np.ndarray, mixture: MixtureConfig
) -> float:
    """Choose the exponent in [0, 1], given each distinct token share and its number of sources.

    A lower exponent increases both the entropy and the epochs of the smallest source. Returns the
    largest that reaches the target entropy or, if that would exceed ``max_epochs``, the smallest
    that stays within the limit.
    """

    def compute_weights(exponent: float) -> np.ndarray:
        return shares**exponent / (source_counts @ shares**exponent)

    def meets_entropy_target(exponent: float) -> bool:
        weights = compute_weights(exponent)
        return -(
            source_counts @ (weights * np.log(weights))
        ) >= mixture.entropy * np.log(source_counts.sum())

    def is_within_epoch_limit(exponent: float) -> bool:
        return (
            mixture.budget * (compute_weights(exponent) / shares).max()
            <= mixture.max_epochs
        )

    return max(
        _bisect(meets_entropy_target, 0.0, 1.0),
        _bisect(is_within_epoch_limit, 1.0, 0.0),
    )


def compute_source_budgets(totals: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``budget`` columns, computed from ``source_tokens``."""
    # Safe to collect: n tokens give fewer than sqrt(2n) distinct totals, for any number of sources.
    histogram = totals.groupBy("source_tokens").count().toArrow()
    token_totals, source_counts = (column.to_numpy() for column in histogram.columns)
    corpus_tokens = max(int(token_totals @ source_counts), 1)
    exponent = (
        choose_exponent(token_totals / corpus_tokens, source_counts, mixture)
        if len(token_totals)
        else 1.0
    )
    normaliser = float(source_counts @ (token_totals / corpus_tokens) ** exponent)
    weight = F.pow(F.col("source_tokens") / corpus_tokens, exponent) / normaliser
    target_tokens = F.round(weight * mixture.budget * corpus_tokens).cast("long")
    budget = F.least(
        target_tokens, F.floor(F.col("source_tokens") * mixture.max_epochs)
    )
    return totals.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "budget": budget}
    )


def _with_token_offsets(
    df: DataFrame, order_by: Sequence[str], scratch: ScratchDirectory
) -> DataFrame:
    """Add ``before``: the sum of ``n_tokens`` over the preceding rows of the same ``pool``.

    Rows are range-partitioned evenly, so that a large pool is summed by many tasks.
    """
    partitioned = df.withColumn("range", F.spark_partition_id())
    partitioned = partitioned.repartitionByRange("pool", *order_by, "range")
    partitioned = scratch.table(partitioned.withColumn("range", F.spark_partition_id()))
    partition_window = Window.partitionBy("pool").orderBy("range")
    partition_offsets = (
        partitioned.groupBy("pool", "range")
        .agg(F.sum("n_tokens").alias("carried"))
        .withColumn(
            "carried", F.sum("carried").over(partition_window) - F.col("carried")
        )
    )
    row_window = Window.partitionBy("pool", "range").orderBy(*order_by)
    row_window = row_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    token_offset = (
        F.col("carried") + F.sum("n_tokens").over(row_window) - F.col("n_tokens")
    )
    return (
        partitioned.join(partition_offsets, ["pool", "range"])
        .withColumn("before", token_offset)
        .drop("range")
    )


def _count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def count_batch_tokens(batch: pa.RecordBatch) -> Columns:
        return {
            **batch_to_columns(batch),
            "n_tokens": vocabulary.encode(batch["text"]).value_lengths(),
        }

    texts = repartition_across_cores(
        select_texts(documents, F.col("source").cast("string").alias("source"))
    )
    token_counts = map_texts(
        texts,
        count_batch_tokens,
        f"{DOCUMENT_KEY_SCHEMA}, source string, n_tokens long",
    )
    return token_counts.select(
        *DOCUMENT_KEY, F.struct("source").alias("pool"), "n_tokens"
    )


def mix_sources(
    documents: DataFrame,
    vocabulary: Vocabulary,
    mixture: MixtureConfig = MixtureConfig(),
) -> DataFrame:
    """Sample documents so that each ``source`` gets its temperature-scaled token share.

    Returns one row per sample. A source's documents are randomly assigned to blocks. Each ``epoch``
    reads the blocks in a new permutation until the source's ``budget`` is reached, to within half a
    document. ``progress`` is the fraction of that budget used at a sample's block. Ordering by
    ``progress``, ``source`` and ``source_offset`` interleaves the sources so that the target
    mixture holds throughout the output.

    The result depends only on the rows and the seed. Null sources are treated as one separate
    source. A null or empty text counts as one token, the end token. Duplicate rows are separate
    documents, and ids may be null. Empty input gives an empty result.
    """
    with ScratchDirectory(documents.sparkSession) as scratch:
        token_counts = scratch.table(_count_tokens(documents, vocabulary))
        totals = token_counts.groupBy("pool").agg(
            F.sum("n_tokens").alias("source_tokens")
        )
        budgets = compute_source_budgets(scratch.table(totals), mixture)

        with_sort_key = token_counts.withColumn(
            "lot", F.xxhash64(*DOCUMENT_KEY, F.lit(mixture.seed))
        )
        block_assignments = scratch.table(
            _with_token_offsets(
                with_sort_key, ["lot", *DOCUMENT_KEY], scratch
            ).selectExpr(
                *DOCUMENT_KEY,
                "pool",
                "n_tokens",
                "before",
                f"before DIV {mixture.block_tokens:d} AS block",
            )
        )
        epoch_blocks = scratch.table(
            block_assignments.groupBy("pool", "block")
            .agg(
                F.sum("n_tokens").alias("n_tokens"),
                F.min("before").alias("block_start"),
            )
            .join(budgets.filter("budget > 0"), "pool")
            .withColumn(
                "epoch", F.expr("explode(sequence(0, (budget - 1) DIV source_tokens))")
            )
            .withColumn(
                "lot", F.xxhash64("pool", "block", "epoch", F.lit(mixture.seed))
            )
        )
        schedule = (
            _with_token_offsets(epoch_blocks, ["epoch", "lot", "block"], scratch)
            .filter("before < budget")
            .withColumn(
                "progress",
                F.expr("(before + least(before + n_tokens, budget)) / 2 / budget"),
            )
            .withColumnRenamed("before", "spent")
            .drop("n_tokens")
        )
        samples = (
            block_assignments.join(schedule, ["pool", "block"])
            .withColumn("source_offset", F.expr("spent + before - block_start"))
            .filter("2 * source_offset + n_tokens <= 2 * budget")
        )
        position_columns = ("epoch", "block", "progress", "source_offset")
        return materialise_table(
            samples.select(
                *DOCUMENT_KEY,
                "pool.source",
                "n_tokens",
                *position_columns,
                "exponent",
                "weight",
                "budget",
            )
        )


def select_sampled_documents(documents: DataFrame, samples: DataFrame) -> DataFrame:
    """Return each row of ``documents`` as many times as :func:`mix_sources` sampled it.

    Rows with the same id, text and source are first deduplicated, keeping an arbitrary one.
    """
    join_key = F.struct(
        *DOCUMENT_KEY, F.col("row.source").cast("string").alias("source")
    )
    keyed_rows = select_row_structs(documents).select(join_key.alias("identity"), "row")
    sampled_keys = samples.select(F.struct(*DOCUMENT_KEY, "source").alias("identity"))
    return (
        keyed_rows.dropDuplicates(["identity"])
        .join(sampled_keys, "identity")
        .select("row.*")
    )
