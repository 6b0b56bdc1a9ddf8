"""A quality classifier: a factorisation machine over hashed words, structure and metadata.

Each feature has a weight and a short vector of latent factors, and each feature pair contributes
the dot product of their factors. Half of (square of the sum minus sum of the squares) computes all
pairwise interactions in time linear in the feature count (Rendle, "Factorization machines", 2010).
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventshare.llm.documents import DOCUMENT_KEY, DOCUMENT_KEY_SCHEMA, select_texts
from eventshare.llm.scratch import ScratchDirectory
from eventshare.llm.tasks import (
    Columns,
    lengths_to_offsets,
    batch_to_columns,
    to_list_array,
    map_texts,
    concat_ranges,
)
from eventshare.llm.text_statistics import (
    N_FEATURES,
    count_structure,
    compute_structure_features,
)
from eventshare.llm.words import Words
from eventshare.runtime import broadcast_if_small, repartition_across_cores

_METADATA_SLOTS = 1 << 10
_DENSE_SLOTS = N_FEATURES + 1
_STRUCTURE_SCALE = 0.2
_MINI_BATCH_SIZE = 32


@dataclass(frozen=True)
class FactorisationMachineConfig:
    """Model dimensions and training hyperparameters.

    ``metadata`` holds SQL expressions over document columns, each used as a categorical feature.
    Training samples at most ``most_examples`` labelled documents by id hash and splits them into
    shards of ``shard_examples``. In each of ``rounds``, every shard runs ``steps`` AdaGrad updates
    from the same model and the resulting parameters are averaged (McDonald et al., 2010).
    """

    metadata: tuple[str, ...] = ()
    word_bits: int = 16
    factors: int = 8
    most_examples: int = 32_768
    shard_examples: int = 4_096
    rounds: int = 3
    steps: int = 128
    learning_rate: float = 0.1
    decay: float = 1e-3
    seed: int = 0

    @property
    def slots(self) -> int:
        return _DENSE_SLOTS + _METADATA_SLOTS + (1 << self.word_bits)


class SparseRows(NamedTuple):
    """A CSR matrix: row ``i`` spans ``bounds[i]:bounds[i + 1]`` of ``slots`` and ``values``."""

    bounds: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Self:
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        indices = concat_ranges(self.bounds[rows], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.slots[indices], self.values[indices]
        )


def _extract_features(
    batch: pa.RecordBatch, settings: FactorisationMachineConfig
) -> SparseRows:
    """Extract bias, structure, metadata and square-root hashed term frequency features."""
    words = Words(batch["text"])
    structure = _STRUCTURE_SCALE * compute_structure_features(count_structure(words))
    categories = (
        batch["metadata"]
        .flatten()
        .to_numpy()
        .reshape(len(batch), len(settings.metadata))
    )
    fixed_slots = np.hstack(
        [np.tile(np.arange(_DENSE_SLOTS), (len(batch), 1)), _DENSE_SLOTS + categories]
    )
    fixed_values = np.hstack(
        [np.ones((len(batch), 1)), structure, np.ones(categories.shape)]
    )

    buckets = (words.hashes >> (64 - settings.word_bits)).view(np.int64)
    keys, counts = np.unique(
        words.owners << settings.word_bits | buckets, return_counts=True
    )
    rows, buckets = np.divmod(keys, 1 << settings.word_bits)
    offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
    insert_indices = np.repeat(offsets[:-1], fixed_slots.shape[1])
    values = np.insert(
        np.sqrt(counts / words.counts[rows]), insert_indices, fixed_values.ravel()
    )
    return SparseRows(
        offsets + fixed_slots.shape[1] * np.arange(len(offsets)),
        np.insert(
            _DENSE_SLOTS + _METADATA_SLOTS + buckets,
            insert_indices,
            fixed_slots.ravel(),
        ),
        values.astype(np.float32),
    )


def _forward(
    parameters: np.ndarray, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms = parameters.take(rows.slots, axis=0) * rows.values[:, None]
    sums = np.add.reduceat(terms, rows.bounds[:-1])
    squares = np.add.reduceat(
        np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), rows.bounds[:-1]
    )
    logits = sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - squares) / 2
    return (1 + np.tanh(logits.astype(np.float64) / 2)) / 2, terms, sums


def predict_probabilities(parameters: np.ndarray, rows: SparseRows) -> np.ndarray:
    """Score rows, which must be non-empty. A slot's parameters are its weight, then its factors."""
    return _forward(parameters, rows)[0]


def _train_shard(
    examples: pa.Table,
    start: np.ndarray,
    settings: FactorisationMachineConfig,
    seed: int,
) -> pa.Table:
    """Minimise log loss on one shard with AdaGrad and return the updated parameters."""
    examples = examples.sort_by([(name, "ascending") for name in DOCUMENT_KEY])
    slots, values = (examples[name].combine_chunks() for name in ("slots", "values"))
    rows = SparseRows(
        slots.offsets.to_numpy(),
        slots.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )
    labels = examples["label"].to_numpy()
    parameters = start.copy()
    squared_gradients = np.full_like(start, 1e-3)
    shuffled_indices = np.resize(
        np.random.default_rng(seed).permutation(len(labels)),
        settings.steps * _MINI_BATCH_SIZE,
    )
    for indices in shuffled_indices.reshape(settings.steps, _MINI_BATCH_SIZE):
        batch = rows.take(indices)
        scores, terms, sums = _forward(parameters, batch)
        row_ids = np.repeat(np.arange(_MINI_BATCH_SIZE), np.diff(batch.bounds))
        grads = sums[row_ids] - terms
        grads[:, 0] = 1
        grads *= (
            (scores - labels[indices])[row_ids] * batch.values / _MINI_BATCH_SIZE
        )[:, None]
        active_slots, inverse_indices = np.unique(batch.slots, return_inverse=True)
        slot_grads = np.column_stack(
            [np.bincount(inverse_indices, column) for column in grads.T]
        )
        slot_grads += settings.decay * parameters[active_slots]
        squared_gradients[active_slots] += slot_grads**2
        learning_rates = settings.learning_rate / np.sqrt(
            squared_gradients[active_slots]
        )
        parameters[active_slots] -= learning_rates * slot_grads
    return pa.table({"parameters": [parameters.tobytes()]})


def _prepare_inputs(
    documents: DataFrame, settings: FactorisationMachineConfig
) -> DataFrame:
    hashes = (
        F.xxhash64(F.lit(expr), F.expr(expr).cast("string"))
        for expr in settings.metadata
    )
    categories = F.array(
        *(F.pmod(hash_col, F.lit(_METADATA_SLOTS)) for hash_col in hashes)
    )
    return repartition_across_cores(
        select_texts(documents, categories.cast("array<long>").alias("metadata"))
    )


@dataclass(frozen=True)
class QualityModel:
    """A trained model, small enough to serialise with every task."""

    settings: FactorisationMachineConfig
    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        settings: FactorisationMachineConfig = FactorisationMachineConfig(),
    ) -> Self:
        """Train on the documents whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

        Null ids and labels are ignored, conflicting labels are averaged, and duplicate rows count
        once. With no training examples, every score is 0.5.
        """

        def featurise_batch(batch: pa.RecordBatch) -> Columns:
            offsets, slots, values = _extract_features(batch, settings)
            features = {
                "slots": to_list_array(offsets, slots.astype(np.int32)),
                "values": to_list_array(offsets, values),
            }
            return {**batch_to_columns(batch), **features}

        sample = (
            labels.selectExpr("bigint(doc_id) AS doc_id", "double(label) AS label")
            .dropna()
            .groupBy("doc_id")
            .agg(F.avg("label").alias("label"))
            .join(select_texts(documents).select("doc_id").distinct(), "doc_id")
            .orderBy(F.xxhash64("doc_id", F.lit(settings.seed)))
            .limit(settings.most_examples)
        )
        sample = broadcast_if_small(sample, settings.most_examples)
        schema = f"{DOCUMENT_KEY_SCHEMA}, label double, slots array<int>, values array<float>"
        examples = map_texts(
            _prepare_inputs(documents, settings).join(sample, "doc_id"),
            featurise_batch,
            schema,
        )

        parameters = np.zeros((settings.slots, 1 + settings.factors), np.float32)
        with ScratchDirectory(documents.sparkSession) as scratch:
            # Several texts may share an id, so deduplicate by id to stay within most_examples.
            first_row = F.min_by(F.struct("*"), "digest").alias("example")
            examples = scratch.table(
                examples.groupBy("doc_id").agg(first_row).select("example.*")
            )
            num_shards = math.ceil(examples.count() / settings.shard_examples)
            if not num_shards:
                return cls(settings, parameters)
            rng = np.random.default_rng(settings.seed)
            parameters[:, 1:] = rng.normal(0, 0.01, (settings.slots, settings.factors))
            by_shard = examples.groupBy(
                F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(num_shards))
            )
            for _ in range(settings.rounds):
                seed = int(rng.integers(1 << 31))
                train_fn = partial(
                    _train_shard, start=parameters, settings=settings, seed=seed
                )
                results = by_shard.applyInArrow(
                    lambda shard: train_fn(shard), "parameters binary"
                )
                models = [
                    np.frombuffer(row.parameters, np.float32)
                    for row in results.collect()
                ]
                parameters = np.mean(models, axis=0, dtype=np.float64).astype(
                    np.float32
                )
                parameters = parameters.reshape(settings.slots, -1)
        return cls(settings, parameters)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the predicted probability of label 1.

        Null texts are scored as empty strings, null metadata is its own category, and ids may be
        null or duplicated. An empty input produces no rows. Scores depend only on the text and the
        configured metadata.
        """

        def score_batch(batch: pa.RecordBatch) -> Columns:
            scores = predict_probabilities(
                self.parameters, _extract_features(batch, self.settings)
            )
            return {"doc_id": batch["doc_id"], "score": scores}

        return map_texts(
            _prepare_inputs(documents, self.settings),
            score_batch,
            "doc_id long, score double",
        )
