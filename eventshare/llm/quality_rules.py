"""Quality filtering of documents that are structural outliers for their language and source."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventshare.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    select_texts,
    select_row_structs,
)
from eventshare.llm.robust_scatter import (
    MODEL_WEIGHT,
    chi_square_quantile,
    fit_scatter,
    squared_mahalanobis_sql,
)
from eventshare.llm.scratch import ScratchDirectory, materialise_table
from eventshare.llm.tasks import Columns, batch_to_columns, to_list_array, map_texts
from eventshare.llm.text_statistics import (
    COUNT_COLUMNS,
    N_FEATURES,
    count_structure,
    compute_structure_features,
)
from eventshare.llm.words import Words
from eventshare.runtime import broadcast_if_small, repartition_across_cores

_GROUP_COLUMNS = ("lang", "source")


@dataclass(frozen=True)
class QualityRules:
    """Fixed length and repetition thresholds, plus outlier detection settings.

    Each model is fitted to the most concentrated ``support`` fraction of a group. A document is an
    outlier if its distance exceeds the ``coverage`` quantile for normally distributed data. A
    (language, source) group with fewer than ``least_group`` documents falls back to the model for
    its language, then to the corpus-wide model.
    """

    least_words: int = 20
    most_repeat_percent: int = 30
    support: float = 0.75
    coverage: float = 0.999
    least_group: int = 70

    def __post_init__(self) -> None:
        if not (0.5 <= self.support < 1 and 0 < self.coverage < 1):
            raise ValueError(
                "The support must be in [0.5, 1) and the coverage in (0, 1)"
            )


def _compute_text_statistics(block: pa.RecordBatch) -> Columns:
    counts = count_structure(Words(block["text"]))
    features = to_list_array(
        np.arange(len(block) + 1) * N_FEATURES,
        compute_structure_features(counts).ravel(),
    )
    return {**batch_to_columns(block), **counts, "features": features}


def _map_groups_to_models(
    eligible: DataFrame, min_group_size: int, scratch: ScratchDirectory
) -> DataFrame:
    """Map each group to every ``model`` it helps fit; ``judges`` flags the one that scores it."""
    model_keys = [
        F.to_json(F.slice("cohort", 1, depth))
        for depth in range(len(_GROUP_COLUMNS) + 1)
    ]
    group_sizes = scratch.table(eligible.groupBy("cohort").count())
    candidates = group_sizes.select(
        "*", F.posexplode(F.array(*model_keys)).alias("depth", "model")
    )
    model_sizes = candidates.groupBy("model").agg(F.sum("count").alias("model_rows"))
    candidates = candidates.join(
        model_sizes.filter(F.col("model_rows") >= min_group_size), "model"
    )
    scoring_models = scratch.table(
        candidates.groupBy("cohort").agg(F.max_by("model", "depth").alias("judge"))
    )
    return scratch.table(
        candidates.join(
            scoring_models.selectExpr("judge AS model"), "model", "left_semi"
        )
        .join(scoring_models, "cohort")
        .selectExpr("cohort", "model", "model_rows", "model = judge AS judges")
    )


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's counts, ``base_failed``, robust Mahalanobis ``distance`` and ``kept``.

    Documents that fail the fixed thresholds are rejected and excluded from model fitting. The rest
    are scored against their group's minimum covariance determinant estimate, named in ``model``.
    If even the corpus is too small to fit a model, the distance is null and they are kept. The test
    is relative, so low-quality text that dominates a group becomes that group's baseline.

    Null text is treated as empty and therefore fails. A null language or source is grouped like
    any other value. Duplicate rows are all counted and get the same result, and ids may be null.
    Empty input produces no rows. Other columns are ignored.
    """
    cohort = F.array(*(F.col(name).cast("string") for name in _GROUP_COLUMNS)).alias(
        "cohort"
    )
    count_fields = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    schema = f"{DOCUMENT_KEY_SCHEMA}, cohort array<string>, {count_fields}, features array<double>"
    base_failed = (F.col("n_words") < rules.least_words) | (
        100 * F.col("n_repeat_words") > rules.most_repeat_percent * F.col("n_words")
    )
    with ScratchDirectory(documents.sparkSession) as scratch:
        text_stats = map_texts(
            repartition_across_cores(select_texts(documents, cohort)),
            _compute_text_statistics,
            schema,
        )
        text_stats = scratch.table(
            text_stats.withColumns(
                {"base_failed": base_failed, "row_id": F.monotonically_increasing_id()}
            )
        )
        eligible = text_stats.filter("NOT base_failed")
        group_models = _map_groups_to_models(eligible, rules.least_group, scratch)
        size_estimate = MODEL_WEIGHT * group_models.count()
        training_rows = eligible.join(
            broadcast_if_small(group_models, size_estimate), "cohort"
        )
        estimates = fit_scatter(training_rows, N_FEATURES, rules.support, scratch)

        scoring_models = broadcast_if_small(
            group_models.filter("judges").join(estimates, "model"), size_estimate
        )
        distance_sql = f"if(base_failed, NULL, sqrt(abs({squared_mahalanobis_sql(N_FEATURES)}))) AS distance"
        cutoff = chi_square_quantile(rules.coverage, N_FEATURES) ** 0.5
        is_outlier = F.coalesce(F.col("distance") > cutoff, F.lit(False))
        return materialise_table(
            text_stats.join(scoring_models, "cohort", "left")
            .selectExpr(
                *DOCUMENT_KEY,
                "cohort",
                *COUNT_COLUMNS,
                "base_failed",
                "model",
                distance_sql,
            )
            .withColumn("kept", ~F.col("base_failed") & ~is_outlier)
        )


def filter_accepted_documents(
    documents: DataFrame, quality_results: DataFrame
) -> DataFrame:
    """Return the ``documents`` accepted by :func:`evaluate_quality`, with all their columns."""
    cohort = F.array(
        *(F.col("row")[name].cast("string") for name in _GROUP_COLUMNS)
    ).alias("cohort")
    keyed_rows = select_row_structs(documents).select(
        F.struct(*DOCUMENT_KEY, cohort).alias("identity"), "row"
    )
    rejected_keys = quality_results.filter("NOT kept").select(
        F.struct(*DOCUMENT_KEY, "cohort").alias("identity")
    )
    rejected_keys = broadcast_if_small(
        rejected_keys.distinct(), 2 * rejected_keys.count()
    )
    return keyed_rows.join(rejected_keys, "identity", "left_anti").select("row.*")
