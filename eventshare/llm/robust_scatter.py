"""Minimum covariance determinant (MCD) estimation for any number of groups, without sampling.

A concentration step refits a model to its nearest rows and never increases the determinant
(Rousseeuw and Van Driessen, 1999). Each step is a single pass: tasks aggregate moments into narrow
distance bands, then the nearest bands are summed, with a fractional weight on the last. Every
scatter matrix is regularised by adding the identity, so near-constant features cannot make it
singular (Boudt et al., "The minimum regularized covariance determinant estimator", 2020).
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventshare.llm.scratch import ScratchDirectory
from eventshare.llm.tasks import Batches, Columns, to_list_array, map_batches
from eventshare.runtime import broadcast_if_small

_BLOCK_ROWS = 2_048
_BANDS_PER_LOG_UNIT = 24
_MIN_IMPROVEMENT = 0.01
# Approximate size of one model in narrow rows, used to decide whether to broadcast.
MODEL_WEIGHT = 16


def chi_square_cdf(value: float, dof: int) -> float:
    """Return the chi-square CDF at ``value`` for ``dof`` degrees of freedom."""
    shape, x = dof / 2, value / 2
    term_indices = range(int(4 * x) + 60)
    log_terms = (
        (shape + n) * math.log(x) - x - math.lgamma(shape + n + 1) for n in term_indices
    )
    return sum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile (inverse CDF) at ``probability``, found by bisection."""
    low, high = 0.0, 200.0 + 4 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _estimate_centre_and_scatter(
    moments: pa.Scalar, size: int, inflation: float
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate centre and scatter from the upper triangle of the Gram matrix of (1, *features)."""
    gram = np.zeros((size + 1, size + 1))
    gram[np.triu_indices(size + 1)] = moments.values.to_numpy()
    gram = (gram + np.triu(gram, 1).T) / gram[0, 0]
    centre = gram[0, 1:]
    return centre, inflation * (gram[1:, 1:] - np.outer(centre, centre)) + np.eye(size)


def _sum_by_band(batches: Batches, size: int, inflation: float) -> Iterator[Columns]:
    triu_rows, triu_cols = np.triu_indices(size + 1)
    for batch in batches:
        for row_index, (vectors, moments) in enumerate(
            zip(batch["vectors"], batch["moments"])
        ):
            centre, scatter = _estimate_centre_and_scatter(moments, size, inflation)
            features = vectors.values.to_numpy().reshape(-1, size)
            deltas = features - centre
            squared_distances = (deltas @ np.linalg.inv(scatter) * deltas).sum(axis=1)
            bands = np.floor(
                _BANDS_PER_LOG_UNIT * np.log(squared_distances + 1e-3)
            ).astype(np.int32)
            order = np.argsort(bands)
            bands, band_starts = np.unique(bands[order], return_index=True)
            augmented = np.column_stack([np.ones(len(features)), features[order]])
            sums = np.add.reduceat(
                augmented[:, triu_rows] * augmented[:, triu_cols], band_starts
            )
            row_indices = np.full(len(bands), row_index)
            yield {
                **{
                    name: batch[name].take(row_indices)
                    for name in ("model", "trial", "previous")
                },
                "log_determinant": np.full(len(bands), np.linalg.slogdet(scatter)[1]),
                "band": bands,
                "moments": to_list_array(
                    np.arange(len(bands) + 1) * len(triu_rows), sums.ravel()
                ),
            }


def _run_concentration_step(
    trial_blocks: DataFrame, size: int, inflation: float, support_sql: str
) -> DataFrame:
    """Return the ``log_determinant`` and the nearest rows' ``moments`` per model and trial."""
    schema = """
        model string, trial int, previous double, log_determinant double,
        band int, moments array<double>
    """
    moment_indices = range((size + 1) * (size + 2) // 2)
    weighted_sums_sql = ", ".join(f"sum(weight * moments[{i}])" for i in moment_indices)
    aggregations = [F.expr(f"array({weighted_sums_sql}) AS moments")]
    aggregations += [
        F.max(name).alias(name) for name in ("previous", "log_determinant")
    ]

    trial_window = Window.partitionBy("model", "trial")
    row_count = F.col("moments")[0]
    rows_before = F.sum(row_count).over(trial_window.orderBy("band")) - row_count
    rows_needed = (
        F.expr(support_sql) * F.sum(row_count).over(trial_window) - rows_before
    )
    return (
        map_batches(
            trial_blocks, partial(_sum_by_band, size=size, inflation=inflation), schema
        )
        .withColumn("weight", F.lit(1.0))
        .groupBy("model", "trial", "band")
        .agg(*aggregations)
        .withColumn(
            "weight",
            F.greatest(F.lit(0.0), F.least(F.lit(1.0), rows_needed / row_count)),
        )
        .groupBy("model", "trial")
        .agg(*aggregations)
    )


def _moments_to_estimates(
    batches: Batches, size: int, inflation: float
) -> Iterator[Columns]:
    for batch in batches:
        centres, scatters = zip(
            *(
                _estimate_centre_and_scatter(moments, size, inflation)
                for moments in batch["moments"]
            )
        )
        precisions = [np.linalg.inv(scatter).ravel() for scatter in scatters]
        yield {"model": batch["model"], "centre": centres, "precision": precisions}


def fit_scatter(
    df: DataFrame, size: int, support: float, scratch: ScratchDirectory
) -> DataFrame:
    """Return the MCD ``centre`` and flattened ``precision`` matrix for each ``model``.

    ``df`` must have ``model``, its row count as ``model_rows``, a unique ``row_id``, and a
    ``features`` array of length ``size``. Each model is fitted to the most concentrated ``support``
    fraction of its rows. Two trials are run, one initialised from the rows nearest the median and
    one from all rows. Each iterates until its determinant stops decreasing, and the trial with the
    smaller determinant is selected.
    """
    inflation = support / chi_square_cdf(chi_square_quantile(support, size), size + 2)
    block_id = F.pmod(
        F.xxhash64("row_id"), F.ceil(F.col("model_rows") / _BLOCK_ROWS)
    ).alias("block")
    blocks = scratch.table(
        df.groupBy("model", block_id).agg(
            F.flatten(F.collect_list("features")).alias("vectors")
        )
    )
    # Round to limit the number of distinct values the exact median has to count.
    medians_sql = ", ".join(
        f"median(rint(100 * features[{i}])) / 100" for i in range(size)
    )
    products_sql = ", ".join(
        f"point[{i}] * point[{j}]" for i, j in zip(*np.triu_indices(size + 1))
    )
    active_trials = scratch.table(
        df.groupBy("model")
        .agg(F.expr(f"array(1D, {medians_sql}) AS point"))
        .selectExpr(
            "model",
            "explode(array(0, 1)) AS trial",
            f"array({products_sql}) AS moments",
            "double('inf') AS previous",
        )
    )
    support_sql = f"if(trial = 0, {support}D, 1D)"
    converged_trials = []
    while (n_active := active_trials.count()) or not converged_trials:
        trial_blocks = blocks.join(
            broadcast_if_small(active_trials, MODEL_WEIGHT * n_active), "model"
        )
        updated_trials = scratch.table(
            _run_concentration_step(trial_blocks, size, inflation, support_sql)
        )
        is_improving = F.col("previous") - F.col("log_determinant") > _MIN_IMPROVEMENT
        converged_trials.append(updated_trials.filter(~is_improving))
        active_trials = updated_trials.filter(is_improving).selectExpr(
            "model", "trial", "moments", "log_determinant AS previous"
        )
        support_sql = f"{support}D"

    best_moments = F.min_by("moments", F.struct("log_determinant", "trial")).alias(
        "moments"
    )
    best_trials = (
        reduce(DataFrame.union, converged_trials).groupBy("model").agg(best_moments)
    )
    to_estimates = partial(_moments_to_estimates, size=size, inflation=inflation)
    schema = "model string, centre array<double>, precision array<double>"
    return scratch.table(map_batches(scratch.table(best_trials), to_estimates, schema))


def squared_mahalanobis_sql(size: int) -> str:
    """Build the SQL for the squared Mahalanobis distance of ``features`` from an estimate."""
    deltas = [f"(features[{i}] - centre[{i}])" for i in range(size)]
    row_sums = (
        " + ".join(
            f"precision[{size * i + j}] * {delta}" for j, delta in enumerate(deltas)
        )
        for i in range(size)
    )
    return " + ".join(
        f"{delta} * ({row_sum})" for delta, row_sum in zip(deltas, row_sums)
    )
