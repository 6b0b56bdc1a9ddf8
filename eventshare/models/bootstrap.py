"""Bootstrap confidence intervals for the year-on-year change, resampling by day."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventshare.operators.year_on_year import (
    MEAN_SHARE,
    compare_blocks,
    filter_comparison_blocks,
)
from eventshare.settings import Calendar


def bootstrap_change_intervals(
    daily: DataFrame,
    calendar: Calendar,
    redraws: int,
    seed: int,
    confidence: float = 0.95,
    min_days: int = 30,
) -> DataFrame:
    """Compute the bootstrap percentile interval of ``recent_mean - prior_mean`` per country.

    Each country's sample consists of its daily shares, at most one per day in a block. Samples are
    sorted and the generator is seeded per country, so the result is independent of partitioning.
    """
    if redraws < 1 or not 0 < confidence < 1:
        raise ValueError(
            "redraws must be at least 1 and confidence must lie between 0 and 1"
        )
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    def compute_interval(
        country_seed: int, recent: np.ndarray, prior: np.ndarray
    ) -> np.ndarray:
        rng = np.random.default_rng(country_seed % 2**64)
        recent_means, prior_means = (
            rng.choice(shares, (redraws, len(shares))).mean(axis=1)
            for shares in (recent, prior)
        )
        return np.quantile(recent_means - prior_means, quantiles)

    @F.pandas_udf("array<double>")
    def compute_intervals_udf(
        seeds: pd.Series, recent: pd.Series, prior: pd.Series
    ) -> pd.Series:
        return pd.Series(map(compute_interval, seeds, recent, prior))

    samples = compare_blocks(
        filter_comparison_blocks(daily, calendar),
        ["country"],
        mean=MEAN_SHARE,
        shares="sort_array(collect_list(meetings / events) {rows})",
    ).where(
        F.expr("least(size(recent_shares), size(prior_shares))") >= max(min_days, 1)
    )
    bounds = compute_intervals_udf(
        F.xxhash64("country", F.lit(seed)), "recent_shares", "prior_shares"
    )
    # The samples are small but CPU-intensive; without a repartition Spark coalesces them into one task.
    return (
        samples.repartition(daily.sparkSession.sparkContext.defaultParallelism)
        .withColumn("bounds", bounds)
        .selectExpr(
            "country",
            "recent_mean",
            "prior_mean",
            "bounds[0] AS change_low",
            "bounds[1] AS change_high",
        )
    )
