"""Empirical Bayes smoothing of slices with few events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventshare.functions.numbers import log_gamma
from eventshare.operators.periods import assign_blocks
from eventshare.operators.prevalence import pool
from eventshare.runtime import checkpoint
from eventshare.settings import Calendar

MAX_PRIOR_WEIGHT = 1000

# Steps in the log-spaced grid of weights from 1 to the maximum; each is just under 0.5%.
_GRID_STEPS = 1400


def fit_priors(cells: DataFrame) -> DataFrame:
    """Fit each block's pooled ``prior_mean`` and maximum-likelihood ``prior_weight``.

    Up to a constant, a cell's beta-binomial log likelihood for weight k and mean p is
    ``g(meetings, k p) + g(others, k (1 - p)) - g(events, k)`` with ``g(n, a) = -log B(n, a)`` and
    ``g(0, a) = 0``. Identical terms are aggregated first, then all weights are scored in one pass.
    """
    block_stats = cells.groupBy("block_index").agg(
        F.expr("sum(meetings) / sum(events) AS prior_mean"),
        F.expr("max(events) AS largest"),
    )
    # The weight is not identifiable if every cell has a single event, or the mean is 0 or 1.
    identifiable_blocks = block_stats.filter(
        "largest > 1 AND prior_mean > 0 AND prior_mean < 1"
    )
    terms_expr = """
        stack(3, meetings, prior_mean, 1, events - meetings, 1 - prior_mean, 1, events, 1D, -1)
        AS (n, fraction, sign)
    """
    terms = (
        cells.join(identifiable_blocks, "block_index")
        .selectExpr("block_index", terms_expr)
        .filter("n > 0")
        .groupBy("block_index", "n", "fraction")
        .agg(F.expr("sum(sign) AS times"))
        .repartition(cells.sparkSession.sparkContext.defaultParallelism)
    )
    n, a = F.col("n"), F.col("a")
    best_weights = (
        terms.withColumn("step", F.expr(f"explode(sequence(0, {_GRID_STEPS}))"))
        .withColumn("weight", F.expr(f"pow({MAX_PRIOR_WEIGHT}, step / {_GRID_STEPS})"))
        .withColumn("a", F.expr("weight * fraction"))
        .withColumn("term", log_gamma(n + a) - log_gamma(n) - log_gamma(a))
        .groupBy("block_index", "weight")
        .agg(F.expr("sum(times * term) AS likelihood"))
        .groupBy("block_index")
        .agg(F.expr("max_by(weight, struct(likelihood, weight)) AS weight"))
    )
    return block_stats.join(best_weights, "block_index", "left").selectExpr(
        "block_index",
        "prior_mean",
        f"coalesce(weight, {MAX_PRIOR_WEIGHT}D) AS prior_weight",
    )


def smoothed_prevalence(daily: DataFrame, calendar: Calendar) -> DataFrame:
    """Return pooled prevalence per slice and country, shrunk towards the block's fitted prior."""
    cells = checkpoint(
        pool(assign_blocks(daily, calendar), "block_index", "slice_start", "country")
    )
    return cells.join(fit_priors(cells), "block_index").selectExpr(
        "slice_start",
        "country",
        "events",
        "meetings",
        "prior_weight",
        "(meetings + prior_weight * prior_mean) / (events + prior_weight) AS smoothed",
    )
