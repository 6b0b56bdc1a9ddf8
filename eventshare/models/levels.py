"""Long-run prevalence levels per country, used as the baseline for forecasting and imputation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Prior weight of the global mean, expressed as an equivalent number of a country's own rows.
PRIOR_ROWS = 150

# Row count at which a slice mean is half signal and half sampling noise (reliability 0.5).
RELIABILITY_MIDPOINT_ROWS = 200


def with_reliability(means: DataFrame) -> DataFrame:
    """Add a ``reliability`` weight that rises from 0 towards 1 with the slice's event count."""
    return means.withColumn(
        "reliability", F.expr(f"events / (events + {RELIABILITY_MIDPOINT_ROWS})")
    )


def estimate_country_levels(means: DataFrame) -> DataFrame:
    """Return each country's number of observed ``slices`` and its long-run ``level``.

    The level is the reliability-weighted average of the country's slice means, shrunk towards the
    global mean for small samples. No weight exceeds 1, so a single high-volume slice cannot
    dominate.
    """
    cells = with_reliability(means)
    weighted_mean = F.expr("sum(mean_prevalence * reliability) / sum(reliability)")
    credibility_weight = F.expr(f"sum(events) / (sum(events) + {PRIOR_ROWS}) AS trust")
    return (
        cells.groupBy("country")
        .agg(
            F.expr("count(*) AS slices"), weighted_mean.alias("own"), credibility_weight
        )
        .withColumn("overall", cells.agg(weighted_mean).scalar())
        .selectExpr("country", "slices", "trust * own + (1 - trust) * overall AS level")
    )
