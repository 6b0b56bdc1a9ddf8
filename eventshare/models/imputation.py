"""Imputation of missing cells in the slice-by-country matrix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventshare.models.levels import estimate_country_levels, with_reliability
from eventshare.operators.neighbours import find_nearest_neighbours
from eventshare.operators.periods import expand_slices
from eventshare.runtime import checkpoint
from eventshare.settings import Calendar

# A donor's weight halves with each slice of distance from the missing cell.
_DECAY = 0.5

# Prior weight on the country's long-run level, relative to the donor weights.
_INERTIA = 0.25


def impute_missing_cells(
    means: DataFrame, calendar: Calendar, peers: int, reach: int
) -> DataFrame:
    """Return a non-null ``prevalence`` for every requested slice and observed country.

    Observed cells keep their slice mean. A missing cell is imputed as the country's long-run level
    plus the weighted average of its donors' deviations from their own levels. Donors are cells up
    to ``reach`` slices away, from the same country or the ``peers`` countries with the most similar
    deviation series. ``is_estimate`` flags imputed cells and ``donor_cells`` counts their donors.
    """
    if reach < 0:
        raise ValueError("reach must not be negative")
    levels = checkpoint(estimate_country_levels(means))
    deviations = with_reliability(means.join(levels, "country")).selectExpr(
        "country", "slice_start", "reliability", "mean_prevalence - level AS departure"
    )
    features = deviations.selectExpr(
        "country AS item",
        "slice_start AS feature",
        "departure * sqrt(reliability) AS weight",
    )
    donor_countries = (
        find_nearest_neighbours(features, peers)
        .filter("similarity > 0")
        .selectExpr("item AS receiver", "other AS country", "similarity")
        .union(levels.selectExpr("country", "country", "1D"))
    )
    donor_stats = (
        deviations.join(donor_countries, "country")
        .withColumn("steps", F.expr(f"explode(sequence({-reach:d}, {reach:d}))"))
        .selectExpr(
            "receiver AS country",
            f"date_add(slice_start, steps * {calendar.slice_days:d}) AS slice_start",
            f"similarity * reliability * pow({_DECAY}, abs(steps)) AS weight",
            "departure",
        )
        .groupBy("slice_start", "country")
        .agg(
            F.expr(
                f"sum(weight * departure) / (sum(weight) + {_INERTIA}) AS departure"
            ),
            F.expr("count(*) AS donors"),
        )
    )
    grid = (
        expand_slices(levels, calendar)
        .select("slice_start", "country", "level")
        .distinct()
    )
    estimate_expr = "greatest(0, least(1, level + coalesce(departure, 0)))"
    return (
        grid.join(means, ["slice_start", "country"], "left")
        .join(donor_stats, ["slice_start", "country"], "left")
        .selectExpr(
            "slice_start",
            "country",
            f"coalesce(mean_prevalence, {estimate_expr}) AS prevalence",
            "mean_prevalence IS NULL AS is_estimate",
            "if(mean_prevalence IS NULL, coalesce(donors, 0), 0) AS donor_cells",
        )
    )
