"""K-means clustering of countries by their distribution of event families."""

import json

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventshare.operators.year_on_year import code_family
from eventshare.runtime import checkpoint

# Family codes have two digits, so they index directly into a vector of this length.
_N_FAMILIES = 100


def compute_family_distributions(rows: DataFrame, min_events: int) -> DataFrame:
    """Return each country's ``events`` count and its event family distribution as ``mix``.

    Only rows with a family are counted. Countries with fewer than ``min_events`` are dropped.
    """
    shares = f"transform(sequence(0, {_N_FAMILIES - 1}), i -> coalesce(counts[i], 0) / events)"
    return (
        rows.groupBy("country", code_family().cast("int").alias("family"))
        .agg(F.expr("count(*) AS n"))
        .groupBy("country")
        .agg(
            F.expr("sum(n) FILTER (WHERE family IS NOT NULL) AS events"),
            F.expr(
                "map_from_entries(collect_list(struct(coalesce(family, -1), n))) AS counts"
            ),
        )
        .filter(F.col("events") >= min_events)
        .selectExpr("country", "events", f"{shares} AS mix")
    )


def _assign_clusters(distributions: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the ``cluster_id`` of the nearest centroid and the Euclidean ``distance`` to it."""
    sq_dist = "aggregate(zip_with(mix, centre, (x, c) -> (x - c) * (x - c)), 0D, (s, x) -> s + x)"
    nearest = f"""
        array_min(transform(
            centres, (centre, i) -> struct(sqrt({sq_dist}) AS distance, bigint(i) AS cluster_id)))
    """
    centroids_col = F.from_json(
        F.lit(json.dumps(centroids.tolist())), "array<array<double>>"
    )
    return distributions.withColumn("centres", centroids_col).selectExpr(
        *distributions.columns, f"inline(array({nearest}))"
    )


def _recentre(assignments: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Recompute each centroid as the mean of its cluster. Empty clusters keep their centroid."""
    shares = assignments.selectExpr("cluster_id", "posexplode(mix) AS (family, share)")
    new_centroids = centroids.copy()
    for cluster_id, family, mean in (
        shares.groupBy("cluster_id", "family").avg("share").collect()
    ):
        new_centroids[cluster_id, family] = mean
    return new_centroids


def cluster_countries(distributions: DataFrame, n_clusters: int) -> DataFrame:
    """Run Lloyd's algorithm to convergence, seeded with the countries that have the most events."""
    if n_clusters < 1:
        raise ValueError("clusters must be at least 1")
    distributions = checkpoint(distributions)
    seeds = distributions.orderBy(F.desc("events"), "country").take(n_clusters)
    centroids = np.array([row.mix for row in seeds])
    seen_states = set()
    while (state := centroids.round(9).tobytes()) not in seen_states:
        seen_states.add(state)
        assignments = _assign_clusters(distributions, centroids)
        centroids, previous_centroids = _recentre(assignments, centroids), centroids
        if np.allclose(centroids, previous_centroids, rtol=0, atol=1e-12):
            return assignments.select("country", "events", "cluster_id", "distance")
    raise RuntimeError(
        "The clusters keep returning to an earlier state instead of settling"
    )
