"""Similarity search jobs. All scores are exact cosine similarities."""

from pyspark.sql import DataFrame, SparkSession

from eventshare.operators.breakdowns import count_by_host_and_code
from eventshare.operators.neighbour_descent import find_approximate_neighbours
from eventshare.operators.neighbours import (
    find_nearest_neighbours,
    compute_overlap_similarities,
)
from eventshare.operators.prevalence import slice_means, count_study_events
from eventshare.operators.similarity import build_slice_vectors
from eventshare.settings import DEFAULT_STUDY, EVERY_COUNTRY, Study
from eventshare.sources.tables import read_feed


def most_similar_slices(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY, top_n: int = 3
) -> DataFrame:
    """Find the nearest neighbours of each slice by prevalence vector.

    Slices with a zero vector or a missing country are excluded.
    """
    means = slice_means(
        count_study_events(read_feed(spark, data_dir), study), study.calendar
    )
    features = (
        build_slice_vectors(means)
        .filter("forall(mean_prevalence, mean -> mean IS NOT NULL)")
        .selectExpr(
            "slice_start AS item", "posexplode(mean_prevalence) AS (feature, weight)"
        )
    )
    matches = find_nearest_neighbours(features, top_n)
    return matches.toDF("slice_start", "match_rank", "other_slice", "similarity")


def similar_countries(
    spark: SparkSession,
    data_dir: str,
    study: Study = EVERY_COUNTRY,
    min_slices: int = 10,
) -> DataFrame:
    """Compare countries' slice means pairwise over shared slices, without zero-filling gaps."""
    means = slice_means(
        count_study_events(read_feed(spark, data_dir), study), study.calendar
    )
    series = means.select("country", "slice_start", "mean_prevalence")
    pairs = compute_overlap_similarities(
        series.toDF("item", "feature", "weight"), min_slices
    )
    return pairs.toDF("country_a", "country_b", "shared_slices", "similarity")


def similar_sources(
    spark: SparkSession,
    data_dir: str,
    top_n: int = 5,
    min_events: int = 20,
    recall: float = 0.95,
) -> DataFrame:
    """Find the approximate nearest neighbours of each news outlet by event code distribution.

    ``recall`` is the approximate fraction of returned neighbours that are in the true ``top_n``.
    """
    counts = count_by_host_and_code(read_feed(spark, data_dir), min_events)
    search_result = find_approximate_neighbours(
        counts.toDF("item", "feature", "weight"), top_n, recall
    )
    return search_result.matches.selectExpr(
        "item AS host", "other AS other_host", "similarity"
    )
