"""Exact similarity search over small sets of sparse vectors, such as slices or countries.

The input has one row per (item, feature, weight). Spark partitions vectors into tiles of bounded
size. Each task multiplies the two sides of a tile as matrices and emits only the results.
"""

import math
from collections.abc import Callable
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventshare.functions import tiles
from eventshare.runtime import checkpoint

TILE_SIZE = 1024

cloudpickle.register_pickle_by_value(tiles)


def _assemble_vectors(components: DataFrame) -> DataFrame:
    return (
        components.groupBy("item")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(xxhash64(feature) AS key, weight))) AS terms"
            ),
            F.expr("sqrt(sum(double(weight) * weight)) AS norm"),
        )
        .selectExpr("item", "norm", "terms.key AS features", "terms.weight AS weights")
    )


def _compare_per_tile(
    left: DataFrame,
    right: DataFrame,
    tile_keys: list[str],
    compare: Callable,
    metric_schema: str,
) -> DataFrame:
    """Apply ``compare`` to each cogrouped tile, returning (item, other) and the metric columns."""
    columns = [*tile_keys, "item", "features", "weights"]
    item_type = dict(left.dtypes)["item"]
    # Both sides may derive from the same DataFrame, and cogroup needs unambiguous columns.
    left_tiles, right_tiles = (
        side.select(columns).toDF(*columns).groupBy(tile_keys) for side in (left, right)
    )
    return left_tiles.cogroup(right_tiles).applyInPandas(
        lambda left_pdf, right_pdf: compare(left_pdf, right_pdf),
        f"item {item_type}, other {item_type}, {metric_schema}",
    )


def _replicate_across_bands(
    df: DataFrame, band_column: str, other_band_column: str, band_counts: dict[str, int]
) -> DataFrame:
    """Hash each row into a band on its own side and replicate it across the other side's bands."""
    return df.selectExpr(
        "*",
        f"pmod(xxhash64(item), {band_counts[band_column]}) AS {band_column}",
        f"explode(sequence(0L, {band_counts[other_band_column] - 1}L)) AS {other_band_column}",
    )


def _compare_all_tiles(
    left: DataFrame,
    right: DataFrame,
    tile_size: int,
    compare: Callable,
    metric_schema: str,
) -> DataFrame:
    sides = {"left_band": left, "right_band": right}
    band_counts = {
        band: max(math.ceil(side.count() / tile_size), 1)
        for band, side in sides.items()
    }
    return _compare_per_tile(
        _replicate_across_bands(left, "left_band", "right_band", band_counts),
        _replicate_across_bands(right, "right_band", "left_band", band_counts),
        list(sides),
        compare,
        metric_schema,
    )


def build_unit_vectors(components: DataFrame) -> DataFrame:
    """Return ``features`` and L2-normalised ``weights`` per item, excluding zero vectors."""
    return checkpoint(
        _assemble_vectors(components)
        .where("norm > 0")
        .selectExpr(
            "item", "features", "transform(weights, weight -> weight / norm) AS weights"
        )
    )


def select_top_k_per_item(
    matches: DataFrame, k: int, metric: str = "similarity"
) -> DataFrame:
    """Return each item's top ``k`` matches with their ``rank``.

    Scores are rounded to nine decimals, and ties are broken by ascending ``other``.
    """
    window = Window.partitionBy("item").orderBy(F.round(metric, 9).desc(), "other")
    ranked = matches.withColumn("rank", F.row_number().over(window)).where(
        F.col("rank") <= k
    )
    return ranked.selectExpr("item", "bigint(rank) AS rank", "* EXCEPT (item, rank)")


def find_exact_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours in ``vectors``, excluding itself.

    Both inputs must be unit vectors from :func:`build_unit_vectors`.
    """
    compare = partial(tiles.best_matches, k=k)
    return select_top_k_per_item(
        _compare_all_tiles(queries, vectors, tile_size, compare, "similarity double"), k
    )


def find_nearest_neighbours(
    components: DataFrame, k: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find each item's ``k`` nearest neighbours by exact cosine similarity.

    Returns (item, rank, other, similarity). Every pair is scored, so use this when the number of
    items does not grow with event volume. Zero vectors are excluded.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors = build_unit_vectors(components)
    return find_exact_neighbours(vectors, vectors, k, tile_size)


def compute_overlap_similarities(
    components: DataFrame, min_shared: int, tile_size: int = 128
) -> DataFrame:
    """Return (item, other, shared, similarity) for pairs sharing at least ``min_shared`` features.

    Cosine similarity is computed over the shared features only. Nearly every pair can qualify, so
    the output size is quadratic in the number of items. Each pair is emitted once, in its tile,
    whereas a self-join on the feature would emit it once per shared feature.
    """
    vectors = checkpoint(
        _assemble_vectors(components).where(F.size("features") >= min_shared)
    )
    compare = partial(tiles.overlap_cosines, min_shared=min_shared)
    return _compare_all_tiles(
        vectors, vectors, tile_size, compare, "shared bigint, similarity double"
    )
