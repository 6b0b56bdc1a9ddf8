"""Approximate nearest neighbour search (NN-Descent) over large sets of sparse vectors.

Random-hyperplane LSH initialises the neighbour graph. Later iterations compare items that share a
neighbour instead of all pairs, since a neighbour's neighbour is likely a neighbour (Dong et al.,
"Efficient k-nearest neighbor graph construction for generic similarity measures", 2011). The search
runs until it reaches the target recall on a sample of items whose exact neighbours are known.
"""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventshare.functions import tiles
from eventshare.operators.neighbours import (
    select_top_k_per_item,
    find_exact_neighbours,
    build_unit_vectors,
)
from eventshare.runtime import checkpoint

logger = logging.getLogger(__name__)

_INITIAL_LINKS = 12
_N_HASH_TABLES = 4
_RECALL_SAMPLE_SIZE = 128
# Use more links per item if an iteration neither raises hits nor reduces misses by this fraction.
_MIN_IMPROVEMENT = 0.1


@dataclass(frozen=True)
class SearchResult:
    """``matches`` as (item, rank, other, similarity), with sampled recall and scored pair count."""

    matches: DataFrame
    recall: float
    scored_pairs: int


def _with_centroid_dot_product(vectors: DataFrame, n_items: int) -> DataFrame:
    """Add ``pull``, the dot product of each vector with the centroid."""
    terms = vectors.selectExpr(
        "item", "inline(arrays_zip(features, weights)) AS (feature, weight)"
    )
    centroid = checkpoint(
        terms.groupBy("feature").agg((F.sum("weight") / n_items).alias("mean"))
    )
    dot_products = (
        terms.join(centroid, "feature")
        .groupBy("item")
        .agg(F.expr("sum(weight * mean) AS pull"))
    )
    return checkpoint(vectors.join(dot_products, "item"))


def _build_lsh_tiles(
    vectors: DataFrame, n_items: int, size: int, seed: int
) -> DataFrame:
    """Bucket items into tiles of about ``size`` using random hyperplanes through the centroid."""
    n_bits = max((n_items // size).bit_length() - 1, 0)
    signed_weight_sql = f"if(xxhash64(feature, plane, {seed:d}) < 0, -weight, weight)"
    terms_sql = f"zip_with(features, weights, (feature, weight) -> {signed_weight_sql})"
    projection_sql = f"aggregate({terms_sql}, 0D, (sum, term) -> sum + term)"
    planes_sql = (
        f"slice(sequence(0, {_N_HASH_TABLES * n_bits}), 1, {_N_HASH_TABLES * n_bits})"
    )
    projections = checkpoint(
        vectors.selectExpr(
            "item", f"transform({planes_sql}, plane -> {projection_sql}) AS heights"
        )
    )
    means = (
        projections.selectExpr("posexplode(heights)")
        .groupBy("pos")
        .avg("col")
        .collect()
    )
    thresholds = F.lit([round(mean, 9) for _, mean in sorted(means)]).cast(
        "array<double>"
    )
    signature = F.zip_with(
        "heights", thresholds, lambda value, threshold: value > threshold
    )
    buckets = (
        F.xxhash64(F.lit(i), F.slice(signature, i * n_bits + 1, n_bits))
        for i in range(_N_HASH_TABLES)
    )
    bucketed = projections.select("item", F.explode(F.array(*buckets)).alias("bucket"))
    tile_counts = bucketed.groupBy("bucket").agg(
        F.expr(f"ceil(count(*) / {size:d}) AS parts")
    )
    return bucketed.join(tile_counts, "bucket").selectExpr(
        f"xxhash64(bucket, pmod(xxhash64(item, bucket, {seed:d}), parts)) AS tile",
        "item",
        "true AS is_new",
    )


def _build_neighbourhood_tiles(links: DataFrame, width: int, seed: int) -> DataFrame:
    """Build tiles, each with an item's neighbours and about ``width`` of its reverse neighbours."""
    tile_counts = links.groupBy(F.col("other").alias("hub")).agg(
        F.expr(f"ceil(count(*) / {width:d}) AS parts")
    )
    members = links.selectExpr(
        "stack(2, item, other, true, other, item, false) AS (hub, member, is_own)",
        "is_new",
    )
    salt_sql = f"array(pmod(xxhash64(member, {seed:d}), parts))"
    return (
        members.join(tile_counts, "hub", "left")
        .fillna(1, ["parts"])
        .withColumn(
            "part", F.expr(f"explode(if(is_own, sequence(0L, parts - 1), {salt_sql}))")
        )
        .selectExpr("xxhash64(hub, part) AS tile", "member AS item", "is_new")
    )


def _refine_graph(
    graph: DataFrame | None, members: DataFrame, compare: Callable, k: int, width: int
) -> DataFrame:
    """Merge tile candidates into the graph, keeping the top ``k`` matches and ``width`` links per item."""
    item_type = dict(members.dtypes)["item"]
    members_sql = "sort_array(collect_list(struct(item, is_new, pull, features, weights))) AS members"
    score_schema = (
        f"item {item_type}, other {item_type}, similarity double, affinity double"
    )
    candidates = (
        members.groupBy("tile")
        .agg(F.expr(members_sql))
        .mapInArrow(partial(compare, k=k, width=width), score_schema)
        .withColumn("is_link", F.lit(False))
    )
    if graph is not None:
        candidates = candidates.union(graph.select(*candidates.columns))
    unique_pairs = candidates.groupBy("item", "other").agg(
        F.expr("max(similarity) AS similarity"),
        F.expr("max(affinity) AS affinity"),
        F.expr("count_if(is_link) = 0 AS is_new"),
    )
    links = select_top_k_per_item(unique_pairs, width, "affinity").withColumn(
        "is_link", F.lit(True)
    )
    return checkpoint(
        links.union(
            select_top_k_per_item(unique_pairs, k).withColumn("is_link", F.lit(False))
        )
    )


def find_approximate_neighbours(
    components: DataFrame, k: int, recall: float = 0.95
) -> SearchResult:
    """Find each item's approximate ``k`` nearest neighbours, with exact cosine similarities.

    A fraction of about ``recall`` of the matches are at least as similar as their item's true k-th
    neighbour. Less clustered vectors need more links per item. Zero vectors are excluded.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1 and recall must lie in (0, 1]")
    vectors = build_unit_vectors(components)
    n_items = vectors.count()
    sample = checkpoint(vectors.orderBy(F.xxhash64("item")).limit(_RECALL_SAMPLE_SIZE))
    ground_truth = checkpoint(find_exact_neighbours(sample, vectors, k))
    if not (n_expected := ground_truth.count()):
        return SearchResult(ground_truth, 1.0, 0)
    thresholds = ground_truth.groupBy("item").agg(
        F.expr("min(similarity) - 1e-9 AS floor")
    )

    vectors = _with_centroid_dot_product(vectors, n_items)
    (centroid_sq_norm,) = vectors.select(F.round(F.avg("pull"), 12)).first()
    scored_pairs = vectors.sparkSession.sparkContext.accumulator(
        min(n_items, _RECALL_SAMPLE_SIZE) * n_items
    )
    compare = partial(
        tiles.local_joins, mean_square=centroid_sq_norm, scored=scored_pairs
    )
    width = max(_INITIAL_LINKS, k)
    current_recall = 0.0
    graph = None
    members = _build_lsh_tiles(vectors, n_items, 2 * width, seed=0)
    for iteration in count(1):
        graph = _refine_graph(graph, members.join(vectors, "item"), compare, k, width)
        matches = graph.filter("NOT is_link").select(*ground_truth.columns)
        n_hits = matches.join(thresholds, "item").filter("similarity >= floor").count()
        previous_recall = current_recall
        current_recall = n_hits / n_expected
        if current_recall >= recall and matches.count() == n_items * min(
            k, n_items - 1
        ):
            logger.info(
                "Reached a recall of %.3f by scoring %d pairs",
                current_recall,
                scored_pairs.value,
            )
            return SearchResult(matches, current_recall, scored_pairs.value)

        members = _build_neighbourhood_tiles(graph.filter("is_link"), width, iteration)
        if current_recall - previous_recall <= _MIN_IMPROVEMENT * min(
            previous_recall, 1 - previous_recall
        ):
            width = math.ceil(1.5 * width)
            members = members.union(
                _build_lsh_tiles(vectors, n_items, 2 * width, iteration)
            )
