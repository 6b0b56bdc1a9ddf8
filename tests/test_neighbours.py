"""Test tiled similarity search against brute-force pairwise comparison."""

import math
import random
from collections import Counter
from importlib import resources
from itertools import combinations

import numpy as np
import pytest

from eventshare.operators.neighbour_descent import find_approximate_neighbours
from eventshare.operators.neighbours import (
    find_nearest_neighbours,
    compute_overlap_similarities,
)
from eventshare.plans import similarity
from eventshare.plans.catalog import with_definitions
from eventshare.plans.similarity.jobs import similar_sources
from eventshare.runtime import create_local_dataframe
from tests.support import assert_rows, run_sql


def _make_vectors() -> dict[str, dict[str, float]]:
    """Build 100 clustered vectors, 50 duplicates, one with no shared features and a zero vector."""
    rng = random.Random(11)
    vectors = {
        f"item {i}": {
            f"f{i % 4 * 3 + j}": rng.uniform(-0.2, 1) for j in rng.sample(range(6), 4)
        }
        for i in range(100)
    }
    vectors |= {f"copy {i}": {"f0": 1.0, "f1": 2.0, "f2": 2.0} for i in range(50)}
    return vectors | {"é": {"own": 1.0}, "zero": {"f0": 0.0, "f1": 0.0, "f2": 0.0}}


def _cosine(a: dict, b: dict) -> float | None:
    norm_product = math.hypot(*a.values()) * math.hypot(*b.values())
    return (
        sum(a[key] * b[key] for key in a.keys() & b.keys()) / norm_product
        if norm_product
        else None
    )


@pytest.fixture(scope="module")
def cells(spark):
    rows = [
        (item, *entry)
        for item, vector in _make_vectors().items()
        for entry in vector.items()
    ]
    return create_local_dataframe(
        spark, rows, "item string, feature string, weight double"
    )


@pytest.mark.parametrize("tile_size", [6, 30, 1000])
def test_tiled_search_is_exact(cells, tile_size):
    vectors = {
        item: vector for item, vector in _make_vectors().items() if item != "zero"
    }
    expected = []
    for item, vector in vectors.items():
        scores = {
            other: _cosine(vector, vectors[other]) for other in vectors.keys() - {item}
        }
        top_k = sorted(scores, key=lambda other: (-round(scores[other], 9), other))[:4]
        expected += [
            (item, rank, other, scores[other]) for rank, other in enumerate(top_k, 1)
        ]
    assert_rows(find_nearest_neighbours(cells, 4, tile_size), expected)


def test_each_overlapping_pair_is_scored_once_on_its_shared_features(cells):
    vectors, expected = _make_vectors(), []
    for a, b in combinations(sorted(vectors), 2):
        shared_features = vectors[a].keys() & vectors[b].keys()
        if len(shared_features) >= 3:
            subvectors = (
                {key: vectors[item][key] for key in shared_features} for item in (a, b)
            )
            expected.append((a, b, len(shared_features), _cosine(*subvectors)))
    assert_rows(
        compute_overlap_similarities(cells, min_shared=3, tile_size=25), expected
    )


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1", "awkward"])
def test_similar_sources_recall_at_5_is_at_least_90_percent(
    spark, data_root, awkward_tables, tables
):
    data_dir = awkward_tables if tables == "awkward" else str(data_root / tables)
    query = (resources.files(similarity) / "source_cosines.sql").read_text()
    exact = {
        (host, other): scores
        for host, other, *scores in run_sql(data_dir, with_definitions(query))[1]
    }
    hosts = {host for host, _ in exact}

    rows = similar_sources(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows)
    assert Counter(row.host for row in rows) == dict.fromkeys(
        hosts, min(5, len(hosts) - 1)
    )
    assert [row.similarity for row in rows] == pytest.approx(
        [exact[row[:2]][0] for row in rows]
    )
    assert sum(row.similarity >= exact[row[:2]][1] - 1e-9 for row in rows) >= 0.9 * len(
        rows
    )


def test_nn_descent_handles_duplicate_and_isolated_vectors(cells):
    thresholds = dict(
        find_nearest_neighbours(cells, 4).groupBy("item").min("similarity").collect()
    )
    rows = find_approximate_neighbours(cells, 4).matches.collect()
    assert Counter(row.item for row in rows) == dict.fromkeys(thresholds, 4)
    assert (
        np.mean([row.similarity >= thresholds[row.item] - 1e-9 for row in rows]) >= 0.9
    )


def test_scored_pair_count_grows_subquadratically(spark):
    def count_scored_pairs(n_items: int) -> int:
        rng = np.random.default_rng(0)
        vectors = rng.dirichlet(np.ones(8), n_items) @ rng.dirichlet(
            np.full(20, 0.3), 8
        )
        rows = [(*index, weight) for index, weight in np.ndenumerate(vectors)]
        result = find_approximate_neighbours(
            create_local_dataframe(
                spark, rows, "item long, feature long, weight double"
            ),
            5,
        )
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        thresholds = np.sort(unit_vectors[:500] @ unit_vectors.T)[:, -6]
        matches = result.matches.filter("item < 500").collect()
        assert (
            np.mean([row.similarity >= thresholds[row.item] - 1e-9 for row in matches])
            >= 0.9
        )
        return result.scored_pairs

    assert count_scored_pairs(8_000) < 8**1.3 * count_scored_pairs(1_000)
