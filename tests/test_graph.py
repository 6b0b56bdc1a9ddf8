"""Test graph algorithms against small single-machine reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from eventshare import runtime
from eventshare.operators import graph
from eventshare.operators.page_rank import page_rank
from eventshare.plans.network import jobs
from eventshare.runtime import create_local_dataframe
from tests.support import (
    assert_rows,
    configured,
    make_event,
    get_physical_plan,
    write_tables,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def _make_edges() -> list[tuple[str, str]]:
    """Build a long sorted chain, a hub with a third of the edges, small cycles and random edges."""
    rng = random.Random(5)
    chain = [(f"chain {i:03}", f"chain {i + 1:03}") for i in range(150)]
    hub = [("hub", f"leaf {i}")[:: rng.choice([1, -1])] for i in range(160)]
    cycles = [
        ("a", "A"),
        ("A", "a"),
        ("é", "𝔸"),
        ("𝔸", " é"),
        (" é", "é"),
        ("feeder", "a"),
    ]
    random_edges = [
        tuple(f"n{i}" for i in rng.sample(range(120), 2)) for _ in range(100)
    ]
    return chain + hub + cycles + random_edges + random_edges[:30]


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    pairs = [*_make_edges(), ("a", "a"), ("a", ""), (None, "hub")]
    rows = [
        make_event("2020-05-01", code="036", actor1name=a, actor2name=b)
        for a, b in pairs
    ]
    rows.append(make_event("2020-05-01", code="010", actor1name="a", actor2name="hub"))
    return write_tables(tmp_path_factory.mktemp("graph"), feed_events=rows)


def test_groups_match_connected_components(spark, data):
    adjacency = defaultdict(set)
    for a, b in _make_edges():
        adjacency[a].add(b)
        adjacency[b].add(a)
    expected = []
    for actor in adjacency:
        component, frontier = set(), {actor}
        while frontier:
            component |= frontier
            frontier = set().union(*(adjacency[node] for node in frontier)) - component
        expected.append((actor, min(component), len(component), len(adjacency[actor])))
    assert_rows(jobs.actor_meeting_groups(spark, data), expected)


def _assert_page_rank(rows: list, damping: float) -> None:
    nodes = sorted({node for edge in _make_edges() for node in edge})
    weights = np.zeros((len(nodes), len(nodes)))
    for (a, b), weight in Counter(_make_edges()).items():
        weights[nodes.index(a), nodes.index(b)] = weight
    out_degree = weights.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_degree > 0, weights / np.maximum(out_degree, 1), 1 / len(nodes)
    )
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    expected_ranks = np.linalg.solve(
        np.eye(len(nodes)) - damping * transitions.T, teleport
    )

    actors, incoming, outgoing, influence = map(list, zip(*sorted(rows)))
    assert (actors, incoming, outgoing) == (
        nodes,
        list(weights.sum(axis=0)),
        list(out_degree.ravel()),
    )
    assert influence == pytest.approx(expected_ranks, rel=0.001)
    assert sum(influence) == pytest.approx(1, abs=1e-12)


def test_influence_matches_weighted_page_rank(spark, data):
    _assert_page_rank(jobs.actor_meeting_influence(spark, data).collect(), damping=0.85)


def test_page_rank_with_sharded_hubs_and_no_broadcast(spark, monkeypatch):
    monkeypatch.setattr(runtime, "BROADCAST_ROW_LIMIT", 0)
    edges_df = create_local_dataframe(
        spark, _make_edges(), "source string, target string"
    )
    with configured(spark, NO_BROADCAST_CONF):
        rows = page_rank(edges_df, damping=0.5, edges_per_shard=10).collect()
    _assert_page_rank(rows, damping=0.5)


def test_find_ancestors_handles_deep_chains_and_cycles(spark):
    chain = [(i, i + 1) for i in range(20)]
    edges_df = create_local_dataframe(
        spark, [*chain, (30, 31), (31, 30)], "node int, parent int"
    )
    expected = [(i, j) for i in range(20) for j in range(i, 20)]
    assert_rows(
        graph.find_ancestors(edges_df),
        [*expected, (30, 30), (30, 31), (31, 30), (31, 31)],
    )


def test_giant_component_uses_adaptive_skew_join(spark):
    edges_df = spark.range(1, 40_000, numPartitions=8).selectExpr(
        "0L AS source", "id AS target"
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, NO_BROADCAST_CONF | skew_conf):
        components_df = graph.find_connected_components(edges_df)
        assert {row.group_size for row in components_df.collect()} == {40_000}
    assert "skew=true" in get_physical_plan(components_df)


def test_page_rank_raises_when_convergence_stalls(spark, monkeypatch):
    monkeypatch.setattr(
        "eventshare.operators.page_rank._walk", lambda edges, ranks, *_: ranks
    )
    monkeypatch.setattr(
        "eventshare.operators.page_rank._extrapolate", lambda walk: ("rank_0", 0.5)
    )
    edges_df = create_local_dataframe(
        spark, [("a", "b"), ("b", "a")], "source string, target string"
    )
    with pytest.raises(RuntimeError, match="stopped improving"):
        page_rank(edges_df)


def test_ranks_are_never_broadcast(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        "eventshare.operators.page_rank.checkpoint",
        lambda ranks: plans.append(get_physical_plan(ranks))
        or runtime.checkpoint(ranks),
    )
    edges_df = create_local_dataframe(
        spark, [("a", "b"), ("b", "a")], "source string, target string"
    )
    with configured(spark, NO_BROADCAST_CONF):
        assert_rows(page_rank(edges_df), [("a", 1, 1, 0.5), ("b", 1, 1, 0.5)])
    assert plans and not any("Broadcast" in plan for plan in plans)
