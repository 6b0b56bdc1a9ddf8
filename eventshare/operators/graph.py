"""Graph algorithms as iterative joins, for the meeting network and the event code hierarchy.

No step collects a node's adjacency list. Each iteration is staged to shared storage, which
truncates the lineage and lets a job recover from executor loss.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventshare.runtime import stage


def build_meeting_edges(feed: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Return one (source, target) edge per meeting row between two distinct, named actors."""
    return (
        feed.filter(F.col("eventcode").isin(*codes))
        .filter("actor1name != '' AND actor2name != '' AND actor1name != actor2name")
        .selectExpr("actor1name AS source", "actor2name AS target")
    )


def find_ancestors(tree: DataFrame) -> DataFrame:
    """Return the transitive closure of ``parent`` as (node, ancestor) pairs, including self-pairs.

    Each iteration doubles the maximum path length. Cycles are safe; unknown parents are ignored.
    """
    valid_parents = tree.selectExpr("node AS parent")
    edges = tree.join(valid_parents, "parent", "left_semi").select("node", "parent")
    closure = stage(tree.selectExpr("node", "node AS ancestor").union(edges).distinct())
    size, previous_size = closure.count(), None
    while size != previous_size:
        extended_paths = closure.toDF("node", "via").join(
            closure.toDF("via", "ancestor"), "via"
        )
        closure = stage(extended_paths.select("node", "ancestor").distinct())
        size, previous_size = closure.count(), size
    return closure


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("source != target")
        .selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        .distinct()
    )


def _to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, neighbour)"
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's ``leader`` from itself and its neighbours by lowest seeded hash."""
    node_key, neighbour_key = (
        f"named_struct('order', xxhash64({endpoint}, {seed:d}), 'node', {endpoint})"
        for endpoint in ("node", "neighbour")
    )
    representative = F.expr(f"min(least({node_key}, {neighbour_key})).node AS leader")
    return _to_bidirectional_edges(edges).groupBy("node").agg(representative)


def find_component_representatives(
    edges: DataFrame, materialise: Callable[[DataFrame], DataFrame] = stage
) -> DataFrame:
    """Map each ``node`` of the materialised ``edges`` to its component representative, ``leader``.

    Nodes are contracted into their representatives until no edges remain. Each new random ordering
    removes a constant fraction of the nodes, so even a path graph takes a logarithmic number of
    iterations (Boegeholz et al., "In-database connected component analysis", 2020). Each ordering
    is used for two iterations, which a hub needs to merge with all its neighbours.
    """
    mappings = []
    while not mappings or not edges.isEmpty():
        representatives = materialise(
            _choose_representatives(edges, seed=len(mappings) // 2)
        )
        mappings.append(representatives)
        for endpoint in ("source", "target"):
            edges = edges.join(representatives.toDF(endpoint, "leader"), endpoint)
            edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges = materialise(_to_undirected_edges(edges))

    assignments = mappings.pop()
    for representatives in reversed(mappings):
        joined = representatives.join(
            assignments.toDF("leader", "final"), "leader", "left"
        )
        assignments = joined.selectExpr("node", "coalesce(final, leader) AS leader")
    return assignments


def find_connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return each node's component (``group_name``, ``group_size``) and degree (``partners``).

    Edges are treated as undirected.
    """
    edges = stage(_to_undirected_edges(raw_edges))
    assignments = stage(find_component_representatives(edges))
    # Staged so the join below has two plain inputs and Spark can split a skewed partition.
    components = stage(
        assignments.groupBy("leader").agg(
            F.expr("min(node) AS group_name"), F.expr("count(*) AS group_size")
        )
    )
    degrees = (
        _to_bidirectional_edges(edges)
        .groupBy("node")
        .agg(F.expr("count(*) AS partners"))
    )
    return (
        assignments.join(components, "leader")
        .join(degrees, "node")
        .select("node", "group_name", "group_size", "partners")
    )
