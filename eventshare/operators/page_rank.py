"""Weighted PageRank using iterative joins, with a proven error bound for every node.

Ranks solve ``x = (1 - damping) + damping * P'x``. Normalised to sum to 1, they equal PageRank with
uniform teleportation from dangling nodes, so no iteration needs a global sum. If an iteration's
deltas all lie in an interval around zero of width ``e * (1 - damping)``, every normalised rank has
a relative error of at most ``e / (1 - e)``.

Only relays, the nodes with both incoming and outgoing edges, are iterated. Other nodes either have
the fixed rank ``1 - damping`` or propagate no rank, so the long tail of names seen once costs a
single pass at the end.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventshare.runtime import checkpoint, stage

EDGES_PER_SHARD = 50_000

# Iteration batches that may fail to tighten the error bound before we assume rounding dominates.
_MAX_STALLS = 3

# Iterations between checkpoints. Their ranks are stored in the columns rank_0, rank_1 and so on.
_STEPS = 8
_RANK_COLUMNS = [f"rank_{step + 1}" for step in range(_STEPS)]
_RANK_DELTA_EXPRS = [f"(rank_{step + 1} - rank_{step})" for step in range(_STEPS)]


def _index_graph(links: DataFrame, edges_per_shard: int) -> tuple[DataFrame, DataFrame]:
    """Return nodes and edges keyed by numeric ids, sharding the edges of high-out-degree nodes."""
    weighted_edges = stage(
        links.groupBy("source", "target").agg(F.expr("count(*) AS weight"))
    )
    nodes = stage(
        weighted_edges.selectExpr(
            "stack(2, source, 0L, weight, target, weight, 0L) AS (node, got, sent)"
        )
        .groupBy("node")
        .agg(
            F.expr("sum(got) AS incoming"),
            F.expr("sum(sent) AS outgoing"),
            F.expr(f"count_if(sent > 0) DIV {edges_per_shard:d} + 1 AS shards"),
        )
        .withColumn("id", F.monotonically_increasing_id())
    )
    targets = nodes.selectExpr(
        "node AS target", "id AS target_id", "outgoing > 0 AS to_relay"
    )
    edges = stage(
        weighted_edges.join(targets, "target")
        .join(nodes.withColumnRenamed("node", "source"), "source")
        .selectExpr(
            "id AS source",
            "pmod(xxhash64(target_id), shards) AS shard",
            "target_id AS target",
            "weight / outgoing AS share",
            "incoming > 0 AS from_relay",
            "to_relay",
        )
    )
    return nodes, edges


def _build_relay_edges(edges: DataFrame, damping: float) -> DataFrame:
    """Return the edges between relays, plus a zero-weight self-loop for each relay.

    The self-loop supplies ``base``, the constant contribution from teleportation and non-relay
    nodes, and carries the relay's state between iterations.
    """
    base = (1 - damping) * (1 + damping * F.expr("sum(if(from_relay, 0, share))"))
    self_loops = (
        edges.filter("to_relay")
        .groupBy("target")
        .agg(base.alias("base"))
        .selectExpr("target AS source", "0L AS shard", "target", "0D AS share", "base")
    )
    internal_edges = edges.filter("from_relay AND to_relay").withColumn(
        "base", F.lit(0.0)
    )
    return stage(self_loops.union(internal_edges.select(self_loops.columns)))


def _replicate_ranks_to_shards(ranks: DataFrame) -> DataFrame:
    """Replicate each relay's row to every shard of its outgoing edges.

    Hints a shuffle hash join, as a broadcast would collect all ranks on the driver every iteration.
    """
    shard_sql = "explode(sequence(0L, shards - 1)) AS shard"
    return ranks.selectExpr("id AS source", shard_sql, "* EXCEPT (id)").hint(
        "shuffle_hash"
    )


def _walk(edges: DataFrame, ranks: DataFrame, damping: float) -> DataFrame:
    """Run ``_STEPS`` iterations from (id, shards, rank_0), adding a rank column for each."""
    for step in range(_STEPS):
        state_columns = ["shards", "rank_0", *_RANK_COLUMNS[:step]]
        state_exprs = (
            f"max(if(source = target, {name}, NULL))" for name in state_columns
        )
        next_rank_sql = f"sum(base + {damping!r}D * rank_{step} * share)"
        ranks = (
            edges.join(_replicate_ranks_to_shards(ranks), ["source", "shard"])
            .groupBy("target")
            .agg(*map(F.expr, [*state_exprs, next_rank_sql]))
            .toDF("id", *state_columns, _RANK_COLUMNS[step])
        )
    return checkpoint(ranks)


def _weighted_sum_sql(weights: np.ndarray, terms: list[str]) -> str:
    return " + ".join(
        f"{weight!r}D * {term}" for weight, term in zip(weights.tolist(), terms)
    )


def _extrapolate(rank_history: DataFrame) -> tuple[str, float]:
    """Return SQL for the next starting ranks and the width of the interval bounding their deltas.

    Reduced rank extrapolation combines the iterates to minimise the residual. The result is much
    closer to the limit than the last iterate, which halves the number of passes. It is used only if
    its L1 residual is smaller, so it never slows convergence.
    """
    pairs = combinations_with_replacement(_RANK_DELTA_EXPRS, 2)
    gram = np.zeros((_STEPS, _STEPS))
    gram[np.triu_indices(_STEPS)] = rank_history.selectExpr(
        *(f"coalesce(sum({a} * {b}), 0)" for a, b in pairs)
    ).first()
    gram = (gram + np.triu(gram, 1).T) / (gram.max() or 1)
    weights = np.linalg.solve(gram + 1e-13 * np.eye(_STEPS), np.ones(_STEPS))
    weights /= weights.sum()

    candidates = {
        _RANK_COLUMNS[-1]: _RANK_DELTA_EXPRS[-1],
        _weighted_sum_sql(weights, _RANK_COLUMNS): _weighted_sum_sql(
            weights, _RANK_DELTA_EXPRS
        ),
    }
    stats_template = (
        "struct(nvl(sum(abs({0})), 0), greatest(max({0}), 0) - least(min({0}), 0))"
    )
    delta_stats = rank_history.selectExpr(
        *map(stats_template.format, candidates.values())
    ).first()
    (_, delta_range), rank_sql = min(zip(delta_stats, candidates))
    return rank_sql, delta_range


def page_rank(
    links: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.001,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute PageRank over directed ``links``, returning (node, incoming, outgoing, influence)."""
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    nodes, edges = _index_graph(links, edges_per_shard)
    relays = nodes.filter("incoming > 0 AND outgoing > 0")
    relay_edges = _build_relay_edges(edges, damping)

    ranks = relays.selectExpr("id", "shards", "1D AS rank_0")
    delta_range = float("inf")
    n_stalls = 0
    while not delta_range <= (1 - damping) * tolerance / (1 + tolerance):
        rank_history = _walk(relay_edges, ranks, damping)
        previous_range, (rank_sql, delta_range) = delta_range, _extrapolate(
            rank_history
        )
        n_stalls += not delta_range < previous_range
        if n_stalls > _MAX_STALLS:
            raise RuntimeError(
                f"PageRank stopped improving short of the tolerance {tolerance}"
            )
        ranks = rank_history.selectExpr("id", "shards", f"{rank_sql} AS rank_0")

    contribution = F.coalesce("rank_0", F.lit(1 - damping)) * F.col("share")
    contribution_sums = (
        edges.join(_replicate_ranks_to_shards(ranks), ["source", "shard"], "left")
        .groupBy(F.col("target").alias("id"))
        .agg(F.sum(contribution).alias("received"))
    )
    rank = 1 - damping + damping * F.expr("coalesce(received, 0)")
    ranked = checkpoint(
        nodes.join(contribution_sums, "id", "left").withColumn("rank", rank)
    )
    influence = F.col("rank") / ranked.agg(F.sum("rank")).scalar()
    return ranked.select("node", "incoming", "outgoing", influence.alias("influence"))
