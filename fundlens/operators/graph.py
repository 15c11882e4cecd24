"""Graph algorithms on edge DataFrames: connected components by star
contraction, breadth-first hop distances, and PageRank over shared groups.

All three iterate joins and aggregations keyed by node.  An investor named
in a large share of all rounds is a hot key: every aggregation by node is
partially aggregated before its shuffle, and joins against per-node tables
are planned by AQE (broadcast when the measured side is small, skew-split
otherwise).  Iteration state is materialized each round and checkpointed to
the shared checkpoint folder every few rounds, which keeps plans short and
lets a lost executor recompute from the last checkpoint.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.operators.components import star_components
from fundlens.operators.metrics import salted_join
from fundlens.operators.numbering import identified
from fundlens.operators.sizing import partitions_for, shuffle_partitions
from fundlens.session import ensure_checkpoint_dir, release_unused

# Member rows per partition in PageRank rounds.
ROWS_PER_ROUND_PARTITION = 50_000


class _Iteration:
    """Round state of an iterative algorithm.

    Each round's table is checkpointed (written to the shared checkpoint
    folder and re-read with a fresh plan).  Without it the logical plan of
    round k would contain all k earlier rounds, and planning time and driver
    memory would grow with every round; with it a lost executor recomputes
    at most one round.
    """

    def __init__(self, spark):
        ensure_checkpoint_dir(spark)
        self.rounds = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a round once: it is cached while the checkpoint is
        written (otherwise the write would compute the round a second time),
        then released, as the checkpoint files now back it."""
        self.rounds += 1
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        saved = cached.checkpoint(eager=True)
        cached.unpersist()
        return saved


def bipartite_components(left_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected components of a bipartite graph, labelled by the smallest
    left-node id in the component.

    ``left_nodes``: (left); ``edges``: (left, right), both of text. Returns
    (left, component).  Left nodes without edges are their own component.
    A prefix keeps the two kinds of node apart and sorts left nodes first.
    """
    named = edges.select(F.concat(F.lit("0"), "left").alias("a"), F.concat(F.lit("1"), "right").alias("b"))
    labels = star_components(named).where(F.col("node").startswith("0"))
    labels = labels.select(F.expr("substring(node, 2)").alias("left"), F.expr("substring(component, 2)").alias("component"))
    return left_nodes.select("left").distinct().join(labels, "left", "left").select(
        "left", F.coalesce("component", "left").alias("component")
    )


def bipartite_hops(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Breadth-first distances from seed left nodes through shared right
    nodes: one hop is left -> right -> left.

    ``seeds``: (left); ``edges``: (left, right).  Returns (left, hops, via)
    where ``via`` is the smallest seed at the node's distance.  Each round
    expands only the frontier and removes visited nodes with anti joins.
    """
    spark = seeds.sparkSession
    it = _Iteration(spark)
    frontier = it.keep(seeds.select("left", F.lit(0).alias("hops"), F.col("left").alias("via")).distinct())
    visited_left = frontier
    visited_right = None
    hop = 0
    while True:
        hop += 1
        reach_right = (
            edges.join(frontier.select("left", "via"), "left").groupBy("right").agg(F.min("via").alias("via"))
        )
        if visited_right is not None:
            reach_right = reach_right.join(visited_right.select("right"), "right", "left_anti")
        reach_right = it.keep(reach_right)
        reach_left = (
            salted_join(edges, reach_right, "right", spread="left")
            .groupBy("left")
            .agg(F.min("via").alias("via"))
            .join(visited_left.select("left"), "left", "left_anti")
            .select("left", F.lit(hop).alias("hops"), "via")
        )
        reach_left = it.keep(reach_left)
        if reach_left.limit(1).count() == 0:
            break
        # Visited sets are unions of checkpointed frontiers: one more scan
        # per round in the plan, no extra materialization.
        visited_right = reach_right if visited_right is None else visited_right.unionByName(reach_right)
        visited_left = visited_left.unionByName(reach_left)
        frontier = reach_left
    return visited_left


def shared_group_pagerank(
    members: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_rounds: int = 500,
) -> DataFrame:
    """PageRank of nodes that are linked once for each group they share; nodes
    that share none spread their score evenly. ``members``: distinct (group,
    node). Returns (node, score) with scores summing to 1.

    No pair of nodes is ever built. A node sends an equal part of its score
    along each of its links, so what a member receives from a group is the sum
    of all members' parts less its own, and a group of n members costs n rows.

    Solves y = (1 - d)/n + d * P'y, where the score of nodes without links is
    dropped instead of spread. Its solution is proportional to the PageRank
    vector with the dropped score spread evenly, so one normalization at the end
    gives the exact answer. Links count the same both ways, so the eigenvalues of
    d * P' are real and within d of 0. For such systems Chebyshev's iteration,
    which also weighs in the scores of two rounds before, needs about a quarter
    of the rounds. It ends when the L1 change of a round is below ``tol``.

    Nodes and groups are numbered, and the members stay where they are, once
    dealt out by node and once by group: a round moves only the parts to the
    groups and their sums back.
    """
    spark = members.sparkSession
    members = members.persist(StorageLevel.MEMORY_AND_DISK)
    groups = members.groupBy("group").agg((F.count(F.lit(1)) - 1).alias("others")).where(F.col("others") > 0)
    groups = identified(groups, "group_id")
    names = identified(members.select("node").distinct(), "id")
    n = names.count()
    if n == 0:
        members.unpersist()
        return names.select("node", F.lit(None).cast("double").alias("score"))
    # Groups of one link nobody.
    linked = salted_join(members.join(groups, "group").select("group_id", "others", "node"), names, "node", spread="group_id")
    linked = linked.select("group_id", "id", "others").persist(StorageLevel.MEMORY_AND_DISK)
    # Size the partitions from the row count (the session setting may be far too
    # high or low).
    parts = partitions_for(linked.count(), ROWS_PER_ROUND_PARTITION)
    members.unpersist()
    by_node, by_group = (
        linked.select("group_id", "id").repartition(parts, key).persist(StorageLevel.MEMORY_AND_DISK) for key in ("id", "group_id")
    )
    totals = linked.groupBy("id").agg(F.sum("others").alias("links"), F.count(F.lit(1)).alias("groups"))
    nodes = names.select("id").join(totals, "id", "left").repartition(parts, "id").persist(StorageLevel.MEMORY_AND_DISK)
    kept = [by_node, by_group, nodes]
    for table in kept:
        table.count()
    linked.unpersist()
    with shuffle_partitions(spark, parts):
        it = _Iteration(spark)
        base = F.lit((1.0 - damping) / n)
        state = nodes.select("id", "links", "groups", F.lit(1.0 / n).alias("score"), F.lit(0.0).alias("old"))
        part = F.col("score") / F.col("links")
        weight = 1.0
        for r in range(1, max_rounds + 1):
            sent = state.where("links > 0").select("id", part.alias("part"))
            sums = by_node.join(sent, "id").groupBy("group_id").agg(F.sum("part").alias("sum"))
            back = by_group.join(sums, "group_id").groupBy("id").agg(F.sum("sum").alias("sum"))
            received = F.coalesce(F.col("sum") - F.col("groups") * part, F.lit(0.0))
            plain = base + F.lit(damping) * received
            state = it.keep(
                state.join(back, "id", "left").select(
                    "id", "links", "groups", (F.lit(weight) * (plain - F.col("old")) + F.col("old")).alias("score"), F.col("score").alias("old")
                )
            )
            delta, total = state.agg(F.sum(F.abs(F.col("score") - F.col("old"))), F.sum("score")).first()
            release_unused(spark)
            if delta < tol:
                break
            weight = 1 / (1 - damping**2 * weight / (2 if r == 1 else 4))
        for table in kept:
            table.unpersist()
        if delta >= tol:
            raise RuntimeError(f"scores still change after {max_rounds} rounds; allow more rounds or a larger tolerance")
        return names.join(state, "id").select("node", (F.col("score") / F.lit(total)).alias("score"))
