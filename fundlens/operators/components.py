"""Connected components by alternating large-star and small-star rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.operators.metrics import salted_join
from fundlens.operators.sizing import partitions_for
from fundlens.session import ensure_checkpoint_dir, release_unused

LINKS_PER_TASK = 250_000


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges, whatever their order."""
    return tuple(
        edges.agg(
            F.count(F.lit(1)),
            F.sum(F.xxhash64("node", "low").cast("decimal(38,0)")),
            F.sum(F.xxhash64("low", "node").cast("decimal(38,0)")),
        ).first()
    )


def _either_way(links: DataFrame, a: str, b: str) -> DataFrame:
    """Each link from both of its ends."""
    ends = F.array(F.struct(F.col(a), F.col(b)), F.struct(F.col(b).alias(a), F.col(a).alias(b)))
    return links.select(F.inline(ends))


def star_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b), labelled by the
    smallest node of its component. Edges may repeat, point either way or
    join a node to itself; edges with a null end are ignored.

    A large-star round links each node's larger neighbours to the smallest
    neighbour; a small-star round does so for the smaller ones. The number
    of edges never grows, and a long chain shortens to a star in a few
    rounds. It ends when a round changes nothing. Smallest neighbours are
    aggregated before the shuffle and joined back, so the many edges of one
    node never have to sit in one task.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = F.col("a"), F.col("b")
    every = edges.where(a.isNotNull() & b.isNotNull()).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("low")
    )
    every = every.distinct().checkpoint()
    loops = every.where("node = low").select("node", F.col("node").alias("component"))
    links = every.where("node > low")
    before = _fingerprint(links)
    while True:
        # Each round has as many tasks as its links need, a small graph only one.
        tasks = partitions_for(before[0], LINKS_PER_TASK)
        links = links.coalesce(tasks)
        smallest = _either_way(links, "node", "low").groupBy("node").agg(F.min("low").alias("least"))
        smallest = smallest.select("node", F.least("node", "least").alias("least"))
        # Here "node" still has the larger end of each link in "other".
        upper = links.select(F.col("low").alias("node"), F.col("node").alias("other"))
        large = salted_join(upper, smallest, "node", spread="other").select(F.col("other").alias("node"), F.col("least").alias("low"))
        large = large.distinct().checkpoint().coalesce(tasks)
        smallest = large.groupBy("node").agg(F.min("low").alias("least"))
        ends = F.array(*(F.struct(F.col(end).alias("node"), F.col("least").alias("low")) for end in ("node", "low")))
        moved = salted_join(large, smallest, "node", spread="low").select(F.inline(ends))
        links = moved.where("node > low").distinct().checkpoint()
        after = _fingerprint(links)
        release_unused(links.sparkSession)
        if after == before:
            break
        before = after
    nodes = F.array(*(F.struct(F.col(end).alias("node"), F.col("low").alias("component")) for end in ("node", "low")))
    return links.select(F.inline(nodes)).unionByName(loops).groupBy("node").agg(F.min("component").alias("component"))
