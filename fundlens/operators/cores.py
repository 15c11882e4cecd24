"""Core numbers: how deep inside a graph each node sits.

A node's core number is the largest k for which it belongs to a set of nodes
that each have at least k neighbours within the set.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.operators.metrics import salted_join
from fundlens.operators.numbering import identified
from fundlens.operators.sizing import partitions_for, shuffle_partitions
from fundlens.session import checkpointed, release_unused

LINKS_PER_TASK = 250_000


def core_numbers(links: DataFrame) -> DataFrame:
    """(node, neighbours, core) for every node of ``links``, distinct pairs
    (node, other) that list each edge from both of its ends.

    Every node starts with its number of neighbours. In each round it takes the
    largest k such that k neighbours have k or more, which ends at the core
    numbers. The links stay where they are, as pairs of numbers dealt out by the
    neighbour: a round moves only the values, counted before the shuffle, so a
    node with very many neighbours moves as few rows. A long chain of weakly
    linked nodes loosens from its ends, one node a round.
    """
    spark = links.sparkSession
    links = links.persist(StorageLevel.MEMORY_AND_DISK)
    nodes = identified(links.groupBy("node").agg(F.count(F.lit(1)).alias("neighbours")), "id")
    tasks = partitions_for(nodes.agg(F.sum("neighbours")).first()[0] or 0, LINKS_PER_TASK)
    to, of = nodes.select("node", F.col("id").alias("to")), nodes.select(F.col("node").alias("other"), F.col("id").alias("of"))
    placed = salted_join(salted_join(links, to, "node", spread="other").select("to", "other"), of, "other", spread="to")
    placed = placed.select("to", "of").repartition(tasks, "of").persist(StorageLevel.MEMORY_AND_DISK)
    placed.count()
    links.unpersist()
    cores = nodes.select("id", F.col("neighbours").alias("core"))
    before = None
    falling = Window.partitionBy("to").orderBy(F.desc("core"))
    with shuffle_partitions(spark, tasks):
        while True:
            heard = placed.join(cores.withColumnRenamed("id", "of"), "of")
            counted = heard.groupBy("to", "core").agg(F.count(F.lit(1)).alias("count"))
            upto = counted.select("to", F.least("core", F.sum("count").over(falling)).alias("core"))
            cores = checkpointed(upto.groupBy(F.col("to").alias("id")).agg(F.max("core").alias("core")))
            # Values only ever fall, so an equal sum means equal values.
            total = cores.agg(F.sum("core")).first()[0]
            release_unused(spark)
            if total == before:
                break
            before = total
    placed.unpersist()
    return nodes.join(cores, "id").select("node", "neighbours", "core")
