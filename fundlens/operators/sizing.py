"""Partition counts that follow the data instead of the session setting.

Iterative algorithms (k-means, logistic regression, PageRank) run many
passes over the same rows; with a fixed session-wide partition count a
small input runs hundreds of near-empty tasks per pass, and a large one may
get too few.  These helpers size the partitions from the measured row count.
"""

from __future__ import annotations

import math
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def partitions_for(rows: int, rows_per_partition: int, upper: int | None = None) -> int:
    parts = max(1, math.ceil(rows / max(1, rows_per_partition)))
    return min(parts, upper) if upper else parts


def persisted_and_sized(df: DataFrame, rows_per_partition: int = 200_000) -> tuple[DataFrame, int]:
    """Materialize ``df`` once, then keep it in as many partitions as its
    row count needs (never more than it has).  Returns (rows, row count);
    the caller unpersists the returned frame when done."""
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = cached.count()
    sized = cached.coalesce(partitions_for(n, rows_per_partition)).persist(StorageLevel.MEMORY_AND_DISK)
    sized.count()
    cached.unpersist()
    return sized, n


@contextmanager
def shuffle_partitions(spark: SparkSession, parts: int):
    """Run a block with ``spark.sql.shuffle.partitions`` set to ``parts`` and
    restore the previous value afterwards."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        yield parts
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
