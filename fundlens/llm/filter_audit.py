"""How filters interact: what each one removes in every order of applying them.

Every document gets a mask of the filters it fails. The masks are counted per
part of the corpus, and each part's counts become a decision diagram: one level
per filter, two branches (failed, passed) at each node, and on every node the
number of documents below it. Following the passed branches from the top gives
what each step of that order keeps and removes. The next order comes from
swapping two neighbouring levels, so no order looks at documents again.

Defined results: a null text counts as empty, a null part as the empty string.
Of equal texts one row passes the filter for copies, that with the smallest id
(null ids last). Labels that repeat an id count as set if one of them is set.
An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StringType, StructField, StructType

from fundlens.llm.words import hash_words, text_slices
from fundlens.sources.tables import read_table

# A: under 200 words; B: under half of the words are different ones; C: over 3 %
# capital letters; D: holds a symbol; E: copy of another document.
FILTERS = "ABCDE"
FEWEST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT, SYMBOLS = 200, 50, 3, b"#$%&*|"
COPY = 1 << FILTERS.index("E")

_CAPITAL, _SYMBOL = np.zeros((2, 256), bool)
_CAPITAL[ord("A") : ord("Z") + 1] = True
_SYMBOL[list(SYMBOLS)] = True


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mask of the filters A to D that each text fails, and its digest."""
    for batch in batches:
        masks, digests = [], []
        for _, texts in text_slices(batch.column("text")):
            found = hash_words(texts)
            words = np.diff(found.first)
            distinct = np.array([len(np.unique(found.hashes[a:b])) for a, b in zip(found.first[:-1], found.first[1:])])

            def count(chosen: np.ndarray) -> np.ndarray:
                sums = np.concatenate(([0], np.cumsum(chosen)))
                return np.diff(sums[found.ends])

            failed = (
                words < FEWEST_WORDS,
                100 * distinct < LEAST_DISTINCT_PERCENT * words,
                # Code points: all bytes but those that continue one.
                100 * count(_CAPITAL[found.raw]) > MOST_CAPITALS_PERCENT * count((found.raw & 0xC0) != 0x80),
                count(_SYMBOL[found.raw]) > 0,
            )
            masks.append(sum(fails.astype(np.int32) << k for k, fails in enumerate(failed)))
            digests += [hashlib.sha256(found.raw[a:b]).digest() for a, b in zip(found.ends[:-1], found.ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("part"), pa.array(np.concatenate(masks or [[]]), pa.int32()), pa.array(digests, pa.binary())],
            names=["id", "part", "mask", "digest"],
        )


def failure_masks(documents: DataFrame, labels: DataFrame, part_col: str = "lang") -> DataFrame:
    """How many documents of each part fail exactly the filters of each mask:
    part, mask, documents, good and toxic (those labelled so)."""
    texts = documents.select(F.col("doc_id").alias("id"), F.coalesce(part_col, F.lit("")).alias("part"), "text")
    fields = [texts.schema["id"], StructField("part", StringType()), StructField("mask", IntegerType()), StructField("digest", BinaryType())]
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    marked = texts.mapInArrow(_measured, StructType(fields)).join(marks, "id", "left")
    marked = marked.withColumns({name: F.coalesce(name, F.lit(0)) for name in ("good", "toxic")})
    # Copies are counted within each task first, so a text with very many
    # copies moves as few rows.
    kinds = marked.groupBy("digest", "part", "mask", "good", "toxic").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("rows"))
    by_id = Window.partitionBy("digest").orderBy(F.col("first").asc_nulls_last(), "part", "good", "toxic")
    originals = (F.row_number().over(by_id) == 1).cast("long")
    split = F.array(
        F.struct("mask", F.col("originals").alias("documents")),
        F.struct(F.col("mask").bitwiseOR(F.lit(COPY)).alias("mask"), (F.col("rows") - F.col("originals")).alias("documents")),
    )
    counted = kinds.withColumn("originals", originals).select("part", "good", "toxic", F.inline(split)).where("documents > 0")
    return counted.groupBy("part", "mask").agg(
        F.sum("documents").alias("documents"),
        F.sum(F.col("documents") * F.col("good")).alias("good"),
        F.sum(F.col("documents") * F.col("toxic")).alias("toxic"),
    )


class Node(NamedTuple):
    """weight: documents, good and toxic ones below; branches: None at the end."""

    weight: tuple[int, ...]
    failed: Node | None = None
    passed: Node | None = None


@lru_cache(4096)
def joined(failed: Node, passed: Node) -> Node:
    """A node over two branches; equal ones are one node."""
    return Node(tuple(a + b for a, b in zip(failed.weight, passed.weight)), failed, passed)


def diagram(weights: dict[int, tuple[int, ...]], levels: int, level: int = 0, mask: int = 0) -> Node:
    """The diagram of counts by mask; level k asks for bit k."""
    if level == levels:
        return Node(weights.get(mask, (0, 0, 0)))
    return joined(diagram(weights, levels, level + 1, mask | 1 << level), diagram(weights, levels, level + 1, mask))


@lru_cache(4096)
def swapped(top: Node, level: int) -> Node:
    """The diagram with this level and the next in exchanged places."""
    if level:
        return joined(swapped(top.failed, level - 1), swapped(top.passed, level - 1))
    return joined(joined(top.failed.failed, top.passed.failed), joined(top.failed.passed, top.passed.passed))


def neighbour_swaps(levels: int) -> Iterator[int]:
    """Levels to swap with the next, one after another, so that every order
    comes up exactly once: the last filter sweeps through each order of the others."""
    others, up = (neighbour_swaps(levels - 1) if levels > 1 else iter(())), True
    while True:
        yield from range(levels - 2, -1, -1) if up else range(levels - 1)
        swap = next(others, None)
        if swap is None:
            return
        yield swap + up
        up = not up


def _steps(order: str, top: Node) -> Iterator[dict]:
    """What each filter does in this order, along the branches of what passed."""
    for step, name in enumerate(order, 1):
        only = top.failed
        while only.passed:
            only = only.passed
        removed, good, toxic = top.failed.weight
        yield {
            "filter_order": order,
            "step": step,
            "filter": name,
            "kept": top.passed.weight[0],
            "removed": removed,
            "unique_fails": only.weight[0],
            "good_lost": good,
            "toxic_lost": toxic,
        }
        top = top.passed


def audit_orders(masks: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, with what the step
    keeps and removes, how many of its failures were removed before (redundant),
    and what its filter removes over all orders together (shapley)."""

    def audit(key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
        weights = {int(row.mask): (int(row.documents), int(row.good), int(row.toxic)) for row in counts.itertuples()}
        top, order = diagram(weights, len(filters)), list(filters)
        rows = list(_steps(filters, top))
        for level in neighbour_swaps(len(filters)):
            top = swapped(top, level)
            order[level], order[level + 1] = order[level + 1], order[level]
            rows += _steps("".join(order), top)
        found = pd.DataFrame(rows)
        removed = found.groupby("filter")["removed"]
        # The first filter of an order removes all that fail it.
        found["redundant"] = removed.transform("max") - found["removed"]
        found["shapley"] = removed.transform("sum")
        return found.assign(part=key[0])[names]

    counts = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    schema = "part string, filter_order string, step int, filter string, " + ", ".join(f"{name} long" for name in counts)
    names = ["part", "filter_order", "step", "filter", *counts]
    return masks.groupBy("part").applyInPandas(audit, schema)


def audit_corpus_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five filters over the documents, per language."""
    return audit_orders(failure_masks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")))
