"""Ranked search of all documents for many short texts (items) at once.

Only the items' terms matter to the scores, so each document is reduced to its
bag: which of these terms it has, and how often. Documents whose bag and length
term m are identical form a class and score alike for every item. Classes are
found by hash and confirmed on the whole bag, each is scored once, and those
that can reach the first k places are expanded into their documents by
ascending id. At most the best k classes of an item can: each has a document
ahead of every document of the classes behind it.

Items are taken in blocks with a bounded number of terms, which every task
holds as arrays; each block is searched in all documents.

Defined results: null texts have no terms. Documents without a term count
nowhere, those without an id count but are never found. Rows that repeat an
item id are one item with all their terms; rows that repeat a document are
documents of their own. Items without terms, or whose terms occur nowhere,
find nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from fundlens.llm.shared import stored
from fundlens.llm.words import hash_words, text_slices
from fundlens.sources.tables import read_table

PLACES = 50
BLOCK_TERMS = 500_000  # terms of all items of a block, repeated between items
SCORES_AT_ONCE = 2_000_000

# Terms are the longest runs of ASCII letters and digits and of other characters.
_BREAKS = np.ones(256, bool)
_BREAKS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of each item's terms."""
    for batch in batches:
        found = hash_words(batch.column("text"), fold_case=True, breaks=_BREAKS)
        item = batch.column("item_id").take(pa.array(np.repeat(np.arange(len(batch)), np.diff(found.first))))
        yield pa.RecordBatch.from_arrays([item, pa.array(found.hashes.view(np.int64))], names=["item_id", "term"])


class Block:
    """Some items by their terms: item_ids; terms (sorted hashes); and items,
    which have the term, from first[term] to first[term + 1]."""

    def __init__(self, pairs: pa.Table):
        pairs = pairs.append_column("hash", pa.array(pairs["term"].to_numpy().view(np.uint64))).sort_by("hash")
        encoded = pairs["item_id"].combine_chunks().dictionary_encode("encode")
        self.item_ids = encoded.dictionary
        self.items = encoded.indices.to_numpy()
        self.terms, self.first = np.unique(pairs["hash"].to_numpy(), return_index=True)
        self.first = np.append(self.first, len(self.items))


def _bags(block: Block):
    """Each document's number of terms, and its bag: the places of its terms
    among those of the block, with their numbers of occurrences."""

    def reduce_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(block.terms)
        for batch in batches:
            lengths, bags = [], []
            for _, texts in text_slices(batch.column("text")):
                found = hash_words(texts, fold_case=True, breaks=_BREAKS)
                count = np.diff(found.first)
                place = np.minimum(np.searchsorted(block.terms, found.hashes), size - 1)
                known = block.terms[place] == found.hashes
                owner = np.repeat(np.arange(len(texts)), count)[known]
                entry, times = np.unique(owner * size + place[known], return_counts=True)
                bag = np.stack((entry % size, times), axis=1).astype("<u4")
                ends = np.searchsorted(entry, np.arange(len(texts) + 1) * size)
                lengths += count.tolist()
                bags += [bag[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(lengths, pa.int64()), pa.array(bags, pa.binary())], names=["id", "length", "bag"])

    return reduce_texts


def _unpacked(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and occurrences of every entry of the bags."""
    sizes = np.array([len(bag.as_buffer()) // 8 for bag in bags], np.int64)
    entries = np.frombuffer(b"".join(bag.as_buffer() for bag in bags), "<u4").reshape(-1, 2).astype(np.int64)
    return np.repeat(np.arange(len(bags)), sizes), entries[:, 0], entries[:, 1]


def _holders(size: int):
    """How many documents hold each term, per task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(_unpacked(batch.column("bag"))[1], minlength=size)
        terms = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(held[terms])], names=["term", "documents"])

    return count


def _best_classes(block: Block, weights: np.ndarray, places: int):
    """The classes that can reach the first places among those of a task."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, items = None, len(block.item_ids)
        least = np.zeros(items, np.int64)  # what a class needs to get in
        for batch in batches:
            rows = max(1, SCORES_AT_ONCE // items)
            for part in (batch.slice(start, rows) for start in range(0, len(batch), rows)):
                row, term, times = _unpacked(part.column("bag"))
                m = part.column("m").to_numpy()[row]
                value = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * m))
                scores = np.zeros(len(part) * items, np.int64)
                having = np.diff(block.first)[term]
                ends = np.cumsum(having)
                start = 0
                while start < len(term):
                    stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + SCORES_AT_ONCE)))
                    chosen, each = slice(start, stop), having[start:stop]
                    # Every item that has the term of an entry, entry by entry.
                    place = np.arange(each.sum()) + np.repeat(block.first[term[chosen]] - np.cumsum(each) + each, each)
                    np.add.at(scores, np.repeat(row[chosen] * items, each) + block.items[place], np.repeat(value[chosen], each))
                    start = stop
                scores = scores.reshape(-1, items)
                at, item = np.nonzero((scores >= least) & (scores > 0))
                found = pd.DataFrame({"item": item, "score": scores[at, item]})
                for name in ("first", "class"):
                    found[name] = part.column(name).to_pandas().to_numpy()[at]
                found = found if best is None else pd.concat([best, found])
                found = found.sort_values(["item", "score", "first", "class"], ascending=[True, False, True, True])
                best = found.groupby("item").head(places)
                full = best.groupby("item")["score"].agg(["size", "min"]).query("size == @places")["min"]
                least[full.index] = full
        if best is not None and len(best):
            ids = block.item_ids.take(pa.array(best["item"].to_numpy()))
            columns = [pa.array(best[name].to_numpy()) for name in ("score", "first", "class")]
            yield pa.RecordBatch.from_arrays([ids, *columns], names=["item_id", "score", "first", "class"])

    return score


def _ranked(rows: DataFrame, places: int, *order: str) -> DataFrame:
    by_score = Window.partitionBy("item_id").orderBy(F.desc("score"), *order)
    return rows.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= places)


def _search_block(texts: DataFrame, block: Block, item: StructField, places: int) -> DataFrame:
    own = texts.schema["id"]
    long = [StructField(name, LongType()) for name in ("length", "term", "documents", "score", "class")]
    length, term, documents, score, kind = long
    bags = stored(texts.mapInArrow(_bags(block), StructType([own, length, StructField("bag", BinaryType())])).where("length > 0"))
    count, total = bags.agg(F.count(F.lit(1)), F.sum("length")).first()
    held = bags.mapInArrow(_holders(len(block.terms)), StructType([term, documents])).groupBy("term").agg(F.sum("documents"))
    weights = np.zeros(len(block.terms), np.int64)
    for place, holders in held.collect():
        weights[place] = math.floor(1000 * math.log((2 * count + 2) / (2 * holders + 1)))

    m = F.expr(f"50 + (50 * length * {count}L) div {total or 1}L")
    members = bags.where("id is not null and length(bag) > 0").select("id", "bag", m.alias("m"))
    members = members.withColumn("class", F.xxhash64("bag", "m"))
    classes = members.groupBy("class", "bag", "m").agg(F.min("id").alias("first"))
    first = StructField("first", own.dataType)
    best = classes.mapInArrow(_best_classes(block, weights, places), StructType([item, score, first, kind]))
    best = stored(_ranked(best, places, "first", "class"))
    # At most so many classes as items have places.
    chosen = members.join(F.broadcast(best.select("class").distinct()), "class", "left_semi")
    alike = Window.partitionBy("class", "bag", "m").orderBy("id")
    chosen = chosen.withColumn("number", F.row_number().over(alike)).where(F.col("number") <= places)
    chosen = chosen.select("class", "id", F.min("id").over(Window.partitionBy("class", "bag", "m")).alias("first"))
    found = _ranked(best.drop("rank").join(chosen, ["class", "first"]), places, "id")
    return found.select("item_id", F.col("rank").cast("int"), F.col("id").alias("doc_id"), "score")


def search(documents: DataFrame, items: DataFrame, places: int = PLACES) -> DataFrame:
    """The highest-scoring documents of each item: item_id, rank (from 1),
    doc_id, score. Equal scores go by ascending doc_id."""
    item = items.schema["item_id"]
    pairs = items.select("item_id", "text").mapInArrow(_terms, StructType([item, StructField("term", LongType())]))
    pairs = stored(pairs.distinct())
    blocks = math.ceil(pairs.count() / BLOCK_TERMS)
    texts = documents.select(F.col("doc_id").alias("id"), "text")
    found = []
    for number in range(blocks):
        block = pairs.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).toArrow()
        if len(block):
            found.append(_search_block(texts, Block(block), item, places))
    if not found:
        columns = [item, StructField("rank", IntegerType()), documents.schema["doc_id"], StructField("score", LongType())]
        return documents.sparkSession.createDataFrame([], StructType(columns))
    return reduce(DataFrame.unionByName, found)


def search_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents most like each benchmark item."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
