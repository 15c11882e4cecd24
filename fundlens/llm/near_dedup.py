"""Near duplicates by MinHash: documents that share most word shingles.

Texts are compared as sets of five-word shingles (A-Z lower-cased). Documents
with equal sets are one class from the start, so copies cost nothing further.
The classes get many universal hash minima, cut into bands; classes that agree
on a band share a bucket. Every link is confirmed on the full sets.

A bucket's members are first compared with one of them only. Large groups join
up that way without pairs between all members. What may still be missing are
links between members of different groups in one bucket. Small buckets compare
these pairs. In crowded ones each member is described by its edits: what sets it
apart from the shingles that most members have. Those with few edits are linked
through the one with the fewest, and others can only be similar to members that
share some of their edits.

There are as many bands as the least similarity that counts needs (25 for 0.85,
37 for 0.8): two documents that are just similar enough share no bucket with a
chance below one in a million.

Defined results: a text with fewer words than a shingle is one shingle; a text
without words, or null, has none and is linked with nothing. Rows that repeat
an id count as one node. A row without an id joins only rows with its own set.
An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from fundlens.llm.shared import stored
from fundlens.llm.tokens import word_tokenizer
from fundlens.llm.words import Powers, hash_runs, hash_words, mixed, text_slices
from fundlens.operators.components import star_components
from fundlens.operators.metrics import salted_join
from fundlens.operators.similarity import bands_for
from fundlens.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 85
BAND_MINIMA = 5
FIRST_BANDS = 5
BITMAP_WORDS = 4
SUMMARY = ("weight", "free", "lost", *(f"bits{k}" for k in range(BITMAP_WORDS)))
FEW_MEMBERS = 8  # buckets up to this size compare all their members
REFERENCE_MEMBERS = 9
EDITS_AT_ONCE = 50_000
HASHED_BYTES = 1 << 18  # of text at once; hashing takes some 200 times this memory
# Estimates from the minima this far below the threshold rule a pair out:
# more than five standard errors.
SIGNATURE_SLACK = 0.18

_RUNS = Powers(0xA0761D6478BD642F)


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, part in text_slices(texts, HASHED_BYTES):
        found = hash_words(part, fold_case=True)
        runs = hash_runs(found.hashes, words, _RUNS)
        for start, stop in zip(found.first[:-1], found.first[1:]):
            if stop - start >= words:
                yield np.unique(runs[start : stop - words + 1])
            else:
                yield hash_runs(found.hashes[start:stop], stop - start, _RUNS) if stop > start else runs[:0]


def hash_functions(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and shifts of so many universal hash functions."""
    seeds = mixed(np.arange(2 * count, dtype=np.uint64)).reshape(2, -1, 1)
    return seeds[0] | np.uint64(1), seeds[1]


def minima(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """The least value of the set under each universal hash function."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        np.minimum(least, (factors * shingles[start : start + 4096] + shifts).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype("<u4")


def _signatures(count: int):
    """Sizes and digests of the shingle sets, and so many minima of each."""
    functions = hash_functions(count)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # This process may have encoded texts before and still hold their words.
        word_tokenizer.cache_clear()
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for shingles in shingle_sets(batch.column("text")):
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                signatures.append(minima(shingles, *functions).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())],
                names=["id", "size", "digest", "minima"],
            )

    return sign


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles.tobytes() for shingles in shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], names=["id", "shingles"])


def _keep_pairs(test):
    """Keep the pairs (a, b) whose two byte columns pass the test."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column("left"), batch.column("right")
            passed = [test(np.frombuffer(x.as_buffer(), np.uint8), np.frombuffer(y.as_buffer(), np.uint8)) for x, y in zip(left, right)]
            yield batch.select(["a", "b"]).filter(pa.array(passed, pa.bool_()))

    return keep


def _with_both(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    for end, name in (("a", "left"), ("b", "right")):
        other = "b" if end == "a" else "a"
        pairs = salted_join(pairs, values.select(F.col("id").alias(end), F.col(column).alias(name)), end, spread=other)
    return pairs.select("a", "b", "left", "right")


def _confirmed(pairs: DataFrame, signatures: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that are similar: first by their minima, then on full sets."""
    least = percent / 100 - SIGNATURE_SLACK

    def alike(x: np.ndarray, y: np.ndarray) -> bool:
        return bool((x.view("<u4") == y.view("<u4")).mean() >= least)

    def similar(x: np.ndarray, y: np.ndarray) -> bool:
        x, y = x.view(np.uint64), y.view(np.uint64)
        if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
            return False
        both = np.concatenate((x, y))
        both.sort()
        shared = int((both[1:] == both[:-1]).sum())
        return 100 * shared >= percent * (len(both) - shared)

    schema = pairs.schema
    likely = _with_both(pairs, signatures, "minima").mapInArrow(_keep_pairs(alike), schema)
    return stored(_with_both(likely, sets, "shingles").mapInArrow(_keep_pairs(similar), schema))


def _labelled(members: DataFrame, labels: DataFrame | None) -> DataFrame:
    if labels is None:
        return members.withColumn("label", F.col("id"))
    known = labels.select(F.col("node").alias("id"), F.col("component").alias("label"))
    return members.join(known, "id", "left").withColumn("label", F.coalesce("label", "id"))


def _with_one_member(members: DataFrame) -> DataFrame:
    """Pair each bucket's members with that of the smallest label, but for
    those that already share its label."""
    first = members.groupBy("bucket").agg(F.min(F.struct("label", "id")).alias("first"), F.max("label").alias("last"))
    first = first.where("first.label < last").select("bucket", "first")
    return (
        salted_join(members, first, "bucket", spread="id")
        .where("label > first.label")
        .select(F.col("first.id").alias("a"), F.col("id").alias("b"))
        .distinct()
    )


def _mixed(members: DataFrame) -> DataFrame:
    """The members of buckets that hold several labels, with first (the one of
    the smallest label) and size of their bucket."""
    found = members.groupBy("bucket").agg(
        F.min(F.struct("label", "id")).alias("first"), F.max("label").alias("last"), F.count(F.lit(1)).alias("size")
    )
    found = found.where("first.label < last").select("bucket", F.col("first.id").alias("first"), "size")
    return stored(salted_join(members.select("bucket", "id", "label"), found, "bucket", spread="id"))


def _between(left: DataFrame, right: DataFrame, *carried: str, where: Column | None = None) -> DataFrame:
    """The pairs of one bucket whose ends have different labels. where: a
    condition on the carried columns, named with _a and _b."""
    left, right = (
        rows.select("bucket", F.col("id").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in ("label", *carried)))
        for rows, end in ((left, "a"), (right, "b"))
    )
    different = F.col("label_a") != F.col("label_b")
    pairs = left.join(right, "bucket").where(different if where is None else different & where)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _references(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """A set close to the members b of each group a: the shingles that most of
    a few of them have. Any set would do; the closer, the fewer edits."""
    by_hash = Window.partitionBy("a").orderBy(F.xxhash64("b"), "b")
    some = pairs.withColumn("number", F.row_number().over(by_hash)).where(F.col("number") <= REFERENCE_MEMBERS)
    some = some.join(sets.select(F.col("id").alias("b"), "shingles"), "b").groupBy("a").agg(F.collect_list("shingles").alias("sets"))

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            references = []
            for held in batch.column("sets"):
                shingles, times = np.unique(np.frombuffer(b"".join(held.as_py()), np.uint64), return_counts=True)
                references.append(shingles[2 * times > len(held)].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("a"), pa.array(references, pa.binary())], names=["a", "left"])

    return some.mapInArrow(common, StructType([pairs.schema["a"], StructField("left", BinaryType())]))


def _by_edits(pairs: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """What sets the members b of a group a apart from its reference: the
    shingles they add to it and those they lack. Returns pairs that are similar
    for certain, and buckets of members that share an edit.

    Let a member lack r shingles and add p, and weigh 100 r + percent p. By
    counting, two members are similar exactly if they share at least
    (weight + weight - free) / (100 + percent) of these edits, where free is
    (100 - percent) times the reference's size. So all whose weight fits into
    free together with the least one are similar to that lightest member.
    Of any other similar pair, the heavier one does not fit. It looks up (seeks)
    all of its edits, and the lighter one shares so many of its own that it can
    leave out all but one of these (offers the others). Added shingles are
    offered first; independent edits hardly share them.

    Each row also has what _may_share_enough() needs: weight, free, a bitmap of
    all edits, and how many edits fell on a bit that was set already (lost)."""
    own = pairs.schema["b"].dataType
    fields = [StructField("first", own), StructField("id", own), StructField("edit", LongType())]
    fields += [StructField(name, LongType()) for name in ("place", "edits", *SUMMARY)]

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, found, places, summaries, waiting = [], [], [], [], 0
            for k, (x, y) in enumerate(zip(batch.column("left"), batch.column("right"))):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                added, lacked = np.setdiff1d(y, x, True), np.setdiff1d(x, y, True)
                change, count = np.concatenate((added, lacked)), len(added) + len(lacked)
                bits = np.zeros(64 * BITMAP_WORDS, bool)
                bits[change >> np.uint64(64 - 8)] = True
                weight = 100 * len(lacked) + percent * len(added)
                summary = [count, weight, (100 - percent) * len(x), count - bits.sum(), *np.packbits(bits).view(np.int64)]
                # A member without edits still has a row, as it may be the lightest.
                found.append(change if count else np.zeros(1, np.uint64))
                places.append(np.arange(max(count, 1)))
                owners.append(np.full(max(count, 1), k))
                summaries.append(np.tile(np.array(summary, np.int64), (max(count, 1), 1)))
                waiting += max(count, 1)
                if waiting >= EDITS_AT_ONCE or k + 1 == len(batch):
                    ends = (batch.column(end).take(pa.array(np.concatenate(owners))) for end in ("a", "b"))
                    columns = (np.concatenate(found).view(np.int64), np.concatenate(places), *np.concatenate(summaries).T)
                    yield pa.RecordBatch.from_arrays([*ends, *map(pa.array, columns)], names=[field.name for field in fields])
                    owners, found, places, summaries, waiting = [], [], [], [], 0

    both = salted_join(pairs, _references(pairs, sets), "a", spread="b")
    both = salted_join(both, sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b", spread="a")
    rows = stored(both.mapInArrow(edits, StructType(fields)))
    lightest = rows.where("place = 0").groupBy("first").agg(F.min(F.struct("weight", "id")).alias("lightest"))
    rows = salted_join(rows, lightest, "first", spread="id")
    least = F.col("lightest.weight")
    near = rows.where((F.col("place") == 0) & (F.col("weight") + least <= F.col("free")) & (F.col("id") != F.col("lightest.id")))
    near = near.select(F.col("lightest.id").alias("a"), F.col("id").alias("b")).distinct()
    shared = F.greatest(
        F.floor((F.col("weight") - least) / (100 + percent)) + 1, F.ceil((2 * F.col("weight") - F.col("free")) / (100 + percent))
    )
    rows = rows.where("edits > 0").withColumns(
        {
            "offers": (F.col("place") <= F.col("edits") - shared).cast("int"),
            "seeks": (F.col("weight") + least > F.col("free")).cast("int"),
        }
    )
    rows = stored(rows.where("offers + seeks > 0").drop("lightest", "place", "edits"))
    useful = rows.groupBy("first", "edit").agg(F.sum("offers").alias("offered"), F.sum("seeks").alias("sought"), F.count(F.lit(1)).alias("size"))
    useful = useful.where("offered > 0 and sought > 0 and size > 1").select("first", "edit")
    rows = salted_join(rows, useful, ["first", "edit"], spread="id")
    return near, stored(rows.select(F.xxhash64("first", "edit").alias("bucket"), "id", "offers", "seeks", *SUMMARY))


def _may_share_enough(percent: int) -> Column:
    """False only where a is the heavier one, or where the bitmaps prove that two
    members share too few edits to be similar: they share at most the common
    bits and the edits that fell on a bit already set."""
    common = sum(F.bit_count(F.col(f"bits{k}_a").bitwiseAND(F.col(f"bits{k}_b"))) for k in range(BITMAP_WORDS))
    shared = common + F.least("lost_a", "lost_b")
    enough = shared * (100 + percent) >= F.col("weight_a") + F.col("weight_b") - F.col("free_a")
    return enough & (F.col("weight_a") <= F.col("weight_b"))


def near_duplicate_groups(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = SIMILAR_PERCENT
) -> DataFrame:
    """One row per document: id, size (of its shingle set), component (the
    smallest id that links reach from it, its own included).

    ``percent``: two sets are linked from this share of common shingles on."""
    bands = bands_for(percent / 100, BAND_MINIMA)
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    own = rows.schema["id"]
    signed = rows.mapInArrow(
        _signatures(bands * BAND_MINIMA),
        StructType([own, StructField("size", LongType()), StructField("digest", BinaryType()), StructField("minima", BinaryType())]),
    )
    signed = stored(signed)
    # min() passes over null ids only in a struct that sorts them last.
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "minima")).alias("first")
    classes = stored(signed.where("size > 0").groupBy("digest").agg(first).select("digest", "first.id", "first.minima"))
    width = 4 * BAND_MINIMA
    buckets = [F.xxhash64(F.lit(k), F.substring("minima", 1 + width * k, width)) for k in range(bands)]
    members = classes.where("id is not null").select("id", F.posexplode(F.array(*buckets)).alias("band", "bucket"))
    shared = members.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    members = stored(salted_join(members, shared.select("bucket"), "bucket", spread="id"))
    # Only classes that share a bucket are ever compared.
    compared = members.select("id").distinct()
    signatures = stored(classes.join(compared, "id", "left_semi").select("id", "minima"))
    sets = stored(rows.join(compared, "id", "left_semi").mapInArrow(_sets, StructType([own, StructField("shingles", BinaryType())])))

    def linked(labels: DataFrame | None, pairs: DataFrame) -> DataFrame:
        """The components once the similar ones of these pairs are linked too."""
        links = _confirmed(pairs, signatures, sets, percent)
        if labels is not None:
            links = links.unionByName(labels.select(F.col("node").alias("a"), F.col("component").alias("b")))
        return star_components(links)

    labels = linked(None, _with_one_member(_labelled(members.where(F.col("band") < FIRST_BANDS), None)))
    labels = linked(labels, _with_one_member(_labelled(members, labels)))
    mixed_buckets = _mixed(_labelled(members, labels))
    few, crowded = (mixed_buckets.where(F.col("size") <= FEW_MEMBERS), mixed_buckets.where(F.col("size") > FEW_MEMBERS))
    grouped = stored(crowded.select(F.col("first").alias("a"), F.col("id").alias("b")).distinct())
    near, edited = _by_edits(grouped, sets, percent)
    labels = linked(labels, _between(few, few).unionByName(near))
    labels = linked(labels, _with_one_member(_labelled(edited, labels)))
    edited = _labelled(edited, labels)
    labels = linked(labels, _between(edited.where("offers = 1"), edited.where("seeks = 1"), *SUMMARY, where=_may_share_enough(percent)))
    labels = labels.withColumnRenamed("node", "first")
    groups = classes.select("digest", F.col("id").alias("first")).join(labels, "first", "left")
    groups = groups.select("digest", F.coalesce("component", "first").alias("component"))
    named = salted_join(signed.select("id", "size", "digest"), groups, "digest", spread="id", how="left")
    return named.select("id", "size", F.coalesce("component", "id").alias("component"))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )
