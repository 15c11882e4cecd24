"""Remove passages that occur more than once anywhere in the corpus.

A window is a run of 35 words. Windows are too many to group them all, so a
count-min sketch says first which ones can be repeated:

1. Each window is represented by its anchor, the 16-word run in it with the
   least hash. Equal windows have equal anchors, and neighbours mostly share
   theirs, so there are about ten times fewer anchors than windows. Every task
   counts its anchors, and the counts are merged slice by slice into a sketch.
   It never shows less than the true count, so a window whose anchor counts
   once occurs once.
2. Only the other windows are grouped, exactly, by a 128-bit hash of their
   words. What comes out are the few that the sketch overestimated, each with
   its one place; a passage with very many copies shrinks to one row per task.
3. The texts meet their own overestimated places, and every word that a truly
   repeated window covers is cut out.

The sketch grows with the corpus, so that about the same share of windows goes
to the exact step, up to a size that every task can hold (128 MB, for some 4 GB
of text). Beyond that it fills up: more windows go to the exact step, and no
result changes.

Defined results: a null text has no words and stays null; a text below 35 words
stays as it is; of a cut word, the white space after it goes too. Places belong
to a text under its id, so repeated or null ids do no harm. An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fundlens.llm.words import Powers, Words, hash_runs, hash_words, mixed, text_slices
from fundlens.sources.tables import read_table

WINDOW_WORDS = 35
ANCHOR_WORDS = 16
SKETCH_ROWS = 2
BYTES_PER_CELL = 8  # of text; an anchor comes every 60 bytes or so
MOST_BITS = 29  # each sketch row has 2**29 cells at most
SLICE_BITS = 18  # cells are merged in slices of 2**18, the least size of a row
HELD_ANCHORS = 2_000_000

_ANCHORS, _FIRST, _SECOND = Powers(0x8EBC6AF09C88C6E3), Powers(0x589965CC75374CC3), Powers(0x1D8E4E27C47D124F)


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """pick (minimum or maximum) over each run of width values."""
    covered = 1
    while 2 * covered <= width:
        values = pick(values[:-covered], values[covered:])
        covered *= 2
    rest = width - covered
    return pick(values[:-rest], values[rest:]) if rest else values


class Windows:
    """The windows of some texts: where each begins among all words, and its anchor."""

    def __init__(self, words: Words, length: int):
        self.words, self.length = words, length
        count = len(words.hashes)
        if count < length:
            self.begin, self.anchor, self.anchors = np.zeros(0, np.int64), words.hashes[:0], words.hashes[:0]
            return
        choices = length - ANCHOR_WORDS + 1
        runs = hash_runs(words.hashes, ANCHOR_WORDS, _ANCHORS)
        least = _sliding(np.minimum, runs, choices)
        text_end = np.repeat(words.first[1:], np.diff(words.first))[: len(least)]
        whole = np.arange(length, length + len(least)) <= text_end
        edge = np.zeros(choices - 1, np.uint64)
        chosen = _sliding(np.maximum, np.concatenate((edge, np.where(whole, least, 0), edge)), choices) == runs
        self.begin, self.anchor, self.anchors = np.flatnonzero(whole), least[whole], runs[chosen]


def sketch_bits(text_bytes: int) -> int:
    """The sketch of so much text has two to the power of this cells a row."""
    return min(max((text_bytes // BYTES_PER_CELL).bit_length(), SLICE_BITS), MOST_BITS)


def _cells(anchors: np.ndarray, bits: int) -> list[np.ndarray]:
    """The anchors' cells, row by row of the sketch."""
    shift = np.uint64(64 - bits)
    return [(mixed(anchors + np.uint64(row)) >> shift) + np.uint64(row << bits) for row in range(SKETCH_ROWS)]


def _partition_sketch(length: int, bits: int):
    """Count anchors: slice, and its cells with their counts (1, or 2 for more)."""

    def sliced(held: list[np.ndarray]) -> pa.RecordBatch:
        cells, counts = np.unique(np.concatenate(_cells(np.concatenate(held), bits)), return_counts=True)
        slices, starts = np.unique(cells >> np.uint64(SLICE_BITS), return_index=True)
        within = (cells & np.uint64((1 << SLICE_BITS) - 1)) << np.uint64(1) | (counts > 1)
        parts = np.split(within.astype("<u4"), starts[1:])
        return pa.RecordBatch.from_arrays(
            [pa.array(slices.astype(np.int32)), pa.array([p.tobytes() for p in parts], pa.binary())], names=["slice", "cells"]
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, texts in text_slices(batch.column("text")):
                held.append(Windows(hash_words(texts), length).anchors)
                size += len(held[-1])
                if size > HELD_ANCHORS:
                    yield sliced(held)
                    held, size = [], 0
        if size:
            yield sliced(held)

    return count


def _merge_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of each slice; one bit for each cell that has more than 1."""
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for key, cells in zip(batch.column("slice").to_pylist(), batch.column("cells")):
            total = counts.setdefault(key, np.zeros(1 << SLICE_BITS, np.uint8))
            cells = np.frombuffer(cells.as_buffer(), "<u4")
            total[cells >> 1] = np.minimum(2, total[cells >> 1] + 1 + (cells & 1))
    for key, total in counts.items():
        bits = np.packbits(total > 1, bitorder="little").tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.int32()), pa.array([bits], pa.binary())], names=["slice", "cells"])


def repeated_cells(texts: DataFrame, length: int) -> np.ndarray:
    """The merged sketch of a table (text), as one bit per cell."""
    bits = sketch_bits(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    schema = "slice int, cells binary"
    parts = texts.mapInArrow(_partition_sketch(length, bits), schema).repartition("slice").mapInArrow(_merge_slices, schema)
    sketch = np.zeros(SKETCH_ROWS << bits - 3, np.uint8)
    size = 1 << SLICE_BITS - 3
    for key, cells in parts.collect():
        sketch[key * size : (key + 1) * size] = np.frombuffer(cells, np.uint8)
    return sketch


def maybe_repeated(windows: Windows, sketch: np.ndarray) -> np.ndarray:
    """For each window whether the sketch estimates more than one."""
    found = np.ones(len(windows.anchor), bool)
    bits = (8 * len(sketch) // SKETCH_ROWS).bit_length() - 1
    for cells in _cells(windows.anchor, bits):
        found &= sketch[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1 == 1
    return found


def _overestimated(rows: DataFrame, length: int, sketch) -> DataFrame:
    """(id, text_key, places): windows that occur once although the sketch
    estimates more."""
    fields = [StructField(name, LongType()) for name in ("text_key", "place", "copies", "first", "second")]

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for start, texts in text_slices(batch.column("text")):
                windows = Windows(hash_words(texts), length)
                words, begin = windows.words, windows.begin[maybe_repeated(windows, sketch.value)]
                if len(begin):
                    own = np.searchsorted(words.first, begin, side="right") - 1
                    first, second = (hash_runs(words.hashes, length, base)[begin] for base in (_FIRST, _SECOND))
                    found.append((own + start, begin - words.first[own], first, second))
            if not found:
                continue
            own, place, first, second = map(np.concatenate, zip(*found))
            order = np.argsort(first)
            new = np.ones(len(order), bool)
            new[1:] = (first[order][1:] != first[order][:-1]) | (second[order][1:] != second[order][:-1])
            starts = np.flatnonzero(new)
            copies, order = np.diff(np.append(starts, len(order))), order[starts]
            for at in range(0, len(order), 50_000):
                part = order[at : at + 50_000]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(own[part])),
                        batch.column("text_key").take(pa.array(own[part])),
                        pa.array(place[part]),
                        pa.array(copies[at : at + 50_000]),
                        pa.array(first[part].view(np.int64)),
                        pa.array(second[part].view(np.int64)),
                    ],
                    names=["id", "text_key", "place", "copies", "first", "second"],
                )

    grouped = rows.mapInArrow(candidates, StructType([rows.schema["id"], *fields])).groupBy("first", "second")
    once = grouped.agg(*(f(c).alias(c) for f, c in ((F.sum, "copies"), (F.min, "id"), (F.min, "text_key"), (F.min, "place"))))
    return once.where("copies = 1").groupBy("id", "text_key").agg(F.collect_list(F.col("place").cast("int")).alias("places"))


def _cut(length: int, sketch):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column("text")):
                windows = Windows(hash_words(texts), length)
                words, count = windows.words, len(windows.words.hashes)
                repeated = np.zeros(count + 1, bool)
                repeated[windows.begin] = maybe_repeated(windows, sketch.value)
                places = batch.column("places").slice(start, len(texts))
                for k in np.flatnonzero(places.is_valid().to_numpy(zero_copy_only=False)):
                    repeated[words.first[k] + places[int(k)].values.to_numpy()] = False
                change = np.zeros(count + length + 1, np.int64)
                begin = np.flatnonzero(repeated)
                change[begin] += 1
                change[begin + length] -= 1
                gone = np.flatnonzero(np.cumsum(change)[:count] > 0)
                text_of = np.searchsorted(words.first, gone, side="right") - 1
                # A cut word reaches to the next word of its text, or to its end.
                following = np.minimum(np.append(words.start, len(words.raw))[gone + 1], words.ends[text_of + 1])
                change = np.zeros(len(words.raw) + 1, np.int8)
                change[words.start[gone]] += 1
                change[following] -= 1
                kept = np.cumsum(change[:-1], dtype=np.int8) == 0
                ends = np.concatenate(([0], np.cumsum(kept)))[words.ends]
                null = texts.is_null()
                whole = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(words.raw[kept]))
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(k).slice(start, len(texts)) for k in range(batch.num_columns - 2)),
                        pc.if_else(null, None, whole).cast(pa.string()),
                        pa.array(np.diff(words.first), pa.int64()),
                        pa.array(np.bincount(text_of, minlength=len(texts)), pa.int64()),
                    ],
                    names=[*batch.schema.names[:-2], "text", "n_words", "n_removed"],
                )

    return cut


def remove_repeated_passages(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = WINDOW_WORDS, carry: tuple[str, ...] = ()
) -> DataFrame:
    """One row per document: id, the columns named in carry, text (without
    the words that repeated windows cover), n_words and n_removed."""
    if length < ANCHOR_WORDS:
        raise ValueError(f"a window needs {ANCHOR_WORDS} words at least")
    carried = [F.col(name).alias(f"carried_{k}") for k, name in enumerate(carry)]
    rows = documents.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), *carried, F.col(text_col).alias("text")
    )
    sketch = documents.sparkSession.sparkContext.broadcast(repeated_cells(rows.select("text"), length))
    once = _overestimated(rows.select("id", "text_key", "text"), length, sketch)
    once = once.select(F.col("id").alias("own_id"), F.col("text_key").alias("own_key"), "places")
    joined = rows.join(once, F.col("id").eqNullSafe(F.col("own_id")) & (F.col("text_key") == F.col("own_key")), "left")
    names = ["id", *(f"carried_{k}" for k in range(len(carry)))]
    schema = StructType(
        [*(rows.schema[n] for n in names), StructField("text", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())]
    )
    cut = joined.select(*names, "text", "places").mapInArrow(_cut(length, sketch), schema)
    return cut.select("id", *(F.col(f"carried_{k}").alias(name) for k, name in enumerate(carry)), "text", "n_words", "n_removed")


def remove_corpus_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's count of removed words, and a digest of those left."""
    found = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    left = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(left, 256).alias("kept_sha256"))
