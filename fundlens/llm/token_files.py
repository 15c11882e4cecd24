"""Token ids in seekable files: one zstandard frame per document.

A file is a valid zstandard stream. It holds, in ascending order of document
id: a frame with the document's ids (unsigned 32-bit, little-endian) and a
checksum of its content, followed by an empty skippable frame; at the end a
skippable frame with the seek table, and another empty one. The table has for
each document its id, whether it has one, its number of ids, and where its
frame begins and ends; its last 4 bytes are its length, so a reader finds it
from the end of the file and decompresses only the documents asked for.

The rows of bytes are written by Spark's own text writer, with the empty
frame as the line separator, so files reach any store that Spark reaches and
a task that is repeated leaves no half-written file.

Defined results: a null or empty text is one end token. Null ids come first.
Rows that repeat an id have a frame each. An empty table gives no documents.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.llm.shared import stored
from fundlens.llm.tokens import ID_BYTES, tokenizer_file, word_tokenizer
from fundlens.llm.words import text_slices
from fundlens.session import fresh_output_dir
from fundlens.sources.tables import read_table

END_ID = 1
BYTES_PER_FILE = 32 << 20  # of text, on average

EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0)
TABLE_MAGIC = 0x184D2A5E
TABLE_ROW = np.dtype([("id", "<i8"), ("has_id", "?"), ("tokens", "<u4"), ("begin", "<u8"), ("end", "<u8")])


def seek_table(rows: np.ndarray) -> bytes:
    content = rows.tobytes() + struct.pack("<I", rows.nbytes)
    return struct.pack("<II", TABLE_MAGIC, len(content)) + content


def read_seek_table(file: memoryview) -> np.ndarray:
    """The seek table of one file."""
    end = len(file) - len(EMPTY_FRAME) - 4
    (size,) = struct.unpack("<I", file[end : end + 4])
    return np.frombuffer(file[end - size : end], TABLE_ROW)


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = END_ID,
    bytes_per_file: int = BYTES_PER_FILE,
) -> None:
    """Encode all documents and write them to a new folder; files follow each
    other by the numbers in their names. Ids are whole numbers."""
    size = documents.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    files = max(1, -(-size // bytes_per_file))
    end = end_id.to_bytes(ID_BYTES, "little")

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, pack = word_tokenizer(tokenizer).encode, zstandard.ZstdCompressor(level=1, write_checksum=True).compress
        tables, at = [], 0
        for batch in batches:
            ids = batch.column("id")
            for first, texts in text_slices(batch.column("text")):
                tokens = [x + end for x in encode(texts.cast(pa.binary()).to_pylist())]
                packed = [pack(x) for x in tokens]
                own = ids.slice(first, len(packed))
                rows = np.zeros(len(packed), TABLE_ROW)
                rows["id"] = own.fill_null(0).to_numpy(zero_copy_only=False)
                rows["has_id"] = own.is_valid().to_numpy(zero_copy_only=False)
                rows["tokens"] = [len(x) // ID_BYTES for x in tokens]
                sizes = np.array([len(x) for x in packed], np.uint64)
                begins = at + np.cumsum(sizes + np.uint64(len(EMPTY_FRAME))) - sizes - np.uint64(len(EMPTY_FRAME))
                rows["begin"], rows["end"] = begins, begins + sizes
                at = int(rows["end"][-1]) + len(EMPTY_FRAME)
                tables.append(rows)
                yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], names=["frame"])
        if tables:
            table = seek_table(np.concatenate(tables))
            yield pa.RecordBatch.from_arrays([pa.array([table], pa.binary())], names=["frame"])

    (
        documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        # The many rows of one id, or without any, are split by their texts.
        .repartitionByRange(files, F.col("id"), F.xxhash64("text"))
        .sortWithinPartitions(F.col("id"), F.xxhash64("text"))
        .mapInArrow(frames, "frame binary")
        .select(F.col("frame").cast("string").alias("frame"))
        .write.option("lineSep", EMPTY_FRAME.decode("ascii"))
        .text(path)
    )


def read_token_files(spark: SparkSession, path: str, only: Iterable[int] | None = None) -> DataFrame:
    """Read documents back: file, place (in the file), id, before (ids of
    the file's earlier documents), tokens, and ids. only: the ids of the
    documents to decompress; the others cost no more than their table row."""
    wanted = None if only is None else np.fromiter(only, np.int64)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                file = memoryview(content.as_buffer())
                if not len(file):
                    continue
                table = read_seek_table(file)
                before = np.cumsum(table["tokens"], dtype=np.int64) - table["tokens"]
                chosen = np.arange(len(table))
                if wanted is not None:
                    chosen = chosen[table["has_id"] & np.isin(table["id"], wanted)]
                for start in range(0, len(chosen), 500):
                    rows = chosen[start : start + 500]
                    part = table[rows]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([name.as_py()] * len(part), pa.string()),
                            pa.array(rows, pa.int64()),
                            pa.array(part["id"], pa.int64(), mask=~part["has_id"]),
                            pa.array(before[rows], pa.int64()),
                            pa.array(part["tokens"].astype(np.int64)),
                            pa.array([unpack(file[r["begin"] : r["end"]]) for r in part], pa.binary()),
                        ],
                        names=["file", "place", "id", "before", "tokens", "ids"],
                    )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(documents, "file string, place long, id long, before long, tokens long, ids binary")


def with_corpus_starts(documents: DataFrame) -> DataFrame:
    """Add start, the ids of all documents before each, from the rows of all
    files. Only one row per file goes through one task."""
    totals = documents.groupBy("file").agg(F.sum("tokens").alias("total"))
    # Numbers in names have no fixed width: as text, part-100000 would come before part-99999.
    number = F.regexp_extract("file", r"part-(\d+)[^/]*$", 1).cast("long")
    earlier = Window.orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("earlier"))
    return documents.join(totals, "file").withColumn("start", F.col("earlier") + F.col("before")).drop("earlier")


def write_and_read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    path = fresh_output_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file())
    found = read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return with_corpus_starts(stored(found)).select(F.col("id").alias("doc_id"), "start", F.col("tokens").alias("n_tokens"), "ids_crc32")
