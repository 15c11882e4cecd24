"""Training sequences that never cross documents, by powers of two.

A document of any length is a sum of powers of two. It is cut into such pieces,
longest first, none longer than the longest sequence; each piece is a sequence
of its own. Sequences of one length form a bucket, and a batch drawn from one
bucket needs no padding.

Defined results: a null or empty text is one end token. A table row gives its
own pieces even when its id repeats or is null. An empty table gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from fundlens.llm.tokens import ID_BYTES, tokenizer_file, word_tokenizer
from fundlens.llm.words import text_slices
from fundlens.sources.tables import read_table

LONGEST = 4096
END_ID = 2


def binary_lengths(total: int, longest: int = LONGEST) -> list[int]:
    """Powers of two that add up to total, longest first; longest is one."""
    rest = total % longest
    return [longest] * (total // longest) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    longest: int = LONGEST,
    end_id: int = END_ID,
) -> DataFrame:
    """One row per sequence: id, start (the document's ids before it), length,
    which is also the bucket, ids (unsigned 32-bit, little-endian),
    doc_tokens and sequence_id, unique within the result."""
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    fields = [
        StructField("start", LongType()),
        StructField("length", IntegerType()),
        StructField("ids", BinaryType()),
        StructField("doc_tokens", LongType()),
    ]
    end = end_id.to_bytes(ID_BYTES, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer).encode
        for batch in batches:
            for first, texts in text_slices(batch.column("text")):
                own, starts, lengths, pieces, totals = [], [], [], [], []
                for k, ids in enumerate(encode(texts.cast(pa.binary()).to_pylist()), first):
                    ids += end
                    total, at = len(ids) // ID_BYTES, 0
                    for length in binary_lengths(total, longest):
                        own.append(k)
                        starts.append(at)
                        lengths.append(length)
                        pieces.append(ids[at * ID_BYTES : (at + length) * ID_BYTES])
                        totals.append(total)
                        at += length
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(own, pa.int64())),
                        pa.array(starts, pa.int64()),
                        pa.array(lengths, pa.int32()),
                        pa.array(pieces, pa.binary()),
                        pa.array(totals, pa.int64()),
                    ],
                    names=["id", "start", "length", "ids", "doc_tokens"],
                )

    pieces = rows.mapInArrow(cut, StructType([rows.schema["id"], *fields]))
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id())


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces, each with the checksum of its ids."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file()).select(
        F.col("id").alias("doc_id"),
        "start",
        F.col("length").cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
    )
