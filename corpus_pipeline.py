"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns them
with the same columns; the last one returns sequences of token ids. Every
result is written as Parquet before the next stage reads it, so a stage can be
repeated alone.

Defined results: documents without an id are never taken for copies. Rows that
repeat a document whole count once. Different texts under one id are different
documents. An empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.exact_dedup import group_copies, sha256
from fundlens.llm.near_dedup import near_duplicate_groups
from fundlens.llm.packing import pack_documents
from fundlens.llm.quality_rules import judge_quality
from fundlens.llm.substring_dedup import remove_repeated_passages
from fundlens.llm.tokens import tokenizer_file
from fundlens.session import fresh_output_dir
from fundlens.sources.tables import read_table

# Documents that share this part of their word shingles are near copies.
NEAR_COPY_PERCENT = 80


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or a learned one."""
    judged = judge_quality(docs, docs, read_table(spark, sf_dir, "labels"))
    return judged.where("kept").select("document.*")


def _document_key(docs: DataFrame) -> tuple[Column, bool]:
    """What tells documents apart, and whether ids repeat: only then it takes
    a digest of the text beside the id. Null for documents without an id."""
    doc_id = F.col("doc_id")
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return doc_id, False
    return F.when(doc_id.isNotNull(), F.struct("doc_id", sha256(F.coalesce("text", F.lit(""))).alias("digest"))), True


def _without(docs: DataFrame, key: Column, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped, key == dropped["dropped key"], "left_anti").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    key, repeated = _document_key(docs)
    found = group_copies(docs.select(key.alias("key"), "text"), id_col="key")
    if repeated:
        docs = docs.dropDuplicates(["doc_id", "text"])
    return _without(docs, key, found.where("not kept").select(F.col("id").alias("dropped key")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    key, _ = _document_key(docs)
    found = near_duplicate_groups(docs.select(key.alias("key"), "text"), id_col="key", percent=NEAR_COPY_PERCENT)
    return _without(docs, key, found.where("id != component").select(F.col("id").alias("dropped key")))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of all documents."""
    others = tuple(name for name in docs.columns if name not in ("doc_id", "text", "n_chars"))
    cut = remove_repeated_passages(docs, carry=others)
    # By place, as other columns may have any name.
    cut = cut.toDF("doc_id", *others, "text", "n_chars", "_".join(docs.columns)).withColumn("n_chars", F.length("text").cast("long"))
    return cut.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut documents into sequences whose lengths are powers of two."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
