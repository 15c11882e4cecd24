"""Exact duplicates among whole texts, safe when one text has very many copies.

Texts are equal when they are identical without their ASCII white space. They
meet by digest in three stages: within each task before the shuffle, then
within salted parts of a frequent digest, then across the salts. Every stage
groups by the full content beside the digest, so a digest shared by different
texts never merges them.

Defined results: a null text counts as empty, and all empty texts are equal.
Of equal texts the one with the most characters stays, then the smallest id
(null ids last). Rows that repeat an id are separate members of a group and
share its verdict. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.shared import SHARES, frequent_keys, salted, stored, without_white_space
from fundlens.sources.tables import read_table


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def _winners(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.min("best").alias("best"), F.sum("copies").alias("copies"))


def group_copies(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256,
    shares: int = SHARES,
) -> DataFrame:
    """One row per document: id, keep_id (the copy that stays), group_size,
    kept, and digest (of the text without white space)."""
    texts = documents.select(
        F.col(id_col).alias("id"),
        F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("length"),
        without_white_space(F.col(text_col)).alias("content"),
    ).withColumn("digest", digest(F.col("content")))
    members = stored(texts.select("id", "digest"))
    frequent = frequent_keys(members, "digest", shares)
    # Longest first, then the smallest id; a null id sorts behind the others.
    best = F.struct((-F.col("length")).alias("shorter"), F.col("id").isNull().alias("no_id"), "id")
    parts = salted(texts.withColumns({"best": best, "copies": F.lit(1)}), frequent, "digest", "id")
    parts = _winners(parts, "digest", "salts", "salt", "content").withColumn(
        "content", F.when(F.col("salts") > 1, F.col("content"))
    )
    parts = stored(parts)
    salt = F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt")
    groups = parts.where("salts = 1").select("digest", "salt", "best", "copies").unionByName(
        _winners(parts.where("salts > 1"), "digest", "salts", "content").select("digest", salt, "best", "copies")
    )
    groups = stored(groups)
    found = salted(members, frequent, "digest", "id").join(groups, ["digest", "salt"])
    ambiguous = groups.groupBy("digest", "salt").count().where("count > 1").select("digest").distinct()
    if not ambiguous.isEmpty():
        ambiguous = stored(ambiguous)
        shared = texts.join(ambiguous, "digest", "left_semi")
        by_content = _winners(shared.withColumns({"best": best, "copies": F.lit(1)}), "digest", "content")
        found = found.join(ambiguous, "digest", "left_anti").unionByName(
            shared.join(by_content, ["digest", "content"]), allowMissingColumns=True
        )
    return found.select(
        "id",
        F.col("best.id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        F.col("id").eqNullSafe(F.col("best.id")).alias("kept"),
        "digest",
    )


def mark_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stands for it."""
    return group_copies(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )
