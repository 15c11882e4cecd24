"""Entity documents: JSON scans, current-version selection, seed and type lookups.

A document table holds one row per fetch.  The *current* document of a key
is its row with the latest ``fetched_at``; rows equal in key and fetch time
are copies, so any one of them stands for the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.functions.text import trimmed
from fundlens.schemas import COMPANY, FEED_KIND_SCHEMAS, FINANCIAL_ORG, PERSON
from fundlens.sources.tables import read_table


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order``.

    ``row_number() = 1`` over a key partition lets Catalyst insert a
    partial window group limit before the shuffle, so repeated fetches are
    thinned on the map side and only one row per key per task moves.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_documents(docs: DataFrame, key: str = "permalink") -> DataFrame:
    """One row per exact key: the latest fetch (copies collapse)."""
    return latest_per_key(docs, [key], [F.col("fetched_at").desc()])


def current_company_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_documents(read_table(spark, data_dir, "company_docs"))


def current_person_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_documents(read_table(spark, data_dir, "person_docs"))


def current_finorg_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_documents(read_table(spark, data_dir, "finorg_docs"))


def scan_json_docs(
    spark: SparkSession, path: str, kind: str, multiline: bool = False, timestamp_format: str | None = None
) -> DataFrame:
    """Decode landed JSON documents of one kind with the declared schema.

    JSON Lines by default (one document per line splits across tasks);
    ``multiline`` reads one document per file.  Malformed input fails the
    job, as an unreadable document must not pass unnoticed.
    """
    schema = FEED_KIND_SCHEMAS[kind]
    reader = spark.read.schema(schema).option("mode", "FAILFAST").option("multiLine", str(multiline).lower())
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    return reader.json(path)


def seed_keys(seed_lists: DataFrame, list_name: str | None = None) -> DataFrame:
    """Distinct seed keys: white space trimmed, case kept."""
    seeds = seed_lists
    if list_name is not None:
        seeds = seeds.where(F.col("list_name") == F.lit(list_name))
    return seeds.select(trimmed(F.col("permalink")).alias("permalink")).distinct()


def lookup_docs_by_seed(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the documents whose key is in ``keys``; unknown keys drop out.

    A left-semi join: the planner broadcasts the key list when its measured
    size is under the broadcast threshold and shuffles both sides otherwise.
    """
    return docs.join(keys.select("permalink"), "permalink", "left_semi")


def lookup_docs_by_type(
    investors: DataFrame,
    person_docs: DataFrame,
    company_docs: DataFrame,
    finorg_docs: DataFrame,
) -> dict[int, DataFrame]:
    """Route each discovered ``(investor, investor_type)`` key to the
    collection of its type; keys without a document are skipped."""
    out = {}
    for code, docs in ((PERSON, person_docs), (COMPANY, company_docs), (FINANCIAL_ORG, finorg_docs)):
        keys = investors.where(F.col("investor_type") == code).select(F.col("investor").alias("permalink"))
        out[code] = docs.join(keys, "permalink", "left_semi")
    return out
