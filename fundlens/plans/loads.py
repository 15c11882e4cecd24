"""Load jobs: documents to typed model tables, written as Parquet.

Each job overwrites its table below the output root (see
``fundlens.session.output_root``), so a rerun leaves the same table, and
returns the table read back from the written files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens import schemas
from fundlens.functions.arrays import array_length0
from fundlens.operators import flatten, metrics
from fundlens.operators.investors import investor_model
from fundlens.session import dataset_tag
from fundlens.sources.documents import (
    current_company_docs,
    current_documents,
    current_finorg_docs,
    current_person_docs,
    seed_keys,
)
from fundlens.sources.sinks import write_table
from fundlens.sources.tables import read_table


def _table(name: str, data_dir: str) -> str:
    """Each input folder has its own tables, so loading one never replaces the
    files behind a result of another."""
    return f"{name}/{dataset_tag(data_dir)}"


def load_company_profiles(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """company_data: one row per company from its current document."""
    docs = current_company_docs(spark, data_dir)
    return write_table(flatten.company_profiles(docs), _table("company_data", data_dir), root, schemas.COMPANY_DATA)


def load_company_funding(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """company_funding: one row per round investor of current documents."""
    docs = current_company_docs(spark, data_dir)
    return write_table(flatten.company_funding(docs), _table("company_funding", data_dir), root, schemas.COMPANY_FUNDING)


def discover_investors(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """investors: distinct (investor, investor_type) named in company rounds."""
    docs = current_company_docs(spark, data_dir)
    found = flatten.discover_investors(flatten.company_funding(docs))
    return write_table(found, _table("investors", data_dir), root, schemas.INVESTORS)


def _model(spark: SparkSession, data_dir: str):
    return investor_model(
        current_company_docs(spark, data_dir),
        current_person_docs(spark, data_dir),
        current_finorg_docs(spark, data_dir),
    )


def load_investor_profiles(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """investor_data: every discovered investor routed to the document of its
    type and flattened (persons one row per degree)."""
    return write_table(_model(spark, data_dir).profiles(), _table("investor_data", data_dir), root, schemas.INVESTOR_DATA)


def load_investor_portfolios(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """investor_funding: one row per portfolio entry of every routed document."""
    return write_table(_model(spark, data_dir).portfolios(), _table("investor_funding", data_dir), root, schemas.INVESTOR_FUNDING)


def build_funding_by_year(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """funding_by_year: distinct (company, amount, year) of rounds with investors."""
    docs = current_company_docs(spark, data_dir)
    by_year = metrics.distinct_rounds(flatten.company_funding(docs))
    return write_table(by_year, _table("funding_by_year", data_dir), root, schemas.FUNDING_BY_YEAR)


def select_seed_documents(spark: SparkSession, data_dir: str, list_name: str | None = None) -> DataFrame:
    """Current company documents named by a seed list (trimmed, exact case);
    seed keys without a document drop out."""
    keys = seed_keys(read_table(spark, data_dir, "seed_lists"), list_name)
    docs = read_table(spark, data_dir, "company_docs").join(keys, "permalink", "left_semi")
    return current_documents(docs).select(
        "permalink", "fetched_at", array_length0(F.col("funding_rounds")).alias("round_count")
    )


def route_investor_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every discovered (investor, type): whether the collection of that
    type holds the key, and its latest fetch time.  Exact match, no fallback
    to another type."""
    investors = flatten.discover_investors(flatten.company_funding(current_company_docs(spark, data_dir)))
    latest = [
        read_table(spark, data_dir, table)
        .groupBy(F.col("permalink").alias("investor"))
        .agg(F.max("fetched_at").alias("fetched_at"))
        .withColumn("investor_type", F.lit(code))
        for table, code in (
            ("person_docs", schemas.PERSON),
            ("company_docs", schemas.COMPANY),
            ("finorg_docs", schemas.FINANCIAL_ORG),
        )
    ]
    known = latest[0].unionByName(latest[1]).unionByName(latest[2])
    return investors.join(known, ["investor", "investor_type"], "left").select(
        "investor",
        "investor_type",
        F.col("fetched_at").isNotNull().alias("found"),
        "fetched_at",
    )
