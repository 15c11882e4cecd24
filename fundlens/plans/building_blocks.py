"""Standalone jobs for single building blocks, each over whole tables: the
round table, person and organization profiles of every current document,
and the company table with its billion-suffix flag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.money import has_billion_suffix, whole_units
from fundlens.operators import flatten, metrics
from fundlens.schemas import COMPANY, FINANCIAL_ORG
from fundlens.sources.documents import current_company_docs, current_finorg_docs, current_person_docs


def explode_funding_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed round of every current company document: amount
    truncated (NULL kept), year, and the number of investment entries."""
    rounds = flatten.funding_rounds(current_company_docs(spark, data_dir))
    return rounds.select(
        "permalink",
        F.col("round_index").cast("int").alias("round_index"),
        whole_units(F.col("raised_amount")).alias("raised_amount"),
        "funded_year",
        F.when(F.col("investments").isNull(), F.lit(0)).otherwise(F.size("investments")).alias("investments"),
    )


def flatten_person_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile rows of every current person document (one per degree, or one
    with NULL degree fields)."""
    return flatten.person_profiles(current_person_docs(spark, data_dir))


def flatten_org_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile rows of every current financial-organization and company
    document, as investor profiles of their kind."""
    return flatten.union_investor_kinds(
        flatten.org_profiles(current_finorg_docs(spark, data_dir), FINANCIAL_ORG),
        flatten.org_profiles(current_company_docs(spark, data_dir), COMPANY),
    )


def flag_rows(spark: SparkSession, data_dir: str, pinned_keys: Sequence[str] = ()) -> DataFrame:
    """The company profile table with ``top10`` = 1 for billion-suffix or
    pinned companies and NULL otherwise."""
    company_data = flatten.company_profiles(current_company_docs(spark, data_dir))
    predicate = has_billion_suffix(F.col("total_money_raised"))
    if pinned_keys:
        predicate = predicate | F.col("permalink").isin(list(pinned_keys))
    return metrics.flag_rows(company_data, predicate, "top10").drop("fetched_at")
