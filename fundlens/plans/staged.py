"""Jobs over the legacy staging tables: typed cleanup, the four answers
recomputed from the cleaned tables, investor discovery, and the export of
document rounds back into the legacy cell format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.json_cells import wrap_key_or_false, wrap_number, wrap_string
from fundlens.functions.money import format_money
from fundlens.functions.text import count_text
from fundlens.operators import clean, flatten, metrics
from fundlens.plans import company_reports, investor_reports
from fundlens.sources.documents import current_company_docs
from fundlens.sources.sinks import write_table
from fundlens.sources.tables import read_table


def clean_staged_company_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed company profiles from the staging table, one row per staged row."""
    return clean.clean_company_profiles(read_table(spark, data_dir, "staged_company_rows"))


def clean_staged_funding_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed company funding rows; unknown amount 0, missing keys NULL."""
    return clean.clean_company_funding(read_table(spark, data_dir, "staged_funding_rows"))


def clean_staged_investor_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed investor profile rows, NULLs kept."""
    return clean.clean_investor_profiles(read_table(spark, data_dir, "staged_investor_rows"))


def clean_staged_portfolio_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed investor portfolio rows; unknown amount NULL."""
    return clean.clean_investor_funding(read_table(spark, data_dir, "staged_portfolio_rows"))


def staged_company_growth(
    spark: SparkSession, data_dir: str, base: int = 2011, target: int = 2012, k: int = 10
) -> DataFrame:
    """Answer two over the cleaned staging tables.  Ranked keys are joined to
    every distinct profile row; a key without a profile leaves a gap."""
    funding = clean_staged_funding_rows(spark, data_dir)
    profiles = clean_staged_company_rows(spark, data_dir)
    change = company_reports.company_change(metrics.distinct_rounds(funding), base, target)
    ranked = metrics.top_k(change, [F.col("funding_change").desc_nulls_last(), F.col("permalink").asc()], k)
    return (
        metrics.join_top_ranked(profiles, ranked)
        .select(
            "rank",
            "permalink",
            "company_name",
            "description",
            "homepage_url",
            count_text(F.col("number_of_employees")).alias("number_of_employees"),
            format_money(F.col("funding_base")).alias("funding_base"),
            format_money(F.col("funding_target")).alias("funding_target"),
            format_money(F.col("funding_change")).alias("funding_change"),
        )
        .distinct()
        .orderBy("rank", "company_name", "description", "homepage_url", "number_of_employees")
    )


def staged_top_investors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Answer three over the cleaned staging tables: totals over every
    portfolio row (repeats included), joined to every investor row."""
    portfolio = clean_staged_portfolio_rows(spark, data_dir)
    totals = portfolio.groupBy("permalink").agg(F.sum("investment_amt").alias("total"))
    return investor_reports.top_investors(clean_staged_investor_rows(spark, data_dir), totals, k)


def staged_investor_growth(
    spark: SparkSession, data_dir: str, base: int = 2011, target: int = 2012, k: int = 10
) -> DataFrame:
    """Answer four over the cleaned staging tables, one row per investor."""
    return investor_reports.investor_growth(
        clean_staged_investor_rows(spark, data_dir), clean_staged_portfolio_rows(spark, data_dir), base, target, k
    )


def staged_flagged_companies(spark: SparkSession, data_dir: str, pinned_keys: Sequence[str] = ()) -> DataFrame:
    """Answer one over the cleaned staging table (repeated rows stay)."""
    return company_reports.flagged_companies(clean_staged_company_rows(spark, data_dir), pinned_keys)


def staged_discover_investors(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Distinct (investor, investor_type) of the cleaned funding rows."""
    found = flatten.discover_investors(clean_staged_funding_rows(spark, data_dir))
    return write_table(found, "staged_investors", root)


def staged_funding_cells(round_investment_rows: DataFrame) -> DataFrame:
    """Round investment rows (``flatten.round_investments``) in the legacy cell format: strings as '["..."]'
    (non-ASCII escaped), numbers as '[n]', NULL as '[null]', absent investor
    entries as 'false'."""
    return round_investment_rows.select(
        wrap_string(F.col("permalink")).alias("permalink"),
        "round_index",
        "investment_index",
        wrap_number(F.col("raised_amount")).alias("raised_amount"),
        wrap_number(F.col("funded_year")).alias("funded_year"),
        wrap_key_or_false(F.col("person_permalink"), F.col("has_person")).alias("person_permalink"),
        wrap_key_or_false(F.col("comp_permalink"), F.col("has_company")).alias("comp_permalink"),
        wrap_key_or_false(F.col("fin_permalink"), F.col("has_financial_org")).alias("fin_permalink"),
    )


def export_staged_funding_cells(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the rounds of current company documents as a legacy staged
    funding table (amounts as listed, cents kept)."""
    inv = flatten.round_investments(flatten.funding_rounds(current_company_docs(spark, data_dir)))
    return write_table(staged_funding_cells(inv), "staged_funding_export", root)

