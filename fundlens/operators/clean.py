"""Clean legacy staging tables: unwrap JSON-wrapped text cells into typed
values.  One ``select`` per table, so each cleanup is a single narrow stage
fused into the scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.json_cells import unwrap_int, unwrap_long, unwrap_string


def clean_company_profiles(staged: DataFrame) -> DataFrame:
    """staged_company_rows -> company_data columns (NULL for absent values)."""
    def s(c: str):
        return unwrap_string(F.col(c)).alias(c)

    def i(c: str):
        return unwrap_int(F.col(c)).alias(c)

    return staged.select(
        s("permalink"),
        s("company_name"),
        s("homepage_url"),
        s("blog_url"),
        s("description"),
        i("number_of_employees"),
        i("founded_day"),
        i("founded_year"),
        i("founded_month"),
        s("total_money_raised"),
    )


def clean_company_funding(staged: DataFrame) -> DataFrame:
    """staged_funding_rows -> company_funding columns; an unknown amount is 0,
    a missing investor key NULL."""
    return staged.select(
        unwrap_string(F.col("permalink")).alias("permalink"),
        F.coalesce(unwrap_long(F.col("raised_amount")), F.lit(0).cast("bigint")).alias("raised_amount"),
        unwrap_int(F.col("funded_year")).alias("funded_year"),
        unwrap_string(F.col("person_permalink")).alias("person_permalink"),
        unwrap_string(F.col("comp_permalink")).alias("comp_permalink"),
        unwrap_string(F.col("fin_permalink")).alias("fin_permalink"),
    )


def clean_investor_profiles(staged: DataFrame) -> DataFrame:
    """staged_investor_rows -> investor_data columns, NULLs kept."""
    text_cols = [
        "permalink",
        "first_name",
        "last_name",
        "company_name",
        "homepage_url",
        "blog_url",
        "description",
        "degree_type",
        "degree_subject",
        "institution",
    ]
    return staged.select(
        *[unwrap_string(F.col(c)).alias(c) for c in text_cols],
        unwrap_int(F.col("number_of_employees")).alias("number_of_employees"),
    )


def clean_investor_funding(staged: DataFrame) -> DataFrame:
    """staged_portfolio_rows -> investor_funding columns; unknown amount NULL."""
    return staged.select(
        unwrap_string(F.col("permalink")).alias("permalink"),
        unwrap_long(F.col("investment_amt")).alias("investment_amt"),
        unwrap_int(F.col("investment_year")).alias("investment_year"),
        unwrap_string(F.col("investment_company")).alias("investment_company"),
    )
