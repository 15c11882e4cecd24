"""Company reports: flagged companies, top companies by stated total, and
top companies by growth of cumulative funding between two years."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.money import format_money, has_billion_suffix, parse_currency_total, parse_money_text
from fundlens.functions.text import count_text, format_partial_date
from fundlens.operators import flatten, metrics
from fundlens.sources.documents import current_company_docs


# ---- DataFrame operators -------------------------------------------------


def flagged_companies(company_data: DataFrame, pinned_keys: Sequence[str] = ()) -> DataFrame:
    """Companies whose profile total ends in a billion suffix, or whose key
    is pinned, with the founding date as text.  Not ordered or limited."""
    cond = has_billion_suffix(F.col("total_money_raised"))
    if pinned_keys:
        cond = cond | F.col("permalink").isin(list(pinned_keys))
    return company_data.where(F.coalesce(cond, F.lit(False))).select(
        "permalink",
        "company_name",
        "homepage_url",
        "blog_url",
        format_partial_date(F.col("founded_month"), F.col("founded_day"), F.col("founded_year")).alias(
            "founded_date"
        ),
        count_text(F.col("number_of_employees")).alias("number_of_employees"),
        "total_money_raised",
    )


def top_companies_by_stated_total(company_data: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` companies by the dollar total written in their profile."""
    scored = company_data.withColumn("amount", parse_money_text(F.col("total_money_raised")))
    ranked = metrics.top_k(scored, [F.col("amount").desc_nulls_last(), F.col("permalink").asc()], k)
    return ranked.orderBy("rank").select(
        "rank",
        "permalink",
        "amount",
        "company_name",
        "homepage_url",
        "blog_url",
        format_partial_date(F.col("founded_month"), F.col("founded_day"), F.col("founded_year")).alias(
            "founded_date"
        ),
        count_text(F.col("number_of_employees")).alias("number_of_employees"),
        "total_money_raised",
    )


def company_change(funding_by_year: DataFrame, base: int = 2011, target: int = 2012) -> DataFrame:
    """Cumulative funding through ``base`` and ``target`` and the change."""
    return metrics.cumulative_at_cutoffs(funding_by_year, "permalink", "funded_year", "raised_amount", base, target)


def company_growth(
    company_data: DataFrame, funding_by_year: DataFrame, base: int = 2011, target: int = 2012, k: int = 10
) -> DataFrame:
    """Top ``k`` companies by change in cumulative funding from ``base`` to
    ``target``.  Ranks first (top-k merge), then joins the k profiles."""
    change = company_change(funding_by_year, base, target)
    ranked = metrics.top_k(change, [F.col("funding_change").desc_nulls_last(), F.col("permalink").asc()], k)
    joined = metrics.join_top_ranked(company_data, ranked)
    return joined.select(
        "rank",
        "permalink",
        "company_name",
        "description",
        "homepage_url",
        count_text(F.col("number_of_employees")).alias("number_of_employees"),
        format_money(F.col("funding_base")).alias("funding_base"),
        format_money(F.col("funding_target")).alias("funding_target"),
        format_money(F.col("funding_change")).alias("funding_change"),
    ).orderBy("rank")


def stated_totals(company_data: DataFrame) -> DataFrame:
    """Profile total text parsed to (currency sign, whole-unit amount)."""
    currency, amount = parse_currency_total(F.col("total_money_raised"))
    return company_data.select(
        "permalink",
        F.col("total_money_raised").alias("total_text"),
        currency.alias("currency"),
        amount.alias("amount"),
    )


# ---- jobs over a data folder ----------------------------------------------


def report_flagged_companies(spark: SparkSession, data_dir: str, pinned_keys: Sequence[str] = ()) -> DataFrame:
    """Answer one as written: billion-suffix or pinned companies."""
    return flagged_companies(flatten.company_profiles(current_company_docs(spark, data_dir)), pinned_keys)


def report_top_companies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Answer one as stated: top k companies by stated profile total."""
    return top_companies_by_stated_total(flatten.company_profiles(current_company_docs(spark, data_dir)), k)


def _company_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    docs = current_company_docs(spark, data_dir)
    return flatten.company_profiles(docs), metrics.distinct_rounds(flatten.company_funding(docs))


def report_company_growth(
    spark: SparkSession, data_dir: str, base: int = 2011, target: int = 2012, k: int = 10
) -> DataFrame:
    """Answer two: top k companies by change in cumulative funding."""
    company_data, by_year = _company_tables(spark, data_dir)
    return company_growth(company_data, by_year, base, target, k)


def company_funding_change(spark: SparkSession, data_dir: str, base: int = 2011, target: int = 2012) -> DataFrame:
    """Cumulative funding at two cutoffs and the change, every company."""
    _, by_year = _company_tables(spark, data_dir)
    return company_change(by_year, base, target)


def parse_total_money_raised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's profile total as currency sign and amount."""
    return stated_totals(flatten.company_profiles(current_company_docs(spark, data_dir)))
