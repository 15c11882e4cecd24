"""Investor reports: top investor profile rows by all-time portfolio total,
and top investors by growth of cumulative portfolio funding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.functions.money import format_money, whole_units
from fundlens.functions.text import display_name
from fundlens.operators import metrics
from fundlens.operators.investors import InvestorModel, investor_model
from fundlens.sources.documents import current_company_docs, current_finorg_docs, current_person_docs

TOP_INVESTOR_COLUMNS = [
    "permalink",
    "investor_name",
    "description",
    "homepage_url",
    "degree_type",
    "degree_subject",
    "institution",
    "number_of_employees",
    "funding",
]


def top_investors(profiles: DataFrame, totals: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` investor profile rows by total.  The limit applies after the
    degree fan-out, so one person can take several places.  Totals are
    aggregated per key before they meet the profiles."""
    return top_investor_rows(profiles.join(totals.select("permalink", "total"), "permalink", "inner"), k)


def top_investor_rows(profiles_with_total: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` of profile rows that already carry their key's ``total``."""
    rows = profiles_with_total.select(
        "permalink",
        display_name(F.col("company_name"), F.col("first_name"), F.col("last_name")).alias("investor_name"),
        "description",
        "homepage_url",
        "degree_type",
        "degree_subject",
        "institution",
        "number_of_employees",
        format_money(F.col("total")).alias("funding"),
        "total",
    )
    order = [F.col("total").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in TOP_INVESTOR_COLUMNS]
    return metrics.top_k(rows, order, k).select("rank", *TOP_INVESTOR_COLUMNS).orderBy("rank")


def investor_change(portfolios: DataFrame, base: int = 2011, target: int = 2012) -> DataFrame:
    """Cumulative portfolio funding through two years, per permalink."""
    return metrics.cumulative_at_cutoffs(
        portfolios, "permalink", "investment_year", "investment_amt", base, target
    )


def investor_growth(
    profiles: DataFrame, portfolios: DataFrame, base: int = 2011, target: int = 2012, k: int = 10
) -> DataFrame:
    """Top ``k`` investors by change, one row per (rank, name, description,
    homepage); a ranked key without a profile leaves its rank unused."""
    change = investor_change(portfolios, base, target)
    ranked = metrics.top_k(change, [F.col("funding_change").desc_nulls_last(), F.col("permalink").asc()], k)
    joined = metrics.join_top_ranked(profiles, ranked)
    return joined.select(
        "rank",
        "permalink",
        display_name(F.col("company_name"), F.col("first_name"), F.col("last_name")).alias("investor_name"),
        "description",
        "homepage_url",
        format_money(F.col("funding_base")).alias("funding_base"),
        format_money(F.col("funding_target")).alias("funding_target"),
        format_money(F.col("funding_change")).alias("funding_change"),
    ).distinct().orderBy("rank", "investor_name", "description", "homepage_url")


def _cutoff_sum(investments: Column, cutoff: int) -> Column:
    """In-row sum of a portfolio's amounts with year (unknown as 0) <= cutoff;
    NULL when no known amount qualifies."""
    def amount_if_due(e: Column) -> Column:
        fr = e.getField("funding_round")
        due = F.coalesce(fr.getField("funded_year"), F.lit(0)) <= F.lit(cutoff)
        return F.when(due, whole_units(fr.getField("raised_amount")))

    amounts = F.filter(F.transform(investments, amount_if_due), lambda x: x.isNotNull())
    return F.when(F.size(amounts) > 0, F.aggregate(amounts, F.lit(0).cast("bigint"), lambda a, x: a + x))


def investor_growth_one_pass(model: InvestorModel, base: int = 2011, target: int = 2012, k: int = 10) -> DataFrame:
    """Top ``k`` investors by change, in one pass over the routed documents.

    Cutoff sums are computed inside each document, summed over the (at most
    three) documents of a permalink by a window keyed by permalink, and the
    permalinks are ranked with ``dense_rank() <= k``, which Spark limits to k
    permalinks per partition before the final ranking; the profile rows of
    the winners are already in hand, so no second pass or join is needed.
    """
    docs = model.routed.select(
        "*",
        _cutoff_sum(F.col("investments"), base).alias("doc_base"),
        _cutoff_sum(F.col("investments"), target).alias("doc_target"),
        F.exists(
            F.col("investments"),
            lambda e: F.coalesce(e.getField("funding_round").getField("funded_year"), F.lit(0)) <= F.lit(target),
        ).alias("doc_due"),
    )
    by_key = Window.partitionBy("permalink")
    summed = docs.select(
        "*",
        F.sum("doc_base").over(by_key).alias("funding_base"),
        F.sum("doc_target").over(by_key).alias("funding_target"),
        F.max(F.coalesce(F.col("doc_due"), F.lit(False))).over(by_key).alias("due"),
    ).where(F.col("due"))
    summed = summed.withColumn("funding_change", metrics.derive_change(F.col("funding_base"), F.col("funding_target")))
    order = Window.orderBy(F.col("funding_change").desc_nulls_last(), F.col("permalink").asc())
    ranked = summed.withColumn("rank", F.dense_rank().over(order).cast("int")).where(F.col("rank") <= k)
    return (
        InvestorModel(model.investors, ranked)
        .profiles("rank", "funding_base", "funding_target", "funding_change")
        .select(
            "rank",
            "permalink",
            display_name(F.col("company_name"), F.col("first_name"), F.col("last_name")).alias("investor_name"),
            "description",
            "homepage_url",
            format_money(F.col("funding_base")).alias("funding_base"),
            format_money(F.col("funding_target")).alias("funding_target"),
            format_money(F.col("funding_change")).alias("funding_change"),
        )
        .distinct()
        .orderBy("rank", "investor_name", "description", "homepage_url")
    )


# ---- jobs over a data folder ----------------------------------------------


def model_from_dir(spark: SparkSession, data_dir: str) -> InvestorModel:
    return investor_model(
        current_company_docs(spark, data_dir),
        current_person_docs(spark, data_dir),
        current_finorg_docs(spark, data_dir),
    )


def report_top_investors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Answer three: top k investor profile rows by all-time total."""
    return top_investor_rows(model_from_dir(spark, data_dir).profiles_with_totals(), k)


def report_investor_growth(
    spark: SparkSession, data_dir: str, base: int = 2011, target: int = 2012, k: int = 10
) -> DataFrame:
    """Answer four: top k investors by change in cumulative funding."""
    return investor_growth_one_pass(model_from_dir(spark, data_dir), base, target, k)


def investor_funding_change(
    spark: SparkSession, data_dir: str, base: int = 2011, target: int = 2012
) -> DataFrame:
    """Cumulative portfolio funding at two cutoffs, every discovered investor."""
    return investor_change(model_from_dir(spark, data_dir).portfolios(), base, target)


def investor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time portfolio entries and total per discovered investor key."""
    return model_from_dir(spark, data_dir).totals()
