"""Find the companies behind investor portfolio entries, which give only names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.money import whole_units
from fundlens.functions.text import fold_key
from fundlens.operators import flatten, metrics
from fundlens.operators.spelling import one_error_apart
from fundlens.schemas import COMPANY, FINANCIAL_ORG, PERSON
from fundlens.session import checkpointed
from fundlens.sources.documents import current_company_docs, current_finorg_docs, current_person_docs


def _name(text: Column) -> Column:
    """A name without regard to case and outer white space; NULL if blank."""
    return F.nullif(fold_key(text), F.lit("")).alias("name")


def _round(year: Column, amount: Column) -> Column:
    """Year and amount as one text, so that unknown values equal each other."""
    return F.concat_ws("/", F.coalesce(year.cast("string"), F.lit("")), F.coalesce(amount.cast("string"), F.lit(""))).alias("round")


def _named_entries(companies: DataFrame, people: DataFrame, orgs: DataFrame) -> DataFrame:
    """Every portfolio entry: investor, investor_type, entry_index, name, round."""
    return flatten.union_investor_kinds(
        flatten.portfolio_entries(people, PERSON),
        flatten.portfolio_entries(companies, COMPANY),
        flatten.portfolio_entries(orgs, FINANCIAL_ORG),
    ).select(
        F.col("permalink").alias("investor"),
        "investor_type",
        "entry_index",
        _name(F.col("investment_company")),
        _round(F.col("investment_year"), F.col("investment_amt")),
    )


def _backers(companies: DataFrame) -> DataFrame:
    """Who is named in which company's rounds: permalink, round, investor_type, investor."""
    investments = flatten.round_investments(flatten.funding_rounds(companies)).select(
        "permalink",
        _round(F.col("funded_year"), whole_units(F.col("raised_amount"))),
        F.col("person_permalink").alias(str(PERSON)),
        F.col("comp_permalink").alias(str(COMPANY)),
        F.col("fin_permalink").alias(str(FINANCIAL_ORG)),
    )
    kinds = [str(PERSON), str(COMPANY), str(FINANCIAL_ORG)]
    named = investments.unpivot(["permalink", "round"], kinds, "investor_type", "investor").where("investor is not null")
    return named.withColumn("investor_type", F.col("investor_type").cast("int"))


def link_portfolio_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portfolio entry: how many companies have its name, and the company
    it means where that is certain.

    A company of that name is confirmed if one of its rounds names the investor
    and has the entry's year and amount. Companies are counted per name, and
    per name and round, before they meet the entries, so a frequent name adds
    no rows.
    """
    companies = current_company_docs(spark, data_dir)
    entries = _named_entries(companies, current_person_docs(spark, data_dir), current_finorg_docs(spark, data_dir))
    named = companies.select("permalink", _name(F.col("name"))).where("name is not null")
    backed = _backers(companies).join(named, "permalink").distinct()
    by_name = named.groupBy("name").agg(F.count(F.lit(1)).alias("candidates"), F.min("permalink").alias("only_named"))
    by_round = backed.groupBy("name", "investor", "investor_type", "round").agg(
        F.count(F.lit(1)).alias("confirmed"), F.min("permalink").alias("only_confirmed")
    )
    linked = metrics.salted_join(entries, by_name, "name", spread="investor", how="left")
    linked = linked.join(by_round, ["name", "investor", "investor_type", "round"], "left")
    match = (
        F.when(F.col("candidates").isNull(), "none")
        .when(F.col("confirmed") == 1, "round")
        .when(F.col("confirmed").isNull() & (F.col("candidates") == 1), "name")
        .otherwise("ambiguous")
    )
    return linked.withColumn("match", match).select(
        "investor",
        "investor_type",
        "entry_index",
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
        "match",
        F.when(F.col("match") == "round", F.col("only_confirmed")).when(F.col("match") == "name", F.col("only_named")).alias("company"),
    )


def match_misspelled_portfolio_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each portfolio name that is no company's name: the companies one
    typing error away, its entries, and how many of them a round of the company
    confirms (same investor, year and amount)."""
    companies = current_company_docs(spark, data_dir)
    entries = _named_entries(companies, current_person_docs(spark, data_dir), current_finorg_docs(spark, data_dir))
    named = companies.select("permalink", _name(F.col("name"))).where("name is not null")
    entries = entries.where("name is not null").join(named, "name", "left_anti")
    # Equal entries are counted first, so a frequent name stays one row from here on.
    entries = entries.groupBy("name", "investor", "investor_type", "round").agg(F.count(F.lit(1)).alias("entries"))
    entries = checkpointed(entries)
    pairs = one_error_apart(entries, named).select(F.col("left").alias("name"), F.col("right").alias("company_name"))
    pairs = checkpointed(pairs.join(named.withColumnRenamed("name", "company_name"), "company_name"))
    met = metrics.salted_join(entries, pairs.select("name").distinct(), "name", spread="investor").join(pairs, "name")
    confirmed = met.join(_backers(companies).distinct(), ["permalink", "investor", "investor_type", "round"], "left_semi")
    confirmed = confirmed.groupBy("name", "permalink").agg(F.sum("entries").alias("confirmed"))
    counts = entries.groupBy("name").agg(F.sum("entries").alias("entries"))
    return pairs.join(counts, "name").join(confirmed, ["name", "permalink"], "left").select(
        F.col("name").alias("portfolio_name"), "permalink", "company_name", "entries", F.coalesce("confirmed", F.lit(0)).alias("confirmed")
    )
