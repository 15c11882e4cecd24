"""Flatten nested entity documents into the model tables.

All functions take current documents (one row per key) and only project and
explode, so they are narrow: no shuffle, fused into the scan's code-generated
stage.  Positions come from ``posexplode`` and are 0-based.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.money import whole_units
from fundlens.schemas import COMPANY, FINANCIAL_ORG, PERSON


def company_profiles(company_docs: DataFrame) -> DataFrame:
    """company_data: the ten scalar profile fields plus the fetch time."""
    return company_docs.select(
        "permalink",
        F.col("name").alias("company_name"),
        "homepage_url",
        "blog_url",
        "description",
        "number_of_employees",
        "founded_day",
        "founded_year",
        "founded_month",
        "total_money_raised",
        "fetched_at",
    )


def funding_rounds(company_docs: DataFrame) -> DataFrame:
    """One row per listed round: permalink, round_index, raised_amount
    (decimal, as listed), funded_year, investments (the nested list)."""
    return company_docs.select(
        "permalink", F.posexplode("funding_rounds").alias("round_index", "round")
    ).select(
        "permalink",
        "round_index",
        F.col("round.raised_amount").alias("raised_amount"),
        F.col("round.funded_year").alias("funded_year"),
        F.col("round.investments").alias("investments"),
    )


def round_investments(rounds: DataFrame) -> DataFrame:
    """One row per (round, investment entry).  Rounds with a NULL or empty
    investment list produce nothing.  Keeps the round amount as a decimal
    (``raised_amount``) and the three investor keys."""
    return rounds.select(
        "permalink",
        "round_index",
        "raised_amount",
        "funded_year",
        F.posexplode("investments").alias("investment_index", "inv"),
    ).select(
        "permalink",
        "round_index",
        "investment_index",
        "raised_amount",
        "funded_year",
        F.col("inv.person.permalink").alias("person_permalink"),
        F.col("inv.company.permalink").alias("comp_permalink"),
        F.col("inv.financial_org.permalink").alias("fin_permalink"),
        F.col("inv.person").isNotNull().alias("has_person"),
        F.col("inv.company").isNotNull().alias("has_company"),
        F.col("inv.financial_org").isNotNull().alias("has_financial_org"),
    )


def company_funding(company_docs: DataFrame) -> DataFrame:
    """company_funding: one row per round investor; an unknown amount is 0."""
    inv = round_investments(funding_rounds(company_docs))
    return inv.select(
        "permalink",
        "round_index",
        "investment_index",
        F.coalesce(whole_units(F.col("raised_amount")), F.lit(0).cast("bigint")).alias("raised_amount"),
        "funded_year",
        "person_permalink",
        "comp_permalink",
        "fin_permalink",
    )


def investment_edges(company_docs: DataFrame) -> DataFrame:
    """Company-to-investor edges, one per investment entry.

    ``investor`` is the entry's non-NULL key (person, else company, else
    financial organization) and ``investor_type`` its kind; entries naming no
    key have NULL investor.  ``amount`` is the whole round amount truncated
    (NULL when unknown)."""
    inv = round_investments(funding_rounds(company_docs))
    investor = F.coalesce("person_permalink", "comp_permalink", "fin_permalink")
    investor_type = (
        F.when(F.col("person_permalink").isNotNull(), F.lit(PERSON))
        .when(F.col("comp_permalink").isNotNull(), F.lit(COMPANY))
        .when(F.col("fin_permalink").isNotNull(), F.lit(FINANCIAL_ORG))
    )
    return inv.select(
        "permalink",
        "round_index",
        "investment_index",
        whole_units(F.col("raised_amount")).alias("amount"),
        "funded_year",
        investor.alias("investor"),
        investor_type.alias("investor_type"),
        "has_person",
        "has_company",
        "has_financial_org",
    )


def discover_investors(company_funding_rows: DataFrame) -> DataFrame:
    """Distinct (investor, investor_type) over the three key columns.

    One scan and one ``unpivot`` instead of a three-way union; NULL and
    empty keys drop out; the distinct is a partial/final hash aggregate."""
    keys = company_funding_rows.select(
        F.col("person_permalink").alias("1"),
        F.col("comp_permalink").alias("2"),
        F.col("fin_permalink").alias("3"),
    ).unpivot([], ["1", "2", "3"], "investor_type", "investor")
    return (
        keys.where(F.col("investor").isNotNull() & (F.col("investor") != ""))
        .select("investor", F.col("investor_type").cast("int").alias("investor_type"))
        .distinct()
    )


def person_profiles(person_docs: DataFrame) -> DataFrame:
    """Persons: one row per degree, or one row with NULL degree fields when
    the list is NULL or empty.  The affiliation becomes the description."""
    return person_docs.select(
        "permalink",
        "first_name",
        "last_name",
        "homepage_url",
        "blog_url",
        "affiliation_name",
        F.posexplode_outer("degrees").alias("degree_index", "d"),
    ).select(
        "permalink",
        F.lit(PERSON).alias("investor_type"),
        F.col("degree_index").cast("int").alias("degree_index"),
        "first_name",
        "last_name",
        F.lit(None).cast("string").alias("company_name"),
        "homepage_url",
        "blog_url",
        F.col("affiliation_name").alias("description"),
        F.col("d.degree_type").alias("degree_type"),
        F.col("d.subject").alias("degree_subject"),
        F.col("d.institution").alias("institution"),
        F.lit(None).cast("int").alias("number_of_employees"),
    )


def org_profiles(org_docs: DataFrame, investor_type: int) -> DataFrame:
    """Companies and financial organizations as investors: one row each."""
    return org_docs.select(
        "permalink",
        F.lit(investor_type).alias("investor_type"),
        F.lit(None).cast("int").alias("degree_index"),
        F.lit(None).cast("string").alias("first_name"),
        F.lit(None).cast("string").alias("last_name"),
        F.col("name").alias("company_name"),
        "homepage_url",
        "blog_url",
        "description",
        F.lit(None).cast("string").alias("degree_type"),
        F.lit(None).cast("string").alias("degree_subject"),
        F.lit(None).cast("string").alias("institution"),
        "number_of_employees",
    )


def portfolio_entries(docs: DataFrame, investor_type: int) -> DataFrame:
    """investor_funding rows of one kind: one per portfolio element; the
    amount truncated to whole units, NULL kept."""
    return docs.select(
        "permalink", F.posexplode("investments").alias("entry_index", "e")
    ).select(
        "permalink",
        F.lit(investor_type).alias("investor_type"),
        F.col("entry_index").cast("int").alias("entry_index"),
        whole_units(F.col("e.funding_round.raised_amount")).alias("investment_amt"),
        F.col("e.funding_round.funded_year").alias("investment_year"),
        F.col("e.funding_round.company.name").alias("investment_company"),
    )


def union_investor_kinds(*frames: DataFrame) -> DataFrame:
    """Append the per-kind tables into one (duplicates kept)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
