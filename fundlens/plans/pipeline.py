"""The whole job: seed companies, their investors, those investors' full
portfolios, and all ranking reports.

Stages (each model table is written once and read back, which cuts the plan
lineage and lets every report reuse it instead of recomputing it)::

    seed keys -> current company documents -> company_data, company_funding
    company_funding -> investors -> routed investor documents
                    -> investor_data, investor_funding
    company_funding -> funding_by_year
    reports: flagged, top companies, company growth, top investors,
             investor growth
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens import schemas
from fundlens.operators import flatten, metrics
from fundlens.operators.investors import InvestorModel, investor_documents, route_investors
from fundlens.plans import company_reports, investor_reports
from fundlens.session import fresh_output_dir
from fundlens.sources.documents import current_documents, lookup_docs_by_seed, seed_keys
from fundlens.sources.sinks import write_table
from fundlens.sources.tables import read_table

REPORT_LINE = ["report", "rank", "permalink", "name", "value"]


def funding_pipeline(
    company_docs: DataFrame,
    person_docs: DataFrame,
    finorg_docs: DataFrame,
    seeds: DataFrame,
    root: str,
    base: int = 2011,
    target: int = 2012,
    k: int = 10,
    pinned_keys: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Run the whole job into ``root``; returns every table read back."""
    cur_company = current_documents(company_docs)
    cur_person = current_documents(person_docs)
    cur_finorg = current_documents(finorg_docs)

    seeded = lookup_docs_by_seed(cur_company, seeds)
    out: dict[str, DataFrame] = {}
    out["company_data"] = write_table(flatten.company_profiles(seeded), "company_data", root, schemas.COMPANY_DATA)
    out["company_funding"] = write_table(
        flatten.company_funding(seeded), "company_funding", root, schemas.COMPANY_FUNDING
    )
    out["investors"] = write_table(
        flatten.discover_investors(out["company_funding"]), "investors", root, schemas.INVESTORS
    )
    model = InvestorModel(
        out["investors"], route_investors(out["investors"], investor_documents(cur_person, cur_company, cur_finorg))
    )
    out["investor_data"] = write_table(model.profiles(), "investor_data", root, schemas.INVESTOR_DATA)
    out["investor_funding"] = write_table(model.portfolios(), "investor_funding", root, schemas.INVESTOR_FUNDING)
    out["funding_by_year"] = write_table(
        metrics.distinct_rounds(out["company_funding"]), "funding_by_year", root, schemas.FUNDING_BY_YEAR
    )

    totals = out["investor_funding"].groupBy("permalink").agg(F.sum("investment_amt").alias("total"))
    totals = (
        out["investor_data"].select("permalink").distinct().join(totals, "permalink", "left")
    )
    reports = {
        "flagged_companies": company_reports.flagged_companies(out["company_data"], pinned_keys),
        "top_companies": company_reports.top_companies_by_stated_total(out["company_data"], k),
        "company_growth": company_reports.company_growth(
            out["company_data"], out["funding_by_year"], base, target, k
        ),
        "top_investors": investor_reports.top_investors(out["investor_data"], totals, k),
        "investor_growth": investor_reports.investor_growth(
            out["investor_data"], out["investor_funding"], base, target, k
        ),
    }
    for name, df in reports.items():
        out[name] = write_table(df, name, root)
    return out


def report_lines(tables: dict[str, DataFrame]) -> DataFrame:
    """The five reports as one tagged table of report lines."""
    flagged = tables["flagged_companies"].select(
        F.lit("flagged_companies").alias("report"),
        F.lit(None).cast("int").alias("rank"),
        "permalink",
        F.col("company_name").alias("name"),
        F.col("total_money_raised").alias("value"),
    )
    top = tables["top_companies"].select(
        F.lit("top_companies"), "rank", "permalink", "company_name", "total_money_raised"
    )
    growth = tables["company_growth"].select(
        F.lit("company_growth"), "rank", "permalink", "company_name", "funding_change"
    )
    inv = tables["top_investors"].select(F.lit("top_investors"), "rank", "permalink", "investor_name", "funding")
    inv_growth = tables["investor_growth"].select(
        F.lit("investor_growth"), "rank", "permalink", "investor_name", "funding_change"
    )
    parts = [df.toDF(*REPORT_LINE) for df in (flagged, top, growth, inv, inv_growth)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def seed_to_reports_run(
    spark: SparkSession, data_dir: str, list_name: str | None = None, root: str | None = None
) -> DataFrame:
    """Whole job from the seed lists; writes every table into a fresh run
    folder and returns the report lines."""
    seeds = seed_keys(read_table(spark, data_dir, "seed_lists"), list_name)
    tables = funding_pipeline(
        read_table(spark, data_dir, "company_docs"),
        read_table(spark, data_dir, "person_docs"),
        read_table(spark, data_dir, "finorg_docs"),
        seeds,
        root or fresh_output_dir(spark, "seed-run"),
    )
    return report_lines(tables)
