"""Hand-written fixture covering the report rules: flagged and pinned
companies, founding-date text, de-duplicated rounds, cutoff sums with
unknown years, ranking ties, investor fan-out and gaps.

All companies, people and amounts here are made up for the test.
"""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fundlens import schemas
from fundlens.plans import company_reports, investor_reports, pipeline

M = 1_000_000


def inv(kind, key):
    entry = {"person": None, "company": None, "financial_org": None}
    entry[kind] = {"permalink": key}
    return entry


def rnd(year, amount, *investors):
    return {
        "raised_amount": None if amount is None else Decimal(amount),
        "funded_year": year,
        "investments": list(investors),
    }


def entry(year, amount, company="x"):
    return {
        "funding_round": {
            "raised_amount": None if amount is None else Decimal(amount),
            "funded_year": year,
            "company": {"name": company},
        }
    }


def company(key, month, day, year, total, rounds, portfolio=None):
    return {
        "permalink": key,
        "name": key.title(),
        "homepage_url": f"http://{key}.example",
        "blog_url": None,
        "description": f"{key} does things",
        "number_of_employees": None if key == "gamma" else 10,
        "founded_day": day,
        "founded_year": year,
        "founded_month": month,
        "total_money_raised": total,
        "funding_rounds": rounds,
        "investments": portfolio,
        "fetched_at": None,
    }


@pytest.fixture(scope="module")
def fixture_docs(spark):
    import datetime as dt

    t = dt.datetime(2013, 5, 1)
    pat, sam = inv("person", "pat"), inv("person", "sam")
    fund_a, fund_b, corp_x = inv("financial_org", "fund-a"), inv("financial_org", "fund-b"), inv("company", "corp-x")
    companies = [
        company("alpha", 2, 4, 2004, "$1.5B", [rnd(2010, 500 * M, pat, fund_a), rnd(2012, 1000 * M, fund_a, corp_x)]),
        company("beta", 6, None, 2009, "$50M",
                [rnd(2012, 10 * M, fund_a), rnd(2012, 10 * M, pat), rnd(2012, 30 * M)]),
        company("gamma", None, None, 2001, "$12M", [rnd(2011, 4 * M, sam), rnd(None, 1 * M, sam), rnd(2013, 7 * M, sam)]),
        company("delta", 3, 9, None, "$0", [rnd(2012, None, corp_x)]),
        company("omega", None, None, None, "$750k", [rnd(2013, 750_000, fund_b)]),
        company("empty", None, None, None, "$0", None),
        company("corp-x", None, None, None, None, [], [entry(2012, 1000 * M, "Alpha"), entry(2012, None, "Delta")]),
    ]
    for c in companies:
        c["fetched_at"] = t
    persons = [
        {"permalink": "pat", "first_name": "Pat", "last_name": "Lee", "homepage_url": None, "blog_url": None,
         "affiliation_name": "Lee Capital",
         "degrees": [{"degree_type": "BS", "subject": "Math", "institution": "U1"},
                     {"degree_type": "MBA", "subject": None, "institution": "U2"}],
         "investments": [entry(2010, 500 * M, "Alpha"), entry(2012, 10 * M, "Beta")], "fetched_at": t},
        {"permalink": "sam", "first_name": "Sam", "last_name": "Roe", "homepage_url": None, "blog_url": None,
         "affiliation_name": None, "degrees": [],
         "investments": [entry(2011, 4 * M, "Gamma"), entry(None, 1 * M, "Gamma"), entry(2013, 7 * M, "Gamma")],
         "fetched_at": t},
    ]
    orgs = [
        {"permalink": "fund-a", "name": "Fund A", "homepage_url": None, "blog_url": None, "description": None,
         "number_of_employees": 5,
         "investments": [entry(2009, 2000 * M, "Outside"), entry(2010, 500 * M, "Alpha"),
                         entry(2012, 1000 * M, "Alpha"), entry(2012, 10 * M, "Beta")], "fetched_at": t},
        {"permalink": "fund-b", "name": "Fund B", "homepage_url": None, "blog_url": None, "description": None,
         "number_of_employees": None, "investments": [entry(2013, 750_000, "Omega")], "fetched_at": t},
    ]
    return (
        spark.createDataFrame(companies, schemas.COMPANY_DOC),
        spark.createDataFrame(persons, schemas.PERSON_DOC),
        spark.createDataFrame(orgs, schemas.FINORG_DOC),
    )


@pytest.fixture(scope="module")
def tables(spark, fixture_docs, tmp_path_factory):
    company_docs, person_docs, finorg_docs = fixture_docs
    seeds = spark.createDataFrame([(k,) for k in ["alpha", "beta", "gamma", "delta", "omega", "empty"]], "permalink string")
    root = str(tmp_path_factory.mktemp("golden"))
    return pipeline.funding_pipeline(company_docs, person_docs, finorg_docs, seeds, root, k=10, pinned_keys=["delta"])


def test_table_counts(tables):
    counts = {n: tables[n].count() for n in
              ["company_data", "company_funding", "funding_by_year", "investors", "investor_data", "investor_funding"]}
    assert counts == {"company_data": 6, "company_funding": 11, "funding_by_year": 8, "investors": 5,
                      "investor_data": 6, "investor_funding": 12}


def test_flagged_companies(tables):
    got = {(r.permalink, r.founded_date) for r in tables["flagged_companies"].collect()}
    assert got == {("alpha", "2-4-2004"), ("delta", "3-9-")}


def test_top_companies(tables):
    top = company_reports.top_companies_by_stated_total(tables["company_data"], 3)
    got = [(r["rank"], r.permalink, r.founded_date) for r in top.orderBy("rank").collect()]
    assert got == [(1, "alpha", "2-4-2004"), (2, "beta", "6-2009"), (3, "gamma", "2001")]


def test_company_growth(tables):
    got = [(r["rank"], r.permalink, r.funding_base, r.funding_target, r.funding_change, r.number_of_employees)
           for r in tables["company_growth"].orderBy("rank").collect()]
    assert got == [
        (1, "alpha", "$500,000,000.00", "$1,500,000,000.00", "$1,000,000,000.00", "10"),
        (2, "beta", None, "$10,000,000.00", "$10,000,000.00", "10"),
        (3, "delta", None, "$0.00", "$0.00", "10"),
        (4, "gamma", "$5,000,000.00", "$5,000,000.00", "$0.00", ""),
    ]


def test_top_investors_fan_out(spark, tables):
    totals = tables["investor_funding"].groupBy("permalink").agg(F.sum("investment_amt").alias("total"))
    top = investor_reports.top_investors(tables["investor_data"], totals, 4)
    got = [(r["rank"], r.permalink, r.funding) for r in top.orderBy("rank").collect()]
    assert got == [
        (1, "fund-a", "$3,510,000,000.00"),
        (2, "corp-x", "$1,000,000,000.00"),
        (3, "pat", "$510,000,000.00"),
        (4, "pat", "$510,000,000.00"),
    ]


def test_investor_growth(tables):
    got = [(r["rank"], r.permalink, r.funding_base, r.funding_target, r.funding_change)
           for r in tables["investor_growth"].orderBy("rank").collect()]
    assert got == [
        (1, "fund-a", "$2,500,000,000.00", "$3,510,000,000.00", "$1,010,000,000.00"),
        (2, "corp-x", None, "$1,000,000,000.00", "$1,000,000,000.00"),
        (3, "pat", "$500,000,000.00", "$510,000,000.00", "$10,000,000.00"),
        (4, "sam", "$5,000,000.00", "$5,000,000.00", "$0.00"),
    ]


def test_ranked_key_without_profile_leaves_gap(tables):
    profiles = tables["investor_data"].where(F.col("permalink") != "corp-x")
    growth = investor_reports.investor_growth(profiles, tables["investor_funding"], k=10)
    assert [r["rank"] for r in growth.orderBy("rank").collect()] == [1, 3, 4]


def test_shared_slug_merges_totals(spark, fixture_docs, tmp_path_factory):
    company_docs, person_docs, finorg_docs = fixture_docs
    # A made-up fund whose key equals a person's key: both kinds are
    # discovered, and the merged total is shown against both profiles.
    extra_fund = spark.createDataFrame(
        [{"permalink": "pat", "name": "Pat Fund", "homepage_url": None, "blog_url": None, "description": None,
          "number_of_employees": 1, "investments": [entry(2012, 1 * M, "Beta")],
          "fetched_at": finorg_docs.first().fetched_at}],
        schemas.FINORG_DOC,
    )
    docs = company_docs.unionByName(
        company_docs.where(F.col("permalink") == "beta").withColumn(
            "permalink", F.lit("zeta")).withColumn(
            "funding_rounds", F.array(F.struct(
                F.lit(Decimal(M)).cast("decimal(20,2)").alias("raised_amount"), F.lit(2012).alias("funded_year"),
                F.array(F.struct(F.lit(None).cast("struct<permalink:string>").alias("person"),
                                 F.lit(None).cast("struct<permalink:string>").alias("company"),
                                 F.struct(F.lit("pat").alias("permalink")).alias("financial_org"))
                        ).alias("investments"))))
    )
    seeds = spark.createDataFrame([("alpha",), ("zeta",)], "permalink string")
    out = pipeline.funding_pipeline(docs, person_docs, finorg_docs.unionByName(extra_fund), seeds,
                                    str(tmp_path_factory.mktemp("slug")))
    kinds = sorted(r.investor_type for r in out["investors"].where(F.col("investor") == "pat").collect())
    assert kinds == [1, 3]
    rows = out["top_investors"].where(F.col("permalink") == "pat").collect()
    assert {r.funding for r in rows} == {"$511,000,000.00"}
    assert len(rows) == 3  # two degree rows and the fund profile


def test_rerun_into_same_folder_keeps_counts(spark, fixture_docs, tmp_path_factory):
    company_docs, person_docs, finorg_docs = fixture_docs
    seeds = spark.createDataFrame([("alpha",), ("beta",)], "permalink string")
    root = str(tmp_path_factory.mktemp("rerun"))
    first = {k: v.count() for k, v in
             pipeline.funding_pipeline(company_docs, person_docs, finorg_docs, seeds, root).items()}
    second = {k: v.count() for k, v in
              pipeline.funding_pipeline(company_docs, person_docs, finorg_docs, seeds, root).items()}
    assert first == second
