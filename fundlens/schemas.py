"""Declared schemas.  Documents and tables are never schema-inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT = DecimalType(20, 2)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


KEY_REF = _s(("permalink", StringType()))

INVESTMENT = _s(("person", KEY_REF), ("company", KEY_REF), ("financial_org", KEY_REF))

FUNDING_ROUND = _s(
    ("raised_amount", AMOUNT),
    ("funded_year", IntegerType()),
    ("investments", ArrayType(INVESTMENT)),
)

# One element of an investor's own portfolio list.
PORTFOLIO_ENTRY = _s(
    (
        "funding_round",
        _s(
            ("raised_amount", AMOUNT),
            ("funded_year", IntegerType()),
            ("company", _s(("name", StringType()))),
        ),
    )
)

DEGREE = _s(
    ("degree_type", StringType()),
    ("subject", StringType()),
    ("institution", StringType()),
)

COMPANY_DOC = _s(
    ("permalink", StringType()),
    ("name", StringType()),
    ("homepage_url", StringType()),
    ("blog_url", StringType()),
    ("description", StringType()),
    ("number_of_employees", IntegerType()),
    ("founded_day", IntegerType()),
    ("founded_year", IntegerType()),
    ("founded_month", IntegerType()),
    ("total_money_raised", StringType()),
    ("funding_rounds", ArrayType(FUNDING_ROUND)),
    ("investments", ArrayType(PORTFOLIO_ENTRY)),
    ("fetched_at", TimestampType()),
)

PERSON_DOC = _s(
    ("permalink", StringType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("homepage_url", StringType()),
    ("blog_url", StringType()),
    ("affiliation_name", StringType()),
    ("degrees", ArrayType(DEGREE)),
    ("investments", ArrayType(PORTFOLIO_ENTRY)),
    ("fetched_at", TimestampType()),
)

FINORG_DOC = _s(
    ("permalink", StringType()),
    ("name", StringType()),
    ("homepage_url", StringType()),
    ("blog_url", StringType()),
    ("description", StringType()),
    ("number_of_employees", IntegerType()),
    ("investments", ArrayType(PORTFOLIO_ENTRY)),
    ("fetched_at", TimestampType()),
)

DOC_FEED = _s(
    ("response_id", LongType()),
    ("kind", StringType()),
    ("requested_key", StringType()),
    ("fetched_at", TimestampType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

SEED_LISTS = _s(
    ("list_name", StringType()),
    ("permalink", StringType()),
    ("added_at", TimestampType()),
)

STAGED_COMPANY_ROWS = _s(
    *[
        (c, StringType())
        for c in (
            "permalink",
            "company_name",
            "homepage_url",
            "blog_url",
            "description",
            "number_of_employees",
            "founded_day",
            "founded_year",
            "founded_month",
            "total_money_raised",
        )
    ]
)

STAGED_FUNDING_ROWS = _s(
    *[
        (c, StringType())
        for c in (
            "permalink",
            "raised_amount",
            "funded_year",
            "person_permalink",
            "comp_permalink",
            "fin_permalink",
        )
    ]
)

STAGED_INVESTOR_ROWS = _s(
    *[
        (c, StringType())
        for c in (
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
            "number_of_employees",
        )
    ]
)

STAGED_PORTFOLIO_ROWS = _s(
    *[
        (c, StringType())
        for c in ("permalink", "investment_amt", "investment_year", "investment_company")
    ]
)

# Input tables by name.
TABLES: dict[str, StructType] = {
    "company_docs": COMPANY_DOC,
    "person_docs": PERSON_DOC,
    "finorg_docs": FINORG_DOC,
    "doc_feed": DOC_FEED,
    "seed_lists": SEED_LISTS,
    "staged_company_rows": STAGED_COMPANY_ROWS,
    "staged_funding_rows": STAGED_FUNDING_ROWS,
    "staged_investor_rows": STAGED_INVESTOR_ROWS,
    "staged_portfolio_rows": STAGED_PORTFOLIO_ROWS,
}

# Document schema for each feed kind.
FEED_KIND_SCHEMAS: dict[str, StructType] = {
    "company": COMPANY_DOC,
    "person": PERSON_DOC,
    "financial-organization": FINORG_DOC,
}

# Investor type codes: 1 person, 2 company, 3 financial organization.
PERSON, COMPANY, FINANCIAL_ORG = 1, 2, 3

# ---- model tables -------------------------------------------------------

COMPANY_DATA = _s(
    ("permalink", StringType()),
    ("company_name", StringType()),
    ("homepage_url", StringType()),
    ("blog_url", StringType()),
    ("description", StringType()),
    ("number_of_employees", IntegerType()),
    ("founded_day", IntegerType()),
    ("founded_year", IntegerType()),
    ("founded_month", IntegerType()),
    ("total_money_raised", StringType()),
    ("fetched_at", TimestampType()),
)

COMPANY_FUNDING = _s(
    ("permalink", StringType()),
    ("round_index", IntegerType()),
    ("investment_index", IntegerType()),
    ("raised_amount", LongType()),
    ("funded_year", IntegerType()),
    ("person_permalink", StringType()),
    ("comp_permalink", StringType()),
    ("fin_permalink", StringType()),
)

INVESTORS = _s(("investor", StringType()), ("investor_type", IntegerType()))

INVESTOR_DATA = _s(
    ("permalink", StringType()),
    ("investor_type", IntegerType()),
    ("degree_index", IntegerType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("company_name", StringType()),
    ("homepage_url", StringType()),
    ("blog_url", StringType()),
    ("description", StringType()),
    ("degree_type", StringType()),
    ("degree_subject", StringType()),
    ("institution", StringType()),
    ("number_of_employees", IntegerType()),
)

INVESTOR_FUNDING = _s(
    ("permalink", StringType()),
    ("investor_type", IntegerType()),
    ("entry_index", IntegerType()),
    ("investment_amt", LongType()),
    ("investment_year", IntegerType()),
    ("investment_company", StringType()),
)

FUNDING_BY_YEAR = _s(
    ("permalink", StringType()),
    ("raised_amount", LongType()),
    ("funded_year", IntegerType()),
)

# Every loaded version of the company documents.
COMPANY_VERSION_PROFILES = _s(
    ("permalink", StringType()),
    ("fetched_at", TimestampType()),
    ("source", StringType()),
    ("company_name", StringType()),
    ("number_of_employees", IntegerType()),
    ("total_money_raised", StringType()),
    ("rounds", IntegerType()),
)
COMPANY_VERSION_FUNDING = _s(
    ("permalink", StringType()),
    ("fetched_at", TimestampType()),
    ("raised_amount", AMOUNT),
    ("funded_year", IntegerType()),
    ("person_permalink", StringType()),
    ("comp_permalink", StringType()),
    ("fin_permalink", StringType()),
)
