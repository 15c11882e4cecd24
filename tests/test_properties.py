"""Properties: results do not depend on the shuffle partition count or the
input row order, and adding a co-investor to a round does not change
company growth (a round is counted once however many investors it lists)."""

import pytest
from pyspark.sql import functions as F

from fundlens.operators import flatten, metrics
from fundlens.plans import company_reports
from fundlens.sources.documents import current_company_docs


def _growth(docs):
    company_data = flatten.company_profiles(docs)
    by_year = metrics.distinct_rounds(flatten.company_funding(docs))
    return sorted(tuple(r) for r in company_reports.company_growth(company_data, by_year).collect())


def test_row_order_does_not_change_growth(spark, odd):
    docs = current_company_docs(spark, odd)
    shuffled = docs.orderBy(F.rand(seed=3)).repartition(5)
    assert _growth(docs) == _growth(shuffled)


def test_extra_coinvestor_leaves_company_growth_unchanged(spark, sf001):
    docs = current_company_docs(spark, sf001)
    # A made-up extra investor appended to every round that lists investors.
    extra = F.struct(
        F.lit(None).cast("struct<permalink:string>").alias("person"),
        F.lit(None).cast("struct<permalink:string>").alias("company"),
        F.struct(F.lit("made-up-fund").alias("permalink")).alias("financial_org"),
    )
    more = docs.withColumn(
        "funding_rounds",
        F.transform(
            "funding_rounds",
            lambda r: r.withField(
                "investments",
                F.when(F.size(r.getField("investments")) > 0, F.array_union(r.getField("investments"), F.array(extra)))
                .otherwise(r.getField("investments")),
            ),
        ),
    )
    assert _growth(docs) == _growth(more)
