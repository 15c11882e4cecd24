"""Investor model: discovered keys routed to the document collection of their
type, then flattened into profile and portfolio tables.

The three document kinds are brought to one shape (person, company and
financial-organization fields side by side) and routed with one left-semi
join on (permalink, investor_type).  Keys without a document of their type
are skipped; a key is never looked up in another type's collection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fundlens.functions.money import whole_units
from fundlens.operators import flatten
from fundlens.schemas import COMPANY, DEGREE, FINANCIAL_ORG, PERSON
from fundlens.session import ensure_checkpoint_dir

PROFILE_FIELDS = [
    "first_name",
    "last_name",
    "company_name",
    "homepage_url",
    "blog_url",
    "description",
    "number_of_employees",
]


def _null_text() -> Column:
    return F.lit(None).cast("string")


def investor_documents(person_docs: DataFrame, company_docs: DataFrame, finorg_docs: DataFrame) -> DataFrame:
    """Documents of all three kinds in one shape, tagged with investor_type."""
    persons = person_docs.select(
        "permalink",
        F.lit(PERSON).alias("investor_type"),
        "first_name",
        "last_name",
        _null_text().alias("company_name"),
        "homepage_url",
        "blog_url",
        F.col("affiliation_name").alias("description"),
        F.lit(None).cast("int").alias("number_of_employees"),
        "degrees",
        "investments",
    )

    def orgs(docs: DataFrame, code: int) -> DataFrame:
        return docs.select(
            "permalink",
            F.lit(code).alias("investor_type"),
            _null_text().alias("first_name"),
            _null_text().alias("last_name"),
            F.col("name").alias("company_name"),
            "homepage_url",
            "blog_url",
            "description",
            "number_of_employees",
            F.lit(None).cast(ArrayType(DEGREE)).alias("degrees"),
            "investments",
        )

    return persons.unionByName(orgs(company_docs, COMPANY)).unionByName(orgs(finorg_docs, FINANCIAL_ORG))


def route_investors(investors: DataFrame, documents: DataFrame) -> DataFrame:
    """Keep the documents of discovered (investor, investor_type) keys."""
    keys = investors.select(F.col("investor").alias("permalink"), "investor_type")
    return documents.join(keys, ["permalink", "investor_type"], "left_semi")


def document_total(investments: Column) -> Column:
    """Sum of one document's portfolio amounts, truncated to whole units
    (NULL when no amount is known), computed inside the row."""
    amounts = F.filter(
        F.transform(investments, lambda e: whole_units(e.getField("funding_round").getField("raised_amount"))),
        lambda x: x.isNotNull(),
    )
    return F.when(F.size(amounts) > 0, F.aggregate(amounts, F.lit(0).cast("bigint"), lambda a, x: a + x))


@dataclass
class InvestorModel:
    investors: DataFrame  # (investor, investor_type)
    routed: DataFrame  # investor_documents() rows of discovered keys

    def profiles(self, *extra: str) -> DataFrame:
        """investor_data: persons one row per degree (or one row with NULL
        degree fields); organizations one row.  ``extra`` document-level
        columns are carried along."""
        return self.routed.select(
            "permalink",
            "investor_type",
            *PROFILE_FIELDS,
            *extra,
            F.posexplode_outer("degrees").alias("degree_index", "d"),
        ).select(
            "permalink",
            "investor_type",
            F.col("degree_index").cast("int").alias("degree_index"),
            "first_name",
            "last_name",
            "company_name",
            "homepage_url",
            "blog_url",
            "description",
            F.col("d.degree_type").alias("degree_type"),
            F.col("d.subject").alias("degree_subject"),
            F.col("d.institution").alias("institution"),
            "number_of_employees",
            *extra,
        )

    def profiles_with_totals(self) -> DataFrame:
        """Profile rows, each with the all-time ``total`` of its permalink
        (all types merged), in one pass over the routed documents: each
        document's total is summed in the row, the documents of a permalink
        (at most one per type) are summed by a window keyed by permalink,
        and only then are degree rows exploded."""
        per_doc = self.routed.withColumn("doc_total", document_total(F.col("investments")))
        with_total = per_doc.withColumn("total", F.sum("doc_total").over(Window.partitionBy("permalink")))
        return InvestorModel(self.investors, with_total).profiles("total")

    def portfolios(self) -> DataFrame:
        """investor_funding: one row per portfolio element of every routed
        document, with its investor type."""
        return self.routed.select(
            "permalink", "investor_type", F.posexplode("investments").alias("entry_index", "e")
        ).select(
            "permalink",
            "investor_type",
            F.col("entry_index").cast("int").alias("entry_index"),
            whole_units(F.col("e.funding_round.raised_amount")).alias("investment_amt"),
            F.col("e.funding_round.funded_year").alias("investment_year"),
            F.col("e.funding_round.company.name").alias("investment_company"),
        )

    def totals(self) -> DataFrame:
        """Per permalink with a routed document (types merged): number of
        portfolio entries and their total (NULL when no amount is known).
        Summed inside each document first, so no portfolio is exploded."""
        per_doc = self.routed.select(
            "permalink",
            F.coalesce(F.size("investments"), F.lit(0)).alias("n"),
            document_total(F.col("investments")).alias("amt"),
        )
        return per_doc.groupBy("permalink").agg(
            F.sum(F.greatest(F.col("n"), F.lit(0))).cast("bigint").alias("entries"),
            F.sum("amt").alias("total"),
        )


def investor_model(
    current_company: DataFrame, current_person: DataFrame, current_finorg: DataFrame
) -> InvestorModel:
    """Discover investors in the company rounds and route each key to the
    current document of its type."""
    investors = flatten.discover_investors(flatten.company_funding(current_company))
    # The key table is small (two columns, one row per investor) and is read
    # once per document kind; checkpointing it runs discovery once and cuts
    # its lineage.
    ensure_checkpoint_dir(current_company.sparkSession)
    investors = investors.checkpoint(eager=True)
    docs = investor_documents(current_person, current_company, current_finorg)
    return InvestorModel(investors, route_investors(investors, docs))
