"""Turn the legacy staging rows back into nested company documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.json_cells import unwrap_decimal, unwrap_string
from fundlens.operators.clean import clean_company_profiles
from fundlens.schemas import AMOUNT, COMPANY_DOC
from fundlens.session import dataset_tag
from fundlens.sources.sinks import write_table
from fundlens.sources.tables import read_table

# The staged key of each kind of investor, and its field in a document.
INVESTOR_CELLS = {"person_permalink": "person", "comp_permalink": "company", "fin_permalink": "financial_org"}


def investment_entries(kind: str) -> Column:
    """An investment entry, with only the field of its kind filled, for each
    investor in the column of that kind."""

    def entry(permalink: Column) -> Column:
        investor = F.struct(permalink.alias("permalink"))
        return F.struct(*(F.when(F.lit(field == kind), investor).alias(field) for field in INVESTOR_CELLS.values()))

    return F.transform(kind, entry)


def staged_rounds(funding_rows: DataFrame) -> DataFrame:
    """funding_rounds per company: its distinct rounds (amount, year), each with
    its distinct investors, so a batch loaded twice changes nothing."""
    cells = funding_rows.select(
        unwrap_string(F.col("permalink")).alias("permalink"),
        unwrap_decimal(F.col("raised_amount")).alias("raised_amount"),
        unwrap_decimal(F.col("funded_year")).alias("funded_year"),
        *(unwrap_string(F.col(cell)).alias(kind) for cell, kind in INVESTOR_CELLS.items()),
    ).where("permalink is not null")
    # A round without any investor stays, as a group with empty sets.
    named = [F.collect_set(F.nullif(kind, F.lit(""))).alias(kind) for kind in INVESTOR_CELLS.values()]
    rounds = cells.groupBy("permalink", "raised_amount", "funded_year").agg(*named)
    rounds = rounds.withColumn("investments", F.concat(*(investment_entries(kind) for kind in INVESTOR_CELLS.values())))
    listed = F.struct(F.col("raised_amount").cast(AMOUNT), F.col("funded_year").try_cast("int"), "investments")
    return rounds.groupBy("permalink").agg(F.collect_list(listed).cast(COMPANY_DOC["funding_rounds"].dataType).alias("funding_rounds"))


def migrate_staged_companies(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write a document for every company of the staging tables, in the form of
    landed ones, and return a summary of each. Companies with several different
    profile rows get no profile; these rows go to a quarantine table."""
    tag = dataset_tag(data_dir)
    rows = clean_company_profiles(read_table(spark, data_dir, "staged_company_rows")).where("permalink is not null")
    fields = [name for name in rows.columns if name != "permalink"]
    profiles = rows.distinct().groupBy("permalink").agg(F.count(F.lit(1)).cast("int").alias("profiles"), F.first(F.struct(*fields)).alias("profile"))
    profiles = profiles.select("permalink", "profiles", F.when(F.col("profiles") == 1, F.col("profile")).alias("profile"))
    companies = profiles.join(staged_rounds(read_table(spark, data_dir, "staged_funding_rows")), "permalink", "full")
    companies = companies.select("permalink", F.coalesce("profiles", F.lit(0)).alias("profiles"), "profile.*", "funding_rounds")
    documents = write_table(companies.withColumnRenamed("company_name", "name"), f"migrated_company_documents/{tag}", root)
    # The documents tell which companies have several, so only their rows are compared again.
    several = documents.where("profiles > 1").select("permalink")
    # They are dealt out by all columns, as one company may have a large share of them.
    ambiguous = rows.join(several, "permalink", "left_semi").repartition(*rows.columns).distinct()
    write_table(ambiguous, f"ambiguous_staged_profiles/{tag}", root)

    rounds = F.coalesce("funding_rounds", F.array().cast(COMPANY_DOC["funding_rounds"].dataType))
    amounts = F.filter(F.transform(rounds, lambda r: r["raised_amount"].cast("decimal(38,2)")), lambda amount: amount.isNotNull())
    raised = F.aggregate(amounts, F.lit(0).cast("decimal(38,2)"), lambda total, amount: (total + amount).cast("decimal(38,2)"))
    investments = F.aggregate(rounds, F.lit(0), lambda total, r: total + F.size(r["investments"]))
    return documents.select(
        "permalink",
        "profiles",
        F.col("name").alias("company_name"),
        "number_of_employees",
        "total_money_raised",
        F.size(rounds).alias("rounds"),
        investments.alias("investments"),
        F.when(F.size(amounts) > 0, raised.try_cast("bigint")).alias("raised"),
    )
