"""Incremental load: append company document versions that are not stored yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundlens.operators import feed as feed_ops
from fundlens.schemas import COMPANY_VERSION_FUNDING, COMPANY_VERSION_PROFILES
from fundlens.session import dataset_tag
from fundlens.sources.documents import latest_per_key
from fundlens.sources.sinks import append_rows, create_table, read_back, table_exists, table_location
from fundlens.sources.tables import read_table

VERSION = ["permalink", "fetched_at"]
DOCUMENT = [*VERSION, "name", "number_of_employees", "total_money_raised", "funding_rounds"]


def _append_missing(rows: DataFrame, name: str, root: str | None, schema: StructType) -> DataFrame:
    """Append the rows of versions that the table lacks. Each table is compared
    with itself, so a load that stopped between two tables can be repeated."""
    spark = rows.sparkSession
    if not table_exists(spark, name, root):
        create_table(spark, name, schema, root)
    stored = read_back(spark, table_location(spark, name, root), schema)
    return append_rows(rows.join(stored.select(*VERSION), VERSION, "left_anti"), name, root, schema)


def load_versions(documents: DataFrame, source: str, tag: str, root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Load company documents, one row per version, into the profile table and
    the funding table (one row per round investment). Returns both tables."""
    investments = documents.select(*VERSION, F.explode("funding_rounds").alias("r")).select(
        *VERSION, "r.raised_amount", "r.funded_year", F.explode("r.investments").alias("i")
    )
    funding = investments.select(
        *VERSION,
        "raised_amount",
        "funded_year",
        F.col("i.person.permalink").alias("person_permalink"),
        F.col("i.company.permalink").alias("comp_permalink"),
        F.col("i.financial_org.permalink").alias("fin_permalink"),
    )
    profiles = documents.select(
        *VERSION,
        F.lit(source).alias("source"),
        F.col("name").alias("company_name"),
        "number_of_employees",
        "total_money_raised",
        F.size(F.coalesce("funding_rounds", F.array())).alias("rounds"),
    )
    # A version's rows come from one source only: the one that stored its profile.
    known = f"company_version_profiles/{tag}"
    if table_exists(documents.sparkSession, known, root):
        taken = read_back(documents.sparkSession, table_location(documents.sparkSession, known, root), COMPANY_VERSION_PROFILES)
        funding = funding.join(taken.select(*VERSION), VERSION, "left_anti")
    funding = _append_missing(funding, f"company_version_funding/{tag}", root, COMPANY_VERSION_FUNDING)
    return _append_missing(profiles, known, root, COMPANY_VERSION_PROFILES), funding


def append_new_company_versions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the landed company documents, then those of the response feed.
    Stored versions stay as they are, so a rerun adds nothing. Of several
    responses with one version the first counts."""
    tag = dataset_tag(data_dir)
    landed = read_table(spark, data_dir, "company_docs").select(*DOCUMENT).dropDuplicates(VERSION)
    load_versions(landed, "snapshot", tag, root)
    responses = feed_ops.classify_responses(read_table(spark, data_dir, "doc_feed").where(F.col("kind") == "company"))
    fetched = latest_per_key(feed_ops.documents_of_kind(responses, "company"), VERSION, [F.col("response_id").asc()])
    profiles, funding = load_versions(fetched.select(*DOCUMENT), "feed", tag, root)
    counts = funding.groupBy(*VERSION).agg(F.count(F.lit(1)).cast("int").alias("funding_rows"))
    return profiles.join(counts, VERSION, "left").select(
        *profiles.columns, F.coalesce("funding_rows", F.lit(0)).alias("funding_rows")
    )
