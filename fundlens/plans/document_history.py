"""Jobs over all fetched versions of documents: how company profiles changed,
and which documents to request next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.functions.text import fold_key
from fundlens.operators import feed as feed_ops
from fundlens.operators import flatten
from fundlens.schemas import COMPANY, FINANCIAL_ORG, PERSON
from fundlens.sources.documents import current_documents, latest_per_key, seed_keys
from fundlens.sources.tables import read_table

PROFILE_VALUES = ["name", "homepage_url", "number_of_employees", "total_money_raised"]
# Investor type, feed kind and document table of each kind of entity.
KINDS = [
    (PERSON, "person", "person_docs"),
    (COMPANY, "company", "company_docs"),
    (FINANCIAL_ORG, "financial-organization", "finorg_docs"),
]


def company_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of time over which a company's profile values stayed the same.

    Of several versions fetched at one time, the feed's with the largest
    response id counts. A value that returns later starts a new span."""
    columns = ["permalink", "fetched_at", *PROFILE_VALUES, "response_id"]
    classified = feed_ops.classify_responses(read_table(spark, data_dir, "doc_feed").where(F.col("kind") == "company"))
    fetched = feed_ops.documents_of_kind(classified, "company").select(*columns)
    landed = read_table(spark, data_dir, "company_docs").withColumn("response_id", F.lit(None).cast("bigint"))
    versions = latest_per_key(
        landed.select(*columns).unionByName(fetched), ["permalink", "fetched_at"], [F.col("response_id").desc_nulls_last()]
    )
    in_time = Window.partitionBy("permalink").orderBy("fetched_at")
    values = F.struct(*PROFILE_VALUES)
    starts = ~values.eqNullSafe(F.lag(values).over(in_time))
    spans = (
        versions.withColumn("starts", starts.cast("int"))
        .withColumn("span", F.sum("starts").over(in_time))
        .groupBy("permalink", "span", *PROFILE_VALUES)
        .agg(F.min("fetched_at").alias("valid_from"), F.count(F.lit(1)).alias("versions"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("permalink").orderBy("valid_from"))
    return spans.select("permalink", "valid_from", following.alias("valid_to"), *PROFILE_VALUES, "versions")


def plan_next_fetches(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime = dt.datetime(2014, 1, 1, tzinfo=dt.timezone.utc),
    stale_days: int = 90,
) -> DataFrame:
    """Documents to request next: those never fetched, those whose fetches all
    failed, and those whose latest successful fetch is too old."""
    responses = feed_ops.classify_responses(read_table(spark, data_dir, "doc_feed"))
    successes = responses.where(F.col("outcome") == feed_ops.OK).select("kind", F.col("permalink").alias("key"), "fetched_at")
    for _, kind, table in KINDS:
        landed = read_table(spark, data_dir, table)
        successes = successes.unionByName(landed.select(F.lit(kind).alias("kind"), F.col("permalink").alias("key"), "fetched_at"))
    investors = flatten.discover_investors(
        flatten.company_funding(current_documents(read_table(spark, data_dir, "company_docs")))
    )
    kind_of = F.create_map(*(F.lit(value) for code, kind, _ in KINDS for value in (code, kind)))
    seeds = seed_keys(read_table(spark, data_dir, "seed_lists")).select(F.lit("company").alias("kind"), F.col("permalink").alias("key"))
    wanted = investors.select(kind_of[F.col("investor_type")].alias("kind"), F.col("investor").alias("key")).unionByName(seeds)
    never = F.lit(None).cast("timestamp").alias("fetched_at")
    entities = (
        successes.unionByName(wanted.select("kind", "key", never))
        .where("key != ''")
        .groupBy("kind", "key")
        .agg(F.max("fetched_at").alias("last_ok_at"))
    )
    due = F.timestamp_micros(F.lit(round((as_of.timestamp() - stale_days * 86_400) * 1_000_000)))
    open_entities = entities.where(F.col("last_ok_at").isNull() | (F.col("last_ok_at") < due))
    tried = responses.select("kind", fold_key(F.col("requested_key")).alias("folded"), F.lit(True).alias("tried")).distinct()
    reason = F.when(F.col("last_ok_at").isNotNull(), "stale").when(F.col("tried"), "failed").otherwise("new")
    return (
        open_entities.withColumn("folded", fold_key(F.col("key")))
        .join(tried, ["kind", "folded"], "left")
        .select("kind", "key", reason.alias("reason"), "last_ok_at")
    )
