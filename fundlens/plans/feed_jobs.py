"""Batch jobs over the raw response feed: ingestion with quarantine, the
document-table merge, per-key fetch outcomes and delivery lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.functions.text import fold_key
from fundlens.operators import feed as feed_ops
from fundlens.schemas import FEED_KIND_SCHEMAS
from fundlens.session import checkpointed, dataset_tag, output_root
from fundlens.sources.documents import latest_per_key
from fundlens.sources.sinks import commit_changes, latest_commit, merged_table, table_location, write_table
from fundlens.sources.tables import read_table

OUTCOME_COLUMNS = ["response_id", "kind", "fetched_at", "http_status", "outcome", "permalink"]


def ingest_doc_feed(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Parse every distinct response once. Good documents go to one table per
    kind, each with the schema of its kind, all others with their raw body to
    the quarantine. Returns the outcome per response, which is a table too."""
    tag = dataset_tag(data_dir)
    classified = checkpointed(feed_ops.classify_responses(read_table(spark, data_dir, "doc_feed")))
    for kind in FEED_KIND_SCHEMAS:
        write_table(feed_ops.documents_of_kind(classified, kind), f"feed_documents/{tag}/{kind}", root)
    rejected = classified.where(F.col("outcome") != feed_ops.OK).drop("doc", "permalink")
    write_table(rejected, f"feed_quarantine/{tag}", root, partition_by=["kind", "outcome"])
    return write_table(classified.select(*OUTCOME_COLUMNS), f"feed_outcomes/{tag}", root)


def feed_documents(spark: SparkSession, data_dir: str, kind: str, root: str | None = None) -> DataFrame:
    """Ingested documents of one kind."""
    return spark.read.parquet(table_location(spark, f"feed_documents/{dataset_tag(data_dir)}/{kind}", root))


def feed_quarantine(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Responses that failed, were malformed or had no usable key."""
    return spark.read.parquet(table_location(spark, f"feed_quarantine/{dataset_tag(data_dir)}", root))


def _round_count(rounds) -> F.Column:
    return F.when(rounds.isNotNull(), F.size(rounds))


def snapshot_candidates(company_docs: DataFrame) -> DataFrame:
    """Company document rows as merge candidates."""
    return company_docs.select(
        "permalink",
        "fetched_at",
        F.lit("snapshot").alias("source"),
        F.lit(None).cast("bigint").alias("response_id"),
        "name",
        "number_of_employees",
        "total_money_raised",
        _round_count(F.col("funding_rounds")).alias("round_count"),
    )


def feed_candidates(feed: DataFrame) -> DataFrame:
    """Valid company responses of the feed as merge candidates."""
    docs = feed_ops.documents_of_kind(feed_ops.classify_responses(feed), "company")
    return docs.select(
        "permalink",
        "fetched_at",
        F.lit("feed").alias("source"),
        "response_id",
        "name",
        "number_of_employees",
        "total_money_raised",
        _round_count(F.col("funding_rounds")).alias("round_count"),
    )


def merge_latest(candidates: DataFrame) -> DataFrame:
    """One row per permalink: latest fetch; on a tie the feed beats the
    snapshot, then the larger response id wins, then the row already stored."""
    return latest_per_key(
        candidates,
        ["permalink"],
        [
            F.col("fetched_at").desc(),
            F.when(F.col("source") == "feed", 0).otherwise(1).asc(),
            F.col("response_id").desc_nulls_last(),
            F.col("stored").desc(),
        ],
    )


MERGED_COLUMNS = [
    "permalink",
    "fetched_at",
    "source",
    "name",
    "number_of_employees",
    "total_money_raised",
    "round_count",
]


def upsert_company_documents(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge the company_docs snapshot and the feed's company documents into
    the stored company document table. Only rows that differ from the stored
    ones are written, so a rerun with the same input writes none."""
    path = f"{(root or output_root(spark)).rstrip('/')}/current_company_documents/{dataset_tag(data_dir)}"
    feed = read_table(spark, data_dir, "doc_feed")
    fetched = snapshot_candidates(read_table(spark, data_dir, "company_docs")).unionByName(feed_candidates(feed))
    fetched = fetched.select(*MERGED_COLUMNS, "response_id")
    stored = merged_table(spark, path, ["permalink"], fetched.schema)
    latest = merge_latest(fetched.withColumn("stored", F.lit(False)).unionByName(stored.withColumn("stored", F.lit(True))))
    last = latest_commit(spark, path)
    commit_changes(latest.where("not stored").drop("stored"), path, 0 if last is None else last + 1, ["permalink"])
    return merged_table(spark, path, ["permalink"], fetched.schema).select(*MERGED_COLUMNS)


def feed_fetch_outcomes_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (kind, folded requested key): fetches, successful fetches, last
    fetch and last successful fetch."""
    resp = feed_ops.responses_with_outcome(read_table(spark, data_dir, "doc_feed"))
    ok = F.col("outcome") == feed_ops.OK
    return resp.groupBy("kind", fold_key(F.col("requested_key")).alias("key")).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(ok, 1)).alias("ok"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(F.when(ok, F.col("fetched_at"))).alias("last_ok_at"),
    )


def utc_day(ts: F.Column) -> F.Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def late_arrivals(responses: DataFrame) -> DataFrame:
    """Mark each response late when its fetch time is earlier than the
    largest fetch time among responses with a smaller response id.

    The running maximum over delivery order is computed without a global
    sort: responses are dealt out in ranges of the response id that hold about
    equally many, and stored, so they stay where they are. The maxima of all
    earlier ranges come from a prefix over one row per range (broadcast), and
    the running maximum inside a range is a window partitioned by the range.
    """
    ranges = checkpointed(responses.select("response_id", "fetched_at").repartitionByRange("response_id"))
    ranges = ranges.withColumn("part", F.spark_partition_id())
    latest = ranges.groupBy("part").agg(F.max("fetched_at").alias("latest"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    prefix = latest.select("part", F.max("latest").over(earlier).alias("before_part"))
    inside = Window.partitionBy("part").orderBy("response_id").rowsBetween(Window.unboundedPreceding, -1)
    marked = ranges.withColumn("before_inside", F.max("fetched_at").over(inside)).join(F.broadcast(prefix), "part", "left")
    before = F.greatest(F.col("before_part"), F.col("before_inside"))
    late = F.coalesce(F.col("fetched_at") < before, F.lit(False))
    lateness = F.floor((F.unix_micros(before) - F.unix_micros(F.col("fetched_at"))) / F.lit(1_000_000))
    return marked.select(
        "response_id",
        "fetched_at",
        late.alias("late"),
        F.when(late, lateness.cast("bigint")).alias("lateness_seconds"),
    )


def feed_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of fetch time: responses, late responses, largest lateness."""
    resp = feed_ops.distinct_responses(read_table(spark, data_dir, "doc_feed"))
    marked = late_arrivals(resp)
    return marked.groupBy(utc_day(F.col("fetched_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("late"), 1)).alias("late"),
        F.max("lateness_seconds").alias("max_lateness_seconds"),
    )
