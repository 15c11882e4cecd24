"""Structured Streaming jobs over the response feed.

Every job reads the feed as a file stream, keeps its progress and state in
a checkpoint folder beside its output (below the shared output root, which
defaults to a folder in ``spark.checkpoint.dir``), and writes
its result through ``foreachBatch`` into a table that is merged into:
micro-batch ``n`` writes its updated keys as commit ``n``.  A replayed batch
(after a failure or restart) writes the same commit again from the same inputs,
so a restart neither loses nor repeats responses.

For current documents and round totals, late responses are handled by the
aggregation state, not by a watermark: the latest version of a key is a
``max`` over (fetched_at, response_id), so an older response never replaces
a newer one however late it arrives, and repeated deliveries are removed by
response id before they are counted.  No job uses a watermark, as responses of
any age count; the state keeps every response id where they are counted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.money import whole_units
from fundlens.operators import feed as feed_ops
from fundlens.operators.flatten import funding_rounds
from fundlens.schemas import DOC_FEED
from fundlens.session import checkpointed, dataset_tag, ensure_checkpoint_dir, output_root
from fundlens.sources.documents import seed_keys
from fundlens.sources.sinks import commit_changes, commit_whole, merged_table
from fundlens.sources.tables import read_table


def feed_stream(spark: SparkSession, feed_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of responses with the declared schema."""
    reader = spark.readStream.schema(DOC_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(feed_path)


def landed_feed_path(data_dir: str) -> str:
    """Stream path of the landed feed: a glob that matches the table whether
    it is one file or a folder of files."""
    return f"{data_dir.rstrip('/')}/doc_feed.parque[t]"


def _valid(stream: DataFrame) -> DataFrame:
    """Responses with status 200 and a JSON object body with a non-empty
    string key, carrying the body's key and the parsed VARIANT."""
    v = feed_ops.parsed_body(F.col("body"))
    outcome = feed_ops.body_outcome(F.col("http_status"), F.col("body"), v)
    return (
        stream.select("*", v.alias("v"))
        .where(outcome == F.lit(feed_ops.OK))
        .withColumn("permalink", F.try_variant_get(F.col("v"), "$.permalink", "string"))
    )


# ---- sinks -------------------------------------------------------------------


def upsert_sink(
    path: str, keys: list[str], partition_by: list[str] | None = None
) -> Callable[[DataFrame, int], None]:
    """foreachBatch function: add the rows of ``keys`` found in the batch (full
    new values from an update-mode aggregation) to the table at ``path``, in
    place of earlier ones (optionally partitioned, e.g. by kind)."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        commit_changes(batch, path, batch_id, keys, partition_by)

    return merge


def replace_sink(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function for complete results: each replaces the one before."""

    def replace(batch: DataFrame, batch_id: int) -> None:
        commit_whole(batch, path, batch_id)

    return replace


def run_available(
    updates: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None], mode: str = "update"
) -> None:
    """Process everything available now, then stop (restartable)."""
    query = (
        updates.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _state_paths(spark: SparkSession, name: str, tag: str) -> tuple[str, str]:
    """(checkpoint folder, table folder) of a streaming job.  The checkpoint
    lives inside the table folder (an underscore folder, which table reads
    skip), so progress and committed output always move together."""
    ensure_checkpoint_dir(spark)
    table = f"{output_root(spark)}/feed_streams/{name}/{tag}"
    return f"{table}/_checkpoint", table


# ---- jobs ----------------------------------------------------------------------


def current_document_updates(stream: DataFrame) -> DataFrame:
    """Per (kind, permalink): the latest version (fetched_at, response_id)
    and the number of distinct valid responses."""
    latest = F.max(F.struct("fetched_at", "response_id"))
    return (
        _valid(stream)
        .select("kind", "permalink", "response_id", "fetched_at")
        .dropDuplicates(["response_id"])
        .groupBy("kind", "permalink")
        .agg(latest.alias("latest"), F.count(F.lit(1)).alias("versions"))
        .select(
            "kind",
            "permalink",
            F.col("latest.response_id").alias("response_id"),
            F.col("latest.fetched_at").alias("fetched_at"),
            "versions",
        )
    )


def run_current_documents(
    spark: SparkSession, feed_path: str, state_tag: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    ckpt, table = _state_paths(spark, "current_documents", state_tag)
    updates = current_document_updates(feed_stream(spark, feed_path, max_files_per_trigger))
    run_available(updates, ckpt, upsert_sink(table, ["kind", "permalink"], partition_by=["kind"]))
    return merged_table(spark, table, ["kind", "permalink"], updates.schema)


def stream_current_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current document version of every (kind, permalink) of the feed,
    kept by a restartable stream."""
    return run_current_documents(spark, landed_feed_path(data_dir), dataset_tag(data_dir))


def hourly_counts(stream: DataFrame) -> DataFrame:
    """Distinct responses and failures per (one-hour window, kind).  Responses
    of any age count, so there is no watermark: the state keeps every response
    id and needs a state store that spills to disk, such as RocksDB."""
    failed = F.col("http_status") != 200
    return (
        stream.select("response_id", "kind", "fetched_at", "http_status")
        .dropDuplicates(["response_id"])
        .groupBy(F.window("fetched_at", "1 hour").alias("w"), "kind")
        .agg(F.count(F.lit(1)).alias("responses"), F.count(F.when(failed, 1)).alias("failures"))
        .select(F.col("w.start").alias("window_start"), "kind", "responses", "failures")
    )


def run_hourly_counts(
    spark: SparkSession, feed_path: str, state_tag: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    ckpt, table = _state_paths(spark, "hourly_fetch_counts", state_tag)
    updates = hourly_counts(feed_stream(spark, feed_path, max_files_per_trigger))
    run_available(updates, ckpt, upsert_sink(table, ["window_start", "kind"]))
    return merged_table(spark, table, ["window_start", "kind"], updates.schema)


def feed_hourly_fetch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses and failures per kind in one-hour windows of fetch time."""
    return run_hourly_counts(spark, landed_feed_path(data_dir), dataset_tag(data_dir))


def _round_totals(v: Column) -> tuple[Column, Column, Column]:
    rounds = F.try_variant_get(
        v,
        "$.funding_rounds",
        "array<struct<raised_amount:decimal(20,2),investments:array<variant>>>",
    )
    n = F.when(rounds.isNull(), F.lit(0)).otherwise(F.size(rounds))
    amounts = F.filter(F.transform(rounds, lambda r: whole_units(r.getField("raised_amount"))), lambda x: x.isNotNull())
    total = F.coalesce(F.aggregate(amounts, F.lit(0).cast("bigint"), lambda acc, x: acc + x), F.lit(0).cast("bigint"))
    inv = F.transform(
        rounds,
        lambda r: F.when(r.getField("investments").isNull(), F.lit(0)).otherwise(F.size(r.getField("investments"))),
    )
    investments = F.coalesce(F.aggregate(inv, F.lit(0), lambda acc, x: acc + x), F.lit(0))
    return n, total, investments


def round_total_updates(stream: DataFrame) -> DataFrame:
    """Per company: round count, raised total and investment entries of its
    latest valid document (ties: larger response id)."""
    valid = _valid(stream).where(F.col("kind") == "company")
    n, total, investments = _round_totals(F.col("v"))
    latest = F.max(F.struct("fetched_at", "response_id", n.alias("rounds"), total.alias("total"),
                            investments.alias("investments")))
    return valid.groupBy("permalink").agg(latest.alias("x")).select(
        "permalink",
        F.col("x.fetched_at").alias("fetched_at"),
        F.col("x.rounds").cast("int").alias("rounds"),
        F.col("x.total").alias("total"),
        F.col("x.investments").cast("int").alias("investments"),
    )


def run_round_totals(
    spark: SparkSession, feed_path: str, state_tag: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    ckpt, table = _state_paths(spark, "company_round_totals", state_tag)
    updates = round_total_updates(feed_stream(spark, feed_path, max_files_per_trigger))
    run_available(updates, ckpt, upsert_sink(table, ["permalink"]))
    return merged_table(spark, table, ["permalink"], updates.schema)


def stream_company_round_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round count, raised total and investments per company from its latest
    document in the feed, kept by a restartable stream."""
    return run_round_totals(spark, landed_feed_path(data_dir), dataset_tag(data_dir))


def new_round_updates(stream: DataFrame, watched: DataFrame, stored_rounds: DataFrame) -> DataFrame:
    """Rounds in valid documents of watched companies that the stored ones lack,
    each with its earliest sighting. A round is known by company, whole amount
    and year. The earliest sighting does not depend on how often or in which
    order documents arrive."""
    rounds = F.try_variant_get(F.col("v"), "$.funding_rounds", "array<struct<raised_amount:decimal(20,2),funded_year:int>>")
    shown = (
        _valid(stream)
        .where(F.col("kind") == "company")
        .join(watched, "permalink", "left_semi")
        .select("permalink", "fetched_at", "response_id", F.explode(rounds).alias("round"))
        .select("permalink", whole_units(F.col("round.raised_amount")).alias("raised_amount"), "round.funded_year", "fetched_at", "response_id")
    )
    key = ["permalink", "raised_amount", "funded_year"]
    known = stored_rounds.select(*(F.col(name).alias(f"known_{name}") for name in key))
    new = shown.join(known, [F.col(name).eqNullSafe(F.col(f"known_{name}")) for name in key], "left_anti")
    return new.groupBy(*key).agg(F.min(F.struct("fetched_at", "response_id")).alias("first")).select(
        *key, F.col("first.fetched_at").alias("first_seen_at"), F.col("first.response_id").alias("response_id")
    )


def run_new_round_alerts(
    spark: SparkSession, feed_path: str, data_dir: str, state_tag: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Alerts from the feed at ``feed_path``, against the seed lists and company
    documents of ``data_dir``."""
    ckpt, table = _state_paths(spark, "new_round_alerts", state_tag)
    watched = checkpointed(seed_keys(read_table(spark, data_dir, "seed_lists")))
    stored = funding_rounds(read_table(spark, data_dir, "company_docs").join(watched, "permalink", "left_semi"))
    stored = stored.select("permalink", whole_units(F.col("raised_amount")).alias("raised_amount"), "funded_year")
    updates = new_round_updates(feed_stream(spark, feed_path, max_files_per_trigger), watched, checkpointed(stored.distinct()))
    key = ["permalink", "raised_amount", "funded_year"]
    run_available(updates, ckpt, upsert_sink(table, key))
    return merged_table(spark, table, key, updates.schema)


def stream_new_round_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funding rounds of watched companies that a fetched document shows and the
    stored documents lack, kept by a restartable stream."""
    return run_new_round_alerts(spark, landed_feed_path(data_dir), data_dir, dataset_tag(data_dir))


def fetch_bursts(stream: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Runs of responses of one kind, each fetched less than ``gap_minutes``
    after the one before. A late response can extend a burst or join two."""
    # A response exactly at the end of a session window still belongs to it.
    gap = f"{60_000_000 * gap_minutes - 1} microseconds"
    responses = stream.select("response_id", "kind", "fetched_at", "http_status").dropDuplicates(["response_id"])
    return (
        responses.groupBy(F.session_window("fetched_at", gap), "kind")
        .agg(
            F.min("fetched_at").alias("burst_start"),
            F.max("fetched_at").alias("burst_end"),
            F.count(F.lit(1)).alias("responses"),
            F.count_if(F.col("http_status") != 200).alias("failures"),
        )
        .drop("session_window")
    )


def run_fetch_bursts(
    spark: SparkSession, feed_path: str, state_tag: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    ckpt, table = _state_paths(spark, "fetch_bursts", state_tag)
    updates = fetch_bursts(feed_stream(spark, feed_path, max_files_per_trigger))
    # Bursts that joined must go, so every result replaces the one before.
    run_available(updates, ckpt, replace_sink(table), mode="complete")
    return merged_table(spark, table, ["burst_start", "kind"], updates.schema)


def feed_fetch_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of fetches per kind, with their length, responses and failures."""
    return run_fetch_bursts(spark, landed_feed_path(data_dir), dataset_tag(data_dir))
