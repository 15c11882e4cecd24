"""Jobs over all fetched versions of company documents, landed and from the
feed: a refreshed growth ranking, and how funding became known over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.functions.money import whole_units
from fundlens.operators import feed as feed_ops
from fundlens.operators.flatten import funding_rounds
from fundlens.operators.numbering import numbered
from fundlens.plans.feed_jobs import utc_day
from fundlens.session import checkpointed, dataset_tag
from fundlens.sources.documents import current_documents, latest_per_key
from fundlens.sources.sinks import write_table
from fundlens.sources.tables import read_table

def company_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetched version of every company document, with response_id (null
    for landed ones)."""
    responses = feed_ops.classify_responses(read_table(spark, data_dir, "doc_feed").where(F.col("kind") == "company"))
    landed = read_table(spark, data_dir, "company_docs")
    return landed.unionByName(feed_ops.documents_of_kind(responses, "company"), allowMissingColumns=True)


def _newest_first() -> list[Column]:
    """Of versions fetched at one time the feed's counts, then the larger response id."""
    return [F.col("fetched_at").desc(), F.col("response_id").desc_nulls_last()]


def growth_ranking(documents: DataFrame, base: int, target: int) -> DataFrame:
    """Every company with a round up to the target year: permalink, change (what
    it raised after the base year) and rank."""
    rounds = funding_rounds(documents).where(F.size("investments") > 0)
    rounds = rounds.select(
        "permalink",
        F.coalesce(whole_units(F.col("raised_amount")), F.lit(0)).alias("amount"),
        F.coalesce("funded_year", F.lit(0)).alias("year"),
    ).distinct()
    changes = rounds.where(F.col("year") <= target).groupBy("permalink").agg(
        F.sum(F.when(F.col("year") > base, F.col("amount")).otherwise(0)).alias("change")
    )
    return numbered(changes, [F.desc("change"), "permalink"], "rank")


def refresh_growth_ranking(
    spark: SparkSession, data_dir: str, base: int = 2011, target: int = 2012, k: int = 10, root: str | None = None
) -> DataFrame:
    """Bring the stored company documents up to date with the feed, rank all
    companies by funding growth again, and show the places of those that are or
    were among the first k. Documents and ranking are written as tables."""
    tag = dataset_tag(data_dir)
    refreshed = latest_per_key(company_versions(spark, data_dir), ["permalink"], _newest_first())
    refreshed = write_table(refreshed, f"refreshed_company_documents/{tag}", root)
    new = write_table(growth_ranking(refreshed, base, target), f"growth_ranking/{tag}", root)
    old = growth_ranking(current_documents(read_table(spark, data_dir, "company_docs")), base, target)
    old, new = (
        ranking.select("permalink", F.col("rank").alias(f"{age}_rank"), F.col("change").alias(f"{age}_change"))
        for age, ranking in (("old", old), ("new", new))
    )
    moved = old.join(new, "permalink", "full").where((F.col("old_rank") <= k) | (F.col("new_rank") <= k))
    return moved.select("permalink", "old_rank", "new_rank", "old_change", "new_change")


def _month_after(time: Column) -> Column:
    """The UTC month after a time's, counted from January of year 0."""
    day = utc_day(time)
    return 12 * F.year(day) + F.month(day)


def _first_instant(month: Column) -> Column:
    start = F.make_date(F.floor(month / 12).cast("int"), F.pmod(month, F.lit(12)).cast("int") + 1, F.lit(1))
    return F.timestamp_micros(F.unix_date(start).cast("bigint") * 86_400_000_000)


def _entry(year: Column, amount: Column, rounds: int = 0, companies: int = 0) -> Column:
    return F.struct(
        year.alias("funded_year"),
        F.lit(rounds).alias("rounds"),
        F.lit(companies).alias("companies"),
        F.coalesce(amount, F.lit(0)).alias("amount"),
        amount.isNotNull().cast("int").alias("amounts"),
    )


def funding_known_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month end and round year: the rounds, companies and money in the
    documents that were current then.

    A version adds its yearly figures at the first month end after its fetch and
    takes them back at the first one after the next fetch, so only these changes
    are summed up, whatever the number of months between."""
    # Only these fields of a round are needed, so the lists of investors are not moved.
    rounds = F.arrays_zip("funding_rounds.funded_year", "funding_rounds.raised_amount").alias("rounds")
    versions = company_versions(spark, data_dir).select("permalink", "fetched_at", "response_id", rounds)
    versions = latest_per_key(versions, ["permalink", "fetched_at"], _newest_first())
    following = F.lead("fetched_at").over(Window.partitionBy("permalink").orderBy("fetched_at"))
    versions = versions.select("permalink", "rounds", _month_after(F.col("fetched_at")).alias("month"), _month_after(following).alias("end"))
    versions = versions.where(F.col("end").isNull() | (F.col("end") > F.col("month")))
    # A version adds an entry for each round and, for its company, one for each year.
    of_rounds = F.transform("rounds", lambda r: _entry(r["funded_year"], whole_units(r["raised_amount"]), rounds=1))
    of_years = F.transform(F.array_distinct("rounds.funded_year"), lambda year: _entry(year, F.lit(None).cast("bigint"), companies=1))
    # Versions without rounds stay, under a null year, as their months count too.
    added = versions.select("month", "end", F.inline_outer(F.concat(of_rounds, of_years)))
    start = F.struct("month", F.lit(1).alias("sign"))
    end = F.struct(F.col("end").alias("month"), F.lit(-1).alias("sign"))
    figures = ["rounds", "companies", "amount", "amounts"]
    changes = added.select("funded_year", *figures, F.inline(F.array(start, end))).where("month is not null")
    changes = changes.groupBy("funded_year", "month").agg(*(F.sum(F.col("sign") * F.col(c)).alias(c) for c in figures))
    # From here on there is at most one row per year and month. They are used three times.
    changes = checkpointed(changes)
    first, last = changes.agg(F.min("month"), F.max("month")).first()
    changes = changes.where("funded_year is not null")
    months = F.sequence(F.lit(first or 0), F.lit(last or 0))
    every = changes.select("funded_year").distinct().withColumn("month", F.explode(months))
    so_far = Window.partitionBy("funded_year").orderBy("month")
    known = every.join(changes, ["funded_year", "month"], "left")
    known = known.select("funded_year", "month", *(F.sum(c).over(so_far).alias(c) for c in figures)).where("rounds > 0")
    amount = F.when(F.col("amounts") > 0, F.col("amount")).alias("amount")
    return known.select(_first_instant(F.col("month")).alias("known_at"), "funded_year", "rounds", "companies", amount)
