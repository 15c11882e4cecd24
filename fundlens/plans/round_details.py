"""Jobs over funding round documents, which list what each investor paid:
dollars per investor and per round, shares of a round, and the wait for the
next round."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.functions.money import whole_units
from fundlens.operators.metrics import salted_join
from fundlens.sources.documents import current_documents
from fundlens.sources.tables import read_table


def current_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_documents(read_table(spark, data_dir, "round_docs"), "round_id")


def _is_named(investor: Column) -> Column:
    return investor.isNotNull() & (investor != "")


def investor_capital_in_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per investor: its rounds, the dollars it paid into them itself, the
    dollars of the whole rounds, and how many of its payments have no known
    dollar value. A sum without any known value is NULL."""
    rates = read_table(spark, data_dir, "fx_rates").dropDuplicates(["currency", "year"])
    rates = rates.select("currency", F.col("year").alias("funded_year"), "dollars_per_unit")
    entries = (
        current_rounds(spark, data_dir)
        .join(rates, ["currency", "funded_year"], "left")
        .select(
            "round_id",
            (F.col("raised_amount") * F.col("dollars_per_unit")).alias("round_dollars"),
            "dollars_per_unit",
            F.explode("participations").alias("p"),
        )
        .where(_is_named(F.col("p.permalink")))
        .select("round_id", "round_dollars", F.col("p.permalink").alias("investor"),
                (F.col("p.amount") * F.col("dollars_per_unit")).alias("dollars"))
    )
    # A round that lists an investor twice still counts once for it.
    per_round = entries.groupBy("investor", "round_id").agg(
        F.sum("dollars").alias("own"),
        F.first("round_dollars").alias("joined"),
        F.count_if(F.col("dollars").isNull()).alias("unknown"),
    )
    return per_round.groupBy("investor").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.sum("own").cast("bigint").alias("own_dollars"),
        F.sum("joined").cast("bigint").alias("joined_dollars"),
        F.sum("unknown").alias("unknown_amounts"),
    )


def round_participation_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each investor's amount and share of every round that lists at least one
    investor's amount. Shares are not rescaled to add up to one."""
    rounds = current_rounds(spark, data_dir).where(F.exists("participations", lambda p: p["amount"].isNotNull()))
    return (
        rounds.select("round_id", "company_permalink", "funded_year", "raised_amount", F.explode("participations").alias("p"))
        .where(_is_named(F.col("p.permalink")))
        .groupBy("round_id", F.col("p.permalink").alias("investor"), "company_permalink", "funded_year", "raised_amount")
        .agg(F.sum("p.amount").alias("amount"))
        .select(
            "round_id",
            "investor",
            "company_permalink",
            "funded_year",
            "amount",
            F.try_divide(F.col("amount").cast("double"), F.col("raised_amount").cast("double")).alias("share"),
        )
    )


def time_to_next_round_curve(
    spark: SparkSession, data_dir: str, as_of_year: int = 2013, as_of_month: int = 12
) -> DataFrame:
    """Share of companies still waiting for their next round after each number
    of months, by round number (the Kaplan-Meier estimate). Waits that are open
    at the end of the observed time count as long as they were observed."""
    end = 12 * as_of_year + as_of_month
    month = 12 * F.col("funded_year") + F.col("funded_month")
    funded = (
        current_rounds(spark, data_dir)
        .where(F.col("funded_month").between(1, 12) & (month <= end))
        .select("company_permalink", month.alias("month"))
        .distinct()
    )
    in_time = Window.partitionBy("company_permalink").orderBy("month")
    following = F.lead("month").over(in_time)
    waits = funded.select(
        F.row_number().over(in_time).alias("round_number"),
        (F.coalesce(following, F.lit(end)) - F.col("month")).alias("months"),
        following.isNotNull().alias("ended"),
    )
    # At most one row per round number and month remains for the windows below.
    lengths = waits.groupBy("round_number", "months").agg(
        F.count(F.lit(1)).alias("waits"), F.count_if("ended").alias("raised")
    )
    by_length = Window.partitionBy("round_number").orderBy("months")
    longer = by_length.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    shorter = by_length.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        lengths.withColumn("at_risk", F.sum("waits").over(longer))
        .withColumn("still_waiting", F.product(1 - F.col("raised") / F.col("at_risk")).over(shorter))
        .where("raised > 0")
        .select("round_number", "months", "at_risk", "raised", "still_waiting")
    )


def latest_rates(asked: DataFrame, rates: DataFrame) -> DataFrame:
    """For each (currency, year) asked for: the rate of that year or, without
    one, of the latest earlier year (rate_year, dollars_per_unit)."""
    rate = F.struct(F.col("year").alias("rate_year"), "dollars_per_unit")
    points = asked.select("currency", "year", F.lit(True).alias("asked")).unionByName(
        rates.select("currency", "year", rate.alias("rate")), allowMissingColumns=True
    )
    points = points.groupBy("currency", "year").agg(F.max("asked").alias("asked"), F.max("rate").alias("rate"))
    so_far = Window.partitionBy("currency").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return points.withColumn("rate", F.last("rate", ignorenulls=True).over(so_far)).where("asked").select("currency", "year", "rate.*")


def round_values_in_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value of every round in whole dollars, at the rate of its year or the
    latest earlier one. Rates are looked up once per currency and year, so the
    many rounds of one currency never gather in one task."""
    rounds = current_rounds(spark, data_dir).withColumnRenamed("funded_year", "year")
    rates = latest_rates(rounds.select("currency", "year").distinct(), read_table(spark, data_dir, "fx_rates"))
    valued = salted_join(rounds, rates, ["currency", "year"], spread="round_id", how="left")
    return valued.select(
        "round_id",
        "company_permalink",
        F.col("year").alias("funded_year"),
        "currency",
        "raised_amount",
        "rate_year",
        whole_units(F.col("raised_amount") * F.col("dollars_per_unit")).alias("dollars"),
    )
