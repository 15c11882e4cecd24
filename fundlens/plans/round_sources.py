"""One table of funding rounds out of two sources that each lack some."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.functions.money import whole_units
from fundlens.operators.flatten import funding_rounds
from fundlens.plans.round_details import current_rounds
from fundlens.session import dataset_tag
from fundlens.sources.documents import current_company_docs
from fundlens.sources.sinks import write_table

ROUND = ["permalink", "raised_amount", "funded_year"]


def merge_round_sources(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Pair the rounds of company documents with those of round documents, by
    company, whole amount and year, and write the merged table. Every round of
    either source is in exactly one row.

    Equal rounds are numbered within each source, and equal numbers make a
    pair. Grouping takes unknown amounts and years for equal, as a join would not."""
    listed = funding_rounds(current_company_docs(spark, data_dir)).select(
        "permalink", whole_units(F.col("raised_amount")).alias("raised_amount"), "funded_year", F.col("round_index").alias("place")
    )
    detailed = current_rounds(spark, data_dir).select(
        F.col("company_permalink").alias("permalink"),
        whole_units(F.col("raised_amount")).alias("raised_amount"),
        "funded_year",
        F.col("round_id").alias("place"),
        F.struct("round_id", "funded_month", "currency").alias("details"),
    )
    number = F.row_number().over(Window.partitionBy(*ROUND).orderBy("place")).alias("number")
    rounds = listed.select(*ROUND, number, F.lit(True).alias("listed")).unionByName(
        detailed.select(*ROUND, number, "details"), allowMissingColumns=True
    )
    paired = rounds.groupBy(*ROUND, "number").agg(F.max("listed").alias("listed"), F.max("details").alias("details"))
    source = F.when(F.col("details").isNull(), "company").when(F.col("listed"), "both").otherwise("round")
    merged = paired.select(source.alias("source"), *ROUND, "details.*")
    return write_table(merged, f"merged_rounds/{dataset_tag(data_dir)}", root)
