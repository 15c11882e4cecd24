"""Word search over profile descriptions, from an index that is written once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.session import dataset_tag, output_root
from fundlens.sources.documents import current_company_docs, current_finorg_docs
from fundlens.sources.sinks import read_back

QUERIES = ("solar energy storage", "mobile payments", "health data analytics")

# How soon more occurrences of a word stop counting, and how much long texts lose.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words(text: Column) -> Column:
    """The text's words: unbroken runs of letters and digits, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))


def write_index(texts: DataFrame, path: str) -> None:
    """Index texts (kind, permalink, description) below ``path``: postings, one
    row per word and text in order of words, so that a search reads only the
    files' parts that hold its words; and totals (texts, mean_length)."""
    split = texts.select("kind", "permalink", words(F.col("description")).alias("words")).withColumn("length", F.size("words"))
    postings = split.select("kind", "permalink", "length", F.explode("words").alias("word"))
    postings = postings.groupBy("word", "kind", "permalink", "length").agg(F.count(F.lit(1)).alias("times"))
    # Texts of one frequent word may fill several files.
    in_order = ["word", "kind", "permalink"]
    postings.repartitionByRange(*in_order).sortWithinPartitions(*in_order).write.mode("overwrite").parquet(f"{path}/postings")
    totals = split.where("length > 0").agg(F.count(F.lit(1)).alias("texts"), F.avg("length").alias("mean_length"))
    totals.write.mode("overwrite").parquet(f"{path}/totals")


def search_index(spark: SparkSession, path: str, queries: Sequence[str], k: int) -> DataFrame:
    """The k best texts for each query: query, rank, kind, permalink, score.

    A text scores for each different word of the query that it has: more for
    rare words and repeated ones, less in long texts (BM25)."""
    asked = spark.createDataFrame([(query,) for query in dict.fromkeys(queries)], "query string")
    asked = asked.select("query", F.explode(F.array_distinct(words(F.col("query")))).alias("word"))
    wanted = [row.word for row in asked.select("word").distinct().collect()]
    postings = read_back(spark, f"{path}/postings").where(F.col("word").isin(wanted))
    texts, mean_length = read_back(spark, f"{path}/totals").first()
    holders = postings.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    weighed = F.broadcast(asked.join(holders, "word"))  # one row per word of a query
    rarity = F.log(1 + (texts - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    size = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean_length)
    score = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + SATURATION * size)
    scored = postings.join(weighed, "word").groupBy("query", "kind", "permalink").agg(F.round(F.sum(score), 6).alias("score"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "kind", "permalink")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query", "rank", "kind", "permalink", "score")


def search_descriptions(spark: SparkSession, data_dir: str, queries: Sequence[str] = QUERIES, k: int = 20) -> DataFrame:
    """Index the current descriptions of companies and financial organizations,
    and find the texts that suit each query best."""
    texts = [
        docs.select(F.lit(kind).alias("kind"), "permalink", "description")
        for kind, docs in (
            ("company", current_company_docs(spark, data_dir)),
            ("financial-organization", current_finorg_docs(spark, data_dir)),
        )
    ]
    path = f"{output_root(spark)}/description_index/{dataset_tag(data_dir)}"
    write_index(texts[0].unionByName(texts[1]), path)
    return search_index(spark, path, queries, k)
