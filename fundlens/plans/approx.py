"""Approximate market statistics and near-duplicate profile descriptions.

Distinct counts use HyperLogLog sketches (Apache DataSketches, built into
Spark as ``hll_sketch_agg``) and quantiles the Greenwald-Khanna sketch; both
are mergeable partial aggregates: each task sketches its rows and only the
sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.money import whole_units
from fundlens.operators import flatten, similarity
from fundlens.session import checkpointed
from fundlens.sources.documents import current_company_docs, current_finorg_docs

# log2 of the HLL sketch's register count (2^14: about 0.8 % standard
# error).  Below a few thousand distinct values the sketch keeps a list of
# 26-bit hashed coupons, so small counts come out exact; Spark's HLL++ at a
# similar size estimates even small counts from registers and can be off by
# one when two values share a register.
DISTINCT_LG_K = 14
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_investors_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct investors named in each round year."""
    e = flatten.investment_edges(current_company_docs(spark, data_dir))
    return (
        e.where(F.col("funded_year").isNotNull() & F.col("investor").isNotNull())
        .groupBy("funded_year")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("investor", DISTINCT_LG_K)).alias("investors"))
    )


def approx_round_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact round count and approximate 50th, 90th and 99th percentile
    round amount per round year (each an actual round amount)."""
    rounds = flatten.funding_rounds(current_company_docs(spark, data_dir)).select(
        "funded_year", whole_units(F.col("raised_amount")).alias("amount")
    )
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        rounds.where(F.col("amount").isNotNull() & F.col("funded_year").isNotNull())
        .groupBy("funded_year")
        .agg(F.count(F.lit(1)).alias("rounds"), q.alias("q"))
        .select("funded_year", "rounds", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def approx_heavy_investors(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Investors named in at least ``share`` of all round investment entries.

    Mentions are counted with a partial/final hash aggregate (exact, and
    cheap: each task pre-counts its rows, so even an investor named in a
    large share of entries moves as one row per task); the threshold uses
    the total entry count."""
    e = flatten.investment_edges(current_company_docs(spark, data_dir)).where(F.col("investor").isNotNull())
    counts = e.groupBy("investor").agg(F.count(F.lit(1)).alias("mentions"))
    total = counts.agg(F.sum("mentions")).collect()[0][0] or 0
    # share * N in exact decimal arithmetic (a float product can land just
    # above a whole threshold and drop an investor sitting exactly on it).
    threshold = F.lit(str(share)).cast("decimal(12,10)") * F.lit(total).cast("decimal(20,0)")
    return counts.where(F.col("mentions") >= threshold).select(
        "investor", "mentions", (F.col("mentions") / F.lit(max(total, 1))).cast("double").alias("share_of_all")
    )


# Description near-duplicates: word 3-shingles, bands of 5 minhashes.  There
# are as many bands as the threshold needs to miss hardly a pair (37 for 0.8).
SHINGLE_WORDS = 3
TEXT_ROWS = 5


def words_of(text) -> F.Column:
    """Lower-case words of a whole text (letters and digits)."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles_of(words: F.Column) -> F.Column:
    """The distinct word 3-shingles of an array of words (fewer than three words
    are one shingle)."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda start: F.array_join(F.slice(words, start, SHINGLE_WORDS), " ")))


def profile_description_near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Pairs of company and financial-organization profiles whose
    descriptions share at least ``threshold`` of their word 3-shingles
    (exact Jaccard of the shingle sets; whole texts).

    Profiles with identical word sequences form a group reported through its
    representative (smallest entity): one pair (representative, copy) per
    copy with Jaccard 1, so a text shared by thousands of profiles costs
    linear, not quadratic, work and output.  Only one representative per
    distinct text enters the LSH search for near (not identical) copies.
    """
    companies = current_company_docs(spark, data_dir).select(
        F.concat(F.lit("company/"), "permalink").alias("entity"), "description"
    )
    orgs = current_finorg_docs(spark, data_dir).select(
        F.concat(F.lit("financial-organization/"), "permalink").alias("entity"), "description"
    )
    # Stored, so that the steps below start from plain columns: each text is split
    # once, and no plan holds the reading of the documents several times over.
    words = checkpointed(
        companies.unionByName(orgs)
        .select("entity", words_of(F.col("description")).alias("words"))
        .where(F.size("words") > 0)
        .withColumn("digest", F.sha2(F.array_join("words", " "), 256))
    )
    groups = words.groupBy("digest").agg(F.min("entity").alias("rep"))
    copies = words.select("entity", "digest").join(groups, "digest").where(F.col("entity") != F.col("rep")).select(
        F.col("rep").alias("a"), F.col("entity").alias("b"), F.lit(1.0).alias("jaccard")
    )
    reps = checkpointed(words.join(groups.select(F.col("rep").alias("entity")), "entity", "left_semi").select("entity", "words"))
    bands = similarity.bands_for(threshold, TEXT_ROWS)
    sets = reps.select("entity", shingles_of(F.col("words")).alias("shingles"))
    sigs = similarity.signatures_from_sets(sets, "entity", "shingles", bands * TEXT_ROWS)
    cands = checkpointed(similarity.lsh_candidates(sigs, "entity", bands, TEXT_ROWS, threshold))
    near = similarity.exact_jaccard_sets(cands, reps, "entity", "words", shingles_of)
    return (
        copies.unionByName(near)
        .where(F.col("jaccard") >= threshold)
        .select(F.col("a").alias("entity_a"), F.col("b").alias("entity_b"), "jaccard")
    )
