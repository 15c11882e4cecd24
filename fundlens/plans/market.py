"""Market analytics over current company documents: yearly funding, running
totals, syndicates, co-investors, investor reach and per-year leaders.

Per-company figures that only need one document (round counts, first round,
syndicate sizes, founding lag) are computed with SQL higher-order functions
on the nested lists, so they need no explode and no shuffle beyond the
current-document selection.  Per-investor figures aggregate the exploded
investment edges; partial aggregation runs before every shuffle, so an
investor present in a large share of all rounds is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.functions.arrays import array_length0
from fundlens.functions.money import whole_units
from fundlens.functions.text import fold_key
from fundlens.operators import flatten, metrics
from fundlens.sources.documents import current_company_docs, current_person_docs


def entry_key(inv: Column) -> Column:
    """The non-NULL key of an investment entry: person, company, financial org."""
    return F.coalesce(
        inv.getField("person").getField("permalink"),
        inv.getField("company").getField("permalink"),
        inv.getField("financial_org").getField("permalink"),
    )


def sum_amounts(amounts: Column) -> Column:
    """Sum of a BIGINT array ignoring NULLs; NULL when none is non-NULL."""
    present = F.filter(amounts, lambda x: x.isNotNull())
    return F.when(
        F.size(present) > 0,
        F.aggregate(present, F.lit(0).cast("bigint"), lambda acc, x: acc + x),
    )


def _round_amounts(rounds: Column) -> Column:
    return F.transform(rounds, lambda r: whole_units(r.getField("raised_amount")))


# ---- per company and year --------------------------------------------------


def company_yearly_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds and money raised per (company, round year); undated rounds out."""
    rounds = flatten.funding_rounds(current_company_docs(spark, data_dir))
    return (
        rounds.where(F.col("funded_year").isNotNull())
        .groupBy("permalink", "funded_year")
        .agg(F.count(F.lit(1)).alias("rounds"), F.sum(whole_units(F.col("raised_amount"))).alias("amount"))
    )


def company_cumulative_by_year(spark: SparkSession, data_dir: str, last_year: int = 2013) -> DataFrame:
    """Running total per company for every year from its first dated round
    to ``last_year``, gaps filled; 0 while the amounts so far are unknown."""
    yearly = company_yearly_funding(spark, data_dir).where(F.col("funded_year") <= last_year)
    spans = yearly.groupBy("permalink").agg(F.min("funded_year").alias("first_year"))
    years = spans.select(
        "permalink", F.explode(F.sequence(F.col("first_year"), F.lit(last_year))).alias("year")
    )
    # Both sides are keyed by permalink; the yearly side is already hashed on
    # (permalink, funded_year) and the calendar comes from the same keys.
    filled = years.join(
        yearly.select("permalink", F.col("funded_year").alias("year"), "amount"), ["permalink", "year"], "left"
    )
    w = Window.partitionBy("permalink").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select(
        "permalink",
        F.col("year").cast("int").alias("year"),
        F.coalesce(F.sum("amount").over(w), F.lit(0).cast("bigint")).alias("cumulative"),
    )


def funding_by_round_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market totals per round year (NULL year is its own group)."""
    rounds = flatten.funding_rounds(current_company_docs(spark, data_dir))
    amount = whole_units(F.col("raised_amount"))
    return rounds.groupBy("funded_year").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.countDistinct("permalink").alias("companies"),
        F.sum(amount).alias("amount"),
        F.count(F.when(F.col("raised_amount").isNull(), 1)).alias("unknown_amount"),
        F.count(F.when(array_length0(F.col("investments")) == 0, 1)).alias("no_investor"),
    )


def syndicate_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds per (round year, number of distinct investors in the round)."""
    rounds = flatten.funding_rounds(current_company_docs(spark, data_dir))
    keys = F.filter(F.transform(F.col("investments"), entry_key), lambda k: k.isNotNull())
    size = F.when(F.col("investments").isNull(), F.lit(0)).otherwise(F.size(F.array_distinct(keys)))
    return (
        rounds.select("funded_year", size.cast("int").alias("size"))
        .groupBy("funded_year", "size")
        .agg(F.count(F.lit(1)).alias("rounds"))
    )


def head_count_band(employees: Column) -> Column:
    return (
        F.when(employees.isNull() | (employees < 1), "unknown")
        .when(employees <= 10, "1-10")
        .when(employees <= 50, "11-50")
        .when(employees <= 200, "51-200")
        .when(employees <= 1000, "201-1000")
        .otherwise("1001+")
    )


def funding_by_employee_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies, rounds and money raised by head-count band."""
    docs = current_company_docs(spark, data_dir)
    per_company = docs.select(
        head_count_band(F.col("number_of_employees")).alias("band"),
        array_length0(F.col("funding_rounds")).alias("n_rounds"),
        sum_amounts(_round_amounts(F.col("funding_rounds"))).alias("raised"),
    )
    return per_company.groupBy("band").agg(
        F.count(F.lit(1)).alias("companies"),
        F.sum("n_rounds").cast("bigint").alias("rounds"),
        F.sum("raised").alias("amount"),
    )


def founding_to_first_round_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years from founding to the first dated round."""
    docs = current_company_docs(spark, data_dir)
    years = F.filter(F.transform(F.col("funding_rounds"), lambda r: r.getField("funded_year")), lambda y: y.isNotNull())
    first = F.array_min(years)
    return (
        docs.select("permalink", "founded_year", first.alias("first_round_year"))
        .where(F.col("founded_year").isNotNull() & F.col("first_round_year").isNotNull())
        .select(
            "permalink",
            "founded_year",
            "first_round_year",
            (F.col("first_round_year") - F.col("founded_year")).alias("lag_years"),
        )
    )


def company_round_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of each company's nested round, investment and portfolio lists."""
    docs = current_company_docs(spark, data_dir)
    rounds = F.col("funding_rounds")
    inv_sizes = F.transform(rounds, lambda r: array_length0(r.getField("investments")))
    return docs.select(
        "permalink",
        array_length0(rounds).alias("rounds"),
        rounds.isNull().alias("rounds_null"),
        F.coalesce(F.aggregate(inv_sizes, F.lit(0), lambda acc, x: acc + x), F.lit(0)).alias("investments"),
        array_length0(F.filter(inv_sizes, lambda x: x > 0)).alias("rounds_with_investors"),
        array_length0(F.col("investments")).alias("portfolio"),
    )


def first_round_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element 0 of each company's round list and its first listed investor."""
    docs = current_company_docs(spark, data_dir).where(array_length0(F.col("funding_rounds")) > 0)
    first = F.get(F.col("funding_rounds"), 0)
    first_inv = F.get(first.getField("investments"), 0)
    return docs.select(
        "permalink",
        whole_units(first.getField("raised_amount")).alias("raised_amount"),
        first.getField("funded_year").alias("funded_year"),
        entry_key(first_inv).alias("first_investor"),
    )


def top_companies_per_round_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per round year, the k companies that raised the most that year."""
    yearly = company_yearly_funding(spark, data_dir).where(F.col("amount").isNotNull())
    ranked = metrics.top_k_per_group(
        yearly, ["funded_year"], [F.col("amount").desc(), F.col("permalink").asc()], k
    )
    return ranked.select("funded_year", "rank", "permalink", F.col("amount").alias("raised")).orderBy(
        "funded_year", "rank"
    )


def collapsed_duplicate_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """(company, amount, year) values shared by two or more real rounds with
    investors, which the by-value round table merges into one."""
    rounds = flatten.funding_rounds(current_company_docs(spark, data_dir)).where(
        array_length0(F.col("investments")) > 0
    )
    return (
        rounds.select(
            "permalink",
            F.coalesce(whole_units(F.col("raised_amount")), F.lit(0).cast("bigint")).alias("raised_amount"),
            F.coalesce(F.col("funded_year"), F.lit(0)).alias("funded_year"),
        )
        .groupBy("permalink", "raised_amount", "funded_year")
        .agg(F.count(F.lit(1)).alias("rounds"))
        .where(F.col("rounds") >= 2)
    )


# ---- per investor ----------------------------------------------------------


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.investment_edges(current_company_docs(spark, data_dir))


def investor_kind_mix_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per round year and investor kind: entries, distinct investors and the
    round money credited.  The kind is the first present entry of person,
    company, financial organization; entries with none are left out."""
    inv = flatten.round_investments(flatten.funding_rounds(current_company_docs(spark, data_dir)))
    kind = (
        F.when(F.col("has_person"), F.lit(1))
        .when(F.col("has_company"), F.lit(2))
        .when(F.col("has_financial_org"), F.lit(3))
    )
    key = (
        F.when(F.col("has_person"), F.col("person_permalink"))
        .when(F.col("has_company"), F.col("comp_permalink"))
        .otherwise(F.col("fin_permalink"))
    )
    return (
        inv.select(
            "funded_year",
            kind.alias("investor_type"),
            key.alias("investor"),
            whole_units(F.col("raised_amount")).alias("amount"),
        )
        .where(F.col("investor_type").isNotNull())
        .groupBy("funded_year", "investor_type")
        .agg(
            F.count(F.lit(1)).alias("investments"),
            F.countDistinct("investor").alias("investors"),
            F.sum("amount").alias("credited"),
        )
    )


def _round_investors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (company, round, investor) with the round's amount and year."""
    return (
        _edges(spark, data_dir)
        .where(F.col("investor").isNotNull())
        .select("permalink", "round_index", "investor", "amount", "funded_year")
        .distinct()
    )


def investor_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per investor: rounds and companies backed, year span, round money joined."""
    return _round_investors(spark, data_dir).groupBy("investor").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.countDistinct("permalink").alias("companies"),
        F.min("funded_year").alias("first_year"),
        F.max("funded_year").alias("last_year"),
        F.sum("amount").alias("joined_amount"),
    )


def follow_on_investments(spark: SparkSession, data_dir: str) -> DataFrame:
    """(investor, company) pairs where the investor joined two or more rounds."""
    return (
        _round_investors(spark, data_dir)
        .groupBy("investor", F.col("permalink").alias("company"))
        .agg(
            F.count(F.lit(1)).alias("rounds"),
            F.min("funded_year").alias("first_year"),
            F.max("funded_year").alias("last_year"),
        )
        .where(F.col("rounds") >= 2)
    )


def coinvestor_pairs(spark: SparkSession, data_dir: str, min_shared: int = 2) -> DataFrame:
    """Investor pairs listed together in at least ``min_shared`` rounds.

    The self-join is keyed by round (company, position), so the pairs of a
    round are bounded by its syndicate size; no investor key is ever a join
    or grouping key on its own.  Pair counts are partially aggregated
    before the shuffle.
    """
    ri = _round_investors(spark, data_dir).select("permalink", "round_index", "investor")
    a = ri.select("permalink", "round_index", F.col("investor").alias("investor_a"))
    b = ri.select("permalink", "round_index", F.col("investor").alias("investor_b"))
    pairs = a.join(b, ["permalink", "round_index"]).where(F.col("investor_a") < F.col("investor_b"))
    return (
        pairs.groupBy("investor_a", "investor_b")
        .agg(F.count(F.lit(1)).alias("shared_rounds"), F.countDistinct("permalink").alias("companies"))
        .where(F.col("shared_rounds") >= min_shared)
    )


def top_investors_per_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per round year, the k investors credited with the most round money."""
    e = _edges(spark, data_dir).where(F.col("funded_year").isNotNull() & F.col("investor").isNotNull())
    per = e.groupBy("funded_year", "investor").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("rounds")
    )
    ranked = metrics.top_k_per_group(
        per, ["funded_year"], [F.col("amount").desc_nulls_last(), F.col("investor").asc()], k
    )
    return ranked.select("funded_year", "rank", "investor", "amount", "rounds").orderBy("funded_year", "rank")


def institution_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per institution (trimmed, lower case): persons who studied there,
    degree entries, and the persons' combined portfolio totals (each person
    once)."""
    persons = current_person_docs(spark, data_dir)
    total = sum_amounts(
        F.transform(F.col("investments"), lambda e: whole_units(e.getField("funding_round").getField("raised_amount")))
    )
    degrees = persons.select(
        "permalink", total.alias("person_total"), F.explode("degrees").alias("d")
    ).select("permalink", "person_total", fold_key(F.col("d.institution")).alias("institution"))
    degrees = degrees.where(F.col("institution").isNotNull() & (F.col("institution") != ""))
    per_person = degrees.groupBy("institution", "permalink").agg(
        F.count(F.lit(1)).alias("degrees"), F.first("person_total").alias("person_total")
    )
    return per_person.groupBy("institution").agg(
        F.count(F.lit(1)).alias("persons"),
        F.sum("degrees").cast("bigint").alias("degrees"),
        F.sum("person_total").alias("portfolio_total"),
    )


INVESTOR_KINDS = {"person": "person", "company": "company", "financial_org": "financial-organization"}


def _kinds_named(investments: Column) -> Column:
    """The kinds of investor that a round names, or only 'none'."""

    def named(field: str) -> Column:
        return F.exists(investments, lambda entry: F.coalesce(entry[field]["permalink"] != "", F.lit(False)))

    kinds = F.array_compact(F.array(*(F.when(named(field), kind) for field, kind in INVESTOR_KINDS.items())))
    return F.when(F.size(kinds) > 0, kinds).otherwise(F.array(F.lit("none")))


def funding_totals_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds, companies and money by round year, head-count band and investor
    kind, with subtotals ('all') for every combination of the three.

    A round with investors of several kinds belongs to each of them, so
    investor kinds are no grouping level like the others: every round gets a
    row per kind and one for 'all', and year and band are grouped within these."""
    rounds = current_company_docs(spark, data_dir).select(
        "permalink", head_count_band(F.col("number_of_employees")).alias("band"), F.explode("funding_rounds").alias("round")
    )
    leveled = rounds.select(
        "permalink",
        "band",
        F.coalesce(F.col("round.funded_year").cast("string"), F.lit("unknown")).alias("funded_year"),
        whole_units(F.col("round.raised_amount")).alias("amount"),
        F.explode(F.concat(_kinds_named(F.col("round.investments")), F.array(F.lit("all")))).alias("investor_kind"),
    )
    kind, year, band = F.col("investor_kind"), F.col("funded_year"), F.col("band")
    levels = leveled.groupingSets([[kind, year, band], [kind, year], [kind, band], [kind]], kind, year, band)
    totals = levels.agg(
        F.count(F.lit(1)).alias("rounds"), F.count_distinct("permalink").alias("companies"), F.sum("amount").alias("amount")
    )
    every = F.lit("all")
    return totals.select(
        F.coalesce(year, every).alias("funded_year"), F.coalesce(band, every).alias("band"), kind, "rounds", "companies", "amount"
    )
