"""Learning jobs on funding histories (Spark ML, distributed training).

* ``forecast_company_raise``: per company and year, features of its funding
  history so far; a logistic regression learns whether the company raises a
  round in the following year.  The last labelled year is held out to
  measure accuracy; predictions are made for the year after the last one.
* ``cluster_investors_by_portfolio``: per investor, features of its
  investing behaviour (years, round sizes, syndicates, co-investors,
  portfolio); standardized and grouped with k-means.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.functions.money import whole_units
from fundlens.operators import flatten
from fundlens.operators.sizing import persisted_and_sized
from fundlens.operators.investors import investor_model
from fundlens.plans.network import round_investor_sets
from fundlens.sources.documents import current_company_docs, current_finorg_docs, current_person_docs

FORECAST_FEATURES = [
    "age_years",
    "years_since_first",
    "years_since_last",
    "rounds_to_date",
    "log_amount_to_date",
    "rounds_this_year",
    "rounds_last_3y",
    "no_round_yet",
]

# Founding years before this one are taken for errors.
EARLIEST_FOUNDING = 1800


def company_year_features(company_docs_current: DataFrame, last_year: int) -> DataFrame:
    """One row per company and year from its founding or first dated round,
    whichever is earlier, to ``last_year``: history features and ``label`` =
    raises a round in the next year (NULL for ``last_year``, whose next year is
    unknown).  A company without either year has a row for ``last_year`` alone.
    Only what was known in a year describes it."""
    rounds = flatten.funding_rounds(company_docs_current).where(F.col("funded_year").isNotNull())
    yearly = rounds.groupBy("permalink", F.col("funded_year").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(whole_units(F.col("raised_amount"))).alias("amt")
    )
    first = yearly.groupBy("permalink").agg(F.min("year").alias("first_year"))
    founded = F.when(F.col("founded_year").between(EARLIEST_FOUNDING, last_year), F.col("founded_year"))
    start = F.least("first_year", "founded_year", F.lit(last_year))
    known = F.col("first_year").isNotNull() | F.col("founded_year").isNotNull()
    grid = (
        company_docs_current.select("permalink", founded.alias("founded_year"))
        .join(first, "permalink", "left")
        .withColumn("year", F.explode(F.sequence(F.when(known, start).otherwise(last_year), F.lit(last_year))))
    )
    g = grid.join(yearly, ["permalink", "year"], "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    upto = Window.partitionBy("permalink").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    last3 = Window.partitionBy("permalink").orderBy("year").rowsBetween(-2, 0)
    ordered = Window.partitionBy("permalink").orderBy("year")
    g = g.select(
        "permalink",
        "year",
        F.coalesce(F.col("year") - F.col("founded_year"), F.lit(-1)).cast("double").alias("age_years"),
        F.greatest(F.coalesce(F.col("year") - F.col("first_year"), F.lit(0)), F.lit(0)).cast("double").alias("years_since_first"),
        F.coalesce(F.col("year") - F.max(F.when(n > 0, F.col("year"))).over(upto), F.lit(0)).cast("double").alias("years_since_last"),
        F.sum(n).over(upto).cast("double").alias("rounds_to_date"),
        F.log1p(F.coalesce(F.sum("amt").over(upto), F.lit(0)).cast("double")).alias("log_amount_to_date"),
        n.cast("double").alias("rounds_this_year"),
        F.sum(n).over(last3).cast("double").alias("rounds_last_3y"),
        (F.sum(n).over(upto) == 0).cast("double").alias("no_round_yet"),
        (F.lead(n, 1).over(ordered) > 0).cast("double").alias("label"),
    )
    return g


@dataclass
class ForecastResult:
    model: PipelineModel
    holdout_accuracy: float
    holdout_auc: float
    baseline_accuracy: float
    predictions: DataFrame


def train_raise_forecast(features: DataFrame, last_year: int) -> ForecastResult:
    """Train on label years before ``last_year``; hold out label year
    ``last_year`` (features of ``last_year - 1``); predict ``last_year + 1``."""
    features, _ = persisted_and_sized(features)
    labelled = features.where(F.col("label").isNotNull())
    train = labelled.where(F.col("year") < last_year - 1)
    test = labelled.where(F.col("year") == last_year - 1)
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    )
    model = pipe.fit(train)
    scored = model.transform(test)
    acc_row = scored.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")),
        F.avg("label"),
    ).collect()[0]
    accuracy, positive = acc_row[0] or 0.0, acc_row[1] or 0.0
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    future = model.transform(features.where(F.col("year") == last_year))
    predictions = future.select(
        "permalink",
        (F.col("year") + 1).alias("year"),
        vector_to_array("probability")[1].alias("probability"),
        (F.col("prediction") == 1.0).alias("raises"),
    )
    return ForecastResult(model, accuracy, auc, max(positive, 1.0 - positive), predictions)


def forecast_company_raise(spark: SparkSession, data_dir: str, last_year: int = 2013) -> DataFrame:
    """Probability that each company raises a round in the year after
    ``last_year``, from a model trained on earlier years."""
    docs = current_company_docs(spark, data_dir)
    features = company_year_features(docs, last_year)
    return train_raise_forecast(features, last_year).predictions


CLUSTER_FEATURES = [
    "log_rounds",
    "log_companies",
    "first_year",
    "undated",
    "year_span",
    "mean_log_amount",
    "unknown_amount_share",
    "mean_syndicate",
    "log_coinvestors",
    "log_portfolio_entries",
    "log_portfolio_total",
]


def investor_features(
    current_company: DataFrame, current_person: DataFrame, current_finorg: DataFrame
) -> DataFrame:
    """Investing-behaviour features per investor key (types merged)."""
    edges = flatten.investment_edges(current_company).where(F.col("investor").isNotNull())
    ri = round_investor_sets(current_company)
    syndicate = ri.groupBy("permalink", "round_index").agg(F.count(F.lit(1)).alias("syn"))
    per_round = (
        edges.select("investor", "permalink", "round_index", "funded_year", "amount")
        .dropDuplicates(["investor", "permalink", "round_index"])
        .join(syndicate, ["permalink", "round_index"])
    )
    behaviour = per_round.groupBy("investor").agg(
        F.log1p(F.count(F.lit(1)).cast("double")).alias("log_rounds"),
        F.log1p(F.countDistinct("permalink").cast("double")).alias("log_companies"),
        F.min("funded_year").cast("double").alias("first_year"),
        (F.max("funded_year") - F.min("funded_year")).cast("double").alias("year_span"),
        F.avg(F.log1p(F.col("amount").cast("double"))).alias("mean_log_amount"),
        F.avg(F.col("amount").isNull().cast("double")).alias("unknown_amount_share"),
        F.avg(F.col("syn").cast("double")).alias("mean_syndicate"),
    )
    # A sketch of each round's investors, merged over an investor's rounds, counts
    # its partners and itself without any pair of investors.
    sketches = ri.groupBy("permalink", "round_index").agg(F.hll_sketch_agg("investor").alias("sketch"))
    partners = ri.join(sketches, ["permalink", "round_index"]).groupBy("investor").agg(
        F.log(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double")).alias("log_coinvestors")
    )
    totals = investor_model(current_company, current_person, current_finorg).totals().select(
        F.col("permalink").alias("investor"),
        F.log1p(F.col("entries").cast("double")).alias("log_portfolio_entries"),
        F.log1p(F.coalesce(F.col("total"), F.lit(0)).cast("double")).alias("log_portfolio_total"),
    )
    feats = behaviour.join(partners, "investor", "left").join(totals, "investor", "left")
    # Investors without a dated round take the mean year, so that it tells nothing
    # about them, and a flag.
    mean_year = behaviour.agg(F.avg("first_year")).first()[0] or 0.0
    feats = feats.withColumn("undated", F.col("first_year").isNull().cast("double")).fillna(mean_year, subset=["first_year"])
    return feats.fillna(0.0, subset=CLUSTER_FEATURES)


def cluster_investors(features: DataFrame, k: int = 6, seed: int = 7) -> tuple[PipelineModel, DataFrame]:
    """Fit standardization and k-means; the features are computed once and
    kept, in partitions sized to their row count, for the fit's passes."""
    features, _ = persisted_and_sized(features)
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=50),
        ]
    )
    model = pipe.fit(features)
    return model, model.transform(features)


def cluster_investors_by_portfolio(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Each investor's behaviour cluster and the features behind it."""
    feats = investor_features(
        current_company_docs(spark, data_dir),
        current_person_docs(spark, data_dir),
        current_finorg_docs(spark, data_dir),
    )
    _, assigned = cluster_investors(feats, k)
    return assigned.select("investor", F.col("cluster").cast("int").alias("cluster"), *CLUSTER_FEATURES)
