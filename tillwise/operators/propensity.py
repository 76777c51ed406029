"""Repeat-purchase propensity: the likelihood that a customer buys again in
the next quarter, for targeting retention offers.

Features describe a customer's history up to a cutoff day: days since the
last purchase, visit days and spend in the last year, tenure, and active
months.  A logistic regression (Spark ML, trained by distributed gradient
steps) learns from the quarter that followed an earlier cutoff, where the
outcome is known, and then scores every customer as of the latest sale date.
Customers are split into training and held-out sets by a hash of their id, so
the split is stable and the held-out area under the ROC curve measures how
well the score ranks buyers above non-buyers.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.session import work_dir

# Length of the prediction window ("next quarter") and of the history window.
HORIZON_DAYS = 91
HISTORY_DAYS = 365
# Days since last purchase given to customers who never bought.
NEVER_BOUGHT_RECENCY = 3650
# Share of customers held out from training, by hash of the customer id.
HOLDOUT_SHARE = 0.2

FEATURES = ["recency_days", "visits_1y", "spend_1y", "tenure_days", "active_months_1y"]


def customer_days(customer_mart: DataFrame) -> DataFrame:
    """Each customer's spend per day, as ``total_cost``; stands in for the mart below."""
    return customer_mart.groupBy("customer_id", "sales_date").agg(F.sum("total_cost").alias("total_cost"))


def customer_features(customer_mart: DataFrame, shoppers: DataFrame, cutoff: Column) -> DataFrame:
    """History features of every customer as of ``cutoff`` (a date column)."""
    days = customer_mart.where(F.col("sales_date") <= cutoff).groupBy("customer_id", "sales_date").agg(
        F.sum("total_cost").cast("double").alias("spend")
    )
    recent = F.col("sales_date") > F.date_sub(cutoff, HISTORY_DAYS)
    per_customer = days.groupBy("customer_id").agg(
        F.max("sales_date").alias("last_date"),
        F.min("sales_date").alias("first_date"),
        F.count_if(recent).alias("visits_1y"),
        F.sum(F.when(recent, F.col("spend")).otherwise(0.0)).alias("spend_1y"),
        F.count_distinct(F.when(recent, F.date_format("sales_date", "yyyy-MM"))).alias("active_months_1y"),
    )
    everyone = shoppers.select("customer_id").join(per_customer, "customer_id", "left")
    return everyone.select(
        "customer_id",
        F.coalesce(F.datediff(cutoff, F.col("last_date")), F.lit(NEVER_BOUGHT_RECENCY)).cast("double").alias("recency_days"),
        F.coalesce(F.col("visits_1y"), F.lit(0)).cast("double").alias("visits_1y"),
        F.coalesce(F.col("spend_1y"), F.lit(0.0)).cast("double").alias("spend_1y"),
        F.coalesce(F.datediff(cutoff, F.col("first_date")), F.lit(0)).cast("double").alias("tenure_days"),
        F.coalesce(F.col("active_months_1y"), F.lit(0)).cast("double").alias("active_months_1y"),
    )


def _labels(customer_mart: DataFrame, cutoff: Column) -> DataFrame:
    window = (F.col("sales_date") > cutoff) & (F.col("sales_date") <= F.date_add(cutoff, HORIZON_DAYS))
    return customer_mart.where(window).select("customer_id").distinct().withColumn("label", F.lit(1.0))


def _holdout(col: str = "customer_id") -> Column:
    return (F.pmod(F.xxhash64(F.col(col)), F.lit(1000)) < int(HOLDOUT_SHARE * 1000))


def _pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def training_set(customer_mart: DataFrame, shoppers: DataFrame, as_of: Column) -> DataFrame:
    """Features at ``as_of`` minus one horizon, labelled by purchases in the horizon."""
    cutoff = F.date_sub(as_of, HORIZON_DAYS)
    feats = customer_features(customer_mart, shoppers, cutoff)
    return feats.join(_labels(customer_mart, cutoff), "customer_id", "left").fillna({"label": 0.0})


def fit_and_evaluate(train: DataFrame) -> tuple[object, float]:
    """Fit on the training customers; area under ROC on the held-out ones."""
    model = _pipeline().fit(train.where(~_holdout()))
    scored = model.transform(train.where(_holdout()))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    return model, auc


def repeat_purchase_propensity(customer_mart: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Every customer's probability of buying in the next quarter after the latest sale date.

    Sales are added up by day once and the training set is stored, since scaling and
    every fit read them again.
    """
    work_dir(customer_mart.sparkSession)
    days = customer_days(customer_mart).checkpoint()
    as_of = F.lit(days.agg(F.max("sales_date")).first()[0]).cast("date")
    train = training_set(days, shoppers, as_of).where(~_holdout()).checkpoint()
    model = _pipeline().fit(train)
    current = customer_features(days, shoppers, as_of)
    scored = model.transform(current)
    return scored.select(
        "customer_id",
        *[F.col(c) for c in FEATURES],
        vector_to_array(F.col("probability"))[1].alias("propensity"),
    )
