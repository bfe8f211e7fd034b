"""Predicting from a customer's first order whether a second order follows.

Features come only from the first order (brand, value, discount, basket size,
marketing consent, calendar position) plus how long the customer has been
observed before the data ends, since late customers have had less time to
return.  The model is Spark ML logistic regression, trained on a deterministic
hash split of customers, so the held-out set is stable across runs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repeatlens.functions.dates import whole_days
from repeatlens.operators.sequence import customer_facts, known_customers

NUMERIC_FEATURES = (
    "first_revenue_d",
    "first_discount_d",
    "on_discount",
    "basket_products",
    "first_items",
    "marketing",
    "first_month",
    "first_weekday",
    "observed_days",
)


def first_order_features(coc: DataFrame) -> DataFrame:
    """One row per identified customer: first-order features and the label ``returned``."""
    known = known_customers(coc)
    facts = customer_facts(known, extra_first=("total_items", "accepts_marketing", "products_purchased"))
    latest = known.agg(F.max("order_date")).scalar()
    return facts.select(
        "customer_id",
        F.coalesce(F.col("first_vendor"), F.lit("unknown")).alias("first_vendor"),
        F.coalesce(F.col("first_revenue").cast("double"), F.lit(0.0)).alias("first_revenue_d"),
        F.coalesce(F.col("first_discount"), F.lit(0)).cast("double").alias("first_discount_d"),
        F.coalesce(F.col("first_discount") > 0, F.lit(False)).cast("double").alias("on_discount"),
        F.coalesce(F.size(F.split(F.col("first_products_purchased"), r" \| ")), F.lit(0)).cast("double").alias("basket_products"),
        F.coalesce(F.col("first_total_items"), F.lit(0)).cast("double").alias("first_items"),
        F.coalesce(F.col("first_accepts_marketing"), F.lit(False)).cast("double").alias("marketing"),
        F.month("first_order_date").cast("double").alias("first_month"),
        F.dayofweek("first_order_date").cast("double").alias("first_weekday"),
        whole_days(latest, F.col("first_order_date")).cast("double").alias("observed_days"),
        (F.col("n_orders") >= 2).cast("double").alias("returned"),
        F.when(F.pmod(F.xxhash64("customer_id"), F.lit(10)) < 8, F.lit("train")).otherwise(F.lit("test")).alias("split"),
    )


def propensity_pipeline(reg_param: float = 0.01) -> Pipeline:
    indexer = StringIndexer(inputCol="first_vendor", outputCol="vendor_ix", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["vendor_ix"], outputCols=["vendor_vec"], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=["vendor_vec", *NUMERIC_FEATURES], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="returned", regParam=reg_param, standardization=True, maxIter=50)
    return Pipeline(stages=[indexer, onehot, assemble, model])


def repeat_purchase_propensity(coc: DataFrame) -> DataFrame:
    """Fit on the training customers and score everyone: customer_id, first vendor,
    split, actual ``returned`` and the predicted probability of a second order."""
    features = first_order_features(coc).persist()
    model = propensity_pipeline().fit(features.where(F.col("split") == "train"))
    scored = model.transform(features)
    return scored.select(
        "customer_id",
        F.col("first_vendor").alias("first_purchase_vendor"),
        "split",
        F.col("returned").cast("int").alias("returned"),
        vector_to_array("probability")[1].alias("repeat_probability"),
        F.col("prediction").cast("int").alias("predicted_returned"),
    )


def propensity_evaluation(scored: DataFrame) -> DataFrame:
    """Per split: customers, base rate, accuracy of the model and of always guessing the
    majority class, and log loss."""
    p = F.least(F.greatest(F.col("repeat_probability"), F.lit(1e-12)), F.lit(1 - 1e-12))
    y = F.col("returned")
    agg = scored.groupBy("split").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.avg(y.cast("double")).alias("base_rate"),
        F.avg((F.col("predicted_returned") == y).cast("double")).alias("accuracy"),
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"),
    )
    return agg.withColumn("majority_accuracy", F.greatest(F.col("base_rate"), 1 - F.col("base_rate")))
