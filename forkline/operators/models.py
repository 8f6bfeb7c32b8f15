"""Learned models on Spark ML: delivery duration and customer churn.

Both are pipelines of built-in feature stages and a distributed learner, so
training and scoring scale out with the data; nothing is collected to the
driver beyond the fitted model and a few metrics.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.functions.measures import floor_days_between
from forkline.operators import rules
from forkline.operators.enrichment import ts_literal
from forkline.operators.versions import latest_versions

log = logging.getLogger(__name__)

# ------------------------------------------------------- delivery duration

#: Orders placed before this time train the model; later ones test it.
DEFAULT_TRAIN_END = dt.datetime(2023, 11, 1)

#: Predictions are kept within this range of minutes.
PREDICTION_RANGE = (0.0, 300.0)

DURATION_CATEGORIES = ["meal_time", "day_of_week", "r_area", "price_range", "c_area", "vehicle_type", "hour_s", "weekday_s"]
DURATION_NUMBERS = ["items_count", "subtotal", "avg_prep_time_min", "rule_eta_minutes", "is_weekend_n", "same_area_n"]


def duration_features(examples: DataFrame) -> DataFrame:
    """Features known when an order is placed: time of placement (hour,
    weekday, the estimate rule's minutes), basket size and value, the
    restaurant's area, tier and preparation time, the customer's area and
    the driver's vehicle.  Missing numbers become 0, missing labels a
    category of their own."""
    ts = F.col("order_date")
    weekday = F.weekday(ts)
    cats = {c: F.coalesce(F.col(c).cast("string"), F.lit("missing")) for c in DURATION_CATEGORIES if c not in ("hour_s", "weekday_s")}
    return examples.withColumns(
        {
            **cats,
            "hour_s": F.hour(ts).cast("string"),
            "weekday_s": weekday.cast("string"),
            "rule_eta_minutes": rules.eta_minutes(ts).cast("double"),
            "is_weekend_n": (weekday >= 5).cast("double"),
            "same_area_n": F.coalesce((F.col("r_area") == F.col("c_area")).cast("double"), F.lit(0.0)),
            "items_count": F.coalesce(F.col("items_count").cast("double"), F.lit(0.0)),
            "subtotal": F.coalesce(F.col("subtotal"), F.lit(0.0)),
            "avg_prep_time_min": F.coalesce(F.col("avg_prep_time_min").cast("double"), F.lit(0.0)),
        }
    )


def duration_pipeline(seed: int = 7) -> Pipeline:
    idx = StringIndexer(
        inputCols=DURATION_CATEGORIES, outputCols=[f"{c}_i" for c in DURATION_CATEGORIES], handleInvalid="keep"
    )
    enc = OneHotEncoder(
        inputCols=[f"{c}_i" for c in DURATION_CATEGORIES], outputCols=[f"{c}_v" for c in DURATION_CATEGORIES],
        handleInvalid="keep",
    )
    asm = VectorAssembler(inputCols=[f"{c}_v" for c in DURATION_CATEGORIES] + DURATION_NUMBERS, outputCol="features")
    gbt = GBTRegressor(
        featuresCol="features", labelCol="label", lossType="absolute", maxDepth=4, maxIter=20, stepSize=0.3,
        seed=seed,
    )
    return Pipeline(stages=[idx, enc, asm, gbt])


def fit_duration_model(examples: DataFrame, train_end: dt.datetime = DEFAULT_TRAIN_END) -> tuple[PipelineModel, DataFrame]:
    """Fit on orders placed before ``train_end``; returns the model and a
    one-row metrics frame comparing held-out mean absolute error with that
    of predicting the training mean."""
    feats = duration_features(examples).withColumn("label", F.col("delivery_duration_minutes"))
    cut = ts_literal(train_end)
    train = feats.where(F.col("order_date") < cut)
    test = feats.where(F.col("order_date") >= cut)
    model = duration_pipeline().fit(train)
    train_mean = train.select(F.avg("label")).scalar()
    scored = model.transform(test)
    metrics = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(clip_prediction(F.col("prediction")) - F.col("label"))).alias("model_mae"),
        F.avg(F.abs(F.col("label") - train_mean)).alias("baseline_mae"),
    ).withColumn("mae_ratio", F.try_divide(F.col("model_mae"), F.col("baseline_mae")))
    return model, metrics


def clip_prediction(c):
    lo, hi = PREDICTION_RANGE
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def score_durations(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """delivery_id and predicted_minutes for every example."""
    scored = model.transform(duration_features(examples))
    return scored.select("delivery_id", clip_prediction(F.col("prediction")).alias("predicted_minutes"))


# ------------------------------------------------------------------- churn

#: A customer who places no order in this many days after the observation
#: point counts as churned.
CHURN_HORIZON_DAYS = 90

CHURN_NUMBERS = [
    "recency_days", "tenure_days", "order_count", "total_spent", "avg_order_value",
    "cancel_share", "orders_last_30", "orders_last_90", "member_n",
]


def orders_known_at(food_orders: DataFrame, moment: dt.datetime) -> DataFrame:
    """Each order's latest version among the rows recorded before ``moment``."""
    return latest_versions(food_orders.where(F.col("updated_at") < ts_literal(moment)))


def churn_features(customers: DataFrame, orders: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per customer with at least one order before ``as_of``: recency,
    tenure, frequency, spend, cancellations, recent activity, membership and
    segment, all from orders placed before ``as_of``."""
    cut = ts_literal(as_of)
    past = orders.where((F.col("order_date") < cut) & F.col("customer_id").isNotNull())
    day = 86_400_000_000
    age_us = F.timestamp_diff("MICROSECOND", F.col("order_date"), cut)
    stats = past.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("double").alias("order_count"),
        F.sum(F.coalesce(F.col("total"), F.lit(0.0))).alias("total_spent"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.avg((F.col("status") != "Completed").cast("double")).alias("cancel_share"),
        F.count_if(age_us < 30 * day).cast("double").alias("orders_last_30"),
        F.count_if(age_us < 90 * day).cast("double").alias("orders_last_90"),
    )
    cust = customers.select("customer_id", "segment", "has_dashpass").distinct()
    j = stats.join(cust, "customer_id", "left")
    return j.withColumns(
        {
            "recency_days": floor_days_between(F.col("last_order"), cut).cast("double"),
            "tenure_days": floor_days_between(F.col("first_order"), cut).cast("double"),
            "avg_order_value": F.col("total_spent") / F.col("order_count"),
            "member_n": F.coalesce(F.col("has_dashpass").cast("double"), F.lit(0.0)),
            "segment_s": F.coalesce(F.col("segment"), F.lit("missing")),
        }
    )


def churn_labels(orders: DataFrame, as_of: dt.datetime, horizon_days: int = CHURN_HORIZON_DAYS) -> DataFrame:
    """customer_id and churned (1.0 when no order in the horizon)."""
    start = ts_literal(as_of)
    end = F.timestamp_add("DAY", F.lit(horizon_days), start)
    active = (
        orders.where((F.col("order_date") >= start) & (F.col("order_date") < end) & F.col("customer_id").isNotNull())
        .select("customer_id")
        .distinct()
        .withColumn("active", F.lit(1.0))
    )
    return active


def churn_pipeline() -> Pipeline:
    idx = StringIndexer(inputCol="segment_s", outputCol="segment_i", handleInvalid="keep")
    enc = OneHotEncoder(inputCols=["segment_i"], outputCols=["segment_v"], handleInvalid="keep")
    asm = VectorAssembler(inputCols=["segment_v", *CHURN_NUMBERS], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01, standardization=True)
    return Pipeline(stages=[idx, enc, asm, lr])


def fit_churn_model(
    customers: DataFrame, food_orders: DataFrame, observe_at: dt.datetime, horizon_days: int = CHURN_HORIZON_DAYS
) -> tuple[PipelineModel, DataFrame]:
    """Fit on what the order feed held before ``observe_at``, with labels from
    the following horizon; a hash split of customer ids holds out a fifth of
    them.  Returns the model and the held-out area under the ROC curve."""
    feats = churn_features(customers, orders_known_at(food_orders, observe_at), observe_at)
    labels = churn_labels(latest_versions(food_orders), observe_at, horizon_days)
    data = feats.join(labels, "customer_id", "left").withColumn(
        "label", F.when(F.col("active").isNull(), 1.0).otherwise(0.0)
    )
    held = F.pmod(F.xxhash64("customer_id"), F.lit(5)) == 0
    model = churn_pipeline().fit(data.where(~held))
    scored = model.transform(data.where(held))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    metrics = data.sparkSession.createDataFrame([(float(auc),)], "held_out_auc double")
    return model, metrics
