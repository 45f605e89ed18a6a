"""Purchase propensity: how likely a session is to end in a payment, learned from past sessions.

Features are per-session counts over the rows that are not payments (steps, seconds,
searches, clicks, orders, distinct clicked categories, start hour, whether the
user is registered). A logistic regression is trained with Spark MLlib on a
seeded, layout-independent hash split of the sessions and scores every
session; the held-out part measures how well it ranks.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.times import seconds_between
from clicklens.functions.hashing import hash_fraction
from clicklens.session import stored

FEATURE_COLUMNS = [
    "steps",
    "seconds",
    "searches",
    "clicks",
    "orders",
    "click_categories",
    "start_hour",
    "registered",
]


def session_features(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Per session: the payment-free features and the label (1 when any row is a payment)."""
    free_time = F.when(F.col("pay_category_ids").isNull(), F.col("action_time"))
    per_session = (
        actions.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.max("user_id").alias("user_id"),
            # Payment rows are left out of every feature: counting them would give the label away.
            F.count_if(F.col("pay_category_ids").isNull()).alias("steps"),
            F.coalesce(seconds_between(F.min(free_time), F.max(free_time)), F.lit(0)).alias("seconds"),
            F.count_if(F.col("search_keyword").isNotNull()).alias("searches"),
            F.count_if(F.col("click_category_id").isNotNull()).alias("clicks"),
            F.count_if(F.col("order_category_ids").isNotNull()).alias("orders"),
            F.count_distinct("click_category_id").alias("click_categories"),
            F.coalesce(F.hour(F.min(free_time)), F.lit(-1)).alias("start_hour"),
            F.max(F.col("pay_category_ids").isNotNull().cast("int")).alias("label"),
        )
    )
    registered = users.select("user_id").where(F.col("user_id").isNotNull()).distinct().withColumn("known", F.lit(1))
    return per_session.join(registered, "user_id", "left").select(
        "session_id",
        "user_id",
        *[F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS if c != "registered"],
        F.coalesce(F.col("known"), F.lit(0)).cast("double").alias("registered"),
        F.col("label").cast("double").alias("label"),
    )


def session_purchase_propensity(
    actions: DataFrame, users: DataFrame, seed: str = "42", train_fraction: float = 0.8
) -> DataFrame:
    """Every session with its split (train or test), label and predicted payment probability.

    The model's coefficients score the sessions as a plain expression, so scoring
    stays in generated code and ships no model object to the executors.
    """
    # Training goes over the sessions several times, and scoring once more.
    features = stored(session_features(actions, users), "session_features").withColumn(
        "split", F.when(hash_fraction(seed, F.col("session_id")) < F.lit(train_fraction), "train").otherwise("test")
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features"),
            LogisticRegression(maxIter=100, regParam=0.001, featuresCol="features", labelCol="label"),
        ]
    )
    model = pipeline.fit(features.where(F.col("split") == "train"))
    regression = model.stages[-1]
    margin = F.lit(float(regression.intercept))
    for column, weight in zip(FEATURE_COLUMNS, regression.coefficients.toArray().tolist(), strict=True):
        margin += F.col(column) * weight
    return features.select(
        "session_id",
        "user_id",
        "split",
        F.col("label").cast("int").alias("label"),
        (1 / (1 + F.exp(-margin))).alias("probability"),
    )
