"""Learned scores: click-fraud risk of ad clickers and purchase propensity of sessions.

Features are built with grouped aggregates; the models are Spark ML
pipelines (assembler, scaler, logistic regression), trained with
distributed tree aggregation, so neither the data nor the model fit passes
through the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.times import parse_action_time
from clickscope.operators.ads import date_key, listed_users
from clickscope.session import work_root

FRAUD_FEATURES = (
    "clicks",
    "active_days",
    "distinct_ads",
    "max_daily_ad_clicks",
    "max_minute_clicks",
    "clicks_per_day",
    "top_ad_share",
    "distinct_cities",
)


def _classifier(
    features: list[str], label: str, weight: str | None = None, reg: float = 0.01
) -> Pipeline:
    lr = LogisticRegression(
        featuresCol="_scaled", labelCol=label, maxIter=100, regParam=reg, standardization=False
    )
    if weight:
        lr = lr.setWeightCol(weight)
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="_features", handleInvalid="keep"),
            StandardScaler(inputCol="_features", outputCol="_scaled", withMean=True, withStd=True),
            lr,
        ]
    )


def _scored(
    data: DataFrame, fitted: DataFrame, features: list[str], label: str, score: str, balanced: bool = False, reg: float = 0.01
) -> DataFrame:
    """``data`` with the probability of ``label`` as ``score``, learned from ``fitted``.

    ``balanced`` weighs both classes the same, so a rare class counts. Where
    ``fitted`` holds one class alone, nothing tells rows apart and each scores
    that class; where it is empty, each scores 0.
    """
    share = fitted.agg(F.avg(label)).first()[0]
    if share is None or share in (0, 1):
        return data.withColumn(score, F.lit(float(share or 0)))
    if balanced:
        weight = F.when(F.col(label) == 1, 0.5 / share).otherwise(0.5 / (1 - share))
        fitted = fitted.withColumn("_weight", weight)
    model = _classifier(features, label, "_weight" if balanced else None, reg).fit(fitted)
    return model.transform(data).withColumn(score, vector_to_array("probability")[1])


def clicker_features(clicks: DataFrame) -> DataFrame:
    """Per clicking user: volume, spread and burstiness of their clicks.

    Per (user, day, ad) and per (user, minute) counts are taken first, so
    every aggregate is map-side combined and a promotional account's burst
    collapses before the shuffle.
    """
    daily = clicks.groupBy("user_id", date_key().alias("day"), "ad_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_user = daily.groupBy("user_id").agg(
        F.sum("n").alias("clicks"),
        F.count_distinct("day").alias("active_days"),
        F.count_distinct("ad_id").alias("distinct_ads"),
        F.max("n").alias("max_daily_ad_clicks"),
    )
    per_ad = daily.groupBy("user_id", "ad_id").agg(F.sum("n").alias("ad_clicks"))
    top_ad = per_ad.groupBy("user_id").agg(F.max("ad_clicks").alias("top_ad_clicks"))
    minute = (
        clicks.groupBy("user_id", F.date_trunc("minute", "ts").alias("m"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("user_id")
        .agg(F.max("n").alias("max_minute_clicks"))
    )
    cities = clicks.groupBy("user_id").agg(F.count_distinct("city").alias("distinct_cities"))
    return (
        per_user.join(top_ad, "user_id")
        .join(minute, "user_id")
        .join(cities, "user_id")
        .select(
            "user_id",
            F.col("clicks").cast("double").alias("clicks"),
            F.col("active_days").cast("double").alias("active_days"),
            F.col("distinct_ads").cast("double").alias("distinct_ads"),
            F.col("max_daily_ad_clicks").cast("double").alias("max_daily_ad_clicks"),
            F.col("max_minute_clicks").cast("double").alias("max_minute_clicks"),
            (F.col("clicks") / F.col("active_days")).alias("clicks_per_day"),
            (F.col("top_ad_clicks") / F.col("clicks")).alias("top_ad_share"),
            F.col("distinct_cities").cast("double").alias("distinct_cities"),
        )
    )


def click_fraud_scores(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Score every clicking user by how much their clicks resemble listed users'.

    Labels come from the stored blacklist; the classes are re-weighted since
    listed users are rare. Counts enter on a log scale. The per-user feature
    table, one row per clicking user, is stored as a checkpoint because the
    optimiser passes over it many times.
    """
    features = clicker_features(clicks)
    logged = features.select(
        "user_id", *[F.log1p(F.col(c)).alias(f"_log_{c}") for c in FRAUD_FEATURES], *FRAUD_FEATURES
    )
    labelled = logged.join(
        listed_users(blacklist).withColumn("_listed", F.lit(1.0)), "user_id", "left"
    ).withColumn("listed", F.coalesce("_listed", F.lit(0.0)))
    work_root(clicks.sparkSession)
    labelled = labelled.checkpoint()
    inputs = [f"_log_{c}" for c in FRAUD_FEATURES]
    # Few users are listed, so the fit is regularised more strongly.
    scored = _scored(labelled, labelled, inputs, "listed", "fraud_score", balanced=True, reg=0.1)
    return scored.select(
        "user_id",
        *[F.col(c) for c in FRAUD_FEATURES],
        (F.col("listed") == 1.0).alias("listed"),
        "fraud_score",
    )


SESSION_FEATURES = (
    "early_actions",
    "early_searches",
    "early_clicks",
    "early_orders",
    "early_pages",
    "early_span_s",
    "start_hour",
    "age",
    "is_female",
    "known_user",
)


def session_outcomes(actions: DataFrame, users: DataFrame, early: int = 3) -> DataFrame:
    """Per session: features of its first ``early`` actions and whether it paid after them.

    Actions are ordered by time, then page. The rank bound is a literal, so
    each task keeps only the first ``early`` rows of a session before the
    shuffle. The label is whether a later action of the session is a payment;
    payments never enter the features. ``started`` is the session's first time.
    """
    rows = actions.select(
        "session_id",
        "user_id",
        "page_id",
        parse_action_time().alias("ts"),
        F.col("search_keyword").isNotNull().cast("int").alias("is_search"),
        (F.col("click_category_id").isNotNull() | F.col("click_product_id").isNotNull())
        .cast("int")
        .alias("is_click"),
        F.col("order_category_ids").isNotNull().cast("int").alias("is_order"),
        (F.col("pay_category_ids").isNotNull() | F.col("pay_product_ids").isNotNull())
        .cast("int")
        .alias("is_pay"),
    ).where(F.col("ts").isNotNull())
    payments = rows.groupBy("session_id").agg(F.sum("is_pay").alias("_payments"))
    w = Window.partitionBy("session_id").orderBy("ts", F.col("page_id").asc_nulls_first())
    first = rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= F.lit(early))
    head = first.groupBy("session_id").agg(
        F.count(F.lit(1)).cast("double").alias("early_actions"),
        F.sum("is_search").cast("double").alias("early_searches"),
        F.sum("is_click").cast("double").alias("early_clicks"),
        F.sum("is_order").cast("double").alias("early_orders"),
        F.count_distinct("page_id").cast("double").alias("early_pages"),
        (F.unix_seconds(F.max("ts")) - F.unix_seconds(F.min("ts"))).cast("double").alias("early_span_s"),
        F.hour(F.min("ts")).cast("double").alias("start_hour"),
        F.min("user_id").alias("user_id"),
        F.min("ts").alias("started"),
        F.sum("is_pay").alias("_early_payments"),
    )
    people = users.select(
        "user_id",
        F.col("age").cast("double").alias("_age"),
        (F.upper(F.col("sex")) == F.lit("F")).cast("double").alias("_female"),
        F.lit(1.0).alias("_known"),
    )
    return head.join(payments, "session_id").join(people, "user_id", "left").select(
        "session_id",
        *[c for c in SESSION_FEATURES[:7]],
        F.coalesce("_age", F.lit(0.0)).alias("age"),
        F.coalesce("_female", F.lit(0.0)).alias("is_female"),
        F.coalesce("_known", F.lit(0.0)).alias("known_user"),
        (F.col("_payments") > F.col("_early_payments")).cast("double").alias("paid"),
        "started",
    )


def session_purchase_propensity(
    actions: DataFrame, users: DataFrame, early: int = 3, fitted: float = 0.8
) -> DataFrame:
    """Probability that a session pays after its first ``early`` actions.

    The model is fit on the earliest sessions, about a share of ``fitted``;
    every session is scored, and the later ones are marked ``held_out``.
    """
    work_root(actions.sparkSession)
    outcomes = session_outcomes(actions, users, early).checkpoint()
    last_fitted = outcomes.agg(F.percentile_approx("started", fitted)).first()[0]
    data = outcomes.withColumn("held_out", F.col("started") > F.lit(last_fitted))
    scored = _scored(data, data.where(~F.col("held_out")), list(SESSION_FEATURES), "paid", "probability")
    return scored.select(
        "session_id",
        *SESSION_FEATURES,
        (F.col("paid") == 1.0).alias("paid"),
        "held_out",
        "probability",
    )


def held_out_auc(scored: DataFrame, label: str, score: str) -> float:
    """Area under the ROC curve of ``score`` for ``label`` on held-out rows."""
    test = scored.where(F.col("held_out")).select(
        F.col(label).cast("double").alias("label"), F.col(score).alias("score")
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label")
    return evaluator.evaluate(test)
