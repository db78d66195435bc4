"""Learned scores over clicks and sessions, and product recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.operators import models, recommendations
from clickscope.operators.ads import parse_ad_clicks
from clickscope.sources.tables import Tables


def click_fraud_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-fraud risk of every ad-clicking user, learned from the stored blacklist."""
    t = Tables(spark, tables_dir)
    return models.click_fraud_scores(parse_ad_clicks(t.ad_log()), t.ad_blacklist())


def session_purchase_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each session pays, from its first three actions."""
    t = Tables(spark, tables_dir)
    return models.session_purchase_propensity(t.actions(), t.users())


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products each user is most likely to click next, among those new to them."""
    t = Tables(spark, tables_dir)
    return recommendations.product_recommendations(t.actions(), t.products())
