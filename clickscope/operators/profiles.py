"""User, traffic and search profiles of the page actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.text import normalized_keyword
from clickscope.functions.times import parse_action_time


def user_activity_profile(actions: DataFrame) -> DataFrame:
    """Per user: sessions, actions by kind, first and last action time."""
    ts = parse_action_time()
    return (
        actions.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count_distinct("session_id").alias("sessions"),
            F.count(F.lit(1)).alias("actions"),
            F.count_if(F.col("search_keyword").isNotNull()).alias("searches"),
            F.count_if(
                F.col("click_category_id").isNotNull() | F.col("click_product_id").isNotNull()
            ).alias("clicks"),
            F.count_if(F.col("order_category_ids").isNotNull()).alias("orders"),
            F.count_if(F.col("pay_category_ids").isNotNull()).alias("payments"),
            F.min(ts).alias("first_time"),
            F.max(ts).alias("last_time"),
        )
    )


def hourly_traffic_profile(actions: DataFrame, user_area: DataFrame) -> DataFrame:
    """Per (area, hour of day): actions, distinct sessions, distinct users.

    Rows are first counted per (user, hour, session), so the join to areas
    sees one row per user session-hour instead of every action.
    """
    per_key = (
        actions.select(
            "user_id", "session_id", F.hour(parse_action_time()).alias("hour_of_day")
        )
        .where(F.col("hour_of_day").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id", "hour_of_day", "session_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_key.join(user_area.select("user_id", "area"), "user_id", "inner")
        .groupBy("area", "hour_of_day")
        .agg(
            F.sum("_n").cast("long").alias("actions"),
            F.count_distinct("session_id").alias("sessions"),
            F.count_distinct("user_id").alias("users"),
        )
        .select("area", F.col("hour_of_day").cast("int").alias("hour_of_day"), "actions", "sessions", "users")
    )


def search_keyword_ranking(actions: DataFrame, n: int = 10) -> DataFrame:
    """The n most searched normalised keywords of each UTC day."""
    counts = (
        actions.select(
            F.to_date(parse_action_time()).alias("day"),
            normalized_keyword("search_keyword").alias("keyword"),
        )
        .where(F.col("day").isNotNull() & F.col("keyword").isNotNull())
        .groupBy("day", "keyword")
        .agg(F.count(F.lit(1)).alias("searches"))
    )
    w = Window.partitionBy("day").orderBy(F.desc("searches"), F.asc("keyword"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(n))
        .select("day", "keyword", "searches", "rank")
    )


def approx_distinct_users_per_page(actions: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct users per (UTC day, page), from mergeable HLL sketches.

    Small groups are counted exactly by the sketch; larger ones have about
    1% relative error.
    """
    return (
        actions.select(
            F.to_date(parse_action_time()).alias("day"), "page_id", "user_id"
        )
        .where(F.col("day").isNotNull() & F.col("page_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("day", "page_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("users"))
    )


def user_retention_by_week(actions: DataFrame) -> DataFrame:
    """Share of each first-week cohort still active k weeks later.

    Weeks start on Monday; a user's cohort is the week of their first action
    with a parseable time. Activity is first reduced to distinct (user, week)
    pairs with map-side combining, so a user with a huge number of actions
    weighs no more than one with a single action per week; each user's first
    week then comes from a window over that user's few weeks.
    Columns: cohort_week, week_offset, cohort_users, active_users, retention.
    """
    weeks = (
        actions.where(F.col("user_id").isNotNull())
        .select("user_id", F.to_date(F.date_trunc("week", parse_action_time())).alias("week"))
        .where(F.col("week").isNotNull())
        .groupBy("user_id", "week")
        .agg(F.lit(1).alias("_active"))
    )
    first = F.min("week").over(Window.partitionBy("user_id"))
    offsets = weeks.select(
        first.alias("cohort_week"),
        (F.datediff("week", first) / F.lit(7)).cast("int").alias("week_offset"),
    )
    active = offsets.groupBy("cohort_week", "week_offset").agg(
        F.count(F.lit(1)).alias("active_users")
    )
    size = F.max(F.when(F.col("week_offset") == 0, F.col("active_users"))).over(
        Window.partitionBy("cohort_week")
    )
    return active.select(
        "cohort_week",
        "week_offset",
        size.alias("cohort_users"),
        "active_users",
        (F.col("active_users") / size).alias("retention"),
    )
