"""Product-category rankings by clicks, orders and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.ids import id_list
from clickscope.operators.joins import broadcast_if_small

CLICK, ORDER, PAY = "click", "order", "pay"


def category_events(actions: DataFrame, *keep: str) -> DataFrame:
    """(category_id, kind, *keep): one row per category an action names.

    Clicks name ``click_category_id``; orders and payments name each id of
    their comma-separated lists once. The three projections of one scan each
    read a single id column.
    """
    cols = list(keep)
    clicks = actions.where(F.col("click_category_id").isNotNull()).select(
        F.col("click_category_id").alias("category_id"), F.lit(CLICK).alias("kind"), *cols
    )

    def listed(column: str, kind: str) -> DataFrame:
        return actions.where(F.col(column).isNotNull()).select(
            F.explode(id_list(column)).alias("category_id"), F.lit(kind).alias("kind"), *cols
        )

    return clicks.unionByName(listed("order_category_ids", ORDER)).unionByName(
        listed("pay_category_ids", PAY)
    )


def _kind_counts(events: DataFrame, *keys: str, weight: str | None = None):
    def total(kind: str):
        w = F.col(weight) if weight else F.lit(1)
        return F.sum(F.when(F.col("kind") == F.lit(kind), w).otherwise(F.lit(0))).cast("long")

    return events.groupBy(*keys).agg(
        total(CLICK).alias("click_count"),
        total(ORDER).alias("order_count"),
        total(PAY).alias("pay_count"),
    )


def category_action_counts(actions: DataFrame) -> DataFrame:
    """Clicks, orders and payments per category clicked at least once."""
    return _kind_counts(category_events(actions), "category_id").where(
        F.col("click_count") > 0
    )


def rank_order() -> list:
    """Clicks, orders, payments descending, then category id ascending."""
    return [F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"), F.asc("category_id")]


def top_categories(counts: DataFrame, n: int = 10) -> DataFrame:
    """The n categories highest by clicks, then orders, then payments.

    ``orderBy().limit()`` plans a distributed top-k: each partition keeps n
    rows, so the final ranking sees at most n rows per partition.
    """
    top = counts.orderBy(*rank_order()).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*rank_order())).alias("rank"),
        "category_id",
        "click_count",
        "order_count",
        "pay_count",
    )


def category_session_clicks(actions: DataFrame, top: DataFrame) -> DataFrame:
    """Click rows per (category, session) for the given top categories.

    ``top`` holds at most n rows (n is the ranking size); its size is checked
    before it is broadcast.
    """
    ids = broadcast_if_small(top.select("category_id"), materialize=True)
    clicks = actions.where(F.col("click_category_id").isNotNull()).select(
        F.col("click_category_id").alias("category_id"), "session_id"
    )
    return (
        clicks.join(ids, "category_id", "left_semi")
        .groupBy("category_id", "session_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def top_category_sessions(session_clicks: DataFrame, n: int = 10) -> DataFrame:
    """Per category, the n sessions with most clicks on it (ties by id).

    The literal rank limit lets Spark keep only n rows per category in each
    task before the shuffle.
    """
    w = Window.partitionBy("category_id").orderBy(F.desc("click_count"), F.asc("session_id"))
    return (
        session_clicks.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(n))
        .select("category_id", "session_id", "click_count", "rank")
    )


def area_top_categories(
    actions: DataFrame, user_area: DataFrame, n: int = 10
) -> DataFrame:
    """Per sales area, the n categories ranked by clicks, orders, payments.

    Events are first counted per (user, category, kind), which collapses a
    busy user before the join to the user's area.
    """
    per_user = (
        category_events(actions.where(F.col("user_id").isNotNull()), "user_id")
        .groupBy("user_id", "category_id", "kind")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = per_user.join(user_area.select("user_id", "area"), "user_id", "inner")
    counts = _kind_counts(joined, "area", "category_id", weight="n").where(
        F.col("click_count") > 0
    )
    w = Window.partitionBy("area").orderBy(*rank_order())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(n))
        .select("area", "category_id", "click_count", "order_count", "pay_count", "rank")
    )


def category_conversion_rates(counts: DataFrame) -> DataFrame:
    """Orders and payments per click for every clicked category."""
    return counts.select(
        "category_id",
        "click_count",
        "order_count",
        "pay_count",
        (F.col("order_count") / F.col("click_count")).alias("order_rate"),
        (F.col("pay_count") / F.col("click_count")).alias("pay_rate"),
    )
