"""Typing raw page actions for the partitioned action table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.functions.ids import id_list
from clickscope.functions.times import parse_action_time

LIST_COLUMNS = ("order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids")


def typed_actions(actions: DataFrame, load_day: str | None = None) -> DataFrame:
    """Rows whose time parses, with typed time, UTC day, id arrays and ``late``.

    ``date`` becomes the UTC day of the action; ``late`` tells that the load
    day differed from it. ``load_day`` names a column that keeps the load day.
    """
    ts = parse_action_time()
    return actions.where(ts.isNotNull()).select(
        F.to_date(ts).alias("date"),
        "user_id",
        "session_id",
        "page_id",
        ts.alias("action_time"),
        "search_keyword",
        "click_category_id",
        "click_product_id",
        *[id_list(c, sort=True).alias(c) for c in LIST_COLUMNS],
        (F.col("date") != F.date_format(ts, "yyyy-MM-dd")).alias("late"),
        *([F.col("date").alias(load_day)] if load_day else []),
    )


def rejected_actions(actions: DataFrame) -> DataFrame:
    """Rows that cannot be typed (time null or malformed), unchanged."""
    return actions.where(parse_action_time().isNull())
