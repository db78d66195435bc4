"""Small hand-built tables for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.sources.tables import (
    ACTION_SCHEMA,
    AD_LOG_SCHEMA,
    CITY_SCHEMA,
    PRODUCT_SCHEMA,
    TASK_SCHEMA,
    USER_SCHEMA,
)


def actions(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Action rows from dicts; ``date`` defaults to the day of ``action_time``."""
    names = [f.name for f in ACTION_SCHEMA.fields]
    filled = []
    for r in rows:
        r = dict(r)
        if "date" not in r:
            r["date"] = (r.get("action_time") or "2024-01-01")[:10]
        filled.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(filled, ACTION_SCHEMA)


def users(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = [f.name for f in USER_SCHEMA.fields]
    filled = [tuple(r.get(n, f"user{r['user_id']}" if n == "username" else None) for n in names) for r in rows]
    return spark.createDataFrame(filled, USER_SCHEMA)


def cities(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, CITY_SCHEMA)


def products(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, PRODUCT_SCHEMA)


def tasks(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """(task_id, task_type, task_param) rows."""
    full = [(i, None, None, None, None, t, None, p) for i, t, p in rows]
    return spark.createDataFrame(full, TASK_SCHEMA)


def ad_log(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """(log_partition, log_offset, arrival_time, value) rows."""
    return spark.createDataFrame(rows, AD_LOG_SCHEMA)
