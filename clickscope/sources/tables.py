"""Typed access to the clickstream tables.

Every table is read with a declared schema, so no job depends on schema
inference and Parquet scans prune columns and push filters down. A table
lives at ``<root>/<name>.parquet``: a single file or a folder of files,
possibly partitioned (for example ``user_visit_action`` by ``date``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickscope.session import apply_job_settings

ACTIONS = "user_visit_action"
USERS = "user_info"
PRODUCTS = "product_info"
CITIES = "city_info"
TASKS = "task"
AD_LOG = "ad_click_log"
AD_BLACKLIST = "ad_blacklist"
TEXT_LINES = "text_lines"

ACTION_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("action_time", T.StringType()),
        T.StructField("search_keyword", T.StringType()),
        T.StructField("click_category_id", T.LongType()),
        T.StructField("click_product_id", T.LongType()),
        T.StructField("order_category_ids", T.StringType()),
        T.StructField("order_product_ids", T.StringType()),
        T.StructField("pay_category_ids", T.StringType()),
        T.StructField("pay_product_ids", T.StringType()),
    ]
)

USER_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("professional", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("sex", T.StringType()),
    ]
)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("extend_info", T.StringType()),
    ]
)

CITY_SCHEMA = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("area", T.StringType()),
    ]
)

TASK_SCHEMA = T.StructType(
    [
        T.StructField("task_id", T.LongType()),
        T.StructField("task_name", T.StringType()),
        T.StructField("create_time", T.StringType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("finish_time", T.StringType()),
        T.StructField("task_type", T.StringType()),
        T.StructField("task_status", T.StringType()),
        T.StructField("task_param", T.StringType()),
    ]
)

# The log is a dump of a message topic: partition, offset, append time, text.
AD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("arrival_time", T.TimestampNTZType()),
        T.StructField("value", T.StringType()),
    ]
)

AD_BLACKLIST_SCHEMA = T.StructType([T.StructField("user_id", T.LongType())])

TEXT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    ACTIONS: ACTION_SCHEMA,
    USERS: USER_SCHEMA,
    PRODUCTS: PRODUCT_SCHEMA,
    CITIES: CITY_SCHEMA,
    TASKS: TASK_SCHEMA,
    AD_LOG: AD_LOG_SCHEMA,
    AD_BLACKLIST: AD_BLACKLIST_SCHEMA,
    TEXT_LINES: TEXT_LINE_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """The clickstream tables under one folder, read lazily by name.

    Their times are in UTC, so the session's zone is set to it.
    """

    def __init__(self, spark: SparkSession, root: str):
        apply_job_settings(spark)
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def actions(self) -> DataFrame:
        return self.read(ACTIONS)

    def users(self) -> DataFrame:
        return self.read(USERS)

    def products(self) -> DataFrame:
        return self.read(PRODUCTS)

    def cities(self) -> DataFrame:
        return self.read(CITIES)

    def tasks(self) -> DataFrame:
        return self.read(TASKS)

    def ad_log(self) -> DataFrame:
        return self.read(AD_LOG)

    def ad_blacklist(self) -> DataFrame:
        return self.read(AD_BLACKLIST)

    def text_lines(self) -> DataFrame:
        return self.read(TEXT_LINES)
