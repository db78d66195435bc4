"""Streaming sources of ad-click log messages.

Both give the columns of the stored log: ``log_partition``, ``log_offset``,
``arrival_time`` and ``value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.sources.tables import AD_LOG, AD_LOG_SCHEMA, table_path


def stored_log_path(tables_dir: str) -> str:
    """Glob of the stored log, valid whether it is one file or a folder.

    The file stream source takes a folder or a glob; bracketing the last
    letter turns the table path into a glob matching just that table.
    """
    path = table_path(tables_dir, AD_LOG)
    return f"{path[:-1]}[{path[-1]}]"


def log_file_stream(
    spark: SparkSession,
    folder: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Log messages from Parquet files arriving in ``folder``.

    Files are taken in modification order; ``max_files_per_trigger`` bounds
    how many one micro-batch reads.
    """
    reader = spark.readStream.schema(AD_LOG_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def log_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Log messages from a Kafka topic (needs the Spark Kafka connector).

    A message's partition, offset and append time become the log columns;
    the key is ignored.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
        .select(
            F.col("partition").alias("log_partition"),
            F.col("offset").alias("log_offset"),
            F.col("timestamp").cast("timestamp_ntz").alias("arrival_time"),
            F.col("value").cast("string").alias("value"),
        )
    )
