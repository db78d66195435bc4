"""Readers for data kept outside the Parquet tables: JDBC dimensions and text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.operators.joins import broadcast_if_small
from clickscope.session import work_root
from clickscope.sources.tables import SCHEMAS


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    schema_name: str | None = None,
) -> DataFrame:
    """Read a whole dimension table (such as ``city_info``) over JDBC.

    With ``schema_name`` naming one of the clickstream tables, the columns
    are cast to that table's declared types, so the result can stand in for
    the Parquet table. Dimensions are small, so a single JDBC partition is
    enough; predicates applied afterwards are pushed into the query.
    """
    df = spark.read.jdbc(url, table, properties=properties or {})
    if schema_name:
        schema = SCHEMAS[schema_name]
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, value) for every line of the text files at ``path``.

    A large file is read in blocks by many tasks. A line's number is its place in
    its block plus the lines of the file's earlier blocks. A carriage return
    before a line end belongs to it, and a final line end does not start an
    extra empty line.
    """
    work_root(spark)
    # Stored once, so that blocks and row ids stay the same for counting and joining.
    lines = (
        spark.read.text(path, lineSep="\n")
        .select(
            F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("file_name"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
            F.regexp_replace("value", r"\r\z", "").alias("value"),
        )
        .checkpoint()
    )
    blocks = lines.groupBy("file", "block").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    starts = broadcast_if_small(blocks.select("file", "block", (before - F.col("first") + 1).alias("shift")), materialize=True)
    return lines.join(starts, ["file", "block"]).select("file_name", (F.col("row") + F.col("shift")).alias("line_no"), "value")
