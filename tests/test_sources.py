"""Sources: declared schemas and text files read back line by line."""

import os
import tempfile

from pyspark.sql import functions as F

from clickscope.operators import text
from clickscope.sources.external import read_text_lines
from clickscope.sources.tables import SCHEMAS, Tables


def test_tables_read_with_declared_schema(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    for name, schema in SCHEMAS.items():
        assert t.read(name).schema == schema


def test_text_files_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="text-")
    contents = {
        "a.txt": ["the cat", "", "   ", "The  cat sat "],
        "b.txt": ["naïve ｆｕｌｌ", "\tx"],
    }
    for name, lines in contents.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    got = sorted((r.file_name, r.line_no, r.value) for r in read_text_lines(spark, folder).collect())
    expected = sorted(
        (name, i + 1, line) for name, lines in contents.items() for i, line in enumerate(lines)
    )
    assert got == expected
    counts = {r.word: r.num for r in text.word_count(read_text_lines(spark, folder)).collect()}
    assert counts["cat"] == 2 and counts[""] == 2 and counts["The"] == 1


def test_large_text_file_is_read_in_blocks(spark):
    folder = tempfile.mkdtemp(prefix="text-")
    lines = ["x" * (i % 37) + str(i) if i % 5 else "" for i in range(3000)]
    with open(os.path.join(folder, "a.txt"), "w", newline="") as f:
        f.write("\r\n".join(lines) + "\r\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        found = read_text_lines(spark, folder).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len({r.task for r in found}) > 1
    assert sorted((r.line_no, r.value) for r in found) == list(enumerate(lines, 1))
