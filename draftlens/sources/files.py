"""Yearly draft-board CSV files as lines.

Yearly deliveries carry their year only in the file name, never in the
folders above it.  Board files go through the board-line parser, which knows
both header layouts, pads short lines and sets over-long ones aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Text files as (file_name, file_path, line_no, line, encoding), the input of ``parse_board_lines``.

    Lines count from 1 in each file.  A first pass finds the files whose bytes
    are all valid UTF-8; every other file is read as Latin-1 as a whole, so a
    line that happens to be valid UTF-8 is read like its neighbours.
    """
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_id"), "value")
    files = raw.groupBy("file_path").agg(F.when(F.bool_and(F.is_valid_utf8("value")), "utf-8").otherwise("latin-1").alias("encoding"))
    line = F.when(F.col("encoding") == "utf-8", F.col("value")).otherwise(F.decode(F.col("value").cast("binary"), "ISO-8859-1"))
    # A running count: where only first lines are needed, Spark turns row_number() into a limit below the shuffle,
    # and the shuffled lines could then not be shared with a plan that needs them all.
    before = Window.partitionBy("file_path").orderBy("_block", "_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    place = F.count("*").over(before).cast("int")
    return raw.withColumn("line_no", place).join(files, "file_path").select("file_name", "file_path", "line_no", line.alias("line"), "encoding")
