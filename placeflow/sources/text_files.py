"""Plain text files as tables that keep the order of their lines.

Spark reads a large file in blocks, on many machines and in no order.  Every
line keeps its place anyway: a task reads whole blocks one after another, so a
line's row number in the task gives its place in the block, and the blocks' line
counts, added up in file order, give the number of each block's first line.  No
step sorts or gathers the lines themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeflow.plans.common import fresh_folder

BYTE_ORDER_MARK = "﻿"
BLOCK = ["file", "path", "start"]
BROADCAST_BLOCKS = 1_000_000


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id`` (1, 2, ... through all files in the order of their names) and ``line``.

    A line ends at LF and nowhere else; everything else in it stays, and so do
    empty lines.  The lines are staged once under the shared folder, since the
    way files are cut into blocks may differ from one read to the next.
    """
    staged = fresh_folder(spark, "text_lines")
    meta = F.col("_metadata")
    (
        spark.read.option("lineSep", "\n")
        .text(folder)
        .select(
            meta["file_name"].alias("file"),
            meta["file_path"].alias("path"),
            meta["file_block_start"].alias("start"),
            meta["file_size"].alias("file_size"),
            F.monotonically_increasing_id().alias("row"),
            F.col("value").alias("line"),
        )
        .write.parquet(staged)
    )
    lines = spark.read.parquet(staged)
    blocks = lines.groupBy(*BLOCK).agg(
        F.min("row").alias("first_row"),
        F.count("*").alias("lines"),
        F.sum(F.octet_length("line") + 1).alias("bytes"),
        F.max("file_size").alias("file_size"),
    )
    # One row per block of about 128 MB, so that this window has few rows even for very large folders.
    before = Window.orderBy(*BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    of_file = Window.partitionBy("file", "path")
    # The reader drops a byte order mark at the start of a file; its three bytes are then missing from the lines.
    missing = F.col("file_size") - F.sum("bytes").over(of_file)
    blocks = blocks.select(
        *BLOCK,
        (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first_row") + 1).alias("offset"),
        F.when((F.col("start") == 0) & missing.isin(2, 3), F.col("first_row")).alias("marked_row"),
    )
    if blocks.count() <= BROADCAST_BLOCKS:
        blocks = F.broadcast(blocks)
    line = F.when(F.col("row") == F.col("marked_row"), F.concat(F.lit(BYTE_ORDER_MARK), "line")).otherwise(F.col("line"))
    return lines.join(blocks, BLOCK).select((F.col("row") + F.col("offset")).alias("line_id"), line.alias("line"))
