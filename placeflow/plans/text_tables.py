"""Text inputs landed as tables, so that every job can start from plain files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.plans.common import fresh_folder
from placeflow.sinks.snapshot import write_table
from placeflow.sources.tables import read_table, table_path
from placeflow.sources.text_files import read_text_files


TEXT_TABLES = ("trip_lines", "override_lines", "catalog_lines")


def land_text_files(spark: SparkSession, folders: dict[str, str], out_root: str | None = None) -> DataFrame:
    """Write a table (line_id, line) for each named folder of text files; return all lines.

    ``folders`` maps table names (``trip_lines``, ``override_lines``,
    ``catalog_lines``) to folders.  The trip, override and store jobs then take
    ``out_root`` as their table folder.  Returns ``source, line_no, line``.
    """
    out_root = out_root or fresh_folder(spark, "text_tables")
    for name, folder in folders.items():
        write_table(read_text_files(spark, folder), table_path(out_root, name))
    landed = [
        read_table(spark, out_root, name).select(F.lit(name).alias("source"), F.col("line_id").alias("line_no"), "line")
        for name in folders
    ]
    return reduce(DataFrame.unionByName, landed)
