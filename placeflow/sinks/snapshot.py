"""Dated output folders that a rerun replaces whole.

A day's result goes to its own folder, named after the day, and every write
replaces that folder completely (Spark's overwrite mode with the usual
commit protocol), so a rerun leaves exactly the new result.  Other days'
folders are never touched.  Dynamic partition overwrite is avoided on
purpose: with it, a rerun that produces no rows would leave the old rows in
place.  An empty result still leaves an existing, empty folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_lines(lines: DataFrame, folder: str) -> None:
    """Replace ``folder`` with the single string column of ``lines`` as text lines."""
    (col,) = lines.columns
    lines.select(col).write.mode("overwrite").option("lineSep", "\n").text(folder)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of a text folder, one row per line, in column ``line``."""
    return spark.read.option("lineSep", "\n").text(folder).withColumnRenamed("value", "line")


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match ``pattern`` and whose write finished, in order of their names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().getParent().toString() for f in found or [])


def written(df: DataFrame, folder: str, *by: str) -> DataFrame:
    """``df`` written once, partitioned ``by`` columns, and read back.

    Outputs made from the result read only their own partitions.
    """
    df.write.mode("overwrite").partitionBy(*by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(df.columns)


def write_table(df: DataFrame, folder: str) -> None:
    """Replace ``folder`` with ``df`` as Parquet."""
    df.write.mode("overwrite").parquet(folder)
