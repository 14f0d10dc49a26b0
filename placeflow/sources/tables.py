"""Daily-partitioned input tables.

Every input table is stored as ``<root>/<name>.parquet``, one file or a folder
with ``year=/month=/day=`` partitions, or is a catalog table: the root
``catalog:<database>`` stands for the tables of that database.  Order feeds and
the suggestion log carry ``year``, ``month`` and ``day`` text columns; a row
belongs to the day those columns name (late rows included), not to its own
timestamp.

Day selection compares ``concat(year, month, day)`` with ``yyyyMMdd`` text.
That expression cannot be pushed to the Parquet reader, so the filter also
states two consequences of it that can: ``year`` is a prefix of the day text
and ``day`` a suffix.  With partitioned storage both become partition
filters; with plain Parquet they prune row groups by their statistics.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from placeflow.functions.reuse import per_context


CATALOG = "catalog:"
PARTITION_COLUMNS = ("year", "month", "day")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def catalog_table(root: str, name: str) -> str | None:
    """The catalog's name for the table when ``root`` stands for a database, else None."""
    return f"{root.removeprefix(CATALOG)}.{name}" if root.startswith(CATALOG) else None


def text_partitions(schema: StructType) -> StructType:
    """The schema with text partition columns, so that month ``03`` is not read as the number 3."""
    return StructType([
        StructField(f.name, StringType()) if f.name in PARTITION_COLUMNS else f for f in schema.fields
    ])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` under ``root``."""
    if table := catalog_table(root, name):
        return spark.table(table)
    found = spark.read.parquet(table_path(root, name))
    schema = text_partitions(found.schema)
    return found if schema == found.schema else spark.read.schema(schema).parquet(table_path(root, name))


def day_text(day: dt.date) -> str:
    return day.strftime("%Y%m%d")


def days_between(start: dt.date, end: dt.date) -> list[dt.date]:
    """Every day from ``start`` to ``end``, both included."""
    n = (end - start).days
    return [start + dt.timedelta(days=i) for i in range(n + 1)]


def partition_day_text() -> Column:
    return F.concat(F.col("year"), F.col("month"), F.col("day"))


@per_context
def partition_date() -> Column:
    """The date the partition columns name; NULL if they do not name one."""
    return F.try_to_date(partition_day_text(), "yyyyMMdd")


def days_condition(days: Iterable[dt.date]) -> Column:
    """Rows filed under any of ``days``, by their partition columns."""
    return _days_condition(tuple(sorted({day_text(d) for d in days})))


@per_context
def _days_condition(texts: tuple[str, ...]) -> Column:
    years = sorted({t[:i] for t in texts for i in range(len(t) + 1)})
    day_parts = sorted({t[i:] for t in texts for i in range(len(t) + 1)})
    return (
        F.col("year").isin(*years)
        & F.col("day").isin(*day_parts)
        & partition_day_text().isin(*texts)
    )


def read_days(
    spark: SparkSession,
    root: str,
    name: str,
    days: Iterable[dt.date] | None = None,
) -> DataFrame:
    """Rows of a daily table with a ``run_date`` column; all days when ``days`` is None."""
    df = read_table(spark, root, name)
    if days is not None:
        df = df.where(days_condition(days))
    return df.withColumn("run_date", partition_date())


def scan_day(spark: SparkSession, root: str, name: str, run_date: dt.date) -> DataFrame:
    """One day's rows of a daily table, every column unchanged."""
    return read_table(spark, root, name).where(days_condition([run_date]))
