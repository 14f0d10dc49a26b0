"""Land the daily inputs as catalog tables partitioned by day.

The daily jobs read these tables through the root ``catalog:<database>`` and
then touch only the partitions of their run date.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.plans.common import default_output_root
from placeflow.sources.tables import CATALOG, PARTITION_COLUMNS, partition_day_text, read_table, scan_day

# Each daily table with its id and time columns.
DAILY_TABLES = {
    "taxi_orders": ("order_id", "create_time"),
    "ride_orders": ("order_id", "create_time"),
    "pool_orders": ("order_id", "create_time"),
    "suggest_log": ("log_id", "log_time"),
}
DEFAULT_DATABASE = "placeflow_daily"


def _spread(rows: DataFrame) -> DataFrame:
    """Rows gathered by day, so that a day gets few files; a very large day is split over several tasks."""
    return rows.hint("rebalance", *PARTITION_COLUMNS)


def land_tables(spark: SparkSession, root: str, database: str, out_root: str) -> None:
    """Write every daily table whole, as ``<database>.<table>`` with its files under ``out_root``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in DAILY_TABLES:
        (
            _spread(read_table(spark, root, name))
            .write.mode("overwrite").format("parquet").partitionBy(*PARTITION_COLUMNS)
            .option("path", f"{out_root.rstrip('/')}/{name}")
            .saveAsTable(f"{database}.{name}")
        )


def land_day(spark: SparkSession, root: str, database: str, day: dt.date) -> None:
    """Replace one day's partition in every daily table; other days stay as they are."""
    partition = f"year='{day:%Y}', month='{day:%m}', day='{day:%d}'"
    for name in DAILY_TABLES:
        table = f"{database}.{name}"
        columns = [c for c in spark.table(table).columns if c not in PARTITION_COLUMNS]
        rows = _spread(scan_day(spark, root, name, day)).select(*columns)
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({partition}) SELECT * FROM {{rows}}", rows=rows)


def partition_summary(spark: SparkSession, database: str) -> DataFrame:
    """Rows, distinct ids and late rows of every partition of the landed tables.

    A row is late if its own time lies on a day before the one it is filed under.
    """
    def one(name: str, row_id: str, time: str) -> DataFrame:
        rows = read_table(spark, CATALOG + database, name).select(
            partition_day_text().alias("partition_day"), F.col(row_id).alias("_id"), F.col(time).alias("_time")
        )
        late = F.date_format("_time", "yyyyMMdd") < F.col("partition_day")
        # Two steps: a day's ids are counted by all tasks, not by one.
        per_id = rows.groupBy("partition_day", "_id").agg(F.count("*").alias("_n"), F.count_if(late).alias("_late"))
        return per_id.groupBy("partition_day").agg(
            F.sum("_n").alias("row_count"), F.count("_id").alias("distinct_ids"), F.sum("_late").alias("late_rows")
        ).select(F.lit(name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, (one(name, *columns) for name, columns in DAILY_TABLES.items()))


def load_daily_partitions(
    spark: SparkSession, root: str, database: str = DEFAULT_DATABASE, out_root: str | None = None
) -> DataFrame:
    """Land all daily tables and describe what was written, one row per table and day."""
    land_tables(spark, root, database, out_root or default_output_root(spark, "daily_tables"))
    return partition_summary(spark, database)
