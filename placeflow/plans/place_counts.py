"""A table of daily place counts, and the reports over several days that read it.

Counting a day's places means parsing and checking every order of that day.
The table keeps the result, one row per day, direction, city and place, so that
a report over many days adds up small daily rows instead of reading their
orders again.

Each load adds a folder ``load=<number>_<first day>_<last day>``.  Of the loads
that hold a day the newest finished one counts, so counting a day again replaces
it as a whole, and a load that failed leaves the table as it was.  One load runs
at a time.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeflow.operators import hot_places as hp
from placeflow.plans.common import DEFAULT_START_DATE, START_DATE_KEY, fresh_folder, resolve_range, resolve_run_date
from placeflow.plans.hot_places import kept_endpoints, valid_orders
from placeflow.sinks.snapshot import finished_folders
from placeflow.sources.tables import day_text, days_between

DAY = dt.timedelta(days=1)
SCHEMA = (
    "run_date date, direction string, area bigint, name string, order_count bigint, "
    "latest struct<order_id:bigint,feed:string,address:string,lng:double,lat:double>, load string"
)


def _loads(spark: SparkSession, table: str) -> list[str]:
    return [f.rpartition("/load=")[2] for f in finished_folders(spark, f"{table}/load=*")]


def _newest_loads(spark: SparkSession, table: str, days: list[dt.date]) -> dict[dt.date, str]:
    """The load that counts for each of ``days`` that the table holds."""
    newest = {}
    for load in _loads(spark, table):
        _, first, last = load.split("_")
        newest |= {day: load for day in days if first <= day_text(day) <= last}
    return newest


def store_place_counts(spark: SparkSession, root: str, table: str, start: dt.date, end: dt.date) -> None:
    """Count the places of each day from ``start`` to ``end`` and add them to ``table`` as one load."""
    table = table.rstrip("/")
    number = 1 + max((int(load.split("_")[0]) for load in _loads(spark, table)), default=0)
    ends = kept_endpoints(valid_orders(spark, root, days_between(start, end)))
    # Days lie together within each file, so that reading one of them skips most of a long load.
    counted = hp.tally_places(ends, by=["run_date"]).sortWithinPartitions("run_date")
    counted.write.mode("overwrite").parquet(f"{table}/load={number:08d}_{day_text(start)}_{day_text(end)}")


def place_counts(spark: SparkSession, root: str, days: list[dt.date], table: str | None = None) -> DataFrame:
    """The tallies of ``days`` from ``table``, after adding the days that it lacks.

    Without a table a new one is made.  A day whose orders changed after it was
    counted needs :func:`store_place_counts` again.
    """
    table = (table or fresh_folder(spark, "place_counts")).rstrip("/")
    held = _newest_loads(spark, table, days)
    missing = [day for day in days if day not in held]
    while missing:
        n = next((i for i, day in enumerate(missing) if day != missing[0] + i * DAY), len(missing))
        store_place_counts(spark, root, table, missing[0], missing[n - 1])
        missing = missing[n:]
    by_load: dict[str, list[dt.date]] = {}
    for day, load in _newest_loads(spark, table, days).items():
        by_load.setdefault(load, []).append(day)
    chosen = [(F.col("load") == load) & F.col("run_date").isin(held_days) for load, held_days in by_load.items()]
    tallies = spark.read.schema(SCHEMA).option("basePath", table).parquet(*(f"{table}/load={x}" for x in by_load))
    return tallies.where(reduce(lambda a, b: a | b, chosen)).drop("load")


def hot_places_over_span(
    spark: SparkSession,
    root: str,
    start_date=None,
    end_date=None,
    k: int = hp.DEFAULT_TOP_K,
    table: str | None = None,
) -> DataFrame:
    """Top-k places per city with orders of a whole date range pooled."""
    days = days_between(*resolve_range(spark, start_date, end_date))
    pooled = hp.pool_tallies(place_counts(spark, root, days, table))
    return hp.top_places(hp.with_details(pooled), k).select(*hp.RANKED_COLUMNS)


def place_rank_changes(
    spark: SparkSession, root: str, run_date=None, k: int = hp.DEFAULT_TOP_K, table: str | None = None
) -> DataFrame:
    """How each city's top-k list changed from the previous day.

    One row per (direction, area, name) in the top k of run_date or of the
    day before: ``rank`` and ``previous_rank`` (NULL where absent), ``change``
    ('entered', 'left' or 'stayed') and ``rank_gain`` (previous_rank - rank
    for places that stayed).
    """
    day = resolve_run_date(spark, run_date)
    counted = hp.with_details(place_counts(spark, root, [day - DAY, day], table), by=["run_date"])
    ranked = hp.top_places(counted, k, by=["run_date"])
    today = F.col("run_date") == F.lit(day)
    both = ranked.groupBy("direction", "area", "name").agg(
        F.max(F.when(today, F.col("rank"))).alias("rank"), F.max(F.when(~today, F.col("rank"))).alias("previous_rank")
    )
    change = F.when(F.col("previous_rank").isNull(), "entered").when(F.col("rank").isNull(), "left").otherwise("stayed")
    return both.withColumns({"change": change, "rank_gain": F.col("previous_rank") - F.col("rank")})


def hot_list_hits(
    spark: SparkSession, root: str, start_date=None, end_date=None, table: str | None = None
) -> DataFrame:
    """How many of each day's endpoints lie at a place on the hot lists made from the day before.

    Per day, direction and city: all endpoints, and those at a place among the
    10 and the 1000 most used of the day before.  Equally used places share
    the better position.  Without a start, the range begins on the second day
    of the default range, whose day before has orders.
    """
    start_date = start_date or spark.conf.get(START_DATE_KEY, None) or DEFAULT_START_DATE + DAY
    start, end = resolve_range(spark, start_date, end_date)
    counted = place_counts(spark, root, days_between(start - DAY, end), table).drop("latest")
    position = F.rank().over(Window.partitionBy("run_date", "direction", "area").orderBy(F.desc("order_count")))
    listed = (
        counted.withColumn("position", position)
        .where("position <= 1000")
        .select(F.date_add("run_date", 1).alias("day"), "direction", "area", "name", "position")
    )
    used, lists = counted.where(F.col("run_date") >= F.lit(start)).alias("u"), listed.alias("l")
    same = (F.col("u.run_date") == F.col("l.day")) & F.col("u.area").eqNullSafe(F.col("l.area"))
    for c in ("direction", "name"):
        same &= F.col(f"u.{c}") == F.col(f"l.{c}")

    def within(n: int):
        return F.sum(F.when(F.col("position") <= n, F.col("order_count")).otherwise(0))

    return (
        used.join(lists, same, "left")
        .groupBy("u.run_date", "u.direction", "u.area")
        .agg(F.sum("order_count").alias("endpoints"), within(10).alias("in_top_10"), within(1000).alias("in_top_1000"))
    )
