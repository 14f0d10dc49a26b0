"""Daily tables as partitioned folders and catalog tables give the same results as single files."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import bag
from pyspark.sql import functions as F

from placeflow.plans import daily_tables, hot_places
from placeflow.sources.tables import read_table, scan_day

DAY = dt.date(2026, 3, 5)
FEEDS = ("taxi_orders", "ride_orders", "pool_orders")


@pytest.fixture(scope="module")
def partitioned(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("partitioned"))
    for name in FEEDS:
        rows = read_table(spark, sf001, name)
        rows.write.partitionBy("year", "month", "day").parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def landed(spark, sf001, tmp_path_factory):
    summary = daily_tables.load_daily_partitions(spark, sf001, "landed", str(tmp_path_factory.mktemp("landed")))
    return summary.collect()


def partition_filters(df) -> str:
    plan = df._jdf.queryExecution().explainString(df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return next(line for line in plan.splitlines() if line.startswith("PartitionFilters"))


def test_partitioned_folders_give_the_same_hot_places(spark, sf001, partitioned):
    day = scan_day(spark, partitioned, "ride_orders", DAY)
    assert "year" in partition_filters(day) and {r.month for r in day.collect()} == {"03"}
    assert bag(hot_places.city_hot_places(spark, partitioned).collect()) == bag(
        hot_places.city_hot_places(spark, sf001).collect()
    )


def test_catalog_tables_hold_every_row(spark, sf001, landed):
    for name, (row_id, time) in daily_tables.DAILY_TABLES.items():
        source = read_table(spark, sf001, name)
        assert sum(r.row_count for r in landed if r.table_name == name) == source.count()
        day = source.where("year = '2026' and month = '03' and day = '05'")
        got = next(r for r in landed if r.table_name == name and r.partition_day == "20260305")
        assert got.distinct_ids == day.select(row_id).distinct().count()
        assert got.late_rows == day.where(F.col(time) < F.lit(dt.datetime(2026, 3, 5))).count()


def test_daily_job_reads_catalog_tables(spark, sf001, landed):
    assert "year" in partition_filters(scan_day(spark, "catalog:landed", "ride_orders", DAY))
    assert bag(hot_places.city_hot_places(spark, "catalog:landed").collect()) == bag(
        hot_places.city_hot_places(spark, sf001).collect()
    )


def test_landing_a_day_again_changes_nothing(spark, sf001, landed):
    daily_tables.land_day(spark, sf001, "landed", DAY)
    assert bag(daily_tables.partition_summary(spark, "landed").collect()) == bag(landed)
