"""All serving data of a day in one launch, and how its parts fit together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.operators.hot_places import area_text
from placeflow.plans import catalog, hot_places
from placeflow.plans.common import default_output_root, resolve_run_date
from placeflow.sinks.snapshot import read_lines

KEPT_DAYS = 90  # the store keeps a record this long


def daily_serving_refresh(
    spark: SparkSession, root: str, run_date=None, out_root: str | None = None, client_factory=None
) -> DataFrame:
    """Write the day's hot place files and catalog file and load the catalog file into the store.

    Returns the number of lines of each file and of keys in the store's load.
    The stages run one after another; an error in one stops the launch.
    """
    day = resolve_run_date(spark, run_date)
    out_root = out_root or default_output_root(spark, "serving")
    folders = hot_places.run_city_hot_places(spark, root, out_root, [day]).folders
    loaded = catalog.daily_catalog_to_store(spark, root, day, out_root, client_factory)
    counts = [(f.rpartition("/")[2], read_lines(spark, f).count()) for f in [*folders, catalog.catalog_folder(out_root, day)]]
    return spark.createDataFrame([*counts, ("store", loaded.count())], "output string, entries bigint")


def hot_places_with_records(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """The day's hot places with the catalog record that serving finds for them.

    The record is that of the latest catalog which holds the place's key,
    among those the store still keeps; places without one have NULLs.
    """
    day = resolve_run_date(spark, run_date)
    days = [day - dt.timedelta(days=i) for i in range(KEPT_DAYS)]
    records = catalog.latest_loads(spark, root, days).select(
        F.col("key").alias("catalog_key"), F.col("last_load_date").alias("catalog_date"), "value"
    )
    places = hot_places.city_hot_places(spark, root, day).select(
        "direction", "area", "name", "order_count",
        F.concat(F.lit("POI_"), area_text(F.col("area")), F.lit("_"), F.col("name")).alias("catalog_key"),
    )
    return places.join(records, "catalog_key", "left").select(
        "direction", "area", "name", "order_count", "catalog_key", "catalog_date", "value"
    )
