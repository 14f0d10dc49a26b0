"""Reports on places across days: routes, diverging spellings and override coverage."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeflow.operators import orders as ords
from placeflow.operators import trips as trp
from placeflow.plans.common import resolve_range
from placeflow.plans.hot_places import kept_endpoints, valid_orders
from placeflow.plans.trips import read_overrides, read_trip_log
from placeflow.sources.tables import days_between

EARTH_RADIUS_METRES = 6_371_000
# White space that spellings of one place differ in.
SPACES = "\t\n\v\f\r \u00a0\u3000"


def route_counts(spark: SparkSession, root: str, start_date=None, end_date=None) -> DataFrame:
    """How often each city's riders go from one place to another, and the route's share of its origin.

    An order counts if both of its endpoints would count in the hot places.
    """
    valid = valid_orders(spark, root, days_between(*resolve_range(spark, start_date, end_date)))
    lng, lat = ords.endpoint_position(valid, "destination")
    counted = valid.where(
        ords.endpoint_kept(F.col("from_name"), lng, lat)
        & ords.endpoint_kept(F.col("to_name"), F.col("to_lng"), F.col("to_lat"))
    )
    routes = counted.groupBy("area", "from_name", "to_name").agg(F.count("*").alias("order_count"))
    of_origin = F.sum("order_count").over(Window.partitionBy("area", "from_name"))
    return routes.withColumn("origin_share", F.col("order_count") / of_origin)


def place_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Place names of a city that differ only in case or white space, with their use and overrides."""
    names = kept_endpoints(valid_orders(spark, root, None)).groupBy("area", "name").agg(F.count("*").alias("endpoints"))
    folded = F.translate("name", string.ascii_uppercase + SPACES, string.ascii_lowercase)
    alike = F.count("*").over(Window.partitionBy("area", "folded_name"))
    variants = names.withColumn("folded_name", folded).withColumn("alike", alike).where("alike > 1")
    overrides = read_overrides(spark, root).select("area", "name", F.lit(True).alias("found"))
    return variants.join(overrides, ["area", "name"], "left").select(
        "area", "name", "folded_name", "endpoints", F.coalesce("found", F.lit(False)).alias("has_override")
    )


def great_circle_metres(lng: Column, lat: Column, lng2: Column, lat2: Column) -> Column:
    """Distance on a sphere; NULL unless both positions are valid longitudes and latitudes."""
    valid = lng.between(-180, 180) & lng2.between(-180, 180) & lat.between(-90, 90) & lat2.between(-90, 90)
    north, east = F.radians(lat2 - lat), F.radians(lng2 - lng)
    h = F.pow(F.sin(north / 2), 2) + F.cos(F.radians(lat)) * F.cos(F.radians(lat2)) * F.pow(F.sin(east / 2), 2)
    return F.when(valid, 2 * EARTH_RADIUS_METRES * F.asin(F.sqrt(F.least(h, F.lit(1.0)))))


def override_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per day: trips, how many destinations an override corrects, and how far it moves them."""
    trips = read_trip_log(spark, root).withColumns({"own_lng": F.col("to_lng"), "own_lat": F.col("to_lat")})
    fixed = trp.override_destinations(trips, read_overrides(spark, root))
    move = great_circle_metres(*map(F.col, ("own_lng", "own_lat", "to_lng", "to_lat")))
    return (
        fixed.select(F.to_date("trip_time").alias("trip_date"), "overridden", F.when(F.col("overridden"), move).alias("m"))
        .groupBy("trip_date")
        .agg(
            F.count("*").alias("trips"),
            F.count_if("overridden").alias("overridden"),
            F.count("m").alias("measured"),
            F.avg("m").alias("mean_metres"),
            F.max("m").alias("max_metres"),
        )
    )
