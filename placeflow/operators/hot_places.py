"""Counting and ranking of order endpoints per city.

Plan shape: endpoints are counted per (direction, area, name) with a partial
aggregation before the shuffle, so a busy city spreads over many tasks and a
hot place is combined map-side.  The top-k cut is a ranking window per
(direction, area); Spark applies it per partition before the shuffle as well
(``WindowGroupLimit``), so no more than k rows per city and map task move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeflow.functions.formatting import fixed6

DEFAULT_TOP_K = 1000

COUNT_COLUMNS = ["direction", "area", "name", "address", "lng", "lat", "order_count"]
RANKED_COLUMNS = ["direction", "area", "rank", "name", "address", "lng", "lat", "order_count"]


def tally_places(endpoints: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Endpoints counted per (``by``..., direction, area, name), with the latest one's details.

    Names compare as exact text and a NULL area forms its own group.
    ``latest`` holds the address and position of the endpoint with the highest
    (order_id, feed), so that fields never mix across rows and tallies of
    several days can be added up.
    """
    latest = F.max(F.struct("order_id", "feed", "address", "lng", "lat"))
    return endpoints.groupBy(*(by or []), "direction", "area", "name").agg(
        F.count(F.lit(1)).alias("order_count"), latest.alias("latest")
    )


def pool_tallies(tallies: DataFrame) -> DataFrame:
    """Tallies of several days added up, as if their endpoints had been counted together."""
    return tallies.groupBy("direction", "area", "name").agg(
        F.sum("order_count").alias("order_count"), F.max("latest").alias("latest")
    )


def with_details(tallies: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Tallies with address and position as columns of their own."""
    details = [F.col(f"latest.{c}").alias(c) for c in ("address", "lng", "lat")]
    return tallies.select(*(by or []), "direction", "area", "name", *details, "order_count")


def count_places(endpoints: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Endpoints counted per (``by``..., direction, area, name), each place with one endpoint's details."""
    return with_details(tally_places(endpoints, by), by)


def top_places(counted: DataFrame, k: int = DEFAULT_TOP_K, by: list[str] | None = None) -> DataFrame:
    """The k most counted places per (``by``..., direction, area), with a hard cut.

    Ties at the cut never extend it; equal counts rank by name.
    """
    group = [*(by or []), "direction", "area"]
    w = Window.partitionBy(*group).orderBy(F.col("order_count").desc(), F.col("name").asc())
    return (
        counted.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(k))
        .select(*(by or []), *RANKED_COLUMNS)
    )


def area_text(area: Column) -> Column:
    """The area in decimal, ``None`` for NULL as the serving files write it."""
    return F.coalesce(area.cast("string"), F.lit("None"))


def place_entry(name: Column, address: Column, lng: Column, lat: Column, count: Column) -> Column:
    """``name|address|lng|lat|count`` with six-decimal coordinates."""
    return F.concat_ws("|", name, address, fixed6(lng), fixed6(lat), count.cast("string"))


def collect_city_lists(ranked: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One row per (direction, area) with its ranked places as an ordered array."""
    group = [*(by or []), "direction", "area"]
    place = F.struct("rank", "name", "address", "lng", "lat", "order_count")
    return (
        ranked.groupBy(*group)
        .agg(F.sort_array(F.collect_list(place)).alias("places"))
        .select(*group, F.size("places").alias("n_places"), "places")
    )


def hot_lines(ranked: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One text line per (direction, area): the area, then a tab before each place entry.

    Entries are built per row before grouping, so the grouping only gathers
    short strings in rank order.
    """
    group = [*(by or []), "direction", "area"]
    entry = place_entry(F.col("name"), F.col("address"), F.col("lng"), F.col("lat"), F.col("order_count"))
    return (
        ranked.select(*group, F.struct(F.col("rank"), entry.alias("entry")).alias("_e"))
        .groupBy(*group)
        .agg(F.sort_array(F.collect_list("_e")).alias("_es"))
        .select(
            *group,
            F.concat(area_text(F.col("area")), F.lit("\t"), F.array_join(F.col("_es.entry"), "\t")).alias("line"),
        )
    )
