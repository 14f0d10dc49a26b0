"""Order feeds: conform, stack, validate and split into endpoints.

Three feeds describe the same kind of order with different columns:

* A, the taxi feed: text area, labels, BD-09 coordinates as text;
* B: integer area, labels, GCJ-02 coordinates as text;
* C: integer area of the origin, separate address and name columns.

Each is renamed to one common shape, stacked, and validated into typed
origin-destination pairs.  An order with any bad field is dropped whole;
the dropped orders are available with their first failing test.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeflow.functions.geo import bd09_conversion_fails, bd09_to_gcj02
from placeflow.functions.labels import compose_label, is_placeholder_name, split_label
from placeflow.functions.reuse import per_context
from placeflow.functions.text import to_double, to_long
from placeflow.operators.rows import rows_where

CONFORMED_COLUMNS = [
    "feed",
    "order_id",
    "area",
    "start_name",
    "start_lng",
    "start_lat",
    "dest_name",
    "dest_lng",
    "dest_lat",
]

VALID_COLUMNS = [
    "feed",
    "order_id",
    "area",
    "from_name",
    "from_address",
    "from_lng",
    "from_lat",
    "to_name",
    "to_address",
    "to_lng",
    "to_lat",
]

ENDPOINT_COLUMNS = ["feed", "order_id", "direction", "area", "name", "address", "lng", "lat"]

# Reject reasons, in the order the tests are applied.
REJECT_REASONS = (
    "bad_area",
    "bad_origin_coords",
    "bad_dest_coords",
    "bad_origin_label",
    "bad_dest_label",
)


@dataclass(frozen=True)
class FeedSpec:
    """How one feed's columns map to the common order shape.

    ``start_label``/``dest_label`` name a label column, or an
    (address, name) pair from which the label is composed.
    """

    feed: str
    table: str
    area: str
    start_label: str | tuple[str, str]
    start_lng: str
    start_lat: str
    dest_label: str | tuple[str, str]
    dest_lng: str
    dest_lat: str
    bd09: bool = False


FEEDS = {
    "A": FeedSpec(
        "A", "taxi_orders", "area", "address", "srclng", "srclat",
        "destination", "destlng", "destlat", bd09=True,
    ),
    "B": FeedSpec(
        "B", "ride_orders", "area", "starting_name", "starting_lng", "starting_lat",
        "dest_name", "dest_lng", "dest_lat",
    ),
    "C": FeedSpec(
        "C", "pool_orders", "from_area_id", ("from_address", "from_name"), "from_lng", "from_lat",
        ("to_address", "to_name"), "to_lng", "to_lat",
    ),
}


def _label(spec: str | tuple[str, str]) -> Column:
    if isinstance(spec, tuple):
        return compose_label(F.col(spec[0]), F.col(spec[1]))
    return F.col(spec)


@per_context
def _conform_columns(spec: FeedSpec) -> tuple:
    return (
        F.lit(spec.feed).alias("feed"),
        F.col("order_id"),
        F.col(spec.area).alias("area"),
        _label(spec.start_label).alias("start_name"),
        F.col(spec.start_lng).alias("start_lng"),
        F.col(spec.start_lat).alias("start_lat"),
        _label(spec.dest_label).alias("dest_name"),
        F.col(spec.dest_lng).alias("dest_lng"),
        F.col(spec.dest_lat).alias("dest_lat"),
    )


def conform_feed(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rename one feed to the common order columns; values are untouched.

    A ``run_date`` column, when present, is carried along.
    """
    extra = ["run_date"] if "run_date" in df.columns else []
    return df.select(*_conform_columns(spec), *extra)


def union_order_feeds(conformed: list[DataFrame]) -> DataFrame:
    """Bag union of conformed feeds; the area becomes text (NULL stays NULL)."""
    out = None
    for df in conformed:
        df = df.withColumn("area", F.col("area").cast("string"))
        out = df if out is None else out.unionByName(df)
    return out


@per_context
def _check_columns() -> tuple[dict, dict]:
    """The two stages of validation columns (built once per Spark context)."""
    is_bd09 = F.col("feed") == F.lit("A")
    area_num = to_long(F.col("area"))
    area_ok = F.when(is_bd09, area_num.isNotNull()).otherwise(
        F.col("area").isNull() | area_num.isNotNull()
    )

    s_lng, s_lat = to_double(F.col("start_lng")), to_double(F.col("start_lat"))
    d_lng, d_lat = to_double(F.col("dest_lng")), to_double(F.col("dest_lat"))
    origin_ok = s_lng.isNotNull() & s_lat.isNotNull() & ~(is_bd09 & bd09_conversion_fails(s_lng, s_lat))
    dest_ok = d_lng.isNotNull() & d_lat.isNotNull() & ~(is_bd09 & bd09_conversion_fails(d_lng, d_lat))

    from_name, from_address, from_ok = split_label(F.col("start_name"))
    to_name, to_address, to_ok = split_label(F.col("dest_name"))

    reason = (
        F.when(~area_ok, F.lit("bad_area"))
        .when(~origin_ok, F.lit("bad_origin_coords"))
        .when(~dest_ok, F.lit("bad_dest_coords"))
        .when(~from_ok, F.lit("bad_origin_label"))
        .when(~to_ok, F.lit("bad_dest_label"))
    )
    first = {
        "_area": area_num,
        "_s_lng": s_lng,
        "_s_lat": s_lat,
        "_d_lng": d_lng,
        "_d_lat": d_lat,
        "from_name": from_name,
        "from_address": from_address,
        "to_name": to_name,
        "to_address": to_address,
        "reason": reason,
    }
    gs_lng, gs_lat = bd09_to_gcj02(F.col("_s_lng"), F.col("_s_lat"))
    gd_lng, gd_lat = bd09_to_gcj02(F.col("_d_lng"), F.col("_d_lat"))
    second = {
        "from_lng": F.when(is_bd09, gs_lng).otherwise(F.col("_s_lng")),
        "from_lat": F.when(is_bd09, gs_lat).otherwise(F.col("_s_lat")),
        "to_lng": F.when(is_bd09, gd_lng).otherwise(F.col("_d_lng")),
        "to_lat": F.when(is_bd09, gd_lat).otherwise(F.col("_d_lat")),
    }
    return first, second


def _checked(orders: DataFrame) -> DataFrame:
    """Add typed fields and the first failing test (``reason``, NULL when valid)."""
    first, second = _check_columns()
    return orders.withColumns(first).withColumns(second).withColumn("area", F.col("_area"))


def _extra(df: DataFrame) -> list[str]:
    return ["run_date"] if "run_date" in df.columns else []


def check_orders(orders: DataFrame) -> DataFrame:
    """Every conformed order with its typed fields and ``outcome`` ('valid' or a reason)."""
    checked = _checked(orders)
    return checked.select(
        *VALID_COLUMNS,
        F.coalesce(F.col("reason"), F.lit("valid")).alias("outcome"),
        *_extra(orders),
    )


def validate_orders(orders: DataFrame) -> DataFrame:
    """Typed origin-destination pairs of the valid orders, each end with its own position.

    Feed A's points are converted from BD-09.  An order is dropped whole when
    its area (feed A) is not integer text, a coordinate is not a number or
    cannot be converted, or a label is NULL or holds two or more ``|``.
    """
    checked = _checked(orders)
    return rows_where(checked, F.col("reason").isNull(), [*VALID_COLUMNS, *_extra(orders)])


def order_rejects(orders: DataFrame) -> DataFrame:
    """The orders :func:`validate_orders` drops, with the first failing test."""
    checked = _checked(orders)
    return rows_where(checked, F.col("reason").isNotNull(), ["feed", "order_id", "reason", *_extra(orders)])


def endpoint_position(valid: DataFrame, origin_position: str) -> tuple[Column, Column]:
    """The origin's (lng, lat): its own, or the destination's as the original job did."""
    if origin_position == "own":
        return F.col("from_lng"), F.col("from_lat")
    if origin_position == "destination":
        return F.col("to_lng"), F.col("to_lat")
    raise ValueError(f"origin_position must be 'own' or 'destination', not {origin_position!r}")


def order_endpoints(valid: DataFrame, origin_position: str = "destination") -> DataFrame:
    """Two rows per valid order: direction 'from' (origin) and 'to' (destination).

    ``origin_position='destination'`` gives the origin row the destination's
    coordinates, as the original hot-places job did; ``'own'`` keeps its own.
    """
    o_lng, o_lat = endpoint_position(valid, origin_position)
    ends = F.array(
        F.struct(
            F.lit("from").alias("direction"),
            F.col("from_name").alias("name"),
            F.col("from_address").alias("address"),
            o_lng.alias("lng"),
            o_lat.alias("lat"),
        ),
        F.struct(
            F.lit("to").alias("direction"),
            F.col("to_name").alias("name"),
            F.col("to_address").alias("address"),
            F.col("to_lng").alias("lng"),
            F.col("to_lat").alias("lat"),
        ),
    )
    return valid.select("feed", "order_id", "area", *_extra(valid), F.inline(ends)).select(
        *ENDPOINT_COLUMNS, *_extra(valid)
    )


def position_ok(lng: Column, lat: Column) -> Column:
    """Both coordinates strictly above 10 degrees; NaN fails."""
    return (
        (lng > F.lit(10.0)) & (lat > F.lit(10.0)) & ~F.isnan(lng) & ~F.isnan(lat)
    )


def filter_coordinates(endpoints: DataFrame) -> DataFrame:
    """Endpoints whose lng and lat both exceed 10 (strict, no upper bound, NaN fails)."""
    return endpoints.where(position_ok(F.col("lng"), F.col("lat")))


def filter_placeholder_names(endpoints: DataFrame) -> DataFrame:
    """Endpoints whose name is not exactly a client placeholder."""
    return endpoints.where(~is_placeholder_name(F.col("name")))


def endpoint_kept(name: Column, lng: Column, lat: Column) -> Column:
    """The two per-endpoint filters together."""
    return position_ok(lng, lat) & ~is_placeholder_name(name)
