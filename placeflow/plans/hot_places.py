"""City hot places: each city's most used origins and destinations.

The daily job reads one day of the three order feeds, validates each order,
splits it into an origin and a destination endpoint, drops endpoints outside
the plausible area or with a placeholder name, counts each place, and keeps
the k most used places per city and direction.  It writes a table
``<yyyyMMdd>.places`` and two line files ``<yyyyMMdd>.from`` and
``<yyyyMMdd>.to`` per day, and reports its stage counts.  The report queries below reuse the same steps over one day, a
range of days or every day.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from placeflow.operators import hot_places as hp
from placeflow.operators import orders as ords
from placeflow.plans.common import (
    default_output_root,
    fresh_folder,
    resolve_range,
    resolve_run_date,
)
from placeflow.sinks.snapshot import write_lines, write_table, written
from placeflow.functions.geo import bd09_to_gcj02
from placeflow.functions.labels import compose_label, split_label
from placeflow.functions.text import to_double
from placeflow.sources.tables import day_text, days_between, read_days
from placeflow.sources.tables import scan_day as scan_table_day

log = logging.getLogger(__name__)

FEED_ORDER = ("A", "B", "C")


# ---------------------------------------------------------------- inputs


def conformed_feed(spark: SparkSession, root: str, feed: str, days: list[dt.date] | None) -> DataFrame:
    spec = ords.FEEDS[feed]
    return ords.conform_feed(read_days(spark, root, spec.table, days), spec)


def conformed_orders(
    spark: SparkSession, root: str, days: list[dt.date] | None, feeds: tuple[str, ...] = FEED_ORDER
) -> DataFrame:
    """The chosen days (all when None) of the feeds, conformed and stacked, with ``run_date``."""
    return ords.union_order_feeds([conformed_feed(spark, root, f, days) for f in feeds])


def valid_orders(
    spark: SparkSession, root: str, days: list[dt.date] | None, feeds: tuple[str, ...] = FEED_ORDER
) -> DataFrame:
    return ords.validate_orders(conformed_orders(spark, root, days, feeds))


def kept_endpoints(valid: DataFrame, origin_position: str = "destination") -> DataFrame:
    """Endpoints that pass both filters."""
    ends = ords.order_endpoints(valid, origin_position)
    return ords.filter_placeholder_names(ords.filter_coordinates(ends))


def ranked_places(
    valid: DataFrame,
    k: int = hp.DEFAULT_TOP_K,
    origin_position: str = "destination",
    by: list[str] | None = None,
) -> DataFrame:
    counted = hp.count_places(kept_endpoints(valid, origin_position), by=by)
    return hp.top_places(counted, k, by=by)


# ------------------------------------------------- single-step report queries


def scan_day(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """One day of feed B exactly as stored, chosen by its partition columns."""
    day = resolve_run_date(spark, run_date)
    return scan_table_day(spark, root, ords.FEEDS["B"].table, day)


def convert_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """The taxi feed's points converted from BD-09 to GCJ-02, every day.

    Rows whose four coordinates are all finite numbers or NaN.
    """
    taxi = read_days(spark, root, ords.FEEDS["A"].table, None)
    nums = [to_double(F.col(c)) for c in ("srclng", "srclat", "destlng", "destlat")]
    finite = [n.isNotNull() & ~F.abs(n).eqNullSafe(F.lit(float("inf"))) for n in nums]
    src = bd09_to_gcj02(nums[0], nums[1])
    dst = bd09_to_gcj02(nums[2], nums[3])
    return taxi.where(finite[0] & finite[1] & finite[2] & finite[3]).select(
        "order_id",
        src[0].alias("src_lng"),
        src[1].alias("src_lat"),
        dst[0].alias("dest_lng"),
        dst[1].alias("dest_lat"),
    )


def compose_place_labels(spark: SparkSession, root: str) -> DataFrame:
    """Feed C's origin and destination labels from its address and name columns, every day."""
    pool = read_days(spark, root, ords.FEEDS["C"].table, None)
    return pool.select(
        "order_id",
        compose_label(F.col("from_address"), F.col("from_name")).alias("start_label"),
        compose_label(F.col("to_address"), F.col("to_name")).alias("dest_label"),
    )


def split_place_labels(spark: SparkSession, root: str) -> DataFrame:
    """Feed B's labels split into name and address, two rows per order, every day."""
    ride = read_days(spark, root, ords.FEEDS["B"].table, None)
    labels = ride.select(
        "order_id",
        F.inline(
            F.array(
                F.struct(F.lit("from").alias("direction"), F.col("starting_name").alias("label")),
                F.struct(F.lit("to").alias("direction"), F.col("dest_name").alias("label")),
            )
        ),
    )
    name, address, valid = split_label(F.col("label"))
    return labels.select(
        "order_id", "direction", "label", name.alias("name"), address.alias("address"), valid.alias("valid")
    )


def conform_feed_a(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """One day of the taxi feed renamed to the common order columns."""
    day = resolve_run_date(spark, run_date)
    return conformed_feed(spark, root, "A", [day]).select(*ords.CONFORMED_COLUMNS)


def conform_feed_b(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """One day of feed B renamed to the common order columns."""
    day = resolve_run_date(spark, run_date)
    return conformed_feed(spark, root, "B", [day]).select(*ords.CONFORMED_COLUMNS)


def conform_feed_c(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """One day of feed C with composed place labels."""
    day = resolve_run_date(spark, run_date)
    return conformed_feed(spark, root, "C", [day]).select(*ords.CONFORMED_COLUMNS)


def union_order_feeds(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """One day of the three feeds stacked; area as text."""
    day = resolve_run_date(spark, run_date)
    return conformed_orders(spark, root, [day]).select(*ords.CONFORMED_COLUMNS)


def validate_orders(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """One day's valid orders as typed origin-destination pairs."""
    day = resolve_run_date(spark, run_date)
    return valid_orders(spark, root, [day]).select(*ords.VALID_COLUMNS)


def order_rejects(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """One day's dropped orders with the first failing test."""
    day = resolve_run_date(spark, run_date)
    return ords.order_rejects(conformed_orders(spark, root, [day])).select("feed", "order_id", "reason")


def order_endpoints(spark: SparkSession, root: str, run_date=None, origin_position="destination") -> DataFrame:
    """Two endpoint rows per valid order of the day."""
    day = resolve_run_date(spark, run_date)
    return ords.order_endpoints(valid_orders(spark, root, [day]), origin_position).select(
        *ords.ENDPOINT_COLUMNS
    )


def filter_coordinates(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """The day's endpoints with both coordinates above 10 degrees."""
    return ords.filter_coordinates(order_endpoints(spark, root, run_date))


def filter_placeholder_names(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """The day's endpoints without a placeholder name."""
    return ords.filter_placeholder_names(order_endpoints(spark, root, run_date))


def count_places(spark: SparkSession, root: str, run_date=None, origin_position="destination") -> DataFrame:
    """The day's surviving endpoints counted per direction, city and place name."""
    day = resolve_run_date(spark, run_date)
    valid = valid_orders(spark, root, [day])
    return hp.count_places(kept_endpoints(valid, origin_position)).select(*hp.COUNT_COLUMNS)


def top_places_per_city(spark: SparkSession, root: str, run_date=None, k: int = hp.DEFAULT_TOP_K) -> DataFrame:
    """The k most used places per city and direction (hard cut)."""
    ranked = city_hot_places(spark, root, run_date, k)
    return ranked.select("direction", "area", "rank", "name", "order_count")


def city_hot_places(
    spark: SparkSession,
    root: str,
    run_date=None,
    k: int = hp.DEFAULT_TOP_K,
    origin_position: str = "destination",
) -> DataFrame:
    """The day's top-k origins and destinations per city, as ranked rows.

    The origin row carries the destination's position, as the serving files
    always have; :func:`city_hot_places_own_coords` keeps the origin's own.
    """
    day = resolve_run_date(spark, run_date)
    valid = valid_orders(spark, root, [day])
    return ranked_places(valid, k, origin_position).select(*hp.RANKED_COLUMNS)


def city_hot_places_own_coords(spark: SparkSession, root: str, run_date=None, k: int = hp.DEFAULT_TOP_K) -> DataFrame:
    """The day's hot places with each origin at its own position."""
    return city_hot_places(spark, root, run_date, k, origin_position="own")


def collect_city_lists(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Each city's ranked places gathered into one ordered array per direction."""
    return hp.collect_city_lists(city_hot_places(spark, root, run_date))


def export_hot_lines(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Each city's ranked places as one serving text line per direction."""
    return hp.hot_lines(city_hot_places(spark, root, run_date))


def _stage_aggs(origin_position: str = "destination"):
    o_lng, o_lat = ("to_lng", "to_lat") if origin_position == "destination" else ("from_lng", "from_lat")
    from_ok = ords.endpoint_kept(F.col("from_name"), F.col(o_lng), F.col(o_lat))
    to_ok = ords.endpoint_kept(F.col("to_name"), F.col("to_lng"), F.col("to_lat"))
    return [
        F.count_if(F.col("outcome") == "valid").alias("valid_orders"),
        F.count_if((F.col("outcome") == "valid") & from_ok).alias("from_kept"),
        F.count_if((F.col("outcome") == "valid") & to_ok).alias("to_kept"),
    ]


def stage_counts(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Audit counts of the day: valid orders and kept endpoints per direction.

    One pass over the checked orders; no endpoint rows are materialised.
    """
    day = resolve_run_date(spark, run_date)
    checked = ords.check_orders(conformed_orders(spark, root, [day]))
    return checked.agg(*_stage_aggs())


def daily_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """The audit counts for every day present in the feeds, plus all conformed rows."""
    checked = ords.check_orders(conformed_orders(spark, root, None))
    return checked.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("conformed_orders"), *_stage_aggs()
    ).select("run_date", "conformed_orders", "valid_orders", "from_kept", "to_kept")


def order_feed_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per day and feed, how many orders are valid or fail each test."""
    checked = ords.check_orders(conformed_orders(spark, root, None))
    return checked.groupBy("run_date", "feed", "outcome").agg(F.count(F.lit(1)).alias("orders"))


def approx_distinct_places_per_city(spark: SparkSession, root: str, lg_config_k: int = 16) -> DataFrame:
    """Per day and city, an estimate of the number of distinct destination names.

    A DataSketches HLL sketch per group: small sets are kept as lists of
    hash coupons (effectively exact), large ones as 2^16 buckets with a 0.4%
    standard error, so 5% is about twelve standard errors away.  State per
    group is bounded (at most 64 KB), partial sketches merge before the
    shuffle, and sketches of different days could be merged later.
    """
    valid = valid_orders(spark, root, None)
    # The sketch skips empty strings, but an empty name is a place of its own: prefix every name.
    name = F.concat(F.lit("#"), F.col("to_name"))
    return valid.groupBy("run_date", "area").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(name, lg_config_k)).cast("double").alias("places_estimate")
    )


def top_destinations_per_city(spark: SparkSession, root: str, run_date=None, k: int = 10) -> DataFrame:
    """Each city's k most popular destinations of the day, from feed B alone."""
    day = resolve_run_date(spark, run_date)
    valid = valid_orders(spark, root, [day], feeds=("B",))
    ends = kept_endpoints(valid).where(F.col("direction") == "to")
    ranked = hp.top_places(hp.count_places(ends), k)
    return ranked.select("area", "rank", "name", "address", "lng", "lat", "order_count")


def hot_places_by_day(
    spark: SparkSession, root: str, days: list[dt.date] | None, k: int = hp.DEFAULT_TOP_K,
    origin_position: str = "destination",
) -> DataFrame:
    """Ranked places of each day separately, with ``run_date``."""
    valid = valid_orders(spark, root, days)
    return ranked_places(valid, k, origin_position, by=["run_date"])


# ------------------------------------------------------------ writing jobs


@dataclass
class HotPlacesReport:
    """What a run wrote and counted; ``ranked`` reads the written rows back, with their ``run_date``."""

    folders: list[str]
    valid_orders: int
    from_kept: int
    to_kept: int
    ranked: DataFrame


def run_city_hot_places(
    spark: SparkSession,
    root: str,
    out_root: str,
    days: list[dt.date],
    k: int = hp.DEFAULT_TOP_K,
    origin_position: str = "destination",
) -> HotPlacesReport:
    """Compute, write and report the hot places of each of ``days``.

    Each day's ranked rows (at most k per city and direction) replace its
    ``<yyyyMMdd>.places`` table, and the day's line files are made from that.
    Several days are computed together first.  The stage counts are observed
    on the way, without a second pass over the orders, and logged.
    """
    observed = Observation("hot_places_stages")
    valid = valid_orders(spark, root, days)
    o_lng, o_lat = ("to_lng", "to_lat") if origin_position == "destination" else ("from_lng", "from_lat")
    valid = valid.observe(
        observed,
        F.count(F.lit(1)).alias("valid_orders"),
        F.count_if(ords.endpoint_kept(F.col("from_name"), F.col(o_lng), F.col(o_lat))).alias("from_kept"),
        F.count_if(ords.endpoint_kept(F.col("to_name"), F.col("to_lng"), F.col("to_lat"))).alias("to_kept"),
    )
    ranked = ranked_places(valid, k, origin_position, by=["run_date"])
    if len(days) > 1:
        ranked = written(ranked, fresh_folder(spark, "ranked_places"), "run_date")
    stems = [f"{out_root.rstrip('/')}/{day_text(day)}" for day in days]
    folders = []
    for day, stem in zip(days, stems):
        write_table(ranked.where(F.col("run_date") == F.lit(day)) if len(days) > 1 else ranked, f"{stem}.places")
        places = spark.read.schema(ranked.schema).parquet(f"{stem}.places")
        for direction in ("from", "to"):
            folders.append(f"{stem}.{direction}")
            write_lines(hp.hot_lines(places.where(F.col("direction") == direction)).select("line"), folders[-1])
    counts = {name: int(observed.get.get(name, 0)) for name in ("valid_orders", "from_kept", "to_kept")}
    log.info("hot places of %s to %s: %s", min(days), max(days), counts)
    kept = spark.read.schema(ranked.schema).parquet(*(f"{stem}.places" for stem in stems))
    return HotPlacesReport(folders=folders, ranked=kept, **counts)


def _written_day(spark: SparkSession, root: str, run_date, out_root: str | None, job: str, **options) -> DataFrame:
    out_root = out_root or default_output_root(spark, job)
    report = run_city_hot_places(spark, root, out_root, [resolve_run_date(spark, run_date)], **options)
    return report.ranked.select(*hp.RANKED_COLUMNS)


def write_city_hot_places(
    spark: SparkSession, root: str, run_date=None, out_root: str | None = None, k: int = hp.DEFAULT_TOP_K
) -> DataFrame:
    """The daily job: write the day's ``.from`` and ``.to`` files, log the stage counts, return the ranked rows."""
    return _written_day(spark, root, run_date, out_root, "city_hot_places", k=k)


def write_city_hot_places_own_coords(
    spark: SparkSession, root: str, run_date=None, out_root: str | None = None, k: int = hp.DEFAULT_TOP_K
) -> DataFrame:
    """The daily job with each origin at its own position, written to an output root of its own."""
    return _written_day(spark, root, run_date, out_root, "city_hot_places_own_coords", k=k, origin_position="own")


def rerun_hot_places_day(spark: SparkSession, root: str, run_date=None, out_root: str | None = None) -> DataFrame:
    """Recompute one day and replace its output whole; return the ranked rows as read back from it."""
    return write_city_hot_places(spark, root, run_date, out_root)


def city_hot_places_backfill(
    spark: SparkSession, root: str, start_date=None, end_date=None, out_root: str | None = None
) -> DataFrame:
    """Run the daily job for every day of a range; one dated output per day.

    All days are computed in one pass (grouping by ``run_date``), and each
    day's output replaces only that day's folders.
    """
    days = days_between(*resolve_range(spark, start_date, end_date))
    out_root = out_root or default_output_root(spark, "city_hot_places")
    return run_city_hot_places(spark, root, out_root, days).ranked.select("run_date", *hp.RANKED_COLUMNS)
