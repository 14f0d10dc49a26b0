"""Places that each user has used, as one store entry per user.

Records are reduced to one row per user and place before they are gathered, so
an entry grows with a user's places and not with how often they were used.  A
user's places are gathered in pieces first, each by a task of its own, and only
the pieces' texts meet in the entry: an account shared by very many riders keeps
no single task busy with all of its places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY_PREFIX = "USER_PLACES_"
PIECES = 64
PLACE = "area bigint, name string, address string, lng double, lat double, visits bigint, last_date date"


def places_per_user(records: DataFrame) -> DataFrame:
    """Per user, area and name: total visits, the latest day, and address and position of a record of that day.

    A null area or name is a value of its own, and null visits count as none.
    """
    latest = F.max(F.struct("run_date", "record_id", "address", "lng", "lat"))
    return (
        records.groupBy("user_id", "area", "name")
        .agg(latest.alias("_r"), F.sum(F.coalesce("visits", F.lit(0))).alias("visits"))
        .select(
            "user_id", "area", "name", "_r.address", "_r.lng", "_r.lat", "visits", F.col("_r.run_date").alias("last_date")
        )
    )


def history_entries(places: DataFrame) -> DataFrame:
    """Store entries (key, value): a JSON array of all places of a user, in an order that reruns keep."""
    columns = ["area", "name", "address", "lng", "lat", "visits", "last_date"]
    piece = F.pmod(F.xxhash64("area", "name"), F.lit(PIECES))
    pieces = (
        places.groupBy("user_id", piece.alias("piece"))
        .agg(F.array_sort(F.collect_list(F.struct(*columns))).alias("places"))
        .select("user_id", "piece", F.to_json("places").alias("text"))
    )
    texts = F.array_sort(F.collect_list(F.struct("piece", "text")))
    joined = F.array_join(F.transform(texts, lambda p: F.substr(p["text"], F.lit(2), F.length(p["text"]) - 2)), ",")
    return pieces.groupBy("user_id").agg(joined.alias("list")).select(
        F.concat(F.lit(KEY_PREFIX), F.col("user_id").cast("string")).alias("key"),
        F.concat(F.lit("["), "list", F.lit("]")).alias("value"),
    )


def places_of_entries(entries: DataFrame) -> DataFrame:
    """The places in store entries, one row per user and place."""
    user = F.substring_index("key", "_", -1).cast("bigint")
    place = F.explode(F.from_json("value", f"array<struct<{PLACE}>>"))
    return entries.select(user.alias("user_id"), "ttl_seconds", place.alias("p")).select("user_id", "p.*", "ttl_seconds")
