"""Places to offer a rider: per user and city, and per text typed into the address search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeflow.functions.labels import is_placeholder_name
from placeflow.functions.text import to_long
from placeflow.plans.catalog import LOG_TABLE
from placeflow.plans.common import DEFAULT_END_DATE, resolve_run_date
from placeflow.plans.hot_places import city_hot_places, count_places
from placeflow.plans.personal_history import user_history
from placeflow.sources.tables import read_days

OFFER = ["name", "address", "lng", "lat", "source", "uses"]


def _ordered(places: str):
    """The collected places in the order of their positions."""
    return F.transform(F.array_sort(places), lambda p: F.struct(*(p[c].alias(c) for c in OFFER)))


def user_place_lists(spark: SparkSession, root: str, run_date=None, k: int = 10) -> DataFrame:
    """For each user and city, the user's own most visited places, then the city's hot destinations; k in all.

    Places without a name or with a client placeholder as name are not offered,
    but their city still gets a list.  A null area is a city of its own.

    Both inputs are cut to k places per list before lists are gathered: a list
    with n own places needs k - n others, and at most n of the city's first k
    places are on it already.
    """
    day = resolve_run_date(spark, run_date, DEFAULT_END_DATE)
    usable = F.col("name").isNotNull() & ~F.coalesce(is_placeholder_name(F.col("name")), F.lit(False))
    own = user_history(spark, root, day).withColumns({"usable": usable, "source": F.lit("own"), "uses": F.col("visits")})
    by_use = Window.partitionBy("user_id", "area").orderBy(F.desc("usable"), F.desc("uses"), "name")
    own = own.withColumn("at", F.row_number().over(by_use)).where(F.col("at") <= k)
    lists = own.groupBy("user_id", "area").agg(F.collect_list(F.when(F.col("usable"), F.struct("at", *OFFER))).alias("own"))

    hot = city_hot_places(spark, root, day, k).where("direction = 'to'")
    hot = hot.select("area", F.struct(F.col("rank").alias("at"), *OFFER[:4], F.lit("city").alias("source"), F.col("order_count").alias("uses")).alias("p"))
    hot = hot.groupBy(F.col("area").alias("city")).agg(F.collect_list("p").alias("hot"))

    own_places, names = _ordered("own"), F.transform("own", lambda p: p["name"])
    others = F.filter(_ordered("hot"), lambda p: ~F.array_contains(names, p["name"]))
    offered = F.slice(F.concat(own_places, F.coalesce(others, F.array())), 1, k)
    return (
        lists.join(hot, F.col("area").eqNullSafe(F.col("city")), "left")
        .select("user_id", "area", F.posexplode(offered).alias("at", "p"))
        .select("user_id", "area", (F.col("at") + 1).alias("rank"), "p.*")
    )


def typed_text_places(spark: SparkSession, root: str, run_date=None, k: int = 10) -> DataFrame:
    """For each text typed in a city on a day, the k most used destinations whose names start with it.

    Each name is cut to the lengths of the texts typed in its city, and every
    beginning keeps its k most used names before it meets the typed texts.  So a
    text that fits very many names, such as an empty one, moves k rows per task.
    """
    day = resolve_run_date(spark, run_date)
    log = read_days(spark, root, LOG_TABLE, [day])
    asked = log.select(to_long(F.col("param")["city"]).alias("area"), F.col("param")["q"].alias("typed"))
    typed = asked.dropna().groupBy("area", "typed").agg(F.count("*").alias("requests"))
    lengths = typed.groupBy("area").agg(F.collect_set(F.char_length("typed")).alias("lengths"))

    places = count_places(spark, root, day).where("direction = 'to'").select("area", "name", "order_count")
    fitting = F.filter("lengths", lambda n: n <= F.char_length("name"))
    starts = places.join(lengths, "area").select("area", "name", "order_count", F.explode(fitting).alias("n"))
    starts = starts.select("area", F.left("name", F.col("n")).alias("typed"), "name", "order_count")
    by_use = Window.partitionBy("area", "typed").orderBy(F.desc("order_count"), "name")
    best = starts.withColumn("rank", F.row_number().over(by_use)).where(F.col("rank") <= k)
    return best.join(typed, ["area", "typed"]).select("area", "typed", "requests", "rank", "name", "order_count")
