"""The personal place history that serving looks up per user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.operators import personal_history as history
from placeflow.plans.common import DEFAULT_END_DATE, default_output_root, fresh_folder, resolve_run_date
from placeflow.sinks import kv_store
from placeflow.sources.tables import read_days

USE_TABLE = "user_places"


def user_history(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Each user's places up to and including the run date."""
    day = resolve_run_date(spark, run_date, DEFAULT_END_DATE)
    return history.places_per_user(read_days(spark, root, USE_TABLE).where(F.col("run_date") <= F.lit(day)))


def publish_personal_history(
    spark: SparkSession, root: str, run_date=None, index: int = 0, log_root: str | None = None, client_factory=None
) -> DataFrame:
    """Publish one entry per user with a 30-day expiry to store ``index``; return what that store holds.

    ``root`` is the folder of the product's tables.  The log of store ``index``
    lies in ``<log_root>/<index>``.  Entries of users without a place in this
    load keep their value and expiry.
    """
    log = f"{(log_root or default_output_root(spark, 'personal_history')).rstrip('/')}/{index}"
    entries = history.history_entries(user_history(spark, root, run_date))
    kv_store.publish(entries, log, client_factory, kv_store.THIRTY_DAYS)
    return history.places_of_entries(kv_store.store_state(spark, log))


def personal_history_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish every user's history to a new store log and read it back."""
    return publish_personal_history(spark, root, log_root=fresh_folder(spark, "personal_history"))
