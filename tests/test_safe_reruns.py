"""Loads, merges and streams that are repeated or stopped part way keep all data."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from placeflow.plans import catalog
from placeflow.sinks import kv_store


def _entries(spark, first, n):
    return spark.range(first, first + n).select(F.format_string("k%d", "id").alias("key"), F.lit("v").alias("value"))


def test_a_second_load_is_written_whole(spark, tmp_path):
    store = str(tmp_path / "store")
    for first, n in ((0, 400), (400, 600)):
        kv_store.publish_in_steps(_entries(spark, first, n), store, step_rows=150)
    assert kv_store.store_state(spark, store).count() == 1000


def test_a_failed_task_records_nothing(spark, tmp_path):
    store = str(tmp_path / "store")

    class Failing:
        sent = 0

        def put_batch(self, entries, ttl, batch_id):
            self.sent += 1
            if self.sent > 1:
                raise RuntimeError("made-up outage")

        def close(self):
            pass

    with pytest.raises(Exception, match="made-up outage"):
        kv_store.publish(_entries(spark, 0, 400), store, Failing, batch_size=50, partitions=2)
    assert kv_store.read_write_log(spark, store).count() == 0


def test_store_merge_bridges_a_day_without_load(spark, sf001, tmp_path):
    days = [dt.date(2026, 3, 1), dt.date(2026, 3, 3)]
    merged = catalog.run_catalog_store_merge(spark, sf001, str(tmp_path), days)
    keys = {r.key for d in days for r in catalog.daily_poi_catalog(spark, sf001, d).collect()}
    assert {r.key for r in merged.collect()} == keys
