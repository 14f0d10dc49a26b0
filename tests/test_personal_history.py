"""The published personal history against plain Python, and its reruns."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from conftest import table_folder
from placeflow.operators import personal_history as history
from placeflow.plans.personal_history import personal_history_publish, publish_personal_history
from placeflow.sinks import kv_store

DAY = dt.date(2026, 3, 5)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_history_equals_plain_python(spark, sample):
    folder = table_folder(sample)
    visits, days, records = defaultdict(int), defaultdict(set), defaultdict(set)
    for r in spark.read.parquet(f"{folder}/user_places.parquet").collect():
        place = (r.user_id, r.area, r.name)
        try:
            days[place].add(dt.datetime.strptime(r.year + r.month + r.day, "%Y%m%d").date())
        except (TypeError, ValueError):
            continue
        visits[place] += r.visits or 0
        records[place].add((r.address, r.lng, r.lat))
    got = personal_history_publish(spark, folder).collect()
    assert {(r.user_id, r.area, r.name): r.visits for r in got} == visits and len(got) == len(visits)
    for r in got:
        place = (r.user_id, r.area, r.name)
        assert r.last_date == max(days[place]) and (r.address, r.lng, r.lat) in records[place]
        assert r.ttl_seconds == 30 * 24 * 3600


def test_reruns_leave_the_same_store_and_other_users_alone(spark, sf001, tmp_path):
    log = str(tmp_path / "0")
    kv_store.publish(spark.createDataFrame([("USER_PLACES_-1", "[]")], "key string, value string"), log, ttl_seconds=7)
    states = []
    for _ in range(2):
        publish_personal_history(spark, sf001, DAY, log_root=str(tmp_path)).count()
        states.append({r.key: (r.value, r.ttl_seconds) for r in kv_store.store_state(spark, log).collect()})
    assert states[0] == states[1] and states[0]["USER_PLACES_-1"] == ("[]", 7) and len(states[0]) > 1


def test_odd_values_survive_the_store_entry(spark):
    # Made up for the test: values that JSON treats specially, and one account with many places.
    rows = [(1, None, 'a"\\\n|é', None, float("nan"), -0.0, 3, DAY), (1, 2, None, "", 1e-7, 123456.789012345, 0, DAY)]
    rows += [(-2, 5, f"place {i}", "x", 1.0, 2.0, i, DAY) for i in range(3000)]
    places = spark.createDataFrame(rows, f"user_id bigint, {history.PLACE}")
    entries = history.history_entries(places).selectExpr("*", "1L as ttl_seconds")
    assert entries.count() == 2
    back = history.places_of_entries(entries).drop("ttl_seconds")
    assert back.exceptAll(places).isEmpty() and back.count() == len(rows)
