"""The table of daily place counts and its reports, against plain counts of the same days."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from conftest import table_folder
from placeflow.plans import hot_places, place_counts
from placeflow.sinks.snapshot import finished_folders

DAYS = [dt.date(2026, 3, d) for d in (4, 5, 6)]


def counts_of(spark, root, day):
    return {(r.direction, r.area, r.name): r.order_count for r in hot_places.count_places(spark, root, day).collect()}


def held(tallies):
    return {(r.run_date, r.direction, r.area, r.name): r.order_count for r in tallies.collect()}


def test_table_counts_missing_days_only_and_replaces_recounted_ones(spark, sf001, odd, tmp_path):
    table = str(tmp_path / "counts")
    want = {(day, *key): n for day in DAYS for key, n in counts_of(spark, sf001, day).items()}
    one = held(place_counts.place_counts(spark, sf001, DAYS[1:2], table))
    assert one == {k: n for k, n in want.items() if k[0] == DAYS[1]}
    assert held(place_counts.place_counts(spark, sf001, DAYS, table)) == want
    assert held(place_counts.place_counts(spark, sf001, DAYS, table)) == want
    loads = [f.rpartition("=")[2] for f in finished_folders(spark, f"{table}/load=*")]
    assert loads == ["00000001_20260305_20260305", "00000002_20260304_20260304", "00000003_20260306_20260306"]

    # Counting a day again, here from other orders, replaces that day alone.
    place_counts.store_place_counts(spark, odd, table, DAYS[0], DAYS[0])
    again = {k: n for k, n in want.items() if k[0] != DAYS[0]}
    again |= {(DAYS[0], *key): n for key, n in counts_of(spark, odd, DAYS[0]).items()}
    assert held(place_counts.place_counts(spark, sf001, DAYS, table)) == again


def test_table_holds_days_without_orders_and_skips_unfinished_loads(spark, sf001, tmp_path):
    table, empty = tmp_path / "counts", dt.date(2030, 1, 1)
    assert place_counts.place_counts(spark, sf001, [empty], str(table)).count() == 0
    (table / "load=00000002_20260305_20260305").mkdir()
    assert held(place_counts.place_counts(spark, sf001, [DAYS[1], empty], str(table))) == {
        (DAYS[1], *key): n for key, n in counts_of(spark, sf001, DAYS[1]).items()
    }


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_hot_list_hits(spark, sample):
    root = table_folder(sample)
    want = {}
    for before, day in zip(DAYS, DAYS[1:]):
        cities = defaultdict(list)
        past = counts_of(spark, root, before)
        for (direction, area, _), n in past.items():
            cities[direction, area].append(n)
        for (direction, area, name), n in counts_of(spark, root, day).items():
            total = want.setdefault((day, direction, area), Counter(all=0, ten=0, thousand=0))
            total["all"] += n
            if (direction, area, name) in past:
                used = past[direction, area, name]
                position = 1 + sum(other > used for other in cities[direction, area])
                total["ten"] += n * (position <= 10)
                total["thousand"] += n * (position <= 1000)
    got = place_counts.hot_list_hits(spark, root, DAYS[1], DAYS[2])
    assert got.columns == ["run_date", "direction", "area", "endpoints", "in_top_10", "in_top_1000"]
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()} == {
        key: (n["all"], n["ten"], n["thousand"]) for key, n in want.items()
    }
