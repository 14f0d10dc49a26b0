"""One launch makes all serving data, and hot places find their catalog records."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from placeflow import cli
from placeflow.plans import catalog, hot_places, serving


@pytest.mark.parametrize("job", [["serving_refresh"], ["serving_refresh", "--out", "unused"]])
def test_launcher_needs_an_output_and_a_date(spark, sf001, job):
    with pytest.raises(SystemExit):
        cli.main([*job, "--tables", sf001])


def test_launcher_refreshes_the_serving_data(spark, sf001, tmp_path, capsys):
    cli.main(["serving_refresh", "--tables", sf001, "--out", str(tmp_path), "--date", "2026-03-05"])
    made = json.loads(capsys.readouterr().out.splitlines()[-1])["2026-03-05"]
    assert set(made) == {"20260305.from", "20260305.to", "poilist.20260305", "store"} and min(made.values()) > 0


@pytest.mark.parametrize("day", [dt.date(2026, 3, 5), dt.date(2030, 1, 1)])
def test_serving_refresh_counts_what_it_wrote(spark, sf001, tmp_path, day):
    name = f"{day:%Y%m%d}"
    got = {r.output: r.entries for r in serving.daily_serving_refresh(spark, sf001, day, str(tmp_path)).collect()}
    lines = {r.direction: r["count"] for r in hot_places.export_hot_lines(spark, sf001, day).groupBy("direction").count().collect()}
    keys = [r.key for r in catalog.daily_poi_catalog(spark, sf001, day).collect()]
    assert got == {
        f"{name}.from": lines.get("from", 0),
        f"{name}.to": lines.get("to", 0),
        f"poilist.{name}": len(keys),
        "store": sum("\t" not in k for k in keys),
    }


def test_hot_places_find_their_latest_record(spark, sf001):
    got = serving.hot_places_with_records(spark, sf001).collect()
    assert len(got) == hot_places.city_hot_places(spark, sf001).count()
    days = [dt.date(2026, 3, d) for d in range(1, 6)]
    found = {}
    for day in days:
        found |= {r.key: day for r in catalog.daily_poi_catalog(spark, sf001, day).collect()}
    for r in got:
        assert r.catalog_key == f"POI_{r.area}_{r.name}"
        assert (r.value is None) == (r.catalog_date is None)
        assert r.catalog_date == found.get(r.catalog_key) or r.catalog_date < days[0]
