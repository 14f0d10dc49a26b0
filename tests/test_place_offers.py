"""Places to offer, against lists put together one by one from the same inputs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from conftest import table_folder
from placeflow.plans import hot_places, personal_history, place_offers
from placeflow.sources.tables import read_days

PLACEHOLDERS = {"当前位置", "所选位置", "测试出发地", "测试目的地"}


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("k", [3, 10])
def test_user_place_lists(spark, sample, k):
    root, day = table_folder(sample), "2026-03-14"
    history, hot = defaultdict(dict), defaultdict(dict)
    for r in personal_history.user_history(spark, root, day).collect():
        history[r.user_id, r.area][r.name] = (r.visits, r.address, r.lng, r.lat)
    for r in hot_places.city_hot_places(spark, root, day).where("direction = 'to'").collect():
        hot[r.area][r.name] = (r.order_count, r.address, r.lng, r.lat)
    got = defaultdict(list)
    rows = place_offers.user_place_lists(spark, root, day, k)
    assert rows.columns == ["user_id", "area", "rank", "name", "address", "lng", "lat", "source", "uses"]
    for r in rows.collect():
        got[r.user_id, r.area].append(r)
    for (user, area), places in history.items():
        own = {name: p for name, p in places.items() if name is not None and name not in PLACEHOLDERS}
        rest = {name: p for name, p in hot[area].items() if name not in own}
        first = sorted((p[0] for p in own.values()), reverse=True)[:k]
        then = sorted((p[0] for p in rest.values()), reverse=True)[: k - len(first)]
        offered = sorted(got.pop((user, area), []), key=lambda r: r.rank)
        assert [r.rank for r in offered] == list(range(1, len(first) + len(then) + 1))
        assert [(r.source, r.uses) for r in offered] == [("own", n) for n in first] + [("city", n) for n in then]
        assert len({r.name for r in offered}) == len(offered)
        assert all((r.uses, r.address, r.lng, r.lat) == (own if r.source == "own" else rest)[r.name] for r in offered)
    assert not got


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_typed_text_places(spark, sample):
    root, k = table_folder(sample), 4
    day = hot_places.resolve_run_date(spark, "2026-03-05")
    requests, places = Counter(), defaultdict(dict)
    for r in read_days(spark, root, "suggest_log", [day]).select("param").collect():
        city, typed = (r.param or {}).get("city"), (r.param or {}).get("q")
        if typed is not None and re.fullmatch(r"[ \t\n\r\v\f]*[+-]?[0-9]+[ \t\n\r\v\f]*", city or ""):
            requests[int(city), typed] += 1
    for r in hot_places.count_places(spark, root, day).where("direction = 'to'").collect():
        places[r.area][r.name] = r.order_count
    got = defaultdict(list)
    for r in place_offers.typed_text_places(spark, root, day, k).collect():
        got[r.area, r.typed].append(r)
    for (area, typed), n in requests.items():
        fitting = {name: uses for name, uses in places[area].items() if name.startswith(typed)}
        found = sorted(got.pop((area, typed), []), key=lambda r: r.rank)
        assert [r.order_count for r in found] == sorted(fitting.values(), reverse=True)[:k]
        assert all(r.requests == n and fitting[r.name] == r.order_count for r in found)
        assert [r.rank for r in found] == list(range(1, len(found) + 1)) and len({r.name for r in found}) == len(found)
    assert not got
