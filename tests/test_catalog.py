"""The catalog queries against a plain-Python model of the suggestion walk.

The model parses each payload with ``json.loads`` and walks the elements one
by one, which is how the rules read; the Spark queries must agree with it on
every row of the samples.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from conftest import table_folder
from placeflow.operators import catalog as cat
from placeflow.operators.catalog import walk_payloads
from placeflow.plans import catalog

RUN_DATE = dt.date(2026, 3, 5)
FIELDS = ("displayname", "address", "oldaddr")
_MISSING = object()


def model_walk(payload):
    """(kind, rows, end_pos): rows are (pos, status, element) before the walk's end."""
    if payload is None:
        return "no_payload", [], None
    try:
        doc = json.loads(payload)
    except ValueError:
        return "bad_json", [], None
    if not isinstance(doc, dict) or not isinstance(doc.get("result"), list):
        return "no_result", [], None
    rows = []
    for pos, poi in enumerate(doc["result"]):
        if not isinstance(poi, dict):
            return "walked", rows, pos
        status = None
        for f in FIELDS:
            v = poi.get(f, _MISSING)
            if not isinstance(v, str):
                return "walked", rows, pos
            if "\r" in v or "\n" in v:
                status = "skip"
                break
        if status is None:
            if "area" not in poi:
                return "walked", rows, pos
            status = "keep"
        rows.append((pos, status, poi))
    return "walked", rows, None


def area_text(a):
    if a is None:
        return "None"
    if isinstance(a, bool):
        return "True" if a else "False"
    return str(a)


def model_key(poi):
    return "POI_" + area_text(poi["area"]) + "_" + poi["displayname"]


def log_rows(spark, folder):
    df = spark.read.parquet(f"{folder}/suggest_log.parquet")
    out = []
    for r in df.select("log_id", "year", "month", "day", "param").collect():
        day = dt.datetime.strptime(r.year + r.month + r.day, "%Y%m%d").date()
        payload = (r.param or {}).get("json_str")
        out.append((r.log_id, day, payload))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample(request, spark):
    folder = table_folder(request.param)
    return folder, log_rows(spark, folder)


def test_explode_suggestions(spark, sample):
    folder, logs = sample
    want = Counter()
    for log_id, day, payload in logs:
        if day == RUN_DATE:
            for pos, status, poi in model_walk(payload)[1]:
                want[(log_id, pos, status, json.dumps(poi, sort_keys=True))] += 1
    got = Counter(
        (r.log_id, r.pos, r.status, json.dumps(json.loads(r.element), sort_keys=True))
        for r in catalog.explode_suggestions(spark, folder).collect()
    )
    assert got == want


def test_key_catalog_entries_and_daily_catalog(spark, sample):
    folder, logs = sample
    want = Counter()
    values = defaultdict(set)
    for log_id, day, payload in logs:
        if day == RUN_DATE:
            for pos, status, poi in model_walk(payload)[1]:
                if status == "keep":
                    want[(log_id, pos, model_key(poi))] += 1
                    values[model_key(poi)].add(json.dumps(poi, sort_keys=True))
    got = Counter((r.log_id, r.pos, r.key) for r in catalog.key_catalog_entries(spark, folder).collect())
    assert got == want

    daily = catalog.daily_poi_catalog(spark, folder).collect()
    assert sorted(r.key for r in daily) == sorted(values)
    for r in daily:
        assert json.dumps(json.loads(r.value), sort_keys=True) in values[r.key]


def test_suggestion_rejects(spark, sample):
    folder, logs = sample
    want = Counter()
    for log_id, day, payload in logs:
        if day != RUN_DATE:
            continue
        kind, _rows, end = model_walk(payload)
        if kind != "walked":
            want[(log_id, kind, None)] += 1
        elif end is not None:
            want[(log_id, "walk_ended", end)] += 1
    got = Counter(tuple(r) for r in catalog.suggestion_rejects(spark, folder).collect())
    assert got == want


def test_suggestion_payload_quality(spark, sample):
    folder, logs = sample
    want = defaultdict(lambda: [0] * 7)
    for _log_id, day, payload in logs:
        kind, rows, end = model_walk(payload)
        w = want[day]
        w[0] += 1
        w[1] += kind == "no_payload"
        w[2] += kind in ("bad_json", "no_result")
        if kind == "walked":
            n = len(json.loads(payload)["result"])
            w[3] += n
            w[4] += sum(1 for r in rows if r[1] == "keep")
            w[5] += sum(1 for r in rows if r[1] == "skip")
            w[6] += n - len(rows)
    got = {r.run_date: list(r)[1:] for r in catalog.suggestion_payload_quality(spark, folder).collect()}
    assert got == {k: v for k, v in want.items()}
    for v in got.values():
        assert v[4] + v[5] + v[6] == v[3]


def test_dedup_catalog_and_conflicts(spark, sample):
    folder, logs = sample
    days = defaultdict(set)
    values = defaultdict(set)
    day_values = defaultdict(Counter)
    for _log_id, day, payload in logs:
        for _pos, status, poi in model_walk(payload)[1]:
            if status == "keep":
                k = model_key(poi)
                days[k].add(day)
                values[k].add(json.dumps(poi, sort_keys=True))
                if day == RUN_DATE:
                    day_values[k][json.dumps(poi, sort_keys=True)] += 1
    got = catalog.dedup_catalog(spark, folder).collect()
    assert sorted(r.key for r in got) == sorted(days)
    for r in got:
        assert r.days == len(days[r.key])
        assert json.dumps(json.loads(r.value), sort_keys=True) in values[r.key]

    want_conflicts = {
        k: (sum(c.values()), len(c)) for k, c in day_values.items() if len(c) >= 2
    }
    got_conflicts = {
        r.key: (r.elements, r.distinct_values) for r in catalog.catalog_key_conflicts(spark, folder).collect()
    }
    assert got_conflicts == want_conflicts


@pytest.mark.parametrize("tail", [" junk", ", {}", "], [1", ""])
def test_text_after_a_payload_makes_it_malformed(spark, tail):
    payload = '{"result": []}' + tail  # made up for the test
    rows = spark.createDataFrame([(1, payload)], "log_id long, payload string")
    assert walk_payloads(rows).first().kind == ("bad_json" if tail else "walked") == model_walk(payload)[0]


def test_repeated_keys_keep_their_last_value(spark):
    place = '{"displayname":"x","displayname":"b","address":"","oldaddr":"","area":3}'
    payloads = [
        '{"result":[],"a":1,"a":2}',
        '{"result":[7],"result":[%s,%s]}' % (place, place),
        '{"result":[%s,{"displayname":7,"displayname":"c","address":"\\n","area":1},null]}' % place,
        '{"a":1,"a":2,"result":[{"displayname":"c","address":"","oldaddr":"","lng":1.50}]}',
        '{"a":1,"a":2,"result":[{"displayname":"c","address":"","oldaddr":"","area":null}]}',
        '{"a":1,"a":2,"result":{}}',
        '{"a":1,"a":2,"result":[]} x',
        '{"a":1,"a":2,"result":[]},{}',
        "{'a':1,'a':2,'result':[]}",
        '{"a":1,"a":2,"result":[',
        '{"result":[]}{}',
    ]
    df = spark.createDataFrame(list(enumerate(payloads)), "log_id bigint, payload string")
    walked = walk_payloads(df)
    kinds = {r.log_id: (r.kind, r.end_pos) for r in walked.collect()}
    entries = Counter((r.log_id, r.pos, r.key) for r in cat.key_catalog_entries(cat.explode_suggestions(walked)).collect())
    want = Counter()
    for i, payload in enumerate(payloads):
        kind, rows, end = model_walk(payload)
        assert kinds[i] == (kind, end), payload
        want.update((i, pos, model_key(poi)) for pos, status, poi in rows if status == "keep")
    assert entries == want


def test_conflicts_compare_numbers_by_value(spark):
    values = {
        "same": ['{"a": 1e2, "b": "1e2 \\" 1.0"}', '{"b": "1e2 \\" 1.0", "a": 100}', '{"a": 100.0, "b": "1e2 \\" 1.0"}'],
        "small": ["[1e-4, -2.50, 0e0]", "[0.0001, -2.5, 0]"],
        "large": ["1e25", "10000000000000000000000000", "1.23456789e7", "12345678.9"],
        "text": ['{"a": "1.0"}', '{"a": "1"}', '{"a": 1e0}', '{"a": 1}'],
        "digits": ["9007199254740993", "9007199254740992"],
    }
    entries = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "key string, value string")
    got = {r.key: (r.elements, r.distinct_values) for r in cat.key_conflicts(entries).collect()}
    assert got == {"large": (4, 2), "text": (4, 3), "digits": (2, 2)}
