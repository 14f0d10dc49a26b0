"""Literal rows for the rules that are easy to get wrong.

Every input here is made up for the test.
"""

from __future__ import annotations

import json
import math
import os
import random
import uuid

import pytest
from pyspark.sql import functions as F
from placeflow.functions.geo import bd09_to_gcj02
from placeflow.functions.labels import compose_label, split_label
from placeflow.functions.text import to_double, to_long
from placeflow.operators import hot_places as hp
from placeflow.operators import kv_lines, orders
from placeflow.sinks import kv_store
from placeflow.sinks.snapshot import read_lines, write_lines


def test_bd09_examples(spark):
    pts = [(116.404, 39.915), (121.4737, 31.2304), (0.5, 39.9), (1.0, 1.0), (10.003, 39.9)]
    df = spark.createDataFrame(pts, "lng double, lat double")
    lng, lat = bd09_to_gcj02(F.col("lng"), F.col("lat"))
    got = [tuple(r) for r in df.select(lng, lat).collect()]
    assert got == [
        (116.3976273, 39.9086567),
        (121.4671951, 31.224342),
        (0.0, 0.0),
        (0.9934856, 0.9939867),
        (9.9964585, 39.894004),
    ]


def test_bd09_nan_and_infinity(spark):
    nan, inf = float("nan"), float("inf")
    df = spark.createDataFrame([(nan, 39.9), (-inf, 39.9)], "lng double, lat double")
    lng, lat = bd09_to_gcj02(F.col("lng"), F.col("lat"))
    a, b = df.select(lng, lat).collect()
    assert math.isnan(a[0]) and math.isnan(a[1])
    assert tuple(b) == (0.0, 0.0)


LABELS = [
    ("rd", "n", "rd|n", ("n", "rd", True)),
    ("  ", "n", "n", ("n", "", True)),
    (None, "n", "n", ("n", "", True)),
    ("rd", None, "rd", ("rd", "", True)),
    ("rd", "", "rd|", ("", "rd", True)),
    (None, None, "", ("", "", True)),
    ("", "a|b", "a|b", ("b", "a", True)),
    ("", None, None, (None, None, False)),
    ("rd", "a|b", "rd|a|b", (None, None, False)),
    ("\t", "n", "\t|n", ("n", "\t", True)),
]


def test_compose_and_split_labels(spark):
    df = spark.createDataFrame([(a, n) for a, n, _, _ in LABELS], "address string, name string")
    label = compose_label(F.col("address"), F.col("name"))
    rows = df.select(label.alias("label")).collect()
    assert [r.label for r in rows] == [x[2] for x in LABELS]
    out = df.select(label.alias("label")).select(*split_label(F.col("label"))).collect()
    assert [tuple(r) for r in out] == [x[3] for x in LABELS]


def test_split_keeps_spaces(spark):
    df = spark.createDataFrame([(" a | b ",)], "label string")
    assert tuple(df.select(*split_label(F.col("label"))).first()) == (" b ", " a ", True)


NUMBERS = [
    (" 1.5 ", 1.5), ("nan", "nan"), ("+NaN", "nan"), ("-inf", -math.inf), ("Infinity", math.inf),
    ("1e3", 1000.0), ("1.5d", None), ("0x1p3", None), ("", None), ("n/a", None), (".5", 0.5),
    ("5.", 5.0), ("\t2\r", 2.0), ("1e", None), (None, None), ("1_0", None),
]


def test_number_text(spark):
    df = spark.createDataFrame([(t,) for t, _ in NUMBERS], "t string")
    got = [r[0] for r in df.select(to_double(F.col("t"))).collect()]
    for (text, want), value in zip(NUMBERS, got):
        if want == "nan":
            assert value is not None and math.isnan(value), text
        else:
            assert value == want, text


def test_integer_text(spark):
    df = spark.createDataFrame([(t,) for t in [" 12", "+5", "12.0", "city12", "", "-3 ", None]], "t string")
    assert [r[0] for r in df.select(to_long(F.col("t"))).collect()] == [12, 5, None, None, None, -3, None]


def _orders(spark, rows):
    schema = "feed string, order_id bigint, area string, start_name string, start_lng string, " \
             "start_lat string, dest_name string, dest_lng string, dest_lat string"
    return spark.createDataFrame(rows, schema)


def test_validation_reasons_and_endpoint_filters(spark):
    good = ("20.5", "30.5")
    rows = [
        ("B", 1, "7", "o1", "n/a", good[1], "d1", *good),            # origin latitude n/a: both ends out
        ("B", 2, "7", "o2", "0", "0", "d2", *good),                  # origin (0, 0)
        ("B", 3, "7", "o3", *good, "d3", "0", "0"),                  # destination (0, 0)
        ("B", 4, "7", "o4", *good, "d4", "10", good[1]),             # destination lng 10
        ("B", 5, "7", "o5", *good, "d5", "NaN", good[1]),            # destination NaN
        ("A", 6, None, "o6", *good, "d6", *good),                    # NULL area, feed A
        ("B", 7, None, "o7", *good, "d7", *good),                    # NULL area, feed B: own group
        ("B", 8, "7", "rd|当前位置", *good, "d8", *good),             # placeholder origin
        ("B", 9, "7", "o9", *good, "a|b|c", *good),                  # bad destination label
        ("A", 10, "city12", "o10", *good, "d10", *good),             # feed A area not integer
        ("A", 11, "12", "o11", "inf", "30", "d11", *good),           # unconvertible origin
        ("A", 12, "12", "o12", "-inf", "30", "d12", *good),          # below the guard: (0, 0)
    ]
    df = _orders(spark, rows)
    checked = {r.order_id: r.outcome for r in orders.check_orders(df).collect()}
    assert checked == {
        1: "bad_origin_coords", 2: "valid", 3: "valid", 4: "valid", 5: "valid", 6: "bad_area",
        7: "valid", 8: "valid", 9: "bad_dest_label", 10: "bad_area", 11: "bad_origin_coords", 12: "valid",
    }
    valid = orders.validate_orders(df)

    def kept(position):
        ends = orders.order_endpoints(valid, position)
        ends = orders.filter_placeholder_names(orders.filter_coordinates(ends))
        return sorted((r.order_id, r.direction) for r in ends.collect())

    own = kept("own")
    ref = kept("destination")
    assert (2, "from") not in own and (2, "to") in own
    assert (2, "from") in ref and (2, "to") in ref
    assert (3, "from") in own and (3, "to") not in own
    assert (3, "from") not in ref and (3, "to") not in ref
    for oid in (4, 5):
        assert (oid, "to") not in own
    assert (8, "from") not in own and (8, "to") in own
    assert (7, "from") in own
    assert (12, "to") in own and (12, "from") not in own


def test_one_name_two_addresses_is_one_place(spark):
    ends = spark.createDataFrame(
        [("B", 1, "to", 1, "Mall", "north", 20.0, 30.0), ("B", 2, "to", 1, "Mall", "south", 21.0, 31.0)],
        "feed string, order_id bigint, direction string, area bigint, name string, address string, lng double, lat double",
    )
    (row,) = hp.count_places(ends).collect()
    assert (row.name, row.order_count, row.address, row.lng) == ("Mall", 2, "south", 21.0)


def test_top_k_cut_is_hard(spark):
    rows = [("to", 1, f"p{i:04d}", "", 20.0, 30.0, 1) for i in range(1001)]
    counted = spark.createDataFrame(
        rows, "direction string, area bigint, name string, address string, lng double, lat double, order_count bigint"
    )
    ranked = hp.top_places(counted, 1000).collect()
    assert len(ranked) == 1000
    assert "p1000" not in {r.name for r in ranked}
    assert sorted(r.rank for r in ranked) == list(range(1, 1001))


def test_hot_line_layout(spark):
    ranked = spark.createDataFrame(
        [("to", None, 2, "b", "", 20.0078125, 30.0, 3), ("to", None, 1, "a", "rd", 21.0, 31.5, 4)],
        "direction string, area bigint, rank int, name string, address string, lng double, lat double, order_count bigint",
    )
    (row,) = hp.hot_lines(ranked).collect()
    assert row.line == "None\ta|rd|21.000000|31.500000|4\tb||20.007812|30.000000|3"


def _python_str(x: float) -> str:
    if math.isnan(x):
        return "nan"
    if math.isinf(x):
        return "inf" if x > 0 else "-inf"
    s = "%.12g" % x
    return s if ("." in s or "e" in s) else s + ".0"


TRIP = "1|8|Home|Elm Rd|116.3|39.9|Office|Oak Rd|116.4|40.0|now|3|2024-01-15 08:05:00"


def test_kv_lines(spark):
    lines = ["k\tv", "  k2\tv2 \r", "k3\tv3\t", "k4", "k5\t", "\tv6", "k7\ta\tb", "   ", "k8\t　v8"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")
    got = [(r.key, r.value) for r in kv_lines.read_kv_lines(df).orderBy("line_id").collect()]
    assert got == [("k", "v"), ("k2", "v2"), ("k3", "v3"), ("k8", "　v8")]
    fields = {r.line_id: r.fields for r in kv_lines.kv_line_rejects(df).collect()}
    assert fields == {3: 1, 4: 1, 5: 1, 6: 3, 7: 1}


def test_publish_batches_and_ttl(spark, tmp_path):
    entries = spark.createDataFrame([(f"k{i}", str(i)) for i in range(361)], "key string, value string").coalesce(1)
    folder = str(tmp_path / "store")
    kv_store.publish(entries, folder, batch_size=180)
    log = kv_store.read_write_log(spark, folder)
    sizes = sorted(r[1] for r in log.groupBy("batch").count().collect())
    assert sizes == [1, 180, 180]
    assert {r.ttl_seconds for r in log.collect()} == {7776000}
    assert log.count() == log.select("key").distinct().count() == 361


def test_resumed_publish_skips_finished_steps(spark, tmp_path):
    entries = spark.createDataFrame([(f"k{i}", str(i)) for i in range(500)], "key string, value string")
    sent, log = str(tmp_path / "sent"), (tmp_path / "store").as_uri()
    for _ in range(2):
        kv_store.publish_in_steps(entries, log, _recorder(sent), step_rows=130)
        assert len(_recorded(sent)) == kv_store.read_write_log(spark, log).count() == 500
    state = {r.key: (r.value, r.ttl_seconds) for r in kv_store.store_state(spark, log).collect()}
    assert state == {f"k{i}": (str(i), 7776000) for i in range(500)}


def test_snapshot_rerun_replaces_only_its_day(spark, tmp_path):
    root = str(tmp_path)
    write_lines(spark.createDataFrame([("a",), ("b",)], "line string"), f"{root}/poilist.20260305")
    write_lines(spark.createDataFrame([("x",)], "line string"), f"{root}/poilist.20260306")
    write_lines(spark.createDataFrame([], "line string"), f"{root}/poilist.20260305")
    assert os.path.isdir(f"{root}/poilist.20260305")
    assert read_lines(spark, f"{root}/poilist.20260305").count() == 0
    assert [r.line for r in read_lines(spark, f"{root}/poilist.20260306").collect()] == ["x"]


def test_days_condition_keeps_concatenation_semantics(spark):
    from placeflow.sources.tables import days_condition
    import datetime as dt

    df = spark.createDataFrame(
        [("2026", "03", "05"), ("2026", "3", "05"), ("2026", "03", "5"), ("202", "603", "05")],
        "year string, month string, day string",
    )
    got = df.where(days_condition([dt.date(2026, 3, 5)])).collect()
    assert [tuple(r) for r in got] == [("2026", "03", "05"), ("202", "603", "05")]


@pytest.mark.parametrize("k", [1, 3])
def test_top_k_parameter(spark, k):
    counted = spark.createDataFrame(
        [("from", 1, "a", "", 20.0, 30.0, 5), ("from", 1, "b", "", 20.0, 30.0, 5), ("from", 1, "c", "", 20.0, 30.0, 1)],
        "direction string, area bigint, name string, address string, lng double, lat double, order_count bigint",
    )
    got = [(r.rank, r.name) for r in hp.top_places(counted, k).orderBy("rank").collect()]
    assert got == [(1, "a"), (2, "b"), (3, "c")][:k]


def _recorder(folder, fail_at=None):
    """Clients that append each write to a file of their task, and fail once a key arrives (a made-up outage)."""
    os.makedirs(folder, exist_ok=True)

    class Client:
        def __init__(self):
            self.path = os.path.join(folder, uuid.uuid4().hex)

        def put_batch(self, entries, ttl, batch_id):
            if fail_at in dict(entries):
                raise RuntimeError("store went away")
            with open(self.path, "a", encoding="utf-8") as out:
                out.writelines(f"{key}\t{value}\t{ttl}\n" for key, value in entries)

        def close(self):
            pass

    return Client


def _recorded(folder):
    return [line for name in os.listdir(folder) for line in open(os.path.join(folder, name), encoding="utf-8")]


def test_interrupted_load_then_resume(spark, tmp_path):
    entries = spark.createDataFrame([(f"k{i}", str(i)) for i in range(2000)], "key string, value string")
    sent, log = str(tmp_path / "sent"), str(tmp_path / "store")
    last_step = entries.where("pmod(xxhash64(key), 4) = 3").first().key
    with pytest.raises(Exception, match="store went away"):
        kv_store.publish_in_steps(entries, log, _recorder(sent, last_step), batch_size=100, step_rows=500)
    finished = kv_store.read_write_log(spark, log).count()
    assert 0 < finished < 2000
    again = str(tmp_path / "again")
    kv_store.publish_in_steps(entries, log, _recorder(again), batch_size=100, step_rows=500)
    assert len(_recorded(again)) == 2000 - finished
    state = {r.key: (r.value, r.ttl_seconds) for r in kv_store.store_state(spark, log).collect()}
    assert state == {f"k{i}": (str(i), 7776000) for i in range(2000)}


def test_later_loads_win_whatever_the_clock_says(spark, tmp_path):
    log = str(tmp_path / "store")
    for load, value in ((8, "old"), (9, "new"), (10, "newest"), (9, "new again")):
        kv_store.publish(spark.createDataFrame([("k", value), (value, value)], "key string, value string"), log, load=load)
    state = {r.key: r.value for r in kv_store.store_state(spark, log).collect()}
    assert state == {"k": "newest", "old": "old", "new again": "new again", "newest": "newest"}


def test_collect_per_key_pieces_are_bounded_and_complete(spark):
    from placeflow.operators.keyed import collect_per_key, collect_per_key_pieces

    # A hot key with most of the rows, and a cold one; ids are unique.
    rows = [("hot", i) for i in range(0, 5000)] + [("cold", 7), ("cold", 3)]
    df = spark.createDataFrame(rows, "k string, id bigint")
    pieces = collect_per_key_pieces(df, ["k"], "id", range_bits=8).collect()
    assert max(r.n for r in pieces) <= 256
    hot = [i for r in sorted((r for r in pieces if r.k == "hot"), key=lambda r: r.piece) for i in r.ids]
    assert hot == list(range(5000))
    whole = {r.k: (r.n, list(r.ids)) for r in collect_per_key(df, ["k"], "id", range_bits=8).collect()}
    assert whole == {"hot": (5000, list(range(5000))), "cold": (2, [3, 7])}
