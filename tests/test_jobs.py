"""Writing jobs, backfills and streams agree with the single-day queries."""

from __future__ import annotations

import datetime as dt
import os

from compare import bag
from pyspark.sql import functions as F
from placeflow.plans import catalog, hot_places, place_counts, publishing
from placeflow.sinks.snapshot import read_lines, write_lines
from placeflow.streaming.catalog_stream import poi_catalog_stream

DAYS = [dt.date(2026, 3, d) for d in (1, 5, 14)]
KEY_COLS = ["direction", "area", "rank", "name", "order_count"]


def _ranked_without_ties(df):
    return bag(df.select(*KEY_COLS).collect())


def test_backfill_equals_each_day(spark, sf001, tmp_path):
    out = str(tmp_path / "hot")
    back = hot_places.city_hot_places_backfill(spark, sf001, "2026-03-01", "2026-03-14", out_root=out)
    for day in DAYS:
        one = back.where(back.run_date == day).drop("run_date")
        assert bag(one.collect()) == bag(hot_places.city_hot_places(spark, sf001, day).collect())
        assert os.path.isdir(f"{out}/{day.strftime('%Y%m%d')}.from")


def test_written_lines_match_export(spark, sf001, tmp_path):
    out = str(tmp_path / "hot")
    day = dt.date(2026, 3, 5)
    report = hot_places.run_city_hot_places(spark, sf001, out, [day])
    lines = read_lines(spark, f"{out}/20260305.to").collect()
    want = hot_places.export_hot_lines(spark, sf001, day).where("direction = 'to'").select("line").collect()
    assert sorted(r.line for r in lines) == sorted(r.line for r in want)
    counts = hot_places.stage_counts(spark, sf001, day).first()
    assert (report.valid_orders, report.from_kept, report.to_kept) == tuple(counts)


def test_rerun_replaces_the_day(spark, sf001, tmp_path):
    out = str(tmp_path / "hot")
    day = dt.date(2026, 3, 5)
    # An earlier run for another day and a stale file for this day.
    hot_places.run_city_hot_places(spark, sf001, out, [dt.date(2026, 3, 6)])
    write_lines(spark.range(3).select(F.lit("left by an earlier run").alias("line")), f"{out}/20260305.from")
    again = hot_places.rerun_hot_places_day(spark, sf001, day, out_root=out)
    assert bag(again.collect()) == bag(hot_places.city_hot_places(spark, sf001, day).collect())
    lines = hot_places.export_hot_lines(spark, sf001, day).where("direction = 'from'").select("line")
    assert bag(read_lines(spark, f"{out}/20260305.from").collect()) == bag(lines.collect())
    assert read_lines(spark, f"{out}/20260306.from").count() > 0
    # The returned rows are read from the day's output itself, so damage to it shows.
    assert again.inputFiles() and all("/20260305.places/" in f for f in again.inputFiles())


def test_day_without_orders_writes_empty_folders(spark, sf001, tmp_path):
    out = str(tmp_path / "hot")
    day = dt.date(2030, 1, 1)
    hot_places.run_city_hot_places(spark, sf001, out, [day])
    assert read_lines(spark, f"{out}/20300101.from").count() == 0


def test_span_counts_sum_the_days(spark, sf001):
    span = place_counts.hot_places_over_span(spark, sf001, "2026-03-05", "2026-03-06", k=100000)
    one = hot_places.count_places(spark, sf001, "2026-03-05")
    two = hot_places.count_places(spark, sf001, "2026-03-06")
    total = {}
    for r in one.collect() + two.collect():
        k = (r.direction, r.area, r.name)
        total[k] = total.get(k, 0) + r.order_count
    assert {(r.direction, r.area, r.name): r.order_count for r in span.collect()} == total


def test_streams_keep_their_state_on_disk(spark, sf001, tmp_path):
    before = dict(spark.conf.getAll)
    poi_catalog_stream(spark, sf001, folder=str(tmp_path / "c"))
    assert dict(spark.conf.getAll) == before
    kept = {f.suffix for f in (tmp_path / "c/checkpoint/state").rglob("*") if f.is_file()}
    assert kept & {".zip", ".changelog"} and ".delta" not in kept


def test_poi_catalog_stream_equals_backfill(spark, sf001, tmp_path):
    streamed = poi_catalog_stream(spark, sf001, folder=str(tmp_path / "c"))
    back = catalog.poi_catalog_backfill(spark, sf001, out_root=str(tmp_path / "b"))
    assert sorted((r.run_date, r.key) for r in streamed.collect()) == sorted((r.run_date, r.key) for r in back.collect())
    again = poi_catalog_stream(spark, sf001, folder=str(tmp_path / "c"))
    assert again.count() == streamed.count()


def test_store_merge_keeps_latest_load(spark, sf001, tmp_path):
    merged = {r.key: r for r in catalog.catalog_store_merge(spark, sf001).collect()}
    back = catalog.poi_catalog_backfill(spark, sf001, out_root=str(tmp_path / "b")).collect()
    last = {}
    for r in back:
        last[r.key] = max(last.get(r.key, r.run_date), r.run_date)
    assert {k: v.last_load_date for k, v in merged.items()} == last
    assert all(v.expires_on == v.last_load_date + dt.timedelta(days=90) for v in merged.values())


def test_daily_merges_equal_one_merge_of_all_days(spark, sf001, tmp_path):
    days = [dt.date(2026, 3, d) for d in (1, 2, 5)]
    want = bag(catalog.latest_loads(spark, sf001, days).collect())
    for day in days:
        merged = catalog.run_catalog_store_merge(spark, sf001, str(tmp_path), [day])
    assert bag(merged.collect()) == want
    # An early day loaded again does not replace what later days loaded.
    assert bag(catalog.run_catalog_store_merge(spark, sf001, str(tmp_path), days[:1]).collect()) == want


def test_daily_catalog_to_store(spark, sf001, tmp_path):
    state = catalog.daily_catalog_to_store(spark, sf001, out_root=str(tmp_path / "poi"))
    daily = {r.key: r.value for r in catalog.daily_poi_catalog(spark, sf001).collect()}
    got = {r.key: (r.value, r.ttl_seconds) for r in state.collect()}
    assert got == {k: (v, 7776000) for k, v in daily.items() if "\t" not in k}


def test_publish_batched_writes_each_key_once(spark, sf001):
    writes = publishing.publish_kv_batched(spark, sf001).collect()
    keys = [r.key for r in writes]
    assert len(keys) == len(set(keys))
    per_batch = {}
    for r in writes:
        per_batch[r.batch] = per_batch.get(r.batch, 0) + 1
    assert max(per_batch.values()) <= 180
    last = {r.key: r.value for r in publishing.last_per_key(spark, sf001).collect()}
    assert {r.key: r.value for r in writes} == last


def test_place_rank_changes_match_the_two_days(spark, sf001):
    day, before = dt.date(2026, 3, 5), dt.date(2026, 3, 4)
    changes = place_counts.place_rank_changes(spark, sf001, day, k=20).collect()
    today = {(r.direction, r.area, r.name): r.rank for r in hot_places.city_hot_places(spark, sf001, day, k=20).collect()}
    prior = {(r.direction, r.area, r.name): r.rank for r in hot_places.city_hot_places(spark, sf001, before, k=20).collect()}
    got = {(r.direction, r.area, r.name): (r.rank, r.previous_rank, r.change, r.rank_gain) for r in changes}
    want = {}
    for key in set(today) | set(prior):
        t, p = today.get(key), prior.get(key)
        change = "entered" if p is None else "left" if t is None else "stayed"
        want[key] = (t, p, change, None if t is None or p is None else p - t)
    assert got == want


def test_approx_distinct_places_within_five_percent(spark, sf001):
    from pyspark.sql import functions as F

    est = hot_places.approx_distinct_places_per_city(spark, sf001)
    exact = (
        hot_places.valid_orders(spark, sf001, None)
        .groupBy("run_date", "area")
        .agg(F.count_distinct("to_name").alias("exact"))
    )
    rows = est.join(exact, [est.run_date == exact.run_date, est.area.eqNullSafe(exact.area)], "full_outer").collect()
    assert rows and all(r.places_estimate is not None and r.exact is not None for r in rows)
    assert all(abs(r.places_estimate - r.exact) <= 0.05 * r.exact for r in rows)
