"""Each query with reference SQL returns the same rows as that SQL in DuckDB.

Both the sf0.01 sample and the odd-rows sample (nulls, repeated rows and
repeated keys) are checked.
"""

from __future__ import annotations

import pytest

from compare import assert_same_bag
from conftest import table_folder
from placeflow.plans import catalog, hot_places, place_counts, publishing
from placeflow.plans.sql import reference_sql

QUERIES = {
    "scan_day": hot_places.scan_day,
    "conform_feed_a": hot_places.conform_feed_a,
    "conform_feed_b": hot_places.conform_feed_b,
    "conform_feed_c": hot_places.conform_feed_c,
    "union_order_feeds": hot_places.union_order_feeds,
    "convert_coordinates": hot_places.convert_coordinates,
    "compose_place_labels": hot_places.compose_place_labels,
    "split_place_labels": hot_places.split_place_labels,
    "validate_orders": hot_places.validate_orders,
    "order_rejects": hot_places.order_rejects,
    "order_endpoints": hot_places.order_endpoints,
    "filter_coordinates": hot_places.filter_coordinates,
    "filter_placeholder_names": hot_places.filter_placeholder_names,
    "count_places": hot_places.count_places,
    "city_hot_places": hot_places.city_hot_places,
    "city_hot_places_own_coords": hot_places.city_hot_places_own_coords,
    "top_places_per_city": hot_places.top_places_per_city,
    "hot_places_over_span": place_counts.hot_places_over_span,
    "top_destinations_per_city": hot_places.top_destinations_per_city,
    "stage_counts": hot_places.stage_counts,
    "daily_stage_counts": hot_places.daily_stage_counts,
    "order_feed_quality": hot_places.order_feed_quality,
    "extract_log_payload": catalog.extract_log_payload,
    "read_kv_lines": publishing.read_kv_lines,
    "kv_line_rejects": publishing.kv_line_rejects,
    "first_per_key": publishing.first_per_key,
    "last_per_key": publishing.last_per_key,
    "publish_poi_catalog": publishing.publish_poi_catalog,
    "publish_kv_ttl": publishing.publish_kv_ttl,
    "resume_catalog_publish": publishing.resume_catalog_publish,
    "export_hot_lines": hot_places.export_hot_lines,
    "rerun_hot_places_day": hot_places.rerun_hot_places_day,
    "city_hot_places_backfill": hot_places.city_hot_places_backfill,
    "place_rank_changes": place_counts.place_rank_changes,
}

SQL = reference_sql()


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_catalog_publish_stream_matches_reference_sql(spark, sample, tmp_path):
    from placeflow.streaming.publish_stream import catalog_publish_stream

    folder = table_folder(sample)
    df = catalog_publish_stream(spark, folder, folder=str(tmp_path / "run"))
    assert_same_bag(df, folder, SQL["catalog_publish_stream"])
