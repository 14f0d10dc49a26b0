"""Reports across days against counts made in pandas from the same rows."""

from __future__ import annotations

import pytest

from conftest import table_folder
from placeflow.plans import hot_places, place_reports


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_route_counts(spark, folder):
    root = table_folder(folder)
    routes = place_reports.route_counts(spark, root, "2026-03-05", "2026-03-05").toPandas()
    ends = hot_places.kept_endpoints(hot_places.valid_orders(spark, root, [hot_places.resolve_run_date(spark, "2026-03-05")]))
    ends = ends.select("feed", "order_id", "direction", "area", "name").toPandas()
    pairs = ends[ends.direction == "from"].drop_duplicates().merge(
        ends[ends.direction == "to"], on=["feed", "order_id"], suffixes=("", "_to")
    )
    expected = pairs.groupby(["area", "name", "name_to"], dropna=False).size()
    assert routes.order_count.sum() == len(pairs)
    assert sorted(routes.order_count) == sorted(expected)
    assert routes.groupby(["area", "from_name"], dropna=False).origin_share.sum().round(9).eq(1).all()


def test_place_name_variants(spark, sf001):
    got = place_reports.place_name_variants(spark, sf001).toPandas()
    assert len(got) and got.groupby(["area", "folded_name"], dropna=False).size().min() >= 2
    assert not got.folded_name.str.contains("[A-Z \t\u00a0\u3000]").any()
    assert not got.duplicated(["area", "name"]).any()
