"""The coordinate override list ("white list").

Each line is tab-separated: editor, area, place name, category, lng, lat.
Only area, name, lng and lat matter.  A line is valid when it has at least
six fields, the area is integer text and both coordinates are numbers; the
last valid line per (area, name) in file order is the correction in force.
Overrides correct positions and never filter rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeflow.functions.text import to_double, to_long
from placeflow.operators.keyed import last_per_key
from placeflow.operators.rows import rows_where

OVERRIDE_COLUMNS = ["area", "name", "lng", "lat", "line_id"]


def check_override_lines(lines: DataFrame) -> DataFrame:
    """Every line with its typed fields and ``reason`` (NULL when valid).

    Reasons, first failing test first: 'area', 'name', 'lng', 'lat'.
    """
    f = F.split(F.col("line"), "\t", -1)
    area, name = to_long(F.get(f, 1)), F.get(f, 2)
    lng, lat = to_double(F.get(f, 4)), to_double(F.get(f, 5))
    reason = (
        F.when(area.isNull(), F.lit("area"))
        .when(name.isNull(), F.lit("name"))
        .when(lng.isNull(), F.lit("lng"))
        .when(lat.isNull(), F.lit("lat"))
    )
    return lines.select(
        "line_id", "line",
        area.alias("area"), name.alias("name"), lng.alias("lng"), lat.alias("lat"),
        reason.alias("reason"),
    )


def read_overrides(lines: DataFrame) -> DataFrame:
    """One correction per (area, name): the valid line with the highest line_id."""
    valid = rows_where(check_override_lines(lines), F.col("reason").isNull(), OVERRIDE_COLUMNS)
    return last_per_key(valid, ["area", "name"], "line_id").select(
        *OVERRIDE_COLUMNS
    )


def override_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot be used, with the first failing test."""
    return rows_where(check_override_lines(lines), F.col("reason").isNotNull(), ["line_id", "line", "reason"])
