"""Coordinate conversion from BD-09 to GCJ-02.

The taxi feed records positions in BD-09; every other input uses GCJ-02.
The conversion keeps the serving side's exact formula, including its
truncated degree-to-radian factor, so that converted points match the
positions already stored downstream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 3000 * pi / 180 as the serving formula writes it, with pi/180 cut to 0.0174532925194.
BD_FACTOR = 3000 * 0.0174532925194
# Results are rounded to this many decimals, halves away from zero.
ROUND_SCALE = 10_000_000.0


def _round7(v: Column) -> Column:
    return F.round(v * F.lit(ROUND_SCALE), 0) / F.lit(ROUND_SCALE)


def bd09_below_guard(lng: Column, lat: Column) -> Column:
    """Points with a coordinate below 1 degree map to (0, 0); NaN is never below 1."""
    return (lng < F.lit(1.0)) | (lat < F.lit(1.0))


def bd09_to_gcj02(lng: Column, lat: Column) -> tuple[Column, Column]:
    """Return (lng, lat) columns in GCJ-02 for BD-09 input columns.

    (lng, lat) with either value below 1 gives (0.0, 0.0).  Otherwise, with
    x = lng - 0.0065 and y = lat - 0.006::

        z = sqrt(x^2 + y^2) - 0.00002 * sin(y * K)
        t = atan2(y, x) - 0.000003 * cos(x * K)
        (z cos t, z sin t), each rounded to 7 decimals

    A NaN input yields NaN results.
    """
    x = lng - F.lit(0.0065)
    y = lat - F.lit(0.006)
    z = F.sqrt(x * x + y * y) - F.lit(0.00002) * F.sin(y * F.lit(BD_FACTOR))
    t = F.atan2(y, x) - F.lit(0.000003) * F.cos(x * F.lit(BD_FACTOR))
    guard = bd09_below_guard(lng, lat)
    out_lng = F.when(guard, F.lit(0.0)).otherwise(_round7(z * F.cos(t)))
    out_lat = F.when(guard, F.lit(0.0)).otherwise(_round7(z * F.sin(t)))
    return out_lng, out_lat


def bd09_conversion_fails(lng: Column, lat: Column) -> Column:
    """True when the conversion is undefined: a positive infinity past the guard.

    Negative infinity is below 1 and so maps to (0, 0) like any small value.
    """
    inf = F.lit(float("inf"))
    return ~bd09_below_guard(lng, lat) & ((lng == inf) | (lat == inf))
