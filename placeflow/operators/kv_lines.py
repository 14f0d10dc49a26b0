"""Key-value load lines: ``key<TAB>value``.

A line is stripped of leading and trailing ASCII white space and split at
every tab; exactly two fields make an entry, anything else is dropped (and
available as a reject).  Inner spaces and empty inner fields stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeflow.functions.text import strip_ascii


def _fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_f", F.split(strip_ascii(F.col("line")), "\t", -1))


def read_kv_lines(lines: DataFrame) -> DataFrame:
    """line_id, key, value for every line with exactly two fields."""
    return (
        _fields(lines)
        .where(F.size("_f") == 2)
        .select("line_id", F.get("_f", 0).alias("key"), F.get("_f", 1).alias("value"))
    )


def kv_line_rejects(lines: DataFrame) -> DataFrame:
    """line_id, the original line and its field count, for every line that is dropped."""
    return (
        _fields(lines)
        .where(F.size("_f") != 2)
        .select("line_id", "line", F.size("_f").cast("int").alias("fields"))
    )
