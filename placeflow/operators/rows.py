"""Row selection on derived columns.

Filtering on a column computed from others (say, a reject reason derived
from every parsed field) lets the optimizer push the filter below the
projection by inlining the column's expression, so the parsing runs twice
and the generated code doubles.  Emitting each kept row through a 0-or-1
element generator keeps the derived columns computed once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_where(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """``df.where(condition).select(columns)``, evaluating derived columns once."""
    keep = F.coalesce(condition, F.lit(False))
    return df.select(F.inline(F.when(keep, F.array(F.struct(*columns))).otherwise(F.array())))
