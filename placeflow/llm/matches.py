"""Positions of regular expression matches, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All leftmost non-overlapping matches, as an array of (start, end, value) structs.

    Positions are code points, the end is exclusive, and ``value`` is the text
    of ``group``.  Matches must not be empty.  A text without a match is only
    searched once.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.transform(whole, F.char_length).alias("length"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    start = F.struct(
        F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("found")
    )

    def add(so_far: Column, piece: Column) -> Column:
        begin = so_far["at"] + F.char_length(piece["gap"])
        end = begin + piece["length"]
        one = F.struct(begin.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(so_far["found"], one).alias("found"))

    # The last gap has no match after it.
    found = F.aggregate(F.slice(pieces, 1, F.size(whole)), start, add, lambda s: s["found"])
    return F.when(text.rlike(pattern), found).otherwise(start["found"])
