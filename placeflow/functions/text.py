"""Parsing of numbers and fields held as text.

Feeds and line files carry numbers as free text.  A value counts as a number
when it is decimal text with an optional sign, point and exponent, or one of
``nan``, ``inf``, ``infinity`` in any case, with surrounding ASCII white
space allowed.  Spark's own cast is wider (it also takes ``1.5d`` and
``0x1p3``), so every cast here is guarded by a pattern first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, LF, CR, vertical tab, form feed.
ASCII_SPACE = r"[ \t\n\r\x0B\f]"

NUMBER_PATTERN = (
    rf"^{ASCII_SPACE}*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    rf"|(?i:nan|inf|infinity)){ASCII_SPACE}*\z"
)
INTEGER_PATTERN = rf"^{ASCII_SPACE}*[+-]?[0-9]+{ASCII_SPACE}*\z"


def strip_ascii(c: Column) -> Column:
    """Remove leading and trailing ASCII white space (Unicode spaces stay)."""
    return F.regexp_replace(c, rf"^{ASCII_SPACE}+|{ASCII_SPACE}+\z", "")


def is_number_text(c: Column) -> Column:
    """True when ``c`` is number text; false for NULL."""
    return F.coalesce(c.rlike(NUMBER_PATTERN), F.lit(False))


def to_double(c: Column) -> Column:
    """The double value of number text, NULL for anything else.

    Once the pattern has accepted the text, Spark's correctly rounded cast
    reads it, including ``nan``, ``inf`` and ``infinity`` in any case; the
    only form it refuses is a signed ``nan``, which is still NaN.  Padding
    the cast does not strip itself (vertical tab, form feed) is stripped
    first on that rare path.
    """
    return F.when(
        is_number_text(c),
        F.coalesce(
            c.try_cast("double"),
            strip_ascii(c).try_cast("double"),
            F.when(F.lower(c).contains("nan"), F.lit(float("nan"))),
        ),
    )


def to_long(c: Column) -> Column:
    """The bigint value of integer text (white space and sign allowed), else NULL.

    Values outside the 64-bit range are NULL as well.
    """
    return F.when(
        F.coalesce(c.rlike(INTEGER_PATTERN), F.lit(False)),
        strip_ascii(c).try_cast("bigint"),
    )


def to_int(c: Column) -> Column:
    """As :func:`to_long`, for 32-bit integers."""
    return F.when(
        F.coalesce(c.rlike(INTEGER_PATTERN), F.lit(False)),
        strip_ascii(c).try_cast("int"),
    )


def field(parts: Column, index: int) -> Column:
    """Zero-based element of a split array, NULL when it is absent."""
    return F.get(parts, index)


def split_all(c: Column, separator: str) -> Column:
    """Split at every occurrence of a literal separator, keeping empty pieces."""
    return F.split(c, "\\" + separator if separator in r"|\.^$*+?()[]{}" else separator, -1)
