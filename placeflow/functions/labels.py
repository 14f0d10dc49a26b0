"""Place labels.

A place label is one string: the place name alone, or ``address|name``.
Feeds A and B carry labels; feed C carries address and name apart and its
labels are composed here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_SEPARATOR = "|"

# Names the client app sends instead of a real place: current location,
# selected location, test origin, test destination.
PLACEHOLDER_NAMES = ("当前位置", "所选位置", "测试出发地", "测试目的地")


def compose_label(address: Column, name: Column) -> Column:
    """``name`` when the address is blank (only U+0020 counts), else ``address|name``.

    A NULL part is left out of the join, so a NULL address gives the name, a
    NULL name gives the address and both NULL give ''.  A blank address with
    a NULL name gives NULL.  Nothing is trimmed in the result.
    """
    return F.when(F.trim(address) == F.lit(""), name).otherwise(
        F.concat_ws(LABEL_SEPARATOR, address, name)
    )


def split_label(label: Column) -> tuple[Column, Column, Column]:
    """Return (name, address, valid) for a label.

    One part gives (part, ''); two parts give (second, first).  A NULL label
    or one with two or more separators is invalid and gives NULL name and
    address.  Nothing is trimmed.
    """
    parts = F.split(label, r"\|", -1)
    n = F.size(parts)
    valid = label.isNotNull() & (n <= F.lit(2))
    name = F.when(valid & (n == 1), F.get(parts, 0)).when(valid, F.get(parts, 1))
    address = F.when(valid & (n == 1), F.lit("")).when(valid, F.get(parts, 0))
    return name, address, F.coalesce(valid, F.lit(False))


def is_placeholder_name(name: Column) -> Column:
    """True for an exact placeholder name; a name with extra text or spaces is real."""
    return F.coalesce(name.isin(*PLACEHOLDER_NAMES), F.lit(False))
