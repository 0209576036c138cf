"""Array helpers that behave the same whatever the session's ANSI setting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def length_or_zero(c) -> Column:
    """Number of elements; 0 for a null array (``size`` alone gives -1 or null by setting)."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c))


def last_element(c) -> Column:
    """Last element, or null for a null or empty array."""
    c = _col(c)
    return F.get(c, F.size(c) - 1)
