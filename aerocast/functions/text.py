"""Numbers held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written with a point (or no fraction), optional sign and blanks.
POINT_DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_point_decimal(c) -> Column:
    """Text such as ``'2.4'`` to DOUBLE; null, empty, ``'n/d'`` or a decimal comma give null."""
    c = _col(c)
    return F.when(c.rlike(POINT_DECIMAL_PATTERN), F.trim(c).try_cast("double"))


def parse_coordinate(c) -> Column:
    """Hand-typed coordinate text to DOUBLE: trimmed, a decimal comma read as a point."""
    c = F.regexp_replace(F.trim(_col(c)), ",", ".")
    return parse_point_decimal(c)


def trim_space(col: str) -> Column:
    """Text without any kind of white space at either end."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")
