"""Lenient number reading for upstream feeds that send counts as numbers or text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON integer (read as its digits) or text holding a decimal integer.
_DECIMAL_INTEGER = r"^[+-]?[0-9]+$"


def loose_int(text: Column) -> Column:
    """An integer from a field read as text; NULL for anything but a decimal integer."""
    return F.when(text.rlike(_DECIMAL_INTEGER), text.try_cast("int"))
