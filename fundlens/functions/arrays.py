"""Array helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_length0(arr: Column) -> Column:
    """Array length with NULL read as 0 (the same in ANSI and legacy mode)."""
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))
