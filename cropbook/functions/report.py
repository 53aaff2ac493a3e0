"""Display functions of the daily report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_if_null(c: Column | str) -> Column:
    """A missing measure shown as 0, keeping the column's type."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(0))


def format_quantity(c: Column | str) -> Column:
    """Three decimals, no digit grouping; null prints as '0.000'."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(0)).cast("decimal(38,3)").cast("string")
