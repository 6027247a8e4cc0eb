"""Clock-hour windows and integer time buckets (UTC, epoch aligned)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = "1 hour"


def floor_div(value: Column, divisor: int) -> Column:
    """Exact floor division of a 64-bit integer column by a positive constant."""
    divisor_col = F.lit(divisor).cast("long")
    return F.call_function("div", value - F.pmod(value, divisor_col), divisor_col)
