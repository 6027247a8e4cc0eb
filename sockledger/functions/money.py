"""Money in exact cents.

Amounts are ``DECIMAL(38, 2)``: prices round half up to cents when they are
read, and every sum stays exact.  Averages are reported both as doubles and,
for messages, rounded half up to cents from the exact ratio.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sockledger.schemas import MONEY


def text_to_cents(text: Column) -> Column:
    """Decimal text to cents, rounding half up (null when it does not parse)."""
    return text.try_cast(MONEY)


def float_to_cents(value: Column) -> Column:
    """A 32-bit price to cents, rounding half up; null for NaN and infinities."""
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(finite, value.try_cast(MONEY))


def amount_text(amount: Column) -> Column:
    """Two decimals, ``.`` separator, no digit grouping, ``-`` before negatives."""
    return amount.cast(MONEY).cast("string")


def unit_average(spend: Column, units: Column) -> Column:
    """Spend per unit as a double; null when no units were bought."""
    return F.when(units != 0, spend.cast("double") / units.cast("double"))


def ratio_to_cents(spend: Column, units: Column) -> Column:
    """``spend / units`` rounded half up (away from zero) to cents, exactly.

    The quotient is formed on whole cents without a remainder, so no
    intermediate rounding can move a value across a half-cent boundary.  Null
    when ``units`` is 0.
    """
    whole = lambda value: value.cast("decimal(38,0)")
    twice = whole(F.abs(units.cast("bigint")) * 2)
    doubled = whole(F.abs(spend) * 200) + twice / 2
    cents = whole((doubled - doubled % F.when(twice != 0, twice)) / F.when(twice != 0, twice))
    sign = F.when((spend < 0) == (units < 0), F.lit(1)).otherwise(F.lit(-1))
    return (cents * sign / 100).cast(MONEY)
