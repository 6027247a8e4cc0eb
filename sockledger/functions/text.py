"""Positional record text: splitting and validating fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Field separator of the order records.
SEPARATOR = ";"

# Java regular expressions; \A and \z anchor at the very ends of the text, so a
# trailing newline does not slip through the way it would with ^ and $.
INTEGER_TEXT = r"\A-?[0-9]+\z"
PRICE_TEXT = r"\A-?[0-9]{1,18}(\.[0-9]+)?\z"
TRAILING_SEPARATORS = r";+\z"
# A whole valid record: two integers, two free texts, a price, an integer, then
# any number of trailing separators.
VALID_RECORD = r"\A-?[0-9]+;-?[0-9]+;[^;]*;[^;]*;-?[0-9]{1,18}(\.[0-9]+)?;-?[0-9]+;*\z"


def strip_trailing_separators(value: Column) -> Column:
    """Remove every trailing ``;`` (a trailing separator does not add a field)."""
    return F.regexp_replace(value, TRAILING_SEPARATORS, "")


def record_fields(value: Column) -> Column:
    """Split a record into its fields; empty fields are kept."""
    return F.split(strip_trailing_separators(value), SEPARATOR, -1)


def is_integer_text(text: Column, cast_to: str) -> Column:
    """Digits with an optional minus sign, no blanks, that fit ``cast_to``."""
    return F.coalesce(text.rlike(INTEGER_TEXT) & text.try_cast(cast_to).isNotNull(),
                      F.lit(False))


def is_valid_record(value: Column) -> Column:
    """Whether a record is a valid order: one pattern match plus range checks.

    Equivalent to passing every check of the reject reasons, but cheap enough to
    run as a scan filter: one regular expression over the text, and the three
    integer fields cut out with ``substring_index`` for their range checks.
    """
    def field(n: int) -> Column:
        return F.substring_index(F.substring_index(value, SEPARATOR, n), SEPARATOR, -1)

    return (F.coalesce(value.rlike(VALID_RECORD), F.lit(False))
            & field(1).try_cast("bigint").isNotNull()
            & field(2).try_cast("bigint").isNotNull()
            & field(6).try_cast("int").isNotNull())


def is_price_text(text: Column) -> Column:
    """A plain decimal number with at most 18 digits before the point."""
    return F.coalesce(text.rlike(PRICE_TEXT), F.lit(False))
