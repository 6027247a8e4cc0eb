"""Column expressions shared by the operators.

Everything here is built from ``pyspark.sql.functions`` so it runs inside the
JVM and whole-stage code generation; there are no Python UDFs.
"""

from sockledger.functions.money import (
    amount_text,
    float_to_cents,
    ratio_to_cents,
    text_to_cents,
    unit_average,
)
from sockledger.functions.text import (
    is_integer_text,
    is_price_text,
    record_fields,
    strip_trailing_separators,
)
from sockledger.functions.time import floor_div

__all__ = [
    "amount_text",
    "float_to_cents",
    "floor_div",
    "is_integer_text",
    "is_price_text",
    "ratio_to_cents",
    "record_fields",
    "strip_trailing_separators",
    "text_to_cents",
    "unit_average",
]
