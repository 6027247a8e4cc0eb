"""The scan filter for valid records agrees with the ordered reject checks."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sockledger.functions.text import is_valid_record
from sockledger.operators.records import reject_reason

# Made-up field texts for the test, covering good and broken numbers and texts.
TOKENS = ["7", "-3", "0", "x12", " 12", "12 ", "2.50", "3,50", "1.005", "-0.5", "2.5",
          "9223372036854775807", "9223372036854775808", "2147483648", "-2147483648",
          "", "Quintal Co.", "crew", "knée-high", 'say "hi"', "123456789012345678.9",
          "1234567890123456789.0", "a\nb", "5.", ".5"]

record = st.lists(st.sampled_from(TOKENS), min_size=0, max_size=8).map(";".join)
values = st.lists(st.one_of(record, record.map(lambda v: v + ";"), record.map(lambda v: v + ";;"),
                            st.none()), min_size=50, max_size=200)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values)
def test_valid_filter_matches_reject_checks(spark, batch):
    df = spark.createDataFrame([(v,) for v in batch], "value string")
    rows = df.select(is_valid_record(F.col("value")).alias("ok"),
                     reject_reason(F.col("value")).alias("reason"), "value").collect()
    for row in rows:
        assert row["ok"] == (row["reason"] is None), (row["value"], row["reason"])


def test_known_records(spark):
    cases = {
        "7;2;Ventrix Lda (old);knée-high;1.78;2": None,
        "7;2;a;b;1.78;2;": None,
        "7;2;a;b;1.78;": "field_count",
        "7;2;a;b;1.78;2.5": "bad_qty",
        "x7;2;a;b;1.78;2": "bad_item_id",
        " 7;2;a;b;1.78;2": "bad_item_id",
        "7;x;a;b;1.78;2": "bad_supplier_id",
        "7;2;a;b;3,50;2": "bad_price",
        "7;2;a;b;1.78;2;x": "field_count",
        "7;2;a;b;1.78;2147483648": "bad_qty",
        "": "field_count",
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "value string")
    got = {r["value"]: r["reason"] for r in df.select("value", reject_reason(F.col("value")).alias("reason")).collect()}
    assert got.pop(None) == "field_count"
    assert got == cases
