"""Properties: the money rule against a Python reference, and invariants across rules."""

from __future__ import annotations

import re
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.functions import cleaning as C
from ledgerlens.plans.inputs import Inputs

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
LIMIT = Decimal("1e18")


def money_reference(text: str | None) -> Decimal:
    if text is None:
        return Decimal("0.00")
    body = text.strip(" \t\n\r\f\v")
    if not NUMBER.fullmatch(body):
        return Decimal("0.00")
    try:
        value = Decimal(body).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return Decimal("0.00")
    return value if abs(value) < LIMIT else Decimal("0.00")


def count_reference(text: str | None) -> int:
    if text is None:
        return 0
    body = text.strip(" \t\n\r\f\v")
    if not NUMBER.fullmatch(body):
        return 0
    try:
        value = int(Decimal(body).to_integral_value(rounding=ROUND_DOWN))
    except (InvalidOperation, OverflowError):
        return 0
    return value if -(2 ** 63) <= value < 2 ** 63 else 0


digits = st.text("0123456789", min_size=1, max_size=12)
number_text = st.builds(
    lambda sign, whole, frac, exp, pad: f"{pad}{sign}{whole}{frac}{exp}{pad}",
    st.sampled_from(["", "+", "-"]), digits,
    st.one_of(st.just(""), st.builds(lambda d: "." + d, st.text("0123456789", max_size=5))),
    st.one_of(st.just(""), st.builds(lambda s, e: f"e{s}{e}", st.sampled_from(["", "+", "-"]),
                                     st.integers(0, 25))),
    st.sampled_from(["", " ", "\t"]))
junk_text = st.sampled_from(["", "NaN", "Infinity", "-", "abc", "12,500.00", "1 000 000", "1e",
                             ".", "+", "1.2.3", "０１", None])


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(number_text, junk_text), min_size=50, max_size=200))
def test_money_and_count_rules_match_reference(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = df.select(C.money("x").alias("m"), C.count_value("x").alias("c")).collect()
    assert [r.m for r in got] == [money_reference(v) for v in values]
    assert [r.c for r in got] == [count_reference(v) for v in values]


def test_cleaning_is_row_preserving_and_stable(spark, odd_dir):
    from ledgerlens.operators.cleaning import clean_transactions

    raw = Inputs(spark, odd_dir).raw("transactions")
    once = clean_transactions(raw)
    text_again = clean_transactions(once.select(
        *[F.col(c).cast("string").alias(c) if c in ("amount",) else F.col(c)
          for c in once.columns]).withColumn("created_at", F.col("created_at").cast("string")))
    assert once.count() == raw.count()
    assert sorted(map(tuple, once.collect()), key=str) == sorted(
        map(tuple, text_again.collect()), key=str)
