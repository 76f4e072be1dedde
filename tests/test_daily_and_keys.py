"""Reports on daily totals and the integrity checks, on hand-made rows."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

import pytest
from ledgerlens.operators.activity import day_over_day_change, rolling_7day_volume
from ledgerlens.operators.reviews import report_reconciliation

from .conftest import canon

MAY = [date(2025, 5, day) for day in range(1, 32)]


@pytest.fixture
def daily(spark):
    """Nothing happened on 3 and 4 May; one transaction has no time."""
    rows = [(MAY[0], 2, D("10.00")), (MAY[1], 1, D("5.50")), (MAY[4], 4, D("1.00")), (MAY[7], 1, D("100.00")),
            (None, 1, D("7.00"))]
    return spark.createDataFrame(rows, "transaction_date date, total_transactions bigint, total_amount decimal(30,2)")


def test_rolling_week_counts_calendar_days(daily):
    assert canon(rolling_7day_volume(daily).collect()) == canon([
        (MAY[0], 2, D("10.00")), (MAY[1], 3, D("15.50")), (MAY[4], 7, D("16.50")), (MAY[7], 6, D("106.50"))])


def test_change_is_from_the_calendar_day_before(daily):
    assert canon(day_over_day_change(daily).collect()) == canon([
        (MAY[0], 2, D("10.00"), None, None, None), (MAY[1], 1, D("5.50"), 2, D("10.00"), D("-4.50")),
        (MAY[4], 4, D("1.00"), None, None, None), (MAY[7], 1, D("100.00"), None, None, None)])


def test_reports_stand_beside_computed_totals(spark, daily):
    reports = spark.createDataFrame(
        [(1, datetime(2025, 5, 1), 3, D("9.00")), (2, datetime(2025, 5, 3), 1, D("2.00")), (3, None, 1, D("1.00"))],
        "id bigint, report_date timestamp_ntz, total_transactions bigint, total_amount decimal(20,2)")
    assert canon(report_reconciliation(reports, daily).collect()) == canon([
        (1, MAY[0], 3, D("9.00"), 2, D("10.00"), 1, D("-1.00")), (2, MAY[2], 1, D("2.00"), 0, D("0.00"), 1, D("2.00"))])


@pytest.fixture
def tables(spark):
    """Users 1 and 2, of whom 1 is repeated; card 12 belongs to nobody known, and one has no id."""
    def frame(rows, columns):
        return spark.createDataFrame(rows, ", ".join(f"{c} bigint" for c in columns.split()))

    return {
        "users": frame([(1,), (1,), (2,)], "id"),
        "cards": frame([(10, 1), (11, None), (12, 9), (None, 2)], "id user_id"),
        "transactions": frame([(5, 10, 11), (5, 10, 99), (5, 99, None), (2**31, None, 99)], "id from_card_id to_card_id"),
        "scheduled_payments": frame([(1, 10)], "id card_id"),
        "logs": frame([(1, 5), (2, 77), (2, 77)], "id transaction_id"),
        "reports": frame([(-2**31 - 1,), (-2**31,)], "id"),
    }
