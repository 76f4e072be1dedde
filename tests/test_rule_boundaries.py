"""The rules on hand-made rows that sit on both sides of every threshold.

The run time is 2025-06-01 12:00:00, so the inactivity cutoff is 2025-03-03 12:00:00.
"""

from __future__ import annotations

from datetime import date

import pytest
from ledgerlens.operators.cleaning import clean_cards, clean_transactions, clean_users
from ledgerlens.sources.extracts import EXTRACT_SCHEMAS

USERS = [(1, "500000000.00"), (2, "500000000.01"), (3, "800000000.00"), (4, "800000000.01"),
         (5, "0.00"), (6, "0.00")]
CARDS = [(10, 1, "0.00", "100.00"), (20, 2, "-0.01", "200000000.00"), (30, 3, "5.00", "200000000.00"),
         (50, 5, "0.00", "0.00"), (51, 5, "0.00", "-1.00"), (60, 6, "0.00", "0.00"),
         (61, 6, "0.00", "50.00")]
TXNS = [
    (1, 10, 20, "100.00", "failed", "2025-03-03 12:00:00"),
    (2, 10, 20, "100.01", "failed", "2025-03-03 11:00:00"),
    (3, 10, 20, "1.00", "failed", "2025-03-01 00:00:00"),
    (4, 10, 20, "1.00", "FAILED", "2025-03-01 00:00:00"),
    (5, 10, 20, "1.00", "failed", None),
    (6, 20, 10, "14000000.00", "failed", "2025-03-03 11:59:59"),
    (7, 20, 10, "14000000.01", "failed", "2025-03-01 00:00:00"),
    (8, 20, 10, "71999999.00", "success", "2025-03-01 00:00:00"),
    (9, 30, 10, "100000000.00", "pending", "2025-05-31 08:00:00"),
    (10, 61, 10, "10.00", "reversed", "2025-05-31 09:00:00"),
    (11, 61, 10, "10.00", None, "2025-05-31 10:00:00"),
    (12, 61, 50, "60.00", "reversed", "2025-05-31 11:00:00"),
    (13, 20, 10, "0.50", "failed", "2025-03-01 00:00:00"),
    (14, 20, 10, "0.50", "failed", "2025-03-01 00:00:00"),
]


@pytest.fixture(scope="module")
def tables(spark):
    users = clean_users(spark.createDataFrame(
        [(i, f"user {i}", f"u{i}@example.com", "+990000000000", b, "False", "2020-01-01")
         for i, b in USERS], EXTRACT_SCHEMAS["users"]))
    cards = clean_cards(spark.createDataFrame(
        [(i, u, "9990 **** **** 0000", "debit", b, lim, "False", "2020-01-01")
         for i, u, b, lim in CARDS], EXTRACT_SCHEMAS["cards"]))
    txns = clean_transactions(spark.createDataFrame(
        [(i, f, t, a, s, ts, "transfer", None) for i, f, t, a, s, ts in TXNS],
        EXTRACT_SCHEMAS["transactions"]))
    return users, cards, txns


def ids(df, col):
    return sorted(r[col] for r in df.collect())


def test_scheduled_payments_due_edges(spark):
    from ledgerlens.operators.cleaning import clean_scheduled_payments
    from ledgerlens.operators.reviews import scheduled_payments_due

    rows = [
        (1, 10, "100", "Monthly", "2025-05-31", "active", None),     # month end
        (2, 10, "50", "weekly ", "2025-06-03", "Active ", None),     # starts before the window
        (3, 11, "7", "once", "2025-08-01", "active", None),          # after the window
        (4, 11, "7", "ONCE", "2025-07-30", "active", None),          # last day of the window
        (5, 12, "9", "daily", "2025-07-29", "paused", None),         # not active
        (6, 12, "9", "quarterly", "2025-04-15", "active", None),
        (7, 12, "9", "yearly", "2025-07-05", "active", None),        # unknown frequency
        (8, 12, "9", "daily", "2025-07-29", "active", None),
    ]
    from ledgerlens.sources.extracts import EXTRACT_SCHEMAS

    payments = clean_scheduled_payments(spark.createDataFrame(rows, EXTRACT_SCHEMAS[
        "scheduled_payments"]))
    got = sorted((r.payment_id, str(r.due_date)) for r in scheduled_payments_due(payments).collect())
    # Payment 1 falls on 06-30 and then 07-31, the day after the window ends.
    assert got == [
        (2, "2025-07-01"), (2, "2025-07-08"), (2, "2025-07-15"), (2, "2025-07-22"),
        (2, "2025-07-29"), (4, "2025-07-30"), (6, "2025-07-15"), (8, "2025-07-29"),
        (8, "2025-07-30")]


def test_round_trips_on_made_up_transfers(spark):
    from ledgerlens.operators.activity import round_trip_transfers
    from ledgerlens.sources.extracts import EXTRACT_SCHEMAS

    cards = clean_cards(spark.createDataFrame(
        [(c, 1, "x", "debit", "0", "100", "False", None) for c in (1, 2, 3)],
        EXTRACT_SCHEMAS["cards"]))
    # Made-up transfers between cards 1, 2 and 3; card 9 does not exist.
    rows = [
        (10, 1, 2, "5", "success", "2025-01-01 23:00:00"),
        (11, 2, 1, "5", "success", "2025-01-02 22:59:59"),   # 23:59:59 later: a round trip
        (12, 2, 1, "5", "failed", "2025-01-02 23:00:00"),    # exactly 24 hours: included
        (13, 2, 1, "5", "success", "2025-01-02 23:00:01"),   # just past 24 hours
        (11, 2, 1, "5", "success", "2025-01-02 22:59:59"),   # repeated row collapses
        (14, 1, 1, "5", "success", "2025-01-01 23:30:00"),   # self transfer
        (15, 3, 9, "5", "success", "2025-01-01 10:00:00"),
        (16, 9, 3, "5", "success", "2025-01-01 11:00:00"),   # unknown card
        (17, 3, 2, "5", "success", "2025-01-03 10:00:00"),
        (18, 2, 3, "6", "success", "2025-01-03 10:00:00"),   # same time: not after
        (19, 2, 3, "7", "success", None),
    ]
    txns = clean_transactions(spark.createDataFrame(
        [(i, f, t, a, s, ts, "transfer", None) for i, f, t, a, s, ts in rows],
        EXTRACT_SCHEMAS["transactions"]))
    got = sorted((r.first_id, r.second_id, r.card_a, r.card_b)
                 for r in round_trip_transfers(txns, cards).collect())
    assert got == [(10, 11, 1, 2), (10, 12, 1, 2)]


def test_log_timeline_ties_and_untimed_events(spark):
    from ledgerlens.operators.cleaning import clean_logs
    from ledgerlens.operators.reviews import transaction_log_timeline

    logs = clean_logs(spark.createDataFrame([
        (1, 100, "created", None, "2025-01-01 10:00:00"),
        (2, 100, "settled", None, "2025-01-01 11:00:00"),
        (3, 100, "chargeback", None, "2025-01-01 11:00:00"),   # same time, larger id wins
        (3, 100, "chargeback", None, "2025-01-01 11:00:00"),   # repeated log row
        (4, 100, "declined", None, "N/A"),                     # no time: counted, never last
        (5, 200, "created", None, None),
        (6, 999, "created", None, "2025-01-01 10:00:00"),      # no such transaction
    ], EXTRACT_SCHEMAS["logs"]))
    txns = clean_transactions(spark.createDataFrame(
        [(100, 1, 2, "5", "success", "2025-01-01 09:00:00", "transfer", None),
         (200, 1, 2, "5", "success", "2025-01-01 09:00:00", "transfer", None)],
        EXTRACT_SCHEMAS["transactions"]))
    got = {r.transaction_id: (r.events, str(r.first_at), str(r.last_at), r.last_event,
                              r.has_chargeback)
           for r in transaction_log_timeline(logs, txns).collect()}
    assert got == {100: (4, "2025-01-01 10:00:00", "2025-01-01 11:00:00", "chargeback", True),
                   200: (1, "None", "None", None, False)}
