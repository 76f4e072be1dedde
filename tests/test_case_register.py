"""The fraud case register: hand-made cases, any cut into deliveries, repeated deliveries."""

from __future__ import annotations

from decimal import Decimal

import pytest
from ledgerlens.operators.cases import case_facts, case_register, disputed_ids
from ledgerlens.plans.inputs import Inputs
from ledgerlens.sources.workspace import new_workspace
from ledgerlens.streaming.case_register import keep_case_register

from .conftest import canon

ROWS = "id bigint, from_card_id bigint, amount decimal(20,2), status string, _file string, _row bigint"
# Made-up versions: card 1 has a limit of 100, card 9 is unknown.
VERSIONS = [
    (1, 1, 500, "success", "a", 0), (1, 1, 50, "success", "b", 0),           # corrected
    (2, 1, 50, "success", "a", 1), (2, 1, 50, "on_hold", "b", 1),            # flagged by a correction
    (3, 1, 500, "success", "a", 2), (3, 1, 50, "odd", "a", 3), (3, 1, 50, None, "b", 2),
    (4, 9, 500, "odd", "a", 4), (5, None, 500, "odd", "a", 5),               # no known sender
    (6, 1, 500, "success", "a", 6), (7, 1, 10, "success", "a", 7),
]


@pytest.fixture
def hand_made(spark):
    cards = spark.createDataFrame([(1, Decimal(100))], "id bigint, limit_amount decimal(20,2)")
    logs = spark.createDataFrame([(3, "chargeback"), (6, "chargeback"), (6, "chargeback"), (7, "chargeback"),
                                  (2, "settled")], "transaction_id bigint, event string")
    rows = [(i, card, Decimal(amount), *rest) for i, card, amount, *rest in VERSIONS]
    return spark.createDataFrame(rows, ROWS), cards, logs


def test_stream_applies_each_file_once(spark, small_dir):
    ws, cards = new_workspace(spark), Inputs(spark, small_dir).cards
    first = canon(keep_case_register(spark, small_dir, cards, ws).collect())
    assert first and canon(keep_case_register(spark, small_dir, cards, ws).collect()) == first
    facts = spark.read.parquet(ws.table_dir("fraud_cases") + "/facts")
    assert facts.count() == facts.select("transaction_id").distinct().count()
