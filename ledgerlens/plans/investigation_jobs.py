"""Jobs for investigators and analysts over one data folder."""

from __future__ import annotations

import secrets
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import breaks, customers, drift, history, pseudonyms, tracing
from ledgerlens.plans.cleaning_jobs import latest_transactions
from ledgerlens.plans.customer_jobs import merchant_settlement_job
from ledgerlens.plans.inputs import Inputs
from ledgerlens.sources.sinks import table_replace
from ledgerlens.sources.workspace import new_workspace

SECRET_CONF = "spark.ledgerlens.pseudonyms.secret"


def pseudonymised_extract_job(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Write copies of users, cards and transactions without personal data; return the last.

    Copies made with one ``secret``, by default the session's setting ``SECRET_CONF``, join with
    each other. Without a secret, this run's copies only join among themselves.
    """
    inp, ws = Inputs(spark, data_dir), new_workspace(spark)
    names = pseudonyms.Pseudonyms(spark, secret or spark.conf.get(SECRET_CONF, None) or secrets.token_hex(32))
    copies = {"users": pseudonyms.pseudonymised_users(inp.users, names),
              "cards": pseudonyms.pseudonymised_cards(inp.cards, names),
              "transactions": pseudonyms.pseudonymised_transactions(inp.transactions, inp.cards, names)}
    written = {name: table_replace(copy, ws.table_dir(f"pseudonymised_{name}"), f"pseudonymised_{name}", ws.database)
               for name, copy in copies.items()}
    return written["transactions"]


def balance_before_chargeback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per disputed transaction, whether the receiving card still held the money."""
    merged = latest_transactions(spark, data_dir, ("from_card_id", "to_card_id", "amount", "status", "created_at"))
    return tracing.balance_before_chargeback(merged, Inputs(spark, data_dir).logs)


def card_history_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment, what was known about the sending card just before it."""
    return history.card_history_features(latest_transactions(spark, data_dir), Inputs(spark, data_dir).logs)


def payment_rings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money that returns to its first card through two to four others."""
    merged = latest_transactions(spark, data_dir, ("from_card_id", "to_card_id", "amount", "created_at"))
    return tracing.payment_rings(merged, Inputs(spark, data_dir).cards, new_workspace(spark))


def misspelt_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer names that differ by typing errors only."""
    return customers.misspelt_customers(Inputs(spark, data_dir).users)


def extract_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the transactions that changed from one month to the next.

    The months' summaries are stored, and compared without the transactions.
    """
    ws = new_workspace(spark)
    summaries = table_replace(drift.month_summary(Inputs(spark, data_dir).transactions),
                              ws.table_dir("month_summary"), "month_summary", ws.database)
    return drift.extract_drift(summaries)


def merchant_volume_breaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of steady daily payments per merchant card from 2024 to June 2025."""
    return breaks.merchant_volume_breaks(merchant_settlement_job(spark, data_dir), date(2024, 1, 1),
                                         date(2025, 6, 30))
