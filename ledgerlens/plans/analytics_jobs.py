"""Jobs for the activity, review and case reports over one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import activity as A
from ledgerlens.operators import reviews as V
from ledgerlens.operators import rules as R
from ledgerlens.operators.stats import robust_outliers
from ledgerlens.plans.inputs import Inputs
from pyspark.sql import functions as F


def vip_flag_mismatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.vip_flag_mismatch(Inputs(spark, data_dir).users)


def blocked_flag_mismatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.blocked_flag_mismatch(Inputs(spark, data_dir).cards)


def users_without_cards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return A.users_without_cards(inp.users, inp.cards)


def card_daily_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.card_daily_volume(Inputs(spark, data_dir).transactions)


def card_pair_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.card_pair_volume(Inputs(spark, data_dir).transactions)


def round_trip_transfers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return A.round_trip_transfers(inp.transactions, inp.cards)


def self_transfers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return A.self_transfers(inp.transactions, inp.cards)


def dormant_cards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return A.dormant_cards(inp.cards, inp.transactions)


def card_limit_utilisation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return A.card_limit_utilisation(inp.cards, inp.transactions)


def net_flow_by_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return A.net_flow_by_user(inp.users, inp.cards, inp.transactions)


def user_monthly_statement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return A.user_monthly_statement(inp.users, inp.cards, inp.transactions)


def user_activity_span_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return A.user_activity_span(inp.users, inp.cards, inp.transactions)


def monthly_active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return A.monthly_active_users(inp.cards, inp.transactions)


def top_spenders_ranked_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return A.top_spenders_ranked(inp.users, inp.cards, inp.transactions)


def top_receiving_cards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_receiving_cards(Inputs(spark, data_dir).transactions)


def running_card_net_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return A.running_card_net_flow(inp.transactions, inp.cards)


def daily_status_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.daily_status_breakdown(Inputs(spark, data_dir).transactions)


def volume_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.volume_rollup(Inputs(spark, data_dir).transactions)


def hourly_failure_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.hourly_failure_rate(Inputs(spark, data_dir).transactions)


def transaction_type_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.transaction_type_mix(Inputs(spark, data_dir).transactions)


def rolling_7day_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.rolling_7day_volume(R.daily_summary(Inputs(spark, data_dir).transactions))


def day_over_day_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.day_over_day_change(R.daily_summary(Inputs(spark, data_dir).transactions))


def fraud_reason_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return A.fraud_reason_daily(R.fraud_signals(inp.transactions, inp.cards))


def transaction_log_timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return V.transaction_log_timeline(inp.logs, inp.transactions)


def status_log_mismatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return V.status_log_mismatch(inp.logs, inp.transactions)


def chargeback_rate_by_reason_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return V.chargeback_rate_by_reason(inp.transactions, inp.cards, inp.logs)


def report_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return V.report_reconciliation(inp.reports, R.daily_summary(inp.transactions))


def scheduled_payments_due_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.scheduled_payments_due(Inputs(spark, data_dir).scheduled_payments)


def scheduled_payment_shortfall_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return V.scheduled_payment_shortfall(V.scheduled_payments_due(inp.scheduled_payments),
                                         inp.cards)


def payments_on_blocked_cards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return V.payments_on_blocked_cards(inp.scheduled_payments, inp.cards, inp.users)


def blocked_user_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return V.blocked_user_report(inp.users, inp.cards, inp.transactions)


def user_risk_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return V.user_risk_profile(inp.users, inp.cards, inp.transactions)


def amount_outliers_per_card_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Inputs(spark, data_dir).transactions
    used = t.filter(F.col("from_card_id").isNotNull() & (F.col("amount") > 0))
    scored = robust_outliers(used.select("id", "from_card_id", "amount"), "from_card_id", "amount")
    return scored.select(F.col("id").alias("transaction_id"), "from_card_id", "amount", "score")
