"""Case-review operators: processing logs, reports, scheduled payments and per-user rules.

Logs and transactions are joined on reduced sides only: logs are first summarised per
transaction id and transactions reduced to distinct (id, status), so repeated rows and
busy ids never multiply a join.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.cleaning import status_key
from ledgerlens.operators import rules as R
from ledgerlens.operators.cleaning import clean_ctes, clean_sql
from ledgerlens.operators.rules import SUM_TYPE, Rules


def transaction_ids(transactions: DataFrame) -> DataFrame:
    return transactions.select(F.col("id").alias("transaction_id")).distinct()


def transaction_log_timeline(logs: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per transaction id with logs: events, first/last time, latest event, any chargeback."""
    timed = F.col("created_at").isNotNull()
    summary = (logs.groupBy("transaction_id")
               .agg(F.count_distinct("id").alias("events"),
                    F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"),
                    F.max_by(F.when(timed, F.col("event")),
                             F.when(timed, F.struct("created_at", "id"))).alias("last_event"),
                    F.coalesce(F.bool_or(F.col("event") == "chargeback"), F.lit(False))
                    .alias("has_chargeback")))
    return summary.join(transaction_ids(transactions), "transaction_id", "left_semi")


# A recorded status (trimmed at the end, lower case) contradicted by a log event.
STATUS_CONFLICTS = (("success", "declined"), ("failed", "settled"))


def status_log_mismatch(logs: DataFrame, transactions: DataFrame) -> DataFrame:
    events = logs.select("transaction_id", "event").distinct()
    statuses = transactions.select(F.col("id").alias("transaction_id"), "status").distinct()
    conflict = None
    for status, event in STATUS_CONFLICTS:
        c = (status_key("status") == status) & (F.col("event") == event)
        conflict = c if conflict is None else conflict | c
    return (statuses.join(events, "transaction_id", "inner").filter(conflict)
            .select("transaction_id", "status", "event"))


def chargeback_ids(logs: DataFrame) -> DataFrame:
    return (logs.filter(F.col("event") == "chargeback")
            .select(F.col("transaction_id").alias("id")).distinct())


def chargeback_rate_by_reason(transactions: DataFrame, cards: DataFrame, logs: DataFrame,
                              rules: Rules = Rules()) -> DataFrame:
    labelled = (R.with_sender_card(transactions, cards)
                .withColumn("reason", F.coalesce(R.fraud_reason(rules), F.lit("none"))))
    charged = chargeback_ids(logs).withColumn("_cb", F.lit(True))
    return (labelled.join(charged, "id", "left").groupBy("reason")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.count_if(F.col("_cb")).alias("charged_back"))
            .withColumn("rate", F.col("charged_back") / F.col("transactions")))


def report_reconciliation(reports: DataFrame, daily: DataFrame) -> DataFrame:
    """Each parsed daily report next to the totals computed from the transactions."""
    r = reports.filter(F.col("report_date").isNotNull()).select(
        F.col("id").alias("report_id"), F.to_date("report_date").alias("report_date"),
        F.col("total_transactions").alias("reported_transactions"),
        F.col("total_amount").alias("reported_amount"))
    d = daily.filter(F.col("transaction_date").isNotNull()).select(
        F.col("transaction_date").alias("report_date"),
        F.col("total_transactions").alias("computed_transactions"),
        F.col("total_amount").alias("computed_amount"))
    joined = r.join(d, "report_date", "left")
    computed_n = F.coalesce("computed_transactions", F.lit(0)).cast("bigint")
    computed_a = F.coalesce(F.col("computed_amount"), F.lit(0).cast(SUM_TYPE)).cast(SUM_TYPE)
    return joined.select(
        "report_id", "report_date", "reported_transactions", "reported_amount",
        computed_n.alias("computed_transactions"), computed_a.alias("computed_amount"),
        (F.col("reported_transactions") - computed_n).alias("diff_transactions"),
        (F.col("reported_amount") - computed_a).cast("decimal(31,2)").alias("diff_amount"))


# --- scheduled payments ------------------------------------------------------------


def _active(payments: DataFrame) -> Column:
    return F.lower(F.trim("status")) == "active"


def scheduled_payments_due(payments: DataFrame, start: datetime = R.DEFAULT_AS_OF,
                           days: int = 30) -> DataFrame:
    """Occurrences of active recurring payments with due date in [start, start + days).

    Each payment expands to a bounded set of candidate dates (at most ``days`` for daily
    ones, a few for monthly ones), so the explode never grows with the history.
    """
    first = F.lit(start.date())
    last = F.lit((start + timedelta(days=days - 1)).date())
    freq = F.lower(F.trim("frequency"))
    d = F.to_date("next_payment_date")
    gap = F.datediff(first, d)

    def steps_to_window(step_days: int) -> Column:
        """Whole steps of ``step_days`` from d to the first date on or after the window."""
        return F.greatest(F.lit(0), F.ceil(gap / step_days)).cast("int")

    daily_first = F.date_add(d, steps_to_window(1))
    weekly_first = F.date_add(d, steps_to_window(7) * 7)
    month_k = F.greatest(F.lit(0), F.floor(F.months_between(first, d)) - 1).cast("int")
    quarter_k = F.greatest(F.lit(0), F.floor(F.months_between(first, d) / 3) - 1).cast("int")
    horizon = days // 28 + 3
    months = F.transform(F.sequence(F.lit(0), F.lit(horizon)),
                         lambda i: F.add_months(d, month_k + i))
    quarters = F.transform(F.sequence(F.lit(0), F.lit(horizon // 3 + 2)),
                           lambda i: F.add_months(d, (quarter_k + i) * 3))
    empty = F.array().cast("array<date>")
    dates = (F.when(freq == "once", F.array(d))
             .when(freq == "daily",
                   F.when(daily_first <= last, F.sequence(daily_first, last)).otherwise(empty))
             .when(freq == "weekly",
                   F.when(weekly_first <= last,
                          F.sequence(weekly_first, last, F.expr("INTERVAL 7 DAYS")))
                   .otherwise(empty))
             .when(freq == "monthly", months)
             .when(freq == "quarterly", quarters)
             .otherwise(empty))
    p = payments.filter(_active(payments) & F.col("next_payment_date").isNotNull())
    return (p.select(F.col("id").alias("payment_id"), "card_id",
                     F.explode(dates).alias("due_date"), "amount")
            .filter((F.col("due_date") >= first) & (F.col("due_date") <= last)))


def scheduled_payment_shortfall(due: DataFrame, cards: DataFrame) -> DataFrame:
    per_card = due.groupBy("card_id").agg(F.sum("amount").cast(SUM_TYPE).alias("due_amount"))
    c = cards.select(F.col("id").alias("card_id"), "user_id", "balance")
    return (c.join(per_card, "card_id", "inner")
            .filter(F.col("due_amount") > F.col("balance"))
            .select("card_id", "user_id", "balance", "due_amount",
                    (F.col("due_amount") - F.col("balance")).cast("decimal(31,2)")
                    .alias("shortfall")))


def payments_on_blocked_cards(payments: DataFrame, cards: DataFrame, users: DataFrame,
                              rules: Rules = Rules()) -> DataFrame:
    negative = (R.negative_balance_cards(cards, rules).select("card_id").distinct()
                .withColumn("_negative", F.lit(True)))
    zero_users = R.zero_limit_users(users, cards).select("user_id").distinct()
    zero_cards = (cards.join(zero_users, "user_id", "inner")
                  .select(F.col("id").alias("card_id")).distinct()
                  .withColumn("_zero", F.lit(True)))
    active = payments.filter(_active(payments))
    flagged = (active.join(negative, "card_id", "left").join(zero_cards, "card_id", "left")
               .filter(F.col("_negative") | F.col("_zero")))
    return flagged.select(F.col("id").alias("payment_id"), "card_id", "amount",
                          F.when(F.col("_negative"), F.lit("negative balance"))
                          .otherwise(F.lit("no usable limit")).alias("reason"))


# --- per-user case files -----------------------------------------------------------


BLOCK_FLAGS = ("inactive", "repeated_failures", "all_cards_zero_limit")


def _owned_cards(cards: DataFrame) -> DataFrame:
    return cards.filter(F.col("user_id").isNotNull()).select(
        F.col("id").alias("card_id"), "user_id", "balance", "limit_amount")


def _block_flags(rules: Rules) -> dict[str, Column]:
    """The three blocking rules as expressions over users joined to their activity."""
    last = F.col("last_at")
    return {
        "inactive": last.isNull() | (last < R.ntz(rules.inactive_cutoff)),
        "repeated_failures": F.coalesce(F.col("failed") >= rules.min_failures, F.lit(False)),
        "all_cards_zero_limit": F.coalesce((F.col("cards") > 0)
                                           & (F.col("cards") == F.col("zero_limit_cards")),
                                           F.lit(False)),
    }


def _reasons(flags: dict[str, Column], rules: Rules) -> Column:
    texts = (R.INACTIVE_REASON.format(days=rules.inactive_days), R.FAILURES_REASON,
             R.ZERO_LIMIT_REASON)
    return F.concat_ws("; ", *[F.when(flags[f], F.lit(t)) for f, t in zip(BLOCK_FLAGS, texts)])


def blocked_user_report(users: DataFrame, cards: DataFrame, transactions: DataFrame,
                        rules: Rules = Rules()) -> DataFrame:
    """Every user selected by any blocking view, with which rules hold and their reasons.

    One per-card pass over the transactions gives each card's latest time and failures;
    the card rows give the limit counts; every rule is then an expression on one
    users-to-activity join, so the transactions are read once.
    """
    per_card = R.outgoing_per_card(transactions, F.max("created_at").alias("last_at"),
                                   F.count_if(status_key("status") == "failed").alias("failed"))
    per_user = (_owned_cards(cards).join(per_card, "card_id", "left").groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("cards"),
                     F.count_if(F.col("limit_amount") <= 0).alias("zero_limit_cards"),
                     F.max("last_at").alias("last_at"), F.sum("failed").alias("failed")))
    joined = users.select(F.col("id").alias("user_id"), "name").join(per_user, "user_id", "left")
    flags = _block_flags(rules)
    return (joined.select("user_id", "name", *[e.alias(f) for f, e in flags.items()],
                          _reasons(flags, rules).alias("reasons"))
            .filter(F.col("inactive") | F.col("repeated_failures") | F.col("all_cards_zero_limit")))


def user_risk_profile(users: DataFrame, cards: DataFrame, transactions: DataFrame,
                      rules: Rules = Rules()) -> DataFrame:
    """Per user: the counts behind every fraud, VIP and blocking rule.

    Transactions are read once: joined to their sending card (the fraud rules compare
    each row with its card's limit) and aggregated per card into every measure the
    fraud, VIP and blocking rules need; all flags are expressions on one join of users
    with those per-user sums.
    """
    reason = R.fraud_reason(rules)
    s = status_key("status")
    per_card = (R.with_sender_card(transactions, cards)
                .groupBy(F.col("from_card_id").alias("card_id"))
                .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt"),
                     F.max("created_at").alias("last_at"), F.count_if(s == "failed").alias("failed"),
                     F.count_if(reason == R.FRAUD_OVER_LIMIT).alias("over_limit"),
                     F.count_if(reason == R.FRAUD_HIGH_AMOUNT_FAILED).alias("high_amount_failed"),
                     F.count_if(reason == R.FRAUD_SUSPICIOUS_STATUS).alias("suspicious_status")))
    counts = ["n", "over_limit", "high_amount_failed", "suspicious_status"]
    per_user = (_owned_cards(cards).join(per_card, "card_id", "left").groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("cards"),
                     F.count_if(F.col("balance") < 0).alias("negative_balance_cards"),
                     F.count_if(F.col("limit_amount") <= 0).alias("zero_limit_cards"),
                     *[F.sum(c).alias(c) for c in counts], F.sum("amt").alias("amt"),
                     F.max("last_at").alias("last_at"), F.sum("failed").alias("failed")))
    joined = (users.select(F.col("id").alias("user_id"), "total_balance")
              .join(per_user, "user_id", "left"))
    vip = ((F.col("total_balance") > F.lit(rules.vip_balance))
           | F.coalesce(F.col("amt").cast(SUM_TYPE) > F.lit(rules.vip_volume), F.lit(False)))
    flags = _block_flags(rules)
    blocked = flags["inactive"] | flags["repeated_failures"] | flags["all_cards_zero_limit"]
    out_counts = {"cards": "cards", "outgoing": "n", "over_limit": "over_limit",
                  "high_amount_failed": "high_amount_failed",
                  "suspicious_status": "suspicious_status",
                  "negative_balance_cards": "negative_balance_cards"}
    return joined.select("user_id",
                         *[F.coalesce(F.col(src), F.lit(0)).cast("bigint").alias(name)
                           for name, src in out_counts.items()],
                         vip.alias("is_vip_profile"), blocked.alias("blocked"))


# --- the same results in DuckDB SQL over the raw extracts --------------------------

TRANSACTION_LOG_TIMELINE_SQL = clean_ctes("logs", "transactions") + """
SELECT transaction_id, COUNT(DISTINCT id) AS events, MIN(created_at) AS first_at,
       MAX(created_at) AS last_at,
       arg_max(event, (created_at, id)) FILTER (WHERE created_at IS NOT NULL) AS last_event,
       bool_or(event = 'chargeback') AS has_chargeback
FROM clean_logs WHERE transaction_id IN (SELECT id FROM clean_transactions)
GROUP BY 1
"""

STATUS_LOG_MISMATCH_SQL = clean_ctes("logs", "transactions") + """
SELECT DISTINCT t.id AS transaction_id, t.status, l.event
FROM clean_transactions t JOIN clean_logs l ON l.transaction_id = t.id
WHERE (lower(rtrim(t.status)) = 'success' AND l.event = 'declined')
   OR (lower(rtrim(t.status)) = 'failed' AND l.event = 'settled')
"""

CHARGEBACK_RATE_BY_REASON_SQL = clean_ctes("transactions", "cards", "logs") + f""",
labelled AS (
  SELECT t.id, COALESCE({R._FRAUD_REASON_SQL}, 'none') AS reason
  FROM clean_transactions t JOIN clean_cards c ON t.from_card_id = c.id
)
SELECT reason, COUNT(*) AS transactions,
       COUNT(*) FILTER (WHERE id IN (SELECT transaction_id FROM clean_logs WHERE event = 'chargeback'))
         AS charged_back,
       COUNT(*) FILTER (WHERE id IN (SELECT transaction_id FROM clean_logs WHERE event = 'chargeback'))
         / COUNT(*) AS rate
FROM labelled GROUP BY 1
"""

_DUE_SQL = clean_ctes("scheduled_payments") + """,
p AS (
  SELECT id, card_id, amount, lower(trim(frequency)) AS f, CAST(next_payment_date AS DATE) AS d
  FROM clean_scheduled_payments
  WHERE lower(trim(status)) = 'active' AND next_payment_date IS NOT NULL
),
k AS (SELECT range AS k FROM range(0, 2000))
SELECT p.id AS payment_id, p.card_id, due_date, p.amount FROM (
  SELECT p.*, CASE
      WHEN f = 'once' AND k = 0 THEN d
      WHEN f = 'daily' THEN CAST(d + k * INTERVAL 1 DAY AS DATE)
      WHEN f = 'weekly' THEN CAST(d + k * INTERVAL 7 DAY AS DATE)
      WHEN f = 'monthly' THEN CAST(d + k * INTERVAL 1 MONTH AS DATE)
      WHEN f = 'quarterly' THEN CAST(d + k * INTERVAL 3 MONTH AS DATE)
    END AS due_date
  FROM p, k
) p
WHERE due_date >= DATE '2025-07-01' AND due_date < DATE '2025-07-31'
"""

SCHEDULED_PAYMENTS_DUE_SQL = _DUE_SQL

SCHEDULED_PAYMENT_SHORTFALL_SQL = clean_ctes("cards") + f""",
due AS ({_DUE_SQL.strip()}),
per_card AS (SELECT card_id, CAST(SUM(amount) AS DECIMAL(30,2)) AS due_amount FROM due GROUP BY 1)
SELECT c.id AS card_id, c.user_id, c.balance, p.due_amount,
       CAST(p.due_amount - c.balance AS DECIMAL(31,2)) AS shortfall
FROM clean_cards c JOIN per_card p ON c.id = p.card_id WHERE p.due_amount > c.balance
"""
