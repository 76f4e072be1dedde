"""Activity analytics over cleaned cards, users and transactions.

Design rules used throughout:

* Per-user results aggregate per card first, so the transactions table is reduced by a
  map-side partial aggregation before it meets ``cards``.
* Ranked reports (top-k) find their cut-off with a distributed ``limit`` (each task
  keeps its own top k) and then filter; no window runs over the whole table.
* Running totals split every card's movements into hourly blocks: block totals get a
  prefix sum, and each block is numbered on its own, so a card holding a large share of
  all rows is spread over many tasks.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.cleaning import status_key
from ledgerlens.operators import rules as R
from ledgerlens.operators.cleaning import clean_ctes
from ledgerlens.operators.rules import SUM_TYPE, Rules, ntz
from ledgerlens.sources.workspace import ensure_checkpoint_dir


def _zero() -> Column:
    return F.lit(0).cast(SUM_TYPE)


def card_ids(cards: DataFrame, name: str = "card_id") -> DataFrame:
    return cards.select(F.col("id").alias(name)).distinct()


def card_owners(cards: DataFrame, name: str = "card_id") -> DataFrame:
    return cards.select(F.col("id").alias(name), "user_id")


# --- flags against rules -----------------------------------------------------------


def vip_flag_mismatch(users: DataFrame, rules: Rules = Rules()) -> DataFrame:
    rule = F.col("total_balance") > F.lit(rules.snapshot_balance)
    return (users.select(F.col("id").alias("user_id"), "is_vip", "total_balance",
                         rule.alias("rule_vip"))
            .filter(F.col("is_vip") != F.col("rule_vip")))


def blocked_flag_mismatch(cards: DataFrame) -> DataFrame:
    return (cards.select(F.col("id").alias("card_id"), "is_blocked", "balance",
                         (F.col("balance") < 0).alias("rule_blocked"))
            .filter(F.col("is_blocked") != F.col("rule_blocked")))


def users_without_cards(users: DataFrame, cards: DataFrame) -> DataFrame:
    holders = cards.filter(F.col("user_id").isNotNull()).select(F.col("user_id").alias("id"))
    return (users.join(holders, "id", "left_anti")
            .select(F.col("id").alias("user_id"), "name", "email"))


# --- per-card and pair volumes -----------------------------------------------------


def card_daily_volume(transactions: DataFrame) -> DataFrame:
    t = transactions.filter(F.col("from_card_id").isNotNull() & F.col("created_at").isNotNull())
    return (t.groupBy(F.col("from_card_id").alias("card_id"),
                      F.to_date("created_at").alias("transaction_date"))
            .agg(F.count(F.lit(1)).alias("sent_count"),
                 F.sum("amount").cast(SUM_TYPE).alias("sent_amount"),
                 F.count_if(status_key("status") == "failed").alias("failed_count")))


def card_pair_volume(transactions: DataFrame, min_transfers: int = 3) -> DataFrame:
    t = transactions.filter(F.col("from_card_id").isNotNull() & F.col("to_card_id").isNotNull())
    return (t.groupBy("from_card_id", "to_card_id")
            .agg(F.count(F.lit(1)).alias("transfers"),
                 F.sum("amount").cast(SUM_TYPE).alias("amount"),
                 F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))
            .filter(F.col("transfers") >= min_transfers))


def between_known_cards(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Rows whose two card ids both name a card (semi-joins on the card ids).

    Tasks look ids up in a hash table, so the rows of a busy card are never sorted.
    """
    ids = card_ids(cards, "_cid").hint("shuffle_hash")
    return (transactions
            .join(ids.withColumnRenamed("_cid", "from_card_id"), "from_card_id", "left_semi")
            .join(ids.withColumnRenamed("_cid", "to_card_id"), "to_card_id", "left_semi"))


def round_trip_transfers(transactions: DataFrame, cards: DataFrame,
                         window_hours: int = 24) -> DataFrame:
    """Pairs X->Y then Y->X with 0 < gap <= ``window_hours``, repeats collapsed.

    A range join done as an equi-join: each first leg is keyed by its day and the next
    day(s) the window reaches, each return leg by its own day, so only legs of the same
    card pair within one window meet, never all rows of a busy pair.
    """
    t = (between_known_cards(transactions, cards)
         .filter((F.col("from_card_id") != F.col("to_card_id")) & F.col("created_at").isNotNull())
         .select("id", "from_card_id", "to_card_id", "created_at", "amount"))
    span_days = (window_hours + 23) // 24
    first = t.select(
        F.col("id").alias("first_id"), F.col("from_card_id").alias("card_a"),
        F.col("to_card_id").alias("card_b"), F.col("created_at").alias("first_at"),
        F.col("amount").alias("first_amount"),
        F.explode(F.sequence(F.to_date("created_at"),
                             F.date_add(F.to_date("created_at"), span_days))).alias("_day"))
    second = t.select(
        F.col("id").alias("second_id"), F.col("to_card_id").alias("card_a"),
        F.col("from_card_id").alias("card_b"), F.col("created_at").alias("second_at"),
        F.col("amount").alias("second_amount"), F.to_date("created_at").alias("_day"))
    joined = (first.join(second, ["card_a", "card_b", "_day"], "inner")
              .filter((F.col("second_at") > F.col("first_at"))
                      & (F.col("second_at") <= F.col("first_at")
                         + F.expr(f"INTERVAL {int(window_hours)} HOURS"))))
    return (joined.select("first_id", "second_id", "card_a", "card_b", "first_at", "second_at",
                          "first_amount", "second_amount").distinct())


def self_transfers(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    owners = cards.filter(F.col("user_id").isNotNull())
    f = owners.select(F.col("id").alias("from_card_id"), F.col("user_id").alias("_from_user"))
    t = owners.select(F.col("id").alias("to_card_id"), F.col("user_id").alias("_to_user"))
    return (transactions.join(f, "from_card_id", "inner").join(t, "to_card_id", "inner")
            .filter(F.col("_from_user") == F.col("_to_user"))
            .select(F.col("id").alias("transaction_id"), F.col("_from_user").alias("user_id"),
                    "from_card_id", "to_card_id", "amount", "status"))


def dormant_cards(cards: DataFrame, transactions: DataFrame, rules: Rules = Rules()) -> DataFrame:
    last = R.outgoing_per_card(transactions.filter(F.col("created_at").isNotNull()),
                               F.max("created_at").alias("last_sent_at"))
    c = cards.select(F.col("id").alias("card_id"), "user_id")
    return (c.join(last, "card_id", "left")
            .filter(F.col("last_sent_at").isNull()
                    | (F.col("last_sent_at") < ntz(rules.inactive_cutoff)))
            .select("card_id", "user_id", "last_sent_at"))


def card_limit_utilisation(cards: DataFrame, transactions: DataFrame, rules: Rules = Rules(),
                           days: int = 30) -> DataFrame:
    """Per card, idle ones too: money sent in the ``days`` before the run time and its limit.

    Any status counts. ``utilisation`` is spent / limit (NULL for a limit of zero or less);
    ``over_limit`` tells whether the period's spending exceeds the limit.
    """
    start = rules.as_of - timedelta(days=days)
    recent = transactions.filter((F.col("created_at") >= ntz(start))
                                 & (F.col("created_at") < ntz(rules.as_of)))
    spent = R.outgoing_per_card(recent, F.count(F.lit(1)).alias("transactions"),
                                F.sum("amount").cast(SUM_TYPE).alias("spent"))
    c = cards.select(F.col("id").alias("card_id"), "user_id", "limit_amount")
    joined = (c.join(spent, "card_id", "left")
              .na.fill(0, ["transactions"])
              .withColumn("spent", F.coalesce("spent", F.lit(0).cast(SUM_TYPE))))
    return (joined
            .select("card_id", "user_id", "limit_amount", "transactions", "spent",
                    F.when(F.col("limit_amount") > 0,
                           F.col("spent").cast("double") / F.col("limit_amount").cast("double"))
                    .alias("utilisation"),
                    (F.col("spent") > F.col("limit_amount")).alias("over_limit")))


# --- per-user statements -----------------------------------------------------------


def _user_cards(users: DataFrame, cards: DataFrame) -> DataFrame:
    """Cards whose owner exists in users."""
    return (cards.filter(F.col("user_id").isNotNull())
            .join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
            .select(F.col("id").alias("card_id"), "user_id"))


def net_flow_by_user(users: DataFrame, cards: DataFrame, transactions: DataFrame) -> DataFrame:
    sent = (transactions.filter(F.col("from_card_id").isNotNull())
            .groupBy(F.col("from_card_id").alias("card_id")).agg(F.sum("amount").alias("s")))
    recv = (transactions.filter(F.col("to_card_id").isNotNull())
            .groupBy(F.col("to_card_id").alias("card_id")).agg(F.sum("amount").alias("r")))
    owned = card_owners(cards).filter(F.col("user_id").isNotNull())
    per_user = (owned.join(sent, "card_id", "left").join(recv, "card_id", "left")
                .groupBy("user_id").agg(F.sum("r").alias("r"), F.sum("s").alias("s")))
    received = F.coalesce(F.col("r").cast(SUM_TYPE), _zero())
    sent_amt = F.coalesce(F.col("s").cast(SUM_TYPE), _zero())
    return (users.select(F.col("id").alias("user_id")).join(per_user, "user_id", "left")
            .select("user_id", received.alias("received_amount"), sent_amt.alias("sent_amount"),
                    (received - sent_amt).cast("decimal(31,2)").alias("net_amount")))


def user_monthly_statement(users: DataFrame, cards: DataFrame,
                           transactions: DataFrame) -> DataFrame:
    t = transactions.filter(F.col("created_at").isNotNull()).withColumn(
        "month", F.trunc(F.to_date("created_at"), "month"))
    owned = _user_cards(users, cards)
    out = (t.filter(F.col("from_card_id").isNotNull())
           .groupBy(F.col("from_card_id").alias("card_id"), "month")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("a"))
           .join(owned, "card_id", "inner").groupBy("user_id", "month")
           .agg(F.sum("n").alias("out_count"), F.sum("a").alias("out_amount")))
    inc = (t.filter(F.col("to_card_id").isNotNull())
           .groupBy(F.col("to_card_id").alias("card_id"), "month")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("a"))
           .join(owned, "card_id", "inner").groupBy("user_id", "month")
           .agg(F.sum("n").alias("in_count"), F.sum("a").alias("in_amount")))
    both = out.join(inc, ["user_id", "month"], "full_outer")
    return both.select(
        "user_id", "month",
        F.coalesce("out_count", F.lit(0)).cast("bigint").alias("out_count"),
        F.coalesce(F.col("out_amount").cast(SUM_TYPE), _zero()).alias("out_amount"),
        F.coalesce("in_count", F.lit(0)).cast("bigint").alias("in_count"),
        F.coalesce(F.col("in_amount").cast(SUM_TYPE), _zero()).alias("in_amount"))


def user_activity_span(users: DataFrame, cards: DataFrame, transactions: DataFrame) -> DataFrame:
    t = transactions.filter(F.col("from_card_id").isNotNull() & F.col("created_at").isNotNull())
    per_card_day = (t.groupBy(F.col("from_card_id").alias("card_id"),
                              F.to_date("created_at").alias("d"))
                    .agg(F.count(F.lit(1)).alias("n"), F.min("created_at").alias("lo"),
                         F.max("created_at").alias("hi")))
    per_user_day = (per_card_day.join(_user_cards(users, cards), "card_id", "inner")
                    .groupBy("user_id", "d")
                    .agg(F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi")))
    return (per_user_day.groupBy("user_id")
            .agg(F.min("lo").alias("first_at"), F.max("hi").alias("last_at"),
                 F.count(F.lit(1)).alias("active_days"),
                 F.sum("n").cast("bigint").alias("transactions")))


def monthly_active_users(cards: DataFrame, transactions: DataFrame) -> DataFrame:
    t = transactions.filter(F.col("created_at").isNotNull() & F.col("from_card_id").isNotNull())
    per_card = (t.select(F.trunc(F.to_date("created_at"), "month").alias("month"),
                         F.col("from_card_id").alias("card_id")).distinct()
                .join(card_owners(cards), "card_id", "inner"))
    return (per_card.groupBy("month")
            .agg(F.count_distinct("user_id").alias("active_users"),
                 F.count(F.lit(1)).alias("active_cards")))


def _top_values(df: DataFrame, col: str, top: int, distinct: bool) -> list:
    """The ``top`` largest values of ``col`` (distinct or with repeats), largest first.

    Each task keeps its own ``top`` rows and only those meet on the driver, so the list
    is bounded by ``top`` whatever the table size.
    """
    values = df.select(col).filter(F.col(col).isNotNull())
    if distinct:
        values = values.distinct()
    return [r[0] for r in values.orderBy(F.desc(col)).limit(top).collect()]


def top_spenders_ranked(users: DataFrame, cards: DataFrame, transactions: DataFrame,
                        top: int = 100) -> DataFrame:
    """Users by money sent, dense-ranked; every user whose dense rank is at most ``top``.

    The ``top`` largest distinct sums get their dense rank on the driver (a bounded list)
    and are joined back, so equal sums, however many, share a rank without a window.
    """
    spark = transactions.sparkSession
    per_card = R.outgoing_per_card(transactions, F.sum("amount").alias("a"))
    # Kept, since both the cut-off and the leaders are taken from the sums.
    ensure_checkpoint_dir(spark)
    sent = (per_card.join(_user_cards(users, cards), "card_id", "inner").groupBy("user_id")
            .agg(F.sum("a").cast(SUM_TYPE).alias("sent_amount"))).checkpoint()
    amounts = _top_values(sent, "sent_amount", top, distinct=True)
    ranks = spark.createDataFrame([(a, i + 1) for i, a in enumerate(amounts)],
                                  f"sent_amount {SUM_TYPE}, dense_rank int")
    leaders = sent.join(F.broadcast(ranks), "sent_amount", "inner")
    return (leaders.join(users.select(F.col("id").alias("user_id"), "name"), "user_id", "inner")
            .select("user_id", "name", "sent_amount", "dense_rank"))


def top_receiving_cards(transactions: DataFrame, top: int = 20) -> DataFrame:
    """Cards by money received; every card with rank (1 + cards strictly above) <= ``top``.

    The ``top`` largest sums (with repeats) fix the cut-off; each distinct sum at or
    above it gets rank 1 + the number of larger sums among them, joined back by value.
    """
    spark = transactions.sparkSession
    ensure_checkpoint_dir(spark)
    recv = (transactions.filter(F.col("to_card_id").isNotNull()).groupBy("to_card_id")
            .agg(F.sum("amount").cast(SUM_TYPE).alias("received_amount"),
                 F.count(F.lit(1)).alias("received_count"))).checkpoint()
    best = _top_values(recv, "received_amount", top, distinct=False)
    if not best:
        return recv.withColumn("rank", F.lit(None).cast("int")).filter(F.lit(False))
    leaders = recv.filter(F.col("received_amount") >= F.lit(best[-1]).cast(SUM_TYPE))
    per_value = leaders.groupBy("received_amount").agg(F.count(F.lit(1)).alias("_n")).collect()
    per_value.sort(key=lambda r: r[0], reverse=True)
    ranks, above = [], 0
    for amount, n in per_value:
        ranks.append((amount, above + 1))
        above += n
    rank_df = spark.createDataFrame(ranks, f"received_amount {SUM_TYPE}, rank int")
    return leaders.join(F.broadcast(rank_df), "received_amount", "inner").select(
        "to_card_id", "received_amount", "received_count", "rank")


def running_card_net_flow(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Every card movement with its running net (received minus sent) in time order.

    Movements are split into (card, hour) blocks. Block totals are prefix-summed per card
    and every block is then summed on its own, so no task holds a whole busy card.
    Peers (same time and transaction id) share a block and include each other.
    """
    t = transactions.filter(F.col("created_at").isNotNull())
    legs = F.array(
        F.struct(F.col("from_card_id").alias("card_id"),
                 (-F.col("amount")).cast("decimal(21,2)").alias("delta")),
        F.struct(F.col("to_card_id").alias("card_id"),
                 F.col("amount").cast("decimal(21,2)").alias("delta")))
    both = (t.select(F.col("id").alias("transaction_id"), "created_at", F.explode(legs).alias("_m"))
            .select(F.col("_m.card_id").alias("card_id"), "transaction_id", "created_at",
                    F.col("_m.delta").alias("delta")))
    moves = both.join(card_ids(cards, "card_id"), "card_id", "left_semi")
    # Dealt out by card and hour: the join's own layout would leave a busy card in one task.
    moves = (moves.withColumn("_block", F.date_trunc("hour", "created_at"))
             .repartition("card_id", "_block"))
    blocks = moves.groupBy("card_id", "_block").agg(F.sum("delta").alias("_block_sum"))
    before = Window.partitionBy("card_id").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = blocks.select("card_id", "_block",
                            F.coalesce(F.sum("_block_sum").over(before),
                                       F.lit(0).cast("decimal(38,2)")).alias("_offset"))
    inside = Window.partitionBy("card_id", "_block").orderBy("created_at", "transaction_id")
    running = (moves.withColumn("_within", F.sum("delta").over(inside))
               .join(offsets, ["card_id", "_block"], "inner"))
    return running.select("card_id", "transaction_id", "created_at", "delta",
                          (F.col("_offset") + F.col("_within")).cast("decimal(38,2)")
                          .alias("running_net"))


# --- calendar summaries ------------------------------------------------------------


def daily_status_breakdown(transactions: DataFrame) -> DataFrame:
    s = status_key("status")
    known = ("success", "pending", "failed", "reversed")
    return (transactions.groupBy(F.to_date("created_at").alias("transaction_date"))
            .agg(*[F.count_if(s == k).alias(k) for k in known],
                 F.count_if(F.col("status").isNotNull() & ~s.isin(*known)).alias("other"),
                 F.count_if(F.col("status").isNull()).alias("missing")))


def volume_rollup(transactions: DataFrame) -> DataFrame:
    """Count and amount by day, month, year and overall (NULL times only in 'all')."""
    t = transactions.select(F.year("created_at").alias("year"), F.month("created_at").alias("month"),
                            F.dayofmonth("created_at").alias("day"), "amount")
    rolled = (t.rollup("year", "month", "day")
              .agg(F.count(F.lit(1)).alias("transactions"),
                   F.sum("amount").cast(SUM_TYPE).alias("amount"),
                   F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 0, "day").when(F.col("_g") == 1, "month")
             .when(F.col("_g") == 3, "year").otherwise("all"))
    return (rolled.filter((F.col("_g") == 7) | F.col("year").isNotNull())
            .select(level.alias("level"), F.col("year").cast("int"), F.col("month").cast("int"),
                    F.col("day").cast("int"), "transactions", "amount"))


def hourly_failure_rate(transactions: DataFrame) -> DataFrame:
    t = transactions.filter(F.col("created_at").isNotNull())
    return (t.groupBy(F.hour("created_at").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.count_if(status_key("status") == "failed").alias("failed"))
            .withColumn("failure_rate", F.col("failed") / F.col("transactions")))


def normalised_type() -> Column:
    return F.lower(F.trim("transaction_type"))


def transaction_type_mix(transactions: DataFrame) -> DataFrame:
    t = transactions.filter(F.col("created_at").isNotNull())
    return (t.groupBy(F.trunc(F.to_date("created_at"), "month").alias("month"),
                      normalised_type().alias("transaction_type"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.sum("amount").cast(SUM_TYPE).alias("amount")))


def rolling_7day_volume(daily: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day sums over the daily summary (one row per calendar day).

    The window runs over the daily table, whose size is bounded by the calendar.
    """
    d = daily.filter(F.col("transaction_date").isNotNull()).withColumn(
        "_day", F.unix_date("transaction_date"))
    w = Window.orderBy("_day").rangeBetween(-(days - 1), 0)
    return d.select("transaction_date",
                    F.sum("total_transactions").over(w).cast("bigint").alias("transactions_7d"),
                    F.sum("total_amount").over(w).cast("decimal(38,2)").alias("amount_7d"))


def day_over_day_change(daily: DataFrame) -> DataFrame:
    d = daily.filter(F.col("transaction_date").isNotNull())
    prev = d.select(F.date_add("transaction_date", 1).alias("transaction_date"),
                    F.col("total_transactions").alias("prev_total_transactions"),
                    F.col("total_amount").alias("prev_total_amount"))
    return (d.join(prev, "transaction_date", "left")
            .select("transaction_date", "total_transactions", "total_amount",
                    "prev_total_transactions", "prev_total_amount",
                    (F.col("total_amount") - F.col("prev_total_amount")).cast("decimal(31,2)")
                    .alias("change_amount")))


def fraud_reason_daily(signals: DataFrame) -> DataFrame:
    return (signals.groupBy(F.to_date("created_at").alias("transaction_date"), "fraud_reason")
            .agg(F.count(F.lit(1)).alias("signals"),
                 F.sum("amount").cast(SUM_TYPE).alias("amount")))


# --- the same results in DuckDB SQL over the raw extracts --------------------------

_R = Rules()
_CUTOFF = f"TIMESTAMP '{_R.inactive_cutoff:%Y-%m-%d %H:%M:%S}'"
_FAILED = "lower(rtrim(status)) = 'failed'"

VIP_FLAG_MISMATCH_SQL = clean_ctes("users") + f"""
SELECT id AS user_id, is_vip, total_balance, total_balance > {_R.snapshot_balance} AS rule_vip
FROM clean_users WHERE is_vip <> (total_balance > {_R.snapshot_balance})
"""

BLOCKED_FLAG_MISMATCH_SQL = clean_ctes("cards") + """
SELECT id AS card_id, is_blocked, balance, balance < 0 AS rule_blocked
FROM clean_cards WHERE is_blocked <> (balance < 0)
"""

USERS_WITHOUT_CARDS_SQL = clean_ctes("users", "cards") + """
SELECT id AS user_id, name, email FROM clean_users
WHERE id NOT IN (SELECT user_id FROM clean_cards WHERE user_id IS NOT NULL)
"""

CARD_DAILY_VOLUME_SQL = clean_ctes("transactions") + f"""
SELECT from_card_id AS card_id, CAST(created_at AS DATE) AS transaction_date,
       COUNT(*) AS sent_count, CAST(SUM(amount) AS DECIMAL(30,2)) AS sent_amount,
       COUNT(*) FILTER (WHERE {_FAILED}) AS failed_count
FROM clean_transactions WHERE from_card_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY 1, 2
"""

CARD_PAIR_VOLUME_SQL = clean_ctes("transactions") + """
SELECT from_card_id, to_card_id, COUNT(*) AS transfers, CAST(SUM(amount) AS DECIMAL(30,2)) AS amount,
       MIN(created_at) AS first_at, MAX(created_at) AS last_at
FROM clean_transactions WHERE from_card_id IS NOT NULL AND to_card_id IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(*) >= 3
"""

ROUND_TRIP_TRANSFERS_SQL = clean_ctes("transactions", "cards") + """,
t AS (
  SELECT * FROM clean_transactions
  WHERE from_card_id IN (SELECT id FROM clean_cards) AND to_card_id IN (SELECT id FROM clean_cards)
    AND from_card_id <> to_card_id AND created_at IS NOT NULL
)
SELECT DISTINCT a.id AS first_id, b.id AS second_id, a.from_card_id AS card_a, a.to_card_id AS card_b,
       a.created_at AS first_at, b.created_at AS second_at, a.amount AS first_amount,
       b.amount AS second_amount
FROM t a JOIN t b ON a.from_card_id = b.to_card_id AND a.to_card_id = b.from_card_id
WHERE b.created_at > a.created_at AND b.created_at <= a.created_at + INTERVAL 24 HOUR
"""

SELF_TRANSFERS_SQL = clean_ctes("transactions", "cards") + """
SELECT t.id AS transaction_id, f.user_id, t.from_card_id, t.to_card_id, t.amount, t.status
FROM clean_transactions t JOIN clean_cards f ON t.from_card_id = f.id
JOIN clean_cards c ON t.to_card_id = c.id
WHERE f.user_id IS NOT NULL AND f.user_id = c.user_id
"""

DORMANT_CARDS_SQL = clean_ctes("transactions", "cards") + f""",
last AS (SELECT from_card_id, MAX(created_at) AS last_sent_at FROM clean_transactions
         WHERE created_at IS NOT NULL GROUP BY 1)
SELECT c.id AS card_id, c.user_id, l.last_sent_at
FROM clean_cards c LEFT JOIN last l ON c.id = l.from_card_id
WHERE l.last_sent_at IS NULL OR l.last_sent_at < {_CUTOFF}
"""

NET_FLOW_BY_USER_SQL = clean_ctes("users", "cards", "transactions") + """,
r AS (SELECT c.user_id, SUM(t.amount) AS a FROM clean_transactions t JOIN clean_cards c
      ON t.to_card_id = c.id GROUP BY 1),
s AS (SELECT c.user_id, SUM(t.amount) AS a FROM clean_transactions t JOIN clean_cards c
      ON t.from_card_id = c.id GROUP BY 1)
SELECT u.id AS user_id, CAST(COALESCE(r.a, 0) AS DECIMAL(30,2)) AS received_amount,
       CAST(COALESCE(s.a, 0) AS DECIMAL(30,2)) AS sent_amount,
       CAST(COALESCE(r.a, 0) - COALESCE(s.a, 0) AS DECIMAL(31,2)) AS net_amount
FROM clean_users u LEFT JOIN r ON u.id = r.user_id LEFT JOIN s ON u.id = s.user_id
"""

USER_MONTHLY_STATEMENT_SQL = clean_ctes("users", "cards", "transactions") + """,
uc AS (SELECT c.id AS card_id, c.user_id FROM clean_cards c WHERE c.user_id IN (SELECT id FROM clean_users)),
t AS (SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS month FROM clean_transactions
      WHERE created_at IS NOT NULL),
o AS (SELECT uc.user_id, t.month, COUNT(*) AS n, SUM(t.amount) AS a FROM t JOIN uc
      ON t.from_card_id = uc.card_id GROUP BY 1, 2),
i AS (SELECT uc.user_id, t.month, COUNT(*) AS n, SUM(t.amount) AS a FROM t JOIN uc
      ON t.to_card_id = uc.card_id GROUP BY 1, 2)
SELECT COALESCE(o.user_id, i.user_id) AS user_id, COALESCE(o.month, i.month) AS month,
       COALESCE(o.n, 0) AS out_count, CAST(COALESCE(o.a, 0) AS DECIMAL(30,2)) AS out_amount,
       COALESCE(i.n, 0) AS in_count, CAST(COALESCE(i.a, 0) AS DECIMAL(30,2)) AS in_amount
FROM o FULL OUTER JOIN i ON o.user_id = i.user_id AND o.month = i.month
"""

USER_ACTIVITY_SPAN_SQL = clean_ctes("users", "cards", "transactions") + """
SELECT c.user_id, MIN(t.created_at) AS first_at, MAX(t.created_at) AS last_at,
       COUNT(DISTINCT CAST(t.created_at AS DATE)) AS active_days, COUNT(*) AS transactions
FROM clean_transactions t JOIN clean_cards c ON t.from_card_id = c.id
WHERE t.created_at IS NOT NULL AND c.user_id IN (SELECT id FROM clean_users)
GROUP BY 1
"""

MONTHLY_ACTIVE_USERS_SQL = clean_ctes("cards", "transactions") + """
SELECT CAST(date_trunc('month', t.created_at) AS DATE) AS month,
       COUNT(DISTINCT c.user_id) AS active_users, COUNT(DISTINCT t.from_card_id) AS active_cards
FROM clean_transactions t JOIN clean_cards c ON t.from_card_id = c.id
WHERE t.created_at IS NOT NULL GROUP BY 1
"""

TOP_SPENDERS_RANKED_SQL = clean_ctes("users", "cards", "transactions") + """,
s AS (SELECT u.id AS user_id, u.name, CAST(SUM(t.amount) AS DECIMAL(30,2)) AS sent_amount
      FROM clean_transactions t JOIN clean_cards c ON t.from_card_id = c.id
      JOIN clean_users u ON c.user_id = u.id GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (ORDER BY sent_amount DESC) AS INTEGER) AS dense_rank FROM s)
SELECT user_id, name, sent_amount, dense_rank FROM r WHERE dense_rank <= 100
"""

TOP_RECEIVING_CARDS_SQL = clean_ctes("transactions") + """,
s AS (SELECT to_card_id, CAST(SUM(amount) AS DECIMAL(30,2)) AS received_amount,
             COUNT(*) AS received_count
      FROM clean_transactions WHERE to_card_id IS NOT NULL GROUP BY 1),
r AS (SELECT *, CAST(rank() OVER (ORDER BY received_amount DESC) AS INTEGER) AS rank FROM s)
SELECT * FROM r WHERE rank <= 20
"""

RUNNING_CARD_NET_FLOW_SQL = clean_ctes("transactions", "cards") + """,
m AS (
  SELECT from_card_id AS card_id, id AS transaction_id, created_at,
         CAST(-amount AS DECIMAL(21,2)) AS delta
  FROM clean_transactions WHERE created_at IS NOT NULL AND from_card_id IN (SELECT id FROM clean_cards)
  UNION ALL
  SELECT to_card_id, id, created_at, CAST(amount AS DECIMAL(21,2))
  FROM clean_transactions WHERE created_at IS NOT NULL AND to_card_id IN (SELECT id FROM clean_cards)
)
SELECT card_id, transaction_id, created_at, delta,
       CAST(SUM(delta) OVER (PARTITION BY card_id ORDER BY created_at, transaction_id
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_net
FROM m
"""

DAILY_STATUS_BREAKDOWN_SQL = clean_ctes("transactions") + """
SELECT CAST(created_at AS DATE) AS transaction_date,
       COUNT(*) FILTER (WHERE lower(rtrim(status)) = 'success') AS success,
       COUNT(*) FILTER (WHERE lower(rtrim(status)) = 'pending') AS pending,
       COUNT(*) FILTER (WHERE lower(rtrim(status)) = 'failed') AS failed,
       COUNT(*) FILTER (WHERE lower(rtrim(status)) = 'reversed') AS reversed,
       COUNT(*) FILTER (WHERE status IS NOT NULL AND lower(rtrim(status))
                        NOT IN ('success', 'pending', 'failed', 'reversed')) AS other,
       COUNT(*) FILTER (WHERE status IS NULL) AS missing
FROM clean_transactions GROUP BY 1
"""

VOLUME_ROLLUP_SQL = clean_ctes("transactions") + """,
t AS (SELECT CAST(year(created_at) AS INTEGER) AS y, CAST(month(created_at) AS INTEGER) AS m,
             CAST(day(created_at) AS INTEGER) AS d, amount FROM clean_transactions)
SELECT 'day' AS level, y AS year, m AS month, d AS day, COUNT(*) AS transactions,
       CAST(SUM(amount) AS DECIMAL(30,2)) AS amount FROM t WHERE y IS NOT NULL GROUP BY y, m, d
UNION ALL
SELECT 'month', y, m, NULL, COUNT(*), CAST(SUM(amount) AS DECIMAL(30,2)) FROM t
WHERE y IS NOT NULL GROUP BY y, m
UNION ALL
SELECT 'year', y, NULL, NULL, COUNT(*), CAST(SUM(amount) AS DECIMAL(30,2)) FROM t
WHERE y IS NOT NULL GROUP BY y
UNION ALL
SELECT 'all', NULL, NULL, NULL, COUNT(*), CAST(SUM(amount) AS DECIMAL(30,2)) FROM t
"""

HOURLY_FAILURE_RATE_SQL = clean_ctes("transactions") + f"""
SELECT CAST(hour(created_at) AS INTEGER) AS hour, COUNT(*) AS transactions,
       COUNT(*) FILTER (WHERE {_FAILED}) AS failed,
       COUNT(*) FILTER (WHERE {_FAILED}) / COUNT(*) AS failure_rate
FROM clean_transactions WHERE created_at IS NOT NULL GROUP BY 1
"""

TRANSACTION_TYPE_MIX_SQL = clean_ctes("transactions") + """
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, lower(trim(transaction_type))
       AS transaction_type, COUNT(*) AS transactions, CAST(SUM(amount) AS DECIMAL(30,2)) AS amount
FROM clean_transactions WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

FRAUD_REASON_DAILY_SQL = f"""
WITH signals AS ({R.FRAUD_SIGNALS_SQL.strip()})
SELECT CAST(created_at AS DATE) AS transaction_date, fraud_reason, COUNT(*) AS signals,
       CAST(SUM(amount) AS DECIMAL(30,2)) AS amount
FROM signals GROUP BY 1, 2
"""

CARD_LIMIT_UTILISATION_SQL = clean_ctes("cards", "transactions") + f""",
recent AS (SELECT from_card_id, COUNT(*) AS n, CAST(SUM(amount) AS DECIMAL(30,2)) AS total
FROM clean_transactions WHERE created_at >= TIMESTAMP '{_R.as_of - timedelta(days=30):%Y-%m-%d %H:%M:%S}'
  AND created_at < TIMESTAMP '{_R.as_of:%Y-%m-%d %H:%M:%S}' GROUP BY from_card_id)
SELECT id AS card_id, user_id, limit_amount, COALESCE(n, 0) AS transactions,
       COALESCE(total, 0) AS spent,
       CASE WHEN limit_amount > 0
            THEN CAST(COALESCE(total, 0) AS DOUBLE) / CAST(limit_amount AS DOUBLE) END AS utilisation,
       COALESCE(total, 0) > limit_amount AS over_limit
FROM clean_cards LEFT JOIN recent ON from_card_id = id
"""
