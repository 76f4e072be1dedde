"""The register of fraud cases: what each delivery of transactions tells, and how it adds up.

A case is kept as facts: the first version of a transaction that met a fraud rule, and its last
version. Facts from several deliveries combine by taking the earliest and the latest, so it
makes no difference how an extract was cut into deliveries or whether one was applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.rules import Rules, fraud_reason, with_sender_card

POSITION = ("_file", "_row")
CONFIRMED, CLEARED, OPEN = "confirmed", "cleared", "open"


def case_facts(transactions: DataFrame, cards: DataFrame, rules: Rules = Rules(),
               position: tuple[str, ...] = POSITION) -> DataFrame:
    """Per transaction id, ``first`` (first version with a reason, or NULL) and ``last``.

    Both hold the ``position`` columns, by which versions are ordered, and the ``reason``. A
    version has none when no rule holds or its sender is missing or unknown.

    Versions are dealt out by transaction before Spark sorts them to find the first and the last,
    since a busy card's are together until then.
    """
    labelled = with_sender_card(transactions.filter("id IS NOT NULL"), cards.hint("shuffle_hash"), "left")
    # Every card has a limit once it is cleaned, so a missing one means an unknown sender.
    reason = F.when(F.col("limit_amount").isNotNull(), fraud_reason(rules))
    versions = (labelled.select(F.col("id").alias("transaction_id"), F.struct(*position, reason.alias("reason"))
                                .alias("version")).repartition("transaction_id"))
    flagged = F.when(F.col("version.reason").isNotNull(), F.col("version"))
    return versions.groupBy("transaction_id").agg(F.min(flagged).alias("first"), F.max("version").alias("last"))


def new_facts(facts: DataFrame, known: DataFrame) -> DataFrame:
    """The facts worth keeping: those of flagged transactions, and later versions of ``known`` cases."""
    ids = known.select("transaction_id").distinct()
    later = facts.filter(F.col("first").isNull()).join(ids, "transaction_id", "left_semi")
    return facts.filter(F.col("first").isNotNull()).unionByName(later)


def disputed_ids(logs: DataFrame) -> DataFrame:
    """Transactions that a customer has disputed."""
    return logs.filter(F.col("event") == "chargeback").select("transaction_id").distinct()


def case_register(facts: DataFrame, disputed: DataFrame) -> DataFrame:
    """One row per case: its first and its current reason, and its state.

    A disputed case is confirmed. Otherwise it is open while its last version has a reason, and
    cleared once a correction has removed it.
    """
    cases = facts.groupBy("transaction_id").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    marks = disputed.select("transaction_id").distinct().withColumn("_disputed", F.lit(True))
    return (cases.filter(F.col("first").isNotNull()).join(marks, "transaction_id", "left")
            .select("transaction_id", F.col("first.reason").alias("first_reason"),
                    F.col("last.reason").alias("current_reason"),
                    F.when(F.col("_disputed"), F.lit(CONFIRMED))
                    .when(F.col("last.reason").isNull(), F.lit(CLEARED))
                    .otherwise(F.lit(OPEN)).alias("state")))
