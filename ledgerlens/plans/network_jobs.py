"""Jobs for the transfer-graph analytics and the approximate dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import graph as G
from ledgerlens.operators import rules as R
from ledgerlens.operators import sketches as S
from ledgerlens.operators.activity import between_known_cards
from ledgerlens.plans.inputs import Inputs


def card_edges(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Directed (src, dst) card pairs of transactions between two known cards."""
    return (between_known_cards(transactions, cards)
            .select(F.col("from_card_id").alias("src"), F.col("to_card_id").alias("dst")))


def card_transfer_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    cards = inp.cards
    comps = G.connected_components(cards.select("id"), card_edges(inp.transactions, cards))
    return comps.select(F.col("id").alias("card_id"), "component_id")


def suspicious_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    cards, transactions = inp.cards, inp.transactions
    seeds = (R.fraud_signals(transactions, cards).filter(F.col("fraud_reason") == R.FRAUD_OVER_LIMIT)
             .select(F.col("from_card_id").alias("card_id")))
    return G.reach_within(seeds, card_edges(transactions, cards), 3)


def user_transfer_weights(users: DataFrame, cards: DataFrame, transactions: DataFrame) -> DataFrame:
    """(src, dst, w): transactions sent from a card of user src to a card of user dst.

    Rows are first counted per card pair, so the join with the card owners sees each pair
    once, however many transactions it carries.
    """
    known = users.select(F.col("id").alias("user_id"))
    owners = cards.filter(F.col("user_id").isNotNull()).join(known, "user_id", "left_semi")
    pairs = (transactions.filter(F.col("from_card_id").isNotNull() & F.col("to_card_id").isNotNull())
             .groupBy("from_card_id", "to_card_id").agg(F.count(F.lit(1)).alias("n")))
    f = owners.select(F.col("id").alias("from_card_id"), F.col("user_id").alias("src"))
    t = owners.select(F.col("id").alias("to_card_id"), F.col("user_id").alias("dst"))
    return (pairs.join(f, "from_card_id", "inner").join(t, "to_card_id", "inner")
            .filter(F.col("src") != F.col("dst"))
            .groupBy("src", "dst").agg(F.sum("n").cast("double").alias("w")))


def user_transfer_pagerank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    users = inp.users
    weights = user_transfer_weights(users, inp.cards, inp.transactions)
    return G.weighted_pagerank(users.select(F.col("id").alias("user_id")).distinct(), weights)


def approx_distinct_counterparties_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_distinct_counterparties(Inputs(spark, data_dir).raw("transactions"))


def approx_daily_active_cards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_daily_active_cards(Inputs(spark, data_dir).transactions)


def approx_amount_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_amount_quantiles(Inputs(spark, data_dir).transactions)


def heavy_hitter_receivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    hitters = S.heavy_hitters(Inputs(spark, data_dir).raw("transactions"), "to_card_id")
    return hitters.select("to_card_id", F.col("rows").alias("approx_rows"))
