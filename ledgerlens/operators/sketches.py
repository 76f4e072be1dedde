"""Approximate answers with bounded memory per task.

* distinct counts use HyperLogLog sketches: for many small groups ``hll_sketch_agg``, whose
  sketches start small, for few large ones ``approx_count_distinct``;
* quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``), whose rank
  error is at most n / accuracy;
* heavy hitters use the frequent-items summary (Karp, Shenker, Papadimitriou 2003) via
  ``DataFrame.stat.freqItems``: it never misses an item above the support, and at most
  1 / support candidates come back, which are then counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.activity import normalised_type


def approx_distinct_counterparties(transactions: DataFrame, lg_size: int = 14) -> DataFrame:
    """Per sending card, about how many cards it paid; a sketch has 2^``lg_size`` cells at most."""
    t = transactions.filter(F.col("from_card_id").isNotNull())
    return (t.groupBy("from_card_id")
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("to_card_id", lg_size)), F.lit(0))
                 .cast("bigint").alias("approx_receivers")))


def approx_daily_active_cards(transactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    t = transactions.filter(F.col("from_card_id").isNotNull() & F.col("created_at").isNotNull())
    return (t.groupBy(F.to_date("created_at").alias("transaction_date"))
            .agg(F.approx_count_distinct("from_card_id", rsd).cast("bigint").alias("approx_cards"),
                 F.count(F.lit(1)).alias("rows")))


def approx_amount_quantiles(transactions: DataFrame, accuracy: int = 10000) -> DataFrame:
    t = transactions.filter(F.col("created_at").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (t.groupBy(F.trunc(F.to_date("created_at"), "month").alias("month"),
                      normalised_type().alias("transaction_type"))
            .agg(q.alias("_q"), F.count(F.lit(1)).alias("rows"))
            .select("month", "transaction_type", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"), "rows"))


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01,
                  slack: float = 0.9) -> DataFrame:
    """Values of ``column`` (non-NULL) holding at least ``share`` of the non-NULL rows.

    Candidates come from a frequent-items summary at ``share * slack`` support; a second
    pass counts every candidate exactly and all other rows together (one group), which
    also gives the total, so the result holds every value at or above ``share`` and none
    below it. Returns (column, rows).
    """
    rows = df.filter(F.col(column).isNotNull()).select(column)
    candidates = rows.stat.freqItems([column], support=share * slack).first()[0]
    candidates = [c for c in candidates if c is not None]
    key = F.when(F.col(column).isin(candidates), F.col(column)) if candidates else F.lit(None)
    counted = rows.groupBy(key.cast(df.schema[column].dataType).alias(column)).agg(
        F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return (counted.withColumn("_total", total)
            .filter(F.col(column).isNotNull() & (F.col("rows") >= F.lit(share) * F.col("_total")))
            .drop("_total"))
