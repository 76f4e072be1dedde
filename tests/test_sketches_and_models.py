"""Approximate dashboards within their error bounds, and the learned scores' quality."""

from __future__ import annotations

import math
from pyspark.sql import functions as F
from ledgerlens.operators import sketches as S
from ledgerlens.plans.inputs import Inputs


def test_approx_distinct_counterparties_within_bounds(spark, mid_dir):
    raw = Inputs(spark, mid_dir).raw("transactions")
    est = S.approx_distinct_counterparties(raw)
    exact = (raw.filter(F.col("from_card_id").isNotNull()).groupBy("from_card_id")
             .agg(F.count_distinct("to_card_id").alias("exact")))
    both = est.join(exact, "from_card_id").collect()
    assert len(both) == exact.count() == est.count()
    rel = [abs(r.approx_receivers - r.exact) / r.exact if r.exact else r.approx_receivers
           for r in both]
    assert all(r <= 0.15 for r in rel)
    assert sum(r <= 0.05 for r in rel) >= 0.95 * len(rel)


def test_approx_daily_active_cards_within_bounds(spark, mid_dir):
    t = Inputs(spark, mid_dir).transactions
    est = S.approx_daily_active_cards(t)
    exact = (t.filter(F.col("from_card_id").isNotNull() & F.col("created_at").isNotNull())
             .groupBy(F.to_date("created_at").alias("transaction_date"))
             .agg(F.count_distinct("from_card_id").alias("exact"), F.count(F.lit(1)).alias("n")))
    both = est.join(exact, "transaction_date").collect()
    assert all(r.rows == r.n for r in both)
    rel = [abs(r.approx_cards - r.exact) / r.exact for r in both]
    assert max(rel) <= 0.15 and sum(x <= 0.05 for x in rel) >= 0.95 * len(rel)


def test_approx_quantiles_rank_error(spark, small_dir):
    t = Inputs(spark, small_dir).transactions.filter(F.col("created_at").isNotNull())
    keyed = t.select(F.trunc(F.to_date("created_at"), "month").alias("month"),
                     F.lower(F.trim("transaction_type")).alias("transaction_type"), "amount")
    q = {(r.month, r.transaction_type): r for r in S.approx_amount_quantiles(t).collect()}
    groups = {}
    for r in keyed.collect():
        groups.setdefault((r.month, r.transaction_type), []).append(r.amount)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert q[key].rows == n
        for level, got in ((0.5, q[key].p50), (0.9, q[key].p90), (0.99, q[key].p99)):
            target = math.ceil(level * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9


def test_heavy_hitters_are_exact_above_the_share(spark, mid_dir):
    raw = Inputs(spark, mid_dir).raw("transactions").filter(F.col("to_card_id").isNotNull())
    total = raw.count()
    exact = {r.to_card_id: r["count"] for r in raw.groupBy("to_card_id").count().collect()
             if r["count"] >= 0.01 * total}
    got = {r.to_card_id: r.rows for r in S.heavy_hitters(raw, "to_card_id").collect()}
    assert got == exact


def _largest_partition(df) -> int:
    return df.groupBy(F.spark_partition_id().alias("p")).count().agg(F.max("count")).first()[0]
