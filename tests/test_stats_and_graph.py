"""Exact medians on skewed groups, robust outliers, and graph operators on small graphs."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F
import pandas as pd

from ledgerlens.operators import graph as G
from ledgerlens.operators.stats import group_median, robust_outliers


def test_group_median_matches_pandas(spark):
    rng = random.Random(5)
    rows = []
    for g in range(30):
        n = rng.choice([1, 2, 3, 10, 21, 100, 2001])
        rows += [(g, float(rng.choice([1, 2, 2, 3, 5, 8, 13, rng.random()]))) for _ in range(n)]
    rows += [(99, 7.0)] * 5000 + [(99, 1.0)] * 4999 + [(99, None)] * 3
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r.g: (r.n, r.median) for r in group_median(df, ["g"], "x", accuracy=100).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "x"]).dropna()
    want = {g: (len(s), float(s.median())) for g, s in pdf.groupby("g")["x"]}
    assert got.keys() == want.keys()
    for g in want:
        assert got[g][0] == want[g][0]
        assert abs(got[g][1] - want[g][1]) < 1e-12, g


def test_robust_outliers_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = []
    for card in range(6):
        n = [5, 20, 21, 60, 200, 40][card]
        amounts = np.exp(rng.normal(8, 0.3, n))
        if card >= 2:
            amounts[0] = amounts[0] * 400
        rows += [(card * 1000 + i, card, float(round(a, 2))) for i, a in enumerate(amounts)]
    df = spark.createDataFrame(rows, "id bigint, card bigint, amount double")
    got = {r.id: r.score for r in robust_outliers(df, "card", "amount").collect()}
    want = {}
    pdf = pd.DataFrame(rows, columns=["id", "card", "amount"])
    for card, part in pdf.groupby("card"):
        if len(part) < 20:
            continue
        x = np.log(part["amount"].to_numpy())
        m = np.median(x)
        mad = np.median(np.abs(x - m))
        if mad <= 0:
            continue
        score = (x - m) / mad
        want.update({i: s for i, s in zip(part["id"], score) if abs(s) > 5})
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_medians_are_not_found_again_while_scoring(spark):
    # Each step in the plan of the scores would hold a busy card's sorted rows at the same time.
    df = spark.createDataFrame([(i, 1, float(i + 1)) for i in range(30)], "id bigint, card bigint, amount double")
    plan = robust_outliers(df, "card", "amount")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join Inner") == 2 and "Aggregate" not in plan and "Window" not in plan


def test_connected_components_small_graph(spark):
    vertices = spark.createDataFrame([(i,) for i in range(1, 13)], "id bigint")
    # Two chains in shuffled order, a triangle, and isolated vertices 11 and 12.
    edges = [(9, 8), (5, 4), (2, 1), (3, 2), (4, 3), (7, 6), (8, 7), (10, 9), (10, 10)]
    edges += [(1, 2), (2, 1)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.id: r.component_id for r in G.connected_components(vertices, df).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 6, 7: 6, 8: 6, 9: 6, 10: 6, 11: 11, 12: 12}


def test_reach_within_counts_fewest_hops(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (4, 5), (1, 3), (9, 1), (6, 6)],
                                  "src bigint, dst bigint")
    seeds = spark.createDataFrame([(1,), (6,)], "card_id bigint")
    got = {r.card_id: r.hops for r in G.reach_within(seeds, edges, 3).collect()}
    assert got == {1: 0, 6: 0, 2: 1, 3: 1, 4: 2, 5: 3}


def test_weighted_pagerank_matches_power_iteration(spark):
    nodes = spark.createDataFrame([(i,) for i in range(5)], "user_id bigint")
    w = [(0, 1, 2.0), (1, 2, 1.0), (2, 0, 1.0), (2, 1, 3.0), (3, 2, 1.0)]
    got = {r.user_id: r.rank for r in G.weighted_pagerank(
        nodes, spark.createDataFrame(w, "src bigint, dst bigint, w double"), tol=1e-12).collect()}
    n = 5
    m = np.zeros((n, n))
    for u, v, x in w:
        m[u, v] = x
    out = m.sum(1)
    p = np.divide(m, out[:, None], out=np.zeros_like(m), where=out[:, None] > 0)
    r = np.full(n, 1 / n)
    for _ in range(2000):
        r = 0.15 / n + 0.85 * (r @ p + r[out == 0].sum() / n)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[i] - r[i]) / r[i] < 1e-6 for i in range(n))


def test_pagerank_moves_ranks_and_leaves_edges_in_place(spark, monkeypatch):
    frame, plans = type(spark.range(1)), []
    checkpoint = frame.checkpoint

    def noted(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df, *args)

    monkeypatch.setattr(frame, "checkpoint", noted)
    nodes = spark.range(20).select(F.col("id").alias("user_id"))
    weights = spark.range(20).select(F.col("id").alias("src"), F.floor(F.col("id") / 2).alias("dst"),
                                     F.lit(1.0).alias("w")).filter("src != dst")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ranks = G.weighted_pagerank(nodes, weights, tol=0.1)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert ranks.count() == 20 and len(plans) > 2
    assert not [p for p in plans[1:] if re.search(r"hashpartitioning\(_u#\w+, \d+\), ENSURE_REQUIREMENTS", p)]
