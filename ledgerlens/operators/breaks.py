"""Days on which a merchant's daily number of payments changed for good."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_series(counts: np.ndarray, penalty: float) -> list[int]:
    """Where the periods of a series of daily counts start, so that their total cost is smallest.

    A period of L days with S payments costs -S * ln(S / L), and each one after the first costs
    ``penalty`` more. The best split up to a day extends the best split up to some earlier one.
    """
    sums = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    best = np.zeros(len(sums))
    best[0] = -penalty
    start = np.zeros(len(sums), int)
    for end in range(1, len(sums)):
        total, days = sums[end] - sums[:end], np.arange(end, 0, -1)
        costs = best[:end] + penalty - total * np.log(np.where(total > 0, total / days, 1))
        start[end] = costs.argmin()
        best[end] = costs[start[end]]
    starts, end = [], len(counts)
    while end:
        end = int(start[end])
        starts.append(end)
    return starts[::-1]


def merchant_volume_breaks(settlement: DataFrame, first: date, last: date, strictness: float = 3) -> DataFrame:
    """Periods of steady daily payments per merchant card between two days, without gaps.

    ``settlement`` has ``merchant_card_id``, ``settlement_date`` and ``payments``. The penalty for
    a break grows with ``strictness`` and with how much a merchant's neighbouring days differ.
    One merchant is one short series, however many payments it has.
    """
    days = (last - first).days + 1
    known = (settlement.filter(F.col("settlement_date").between(F.lit(first), F.lit(last)) & (F.col("payments") > 0))
             .select("merchant_card_id", F.datediff("settlement_date", F.lit(first)).alias("day"), "payments"))

    def periods(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(days, np.int64)
        np.add.at(counts, rows["day"], rows["payments"])
        noise = (np.diff(counts) ** 2).mean() / 2 if days > 1 else 0
        penalty = strictness * math.log(days) * max(1, noise / counts.mean())
        starts = split_series(counts, penalty)
        ends = [*starts[1:], days]
        sums = [int(counts[a:b].sum()) for a, b in zip(starts, ends)]
        return pd.DataFrame({
            "merchant_card_id": rows["merchant_card_id"].iloc[0],
            "first_day": [first + timedelta(a) for a in starts],
            "last_day": [first + timedelta(b - 1) for b in ends], "payments": sums,
            "daily_mean": [s / (b - a) for s, a, b in zip(sums, starts, ends)]})

    return known.groupBy("merchant_card_id").applyInPandas(
        periods, "merchant_card_id bigint, first_day date, last_day date, payments bigint, daily_mean double")
