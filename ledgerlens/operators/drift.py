"""Changes in what an extract looks like, from one month to the next.

A month is summed up in a few thousand rows at most per column: exact counts of hours, statuses
and types, and evenly spaced quantiles of the amounts. Months are compared by these alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.cleaning import strip_space

QUANTILES = 1000            # the amounts' shares are right to within one in a thousand


def month_summary(transactions: DataFrame) -> DataFrame:
    """Per month, column and value, the ``share`` of rows, with the month's number of ``rows``.

    ``number`` holds the value of an ordered column, ``word`` that of the others, where NULL is a
    value of its own. Rows without a time are left out.
    """
    rows = (transactions.filter(F.col("created_at").isNotNull())
            .select(F.trunc("created_at", "month").alias("month"), "amount",
                    F.hour("created_at").alias("hour"), F.lower(strip_space("status")).alias("status"),
                    F.lower(strip_space("transaction_type")).alias("transaction_type")))
    totals = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("amount", [(n + 0.5) / QUANTILES for n in range(QUANTILES)], 10 * QUANTILES)
        .cast("array<double>").alias("points"))
    amounts = totals.select("month", "rows", F.lit("amount").alias("column_name"),
                            F.explode("points").alias("number"),
                            F.lit(None).cast("string").alias("word"), F.lit(1 / QUANTILES).alias("share"))
    value = F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"),
                 (F.col(name) if name == "hour" else F.lit(None)).cast("double").alias("number"),
                 (F.lit(None) if name == "hour" else F.col(name)).cast("string").alias("word"))
        for name in ("hour", "status", "transaction_type")])).alias("v")
    counts = rows.select("month", value).groupBy("month", "v").agg(F.count(F.lit(1)).alias("n"))
    return amounts.unionByName(counts.join(totals.select("month", "rows"), "month").select(
        "month", "rows", "v.column_name", "v.number", "v.word", (F.col("n") / F.col("rows")).alias("share")))


def extract_drift(summaries: DataFrame) -> DataFrame:
    """How far each month's columns moved from the month before, from ``month_summary`` rows.

    ``shift`` is the largest difference between the shares of rows up to any value, for amounts
    and hours, and between the shares of any one value for texts. A column has ``drifted`` if it
    moved further than chance and a small tolerance explain. Months without a month before them
    are left out.
    """
    sizes = summaries.select("month", "rows").distinct()
    before = sizes.select(F.add_months("month", 1).alias("month"), F.col("rows").alias("previous_rows"))
    pairs = sizes.join(before, "month")
    # Every share counts for its own month, and against the next one.
    sides = summaries.select("month", "column_name", "number", "word", "share").unionByName(
        summaries.select(F.add_months("month", 1).alias("month"), "column_name", "number", "word",
                         (-F.col("share")).alias("share")))
    apart = sides.groupBy("month", "column_name", "number", "word").agg(F.sum("share").alias("apart"))
    up_to = Window.partitionBy("month", "column_name").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    ordered = F.col("column_name").isin("amount", "hour")
    shifts = (apart.withColumn("sum", F.sum("apart").over(up_to))
              .groupBy("month", "column_name")
              .agg(F.max(F.abs(F.when(ordered, F.col("sum")).otherwise(F.col("apart")))).alias("shift")))
    allowed = 0.02 + 1.7 * F.sqrt(1 / F.col("rows") + 1 / F.col("previous_rows"))
    return shifts.join(pairs, "month").select("month", "column_name", "rows", "previous_rows", "shift",
                                              (F.col("shift") > allowed).alias("drifted"))
