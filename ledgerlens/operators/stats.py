"""Exact per-group order statistics that stay bounded when one group is huge.

An exact median normally needs all of a group's values in one task. Here a bounded
quantile sketch (``percentile_approx``) first brackets the median of every group; the
values inside the bracket are counted per distinct value, and only that small band is
ranked. With sketch accuracy ``a`` the band holds about ``6 n / a`` rows of a group of
``n`` (ties collapse to one row), so a group holding a third of all rows costs the same
memory per task as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources.workspace import ensure_checkpoint_dir


def group_median(df: DataFrame, keys: list[str], value: str, accuracy: int = 10000,
                 out: str = "median") -> DataFrame:
    """Exact median of ``value`` per ``keys`` (mean of the two middle values for even n).

    Rows with a NULL value are ignored. Returns ``keys``, ``n`` and ``out``.

    The brackets are stored: a sketch that is computed again may give others, and the values
    below a bracket must be counted by the same one as those inside.
    """
    ensure_checkpoint_dir(df.sparkSession)
    v = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    delta = 2.0 / accuracy
    bounds = v.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - delta), min(1.0, 0.5 + delta)], accuracy)
        .alias("_b"))
    bounds = bounds.select(*keys, "n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi")).checkpoint()
    tagged = v.join(bounds, keys, "inner")
    below = (tagged.groupBy(*keys).agg(F.count_if(F.col("_v") < F.col("_lo")).alias("_below")))
    band = (tagged.filter((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
            .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")))
    upto = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (band.join(below, keys, "inner").join(bounds.select(*keys, "n"), keys, "inner")
              .withColumn("_cum", F.col("_below") + F.sum("_c").over(upto)))
    # The k-th smallest value is the first band value whose cumulative count reaches k.
    k1 = F.floor((F.col("n") + 1) / 2)
    k2 = F.floor(F.col("n") / 2) + 1
    picked = ranked.groupBy(*keys, "n").agg(
        F.min(F.when(F.col("_cum") >= k1, F.col("_v"))).alias("_m1"),
        F.min(F.when(F.col("_cum") >= k2, F.col("_v"))).alias("_m2"))
    median = F.when(F.col("n") % 2 == 1, F.col("_m1")).otherwise((F.col("_m1") + F.col("_m2")) / 2)
    return picked.select(*keys, "n", median.alias(out))


def robust_outliers(df: DataFrame, key: str, value: str, min_rows: int = 20,
                    threshold: float = 5.0, accuracy: int = 10000) -> DataFrame:
    """Rows whose robust score (x - median) / MAD of their group exceeds ``threshold``.

    ``value`` must be positive; x is its natural log. Groups need ``min_rows`` rows and a
    MAD above zero. Returns the input columns plus ``score``.

    Medians are stored once found. Otherwise all steps, which share ``key``, would run in one
    stage, whose tasks hold the sorted rows of every step in memory at the same time.
    """
    x = df.withColumn("_x", F.log(F.col(value).cast("double")))
    m = group_median(x, [key], "_x", accuracy, "_m").filter(F.col("n") >= min_rows).checkpoint()
    with_m = x.join(m.select(key, "_m"), key, "inner").withColumn(
        "_dev", F.abs(F.col("_x") - F.col("_m")))
    mad = group_median(with_m, [key], "_dev", accuracy, "_mad").filter(F.col("_mad") > 0).checkpoint()
    scored = with_m.join(mad.select(key, "_mad"), key, "inner").withColumn(
        "score", (F.col("_x") - F.col("_m")) / F.col("_mad"))
    return scored.filter(F.abs("score") > threshold).drop("_x", "_m", "_dev", "_mad")
