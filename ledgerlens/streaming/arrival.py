"""Late-arrival detection in file order, computed without one task per file.

For every row the latest event time seen earlier in the same file is a running maximum
over the file's rows. Rows are cut into blocks of consecutive positions: a first pass
takes each block's maximum, a prefix maximum over the small table of blocks gives what
came before each block, and a window inside each block finishes the job. Work spreads
over all blocks however large a single file is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1 << 16


def max_seen_before(df: DataFrame, time_col: str = "created_at", file_col: str = "_file",
                    row_col: str = "_row", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``max_seen_at``: the latest non-NULL ``time_col`` of earlier rows in the same file."""
    blocked = df.withColumn("_block", F.floor(F.col(row_col) / block_rows))
    block_max = blocked.groupBy(file_col, "_block").agg(F.max(time_col).alias("_bmax"))
    earlier_blocks = Window.partitionBy(file_col).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    prefix = block_max.select(file_col, "_block", F.max("_bmax").over(earlier_blocks).alias("_pmax"))
    earlier_rows = Window.partitionBy(file_col, "_block").orderBy(row_col).rowsBetween(
        Window.unboundedPreceding, -1)
    within = blocked.withColumn("_wmax", F.max(time_col).over(earlier_rows))
    return (within.join(prefix, [file_col, "_block"], "inner")
            .withColumn("max_seen_at", F.greatest("_pmax", "_wmax"))
            .drop("_block", "_pmax", "_wmax"))


def late_rows(df: DataFrame, lateness: str = "2 days", id_col: str = "id",
              time_col: str = "created_at", keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows whose time is more than ``lateness`` behind the latest time seen before them.

    ``keep`` names further columns of ``df`` to return.
    """
    seen = max_seen_before(df, time_col)
    late = seen.filter(F.col(time_col).isNotNull() & F.col("max_seen_at").isNotNull()
                       & (F.col(time_col) < F.col("max_seen_at") - F.expr(f"INTERVAL {lateness}")))
    micros = F.timestamp_diff("MICROSECOND", F.col(time_col), F.col("max_seen_at"))
    return late.select(F.col(id_col).alias("transaction_id"), time_col, "max_seen_at",
                       F.floor(micros / 1000000).cast("bigint").alias("lateness_seconds"), *keep)
