"""Physical plans stay JVM-side, avoid cartesian products and prune their scans."""

from __future__ import annotations

import json

import pytest

from ledgerlens.plans import analytics_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def window_partition_counts(df) -> list[int]:
    """Number of partition keys of every window operator in the physical plan."""
    nodes = json.loads(df._jdf.queryExecution().sparkPlan().toJSON())
    return [len(n.get("partitionSpec") or []) for n in nodes
            if n.get("class", "").endswith("WindowExec")]


def test_window_check_sees_unkeyed_windows(spark, small_dir):
    # The trailing 7-day sums run one window over the daily table, bounded by the calendar.
    assert window_partition_counts(analytics_jobs.rolling_7day_volume_job(spark, small_dir)) == [0]
