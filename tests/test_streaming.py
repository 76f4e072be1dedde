"""Streaming jobs: same results as the batch rules, exactly once across stops and restarts."""

from __future__ import annotations

import os
import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerlens.functions.cleaning import timestamp_value
from ledgerlens.plans.inputs import Inputs
from ledgerlens.sources.extracts import read_extract_with_position
from ledgerlens.sources.workspace import Workspace, new_workspace
from ledgerlens.streaming import jobs as S
from ledgerlens.streaming.arrival import late_rows

from .conftest import canon


def _split_extract(src_dir, folder, pieces=2):
    """Copy the transactions extract as numbered files, as a source delivers them."""
    table = pq.read_table(f"{src_dir}/transactions.parquet")
    step = (table.num_rows + pieces - 1) // pieces
    paths = []
    for i in range(pieces):
        path = folder / f"transactions-{i}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_late_rows_match_a_running_maximum(spark, odd_dir):
    raw = read_extract_with_position(spark, odd_dir, "transactions")
    timed = raw.select("id", timestamp_value("created_at").alias("created_at"), "_file", "_row")
    got = canon(late_rows(timed).collect())
    rows = timed.orderBy("_file", "_row").collect()
    want, best, current_file = [], None, None
    for r in rows:
        if r._file != current_file:
            best, current_file = None, r._file
        if r.created_at is not None and best is not None:
            gap = best - r.created_at
            if gap.total_seconds() > 2 * 86400:
                want.append((r.id, r.created_at, best, int(gap.total_seconds() // 1)))
        if r.created_at is not None and (best is None or r.created_at > best):
            best = r.created_at
    assert got == canon(want)


def test_late_rows_blocks_do_not_change_the_answer(spark, odd_dir):
    from ledgerlens.streaming.arrival import max_seen_before

    raw = read_extract_with_position(spark, odd_dir, "transactions")
    timed = raw.select("id", timestamp_value("created_at").alias("created_at"), "_file", "_row")
    small = max_seen_before(timed, block_rows=7).select("_row", "max_seen_at")
    large = max_seen_before(timed).select("_row", "max_seen_at")
    assert canon(small.collect()) == canon(large.collect())


def test_card_velocity_counts_late_rows(spark, tmp_path):
    from ledgerlens.sources.extracts import EXTRACT_SCHEMAS

    inbox = tmp_path / "inbox"
    inbox.mkdir()
    schema = EXTRACT_SCHEMAS["transactions"]
    # Made-up rows: card 7 sends four rows in one window; the fifth arrives a day later,
    # in a second file, after rows of another day.
    first = [(i, 7, 8, "10", "success", f"2025-01-01 10:0{i}:00", "transfer", None)
             for i in range(4)]
    first += [(10 + i, 9, 8, "1", "success", f"2025-01-02 10:0{i}:00", "transfer", None)
              for i in range(5)]
    second = [(99, 7, 8, "5", "failed", "2025-01-01 10:09:59", "transfer", None),
              (100, 7, 8, "5", "failed", "2025-01-01 10:10:00", "transfer", None)]
    for i, rows in enumerate((first, second)):
        pq.write_table(spark.createDataFrame(rows, schema).toArrow(),
                       inbox / f"transactions-{i}.parquet")
    out = S.stream_card_velocity(spark, str(inbox), new_workspace(spark),
                                 pattern="transactions-*.parquet")
    got = {(r.from_card_id, str(r.window_start)): (r.transactions, str(r.amount))
           for r in out.collect()}
    assert got == {(7, "2025-01-01 10:00:00"): (5, "45.00"),
                   (9, "2025-01-02 10:00:00"): (5, "5.00")}


def test_log_ingest_drops_redelivered_ids(spark, odd_dir):
    ws = new_workspace(spark)
    out = S.stream_log_ingest(spark, odd_dir, ws)
    again = S.stream_log_ingest(spark, odd_dir, ws)
    distinct = Inputs(spark, odd_dir).logs.select("id").distinct().count()
    assert out.count() == distinct == again.count()
    assert out.groupBy("id").count().filter(F.col("count") > 1).count() == 0


def test_failure_alerts_are_not_repeated_after_restart(spark, small_dir, tmp_path):
    inbox = tmp_path / "inbox"
    staged = tmp_path / "staged"
    inbox.mkdir()
    staged.mkdir()
    first, second = _split_extract(small_dir, staged)
    inp = Inputs(spark, small_dir)
    ws = new_workspace(spark)
    shutil.copy(first, inbox / first.name)
    early = S.stream_failure_alerts(spark, str(inbox), inp.users, inp.cards, ws,
                                    pattern="transactions-*.parquet").collect()
    shutil.copy(second, inbox / second.name)
    final = S.stream_failure_alerts(spark, str(inbox), inp.users, inp.cards, ws,
                                    pattern="transactions-*.parquet").collect()
    again = S.stream_failure_alerts(spark, str(inbox), inp.users, inp.cards, ws,
                                    pattern="transactions-*.parquet").collect()
    assert set(map(tuple, early)) <= set(map(tuple, final))
    assert len({r.user_id for r in final}) == len(final) == len(again)
    whole = S.stream_failure_alerts(spark, small_dir, inp.users, inp.cards,
                                    new_workspace(spark)).collect()
    assert sorted(map(tuple, final)) == sorted(map(tuple, whole))


def test_failure_alerts_keep_no_state_in_the_stream(spark, small_dir, tmp_path):
    inp, ws = Inputs(spark, small_dir), Workspace(str(tmp_path), "run")
    assert S.stream_failure_alerts(spark, small_dir, inp.users, inp.cards, ws).count() > 0
    progress = {path.name for path in Path(ws.state_dir("failure_alerts_stream")).iterdir()}
    assert "commits" in progress and "state" not in progress


def test_late_rows_stream_equals_the_file_scan(spark, odd_dir, tmp_path):
    raw = read_extract_with_position(spark, odd_dir, "transactions")
    timed = raw.select("id", timestamp_value("created_at").alias("created_at"), "_file", "_row")
    expected = canon(late_rows(timed).collect())
    ws = new_workspace(spark)
    assert canon(S.stream_late_rows(spark, odd_dir, ws).collect()) == expected
    assert canon(S.stream_late_rows(spark, odd_dir, ws).collect()) == expected


def test_replayed_batch_changes_nothing(spark, tmp_path):
    """Only changed rows are added per batch, and a batch added twice counts once."""
    location = str(tmp_path / "changes")
    state = spark.createDataFrame([(1, 5)], "card bigint, n bigint")
    for batch_id, rows in ((0, state), (1, state.withColumn("n", F.lit(6).cast("bigint"))),
                           (1, state.withColumn("n", F.lit(6).cast("bigint")))):
        S.add_changes(rows, batch_id, location)
    log = S.change_log(spark, location, state.schema)
    assert canon(log.collect()) == [(1, 5, 0), (1, 6, 1), (1, 6, 1)]


def test_late_rows_and_velocity_after_a_lost_commit(spark, small_dir, tmp_path):
    """The last batch runs again when its commit is missing, with the same results."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    _split_extract(small_dir, inbox, pieces=3)
    ws = new_workspace(spark)
    jobs = {"late_rows_stream": S.stream_late_rows,
            "card_velocity_stream": partial(S.stream_card_velocity, min_rows=1)}
    for state, job in jobs.items():
        def run():
            return canon(job(spark, str(inbox), ws, pattern="transactions-*.parquet",
                             files_per_batch=1).collect())
        once = run()
        commits = Path(ws.state_dir(state).removeprefix("file:")) / "commits"
        last = max(int(p.name) for p in commits.iterdir() if p.name.isdigit())
        assert last == 2
        for path in (commits / str(last), commits / f".{last}.crc"):
            path.unlink(missing_ok=True)
        assert once and run() == once


def test_bounded_velocity_adds_up_files_and_counts_a_replayed_batch_once(spark, small_dir, tmp_path):
    """Windows that several files touch are whole, and the stream carries no state along."""
    parts = tmp_path / "transactions.parquet"
    parts.mkdir()
    _split_extract(small_dir, parts, pieces=3)
    ws = new_workspace(spark)

    def run():
        return canon(S.card_velocity_bounded(spark, str(tmp_path), ws, min_rows=2, files_per_batch=1).collect())

    once = run()
    assert once == canon(S.stream_card_velocity(spark, small_dir, new_workspace(spark), min_rows=2).collect())
    checkpoint = Path(ws.state_dir("card_velocity_bounded").removeprefix("file:"))
    assert not (checkpoint / "state").exists()
    for path in (checkpoint / "commits" / "2", checkpoint / "commits" / ".2.crc"):
        path.unlink(missing_ok=True)
    assert once and run() == once
