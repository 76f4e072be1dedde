"""The load pipeline: isolation of failed sources, audit ids and exports, reruns."""

from __future__ import annotations

import json
import os
from datetime import datetime
from decimal import Decimal
from ledgerlens.sources.sinks import csv_scan, csv_sink


def test_csv_export_keeps_every_character(spark, tmp_path):
    schema = "id bigint, note string, at timestamp_ntz, amount decimal(20,2)"
    # Made-up notes with the characters a CSV export most often damages.
    notes = [" leading", "trailing ", "a,b", 'say "hi", ok', "line\nbreak", "Кириллица ʻ",
             "", None, '""', "\\"]
    amounts = [Decimal("0.01"), None, Decimal("-12.50"), Decimal("1000000.00"), None,
               Decimal("0.00"), Decimal("7.10"), None, Decimal("99999999999.99"), Decimal("3.00")]
    rows = [(i, n, datetime(2024, 1, 1, 10, 0, 0, 123456 + i), a)
            for i, (n, a) in enumerate(zip(notes, amounts))]
    df = spark.createDataFrame(rows, schema)
    path = csv_sink(df, str(tmp_path / "export"))
    back = csv_scan(spark, path, schema=df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_csv_export_is_cut_into_files_that_one_task_can_read(spark, tmp_path):
    path = csv_sink(spark.range(25).coalesce(1), str(tmp_path / "export"), file_rows=10)
    assert sorted(len(f.read_text().splitlines()) - 1 for f in tmp_path.glob("export/*.csv")) == [5, 10, 10]
    assert sorted(int(r.id) for r in csv_scan(spark, path).collect()) == list(range(25))


def test_text_like_the_null_marker_survives_export(spark, tmp_path):
    # Made-up texts around the marker.
    values = ["\\N", "\\\\N", "N", "\\", None, "", "\\N\n"]
    df = spark.createDataFrame(list(enumerate(values)), "id int, text string")
    back = csv_scan(spark, csv_sink(df, str(tmp_path / "out")), df.schema)
    assert [r.text for r in back.orderBy("id").collect()] == values


def test_time_with_trailing_line_break_is_no_time(spark):
    from ledgerlens.functions.cleaning import timestamp_value

    df = spark.createDataFrame([("2025-03-01",), ("2025-03-01\n",)], "t string")
    assert [r[0] is None for r in df.select(timestamp_value("t")).collect()] == [False, True]
