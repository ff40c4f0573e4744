"""Fills that arrive late, out of order, or under another session time zone still count."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from frames import assert_rows_match
from regimelens.plans.inputs import Tables
from regimelens.streaming import fills as stream
from regimelens.streaming import day_tables
from regimelens.streaming.day_tables import DayTables


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture
def late(spark, sf001):
    """The fills in three files, the newest days first and the oldest, months late, last."""
    folder = tempfile.mkdtemp(prefix="regimelens-late-")
    fills = spark.read.parquet(os.path.join(sf001, "fills.parquet"))
    edges = [0, *fills.approxQuantile("timestamp", [0.33, 0.66], 0.01), 1e18]
    for i, (lo, hi) in enumerate(reversed(list(zip(edges, edges[1:], strict=False)))):
        part = fills.where((fills.timestamp >= lo) & (fills.timestamp < hi))
        part.coalesce(1).write.parquet(f"{folder}/batch={i}")
    return folder


def test_stream_counts_fills_months_late_in_any_time_zone(spark, sf001, late):
    zone = spark.conf.get("spark.sql.session.timeZone")
    tables = DayTables(spark, tempfile.mkdtemp(prefix="regimelens-zone-"))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        t = Tables(spark, sf001)
        # A stop after each file: every start resumes from the checkpoint.
        for i in range(3):
            stream.maintain_days(spark, f"{late}/batch=[0-{i}]", tables, t.sentiment)
        assert_rows_match(rows(tables.market_days()), rows(t.daily_market))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("step", ["fill_sums", "_market_days"])
def test_stop_in_mid_batch_changes_nothing(spark, sf001, late, monkeypatch, step):
    t = Tables(spark, sf001)
    tables = DayTables(spark, tempfile.mkdtemp(prefix="regimelens-stop-"))
    stream.maintain_days(spark, f"{late}/batch=0", tables, t.sentiment)
    before, whole = rows(tables.account_days()), getattr(day_tables, step)

    def stopping(batch):
        raise RuntimeError("stopped")

    monkeypatch.setattr(day_tables, step, stopping)
    with pytest.raises(Exception, match="stopped"):
        stream.maintain_days(spark, f"{late}/batch=*", tables, t.sentiment)
    assert_rows_match(rows(tables.account_days()), before)
    monkeypatch.setattr(day_tables, step, whole)
    stream.maintain_days(spark, f"{late}/batch=*", tables, t.sentiment)
    assert_rows_match(rows(tables.account_days()), rows(t.daily_base))
    assert_rows_match(rows(tables.market_days()), rows(t.daily_market))


def test_time_ending_in_a_newline_is_quarantined(spark):
    from regimelens.functions.columns import parse_ist_time

    texts = spark.createDataFrame([("2-1-2024 9:05",), ("2-1-2024 9:05\n",), ("31-2-2024 9:05",)], "t string")
    assert [r[0] is not None for r in texts.select(parse_ist_time("t")).collect()] == [True, False, False]


def test_a_fill_time_is_matched_once(spark):
    from regimelens.functions.columns import parse_ist_time

    texts = spark.createDataFrame([("9-02-2024 3:04",), ("31-02-2024 03:04",), ("1-1-2024 24:00",), ("1/1/2024 1:1",), (None,)], "t string")
    times = texts.select(parse_ist_time("t").alias("ts"))
    assert [r.ts for r in times.collect()] == [dt.datetime(2024, 2, 9, 3, 4), None, None, None, None]
    assert times._jdf.queryExecution().analyzed().toString().count("RLIKE") == 1
