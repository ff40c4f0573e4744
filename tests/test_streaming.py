"""Streaming and batch-merge jobs end equal to the batch tables, over several batches.

The fill table is cut, in file order, into several files so that the stream
sees several micro-batches; late fills then land in later batches than other
fills of their day.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from frames import assert_rows_match
from regimelens import schemas
from regimelens.operators import clean, reports
from regimelens.plans import streams
from regimelens.plans.inputs import Tables
from regimelens.sources.store import read_stored
from regimelens.streaming import day_tables
from regimelens.streaming import fills as stream
from regimelens.streaming.day_tables import DayTables


@pytest.fixture(scope="module")
def landing(sf001):
    folder = tempfile.mkdtemp(prefix="regimelens-landing-")
    table = pq.read_table(os.path.join(sf001, "fills.parquet"))
    step = (table.num_rows + 3) // 4
    for i in range(4):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def _rows(df, cols=None):
    return [tuple(r) for r in (df.select(*cols) if cols else df).collect()]


def test_stream_ingest_splits_every_row_once(spark, sf001, landing):
    root = tempfile.mkdtemp(prefix="regimelens-ingest-")
    stream.ingest_fill_stream(spark, landing, root, f"{root}/_checkpoint")
    # A second start finds nothing new and must not write anything again.
    stream.ingest_fill_stream(spark, landing, root, f"{root}/_checkpoint")
    t = Tables(spark, sf001)
    clean = stream.read_sink(spark, root, "clean", schemas.FILLS)
    quarantine = stream.read_sink(spark, root, "quarantine", schemas.QUARANTINE)
    assert_rows_match(_rows(clean), _rows(t.fills))
    assert_rows_match(_rows(quarantine), _rows(t.quarantine))


def test_stored_days_equal_the_batch_tables(spark, sf001, landing):
    t = Tables(spark, sf001)
    tables = DayTables(spark, tempfile.mkdtemp(prefix="regimelens-days-"))
    stream.maintain_days(spark, landing, tables, t.sentiment)
    assert_rows_match(_rows(tables.market_days()), _rows(t.daily_market))
    assert_rows_match(_rows(tables.account_days()), _rows(t.daily_base))
    expected = t.fills.where("account IS NOT NULL").groupBy("account", "date").agg(
        {"*": "count", "closed_pnl": "sum", "size_usd": "sum", "fee": "sum"}).collect()
    by_key = {(r["account"], r["date"]): r for r in expected}
    got = tables.fill_totals().collect()
    assert len(got) == len(by_key)
    for r in got:
        e = by_key[(r["account"], r["date"])]
        assert r["n_fills"] == e["count(1)"]
        assert r["daily_pnl"] == pytest.approx(e["sum(closed_pnl)"] or 0.0, abs=1e-6)
        assert r["total_size_usd"] == pytest.approx(e["sum(size_usd)"], rel=1e-9)


@pytest.mark.parametrize("fold", [2, 32])
def test_batches_merge_into_the_batch_tables_and_count_once(spark, sf001, landing, monkeypatch, fold):
    monkeypatch.setattr(day_tables, "FOLD", fold)
    t = Tables(spark, sf001)
    tables = DayTables(spark, tempfile.mkdtemp(prefix="regimelens-merge-"))
    parts = sorted(os.listdir(landing))
    for i, name in enumerate(parts):
        assert tables.merge(spark.read.parquet(os.path.join(landing, name)), t.sentiment, str(i))
    assert not tables.merge(spark.read.parquet(os.path.join(landing, parts[1])), t.sentiment, "1")
    assert_rows_match(_rows(tables.account_days()), _rows(t.daily_base))
    assert_rows_match(_rows(tables.market_days()), _rows(t.daily_market))


def test_a_new_file_is_the_only_one_read(spark, sf001, landing):
    """Also by a later session: the folder is the same, and the checkpoint tells which files are known."""
    base = tempfile.mkdtemp(prefix="regimelens-source-")
    os.mkdir(f"{base}/fills.parquet")
    shutil.copy(os.path.join(sf001, "sentiment_index.parquet"), base)
    parts = sorted(os.listdir(landing))
    seen = []
    for i, name in enumerate(parts):
        shutil.copy(os.path.join(landing, name), f"{base}/fills.parquet")
        tables = streams.current_days(spark, base)
        batch = tables._commits().where(f"batch = 'stream-{i}'")
        assert not batch.isEmpty() and not tables.taken_in(f"stream-{i + 1}")
        seen.append(tables.fill_totals().agg({"n_fills": "sum"}).first()[0])
        # A fill file that is gone can no longer be read: what it held is kept in the stored days.
        os.remove(f"{base}/fills.parquet/{name}")
    whole = Tables(spark, sf001)
    assert seen == sorted(seen) and seen[-1] == whole.fills.where("account is not null").count()
    assert_rows_match(_rows(tables.market_days()), _rows(whole.daily_market))


def test_days_follow_a_changed_index(spark, sf001):
    t = Tables(spark, sf001)
    tables = DayTables(spark, tempfile.mkdtemp(prefix="regimelens-index-"))
    first = t.sentiment.where("date < '2024-06-01'")
    tables.merge(t.fills_raw, first, "all")
    assert_rows_match(_rows(tables.market_days()), _rows(t.daily_market.where("date < '2024-06-01'")))
    updates = tables._commits().select("update").distinct().count()
    tables.refresh(first)
    assert tables._commits().select("update").distinct().count() == updates
    tables.refresh(t.sentiment)
    assert_rows_match(_rows(tables.market_days()), _rows(t.daily_market))
    assert_rows_match(_rows(tables.account_days()), _rows(t.daily_base))


def test_later_export_counts_shared_fills_once(spark, sf001, monkeypatch):
    stopped = DayTables.merge

    def stop_at_the_second(self, fills_raw, sentiment, batch):
        if batch == "later_fills":
            raise RuntimeError("stopped")
        return stopped(self, fills_raw, sentiment, batch)

    monkeypatch.setattr(DayTables, "merge", stop_at_the_second)
    with pytest.raises(RuntimeError, match="stopped"):
        streams.later_export_refresh(spark, sf001)
    monkeypatch.setattr(DayTables, "merge", stopped)
    found = streams.later_export_refresh(spark, sf001)
    again = streams.later_export_refresh(spark, sf001)
    assert_rows_match(_rows(again), _rows(found))

    fills, later = (spark.read.parquet(os.path.join(sf001, f"{n}.parquet")) for n in ("fills", "later_fills"))
    known = {r.trade_id for r in fills.select("trade_id").collect()}
    accepted = later.where(~later.trade_id.isin(list(known)))
    base = tempfile.mkdtemp(prefix="regimelens-both-")
    fills.unionByName(accepted).write.parquet(f"{base}/fills.parquet")
    shutil.copy(os.path.join(sf001, "sentiment_index.parquet"), base)
    whole, first = Tables(spark, base), Tables(spark, sf001)
    assert_rows_match(_rows(found.drop("change")), _rows(whole.daily_trader))
    before = {(r.account, r.date) for r in first.daily_base.collect()}
    touched = {(r.account, r.date) for r in clean.clean_fills(accepted).select("account", "date").distinct().collect()}
    for r in found.collect():
        key = (r.account, r.date)
        assert r.change == ("new" if key not in before else "updated" if key in touched else "same")
    root = streams.input_root(spark, "later_export", sf001, ("fills", "later_fills", "sentiment_index"))
    for name, expected in {"daily_market": whole.daily_market, "trader_profile": whole.profile,
                           "summary_binary": reports.summary_binary(whole.daily_base),
                           "summary_5class": reports.summary_5class(whole.daily_market)}.items():
        assert_rows_match(_rows(read_stored(spark, root, name)), _rows(expected))
