"""End-to-end runs: committed outputs, reruns that supersede, partial runs never visible."""

from __future__ import annotations

import tempfile

from frames import assert_rows_match
from regimelens.plans import queries, runs
from regimelens.session import cut_lineage
from regimelens.sources.store import RunWriter, latest_run, read_stored
from regimelens.sources.tables import read_csv, write_csv


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_analysis_rerun_supersedes_and_partial_run_is_invisible(spark, sf001):
    root = tempfile.mkdtemp(prefix="regimelens-analysis-")
    _, first = runs.run_analysis(spark, sf001, root)
    assert latest_run(spark, root) == first
    # A run that stops before its commit leaves the visible run unchanged.
    partial = RunWriter(spark, root)
    partial.write(spark.createDataFrame([("x",)], "v string"), "summary_binary")
    assert latest_run(spark, root) == first
    _, second = runs.run_analysis(spark, sf001, root)
    assert latest_run(spark, root) == second != first
    for name in ("summary_binary", "daily_market", "trader_profile", "date_overlap"):
        assert_rows_match(_rows(read_stored(spark, root, name, run_id=second)),
                          _rows(read_stored(spark, root, name, run_id=first)))
    assert_rows_match(_rows(read_stored(spark, root, "summary_binary")),
                      _rows(queries.summary_binary(spark, sf001)))
    for name, query in {"daily_market": queries.build_daily_market, "date_coverage": queries.date_coverage,
                        "table_shape": queries.table_shape, "null_counts": queries.null_counts}.items():
        assert_rows_match(_rows(read_stored(spark, root, name)), _rows(query(spark, sf001)))
    auc = read_stored(spark, root, "profit_model_auc").first()
    assert 0.0 <= auc["auc"] <= 1.0
    importance = [r["importance"] for r in read_stored(spark, root, "feature_importance").collect()]
    assert len(importance) == 6 and abs(sum(importance) - 1.0) < 1e-9


def test_csv_analysis_parses_each_export_once_for_its_tables(spark, monkeypatch):
    """Made-up exports with a fill that has no account, one outside the index and one without a usable time."""
    folder = tempfile.mkdtemp(prefix="regimelens-csv-")
    fills = [("a", "01-01-2024 10:00", 5.0), (None, "01-01-2024 11:00", -2.0), ("a", "05-01-2024 10:00", 1.0), ("b", "never", 1.0)]
    write_csv(spark.createDataFrame(fills, "Account string, `Timestamp IST` string, `Closed PnL` double").selectExpr(
        "*", "'BTC' AS Coin", "1.0 AS `Execution Price`", "2.0 AS `Size USD`", "'BUY' AS Side", "'Buy' AS Direction",
        "0.5 AS Fee"), f"{folder}/fills")
    write_csv(spark.createDataFrame([(1, 20, "Fear", "2024-01-01")], "timestamp long, value int, classification string, date string"),
              f"{folder}/index")
    read = []
    monkeypatch.setattr(runs, "cut_lineage", lambda df: read.append(" ".join(df.inputFiles())) or cut_lineage(df))
    out = runs.run_csv_analysis(spark, f"{folder}/fills", f"{folder}/index", f"{folder}/out").collect()
    assert [(r.account, r.daily_pnl, r.trade_count) for r in out] == [("a", 5.0, 1)]
    market = read_csv(spark, f"{folder}/out/daily_market").collect()
    assert [(r.total_pnl, r.trade_count, r.unique_traders) for r in market] == [("3.0", "2", "1")]
    assert read_csv(spark, f"{folder}/out/fill_quarantine").count() == 1
    assert [sum(f"{folder}/{name}/" in files for files in read) for name in ("fills", "index")] == [1, 1]
