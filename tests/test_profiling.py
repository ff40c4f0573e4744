"""Data-quality profiles and small reports against rows written by hand."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pytest

from regimelens.operators import profiling, reports
from regimelens.sources.tables import read_sentiment_raw

NAN = float("nan")


def raw(spark):
    """A made-up table with repeats that differ only in how NULL, NaN and zero are written."""
    rows = [("a", 1.0, None), ("a", 1.0, None), ("a", NAN, 1), ("a", NAN, 1), ("a", NAN, 1), ("b", 0.0, 2), ("b", -0.0, 2),
            ("A", 1.0, None), ("a ", 1.0, None), (None, 1.0, 1), (None, None, None), (None, None, None)]
    return spark.createDataFrame(rows, "`odd name` string, x double, n int")


@pytest.mark.parametrize("broadcast", [0, 1000])
def test_shape_missing_values_and_repeats(spark, monkeypatch, broadcast):
    monkeypatch.setattr(profiling, "BROADCAST_HASHES", broadcast)
    tables = {"t": raw(spark), "empty": raw(spark).limit(0)}
    assert [tuple(r) for r in profiling.table_shape(tables).collect()] == [
        ("t", 12, 3, ["odd name", "x", "n"]), ("empty", 0, 3, ["odd name", "x", "n"])]
    assert sorted(tuple(r) for r in profiling.null_counts(tables).collect()) == [
        ("empty", "n", 0), ("empty", "odd name", 0), ("empty", "x", 0), ("t", "n", 6), ("t", "odd name", 3), ("t", "x", 5)]
    assert [tuple(r) for r in profiling.duplicate_counts(tables).collect()] == [("t", 5), ("empty", 0)]


def test_one_scan_serves_shape_and_missing_values(spark):
    tables = {"t": raw(spark), "empty": raw(spark).limit(0)}
    counts = profiling.column_counts(tables)
    unread = {name: df.limit(0) for name, df in tables.items()}
    for profile in (profiling.table_shape, profiling.null_counts):
        assert profile(unread, counts).collect() == profile(tables).collect()


def test_index_without_timestamp_is_refused(spark):
    path = tempfile.mkdtemp(prefix="regimelens-index-") + "/index"
    spark.createDataFrame([(40, "Fear", "2024-01-01")], "value int, classification string, date string").write.parquet(path)
    with pytest.raises(ValueError, match="Missing columns: timestamp"):
        read_sentiment_raw(spark, path)


def test_density_is_within_the_stated_error(spark):
    rng = np.random.default_rng(7)
    values = {"Fear": np.append(rng.normal(50, 400, 3000), [9000, -9000]), "Greed": np.repeat([1.0, 2.0, 2.5], 40)}
    rows = [(regime, float(v)) for regime, own in values.items() for v in own] + [("Neutral", 1.0)]
    found = reports.pnl_density(spark.createDataFrame(rows, "sentiment_binary string, daily_pnl double")).toPandas()
    for regime, own in values.items():
        x = np.clip(own, -3000, 3000)
        h = x.std(ddof=1) * len(x) ** -0.2
        grid = np.linspace(x.min(), x.max(), 100)
        expected = np.exp(-0.5 * ((grid[:, None] - x) / h) ** 2).mean(axis=1) / h / np.sqrt(2 * np.pi)
        got = found[found.sentiment_binary == regime].sort_values("point_index")
        assert np.allclose(got.x, grid) and np.abs(got.density * h - expected * h).max() < 1e-11
    alike = spark.createDataFrame([("Fear", 2.0), ("Fear", 2.0), ("Greed", 1.0)], "sentiment_binary string, daily_pnl double")
    flat = reports.pnl_density(alike).collect()
    assert len(flat) == 200 and {r.density for r in flat} == {None} and {r.x for r in flat} == {1.0, 2.0}
