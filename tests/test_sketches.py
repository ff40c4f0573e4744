"""Sketch-based reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from frames import data_dir

from regimelens.plans import queries
from regimelens.plans.inputs import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_unique_traders_within_error(spark, folder):
    base = data_dir(folder)
    t = Tables(spark, base)
    exact = {r["date"]: r["unique_traders"] for r in t.daily_market.collect()}
    fills = {r["date"]: r["n"] for r in t.fills.groupBy("date").count().withColumnRenamed(
        "count", "n").collect()}
    got = queries.approx_daily_unique_traders(spark, base).collect()
    assert sorted(r["date"] for r in got) == sorted(exact)
    for r in got:
        want = exact[r["date"]]
        assert r["n_fills"] == fills[r["date"]]
        bound = 1 if want < 20 else 0.05 * want
        assert abs(r["approx_unique_traders"] - want) <= bound, (r, want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_regime_pnl_quantiles_within_rank_error(spark, folder):
    base = data_dir(folder)
    t = Tables(spark, base)
    rows = t.daily_base.where("sentiment_binary IN ('Fear', 'Greed')").select(
        "sentiment_binary", "daily_pnl").collect()
    got = {r["sentiment_binary"]: r for r in
           queries.approx_regime_pnl_quantiles(spark, base).collect()}
    regimes = {r["sentiment_binary"] for r in rows}
    assert set(got) == regimes
    for regime in regimes:
        values = np.sort([r["daily_pnl"] for r in rows if r["sentiment_binary"] == regime])
        n = len(values)
        assert got[regime]["n_obs"] == n
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] <= got[regime][name] <= values[hi - 1], (regime, name)
