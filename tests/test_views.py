"""Per-selection dashboard views and running series against pandas loops."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from regimelens.operators import reports, views
from regimelens.plans import queries
from regimelens.plans.inputs import Tables


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return Tables(spark, sf001)


def _keep(day_rows: pd.DataFrame, f) -> pd.DataFrame:
    out = day_rows
    if f["start_date"] is not None and f["end_date"] is not None:
        out = out[(out["date"] >= f["start_date"]) & (out["date"] <= f["end_date"])]
    if len(f["classes"]) > 0:
        out = out[out["sentiment_5"].isin(list(f["classes"]))]
    if f["binary_only"]:
        out = out[out["sentiment_binary"].isin(["Fear", "Greed"])]
    return out


def test_filtered_overview_kpis_by_loop(tables):
    dm = tables.daily_market.toPandas()
    filters = tables.view_filters.collect()
    got = {r["filter_id"]: r for r in views.filtered_overview_kpis(tables.daily_market,
                                                                  tables.view_filters).collect()}
    assert len(got) == len(filters)
    for f in filters:
        kept = _keep(dm, f)
        r = got[f["filter_id"]]
        fear = kept[kept["sentiment_binary"] == "Fear"]["total_pnl"]
        greed = kept[kept["sentiment_binary"] == "Greed"]["total_pnl"]
        assert r["fear_days"] == len(fear) and r["greed_days"] == len(greed)
        for value, part in ((r["median_pnl_fear"], fear), (r["median_pnl_greed"], greed)):
            assert (value is None) if part.empty else value == pytest.approx(part.median())
        if kept.empty:
            assert r["mean_win_rate"] is None
        else:
            assert r["mean_win_rate"] == pytest.approx(kept["win_rate"].mean())


def test_filtered_regime_drawdown_by_loop(tables):
    dm = tables.daily_market.toPandas()
    got = views.filtered_regime_drawdown(tables.daily_market, tables.view_filters).toPandas()
    for f in tables.view_filters.collect():
        kept = _keep(dm, f)
        for regime in ("Fear", "Greed"):
            seq = kept[kept["sentiment_binary"] == regime].sort_values("date")
            mine = got[(got["filter_id"] == f["filter_id"]) & (got["sentiment_binary"] == regime)]
            mine = mine.sort_values("date")
            assert len(mine) == len(seq)
            if seq.empty:
                continue
            cum = seq["total_pnl"].cumsum().to_numpy()
            assert np.allclose(mine["cum_pnl"].to_numpy(), cum)
            assert np.allclose(mine["drawdown"].to_numpy(), cum - np.maximum.accumulate(cum))


def test_pnl_density_by_formula(tables):
    dt = tables.daily_trader.toPandas()
    got = reports.pnl_density(tables.daily_trader).toPandas()
    for regime in ("Fear", "Greed"):
        x = dt[dt["sentiment_binary"] == regime]["daily_pnl"].clip(-3000, 3000).to_numpy()
        h = x.std(ddof=1) * len(x) ** -0.2
        grid = np.linspace(x.min(), x.max(), 100)
        dens = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(axis=1)
        dens /= len(x) * h * np.sqrt(2 * np.pi)
        mine = got[got["sentiment_binary"] == regime].sort_values("point_index")
        assert np.allclose(mine["x"].to_numpy(), grid)
        assert np.allclose(mine["density"].to_numpy(), dens, rtol=1e-9)


def test_filtered_regime_contrast_edge_selections(spark):
    import datetime as dt
    d = dt.date
    day_schema = ("account string, date date, sentiment_5 string, sentiment_binary string, "
                  "daily_pnl double, win_rate double, trade_count long, avg_size_usd double, "
                  "long_ratio double, total_size_usd double")
    days = spark.createDataFrame([
        ("a", d(2024, 1, 1), "Fear", "Fear", 0.0, 0.5, 2, 10.0, 0.5, 20.0),
        ("b", d(2024, 1, 1), "Fear", "Fear", 0.0, None, 4, 30.0, 1.0, 120.0),
        ("a", d(2024, 1, 2), "Greed", "Greed", 8.0, 1.0, 1, 50.0, 0.0, 50.0),
        ("a", d(2024, 1, 3), "Neutral", "Neutral", -3.0, 0.0, 3, 5.0, 0.3, 15.0),
    ], day_schema)
    filter_schema = ("filter_id long, start_date date, end_date date, classes array<string>, "
                     "archetypes array<string>, binary_only boolean")
    filters = spark.createDataFrame([
        (1, None, None, [], [], False),                     # every day
        (2, d(2024, 1, 1), d(2024, 1, 1), [], [], False),   # Fear days only
        (3, d(2024, 1, 3), d(2024, 1, 1), [], [], False),   # start after end keeps nothing
        (4, None, None, ["Neutral"], [], False),            # no Fear or Greed day kept
    ], filter_schema)
    rows = views.filtered_regime_contrast(days, filters).collect()
    by = {(r["filter_id"], r["measure"]): r for r in rows}
    assert {k[0] for k in by} == {1, 2}
    assert len(rows) == 2 * len(reports.SUMMARY_MEASURES)
    mean_pnl = by[(1, "mean_pnl")]
    assert (mean_pnl["fear_value"], mean_pnl["greed_value"]) == (0.0, 8.0)
    assert mean_pnl["difference"] == 8.0 and mean_pnl["ratio"] is None
    win = by[(1, "mean_win_rate")]
    assert win["fear_value"] == pytest.approx(0.5) and win["ratio"] == pytest.approx(2.0)
    assert by[(1, "pnl_std")]["greed_value"] is None
    only_fear = by[(2, "mean_volume")]
    assert only_fear["fear_value"] == pytest.approx(70.0)
    assert only_fear["greed_value"] is None and only_fear["difference"] is None
    assert only_fear["ratio"] is None


def test_archetype_regime_drawdown_by_loop(spark):
    import datetime as dt
    from regimelens.operators import archetypes
    rng = np.random.default_rng(7)
    rows = []
    for i in range(60):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=int(rng.integers(0, 20)))
        regime = ["Fear", "Greed", "Neutral", None][int(rng.integers(0, 4))]
        arch = ["Fear Dominator", "Disciplined Grinder", None][int(rng.integers(0, 3))]
        rows.append((f"acct{i % 7}", day, float(rng.normal(0, 50)), regime, arch))
    daily = spark.createDataFrame(
        rows, "account string, date date, daily_pnl double, sentiment_binary string, archetype string")
    got = archetypes.archetype_regime_drawdown(daily).toPandas()
    pdf = pd.DataFrame(rows, columns=["account", "date", "daily_pnl", "sentiment_binary", "archetype"])
    pdf = pdf[pdf["sentiment_binary"].isin(["Fear", "Greed"]) & pdf["archetype"].notna()]
    want = (pdf.groupby(["archetype", "sentiment_binary", "date"], as_index=False)["daily_pnl"].sum()
            .sort_values(["archetype", "sentiment_binary", "date"]))
    assert len(got) == len(want)
    for (arch, regime), part in want.groupby(["archetype", "sentiment_binary"]):
        mine = got[(got["archetype"] == arch) & (got["sentiment_binary"] == regime)].sort_values("date")
        cum = part["daily_pnl"].cumsum().to_numpy()
        peak = np.maximum.accumulate(cum)
        assert list(mine["date"]) == list(part["date"])
        assert list(mine["day_index"]) == list(range(len(part)))
        assert np.allclose(mine["cum_pnl"], cum) and np.allclose(mine["drawdown"], cum - peak)
        assert (mine["drawdown"] <= 0).all()


CLASSES = ["Extreme Fear", "Fear", "Neutral", "Greed", "Extreme Greed"]


def _same(got: pd.DataFrame, expected: list[tuple]) -> None:
    """Rows in the order given, numbers within rounding of the last bit."""
    assert len(got) == len(expected)
    for row, want in zip(got.itertuples(index=False), expected, strict=True):
        for a, b in zip(row, want, strict=True):
            assert (pd.isna(a) and pd.isna(b)) or (a == pytest.approx(b, rel=1e-9) if isinstance(b, float) else a == b)


def test_market_views_by_loop(tables):
    dm, dt = tables.daily_market.toPandas(), tables.daily_base.toPandas()
    timeline, five, weekday, volume = [], [], [], []
    for f in sorted(tables.view_filters.collect(), key=lambda f: f["filter_id"]):
        kept = _keep(dm, f).sort_values("date")
        timeline += [(f["filter_id"], r.date, r.total_pnl, r.value, r.sentiment_5, r.sentiment_binary)
                     for r in kept.itertuples()]
        shown = _keep(dt, f)["sentiment_binary"].isin(["Fear", "Greed"]).any()
        for rank, name in enumerate(CLASSES, 1):
            days = kept[kept["sentiment_5"] == name]
            if days.empty:
                continue
            figures = [days["total_pnl"].median(), *(days[c].mean() for c in (
                "total_pnl", "win_rate", "long_ratio", "trade_count"))]
            five.append((f["filter_id"], name, rank, len(days), *(round(float(v), 2) + 0.0 for v in figures)))
            if shown:
                by_day = days.groupby(pd.to_datetime(days["date"]).dt.weekday)["long_ratio"].mean()
                weekday.append((f["filter_id"], name, rank, *(float(by_day.get(d, np.nan)) for d in range(7))))
                volume.append((f["filter_id"], name, rank, float(days["total_vol_usd"].mean())))
    args = tables.daily_market, tables.view_filters
    both = tables.daily_market, tables.daily_base, tables.view_filters
    _same(views.filtered_market_timeline(*args).toPandas(), timeline)
    _same(views.filtered_summary_5class(*args).toPandas(), five)
    _same(views.filtered_weekday_long_ratio(*both).toPandas(), weekday)
    _same(views.filtered_volume_by_sentiment(*both).toPandas(), volume)


def test_account_views_by_loop(tables):
    dt = tables.daily_trader.toPandas()
    segments, outlines = [], {}
    for f in sorted(tables.view_filters.collect(), key=lambda f: f["filter_id"]):
        kept = _keep(dt, f)
        kept = kept[kept["sentiment_binary"].isin(["Fear", "Greed"])]
        for kind in ("freq_segment", "size_segment", "winner_segment"):
            for label, rows in sorted(kept.groupby(kind)):
                median = rows.groupby("sentiment_binary")["daily_pnl"].median()
                segments.append((f["filter_id"], kind, label, *(float(median.get(r, np.nan)) for r in ("Fear", "Greed"))))
        for regime, rows in kept.groupby("sentiment_binary"):
            outlines[f["filter_id"], regime] = rows["daily_pnl"].clip(-3000, 3000).to_numpy()
    _same(views.filtered_segment_pnl_pivot(tables.daily_trader, tables.view_filters).toPandas(), segments)
    got = views.filtered_pnl_distribution(tables.daily_trader, tables.view_filters).toPandas()
    assert set(got.groupby(["filter_id", "sentiment_binary"]).groups) == set(outlines)
    for key, rows in got.groupby(["filter_id", "sentiment_binary"]):
        x = outlines[key]
        assert rows["point_index"].tolist() == list(range(100)) and set(rows["n_obs"]) == {len(x)}
        assert np.allclose(rows[["p25", "p50", "p75"]].iloc[0], np.quantile(x, [0.25, 0.5, 0.75]))
        assert np.allclose(rows["x"], np.linspace(x.min(), x.max(), 100))
        if len(set(x)) > 1:
            h = x.std(ddof=1) * len(x) ** -0.2
            z = (rows["x"].to_numpy()[:, None] - x) / h
            assert np.allclose(rows["density"], np.exp(-z * z / 2).sum(axis=1) / (len(x) * h * np.sqrt(2 * np.pi)))
        else:
            assert rows["density"].isna().all()


def test_archetype_views_on_a_small_table(spark):
    """Three invented accounts and two selections: all archetypes, and one of them."""
    columns = "account string, date date, sentiment_5 string, sentiment_binary string, archetype string, win_rate double"
    days = spark.createDataFrame([(a, pd.Timestamp(d).date(), s, s, k, w) for a, d, s, k, w in [
        ("x", "2024-01-01", "Fear", "Fear Dominator", 0.5), ("x", "2024-01-02", "Greed", "Fear Dominator", None),
        ("y", "2024-01-01", "Fear", "Fear Dominator", 1.0), ("z", "2024-01-02", "Greed", "Disciplined Grinder", 0.25),
        ("z", "2024-01-03", "Neutral", "Disciplined Grinder", 1.0)]], columns)
    filters = spark.createDataFrame(
        [(1, None, None, [], [], False), (2, None, None, [], ["Disciplined Grinder"], False)],
        "filter_id long, start_date date, end_date date, classes array<string>, archetypes array<string>, binary_only boolean")
    got = [tuple(r) for r in views.filtered_archetype_win_rate_pivot(days, filters).collect()]
    assert got == [(1, "Disciplined Grinder", None, 0.25), (1, "Fear Dominator", 0.75, None),
                   (2, "Disciplined Grinder", None, 0.25)]
