"""Forecasts draw on nothing that was not known at the time, and use sentiment where it tells something."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from regimelens import schemas
from regimelens.operators import forecast

TREES = 12


def account_days(seed, told_by_sentiment=True, accounts=12, last=dt.date(2024, 8, 20)):
    """Made-up account-days from January on, one in three missing; Greed days end with a profit if so told."""
    rng, rows = random.Random(seed), []
    for a in range(accounts):
        day = dt.date(2024, 1, 3)
        while day <= last:
            greed = day.toordinal() * 7 % 11 < 5
            profit = (greed if told_by_sentiment else rng.random() < 0.5) != (rng.random() < 0.1)
            if rng.random() < 0.67:
                rows.append({"account": f"a{a}", "date": day, "daily_pnl": 5.0 if profit else -5.0, "trade_count": rng.randint(1, 9),
                             "avg_size_usd": rng.random(), "long_ratio": rng.random(), "win_rate": 0.5,
                             "total_size_usd": rng.random(), "value": 70 if greed else 30,
                             "sentiment_binary": "Greed" if greed else "Fear"})
            day += dt.timedelta(1)
    return rows


def scored(spark, rows):
    names = [f.name for f in schemas.DAILY_TRADER_CORE.fields]
    daily = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.DAILY_TRADER_CORE)
    return forecast.walk_forward(forecast.forecast_frame(daily), num_trees=TREES)


def by_day(df):
    return {(r.account, r.date): r for r in df.collect()}


def test_later_days_leave_earlier_forecasts_alone(spark):
    rows = account_days(1)
    before = by_day(scored(spark, rows))
    changed = [dict(r) for r in rows]
    for r in changed:
        if r["date"] >= dt.date(2024, 7, 1):
            r.update(daily_pnl=-r["daily_pnl"], trade_count=r["trade_count"] + 50)
    after = by_day(scored(spark, changed))
    assert before.keys() == after.keys()
    assert {d for _, d in before} <= {r["date"] for r in rows if r["date"] >= dt.date(2024, 4, 1)}
    first = {a: min(r["date"] for r in rows if r["account"] == a and r["date"] >= dt.date(2024, 7, 1)) for a in {r["account"] for r in rows}}
    for (account, day), r in before.items():
        # Up to the first changed day of an account, its previous day is unchanged too; in
        # the third quarter the forests have seen the first two only.
        if day <= first[account]:
            assert (after[account, day].probability, after[account, day].probability_no_sentiment) == (
                r.probability, r.probability_no_sentiment)


def test_sentiment_helps_only_where_it_tells_something(spark):
    for told in (True, False):
        result = scored(spark, account_days(2, told))
        quarters = forecast.auc_by_quarter(result).collect()
        assert [r.quarter_start for r in quarters] == [dt.date(2024, 4, 1), dt.date(2024, 7, 1)]
        for r in quarters:
            assert abs(r.auc_no_sentiment - 0.5) < 0.15
            assert r.auc > 0.8 if told else abs(r.auc - 0.5) < 0.15


def test_days_that_all_ended_alike(spark):
    rows = [r | {"daily_pnl": 5.0} if r["date"] < dt.date(2024, 7, 1) else r for r in account_days(3, accounts=3)]
    found = scored(spark, rows).collect()
    assert {(r.probability, r.probability_no_sentiment, r.prediction) for r in found} == {(1.0, 1.0, 1)}
    assert {r.target for r in found} == {0, 1}


def test_previous_day_and_first_days(spark):
    rows = [r for r in account_days(4, accounts=2, last=dt.date(2024, 2, 1))]
    rows[3]["win_rate"] = None
    names = [f.name for f in schemas.DAILY_TRADER_CORE.fields]
    daily = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.DAILY_TRADER_CORE)
    found = by_day(forecast.forecast_frame(daily))
    complete = [r for r in rows if r["win_rate"] is not None]
    pairs = [(a, b) for a, b in zip(complete, complete[1:], strict=False) if a["account"] == b["account"]]
    assert found.keys() == {(b["account"], b["date"]) for _, b in pairs}
    for previous, own in pairs:
        r = found[own["account"], own["date"]]
        assert r.trade_count == previous["trade_count"] and r.long_ratio == pytest.approx(previous["long_ratio"])
        assert r.fg_score == own["value"] and r.target == int(own["daily_pnl"] > 0)
    assert forecast.walk_forward(forecast.forecast_frame(daily)).collect() == []


def test_large_fits_run_one_by_one_and_keep_the_rows_places(spark):
    assert [forecast.fits_side_by_side(n, 4) for n in (0, 10_000, 1_000_000, 50_000_000)] == [4, 4, 2, 1]
    rows = spark.createDataFrame([(f"a{i}", dt.date(2024, 1, 1), i % 7, i % 2) for i in range(40)],
                                 "account string, date date, x int, target int")
    assert forecast.train_forest(rows, ["x"], num_trees=2).getCacheNodeIds()
