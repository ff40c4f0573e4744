"""Rule replay, lead and lag, archetype scoring and CSV files against plain computations."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pandas as pd
import pytest
from frames import assert_rows_match

from regimelens.operators import backtests
from regimelens.plans import runs
from regimelens.plans.inputs import Tables
from regimelens.sources import tables as src


def test_sizing_rules_on_one_account(spark):
    """One invented account: two Greed days, a capped Fear day and a flat Extreme Fear day."""
    days = [("2024-01-01", "Greed", "Greed", 4, 0.9, 100.0), ("2024-01-02", "Greed", "Greed", 4, 0.9, -50.0),
            ("2024-01-03", "Fear", "Fear", 8, 0.5, 80.0), ("2024-01-04", "Extreme Fear", "Fear", 1, 0.5, -40.0)]
    table = spark.createDataFrame([("a", dt.date.fromisoformat(d), *rest) for d, *rest in days],
                                  "account string, date date, sentiment_5 string, sentiment_binary string, "
                                  "trade_count long, win_rate double, daily_pnl double")
    row = backtests.sizing_rule_backtest(table).first()
    # Exposures: 1, 1.5 after a winning history, 0.7 times a cap of 2 of 8 trades, 0.
    rule = [100.0, -75.0, 80.0 * 0.7 * 2 / 8, 0.0]
    assert row["trading_days"] == 4 and row["actual_pnl"] == 90.0
    assert row["rule_pnl"] == pytest.approx(sum(rule)) and row["pnl_gain"] == pytest.approx(sum(rule) - 90)
    assert row["actual_drawdown"] == -50.0 and row["rule_drawdown"] == -75.0


def test_lead_lag_by_loop(spark, sf001):
    t = Tables(spark, sf001)
    score = t.sentiment.toPandas().dropna(subset=["value"]).set_index("date")["value"].astype(float)
    market = t.daily_market.toPandas().set_index("date")
    got = backtests.sentiment_lead_lag(t.sentiment, t.daily_market).collect()
    assert len(got) == 6 * 29
    for r in got:
        moved = pd.Series(score.to_numpy(), [d + dt.timedelta(days=r["lag_days"]) for d in score.index])
        pairs = pd.concat([moved, market[r["measure"]].astype(float)], axis=1, join="inner").dropna()
        assert r["n_pairs"] == len(pairs)
        assert r["correlation"] == pytest.approx(np.corrcoef(pairs.to_numpy().T)[0, 1])


def test_scoring_uses_the_earlier_fit(spark, sf001):
    rows = {r["account"]: r for r in runs.archetype_scoring(spark, sf001).collect()}
    t = Tables(spark, sf001)
    last = t.daily_base.agg({"date": "max"}).first()[0]
    first_day = {r[0]: r[1] for r in t.daily_base.groupBy("account").agg({"date": "min"}).collect()}
    assert set(rows) == set(first_day)
    for account, r in rows.items():
        assert r["is_new"] == (first_day[account] > last - dt.timedelta(days=90)) == (r["fitted_cluster"] is None)
        assert r["current_archetype"] and r["distance_to_center"] >= 0
    names = {(r["fitted_cluster"], r["fitted_archetype"]) for r in rows.values() if not r["is_new"]}
    assert {(r["current_cluster"], r["current_archetype"]) for r in rows.values()} <= names


def test_csv_fills_by_header(spark):
    """Invented fills under the exchange's headers, in another order and with a further column."""
    folder = tempfile.mkdtemp(prefix="regimelens-csv-")
    header = "Fee,Account,Extra,Coin,Execution Price,Size USD,Side,Timestamp IST,Direction,Closed PnL"
    with open(f"{folder}/fills.csv", "w") as f:
        f.write(f'{header}\n0.5,0xab,x,"ORBX, ""new""",1.25,10,BUY,02-01-2024 09:05,Open Long,\n')
    row = src.read_fills_raw(spark, f"{folder}/fills.csv", "csv").first()
    assert (row["account"], row["coin"], row["fee"], row["closed_pnl"]) == ("0xab", 'ORBX, "new"', 0.5, None)
    with open(f"{folder}/short.csv", "w") as f:
        f.write(header.replace(",Closed PnL", "") + "\n")
    with pytest.raises(ValueError, match="closed_pnl"):
        src.read_fills_raw(spark, f"{folder}/short.csv", "csv")


def test_csv_round_trip(spark, sf001):
    sentiment = Tables(spark, sf001).sentiment_stored.where("classification != ''")
    folder = tempfile.mkdtemp(prefix="regimelens-csv-") + "/index"
    src.write_csv(sentiment.where("instr(classification, '\n') = 0"), folder)
    back = src.read_sentiment_raw(spark, folder, "csv")
    expected = src._conform(sentiment.where("instr(classification, '\n') = 0"), back.schema)
    assert_rows_match([tuple(r) for r in back.collect()], [tuple(r) for r in expected.collect()])
