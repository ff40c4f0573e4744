"""Archetype views, feature scaling and the k sweep against plain loops on made-up accounts."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from regimelens import schemas
from regimelens.operators import archetypes, model, views

NAMES = {0: "High-Stakes Speculator", 1: "Greed Momentum Rider", 2: "Fear Dominator", 3: "Disciplined Grinder"}


@pytest.fixture(scope="module")
def accounts():
    """Forty accounts in four clusters, told apart by their lift and win rate."""
    rng, rows = random.Random(1), []
    for i in range(40):
        row = {f.name: rng.uniform(-100, 100) for f in schemas.ACCOUNT_FEATURES.fields if f.dataType.typeName() == "double"}
        row |= {f.name: rng.randint(1, 900) for f in schemas.ACCOUNT_FEATURES.fields if f.dataType.typeName() == "long"}
        cluster = i % 4
        row |= {"account": f"0x{i:040x}", "cluster": cluster, "pnl_greed_lift": [0, 500, -500, 1][cluster] + rng.random(),
                "avg_win_rate": [0.2, 0.9, 0.9, 0.6][cluster] + rng.random() / 100}
        rows.append(row)
    return pd.DataFrame(rows)


@pytest.fixture(scope="module")
def clustered(spark, accounts):
    fields = [f for f in schemas.ACCOUNT_FEATURES.fields if f.name in accounts.columns]
    data = accounts[[f.name for f in fields] + ["cluster"]]
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in fields] + ["cluster int"])
    return spark.createDataFrame([tuple(r) for r in data.astype(object).to_numpy()], schema)


def test_cluster_summary_and_radar(accounts, clustered):
    found = archetypes.cluster_summary(clustered).toPandas().set_index("cluster")
    assert found["archetype"].to_dict() == NAMES and set(found["n"]) == {10}
    for name, source in archetypes.CLUSTER_MEASURES:
        expected = accounts.groupby("cluster")[source].mean().round(2)
        assert np.allclose(found[name], expected), name
    radar = archetypes.archetype_radar(archetypes.cluster_summary(clustered)).toPandas().set_index("cluster")
    for m in archetypes.RADAR_MEASURES:
        low, high = found[m].min(), found[m].max()
        assert np.allclose(radar[m], (found[m] - low) / (high - low + 1e-9)), m


def test_archetype_summary_cards_and_playbook(spark, accounts, clustered):
    named = accounts.assign(archetype=accounts["cluster"].map(NAMES))
    found = archetypes.archetype_summary(clustered).toPandas().set_index("archetype")
    for name, source in {"avg_pnl": "avg_daily_pnl", "win_rate": "avg_win_rate", "sharpe": "sharpe", "avg_size": "avg_size_usd",
                         "total_trades": "total_trades"}.items():
        assert np.allclose(found[name], named.groupby("archetype")[source].mean().round(2).loc[found.index]), name
    cards = {r.account: r for r in archetypes.trader_cards(clustered).collect()}
    guidance = spark.createDataFrame([(n, f"about {n}", f"rule of {n}") for n in list(NAMES.values())[:3]],
                                     "archetype string, description string, rule string")
    plays = {r.account: r for r in archetypes.archetype_playbook(clustered, guidance).collect()}
    assert len(cards) == len(plays) == 40
    for r in named.itertuples():
        card, play = cards[r.account], plays[r.account]
        assert card.label == f"{r.account[:10]}…  |  {r.archetype}" and card.archetype == play.archetype == r.archetype
        assert (card.total_pnl, card.avg_daily_pnl, card.avg_win_rate, card.sharpe, card.total_trades) == (
            r.total_pnl, r.avg_daily_pnl, r.avg_win_rate, r.sharpe, r.total_trades)
        assert play.rule == (None if r.archetype == NAMES[3] else f"rule of {r.archetype}")


@pytest.fixture(scope="module")
def days(spark, accounts):
    rng, rows = random.Random(2), []
    for a in [*accounts["account"], "0xunknown"]:
        for day in range(rng.randint(1, 12)):
            regime = rng.choice(["Fear", "Greed", "Neutral", None])
            rows.append((a, dt.date(2024, 1, 1) + dt.timedelta(day), rng.gauss(0, 4000), rng.choice([None, rng.random()]), regime, regime))
    return spark.createDataFrame(
        rows, "account string, date date, daily_pnl double, win_rate double, sentiment_5 string, sentiment_binary string")


def test_archetypes_of_account_days(accounts, clustered, days):
    attached = archetypes.daily_trader_archetypes(days, clustered)
    names = dict(zip(accounts["account"], accounts["cluster"].map(NAMES), strict=True))
    rows = attached.collect()
    assert len(rows) == days.count() and all(r.archetype == names.get(r.account) for r in rows)
    own = pd.DataFrame([r.asDict() for r in rows]).dropna(subset=["archetype"])
    medians = own[own.sentiment_binary.isin(["Fear", "Greed"])].groupby(["archetype", "sentiment_binary"])["daily_pnl"].median()
    for r in archetypes.archetype_pnl_pivot(attached.where("archetype is not null")).collect():
        assert r.fear_median_pnl == pytest.approx(medians[r.archetype, "Fear"])
        assert r.greed_median_pnl == pytest.approx(medians[r.archetype, "Greed"])


def test_history_of_selected_accounts(spark, accounts, clustered, days):
    first, second = accounts["account"][0], accounts["account"][1]
    filters = spark.createDataFrame(
        [(1, first, []), (2, first, [NAMES[1]]), (3, second, [NAMES[1]]), (4, None, []), (5, "0xnobody", []), (6, first, [NAMES[0]])],
        "filter_id long, account string, archetypes array<string>")
    found = views.filtered_trader_history(days, archetypes.account_archetypes(clustered), filters).collect()
    expected = []
    for number, account in ((1, first), (3, second), (6, first)):
        total = 0.0
        for r in days.where(days.account == account).orderBy("date").collect():
            total += r.daily_pnl
            expected.append((number, account, r.date, r.daily_pnl, min(max(r.daily_pnl, -5000), 5000), r.daily_pnl >= 0, total))
    assert [tuple(r)[:6] for r in found] == [e[:6] for e in expected]
    assert [r.cum_pnl for r in found] == pytest.approx([e[6] for e in expected])


def test_scaling_uses_training_rows_only(spark):
    train = spark.createDataFrame([("a", 1.0, 5.0), ("b", 3.0, 5.0)], "account string, x double, flat double")
    test = spark.createDataFrame([("c", 4.0, 9.0), ("d", 2.0, 5.0)], "account string, x double, flat double")
    assert sorted(tuple(r) for r in model.standardize(train, test, ["x", "flat"]).collect()) == [("c", 2.0, 0.0), ("d", 0.0, 0.0)]
