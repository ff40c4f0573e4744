"""The profit-day forest on held-out account-days."""

from __future__ import annotations

from regimelens.operators import model
from regimelens.plans import queries


def test_forest_scores_exactly_the_test_rows_and_learns(spark, sf001):
    split = model.stratified_split(model.model_frame(queries.Tables(spark, sf001).daily_base))
    fitted, scored = model.fit_forest(split)
    test_keys = {(r["account"], r["date"]) for r in split.where("split = 'test'").collect()}
    rows = scored.collect()
    assert {(r["account"], r["date"]) for r in rows} == test_keys and len(rows) == len(test_keys)
    assert all(0.0 <= r["probability"] <= 1.0 for r in rows)
    assert all(r["prediction"] == (1 if r["probability"] > 0.5 else 0) for r in rows)
    auc = model.roc_auc(scored).first()["auc"]
    assert auc > 0.65, auc
    imp = model.feature_importance(fitted, spark).collect()
    assert [r["rank"] for r in imp] == [1, 2, 3, 4, 5, 6]
    assert abs(sum(r["importance"] for r in imp) - 1.0) < 1e-9
    assert all(r["importance"] >= 0 for r in imp)
