"""Effects within accounts and crowding beyond chance, on small tables made up here."""

from __future__ import annotations

import datetime as dt
from math import comb

import pytest
from pyspark.sql import functions as F

from regimelens.operators import effects


def test_expected_deviation_equals_the_sum_over_all_outcomes(spark):
    cases = [(n, b, t) for n in (2, 3, 7, 20, 21, 22, 60, 400) for b, t in ((1, 2), (1, 3), (99, 100), (0, 5), (5, 5), (3, 7))]
    df = spark.createDataFrame(cases, "n long, b long, t long")
    for r in df.withColumn("e", effects.chance_deviation(F.col("n"), F.col("b"), F.col("t"))).collect():
        p = r.b / r.t
        expected = sum(abs(x / r.n - p) * comb(r.n, x) * p ** x * (1 - p) ** (r.n - x) for x in range(r.n + 1))
        assert r.e == pytest.approx(expected, rel=1e-10, abs=1e-15), r


def test_accounts_of_one_regime_change_nothing_within(spark):
    names = effects.MEASURES
    schema = "account string, date date, sentiment_binary string, " + ", ".join(f"{m} double" for m in names)

    def day(account, number, regime, value):
        return (account, dt.date(2024, 1, number), regime, *[value] * 5, None)

    both = [day("a", 1, "Fear", 1.0), day("a", 2, "Greed", 4.0), day("b", 1, "Fear", 10.0), day("b", 3, "Greed", 15.0)]
    alone = [day("c", 1, "Fear", 500.0), day("c", 2, "Fear", 700.0), day("d", 4, "Neutral", 9.0)]
    for rows, accounts in ((both, 2), (both + alone, 2), (alone, 0), ([], 0)):
        found = {r.measure: r for r in effects.within_account_effect(spark.createDataFrame(rows, schema)).collect()}
        assert set(found) == set(names) and found[names[-1]].n_rows == 0 and found[names[-1]].within_gap is None
        r = found["daily_pnl"]
        assert r.n_accounts == accounts
        if accounts:
            # Gaps of 3 and 5; what is left, -1 and 1, meets on day 1 and cancels there.
            assert r.within_gap == pytest.approx(4) and r.std_error == pytest.approx((0.25 ** 2 * 2) ** 0.5)
        else:
            assert r.within_gap is None and r.std_error is None and r.pooled_gap is None
