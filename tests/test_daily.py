"""The daily tables made from stored account-days equal those made from the fills."""

from __future__ import annotations

import pytest

from regimelens.operators import clean, daily, profiling
from regimelens.session import cut_lineage

NAN = float("nan")


@pytest.fixture(scope="module")
def fills(spark):
    """Made-up fills: without an account, PnL, size or fee, repeated ones, and on days outside the index."""
    rows = [("a", "01-01-2024 10:00", "Buy", 5.0, 10.0, 100.0, 1.0), ("a", "01-01-2024 10:00", "Buy", 5.0, 10.0, 100.0, 1.0),
            ("a", "01-01-2024 11:00", "Sell", NAN, None, 100.0, None), (None, "01-01-2024 12:00", "Buy", -7.0, 30.0, None, 2.0),
            (None, "02-01-2024 12:00", "Close Long", 4.0, None, 90.0, 1.0), ("b", "02-01-2024 13:00", None, None, None, None, None),
            ("", "02-01-2024 14:00", "Open Long", 0.0, 1.0, 90.0, 0.5), (None, "03-01-2024 12:00", "Buy", None, None, None, None),
            ("a", "09-01-2024 12:00", "Buy", 3.0, 3.0, 80.0, 1.0), ("a", "no time", "Buy", 3.0, 3.0, 80.0, 1.0)]
    raw = spark.createDataFrame(rows, "account string, timestamp_ist string, direction string, closed_pnl double, "
                                      "size_usd double, execution_price double, fee double")
    return clean.clean_fills(raw.selectExpr("1L AS trade_id", "'BTC' AS coin", "'BUY' AS side", "*"))


def test_daily_tables_from_stored_account_days(spark, fills):
    index = spark.createDataFrame([(1, 20, "Fear", "2024-01-01"), (2, 80, "Greed", "2024-01-02"), (3, 50, None, "2024-01-03")],
                                  "timestamp long, value int, classification string, date string")
    sentiment = clean.clean_sentiment(index)
    days = cut_lineage(daily.account_day_aggregates(fills, for_market=True))
    no_fills = fills.limit(0)

    def rows(df):
        return sorted(map(repr, df.collect()))

    for table, n in ((daily.daily_trader_base, 3), (daily.daily_market, 3)):
        assert table(no_fills, sentiment, days).count() == n
        assert rows(table(no_fills, sentiment, days)) == rows(table(fills, sentiment))
    for profile in (profiling.date_coverage, profiling.date_overlap):
        assert rows(profile(sentiment, days)) == rows(profile(sentiment, fills))
