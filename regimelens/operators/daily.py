"""Account-day and market-day aggregates, matched to the day's sentiment.

Aggregation happens before the join: the fills collapse to account-days (or
days) with map-side partial aggregation, which also dissolves the skew of a hot
account, and only then meet the index. The index has one row per calendar day,
so its size is bounded by the calendar and it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimelens.schemas import DAILY_TRADER_CORE, SEGMENT_COLUMNS

SENTIMENT_COLUMNS = ["date", "sentiment_5", "sentiment_binary", "value"]


def account_day_aggregates(fills: DataFrame, for_market: bool = False) -> DataFrame:
    """Per account and trade day; fills without an account are left out.

    ``trade_count`` counts fills with a PnL value, while the flag sums count every
    fill, so ``long_ratio`` can exceed 1. Empty sums are 0, and the two rates are
    NULL when no fill carries PnL.

    With ``for_market``, fills without an account are kept as a group of their own and two
    counts are added. Stored, these rows are enough for both daily tables.
    """
    counts = [F.count(F.lit(1)).alias("n_fills"), F.count("size_usd").alias("n_sized")] if for_market else []
    agg = ((fills if for_market else fills.where(F.col("account").isNotNull()))
           .groupBy("account", "date")
           .agg(F.coalesce(F.sum("closed_pnl"), F.lit(0.0)).alias("daily_pnl"),
                F.count("closed_pnl").alias("trade_count"),
                F.sum("is_win").cast("long").alias("win_count"),
                F.sum("is_long").cast("long").alias("long_trades"),
                F.sum("is_short").cast("long").alias("short_trades"),
                F.sum("is_close").cast("long").alias("close_trades"),
                F.avg("size_usd").alias("avg_size_usd"),
                F.sum("size_usd").alias("total_size_usd"),
                F.avg("execution_price").alias("avg_exec_price"),
                F.coalesce(F.sum("fee"), F.lit(0.0)).alias("total_fee"), *counts))
    return agg.select(
        "*",
        F.try_divide(F.col("win_count"), F.col("trade_count")).alias("win_rate"),
        F.try_divide(F.col("long_trades"), F.col("trade_count")).alias("long_ratio"),
        (F.col("daily_pnl") - F.col("total_fee")).alias("net_pnl_after_fee"))


def with_sentiment(daily: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Inner join on the day: days without an index reading are dropped."""
    return daily.join(F.broadcast(sentiment.select(*SENTIMENT_COLUMNS)), "date", "inner")


def daily_trader_base(fills: DataFrame, sentiment: DataFrame, account_days: DataFrame | None = None) -> DataFrame:
    """The account-day table before segment labels are attached.

    ``account_days`` may hold the fills' :func:`account_day_aggregates` made ``for_market``; the
    fills are then not read.
    """
    days = account_day_aggregates(fills) if account_days is None else account_days.where(F.col("account").isNotNull())
    joined = with_sentiment(days, sentiment)
    return joined.select(*[f.name for f in DAILY_TRADER_CORE.fields])


def attach_segments(daily: DataFrame, profile: DataFrame) -> DataFrame:
    """Add each account's all-time segment labels to its account-days."""
    labels = profile.select("account", *SEGMENT_COLUMNS)
    return daily.join(labels, "account", "left").select(
        *[f.name for f in DAILY_TRADER_CORE.fields], *SEGMENT_COLUMNS)


def market_day_aggregates(fills: DataFrame, account_days: DataFrame | None = None) -> DataFrame:
    """Per trade day over all fills, those without an account included.

    The two rates are means of the fill flags, so their denominator is every fill.
    ``account_days`` may hold the fills' :func:`account_day_aggregates` made ``for_market``; they
    are then folded over the accounts, and the fills are not read.
    """
    if account_days is not None:
        n = F.sum("n_fills")
        return account_days.groupBy("date").agg(
            F.sum("daily_pnl").alias("total_pnl"), F.sum("trade_count").alias("trade_count"),
            F.count("account").alias("unique_traders"),
            F.try_divide(F.sum("total_size_usd"), F.sum("n_sized")).alias("avg_size_usd"),
            F.sum("total_size_usd").alias("total_vol_usd"), (F.sum("win_count") / n).alias("win_rate"),
            (F.sum("long_trades") / n).alias("long_ratio"), F.sum("total_fee").alias("total_fee"))
    return (fills.groupBy("date")
            .agg(F.coalesce(F.sum("closed_pnl"), F.lit(0.0)).alias("total_pnl"),
                 F.count("closed_pnl").alias("trade_count"),
                 F.count_distinct("account").alias("unique_traders"),
                 F.avg("size_usd").alias("avg_size_usd"),
                 F.sum("size_usd").alias("total_vol_usd"),
                 F.avg("is_win").alias("win_rate"),
                 F.avg("is_long").alias("long_ratio"),
                 F.coalesce(F.sum("fee"), F.lit(0.0)).alias("total_fee")))


def daily_market(fills: DataFrame, sentiment: DataFrame, account_days: DataFrame | None = None) -> DataFrame:
    """The market-day table, from the fills or from their ``account_days`` (see :func:`market_day_aggregates`)."""
    return with_sentiment(market_day_aggregates(fills, account_days), sentiment).select(
        "date", "total_pnl", "trade_count", "unique_traders", "avg_size_usd", "total_vol_usd",
        "win_rate", "long_ratio", "total_fee", "sentiment_5", "sentiment_binary", "value")
