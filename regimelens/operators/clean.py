"""Cleaning of the two raw inputs: the sentiment index and the fill export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimelens.functions.columns import (CLOSE_DIRECTIONS, LONG_DIRECTIONS, SHORT_DIRECTIONS,
                                          flag_in, nan_to_null, parse_ist_time, regime_of,
                                          strip_whitespace, win_flag)


def clean_sentiment(raw: DataFrame) -> DataFrame:
    """One reading per calendar day, with the five-class and three-regime labels.

    Where a day was published more than once the earliest publication (smallest
    timestamp) wins. ``min_by`` in a grouped aggregate keeps this a partial,
    map-side-combined aggregation instead of a sort-based window. The class comes
    from the published label only, never from the score.
    """
    day = F.try_to_date(F.col("date"), "yyyy-MM-dd")
    first = (raw.where(day.isNotNull())
             .groupBy(day.alias("date"))
             .agg(F.min_by(F.struct("value", "classification"), F.col("timestamp")).alias("r")))
    label = strip_whitespace(F.col("r.classification"))
    return first.select("date", F.col("r.value").cast("int").alias("value"),
                        label.alias("sentiment_5"), regime_of(label).alias("sentiment_binary"))


def _with_time(raw: DataFrame) -> DataFrame:
    return raw.withColumn("ts", parse_ist_time("timestamp_ist"))


def clean_fills(raw: DataFrame) -> DataFrame:
    """Typed fills with trade day and flags; rows whose local time does not parse are left out.

    Repeated rows are kept: the analysis counts every fill as exported. NaN PnL
    becomes NULL so that it neither sets the win flag nor poisons sums.
    """
    timed = _with_time(raw).where(F.col("ts").isNotNull())
    pnl = nan_to_null("closed_pnl")
    return timed.select(
        "trade_id", "account", "coin", "ts", F.to_date("ts").alias("date"), "direction", "side",
        "execution_price", "size_usd", pnl.alias("closed_pnl"), "fee",
        flag_in("direction", LONG_DIRECTIONS).alias("is_long"),
        flag_in("direction", SHORT_DIRECTIONS).alias("is_short"),
        flag_in("direction", CLOSE_DIRECTIONS).alias("is_close"),
        win_flag(pnl).alias("is_win"))


def quarantined_fills(raw: DataFrame) -> DataFrame:
    """The rows that :func:`clean_fills` leaves out, because their local time is unusable."""
    return (_with_time(raw).where(F.col("ts").isNull())
            .select("trade_id", "account", "timestamp_ist"))


def split_fills(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both halves of ingestion; every raw row lands in exactly one of them."""
    return clean_fills(raw), quarantined_fills(raw)
