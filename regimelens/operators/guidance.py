"""Written trading guidance attached to market days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GUIDANCE_COLUMNS = ["size_multiplier", "trade_cap_share", "trade_frequency", "direction_bias",
                    "guidance"]


def regime_playbook(daily_market: DataFrame, regime_guidance: DataFrame) -> DataFrame:
    """Each market day with its class's size, frequency and direction guidance.

    The guidance table has one row per sentiment class (a fixed, five-value
    domain), so it is broadcast; a left join keeps days whose label matches no
    class, with NULL guidance.
    """
    g = regime_guidance.select(F.col("classification").alias("sentiment_5"), *GUIDANCE_COLUMNS)
    return (daily_market.select("date", "sentiment_5")
            .join(F.broadcast(g), "sentiment_5", "left")
            .select("date", "sentiment_5", *GUIDANCE_COLUMNS).orderBy("date"))
