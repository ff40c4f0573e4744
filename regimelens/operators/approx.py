"""Sketch-based variants of the regime reports for inputs too large for exact answers.

``percentile_approx`` keeps a bounded quantile summary per group and
``approx_count_distinct`` a HyperLogLog++ sketch; both merge map-side, so a hot
regime or a busy day never needs its values gathered in one buffer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimelens.operators.reports import binary_only, regime_order

# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_regime_pnl_quantiles(daily_trader: DataFrame, accuracy: int = QUANTILE_ACCURACY
                                ) -> DataFrame:
    """Approximate quartiles of unclipped account-day PnL per regime, exact row counts."""
    q = binary_only(daily_trader).groupBy("sentiment_binary").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.percentile_approx("daily_pnl", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return regime_order(q.select("sentiment_binary", "n_obs", F.col("q")[0].alias("q25"),
                                 F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")))


def approx_daily_unique_traders(fills: DataFrame, sentiment: DataFrame,
                                rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact fill counts and sketched distinct accounts for every market day.

    Market days are the fill days the index covers, so the per-day sketches
    meet the broadcast index (one row per calendar day) directly; the fills
    are read once and the market-day table is never built.
    """
    per_day = fills.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_fills"),
        F.approx_count_distinct("account", rsd).alias("approx_unique_traders"))
    days = F.broadcast(sentiment.select("date"))
    return (per_day.join(days, "date", "inner")
            .select("date", "n_fills", F.col("approx_unique_traders").cast("long"))
            .orderBy("date"))
