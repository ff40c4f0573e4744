"""Do the findings hold up? The sizing rules replayed, and the score against earlier and later markets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimelens.operators.series import sizing_signal

MARKET_MEASURES = ["total_pnl", "trade_count", "total_vol_usd", "avg_size_usd", "win_rate", "long_ratio"]


def sizing_rule_backtest(dt: DataFrame) -> DataFrame:
    """Each account's history as it was, next to the same days sized by the written rules.

    PnL is taken to scale with position size and number of trades: a flat day earns
    nothing, and a trade cap below the day's trades scales the day down to it.
    """
    signal = sizing_signal(dt).select("account", "date", "size_multiplier", "trade_cap", "flat_flag")
    capped = F.when(F.col("trade_cap") < F.col("trade_count"), F.col("trade_cap") / F.col("trade_count")).otherwise(1.0)
    exposure = F.when(F.col("flat_flag"), 0.0).otherwise(F.col("size_multiplier") * capped)
    days = dt.select("account", "date", "trade_count", "daily_pnl").join(signal, ["account", "date"]).select(
        "account", "date", F.col("daily_pnl").alias("actual"), (exposure * F.col("daily_pnl")).alias("rule"))
    so_far = Window.partitionBy("account").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    kinds = ("actual", "rule")
    running = days.select("*", *[F.sum(k).over(so_far).alias(f"{k}_sum") for k in kinds])
    fallen = running.select("*", *[(F.col(f"{k}_sum") - F.max(f"{k}_sum").over(so_far)).alias(f"{k}_fall") for k in kinds])
    return fallen.groupBy("account").agg(
        F.count("*").alias("trading_days"), F.sum("actual").alias("actual_pnl"), F.sum("rule").alias("rule_pnl"),
        F.sum(F.col("rule") - F.col("actual")).alias("pnl_gain"),
        F.min("actual_fall").alias("actual_drawdown"), F.min("rule_fall").alias("rule_drawdown"))


def sentiment_lead_lag(sentiment: DataFrame, dm: DataFrame, reach: int = 14) -> DataFrame:
    """Correlation of a day's score with market measures up to ``reach`` days before and after.

    At positive lags the market comes after the score. Days are calendar days.
    """
    lags = F.explode(F.sequence(F.lit(-reach), F.lit(reach))).alias("lag_days")
    scores = sentiment.where("value is not null").select("date", F.col("value").cast("double").alias("score"), lags)
    scores = scores.select("lag_days", "score", F.date_add("date", F.col("lag_days")).alias("date"))
    measures = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("x"))
                                   for m in MARKET_MEASURES])).alias("m")
    pairs = dm.select("date", measures).select("date", "m.*").where("x is not null").join(scores, "date")
    varied = (F.min("score") < F.max("score")) & (F.min("x") < F.max("x"))
    found = pairs.groupBy("measure", "lag_days").agg(
        F.count("*").alias("n_pairs"), F.when(varied, F.corr("score", "x")).alias("correlation"))
    grid = dm.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, MARKET_MEASURES))).alias("measure"), lags.alias("lag_days"))
    return grid.join(found, ["measure", "lag_days"], "left").select(
        "measure", "lag_days", F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"), "correlation").orderBy(
        "measure", "lag_days")
