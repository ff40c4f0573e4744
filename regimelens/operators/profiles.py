"""Account profiles, segments and per-regime account features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimelens.functions.columns import round_half_even
from regimelens.operators.combine import attach_one_row
from regimelens.operators.quantiles import exact_quantiles
from regimelens.schemas import REGIME_FEATURE_COLUMNS, TRADER_PROFILE
from regimelens.session import cut_lineage

# Added to the PnL deviation so that a one-day account still gets a finite ratio.
SHARPE_EPSILON = 1e-9


def account_aggregates(daily: DataFrame) -> DataFrame:
    """All-time figures per account over its account-days, every regime included.

    Means are unweighted means of daily values. A one-day account has no sample
    deviation; it is 0, so its ratio becomes PnL × 1e9 — this is kept on purpose.
    """
    agg = daily.groupBy("account").agg(
        F.sum("daily_pnl").alias("total_pnl"),
        F.avg("daily_pnl").alias("avg_daily_pnl"),
        F.stddev_samp("daily_pnl").alias("pnl_std"),
        F.sum("trade_count").cast("long").alias("total_trades"),
        F.count_distinct("date").alias("trading_days"),
        F.avg("win_rate").alias("avg_win_rate"),
        F.avg("avg_size_usd").alias("avg_size_usd"),
        F.avg("long_ratio").alias("avg_long_ratio"))
    return agg.na.fill(0.0, ["pnl_std", "avg_win_rate", "avg_size_usd", "avg_long_ratio"])


def with_segments(accounts: DataFrame, quantile_method: str = "select") -> DataFrame:
    """Frequency, size, winner and consistency segments.

    The thresholds are quantiles over all accounts (linear interpolation), held in
    one one-row aggregate that every account row meets through a broadcast join,
    so no value goes through the driver. Win-rate means are rounded to 12 places
    before the 0.5 test, so the label does not depend on summation order.
    Consistency uses tertile edges of the ratio, right-closed; equal edges put
    the account in the lowest matching tier.
    """
    scored = accounts.withColumn(
        "sharpe", F.col("avg_daily_pnl") / (F.col("pnl_std") + F.lit(SHARPE_EPSILON)))
    long_form = scored.select(F.explode(F.array(
        F.struct(F.lit("total_trades").alias("m"), F.col("total_trades").cast("double").alias("v")),
        F.struct(F.lit("avg_size_usd").alias("m"), F.col("avg_size_usd").alias("v")),
        F.struct(F.lit("sharpe").alias("m"), F.col("sharpe").alias("v")))).alias("p")
    ).select("p.m", "p.v")
    q = exact_quantiles(long_form, ["m"], "v", {"q50": 0.5, "q33": 1.0 / 3.0, "q67": 2.0 / 3.0},
                        method=quantile_method)
    edges = q.agg(
        F.max(F.when(F.col("m") == "total_trades", F.col("q50"))).alias("trades_median"),
        F.max(F.when(F.col("m") == "avg_size_usd", F.col("q50"))).alias("size_median"),
        F.max(F.when(F.col("m") == "sharpe", F.col("q33"))).alias("sharpe_t1"),
        F.max(F.when(F.col("m") == "sharpe", F.col("q67"))).alias("sharpe_t2"))
    joined = attach_one_row(scored, edges)
    labelled = joined.select(
        "*",
        F.when(F.col("total_trades") >= F.col("trades_median"), "Frequent")
        .otherwise("Infrequent").alias("freq_segment"),
        F.when(F.col("avg_size_usd") >= F.col("size_median"), "Large Size")
        .otherwise("Small Size").alias("size_segment"),
        F.when((F.col("avg_daily_pnl") > 0) & (round_half_even("avg_win_rate", 12) >= 0.5),
               "Consistent Winner").otherwise("Others").alias("winner_segment"),
        F.when(F.col("sharpe") <= F.col("sharpe_t1"), "Inconsistent")
        .when(F.col("sharpe") <= F.col("sharpe_t2"), "Moderate")
        .otherwise("Consistent").alias("consistency"))
    return labelled.select(*[f.name for f in TRADER_PROFILE.fields])


def trader_profile(daily: DataFrame, quantile_method: str = "select") -> DataFrame:
    """The account table: :func:`account_aggregates` then :func:`with_segments`.

    The aggregates are stored in between. An account can itself be the threshold of a
    segment, and summed anew in another order its figures could differ from it in the last digit.
    """
    return with_segments(cut_lineage(account_aggregates(daily)), quantile_method)


def regime_features(daily: DataFrame) -> DataFrame:
    """Per account, Fear-day and Greed-day means of PnL, trades, win rate, long ratio, size.

    One grouped aggregate with conditional means reads the account-days once for
    both regimes. Undefined means (no such days, all NULL) become 0.
    """
    measures = {"pnl": "daily_pnl", "trades": "trade_count", "win_rate": "win_rate",
                "long_ratio": "long_ratio", "size": "avg_size_usd"}
    aggs = []
    for regime in ("Fear", "Greed"):
        for name, source in measures.items():
            aggs.append(F.avg(F.when(F.col("sentiment_binary") == regime, F.col(source)))
                        .alias(f"{regime.lower()}_{name}"))
    return daily.groupBy("account").agg(*aggs)


def account_regime_features(profile: DataFrame, daily: DataFrame) -> DataFrame:
    """The account table extended with regime features and the Greed-minus-Fear lifts.

    ``direction_shift`` is Fear minus Greed long ratio; the two lifts are Greed minus Fear.
    """
    base = [c for c in REGIME_FEATURE_COLUMNS[:10]]
    joined = profile.join(regime_features(daily), "account", "left").na.fill(0.0, base)
    return joined.select(
        *[f.name for f in TRADER_PROFILE.fields], *base,
        (F.col("greed_pnl") - F.col("fear_pnl")).alias("pnl_greed_lift"),
        (F.col("fear_long_ratio") - F.col("greed_long_ratio")).alias("direction_shift"),
        (F.col("greed_win_rate") - F.col("fear_win_rate")).alias("wr_greed_lift"))
