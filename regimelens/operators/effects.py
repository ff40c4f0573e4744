"""Is it the regime, or who trades in it? The same accounts compared with themselves, and crowding per coin."""

from __future__ import annotations

from math import pi

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regimelens.operators.reports import binary_only

MEASURES = ["daily_pnl", "win_rate", "trade_count", "avg_size_usd", "long_ratio", "total_size_usd"]
#: Below this net size in USD an account counts as neither buyer nor seller.
FLAT_USD = 0.005


def within_account_effect(dt: DataFrame) -> DataFrame:
    """Per measure: the Greed-minus-Fear gap over all account-days, and within the same accounts.

    Account-days are shuffled once, by account; every later step works on one row per
    measure and day. The error treats all account-days of one date as dependent.
    """
    greed = (F.col("sentiment_binary") == "Greed").cast("double")
    rows = binary_only(dt).select("account", "date", greed.alias("g"), *[F.col(m).cast("double").alias(m) for m in MEASURES])
    own = Window.partitionBy("account")

    def measured(m: str) -> Column:
        g = F.when(F.col(m).isNotNull(), F.col("g"))
        first = F.col("date") == F.min(F.when(F.col(m).isNotNull(), F.col("date"))).over(own)
        return F.struct(F.lit(m).alias("measure"), F.col(m).alias("y"), (F.col(m) - F.avg(m).over(own)).alias("dy"),
                        (g - F.avg(g).over(own)).alias("dg"),
                        (first & (F.min(g).over(own) < F.max(g).over(own))).alias("opens_both"))

    long_form = (rows.select("date", "g", F.array(*map(measured, MEASURES)).alias("m"))
                 .select("date", "g", F.inline("m")).where("y is not null"))
    days = long_form.groupBy("measure", "date").agg(
        F.count("*").alias("n"), F.count_if("opens_both").alias("accounts"),
        F.sum("g").alias("greed_n"), F.sum(F.col("g") * F.col("y")).alias("greed_y"),
        F.sum((1 - F.col("g")) * F.col("y")).alias("fear_y"),
        F.sum(F.col("dg") * F.col("dy")).alias("gy"), F.sum(F.col("dg") * F.col("dg")).alias("gg"))
    # One measure's days are bounded by the calendar.
    whole = Window.partitionBy("measure")
    gap = F.when(F.sum("accounts").over(whole) > 0, F.sum("gy").over(whole) / F.nullif(F.sum("gg").over(whole), F.lit(0.0)))
    found = days.withColumn("gap", gap).groupBy("measure").agg(
        F.sum("n").alias("n_rows"), F.sum("accounts").alias("n_accounts"),
        (F.try_divide(F.sum("greed_y"), F.sum("greed_n"))
         - F.try_divide(F.sum("fear_y"), F.sum(F.col("n") - F.col("greed_n")))).alias("pooled_gap"),
        F.first("gap").alias("within_gap"),
        F.try_divide(F.sqrt(F.sum(F.pow(F.col("gy") - F.col("gap") * F.col("gg"), F.lit(2.0)))), F.sum("gg")).alias("std_error"))
    every = dt.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, MEASURES))).alias("measure"))
    return every.join(found, "measure", "left").select(
        "measure", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_accounts", F.lit(0)).cast("long").alias("n_accounts"), "pooled_gap", "within_gap", "std_error")


def _log_factorial(n: Column) -> Column:
    """ln(n!), from the factorial up to 20 and by Stirling's series beyond, both to double precision."""
    x = n.cast("double") + 1
    series = ((x - 0.5) * F.log(x) - x + F.lit(0.5) * F.log(F.lit(2 * pi))
              + 1 / (12 * x) - 1 / (360 * F.pow(x, F.lit(3.0))) + 1 / (1260 * F.pow(x, F.lit(5.0))))
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def chance_deviation(n: Column, buyers: Column, traders: Column) -> Column:
    """Mean of |X/n - p| for X binomial with n trials and probability p = buyers / traders.

    By de Moivre's formula it is 2 v/n (1-p) P(X = v), where v is the first whole number above n p.
    """
    p = buyers / traders
    v = F.floor((n * buyers).cast("decimal(38,0)") / traders).cast("long") + 1
    log_share = (_log_factorial(n) - _log_factorial(v) - _log_factorial(n - v)
                 + v * F.log(p) + (n - v + 1) * F.log1p(-p))
    return F.when((buyers == 0) | (buyers == traders), 0.0).otherwise(2.0 * v / n * F.exp(log_share))


def herding(fills: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Per coin and day: how much more the accounts crowd onto one side than chance explains.

    An account is a buyer or a seller of a coin by the day's net size. Chance means that
    each account buys with the share of buyers over all coins of the day.
    """
    signed = F.when(F.col("side") == "BUY", F.col("size_usd")).when(F.col("side") == "SELL", -F.col("size_usd"))
    nets = (fills.where("account is not null").groupBy("date", "coin", "account").agg(F.sum(signed).alias("net"))
            .where(F.abs("net") > FLAT_USD))
    coins = nets.groupBy("date", "coin").agg(F.count("*").alias("n_accounts"), F.count_if(F.col("net") > 0).alias("n_buyers"))
    # One date's rows are bounded by the number of coins.
    day = Window.partitionBy("date")
    buyers, traders = F.sum("n_buyers").over(day), F.sum("n_accounts").over(day)
    n = F.col("n_accounts")
    return (coins.select("*", buyers.alias("buyers"), traders.alias("traders")).where(n >= 2)
            .join(F.broadcast(sentiment.select("date", "sentiment_5")), "date")
            .withColumn("deviation", F.abs(F.col("n_buyers") / n - F.col("buyers") / F.col("traders")))
            .withColumn("expected", chance_deviation(n, F.col("buyers"), F.col("traders")))
            .select("date", "coin", "sentiment_5", "n_accounts", "n_buyers", "deviation", "expected",
                    F.round(F.col("deviation") - F.col("expected"), 9).alias("herding")))


def herding_by_class(coin_days: DataFrame) -> DataFrame:
    """Mean herding and number of coin-days per sentiment class."""
    return coin_days.groupBy("sentiment_5").agg(F.avg("herding").alias("mean_herding"), F.count("*").alias("coin_days"))
