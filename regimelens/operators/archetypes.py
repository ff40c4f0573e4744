"""Behavioural archetypes: naming clusters of accounts and the archetype views.

Every function here takes an account table that already carries a ``cluster``
column (from :mod:`regimelens.operators.clustering`, or any other labelling),
so naming and reporting do not depend on how the clusters were found. The
cluster table has at most k rows, a model parameter, so it is broadcast and
its single-partition windows stay tiny; the account-level joins are left to
adaptive execution, which broadcasts the account side only when its measured
size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimelens.functions.columns import account_label
from regimelens.operators.quantiles import exact_quantiles
from regimelens.operators.reports import binary_only, round_columns
from regimelens.operators.series import regime_drawdown_series

# The four archetype names, in the order the views list them.
ARCHETYPES = ["Fear Dominator", "High-Stakes Speculator", "Disciplined Grinder",
              "Greed Momentum Rider"]

# Cluster summary measures: output name and the account column averaged.
CLUSTER_MEASURES = [("avg_pnl", "avg_daily_pnl"), ("avg_size", "avg_size_usd"),
                    ("avg_win_rate", "avg_win_rate"), ("avg_long_ratio", "avg_long_ratio"),
                    ("avg_trades", "total_trades"), ("avg_sharpe", "sharpe"),
                    ("fear_pnl", "fear_pnl"), ("greed_pnl", "greed_pnl"),
                    ("pnl_greed_lift", "pnl_greed_lift"), ("dir_shift", "direction_shift")]

# Measures rescaled for the radar view.
RADAR_MEASURES = ["avg_pnl", "avg_size", "avg_win_rate", "avg_trades", "avg_sharpe", "greed_pnl",
                  "fear_pnl"]


def archetype_dimension(spark) -> DataFrame:
    return spark.createDataFrame([(n, i) for i, n in enumerate(ARCHETYPES)],
                                 "archetype string, archetype_rank int")


def cluster_profiles(clustered: DataFrame) -> DataFrame:
    """Unrounded per-cluster size and mean profile."""
    return clustered.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(src).alias(name) for name, src in CLUSTER_MEASURES])


def name_clusters(profiles: DataFrame) -> DataFrame:
    """Give each cluster its archetype from the unrounded cluster means.

    The lowest Greed-minus-Fear PnL lift is the Fear Dominator; the highest lift
    among the rest the Greed Momentum Rider; of the remaining clusters the one
    with the higher mean win rate the Disciplined Grinder, the others High-Stakes
    Speculators. Ties go to the lower cluster id. With fewer clusters the later
    names stay unused.
    """
    w_low = Window.orderBy(F.col("pnl_greed_lift").asc(), F.col("cluster").asc())
    step1 = profiles.withColumn("_fd", F.row_number().over(w_low) == 1)
    w_high = Window.partitionBy("_fd").orderBy(F.col("pnl_greed_lift").desc(), F.col("cluster").asc())
    step2 = step1.withColumn("_gm", ~F.col("_fd") & (F.row_number().over(w_high) == 1))
    w_win = Window.partitionBy("_fd", "_gm").orderBy(F.col("avg_win_rate").desc(),
                                                      F.col("cluster").asc())
    step3 = step2.withColumn("_dg", ~F.col("_fd") & ~F.col("_gm")
                             & (F.row_number().over(w_win) == 1))
    named = step3.withColumn(
        "archetype",
        F.when(F.col("_fd"), ARCHETYPES[0]).when(F.col("_gm"), ARCHETYPES[3])
        .when(F.col("_dg"), ARCHETYPES[2]).otherwise(ARCHETYPES[1]))
    return named.drop("_fd", "_gm", "_dg")


def cluster_summary(clustered: DataFrame, digits: int = 2) -> DataFrame:
    """Per cluster: size, mean profile and archetype name, floats rounded half to even."""
    named = name_clusters(cluster_profiles(clustered))
    out = named.select("cluster", "n", *[name for name, _ in CLUSTER_MEASURES], "archetype")
    return round_columns(out, digits).orderBy("cluster")


def with_archetypes(clustered: DataFrame) -> DataFrame:
    """The account table with each account's archetype name."""
    names = name_clusters(cluster_profiles(clustered)).select("cluster", "archetype")
    return clustered.drop("archetype").join(F.broadcast(names), "cluster", "left")


def account_archetypes(clustered: DataFrame) -> DataFrame:
    return with_archetypes(clustered).select("account", "archetype")


def daily_trader_archetypes(daily: DataFrame, clustered: DataFrame) -> DataFrame:
    """Account-days, all regimes, with the account's archetype attached."""
    return daily.join(account_archetypes(clustered), "account", "left").select(
        "account", "date", "daily_pnl", "win_rate", "sentiment_5", "sentiment_binary", "archetype")


def archetype_regime_drawdown(daily_archetypes: DataFrame) -> DataFrame:
    """Running PnL of each archetype's accounts over Fear days and over Greed days, with drawdown.

    Shows whether an archetype's edge in one regime comes in steady gains or
    through deep, long losing stretches. Account-days fold into one row per
    (archetype, regime, day) by a map-side-combined sum first, so each window
    partition holds one row per calendar day however many accounts an
    archetype has. Accounts without an archetype are left out.
    """
    per_day = (binary_only(daily_archetypes).where(F.col("archetype").isNotNull())
               .groupBy("archetype", "sentiment_binary", "date")
               .agg(F.sum("daily_pnl").alias("total_pnl"),
                    F.count(F.lit(1)).alias("n_accounts")))
    series = regime_drawdown_series(per_day, keys=("archetype",))
    return series.select("archetype", "sentiment_binary", "date", "day_index", "total_pnl",
                         "cum_pnl", "running_peak", "drawdown").orderBy(
        "archetype", "sentiment_binary", "date")


def archetype_summary(clustered: DataFrame, digits: int = 2) -> DataFrame:
    """Per archetype: accounts and mean PnL, win rate, ratio, size and trades."""
    agg = with_archetypes(clustered).groupBy("archetype").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.avg("avg_daily_pnl").alias("avg_pnl"), F.avg("avg_win_rate").alias("win_rate"),
        F.avg("sharpe").alias("sharpe"), F.avg("avg_size_usd").alias("avg_size"),
        F.avg("total_trades").alias("total_trades"))
    return round_columns(agg, digits).orderBy("archetype")


def archetype_counts(clustered: DataFrame) -> DataFrame:
    """Accounts in each of the four archetypes, zero where none."""
    counts = account_archetypes(clustered).groupBy("archetype").agg(
        F.count(F.lit(1)).alias("n_accounts"))
    dim = archetype_dimension(clustered.sparkSession)
    return (F.broadcast(dim).join(counts, "archetype", "left")
            .select("archetype", F.coalesce("n_accounts", F.lit(0)).cast("long").alias("n_accounts"),
                    "archetype_rank")
            .orderBy("archetype_rank").drop("archetype_rank"))


def _regime_pivot(df: DataFrame, keys: list[str], measure: DataFrame, value: str,
                  out: str) -> DataFrame:
    return measure.groupBy(*keys).agg(
        F.max(F.when(F.col("sentiment_binary") == "Fear", F.col(value))).alias(f"fear_{out}"),
        F.max(F.when(F.col("sentiment_binary") == "Greed", F.col(value))).alias(f"greed_{out}"))


def archetype_pnl_pivot(daily_archetypes: DataFrame, keys: tuple[str, ...] = (),
                        median_method: str = "select") -> DataFrame:
    """Median account-day PnL per archetype, Fear next to Greed."""
    k = [*keys, "archetype"]
    sel = binary_only(daily_archetypes)
    med = exact_quantiles(sel, [*k, "sentiment_binary"], "daily_pnl", {"m": 0.5},
                          method=median_method)
    return _regime_pivot(sel, k, med, "m", "median_pnl").orderBy(*k)


def archetype_win_rate_pivot(daily_archetypes: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Mean account-day win rate per archetype, Fear next to Greed."""
    sel = binary_only(daily_archetypes)
    k = [*keys, "archetype"]
    m = sel.groupBy(*k, "sentiment_binary").agg(F.avg("win_rate").alias("w"))
    return _regime_pivot(sel, k, m, "w", "win_rate").orderBy(*k)


def archetype_radar(summary: DataFrame) -> DataFrame:
    """Cluster summary measures rescaled to 0..1 across clusters (k rows)."""
    w = Window.partitionBy()
    return summary.select(
        "cluster", "archetype",
        *[((F.col(m) - F.min(m).over(w)) / (F.max(m).over(w) - F.min(m).over(w) + F.lit(1e-9)))
          .alias(m) for m in RADAR_MEASURES]).orderBy("cluster")


def archetype_playbook(clustered: DataFrame, archetype_guidance: DataFrame) -> DataFrame:
    """Each account with its archetype's description and rule (NULL without a match)."""
    g = archetype_guidance.select("archetype", "description", "rule")
    return (account_archetypes(clustered).join(F.broadcast(g), "archetype", "left")
            .select("account", "archetype", "description", "rule"))


def trader_cards(clustered: DataFrame) -> DataFrame:
    """Per account: display label, archetype and headline figures, unrounded."""
    return with_archetypes(clustered).select(
        "account", account_label("account", "archetype").alias("label"), "archetype",
        "total_pnl", "avg_daily_pnl", "avg_win_rate", "sharpe", "total_trades")
