"""Regime and class reports over the account-day and market-day tables.

Every report is a grouped aggregate over a label with a fixed, small value set,
so results are bounded by the label sets no matter how large the input grows.
Medians go through :func:`regimelens.operators.quantiles.exact_quantiles`.
"""

from __future__ import annotations

from math import factorial, pi

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regimelens.functions.columns import (BINARY_REGIMES, SENTIMENT_CLASSES, WEEKDAYS, class_rank,
                                          clip, round_half_even, weekday_index)
from regimelens.operators.combine import attach_one_row
from regimelens.operators.quantiles import exact_quantiles
from regimelens.session import cut_lineage


def binary_only(df: DataFrame) -> DataFrame:
    """Keep the Fear and Greed regimes (Neutral and unlabelled days drop out)."""
    return df.where(F.col("sentiment_binary").isin(BINARY_REGIMES))


def round_columns(df: DataFrame, digits: int, skip: tuple[str, ...] = ()) -> DataFrame:
    """Round every double column half to even, as a report edge."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() == "double" and f.name not in skip:
            cols.append(round_half_even(f.name, digits).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def regime_order(df: DataFrame, key: str = "sentiment_binary") -> DataFrame:
    return df.orderBy(F.when(F.col(key) == "Fear", 0).when(F.col(key) == "Greed", 1), key)


#: Summary measures that are plain means of an account-day column.
MEANS = {"mean_pnl": "daily_pnl", "mean_win_rate": "win_rate", "mean_trade_count": "trade_count",
         "mean_size_usd": "avg_size_usd", "mean_long_ratio": "long_ratio", "mean_volume": "total_size_usd"}


def day_sums(dt: DataFrame) -> DataFrame:
    """Account-days folded to one row per day: counts, sums and the spread of PnL within the day.

    Any set of whole days has its means and deviation from these, so a table with one row
    per calendar day stands in for all account-days.
    """
    return dt.groupBy("date", "sentiment_5", "sentiment_binary").agg(
        F.count("*").alias("observations"), (F.var_pop("daily_pnl") * F.count("daily_pnl")).alias("squares"),
        *[F.sum(c).cast("double").alias(f"sum_{c}") for c in MEANS.values()],
        *[F.count(c).alias(f"n_{c}") for c in MEANS.values()])


def _means_of_days(days: DataFrame, keys: list[str]) -> DataFrame:
    """The means and the PnL deviation of account-days, from the rows of :func:`day_sums` in each group."""
    group, n = Window.partitionBy(*keys), F.col("n_daily_pnl")
    apart = F.try_divide("sum_daily_pnl", n) - F.try_divide(F.sum("sum_daily_pnl").over(group), F.sum(n).over(group))
    around = days.withColumn("squares", F.col("squares") + n * apart * apart)
    return around.groupBy(*keys).agg(
        F.sum("observations").alias("observations"),
        F.when(F.sum(n) > 1, F.sqrt(F.try_divide(F.sum("squares"), F.sum(n) - 1))).alias("pnl_std"),
        *[F.try_divide(F.sum(f"sum_{c}"), F.sum(f"n_{c}")).alias(m) for m, c in MEANS.items()])


def _regime_measures(dt: DataFrame, keys: list[str], median_method: str, days: DataFrame | None = None) -> DataFrame:
    """Unrounded Fear/Greed account-day measures per group of ``keys``.

    ``days`` may hold the same groups as rows of :func:`day_sums`; only the medians then
    need the account-days.
    """
    means = _means_of_days(binary_only(days), keys) if days is not None else dt.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("observations"), F.stddev_samp("daily_pnl").alias("pnl_std"),
        *[F.avg(c).alias(m) for m, c in MEANS.items()])
    med = exact_quantiles(dt, keys, "daily_pnl", {"median_pnl": 0.5}, method=median_method)
    return means.join(med.drop("n"), keys, "left")


def summary_binary(dt: DataFrame, digits: int | None = 3, median_method: str = "select") -> DataFrame:
    """Fear versus Greed summary of account-days, Fear first; ``digits=None`` keeps full precision."""
    m = _regime_measures(binary_only(dt), ["sentiment_binary"], median_method).select(
        "sentiment_binary", "observations", "median_pnl", "mean_pnl", "pnl_std", "mean_win_rate",
        "mean_trade_count", "mean_size_usd", "mean_long_ratio", "mean_volume")
    if digits is not None:
        m = round_columns(m, digits)
    return regime_order(m)


def regime_performance(dt: DataFrame, digits: int = 4, median_method: str = "select",
                       keys: tuple[str, ...] = (), days: DataFrame | None = None) -> DataFrame:
    """Median, mean and spread of daily PnL, mean win rate and row count per regime."""
    k = [*keys, "sentiment_binary"]
    m = _regime_measures(binary_only(dt), k, median_method, days).select(
        *k, "median_pnl", "mean_pnl", F.col("mean_win_rate").alias("mean_winrate"), "pnl_std",
        F.col("observations").alias("n_obs"))
    return round_columns(m, digits)


def regime_behavior(dt: DataFrame, digits: int = 3) -> DataFrame:
    """Trades per day, size, long share and volume per regime, as unweighted account-day means."""
    return behavior_of_days(day_sums(dt), digits)


def behavior_of_days(days: DataFrame, digits: int, keys: tuple[str, ...] = ()) -> DataFrame:
    """:func:`regime_behavior` from the rows of :func:`day_sums`."""
    k = [*keys, "sentiment_binary"]
    m = _means_of_days(binary_only(days), k).select(
        *k, F.col("mean_trade_count").alias("avg_trade_count"), F.col("mean_size_usd").alias("avg_size_usd"),
        F.col("mean_long_ratio").alias("avg_long_ratio"), F.col("mean_volume").alias("avg_total_vol"))
    return round_columns(m, digits)


def _known_classes(dm: DataFrame) -> DataFrame:
    return dm.withColumn("class_rank", class_rank("sentiment_5")).where(F.col("class_rank").isNotNull())


def summary_5class(dm: DataFrame, digits: int = 2, median_method: str = "select",
                   keys: tuple[str, ...] = ()) -> DataFrame:
    """Per sentiment class over market days, in class order; classes without days are omitted."""
    known, k = _known_classes(dm), list(keys)
    means = known.groupBy(*k, "sentiment_5", "class_rank").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("total_pnl").alias("mean_pnl"),
        F.avg("win_rate").alias("mean_win_rate"),
        F.avg("long_ratio").alias("mean_long_ratio"),
        F.avg("trade_count").alias("mean_trade_count"),
        F.avg("total_vol_usd").alias("mean_volume"))
    med = exact_quantiles(known, [*k, "sentiment_5"], "total_pnl", {"median_pnl": 0.5},
                          method=median_method).drop("n")
    out = means.join(med, [*k, "sentiment_5"], "left").orderBy(*k, "class_rank").select(
        *k, "sentiment_5", "days", "median_pnl", "mean_pnl", "mean_win_rate", "mean_long_ratio",
        "mean_trade_count", "mean_volume")
    return round_columns(out, digits)


def class_dimension(spark) -> DataFrame:
    """The five classes with their rank: a fixed five-row dimension."""
    return spark.createDataFrame(list(zip(SENTIMENT_CLASSES, range(1, 6))),
                                 "sentiment_5 string, class_rank int")


def class_volumes(dm: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Mean market volume of each class that has days."""
    return (_known_classes(dm).groupBy(*keys, "sentiment_5", "class_rank")
            .agg(F.avg("total_vol_usd").alias("mean_volume")))


def volume_by_sentiment(dm: DataFrame) -> DataFrame:
    """Mean market volume per class; all five classes, NULL where a class has no day."""
    means = class_volumes(dm).drop("class_rank")
    dim = class_dimension(dm.sparkSession)
    return F.broadcast(dim).join(means, "sentiment_5", "left").orderBy("class_rank").select(
        "sentiment_5", "class_rank", "mean_volume")


def sentiment_day_counts(dm: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Market days per class present, in class order."""
    k = list(keys)
    return (_known_classes(dm).groupBy(*k, "sentiment_5", "class_rank")
            .agg(F.count(F.lit(1)).alias("n_days"))
            .orderBy(*k, "class_rank").select(*k, "sentiment_5", "class_rank", "n_days"))


def overview_kpis(dm: DataFrame, keys: tuple[str, ...] = (), median_method: str = "select") -> DataFrame:
    """Fear and Greed day counts, their median market PnL and the mean win rate of all days."""
    k = list(keys)
    counts = dm.groupBy(*k).agg(
        F.count(F.when(F.col("sentiment_binary") == "Fear", 1)).alias("fear_days"),
        F.count(F.when(F.col("sentiment_binary") == "Greed", 1)).alias("greed_days"),
        F.avg("win_rate").alias("mean_win_rate"))
    med = exact_quantiles(binary_only(dm), [*k, "sentiment_binary"], "total_pnl",
                          {"median": 0.5}, method=median_method)
    wide = med.groupBy(*k).agg(
        F.max(F.when(F.col("sentiment_binary") == "Fear", F.col("median"))).alias("median_pnl_fear"),
        F.max(F.when(F.col("sentiment_binary") == "Greed", F.col("median"))).alias("median_pnl_greed"))
    joined = counts.join(wide, k, "left") if k else attach_one_row(counts, wide)
    return joined.select(*k, "fear_days", "greed_days", "median_pnl_fear", "median_pnl_greed",
                         "mean_win_rate")


def market_timeline(dm: DataFrame) -> DataFrame:
    return dm.select("date", "total_pnl", "value", "sentiment_5", "sentiment_binary").orderBy("date")


def weekday_long_ratios(dm: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Mean market long ratio by weekday, one row per class that has days."""
    grid = (_known_classes(dm).withColumn("wd", weekday_index("date"))
            .groupBy(*keys, "sentiment_5", "class_rank").pivot("wd", list(range(7))).agg(F.avg("long_ratio")))
    return grid.select(*keys, "sentiment_5", "class_rank",
                       *[F.col(str(i)).alias(WEEKDAYS[i]) for i in range(7)])


def weekday_long_ratio_pivot(dm: DataFrame) -> DataFrame:
    """Mean market long ratio, class by weekday (Monday first); all five classes."""
    grid = weekday_long_ratios(dm).drop("class_rank")
    dim = class_dimension(dm.sparkSession)
    return F.broadcast(dim).join(grid, "sentiment_5", "left").orderBy("class_rank").select(
        "sentiment_5", "class_rank", *WEEKDAYS)


def pnl_quartiles(dt: DataFrame, limit: float = 3000.0, median_method: str = "select",
                  keys: tuple[str, ...] = ()) -> DataFrame:
    """Min, quartiles and max of PnL clipped to ±limit per regime: the violin's inner lines."""
    clipped = binary_only(dt).select(*keys, "sentiment_binary", clip("daily_pnl", -limit, limit).alias("x"))
    q = exact_quantiles(clipped, [*keys, "sentiment_binary"], "x",
                        {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p100": 1.0},
                        method=median_method)
    return regime_order(q.select(*keys, "sentiment_binary", F.col("n").alias("n_obs"),
                                 "p0", "p25", "p50", "p75", "p100"))


#: Cells per bandwidth and moments per cell: the density is off by less than 1e-11 of the kernel's height.
CELLS, MOMENTS = 8, 8


def _kernel_sum(u: Column, moments: list[Column]) -> Column:
    """Sum of exp(-(u - d)^2 / 2) over values d near 0, from the sums of d, d^2, ... (Hermite expansion)."""
    hermite = [F.lit(1.0), u]
    for k in range(1, len(moments) - 1):
        hermite.append(u * hermite[k] - F.lit(float(k)) * hermite[k - 1])
    terms = [h * m / F.lit(float(factorial(k))) for k, (h, m) in enumerate(zip(hermite, moments, strict=True))]
    return F.exp(-0.5 * u * u) * sum(terms[1:], terms[0])


def pnl_density(dt: DataFrame, limit: float = 3000.0, points: int = 100,
                keys: tuple[str, ...] = ()) -> DataFrame:
    """Gaussian kernel density of clipped PnL per regime on a grid from min to max.

    Bandwidth is Scott's rule, sample deviation × n^(-1/5). The values are first summed up
    in cells an eighth of a bandwidth wide, as powers of their distance from the cell's
    middle. The grid then meets the cells, whose number does not follow that of the values.
    """
    k = [*keys, "sentiment_binary"]
    clipped = binary_only(dt).select(*k, clip("daily_pnl", -limit, limit).alias("x"))
    stats = clipped.groupBy(*k).agg(
        F.count("x").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"),
        F.stddev_samp("x").alias("s"))
    width = F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    stats = cut_lineage(stats.withColumn("h", F.when(F.col("s") > 0, width)))
    place = F.col("x") / F.col("h")
    cell = F.round(place * CELLS)
    off = place - F.col("cell") / CELLS
    cells = (clipped.join(stats.where("h > 0").select(*k, "h"), k).select(*k, "x", "h", cell.alias("cell"))
             .groupBy(*k, "cell").agg(*[F.sum(F.pow(off, F.lit(i))).alias(f"m{i}") for i in range(MOMENTS)]))
    grid = stats.select(
        *k, "n", "h", F.posexplode(F.transform(
            F.sequence(F.lit(0), F.lit(points - 1)),
            lambda i: F.col("lo") + i * (F.col("hi") - F.col("lo")) / F.lit(points - 1))).alias("point_index", "gx"))
    u = F.col("gx") / F.col("h") - F.col("cell") / CELLS
    dens = grid.join(cells, k, "left").groupBy(*k, "point_index").agg(
        F.first("gx").alias("x"),
        (F.sum(_kernel_sum(u, [F.col(f"m{i}") for i in range(MOMENTS)]))
         / (F.first("n") * F.first("h") * F.lit((2 * pi) ** 0.5))).alias("density"))
    return dens.orderBy(*k, "point_index")


SEGMENT_TYPES = ["freq_segment", "size_segment", "winner_segment"]


def _segment_long(dt: DataFrame, segment_types: list[str], value_cols: list[str],
                  keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per account-day and segment type: (segment_type, segment, regime, values)."""
    parts = F.explode(F.array(*[
        F.struct(F.lit(t).alias("segment_type"), F.col(t).alias("segment")) for t in segment_types]))
    return (binary_only(dt).select(*keys, parts.alias("s"), "sentiment_binary", *value_cols)
            .select(*keys, "s.segment_type", "s.segment", "sentiment_binary", *value_cols)
            .where(F.col("segment").isNotNull()))


def segment_measures(dt: DataFrame, segment_types: list[str] = SEGMENT_TYPES,
                     median_method: str = "select") -> DataFrame:
    """Per (segment_type, segment, regime): median and mean PnL and mean win rate."""
    long_form = _segment_long(dt, segment_types, ["daily_pnl", "win_rate"])
    keys = ["segment_type", "segment", "sentiment_binary"]
    means = long_form.groupBy(*keys).agg(F.avg("daily_pnl").alias("mean_pnl"),
                                         F.avg("win_rate").alias("mean_win_rate"))
    med = exact_quantiles(long_form, keys, "daily_pnl", {"median_pnl": 0.5},
                          method=median_method).drop("n")
    return means.join(med, keys, "left")


def _fear_greed_wide(m: DataFrame, keys: list[str], measure: str, prefix_out: str) -> DataFrame:
    return m.groupBy(*keys).agg(
        F.max(F.when(F.col("sentiment_binary") == "Fear", F.col(measure))).alias(f"fear_{prefix_out}"),
        F.max(F.when(F.col("sentiment_binary") == "Greed", F.col(measure))).alias(f"greed_{prefix_out}"))


def segment_pnl_pivot(dt: DataFrame, median_method: str = "select", keys: tuple[str, ...] = (),
                      bucket: str | None = None) -> DataFrame:
    """Median account-day PnL of each segment, Fear next to Greed; ``bucket`` as in :func:`exact_quantiles`."""
    k = [*keys, "segment_type", "segment"]
    long_form = _segment_long(dt, SEGMENT_TYPES, ["daily_pnl", *([bucket] if bucket else [])], keys)
    m = exact_quantiles(long_form, [*k, "sentiment_binary"], "daily_pnl", {"median_pnl": 0.5},
                        method=median_method, bucket=bucket)
    return _fear_greed_wide(m, k, "median_pnl", "median_pnl").orderBy(*k)


def segment_win_rate_pivot(dt: DataFrame) -> DataFrame:
    long_form = _segment_long(dt, ["winner_segment", "freq_segment"], ["win_rate"])
    m = long_form.groupBy("segment_type", "segment", "sentiment_binary").agg(
        F.avg("win_rate").alias("w"))
    return _fear_greed_wide(m, ["segment_type", "segment"], "w", "win_rate").orderBy(
        "segment_type", "segment")


def contrast(wide: DataFrame, keys: list[str]) -> DataFrame:
    """Add difference (Greed - Fear) and ratio (Greed / Fear, NULL on a zero or missing Fear)."""
    return wide.select(
        *keys, "fear_value", "greed_value",
        (F.col("greed_value") - F.col("fear_value")).alias("difference"),
        F.when(F.col("fear_value") != 0, F.col("greed_value") / F.col("fear_value")).alias("ratio"))


def _measures_long(m: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    return m.select(*keys, "sentiment_binary", F.explode(F.array(*[
        F.struct(F.lit(x).alias("measure"), F.col(x).cast("double").alias("v")) for x in measures
    ])).alias("p")).select(*keys, "sentiment_binary", "p.measure", "p.v")


def segment_regime_contrast(dt: DataFrame, median_method: str = "select") -> DataFrame:
    m = segment_measures(dt, SEGMENT_TYPES, median_method)
    keys = ["segment_type", "segment"]
    long_form = _measures_long(m, keys, ["median_pnl", "mean_pnl", "mean_win_rate"])
    wide = _fear_greed_wide(long_form, [*keys, "measure"], "v", "value")
    return contrast(wide, [*keys, "measure"]).orderBy(*keys, "measure")


SUMMARY_MEASURES = ["median_pnl", "mean_pnl", "pnl_std", "mean_win_rate", "mean_trade_count",
                    "mean_size_usd", "mean_long_ratio", "mean_volume"]


def regime_contrast(dt: DataFrame, median_method: str = "select", keys: tuple[str, ...] = (),
                    days: DataFrame | None = None) -> DataFrame:
    """For each unrounded Fear/Greed summary measure: both values, difference and ratio.

    Without ``keys`` there are always the eight measure rows. With ``keys``,
    each group holding any Fear or Greed rows gets its own eight rows, all
    groups computed in the same grouped aggregates.
    """
    keys = list(keys)
    m = _regime_measures(binary_only(dt), [*keys, "sentiment_binary"], median_method, days)
    long_form = _measures_long(m, keys, SUMMARY_MEASURES)
    wide = _fear_greed_wide(long_form, [*keys, "measure"], "v", "value")
    dim = dt.sparkSession.createDataFrame(list(zip(SUMMARY_MEASURES, range(len(SUMMARY_MEASURES)))),
                                          "measure string, i int")
    if not keys:
        out = F.broadcast(dim).join(wide, "measure", "left")
        return contrast(out.orderBy("i"), ["measure"])
    out = wide.join(F.broadcast(dim), "measure", "inner")
    return contrast(out.orderBy(*keys, "i"), [*keys, "measure"])


def coin_regime_performance(fills: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Per traded coin and regime: fills, accounts, PnL, win rate and volume on Fear and Greed days.

    Fills meet the one-row-per-day index through a broadcast join, so the fill
    table is never shuffled for the join; the grouped aggregate then combines
    map-side, which keeps a heavily traded coin from arriving in one task as rows.
    """
    days = F.broadcast(sentiment.select("date", "sentiment_binary")
                       .where(F.col("sentiment_binary").isin(BINARY_REGIMES)))
    agg = fills.join(days, "date", "inner").groupBy("coin", "sentiment_binary").agg(
        F.count(F.lit(1)).alias("n_fills"),
        F.count_distinct("account").alias("n_accounts"),
        F.coalesce(F.sum("closed_pnl"), F.lit(0.0)).alias("total_pnl"),
        F.avg("is_win").alias("win_rate"),
        F.sum("size_usd").alias("volume_usd"))
    return agg.orderBy("coin", "sentiment_binary")
