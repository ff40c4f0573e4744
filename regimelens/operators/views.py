"""Dashboard views for saved filter selections, all selections in one plan.

A selection keeps market days or account-days by an inclusive day range, a
list of sentiment classes and a Fear/Greed-only switch. Rather than join every
selection to every row with a non-equi condition (a nested-loop join), each
selection's day range is expanded into its days within the span of the data,
so rows meet selections through an equi-join on ``date``. That expansion is
bounded by (selections × calendar days), not by the number of fills. The
class and regime tests are then plain row predicates. Every per-selection
view is a grouped aggregate keyed by ``filter_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimelens.functions.columns import class_rank
from regimelens.operators import archetypes, reports, series
from regimelens.operators.archetypes import ARCHETYPES, archetype_pnl_pivot
from regimelens.operators.combine import attach_one_row
from regimelens.operators.quantiles import with_bucket


def selection_days(view_filters: DataFrame, daily: DataFrame) -> DataFrame:
    """(filter_id, date, classes, binary_only, archetypes) for every day a selection keeps by date.

    Without both bounds there is no date filter, so the selection covers the
    whole span of ``daily``; a start after its end keeps no day.
    """
    span = daily.agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    f = attach_one_row(view_filters, span)
    bounded = F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    lo = F.when(bounded, F.greatest("start_date", "_lo")).otherwise(F.col("_lo"))
    hi = F.when(bounded, F.least("end_date", "_hi")).otherwise(F.col("_hi"))
    days = F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).otherwise(
        F.array().cast("array<date>"))
    return f.select("filter_id", "classes", "binary_only", "archetypes",
                    F.explode(days).alias("date"))


def select_rows(daily: DataFrame, view_filters: DataFrame) -> DataFrame:
    """Rows of ``daily`` kept by each selection, tagged with ``filter_id``.

    The archetype list is carried along for views that use it; dates, classes
    and the Fear/Greed switch are applied here.
    """
    days = selection_days(view_filters, daily)
    joined = daily.join(days, "date", "inner")
    by_class = (F.size("classes") == 0) | F.array_contains("classes", F.col("sentiment_5"))
    by_regime = ~F.col("binary_only") | F.col("sentiment_binary").isin("Fear", "Greed")
    return joined.where(F.coalesce(by_class, F.lit(False)) & F.coalesce(by_regime, F.lit(False)))


def archetype_kept(archetype_col: str = "archetype") -> F.Column:
    """True when the row's archetype is in the selection's list, or the list is empty."""
    return F.coalesce((F.size("archetypes") == 0)
                      | F.array_contains("archetypes", F.col(archetype_col)), F.lit(False))


def filtered_overview_kpis(daily_market: DataFrame, view_filters: DataFrame) -> DataFrame:
    """Headline figures per selection; zero counts and NULL figures when nothing is kept."""
    sel = select_rows(daily_market, view_filters)
    kpis = reports.overview_kpis(sel, keys=("filter_id",))
    out = view_filters.select("filter_id").join(kpis, "filter_id", "left")
    return out.select(
        "filter_id", F.coalesce("fear_days", F.lit(0)).cast("long").alias("fear_days"),
        F.coalesce("greed_days", F.lit(0)).cast("long").alias("greed_days"),
        "median_pnl_fear", "median_pnl_greed", "mean_win_rate").orderBy("filter_id")


def selected_day_sums(daily_trader: DataFrame, view_filters: DataFrame) -> DataFrame:
    """The days of each selection, with the sums of their account-days: enough for every count and mean."""
    return select_rows(reports.day_sums(daily_trader), view_filters)


def filtered_regime_performance(daily_trader: DataFrame, view_filters: DataFrame) -> DataFrame:
    """Fear versus Greed performance per selection; only the medians go through the account-days."""
    return reports.regime_performance(
        select_rows(daily_trader, view_filters), digits=3, keys=("filter_id",),
        days=selected_day_sums(daily_trader, view_filters)).orderBy("filter_id", "sentiment_binary")


def filtered_regime_behavior(daily_trader: DataFrame, view_filters: DataFrame) -> DataFrame:
    """Fear versus Greed behaviour per selection, from one row per day."""
    return reports.behavior_of_days(selected_day_sums(daily_trader, view_filters), digits=2, keys=("filter_id",)).orderBy(
        "filter_id", "sentiment_binary")


def filtered_regime_contrast(daily_trader: DataFrame, view_filters: DataFrame) -> DataFrame:
    """Greed-versus-Fear contrast of the eight summary measures for every selection.

    The whole-table contrast shows how the two regimes differ overall; a
    dashboard user narrowing dates or classes needs the same comparison for
    the days they picked. Selections keeping no Fear or Greed account-day
    give no rows.
    """
    return reports.regime_contrast(select_rows(daily_trader, view_filters), keys=("filter_id",),
                                   days=selected_day_sums(daily_trader, view_filters))


def filtered_sentiment_day_counts(daily_market: DataFrame, view_filters: DataFrame) -> DataFrame:
    return reports.sentiment_day_counts(select_rows(daily_market, view_filters), keys=("filter_id",))


def filtered_regime_drawdown(daily_market: DataFrame, view_filters: DataFrame) -> DataFrame:
    """Running Fear-day and Greed-day PnL and drawdown, each selection its own sequence."""
    s = series.regime_drawdown_series(select_rows(daily_market, view_filters), keys=("filter_id",))
    return s.select("filter_id", "sentiment_binary", "date", "day_index", "cum_pnl",
                    "running_peak", "drawdown").orderBy("filter_id", "sentiment_binary", "date")


def filtered_archetype_counts(account_archetypes: DataFrame, view_filters: DataFrame) -> DataFrame:
    """Four rows per selection: kept accounts per archetype, zero for archetypes filtered out.

    Archetype counts are a four-row aggregate; each selection's four-name grid
    meets it through a broadcast equi-join on the name.
    """
    counts = account_archetypes.groupBy("archetype").agg(F.count(F.lit(1)).alias("n"))
    names = F.array(*[F.struct(F.lit(n).alias("archetype"), F.lit(i).alias("rank"))
                      for i, n in enumerate(ARCHETYPES)])
    grid = view_filters.select("filter_id", "archetypes", F.explode(names).alias("a")).select(
        "filter_id", "archetypes", "a.archetype", "a.rank")
    joined = grid.join(F.broadcast(counts), "archetype", "left")
    return joined.select(
        "filter_id", "archetype",
        F.when(archetype_kept(), F.coalesce("n", F.lit(0))).otherwise(F.lit(0)).cast("long")
        .alias("n_accounts"), "rank").orderBy("filter_id", "rank").drop("rank")


def filtered_archetype_pnl_pivot(daily_archetypes: DataFrame, view_filters: DataFrame) -> DataFrame:
    sel = select_rows(daily_archetypes, view_filters).where(archetype_kept())
    return archetype_pnl_pivot(sel, keys=("filter_id",))


def filtered_trader_history(daily_trader: DataFrame, account_archetypes: DataFrame,
                            view_filters: DataFrame) -> DataFrame:
    """The full history of each selection's account, when its archetype passes the list.

    Running sums are made for the selected accounts only.
    """
    picks = view_filters.where(F.col("account").isNotNull()).select("filter_id", "account",
                                                                    "archetypes")
    kept = (picks.join(account_archetypes, "account", "inner").where(archetype_kept())
            .select("filter_id", "account"))
    history = series.trader_history(daily_trader.join(kept.select("account").distinct(), "account", "left_semi"))
    return (kept.join(history, "account", "inner")
            .select("filter_id", "account", "date", "daily_pnl", "pnl_clipped", "is_gain", "cum_pnl")
            .orderBy("filter_id", "date"))


def filtered_summary_5class(daily_market: DataFrame, view_filters: DataFrame) -> DataFrame:
    """Five-class summary of each selection's market days."""
    out = reports.summary_5class(select_rows(daily_market, view_filters), keys=("filter_id",))
    return out.select("filter_id", "sentiment_5", class_rank("sentiment_5").alias("class_rank"), "days", "median_pnl",
                      "mean_pnl", "mean_win_rate", "mean_long_ratio", "mean_trade_count")


def filtered_market_timeline(daily_market: DataFrame, view_filters: DataFrame) -> DataFrame:
    """Daily market PnL, score and labels of the days each selection keeps."""
    return select_rows(daily_market, view_filters).select(
        "filter_id", "date", "total_pnl", "value", "sentiment_5", "sentiment_binary").orderBy("filter_id", "date")


def filtered_pnl_distribution(daily_trader: DataFrame, view_filters: DataFrame) -> DataFrame:
    """Density outline and quartiles of clipped account-day PnL per selection and regime."""
    keys = ["filter_id", "sentiment_binary"]
    kept = select_rows(daily_trader, view_filters)
    lines = reports.pnl_quartiles(kept, keys=("filter_id",)).select(*keys, "n_obs", "p25", "p50", "p75")
    return reports.pnl_density(kept, keys=("filter_id",)).join(lines, keys).select(
        *keys, "point_index", "n_obs", "p25", "p50", "p75", "x", "density").orderBy(*keys, "point_index")


def filtered_segment_pnl_pivot(daily_trader: DataFrame, view_filters: DataFrame) -> DataFrame:
    """Median account-day PnL of each segment per selection; segments stay the all-time ones.

    An account-day is repeated for every selection and segment type that holds it, so its PnL gets
    its bucket before.
    """
    rows = with_bucket(daily_trader, "daily_pnl", "pnl_bucket")
    return reports.segment_pnl_pivot(select_rows(rows, view_filters), keys=("filter_id",), bucket="pnl_bucket")


def _shown(market_view: DataFrame, daily_trader: DataFrame, view_filters: DataFrame) -> DataFrame:
    """Leave out selections that keep no Fear or Greed account-day: the dashboard shows them as empty."""
    kept = reports.binary_only(selected_day_sums(daily_trader, view_filters)).select("filter_id").distinct()
    return market_view.join(kept, "filter_id", "left_semi").orderBy("filter_id", "class_rank")


def filtered_weekday_long_ratio(daily_market: DataFrame, daily_trader: DataFrame, view_filters: DataFrame) -> DataFrame:
    """Mean market long ratio by class and weekday over each selection's days."""
    grid = reports.weekday_long_ratios(select_rows(daily_market, view_filters), keys=("filter_id",))
    return _shown(grid, daily_trader, view_filters)


def filtered_volume_by_sentiment(daily_market: DataFrame, daily_trader: DataFrame,
                                 view_filters: DataFrame) -> DataFrame:
    """Mean market volume per class over each selection's days."""
    volumes = reports.class_volumes(select_rows(daily_market, view_filters), keys=("filter_id",))
    return _shown(volumes, daily_trader, view_filters)


def filtered_archetype_summary(clustered: DataFrame, view_filters: DataFrame) -> DataFrame:
    """The archetype profiles that each selection's archetype list keeps."""
    summary = archetypes.archetype_summary(clustered)
    names = F.explode(F.array(*[F.lit(n) for n in ARCHETYPES])).alias("archetype")
    kept = view_filters.select("filter_id", "archetypes", names).where(archetype_kept())
    return kept.select("filter_id", "archetype").join(summary, "archetype").select(
        "filter_id", *summary.columns).orderBy("filter_id", "archetype")


def filtered_archetype_win_rate_pivot(daily_archetypes: DataFrame, view_filters: DataFrame) -> DataFrame:
    """Mean account-day win rate per archetype and selection, Fear next to Greed."""
    kept = select_rows(daily_archetypes, view_filters).where(archetype_kept())
    return archetypes.archetype_win_rate_pivot(kept, keys=("filter_id",))
