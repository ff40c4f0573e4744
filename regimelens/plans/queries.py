"""Named queries: each takes (spark, base_dir) and returns a lazy DataFrame.

``base_dir`` holds one Parquet table per input, named ``fills``, ``sentiment_index``,
``regime_guidance``, ``archetype_guidance`` and ``view_filters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regimelens.operators import (approx, archetypes, backtests, effects, forecast, guidance, model,
                                  profiling, reports, views)
from regimelens.functions.columns import class_rank
from regimelens.plans.inputs import Tables
from regimelens.plans.runs import input_root
from regimelens.sources.store import RunWriter


def stored(spark: SparkSession, base_dir: str, name: str, table: DataFrame, order: list | None = None) -> DataFrame:
    """Write a table as a run of its own and return it as stored; reports with an order keep it."""
    w = RunWriter(spark, input_root(spark, name, base_dir))
    path = w.write_report(table, name, order) if order else w.write(table, name)
    w.commit()
    return spark.read.parquet(path)


def ingest_sentiment_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned daily index: one reading per day with class and regime labels."""
    return stored(spark, base_dir, "ingest_sentiment_index", Tables(spark, base_dir).sentiment)


def _ingested(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Write the typed fills and the quarantined ones beside each other in one run; returns one of them."""
    t = Tables(spark, base_dir)
    w = RunWriter(spark, input_root(spark, "ingest_fills", base_dir))
    paths = {n: w.write(table, n) for n, table in {"fills": t.fills, "fill_quarantine": t.quarantine}.items()}
    w.commit()
    return spark.read.parquet(paths[name])


def ingest_fills(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed fills with trade day and flags; repeats kept, unparseable times left out."""
    return _ingested(spark, base_dir, "fills")


def fill_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fills whose India local time cannot be parsed."""
    return _ingested(spark, base_dir, "fill_quarantine")


def build_daily_trader(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored(spark, base_dir, "build_daily_trader", Tables(spark, base_dir).daily_trader)


def build_daily_market(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored(spark, base_dir, "build_daily_market", Tables(spark, base_dir).daily_market)


def build_trader_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored(spark, base_dir, "build_trader_profile", Tables(spark, base_dir).profile)


def summary_binary(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored(spark, base_dir, "summary_binary", reports.summary_binary(Tables(spark, base_dir).daily_base),
                   ["sentiment_binary"])


def summary_5class(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored(spark, base_dir, "summary_5class", reports.summary_5class(Tables(spark, base_dir).daily_market),
                   [class_rank("sentiment_5")])


def regime_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.regime_performance(Tables(spark, base_dir).daily_base)


def regime_behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.regime_behavior(Tables(spark, base_dir).daily_base)


def volume_by_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.volume_by_sentiment(Tables(spark, base_dir).daily_market)


def sentiment_day_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.sentiment_day_counts(Tables(spark, base_dir).daily_market)


def overview_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.overview_kpis(Tables(spark, base_dir).daily_market)


def market_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.market_timeline(Tables(spark, base_dir).daily_market)


def weekday_long_ratio_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.weekday_long_ratio_pivot(Tables(spark, base_dir).daily_market)


def pnl_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.pnl_quartiles(Tables(spark, base_dir).daily_base)


def pnl_density(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.pnl_density(Tables(spark, base_dir).daily_base)


def segment_pnl_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.segment_pnl_pivot(Tables(spark, base_dir).daily_trader)


def segment_win_rate_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.segment_win_rate_pivot(Tables(spark, base_dir).daily_trader)


def segment_regime_contrast(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.segment_regime_contrast(Tables(spark, base_dir).daily_trader)


def regime_contrast(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.regime_contrast(Tables(spark, base_dir).daily_base)


def account_regime_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return Tables(spark, base_dir).account_features


def _raw_tables(t: Tables) -> dict[str, DataFrame]:
    return {"fills": t.fills_stored, "sentiment_index": t.sentiment_stored}


def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.table_shape(_raw_tables(Tables(spark, base_dir)))


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.null_counts(_raw_tables(Tables(spark, base_dir)))


def duplicate_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.duplicate_counts(_raw_tables(Tables(spark, base_dir)))


def date_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return profiling.date_coverage(t.sentiment, t.fills)


def sentiment_label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.sentiment_label_counts(Tables(spark, base_dir).sentiment)


def dataset_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return profiling.dataset_stats(t.fills_raw, t.daily_base, t.daily_market)


def segment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.segment_counts(Tables(spark, base_dir).profile)


def date_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return profiling.date_overlap(t.sentiment, t.fills)


def unmatched_trade_days(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return profiling.unmatched_trade_days(t.fills, t.sentiment)


def fill_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.fill_value_counts(Tables(spark, base_dir).fills_raw)


def direction_mapping_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.direction_mapping_audit(Tables(spark, base_dir).fills)


def regime_playbook(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return guidance.regime_playbook(t.daily_market, t.regime_guidance)


def approx_regime_pnl_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_regime_pnl_quantiles(Tables(spark, base_dir).daily_base)


def approx_daily_unique_traders(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return approx.approx_daily_unique_traders(t.fills, t.sentiment)


def model_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    return model.model_frame(Tables(spark, base_dir).daily_base)


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return model.stratified_split(model_frame(spark, base_dir)).select(
        "account", "date", "target", "split")


def profit_day_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test rows scored by the forest; its AUC, per-class figures and importances are stored beside them."""
    fitted, scored = model.fit_forest(model.stratified_split(model_frame(spark, base_dir)))
    w = RunWriter(spark, input_root(spark, "profit_day_classifier", base_dir))
    scored = spark.read.parquet(w.write(scored, "predictions"))
    w.write_report(model.roc_auc(scored), "auc", ["auc"])
    w.write_report(model.classification_report(scored), "report", ["label"])
    w.write_report(model.feature_importance(fitted, spark), "feature_importance", ["rank"])
    w.commit()
    return scored


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    split = model.stratified_split(model_frame(spark, base_dir))
    fitted, _ = model.fit_forest(split)
    return model.feature_importance(fitted, spark)


def filtered_overview_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return views.filtered_overview_kpis(t.daily_market, t.view_filters)


def filtered_regime_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return views.filtered_regime_performance(t.daily_base, t.view_filters)


def filtered_regime_behavior(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return views.filtered_regime_behavior(t.daily_base, t.view_filters)


def filtered_regime_contrast(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return views.filtered_regime_contrast(t.daily_base, t.view_filters)


def filtered_sentiment_day_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return views.filtered_sentiment_day_counts(t.daily_market, t.view_filters)


def filtered_regime_drawdown(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return views.filtered_regime_drawdown(t.daily_market, t.view_filters)


def filtered_summary_5class(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return views.filtered_summary_5class(t.daily_market, t.view_filters)


def filtered_market_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return views.filtered_market_timeline(t.daily_market, t.view_filters)


def filtered_pnl_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return views.filtered_pnl_distribution(t.daily_base, t.view_filters)


def filtered_segment_pnl_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return views.filtered_segment_pnl_pivot(t.daily_trader, t.view_filters)


def filtered_weekday_long_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return views.filtered_weekday_long_ratio(t.daily_market, t.daily_base, t.view_filters)


def filtered_volume_by_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return views.filtered_volume_by_sentiment(t.daily_market, t.daily_base, t.view_filters)


def sizing_rule_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each account would have made under the written Fear and Greed sizing rules."""
    return backtests.sizing_rule_backtest(Tables(spark, base_dir).daily_base)


def sentiment_lead_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the sentiment score runs ahead of the market measures or behind them."""
    t = Tables(spark, base_dir)
    return backtests.sentiment_lead_lag(t.sentiment, t.daily_market)


def coin_regime_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which traded assets carry the Fear-versus-Greed difference, fill by fill."""
    t = Tables(spark, base_dir)
    return reports.coin_regime_performance(t.fills, t.sentiment)


def within_account_regime_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the same account's days differ between Fear and Greed, whichever accounts trade when."""
    return effects.within_account_effect(Tables(spark, base_dir).daily_base)


def herding_by_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per coin and day, how far accounts crowd onto one side beyond chance.

    The mean per sentiment class is stored beside it as ``herding_by_class``.
    """
    t = Tables(spark, base_dir)
    w = RunWriter(spark, input_root(spark, "herding_by_sentiment", base_dir))
    coin_days = spark.read.parquet(w.write(effects.herding(t.fills, t.sentiment), "herding"))
    w.write_report(effects.herding_by_class(coin_days), "herding_by_class", ["sentiment_5"])
    w.commit()
    return coin_days


def profit_forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecasts of profitable account-days from earlier days, with and without sentiment.

    Each quarter's AUC, with and without sentiment, is stored beside the forecasts as
    ``profit_forecast_auc``.
    """
    w = RunWriter(spark, input_root(spark, "profit_forecast_backtest", base_dir))
    path = w.write(forecast.walk_forward(forecast.forecast_frame(Tables(spark, base_dir).daily_base)), "profit_forecasts")
    scored = spark.read.parquet(path)
    w.write_report(forecast.auc_by_quarter(scored), "profit_forecast_auc", ["quarter_start"])
    w.commit()
    return scored
