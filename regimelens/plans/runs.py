"""End-to-end runs that write their tables: main analysis, clustering, dashboard refresh.

Each run writes every output under a new run folder and commits it only at
the end (see :mod:`regimelens.sources.store`), so a stopped run is never
visible and a rerun supersedes earlier runs without mixing with them. Large
intermediate tables are written and read back before later steps use them:
this cuts the lineage, so a lost executor recomputes from the stored table,
not from the raw fills, and each table is computed once.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimelens import schemas
from regimelens.functions.columns import class_rank
from regimelens.operators import (archetypes, clean, clustering, daily, guidance, model, profiles,
                                  profiling, reports, views)
from regimelens.plans.inputs import Tables
from regimelens.session import cut_lineage, output_root
from regimelens.sources.store import RunWriter, fingerprint, latest_run, read_stored
from regimelens.sources.tables import read_csv, read_fills_raw, read_sentiment_raw, table_path, write_csv

N_INIT = 50


def input_root(spark: SparkSession, job: str, base_dir: str, tables: tuple[str, ...] = ("fills", "sentiment_index")) -> str:
    """Folder for one job over one state of the input files, under the session's output root.

    The key covers the files' names, sizes and times, so changed inputs never meet
    stored results of earlier ones.
    """
    base_dir = base_dir.rstrip("/")
    state = fingerprint(spark, [table_path(base_dir, name) for name in tables])
    key = hashlib.sha1(f"{base_dir} {state}".encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{key}"


def run_analysis(spark: SparkSession, base_dir: str, root: str | None = None) -> tuple[str, str]:
    """The main analysis; returns (root, run id)."""
    root = root or input_root(spark, "analysis", base_dir)
    t = Tables(spark, base_dir)
    w = RunWriter(spark, root)

    def stored(name, schema=None):
        return read_stored(spark, root, name, schema, run_id=w.run_id)

    raw = {"fills": t.fills_stored, "sentiment_index": t.sentiment_stored}
    counts = profiling.column_counts(raw)
    w.write_report(profiling.table_shape(raw, counts), "table_shape", ["table_name"])
    w.write_report(profiling.null_counts(raw, counts), "null_counts", ["table_name", "column_name"])
    w.write_report(profiling.duplicate_counts(raw), "duplicate_counts", ["table_name"])

    w.write(t.sentiment, "sentiment")
    w.write(t.fills, "fills")
    w.write(t.quarantine, "fill_quarantine")
    sentiment = stored("sentiment", schemas.SENTIMENT)
    fills = stored("fills", schemas.FILLS)
    w.write(daily.account_day_aggregates(fills, for_market=True), "account_day_aggregates")
    days = stored("account_day_aggregates")
    w.write_report(profiling.date_coverage(sentiment, days), "date_coverage", ["source"])
    w.write_report(profiling.date_overlap(sentiment, days), "date_overlap", ["date"])

    w.write(daily.daily_trader_base(fills, sentiment, days), "daily_trader_base")
    base = stored("daily_trader_base", schemas.DAILY_TRADER_CORE)
    w.write(profiles.trader_profile(base), "trader_profile")
    profile = stored("trader_profile", schemas.TRADER_PROFILE)
    w.write(daily.attach_segments(base, profile), "daily_trader")
    w.write(daily.daily_market(fills, sentiment, days), "daily_market")
    dt = stored("daily_trader", schemas.DAILY_TRADER)
    dm = stored("daily_market", schemas.DAILY_MARKET)

    w.write_report(reports.summary_binary(dt), "summary_binary", ["sentiment_binary"])
    w.write_report(reports.summary_5class(dm), "summary_5class", [class_rank("sentiment_5")])

    w.write(model.stratified_split(model.model_frame(dt)), "model_split")
    fitted, scored = model.fit_forest(stored("model_split"))
    w.write(scored, "profit_day_predictions")
    predictions = stored("profit_day_predictions")
    w.write_report(model.roc_auc(predictions), "profit_model_auc", ["auc"])
    w.write_report(model.classification_report(predictions), "profit_model_report", ["label"])
    w.write_report(model.feature_importance(fitted, spark), "feature_importance", ["rank"])
    w.commit()
    return root, w.run_id


def _analysis(spark: SparkSession, base_dir: str) -> tuple[str, str]:
    root = input_root(spark, "analysis", base_dir)
    run = latest_run(spark, root)
    return (root, run) if run else run_analysis(spark, base_dir, root)


def sentiment_regime_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole analysis and return its stored Fear/Greed summary."""
    root, run = run_analysis(spark, base_dir)
    out = read_stored(spark, root, "summary_binary", run_id=run)
    return reports.regime_order(out)


def run_clustering(spark: SparkSession, base_dir: str, n_init: int = N_INIT) -> tuple[str, str]:
    """Cluster accounts from the newest stored analysis tables; returns (root, run id)."""
    a_root, a_run = _analysis(spark, base_dir)
    dt = read_stored(spark, a_root, "daily_trader", schemas.DAILY_TRADER, run_id=a_run)
    profile = read_stored(spark, a_root, "trader_profile", schemas.TRADER_PROFILE, run_id=a_run)
    root = input_root(spark, "clustering", base_dir)
    w = RunWriter(spark, root)

    def stored(name, schema=None):
        return read_stored(spark, root, name, schema, run_id=w.run_id)

    w.write(profiles.account_regime_features(profile, dt), "account_features")
    features = stored("account_features", schemas.ACCOUNT_FEATURES)
    w.write(clustering.clustering_features(features), "scaled_features")
    points = stored("scaled_features")
    assigned, _ = clustering.kmeans(points, clustering.Z_COLUMNS, k=4, n_init=n_init)
    w.write(assigned, "kmeans_assignment")
    projected, shares = clustering.pca(points, clustering.Z_COLUMNS)
    w.write(projected, "pca_projection")
    clustered = (features.join(stored("kmeans_assignment").select("account", "cluster"), "account")
                 .join(stored("pca_projection"), "account"))
    named = archetypes.with_archetypes(clustered)
    w.write(named.select(*[f.name for f in schemas.ACCOUNT_FEATURES.fields], "cluster", "pca1",
                         "pca2", "archetype"), "clustered_accounts")
    w.write_report(archetypes.cluster_summary(stored("clustered_accounts")), "cluster_summary",
                   ["cluster"])
    w.write_report(clustering.k_sweep(points, clustering.Z_COLUMNS), "kmeans_k_sweep", ["k"])
    w.write_report(spark.createDataFrame([(i + 1, v) for i, v in enumerate(shares)],
                                         "component int, explained_variance_ratio double"),
                   "pca_explained_variance", ["component"])
    w.commit()
    return root, w.run_id


def archetype_clustering(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the clustering and return the stored clustered account table."""
    root, run = run_clustering(spark, base_dir)
    return read_stored(spark, root, "clustered_accounts", run_id=run).orderBy("account")


def dashboard_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh every dashboard view for every saved selection from the stored tables.

    Returns the per-selection headline figures; the other views are written
    beside them in the same committed run.
    """
    t = Tables(spark, base_dir)
    a_root, a_run = _analysis(spark, base_dir)
    c_root = input_root(spark, "clustering", base_dir)
    c_run = latest_run(spark, c_root) or run_clustering(spark, base_dir)[1]
    dt = read_stored(spark, a_root, "daily_trader", schemas.DAILY_TRADER, run_id=a_run)
    dm = read_stored(spark, a_root, "daily_market", schemas.DAILY_MARKET, run_id=a_run)
    clustered = read_stored(spark, c_root, "clustered_accounts", run_id=c_run)
    filters = t.view_filters
    acc_arch = clustered.select("account", "archetype")
    daily_arch = dt.join(acc_arch, "account", "left").select(
        "account", "date", "daily_pnl", "win_rate", "sentiment_5", "sentiment_binary", "archetype")
    w = RunWriter(spark, input_root(spark, "dashboard", base_dir))
    w.write_report(views.filtered_overview_kpis(dm, filters), "overview_kpis", ["filter_id"])
    w.write(views.filtered_regime_performance(dt, filters), "regime_performance")
    w.write(views.filtered_regime_behavior(dt, filters), "regime_behavior")
    w.write(views.filtered_sentiment_day_counts(dm, filters), "sentiment_day_counts")
    w.write(views.filtered_regime_drawdown(dm, filters), "regime_drawdown")
    w.write(views.filtered_archetype_counts(acc_arch, filters), "archetype_counts")
    w.write(views.filtered_archetype_pnl_pivot(daily_arch, filters), "archetype_pnl_pivot")
    w.write(views.filtered_trader_history(dt, acc_arch, filters), "trader_history")
    w.write(views.filtered_summary_5class(dm, filters), "summary_5class")
    w.write(views.filtered_market_timeline(dm, filters), "market_timeline")
    w.write(views.filtered_pnl_distribution(dt, filters), "pnl_distribution")
    w.write(views.filtered_segment_pnl_pivot(dt, filters), "segment_pnl_pivot")
    w.write(views.filtered_weekday_long_ratio(dm, dt, filters), "weekday_long_ratio")
    w.write(views.filtered_volume_by_sentiment(dm, dt, filters), "volume_by_sentiment")
    w.write(views.filtered_archetype_summary(clustered, filters), "archetype_summary")
    w.write(views.filtered_archetype_win_rate_pivot(daily_arch, filters), "archetype_win_rate_pivot")
    w.write(archetypes.trader_cards(clustered), "trader_cards")
    w.write(archetypes.archetype_playbook(clustered, t.archetype_guidance), "archetype_playbook")
    w.write(guidance.regime_playbook(dm, t.regime_guidance), "regime_playbook")
    w.commit()
    return read_stored(spark, w.root, "overview_kpis", run_id=w.run_id).orderBy("filter_id")


def run_csv_analysis(spark: SparkSession, fills_csv: str, sentiment_csv: str, folder: str) -> DataFrame:
    """The main analysis on CSV exports, its tables kept as CSV files under ``folder``.

    Writes the quarantined fills, the account-day, market-day and account tables and both
    summaries, each with a header line. Returns the account-day file as read back.
    """
    fills_raw = read_fills_raw(spark, fills_csv, "csv")
    sentiment = cut_lineage(clean.clean_sentiment(read_sentiment_raw(spark, sentiment_csv, "csv")))
    fills = clean.clean_fills(fills_raw)
    days = cut_lineage(daily.account_day_aggregates(fills, for_market=True))
    base = cut_lineage(daily.daily_trader_base(fills, sentiment, days))
    profile = cut_lineage(profiles.trader_profile(base))
    market = cut_lineage(daily.daily_market(fills, sentiment, days))
    for name, table in {
        "fill_quarantine": clean.quarantined_fills(fills_raw), "daily_trader": daily.attach_segments(base, profile),
        "daily_market": market, "trader_profile": profile,
        "summary_binary": reports.summary_binary(base).coalesce(1), "summary_5class": reports.summary_5class(market).coalesce(1),
    }.items():
        write_csv(table, f"{folder}/{name}")
    stored = read_csv(spark, f"{folder}/daily_trader")
    return stored.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.DAILY_TRADER.fields])


def archetype_scoring(spark: SparkSession, base_dir: str, days: int = 90) -> DataFrame:
    """Place every account in the archetypes of a clustering made ``days`` days before the last account-day.

    The fit sees no later day. Its scaling, cluster means and names are stored, and the
    accounts as they are now are scored from what is stored.
    """
    t = Tables(spark, base_dir)
    before = t.daily_base.where(F.col("date") <= F.date_sub(F.lit(t.daily_base.agg(F.max("date")).first()[0]), days))
    profile = cut_lineage(profiles.trader_profile(before))
    known = cut_lineage(profiles.account_regime_features(profile, before))
    w = RunWriter(spark, input_root(spark, "archetype_fit", base_dir))
    scaling = spark.read.parquet(w.write(clustering.feature_scaling(known), "scaling"))
    assigned, _ = clustering.kmeans(clustering.scaled_features(known, scaling), clustering.Z_COLUMNS, k=4, n_init=N_INIT)
    named = archetypes.with_archetypes(known.join(assigned.select("account", "cluster"), "account"))
    fitted = spark.read.parquet(w.write(named.select("account", "cluster", "archetype"), "accounts"))
    means = clustering.scaled_features(known, scaling).join(fitted, "account").groupBy("cluster", "archetype").agg(
        *[F.avg(z).alias(z) for z in clustering.Z_COLUMNS])
    centers = spark.read.parquet(w.write(means.coalesce(1), "clusters")).orderBy("cluster").collect()
    w.commit()
    if not centers:
        return spark.createDataFrame([], "account string, is_new boolean, fitted_cluster int, fitted_archetype string, "
                                         "current_cluster int, current_archetype string, distance_to_center double")
    placed = clustering.assign(clustering.scaled_features(t.account_features, scaling), clustering.Z_COLUMNS,
                               np.array([[c[z] for z in clustering.Z_COLUMNS] for c in centers]))
    labels = spark.createDataFrame([(i, c["cluster"], c["archetype"]) for i, c in enumerate(centers)],
                                   "cluster int, current_cluster int, current_archetype string")
    return (placed.join(F.broadcast(labels), "cluster")
            .join(fitted.select("account", F.col("cluster").alias("fitted_cluster"),
                                F.col("archetype").alias("fitted_archetype")), "account", "left")
            .select("account", F.col("fitted_cluster").isNull().alias("is_new"), "fitted_cluster", "fitted_archetype",
                    "current_cluster", "current_archetype", "distance_to_center"))
