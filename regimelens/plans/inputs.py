"""Inputs and core tables for one folder of source tables.

``Tables(spark, base_dir)`` reads the raw tables by name and derives the cleaned
index, typed fills, the account-day, market-day and account tables, each built
once per instance. Raw reads and the typed fills stay lazy, so Catalyst prunes
columns and pushes filters into the scans. The account-day, market-day and
account tables are materialized once when first used (see
:func:`regimelens.session.cut_lineage`): every report reads them several times,
and without the cut each reference would re-expand the plan back to the fills.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from regimelens.operators import clean, daily, profiles
from regimelens.session import cut_lineage
from regimelens.sources import tables as src


class Tables:
    def __init__(self, spark: SparkSession, base_dir: str, quantile_method: str = "select"):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        self.quantile_method = quantile_method

    def path(self, name: str) -> str:
        return src.table_path(self.base_dir, name)

    @cached_property
    def fills_stored(self) -> DataFrame:
        """The fill table exactly as stored: its own columns, order and types."""
        return self.spark.read.parquet(self.path("fills"))

    @cached_property
    def sentiment_stored(self) -> DataFrame:
        return self.spark.read.parquet(self.path("sentiment_index"))

    @cached_property
    def fills_raw(self) -> DataFrame:
        return src.read_fills_raw(self.spark, self.path("fills"))

    @cached_property
    def sentiment_raw(self) -> DataFrame:
        return src.read_sentiment_raw(self.spark, self.path("sentiment_index"))

    @cached_property
    def regime_guidance(self) -> DataFrame:
        return src.read_regime_guidance(self.spark, self.path("regime_guidance"))

    @cached_property
    def archetype_guidance(self) -> DataFrame:
        return src.read_archetype_guidance(self.spark, self.path("archetype_guidance"))

    @cached_property
    def view_filters(self) -> DataFrame:
        return src.read_view_filters(self.spark, self.path("view_filters"))

    @cached_property
    def sentiment(self) -> DataFrame:
        return clean.clean_sentiment(self.sentiment_raw)

    @cached_property
    def fills(self) -> DataFrame:
        return clean.clean_fills(self.fills_raw)

    @cached_property
    def quarantine(self) -> DataFrame:
        return clean.quarantined_fills(self.fills_raw)

    @cached_property
    def daily_base(self) -> DataFrame:
        return cut_lineage(daily.daily_trader_base(self.fills, self.sentiment))

    @cached_property
    def profile(self) -> DataFrame:
        return cut_lineage(profiles.trader_profile(self.daily_base, self.quantile_method))

    @cached_property
    def daily_trader(self) -> DataFrame:
        return daily.attach_segments(self.daily_base, self.profile)

    @cached_property
    def daily_market(self) -> DataFrame:
        return cut_lineage(daily.daily_market(self.fills, self.sentiment))

    @cached_property
    def account_features(self) -> DataFrame:
        return cut_lineage(profiles.account_regime_features(self.profile, self.daily_base))
