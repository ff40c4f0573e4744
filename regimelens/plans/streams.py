"""Streaming and incremental jobs as named queries.

Each job keeps its tables and its progress in one folder per source of fills, drains the
new files with an available-now trigger and returns the resulting table. Called again, also
by a later session, it reads only the files that have come since.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimelens import schemas
from regimelens.functions.columns import class_rank
from regimelens.operators import clean, daily, profiles, reports
from regimelens.plans.inputs import Tables
from regimelens.plans.runs import input_root
from regimelens.session import cut_lineage, output_root
from regimelens.sources.store import RunWriter, latest_run, read_stored
from regimelens.sources.tables import read_fills_raw
from regimelens.streaming import fills as stream
from regimelens.streaming.day_tables import DayTables


def source_root(spark: SparkSession, job: str, base_dir: str) -> str:
    """Folder for one job over one source of fills, whatever files the source holds by now.

    A fill table that is a single file cannot grow. Replaced by another, it is a new source.
    """
    table = Tables(spark, base_dir).path("fills")
    files = spark.read.format("binaryFile").load(table).select("path", "modificationTime").limit(2).collect()
    state = files[0] if len(files) == 1 and files[0].path.endswith(table.split(":")[-1]) else ""
    return f"{output_root(spark)}/{job}/{hashlib.sha1(f'{table} {state}'.encode()).hexdigest()[:12]}"


def streaming_ingest_fills(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed fills of the stream; unparseable ones go to a quarantine table beside them."""
    root = source_root(spark, "fill_stream", base_dir)
    source = stream.single_file_glob(Tables(spark, base_dir).path("fills"))
    stream.ingest_fill_stream(spark, source, root, f"{root}/_checkpoint")
    return stream.read_sink(spark, root, "clean", schemas.FILLS)


def current_days(spark: SparkSession, base_dir: str) -> DayTables:
    """The stored account-days and market days, with all fills and the index as they are now."""
    t = Tables(spark, base_dir)
    tables = DayTables(spark, source_root(spark, "day_tables", base_dir))
    stream.maintain_days(spark, stream.single_file_glob(t.path("fills")), tables, t.sentiment)
    tables.refresh(t.sentiment)
    return tables


def streaming_account_day_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_days(spark, base_dir).fill_totals()


def streaming_daily_market(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_days(spark, base_dir).market_days()


def daily_trader_incremental_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_days(spark, base_dir).account_days()


def later_export_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take a later export, which overlaps the first, into the stored results.

    Only fills whose trade id the first export lacks are taken in; their account-days and
    market days are added to the stored ones. The account table, the segment labels and both
    summaries, which any fill can change, are made anew from the stored days. All are
    written as one run, with the quarantined fills. Returns the account-day table with what
    the export changed. Called again, it finds the export taken in and returns the same.
    """
    t = Tables(spark, base_dir)
    root = input_root(spark, "later_export", base_dir, ("fills", "later_fills", "sentiment_index"))
    run = latest_run(spark, root)
    if run is None:
        tables = DayTables(spark, f"{root}/days")
        tables.merge(t.fills_raw, t.sentiment, "fills")
        later = read_fills_raw(spark, t.path("later_fills"))
        accepted = later.join(t.fills_raw.select("trade_id"), "trade_id", "left_anti").select(*later.columns)
        tables.merge(accepted, t.sentiment, "later_fills")

        w = RunWriter(spark, root)
        base, market = cut_lineage(tables.account_days()), tables.market_days()
        profile = spark.read.parquet(w.write(profiles.trader_profile(base), "trader_profile"))
        labelled = daily.attach_segments(base, profile).join(tables.changes("later_fills"), ["account", "date"])
        w.write(labelled.select(*[f.name for f in schemas.DAILY_TRADER.fields], "change"), "daily_trader")
        w.write(market, "daily_market")
        w.write(clean.quarantined_fills(accepted), "fill_quarantine")
        w.write_report(reports.summary_binary(base), "summary_binary", ["sentiment_binary"])
        w.write_report(reports.summary_5class(market), "summary_5class", [class_rank("sentiment_5")])
        w.write_report(spark.createDataFrame([("fills",), ("later_fills",)], "export string"), "exports", ["export"])
        w.commit()
        run = w.run_id
    return read_stored(spark, root, "daily_trader", run_id=run)
