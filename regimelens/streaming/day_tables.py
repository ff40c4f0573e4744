"""Account-day and market-day tables that every batch of new fills brings up to date.

A batch is reduced to sums per account and day. For the days it touches, these are added to
the stored sums, and the days' new rows are written beside the old ones under an update of
their own. A small commit, written last, says which days the update replaces. Readers take
each day from its newest committed update, so:

- a batch costs its own fills and the stored rows of its days, whatever came before;
- a late fill updates its account-day, and the result does not depend on the batches;
- a stop at any point leaves the tables as they were, and a batch taken in twice counts once;
- the tables can be read as they were before a batch.

Every so many updates, and whenever the sentiment index has changed, all days are written
anew in one update, so that readers never meet many small files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regimelens import schemas
from regimelens.operators import clean
from regimelens.operators.daily import SENTIMENT_COLUMNS
from regimelens.session import cut_lineage
from regimelens.sources.store import new_run_id, read_written

#: Columns of an account-day that add up over batches.
ADDED = {"n_fills": "bigint", "daily_pnl": "double", "trade_count": "bigint", "win_count": "bigint", "long_trades": "bigint",
         "short_trades": "bigint", "close_trades": "bigint", "total_size_usd": "double", "price_sum": "double", "total_fee": "double"}
#: Updates in use at which all days are written into one again.
FOLD = 32


def fill_sums(fills_raw: DataFrame) -> DataFrame:
    """The additive columns per account and trade day of one batch of raw fills; fills without an account are a group."""
    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast("double")

    def flagged(name: str) -> Column:
        return F.sum(name).cast("long")

    return clean.clean_fills(fills_raw).groupBy("account", "date").agg(
        F.count("*").alias("n_fills"), total("closed_pnl").alias("daily_pnl"), F.count("closed_pnl").alias("trade_count"),
        flagged("is_win").alias("win_count"), flagged("is_long").alias("long_trades"), flagged("is_short").alias("short_trades"),
        flagged("is_close").alias("close_trades"), total("size_usd").alias("total_size_usd"),
        total("execution_price").alias("price_sum"), total("fee").alias("total_fee"))


def _with_index(days: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Add the day's sentiment, and whether the index covers the day at all."""
    index = sentiment.select(*SENTIMENT_COLUMNS, F.lit(True).alias("in_index"))
    return days.join(F.broadcast(index), "date", "left").withColumn("in_index", F.coalesce("in_index", F.lit(False)))


def _account_days(sums: DataFrame) -> DataFrame:
    each = sums.groupBy("account", "date").agg(*[F.sum(c).cast(t).alias(c) for c, t in ADDED.items()])
    return each.select(
        "*", (F.col("total_size_usd") / F.col("n_fills")).alias("avg_size_usd"),
        (F.col("price_sum") / F.col("n_fills")).alias("avg_exec_price"),
        F.try_divide("win_count", "trade_count").alias("win_rate"),
        F.try_divide("long_trades", "trade_count").alias("long_ratio"),
        (F.col("daily_pnl") - F.col("total_fee")).alias("net_pnl_after_fee"))


def _market_days(account_days: DataFrame) -> DataFrame:
    """Whole days folded over their accounts; the rates are shares of all fills."""
    n = F.sum("n_fills")
    return account_days.groupBy("date").agg(
        F.sum("daily_pnl").alias("total_pnl"), F.sum("trade_count").alias("trade_count"),
        F.count("account").alias("unique_traders"), (F.sum("total_size_usd") / n).alias("avg_size_usd"),
        F.sum("total_size_usd").alias("total_vol_usd"), (F.sum("win_count") / n).alias("win_rate"),
        (F.sum("long_trades") / n).alias("long_ratio"), F.sum("total_fee").alias("total_fee"))


def _index_key(sentiment: DataFrame) -> int:
    """One number for the whole index, to tell when it has changed."""
    return sentiment.agg(F.coalesce(F.bit_xor(F.xxhash64(*SENTIMENT_COLUMNS)), F.lit(0))).first()[0]


class DayTables:
    """The two tables and their commits under one root folder; one job at a time may write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _commits(self) -> DataFrame:
        """One row per day that an update replaced, and one without a day per update."""
        found = read_written(self.spark, f"{self.root}/commits")
        return found if found is not None else self.spark.createDataFrame(
            [], "batch string, day date, index_key bigint, update string")

    def _current(self, table: str, schema: StructType, before: str | None = None) -> DataFrame:
        """Each day's rows of its newest update, or of the newest one before the batch ``before`` was taken in."""
        rows, commits = read_written(self.spark, f"{self.root}/{table}"), self._commits()
        if rows is None:
            return self.spark.createDataFrame([], schema)
        if before is not None:
            commits = commits.where(F.col("update") < commits.where(F.col("batch") == before).agg(F.min("update")).first()[0])
        newest = commits.groupBy("day").agg(F.max("update").alias("newest"))
        return (rows.join(F.broadcast(newest), (F.col("date") == F.col("day")) & (F.col("update") == F.col("newest")), "left_semi")
                .select(*[f.name for f in schema.fields]))

    def taken_in(self, batch: str) -> bool:
        return not self._commits().where(F.col("batch") == batch).isEmpty()

    def merge(self, fills_raw: DataFrame, sentiment: DataFrame, batch: str) -> bool:
        """Take in one batch of raw fills; returns False, and does nothing, if it was taken in before."""
        if self.taken_in(batch):
            return False
        self._write(cut_lineage(fill_sums(fills_raw)), sentiment, batch)
        return True

    def refresh(self, sentiment: DataFrame) -> None:
        """Match all days to the sentiment index anew if it is no longer the one they were matched to."""
        if self._commits().agg(F.max_by("index_key", "update")).first()[0] not in (None, _index_key(sentiment)):
            self._write(None, sentiment, None)

    def _write(self, sums: DataFrame | None, sentiment: DataFrame, batch: str | None) -> None:
        """Add the sums to the stored days, or write all days anew where there are none to add."""
        update, key, commits = new_run_id(), _index_key(sentiment), self._commits()
        in_use = commits.groupBy("day").agg(F.max("update").alias("newest")).select("newest").distinct().count()
        last_key = commits.agg(F.max_by("index_key", "update")).first()[0]
        parts = self._current("account_days", schemas.STORED_ACCOUNT_DAYS).select("account", "date", *ADDED)
        if sums is not None:
            if in_use < FOLD and last_key in (None, key):
                # A list of days is bounded by the calendar, and as a filter it reaches the scan.
                parts = parts.where(F.col("date").isin([r.date for r in sums.select("date").distinct().collect()]))
            parts = parts.unionByName(sums)
        path = f"{self.root}/account_days/update={update}"
        _with_index(_account_days(parts), sentiment).sortWithinPartitions("date").write.parquet(path)
        written = self.spark.read.parquet(path)
        _with_index(_market_days(written), sentiment).coalesce(1).write.parquet(f"{self.root}/market_days/update={update}")
        days = written.select(F.col("date").alias("day")).distinct().unionByName(self.spark.createDataFrame([(None,)], "day date"))
        (days.select(F.lit(batch).cast("string").alias("batch"), "day", F.lit(key).cast("long").alias("index_key"))
         .coalesce(1).write.parquet(f"{self.root}/commits/update={update}"))

    def fill_totals(self) -> DataFrame:
        """Fills, PnL, volume and fees per account and trade day, whether or not the index covers the day."""
        return self._current("account_days", schemas.STORED_ACCOUNT_DAYS).where("account is not null").select(
            "account", "date", "n_fills", "daily_pnl", "trade_count", "total_size_usd", "total_fee")

    def account_days(self) -> DataFrame:
        """The account-day table, without segment labels."""
        return (self._current("account_days", schemas.STORED_ACCOUNT_DAYS).where("in_index and account is not null")
                .select(*[f.name for f in schemas.DAILY_TRADER_CORE.fields]))

    def market_days(self) -> DataFrame:
        """The market-day table."""
        stored = StructType([*schemas.DAILY_MARKET.fields, schemas.STORED_ACCOUNT_DAYS["in_index"]])
        return self._current("market_days", stored).where("in_index").drop("in_index")

    def changes(self, batch: str) -> DataFrame:
        """(account, date, change) of the account-day table: 'new' or 'updated' by the batch, else 'same'."""
        now, before = (self._current("account_days", schemas.STORED_ACCOUNT_DAYS, b).where("in_index and account is not null")
                       .select("account", "date", "n_fills") for b in (None, batch))
        return now.join(before.withColumnRenamed("n_fills", "earlier"), ["account", "date"], "left").select(
            "account", "date", F.when(F.col("earlier").isNull(), "new").when(F.col("earlier") != F.col("n_fills"), "updated")
            .otherwise("same").alias("change"))
