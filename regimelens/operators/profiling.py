"""Data-quality profile of the raw inputs and of the cleaned, matched tables.

Each profile is a single grouped aggregate (or a union of them) over the full
tables, so it is one scan with map-side partial aggregation however large the
input is. Nothing is collected to the driver except the stored column names,
which come from the table schema, not the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from regimelens.functions.columns import CLOSE_DIRECTIONS, LONG_DIRECTIONS, SHORT_DIRECTIONS
from regimelens.operators.combine import merge_one_row, union_all as _union_all
from regimelens.session import cut_lineage


def table_shape(tables: dict[str, DataFrame], counts: dict[str, DataFrame] | None = None) -> DataFrame:
    """Row count, column count and stored column names of each table, as stored.

    ``counts`` may hold the result of :func:`column_counts`, so that the tables are not scanned again.
    """
    frames = []
    for name, df in tables.items():
        rows = counts[name] if counts else df.agg(F.count(F.lit(1)).alias("n_rows"))
        frames.append(rows.select(
            F.lit(name).alias("table_name"), "n_rows",
            F.lit(len(df.columns)).cast("int").alias("n_columns"),
            F.array(*[F.lit(c) for c in df.columns]).alias("column_names")))
    return _union_all(frames)


def _missing(df: DataFrame, name: str):
    field = df.schema[name]
    c = F.col(f"`{name}`")
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return F.count(F.when(c.isNull() | F.isnan(c), 1))
    return F.count(F.when(c.isNull(), 1))


def _missing_counts(df: DataFrame) -> list[Column]:
    return [_missing(df, c).alias(f"c{i}") for i, c in enumerate(df.columns)]


def column_counts(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """One stored row per table: its number of rows and each column's missing values, from a single scan."""
    return {name: cut_lineage(df.agg(F.count(F.lit(1)).alias("n_rows"), *_missing_counts(df)))
            for name, df in tables.items()}


def null_counts(tables: dict[str, DataFrame], counts: dict[str, DataFrame] | None = None) -> DataFrame:
    """Missing values per stored column (NaN counts as missing in float columns).

    One aggregate per table computes every column's count in a single pass; the
    wide row is then turned into one row per column with ``stack``-like explode.
    ``counts`` may hold the wide rows, as :func:`column_counts` gives them.
    """
    frames = []
    for name, df in tables.items():
        wide = counts[name] if counts else df.agg(*_missing_counts(df))
        pairs = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("n_missing"))
            for i, c in enumerate(df.columns)])).alias("p")
        frames.append(wide.select(pairs).select(
            F.lit(name).alias("table_name"), "p.column_name",
            F.col("p.n_missing").cast("long").alias("n_missing")))
    return _union_all(frames)


#: Repeated row hashes that are broadcast at most; 16 bytes each.
BROADCAST_HASHES = 1_000_000


def _row_hash(df: DataFrame) -> Column:
    """Two 64-bit hashes of all columns; rows that compare equal have equal ones."""
    values = [F.col(f"`{c}`") for c in df.columns]
    # -0.0 equals 0.0 but has other bits; adding 0.0 turns it into 0.0.
    values = [c + F.lit(0.0).cast(f.dataType) if isinstance(f.dataType, (DoubleType, FloatType)) else c
              for c, f in zip(values, df.schema.fields, strict=True)]
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *reversed(values)).alias("b"))


def duplicate_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows minus distinct rows per table; NULLs and NaNs compare equal, text exactly.

    First only the rows' 128-bit hashes are dealt and counted. The rows whose hash repeats,
    a small share, are then grouped on every column, so equal hashes of different rows
    change nothing. Their hashes are broadcast up to a fixed number, else joined.
    """
    frames = []
    for name, df in tables.items():
        hashes = df.select(_row_hash(df).alias("h")).groupBy("h").count()
        repeated = cut_lineage(hashes.where("count > 1").select("h"))
        if repeated.count() <= BROADCAST_HASHES:
            repeated = F.broadcast(repeated)
        groups = (df.withColumn("h", _row_hash(df)).join(repeated, "h", "left_semi")
                  .groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count("*").alias("c")))
        frames.append(groups.agg(
            F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).cast("long").alias("n_duplicates")
        ).select(F.lit(name).alias("table_name"), "n_duplicates"))
    return _union_all(frames)


def date_coverage(sentiment: DataFrame, fills: DataFrame) -> DataFrame:
    """First day, last day and distinct days of the cleaned index and of the parsed fills.

    Of the fills only ``date`` is read, so their account-days serve as well.
    """
    def cover(df: DataFrame, source: str) -> DataFrame:
        return df.agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"),
                      F.count_distinct("date").alias("n_days")).select(
            F.lit(source).alias("source"), "first_day", "last_day", "n_days")
    return cover(sentiment, "sentiment_index").unionByName(cover(fills, "fills"))


def sentiment_label_counts(sentiment: DataFrame) -> DataFrame:
    """Index days per cleaned label, unknown labels kept as they are; NULL labels left out."""
    return (sentiment.where(F.col("sentiment_5").isNotNull()).groupBy("sentiment_5")
            .agg(F.count(F.lit(1)).alias("n_days")).orderBy(F.desc("n_days"), "sentiment_5"))


def dataset_stats(fills_raw: DataFrame, daily_trader: DataFrame, daily_market: DataFrame) -> DataFrame:
    """Fills read, account-days, market days and accounts analysed, as one row."""
    a = fills_raw.agg(F.count(F.lit(1)).alias("n_fills"))
    b = daily_trader.agg(F.count(F.lit(1)).alias("n_account_days"),
                         F.count_distinct("account").alias("n_accounts"))
    c = daily_market.agg(F.count(F.lit(1)).alias("n_market_days"))
    return merge_one_row(a, b, c).select("n_fills", "n_account_days", "n_market_days",
                                         "n_accounts")


SEGMENT_TYPES = ["freq_segment", "size_segment", "winner_segment"]


def segment_counts(profile: DataFrame) -> DataFrame:
    """Accounts per label of each segment type; labels nobody has are absent."""
    parts = F.explode(F.array(*[
        F.struct(F.lit(t).alias("segment_type"), F.col(t).alias("segment")) for t in SEGMENT_TYPES]))
    return (profile.select(parts.alias("s")).select("s.segment_type", "s.segment")
            .groupBy("segment_type", "segment").agg(F.count(F.lit(1)).alias("n_accounts"))
            .orderBy("segment_type", "segment"))


def date_overlap(sentiment: DataFrame, fills: DataFrame) -> DataFrame:
    """Days of the cleaned index that are also the trade day of some parsed fill.

    A left semi join keeps each index day once without ever materialising fill
    rows on the index side; the fill days are deduplicated by the semi join's
    build side. Of the fills only ``date`` is read, so their account-days serve as well.
    """
    return (sentiment.select("date")
            .join(fills.select("date").distinct(), "date", "left_semi").orderBy("date"))


def unmatched_trade_days(fills: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Trade days the inner sentiment join drops, with the fills, PnL and accounts lost."""
    per_day = fills.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_fills"),
        F.coalesce(F.sum("closed_pnl"), F.lit(0.0)).alias("lost_pnl"),
        F.count_distinct("account").alias("n_accounts"))
    return per_day.join(F.broadcast(sentiment.select("date")), "date", "left_anti").orderBy("date")


def fill_value_counts(fills_raw: DataFrame, columns: tuple[str, ...] = ("coin", "side", "direction")
                      ) -> DataFrame:
    """Frequency of each stored value of the categorical fill columns; NULL is its own value."""
    parts = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    return (fills_raw.select(parts.alias("p")).select("p.column_name", "p.value")
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
            .orderBy("column_name", F.desc("n_rows"), "value"))


def direction_mapping_audit(fills: DataFrame) -> DataFrame:
    """Each direction value with its fill count and the flags ingestion gives it."""
    counts = fills.groupBy("direction").agg(
        F.count(F.lit(1)).alias("n_fills"),
        F.max("is_long").alias("is_long"), F.max("is_short").alias("is_short"),
        F.max("is_close").alias("is_close"))
    return counts.select(
        "direction", "n_fills", "is_long", "is_short", "is_close",
        ((F.col("is_long") + F.col("is_short") + F.col("is_close")) > 0).alias("mapped")
    ).orderBy(F.desc("n_fills"), "direction")


# The direction values that map to a flag, for documentation and tests.
MAPPED_DIRECTIONS = {"long": LONG_DIRECTIONS, "short": SHORT_DIRECTIONS, "close": CLOSE_DIRECTIONS}
