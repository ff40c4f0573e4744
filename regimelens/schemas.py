"""Declared schemas of the raw inputs and of the stored tables.

Raw inputs are read with these schemas, by column name, so a reordered export or
one with extra columns still reads correctly and no type is inferred.
"""

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampNTZType)


def _struct(spec: str) -> StructType:
    kinds = {"string": StringType(), "double": DoubleType(), "bigint": LongType(),
             "int": IntegerType(), "boolean": BooleanType(), "date": DateType(),
             "timestamp_ntz": TimestampNTZType(), "array<string>": ArrayType(StringType())}
    fields = []
    for part in spec.split(","):
        name, kind = part.strip().split(" ", 1)
        fields.append(StructField(name, kinds[kind.strip()], True))
    return StructType(fields)


# Raw fill export: one row per executed fill.
FILLS_RAW = _struct(
    "account string, coin string, execution_price double, size_tokens double, size_usd double, "
    "side string, timestamp_ist string, start_position double, direction string, "
    "closed_pnl double, transaction_hash string, order_id bigint, crossed boolean, fee double, "
    "trade_id bigint, timestamp bigint")

# Raw daily fear/greed index readings.
SENTIMENT_RAW = _struct("timestamp bigint, value int, classification string, date string")

REGIME_GUIDANCE = _struct(
    "classification string, size_multiplier double, trade_cap_share double, "
    "trade_frequency string, direction_bias string, guidance string")

ARCHETYPE_GUIDANCE = _struct("archetype string, description string, rule string")

VIEW_FILTERS = _struct(
    "filter_id bigint, start_date date, end_date date, classes array<string>, "
    "archetypes array<string>, binary_only boolean, account string")

# Cleaned index: one row per day.
SENTIMENT = _struct("date date, value int, sentiment_5 string, sentiment_binary string")

# Typed fills after ingestion.
FILLS = _struct(
    "trade_id bigint, account string, coin string, ts timestamp_ntz, date date, direction string, "
    "side string, execution_price double, size_usd double, closed_pnl double, fee double, "
    "is_long int, is_short int, is_close int, is_win int")

QUARANTINE = _struct("trade_id bigint, account string, timestamp_ist string")

DAILY_TRADER_CORE = _struct(
    "account string, date date, daily_pnl double, trade_count bigint, win_count bigint, "
    "long_trades bigint, short_trades bigint, close_trades bigint, avg_size_usd double, "
    "total_size_usd double, avg_exec_price double, total_fee double, win_rate double, "
    "long_ratio double, net_pnl_after_fee double, sentiment_5 string, sentiment_binary string, "
    "value int")

#: Account-days as kept for later fills: with what their means are made of, and with days outside the index.
STORED_ACCOUNT_DAYS = StructType(
    DAILY_TRADER_CORE.fields + _struct("n_fills bigint, price_sum double, in_index boolean").fields)

SEGMENT_COLUMNS = ["freq_segment", "size_segment", "winner_segment", "consistency"]

DAILY_TRADER = StructType(DAILY_TRADER_CORE.fields + [
    StructField(c, StringType(), True) for c in SEGMENT_COLUMNS])

DAILY_MARKET = _struct(
    "date date, total_pnl double, trade_count bigint, unique_traders bigint, avg_size_usd double, "
    "total_vol_usd double, win_rate double, long_ratio double, total_fee double, "
    "sentiment_5 string, sentiment_binary string, value int")

TRADER_PROFILE = _struct(
    "account string, total_pnl double, avg_daily_pnl double, pnl_std double, total_trades bigint, "
    "trading_days bigint, avg_win_rate double, avg_size_usd double, avg_long_ratio double, "
    "freq_segment string, size_segment string, winner_segment string, sharpe double, "
    "consistency string")

REGIME_FEATURE_COLUMNS = [
    "fear_pnl", "fear_trades", "fear_win_rate", "fear_long_ratio", "fear_size",
    "greed_pnl", "greed_trades", "greed_win_rate", "greed_long_ratio", "greed_size",
    "pnl_greed_lift", "direction_shift", "wr_greed_lift"]

ACCOUNT_FEATURES = StructType(TRADER_PROFILE.fields + [
    StructField(c, DoubleType(), True) for c in REGIME_FEATURE_COLUMNS])
