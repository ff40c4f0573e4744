"""Raw input readers.

Each reader selects columns by name and casts them to the declared type, so the
stored column order does not matter and extra columns are ignored. Parquet is the
default; CSV exports (header row, the exchange's spaced column names) are read
with the same declared types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regimelens import schemas

# Column headers of the exchange's CSV fill export, mapped to our names.
FILL_CSV_HEADERS = {
    "Account": "account", "Coin": "coin", "Execution Price": "execution_price",
    "Size Tokens": "size_tokens", "Size USD": "size_usd", "Side": "side",
    "Timestamp IST": "timestamp_ist", "Start Position": "start_position",
    "Direction": "direction", "Closed PnL": "closed_pnl", "Transaction Hash": "transaction_hash",
    "Order ID": "order_id", "Crossed": "crossed", "Fee": "fee", "Trade ID": "trade_id",
    "Timestamp": "timestamp",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


#: Columns of the fill export that no analysis needs; where absent, they are NULL.
OPTIONAL_FILL_COLUMNS = frozenset(["size_tokens", "start_position", "transaction_hash", "order_id", "crossed",
                                   "trade_id", "timestamp"])


def _conform(df: DataFrame, schema: StructType, renames: dict | None = None) -> DataFrame:
    """Select the schema's columns by name, renamed and cast; a missing column that is needed is an error."""
    renames = renames or {}
    present = {renames.get(c, c): c for c in df.columns}
    optional = OPTIONAL_FILL_COLUMNS if schema == schemas.FILLS_RAW else ()
    missing = [f.name for f in schema.fields if f.name not in present and f.name not in optional]
    if missing:
        raise ValueError(f"Missing columns: {', '.join(missing)}; found {', '.join(df.columns)}")
    return df.select(*[
        (F.col(f"`{present[f.name]}`") if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def read_csv(spark: SparkSession, path: str, lines_in_fields: bool = False) -> DataFrame:
    """A CSV file with a header line, all columns as text, empty fields as NULL.

    Only files whose fields hold line breaks need ``lines_in_fields``: it makes each
    file one task.
    """
    return (spark.read.option("header", True).option("escape", '"').option("enforceSchema", False)
            .option("multiLine", lines_in_fields).csv(path))


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header line that :func:`read_csv` gives back unchanged."""
    (df.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("emptyValue", "").csv(path))


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
               renames: dict | None = None) -> DataFrame:
    """Read one table by column name with a declared schema."""
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unsupported format {fmt!r}")
    return _conform(spark.read.parquet(path) if fmt == "parquet" else read_csv(spark, path), schema, renames)


def read_fills_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw fill export; CSV headers such as ``Closed PnL`` map to snake_case names."""
    return read_table(spark, path, schemas.FILLS_RAW, fmt, FILL_CSV_HEADERS if fmt == "csv" else None)


def read_sentiment_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schemas.SENTIMENT_RAW, fmt)


def read_regime_guidance(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.REGIME_GUIDANCE)


def read_archetype_guidance(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.ARCHETYPE_GUIDANCE)


def read_view_filters(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.VIEW_FILTERS)
